"""Parquet tables partitioned by block range or date, with partition-level updates."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession

from chainloom.chain import ALL_BLOCKS, BlockRange
from chainloom.execution import ScratchSpace, run_concurrently
from chainloom.files import (
    HadoopFileSystem,
    MissingInputError,
    conform_to_schema,
    create_empty_df,
    read_parquet,
)
from chainloom.operators.joins import lookup
from chainloom.operators.ranges import chunk_start, find_last_covering_run

PartitionValue = str | None
RowFilter = Callable[[DataFrame], DataFrame]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_STAGING_PREFIX = "_staged-"
_READY_MARKER = "_READY"
_PUBLISHED_MARKER = "_PUBLISHED"
_FILES_PER_PARTITION = 16


class PartitionedTable:
    """A Parquet table with Hive-style partitions derived from the SQL `partition_expr`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_column: str,
        partition_expr: str,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self._partition = partition_column
        self._partition_by = partition_expr
        self._files = HadoopFileSystem(spark, path)

    def require(self) -> None:
        """Raise `MissingInputError` if the table was never written. An empty table is accepted."""
        if not self._files.exists(self.path):
            raise MissingInputError(self.path)

    def folders(self) -> dict[PartitionValue, str]:
        """Map each partition value, as a string, to its path. None is the null partition."""
        partition_paths = self._folders_in(self.path)
        for staging_dir in self._unpublished_stages():
            partition_paths.update(self._folders_in(staging_dir))
        return partition_paths

    def current_paths(self) -> list[str]:
        return sorted(self.folders().values())

    def read(self, partitions: Collection[PartitionValue] | None = None) -> DataFrame:
        """Read all or only the given partitions. A missing table or partition reads as empty."""
        existing = self.folders()
        selected = existing if partitions is None else existing.keys() & set(partitions)
        return read_parquet(
            self.spark,
            self.schema,
            sorted(existing[partition] for partition in selected),
        )

    def folders_of(self, df: DataFrame) -> list[PartitionValue]:
        """Return the existing partitions that the rows of `df` map to."""
        if not (existing := self.folders()):
            return []
        values = (
            df.selectExpr(f"CAST({self._partition_by} AS STRING)").distinct().collect()
        )
        return [partition for (partition,) in values if partition in existing]

    def overwrite(
        self, df: DataFrame, extra_partitions: Collection[PartitionValue] = ()
    ) -> None:
        """Overwrite the partitions present in `df` and truncate any others in `extra_partitions`.

        This is not atomic: Spark clears a partition before writing it. Use it only for data that
        can be recomputed from other tables after a restart.
        """
        self._finish_stages()
        self._replace_folders(self._by_folder(df), extra_partitions)

    def merge(
        self,
        df: DataFrame,
        extra_partitions: Collection[PartitionValue] = (),
        keep: RowFilter | None = None,
    ) -> None:
        """Like `overwrite`, but atomic, and retaining the existing rows selected by `keep`.

        The new partitions are fully staged first. If the job is interrupted while publishing them,
        reads use the staged partitions and the next merge publishes them again.
        """
        self._finish_stages()
        existing = self._folders_in(self.path)
        if not existing:
            self._write(self._by_folder(df), self.path, "append")
            return

        staging_dir = f"{self.path}/{_STAGING_PREFIX}{uuid.uuid4().hex}"
        try:
            self._write(self._by_folder(df), staging_dir, "append")
            affected = existing.keys() & {
                *self._folders_in(staging_dir),
                *extra_partitions,
            }
            if keep is not None and affected:
                self._write(
                    self._by_folder(keep(self.read(affected))), staging_dir, "append"
                )
            for partition in affected - self._folders_in(staging_dir).keys():
                self._files.make_folder(self._folder_path(staging_dir, partition))
        except Exception:
            self._files.remove(staging_dir)
            raise
        self._files.touch(f"{staging_dir}/{_READY_MARKER}")
        self._publish(staging_dir)
        self._files.remove(f"{staging_dir}/{_READY_MARKER}")
        self._files.remove(staging_dir)

    def _finish_stages(self) -> None:
        for staging_dir in self._unpublished_stages():
            self._publish(staging_dir)
            self._files.touch(f"{staging_dir}/{_PUBLISHED_MARKER}")

    def _publish(self, staging_dir: str) -> None:
        staged_partitions = self._folders_in(staging_dir)
        staged_df = read_parquet(
            self.spark, self.schema, list(staged_partitions.values())
        )
        self._replace_folders(self._with_folder(staged_df), staged_partitions)

    def _replace_folders(
        self, df: DataFrame, extra_partitions: Collection[PartitionValue]
    ) -> None:
        existing = self._folders_in(self.path)
        paths = [
            existing[partition]
            for partition in extra_partitions
            if partition in existing
        ]
        files_before = dict(
            zip(paths, run_concurrently(self.spark, self._files.names, paths))
        )
        self._write(df, self.path, "overwrite")

        # Dynamic partition overwrite skips partitions that receive no rows.
        def truncate_if_unchanged(path: str) -> None:
            if self._files.names(path) == files_before[path]:
                create_empty_df(self.spark, self.schema).write.parquet(
                    path, mode="overwrite"
                )

        run_concurrently(self.spark, truncate_if_unchanged, paths)

    def _with_folder(self, df: DataFrame) -> DataFrame:
        partition_expr = f"{self._partition_by} AS {self._partition}"
        return conform_to_schema(df, self.schema).selectExpr("*", partition_expr)

    def _by_folder(self, df: DataFrame) -> DataFrame:
        """Rebalance so that small partitions get one file and large ones are split across tasks."""
        return self._with_folder(df).hint("rebalance", self._partition)

    def _write(self, df: DataFrame, root: str, mode: str) -> None:
        writer = df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(root, mode=mode, partitionBy=self._partition)

    def _folder_path(self, root: str, partition: PartitionValue) -> str:
        return f"{root}/{self._partition}={_NULL_PARTITION if partition is None else partition}"

    def _folders_in(self, root: str) -> dict[PartitionValue, str]:
        entries = (name.partition("=") for name in self._files.names(root))
        values = [value for column, _, value in entries if column == self._partition]
        partitions = [None if value == _NULL_PARTITION else value for value in values]
        return {
            partition: self._folder_path(root, partition) for partition in partitions
        }

    def _unpublished_stages(self) -> list[str]:
        names = self._files.names(self.path)
        return [
            staging_dir
            for staging_dir in (
                f"{self.path}/{name}"
                for name in names
                if name.startswith(_STAGING_PREFIX)
            )
            if self._files.exists(f"{staging_dir}/{_READY_MARKER}")
            and not self._files.exists(f"{staging_dir}/{_PUBLISHED_MARKER}")
        ]


class DatePartitionedTable(PartitionedTable):
    """A table partitioned by `activity_date`."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        super().__init__(spark, path, schema, "day", "activity_date")


class RangePartitionedTable(PartitionedTable):
    """A table with one partition per `width` blocks, plus one for null block numbers."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        width: int,
        block_column: str = "block_number",
    ) -> None:
        super().__init__(
            spark, path, schema, "block_start", chunk_start(block_column, width)
        )
        self.width = width
        self.block_column = block_column

    def read_range(self, block_range: BlockRange = ALL_BLOCKS) -> DataFrame:
        """Read a block range. Partitions outside it are pruned before their files are listed."""
        return self.read(self._overlapping(block_range)).filter(
            block_range.covers(self.block_column)
        )

    def replace_range(
        self, df: DataFrame, block_range: BlockRange = ALL_BLOCKS
    ) -> None:
        """Delete the existing rows in `block_range` and insert `df`."""
        outside_range = f"NOT {block_range.covers(self.block_column)}"
        self.merge(
            df,
            self._overlapping(block_range),
            lambda target_df: target_df.filter(outside_range),
        )

    def replace_blocks(self, df: DataFrame, blocks_df: DataFrame) -> None:
        """Delete the existing rows for each `block_number` in `blocks_df` and insert `df`.

        If there is nothing to delete, such as when all blocks are new, `df` is appended without
        staging. Partitions that accumulate too many files this way are compacted.
        """
        column = self.block_column
        keys_df = blocks_df.selectExpr(f"block_number AS {column}").distinct()
        affected = self.folders_of(keys_df)
        existing_df = self.read(affected)
        needs_compaction = len(existing_df.inputFiles()) > _FILES_PER_PARTITION * len(
            affected
        )
        if affected and (
            needs_compaction
            or not lookup(existing_df, keys_df, [column], "left_semi").isEmpty()
        ):
            self.merge(
                df,
                affected,
                lambda target_df: lookup(target_df, keys_df, [column], "left_anti"),
            )
        else:
            self._finish_stages()
            self._write(self._by_folder(df), self.path, "append")

    def read_span(self, runs_df: DataFrame) -> DataFrame:
        """Read the rows from the lowest first_block to the highest last_block in `runs_df`."""
        if not self.folders():
            return self.read()
        bounds = runs_df.selectExpr(
            "min(first_block)", "max(greatest(first_block, last_block))"
        ).first()
        return (
            self.read([]) if bounds[0] is None else self.read_range(BlockRange(*bounds))
        )

    def replace_runs(
        self,
        df: DataFrame,
        runs_df: DataFrame,
        block_numbers_df: DataFrame | None = None,
    ) -> None:
        """Apply multiple loads at once, as if each run had called `replace_range` in run_id order.

        `runs_df` has run_id, first_block and last_block; rows of `df` from other runs are ignored.
        A row is written only if no later run covers its block, as that run would overwrite it.
        Pass the block numbers of `df` as `block_numbers_df` to avoid evaluating `df` twice.
        """
        block_number_expr = f"{self.block_column} AS block_number"
        block_numbers_df = (
            df if block_numbers_df is None else block_numbers_df
        ).selectExpr(block_number_expr)
        block_numbers_df = block_numbers_df.union(
            self.read_span(runs_df).selectExpr(block_number_expr)
        )
        with ScratchSpace(self.spark) as scratch:
            covered_df = scratch.keep(
                "covered", find_last_covering_run(block_numbers_df, runs_df)
            )
            candidates_df = lookup(
                df, runs_df.select("run_id"), ["run_id"], "left_semi"
            )
            latest_df = lookup(
                candidates_df,
                covered_df.withColumnRenamed("block_number", self.block_column),
                [self.block_column],
            ).filter("covering_run IS NULL OR covering_run <= run_id")
            self.replace_blocks(latest_df, covered_df)

    def _overlapping(self, block_range: BlockRange) -> list[PartitionValue]:
        if block_range.is_everything:
            return list(self.folders())
        starts = [
            int(partition) for partition in self.folders() if partition is not None
        ]
        return [
            str(start)
            for start in starts
            if block_range.overlaps(start, start + self.width - 1)
        ]
