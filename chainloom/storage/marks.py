"""Control table of high-water marks that track where each job resumes."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from chainloom.chain import CHUNK_BLOCKS, INITIAL_MARK
from chainloom.execution import run_concurrently
from chainloom.files import HadoopFileSystem, read_parquet
from chainloom.operators.ordering import top_n_per_group
from chainloom.storage.snapshots import SnapshotTable

_SCHEMA = "job_name STRING, last_block BIGINT, updated_at TIMESTAMP_NTZ, run_id BIGINT"


@dataclass(frozen=True)
class HighWaterMark:
    """The last block that a job has stored, and the run that stored it."""

    job_name: str
    last_block: int = INITIAL_MARK
    run_id: int = 0

    def advanced_to(self, last_block: int) -> HighWaterMark:
        """Return a high-water mark at `last_block` with the next run ID."""
        return HighWaterMark(self.job_name, last_block, self.run_id + 1)


@dataclass(frozen=True)
class HighWaterMarkStore:
    """Stores each job's high-water mark in a separate directory so jobs can run concurrently."""

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        folders = HadoopFileSystem(self.spark, self.path).names(self.path)
        paths = [
            path for name in folders for path in self._in_folder(name).current_paths()
        ]
        return read_parquet(self.spark, _SCHEMA, paths)

    def get(self, job_name: str) -> HighWaterMark:
        row = self._row(job_name)
        return (
            HighWaterMark(job_name, row.last_block, row.run_id)
            if row
            else HighWaterMark(job_name)
        )

    def set(self, mark: HighWaterMark) -> None:
        """Upsert a job's high-water mark. Call this only after all rows up to it are stored."""
        self._store(mark)

    def stamp(self, job_name: str) -> str:
        """Return a version token that is stable until the job's mark is next set and never reused.

        The token uses the mark's timestamp. If there is none, the current mark is written first.
        """
        row = self._row(job_name)
        if row is None or row.updated_at is None:
            self._store(self.get(job_name))
            return self.stamp(job_name)
        return f"{job_name}-{row.updated_at:%Y%m%dT%H%M%S%f}"

    def record_runs(self, runs: DataFrame) -> None:
        """Merge in a run log, keeping each job's latest report even if it lowers the mark.

        A run that stopped before reporting has a null `updated_at` and does not move the mark.
        """
        reports = runs.selectExpr(
            "job_name",
            f"IF(updated_at IS NULL, {INITIAL_MARK}, last_block) AS last_block",
            "updated_at",
            "run_id",
        ).unionByName(self.read())
        latest_first = "updated_at DESC NULLS LAST, run_id DESC"
        latest_reports = top_n_per_group(
            reports, ["job_name"], latest_first, count=1, rank="recency"
        )

        def write_mark(report: Row) -> None:
            df = self.spark.sql(
                "SELECT ?, ?, CAST(? AS TIMESTAMP_NTZ), ?", args=list(report)
            )
            self._of_job(report.job_name).write(df.toDF(*reports.columns))

        formatted_reports = latest_reports.selectExpr(
            "job_name", "last_block", "string(updated_at)", "run_id"
        )
        run_concurrently(self.spark, write_mark, formatted_reports.collect())

    def next_ranges(self, size: int = CHUNK_BLOCKS) -> DataFrame:
        """Return each job's high-water mark and the block range for its next run."""
        return self.read().selectExpr(
            "job_name",
            "last_block",
            "updated_at",
            "last_block + 1 AS next_start",
            f"last_block + {size} AS next_end",
        )

    def _store(self, mark: HighWaterMark) -> None:
        df = self.spark.sql(
            "SELECT :job_name AS job_name, :last_block AS last_block, :run_id AS run_id, "
            "convert_timezone('UTC', localtimestamp()) AS updated_at",
            args=vars(mark),
        )
        self._of_job(mark.job_name).write(df)

    def _row(self, job_name: str) -> Row | None:
        table = self._of_job(job_name)
        return table.read().first() if table.version() else None

    def _of_job(self, job_name: str) -> SnapshotTable:
        """Return the job's table. Names are hashed: they may be path-unsafe or differ only in case."""
        return self._in_folder(
            f"job-{hashlib.sha256(job_name.encode()).hexdigest()[:32]}"
        )

    def _in_folder(self, name: str) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.path}/{name}", _SCHEMA)
