"""File index that lets scheduled jobs skip feed files with no blocks after their watermark."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame

from chainloom.functions.sql import aliased_columns
from chainloom.sources.feed import block_number_upper_bound_sql
from chainloom.sources.feed_files import list_feed_files, read_feed_files
from chainloom.storage.lake import Lake
from chainloom.storage.loads import generate_load_name


def read_lines_after_watermark(lake: Lake, feed_dir: str, job_name: str) -> DataFrame:
    """Read lines from the files in `feed_dir` that may contain blocks after the job's watermark.

    Each file's highest block number is indexed in the lake when the file is first seen or its
    size changes.
    """
    files_df = list_feed_files(lake.spark, feed_dir)
    file_index = lake.feed_files
    unindexed_df = files_df.join(file_index.read(), ["file", "size"], "left_anti")
    if unindexed_paths := _collect_paths(unindexed_df):
        lines = read_feed_files(lake.spark, unindexed_paths).groupBy(
            "line_id.source.file"
        )
        max_blocks_df = lines.agg(
            *aliased_columns(highest=f"max({block_number_upper_bound_sql('line')})")
        )
        file_index.write(
            generate_load_name("files"),
            unindexed_df.join(max_blocks_df, "file", "left"),
        )
    watermark = lake.marks.get(job_name).last_block
    pending_paths = _collect_paths(
        files_df.join(
            file_index.read().filter(f"highest > {watermark}"), ["file", "size"], "semi"
        )
    )
    lines = read_feed_files(lake.spark, pending_paths or feed_dir)
    return lines if pending_paths else lines.filter("false")


def _collect_paths(files_df: DataFrame) -> list[str]:
    return [unquote(row.file) for row in files_df.select("file").collect()]
