"""Read and write the block feed as newline-delimited JSON. File names sort in arrival order."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from chainloom.files import MissingInputError

_FILE_SPLIT = (
    "struct(_metadata.file_path AS file, _metadata.file_block_start AS offset)"
)


def list_feed_files(spark: SparkSession, path: str) -> DataFrame:
    """List each `file` at `path` and its `size` without opening it. Paths match `line_id`'s."""
    try:
        files = spark.read.format("binaryFile").load(path)
    except AnalysisException as error:
        raise MissingInputError(path) from error
    return files.selectExpr("_metadata.file_path AS file", "length AS size")


def read_feed_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read lines from the files at `path`, assigning a sortable `line_id` without a shuffle."""
    return number_lines(_read_text_lines(spark.read, path))


def stream_feed_files(
    spark: SparkSession, path: str, max_bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from files arriving at `path`. Apply `number_lines` to each micro-batch."""
    reader = spark.readStream
    if max_bytes_per_batch is not None:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return _read_text_lines(reader, path)


def _read_text_lines(
    reader: DataFrameReader | DataStreamReader, path: str | list[str]
) -> DataFrame:
    try:
        lines = reader.text(path)
    except AnalysisException as error:
        raise MissingInputError(path) from error
    return lines.selectExpr(f"{_FILE_SPLIT} AS line_id", "value AS line")


def number_lines(lines: DataFrame) -> DataFrame:
    """Add a read-order tiebreaker for lines that share a `line_id`, e.g. within a file split."""
    return lines.selectExpr(
        "struct(line_id AS source, monotonically_increasing_id() AS place) AS line_id",
        "line",
    )


def write_feed_files(lines: DataFrame, path: str, preserve_order: bool = True) -> None:
    """Append lines to the directory `path` as text files, sorted by `line_id` if `preserve_order`.

    Embedded line breaks are replaced with tabs, which JSON treats the same way in any position.
    """
    single_line_expr = r"regexp_replace(line, r'[\r\n]', chr(9))"
    output_lines = lines.orderBy("line_id") if preserve_order else lines
    output_lines.selectExpr(single_line_expr).write.mode("append").text(path)
