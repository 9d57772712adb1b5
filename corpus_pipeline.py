"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`. `docs` is the previous stage's output, and `sf_dir` is the
directory containing the `documents`, `labels` and `benchmark` tables. Every stage but the last
preserves its input columns. Null text is treated as empty, and empty input yields empty output.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chainloom.execution import new_temp_path
from chainloom.llm import (
    decontamination,
    packing,
    queries,
    secret_scan,
    simhash,
    toxicity,
)
from chainloom.llm.frames import load_or_compute, write_and_reload
from chainloom.session import build_session

log = logging.getLogger("chainloom.corpus")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored 0.3 or higher by a toxicity model trained on the `labels` table."""
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest ID in each cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a copy or paraphrase of a benchmark passage."""
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a redaction marker without dropping any rows."""
    return secret_scan.redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into token ID chunks, positioned in sequences of at most 2,048 tokens."""
    return packing.pack(queries.checksummed_pieces(docs), queries.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared temp directory."""
    return run_in_work_dir(spark, sf_dir, new_temp_path(spark, "pipeline"))


def run_in_work_dir(spark: SparkSession, sf_dir: str, work_dir: str) -> DataFrame:
    """Like `run`, but checkpoint results in `work_dir` and skip stages already completed there.

    A work directory is only valid for one version of the input. Use a new one if the input changes.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = load_or_compute(
            spark, f"{work_dir}/{name}", partial(stage, spark, docs, sf_dir)
        )
        if log.isEnabledFor(logging.INFO):
            log.info("%d rows after %s", docs.count(), name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Turn a folder's documents into a table with one row per training sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("--data", required=True, help="folder of input tables")
    parser.add_argument(
        "--output", required=True, help="new folder for the sequences as Parquet"
    )
    parser.add_argument(
        "--work", help="folder for the stages' results; name it again to resume"
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    packed_df = (
        run_in_work_dir(spark, args.data, args.work)
        if args.work
        else run(spark, args.data)
    )
    sequences_df = write_and_reload(packing.assemble_sequences(packed_df), args.output)
    log.info("%d sequences in %s", sequences_df.count(), args.output)


if __name__ == "__main__":
    main()
