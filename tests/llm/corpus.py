"""Small synthetic test corpora, including edge-case rows that every operator must handle."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate, product
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

Document = tuple[int | None, str | None]

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé ri sü ta ve wi xo yu za".split()
WORDS = [
    "".join(parts) for size in (1, 2, 3) for parts in product(_SYLLABLES, repeat=size)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(1, len(WORDS) + 1)))

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = "key row doc at block bit spans score count fingerprint label group keep_one a.b".split()


def generate_text(rng: Random, num_words: int) -> str:
    return " ".join(rng.choices(WORDS, cum_weights=_ZIPF_CUM_WEIGHTS, k=num_words))


def make_edge_case_documents(first_id: int = 1000) -> list[Document]:
    """Return null, empty, blank, very long and non-Latin texts, duplicate rows and ids, and a null id."""
    rng = Random(first_id)
    texts = [
        *(None, "", " \t\r\n\v\f", "x", "Two WORDS", "\x00 nul", "z" * 5000),
        "Ünï cöde é İSTANBUL ΟΔΟΣ 日本語のテキスト 🙂🙂 it's 1234!?",
        generate_text(rng, 40_000),
    ]
    duplicate_row = (first_id - 1, generate_text(rng, 30))
    same_id_rows = [(first_id - 2, generate_text(rng, 30)) for _ in range(2)]
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        *same_id_rows,
        (None, generate_text(rng, 30)),
    ]


def create_documents_df(spark: SparkSession, rows: Sequence[Document]) -> DataFrame:
    """Create a multi-partition documents DataFrame with extra columns to test name collisions."""
    docs = create_df(spark, "doc_id BIGINT, text STRING", rows).coalesce(3)
    return docs.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def write_table(
    data_dir: Path, name: str, columns: dict[str, pa.DataType], rows: Sequence
) -> str:
    table = pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )
    pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def write_documents(data_dir: Path, rows: Sequence[Document]) -> str:
    return write_table(
        data_dir, "documents", {"doc_id": pa.int64(), "text": pa.string()}, rows
    )


def read_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))
