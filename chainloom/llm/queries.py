"""Queries that run each corpus operator on a full table with production settings.

The data directory contains `documents`, `labels`, `benchmark`, `pages` and `embeddings` as
`<name>.parquet`. The TOKENIZER_DIR environment variable sets the directory for tokenizer files.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.execution import new_temp_path
from chainloom.llm import (
    decontamination,
    packing,
    secret_scan,
    sharding,
    simhash,
    toxicity,
    warc,
)
from chainloom.llm.language_model import LanguageModel
from chainloom.llm.subwords import SubwordModel
from chainloom.llm.token_counts import UnigramVocabulary, count_tokens
from chainloom.llm.vector_search import VectorIndex

SEQUENCE_TOKENS = 2048
SHARDS = 8

# DuckDB SQL equivalent of `top_inner_products`.
TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS steps
    FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.steps, v.steps)::BIGINT AS score
    FROM vectors q JOIN vectors v ON len(q.steps) = len(v.steps) AND q.vec_id != v.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 5
"""


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def get_tokenizer_path(filename: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def held_out(num_folds: int) -> Column:
    """Return whether `doc_id` hashes to the holdout fold, which is excluded from training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == 2


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five other vectors by inner product for every 50th vector.

    Vector components are quantized in steps of 1/256.
    """
    fixed_point_expr = (
        "IF(abs(double(x)) < double('Infinity'), floor(256 * double(x)), NULL)"
    )
    vectors = read_table(spark, data_dir, "embeddings").selectExpr(
        "vec_id", f"transform(embedding, x -> {fixed_point_expr}) AS embedding"
    )
    index = VectorIndex.build(vectors, new_temp_path(spark, "vector-index"))
    return index.search(vectors.filter("vec_id % 50 = 0"), k=5)


def checksummed_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents into pieces that fit in a sequence and add an `ids_crc32` checksum."""
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json")
    pieces = packing.tokenize_into_pieces(
        docs, tokenizer_path, SEQUENCE_TOKENS, end_id=0, by_word=True
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document piece a position in a sequence of at most 2,048 tokens."""
    pieces = checksummed_pieces(read_table(spark, data_dir, "documents"))
    return packing.pack(pieces.drop("ids"), SEQUENCE_TOKENS)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate component."""
    components = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return components.withColumn(
        "fingerprint", F.expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> SubwordModel:
    """Train a toxicity model on the labeled documents, excluding the 25% holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out(4))
    return toxicity.train_toxicity_model(
        read_table(spark, data_dir, "documents"), labels
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained on 75% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    score = toxicity.toxicity_score(docs, toxicity_model(spark, data_dir))
    scored_docs = docs.select(
        "doc_id", held_out(4).alias("held_out"), score.alias("score")
    )
    return scored_docs.withColumn(
        "predicted", (scored_docs["score"] >= toxicity.THRESHOLD).cast("int")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents containing a copy or paraphrase of a benchmark item, with the matched item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives with deduplicated payloads and read them back."""
    archive_dir = new_temp_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return warc.read_archives(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model fit on 6/7 of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    model_dir = new_temp_path(spark, "language-model")
    _, scores = LanguageModel.train_and_score(docs, ~held_out(7), model_dir)
    return scores.selectExpr(
        "doc_id", "NOT training AS held_out", "* EXCEPT (doc_id, training)"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret matches, with counts and a digest of generic-rule matches.

    `spans` lists the full matches, and `secret_spans` lists the secret's span within each match.
    """
    generic_rules = secret_scan.GENERIC_RULES

    def format_spans_sql(spans_expr: str, start_field: str = "start") -> str:
        return f"array_join(transform({spans_expr}, s -> concat_ws(':', s.kind, s.{start_field}, s.end)), ',')"

    return secret_scan.find_secrets(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, s -> s.rule = {rule_index}))) AS n_{rule.kind}"
            for rule_index, rule in enumerate(generic_rules)
        ),
        f"sha2({format_spans_sql(f'filter(spans, s -> s.rule < {len(generic_rules)})')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
        f"{format_spans_sql('spans', 'secret_start')} AS secret_spans",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with eight shards, and its shard after adding a ninth."""
    records = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 1L AS size",
        "crc32(binary(coalesce(text, ''))) AS text_crc32",
        "'key' AS law",
    )
    sharded_records = sharding.assign_shards(
        records, sharding.equal_shard_weights(SHARDS)
    )
    rebalanced_shard = sharding.shard_for_key(
        sharded_records["doc_id"], sharding.equal_shard_weights(SHARDS + 1)
    )
    return sharded_records.withColumn("grown_shard", rebalanced_shard)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens in each document's best-scoring segmentation under a 32,000-piece vocabulary."""
    vocabulary = UnigramVocabulary.from_sentencepiece(
        get_tokenizer_path("piece_bpe_32k.model")
    )
    token_counts = count_tokens(read_table(spark, data_dir, "documents"), vocabulary)
    return token_counts.select("doc_id", "n_tokens")
