"""SQL functions that expose the expressions to analysts querying the views with `spark.sql`."""

from __future__ import annotations

from pyspark.sql import SparkSession

from chainloom.functions.events import (
    extract_address_suffix,
    decode_topic_address,
    parse_topics,
)
from chainloom.functions.quantities import to_decimal, to_long, to_whole_units
from chainloom.functions.times import block_time, utc_day
from chainloom.functions.words import hex_amount_to_text

SQL_FUNCTIONS = {
    "quantity_to_decimal(quantity STRING)": to_decimal("quantity"),
    "quantity_to_long(quantity STRING)": to_long("quantity"),
    "hex_amount_to_text(amount STRING)": hex_amount_to_text("amount"),
    "whole_units(amount DECIMAL(38, 0), decimals INT)": to_whole_units(
        "amount", "decimals"
    ),
    "topic_list(topics STRING)": parse_topics("topics"),
    "address_in_word(topic STRING)": decode_topic_address("topic"),
    "address_at_end(topic STRING)": extract_address_suffix("topic"),
    "block_time(epoch_seconds BIGINT)": block_time("epoch_seconds"),
    "utc_day(instant TIMESTAMP)": utc_day("instant"),
}


def register_sql_functions(spark: SparkSession) -> None:
    """Register the functions for this session. Spark inlines them, so no Python runs per row."""
    for signature, body in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")
