"""Expressions for event log topics and for call trace paths and statuses."""

from __future__ import annotations

from chainloom.chain import TRANSFER_SIGNATURE
from chainloom.functions.json_text import parse_strict_json


def parse_topics(topics: str) -> str:
    """Parse a topics string into an array; null unless it is a valid JSON array."""
    return parse_strict_json(topics, "ARRAY<STRING>")


def has_transfer_prefix(topics: str) -> str:
    """Check whether `topics` starts with the Transfer signature. Supports Parquet pushdown."""
    return f"""startswith({topics}, '["{TRANSFER_SIGNATURE}"')"""


def decode_topic_address(topic: str) -> str:
    """Decode the lowercase address in a topic's low 20 bytes, at a fixed offset from its start."""
    return f"concat('0x', lower(substr({topic}, 27, 40)))"


def extract_address_suffix(topic: str) -> str:
    """Extract the address from the last 40 characters of a topic, preserving case."""
    return f"concat('0x', substr({topic}, -40))"


def parse_trace_address(trace_address: str) -> str:
    """Parse a trace's call tree path into an array; null unless it is a JSON array of integers."""
    path = parse_strict_json(trace_address, "ARRAY<BIGINT>")
    return f"IF(contains({trace_address}, 'null'), NULL, {path})"


def has_failed(error: str) -> str:
    """Check whether a trace reports an error; null and the empty string both mean success."""
    return f"coalesce({error} != '', false)"
