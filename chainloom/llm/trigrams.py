"""Inverted trigram index for finding candidate documents for a regular expression.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). The index is built and
queried using only SQL expressions. It is case-insensitive and queries use only ASCII trigrams,
so the candidates are always a superset of the matching documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainloom.functions.sql import aliased_columns, text_literal

_MAX_EXACT_STRINGS = 16
_CHUNK_BYTES = 256


@dataclass(frozen=True)
class TrigramQuery:
    """A boolean query that combines trigrams and subqueries with AND (`&`) or OR (`|`)."""

    operator: str
    parts: frozenset[TrigramQuery | str]

    def trigrams(self) -> set[str]:
        nested = (
            {part} if isinstance(part, str) else part.trigrams() for part in self.parts
        )
        return set().union(*nested)

    def bitmap(self) -> str:
        """Return SQL that evaluates this query over the bitmaps in the `postings` map."""
        terms = sorted(
            (
                f"coalesce(postings[{text_literal(part)}], 0L)"
                if isinstance(part, str)
                else part.bitmap()
            )
            for part in self.parts
        )
        return f"({f' {self.operator} '.join(terms) or '-1L'})"


MATCH_ALL = TrigramQuery("&", frozenset())


def _and_queries(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    parts = (query.parts if query.operator == "&" else {query} for query in queries)
    return TrigramQuery("&", frozenset().union(*parts))


def _or_queries(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    operands = frozenset(queries)
    if MATCH_ALL in operands:
        return MATCH_ALL
    return next(iter(operands)) if len(operands) == 1 else TrigramQuery("|", operands)


def _strings_to_query(strings: Iterable[str]) -> TrigramQuery:
    return _or_queries(
        TrigramQuery(
            "&", frozenset(text[start : start + 3] for start in range(len(text) - 2))
        )
        for text in strings
    )


@dataclass(frozen=True)
class _MatchInfo:
    """A subpattern's exact matches (if known), prefixes, suffixes and trigram query."""

    spellings: set[str] | None
    heads: set[str]
    tails: set[str]
    query: TrigramQuery


_UNKNOWN_MATCH = _MatchInfo(None, {""}, {""}, MATCH_ALL)


def _exact_match_info(strings: set[str]) -> _MatchInfo:
    prefixes = {text[:2] for text in strings}
    suffixes = {text[-2:] for text in strings}
    exact_strings = strings if len(strings) <= _MAX_EXACT_STRINGS else None
    return _MatchInfo(exact_strings, prefixes, suffixes, _strings_to_query(strings))


def _joined(prefixes: set[str], suffixes: set[str]) -> set[str]:
    return {prefix + suffix for prefix in prefixes for suffix in suffixes}


def _concat_matches(left: _MatchInfo, right: _MatchInfo) -> _MatchInfo:
    if left.spellings and right.spellings:
        return _exact_match_info(_joined(left.spellings, right.spellings))
    prefixes = _joined(left.spellings, right.heads) if left.spellings else left.heads
    suffixes = _joined(left.tails, right.spellings) if right.spellings else right.tails
    boundary_query = _strings_to_query(_joined(left.tails, right.heads))
    query = _and_queries([left.query, boundary_query, right.query])
    return _MatchInfo(
        None, {s[:2] for s in prefixes}, {s[-2:] for s in suffixes}, query
    )


def _union_matches(left: _MatchInfo, right: _MatchInfo) -> _MatchInfo:
    if left.spellings and right.spellings:
        return _exact_match_info(left.spellings | right.spellings)
    query = _or_queries([left.query, right.query])
    return _MatchInfo(None, left.heads | right.heads, left.tails | right.tails, query)


def _analyze_sequence(nodes: Iterable[tuple]) -> _MatchInfo:
    return reduce(
        _concat_matches,
        (_analyze_node(*node) for node in nodes),
        _exact_match_info({""}),
    )


def _analyze_node(opcode: object, value: object) -> _MatchInfo:
    match str(opcode), value:
        case "LITERAL", code if code < 128:
            return _exact_match_info({chr(code).lower()})
        case "RANGE", (low, high) if high < 128:
            return _exact_match_info(
                {chr(code).lower() for code in range(low, high + 1)}
            )
        case "IN", members:
            info = reduce(
                _union_matches, (_analyze_node(*member) for member in members)
            )
            return (
                info if info.spellings and len(info.spellings) <= 8 else _UNKNOWN_MATCH
            )
        case "BRANCH", (_, branches):
            return reduce(_union_matches, map(_analyze_sequence, branches))
        case "SUBPATTERN", (*_, nodes):
            return _analyze_sequence(nodes)
        case "AT" | "ASSERT" | "ASSERT_NOT", _:
            return _exact_match_info({""})
        case "MAX_REPEAT" | "MIN_REPEAT", (0, 1, nodes):
            return _union_matches(_analyze_sequence(nodes), _exact_match_info({""}))
        case "MAX_REPEAT" | "MIN_REPEAT", (min_count, max_count, nodes) if (
            min_count > 0
        ):
            repeated = reduce(
                _concat_matches, [_analyze_sequence(nodes)] * min(min_count, 3)
            )
            return (
                repeated
                if min_count == max_count <= 3
                else replace(repeated, spellings=None)
            )
    return _UNKNOWN_MATCH


def regex_to_query(pattern: str) -> TrigramQuery:
    """Return a query that every matching text satisfies, or `MATCH_ALL` if no trigram is required.

    The pattern is parsed with Python's regex parser, so it must mean the same in Python and Java.
    """
    return _analyze_sequence(regex_parser.parse(pattern)).query


def posting_block(doc_id: Column) -> Column:
    """Return the document's posting block. Each block covers 64 ids; a null id is treated as 0."""
    return F.shiftright(F.coalesce(doc_id.cast("bigint"), F.lit(0)), 6)


def posting_bitmask(doc_id: Column) -> Column:
    bit_position = (
        F.coalesce(doc_id.cast("bigint"), F.lit(0)).bitwiseAND(63).cast("int")
    )
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_position)


def build_trigram_index(docs: DataFrame) -> DataFrame:
    """Build a document `bitmap` for each byte `trigram` and `block` of ids.

    Write the index to a table to reuse it for any pattern. When queried directly, the plan filters
    on the query's trigrams before the shuffle. Splitting postings into blocks avoids skew from
    frequent trigrams.
    """
    starts_sql = f"sequence(1, greatest(length(content), 1), {_CHUNK_BYTES})"
    chunks_sql = f"transform({starts_sql}, start -> substring(content, start, {_CHUNK_BYTES + 2}))"
    return (
        docs.select(
            posting_block(docs["doc_id"]).alias("block"),
            posting_bitmask(docs["doc_id"]).alias("bit"),
            F.lower(F.make_valid_utf8(docs["text"])).cast("binary").alias("content"),
        )
        .selectExpr("block", "bit", f"explode({chunks_sql}) AS chunk")
        .filter("length(chunk) >= 3")
        .selectExpr("*", "explode(sequence(1, length(chunk) - 2)) AS start")
        .groupBy(
            *aliased_columns(trigram="CAST(substring(chunk, start, 3) AS STRING)"),
            "block",
        )
        .agg(*aliased_columns(bitmap="bit_or(bit)"))
    )


def find_candidates(index: DataFrame, queries: Sequence[TrigramQuery]) -> DataFrame:
    """Return each `block` that contains candidates, with one entry in `bitmaps` per query."""
    query_trigrams = sorted(set().union(*(query.trigrams() for query in queries)))
    return (
        index.filter(f"trigram IN ({', '.join(map(text_literal, query_trigrams))})")
        .groupBy("block")
        .agg(
            *aliased_columns(
                postings="map_from_entries(collect_list(struct(trigram, bitmap)))"
            )
        )
        .selectExpr(
            "block",
            f"array({', '.join(query.bitmap() for query in queries)}) AS bitmaps",
        )
        .filter("exists(bitmaps, bitmap -> bitmap != 0)")
    )
