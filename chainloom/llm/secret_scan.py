"""Finding and blanking credentials in texts, with SQL expressions alone.

A trigram index names the documents in which a rule can match, and the rule's pattern is run only
on those. A rule without mandatory trigrams is run on every document.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.functions.sql import let, text_literal
from chainloom.llm import trigrams
from chainloom.llm.frames import broadcast_if_small, kept

MARKER = "[SECRET]"


@dataclass(frozen=True)
class Rule:
    """A kind of secret, found by the leftmost matches of `pattern` that don't overlap.

    The secret is the match's `group`, which must end where the match ends. A match whose secret is
    shorter than `min_length` characters is dropped.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    def __post_init__(self) -> None:
        if re.fullmatch(self.pattern, ""):
            raise ValueError(f"the pattern of {self.kind} matches the empty text")


GENERIC_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)

# The published formats of common credentials.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:\s*[A-Za-z0-9+/=]{16,})*+"
        r"(?:\s*[A-Za-z0-9+/=]*\s*-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    Rule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe_key", r"[sr]k_live_[A-Za-z0-9]{16,}"),
    Rule("google_key", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("bearer_token", r"Bearer ([A-Za-z0-9._~+/=-]{20,})", group=1),
    Rule("url_password", r"://[^\s:/@]+:([^\s/@]+)(?=@)", group=1),
)

RULES = GENERIC_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Each row's `doc_id` and `spans`, an array of (start, rule, end, kind, secret_start).

    A span is a whole match, with any name before the secret, which runs from `secret_start` to its
    end. Spans count code points from 0 and exclude their end. They are sorted by start, and ties by
    `rule`, the place in `rules`; those of different rules may overlap. Null and empty texts have
    none. Every row gets its own spans, also where ids are null or rows repeat.

    `index` is a stored `trigram_index` of `docs`; without one, the needed postings are built.
    """
    return _with_spans(docs, rules, index, "length").select("doc.doc_id", "spans")


def redact_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """All rows and columns, with one `MARKER` for each secret or run of overlapping secrets.

    What a match holds before its secret, such as `token = `, stays. A row without secrets is
    unchanged, even if its text is null. In the others `n_chars`, if there is such a column, becomes
    the new length.
    """
    covered = _prefix_scan("transform(spans, span -> span.end)", "greatest({}, {})")
    since = "coalesce(get(covered, place - 1), 0)"
    piece = (
        f"IF(span.start < {since}, '', CAST(substring(content, {since} + 1, span.start - {since}) "
        f"AS STRING) || {text_literal(MARKER)})"
    )
    redacted = (
        f"array_join(transform(spans, (span, place) -> {piece}), '') "
        "|| CAST(substring(content, array_max(covered) + 1) AS STRING)"
    )
    text = let("content", "CAST(doc.text AS BINARY)", let("covered", covered, redacted))
    secrets = (
        "transform(spans, span -> struct(span.secret_start AS start, span.end AS end))"
    )
    scanned = _with_spans(docs, rules, index, "octet_length")
    scanned = scanned.selectExpr("doc", f"sort_array({secrets}) AS spans")
    scanned = scanned.selectExpr(
        "doc", f"IF(size(spans) > 0, {text}, NULL) AS redacted"
    )
    changed = {"text": scanned["redacted"], "n_chars": F.length(scanned["redacted"])}
    return scanned.select(
        *(
            (
                F.coalesce(changed[name].cast(kind), scanned["doc"][name]).alias(name)
                if name in changed
                else scanned["doc"][name].alias(name)
            )
            for name, kind in docs.dtypes
        )
    )


def _with_spans(
    docs: DataFrame, rules: Sequence[Rule], index: DataFrame | None, measure: str
) -> DataFrame:
    """Each row as the struct `doc`, with its `spans` in the unit of the function `measure`."""
    queries = {rule: trigrams.regex_to_query(rule.pattern) for rule in rules}
    indexed = [rule for rule in rules if queries[rule] != trigrams.MATCH_ALL]
    rows = docs.select(
        F.struct("*").alias("doc"),
        trigrams.posting_block(docs["doc_id"]).alias("block"),
        trigrams.posting_bitmask(docs["doc_id"]).alias("bit"),
    )
    if indexed:
        index = trigrams.build_trigram_index(docs) if index is None else index
        found = kept(
            trigrams.find_candidates(index, [queries[rule] for rule in indexed]),
            "candidates",
        )
        rows = rows.join(broadcast_if_small(found), "block", "left")
    gates = {rule: f"bitmaps[{place}] & bit != 0" for place, rule in enumerate(indexed)}
    lists = ", ".join(
        f"IF({gates.get(rule, 'true')}, {_build_spans_expr(rule, place, measure)}, array())"
        for place, rule in enumerate(rules)
    )
    spans = let(
        "body",
        "coalesce(make_valid_utf8(doc.text), '')",
        f"sort_array(concat({lists}))",
    )
    return rows.selectExpr("doc", f"{spans} AS spans")


def _build_spans_expr(rule: Rule, place: int, measure: str) -> str:
    """A match ends where the matches up to it and the gaps before them, laid end to end, do."""
    pattern = text_literal(rule.pattern)
    steps = let(
        "gaps",
        f"split(body, {pattern}, -1)",
        f"transform(matches, (whole, n) -> {measure}(gaps[n]) + {measure}(whole))",
    )
    span = (
        f"struct(stop - {measure}(hit.whole) AS start, {place} AS rule, stop AS end, "
        f"{text_literal(rule.kind)} AS kind, stop - {measure}(hit.secret) AS secret_start)"
    )
    secrets = (
        f"regexp_extract_all(body, {pattern}, {rule.group})"
        if rule.group
        else "matches"
    )
    hits = f"zip_with(matches, {secrets}, (a, b) -> struct(a AS whole, b AS secret))"
    spans = (
        f"zip_with({hits}, {_prefix_scan(steps, '{} + {}')}, "
        f"(hit, stop) -> IF(length(hit.secret) >= {rule.min_length}, {span}, NULL))"
    )
    found = (
        f"IF(size(matches) = 0, array(), filter({spans}, found -> found IS NOT NULL))"
    )
    return let("matches", f"regexp_extract_all(body, {pattern}, 0)", found)


def _prefix_scan(values: str, combine: str) -> str:
    """Running sums or maxima of non-negative integers, by doubling, in n log n steps."""
    step = combine.format("own", "coalesce(get(so_far, at - shiftleft(1, pass)), 0)")
    passes = "sequence(0, CAST(log2(size(listed) + 1) AS INT))"
    doubled = f"(so_far, pass) -> transform(so_far, (own, at) -> {step})"
    return let("listed", values, f"aggregate({passes}, listed, {doubled})")
