"""Test secret scanning against a Python regex reference implementation. All credentials are fake."""

from __future__ import annotations

import hashlib
import re
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chainloom.llm import frames, queries, secret_scan, trigrams
from chainloom.llm.secret_scan import MARKER, Rule
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_documents,
    read_rows,
    write_documents,
)
from tests.support import sort_rows, collect_rows

GENERIC_SECRET_PATTERNS = [
    (
        r"(?ai)(password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)",
        2,
        8,
    ),
    (r"AKIA[A-Z0-9]+", 0, 16),
    (r"[0-9a-f]+", 0, 32),
]
SAMPLE_SECRETS = {
    "private_key": f"-----BEGIN PRIVATE KEY-----\n{'Q' * 64}\nQQ==\n-----END PRIVATE KEY-----",
    "github_token": "ghp_" + "Z" * 36,
    "slack_token": "xoxb-" + "Z" * 12,
    "stripe_key": "sk_live_" + "Z" * 16,
    "google_key": "AIza" + "Z" * 35,
    "web_token": f"eyJ{'Z' * 9}.eyJ{'Z' * 9}.{'Z' * 9}",
    "bearer_token": "Bearer " + "Z" * 20,
    "url_password": "db://user:made-up@host",
}


def reference_row(doc_id, text):
    rules = GENERIC_SECRET_PATTERNS + [
        (f"(?a){rule.pattern}", rule.group, 1) for rule in secret_scan.FORMAT_RULES
    ]
    spans = sorted(
        (match.start(), rule_index, match.end(), match.start(group))
        for rule_index, (pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    labeled_spans = [
        (rule_index, f"{secret_scan.RULES[rule_index].kind}:{start}:{end}")
        for start, rule_index, end, _ in spans
    ]
    secret_spans = ",".join(
        f"{secret_scan.RULES[rule_index].kind}:{start}:{end}"
        for _, rule_index, end, start in spans
    )
    generic_spans = ",".join(
        span for rule_index, span in labeled_spans if rule_index < 3
    )
    counts = [
        sum(rule_index == generic_index for rule_index, _ in labeled_spans)
        for generic_index in range(3)
    ]
    all_spans = ",".join(span for _, span in labeled_spans)
    return (
        doc_id,
        *counts,
        hashlib.sha256(generic_spans.encode()).hexdigest(),
        all_spans,
        secret_spans,
    )


def test_reports_full_match_spans_and_secret_spans(spark, tmp_path):
    data_dir = write_documents(tmp_path, [(1, f'é token = "{"ab" * 16}"')])
    actual = collect_rows(
        queries.secret_findings(spark, data_dir), "spans", "secret_spans"
    )
    assert actual == [("assign:2:43,hex:11:43", "assign:11:43,hex:11:43")]


def test_query_matches_reference_full_scan(spark, sample_dir, tmp_path):
    rng = Random(1)
    fragments = [
        "token",
        "PassWD",
        "api_key",
        "ApiKey",
        "secret",
        "toKen",
        "ſecret",
        "İ",
        "🙂",
        "\n",
    ]
    fragments += [
        "=",
        ":",
        " = ",
        '"',
        "'",
        " ",
        "AKIA",
        "AKIAXXXXXXXX",
        "12345678",
        "abcdef01" * 2,
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(600)]
    texts += [
        "token=secret = 123456789",
        "é token=12345678;" * 5000,
        *SAMPLE_SECRETS.values(),
    ]
    rows = [
        *read_rows(sample_dir, "documents", "doc_id", "text"),
        *make_edge_case_documents(5000),
    ]
    rows += [
        *enumerate(texts, -700),
        (None, "AKIA" + "X" * 12),
        (0, "secret:" + "x" * 8),
    ]
    expected = [reference_row(*row) for row in rows]
    assert all(
        any(f"{rule.kind}:" in row[-1] for row in expected)
        for rule in secret_scan.RULES
    )
    findings = queries.secret_findings(spark, write_documents(tmp_path, rows))
    assert collect_rows(findings) == sort_rows(expected)
    assert not re.search(
        "Python|Pandas|Arrow", findings._jdf.queryExecution().toString()
    )


def test_redaction_merges_overlapping_spans_and_preserves_clean_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    redaction_cases = {
        f'é🙂 token = "x{"ab" * 20}y" and AKIA{"X" * 16}.': f'é🙂 token = "{MARKER}" and {MARKER}.',
        f"{SAMPLE_SECRETS['private_key']} é db://u:made-up@h": f"{MARKER} é db://u:{MARKER}@h",
    }
    docs = create_documents_df(
        spark, [*enumerate(redaction_cases), *make_edge_case_documents()]
    ).selectExpr("*", "-1L AS n_chars")
    redacted = secret_scan.redact_secrets(docs)
    expected = [(n, text, len(text)) for n, text in enumerate(redaction_cases.values())]
    expected += [(*row, -1) for row in make_edge_case_documents()]
    assert redacted.dtypes == docs.dtypes
    assert collect_rows(redacted, "doc_id", "text", "n_chars") == sort_rows(expected)


def test_persisted_index_supports_new_rules_and_limits_scan_to_candidates(
    spark, tmp_path
):
    rows = [(n, "." * n + "PIN-1234") for n in range(250, 260)] + [(1, "pin 1234")]
    indexed_docs = create_documents_df(spark, rows[1:])
    index = frames.write_and_reload(
        trigrams.build_trigram_index(indexed_docs), str(tmp_path / "index")
    )
    rules = [Rule("pin", r"PIN-(\d+)", group=1), Rule("digits", r"\d{4}")]
    findings = secret_scan.find_secrets(create_documents_df(spark, rows), rules, index)
    expected_kinds = {n: ["pin", "digits"] for n in range(251, 260)} | dict.fromkeys(
        [1, 250], ["digits"]
    )
    assert dict(collect_rows(findings, "doc_id", "spans.kind")) == expected_kinds


def matches_query(query, text):
    matches = (
        part in text if isinstance(part, str) else matches_query(part, text)
        for part in query.parts
    )
    return all(matches) if query.operator == "&" else any(matches)


REGEX_STRATEGY = st.recursive(
    st.sampled_from(["a", "bc", "Abc", "[ab]", "[^a]", ".", r"\d", "[a-c]", "é"]),
    lambda inner: st.builds("{}{}".format, inner, inner)
    | st.builds("(?:{}|{})".format, inner, inner)
    | st.builds(
        "({}){}".format, inner, st.sampled_from(["?", "*", "+", "{2}", "{1,3}", "{5}"])
    ),
    max_leaves=8,
)


@settings(deadline=None, database=None, max_examples=300)
@given(st.data(), REGEX_STRATEGY)
def test_trigram_query_has_no_false_negatives(data, pattern):
    match = data.draw(st.from_regex(pattern, fullmatch=True, alphabet="abcABC1é"))
    assert matches_query(trigrams.regex_to_query(pattern), match.lower())


def test_trigram_queries_prune_texts_and_only_hex_rule_needs_full_scan():
    query = trigrams.regex_to_query("(?i)api_?key|gh[po]_x+")
    assert matches_query(query, "apikey") and matches_query(query, "gho_x")
    assert not matches_query(query, "api key") and not matches_query(query, "ghs_x")
    queries_by_kind = {
        rule.kind: trigrams.regex_to_query(rule.pattern) for rule in secret_scan.RULES
    }
    assert [
        kind for kind in queries_by_kind if queries_by_kind[kind] == trigrams.MATCH_ALL
    ] == ["hex"]


def test_empty_input_returns_no_rows_and_rule_matching_empty_string_is_rejected(spark):
    assert secret_scan.find_secrets(create_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="empty text"):
        Rule("anything", "x*")
