"""Tests for reading the feed from newline-delimited JSON files. Malformed lines are synthetic."""

from __future__ import annotations

from random import Random

from chainloom.chain import BlockRange
from chainloom.sources.feed import (
    flatten_messages,
    parse_messages_in_range,
    parse_messages,
    find_rejected_lines,
)
from chainloom.sources.feed_files import read_feed_files
from chainloom.sources.schemas import LOGS
from tests.support import feed, create_df, collect_rows, settings


def test_line_order_is_preserved_across_files_and_splits(spark, tmp_path):
    lines = [f"line {n}" for n in range(900)]
    for name, file_lines in {
        "a": lines[:10],
        "b": lines[10:800],
        "c": lines[800:],
    }.items():
        (tmp_path / f"{name}.ndjson").write_text("\n".join(file_lines))
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "999",
        "spark.sql.files.openCostInBytes": "1",
    }
    with settings(spark, small_split_conf):
        rows = read_feed_files(spark, str(tmp_path)).orderBy("line_id").collect()
    assert [row.line for row in rows] == lines


def test_each_line_is_either_parsed_or_rejected(spark):
    expected = {
        **{
            "{}": 1,
            " [{}, {}] ": 2,
            '[1, null, "{}", [{}], {}]': 1,
            '{"a": 1, "a": 2}': 1,
        },
        **{
            '{"header": 5, "logs": {"a": []}}': 1,
            '[{"header": {"number": "x"}}, {}]': 2,
        },
        '[{"header":{"number":3}},5,{"header":{"number":4},"a":1,"a":2}]': 2,
        r'["\u007b}", "a\"{", {"b": "\\"}]': 1,
        '{"header":{"number":1}}],"end of text":null}': "malformed",
        **dict.fromkeys(["", " \t\f"], "blank"),
        **dict.fromkeys(["[]", "null", "7", '"{}"', "[[{}]]"], "no_message"),
        **dict.fromkeys(
            ["[{}, {", "{} x", "{},{}", "{}{}", "[{},]", "{'a': 1}"], "malformed"
        ),
        **dict.fromkeys(
            ['{"a": NaN}', "{}]", "[{}]]", '{}],"logs":[{}', "oops"], "malformed"
        ),
    }
    lines = list(expected)
    lines_df = create_df(spark, "line_id BIGINT, line STRING", list(enumerate(lines)))
    message_counts = collect_rows(parse_messages(lines_df).groupBy("line_id").count())
    rejected = collect_rows(find_rejected_lines(lines_df), "line_id", "reason")
    assert len(message_counts + rejected) == len(lines)
    assert {
        lines[line_id]: outcome for line_id, outcome in message_counts + rejected
    } == expected


def test_block_range_filter_handles_json_format_variations(spark):
    lines = [
        '{"header": {"number"\t: 5}}',
        r'{"header": {"\u006eumber": 6}}',
        '[{"header": {"number": 1}}, {"header": {"number": 7}}]',
        '{"header": {"number": 9}, "number": 5}',
        "{}",
    ]
    lines_df = create_df(spark, "line_id BIGINT, line STRING", list(enumerate(lines)))
    assert collect_rows(
        parse_messages_in_range(lines_df, BlockRange(5, 8)), "block_number"
    ) == [(5,), (6,), (7,)]


def test_log_uses_hash_of_last_transaction_with_matching_index(spark):
    def make_message(*indexes):
        transactions = [
            {"transactionIndex": i, "hash": f"h{n}"} for n, i in enumerate(indexes)
        ]
        logs = [{"transactionIndex": index} for index in (1, 0, 7, -1, None)]
        return {"transactions": transactions, "logs": logs}

    lines_df = feed(
        spark, [make_message(0, 1), make_message(1, None, 0, 1), make_message()]
    )
    logs_df = flatten_messages(parse_messages(lines_df), LOGS)
    actual = collect_rows(logs_df, "id.line_id", "id.item_index", "transaction_hash")
    expected_matches = [(0, 0, "h1"), (0, 1, "h0"), (1, 0, "h3"), (1, 1, "h2")]
    assert len(actual) == 15 and [row for row in actual if row[2]] == expected_matches


def test_resolves_transaction_hashes_in_large_unsorted_block(spark):
    indexes = Random(1).choices(range(30_000), k=2**15)
    transactions = [
        {"transactionIndex": i, "hash": str(n)} for n, i in enumerate(indexes)
    ]
    logs = [{"transactionIndex": i, "logIndex": i} for i in range(30_000)]
    messages_df = parse_messages(
        feed(spark, [{"transactions": transactions, "logs": logs}])
    )
    last_hash_by_index = {tx["transactionIndex"]: tx["hash"] for tx in transactions}
    actual = collect_rows(
        flatten_messages(messages_df, LOGS), "log_index", "transaction_hash"
    )
    assert actual == [(i, last_hash_by_index.get(i)) for i in range(30_000)]
