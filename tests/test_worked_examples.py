"""Tests for audits and reports on a small synthetic chain with hand-computed expected results.

Block 1 (Monday 1 January 2024) was ingested with hash `a` in run 1 and with hash `b` in run 2.
Block 2 is a day later and block 3 a week later; block 9 was never ingested. In transaction t1, Ann
pays Bob 2 ETH for 500 base units of the token; t1 is duplicated in block 2. t2 reverts, and t3 has
no top-level call.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from chainloom.chain import TRANSFER_SIGNATURE
from chainloom.queries.catalog import discover_queries
from tests.support import (
    address,
    collect_rows,
    abi_encode_string,
    make_transfer_topics,
    word,
    write_tables,
)

ZERO, ANN, BOB, TOKEN, ART = map(address, (0, 1, 2, 7, 8))
COIN, MONDAY, DAY = 10**18, 1_704_067_200, 86_400
FIRST, SECOND, EIGHTH = (date(2024, 1, day) for day in (1, 2, 8))


def topics(sender, receiver, *token_ids):
    return json.dumps([*make_transfer_topics(sender, receiver), *map(word, token_ids)])


def make_header_json(number, block_hash, timestamp):
    return json.dumps(
        {"header": {"number": number, "hash": block_hash, "timestamp": timestamp}}
    )


TABLES = {
    "raw_blocks": [
        (1, 1, 1, MONDAY, "a", "1", "2"),
        (2, 1, 2, MONDAY + DAY, "c", "1", "2"),
        (3, 2, 1, MONDAY, "b", "1", "2"),
        (4, 2, 3, MONDAY + 7 * DAY, "d", "1", "2"),
    ],
    "raw_transactions": [
        (1, 1, "t1", 1, 0, ANN, BOB, str(2 * COIN)),
        (2, 1, "t2", 2, 0, BOB, ANN, "5"),
        (3, 2, "t3", 3, 0, ANN, BOB, "0"),
        (4, 2, "t1", 2, 1, ANN, BOB, str(2 * COIN)),
    ],
    "raw_traces": [
        (1, 1, "t1", 1, "[]", "call", None, ANN, BOB, str(2 * COIN)),
        (2, 1, "t2", 2, "[]", "call", "reverted", BOB, ANN, "6"),
        (3, 1, "t2", 2, "[0]", "call", None, ANN, BOB, str(COIN)),
        (4, 2, "t3", 3, "[0]", "delegatecall", None, ANN, BOB, "9"),
        (5, 2, None, 9, "[]", "call", None, None, ANN, str(3 * COIN)),
    ],
    "raw_logs": [
        (1, 1, "t1", 1, 0, TOKEN, word(800), topics(0, 2)),
        (2, 1, "t1", 1, 3, TOKEN, word(500), topics(2, 1)),
        (3, 2, "t3", 3, 1, ART, "0x", topics(1, 2, 5)),
        (4, 2, "t3", 3, 0, ART, "0x", topics(0, 1, 5)),
        (5, 2, "t3", 3, 0, ART, "0x", topics(0, 1, 5)),
    ],
    "extract_runs": [
        (1, "main", 1, 2, datetime(2024, 1, 3)),
        (2, "repair", 3, 5, None),
    ],
    "token_metadata": [(TOKEN, "Token", "TOK", 2, None, "derived")],
    "metadata_calls": [
        (1, TOKEN, "symbol", True, abi_encode_string(b"NEW")),
        (2, TOKEN, "decimals", True, word(2)),
        (3, TOKEN, "name", False, abi_encode_string(b"Ignored")),
    ],
    "block_feed": [
        (1, datetime(2024, 1, 1, 0, 1), make_header_json(1, "a", MONDAY)),
        (2, datetime(2024, 1, 1, 0, 2), make_header_json(1, "a", MONDAY)),
        (3, datetime(2024, 1, 2, 0, 0), make_header_json(1, "b", MONDAY)),
        (4, datetime(2024, 1, 2, 2, 0), make_header_json(2, "c", MONDAY + DAY)),
    ],
}

EXPECTED_RESULTS = {
    "native_net_flows": [
        (ANN, 3 * COIN, 2 * COIN, COIN, 2, 9),
        (BOB, 2 * COIN, 0, 2 * COIN, 1, 1),
    ],
    "superseded_rows": [
        ("logs", 1, "b", 2),
        ("traces", 1, "b", 1),
        ("transactions", 1, "b", 1),
    ],
    "top_call_mismatches": [
        ("t2", 2, "other value", 5, 6),
        ("t3", 3, "no top call", 0, None),
    ],
    "token_metadata_drift": [(TOKEN, "symbol", "TOK", "NEW")],
    "extraction_run_coverage": [
        (1, "main", True, 2, 0, 9, 0),
        (2, "repair", False, 3, 2, 9, 3),
    ],
    "log_index_gaps": [(1, 3, 2, 2)],
    "feed_delivery_health": [(FIRST, 2, 1, 0, 1, 0, 60), (SECOND, 2, 1, 1, 0, 1, 7200)],
    "token_swaps": [("t1", 1, ANN, "ETH", 2 * COIN, TOKEN, 500)],
    "daily_swap_prices": [(FIRST, TOKEN, "TOK", 1, 2.0, 0.4, 0.4, 0.4)],
    "key_uniqueness": [
        ("raw_blocks", 4, 0, 3, 1, 1, 1),
        ("raw_logs", 5, 0, 4, 1, 0, 1),
        ("raw_traces", 5, 1, 4, 0, 0, 0),
        ("raw_transactions", 4, 0, 3, 1, 1, 1),
    ],
    "orphan_rows": [("raw_traces", 9, 1, 1, 0)],
    "competing_blocks": [(1, 2, "a", "b", 1)],
    "native_transfer_reconciliation": [
        (None, "counted", 1, 3 * COIN),
        (FIRST, "counted", 1, 2 * COIN),
        (SECOND, "counted", 1, COIN),
        (SECOND, "failed", 1, 6),
        (EIGHTH, "not_a_call", 1, 9),
    ],
    "derived_token_supply": [(TOKEN, 800, 0, "800", "derived")],
    "nft_current_owners": [(ART, word(5), BOB, False, 3, 3, 2)],
    "weekly_sender_retention": [(FIRST, 0, 2, 2, 1.0), (FIRST, 1, 1, 2, 0.5)],
    "rolling_active_senders": [
        (FIRST, 1, 1, 1, 1),
        (SECOND, 1, 2, 2, 1),
        (EIGHTH, 1, 2, 2, 0),
    ],
    "daily_asset_volume": [
        (None, "ETH", 1, 3.0, 3.0, 1),
        (FIRST, TOKEN, 2, 13.0, 8.0, 1),
        (FIRST, "ETH", 1, 2.0, 2.0, 2),
        (SECOND, "ETH", 1, 1.0, 1.0, 1),
    ],
    "address_activity_profile": [
        (ZERO, 2, 0, 2, 2, 0, 0, 1, 3, 2),
        (ANN, 3, 2, 2, 2, 3 * COIN, 0, 1, 3, 3),
        (BOB, 1, 4, 2, 2, 0, 3 * COIN, 1, 3, 3),
    ],
    "transaction_summary": [
        ("t1", 1, 1, 2, 0, False, 1, 2, 1),
        ("t2", 2, 2, 0, 1, True, 1, 0, 0),
        ("t3", 3, 1, 2, 1, None, 0, 2, 1),
    ],
    "event_signature_usage": [
        (TRANSFER_SIGNATURE, 3, 2, 1, TOKEN, 2),
        (TRANSFER_SIGNATURE, 4, 2, 1, ART, 2),
    ],
    "contract_call_failures": [
        (ANN, 2, 1, 1, 0.5, "reverted"),
        (BOB, 3, 1, 0, 0.0, None),
    ],
    "warehouse_run_ledger": [
        (1, 0, "loaded", None, 0, 0, 4, 4),
        (2, 0, "failed", "no null transaction hashes", 1, 0, 0, 4),
    ],
    "reconcile_warehouses": [(3, 0, 0, 2, 0, 1, 0)],
    "catch_up_extraction_jobs": [
        ("main", 2, 2, 0, 0, 0, 0, 0),
        ("repair", 19_000_000, 19_000_000, 0, 0, 0, 0, 0),
    ],
    "compact_landing_tables": [
        ("blocks", 1, 3, 3, None, 2, 1),
        ("logs", 1, 4, 2, 10, 2, 1),
        ("traces", 1, 5, 3, 15, 2, 1),
        ("transactions", 1, 3, 3, None, 2, 1),
    ],
}


@pytest.fixture(scope="module")
def worked(request, spark, tmp_path_factory):
    """Map each selected query to a future of its result rows.

    Small queries spend most of their time waiting, so several run concurrently.
    """
    data_dir = write_tables(tmp_path_factory.mktemp("worked"), TABLES)
    test_items = [
        item for item in request.session.items if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            name: pool.submit(
                lambda query: collect_rows(query(spark, data_dir)),
                discover_queries()[name],
            )
            for name in (item.callspec.params["name"] for item in test_items)
        }


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_matches_hand_computed_result(worked, name):
    assert worked[name].result() == EXPECTED_RESULTS[name]
