"""Test the generic operators against brute-force reference implementations."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import accumulate, pairwise
from random import Random

import pytest

from chainloom.chain import BlockRange
from chainloom.operators import graph, joins, ordering, ranges
from chainloom.operators.dedup import Key, deduplicate, deduplicate_and_filter
from tests.support import create_df, sort_rows, collect_rows, settings


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small inputs span multiple partitions."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def test_deduplicate_handles_null_keys_like_sql_constraints(spark):
    rows = [(3, "a", 1), (1, "a", 2), (2, "a", 1), (4, None, 1), (5, None, 1)]
    rows = create_df(spark, "id BIGINT, k STRING, run BIGINT", rows)
    assert collect_rows(deduplicate(rows, Key(("k",))), "id") == [(1,)]
    assert collect_rows(deduplicate(rows, Key(("k",), nullable=True)), "id") == [
        (1,),
        (4,),
        (5,),
    ]
    assert collect_rows(deduplicate(rows, Key(("k",)), within=["run"]), "id") == [
        (1,),
        (2,),
    ]


def test_deduplicate_and_filter_drops_key_when_first_row_fails_filter(spark):
    rows = [
        (1, "a", 0),
        (2, "a", 5),
        (3, "b", 7),
        (4, "b", 0),
        (5, "c", None),
        (6, "c", 1),
    ]
    rows = create_df(spark, "id BIGINT, k STRING, v INT", rows)
    assert collect_rows(deduplicate_and_filter(rows, Key(("k",)), "v > 0")) == [
        (3, "b", 7)
    ]


def test_lookup_does_not_match_null_keys(spark):
    df = create_df(spark, "k STRING", [("a",), ("b",), (None,)])
    lookup_df = create_df(spark, "k STRING, v INT", [("a", 1), (None, 2)])
    assert collect_rows(joins.lookup(df, lookup_df, ["k"])) == [
        (None, None),
        ("a", 1),
        ("b", None),
    ]


def test_lookup_coerces_key_types_like_standard_join(spark):
    df = create_df(spark, "k INT", [(5,)])
    lookup_df = create_df(spark, "k BIGINT, v INT", [(5, 1)])
    assert collect_rows(joins.lookup(df, lookup_df, ["k"])) == [(5, 1)]


def test_prefilter_applies_only_to_large_table_with_small_batch(spark, monkeypatch):
    small_df = spark.range(100)
    large_df = spark.range(10_000_000)
    batch_df = spark.range(3)
    assert joins.prefilter_by_join_keys(small_df, batch_df, ["id"]) is small_df
    assert joins.prefilter_by_join_keys(large_df, batch_df, ["id"]).count() == 3
    monkeypatch.setattr(joins, "BROADCAST_KEY_BYTES", 100)
    assert joins.prefilter_by_join_keys(large_df, batch_df, ["id"]) is large_df


def test_running_totals_accumulate_across_partitions(spark, many_partitions):
    rng = Random(3)
    groups = rng.choices(["hot", "hot", "cold", None], k=500)
    rows = [(group, n, rng.randrange(9)) for n, group in enumerate(groups)]
    expected = []
    for group in ("hot", "cold", None):
        group_rows = [row for row in reversed(rows) if row[0] == group]
        totals = list(accumulate(value for *_, value in group_rows))
        expected += [
            (*row, total, totals[-1]) for row, total in zip(group_rows, totals)
        ]
    df = create_df(spark, "g STRING, n INT, v BIGINT", rows)
    assert collect_rows(
        ordering.with_running_total(df, ["g"], ["-n"], "v")
    ) == sort_rows(expected)


def test_exact_percentiles_use_nearest_rank(spark, many_partitions):
    rng = Random(4)
    groups = {
        size: sorted(rng.choices(range(50), k=size)) for size in (1, 2, 10, 30, 333)
    }
    df = create_df(
        spark, "g INT, v INT", [(g, v) for g, values in groups.items() for v in values]
    )
    result_df = ordering.exact_percentiles(df, ["g"], "v", {"low": 10, "middle": 50})
    assert collect_rows(result_df) == [
        (n, n, values[math.ceil(n / 10) - 1], values[math.ceil(n / 2) - 1])
        for n, values in groups.items()
    ]


def test_find_gaps_returns_missing_ranges(spark, many_partitions):
    numbers = [*Random(5).choices(range(-100, 300), k=250), 10**15]
    distinct_numbers = sorted(set(numbers))
    gaps_df = ranges.find_gaps(
        create_df(spark, "n BIGINT", [(n,) for n in [*numbers, None]]), "n"
    )
    assert collect_rows(gaps_df) == [
        (a + 1, b - 1) for a, b in pairwise(distinct_numbers) if b > a + 1
    ]


def test_chunks_cover_each_range_once(spark):
    ranges_df = create_df(
        spark, "a BIGINT, b BIGINT", [(20_000_001, 20_001_200), (5, 5), (9, 8)]
    )
    assert collect_rows(
        ranges.split_into_chunks(ranges_df, "a", "b").drop("a", "b")
    ) == [
        (5, 5, 1),
        (20_000_001, 20_000_500, 500),
        (20_000_501, 20_001_000, 500),
        (20_001_001, 20_001_200, 200),
    ]
    chunks_df = ranges.split_into_chunks(
        spark.sql("SELECT 7L AS a, 123456789L AS b"), "a", "b"
    )
    assert collect_rows(
        chunks_df, "sum(block_count)", "count_if(block_count < 500)"
    ) == [(123_456_783, 1)]


def test_find_last_covering_run_handles_ranges_of_any_length(spark):
    rng = Random(6)
    runs = [(-1, 7, 2**63 - 2), (0, -(10**17), 10**17), (1, 50, 49)]
    for run_id in range(2, 60):
        first = rng.randrange(-3000, 200_000)
        runs.append((run_id, first, first + rng.choice([0, 1, 255, 256, 1000, 70_000])))
    blocks = {
        n + offset for _, *bounds in runs for n in bounds for offset in (-1, 0, 1)
    }
    blocks |= set(range(-4000, 280_000, 37))
    expected = {
        n: run_id for run_id, first, last in runs for n in blocks if first <= n <= last
    }
    result_df = ranges.find_last_covering_run(
        create_df(spark, "block_number BIGINT", [(n,) for n in [*blocks, None]]),
        create_df(spark, "run_id BIGINT, first_block BIGINT, last_block BIGINT", runs),
    )
    assert dict(collect_rows(result_df)) == expected


def test_block_range_rejects_start_after_end():
    with pytest.raises(ValueError, match="after its end"):
        BlockRange(2, 1)


def test_connected_components_handles_path_star_and_self_loop(spark):
    path_nodes = [f"c{n:03}" for n in Random(7).sample(range(200), 200)]
    leaf_nodes = [f"s{n:03}" for n in range(50)]
    edges = [
        *pairwise(path_nodes),
        *((leaf, "x") for leaf in leaf_nodes),
        ("me", "me"),
        ("x", "s001"),
    ]
    components_df = graph.connected_components(
        create_df(spark, "source STRING, target STRING", edges)
    )
    expected = (
        dict.fromkeys(path_nodes, "c000")
        | dict.fromkeys([*leaf_nodes, "x"], "s000")
        | {"me": "me"}
    )
    assert dict(collect_rows(components_df)) == expected


def test_pagerank_matches_reference_power_iteration(spark):
    rng = Random(8)
    edges = [(rng.choice("abcde"), rng.choice(["", *"abcdefgh"])) for _ in range(40)]
    nodes = {node for edge in edges for node in edge}
    out_degree = Counter(a for a, _ in edges)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(7):
        contributions = dict.fromkeys(
            nodes, sum(scores[n] for n in nodes if not out_degree[n]) / len(nodes)
        )
        for source, target in edges:
            contributions[target] += scores[source] / out_degree[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    scores_df = graph.pagerank(
        create_df(spark, "source STRING, target STRING", edges), iterations=7
    )
    assert dict(collect_rows(scores_df)) == pytest.approx(scores, rel=1e-12)


def test_earliest_arrivals_match_exhaustive_search(spark):
    rng = Random(9)
    edges = [
        (*map(str, rng.choices(range(40), k=2)), rng.randrange(9)) for _ in range(140)
    ]
    frontier, arrivals = {("0", -1), ("1", -1)}, defaultdict(list)
    for hop in range(1, 5):
        frontier = {
            (b, t)
            for node, arrival_time in frontier
            for a, b, t in edges
            if a == node and t >= arrival_time
        }
        for node, time in frontier:
            arrivals[node].append((hop, time))
    expected = [
        (node, *map(min, zip(*arrivals[node]))) for node in arrivals.keys() - {"0", "1"}
    ]
    arrivals_df = graph.earliest_arrivals(
        create_df(spark, "source STRING, target STRING, time BIGINT", edges),
        create_df(spark, "node STRING", [("0",), ("1",), ("1",)]),
        max_hops=4,
    )
    assert collect_rows(arrivals_df) == sort_rows(expected)
