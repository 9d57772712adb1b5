"""Test approximate aggregates against exact results, and trained models against holdout data."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import timedelta
from statistics import fmean, median

import numpy as np
import pytest

from chainloom.analytics import estimates as reports
from chainloom.learning import anomalies, gas_prices, spam
from chainloom.plans.ledger import Ledger
from chainloom.queries import estimates, streams
from chainloom.queries.catalog import (
    discover_queries,
    with_shared_terms,
    load_sql_definitions,
)
from chainloom.sources.inputs import Inputs
from tests.support import create_df, collect_rows, run_sql, settings


@pytest.fixture(params=["large_sample_dir", "irregular_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_exact_query(data_dir, statement):
    return collect_rows(run_sql(data_dir, with_shared_terms(statement)))


def assert_counts_are_close(estimated, expected, exact_columns):
    assert [row[:exact_columns] for row in estimated] == [
        row[:exact_columns] for row in expected
    ]
    for estimated_row, expected_row in zip(estimated, expected):
        for estimate, count in zip(
            estimated_row[exact_columns:], expected_row[exact_columns:]
        ):
            assert abs(estimate - count) <= max(2, 0.05 * count), (
                estimated_row,
                expected_row,
            )


DISTINCT_COUNTS = (
    "count(DISTINCT transaction_hash), count(DISTINCT sender), count(DISTINCT receiver)"
)
TOKEN_METADATA_JOIN = "LEFT JOIN token_metadata m ON m.token_address = address"


@pytest.mark.parametrize(
    "name", sorted(discover_queries().keys() - load_sql_definitions().keys())
)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert discover_queries()[name](spark, empty_dir).collect() == []


def test_daily_token_activity(spark, data_dir):
    expected = run_exact_query(
        data_dir,
        f"""SELECT activity_date, address, symbol, count(*), {DISTINCT_COUNTS}
        FROM logs LEFT JOIN block_times USING (block_number) {TOKEN_METADATA_JOIN}
        WHERE has_prefix GROUP BY ALL""",
    )
    estimated = collect_rows(estimates.approx_daily_token_activity(spark, data_dir))
    assert_counts_are_close(estimated, expected, exact_columns=4)


def test_streaming_daily_token_activity(spark, data_dir):
    expected = run_exact_query(
        data_dir,
        f"""SELECT sent_time::DATE, address, symbol, {DISTINCT_COUNTS} FROM log_rows {TOKEN_METADATA_JOIN}
        WHERE fed AND has_prefix AND address IS NOT NULL AND sent_time IS NOT NULL GROUP BY ALL""",
    )
    estimated = collect_rows(streams.stream_daily_token_activity(spark, data_dir))
    assert_counts_are_close(estimated, expected, exact_columns=3)


def test_active_address_rollup(spark, data_dir):
    activity_rows = run_exact_query(
        data_dir,
        """SELECT activity_date, party FROM transfers JOIN block_times USING (block_number),
        unnest([from_address, to_address]) parties(party)
        WHERE activity_date IS NOT NULL AND party IS NOT NULL""",
    )
    addresses_by_period = defaultdict(set)
    for day, address in activity_rows:
        week_start = day - timedelta(day.weekday())
        for period in (
            ("day", day),
            ("week", week_start),
            ("all", activity_rows[0][0]),
        ):
            addresses_by_period[period].add(address)
    expected = sorted(
        (*period, len(addresses)) for period, addresses in addresses_by_period.items()
    )
    estimated = collect_rows(estimates.approx_active_address_rollup(spark, data_dir))
    assert_counts_are_close(estimated, expected, exact_columns=2)


def test_transfer_quantiles(spark, data_dir):
    values_by_asset = dict(
        run_exact_query(
            data_dir,
            """SELECT asset, list(value::DOUBLE) FROM transfers
            WHERE value > 0 AND asset IS NOT NULL GROUP BY asset""",
        )
    )
    estimated = collect_rows(estimates.approx_transfer_quantiles(spark, data_dir))
    assert [row[:2] for row in estimated] == [
        (asset, len(values)) for asset, values in values_by_asset.items()
    ]
    for asset, _, *quantiles in estimated:
        values = np.array(values_by_asset[asset])
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            assert np.isclose(values, quantile, rtol=1e-9).any()
            assert np.mean(values < quantile * (1 - 1e-12)) <= probability + 0.01
            assert np.mean(values <= quantile * (1 + 1e-12)) >= probability - 0.01


def assert_heavy_receivers(estimated, exact_counts):
    total = exact_counts.total()
    assert {a for a, n in exact_counts.items() if n >= 0.002 * total} <= {
        row[0] for row in estimated
    }
    for receiver, estimate, reported_total in estimated:
        assert reported_total == total and exact_counts[receiver] >= 0.001 * total
        assert abs(estimate - exact_counts[receiver]) <= 0.001 * total


def test_heavy_receivers(spark, data_dir):
    counts_sql = "SELECT to_address, count(*) FROM transfers WHERE to_address IS NOT NULL GROUP BY 1"
    estimated = collect_rows(estimates.approx_heavy_receivers(spark, data_dir))
    assert_heavy_receivers(
        estimated, Counter(dict(run_exact_query(data_dir, counts_sql)))
    )


def test_heavy_receivers_when_cardinality_exceeds_sketch_capacity(spark):
    receiver_expr = "string(IF(id % 2 = 0, -id, int(sqrt(id)) DIV 2)) AS to_address"
    transfers_df = spark.range(0, 400_000, 1, 5).selectExpr(receiver_expr)
    exact_counts = Counter(
        str(math.isqrt(n) // 2 if n % 2 else -n) for n in range(400_000)
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        estimated = collect_rows(reports.approx_heavy_receivers(transfers_df))
    assert_heavy_receivers(estimated, exact_counts)


def test_spam_scores_separate_holdout_tokens_without_label_leakage(
    spark, large_sample_dir
):
    inputs = Inputs(spark, large_sample_dir)
    labels = defaultdict(set)
    for token, label in collect_rows(
        inputs.table("address_labels"), "lower(address)", "label"
    ):
        labels[token] |= {label} & {"spam", "genuine"}
    scored_rows = collect_rows(estimates.spam_token_classifier(spark, large_sample_dir))
    for token, split, score in scored_rows:
        labelled_split = "test" if token[-1:] in "0123" else "train"
        assert (
            split == (labelled_split if len(labels[token]) == 1 else "unlabelled")
            and 0 <= score <= 1
        )
    spam_scores, genuine_scores = (
        [
            score
            for token, split, score in scored_rows
            if split == "test" and labels[token] == {label}
        ]
        for label in ("spam", "genuine")
    )
    assert (
        fmean((a > b) + (a == b) / 2 for a in spam_scores for b in genuine_scores)
        >= 0.85
    )

    train_labels_df = inputs.table("address_labels").filter("right(address, 1) > '3'")
    transfers_df = Ledger(inputs.raw).token_transfers
    metadata_df = inputs.table("token_metadata")
    rescored_rows = collect_rows(
        spam.spam_scores(transfers_df, metadata_df, train_labels_df)
    )
    assert [row[2] for row in rescored_rows] == pytest.approx(
        [row[2] for row in scored_rows], abs=1e-9
    )


@pytest.mark.parametrize("kept", ["true", "label = 'spam'"])
def test_every_token_has_spam_score_even_with_single_class_labels(
    spark, irregular_dir, kept
):
    inputs = Inputs(spark, irregular_dir)
    transfers_df = Ledger(inputs.raw).token_transfers
    metadata_df = inputs.table("token_metadata")
    labels_df = inputs.table("address_labels").filter(kept)
    scored_rows = collect_rows(spam.spam_scores(transfers_df, metadata_df, labels_df))
    tokens_sql = "SELECT DISTINCT token_address FROM token_transfers WHERE token_address IS NOT NULL"
    assert [row[:1] for row in scored_rows] == run_exact_query(
        irregular_dir, tokens_sql
    )
    assert all(0 <= score <= 1 for *_, score in scored_rows)


def test_segments_explain_most_of_the_variance(spark, data_dir):
    actual = collect_rows(estimates.address_segments(spark, data_dir))
    profiles = collect_rows(
        run_sql(data_dir, load_sql_definitions()["address_activity_profile"])
    )
    assert [row[:4] for row in actual] == [row[:4] for row in profiles]
    features = np.log1p([row[1:4] for row in actual])
    segments = np.array([row[4] for row in actual])
    assert set(segments) <= set(range(8))
    clusters = [features[segments == segment] for segment in set(segments)]
    within_cluster_sse = sum(
        cluster.var(axis=0).sum() * len(cluster) for cluster in clusters
    )
    assert within_cluster_sse <= 0.2 * features.var(axis=0).sum() * len(features)


def compute_hourly_medians(data_dir):
    return run_exact_query(
        data_dir,
        """SELECT date_trunc('hour', block_timestamp),
            list(gas_price ORDER BY gas_price)[(count(*) + 1) // 2]
        FROM transactions JOIN block_times USING (block_number)
        WHERE gas_price > 0 AND block_timestamp IS NOT NULL GROUP BY 1""",
    )


@pytest.mark.parametrize("folder", ["sample_dir", "large_sample_dir"])
def test_gas_forecast_beats_constant_baseline(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    hourly_medians = compute_hourly_medians(data_dir)
    holdout_rows = [
        row
        for row in hourly_medians
        if row[0] > hourly_medians[-1][0] - timedelta(hours=168)
    ]
    forecast_rows = collect_rows(estimates.gas_price_forecast(spark, data_dir))
    assert [row[:2] for row in forecast_rows] == holdout_rows
    baseline_price = median(price for _, price in hourly_medians[: -len(holdout_rows)])
    error = fmean(
        abs(math.log(predicted / price)) for _, price, predicted in forecast_rows
    )
    assert error <= 0.7 * fmean(
        abs(math.log(baseline_price / price)) for _, price in holdout_rows
    )


def test_gas_forecast_has_no_lookahead_bias(spark):
    def run_forecast(price_expr, test_hours):
        hours_df = spark.range(40).selectExpr("id AS block_number")
        transactions_df = hours_df.selectExpr("*", f"{price_expr} AS gas_price")
        blocks_df = hours_df.selectExpr(
            "*", "timestamp_seconds(block_number * 3600) AS block_timestamp"
        )
        forecast_df = gas_prices.gas_price_forecast(
            transactions_df, blocks_df, test_hours
        )
        return [predicted for *_, predicted in collect_rows(forecast_df)]

    baseline = run_forecast("100 + block_number", test_hours=10)
    with_spike = run_forecast(
        "IF(block_number < 35, 100 + block_number, 9999)", test_hours=10
    )
    assert with_spike[:6] == pytest.approx(baseline[:6]) and with_spike[6] > baseline[6]
    assert run_forecast("7L", test_hours=39) == pytest.approx([7] * 39)
    assert run_forecast("7L", test_hours=40) == [None] * 40


def test_amount_anomalies_are_relative_to_sender_baseline(spark):
    amounts = {
        "small": [100, 110, 90, 105, 95] * 6 + [10**9],
        "large": [10**9] * 30,
        "once": [500],
    }
    rows = [
        ("ETH", sender, value) for sender, values in amounts.items() for value in values
    ]
    rows += [("barely used", "a", 1), ("barely used", "b", 10_000)]
    schema = (
        "asset STRING, from_address STRING, value DECIMAL(38), id BIGINT, "
        "transaction_hash STRING, block_number BIGINT, to_address STRING"
    )
    blocks_df = spark.sql(
        "SELECT 1L AS block_number, timestamp_seconds(0) AS block_timestamp"
    )
    metadata_df = create_df(spark, "token_metadata", [])
    scored_df = anomalies.transfer_anomaly_scores(
        create_df(spark, schema, rows), blocks_df, metadata_df
    )
    assert scored_df.count() == len(rows)
    flagged_rows = collect_rows(
        scored_df.dropna(subset="finding"), "from_address", "value", "finding"
    )
    assert flagged_rows == [("small", 10**9, "unusually large")]


def test_every_transfer_has_finite_anomaly_score(spark, data_dir):
    scores = collect_rows(
        estimates.transfer_anomaly_scores(spark, data_dir), "anomaly_score"
    )
    scoring_filter = "value > 0 AND asset IS NOT NULL AND from_address IS NOT NULL"
    assert [(len(scores),)] == run_exact_query(
        data_dir, f"SELECT count(*) FROM transfers WHERE {scoring_filter}"
    )
    assert all(0 <= score < math.inf for (score,) in scores)
