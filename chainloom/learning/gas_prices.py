"""Forecast the hourly median gas price from the preceding hours."""

from __future__ import annotations

import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.analytics.activity import get_priced_transactions
from chainloom.execution import checkpointed
from chainloom.functions.sql import aliased_columns
from chainloom.operators.ordering import exact_percentiles

_LOOKBACK_HOURS = 72
_HALF_LIVES = (1, 4, 24)
_MAX_LOG_PRICE = math.log(2**63)


def gas_price_forecast(
    transactions: DataFrame, blocks: DataFrame, test_hours: int = 168
) -> DataFrame:
    """Return actual and predicted median gas prices for hours with data in the last `test_hours`.

    Fits a ridge regression on the log prices of the earlier hours, using time of day and
    exponentially weighted moving averages with several half-lives as features. Predictions are
    null if there is no training data.
    """
    prices = get_priced_transactions(transactions, blocks).selectExpr(
        "unix_seconds(block_timestamp) DIV 3600 AS hour", "gas_price"
    )
    medians = exact_percentiles(prices, ["hour"], "gas_price", {"median_gas_price": 50})
    hourly_prices = checkpointed(
        medians.selectExpr("*", "ln(median_gas_price) AS label")
    )
    last_hour = hourly_prices.selectExpr("coalesce(max(hour), 0)").first()[0]
    is_training = f"hour <= {last_hour - test_hours}"
    mean_log_price = (
        hourly_prices.filter(is_training).selectExpr("avg(label)").first()[0]
    )

    if mean_log_price is None:
        predictions = hourly_prices.selectExpr(
            "*", "double(NULL) AS predicted_gas_price"
        )
    else:
        features_df = checkpointed(_with_features(hourly_prices, mean_log_price))
        model = LinearRegression(regParam=0.01, solver="normal").fit(
            features_df.filter(is_training)
        )
        predictions = model.transform(
            features_df.filter(f"NOT {is_training}")
        ).selectExpr(
            "*",
            f"exp(least(greatest(prediction, 0), {_MAX_LOG_PRICE})) AS predicted_gas_price",
        )
    return predictions.selectExpr(
        "timestamp_seconds(hour * 3600) AS hour_start",
        "median_gas_price",
        "predicted_gas_price",
    )


def _with_features(hourly_prices: DataFrame, mean_log_price: float) -> DataFrame:
    """Add a feature vector of weighted moving averages and cyclical time-of-day encodings.

    Each hour's price is exploded onto the following hours, so gaps need no special handling.
    Weights decay with lag and grow with transaction count. The averages default to
    `mean_log_price` when the lookback window is empty.
    """
    weights = {
        f"level_{half_life}": f"sqrt(value_count) * pow(0.5, lag / {half_life})"
        for half_life in _HALF_LIVES
    }
    moving_averages = (
        hourly_prices.selectExpr("*", f"explode(sequence(1, {_LOOKBACK_HOURS})) AS lag")
        .groupBy(*aliased_columns(hour="hour + lag"))
        .agg(
            *aliased_columns(
                **{
                    name: f"sum(label * {weight}) / sum({weight})"
                    for name, weight in weights.items()
                }
            )
        )
    )
    features = [f"coalesce({name}, {mean_log_price}D)" for name in weights] + [
        f"{trig_fn}(2 * pi() * (hour % {period}) / {period})"
        for period in (24, 12)
        for trig_fn in ("sin", "cos")
    ]
    vector = array_to_vector(F.expr(f"array({', '.join(features)})"))
    return hourly_prices.join(moving_averages, "hour", "left").withColumn(
        "features", vector
    )
