"""Cluster addresses by their sent, received and counterparty counts."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.analytics.activity import TRAFFIC_AGGREGATES
from chainloom.execution import checkpointed
from chainloom.functions.sql import aliased_columns
from chainloom.operators.joins import lookup
from chainloom.plans.ledger import HAS_PARTIES, explode_transfer_legs

_ROWS_PER_POINT = 20


def address_segments(
    transfers: DataFrame, num_segments: int = 8, seed: int = 1
) -> DataFrame:
    """Return each address's three traffic counts and its k-means segment, fitted on log counts."""
    addresses = checkpointed(
        explode_transfer_legs(transfers.filter(HAS_PARTIES))
        .groupBy("address")
        .agg(*aliased_columns(**TRAFFIC_AGGREGATES))
    )
    if addresses.isEmpty():
        return addresses.selectExpr("*", "0 AS segment")
    features = array_to_vector(
        F.array(*(F.log1p(column) for column in TRAFFIC_AGGREGATES))
    )
    kmeans = KMeans(
        k=num_segments, seed=seed, weightCol="weight", predictionCol="segment"
    )
    model = kmeans.fit(_weighted_points(addresses).withColumn("features", features))
    return model.transform(addresses.withColumn("features", features)).drop("features")


def _weighted_points(addresses: DataFrame) -> DataFrame:
    """Aggregate addresses with identical counts into weighted points.

    This gives the same fit from far fewer rows. Spark ignores weights when initializing centroids,
    so frequent points are salted by address hash to spread them across several rows.
    """
    points = addresses.groupBy(*TRAFFIC_AGGREGATES).count()
    addresses_per_row = max(
        1, points.selectExpr("avg(count)").first()[0] / _ROWS_PER_POINT
    )
    return (
        lookup(addresses, points, list(TRAFFIC_AGGREGATES))
        .groupBy(
            *TRAFFIC_AGGREGATES,
            *aliased_columns(
                salt=f"pmod(xxhash64(address), ceil(count / {addresses_per_row}D))"
            ),
        )
        .agg(*aliased_columns(weight="double(count(*))"))
    )
