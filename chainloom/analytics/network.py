"""Graph analytics with addresses as nodes and transfers as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chainloom.chain import ZERO_ADDRESS
from chainloom.functions.sql import aliased_columns
from chainloom.operators.graph import connected_components, earliest_arrivals, pagerank
from chainloom.operators.joins import lookup
from chainloom.plans.ledger import HAS_PARTIES


def _edges(transfers: DataFrame) -> DataFrame:
    return transfers.filter(HAS_PARTIES).selectExpr(
        "from_address AS source", "to_address AS target", "block_number AS time"
    )


def address_components(transfers: DataFrame) -> DataFrame:
    """Label each address with its connected component's ID (the smallest address) and size."""
    components = connected_components(_edges(transfers))
    component_sizes = components.groupBy("component").agg(
        *aliased_columns(component_size="count(*)")
    )
    return lookup(components, component_sizes, ["component"]).selectExpr(
        "node AS address", "component", "component_size"
    )


def address_pagerank(transfers: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each address's PageRank, excluding mints, burns and self-transfers."""
    edge_filter = f"source != target AND '{ZERO_ADDRESS}' NOT IN (source, target)"
    scores = pagerank(_edges(transfers).filter(edge_filter), iterations)
    return scores.withColumnRenamed("node", "address")


def fund_tracing(
    transfers: DataFrame, labels: DataFrame, max_hops: int = 6
) -> DataFrame:
    """Find addresses reachable from any address labelled `watch` via time-ordered transfers."""
    watchlist = labels.filter("label = 'watch' AND address IS NOT NULL")
    reachable_nodes = earliest_arrivals(
        _edges(transfers).filter("time IS NOT NULL"),
        watchlist.selectExpr("lower(address) AS node"),
        max_hops,
    )
    return reachable_nodes.selectExpr(
        "node AS address", "hops", "arrival AS first_block"
    )
