"""Graph algorithms implemented as iterative joins and aggregations over (`source`, `target`) edges.

No step collects adjacency lists, so high-degree nodes cost no more than their edges. Intermediate
state is checkpointed to tables in the shared folder, allowing recovery after an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from chainloom.execution import ScratchSpace, checkpointed, release_job_resources
from chainloom.functions.sql import aliased_columns
from chainloom.operators.joins import lookup, prefilter_by_join_keys

_CHECKPOINT_INTERVAL = 5
_TELEPORT_NODE = "-1L"
_TELEPORT_NODE_COPIES = 1024


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with `component`, the smallest node in its connected component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until the links form stars. A path of n nodes takes about
    log n iterations, and the number of links never grows.
    """
    with ScratchSpace(edges.sparkSession) as scratch:
        pairs = edges.selectExpr(
            "greatest(source, target) AS high", "least(source, target) AS low"
        )
        pairs = scratch.keep("pairs", pairs.distinct())
        links = pairs.filter("high != low").selectExpr("*", "true AS moved")
        while not links.filter("moved").isEmpty():
            release_job_resources(edges.sparkSession)
            links = scratch.keep("links", _small_star(_large_star(links)))
        labels = pairs.selectExpr("stack(2, high, high, low, low) AS (node, label)")
        labels = labels.union(links.selectExpr("high", "low"))
        return checkpointed(
            labels.groupBy("node").agg(*aliased_columns(component="min(label)"))
        )


def _min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("high").agg(*aliased_columns(lowest="min(low)"))


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each link's `low` endpoint with that node's minimum neighbour, if smaller."""
    min_neighbours = _min_neighbours(links).withColumnRenamed("high", "low")
    return lookup(links, min_neighbours, ["low"]).selectExpr(
        "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved"
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    return (
        lookup(links, _min_neighbours(links), ["high"])
        .selectExpr(
            "IF(low = lowest, high, low) AS high",
            "lowest AS low",
            "moved OR low != lowest AS moved",
        )
        .groupBy("high", "low")
        .agg(*aliased_columns(moved="bool_or(moved)"))
    )


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each node's PageRank `score` over a fixed number of iterations.

    Duplicate edges add weight. Sinks (nodes without outgoing edges) distribute their score evenly
    across all nodes. Each iteration is one join and one aggregation over integer ids, and the
    iterations between two checkpoints reuse a single shuffle of the edges.
    """
    with ScratchSpace(edges.sparkSession) as scratch:
        weights = scratch.keep("weights", edges.groupBy("source", "target").count())
        nodes = scratch.keep(
            "nodes",
            weights.selectExpr("stack(2, source, count, target, 0L) AS (node, sent)")
            .groupBy("node")
            .agg(*aliased_columns(sent="sum(sent)"))
            .selectExpr("*", "monotonically_increasing_id() AS id"),
        )
        num_nodes, num_sinks = nodes.selectExpr(
            "greatest(count(*), 1)", "count_if(sent = 0)"
        ).first()
        transitions = scratch.keep(
            "flows",
            _build_transition_matrix(weights, nodes, num_nodes, num_sinks, damping),
        )

        initial_teleport_score = (
            1 - damping + damping * num_sinks / num_nodes
        ) / num_nodes
        scores = nodes.selectExpr("id", f"{1 / num_nodes}D AS score").union(
            edges.sparkSession.sql(
                f"SELECT {_TELEPORT_NODE}, {initial_teleport_score}D"
            )
        )
        for iteration in range(iterations):
            if iteration and iteration % _CHECKPOINT_INTERVAL == 0:
                scores = scratch.keep("scores", scores)
            salted_ids_sql = f"explode(sequence(id, IF(id = {_TELEPORT_NODE}, -{_TELEPORT_NODE_COPIES}, id))) AS id"
            scores = (
                lookup(
                    transitions,
                    scores.selectExpr(salted_ids_sql, "score"),
                    ["id"],
                    "inner",
                )
                .groupBy(*aliased_columns(id="to_id"))
                .agg(*aliased_columns(score="sum(score * factor)"))
            )
        return checkpointed(nodes.join(scores, "id").selectExpr("node", "score"))


def _build_transition_matrix(
    weights: DataFrame, nodes: DataFrame, num_nodes: int, num_sinks: int, damping: float
) -> DataFrame:
    """Build the sparse transition matrix: `to_id` receives `factor` times the score of `id`.

    The uniform share that every node receives is modelled as the score of a virtual teleport node.
    Its next value depends on the sinks' next scores, which are also linear in the current scores,
    so no iteration has to wait for a global sum. The teleport node is salted because it would
    otherwise be a hot join key.
    """
    sources = nodes.withColumnRenamed("node", "source")
    targets = nodes.selectExpr("node AS target", "id AS to_id", "sent = 0 AS to_sink")
    edge_transitions = (
        lookup(lookup(weights, sources, ["source"]), targets, ["target"])
        .selectExpr("id", "to_id", "to_sink", f"{damping}D * count / sent AS share")
        .selectExpr(
            f"stack(2, id, to_id, share, id, {_TELEPORT_NODE}, IF(to_sink, share * {damping / num_nodes}D, 0)) "
            "AS (id, to_id, factor)"
        )
        .filter("factor > 0")
    )
    teleport_factor = (1 - damping) / num_nodes
    salted_id_sql = f"{_TELEPORT_NODE} - pmod(xxhash64(id), {_TELEPORT_NODE_COPIES})"
    teleport_transitions = nodes.selectExpr(
        f"stack(2, id, {_TELEPORT_NODE}, {teleport_factor}D, {salted_id_sql}, id, 1D)"
    )
    teleport_self_loop = nodes.sparkSession.sql(
        f"SELECT {_TELEPORT_NODE}, {_TELEPORT_NODE}, {damping * num_sinks / num_nodes}D"
    )
    return edge_transitions.union(teleport_transitions).union(teleport_self_loop)


def earliest_arrivals(edges: DataFrame, origins: DataFrame, max_hops: int) -> DataFrame:
    """Find nodes reachable from `origins` within `max_hops` edges of non-decreasing `time`.

    Returns each node's minimum `hops` and earliest `arrival`. An earlier arrival can use every edge
    that a later one can, so a node rejoins the frontier only when its arrival time improves.
    """
    with ScratchSpace(edges.sparkSession) as scratch:
        edges = edges.selectExpr("source AS node", "target", "time").distinct()
        edges = scratch.keep("edges", edges)
        initial_frontier = origins.distinct().selectExpr(
            "node", "0 AS hops", f"{-(2**63)}L AS arrival", "true AS improved"
        )
        reached = scratch.keep("reached", initial_frontier)
        for hop in range(1, max_hops + 1):
            frontier = reached.filter("improved")
            if frontier.isEmpty():
                break
            new_arrivals = (
                lookup(
                    prefilter_by_join_keys(edges, frontier, ["node"]),
                    frontier,
                    ["node"],
                    "inner",
                )
                .filter("time >= arrival")
                .selectExpr("target", str(hop), "time")
            )
            previous_arrival_sql = f"min(arrival) FILTER (WHERE hops < {hop})"
            merged = (
                reached.drop("improved")
                .union(new_arrivals)
                .groupBy("node")
                .agg(
                    *aliased_columns(
                        hops="min(hops)",
                        arrival="min(arrival)",
                        improved=f"NOT {previous_arrival_sql} <=> min(arrival)",
                    )
                )
            )
            reached = scratch.keep("reached", merged)
        return checkpointed(reached.filter("hops > 0").drop("improved"))
