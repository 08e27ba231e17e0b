"""Iterative graph algorithms on DataFrames of edges from ``source`` to ``target``.

Each iteration is one join and one aggregation. Map-side combining keeps a high-degree node's messages from being
collected in one task. Every node gets a self-loop that carries its value to the next iteration. Each iteration
thus references the previous one only once, so several can run as one plan between the checkpoints that truncate
the lineage.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.joins import look_up, relabel
from footfall.storage.scratch import (
    IterationCheckpoint,
    materialize,
    materialize_and_measure,
)

_STEPS_PER_PLAN = 6


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return ``node``, ``out_weight`` and the PageRank ``score`` for distinct, weighted edges without self-loops.

    The random walk teleports to any node with probability 1 - ``damping``, and always from a dangling node.
    Iteration stops once every score's estimated relative error is below half of ``tolerance``.
    """
    out_weights = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("out_weight")
    )
    has_edges = F.col("out_weight") > 0
    nodes, metrics = materialize_and_measure(
        _with_ids(nodes.join(out_weights, "node", "left").fillna({"out_weight": 0})),
        total=F.count("*"),
        moving=F.count_if(has_edges),
    )
    node_count = max(metrics["total"], 1)
    out_edges = edges.join(nodes.withColumnRenamed("node", "source"), "source")
    transition_prob = (damping * F.col("weight") / F.col("out_weight")).alias("share")
    # A bypassed node's teleport mass must still reach its targets; the edge's ``bonus`` accounts for it.
    compressed_edges = _compress_chains(
        _build_indexed_edges(
            nodes, out_edges.select("source", "target", transition_prob)
        ),
        bonus=F.when(F.isnotnull("entry"), F.col("share")),
        share=F.col("share") * F.coalesce("entry.share", F.lit(1.0)),
    )
    indexed_edges = materialize(compressed_edges)

    # Deltas shrink by the damping factor in each iteration, so the remaining error is a geometric series.
    threshold = tolerance / 2 * (1 - damping) / damping
    score = F.col("score")
    scores = nodes.select("id", F.lit(1.0).alias("score"))
    checkpoint = IterationCheckpoint()
    while True:
        # Any constant teleport mass gives the same fixed point up to scale. Conserving total mass converges fastest.
        teleport_mass = (
            metrics["total"] - damping * (metrics["moving"] or 0)
        ) / node_count
        contribution = score * F.col("share") + teleport_mass * F.zeroifnull("bonus")
        next_score = (teleport_mass + F.zeroifnull(F.sum(contribution))).alias("score")
        state_aggs = _self_loop_value(score).alias("previous"), F.bool_or(
            has_edges
        ).alias("has_edges")
        for _ in range(_STEPS_PER_PLAN):
            scores = _aggregate_messages(scores, indexed_edges, next_score, *state_aggs)
        scores, metrics = checkpoint.write(
            scores,
            total=F.sum(score),
            moving=F.sum(F.when(F.col("has_edges"), score)),
            unsettled=F.count_if(F.abs(score - F.col("previous")) > threshold * score),
        )
        if not metrics["unsettled"]:
            return nodes.join(scores, "id").select(
                "node", "out_weight", (score / F.lit(metrics["total"])).alias("score")
            )


def reach_probability(nodes: DataFrame, edges: DataFrame, max_steps: int) -> DataFrame:
    """Return each ``node``'s probability (``chance``) of reaching an ``is_goal`` node within ``max_steps`` steps.

    ``share`` is an edge's transition probability. The walk terminates with the remaining probability.
    """
    nodes = materialize(_with_ids(nodes.select("node", "is_goal")))
    reversed_edges = _build_indexed_edges(
        nodes,
        edges.select("target", "source", "share").toDF("source", "target", "share"),
    )
    probabilities = nodes.select("id", F.col("is_goal").cast("double").alias("chance"))
    weighted_sum = F.zeroifnull(F.sum(F.col("chance") * F.col("share")))
    next_probability = (
        F.when(F.bool_or("is_goal"), 1.0).otherwise(weighted_sum).alias("chance")
    )
    checkpoint = IterationCheckpoint()
    for step in range(1, max_steps + 1):
        probabilities = _aggregate_messages(
            probabilities, reversed_edges, next_probability
        )
        if step % _STEPS_PER_PLAN == 0:
            probabilities, _ = checkpoint.write(probabilities)
    return nodes.join(probabilities, "id").select("node", "chance")


def shortest_distances(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node``'s ``distance`` in hops from the nearest ``is_root`` node, or null if unreachable.

    ``edges`` must have no self-loops. Chains are halved between plans, so their cost is logarithmic in their length.
    """
    nodes = materialize(_with_ids(nodes.select("node", "is_root")))
    roots = nodes.filter("is_root")
    edges_to_non_roots = edges.join(
        roots.select(F.col("node").alias("target")), "target", "anti"
    )
    unit_edges = edges_to_non_roots.select("source", "target", F.lit(1).alias("length"))
    indexed_edges = _build_indexed_edges(
        nodes.select("node", "id", F.lit(0).alias("length")), unit_edges
    )

    distances = roots.select("id", F.lit(0).alias("distance"))
    next_distance = F.min(F.col("distance") + F.col("length")).alias("distance")
    previous_distance = _self_loop_value(F.col("distance")).alias("previous")
    distance_checkpoint = IterationCheckpoint()
    edge_checkpoint = IterationCheckpoint()
    while True:
        for _ in range(_STEPS_PER_PLAN):
            distances = _aggregate_messages(
                distances, indexed_edges, next_distance, previous_distance
            )
        changed_count = F.count_if(~F.col("distance").eqNullSafe(F.col("previous")))
        distances, metrics = distance_checkpoint.write(distances, changed=changed_count)
        if not metrics["changed"]:
            return nodes.join(distances, "id", "left").select("node", "distance")
        # A length can only overflow in a cycle that is unreachable from every root.
        length = F.try_add("length", F.zeroifnull("entry.length"))
        indexed_edges, _ = edge_checkpoint.write(
            _compress_chains(indexed_edges, length=length)
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected ``edges`` with its ``component``, identified by a representative node.

    Uses randomized contraction: every node merges into the neighbour with the lowest hash. The graph shrinks by a
    constant factor in each pass, regardless of its diameter.
    """
    mappings, checkpoint = [], IterationCheckpoint()
    for seed in count():
        edges, metrics = checkpoint.write(
            edges.filter("source != target").distinct(), size=F.count("*")
        )
        if mappings and not metrics["size"]:
            break
        min_endpoint = F.least(
            *(
                F.struct(F.xxhash64(F.lit(seed), c), F.col(c).alias("end"))
                for c in edges.columns
            )
        )
        mapping = materialize(
            edges.select(
                F.explode(F.array("source", "target")).alias("node"),
                min_endpoint.alias("lowest"),
            )
            .groupBy("node")
            .agg(F.min("lowest")["end"].alias("component"))
        )
        mappings.append(mapping)
        edges = relabel(relabel(edges, "source", mapping), "target", mapping)
        edges = edges.select(
            F.least(*edges.columns).alias("source"),
            F.greatest(*edges.columns).alias("target"),
        )

    components = mappings.pop()
    while mappings:
        previous_level = look_up(
            mappings.pop(), components.toDF("component", "later"), "component", "left"
        )
        components = previous_level.select(
            "node", F.coalesce("later", "component").alias("component")
        )
    return components


def _with_ids(nodes: DataFrame) -> DataFrame:
    """Add a numeric ``id`` to shuffle instead of the name. Materialize the result to keep the ids stable."""
    return nodes.withColumn("id", F.monotonically_increasing_id())


def _build_indexed_edges(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Map edge endpoints to ids, and add a self-loop per node that carries the node's other columns."""
    ids = nodes.select("node", "id")
    self_loops = nodes.withColumns({"source": F.col("id"), "target": F.col("id")}).drop(
        "node", "id"
    )
    indexed_edges = relabel(relabel(edges, "source", ids), "target", ids)
    return materialize(indexed_edges.unionByName(self_loops, allowMissingColumns=True))


def _self_loop_value(value: Column) -> Column:
    """Return an aggregate expression that selects the value sent along a node's self-loop."""
    return F.max(F.when(F.col("source") == F.col("target"), value))


def _aggregate_messages(
    node_values: DataFrame, edges: DataFrame, *aggregates: Column
) -> DataFrame:
    """Send each node's values along its outgoing edges and aggregate the messages by target."""
    messages = look_up(edges, node_values.withColumnRenamed("id", "source"), "source")
    return messages.groupBy(F.col("target").alias("id")).agg(*aggregates)


def _compress_chains(edges: DataFrame, **column_exprs: Column) -> DataFrame:
    """Replace u -> v with p -> v wherever p -> u is u's only incoming edge, ignoring self-loops.

    Crawlers produce long chains of such pages, and each call halves them. ``column_exprs`` computes the new edge's
    columns from the original edge and from ``entry``, which is the edge p -> u, or null if no node is bypassed.
    """
    is_non_loop = F.col("source") != F.col("target")
    single_parent_nodes = (
        edges.filter(is_non_loop).groupBy("target").count().filter(F.col("count") == 1)
    )
    parent_edges = (
        edges.filter(is_non_loop)
        .join(single_parent_nodes, "target", "semi")
        .select(F.struct("*").alias("entry"))
    )
    joined = look_up(
        edges,
        parent_edges,
        is_non_loop & (F.col("source") == F.col("entry.target")),
        "left",
    )
    return joined.withColumns(
        {"source": F.coalesce("entry.source", "source"), **column_exprs}
    ).drop("entry")
