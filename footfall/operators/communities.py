"""Community detection by modularity optimization, using a parallel variant of the Louvain method."""

import math
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.joins import look_up, relabel
from footfall.storage.scratch import (
    materialize,
    materialize_and_measure,
    scratch_path,
    scratch_scope,
    write_and_read,
)

# Percentage of nodes allowed to move per sweep. Moving all at once makes neighbours oscillate between communities.
_MOVE_PERCENTAGES = (65, 50, 30, 10)


def find_communities(edges: DataFrame, tolerance: float = 1e-3) -> DataFrame:
    """Assign a ``community`` to each ``node``. ``edges`` are weighted, have no self-loops and are read as undirected.

    Each sweep moves nodes to the neighbouring community with the highest modularity gain. The communities are then
    aggregated into the nodes of the next level. Both loops run until modularity converges to within ``tolerance``.
    A final refinement pass lets individual nodes leave communities that were merged too early.
    """
    endpoints = F.xxhash64("source"), F.xxhash64("target")
    directions = F.array(
        *(
            F.struct(a.alias("source"), b.alias("target"))
            for a, b in (endpoints, endpoints[::-1])
        )
    )
    base_edges, nodes, total_weight, modularity = _build_graph(
        edges.select(F.inline(directions), "weight")
    )

    graph, degrees, levels = base_edges, nodes, []
    gain = tolerance
    while gain >= tolerance:
        levels.append(
            _optimize_level(
                graph,
                degrees.withColumn("community", F.col("node")),
                total_weight,
                tolerance,
            )
        )
        graph, degrees, _, new_modularity = _build_graph(
            relabel(relabel(graph, "source", levels[-1]), "target", levels[-1])
        )
        gain = new_modularity - modularity
        modularity = new_modularity

    assignments = nodes.withColumn("community", F.col("node"))
    for level in levels:
        assignments = relabel(assignments, "community", level)
    refined = _optimize_level(
        base_edges, materialize(assignments), total_weight, tolerance
    )
    node_names = edges.select(
        F.explode(F.array("source", "target")).alias("name")
    ).distinct()
    return relabel(node_names.withColumn("id", F.xxhash64("name")), "id", refined).toDF(
        "node", "community"
    )


def _build_graph(
    directed_edges: DataFrame,
) -> tuple[DataFrame, DataFrame, float, float]:
    """Return the aggregated edges, node degrees, total weight and modularity with one community per node."""
    edges = materialize(
        directed_edges.groupBy("source", "target").agg(
            F.sum("weight").cast("double").alias("weight")
        )
    )
    loop_weight = F.sum(
        F.when(F.col("source") == F.col("target"), F.col("weight")).otherwise(0)
    )
    degrees, metrics = materialize_and_measure(
        edges.groupBy(F.col("source").alias("node")).agg(
            F.sum("weight").alias("degree"), loop_weight.alias("inner")
        ),
        total=F.sum("degree"),
        modularity=F.sum("inner") / F.sum("degree")
        - F.sum(F.col("degree") ** 2) / F.sum("degree") ** 2,
    )
    return (
        edges,
        degrees.drop("inner"),
        metrics["total"] or 1.0,
        metrics["modularity"] or 0.0,
    )


def _optimize_level(
    edges: DataFrame, assignments: DataFrame, total_weight: float, tolerance: float
) -> DataFrame:
    """Materialize each ``node``'s ``community`` at one level, then delete the sweeps' intermediate tables."""
    path = scratch_path(edges.sparkSession, "table")
    with scratch_scope():
        return write_and_read(
            _run_sweeps(edges, assignments, total_weight, tolerance), path
        )


def _run_sweeps(
    edges: DataFrame, assignments: DataFrame, total_weight: float, tolerance: float
) -> DataFrame:
    """Run sweeps until the total potential gain, or the largest single gain after a stall, is below ``tolerance``.

    A sweep that lowers modularity is rolled back. One that stalls is followed by sweeps that move fewer nodes.
    """
    accepted = assignments
    modularity = -math.inf
    stalls = 0
    potential_gain = 2 * (F.col("best") - F.col("held")) / total_weight
    for sweep in count():
        moves = _move_nodes(
            edges,
            assignments,
            total_weight,
            sweep,
            _MOVE_PERCENTAGES[stalls % len(_MOVE_PERCENTAGES)],
        )
        aggs = {
            "held": F.sum("held") / total_weight,
            "together": F.sum(potential_gain),
            "singly": F.max(potential_gain),
        }
        moved, metrics = materialize_and_measure(
            moves, **{name: F.zeroifnull(expr) for name, expr in aggs.items()}
        )
        if metrics["held"] < modularity - 1e-12:
            assignments = accepted
            continue
        stalls = stalls + 1 if metrics["held"] - modularity < tolerance else 0
        if metrics["singly" if stalls else "together"] < tolerance:
            return assignments.select("node", "community")
        accepted = assignments
        assignments = moved.select(assignments.columns)
        modularity = metrics["held"]


def _move_nodes(
    edges: DataFrame,
    assignments: DataFrame,
    total_weight: float,
    seed: int,
    move_pct: int,
) -> DataFrame:
    """Run one local-moving sweep over ``assignments``, which has ``node``, ``degree`` and ``community`` columns.

    ``held`` is a node's modularity contribution before the sweep and ``best`` is its highest possible contribution.
    Both are multiplied by the total weight.
    """
    neighbours = edges.filter(F.col("source") != F.col("target"))
    community_edges = relabel(
        neighbours, "target", assignments.select("node", "community")
    ).select("source", "target", "weight")
    candidates = (
        assignments.select(
            "node", F.col("community").alias("option"), F.lit(0.0).alias("weight")
        )
        .union(community_edges)
        .groupBy("node", "option")
        .agg(F.sum("weight").alias("weight"))
    )
    volumes = assignments.groupBy(F.col("community").alias("option")).agg(
        F.sum("degree").alias("volume")
    )

    is_current = F.col("option") == F.col("community")
    degree = F.col("degree")
    gain = (
        F.col("weight")
        - degree
        * (F.col("volume") - F.when(is_current, degree).otherwise(0))
        / total_weight
    )
    may_move = F.pmod(F.xxhash64("node", F.lit(seed)), F.lit(100)) < move_pct
    return (
        look_up(candidates, volumes, "option")
        .join(assignments, "node")
        .groupBy("node", "degree")
        .agg(
            F.max_by(
                "option", F.struct(is_current | may_move, gain, is_current, "option")
            ).alias("community"),
            F.max(F.when(is_current, gain)).alias("held"),
            F.max(gain).alias("best"),
        )
    )
