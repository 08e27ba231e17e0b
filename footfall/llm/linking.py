"""Helpers shared by both near-duplicate operators: tiling skewed buckets and finding connected components."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.tables import store, store_and_measure
from footfall.operators.graphs import connected_components
from footfall.operators.joins import look_up

_EDGES_PER_TASK = 1_000_000


def with_tiles(
    df: DataFrame, block: Column, num_probe_blocks: Column, num_blocks: Column
) -> DataFrame:
    """Replicate each row of a bucket to every (``probe_block``, ``target_block``) tile that includes its ``block``.

    Each of the first ``num_probe_blocks`` blocks is paired with itself and every later block in exactly one tile, so a
    tile holds at most two blocks regardless of bucket size. ``is_probe`` and ``is_target`` mark a row's side.
    """
    own_block = F.col("block")
    other_block = F.col("other_block")
    num_tiles = F.when(own_block < num_probe_blocks, num_blocks).otherwise(
        num_probe_blocks
    )
    replicated = df.withColumn("block", block).withColumn(
        "other_block", F.explode(F.sequence(F.lit(0), num_tiles - 1))
    )
    tile_columns = {
        "probe_block": F.least(own_block, other_block),
        "target_block": F.greatest(own_block, other_block),
        "is_probe": own_block <= other_block,
        "is_target": own_block >= other_block,
    }
    return replicated.withColumns(tile_columns).drop("block", "other_block")


def find_components(
    edges: DataFrame, edges_per_task: int = _EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` in the ``source``/``target`` edge list to the representative of its connected ``component``.

    Edges are counted first. Up to ``edges_per_task`` are merged in one task; larger graphs use join-based contraction.
    """
    edges, stats = store_and_measure(
        edges.select("source", "target").distinct(), size=F.count("*")
    )
    if stats["size"] > edges_per_task:
        return store(connected_components(edges))
    return store(
        edges.coalesce(1).mapInArrow(_merge_components, "node long, component long")
    )


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``. An isolated node is its own component."""
    return look_up(df, components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def label_components(
    num_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to ``num_nodes`` - 1 with their component's smallest node, using hooking and pointer jumping."""
    roots = np.arange(num_nodes)
    while len(sources):
        np.minimum.at(roots, np.maximum(sources, targets), np.minimum(sources, targets))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        sources, targets = roots[sources], roots[targets]
        is_unmerged = sources != targets
        sources = sources[is_unmerged]
        targets = targets[is_unmerged]
    return roots


def _merge_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if edge_arrays := [
        np.column_stack([batch["source"], batch["target"]]) for batch in batches
    ]:
        nodes, endpoints = np.unique(
            np.concatenate(edge_arrays).ravel(), return_inverse=True
        )
        roots = label_components(len(nodes), endpoints[0::2], endpoints[1::2])
        yield pa.record_batch({"node": nodes, "component": nodes[roots]})
