"""Cluster near-duplicate embeddings: generate candidates by collision counting, then verify by exact cosine similarity.

A projection window contains a fixed fraction of all vectors, so counting over the whole table would be quadratic.
Vectors are therefore first routed to cells (LSH buckets) of bounded size by several rounds of random-hyperplane
hashing, and collisions are counted within each cell. The number of rounds and the required collision count are both
derived from the target recall, so the recall guarantee holds at any table size.

Identical vectors are deduplicated first, and oversized cells are split into tiles. A pair is counted only in the
first round in which it shares a cell. Each tile can thus return one row per linked vector; pairs are never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.collision_counting import CollisionCounter
from footfall.llm.linking import (
    find_components,
    label_components,
    with_component,
    with_tiles,
)
from footfall.llm.tables import fingerprint, store, store_and_measure
from footfall.llm.vectors import to_padded_matrix, is_finite
from footfall.operators.joins import look_up

# Each pass frees its shuffle files before the next starts, so this caps the number of copies of a vector on disk.
_ROUTINGS_PER_PASS = 8
_LINK_SCHEMA = "node long, links long, root long"


def cluster_duplicate_embeddings(
    vectors: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.995,
    projections: int = 48,
    cell_size: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vectors``.

    Two rows are linked if the double-precision cosine similarity of their ``embedding`` arrays is at least
    ``threshold``. Each such pair is found with probability at least ``recall``, with no false positives.
    ``component_id`` is the smallest id in the row's connected component, and the row with that id is kept.

    Vectors that are null, empty or all zero, or contain a null or non-finite element, are never linked. Shorter
    vectors are zero-padded. Duplicate rows are counted separately and link to each other. A row with a null id links
    as usual but is never kept. Other columns are ignored, and empty input produces no rows.
    """
    embedding = F.col("embedding")
    is_valid = is_finite(embedding) & F.exists(embedding, lambda x: x != 0)
    rows = vectors.select(
        F.col("vec_id").cast("long"), F.when(is_valid, embedding).alias("embedding")
    )
    distinct = rows.dropna(subset="embedding").groupBy("embedding")
    distinct = distinct.agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
    )
    nodes, metrics = store_and_measure(
        distinct.select(
            "*", F.monotonically_increasing_id().alias("node"), *fingerprint(embedding)
        ),
        size=F.count("*"),
    )

    # Routing and collision counting miss pairs independently, so each targets the square root of the recall.
    routing = Routing.for_recall(
        metrics["size"] / cell_size, threshold, math.sqrt(recall), seed
    )
    counter = CollisionCounter(threshold, math.sqrt(recall), projections, seed)
    distinct = nodes.select("node", "copies", "embedding")
    routed = store(
        distinct.mapInArrow(
            routing.add_cells, f"{distinct.schema.toDDL()}, cells array<long>"
        )
    )
    passes = [
        _find_links(routed, start, counter, cell_size)
        for start in range(0, routing.turns, _ROUTINGS_PER_PASS)
    ]
    links = reduce(DataFrame.union, map(store, passes))

    components = find_components(
        links.select(F.col("node").alias("source"), F.col("root").alias("target"))
    )
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = with_component(
        nodes.drop("embedding").join(link_counts, "node", "left"), components
    )
    nodes = look_up(
        nodes,
        nodes.groupBy("component").agg(F.min("first_id").alias("component_id")),
        "component",
    )

    n_links = F.zeroifnull("links") + F.col("copies") - 1
    clustered = look_up(
        rows.dropna(subset="embedding").select("vec_id", *fingerprint(embedding)),
        nodes,
        ["high", "low"],
    )
    invalid_rows = rows.filter(embedding.isNull()).select("vec_id", F.lit(0), "vec_id")
    result = clustered.select("vec_id", n_links.alias("n_links"), "component_id").union(
        invalid_rows
    )
    return result.withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))
    )


@dataclass(frozen=True)
class Routing:
    """LSH scheme that assigns each vector to one cell in each of ``turns`` rounds, using ``bits`` random hyperplanes."""

    bits: int
    turns: int
    seed: int

    @classmethod
    def for_recall(
        cls, min_cells: float, threshold: float, recall: float, seed: int
    ) -> "Routing":
        """Create a routing with at least ``min_cells`` cells and enough rounds to reach ``recall`` at ``threshold``."""
        bits = math.ceil(math.log2(max(min_cells, 1)))
        miss_prob = 1 - (1 - math.acos(threshold) / math.pi) ** bits
        return cls(
            bits, math.ceil(math.log(1 - recall, miss_prob)) if miss_prob else 1, seed
        )

    def add_cells(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = to_padded_matrix(batch["embedding"], np.float64)
            planes = np.random.default_rng([self.seed, 1]).standard_normal(
                (vectors.shape[1], self.turns * self.bits)
            )
            sign_bits = (vectors @ planes > 0).reshape(
                len(vectors) * self.turns, self.bits
            )
            cells = pa.FixedSizeListArray.from_arrays(
                sign_bits @ (1 << np.arange(self.bits)), self.turns
            )
            yield batch.append_column("cells", cells.cast(pa.list_(pa.int64())))


def _find_links(
    routed: DataFrame, start_round: int, counter: CollisionCounter, cell_size: int
) -> DataFrame:
    """Find the links in each tile for one pass, covering the routing rounds starting at ``start_round``."""

    def link_tile(tile: pa.Table) -> pa.Table:
        return _find_tile_links(tile, counter)

    pass_cells = F.slice("cells", start_round + 1, _ROUTINGS_PER_PASS)
    assignments = routed.select("node", F.posexplode(pass_cells).alias("turn", "cell"))
    assignments = assignments.withColumn("turn", F.col("turn") + start_round)
    cells = assignments.groupBy("turn", "cell").agg(
        F.ceil(F.count("*") / cell_size).alias("blocks")
    )
    blocks = F.col("blocks")
    tiles = with_tiles(
        look_up(assignments, cells, ["turn", "cell"]),
        F.pmod(F.xxhash64("node"), blocks),
        blocks,
        blocks,
    )
    tiles = (
        tiles.drop("blocks")
        .join(routed, "node")
        .withColumn("cells", F.slice("cells", 1, F.col("turn")))
    )
    return tiles.groupBy("turn", "cell", "probe_block", "target_block").applyInArrow(
        link_tile, _LINK_SCHEMA
    )


def _find_tile_links(tile: pa.Table, counter: CollisionCounter) -> pa.Table:
    """Return the number of linked rows and the local component ``root`` for each vector with new links in this tile."""
    vectors = to_padded_matrix(tile["embedding"], np.float64)
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    squared_norms = np.square(vectors).sum(axis=1)
    unit_vectors = vectors / np.sqrt(squared_norms)[:, None]
    probes, targets = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("is_probe", "is_target")
    )

    candidates = counter.candidates(unit_vectors[probes], unit_vectors[targets])
    if tile["probe_block"][0] == tile["target_block"][0]:
        candidates = np.triu(candidates, 1)
    rows = candidates.any(axis=1)
    columns = candidates.any(axis=0)
    probes = probes[rows]
    targets = targets[columns]
    candidates = candidates[rows][:, columns]
    for cells in to_padded_matrix(tile["cells"], np.int64).T[: tile["turn"][0].as_py()]:
        candidates &= cells[probes, None] != cells[targets]
    cosines = (
        vectors[probes]
        @ vectors[targets].T
        / np.sqrt(np.outer(squared_norms[probes], squared_norms[targets]))
    )
    rows, columns = np.nonzero(candidates & (cosines >= counter.threshold))
    left, right = probes[rows], targets[columns]

    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    link_counts = np.bincount(left, copies[right], len(nodes)) + np.bincount(
        right, copies[left], len(nodes)
    )
    roots = nodes[label_components(len(nodes), left, right)]
    return pa.table(
        {"node": nodes, "links": link_counts.astype(np.int64), "root": roots}
    ).filter(link_counts > 0)
