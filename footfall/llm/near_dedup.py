"""Cluster near-duplicate documents using BagMinHash LSH for candidates and exact weighted Jaccard for verification.

Identical texts are deduplicated first. The members of each LSH bucket are then verified in two passes, which together
produce the same connected components as an all-pairs comparison:

1. Compare every member with the bucket's pivot. This clusters a group of near duplicates of any size in linear time.
2. If a bucket still spans several components, compare the members outside its largest component with all members, in
   tiles of bounded size. A tile returns only the edges that merge two components. Documents that merely share a
   passage are pruned beforehand, in linear time, because they have too many unique shingles to reach the threshold.

Shingles are recomputed for documents in a candidate pair, so the shingles of all other documents are never stored.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import run_indices, split_batches
from footfall.llm.bag_minhash import (
    compute_band_keys,
    build_shingle_bags,
    compute_signatures,
)
from footfall.llm.linking import find_components, with_component, with_tiles
from footfall.llm.tables import (
    NULL_ID_SENTINEL,
    document_key,
    fingerprint,
    with_document_key,
    spread,
    store,
    stored_alone,
    text_or_empty,
    unpack_rows,
)
from footfall.operators.joins import look_up

_HASH_COLUMNS = ["high", "low"]
_TILE_KEYS = ["bucket", "probe_block", "target_block"]
# A document's load is its shingle count plus this overhead, which bounds a block's row count as well as its bytes.
_ROW_OVERHEAD = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity s becomes a candidate with probability 1 - (1 - s**band_size)**bands: by default 99.995% at
    the threshold. ``block_load`` is roughly the number of shingles on one side of a tile and does not affect results.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_size: int = 5
    block_load: int = 1 << 20


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each row of ``docs`` to a near-duplicate cluster.

    Returns one row per input row with ``doc_id``, ``class_id``, ``class_size`` (the cluster's row count) and ``kept``.

    Two documents match if their shingle multisets have a weighted Jaccard similarity (the sum of the minimum counts
    over the sum of the maximum counts) of at least the threshold. A cluster is a connected component of these matches.
    Its ``class_id`` is its smallest ``doc_id``, and that document is marked as ``kept``.

    Text is lowercased and split on ASCII whitespace. A text shorter than one shingle matches only texts with the same
    words, so null, empty and blank texts form one cluster. Long texts are not truncated. Null ids sort last, so
    ``class_id`` is null only if every id in the cluster is null. Rows with the same id and text get the same result;
    ties between different texts with the same id go to the smaller hash. Other columns are ignored, and empty input
    returns no rows.
    """
    is_representative = F.col("document") == F.col("keeper")
    return _assign_clusters(docs, similarity).select(
        "doc_id",
        F.nullif("keeper.id", F.lit(NULL_ID_SENTINEL)).alias("class_id"),
        "class_size",
        is_representative.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return exactly one full row per cluster from `cluster_near_duplicates`, even if that row repeats in the input."""
    representatives = (
        _assign_clusters(docs, similarity)
        .filter("document = keeper")
        .select("document")
        .distinct()
    )
    return unpack_rows(
        with_document_key(docs)
        .dropDuplicates(["document"])
        .join(representatives, "document", "semi")
    )


@stored_alone
def _assign_clusters(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's ``doc_id`` and ``document`` key, with its cluster's representative (``keeper``) and ``class_size``."""
    texts = docs.select(
        F.col("doc_id").cast("long"), document_key(), text_or_empty().alias("text")
    )
    hashed_docs = spread(texts).select(
        "*", *fingerprint(F.col("text")), F.monotonically_increasing_id().alias("node")
    )
    schema = (
        f"{hashed_docs.drop('text').schema.toDDL()}, load long, buckets array<long>"
    )
    hashed_docs = store(
        hashed_docs.mapInArrow(
            partial(_compute_batch_band_keys, similarity=similarity), schema
        )
    )
    nodes = store(
        hashed_docs.groupBy(*_HASH_COLUMNS).agg(
            F.min("node").alias("node"),
            F.min("document").alias("document"),
            F.count("*").alias("copies"),
            F.first("load").alias("load"),
            F.first("buckets").alias("buckets"),
        )
    )

    members = store(_find_bucket_members(nodes))
    candidates = nodes.join(members, "node", "semi").select("node", "document")
    candidate_texts = (
        texts.join(candidates, "document")
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    bags = store(
        candidate_texts.mapInArrow(
            partial(_shingle_batches, similarity=similarity),
            "node long, bag array<long>",
        )
    )

    pivot_components = find_components(
        _verify_candidates(
            _build_pivot_tiles(members, similarity.block_load), bags, similarity
        )
    )
    remaining_members = _prune_candidates(
        members.filter("node != pivot AND members > 2"), bags, similarity.threshold
    )
    remaining_members = store(with_component(remaining_members, pivot_components))
    remaining_edges = _verify_candidates(
        _remaining_tiles(remaining_members, similarity.block_load), bags, similarity
    )
    nodes = with_component(
        nodes.drop("buckets"), find_components(remaining_edges.union(pivot_components))
    )

    clusters = nodes.groupBy("component").agg(
        F.min("document").alias("keeper"), F.sum("copies").alias("class_size")
    )
    clusters_by_hash = look_up(
        nodes.select(*_HASH_COLUMNS, "component"), clusters, "component"
    )
    return look_up(
        hashed_docs.select("doc_id", "document", *_HASH_COLUMNS),
        clusters_by_hash,
        _HASH_COLUMNS,
    ).drop(*_HASH_COLUMNS, "component")


def _find_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return the nodes of each LSH ``bucket`` with multiple ``members``, using the smallest node id as its ``pivot``."""
    entries = nodes.select("node", "load", F.explode("buckets").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.count("*").alias("members")
    )
    return look_up(entries, buckets.filter("members > 1"), "bucket")


def _hash_to_block(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node"), blocks)


def _build_pivot_tiles(members: DataFrame, block_load: int) -> DataFrame:
    """Build tiles that compare each pivot exactly once with every other member of its buckets."""
    pivot_pairs = store(
        members.filter("node != pivot").select("pivot", "node", "load").distinct()
    )
    block_counts = pivot_pairs.groupBy("pivot").agg(
        F.ceil(F.sum("load") / block_load).alias("blocks")
    )
    targets = look_up(pivot_pairs, block_counts, "pivot").select(
        "pivot",
        "node",
        _hash_to_block(F.col("blocks")).alias("target_block"),
        F.lit(False).alias("is_probe"),
    )
    probes = block_counts.select(
        "pivot",
        "pivot",
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)),
        F.lit(True),
    )
    tile_columns = {
        "probe_block": F.lit(0),
        "is_target": ~F.col("is_probe"),
        "component": F.col("node"),
    }
    return (
        targets.union(probes)
        .withColumnRenamed("pivot", "bucket")
        .withColumns(tile_columns)
    )


def _prune_candidates(
    members: DataFrame, bags: DataFrame, threshold: float
) -> DataFrame:
    """Drop members whose fraction of shared shingles, an upper bound on their similarity, is below the threshold."""
    shingles = bags.join(members, "node", "semi").select(
        "node", F.explode("bag").alias("unit")
    )
    doc_frequencies = shingles.groupBy("unit").agg(
        F.min("node").alias("node"), F.count("*").alias("holders")
    )
    unique_counts = (
        doc_frequencies.filter("holders = 1")
        .groupBy("node")
        .agg(F.count("*").alias("private"))
    )
    bag_size = F.col("load") - _ROW_OVERHEAD
    return members.join(unique_counts, "node", "left").filter(
        (bag_size - F.zeroifnull("private")) / bag_size >= threshold
    )


def _remaining_tiles(members: DataFrame, block_load: int) -> DataFrame:
    """Build tiles that cover every pair in a bucket, except pairs within its largest component."""
    component_loads = members.groupBy("bucket", "component").agg(
        F.sum("load").alias("load")
    )
    buckets = component_loads.groupBy("bucket").agg(
        F.max(F.struct("load", "component"))["component"].alias("largest"),
        F.ceil(F.max("load") / block_load).alias("inner_blocks"),
        F.ceil((F.sum("load") - F.max("load")) / block_load).alias("outer_blocks"),
    )
    inner = F.col("inner_blocks")
    outer = F.col("outer_blocks")
    block = F.when(
        F.col("component") == F.col("largest"), outer + _hash_to_block(inner)
    ).otherwise(_hash_to_block(outer))
    return with_tiles(
        look_up(members, buckets.filter(outer > 0), "bucket"),
        block,
        outer,
        outer + inner,
    )


def _verify_candidates(
    tiles: DataFrame, bags: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify each tile's candidate pairs and return the edges (``source``, ``target``) between matching components."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _find_tile_links(tile, similarity.threshold)

    tile_rows = tiles.select(
        *_TILE_KEYS, "node", "component", "is_probe", "is_target"
    ).join(bags, "node")
    return tile_rows.groupBy(*_TILE_KEYS).applyInArrow(
        verify_tile, "source long, target long"
    )


def _compute_batch_band_keys(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        bags = build_shingle_bags(batch["text"], similarity.shingle_words)
        band_keys = compute_band_keys(
            compute_signatures(bags, similarity.bands * similarity.band_size),
            similarity.bands,
        )
        buckets = pa.FixedSizeListArray.from_arrays(
            band_keys.ravel(), similarity.bands
        ).cast(pa.list_(pa.int64()))
        load = pa.array(bags.sizes + _ROW_OVERHEAD)
        yield batch.drop_columns("text").append_column("load", load).append_column(
            "buckets", buckets
        )


def _shingle_batches(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        bags = build_shingle_bags(batch["text"], similarity.shingle_words)
        shingles = pa.ListArray.from_arrays(
            np.append(0, np.cumsum(bags.sizes)), bags.units().view(np.int64)
        )
        yield pa.record_batch({"node": batch["node"], "bag": shingles})


def _find_tile_links(tile: pa.Table, threshold: float) -> pa.Table:
    """Compare each probe with all targets in one vectorized step, merge matching components and return the edges."""
    bags = tile["bag"].combine_chunks()
    sizes = bags.value_lengths().to_numpy()
    encoded = bags.flatten().dictionary_encode()
    shingle_ids = encoded.indices.to_numpy()
    row_indices = run_indices(sizes)
    end_offsets = np.cumsum(sizes)
    is_target = tile["is_target"].to_numpy()
    can_overlap = is_target[row_indices] & (np.bincount(shingle_ids)[shingle_ids] > 1)
    target_shingles = shingle_ids[can_overlap].astype(np.intp)
    target_rows = row_indices[can_overlap]

    components = tile["component"].to_numpy().copy()
    sources = []
    targets = []
    in_probe = np.zeros(len(encoded.dictionary), bool)
    for probe in np.flatnonzero(tile["is_probe"].to_numpy()):
        size = sizes[probe]
        probe_component = components[probe]
        is_candidate = (
            is_target
            & (components != probe_component)
            & (np.minimum(sizes, size) / np.maximum(sizes, size) >= threshold)
        )
        if not is_candidate.any():
            continue
        probe_shingles = shingle_ids[end_offsets[probe] - size : end_offsets[probe]]
        in_probe[probe_shingles] = True
        overlap = np.bincount(target_rows, in_probe[target_shingles], len(sizes))
        in_probe[probe_shingles] = False

        matched_components = np.unique(
            components[is_candidate & (overlap / (sizes + size - overlap) >= threshold)]
        )
        components[np.isin(components, matched_components)] = probe_component
        sources += [probe_component] * len(matched_components)
        targets += matched_components.tolist()
    return pa.table(
        {
            "source": pa.array(sources, pa.int64()),
            "target": pa.array(targets, pa.int64()),
        }
    )
