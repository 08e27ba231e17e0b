"""Byte-level context-tree weighting (Willems, Shtarkov and Tjalkens, 1995), computed from a table of n-gram counts.

Each byte is decomposed into eight binary decisions, and each of the 255 possible decisions has a context tree over
the preceding bytes. A node's weighted probability is half the Krichevsky-Trofimov (KT) estimate of its observed bits,
plus half the product of its children's weighted probabilities. The KT estimate depends only on counts, not on order,
so the trees can be weighted after a parallel count. The next bit's probability is a mixture of the estimates at all
depths, in proportion to their share of the weighted probability.

A ``gram`` is an integer holding the predicted byte in its top byte, followed by the context, most recent byte first.
Subtrees are sharded by the two most recent bytes. Only the two levels above them, at most 65,535 nodes, are collected
to the driver and broadcast.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import concat_ranges
from footfall.llm.words import byte_windows, concat_text_bytes

DEPTHS = range(2, 7)

_SHARED_LEVELS = 2
_GRAMS_PER_SHARD = 50_000
_TOTAL_COLUMNS = ["zeros", "ones", "below"]


def extract_byte_ngrams(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte's n-gram and the count per text. Texts must not contain newlines, which mark start and end."""
    data, offsets = concat_text_bytes(texts, "\n" * 7, "\n")
    ngrams = byte_windows(data + bytes(7)) >> 8 * (7 - depth)
    is_valid = np.ones(len(ngrams), bool)
    is_valid[concat_ranges(offsets[1:] - 7, np.full(len(texts), 7))] = False
    return ngrams.view(np.int64)[is_valid], np.diff(offsets) - 7


def compute_code_lengths(
    ngrams: DataFrame, depth: int, grams_per_shard: int = _GRAMS_PER_SHARD
) -> DataFrame:
    """Return the code length in ``bits`` of each distinct ``gram``'s predicted byte, after training on ``count``.

    Counts may be 0. ``ngrams`` is scanned three times, so it should be materialized. A two-byte context has at most
    256**(``depth`` - 1) distinct n-grams regardless of its frequency, which bounds skew.
    """
    num_shards = ngrams.count() // grams_per_shard + 1
    shard_key = F.shiftright("gram", 8 * (depth - _SHARED_LEVELS)) % 256**_SHARED_LEVELS
    sharded = ngrams.withColumn(
        "shard", F.pmod(F.xxhash64(shard_key), F.lit(num_shards))
    ).groupBy("shard")

    def compute_parent_stats(shard: pa.Table) -> pa.Table:
        return pa.concat_tables(
            pa.table(parents._asdict())
            for _, _, parents in _iter_bit_decisions(shard, depth)
        )

    partials = sharded.applyInArrow(
        compute_parent_stats, "node long, zeros double, ones double, below double"
    )
    totals = (
        partials.groupBy("node")
        .agg(*(F.sum(name).alias(name) for name in _TOTAL_COLUMNS))
        .toArrow()
        .sort_by("node")
    )
    totals = _NodeStats(*(totals[name].to_numpy() for name in _NodeStats._fields))
    top_broadcast = ngrams.sparkSession.sparkContext.broadcast(
        (totals.node, *_weight_tree_levels(totals, _SHARED_LEVELS)[0])
    )

    def score_shard(shard: pa.Table) -> pa.Table:
        top_nodes, *top_mixture = top_broadcast.value
        bits = np.zeros(len(shard))
        for (leaves, outcomes), deep, _ in _iter_bit_decisions(shard, depth):
            parent_idx = np.searchsorted(
                top_nodes, leaves >> 8 * (depth - _SHARED_LEVELS + 1)
            )
            shallow = _Mixture(*(field[parent_idx] for field in top_mixture))
            prob = np.where(
                outcomes,
                shallow.one + shallow.rest * deep.one,
                shallow.zero + shallow.rest * deep.zero,
            )
            bits -= np.log2(prob)
        return pa.table({"gram": shard["gram"], "bits": bits})

    return sharded.applyInArrow(score_shard, "gram long, bits double")


class _NodeStats(NamedTuple):
    """Per-row contributions to a ``node``: bit counts and the child log weighted probability (None for leaves)."""

    node: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    below: np.ndarray | None


class _Mixture(NamedTuple):
    """The probability mass a range of levels assigns to each bit value, and the ``rest`` left for deeper levels."""

    zero: np.ndarray
    one: np.ndarray
    rest: np.ndarray


def _iter_bit_decisions(
    shard: pa.Table, depth: int
) -> Iterator[tuple[tuple[np.ndarray, np.ndarray], _Mixture, _NodeStats]]:
    """Yield the n-grams' leaves and outcomes, subtree mixture and parent stats for each of the eight bit positions."""
    ngrams = shard["gram"].to_numpy()
    counts = shard["count"].to_numpy().astype(np.float64)
    prefixed_byte = 256 + (ngrams >> 8 * depth)
    context = ngrams % 256**depth
    for bit_idx in range(8):
        leaves = (prefixed_byte >> bit_idx + 1) << 8 * depth | context
        outcomes = prefixed_byte >> bit_idx & 1
        stats = _NodeStats(leaves, counts * (1 - outcomes), counts * outcomes, None)
        yield (leaves, outcomes), *_weight_tree_levels(
            stats, depth - _SHARED_LEVELS + 1
        )


def _weight_tree_levels(
    stats: _NodeStats, num_levels: int
) -> tuple[_Mixture, _NodeStats]:
    """Weight ``num_levels`` levels bottom-up. Return the mixture for each input row and the parent level's stats."""
    mixture = _Mixture(0.0, 0.0, 1.0)
    ancestor_idx = np.arange(len(stats.node))
    for _ in range(num_levels):
        nodes, node_idx = np.unique(stats.node, return_inverse=True)
        zeros = np.bincount(node_idx, stats.zeros)
        ones = np.bincount(node_idx, stats.ones)
        log_kt = (
            _log_gamma(zeros + 0.5)
            + _log_gamma(ones + 0.5)
            - _log_gamma(zeros + ones + 1)
            - math.log(math.pi)
        )
        if stats.below is None:
            log_prob = log_kt
            kt_weight = np.ones(len(nodes))
            child_weight = np.zeros(len(nodes))
        else:
            log_children = np.bincount(node_idx, stats.below)
            log_sum = np.logaddexp(log_kt, log_children)
            log_prob = log_sum - math.log(2)
            kt_weight = np.exp(log_kt - log_sum)
            child_weight = np.exp(log_children - log_sum)

        ancestor_idx = node_idx[ancestor_idx]
        scale = kt_weight / (zeros + ones + 1)
        remaining_weight = child_weight[ancestor_idx]
        mixture = _Mixture(
            (scale * (zeros + 0.5))[ancestor_idx] + remaining_weight * mixture.zero,
            (scale * (ones + 0.5))[ancestor_idx] + remaining_weight * mixture.one,
            remaining_weight * mixture.rest,
        )
        stats = _NodeStats(nodes >> 8, zeros, ones, log_prob)
    return mixture, stats


def _log_gamma(values: np.ndarray) -> np.ndarray:
    distinct, inverse = np.unique(values, return_inverse=True)
    return np.array([math.lgamma(value) for value in distinct.tolist()], np.float64)[
        inverse
    ]
