"""Vectorized BagMinHash signatures (Ertl, KDD 2018) over the word-shingle multisets of a batch of texts.

A shingle's weight is its count, so weights are already discrete. Each unit of weight of each shingle is a Poisson
process whose points are assigned to random signature components. A component stores the earliest arrival time among
the text's units, so the probability that two texts match in it is exactly their weighted Jaccard similarity.

Units are never enumerated individually. They are the leaves of a binary tree of merged processes: a shingle starts
one process per subtree that its count reaches, covering the weights (0, 1], (1, 2], (2, 4], (4, 8] and so on. Points
in the last subtree are assigned to a random leaf and rejected if that leaf is beyond the count. A process stops as
soon as it passes the signature's maximum, which for most shingles of a long text happens at its first point.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from footfall.llm.arrays import (
    SEED_INCREMENT,
    SLICE_ROW_BITS,
    mix64,
    run_indices,
    concat_ranges,
    run_offsets,
)
from footfall.llm.words import WordSpans

_SHINGLE_BITS = 64 - SLICE_ROW_BITS
# Use integer ticks so that arrival times don't depend on how the inter-arrival gaps are grouped for summation.
_TICKS_PER_UNIT = 2.0**44
_MAX_TIME = np.iinfo(np.int64).max


class ShingleBags(NamedTuple):
    """Distinct ``shingles`` per text, their ``counts`` and text indices (``owners``), and each text's total weight."""

    owners: np.ndarray
    shingles: np.ndarray
    counts: np.ndarray
    sizes: np.ndarray

    def units(self) -> np.ndarray:
        """Return one hash per shingle occurrence. The hashes two texts share represent their multiset intersection."""
        return mix64(
            np.repeat(self.shingles, self.counts)
            + concat_ranges(0, self.counts).view(np.uint64) * SEED_INCREMENT
        )


def build_shingle_bags(texts: pa.Array, width: int) -> ShingleBags:
    """Count the lowercased ``width``-word shingles in one slice of texts. A shorter text yields a single shingle."""
    words = WordSpans(pc.utf8_lower(texts))
    starts = run_offsets(words.counts + width)
    padded = np.zeros(len(words.starts) + (len(texts) + 1) * width, np.uint64)
    padded[concat_ranges(starts, words.counts)] = words.hashes()
    hashes = np.zeros(len(padded) - width, np.uint64)
    for shift in range(width):
        hashes = hashes * SEED_INCREMENT + padded[shift : shift + len(hashes)]

    # Pack the text index into the high bits so that a single sort groups the shingles of all texts.
    sizes = np.maximum(words.counts - width + 1, 1)
    keys = (
        run_indices(sizes).view(np.uint64) << _SHINGLE_BITS
        | mix64(hashes[concat_ranges(starts, sizes)]) >> SLICE_ROW_BITS
    )
    keys, counts = np.unique(keys, return_counts=True)
    return ShingleBags(
        (keys >> _SHINGLE_BITS).view(np.int64),
        keys & (2**_SHINGLE_BITS - 1),
        counts,
        sizes,
    )


def compute_signatures(bags: ShingleBags, num_components: int) -> np.ndarray:
    """Return one signature per text, as a row of ``num_components`` minimum arrival times."""
    subtree_counts = np.frexp(bags.counts - 1)[1] + 1
    shingle_idx = run_indices(subtree_counts)
    height = concat_ranges(0, subtree_counts)
    lower_bound = (1 << height) >> 1
    text_idx, rate, weight = (
        bags.owners[shingle_idx],
        np.maximum(lower_bound, 1),
        bags.counts[shingle_idx] - lower_bound,
    )
    seed = mix64(bags.shingles[shingle_idx] | height.view(np.uint64) << _SHINGLE_BITS)
    elapsed = np.zeros(len(seed), np.int64)
    # Each iteration draws about two points per component per text, split across processes in proportion to rate.
    draws = -(-2 * num_components * rate // bags.sizes[text_idx])

    signatures = np.full((len(bags.sizes), num_components), _MAX_TIME)
    while len(seed):
        process_idx = run_indices(draws)
        last_draw_idx = np.cumsum(draws) - 1
        random_bits = mix64(
            seed[process_idx] + concat_ranges(1, draws).view(np.uint64) * SEED_INCREMENT
        )
        uniform = ((random_bits >> 16).view(np.int64) + 0.5) * 2.0**-48
        times = np.cumsum(
            (np.log(uniform) * (-_TICKS_PER_UNIT / rate)[process_idx]).astype(np.int64)
        )
        times += (elapsed - np.append(0, times[last_draw_idx[:-1]]))[process_idx]
        flat_idx = (text_idx * num_components)[process_idx] + (
            (random_bits & 0xFFFF).view(np.int64) * num_components >> 16
        )
        elapsed = times[last_draw_idx]

        partial_idx = np.flatnonzero((weight < rate)[process_idx])
        leaves = mix64(random_bits[partial_idx]).view(np.int64) & (
            rate[process_idx[partial_idx]] - 1
        )
        times[partial_idx[leaves >= weight[process_idx[partial_idx]]]] = _MAX_TIME
        np.minimum.at(signatures.ravel(), flat_idx, times)

        seed += draws.view(np.uint64) * SEED_INCREMENT
        active = np.flatnonzero(elapsed < signatures.max(axis=1)[text_idx])
        text_idx, rate, weight, seed, elapsed, draws = (
            state[active] for state in (text_idx, rate, weight, seed, elapsed, draws)
        )
    return signatures


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into ``num_bands`` equal LSH bands and hash each band together with its index."""
    bands = signatures.view(np.uint64).reshape(len(signatures), num_bands, -1)
    keys = np.arange(num_bands, dtype=np.uint64) * SEED_INCREMENT
    for component in range(bands.shape[2]):
        keys = mix64(keys + bands[:, :, component])
    return keys.view(np.int64)
