"""Find candidate pairs of similar unit vectors by counting collisions in query-centred windows of sorted projections.

Under a Gaussian projection, two vectors at distance d differ by d * N(0, 1). Close pairs therefore collide in most
projections and distant pairs in few, and the collision count is binomially distributed. This determines the count
that a pair at the similarity threshold reaches with any target probability (Huang et al., VLDB 2015).
"""

import math
from dataclasses import dataclass

import numpy as np

# Window half-width, as a multiple of the search radius. Values near this best separate close and distant pairs.
_WINDOW = 1.4


@dataclass(frozen=True)
class CollisionCounter:
    """Candidate generator that finds each pair with cosine similarity >= ``threshold`` with probability >= ``recall``."""

    threshold: float
    recall: float
    projections: int
    seed: int

    def collisions_needed(self) -> int:
        """Return the highest collision count that a pair at the threshold reaches with probability >= ``recall``."""
        trials = self.projections
        collision_prob = math.erf(_WINDOW / math.sqrt(2))
        tail_prob = 0.0
        for count in range(trials, 0, -1):
            tail_prob += (
                math.comb(trials, count)
                * collision_prob**count
                * (1 - collision_prob) ** (trials - count)
            )
            if tail_prob >= self.recall:
                return count
        raise ValueError(
            f"{trials} projections are too few for a recall of {self.recall}"
        )

    def candidates(self, probes: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return a probes-by-targets boolean mask of the unit-vector pairs that reach the required collision count.

        Each window is a bitset over the targets, computed as the difference of two prefixes of their sorted order.
        Counters are bit-sliced, with one array per bit, so a single operation updates 64 pairs. They are initialized
        to overflow at the required count.
        """
        directions = np.random.default_rng([self.seed, 0]).standard_normal(
            (probes.shape[1], self.projections)
        )
        half_width = _WINDOW * math.sqrt(max(2 - 2 * self.threshold, 1e-18))
        min_collisions = self.collisions_needed()
        num_words = len(targets) // 64 + 1
        bit_planes = [
            np.full((len(probes), num_words), -(-min_collisions >> bit & 1)).view(
                np.uint64
            )
            for bit in range(min_collisions.bit_length())
        ]
        candidate_bits = np.zeros((len(probes), num_words), np.uint64)
        for centres, positions in zip(
            (probes @ directions).T, (targets @ directions).T
        ):
            order = np.argsort(positions)
            prefixes = np.zeros((len(targets) + 1, num_words), np.uint64)
            prefixes[np.arange(1, len(prefixes)), order >> 6] = np.uint64(1) << (
                order & 63
            ).view(np.uint64)
            np.bitwise_or.accumulate(prefixes, out=prefixes)
            carry = prefixes[
                np.searchsorted(positions[order], centres + half_width, "right")
            ]
            carry ^= prefixes[
                np.searchsorted(positions[order], centres - half_width, "left")
            ]
            for bit_plane in bit_planes:
                bit_plane ^= carry
                carry &= ~bit_plane
            candidate_bits |= carry
        return np.unpackbits(
            candidate_bits.view(np.uint8), axis=1, count=len(targets), bitorder="little"
        ).view(bool)
