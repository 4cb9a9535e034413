"""MinHash signatures and Chosen Path trees, which tend to route similar signatures to the same nodes.

See Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import count

import numpy as np

from menagerie.llm.batches import sizes_to_offsets, sizes_to_segment_ids, concat_ranges
from menagerie.llm.words import GOLDEN_RATIO_64, mix64

SIGNATURE_SIZE = 128

_SHINGLES_PER_PASS = 1 << 16


def compute_minhash_signatures(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute each set's signature: the low 16 bits of its minimum under each of ``SIGNATURE_SIZE`` permutations."""
    hash_params = (
        mix64(np.arange(1, SIGNATURE_SIZE + 1, dtype=np.uint64) * GOLDEN_RATIO_64)
        .view(np.uint32)
        .reshape(-1, 2)
    )
    minima = np.full((SIGNATURE_SIZE, len(sizes)), np.iinfo(np.uint32).max, np.uint32)
    tokens = shingles.astype(np.uint32)
    offsets = sizes_to_offsets(sizes)
    set_ids = sizes_to_segment_ids(sizes)
    # Each chunk is small enough to stay in the CPU cache while all permutations are applied to it.
    for start in range(0, len(tokens), _SHINGLES_PER_PASS):
        chunk = slice(start, start + _SHINGLES_PER_PASS)
        chunk_set_ids = np.unique(set_ids[chunk])
        chunk_offsets = np.maximum(offsets[chunk_set_ids] - start, 0)
        chunk_minima = [
            np.minimum.reduceat(tokens[chunk] * (a | 1) + b, chunk_offsets)
            for a, b in hash_params
        ]
        minima[:, chunk_set_ids] = np.minimum(minima[:, chunk_set_ids], chunk_minima)
    return np.ascontiguousarray(minima.T, np.uint16)


@dataclass(frozen=True)
class ChosenPathForest:
    """A forest sized so two sets with similarity ``threshold`` share a node at ``depth`` with probability ``recall``.

    Each node is identified by a hash of its path. It samples ``1 / threshold`` signature positions on average and has
    one child per value at those positions. Two sets at the threshold therefore share one child on average, while less
    similar sets quickly diverge.
    """

    threshold: float
    recall: float
    depth: int

    def __post_init__(self):
        if not 0.5 <= self.threshold <= 1 or not 0 < self.recall < 1:
            raise ValueError(
                "the threshold must be from 0.5 to 1, and the recall between 0 and 1"
            )

    def roots(self) -> list[int]:
        """Return one root per tree needed to reach the target recall, accounting for MinHash estimation error."""
        n_matches = np.arange(SIGNATURE_SIZE + 1)
        binomial_coeffs = np.array(
            [float(math.comb(SIGNATURE_SIZE, k)) for k in n_matches]
        )
        likelihood = (
            binomial_coeffs
            * self.threshold**n_matches
            * (1 - self.threshold) ** (SIGNATURE_SIZE - n_matches)
        )
        extra_sample_prob, min_samples = math.modf(1 / self.threshold)
        miss_prob = np.zeros(len(n_matches))
        for _ in range(self.depth):
            sample_miss_prob = 1 - n_matches / SIGNATURE_SIZE * (1 - miss_prob)
            miss_prob = sample_miss_prob**min_samples * (
                1 - extra_sample_prob + extra_sample_prob * sample_miss_prob
            )
        n_trees = next(
            n_trees
            for n_trees in count(1)
            if likelihood @ miss_prob**n_trees <= 1 - self.recall
        )
        return mix64(np.arange(1, n_trees + 1, dtype=np.uint64)).view(np.int64).tolist()

    def descend(
        self,
        all_signatures: np.ndarray,
        set_ids: np.ndarray,
        nodes: np.ndarray,
        levels: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand (set id, node) pairs into the pairs reached ``levels`` levels further down the trees."""
        extra_sample_prob, min_samples = math.modf(1 / self.threshold)
        nodes = nodes.view(np.uint64)
        for _ in range(levels):
            n_samples = int(min_samples) + ((nodes >> 32) < extra_sample_prob * 2**32)
            parent = sizes_to_segment_ids(n_samples)
            sample_number = concat_ranges(np.ones_like(n_samples), n_samples).astype(
                np.uint64
            )
            sample_hashes = mix64(nodes[parent] + sample_number * GOLDEN_RATIO_64)
            set_ids = set_ids[parent]
            nodes = mix64(
                sample_hashes
                + all_signatures[
                    set_ids, (sample_hashes % SIGNATURE_SIZE).astype(np.int64)
                ]
            )
        return set_ids, nodes.view(np.int64)
