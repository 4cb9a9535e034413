"""SimHash fingerprints for word windows, and an index for finding all fingerprints within a Hamming radius."""

from __future__ import annotations

from itertools import combinations

import numpy as np

from menagerie.llm.batches import sizes_to_offsets, concat_ranges

# The per-bit count of ones in a window must fit in one byte.
MAX_WINDOW = 255

# The (bit offset, width) of each fingerprint block.
_BLOCKS = ((0, 22), (22, 21), (43, 21))


class WindowFingerprints:
    """Prefix sums over word hash bits, used to compute any window's fingerprint with a single subtraction."""

    def __init__(self, word_hashes: np.ndarray):
        # Pack eight one-byte counters into each uint64. Carries between them cancel out when subtracting prefix sums.
        bits = np.unpackbits(word_hashes.view(np.uint8)).view(np.uint64).reshape(-1, 8)
        self._sums = np.zeros((len(bits) + 1, 8), np.uint64)
        np.cumsum(bits, axis=0, out=self._sums[1:])

    def at(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Return each window's 64-bit fingerprint, the bitwise majority of its word hashes."""
        bit_counts = self._sums.take(starts + width, axis=0)
        bit_counts -= self._sums.take(starts, axis=0)
        return np.packbits(bit_counts.ravel().view(np.uint8) > width // 2).view(
            np.uint64
        )


class HammingIndex:
    """Multi-index hashing, based on Norouzi, Punjani and Fleet, "Fast Search in Hamming Space" (2012).

    Two fingerprints within ``radius`` differ by at most ``radius // 3`` bits in one of their three blocks. Each
    block's table indexes a fingerprint under every value within that distance, so three lookups find all matches.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = []
        for shift, width in _BLOCKS:
            bit_subsets = (
                bits
                for n in range(radius // len(_BLOCKS) + 1)
                for bits in combinations(range(width), n)
            )
            flip_masks = np.array(
                [sum(1 << bit for bit in bits) for bits in bit_subsets], np.int32
            )
            keys = (
                _extract_bit_block(fingerprints, shift, width).astype(np.int32)[:, None]
                ^ flip_masks
            ).ravel()
            counts = np.bincount(keys, minlength=1 << width)
            postings = (np.argsort(keys) // len(flip_masks)).astype(np.int32)
            self._tables.append(
                (counts > 0, sizes_to_offsets(counts).astype(np.int32), postings)
            )

    def near(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return query and fingerprint indices of pairs within the radius. A pair may appear up to three times."""
        matches = []
        for (shift, width), (is_occupied, offsets, postings) in zip(
            _BLOCKS, self._tables
        ):
            keys = _extract_bit_block(queries, shift, width)
            hits = np.flatnonzero(is_occupied[keys])
            starts = offsets[keys[hits]]
            counts = offsets[keys[hits] + 1] - starts
            query_idx = np.repeat(hits, counts)
            entry_idx = postings[concat_ranges(starts, counts)]
            in_radius = (
                np.bitwise_count(queries[query_idx] ^ self._fingerprints[entry_idx])
                <= self._radius
            )
            matches.append((query_idx[in_radius], entry_idx[in_radius]))
        return tuple(map(np.concatenate, zip(*matches)))


def _extract_bit_block(fingerprints: np.ndarray, shift: int, width: int) -> np.ndarray:
    return ((fingerprints >> shift) & ((1 << width) - 1)).view(np.int64)
