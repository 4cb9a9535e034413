"""A compressed FM-index over short symbol sequences. All queries are vectorized over NumPy arrays."""

from __future__ import annotations

import numpy as np

from menagerie.llm.batches import (
    mark_group_starts,
    sizes_to_offsets,
    sizes_to_segment_ids,
)

_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class BitVector:
    """A rank/select bit vector, packed into 64-bit words with a cumulative popcount per word."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = sizes_to_offsets(np.bitwise_count(self._words)).astype(
            np.int32
        )

    @property
    def nbytes(self) -> int:
        return self._words.nbytes + self._ones_before.nbytes

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_idx = positions >> 6
        return self._ones_before[word_idx] + np.bitwise_count(
            self._words[word_idx] & _LOW_BIT_MASKS[positions & 63]
        )

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the set bit with each zero-based rank."""
        word_idx = np.searchsorted(self._ones_before, ranks, side="right") - 1
        bits = self._words[word_idx]
        local_rank = ranks - self._ones_before[word_idx]
        offset = np.zeros_like(word_idx)
        for step in (32, 16, 8, 4, 2, 1):
            offset += step * (
                np.bitwise_count(bits & _LOW_BIT_MASKS[offset + step]) <= local_rank
            )
        return word_idx * 64 + offset

    def is_set(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6]
            & (_LOW_BIT_MASKS[positions & 63] + np.uint64(1))
        ) > 0


class WaveletTree:
    """A weight-balanced wavelet tree over a dense alphabet 0, 1, ... of at least two symbols, all of which must occur.

    Each node splits its symbol range to balance the total frequency on both sides. This puts frequent symbols near the
    root, so the tree uses at most two bits per symbol more than the sequence's entropy. A node's id is its split
    symbol, and 0 denotes a leaf.
    """

    def __init__(self, sequence: np.ndarray):
        self.smaller = sizes_to_offsets(np.bincount(sequence))
        alphabet_size = len(self.smaller) - 1
        self._start = np.zeros(alphabet_size, np.int64)
        self._children = np.zeros(2 * alphabet_size, np.int32)
        low = np.array([0])
        high = np.array([alphabet_size])
        slot = np.array([0])
        levels = []
        while len(low):
            sizes = self.smaller[high] - self.smaller[low]
            split = self._halving_split(low, high)
            self._children[slot] = split
            self._start[split] = sum(map(len, levels)) + sizes_to_offsets(sizes)[:-1]
            goes_right = sequence >= np.repeat(split.astype(sequence.dtype), sizes)
            levels.append(goes_right)

            low = np.r_[low, split]
            high = np.r_[split, high]
            slot = np.r_[2 * split, 2 * split + 1]
            is_internal = high - low > 1
            sequence = np.concatenate(
                (sequence.compress(~goes_right), sequence.compress(goes_right))
            )
            sequence = sequence[
                np.repeat(is_internal, self.smaller[high] - self.smaller[low])
            ]
            low = low[is_internal]
            high = high[is_internal]
            slot = slot[is_internal]
        self.bits = BitVector(np.concatenate(levels))
        self._ones_before = self.bits.rank(self._start)

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        ranks, query_ids = np.empty_like(positions), np.arange(len(positions))
        node = np.full(len(positions), self._children[0], np.int64)
        while len(node):
            ones = (
                self.bits.rank(self._start[node] + positions) - self._ones_before[node]
            )
            goes_right = symbols >= node
            positions = np.where(goes_right, ones, positions - ones)
            node = self._children[2 * node + goes_right].astype(np.int64)
            if not node.all():
                ranks[query_ids] = positions
                active = np.flatnonzero(node)
                node, symbols, positions, query_ids = (
                    a[active] for a in (node, symbols, positions, query_ids)
                )
        return ranks

    def _halving_split(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        twice_midpoint = self.smaller[low] + self.smaller[high]
        return np.clip(
            np.searchsorted(self.smaller[:-1] + self.smaller[1:], twice_midpoint),
            low + 1,
            high - 1,
        )


class FMIndex:
    """An FM-index for matches of up to ``depth`` symbols, built from concatenated sequences and their ``sizes``.

    The alphabet 0, 1, ... must have no gaps. Neither the sequences nor their suffix array are stored. The index holds
    the Burrows-Wheeler transform (BWT) as a wavelet tree, one bit per row and match length marking suffix array
    interval boundaries, and the first position of every full-depth match that occurs at least twice.
    """

    def __init__(self, symbols: np.ndarray, sizes: np.ndarray, depth: int):
        text_offsets = np.arange(len(symbols)) + sizes_to_segment_ids(sizes)
        text = np.zeros(len(symbols) + len(sizes), np.int32)
        text[text_offsets] = symbols + 1
        # Sort with a unique terminator per sequence so that matches cannot cross sequence boundaries.
        terminated_text = np.where(
            text > 0, text + len(sizes), np.cumsum(text == 0, dtype=np.int32)
        )
        suffix_array = _build_suffix_array(terminated_text)

        self.depth = depth
        self._rows = len(text)
        self.transform = WaveletTree(text[suffix_array - 1])
        boundaries = np.zeros((depth + 1, self._rows + 1), bool)
        boundaries[:, [0, -1]] = True
        for length in range(1, depth + 1):
            last_symbols = terminated_text.take(
                suffix_array + (length - 1), mode="clip"
            )
            boundaries[length, :-1] = boundaries[length - 1, :-1] | mark_group_starts(
                last_symbols
            )
        self._borders = BitVector(boundaries.ravel())

        is_repeat_start = boundaries[depth, :-1] & ~boundaries[depth, 1:]
        interval_starts = np.flatnonzero(boundaries[depth, :-1])
        first_offsets = np.minimum.reduceat(suffix_array, interval_starts)[
            is_repeat_start[interval_starts]
        ]
        self._opens_repeat = BitVector(is_repeat_start)
        self._first_positions = (np.cumsum(text > 0, dtype=np.int32) - 1)[first_offsets]

    def matching_statistics(
        self, symbols: np.ndarray, sizes: np.ndarray, min_count: int = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and first BWT row of the longest match starting at each position of the query sequences.

        Sequences must be non-empty, and a match must occur at least ``min_count`` times in the index. Uses backward
        search: extend the match one symbol to the left if possible, otherwise drop its last symbol and retry.
        """
        lengths = np.zeros(len(symbols), np.int64)
        first_rows = np.zeros(len(symbols), np.int64)
        offsets = sizes_to_offsets(sizes)
        starts, pos = offsets[:-1], offsets[1:] - 1
        length = np.zeros_like(pos)
        rows = np.repeat([[0], [self._rows]], len(pos), axis=1)
        while len(pos):
            symbol = np.tile(symbols[pos] + 1, 2)
            extended_rows = (
                self.transform.smaller[symbol]
                + self.transform.rank(symbol, rows.ravel())
            ).reshape(2, -1)
            can_extend = extended_rows[1] - extended_rows[0] >= min_count
            should_advance = can_extend | (length == 0)
            length = np.clip(length + np.where(can_extend, 1, -1), 0, self.depth)
            rows = self._widened(np.where(can_extend, extended_rows, rows), length)
            lengths[pos], first_rows[pos] = length, rows[0]
            pos = pos - should_advance
            active = np.flatnonzero(pos >= starts)
            pos = pos[active]
            starts = starts[active]
            length = length[active]
            rows = rows.take(active, axis=1)
        return lengths, first_rows

    def first_position(self, first_rows: np.ndarray) -> np.ndarray:
        """Return the position of each match's first occurrence. Only valid for repeated, full-depth matches."""
        return self._first_positions[self._opens_repeat.rank(first_rows)]

    def _widened(self, rows: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Expand each row interval to cover all rows that share its prefix of ``length`` symbols."""
        level_offset = length * (self._rows + 1)
        endpoints = rows + level_offset
        is_upper, query_idx = np.nonzero(~self._borders.is_set(endpoints))
        if len(query_idx):
            boundary_ranks = self._borders.rank(endpoints[is_upper, query_idx])
            endpoints[is_upper, query_idx] = self._borders.select(
                boundary_ranks - (is_upper == 0)
            )
        return endpoints - level_offset


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a sequence of positive integers by prefix doubling."""
    ranks, prefix_length = text.astype(np.int64), 1
    while True:
        rank_pairs = ranks << 32
        rank_pairs[:-prefix_length] |= ranks[prefix_length:]
        order = np.argsort(rank_pairs)
        is_group_start = mark_group_starts(rank_pairs[order])
        if is_group_start.all():
            return order
        ranks[order] = np.cumsum(is_group_start)
        prefix_length *= 2
