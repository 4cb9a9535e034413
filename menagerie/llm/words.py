"""Array-based tokenization of text batches, with token and n-gram hashing."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from menagerie.llm.batches import (
    mark_group_starts,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
)

# SplitMix64 constants.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch's tokens as a flat array of ``codes`` into a ``vocabulary``. Text ``i`` starts at ``offsets[i]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize texts on ASCII whitespace. Texts must not be null."""
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        is_nonempty = pc.binary_length(tokens.flatten()).to_numpy() > 0
        offsets = sizes_to_offsets(is_nonempty)[tokens.offsets.to_numpy()]
        return cls(encoded.dictionary, encoded.indices.to_numpy()[is_nonempty], offsets)

    @property
    def sizes(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.offsets)

    def hashes(self, vocabulary: pa.Array | None = None) -> np.ndarray:
        """Return a 64-bit hash per token, optionally using a replacement ``vocabulary`` with the same indexing."""
        return hash_strings(self.vocabulary if vocabulary is None else vocabulary)[
            self.codes
        ]

    def joined(self, positions: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """Join the tokens at ``positions`` into space-separated texts, with ``sizes[i]`` tokens in text ``i``."""
        tokens = self.vocabulary.cast(pa.string()).take(self.codes[positions])
        return pc.binary_join(
            pa.ListArray.from_arrays(
                pa.array(sizes_to_offsets(sizes), pa.int32()), tokens
            ),
            " ",
        )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    hashes = map(
        xxhash.xxh3_64_intdigest,
        strings.cast(pa.binary()).to_numpy(zero_copy_only=False),
    )
    return np.fromiter(hashes, np.uint64, len(strings))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each window of ``ngram_size`` consecutive hashes. The result is indexed by start position."""
    num_ngrams = max(len(hashes) - ngram_size + 1, 0)
    ngram_hashes = hashes[:num_ngrams].copy()
    for offset in range(1, ngram_size):
        ngram_hashes *= GOLDEN_RATIO_64
        ngram_hashes += hashes[offset : offset + num_ngrams]
    return mix64(ngram_hashes)


def build_shingle_sets(
    tokenized: TokenizedTexts, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct shingle hashes, and the number of shingles per text.

    A text with fewer than ``shingle_size`` tokens yields one shingle of all its tokens, or none if it has no tokens.
    """
    token_hashes = tokenized.hashes()
    ngram_hashes = hash_ngrams(token_hashes, shingle_size)
    offsets = tokenized.offsets.tolist()
    shingles_per_text = [
        (
            np.sort(ngram_hashes[start : end - shingle_size + 1])
            if end - start >= shingle_size
            else hash_ngrams(token_hashes[start:end], max(end - start, 1))
        )
        for start, end in zip(offsets, offsets[1:])
    ]
    shingles = np.concatenate(shingles_per_text)
    text_ids = sizes_to_segment_ids([len(x) for x in shingles_per_text])
    is_first = mark_group_starts(text_ids, shingles)
    return shingles[is_first], np.bincount(
        text_ids[is_first], minlength=len(shingles_per_text)
    )


def window_starts(
    offsets: np.ndarray, window_size: int, stride: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and text index of each sliding window of ``window_size`` tokens, ``stride`` apart."""
    window_counts = np.maximum((np.diff(offsets) - window_size) // stride + 1, 0)
    return concat_ranges(offsets[:-1], window_counts, stride), sizes_to_segment_ids(
        window_counts
    )
