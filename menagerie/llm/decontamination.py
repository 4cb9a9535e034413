"""Detect documents that contain an exact or near-duplicate copy of a benchmark item.

In document regions with enough benchmark shingles to contain an item, sliding word windows are fingerprinted with
SimHash, using widths based on the item lengths. A window is a candidate if its fingerprint is close to one of an
item's. Edits can change a fingerprint arbitrarily, so each item also has key shingles, at least one of which must
appear in any match; their positions are candidates too. Candidates are then verified against the item's weighted
shingles. The benchmark is broadcast in bounded-size blocks, so the documents are never shuffled.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    log1p,
    sort_array,
    struct,
    xxhash64,
)

from menagerie.llm.batches import (
    mark_group_starts,
    map_batches,
    map_partitions,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
)
from menagerie.llm.corpus import select_id_and_text, null_to_empty, exclude_documents
from menagerie.llm.simhash import MAX_WINDOW, HammingIndex, WindowFingerprints
from menagerie.llm.words import TokenizedTexts, hash_ngrams, window_starts
from menagerie.operators.sets import join_lookup, union_by_name
from menagerie.sources.tables import create_empty_df
from menagerie.sources.workspace import materialize

_LEAK_COLUMNS = ("doc_id", "item_id", "similarity", "start_word", "end_word")
_LEAK_SCHEMA = "doc_id bigint, item_id bigint, similarity double, start_word bigint, end_word bigint"

# Widths are odd to avoid ties in the SimHash bit votes. Items of similar length share a width.
_WINDOW_WIDTHS = (
    1,
    3,
    5,
    7,
    9,
    11,
    15,
    19,
    23,
    31,
    39,
    47,
    63,
    79,
    95,
    127,
    159,
    191,
    MAX_WINDOW,
)
_SHINGLE_SLOTS = 1 << 22
# A window can match every item, e.g. when items share a prompt. Small lookup batches bound memory usage.
_WINDOWS_PER_BATCH = 512
_DECIMALS = 9
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


@dataclass(frozen=True)
class LeakSearchConfig:
    """Leak detection settings. An item matches a span of about its length with ``min_similarity`` of its shingles.

    Spans are padded by a quarter of the item's length on each side to allow for inserted words. Shingles are
    IDF-weighted, so a prompt shared by many items contributes little. A span is a candidate if one of its windows is
    within Hamming distance ``radius`` of an item window, or if it contains one of the item's key shingles. Every
    qualifying span is therefore found, regardless of the radius. Each pass over the documents handles a block of items
    totaling up to ``block_words`` words.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 8
    block_words: int = 50_000


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return the best-matching span for each input row and each benchmark item ``(item_id, text)`` it contains.

    The output columns are ``doc_id``, ``item_id``, ``similarity``, ``start_word`` and ``end_word`` (exclusive).
    Matching ignores case, whitespace and ASCII punctuation. Ties go to the earliest span.

    Null text is treated as empty, and items shorter than one shingle never match. Ids pass through unchanged,
    including nulls and duplicates, but identical items are deduplicated. Extra columns are ignored, and the result is
    empty if either input is empty.
    """
    spark, docs = docs.sparkSession, select_id_and_text(docs)

    def find_block_leaks(block: list[tuple]) -> DataFrame:
        block_broadcast = spark.sparkContext.broadcast(block)

        def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Mapping]:
            return map(_BenchmarkIndex(block_broadcast.value, config).leaks, batches)

        return map_partitions(docs, scan_partition, _LEAK_SCHEMA)

    blocks = _iter_item_blocks(
        _build_idf_weighted_items(benchmark, config).toLocalIterator(),
        config.block_words,
    )
    return union_by_name(
        [create_empty_df(spark, _LEAK_SCHEMA), *map(find_block_leaks, blocks)]
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop rows of ``docs`` whose ``doc_id`` is flagged by ``find_leaks``, preserving all columns."""
    return exclude_documents(
        docs,
        materialize(find_leaks(docs, benchmark, config).select("doc_id").distinct()),
    )


def _hash_normalized_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes and per-text word offsets, after lowercasing and replacing punctuation with spaces."""
    validity, offsets, data = texts.buffers()
    cleaned = pa.py_buffer(
        data.to_pybytes().translate(_PUNCTUATION_TO_SPACE) if data else b""
    )
    words = TokenizedTexts.of(
        pa.Array.from_buffers(
            texts.type, len(texts), [validity, offsets, cleaned], offset=texts.offset
        )
    )
    return words.hashes(pc.utf8_lower(words.vocabulary)), words.offsets


def _build_idf_weighted_items(
    benchmark: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    """Return each item's id, word hashes, sorted distinct shingles, and their IDF weights."""

    def hash_items(batch: pa.RecordBatch) -> Mapping:
        hashes, offsets = _hash_normalized_words(batch["text"])
        item_hashes = np.split(hashes, offsets[1:-1])
        return {
            "item_id": batch["item_id"],
            "words": [words.tobytes() for words in item_hashes],
            "shingles": [
                np.unique(hash_ngrams(words, config.shingle_words).view(np.int64))
                for words in item_hashes
            ],
        }

    texts = benchmark.select(
        col("item_id").cast("bigint"), null_to_empty("text").alias("text")
    )
    items = map_batches(
        texts, hash_items, "item_id bigint, words binary, shingles array<bigint>"
    ).distinct()
    items = materialize(
        items.filter(F.size("shingles") > 0).withColumn(
            "item", xxhash64("item_id", "words")
        )
    )
    shingles = items.select("item", explode("shingles").alias("shingle"))
    idf_weights = shingles.groupBy("shingle").agg(
        log1p(items.count() / F.count("*")).alias("weight")
    )
    ordered_weights = sort_array(collect_list(struct("shingle", "weight")))[
        "weight"
    ].alias("weights")
    item_weights = (
        join_lookup(shingles, idf_weights, ["shingle"])
        .groupBy("item")
        .agg(ordered_weights)
    )
    return materialize(
        items.join(item_weights, "item").select(
            "item_id", "words", "shingles", "weights"
        )
    )


def _iter_item_blocks(
    items: Iterable[tuple], block_words: int
) -> Iterator[list[tuple]]:
    """Yield blocks of items totaling at most ``block_words`` words. An oversized item gets its own block."""
    block, size = [], 0
    for item_id, packed_words, shingles, weights in items:
        words = np.frombuffer(packed_words, np.uint64)
        if block and size + len(words) > block_words:
            yield block
            block, size = [], 0
        block.append((item_id, words, np.array(shingles), np.array(weights)))
        size += len(words)
    if block:
        yield block


def _merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort intervals and merge those that overlap. Every interval must be non-empty."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_group_start = np.ones(len(starts), bool)
    is_group_start[1:] = starts[1:] >= ends[:-1]
    return starts[is_group_start], ends[np.roll(is_group_start, -1)]


def _find_text_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(offsets, positions, "right") - 1


class _BenchmarkIndex:
    """Per-task search index over one block of benchmark items.

    Each item uses the largest window width that fits within the shortest verbatim excerpt that must be detected.
    """

    def __init__(self, items: list[tuple], config: LeakSearchConfig):
        self._search = config
        self._overlap = config.shingle_words - 1
        self._ids, item_hashes, self._shingles, self._weights = zip(*items)
        sizes = np.array([len(hashes) for hashes in item_hashes])
        self._stretch_shingles = sizes + 2 * (sizes // 4) - self._overlap
        self._width = np.array([self._width_for(size) for size in sizes])
        n_windows = sizes - self._width + 1
        self._item = sizes_to_segment_ids(n_windows)
        windows = zip(item_hashes, n_windows, self._width)
        fingerprints = [
            WindowFingerprints(hashes).at(np.arange(count), width)
            for hashes, count, width in windows
        ]
        self._index = HammingIndex(np.concatenate(fingerprints), config.radius)
        self._may_be_wanted = np.zeros(_SHINGLE_SLOTS, bool)
        self._may_be_wanted[np.concatenate(self._shingles) & (_SHINGLE_SLOTS - 1)] = (
            True
        )
        self._fewest = np.array(
            [
                int(config.min_similarity * idf.sum() / idf.max())
                for idf in self._weights
            ]
        )
        item_keys = list(map(self._key_shingles, self._shingles, self._weights))
        order = np.argsort(np.concatenate(item_keys))
        self._keys = np.concatenate(item_keys)[order]
        self._key_item = sizes_to_segment_ids([len(keys) for keys in item_keys])[order]

    def leaks(self, docs: pa.RecordBatch) -> Mapping:
        hashes, offsets = _hash_normalized_words(docs["text"])
        shingles = hash_ngrams(hashes, self._search.shingle_words).view(np.int64)
        best = {}
        for doc, item, low, high in self._candidates(hashes, shingles, offsets):
            match = self._verified(item, shingles[low:high], low - int(offsets[doc]))
            if match and match[0] > best.get((doc, item), (0,))[0]:
                best[doc, item] = match
        rows = [
            (docs["doc_id"][doc].as_py(), self._ids[item], *match)
            for (doc, item), match in best.items()
        ]
        return {name: [row[i] for row in rows] for i, name in enumerate(_LEAK_COLUMNS)}

    def _width_for(self, n_words: int) -> int:
        min_match_words = (
            max(math.ceil(self._search.min_similarity * (n_words - self._overlap)), 1)
            + self._overlap
        )
        return max(width for width in _WINDOW_WIDTHS if width <= min_match_words)

    def _key_shingles(self, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Select enough of an item's highest-weight shingles that the rest cannot reach the similarity threshold."""
        order = np.argsort(weights)
        cumulative_share = np.cumsum(weights[order]) / weights.sum()
        return shingles[
            order[cumulative_share >= self._search.min_similarity - 10**-_DECIMALS]
        ]

    def _candidates(
        self, hashes: np.ndarray, shingles: np.ndarray, offsets: np.ndarray
    ) -> list[list[int]]:
        """Return candidate shingle ranges as (document index, item index, start, end), sorted within each item."""
        hits = np.flatnonzero(self._may_be_wanted[shingles & (_SHINGLE_SLOTS - 1)])
        # Shift positions by a per-item base offset so that only ranges for the same item are merged.
        item_stride = len(hashes) + 1

        def expand_to_spans(
            item: np.ndarray, positions: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            doc = _find_text_indices(offsets, positions)
            length = self._stretch_shingles[item]
            base = item * item_stride
            low = base + np.maximum(positions - length + 1, offsets[doc])
            high = base + np.minimum(
                positions + length, offsets[doc + 1] - self._overlap
            )
            return _merged(low[low < high], high[low < high])

        spans = [
            expand_to_spans(*matches)
            for matches in self._near_windows(hashes, offsets, hits)
        ]
        spans.append(expand_to_spans(*self._places_of_keys(shingles, hits)))
        (item, _), (low, high) = np.divmod(
            _merged(*map(np.concatenate, zip(*spans))), item_stride
        )
        has_enough_hits = (
            np.searchsorted(hits, high) - np.searchsorted(hits, low)
            >= self._fewest[item]
        )
        return np.column_stack((_find_text_indices(offsets, low), item, low, high))[
            has_enough_hits
        ].tolist()

    def _near_windows(
        self, hashes: np.ndarray, offsets: np.ndarray, hits: np.ndarray
    ) -> Iterator[tuple]:
        """Yield item indices and window starts for SimHash matches within spans that have enough shingle ``hits``."""
        doc_ends = offsets[_find_text_indices(offsets, hits) + 1]
        for width in np.unique(self._width).tolist():
            has_width = self._width == width
            ends = np.minimum(
                hits + self._stretch_shingles[has_width].max() + self._overlap, doc_ends
            )
            n_hits = np.searchsorted(hits, ends - self._overlap) - np.arange(len(hits))
            has_enough_hits = n_hits >= self._fewest[has_width].min()
            low, high = _merged(hits[has_enough_hits], ends[has_enough_hits])
            positions = concat_ranges(low, high - low)
            starts, _ = window_starts(sizes_to_offsets(high - low), width)
            fingerprints = WindowFingerprints(hashes[positions]).at(starts, width)
            for batch_start in range(0, len(starts), _WINDOWS_PER_BATCH):
                window_idx, entry_idx = self._index.near(
                    fingerprints[batch_start : batch_start + _WINDOWS_PER_BATCH]
                )
                yield self._item[entry_idx], positions[starts[batch_start + window_idx]]

    def _places_of_keys(
        self, shingles: np.ndarray, hits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the item index and position of each key shingle occurrence."""
        starts = np.searchsorted(self._keys, shingles[hits])
        counts = np.searchsorted(self._keys, shingles[hits], "right") - starts
        return self._key_item[concat_ranges(starts, counts)], np.repeat(hits, counts)

    def _verified(
        self, item: int, doc_shingles: np.ndarray, word_offset: int
    ) -> tuple[float, int, int] | None:
        """Return the similarity and word bounds of the item's earliest best span, or None if below the threshold."""
        item_shingles = self._shingles[item]
        shingle_idx = np.searchsorted(item_shingles, doc_shingles)
        hits = np.flatnonzero(
            item_shingles.take(shingle_idx, mode="clip") == doc_shingles
        )
        shingle_idx = shingle_idx[hits]
        norm_weights = self._weights[item] / self._weights[item].sum()
        if (
            not len(hits)
            or round(norm_weights[np.unique(shingle_idx)].sum(), _DECIMALS)
            < self._search.min_similarity
        ):
            return None
        # A span starts at each hit. A hit counts toward the spans that cover it and have no earlier hit of its shingle.
        ends = np.searchsorted(hits, hits + self._stretch_shingles[item])
        first_span = np.searchsorted(ends, np.arange(len(hits)), "right")
        order = np.argsort(shingle_idx, kind="stable")
        duplicates = np.flatnonzero(~mark_group_starts(shingle_idx[order]))
        first_span[order[duplicates]] = np.maximum(
            first_span[order[duplicates]], order[duplicates - 1] + 1
        )
        deltas = np.bincount(first_span, norm_weights[shingle_idx], len(hits))
        deltas[1:] -= norm_weights[shingle_idx[:-1]]
        similarities = np.cumsum(deltas).round(_DECIMALS)
        best_idx = similarities.argmax()
        if similarities[best_idx] < self._search.min_similarity:
            return None
        start, last_hit = (word_offset + hits[[best_idx, ends[best_idx] - 1]]).tolist()
        return (
            float(similarities[best_idx]),
            start,
            last_hit + self._search.shingle_words,
        )
