"""Exact substring deduplication, using one FM-index per shard.

Querying every shard with every document would take quadratic time, so shards are partitioned by content. A window's
*anchor* is its minimizer: the smallest hash of its short word n-grams. Identical windows have the same anchor, so:

1. A window whose anchor occurs only once in the corpus cannot be a duplicate and is not assigned to a shard.
2. All other windows get a shard key (``home``) derived from their anchor's first occurrence. Adjacent windows
   usually share a shard key and are shuffled as a single passage.
3. A shard groups shard keys into a few megabytes of text. Its passages are indexed, then queried against the index
   for matching statistics. Spans that match an earlier occurrence for at least a full window are reported.
4. A *hot* anchor, such as one from a licence or a large duplicate cluster, would skew its shard. Its windows are
   instead reduced to the first occurrence of each distinct text, with partial aggregation before the shuffle.

Hashes are only used for partitioning. Duplicates are identified by comparing the actual words.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    floor,
    isnotnull,
    isnull,
    lit,
    shiftleft,
    sort_array,
    struct,
    when,
)

from menagerie.llm.batches import (
    mark_group_starts,
    map_batches,
    map_groups,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
)
from menagerie.llm.corpus import select_id_and_text
from menagerie.llm.fm_index import FMIndex
from menagerie.llm.words import TokenizedTexts, hash_ngrams, window_starts
from menagerie.operators.sets import join_lookup, union_by_name
from menagerie.sources.workspace import materialize

# A shard key covers this many words of one document, so it gets at most this many times ``crowded_above`` windows.
_WORDS_PER_SHARD_KEY = 1024
_WINDOWS_PER_PASSAGE = 128


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, crowded_above: int = 128
) -> DataFrame:
    """Remove all words covered by a window that also occurs earlier, returning one row per input row.

    A window is ``window`` consecutive words. Earlier means in a document with a smaller ``doc_id``, or at a smaller
    offset in the same one. The result has ``doc_id``, ``n_words``, ``n_removed``, the ``text`` of the remaining words
    joined by single spaces, and the ``removed`` word ranges as ``start`` and exclusive ``end``. ``crowded_above`` is
    the occurrence count above which an anchor is treated as a hot key; it does not affect the result.

    Null text is treated as empty. Rows with a null id are excluded from matching. Rows that share an id count as one
    document: positions flagged in any of them are removed from all. Extra columns are ignored, and empty input
    produces empty output.
    """
    docs = select_id_and_text(docs)
    spans = materialize(_find_shared_spans(docs.dropna(), window, crowded_above))
    sharded_spans = spans.filter(isnotnull("home"))
    hot_spans = spans.filter(isnull("home")).fillna({"home": 0})

    def search_shard(passages: pa.RecordBatch) -> Mapping:
        return _find_repeats_in_shard(passages, window)

    passages = _extract_passages(docs, sharded_spans, window, _WINDOWS_PER_PASSAGE)
    matched = map_groups(
        passages, "home", search_shard, "doc_id bigint, start int, n_windows int"
    )
    windows_by_text = _extract_passages(docs, hot_spans, window, 1).groupBy("text")
    first_occurrences = windows_by_text.agg(
        F.min(struct("doc_id", "start")).alias("first")
    ).select("first.*")
    labelled_spans = [
        matched.unionByName(hot_spans.drop("home")).withColumn("repeats", lit(True)),
        first_occurrences.withColumns({"n_windows": lit(1), "repeats": lit(False)}),
    ]

    def deduplicate_batch(batch: pa.RecordBatch) -> Mapping:
        return _remove_repeats(batch, window)

    schema = "doc_id bigint, n_words bigint, n_removed bigint, text string, removed array<struct<start:int,end:int>>"
    return map_batches(
        _join_spans(docs, union_by_name(labelled_spans), "left"),
        deduplicate_batch,
        schema,
    )


def _find_shared_spans(docs: DataFrame, window: int, crowded_above: int) -> DataFrame:
    """Return spans of windows whose anchor occurs more than once. The shard key ``home`` is null for hot anchors."""

    def find_anchors(batch: pa.RecordBatch) -> Mapping:
        return _extract_anchor_spans(batch, window)

    spans = map_batches(
        docs, find_anchors, "anchor bigint, doc_id bigint, start int, n_windows int"
    )
    block_id = shiftleft("doc_id", 16).bitwiseXOR(
        floor(col("start") / _WORDS_PER_SHARD_KEY)
    )
    anchors = spans.groupBy("anchor").agg(
        count("*").alias("n"), F.min(block_id).alias("place")
    )
    shard_key = when(col("n") <= crowded_above, col("place")).alias("home")
    return join_lookup(
        spans, anchors.filter(col("n") > 1).select("anchor", shard_key), ["anchor"]
    ).drop("anchor")


def _extract_anchor_spans(batch: pa.RecordBatch, window: int) -> Mapping:
    """Return one row per anchor occurrence, with the span of windows that have it as their leftmost minimum."""
    words = TokenizedTexts.of(batch["text"])
    ngram_size = max(window // 3, 1)
    ngram_hashes = hash_ngrams(words.hashes(), ngram_size).view(np.int64)
    minima = ngram_hashes
    width = 1
    ngrams_per_window = window - ngram_size + 1
    while width < ngrams_per_window:
        step = min(width, ngrams_per_window - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step

    starts, row_idx = window_starts(words.offsets, window)
    anchors = minima[starts]
    run_starts = np.flatnonzero(
        mark_group_starts(row_idx, anchors) | (ngram_hashes[starts - 1] == anchors)
    )
    return {
        "anchor": anchors[run_starts],
        "doc_id": batch["doc_id"].take(row_idx[run_starts]),
        "start": starts[run_starts] - words.offsets[row_idx[run_starts]],
        "n_windows": np.diff(run_starts, append=len(starts)),
    }


def _join_spans(docs: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """Join each document with its sorted spans. All of these joins reuse the same shuffle of the document text."""
    span = struct(*spans.drop("doc_id").columns)
    per_document = spans.groupBy("doc_id").agg(
        sort_array(collect_set(span)).alias("stretches")
    )
    return join_lookup(docs, per_document, ["doc_id"], how)


def _unpack_spans(
    batch: pa.RecordBatch, words: TokenizedTexts, window: int, label: str
) -> tuple[np.ndarray, ...]:
    """Return each span's row index, batch-relative window range (start and exclusive end), and label."""
    row_idx = pc.list_parent_indices(batch["stretches"]).to_numpy()
    spans = batch["stretches"].flatten()
    start, size, labels = (
        spans.field(name).to_numpy(zero_copy_only=False)
        for name in ("start", "n_windows", label)
    )
    first = words.offsets[row_idx] + start
    end = np.minimum(first + size, words.offsets[row_idx + 1] - window + 1)
    return tuple(column[first < end] for column in (row_idx, first, end, labels))


def _extract_passages(
    docs: DataFrame, spans: DataFrame, window: int, max_windows: int
) -> DataFrame:
    """Extract span text, merging adjacent spans with the same shard key and chunking to at most ``max_windows``."""

    def build_passages(batch: pa.RecordBatch) -> Mapping:
        words = TokenizedTexts.of(batch["text"])
        row_idx, first, end, keys = _unpack_spans(batch, words, window, "home")
        is_start = mark_group_starts(keys) | (first != np.roll(end, 1))
        row_idx = row_idx[is_start]
        first = first[is_start]
        end = end[np.roll(is_start, -1)]
        keys = keys[is_start]

        n_passages = (end - first - 1) // max_windows + 1
        starts = concat_ranges(first, n_passages, max_windows)
        span_idx = sizes_to_segment_ids(n_passages)
        sizes = np.minimum(end[span_idx] - starts, max_windows) + window - 1
        return {
            "home": keys[span_idx],
            "doc_id": batch["doc_id"].take(row_idx[span_idx]),
            "start": starts - words.offsets[row_idx[span_idx]],
            "text": words.joined(concat_ranges(starts, sizes), sizes),
        }

    schema = "home bigint, doc_id bigint, start int, text string"
    return map_batches(_join_spans(docs, spans, "inner"), build_passages, schema)


def _find_repeats_in_shard(passages: pa.RecordBatch, window: int) -> Mapping:
    """Return spans of windows that duplicate an earlier occurrence in the shard."""
    passages = passages.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    words = TokenizedTexts.of(passages["text"])
    index = FMIndex(words.codes, words.sizes, depth=window)
    # A passage always matches itself, so require at least two occurrences.
    lengths, rows = index.matching_statistics(words.codes, words.sizes, min_count=2)

    doc_id = np.repeat(passages["doc_id"].to_numpy(), words.sizes)
    start = concat_ranges(passages["start"].to_numpy(), words.sizes)
    matched = np.flatnonzero(lengths >= window)
    first = index.first_position(rows[matched])
    repeated = matched[
        (doc_id[first] != doc_id[matched]) | (start[first] != start[matched])
    ]
    run_starts = np.flatnonzero(mark_group_starts(repeated - np.arange(len(repeated))))
    pos = repeated[run_starts]
    return {
        "doc_id": doc_id[pos],
        "start": start[pos],
        "n_windows": np.diff(run_starts, append=len(repeated)),
    }


def _remove_repeats(batch: pa.RecordBatch, window: int) -> Mapping:
    words = TokenizedTexts.of(batch["text"])
    total_words = len(words.codes)
    _, first, end, repeats = _unpack_spans(batch, words, window, "repeats")
    is_repeat = _build_coverage_mask(first[repeats], end[repeats], total_words)
    is_repeat[first[~repeats]] = False
    starts = np.flatnonzero(is_repeat)
    is_removed = _build_coverage_mask(starts, starts + window, total_words)
    n_removed = np.diff(sizes_to_offsets(is_removed)[words.offsets])

    row_idx = sizes_to_segment_ids(words.sizes)
    bounds = np.append(
        np.flatnonzero(mark_group_starts(row_idx, is_removed)), total_words
    )
    run_starts = bounds[:-1][is_removed[bounds[:-1]]]
    run_ends = bounds[1:][is_removed[bounds[:-1]]]
    row_offsets = words.offsets[row_idx[run_starts]]
    spans = pa.StructArray.from_arrays(
        [run_starts - row_offsets, run_ends - row_offsets], ["start", "end"]
    )
    return {
        "doc_id": batch["doc_id"],
        "n_words": words.sizes,
        "n_removed": n_removed,
        "text": words.joined(np.flatnonzero(~is_removed), words.sizes - n_removed),
        "removed": pa.LargeListArray.from_arrays(
            np.searchsorted(run_starts, words.offsets), spans
        ),
    }


def _build_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any range."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )
