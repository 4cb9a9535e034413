"""Select documents that resemble a target distribution using importance resampling (DSIR).

Two bag-of-n-grams models are fitted over hashed features, one to the target and one to the whole corpus. A document's
importance weight is its likelihood ratio under the two models. Adding Gumbel noise to the log weights and taking the
top k samples k documents without replacement, in proportion to their weights. See Xie et al., "Data Selection for
Language Models via Importance Resampling" (2023).

Toxic text is too similar to the target for this ratio to detect. Given toxic examples, a third generative model flags
documents to exclude outright, and these get a null weight; see ``markers``.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    floor,
    lit,
    log,
    shiftrightunsigned,
    xxhash64,
)

from menagerie.llm.batches import (
    mark_group_starts,
    map_batches,
    map_partitions,
    sizes_to_segment_ids,
)
from menagerie.llm.corpus import select_id_and_text, exclude_documents
from menagerie.llm.markers import (
    EMPTY_MARKER_MODEL,
    MarkerModel,
    MarkerSearchConfig,
    fit_markers,
)
from menagerie.llm.words import GOLDEN_RATIO_64, TokenizedTexts, mix64
from menagerie.sources.workspace import materialize

# Word shapes keep punctuation and collapse runs of letters and digits: "Hello," -> "Aa," and "WOW!!" -> "A!!".
_SHAPE_RULES = ((r"\p{Lu}+", "A"), (r"[\p{Ll}\p{Lo}\p{M}]+", "a"), (r"[0-9]+", "0"))
_START_OF_TEXT = np.uint64(1)
_SAME_WORD_AGAIN = np.uint64(2)

# Quantize sampling keys to integers, with this many steps per unit of log weight, so the k-th can be found exactly.
_KEY_STEPS = 1 << 24
_HISTOGRAM_BINS = 4096


@dataclass(frozen=True)
class ResamplingConfig:
    """Settings for feature hashing, smoothing, training sample sizes and the random seed.

    Each bucket of the target model is smoothed towards the corpus model with a pseudocount of ``prior_count``, so rare
    features have little effect. The target model is fitted to a random sample of at most ``max_target_documents``.
    The marker model is fitted to that sample plus at most ``max_unwanted_documents`` unwanted examples.

    The log-likelihood ratio grows with document length. To stop length from dominating the sampling, a document's log
    weight is its mean log ratio per word times its word count, with the count capped at ``passage_words``. A document
    resembles the target if that mean is at least ``-tolerance``.
    """

    buckets: int = 1 << 15
    prior_count: float = 50.0
    max_target_documents: int = 50_000
    max_unwanted_documents: int = 20_000
    markers: MarkerSearchConfig = MarkerSearchConfig()
    passage_words: int = 256
    tolerance: float = 0.5
    seed: int = 0


def select_high_quality_ids(labels: DataFrame) -> DataFrame:
    """Return the ids in ``(doc_id, quality, toxic)`` that are labelled high quality and not labelled toxic."""
    return labels.filter((col("quality") == 1) & ~col("toxic").eqNullSafe(1)).select(
        "doc_id"
    )


def select_toxic_ids(labels: DataFrame) -> DataFrame:
    """Return the ids in ``(doc_id, quality, toxic)`` that are labelled toxic."""
    return labels.filter(col("toxic") == 1).select("doc_id")


def resample(
    docs: DataFrame,
    target_ids: DataFrame,
    k: int | None = None,
    settings: ResamplingConfig = ResamplingConfig(),
    unwanted_ids: DataFrame | None = None,
) -> DataFrame:
    """Sample ``k`` documents, returning ``doc_id``, ``log_weight``, ``unwanted`` and ``kept`` for every input row.

    The target consists of the documents whose ``doc_id`` is in ``target_ids``. ``k`` defaults to the number of
    documents that resemble the target, so a clean corpus is kept in full. The noise is derived from a hash of the id,
    so task retries are deterministic. A document is flagged ``unwanted`` based on marker words learned from the
    examples in ``unwanted_ids``.

    Null, empty and unwanted texts get a null weight and are never kept. If the target is empty, all other documents
    have equal weight and are kept by default. Rows tied at the cutoff, such as duplicate rows, are all kept. Null ids
    are not used as examples, and an id in both lists is an example of both classes. Extra columns are ignored, and
    empty input produces empty output.
    """
    docs = select_id_and_text(docs)
    target_ids = materialize(
        _sample_ids(target_ids, settings.max_target_documents, settings.seed)
    )
    log_ratios = _fit_log_ratios(docs, target_ids, settings)
    markers = (
        EMPTY_MARKER_MODEL
        if unwanted_ids is None
        else _fit_unwanted_model(docs, target_ids, unwanted_ids, settings)
    )

    def compute_weights(batch: pa.RecordBatch) -> Mapping:
        words = TokenizedTexts.of(batch["text"])
        word_scores = sum(
            log_ratios[bucket_ids]
            for bucket_ids in _hash_ngram_features(words, settings.buckets)
        )
        mean = np.bincount(
            sizes_to_segment_ids(words.sizes), word_scores, batch.num_rows
        ) / np.maximum(words.sizes, 1)
        is_unwanted = markers.log_odds(words) > 0
        is_excluded = is_unwanted | (words.sizes == 0)
        return {
            "doc_id": batch["doc_id"],
            "log_weight": pa.array(
                mean * np.minimum(words.sizes, settings.passage_words), mask=is_excluded
            ),
            "unwanted": is_unwanted,
            "resembles": ~is_excluded & (mean >= -settings.tolerance),
        }

    schema = "doc_id bigint, log_weight double, unwanted boolean, resembles boolean"
    weighted = materialize(map_batches(docs, compute_weights, schema))
    k = weighted.filter("resembles").count() if k is None else k
    uniform = (
        shiftrightunsigned(xxhash64(lit(settings.seed), "doc_id"), 12) + 0.5
    ) / 2**52
    sampling_key = floor((col("log_weight") - log(-log(uniform))) * _KEY_STEPS)
    threshold = find_top_k_threshold(
        weighted.select(sampling_key.alias("key")).dropna(), k
    )
    return weighted.drop("resembles").withColumn(
        "kept", coalesce(sampling_key >= lit(threshold), lit(False))
    )


def filter_by_resampling(
    docs: DataFrame,
    target_ids: DataFrame,
    k: int | None = None,
    settings: ResamplingConfig = ResamplingConfig(),
    unwanted_ids: DataFrame | None = None,
) -> DataFrame:
    """Drop every document for whose id ``resample`` rejects any row, preserving all columns of ``docs``."""
    return exclude_documents(
        docs, resample(docs, target_ids, k, settings, unwanted_ids).filter(~col("kept"))
    )


def _sample_ids(ids: DataFrame, max_ids: int, seed: int) -> DataFrame:
    """Randomly sample up to ``max_ids`` distinct ids. The limit keeps the result small enough to broadcast."""
    distinct_ids = ids.select(col("doc_id").cast("bigint")).distinct()
    return distinct_ids.orderBy(xxhash64("doc_id", lit(seed)), "doc_id").limit(max_ids)


def _fit_unwanted_model(
    docs: DataFrame,
    target_ids: DataFrame,
    unwanted_ids: DataFrame,
    settings: ResamplingConfig,
) -> MarkerModel:
    """Fit a marker model separating unwanted examples from the target sample. Materializes both in a single scan."""
    unwanted = _sample_ids(unwanted_ids, settings.max_unwanted_documents, settings.seed)
    labels = target_ids.withColumn("is_unwanted", lit(False)).union(
        unwanted.withColumn("is_unwanted", lit(True))
    )
    return fit_markers(
        materialize(docs.join(broadcast(labels), "doc_id")), settings.markers
    )


def _fit_log_ratios(
    docs: DataFrame, target_ids: DataFrame, settings: ResamplingConfig
) -> np.ndarray:
    """Compute each bucket's target-to-corpus log probability ratio, counting features for both in a single pass."""
    flagged_docs = docs.join(
        broadcast(target_ids.withColumn("in_target", lit(True))), "doc_id", "left"
    )

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Mapping]:
        corpus_counts, target_counts = np.zeros((2, settings.buckets), np.int64)
        for batch in batches:
            words = TokenizedTexts.of(batch["text"])
            is_target = np.repeat(
                batch["in_target"].is_valid().to_numpy(zero_copy_only=False),
                words.sizes,
            )
            for bucket_ids in _hash_ngram_features(words, settings.buckets):
                corpus_counts += np.bincount(bucket_ids, minlength=settings.buckets)
                target_counts += np.bincount(
                    bucket_ids[is_target], minlength=settings.buckets
                )
        observed = np.flatnonzero(corpus_counts)
        yield {
            "bucket": observed,
            "in_corpus": corpus_counts[observed],
            "in_target": target_counts[observed],
        }

    partial_counts = map_partitions(
        flagged_docs, count_features, "bucket int, in_corpus bigint, in_target bigint"
    )
    totals = partial_counts.groupBy("bucket").sum("in_corpus", "in_target").toArrow()
    bucket, corpus_counts, target_counts = (
        column.to_numpy() for column in totals.columns
    )
    log_ratios = np.zeros(settings.buckets)
    if target_counts.sum():
        corpus_model = corpus_counts / corpus_counts.sum()
        expected_counts = corpus_model * target_counts.sum()
        target_model = (
            corpus_model
            * (target_counts + settings.prior_count)
            / (expected_counts + settings.prior_count)
        )
        log_ratios[bucket] = np.log(target_model / target_model.sum() / corpus_model)
    return log_ratios


def find_top_k_threshold(keys: DataFrame, k: int) -> int | None:
    """Return an inclusive cutoff for the top ``k`` integer ``key`` values and their ties, or None if none is selected.

    Narrows the search range with successive histograms to avoid sorting the keys or collecting them to the driver.
    """
    low, high, n_keys = keys.agg(F.min("key"), F.max("key"), count("*")).first()
    if k <= 0:
        return None
    while low != high and k < n_keys:
        bin_width = (high - low) // _HISTOGRAM_BINS + 1
        bin_expr = call_function("div", col("key") - low, lit(bin_width))
        histogram = (
            keys.filter(col("key").between(low, high))
            .groupBy(bin_expr)
            .count()
            .collect()
        )
        for bin_idx, n_keys in sorted(histogram, reverse=True):
            if k <= n_keys:
                break
            k -= n_keys
        low, high = low + bin_idx * bin_width, min(
            low + (bin_idx + 1) * bin_width - 1, high
        )
    return low


def _hash_ngram_features(words: TokenizedTexts, n_buckets: int) -> Iterator[np.ndarray]:
    """Yield bucket ids for each word's unigram and the bigram ending at it, first by spelling and then by word shape.

    Spellings and shapes each use half of the buckets, so rare shapes do not collide with the many distinct spellings.
    """
    is_text_start = mark_group_starts(sizes_to_segment_ids(words.sizes))
    shapes = words.vocabulary
    for pattern, replacement in _SHAPE_RULES:
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    word_hashes = words.hashes(pc.utf8_lower(words.vocabulary))
    shape_hashes = np.where(
        is_text_start | mark_group_starts(word_hashes),
        words.hashes(shapes),
        _SAME_WORD_AGAIN,
    )
    buckets_per_type = n_buckets // 2
    for bucket_offset, tokens in ((0, word_hashes), (buckets_per_type, shape_hashes)):
        prev_tokens = np.where(is_text_start, _START_OF_TEXT, np.roll(tokens, 1))
        for ngrams in (tokens, prev_tokens * GOLDEN_RATIO_64 + tokens):
            yield bucket_offset + (mix64(ngrams) % buckets_per_type).view(np.int64)
