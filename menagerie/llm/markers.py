"""A generative model for text that differs from ordinary text by only a few *marker* words, such as abusive text.

When all n-grams of a document are scored, noise overwhelms the signal from so few words. Unwanted text is therefore
modelled as a mixture: each word is drawn from a small marker distribution with some probability, and otherwise from
the background model of ordinary text. The probabilities of non-marker words then cancel in the likelihood ratio.
"""

from __future__ import annotations

import math
import string
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, when

from menagerie.llm.batches import map_batches, sizes_to_segment_ids
from menagerie.llm.words import TokenizedTexts, hash_strings
from menagerie.operators.ranking import top_per_group
from menagerie.sources.workspace import materialize

# Smoothing pseudocounts, added to each term's ordinary document frequency and to its expected marker count.
_ORDINARY_PRIOR, _MARKER_PRIOR = 0.5, 0.1
_TOLERANCE = 1e-4


@dataclass(frozen=True)
class MarkerSearchConfig:
    """Thresholds for selecting candidate marker terms.

    A candidate must appear in at least ``min_documents`` unwanted examples and be at least ``min_lift`` times as
    frequent there as in ordinary ones. To bound the model size, each example contributes only its top
    ``suspects_per_document`` candidates, ranked by document frequency in the unwanted class.
    """

    min_documents: int = 2
    min_lift: float = 8.0
    suspects_per_document: int = 32


@dataclass(frozen=True)
class MarkerModel:
    """Hashed marker ``terms`` and their ``lifts``, the ratios of marker probability to background probability."""

    terms: pa.Array
    lifts: np.ndarray
    rate: float
    prior_log_odds: float

    def log_odds(self, words: TokenizedTexts) -> np.ndarray:
        """Return the log odds that each text is unwanted rather than ordinary."""
        term_idx = (
            pc.index_in(_hash_terms(words), self.terms)
            .fill_null(len(self.terms))
            .to_numpy()
        )
        word_log_ratios = np.log1p(self.rate * (np.append(self.lifts, 0) - 1))[
            term_idx
        ][words.codes]
        return self.prior_log_odds + np.bincount(
            sizes_to_segment_ids(words.sizes), word_log_ratios, len(words.sizes)
        )


EMPTY_MARKER_MODEL = MarkerModel(pa.array([], pa.int64()), np.zeros(0), 0.0, -math.inf)


def fit_markers(
    examples: DataFrame, config: MarkerSearchConfig = MarkerSearchConfig()
) -> MarkerModel:
    """Fit a marker model to a bounded sample of ``(doc_id, text, is_unwanted)`` rows with no nulls.

    If either class has no words or there are no candidate terms, the returned model flags nothing. Text without
    markers is never flagged, regardless of the class balance of the examples.
    """
    is_unwanted = col("is_unwanted")
    term_counts = (
        _count_terms(examples)
        .groupBy("term")
        .agg(
            count_if(is_unwanted).alias("in_unwanted"),
            count_if(~is_unwanted).alias("in_ordinary"),
            F.sum(when(is_unwanted, col("occurrences"))).alias("unwanted_words"),
            F.sum(when(~is_unwanted, col("occurrences"))).alias("ordinary_words"),
        )
    )
    term_counts = materialize(term_counts)
    n_unwanted_words, n_ordinary_words = term_counts.agg(
        F.sum("unwanted_words"), F.sum("ordinary_words")
    ).first()
    if not n_unwanted_words or not n_ordinary_words:
        return EMPTY_MARKER_MODEL

    lift = (
        col("in_unwanted")
        / (col("in_ordinary") + 1)
        * (n_ordinary_words / n_unwanted_words)
    )
    candidates = term_counts.filter(
        (col("in_unwanted") >= config.min_documents) & (lift >= config.min_lift)
    )
    doc_terms = _count_terms(examples.filter(is_unwanted)).join(candidates, "term")
    doc_terms = doc_terms.withColumn("share", col("occurrences") / col("n_words"))
    doc_frequency_order = [desc("in_unwanted"), "term", "share"]
    background_prob = ((col("in_ordinary") + _ORDINARY_PRIOR) / n_ordinary_words).alias(
        "chance"
    )
    top_candidates = top_per_group(
        doc_terms, ["doc_id"], doc_frequency_order, config.suspects_per_document
    )
    top_candidates = top_candidates.select("doc_id", "term", background_prob, "share")
    table = top_candidates.toArrow().sort_by(
        [(name, "ascending") for name in top_candidates.columns]
    )
    if not table.num_rows:
        return EMPTY_MARKER_MODEL

    terms, lifts, rate = _fit_mixture(*(column.to_numpy() for column in table.columns))
    n_unwanted, n_ordinary = examples.agg(
        count_if(is_unwanted), count_if(~is_unwanted)
    ).first()
    return MarkerModel(
        pa.array(terms), lifts, rate, min(math.log(n_unwanted / n_ordinary), 0.0)
    )


def _hash_terms(words: TokenizedTexts) -> np.ndarray:
    """Hash each vocabulary entry after lowercasing it and stripping surrounding punctuation."""
    return hash_strings(
        pc.utf8_trim(pc.utf8_lower(words.vocabulary), string.punctuation)
    ).view(np.int64)


def _count_terms(examples: DataFrame) -> DataFrame:
    """Count term occurrences, returning one row per example and distinct term."""

    def count_terms(batch: pa.RecordBatch) -> Mapping:
        words = TokenizedTexts.of(batch["text"])
        terms, term_ids = np.unique(_hash_terms(words), return_inverse=True)
        pairs, occurrences = np.unique(
            term_ids[words.codes] * batch.num_rows + sizes_to_segment_ids(words.sizes),
            return_counts=True,
        )
        term_idx, doc_idx = np.divmod(pairs, batch.num_rows)
        doc_columns = {
            name: batch[name].take(doc_idx) for name in ("doc_id", "is_unwanted")
        }
        return doc_columns | {
            "n_words": words.sizes[doc_idx],
            "term": terms[term_idx],
            "occurrences": occurrences,
        }

    schema = "doc_id bigint, is_unwanted boolean, n_words bigint, term bigint, occurrences bigint"
    return map_batches(examples, count_terms, schema)


def _fit_mixture(
    doc_ids: np.ndarray,
    term_hashes: np.ndarray,
    background_probs: np.ndarray,
    term_freqs: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, float]:
    """Run expectation maximisation on document-term pairs, returning the terms, their lifts and the marker rate.

    Each example has a total weight of one, split among its candidate terms by responsibility. This favours markers
    that also explain other texts over the rare words of a heavily duplicated text. The rate is estimated with a median,
    which is robust to a text that repeats a single word.
    """
    terms, first_idx, term_idx = np.unique(
        term_hashes, return_index=True, return_inverse=True
    )
    doc_idx = np.unique(doc_ids, return_inverse=True)[1]
    marker_probs = np.bincount(term_idx) / len(term_idx)
    prev = 0
    while np.abs(marker_probs - prev).sum() > _TOLERANCE:
        ratios = marker_probs[term_idx] / background_probs
        expected_counts = (
            np.bincount(term_idx, ratios / np.bincount(doc_idx, ratios)[doc_idx])
            + _MARKER_PRIOR
        )
        marker_probs, prev = expected_counts / expected_counts.sum(), marker_probs

    lifts = marker_probs / background_probs[first_idx]
    rate = 0.5
    prev = 1.0
    while prev - rate > _TOLERANCE:
        marker_posterior = rate * lifts / (rate * lifts + 1 - rate)
        rate, prev = (
            min(
                float(
                    np.median(
                        np.bincount(doc_idx, marker_posterior[term_idx] * term_freqs)
                    )
                ),
                rate,
            ),
            rate,
        )
    return terms, lifts, rate
