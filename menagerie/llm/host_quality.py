"""Rule-based quality filtering at the document and host level.

If a host mostly serves low-quality documents, its other documents are rejected too. Each host's failure rate is shrunk
towards the mean across hosts (empirical Bayes), to avoid rejecting on a small sample such as two failures out of three.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    get,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_parse_url,
    var_samp,
    when,
)

from menagerie.functions.binding import evaluate_once
from menagerie.llm.corpus import WORD_PATTERN, null_to_empty
from menagerie.operators.sets import join_lookup
from menagerie.sources.workspace import materialize

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 5

# Keep the prior at least as strong as a uniform prior, but weak enough for a large host's data to dominate it.
_PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Per-document quality thresholds, and the smoothed failure rate above which a host is rejected."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbols_per_100_words: int = 25
    max_host_failure_rate: float = 0.5


def evaluate_quality_by_host(
    docs: DataFrame, rules: QualityRules = QualityRules(), url_col: str = "source"
) -> DataFrame:
    """Return one row per input row with its metrics, rule failure flags, host rejection status and ``kept`` flag.

    ``url_col`` names a column of URLs or host names. A document is kept if it passes every rule and its host is not
    rejected. The text column is read once and never shuffled.

    Null text is treated as empty, and therefore too short. Documents with a null ``url_col`` have no host, so only the
    document rules apply. Every row is counted, even if its ``doc_id`` is null or duplicated. A value exactly at a
    threshold passes. Extra columns are ignored, and empty input produces empty output.
    """
    metrics = materialize(compute_document_metrics(docs, url_col)).withColumns(
        {
            "too_short": col("n_words") < rules.min_words,
            "repetitive": 100 * col("n_repeat_words")
            > rules.max_repeat_percent * col("n_words"),
            "symbol_heavy": 100 * col("n_symbols")
            > rules.max_symbols_per_100_words * col("n_words"),
        }
    )
    failed = col("too_short") | col("repetitive") | col("symbol_heavy")
    host_rates = estimate_host_failure_rates(
        metrics.select("host", failed.alias("failed"))
    )
    host_rejected = coalesce(
        col("host_failure_rate") > rules.max_host_failure_rate, lit(False)
    )
    with_host_rates = join_lookup(
        metrics, host_rates.select("host", "host_failure_rate"), ["host"], "left"
    )
    return with_host_rates.withColumns(
        {"host_rejected": host_rejected, "kept": ~failed & ~host_rejected}
    )


def compute_document_metrics(docs: DataFrame, url_col: str = "source") -> DataFrame:
    """Return each document's host and its counts of words, word characters, symbols, duplicate lines and repeated words."""
    texts = docs.select(
        "doc_id",
        extract_host(col(url_col)).alias("host"),
        null_to_empty("text").alias("text"),
    )
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    tokenized = texts.withColumns(
        {"words": regexp_extract_all("text", lit(WORD_PATTERN), 0), "lines": lines}
    )
    metrics = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": regexp_count("text", lit(SYMBOL_PATTERN)),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
    }
    return tokenized.select(
        "doc_id",
        "host",
        *(value.cast("bigint").alias(name) for name, value in metrics.items()),
    )


def extract_host(url: Column) -> Column:
    """Extract a URL's host, falling back to the input value, then lowercase it and strip any leading ``www.``."""
    return regexp_replace(
        lower(coalesce(try_parse_url(url, lit("HOST")), url)), r"\Awww\.", ""
    )


def estimate_host_failure_rates(outcomes: DataFrame) -> DataFrame:
    """Compute the posterior mean of ``failed`` per ``host``, using a beta prior fitted to all hosts."""
    by_host = outcomes.dropna(subset="host").groupBy("host")
    host_counts = materialize(
        by_host.agg(count("*").alias("n_docs"), count_if("failed").alias("n_failed"))
    )
    alpha, beta = fit_beta_prior(host_counts)
    return host_counts.withColumn(
        "host_failure_rate", (col("n_failed") + alpha) / (col("n_docs") + alpha + beta)
    )


def fit_beta_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Fit ``(alpha, beta)`` to host failure rates by the method of moments, correcting the variance for sampling noise.

    Hosts are weighted equally so that one very large host cannot dominate the prior. Falls back to a uniform prior
    when there is not enough data.
    """
    rate = col("n_failed") / col("n_docs")
    mean, variance, noise = host_counts.agg(
        avg(rate), var_samp(rate), avg(1 / col("n_docs"))
    ).first()
    if variance is None or mean in (0, 1) or noise == 1:
        return 1.0, 1.0
    min_strength, max_strength = _PRIOR_STRENGTH_BOUNDS
    correlation = (variance / (mean * (1 - mean)) - noise) / (1 - noise)
    strength = (
        min(max(1 / correlation - 1, min_strength), max_strength)
        if correlation > 0
        else max_strength
    )
    return mean * strength, (1 - mean) * strength


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams of length ``REPEAT_WINDOW`` that occur more than once in the text."""
    starts = sequence(lit(0), size(words) - REPEAT_WINDOW)
    ngrams = transform(
        starts,
        lambda start: concat_ws(" ", *(words[start + i] for i in range(REPEAT_WINDOW))),
    )

    def count_repeats(all_ngrams: Column) -> Column:
        has_repeats = size(array_distinct(all_ngrams)) < size(all_ngrams)
        return when(
            has_repeats, _count_covered_words(_find_duplicate_positions(all_ngrams))
        ).otherwise(0)

    return when(
        size(words) > REPEAT_WINDOW, evaluate_once(ngrams, count_repeats)
    ).otherwise(0)


def _find_duplicate_positions(values: Column) -> Column:
    """Return the positions of all duplicated values in ascending order. Sorts values to make duplicates adjacent."""
    entries = transform(
        values,
        lambda value, pos: struct(
            F.hash(value).alias("hash"), value.alias("value"), pos.alias("at")
        ),
    )

    def find_adjacent_duplicates(sorted_entries: Column) -> Column:
        def equals_at(entry: Column, i: Column) -> Column:
            return entry["value"] == get(sorted_entries, i)["value"]

        return F.filter(
            sorted_entries,
            lambda entry, i: equals_at(entry, i - 1) | equals_at(entry, i + 1),
        )["at"]

    return sort_array(evaluate_once(sort_array(entries), find_adjacent_duplicates))


def _count_covered_words(starts: Column) -> Column:
    def count_newly_covered(offsets: Column) -> Column:
        return transform(
            offsets,
            lambda start, i: least(start - get(offsets, i - 1), lit(REPEAT_WINDOW)),
        )

    return aggregate(
        evaluate_once(starts, count_newly_covered), lit(0), lambda acc, x: acc + x
    )
