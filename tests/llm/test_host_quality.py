import numpy as np
import pytest

from menagerie.llm.host_quality import fit_beta_prior, evaluate_quality_by_host
from menagerie.llm.queries import host_quality_verdicts
from tests.llm import plain
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_text,
    uses_python_udf,
    read_sample_rows,
    table,
)

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def create_host_documents_df(spark, rows):
    return table(spark, rows, "doc_id bigint, text string, source string")


def test_metrics_match_reference_on_edge_case_and_long_texts(spark):
    long_text = generate_text(0, 40_000)
    short_texts = ["a b c d e", "a a a a a a", "a b c d e x a b c d e", "<#*$%&|>"]
    texts = [*EDGE_CASE_TEXTS, *short_texts, f"{long_text}\n{long_text[:900]}"]
    result_df = evaluate_quality_by_host(
        create_host_documents_df(
            spark, [(n, text, "host") for n, text in enumerate(texts)]
        )
    )
    assert collect_by_id(result_df, *METRIC_COLUMNS) == {
        n: plain.compute_quality_metrics(text) for n, text in enumerate(texts)
    }


def test_drops_passing_documents_from_large_but_not_small_low_quality_hosts(spark):
    def build_host_rows(source, n_passing, n_failing):
        return [(generate_text(n, 30), source) for n in range(n_passing)] + [
            ("too short", source)
        ] * n_failing

    rows = [row for n in range(30) for row in build_host_rows(f"ordinary-{n}", 18, 2)]
    rows += (
        build_host_rows("https://WWW.Spam.example/a", 5, 40)
        + build_host_rows("spam.example", 5, 40)
        + build_host_rows("tiny", 1, 2)
    )
    result_df = evaluate_quality_by_host(
        create_host_documents_df(spark, [(n, *row) for n, row in enumerate(rows)])
    )
    kept_count_by_host = collect_by_id(
        result_df.filter("kept").groupBy("host").count(), "count"
    )
    assert kept_count_by_host == {"tiny": 1, **{f"ordinary-{n}": 18 for n in range(30)}}


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    host_sizes = rng.integers(1, 60, 5000)
    counts = zip(
        host_sizes.tolist(),
        rng.binomial(host_sizes, rng.beta(2, 8, len(host_sizes))).tolist(),
    )
    assert fit_beta_prior(
        spark.createDataFrame(counts, "n_docs int, n_failed int")
    ) == pytest.approx((2, 8), rel=0.1)


def test_handles_null_hosts_null_ids_and_threshold_boundaries(spark):
    boundary_text = (
        f"{generate_text(1, 5)} {generate_text(2, 40)} {generate_text(1, 5)}"
    )
    rows = [
        (None, generate_text(0, 10), None),
        (1, boundary_text, None),
        (1, boundary_text, None),
        *[(2, None, None)] * 9,
    ]
    result_df = (
        evaluate_quality_by_host(create_host_documents_df(spark, rows))
        .orderBy("doc_id")
        .select("doc_id", "host_failure_rate", "kept")
    )
    assert list(map(tuple, result_df.collect())) == [
        (None, None, True),
        *[(1, None, True)] * 2,
        *[(2, None, False)] * 9,
    ]


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality_by_host(create_host_documents_df(spark, [])).collect() == []


def test_sample_corpus_matches_reference(spark, medium_sample):
    result_df = host_quality_verdicts(spark, medium_sample)
    rows = read_sample_rows(spark, medium_sample, "documents", "doc_id", "text")
    assert collect_by_id(result_df, *METRIC_COLUMNS) == {
        doc_id: plain.compute_quality_metrics(text) for doc_id, text in rows
    }
    assert result_df.filter(
        "base_failed != (n_words < 10 OR 100 * n_repeat_words > 20 * n_words)"
    ).isEmpty()
    assert result_df.filter("base_failed AND kept").isEmpty() and not uses_python_udf(
        result_df
    )
