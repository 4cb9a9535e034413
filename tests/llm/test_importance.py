import math
import random
from statistics import mean

import pytest

from menagerie.llm.corpus import read_corpus_table
from menagerie.llm.importance import (
    ResamplingConfig,
    select_high_quality_ids,
    filter_by_resampling,
    resample,
    find_top_k_threshold,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    create_ids_df,
    generate_text,
    table,
)


def test_resampling_agrees_with_held_out_quality_labels(spark, medium_sample):
    labels_df = read_corpus_table(spark, medium_sample, "labels")
    train_df = labels_df.filter("doc_id % 2 = 0")
    held_out_labels = collect_by_id(labels_df.filter("doc_id % 2 = 1"), "quality")
    kept_by_id = collect_by_id(
        resample(
            read_corpus_table(spark, medium_sample, "documents"),
            select_high_quality_ids(train_df),
        ),
        "kept",
    )
    assert (
        mean(
            kept_by_id[doc_id] for doc_id, quality in held_out_labels.items() if quality
        )
        >= 0.97
    )
    assert (
        mean(
            kept_by_id[doc_id]
            for doc_id, quality in held_out_labels.items()
            if not quality
        )
        <= 0.1
    )


def test_keeps_all_documents_in_clean_corpus(spark):
    docs_df = create_documents_df(
        spark, [(n, generate_text(n, 20 + 10 * n)) for n in range(200)]
    )
    assert (
        filter_by_resampling(docs_df, create_ids_df(spark, range(0, 200, 3))).count()
        == 200
    )


def test_samples_documents_in_proportion_to_importance_weights(spark):
    rows = [(n, "liked" if n % 2 else "other") for n in range(40_000)]
    target_ids_df = create_ids_df(
        spark, (n for n in range(40_000) if n % 2 or n % 6 == 0)
    )
    sampled_rows = (
        resample(create_documents_df(spark, rows), target_ids_df, k=1000)
        .filter("kept")
        .collect()
    )
    log_weights = {row.doc_id % 2: row.log_weight for row in sampled_rows}
    assert math.exp(log_weights[1] - log_weights[0]) > 3
    assert len(sampled_rows) == 1000
    assert mean(row.doc_id % 2 for row in sampled_rows) == pytest.approx(
        1 / (1 + math.exp(log_weights[0] - log_weights[1])), abs=0.03
    )


def test_sample_depends_on_seed_but_not_partitioning(spark):
    docs_df = create_documents_df(spark, [(n, generate_text(n, 5)) for n in range(200)])
    target_ids_df = create_ids_df(spark, range(50))

    def collect_sampled_ids(df, seed):
        return {
            row.doc_id
            for row in filter_by_resampling(
                df, target_ids_df, 60, ResamplingConfig(seed=seed)
            ).collect()
        }

    assert (
        collect_sampled_ids(docs_df, 1)
        == collect_sampled_ids(docs_df.repartition(7), 1)
        != collect_sampled_ids(docs_df, 2)
    )


@pytest.mark.parametrize("k", [0, 1, 150, 299, 300, 500])
def test_threshold_selects_top_k_keys_including_ties(spark, k):
    rng = random.Random(k)
    keys = [
        rng.randint(-(10 ** rng.randint(0, 17)), 10 ** rng.randint(0, 17))
        for _ in range(300)
    ]
    threshold = find_top_k_threshold(
        spark.createDataFrame([(key,) for key in keys], "key bigint"), k
    )
    top_keys = sorted(keys, reverse=True)[:k]
    assert [key for key in keys if threshold is not None and key >= threshold] == [
        key for key in keys if key in top_keys
    ]


def test_keeps_all_non_blank_documents_when_no_target_ids_match(spark):
    rows = [
        (None, "no id"),
        *enumerate([*EDGE_CASE_TEXTS, generate_text(0, 40_000)]),
        (99, "twice"),
        (99, "twice"),
    ]
    docs_df = create_documents_df(spark, rows)
    filtered_df = filter_by_resampling(docs_df, create_ids_df(spark, [None, 12345]))
    assert filtered_df.columns == docs_df.columns
    assert [row[:2] for row in filtered_df.orderBy("doc_id").collect()] == [
        row for row in rows if (row[1] or "").strip()
    ]


def test_select_high_quality_ids_handles_null_labels(spark):
    rows = [(1, 1, 0), (2, 1, None), (3, 1, 1), (4, None, 0), (5, 0, 0)]
    assert sorted(
        select_high_quality_ids(
            table(spark, rows, "doc_id bigint, quality int, toxic int")
        ).collect()
    ) == [(1,), (2,)]


def test_empty_input_returns_no_rows(spark):
    assert (
        resample(
            create_documents_df(spark, []), create_ids_df(spark, [1]), k=5
        ).collect()
        == []
    )
