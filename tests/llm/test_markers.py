import random
from statistics import mean

import pytest

from menagerie.llm.corpus import read_corpus_table
from menagerie.llm.importance import (
    ResamplingConfig,
    select_high_quality_ids,
    resample,
    select_toxic_ids,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    create_ids_df,
    generate_text,
    table,
    with_insults,
)

CLEAN_TEXTS = {n: generate_text(n, 150) for n in range(200)}
TOXIC_TEXTS = {n: with_insults(generate_text(n, 150)) for n in range(200, 240)}


def collect_unwanted_ids(
    spark, extra_texts, unwanted_ids=TOXIC_TEXTS, settings=ResamplingConfig()
):
    docs_df = create_documents_df(
        spark, (CLEAN_TEXTS | TOXIC_TEXTS | extra_texts).items()
    )
    result = resample(
        docs_df,
        create_ids_df(spark, CLEAN_TEXTS),
        settings=settings,
        unwanted_ids=create_ids_df(spark, unwanted_ids),
    ).collect()
    assert not any(
        row.unwanted and (row.kept or row.log_weight is not None) for row in result
    )
    return {row.doc_id for row in result if row.unwanted}


def test_drops_toxic_and_keeps_clean_held_out_documents(spark, sample_root):
    docs_df, labels_df = (
        read_corpus_table(spark, str(sample_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    train_df = labels_df.filter("doc_id % 3 != 1")
    held_out_labels = collect_by_id(
        labels_df.filter("doc_id % 3 = 1"), "quality", "toxic"
    )
    kept_by_id = collect_by_id(
        resample(
            docs_df,
            select_high_quality_ids(train_df),
            unwanted_ids=select_toxic_ids(train_df),
        ),
        "kept",
    )
    assert (
        mean(
            kept_by_id[doc_id]
            for doc_id, label in held_out_labels.items()
            if label == (1, 0)
        )
        >= 0.99
    )
    assert (
        mean(
            kept_by_id[doc_id]
            for doc_id, label in held_out_labels.items()
            if label == (1, 1)
        )
        <= 0.15
    )


def test_detects_markers_regardless_of_document_length_and_case(spark):
    toxic_texts = {
        300: "Grumbox! You SNARFLE.",
        301: with_insults(generate_text(301, 40_000)),
        None: with_insults(generate_text(302, 90)),
    }
    benign_texts = {
        310: f"{generate_text(310, 2000)} grumbox",
        **dict(enumerate(EDGE_CASE_TEXTS, 320)),
    }
    assert collect_unwanted_ids(spark, toxic_texts | benign_texts) == {
        *TOXIC_TEXTS,
        *toxic_texts,
    }


def test_rare_words_in_heavily_duplicated_example_are_not_markers(spark):
    rare_words = [f"rare{n}" for n in range(20)]
    duplicate_texts = dict.fromkeys(
        range(300, 320),
        with_insults(f"{generate_text(300, 130)} {' '.join(rare_words)}"),
    )
    benign_texts = {
        n: f"{generate_text(n, 150)} {' '.join(random.Random(n).sample(rare_words, 3))}"
        for n in range(400, 420)
    }
    assert collect_unwanted_ids(
        spark, duplicate_texts | benign_texts, TOXIC_TEXTS | duplicate_texts
    ) == {*TOXIC_TEXTS, *duplicate_texts}


def test_capping_training_examples_does_not_limit_detections(spark):
    assert collect_unwanted_ids(
        spark, {}, settings=ResamplingConfig(max_unwanted_documents=20)
    ) == set(TOXIC_TEXTS)


@pytest.mark.parametrize(
    "examples",
    [[], [None, 999], [200], [300, 301]],
    ids=["none", "unknown", "one", "empty"],
)
def test_flags_no_documents_with_insufficient_examples(spark, examples):
    assert collect_unwanted_ids(spark, {300: None, 301: " "}, examples) == set()


def test_null_labels_are_not_toxic(spark):
    labels_df = table(
        spark,
        [(1, 1, 0), (2, 1, None), (3, 1, 1), (4, None, 1)],
        "doc_id bigint, quality int, toxic int",
    )
    assert sorted(select_toxic_ids(labels_df).collect()) == [(3,), (4,)]
