import random

import numpy as np
import pytest

from menagerie.llm import near_duplicates
from menagerie.llm.chosen_path import ChosenPathForest, compute_minhash_signatures
from menagerie.llm.near_duplicates import (
    NearDuplicateSearch,
    drop_near_duplicates,
    group_near_duplicates,
)
from menagerie.llm.queries import near_duplicate_groups
from tests.llm import plain
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
    read_sample_rows,
    with_words_replaced,
)


def estimate_collision_rate(forest, common, own, n_pairs=3000):
    """Estimate the collision rate of random set pairs with `common` shared tokens and `own` unique tokens per set."""
    tokens = np.random.default_rng(0).integers(
        0, 2**64, (n_pairs, common + 2 * own), np.uint64
    )
    token_sets = np.concatenate((tokens[:, own:], tokens[:, :-own]))
    signatures = compute_minhash_signatures(
        token_sets.ravel(), np.full(2 * n_pairs, common + own)
    )
    roots = forest.roots()
    set_ids, nodes = forest.descend(
        signatures,
        np.repeat(np.arange(2 * n_pairs), len(roots)),
        np.tile(roots, 2 * n_pairs),
        forest.depth,
    )
    return (
        len(
            np.unique(
                set_ids[(set_ids < n_pairs) & np.isin(nodes, nodes[set_ids >= n_pairs])]
            )
        )
        / n_pairs
    )


@pytest.mark.parametrize("recall", [0.7, 0.95, 0.99999])
def test_forest_meets_target_recall_at_threshold_and_separates_dissimilar_sets(recall):
    forest = ChosenPathForest(0.8, recall, depth=8)
    assert estimate_collision_rate(forest, common=80, own=10) >= recall - 0.01 * (
        recall < 0.99
    )
    assert estimate_collision_rate(forest, common=20, own=40) < 0.01


def test_grouping_handles_thresholds_transitive_matches_casing_and_edge_cases(spark):
    base_words = [f"w{n}" for n in range(300)]
    long_text = generate_text(0, 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(" ".join(base_words[: 4 + n_shingles]) for n_shingles in (100, 80, 63)),
        *(" ".join(base_words[start : start + 100]) for start in range(200, 120, -8)),
        *("Two Words", "two\nwords", "ÉCOLE fermée", "école fermée", "two words more"),
        long_text,
        with_words_replaced(long_text, range(0, 40_000, 100)),
    ]
    rows = list(enumerate(texts, -5))
    result_df = group_near_duplicates(create_documents_df(spark, rows))
    assert collect_by_id(
        result_df, "n_shingles", "component_id"
    ) == plain.find_connected_components(rows, 80)
    assert result_df.filter("kept != (doc_id = component_id)").isEmpty()


def test_components_match_reference_when_group_exceeds_block_size(spark, monkeypatch):
    rng = random.Random(0)
    base_text = generate_text("base", 120)
    edits = (rng.sample(range(120), rng.randint(0, 5)) for _ in range(400))
    rows = list(
        enumerate(
            with_words_replaced(base_text, positions, rng.choice("xy"))
            for positions in edits
        )
    )
    monkeypatch.setattr(near_duplicates, "_LINKS_PER_TASK", 500)
    config = NearDuplicateSearch(min_percent=85, leaf_size=16, block_size=16)
    result_df = group_near_duplicates(create_documents_df(spark, rows), config)
    expected = plain.find_connected_components(rows, 85)
    assert 20 < len({component_id for _, component_id in expected.values()}) < 380
    assert collect_by_id(result_df, "n_shingles", "component_id") == expected


def test_large_group_needs_linear_comparisons_when_first_document_is_an_outlier(
    spark, monkeypatch
):
    def spy_on_compare(members_df, *args):
        avg_comparison_counts.append(
            members_df.groupBy("pivot", "doc_id")
            .count()
            .agg({"count": "avg"})
            .first()[0]
        )
        return original_compare(members_df, *args)

    original_compare = near_duplicates._compare
    avg_comparison_counts = []
    base_text = generate_text("base", 200)
    monkeypatch.setattr(near_duplicates, "_compare", spy_on_compare)
    rows = [
        (0, with_words_replaced(base_text, range(20, 200, 36))),
        *((n, f"{base_text} {n}") for n in range(1, 3000)),
    ]
    result_df = group_near_duplicates(
        create_documents_df(spark, rows), NearDuplicateSearch(block_size=128)
    )
    assert collect_by_id(result_df, "component_id") == {
        doc_id: min(doc_id, 1) for doc_id, _ in rows
    }
    assert max(avg_comparison_counts) < 1.2


def test_handles_null_and_duplicate_ids_and_preserves_columns(spark):
    text_a = generate_text(1, 30)
    text_b = generate_text(2, 30)
    docs_df = create_documents_df(
        spark,
        [
            (None, text_a),
            (1, text_a),
            (1, text_a),
            (2, text_a),
            (2, text_b),
            (3, text_b),
            (4, None),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [row.doc_id for row in deduplicated_df.orderBy("doc_id").collect()] == [
        None,
        1,
        1,
        4,
    ]


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_sample_corpus_matches_reference(spark, medium_sample):
    expected = plain.find_connected_components(
        read_sample_rows(spark, medium_sample, "documents", "doc_id", "text"), 85
    )
    assert (
        collect_by_id(
            near_duplicate_groups(spark, medium_sample), "n_shingles", "component_id"
        )
        == expected
    )
