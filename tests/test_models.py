"""Validate the models against brute-force results and held-out data."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from menagerie.datasets import (
    CREATURES_MOVES,
    CREATURES_STATS,
    CREATURES_TYPES,
    MAIN_STATS,
)
from menagerie.operators.balance import hot_groups_apart
from menagerie.plans.analytics import duckdb_sql
from menagerie.plans.analytics.move_models import (
    predict_creature_type,
    recommend_moves,
    suggest_moves,
)
from menagerie.plans.analytics.moves import similar_movesets
from menagerie.plans.analytics.stat_models import impute_missing_stats, stat_clusters
from tests.support import collect_rows, fetch_sql_rows


@pytest.fixture(params=["odd_sample", "medium_sample"])
def sample(request):
    return request.getfixturevalue(request.param)


def first_md5_digit(text):
    return hashlib.md5(text.encode()).hexdigest()[0]


def group_sets_by_name(pairs):
    sets = defaultdict(set)
    for name, value in pairs:
        sets[name].add(value)
    return dict(sets)


def plausible_stats(data_dir):
    rows = fetch_sql_rows(data_dir, duckdb_sql.PLAUSIBLE_STATS_SQL)
    return {name: np.array(values, dtype=float) for name, *values in rows}


def test_similar_movesets_have_no_false_positives_and_high_recall(spark, sample):
    expected = set(fetch_sql_rows(sample, duckdb_sql.ALL_SIMILAR_MOVESETS_SQL))
    actual = collect_rows(similar_movesets(spark, sample))
    assert len(actual) == len(set(actual)) >= 0.98 * len(expected) > 0
    assert {pair for pair in expected if pair[3] == 1} <= set(actual) <= expected


def test_predicts_types_for_held_out_creatures(spark, sample):
    types = group_sets_by_name(fetch_sql_rows(sample, duckdb_sql.CREATURE_TYPE_LINKS))
    movesets = group_sets_by_name(
        fetch_sql_rows(sample, duckdb_sql.CREATURE_MOVE_LINKS)
    )
    predictions = collect_rows(predict_creature_type(spark, sample))

    unseen_names = [
        name for name in movesets if name not in types or first_md5_digit(name) in "012"
    ]
    assert sorted(name for name, *_ in predictions) == sorted(unseen_names)
    training_types = set().union(
        *(types[name] for name in movesets.keys() - unseen_names)
    )
    for name, split, predicted, is_correct in predictions:
        assert predicted in training_types
        assert (split, is_correct) == (
            ("held_out", predicted in types[name])
            if name in types
            else ("untyped", None)
        )
    correct_flags = [
        is_correct for *_, is_correct in predictions if is_correct is not None
    ]
    assert np.mean(correct_flags) >= (0.9 if len(correct_flags) >= 400 else 0.6)


def test_held_out_labels_do_not_leak_into_training(spark, data):
    names = [f"creature-{i}" for i in range(60)]
    data.stage(CREATURES_MOVES, [(name, first_md5_digit(name)) for name in names])
    data.stage(
        CREATURES_TYPES,
        [
            (name, "secret" if first_md5_digit(name) in "012" else "plain")
            for name in names
        ],
    )
    assert {
        predicted
        for _, _, predicted, _ in collect_rows(predict_creature_type(spark, data.path))
    } == {"plain"}


def test_recommendations_outperform_popularity_baseline(spark, sample):
    pairs = set(fetch_sql_rows(sample, duckdb_sql.CREATURE_MOVE_LINKS))
    held_out = {pair for pair in pairs if first_md5_digit("|".join(pair)) in "01"}
    known_moves = group_sets_by_name(pairs - held_out)
    move_counts = Counter(move for _, move in pairs - held_out)
    suggestions = collect_rows(recommend_moves(spark, sample))

    assert sorted(row[:2] for row in suggestions) == [
        (name, rank) for name in sorted(known_moves) for rank in range(1, 11)
    ]
    assert len({(name, move) for name, _, move, _ in suggestions}) == len(suggestions)
    for name, _, move, is_held_out in suggestions:
        assert (
            move in move_counts
            and move not in known_moves[name]
            and is_held_out == ((name, move) in held_out)
        )

    ranking = sorted(move_counts, key=lambda move: (-move_counts[move], move))
    baseline = {
        (name, move)
        for name in known_moves
        for move in [m for m in ranking if m not in known_moves[name]][:10]
    }
    assert sum(is_held_out for *_, is_held_out in suggestions) > 1.2 * len(
        baseline & held_out
    )


def test_returns_fewer_suggestions_only_when_candidates_are_exhausted(spark):
    known_moves = {
        "knows all": range(25),
        "knows most": range(23),
        "knows one": [0],
        "loner": [24],
    }
    rows = [(name, f"move-{i}") for name in known_moves for i in known_moves[name]]
    suggestions_df = suggest_moves(
        spark.createDataFrame(rows, "creature_name string, move_name string"), 3
    )
    assert Counter(name for name, *_ in collect_rows(suggestions_df)) == {
        "knows most": 2,
        "knows one": 3,
        "loner": 3,
    }


@pytest.mark.parametrize("hot_beyond", [1, 10_000])
def test_long_tail_moves_are_pruned_before_ranking(spark, monkeypatch, hot_beyond):
    ranked_row_counts = []

    def count_rows(df, *args):
        ranked_row_counts.append(df.count())
        return hot_groups_apart(df, *args, limit=hot_beyond)

    monkeypatch.setattr(
        "menagerie.plans.analytics.move_models.hot_groups_apart", count_rows
    )
    missing_moves = {f"creature-{i}": "abcde"[i % 5] for i in range(500)}
    rows = [
        (name, move)
        for name in missing_moves
        for move in "abcde"
        if move != missing_moves[name]
    ]
    rows += [
        (name, "fg"[i // 10] if i < 20 else f"own-{i}")
        for i, name in enumerate(missing_moves)
    ]
    suggestions_df = suggest_moves(
        spark.createDataFrame(rows, "creature_name string, move_name string"), 1
    )
    assert (
        missing_moves.items()
        <= dict(
            collect_rows(suggestions_df.select("creature_name", "move_name"))
        ).items()
    )
    assert sum(ranked_row_counts) < 50


def test_five_clusters_explain_most_of_the_variance(spark, sample):
    points = {
        name: point
        for name, point in plausible_stats(sample).items()
        if not np.isnan(point).any()
    }
    names, clusters, distances = map(
        np.array, zip(*collect_rows(stat_clusters(spark, sample)))
    )
    assert sorted(names) == sorted(points) and set(clusters) == set(range(5))

    stats = np.array([points[name] for name in names])
    centroids = np.array(
        [stats[clusters == cluster].mean(axis=0) for cluster in range(5)]
    )
    assert distances == pytest.approx(
        np.linalg.norm(stats - centroids[clusters], axis=1)
    )
    assert (distances**2).sum() <= 0.4 * ((stats - stats.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize("distinct_points", [1, 5])
def test_no_empty_clusters_given_enough_distinct_points(spark, data, distinct_points):
    powers = [1] * 300 + list(range(1, distinct_points + 1))
    rows = [
        (str(power), stat, f"creature-{i}")
        for i, power in enumerate(powers)
        for stat in MAIN_STATS
    ]
    data.stage(CREATURES_STATS, rows)
    clusters = collect_rows(
        stat_clusters(spark, data.path).select("cluster_id", "distance")
    )
    assert set(clusters) == {(cluster, 0) for cluster in range(distinct_points)}


def test_imputed_stats_match_least_squares(spark, sample):
    stats = plausible_stats(sample)
    complete_cases = np.array(
        [point for point in stats.values() if not np.isnan(point).any()]
    )
    expected = {}
    for target_index, target_stat in enumerate(MAIN_STATS):
        features = np.column_stack(
            [
                np.delete(complete_cases, target_index, axis=1),
                np.ones(len(complete_cases)),
            ]
        )
        weights = np.linalg.lstsq(
            features, complete_cases[:, target_index], rcond=None
        )[0]
        for name, point in stats.items():
            if list(np.flatnonzero(np.isnan(point))) == [target_index]:
                expected[name, target_stat] = (
                    np.append(np.delete(point, target_index), 1) @ weights
                )
    actual = {
        (name, stat): power
        for name, stat, power in collect_rows(impute_missing_stats(spark, sample))
    }
    assert expected and actual == pytest.approx(expected, rel=1e-9)
