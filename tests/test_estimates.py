"""Test that approximate aggregates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from menagerie.datasets import CREATURES, CREATURES_MOVES, CREATURES_STATS
from menagerie.plans.analytics import duckdb_sql, estimates
from tests.support import DataFolder, at, collect_rows, fetch_sql_rows


@pytest.fixture(scope="module")
def crowded_sample(odd_sample, tmp_path_factory):
    """Extend the edge-case sample with more distinct values than any of the sketches can represent exactly."""
    data = DataFolder(tmp_path_factory.mktemp("crowded"))
    data.add_all_of(odd_sample)
    for day in (0, 6, 7):
        names = [f"creature-{i}" for i in range(day * 2_000, day * 2_000 + 30_000)]
        data.stage(CREATURES, [(name, None) for name in names], at(days=day))
        data.stage(
            CREATURES_MOVES,
            [(name, move) for name in names for move in ("common", f"{name}'s")],
            at(days=day),
        )
        data.stage(
            CREATURES_STATS,
            [(str(i**2), "luck", "a") for i in range(30_000)],
            at(days=day),
        )
    data.stage(
        CREATURES_MOVES, [("a", "just frequent")] * 1_950 + [("a", "just rare")] * 900
    )
    return data.path


def near(exact):
    return pytest.approx(exact, rel=0.05, abs=2)


def test_distinct_learner_counts_are_within_tolerance(spark, crowded_sample):
    exact = fetch_sql_rows(crowded_sample, duckdb_sql.EXACT_MOVE_LEARNERS_SQL)
    actual = collect_rows(estimates.approx_move_learners(spark, crowded_sample))
    assert sorted(actual) == [
        (move, row_count, near(learner_count))
        for move, row_count, learner_count in sorted(exact)
    ]


def test_daily_and_weekly_creature_counts_are_within_tolerance(spark, crowded_sample):
    exact = fetch_sql_rows(crowded_sample, duckdb_sql.EXACT_WEEKLY_CREATURES_SQL)
    actual = collect_rows(estimates.approx_weekly_creatures(spark, crowded_sample))
    assert sorted(actual) == [
        (date, row_count, near(daily), near(weekly))
        for date, row_count, daily, weekly in sorted(exact)
    ]


def test_quantile_rank_error_is_at_most_one_percent(spark, crowded_sample):
    sorted_powers = dict(fetch_sql_rows(crowded_sample, duckdb_sql.SORTED_POWERS_SQL))
    actual = sorted(
        collect_rows(estimates.approx_power_quantiles(spark, crowded_sample))
    )
    assert [row[:2] for row in actual] == [
        (name, percentile)
        for name in sorted(sorted_powers)
        for percentile in (25, 50, 75, 99)
    ]
    assert actual == sorted(actual, key=lambda row: (row[0], row[3]))
    for name, percentile, count, estimate in actual:
        lower_rank = bisect_left(sorted_powers[name], estimate)
        upper_rank = bisect_right(sorted_powers[name], estimate)
        assert count == len(sorted_powers[name]) and lower_rank < upper_rank
        assert (
            lower_rank <= count * (percentile + 1) / 100
            and upper_rank >= count * (percentile - 1) / 100
        )


def test_frequent_moves_are_reported_within_error_bounds(spark, crowded_sample):
    exact = dict(fetch_sql_rows(crowded_sample, duckdb_sql.ROWS_PER_MOVE_SQL))
    total = sum(exact.values())
    actual = collect_rows(estimates.approx_frequent_moves(spark, crowded_sample))
    frequent_moves = {
        move for move, row_count in exact.items() if row_count >= total / 100
    }
    assert "just frequent" in frequent_moves and frequent_moves <= {
        move for move, _, _ in actual
    }
    for move, estimate, reported_total in actual:
        assert reported_total == total
        assert exact[move] >= total / 200 >= abs(estimate - exact[move])
