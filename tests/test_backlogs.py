"""Test that streams keeping state for every row handle a large backlog with more tasks rather than larger ones."""

import pytest

from menagerie.datasets import CREATURES_MOVES
from menagerie.sources.inputs import get_table_size_bytes
from menagerie.streaming import live_marts
from tests.support import collect_rows

PAIRS = [(f"creature-{i}", "hex") for i in range(500)]


@pytest.fixture
def partitions_needed(spark, data, monkeypatch):
    """Stage a backlog and lower the target task size so it needs more partitions than the session default."""
    for _ in range(2):
        data.stage(CREATURES_MOVES, PAIRS)
    default_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    backlog_bytes = get_table_size_bytes(spark, data.path, CREATURES_MOVES.feed)
    monkeypatch.setattr(
        "menagerie.operators.balance.TASK_BYTES", backlog_bytes // default_partitions
    )
    return 2 * default_partitions


def count_state_partitions(work):
    return len((work / "checkpoints/promote_once_creatures_moves/state/0").names())


def test_moves_mart_scales_state_partitions_with_backlog_size(
    spark, data, work, partitions_needed
):
    assert collect_rows(
        live_marts.stream_moves_statistics(spark, data.path, work.path)
    ) == [("hex", 500, None, None)]
    assert count_state_partitions(work) == partitions_needed


def test_promotion_scales_state_partitions_with_backlog_size(
    spark, data, work, partitions_needed
):
    assert sorted(
        collect_rows(live_marts.stream_promote_once(spark, data.path, work.path))
    ) == sorted(PAIRS)
    assert count_state_partitions(work) == partitions_needed
