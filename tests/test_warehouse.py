"""Tests for warehouse deployment, job idempotency and recovery from interrupted runs."""

from collections import Counter

import pytest

from menagerie.datasets import CREATURES, CREATURES_MOVES, CREATURES_STATS
from menagerie.plans.warehouse.deployment import Warehouse, warehouse_deploy
from menagerie.plans.warehouse.dimensions import Dimension, star_schema_moves
from menagerie.plans.warehouse.reloads import compact_core_moves, merge_new_moves
from menagerie.plans.warehouse.stats import stat_versions
from menagerie.sources.folders import TempFolder
from menagerie.sources.inputs import read_inserts, stream_table
from menagerie.streaming.end_to_end import update_warehouse
from menagerie.streaming.promotion import promote_creatures_stats
from menagerie.streaming.upserts import upsert_latest_stats
from tests.support import assert_matches_sql, at, collect_rows, read_stored_rows


def stop_before_publishing(monkeypatch, target_name):
    original_publish = TempFolder.publish

    def publish_or_raise(temp_folder, name):
        if name == target_name:
            raise InterruptedError
        original_publish(temp_folder, name)

    monkeypatch.setattr(TempFolder, "publish", publish_or_raise)


def test_redeploy_resets_data_and_checkpoints(spark, data, work):
    def get_move_usage():
        return collect_rows(
            spark.sql("SELECT move_name, attack_usage FROM data_marts.moves_statistics")
        )

    data.stage(CREATURES_MOVES, [("backfilled", "hex")])
    data.upload("creatures_moves.csv", "creature,move\nlanded,hex\n")
    for _ in range(2):
        warehouse_deploy(spark, data.path, work.path)
        assert get_move_usage() == []
        update_warehouse(
            Warehouse.attach(work), stream_table(spark, data.path, "landing_files")
        )
        assert get_move_usage() == [("hex", 2)]


def test_deploy_does_not_drop_managed_table(spark, work):
    spark.sql("CREATE DATABASE taken_staging")
    spark.range(1).write.saveAsTable("taken_staging.creatures")
    with pytest.raises(RuntimeError, match="not an external table"):
        Warehouse.deploy(work, prefix="taken_")
    assert spark.table("taken_staging.creatures").count() == 1


def test_interrupted_or_repeated_merge_adds_no_duplicates(
    spark, data, work, monkeypatch
):
    data.stage(CREATURES_MOVES, [("a", "hex"), ("b", None)])
    data.upload("creatures_moves.csv", "creature,move\nb,\nc,hex\nc,hex\n")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        stop_before_publishing(patch, "batch_id=1")
        merge_new_moves(spark, data.path, work.path)
    for _ in range(2):
        merge_new_moves(spark, data.path, work.path)
        stored_rows = read_stored_rows(
            work / "creatures_moves", "creature_name", "move_name"
        )
        assert stored_rows == Counter([("a", "hex"), ("b", None), ("c", "hex")])


def test_compaction_recovers_from_interruption_and_is_idempotent(
    spark, data, work, monkeypatch
):
    for day in range(3):
        data.stage(CREATURES_MOVES, [("a", "hex"), (None, "hex")], at(days=day))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        stop_before_publishing(patch, "version=1")
        compact_core_moves(spark, data.path, work.path)
    assert collect_rows(compact_core_moves(spark, data.path, work.path)) == [
        ("hex", 6, 2, 4)
    ]
    assert collect_rows(compact_core_moves(spark, data.path, work.path)) == [
        ("hex", 2, 2, 0)
    ]


def test_surrogate_keys_are_unique_and_stable_across_loads(spark, data, work):
    def get_surrogate_keys():
        return dict(
            collect_rows(
                star_schema_moves(spark, data.path, work.path).select(
                    "creature_name", "creature_key"
                )
            )
        )

    data.stage(CREATURES, [("only listed", None)])
    data.stage(CREATURES_MOVES, [(f"m{i}", "hex") for i in range(30)])
    keys_before = get_surrogate_keys()
    data.stage(
        CREATURES_MOVES,
        [(name, "ember") for name in ["a", "z", "only listed", "m1"]],
        at(days=1),
    )
    keys_after = get_surrogate_keys()
    assert keys_before.items() < keys_after.items()
    assert len(set(keys_after.values())) == len(keys_after) == 33

    with pytest.raises(ValueError, match="dimension lacks"):
        Dimension(work, "move").check_references(
            spark.createDataFrame([(-1,)], "move_key bigint")
        )


def test_invalid_stats_are_quarantined_with_lineage(spark, data, work):
    data.stage(
        CREATURES_STATS,
        [
            ("5", "vigor", "a"),
            ("5pt", "vigor", "b"),
            (None, "vigor", "c"),
            ("5", None, "d"),
        ],
    )
    promote_creatures_stats(spark, data.path, work.path)
    upsert_latest_stats(spark, data.path, work.path)
    assert read_stored_rows(work / "rejected_rows", "power", "filename") == {
        ("5pt", "home/creatures_stats.csv"): 1
    }
    assert read_stored_rows(work / "unusable_stats", "creature_name") == Counter(
        [("b",), ("c",), ("d",)]
    )


def test_stats_history_matches_sql_with_skew_handling(spark, odd_sample):
    history_df = stat_versions(
        read_inserts(spark, odd_sample, CREATURES_STATS), are_hot=True
    )
    assert_matches_sql("stats_history", history_df, odd_sample)
