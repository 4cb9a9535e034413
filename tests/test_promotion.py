"""Check that promotion matches hand-calculated results and that its cost scales with the batch."""

from collections import Counter
from pathlib import Path

from menagerie.datasets import CREATURES_STATS, MOVES, TYPES
from menagerie.streaming.promotion import Promotion, core_promotion
from tests.support import at, collect_rows, read_stored_rows


def corrupt_files(files):
    """Overwrite files with invalid placeholder bytes so that any attempt to read them fails."""
    for file in files:
        file.write_bytes(b"not to be read")


def test_rows_are_batched_by_event_time_including_late_arrivals(spark, data, work):
    powers = ["45", "045", "44.5", None, "n/a", "n/a"]
    data.stage(
        CREATURES_STATS,
        [(power, "vigor", "a") for power in powers],
        at(minutes=5, microseconds=-1),
    )
    data.stage(CREATURES_STATS, [("45", "vigor", "a")], at(minutes=5))
    data.stage(CREATURES_STATS, [("1", "vigor", "gone")], action="DELETE")
    data.stage(TYPES, [("fire", "one url"), ("fire", "another")])
    data.stage(MOVES, [("fire", None)])
    core_promotion(spark, data.path, work.path)
    data.stage(
        CREATURES_STATS,
        [(" 45 ", "vigor", "a"), ("46", "vigor", "a"), ("n/a", "vigor", "a")],
        at(minutes=1),
    )

    assert sorted(collect_rows(core_promotion(spark, data.path, work.path))) == [
        ("creatures_stats", at(), 9, 3, 3),
        ("creatures_stats", at(minutes=5), 1, 0, 1),
        ("moves", at(), 1, 0, 1),
        ("types", at(), 2, 0, 1),
    ]
    assert read_stored_rows(work / "core/creatures_stats", "power") == Counter(
        [(45,), (45,), (46,), (None,)]
    )
    assert read_stored_rows(work / "rejected_rows", "power") == {("n/a",): 3}


def test_batch_reads_only_affected_partitions_and_idle_run_reads_none(
    spark, data, work
):
    for day in range(40):
        data.stage(TYPES, [("fire", None)], at(days=day))
        if day % 10 == 9:
            core_promotion(spark, data.path, work.path)
    files = list(Path(work.path, "core").rglob("*.parquet"))
    corrupt_files(
        file
        for file in files
        if file.parent.name not in ("part=2024-02-03", "part=2024-03-01")
    )
    data.stage(TYPES, [("fire", None), ("late", None)], at(days=2))
    data.stage(TYPES, [("fire", None)], at(days=29))
    report = sorted(collect_rows(core_promotion(spark, data.path, work.path)))
    assert [row[1:] for row in report if row[2] > 1] == [
        (at(days=2), 3, 0, 2),
        (at(days=29), 2, 0, 1),
    ]

    corrupt_files(Path(work.path, "core").rglob("*.parquet"))
    assert sorted(collect_rows(core_promotion(spark, data.path, work.path))) == report


def test_list_datasets_are_promoted_in_single_change_feed_scan(spark, work):
    scan_count = spark.sparkContext.accumulator(0)

    def count_scans(batches):
        scan_count.add(1)
        return batches

    rows = [("types", "fire", at()), ("moves", "hex", at())]
    inserts_df = spark.createDataFrame(
        rows, "dataset string, name string, changed_at timestamp"
    ).coalesce(1)
    Promotion(work, [TYPES, MOVES]).apply(
        inserts_df.mapInArrow(count_scans, inserts_df.schema), 0
    )
    assert scan_count.value == 1
    assert read_stored_rows(work / "core", "name") == Counter([("fire",), ("hex",)])
