"""Tests for table storage and working directories."""

import gzip
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, length, lit, raise_error

from menagerie.sources.files import list_files, move_files, write_files
from menagerie.sources.folders import Folder
from menagerie.sources.formats import read_csv_by_header
from menagerie.sources.partitioned import PartitionedTable
from menagerie.sources.tables import (
    AppendTable,
    OutputTable,
    SnapshotTable,
    UpsertTable,
)
from menagerie.sources.workspace import resolve_workspace
from tests.support import get_file_mtimes, collect_rows

SCHEMA = "key string, value int"


@pytest.fixture
def frame(spark):
    return lambda **values: spark.createDataFrame(
        list(values.items()), SCHEMA
    ).coalesce(1)


def test_append_skips_replayed_and_empty_batches(work, frame):
    table = AppendTable(work / "table", SCHEMA)
    table.append(frame(a=1), 0)
    mtimes_before = get_file_mtimes(work.path)
    table.append(frame(a=2), 0)
    table.append(frame(), 1)
    assert get_file_mtimes(work.path) == mtimes_before
    assert collect_rows(table.read()) == [("a", 1)]


def test_failed_snapshot_write_preserves_previous_version(work, frame):
    table = SnapshotTable(work / "table", SCHEMA)
    table.replace(frame(a=1))
    mtimes_before = get_file_mtimes(work.path)
    with pytest.raises(PySparkException, match="lost"):
        table.replace(frame(a=2).withColumn("value", raise_error("lost").cast("int")))
    assert get_file_mtimes(work.path) == mtimes_before
    assert collect_rows(table.read()) == [("a", 1)]


def test_output_table_replace_is_atomic(spark, work, frame):
    table = OutputTable(work / "table", SCHEMA)
    table.replace(frame(a=1))
    table.replace(frame(b=2))
    with pytest.raises(PySparkException, match="lost"):
        table.replace(frame(c=3).withColumn("value", raise_error("lost").cast("int")))
    assert collect_rows(spark.read.parquet(table.path)) == [("b", 2)]
    assert collect_rows(
        spark.read.parquet(table.folder.path, recursiveFileLookup=True)
    ) == [("b", 2)]


def test_partition_is_recovered_after_interrupted_swap(work, frame):
    table = PartitionedTable(work / "table", SCHEMA, col("value"))
    table.append(frame(a=1, b=2))
    Path(table.folder.path, "_swapping").mkdir()
    Path(table.folder.path, "part=1").rename(
        Path(table.folder.path, "_swapping", "part=1")
    )
    assert sorted(collect_rows(table.read())) == [("a", 1), ("b", 2)]


def test_many_small_appends_are_compacted(work, frame):
    table = PartitionedTable(work / "table", SCHEMA, lit(0))
    table.MOST_SMALL_FILES = 3
    for value in range(8):
        table.append(frame(a=value))
    assert sorted(collect_rows(table.read())) == [("a", value) for value in range(8)]
    assert len(table.read().inputFiles()) <= 3


def test_replace_groups_rewrites_only_affected_partitions(work, frame):
    table = PartitionedTable(work / "table", SCHEMA, length("key"))
    table.append(frame(a=1, b=1, cc=1, ddd=1))
    mtimes_before = get_file_mtimes((table.folder / "part=3").path)
    table.replace_groups(frame(a=0, cc=0, eeee=0).select("key"), frame(a=2, eeee=2))
    assert dict(collect_rows(table.read())) == {"a": 2, "b": 1, "ddd": 1, "eeee": 2}
    assert get_file_mtimes((table.folder / "part=3").path) == mtimes_before


def test_writer_removes_only_its_own_old_versions(work, frame):
    SnapshotTable(work / "table", SCHEMA).replace(frame(a=0))
    table = SnapshotTable(work / "table", SCHEMA)
    for value in range(1, 6):
        table.replace(frame(a=value))
    assert table.folder.numbers("version") == [0, 3, 4, 5]
    assert collect_rows(table.read(before=5)) == [("a", 4)]


def test_upserts_and_deletes_are_preserved_across_compactions(work, frame):
    table = UpsertTable(work / "table", SCHEMA, key=["key"], compact_after=2)
    batches = [
        ({"a": 1, "b": 1}, []),
        ({"b": 2, "c": 2}, ["a", "b"]),
        ({"a": 3}, ["c"]),
        ({}, []),
        ({"c": 5}, []),
    ]
    expected = {}
    for batch_id, (upserts, replaced_keys) in enumerate(batches):
        table.upsert(
            frame(**upserts), batch_id, replacing=frame(**dict.fromkeys(replaced_keys))
        )
        assert dict(collect_rows(table.read(before=batch_id))) == expected
        expected = {
            key: value for key, value in expected.items() if key not in replaced_keys
        } | upserts
        assert sorted(collect_rows(table.read())) == sorted(expected.items())


def test_upsert_does_not_list_batches_before_latest_snapshot(work, frame, monkeypatch):
    table = UpsertTable(work / "table", SCHEMA, key=["key"], compact_after=2)
    for batch_id in range(4):
        table.upsert(frame(a=batch_id), batch_id)
    listed, list_names = set(), Folder.names
    monkeypatch.setattr(
        Folder,
        "names",
        lambda folder: listed.update(list_names(folder)) or list_names(folder),
    )
    table.upsert(frame(b=4), 4)
    assert sorted(collect_rows(table.read())) == [("a", 3), ("b", 4)]
    assert {name for name in listed if name.startswith("batch_id")} == {"batch_id=4"}


def test_batch_that_triggered_compaction_can_be_replayed(work, frame):
    table = UpsertTable(work / "table", SCHEMA, key=["key"], compact_after=2)
    table.upsert(frame(a=0, b=0), 0)
    for _ in range(2):
        table.upsert(frame(a=1), 1)
        assert collect_rows(table.groups_touched_by(1, ["key"])) == [("a", 1)]
    assert sorted(collect_rows(table.read(before=1))) == [("a", 0), ("b", 0)]
    assert sorted(collect_rows(table.read())) == [("a", 1), ("b", 0)]


def test_stale_row_does_not_overwrite_newer_compacted_row(work, frame):
    table = UpsertTable(
        work / "table", SCHEMA, key=["key"], newest_by=["value"], compact_after=1
    )
    table.upsert(frame(a=5, b=1), 0)
    table.upsert(frame(a=4, b=2), 1)
    assert sorted(collect_rows(table.read())) == [("a", 5), ("b", 2)]


def test_folder_listing_handles_special_characters_and_skips_hidden_entries(
    spark, tmp_path
):
    names = ["a,b", "plain", "with space%20", "{é}"]
    for name in [*names, "_hidden", ".hidden"]:
        (tmp_path / "odd, {folder}" / name).mkdir(parents=True)
    folder = Folder(spark, str(tmp_path)) / "odd, {folder}"
    assert folder.names() == names
    assert (folder / "plain").names() == (folder / "missing").names() == []


def test_two_writers_cannot_publish_the_same_name(work):
    with work.draft() as first, work.draft() as second:
        first.create()
        second.create()
        first.publish("version=0")
        with pytest.raises(FileExistsError):
            second.publish("version=0")


def test_file_write_and_move_tasks_are_idempotent(spark, work):
    schema = "location string, target string, content string"
    files_df = spark.createDataFrame(
        [("in/1.csv", "out/1.csv", "é\r\n"), ("in/2.csv.gz", "out/2.csv.gz", None)],
        schema,
    )
    for result_df in (
        write_files(work, files_df),
        move_files(work, files_df, "location", "target"),
    ):
        assert collect_rows(result_df) == collect_rows(result_df)
    assert sorted(collect_rows(list_files(work).select("location"))) == [
        ("out/1.csv",),
        ("out/2.csv.gz",),
    ]
    assert Path(work.path, "out/1.csv").read_bytes() == "é\r\n".encode()
    assert gzip.decompress(Path(work.path, "out/2.csv.gz").read_bytes()) == b""
    assert len(get_file_mtimes(work.path)) == 2


def test_write_files_rejects_path_traversal(spark, work):
    files_df = spark.createDataFrame(
        [("../outside.csv", "text")], "location string, content string"
    )
    with pytest.raises(PySparkException, match="leads out"):
        write_files(work, files_df).collect()
    assert not Path(work.path).with_name("outside.csv").exists()


def test_csv_reader_matches_columns_by_name_and_infers_types(spark, tmp_path):
    (tmp_path / "file.csv").write_text('stat.name,extra,id\n"a, ""b""",x,7\nNA,,\n')
    df = read_csv_by_header(spark, str(tmp_path), "id bigint, `stat.name` string")
    assert collect_rows(df) == [(7, 'a, "b"'), (None, "NA")]
    assert dict(read_csv_by_header(spark, str(tmp_path)).dtypes)["id"] == "int"


def test_workspace_defaults_to_shared_checkpoint_dir(spark):
    assert resolve_workspace(spark, "job").path.startswith(
        f"file:{spark.conf.get('spark.checkpoint.dir')}/job-"
    )
