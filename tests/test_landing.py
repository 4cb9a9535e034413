"""Tests for ingesting and managing files in landing folders."""

import bz2
import gzip
import os
from collections import Counter
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql.functions import col, input_file_name

from menagerie.datasets import CREATURES_MOVES, CREATURES_SPECIES, GENERATIONS_SPECIES
from menagerie.plans.landing.by_header import csv_infer_schema, csv_round_trip
from menagerie.plans.landing.cleanup import landing_cleanup
from menagerie.plans.landing.compressed import load_folder
from menagerie.plans.landing.drop_folder import DropFolder
from menagerie.sources.folders import Folder
from menagerie.streaming.end_to_end import landing_folder_to_marts
from menagerie.streaming.ingest import (
    Loader,
    landing_auto_ingest,
    load_creatures_moves,
    load_creatures_species,
)
from menagerie.streaming.recovery import recover_rejected_files
from menagerie.streaming.retention import stream_landing_retention
from tests.support import (
    at,
    collect_multiset,
    get_file_mtimes,
    collect_rows,
    read_stored_rows,
)


def read_file_contents(folder, pattern="*.csv"):
    return sorted(
        file.read_text() for file in Path(folder.path).rglob(pattern) if file.is_file()
    )


def test_csv_round_trip_preserves_special_characters(spark, data):
    special_chars = ',"\\\r\n\t #a\x00\x1a\x85\ufeff\uffff'
    texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product(special_chars, repeat=length)
    ]
    rows = [
        row
        for text in texts
        for row in [(text, None, None, None), (None, text, text, -(2**63))]
    ]
    data.stage(GENERATIONS_SPECIES, rows)
    assert collect_multiset(csv_round_trip(spark, data.path)) == Counter(rows)


def test_infers_schema_of_wide_file_with_limited_memory(spark, data):
    lines = [[f"h{i}" for i in range(5_000)], *[["1"] * 5_001] * 50, ["1.5", "x"]]
    data.upload("wide.csv", "\n".join(map(",".join, lines)))
    inferred_df = csv_infer_schema(spark, data.path).select(
        "inferred_type", "value_count"
    )
    assert collect_multiset(inferred_df) == {
        ("double", 51): 1,
        ("string", 51): 1,
        ("bigint", 50): 4_998,
    }


def test_invalid_id_quarantines_entire_file(spark, data, work):
    invalid_csv = "creature,specie_id\nb,8\nc,eight\n"
    data.upload("creatures_species.csv", invalid_csv)
    data.upload("creatures_species.csv", "creature,specie_id\na,007\n")

    ((*values, editor, modify_date),) = collect_rows(
        load_creatures_species(spark, data.path, work.path)
    )
    assert values == ["a", 7, "home/creatures_species.csv"]
    assert editor and modify_date == at()
    quarantined_df = (
        Loader(work).quarantine(CREATURES_SPECIES).read().select("line_number", "line")
    )
    assert sorted(collect_rows(quarantined_df)) == list(
        enumerate(invalid_csv.splitlines(), 1)
    )


def test_large_file_is_split_across_tasks_with_same_parsing_rules(spark, data, work):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    lines = "".join(f"lone\rreturn-{i},{i}\r\n  \n" for i in range(5_000))
    data.upload("creatures_species.csv", f"\n{lines}last,7,\r")
    data.upload(
        "creatures_species.csv", f"creature,specie_id\n{lines}ends in a lone return,7\r"
    )

    staged_df = load_creatures_species(session, data.path, work.path)
    expected = [*((f"lone\rreturn-{i}", i) for i in range(5_000)), ("last", 7)]
    assert collect_multiset(staged_df.select("creature_name", "specie_id")) == Counter(
        expected
    )
    assert (
        max(collect_multiset(staged_df.select(input_file_name())).values())
        < len(expected) / 3
    )


def test_files_are_processed_exactly_once_across_restart(spark, data, work):
    outcomes = {
        data.upload("types.csv", "name,url\nfire,u\n \nfire,u"): ("types", "loaded", 2),
        data.upload("types.CSV", "name,url\nfire,u\n"): (None, "ignored", 0),
        data.upload("moves.csv", None): ("moves", "loaded", 0),
    }
    landing_auto_ingest(spark, data.path, work.path)
    outcomes[data.upload("types.csv", "name,url\nwater,u\n")] = ("types", "loaded", 1)
    outcomes[data.upload("generations_species.csv", 'h\n"a,b",u,i,1\n')] = (
        "generations_species",
        "rejected",
        0,
    )
    report_df = landing_auto_ingest(spark, data.path, work.path)
    assert sorted(collect_rows(report_df)) == [
        (file_id, *outcome) for file_id, outcome in outcomes.items()
    ]
    assert read_stored_rows(work / "staging", "name") == {("fire",): 2, ("water",): 1}


def test_recovery_stages_valid_lines_and_keeps_invalid_lines_quarantined(
    spark, data, work
):
    data.upload("creatures_species.csv", "creature,specie_id\nfine,1\n")
    file_id = data.upload(
        "creatures_species.csv", 'specie_id,creature\n\n2.5,"a, ""jr"""\nnone,b\n,c'
    )
    assert sorted(
        collect_rows(recover_rejected_files(spark, data.path, work.path))
    ) == [
        (file_id, 3, "creatures_species", 'a, "jr"', 3, "recovered"),
        (file_id, 4, "creatures_species", "b", None, "quarantined"),
        (file_id, 5, "creatures_species", "c", None, "recovered"),
    ]
    assert read_stored_rows(work / "staging", "creature_name") == Counter(
        [("fine",), ('a, "jr"',), ("c",)]
    )
    assert read_stored_rows(work / "rejected_files", "line") == {("none,b",): 1}


def test_max_batch_bytes_splits_backlog_into_batches(spark, data, work):
    session = spark.newSession()
    session.conf.set("spark.menagerie.maxBatchBytes", "1")
    for name in "ab":
        data.upload("creatures_moves.csv", f"creature,move\n{name},hex\n")
    assert collect_multiset(
        load_creatures_moves(session, data.path, work.path).select("creature_name")
    ) == Counter([("a",), ("b",)])
    assert len(Loader(work).history.batches()) == 2


def test_retention_archives_only_consumed_files(spark, data, work):
    data.upload("creatures_stats.csv", "consumed\n5,vigor,a\n")
    data.upload("old/creatures_stats.csv", "stray\n")
    stream_landing_retention(spark, data.path, work.path)
    assert read_file_contents(work / "archive") == ["consumed\n5,vigor,a\n"]
    assert read_file_contents(work / "landing") == ["stray\n"]


def test_cleanup_preserves_subfolders_other_extensions_and_uploads(spark, data, work):
    retained_paths = ["old/types.csv", "types.CSV", "types.csv.bak"]
    for path in ["types.csv", "unknown.csv", *retained_paths]:
        data.upload(path, content=path)
    upload_mtimes = get_file_mtimes(data.path)
    landing_cleanup(spark, data.path, work.path)
    assert read_file_contents(work / "landing=0", "*") == retained_paths
    assert get_file_mtimes(data.path) == upload_mtimes


def test_externally_compressed_files_load_like_uncompressed_files(spark, tmp_path):
    content = "creature,move\r\né,hex\r\n".encode()
    files = {
        "1.csv": content,
        "2.csv.gz": gzip.compress(content),
        "3.csv.bz2": bz2.compress(content),
    }
    files |= {
        "4.csv": b"",
        "5.csv.gz": gzip.compress(b""),
        "6.csv.bz2": bz2.compress(b""),
    }
    for name, file_bytes in files.items():
        (tmp_path / name).write_bytes(file_bytes)
    assert sorted(
        collect_rows(load_folder(Folder(spark, str(tmp_path)), CREATURES_MOVES))
    ) == [
        (1, "none", "é", "hex"),
        (2, "gzip", "é", "hex"),
        (3, "bzip2", "é", "hex"),
    ]


@pytest.fixture
def drop(tmp_path):
    def write_file(path, content, modified_at):
        file = write_file.root / path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(content)
        os.utime(file, (modified_at.timestamp(), modified_at.timestamp()))

    write_file.root = tmp_path / "drop zone"
    return write_file


def test_new_and_overwritten_files_are_loaded_into_marts_once(spark, work, drop):
    def load_mart_amounts(**options):
        marts_df = landing_folder_to_marts(spark, str(drop.root), work.path, **options)
        return dict(collect_rows(marts_df.select("row_key", "amount")))

    drop(
        "north+é/creatures_types.csv",
        b"creature,type\na,fire\na,fire\nb,fire\n",
        at(days=30),
    )
    drop("north+é/old/creatures_types.csv", b"creature,type\nz,stray\n", at(days=30))
    drop("west/creatures_types.csv", b"creature,type\nw,grass\n", at(days=30))
    assert load_mart_amounts() == {"fire": 2, "grass": 1}

    drop("north+é/creatures_types.csv", b"creature,type\na,fire\n", at(days=31))
    drop(
        "south/creatures_types.csv.gz",
        gzip.compress(b"creature,type\r\nc,water\r\n"),
        at(),
    )
    assert load_mart_amounts(archive=True) == {"fire": 3, "grass": 1, "water": 1}
    assert collect_multiset(
        spark.sql("SELECT filename FROM staging.creatures_types")
    ) == {
        ("north+é/creatures_types.csv",): 4,
        ("south/creatures_types.csv",): 1,
        ("west/creatures_types.csv",): 1,
    }
    assert sorted(
        str(file.relative_to(drop.root)) for file in get_file_mtimes(drop.root)
    ) == [
        "_archive/0/west/creatures_types.csv",
        "_archive/1/north+é/creatures_types.csv",
        "_archive/1/south/creatures_types.csv.gz",
        "north+é/old/creatures_types.csv",
    ]


def test_interrupted_load_resumes_after_source_file_is_overwritten(
    spark, work, drop, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    folder = DropFolder(Folder(spark, str(drop.root)), Loader(work, [CREATURES_MOVES]))
    drop("home/creatures_moves.csv", b"creature,move\na,hex\n", at())
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Loader, "load", raise_interrupted)
        folder.visit()
    drop("home/creatures_moves.csv", b"", at(days=1))
    folder.visit()
    mtimes_before = get_file_mtimes(work.path)
    folder.visit()

    assert get_file_mtimes(work.path) == mtimes_before
    history_df = folder.history().select("visit", "overwrote", "state", "staged_rows")
    assert sorted(collect_rows(history_df)) == [
        (0, False, "loaded", 1),
        (1, True, "loaded", 0),
    ]
    assert read_stored_rows(work / "staging", "creature_name") == {("a",): 1}


@pytest.mark.parametrize("are_large", [False, True])
def test_drop_folder_uses_text_reader_only_for_large_files(
    spark, work, drop, monkeypatch, are_large
):
    read_paths, read_text = [], DataFrameReader.text

    def spy_read_text(reader, paths, **options):
        read_paths.extend(paths)
        return read_text(reader, paths, **options)

    monkeypatch.setattr(DataFrameReader, "text", spy_read_text)
    if are_large:
        monkeypatch.setattr("menagerie.plans.landing.drop_folder.LARGE_FILE_BYTES", 1)
    # Synthetic input: a BOM, an invalid UTF-8 byte, extra carriage returns, and an invalid ID to force rejection.
    content = b"\xef\xbb\xbfh\r\n\n\xff\ra,bad\r\r\nlast\r"
    drop("a [1]+é/creatures_species.csv", content, at())
    drop("b/creatures_species.csv.gz", gzip.compress(content), at())
    drop("c/creatures_species.csv.bz2", bz2.compress(content), at())
    loader = Loader(work, [CREATURES_SPECIES])
    DropFolder(Folder(spark, str(drop.root)), loader).visit()

    assert len(read_paths) == 3 * are_large
    lines_df = (
        loader.quarantine(CREATURES_SPECIES)
        .read()
        .select("catalog", "line_number", col("line").cast("binary"))
    )
    assert collect_multiset(lines_df) == Counter(
        (catalog, *line)
        for catalog, last_line in {
            "a [1]+é": b"last\r",
            "b": b"last",
            "c": b"last",
        }.items()
        for line in enumerate([b"h", b"", b"\xff\ra,bad\r", last_line], 1)
    )
