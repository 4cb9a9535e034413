"""Tests for the output that extraction jobs write to their work folders."""

import csv
from collections import Counter
from pathlib import Path

from pyspark.sql.functions import col, raise_error, when

from menagerie import datasets
from menagerie.plans.extraction import documents
from menagerie.plans.extraction.crawl import resume_crawl_frontier
from menagerie.plans.extraction.documents import fetch_with_retry
from menagerie.plans.extraction.extractors import extract_creatures_types
from menagerie.plans.extraction.full_load import data_load
from tests import tiny_api
from tests.support import DataFolder, collect_multiset, collect_rows, read_stored_rows
from tests.tiny_api import BASE_URL


def documents_without(*paths):
    return {
        url: body
        for url, body in tiny_api.build_documents().items()
        if url.removeprefix(BASE_URL) not in paths
    }


def test_extractor_writes_plain_csv_and_quarantines_failed_urls(spark, data, work):
    pages = documents_without("type/fire/", "type/grass/")
    pages[BASE_URL + "type/grass/"] = {"detail": "moved"}
    pages[BASE_URL + "type/ghost/"] = {"creature": [{"creature": {"name": ' "d", jr'}}]}
    data.run(1, BASE_URL, pages)
    for _ in range(2):
        extract_creatures_types(spark, data.path, work.path)

    files = Path(work.path, "creatures_types", "current").glob("*.csv")
    landed_rows = [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert list(landed_rows[0]) == ["creature_name", "creature_type", "run_id"]
    assert sorted(row["creature_name"] for row in landed_rows) == [
        ' "d", jr',
        "c",
        "c-alt",
    ]
    assert read_stored_rows(work / "failed_urls", "url", "missing_field") == Counter(
        [(BASE_URL + "type/fire/", "creature"), (BASE_URL + "type/grass/", "creature")]
    )


def test_rerun_overwrites_run_output_even_when_result_is_empty(
    spark, data, work, tmp_path
):
    for run_id in (1, 2):
        data.run(run_id, BASE_URL, tiny_api.build_documents())
    data_load(spark, data.path, work.path)

    rerun_data = DataFolder(tmp_path / "again")
    rerun_data.run(2, BASE_URL, documents_without("generation/generation-ii/"))
    report_df = (
        data_load(spark, rerun_data.path, work.path)
        .filter("state != 'landed'")
        .select("dataset", "state")
    )
    assert dict(collect_rows(report_df)) == {
        "generations_species": "failed",
        "creatures_species": "skipped",
    }

    def count_rows_per_run(dataset):
        return collect_multiset(
            spark.read.csv(f"{work.path}/landed/{dataset.name}", header=True).select(
                "run_id"
            )
        )

    assert count_rows_per_run(datasets.CREATURES_STATS) == {("1",): 9, ("2",): 9}
    assert count_rows_per_run(datasets.GENERATIONS_SPECIES) == {("1",): 4}
    assert count_rows_per_run(datasets.CREATURES_SPECIES) == {("1",): 5}


def test_type_extraction_does_not_parse_unrelated_documents(spark, data, monkeypatch):
    original_parse = documents.parse_object

    def parse_or_fail_if_unrelated(body, schema):
        is_unrelated = col(body).rlike(
            '"(stats|learned_by_creature|varieties|creature_species)"'
        )
        return when(is_unrelated, raise_error("parsed a foreign document")).otherwise(
            original_parse(body, schema)
        )

    monkeypatch.setattr(documents, "parse_object", parse_or_fail_if_unrelated)
    data.run(1, BASE_URL, tiny_api.build_documents())
    assert extract_creatures_types(spark, data.path).count() == 8


def test_exhausted_and_pending_urls_are_stored(spark, data, work):
    failing_url = BASE_URL + "move/hex/"
    unrequested_url = BASE_URL + "creature-species/4/"
    data.run(1, BASE_URL, documents_without("move/hex/", "creature-species/4/"))
    data.answer(1, [(failing_url, attempt, None) for attempt in (1, 2, 3)])

    fetch_with_retry(spark, data.path, work.path)
    resume_crawl_frontier(spark, data.path, work.path)
    assert read_stored_rows(work / "exhausted_urls", "url", "attempts") == {
        (failing_url, 3): 1
    }
    assert read_stored_rows(work / "pending_urls", "url", "logged_attempts") == Counter(
        [(failing_url, 3), (unrequested_url, 0)]
    )
