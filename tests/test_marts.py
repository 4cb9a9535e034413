"""Check mart values, row order and names against hand-calculated results for a small catalog."""

from menagerie.datasets import CREATURES_STATS, CREATURES_TYPES
from menagerie.plans.marts.reports import stats_statistics, types_statistics
from menagerie.streaming.crawled_runs import data_load_to_warehouse
from menagerie.streaming.end_to_end import (
    api_to_marts,
    api_to_stats_statistics,
    api_to_types_statistics,
)
from tests import tiny_api
from tests.support import collect_rows, read_stored_rows
from tests.tiny_api import BASE_URL


def assert_expected_marts(spark, namespace=""):
    def read_report(subject):
        return spark.table(f"{namespace}{subject}_statistics_report")

    ranking = [(3, None, 1), (2, 0, 1), (2, 1, 0), (1, 1, None)]
    for subject, names in [
        ("types", "fire grass water ghost"),
        ("moves", "tackle ember splash hex"),
    ]:
        assert collect_rows(read_report(subject)) == [
            (name, *row) for name, row in zip(names.split(), ranking)
        ]
    assert read_report("moves").columns == [
        "Move name",
        "Attack usage",
        "Delta from next rank",
        "Delta from previous rank",
    ]
    assert collect_rows(read_report("stats")) == [
        ("c", 109),
        ("b", 60),
        ("c-alt", 60),
        ("a", 45),
        ("d", 5),
    ]
    assert collect_rows(
        read_report("types_generations").select("Creature Type", "I", "II", "VIII")
    ) == [
        ("fire", 2, 1, 0),
        ("ghost", 0, 0, 0),
        ("grass", 1, 0, 0),
        ("water", 0, 2, 0),
    ]


def test_warehouse_load_produces_expected_marts(spark, data, work):
    data.run(1, BASE_URL, tiny_api.build_documents())
    report_df = data_load_to_warehouse(spark, data.path, work.path)
    assert (1, "creatures_types", "loaded", 8, 8) in collect_rows(report_df)
    assert_expected_marts(spark.newSession(), "data_marts.")


def test_warehouse_load_treats_quotes_as_literals_and_rejects_entire_dataset(
    spark, data
):
    pages = tiny_api.build_documents()
    del pages[BASE_URL + "move/hex/"]
    pages[BASE_URL + "creature-species/1/"]["varieties"].append(
        {"creature": {"name": "a, jr"}}
    )
    pages[BASE_URL + "creature/d/"]["stats"] += [
        {"base_stat": text, "stat": {"name": "vigor"}} for text in ("05", "x")
    ]
    pages[BASE_URL + "type/void/"]["creature"] = [
        {"creature": {"name": name}} for name in ("#1", " x ", 'y,"z"')
    ]
    data.run(1, BASE_URL, pages)
    report = {
        dataset: outcome
        for _, dataset, *outcome in collect_rows(
            data_load_to_warehouse(spark, data.path)
        )
    }
    assert report["creatures_moves"] == ["not_landed", 0, 0]
    assert report["creatures_species"] == ["rejected", 0, 0]
    assert report["creatures_stats"] == ["loaded", 11, 9]
    assert {("#1", "void"), (" x ", "void"), ('"y', '""z"""')} <= set(
        collect_rows(spark.table("warehouse.creatures_types"))
    )


def test_late_responses_upsert_documents(spark, data, work):
    def load_type_counts():
        mart_df = api_to_types_statistics(spark, data.path, work.path)
        return dict(collect_rows(mart_df.select("creature_type", "creature_count")))

    pages = tiny_api.build_documents()
    fire_url = BASE_URL + "type/fire/"
    late_body = pages.pop(fire_url)
    data.run(1, BASE_URL, {})
    assert load_type_counts() == {}
    data.answer(1, [(url, 1, body) for url, body in pages.items()])
    assert load_type_counts() == {"water": 2, "grass": 2, "ghost": 1}
    assert read_stored_rows(work / "failed_urls", "url") == {(fire_url,): 1}
    data.answer(1, [(fire_url, 2, late_body)])
    assert load_type_counts() == {"fire": 3, "water": 2, "grass": 2, "ghost": 1}
    assert read_stored_rows(work / "failed_urls", "url") == {}
    data.answer(1, [(fire_url, 1, {"creature": [{"creature": {"name": "only"}}]})])
    assert load_type_counts() == {"fire": 1, "water": 2, "grass": 2, "ghost": 1}


def test_first_run_produces_expected_marts_and_second_run_multiplies_amounts(
    spark, data, work
):
    def load_mart_amounts():
        return {
            tuple(key): amount
            for *key, amount in collect_rows(api_to_marts(spark, data.path, work.path))
        }

    data.run(1, BASE_URL, tiny_api.build_documents())
    baseline = load_mart_amounts()
    assert_expected_marts(spark)

    data.run(2, BASE_URL, tiny_api.build_documents())
    assert load_mart_amounts() == {
        key: amount * (8 if key[0] == "types_generations" else 2)
        for key, amount in baseline.items()
    }


def test_null_type_sorts_last_among_ties(spark, data):
    counts = {"a": 1, "c": 1, None: 1, "b": 2, "d": 2, "e": 4}
    data.stage(
        CREATURES_TYPES,
        [(str(i), name) for name, count in counts.items() for i in range(count)],
    )
    assert collect_rows(types_statistics(spark, data.path)) == [
        ("e", 4, None, 2),
        ("b", 2, 0, 1),
        ("d", 2, 2, 0),
        ("a", 1, 0, None),
        ("c", 1, 0, 0),
        (None, 1, 1, 0),
    ]


def test_stats_mart_casts_before_deduplicating(spark, data):
    powers = [
        ("045", "a"),
        ("45", "a"),
        ("1.5", "a"),
        ("-2.5", "b"),
        (None, "c"),
        ("n/a", "d"),
    ]
    data.stage(CREATURES_STATS, [(power, "vigor", name) for power, name in powers])
    assert collect_rows(stats_statistics(spark, data.path)) == [
        ("a", 47),
        ("b", -3),
        ("c", None),
    ]


def test_failed_urls_and_invalid_rows_are_quarantined(spark, data, work):
    pages = tiny_api.build_documents()
    del pages[BASE_URL + "creature/b/"]
    pages[BASE_URL + "creature/d/"]["stats"][0]["base_stat"] = "5pt"
    data.run(1, BASE_URL, pages)
    assert collect_rows(api_to_stats_statistics(spark, data.path, work.path)) == [
        ("c", 109),
        ("c-alt", 60),
        ("a", 45),
    ]
    assert read_stored_rows(work / "failed_urls", "url") == {
        (BASE_URL + "creature/b/",): 1
    }
    assert read_stored_rows(work / "rejected_rows", "creature_name", "power") == {
        ("d", "5pt"): 1
    }
