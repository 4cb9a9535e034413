"""Check job output against hand-calculated results for a small catalog loaded twice. All data defects are synthetic."""

from collections import Counter

import pytest

from menagerie import datasets
from menagerie.jobs import JOBS
from tests.support import DataFolder, at, collect_multiset

FIRST, SECOND = at(), at(days=1)
API_BASE_URL = "https://worked.example/api/"
LISTING = API_BASE_URL + "type?offset=0&limit=1"
FIRE = API_BASE_URL + "type/fire/"
HEX = API_BASE_URL + "move/hex/"


def day(day_offset):
    return at(days=day_offset).date()


@pytest.fixture(scope="module")
def catalog(tmp_path_factory):
    data = DataFolder(tmp_path_factory.mktemp("worked"))
    data.stage(datasets.CREATURES, [("a", None), ("b", None), ("idle", None)])
    data.stage(datasets.TYPES, [("fire", None), ("void", None)])
    data.stage(datasets.MOVES, [("hex", None), ("jab", None)])
    data.stage(datasets.GENERATIONS, [("generation-i", None)], at(hours=6))
    data.stage(
        datasets.GENERATIONS,
        [("generation-i", None), ("generation-ii", None)] * 2,
        at(days=4, hours=13),
    )
    data.stage(datasets.CREATURES_TYPES, [("a", "fire"), ("a", "fire"), ("b", "Fire ")])
    data.stage(
        datasets.CREATURES_TYPES, [("b", "Fire ")], changed=at(hours=1), action="DELETE"
    )
    data.stage(
        datasets.CREATURES_TYPES,
        [("a", "fire"), ("b", "fire")],
        SECOND,
        changed=at(days=1, minutes=6),
    )
    data.stage(datasets.CREATURES_MOVES, [("a", "hex"), ("a", "jab")])
    data.stage(datasets.CREATURES_MOVES, [("a", "hex"), ("b", "hex")], SECOND)
    data.stage(
        datasets.CREATURES_STATS,
        [("10", "vigor", "a"), ("12", "vigor", "a"), ("5", "luck", "a")],
    )
    data.stage(
        datasets.CREATURES_STATS,
        [("20", "vigor", "a"), ("30", "vigor", "b"), ("n/a", "might", "b")],
        SECOND,
    )
    data.stage(datasets.CREATURES_SPECIES, [("a", 1), ("b", 2)])
    data.stage(datasets.CREATURES_SPECIES, [("a", 1), ("b", 3)], SECOND)
    data.stage(
        datasets.GENERATIONS_SPECIES,
        [("alpha", None, "generation-i", 1), ("beta", None, "generation-ii", 2)],
    )
    data.stage(
        datasets.GENERATIONS_SPECIES,
        [("beta", None, "generation-ii", 3)],
        at(days=1, seconds=90),
    )

    for offset, count in [(0, 1), (1, 1), (2, '"1"'), (4, 2), (5, 1)]:
        data.check(
            "home",
            at(days=offset, hours=offset and 12),
            f'{{"count": {count}, "results": []}}',
            copies=2,
        )

    types_csv = 'type,creature\nfire,"a, jr"\nfire\nfire\n'
    for minutes, content in [(0, types_csv), (1, types_csv), (10, ""), (20, types_csv)]:
        data.upload("creatures_types.csv", content, at(minutes=minutes))

    pages = {
        API_BASE_URL + "type": {"count": 1},
        LISTING: {"count": 2, "results": [{"name": "fire", "url": FIRE}]},
    }
    data.run(1, API_BASE_URL, pages)
    data.answer(
        1,
        [
            (HEX, 1, "<html>"),
            (HEX, 2, {"name": "hex", "learned_by_creature": [None, {"name": "a"}]}),
        ],
    )
    data.answer(1, [(FIRE, attempt, None) for attempt in (1, 2, 3)], at(seconds=0.5))
    data.run(2, API_BASE_URL, {API_BASE_URL + "type": {"count": 1}, HEX: {}}, SECOND)
    return data.path


# Maps each job name to (columns to compare, expected rows).
EXPECTED_RESULTS = {
    "marts_top_ten": (
        "*",
        [
            *[
                ("types", 1, "fire", 3),
                ("types", 2, "Fire ", 1),
                ("moves", 1, "hex", 3),
                ("moves", 2, "jab", 1),
            ],
            *[("stats", 1, "a", 47), ("stats", 2, "b", 30)],
            *[
                ("types_generations", 1, "Fire ", 2),
                ("types_generations", 2, "fire", 6),
            ],
        ],
    ),
    "moves_statistics": ("*", [("hex", 3, None, 2), ("jab", 1, 2, None)]),
    "types_generations_statistics": (
        "creature_type gen_i gen_ii gen_iii",
        [("fire", 4, 2, 0), ("Fire ", 0, 2, 0)],
    ),
    "catalog_types_statistics": ("*", [("home", "fire", 2, None, None)]),
    "types_statistics_history": (
        "*",
        [("fire", day(0), 1, 1), ("fire", day(1), 2, 3), ("Fire ", day(0), 1, 1)],
    ),
    "promote_creatures_types": (
        "*",
        [
            (FIRST, "a", "fire"),
            (FIRST, "b", "Fire "),
            *((at(days=1, minutes=5), name, "fire") for name in "ab"),
        ],
    ),
    "generation_count_check": (
        "check_date generation_count outcome",
        [
            *((day(offset), 1, "success") for offset in (0, 1, 5)),
            (day(2), None, "failure"),
            (day(4), 2, "success"),
        ],
    ),
    "generation_check_gaps": ("*", [("home", day(2), day(3), 2, 1)]),
    "stream_generation_count_changes": (
        "previous_count generation_count",
        [(1, 2), (2, 1)],
    ),
    "generation_reload_check": (
        "check_date loaded_count state",
        [
            (day(0), None, "never_loaded"),
            (day(1), 1, "current"),
            (day(4), 1, "behind"),
            (day(5), 2, "ahead"),
        ],
    ),
    "crawl_run_summary": (
        "run_id requests retries duration_seconds",
        [(1, 7, 3, 0), (2, 2, 0, 0)],
    ),
    "fetch_rate_audit": ("*", [(1, 0, 7, 7, 3), (2, 0, 2, 2, 0)]),
    "fetch_failure_causes": (
        "*",
        [("move", "other_text", 1, 1), ("type", "no_answer", 1, 0)],
    ),
    "stream_fetch_health": (
        "*",
        [(1, FIRST, 7, 3, 4, None), (2, SECOND, 2, 0, 0, None)],
    ),
    "stream_extract_learners": (
        "position creature_name move_name",
        [(0, None, "hex"), (1, "a", "hex")],
    ),
    "extract_resource_lists": ("*", [(1, "types", "fire", FIRE)]),
    "listing_completeness": (
        "first_count full_count entries complete",
        [(1, 2, 1, False), (1, None, None, False), *[(None, None, None, False)] * 6],
    ),
    "changed_documents": (
        "*",
        [
            *((1, url, None, "new") for url in (API_BASE_URL + "type", LISTING, HEX)),
            *[(2, API_BASE_URL + "type", 1, "unchanged"), (2, HEX, 1, "changed")],
        ],
    ),
    "crawl_link_depth": (
        "run_id url depth has_document",
        [(1, LISTING, 0, True), (1, FIRE, 1, False), (2, LISTING, 0, False)],
    ),
    "flatten_json_records": (
        "array_name position field_path field_value",
        [
            ("results", 0, "name", "fire"),
            ("results", 0, "url", FIRE),
            ("learned_by_creature", 1, "name", "a"),
        ],
    ),
    "payload_schema_drift": (
        "field_name json_type responses",
        [
            ("count", "number", 3),
            ("results", "array", 1),
            ("name", "string", 1),
            ("learned_by_creature", "array", 1),
        ],
    ),
    "repeated_uploads": ("path in_later_batch", [("creatures_types.csv", False)]),
    "landing_damaged_lines": (
        "position fault line",
        [(1, "quoted_value", 'fire,"a, jr"')] * 3,
    ),
    "landing_line_validation": (
        "header_ok data_lines short_lines long_lines repeated_lines",
        [*[(False, 3, 2, 1, 1)] * 3, (False, 0, 0, 0, 0)],
    ),
    "union_files_by_header": (
        "creature_name creature_type",
        [("a, jr", "fire"), *[(None, "fire")] * 2] * 3,
    ),
    "load_volume_check": (
        "dataset previous_row_count row_count verdict",
        [
            *[("generations", 1, 4, "grew"), ("creatures_types", 3, 2, "shrank")],
            *[
                ("generations_species", 2, 1, "shrank"),
                ("creatures_stats", 3, 3, "steady"),
            ],
            *[
                ("creatures_moves", 2, 2, "steady"),
                ("creatures_species", 2, 2, "steady"),
            ],
        ],
    ),
    "mart_input_freshness": (
        "*",
        [("home", SECOND, SECOND, at(days=1, seconds=90), 0, 90)],
    ),
    "name_variants": ("*", [("creature_type", "Fire ", "fire", 1)]),
    "orphan_references": ("*", [("creatures_types", "creature_type", "Fire ", 1)]),
    "entities_missing_from_marts": (
        "name reason",
        [
            ("void", "no_members"),
            ("idle", "no_stats"),
            ("idle", "no_type"),
            ("idle", "no_species"),
        ],
    ),
    "species_renumbering": ("specie_name previous_id specie_id", [("beta", 2, 3)]),
    "species_families": ("*", [(1, 1, 1, 1), (2, 2, 2, 1), (3, 2, 2, 1)]),
    "stat_conflicts": (
        "modify_date creature_name value_count min_power max_power",
        [(FIRST, "a", 2, 10, 12)],
    ),
    "stats_history": (
        "creature_name version_number power valid_to",
        [
            ("a", 1, 12, SECOND),
            ("a", 2, 20, None),
            ("a", 1, 5, None),
            ("b", 1, 30, None),
        ],
    ),
    "upsert_latest_stats": ("creature_name power", [("a", 20), ("a", 5), ("b", 30)]),
    "stream_total_power": ("*", [("a", 25, 2), ("b", 30, 1)]),
    "creature_stats_wide": (
        "vigor might other_count total_power",
        [(20, None, 1, 25), (30, None, 0, 30)],
    ),
    "power_ranking_deltas": ("*", [("a", 25, 2, 5, None), ("b", 30, 1, None, 5)]),
    "strongest_per_type": (
        "*",
        [("fire", 1, "b", 30), ("fire", 2, "a", 25), ("Fire ", 1, "b", 30)],
    ),
    "generation_stat_profile": (
        "generation_name mean_power stddev_power",
        [
            ("generation-i", 20.0, None),
            ("generation-i", 5.0, None),
            ("generation-ii", 30.0, None),
        ],
    ),
    "creature_dimension": (
        "creature_name specie_id generation_name type_names move_count",
        [
            ("a", 1, "generation-i", "fire", 2),
            ("b", 3, "generation-ii", "Fire |fire", 1),
            ("idle", *[None] * 3, 0),
        ],
    ),
    "apply_type_changes": ("*", [("a", "fire", 3, SECOND), ("b", "fire", 1, SECOND)]),
    "replace_by_latest_load": ("creature_name move_name", [("a", "hex"), ("b", "hex")]),
    "moves_load_diff": (
        "creature_name move_name change_kind",
        [("a", "jab", "removed"), ("b", "hex", "added")],
    ),
    "stream_promote_once": ("*", [("a", "hex"), ("a", "jab"), ("b", "hex")]),
    "stream_moves_statistics": ("*", [("hex", 2, None, 1), ("jab", 1, 1, None)]),
    "move_pairs": ("*", [("hex", "jab", 1, 1.0)]),
    "moves_by_type": (
        "*",
        [
            ("fire", "hex", 2, 1.0, None, 1),
            ("fire", "jab", 1, 0.5, 1, None),
            ("Fire ", "hex", 1, 1.0, None, None),
        ],
    ),
    "type_generation_membership": (
        "creature_name creature_type specie_id",
        [
            ("a", "fire", 1),
            *(
                ("b", name, specie_id)
                for name in ("fire", "Fire ")
                for specie_id in (2, 3)
            ),
        ],
    ),
    "stream_types_generations": (
        "*",
        [
            ("fire", "generation-i", 1),
            ("fire", "generation-ii", 1),
            ("Fire ", "generation-ii", 1),
        ],
    ),
    "types_generations_totals": (
        "grain creature_count species_count",
        [
            *[
                ("cell", 1, 1),
                ("cell", 1, 2),
                ("cell", 1, 2),
                ("type", 2, 3),
                ("type", 1, 2),
            ],
            *[("generation", 1, 1), ("generation", 1, 2), ("all", 2, 3)],
        ],
    ),
}


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_job_returns_expected_rows(check_job, catalog):
    def scenario(spark, name):
        columns, expected_rows = EXPECTED_RESULTS[name]
        assert collect_multiset(
            JOBS[name](spark, catalog).select(*columns.split())
        ) == Counter(expected_rows)

    check_job(scenario)
