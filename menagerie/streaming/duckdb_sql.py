"""DuckDB reference queries for tests: the expected output of each incremental job after processing all input."""

from __future__ import annotations

from menagerie.duckdb_sql import (
    CHECKS,
    CURRENT_STATS,
    DATA_LINES,
    DATASET_FILES,
    MEMBERSHIPS,
    REJECTED_FILES,
    RESPONSES,
    floor_to_five_minutes,
    select_inserts,
    is_number,
    links,
    utc_date,
    parse_bigint,
)
from menagerie.plans.audits.duckdb_sql import ALL_CHANGES_SQL
from menagerie.plans.extraction import duckdb_sql as extraction
from menagerie.plans.marts.duckdb_sql import (
    all_metrics_sql,
    crosstab_sql,
    popularity_sql,
    power_rating_sql,
)
from menagerie.plans.warehouse import duckdb_sql as warehouse

_LINE_COUNTS = f"(SELECT file_id, count(*) AS lines FROM {DATA_LINES} GROUP BY ALL)"

LOAD_HISTORY_SQL = f"""
    SELECT file_id, dataset, state, if(state = 'loaded', coalesce(lines, 0), 0) AS staged_rows
    FROM (
        SELECT file_id, dataset,
               CASE WHEN dataset IS NULL THEN 'ignored' WHEN file_id IN ({REJECTED_FILES}) THEN 'rejected'
                    ELSE 'loaded' END AS state
        FROM landing_files LEFT JOIN {DATASET_FILES} ON path = dataset || '.csv'
    ) LEFT JOIN {_LINE_COUNTS} USING (file_id)"""

FILE_LOCATIONS_SQL = f"""
    SELECT file_id, if(path = 'creatures_stats.csv', 'archive', 'landing') AS location,
           if(path = 'creatures_stats.csv', coalesce(lines, 0), 0) AS staged_rows
    FROM landing_files LEFT JOIN {_LINE_COUNTS} USING (file_id)"""


def _staged_sql(columns: str, *datasets: str) -> str:
    """Build a query for staged rows, omitting the editor column because it depends on the user running the job."""
    paths = ", ".join(f"'{dataset}.csv'" for dataset in datasets)
    return f"""
        SELECT {columns}, catalog || '/' || path AS filename, landed_at AS modify_date
        FROM {DATA_LINES} WHERE path IN ({paths}) AND file_id NOT IN ({REJECTED_FILES})"""


STAGED_LISTS_SQL = _staged_sql(
    "path[:-5] AS dataset, fields[1] AS name, fields[2] AS url",
    "creatures",
    "types",
    "moves",
    "generations",
)
STAGED_STATS_SQL = _staged_sql(
    "fields[1] AS power, fields[2] AS characteristic, fields[3] AS creature_name",
    "creatures_stats",
)
STAGED_TYPES_SQL = _staged_sql(
    "fields[1] AS creature_name, fields[2] AS creature_type", "creatures_types"
)
STAGED_MOVES_SQL = _staged_sql(
    "fields[1] AS creature_name, fields[2] AS move_name", "creatures_moves"
)
STAGED_GENERATIONS_SQL = _staged_sql(
    f"""fields[1] AS specie_name, fields[2] AS specie_url, fields[3] AS generation_name,
        {parse_bigint("fields[4]")} AS specie_id""",
    "generations_species",
)
STAGED_SPECIES_SQL = _staged_sql(
    f"fields[1] AS creature_name, {parse_bigint('fields[2]')} AS specie_id",
    "creatures_species",
)

PROMOTION_REPORT_SQL = f"""
    WITH core(dataset, batch_start) AS (
        SELECT dataset, batch_start FROM ({warehouse.CORE_LISTS_SQL})
        UNION ALL SELECT 'creatures_stats', batch_start FROM ({warehouse.CORE_STATS_SQL})
        UNION ALL SELECT 'creatures_types', batch_start FROM ({warehouse.CORE_TYPES_SQL})
        UNION ALL SELECT 'creatures_moves', batch_start FROM ({warehouse.CORE_MOVES_SQL})
        UNION ALL SELECT 'generations_species', batch_start FROM ({warehouse.CORE_GENERATIONS_SQL})
        UNION ALL SELECT 'creatures_species', batch_start FROM ({warehouse.CORE_SPECIES_SQL})
    )
    SELECT dataset, batch_start, staged_rows, rejected_rows, coalesce(appended, 0) AS core_rows
    FROM (
        SELECT dataset, {floor_to_five_minutes("changed_at")} AS batch_start, count(*) AS staged_rows,
               count(*) FILTER (NOT {is_number("power")}) AS rejected_rows
        FROM {select_inserts(f"({ALL_CHANGES_SQL})")} JOIN {DATASET_FILES} USING (dataset) GROUP BY ALL
    ) LEFT JOIN (SELECT *, count(*) AS appended FROM core GROUP BY ALL) USING (dataset, batch_start)"""


def _cast_power_sql(source_sql: str) -> str:
    return f"""
        SELECT * REPLACE ({parse_bigint("power")} AS power) FROM ({source_sql}) WHERE power IS NULL OR {is_number("power")}"""


def _landed_core_sql(staged_sql: str, columns: str) -> str:
    return f"SELECT DISTINCT {floor_to_five_minutes('modify_date')} AS batch_start, {columns} FROM ({staged_sql})"


LANDED_METRICS_SQL = all_metrics_sql(
    _landed_core_sql(STAGED_TYPES_SQL, "creature_name, creature_type"),
    _landed_core_sql(STAGED_MOVES_SQL, "creature_name, move_name"),
    _landed_core_sql(
        _cast_power_sql(STAGED_STATS_SQL), "power, characteristic, creature_name"
    ),
    _landed_core_sql(STAGED_SPECIES_SQL, "creature_name, specie_id"),
    _landed_core_sql(STAGED_GENERATIONS_SQL, "generation_name, specie_id"),
)


def _csv_round_trip_sql(extracted_sql: str) -> str:
    return (
        f"SELECT run_id, nullif(COLUMNS(* EXCLUDE (run_id)), '') FROM ({extracted_sql})"
    )


def _dedupe_per_run_sql(source_sql: str) -> str:
    return f"SELECT DISTINCT * FROM ({source_sql})"


def _dedupe_per_run_with_id_sql(extracted_sql: str, name_column: str) -> str:
    return f"""
        SELECT DISTINCT run_id, {name_column}, try_cast(specie_id AS BIGINT) AS specie_id
        FROM ({_csv_round_trip_sql(extracted_sql)}) WHERE regexp_full_match(specie_id, '[0-9]{{1,15}}')"""


_CRAWLED_TYPES = _dedupe_per_run_sql(
    _csv_round_trip_sql(extraction.EXTRACTED_TYPES_SQL)
)
_CRAWLED_MOVES = _dedupe_per_run_sql(
    _csv_round_trip_sql(extraction.EXTRACTED_MOVES_SQL)
)
_CRAWLED_STATS = _dedupe_per_run_sql(
    _cast_power_sql(_csv_round_trip_sql(extraction.EXTRACTED_STATS_SQL))
)
_CRAWLED_SPECIES = _dedupe_per_run_with_id_sql(
    extraction.EXTRACTED_SPECIES_SQL, "creature_name"
)
_CRAWLED_GENERATIONS = _dedupe_per_run_with_id_sql(
    extraction.EXTRACTED_GENERATIONS_SQL, "generation_name"
)

CRAWLED_TYPES_STATISTICS_SQL = popularity_sql(
    _CRAWLED_TYPES, "creature_type", "creature_count"
)
CRAWLED_MOVES_STATISTICS_SQL = popularity_sql(
    _CRAWLED_MOVES, "move_name", "attack_usage"
)
CRAWLED_STATS_STATISTICS_SQL = power_rating_sql(_CRAWLED_STATS)
CRAWLED_CROSSTAB_SQL = crosstab_sql(
    _CRAWLED_TYPES, _CRAWLED_SPECIES, _CRAWLED_GENERATIONS
)
CRAWLED_METRICS_SQL = all_metrics_sql(
    _CRAWLED_TYPES,
    _CRAWLED_MOVES,
    _CRAWLED_STATS,
    _CRAWLED_SPECIES,
    _CRAWLED_GENERATIONS,
)

LATEST_STATS_SQL = f"SELECT * FROM {CURRENT_STATS}"

TOTAL_POWER_SQL = f"""
    SELECT creature_name, sum(power)::BIGINT AS total_power, count(*) AS stat_count FROM {CURRENT_STATS} GROUP BY ALL"""

LIVE_TYPE_PAIRS_SQL = """
    SELECT creature_name, creature_type, sum(copies)::BIGINT AS live_rows, max(modify_date) AS last_loaded_at
    FROM (
        SELECT creature_name, creature_type, filename, modify_date,
               count(*) FILTER (change_action = 'INSERT') - count(*) FILTER (change_action = 'DELETE') AS copies
        FROM stg_creatures_types GROUP BY ALL)
    WHERE copies > 0 GROUP BY ALL"""

LATEST_LOADS_SQL = f"""
    SELECT DISTINCT filename, creature_name, move_name, modify_date
    FROM {select_inserts("stg_creatures_moves")} QUALIFY modify_date = max(modify_date) OVER (PARTITION BY filename)"""

DISTINCT_MOVE_PAIRS_SQL = f"SELECT DISTINCT creature_name, move_name FROM {select_inserts('stg_creatures_moves')}"

DISTINCT_LEARNERS_SQL = popularity_sql(
    f"FROM {links('stg_creatures_moves', 'creature_name', 'move_name')}",
    "move_name",
    "learners",
)

MEMBERSHIP_COUNTS_SQL = f"""
    SELECT creature_type, generation_name, count(DISTINCT creature_name) AS creature_count
    FROM {MEMBERSHIPS} WHERE creature_type IS NOT NULL AND generation_name IS NOT NULL GROUP BY ALL"""

CHECK_LOG_SQL = f"""
    SELECT check_id, catalog, {utc_date("checked_at")} AS check_date, generation_count,
           if(generation_count IS NULL, 'failure', 'success') AS outcome
    FROM {CHECKS}"""

COUNT_CHANGES_SQL = f"""
    SELECT check_id, catalog, checked_at,
           lag(generation_count) OVER (PARTITION BY catalog ORDER BY checked_at, check_id) AS previous_count,
           generation_count
    FROM {CHECKS} WHERE generation_count IS NOT NULL QUALIFY previous_count <> generation_count"""

LEARNERS_SQL = f"""
    SELECT response_id, generate_subscripts(elements, 1)::INT - 1 AS position, run_id,
           unnest(elements) ->> '$.name' AS creature_name, document ->> '$.name' AS move_name
    FROM (SELECT *, json_extract(document, '$.learned_by_creature[*]') AS elements FROM {RESPONSES})"""

FETCH_HEALTH_SQL = f"""
    SELECT run_id, {floor_to_five_minutes("requested_at")} AS window_start, count(*) AS requests,
           count(*) FILTER (attempt > 1) AS retries, count(*) FILTER (document IS NULL) AS failures,
           max(elapsed_ms) AS max_elapsed_ms
    FROM {RESPONSES} GROUP BY ALL"""

DELIVERIES_SQL = f"""
    WITH uploads AS (
        SELECT catalog, path, landed_at,
               landed_at > lag(landed_at) OVER (PARTITION BY catalog ORDER BY landed_at) + INTERVAL 5 MINUTE AS is_first
        FROM landing_files JOIN {DATASET_FILES} ON path = dataset || '.csv'
    )
    SELECT catalog, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at, count(*) AS file_count,
           count(DISTINCT path) AS dataset_count, count(DISTINCT path) = 9 AS complete
    FROM (SELECT *, count(*) FILTER (is_first) OVER (PARTITION BY catalog ORDER BY landed_at) AS delivery FROM uploads)
    GROUP BY catalog, delivery"""


def _csv_lines_sql(dataset_expr: str, extracted_sql: str, *columns: str) -> str:
    """Build a query that serializes extracted rows as CSV lines, then splits them on every comma, even quoted ones."""
    field_template = """coalesce(if(regexp_matches({0}, '[,"]'), '"' || replace({0}, '"', '""') || '"', {0}), '')"""
    line_expr = " || ',' || ".join(map(field_template.format, columns))
    fields_expr = f"list_transform(string_split({line_expr}, ','), lambda field: nullif(field, ''))"
    return f"SELECT run_id, {dataset_expr} AS dataset, {fields_expr} AS fields FROM ({extracted_sql})"


_LANDED_LINES = " UNION ALL ".join(
    [
        _csv_lines_sql("dataset", extraction.RESOURCE_LISTS_SQL, "name", "url"),
        _csv_lines_sql(
            "'creatures_stats'",
            extraction.EXTRACTED_STATS_SQL,
            "power",
            "characteristic",
            "creature_name",
        ),
        _csv_lines_sql(
            "'creatures_types'",
            extraction.EXTRACTED_TYPES_SQL,
            "creature_name",
            "creature_type",
        ),
        _csv_lines_sql(
            "'creatures_moves'",
            extraction.EXTRACTED_MOVES_SQL,
            "creature_name",
            "move_name",
        ),
        _csv_lines_sql(
            "'creatures_species'",
            extraction.EXTRACTED_SPECIES_SQL,
            "creature_name",
            "specie_id",
        ),
        _csv_lines_sql(
            "'generations_species'",
            extraction.EXTRACTED_GENERATIONS_SQL,
            *("specie_name", "specie_url", "generation_name", "specie_id"),
        ),
    ]
)

# Values containing line breaks are not supported.
RUN_LAYER_COUNTS_SQL = f"""
    WITH lines AS (
        SELECT *,
               CASE dataset WHEN 'generations_species' THEN fields[4] WHEN 'creatures_species' THEN fields[2] END AS id,
               CASE dataset
                   WHEN 'generations_species' THEN [fields[3], ({parse_bigint("id")})::VARCHAR]
                   WHEN 'creatures_species' THEN [fields[1], ({parse_bigint("id")})::VARCHAR]
                   WHEN 'creatures_stats' THEN if(NOT {is_number("fields[1]")}, NULL,
                                                  [({parse_bigint("fields[1]")})::VARCHAR, fields[2], fields[3]])
                   WHEN 'creatures_types' THEN fields[:2] WHEN 'creatures_moves' THEN fields[:2] ELSE fields[:1]
               END AS core_row
        FROM ({_LANDED_LINES})
    ), loads AS (
        SELECT run_id, dataset, count(*) AS staged, count(DISTINCT core_row) AS promoted,
               bool_or(NOT {is_number("id")}) AS has_bad_id
        FROM lines GROUP BY ALL
    )
    SELECT run_id, dataset, outcome AS state, if(outcome = 'loaded', coalesce(staged, 0), 0) AS staged_rows,
           if(outcome = 'loaded', coalesce(promoted, 0), 0) AS core_rows
    FROM (
        SELECT *, CASE WHEN state <> 'landed' THEN 'not_landed' WHEN has_bad_id THEN 'rejected'
                       ELSE 'loaded' END AS outcome
        FROM ({extraction.DATASET_STATES_SQL}) LEFT JOIN loads USING (run_id, dataset))"""
