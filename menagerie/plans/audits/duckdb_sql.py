"""DuckDB reference queries that compute the expected audit results for tests."""

from __future__ import annotations

from menagerie.duckdb_sql import (
    CHECKS,
    DATA_LINES,
    DATASET_FILES,
    REPORTED_GENERATIONS_SQL,
    HEADER_LINE,
    LISTINGS,
    RESPONSES,
    VALID_STATS,
    floor_to_five_minutes,
    select_inserts,
    is_number,
    extract_json_count,
    utc_date,
)

RUN_COSTS_SQL = """
    SELECT run_id, catalog, started_at, count(response_id) AS requests, count(*) FILTER (attempt > 1) AS retries,
           coalesce(sum(strlen(body)), 0)::BIGINT AS received_bytes,
           floor((epoch_us(max(requested_at)) - epoch_us(started_at)) / 1000000)::BIGINT AS duration_seconds
    FROM crawl_runs LEFT JOIN (SELECT DISTINCT * FROM api_responses) USING (run_id)
    GROUP BY run_id, catalog, started_at"""

REQUEST_RATES_SQL = """
    SELECT run_id, worker, count(*) AS requests, max(rate) AS peak_rate,
           count(*) FILTER (rate > 5) AS requests_over_limit
    FROM (
        SELECT run_id, worker,
               count(*) OVER (PARTITION BY run_id, worker ORDER BY epoch_us(requested_at) RANGE 999999 PRECEDING)
                   AS rate
        FROM (SELECT DISTINCT response_id, run_id, worker, requested_at FROM api_responses))
    GROUP BY ALL"""

FAILURE_CAUSES_SQL = rf"""
    SELECT CASE WHEN contains(url, '/api/') THEN regexp_extract(url, '/api/([^/?]*)', 1) END AS resource,
           CASE WHEN body IS NULL THEN 'no_answer' WHEN regexp_full_match(body, '\s*') THEN 'empty'
                WHEN regexp_matches(body, '^\s*[{{]') THEN 'broken_json' ELSE 'other_text' END AS cause,
           count(DISTINCT (run_id, url)) AS urls, count(DISTINCT (run_id, url)) FILTER (documents > 0) AS recovered_urls
    FROM (
        SELECT *, count(document) OVER (PARTITION BY run_id, url) AS documents
        FROM {RESPONSES} WHERE attempt BETWEEN 1 AND 3)
    WHERE document IS NULL GROUP BY ALL"""

LISTING_COMPLETENESS_SQL = f"""
    SELECT *, coalesce(first_count = full_count AND full_count = entries AND entries = distinct_urls, false) AS complete
    FROM (
        SELECT run_id, endpoint, first_count, {extract_json_count("document")} AS full_count,
               if(has_results, json_array_length(document, '$.results'), NULL)::BIGINT AS entries,
               if(has_results, list_unique(json_extract_string(document, '$.results[*].url')), NULL)::BIGINT
                   AS distinct_urls
        FROM (SELECT *, json_type(document, '$.results') = 'ARRAY' AS has_results FROM {LISTINGS}))"""

CHECK_GAPS_SQL = f"""
    WITH days AS (
        SELECT catalog, {utc_date("checked_at")} AS due, count(*) AS checks, count(generation_count) AS successes
        FROM {CHECKS} GROUP BY ALL
    ), calendar AS (
        SELECT catalog, unnest(generate_series(min(due), max(due), INTERVAL 1 DAY))::DATE AS due
        FROM days GROUP BY catalog
    ), missed AS (
        SELECT catalog, due, checks, due - (row_number() OVER (PARTITION BY catalog ORDER BY due))::INT AS stretch
        FROM calendar LEFT JOIN days USING (catalog, due) WHERE coalesce(successes, 0) = 0
    )
    SELECT catalog, min(due) AS gap_start, max(due) AS gap_end, count(*)::INT AS gap_days,
           coalesce(sum(checks), 0)::BIGINT AS failed_checks
    FROM missed GROUP BY catalog, stretch"""

LINE_FAULTS_SQL = f"""
    SELECT file_id, dataset, header_ok, count(line) AS data_lines,
           count(line) FILTER (len(fields) < width) AS short_lines,
           count(line) FILTER (len(fields) > width) AS long_lines,
           count(line) - count(DISTINCT line) AS repeated_lines
    FROM (
        SELECT file_id, dataset, coalesce({HEADER_LINE} = usual_header, false) AS header_ok,
               len(string_split(usual_header, ',')) AS width
        FROM landing_files JOIN {DATASET_FILES} ON path = dataset || '.csv'
    ) LEFT JOIN {DATA_LINES} USING (file_id)
    GROUP BY file_id, dataset, header_ok"""

MALFORMED_LINES_SQL = rf"""
    SELECT file_id, dataset, position,
           CASE WHEN NOT {is_number("fields[list_position(headings, 'specie_id')]")} THEN 'bad_id'
                WHEN NOT {is_number("fields[list_position(headings, 'base_stat')]")} THEN 'bad_power'
                WHEN regexp_matches(line, '(^|,)"([^"]|"")*"(,|$)') THEN 'quoted_value' END AS fault,
           line
    FROM (
        SELECT *, list_transform(string_split(line, ','), lambda field: nullif(field, '')) AS fields
        FROM (
            SELECT file_id, dataset, headings, generate_subscripts(lines, 1)::INT AS position, unnest(lines) AS line
            FROM (
                SELECT file_id, dataset, string_split(usual_header, ',') AS headings,
                       [line FOR line IN regexp_split_to_array(content, '\r?\n')[2:] IF trim(line, ' ') <> ''] AS lines
                FROM landing_files JOIN {DATASET_FILES} ON path = dataset || '.csv')))
    WHERE fault IS NOT NULL"""

DUPLICATE_UPLOADS_SQL = f"""
    SELECT file_id, catalog, path, lag(file_id) OVER uploads AS previous_file_id,
           {floor_to_five_minutes("landed_at")} > lag(landed_at) OVER uploads AS in_later_batch
    FROM landing_files JOIN {DATASET_FILES} ON path = dataset || '.csv'
    WINDOW uploads AS (PARTITION BY catalog, path ORDER BY landed_at, file_id)
    QUALIFY content = lag(content) OVER uploads AND content <> ''"""

RENUMBERED_SPECIES_SQL = f"""
    SELECT *, lag(specie_id) OVER (PARTITION BY filename, specie_name ORDER BY modify_date) AS previous_id
    FROM (
        SELECT filename, specie_name, modify_date, min(specie_id) AS specie_id
        FROM {select_inserts("stg_generations_species")} WHERE specie_name IS NOT NULL AND specie_id IS NOT NULL GROUP BY ALL)
    QUALIFY specie_id <> previous_id"""

STAT_CONFLICTS_SQL = f"""
    SELECT filename, modify_date, creature_name, characteristic,
           count(DISTINCT power) AS value_count, min(power) AS min_power, max(power) AS max_power
    FROM {VALID_STATS} GROUP BY ALL HAVING value_count > 1"""

_LINK_DATASETS = (
    "creatures_types",
    "creatures_moves",
    "creatures_stats",
    "generations_species",
    "creatures_species",
)

ALL_CHANGES_SQL = " UNION ALL BY NAME ".join(
    [
        "SELECT * FROM stg_resources",
        *(f"SELECT '{name}' AS dataset, * FROM stg_{name}" for name in _LINK_DATASETS),
    ]
)

LOAD_LINEAGE_SQL = f"""
    SELECT dataset, {utc_date("modify_date")} AS load_date, editor, count(DISTINCT (filename, modify_date)) AS loads,
           count(*) FILTER (change_action = 'INSERT') AS inserts, count(*) FILTER (change_action = 'DELETE') AS deletes,
           count(*) FILTER (change_action = 'INSERT' AND changed_at > modify_date + INTERVAL 5 MINUTE) AS late_inserts,
           max(changed_at) AS last_changed_at
    FROM ({ALL_CHANGES_SQL}) GROUP BY ALL"""

RELOAD_VOLUMES_SQL = f"""
    SELECT *, lag(row_count) OVER (PARTITION BY dataset, filename ORDER BY modify_date) AS previous_row_count,
           CASE WHEN 2 * row_count >= 3 * previous_row_count THEN 'grew'
                WHEN 2 * previous_row_count >= 3 * row_count THEN 'shrank' ELSE 'steady' END AS verdict
    FROM (
        SELECT dataset, filename, modify_date, count(*) AS row_count
        FROM {select_inserts(f"({ALL_CHANGES_SQL})")} GROUP BY ALL)
    QUALIFY previous_row_count IS NOT NULL"""

INPUT_FRESHNESS_SQL = f"""
    SELECT catalog,
           max(loaded_at) FILTER (dataset = 'creatures_types') AS types_loaded_at,
           max(loaded_at) FILTER (dataset = 'creatures_species') AS species_loaded_at,
           max(loaded_at) FILTER (dataset = 'generations_species') AS generations_loaded_at,
           (3 - count(*))::INT AS missing_inputs,
           (epoch_us(max(loaded_at)) - epoch_us(min(loaded_at))) // 1000000 AS spread_seconds
    FROM (
        SELECT split_part(filename, '/', 1) AS catalog, dataset, max(modify_date) AS loaded_at
        FROM {select_inserts(f"({ALL_CHANGES_SQL})")}
        WHERE dataset IN ('creatures_types', 'creatures_species', 'generations_species') GROUP BY ALL)
    GROUP BY catalog"""


def _listed_names_sql(dataset: str) -> str:
    return f"SELECT DISTINCT name FROM {select_inserts('stg_resources')} WHERE dataset = '{dataset}' AND name IS NOT NULL"


def _orphan_keys_sql(dataset: str, column: str, parent_keys_sql: str) -> str:
    return f"""
        SELECT '{dataset}' AS dataset, '{column}' AS column_name, {column}::VARCHAR AS missing_value,
               count(*) AS row_count
        FROM {select_inserts(f"stg_{dataset}")} WHERE {column} IS NOT NULL AND {column} NOT IN ({parent_keys_sql}) GROUP BY {column}"""


_SPECIES = select_inserts("stg_creatures_species")
_KNOWN_SPECIES = f"SELECT specie_id FROM {select_inserts('stg_generations_species')} WHERE specie_id IS NOT NULL"

ORPHANS_SQL = " UNION ALL ".join(
    [
        _orphan_keys_sql(
            "creatures_types", "creature_name", _listed_names_sql("creatures")
        ),
        _orphan_keys_sql(
            "creatures_moves", "creature_name", _listed_names_sql("creatures")
        ),
        _orphan_keys_sql(
            "creatures_stats", "creature_name", _listed_names_sql("creatures")
        ),
        _orphan_keys_sql(
            "creatures_species", "creature_name", _listed_names_sql("creatures")
        ),
        _orphan_keys_sql(
            "creatures_types", "creature_type", _listed_names_sql("types")
        ),
        _orphan_keys_sql("creatures_moves", "move_name", _listed_names_sql("moves")),
        _orphan_keys_sql(
            "generations_species", "generation_name", _listed_names_sql("generations")
        ),
        _orphan_keys_sql("creatures_species", "specie_id", _KNOWN_SPECIES),
    ]
)


def _missing_entities_sql(dataset: str, reason: str, set_operations_sql: str) -> str:
    return f"SELECT '{dataset}' AS dataset, name, '{reason}' AS reason FROM ({_listed_names_sql(dataset)} {set_operations_sql})"


_WITH_SPECIES = f"SELECT creature_name FROM {_SPECIES} WHERE specie_id IS NOT NULL"
_WITH_GENERATION = f"{_WITH_SPECIES} AND specie_id IN ({_KNOWN_SPECIES} AND generation_name IN ({REPORTED_GENERATIONS_SQL}))"

MISSING_ENTITIES_SQL = " UNION ALL ".join(
    [
        _missing_entities_sql(
            "types",
            "no_members",
            f"EXCEPT SELECT creature_type FROM {select_inserts('stg_creatures_types')}",
        ),
        _missing_entities_sql(
            "moves",
            "no_members",
            f"EXCEPT SELECT move_name FROM {select_inserts('stg_creatures_moves')}",
        ),
        _missing_entities_sql(
            "creatures",
            "no_stats",
            f"EXCEPT SELECT creature_name FROM {select_inserts('stg_creatures_stats')}",
        ),
        _missing_entities_sql(
            "creatures",
            "no_type",
            f"EXCEPT SELECT creature_name FROM {select_inserts('stg_creatures_types')}",
        ),
        _missing_entities_sql("creatures", "no_species", f"EXCEPT {_WITH_SPECIES}"),
        _missing_entities_sql(
            "creatures",
            "no_generation",
            f"INTERSECT {_WITH_SPECIES} EXCEPT {_WITH_GENERATION}",
        ),
    ]
)

NAME_VARIANTS_SQL = f"""
    SELECT column_name, name,
           first_value(name) OVER (PARTITION BY column_name, folded ORDER BY row_count DESC, name) AS usual_name,
           row_count
    FROM (
        SELECT column_name, name, count(*) AS row_count,
               lower(trim(regexp_replace(replace(name, chr(160), ' '), ' +', ' ', 'g'), ' ')) AS folded
        FROM (SELECT creature_name, creature_type, move_name, generation_name FROM {select_inserts(f"({ALL_CHANGES_SQL})")})
        UNPIVOT (name FOR column_name IN (creature_name, creature_type, move_name, generation_name))
        GROUP BY ALL)
    QUALIFY name <> usual_name"""

RELOAD_NEEDS_SQL = f"""
    SELECT catalog, check_date, generation_count AS reported_count, modify_date AS loaded_at, loaded_count,
           CASE WHEN loaded_count IS NULL THEN 'never_loaded' WHEN loaded_count < reported_count THEN 'behind'
                WHEN loaded_count > reported_count THEN 'ahead' ELSE 'current' END AS state
    FROM (
        SELECT *, {utc_date("checked_at")} AS check_date FROM {CHECKS} WHERE generation_count IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY catalog, check_date ORDER BY checked_at DESC, check_id DESC) = 1
    ) LEFT JOIN (
        SELECT filename, modify_date, count(DISTINCT name) AS loaded_count
        FROM {select_inserts("stg_resources")} WHERE dataset = 'generations' GROUP BY ALL
    ) ON filename = catalog || '/generations.csv' AND modify_date <= checked_at
    QUALIFY row_number() OVER (PARTITION BY catalog, check_date ORDER BY modify_date DESC) = 1"""
