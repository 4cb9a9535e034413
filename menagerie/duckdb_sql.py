"""Shared SQL fragments for the ``duckdb_sql`` modules alongside the jobs.

Those modules provide a reference implementation of each job as DuckDB SQL over the input tables, written for
clarity rather than scale. The tests compare job output against them. They share no logic with the jobs.
"""

from __future__ import annotations

NUMERALS = ("i", "ii", "iii", "iv", "v", "vi", "vii", "viii")
REPORTED_GENERATIONS_SQL = ", ".join(f"'generation-{numeral}'" for numeral in NUMERALS)

DATASET_FILES = """(VALUES
    ('creatures', 'name,url'), ('types', 'name,url'), ('moves', 'name,url'), ('generations', 'name,url'),
    ('creatures_stats', 'base_stat,stat.name,creature'), ('creatures_types', 'creature,type'),
    ('creatures_moves', 'creature,move'), ('generations_species', 'specie_name,specie_url,generation,specie_id'),
    ('creatures_species', 'creature,specie_id')
) AS dataset_files(dataset, usual_header)"""


def select_inserts(table: str) -> str:
    return f"(SELECT * FROM {table} WHERE change_action = 'INSERT')"


def links(table: str, left_key: str, right_key: str) -> str:
    return f"(SELECT DISTINCT {left_key}, {right_key} FROM {select_inserts(table)} WHERE {left_key} IS NOT NULL AND {right_key} IS NOT NULL)"


def is_number(text: str) -> str:
    return f"regexp_full_match(trim({text}, ' '), '[+-]?[0-9]{{1,15}}([.][0-9]+)?')"


def parse_bigint(text: str) -> str:
    truncated_decimal = f"regexp_extract({text}, '[+-]?[0-9]+([.][0-9])?')"
    return f"CASE WHEN {is_number(text)} THEN round({truncated_decimal}::DECIMAL(18, 1))::BIGINT END"


def floor_to_five_minutes(timestamp: str) -> str:
    return f"to_timestamp(epoch_us({timestamp}) // 300000000 * 300)"


def utc_date(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def parse_json_object(text: str) -> str:
    """Build SQL that casts the text to JSON, yielding null unless it is a well-formed object."""
    return f"CASE WHEN json_type(try_cast({text} AS JSON)) = 'OBJECT' THEN try_cast({text} AS JSON) END"


def extract_json_count(document: str) -> str:
    is_integer = f"json_type({document}, '$.count') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN try_cast(({document} ->> '$.count') AS BIGINT) END"


def with_rank_deltas(
    query: str, tiebreaker: str, measure: str, partition_clause: str = ""
) -> str:
    return f"""
        SELECT *,
               lead({measure}) OVER ranking - {measure} AS delta_from_next_rank,
               {measure} - lag({measure}) OVER ranking AS delta_from_previous_rank
        FROM ({query})
        WINDOW ranking AS ({partition_clause} ORDER BY {measure}, {tiebreaker} NULLS LAST)"""


DOCUMENTS = f"""(
    SELECT run_id, url, attempt, response_id, body, {parse_json_object("body")} AS document
    FROM api_responses
    WHERE attempt BETWEEN 1 AND 3 AND document IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, url ORDER BY attempt, response_id) = 1)"""

RESPONSES = f"(SELECT *, {parse_json_object('body')} AS document FROM (SELECT DISTINCT * FROM api_responses))"

LISTINGS = f"""(
    SELECT pages.*, listing.document
    FROM (
        SELECT runs.run_id, endpoint, base_url || endpoint AS first_url, {extract_json_count("page.document")} AS first_count,
               first_url || '?offset=0&limit=' || first_count AS full_url
        FROM (SELECT *, unnest(['creature', 'type', 'move', 'generation']) AS endpoint FROM crawl_runs) AS runs
        LEFT JOIN {DOCUMENTS} AS page ON page.run_id = runs.run_id AND page.url = base_url || endpoint
    ) AS pages
    LEFT JOIN {DOCUMENTS} AS listing ON listing.run_id = pages.run_id AND listing.url = full_url)"""

CHECKS = f"""(
    SELECT check_id, catalog, checked_at, {extract_json_count("document")} AS generation_count
    FROM (SELECT *, {parse_json_object("body")} AS document FROM (SELECT DISTINCT * FROM count_checks)))"""

HEADER_LINE = r"regexp_split_to_array(content, '\r?\n')[1]"

DATA_LINES = r"""(
    SELECT *, list_transform(string_split(line, ','), lambda field: nullif(field, '')) AS fields
    FROM (SELECT * EXCLUDE (content), unnest(regexp_split_to_array(content, '\r?\n')[2:]) AS line FROM landing_files)
    WHERE trim(line, ' ') <> '')"""

REJECTED_FILES = f"""
    SELECT file_id FROM {DATA_LINES}
    WHERE path = 'generations_species.csv' AND NOT {is_number("fields[4]")}
       OR path = 'creatures_species.csv' AND NOT {is_number("fields[2]")}"""

VALID_STATS = f"""(
    SELECT * REPLACE ({parse_bigint("power")} AS power)
    FROM {select_inserts("stg_creatures_stats")}
    WHERE creature_name IS NOT NULL AND characteristic IS NOT NULL AND {is_number("power")})"""

CURRENT_STATS = f"""(
    SELECT creature_name, characteristic, power, modify_date, changed_at
    FROM {VALID_STATS}
    QUALIFY row_number() OVER (
        PARTITION BY creature_name, characteristic ORDER BY modify_date DESC, changed_at DESC, power DESC) = 1)"""

TOTAL_POWERS = f"(SELECT creature_name, sum(power)::BIGINT AS total_power FROM {CURRENT_STATS} GROUP BY ALL)"

MEMBERSHIPS = f"""(
    SELECT creature_name, creature_type, specie_id, generation_name
    FROM (SELECT DISTINCT creature_name, creature_type FROM {select_inserts("stg_creatures_types")})
    JOIN (SELECT DISTINCT creature_name, specie_id FROM {select_inserts("stg_creatures_species")}) USING (creature_name)
    JOIN (SELECT DISTINCT generation_name, specie_id FROM {select_inserts("stg_generations_species")}) USING (specie_id))"""
