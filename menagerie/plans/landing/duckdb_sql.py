"""DuckDB reference queries for testing the landing jobs."""

from __future__ import annotations

from menagerie.duckdb_sql import (
    DATA_LINES,
    HEADER_LINE,
    REJECTED_FILES,
    is_number,
    parse_bigint,
)


def _parse_fields_sql(line: str) -> str:
    return f"""list_transform(
        regexp_extract_all({line} || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda field: nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), ''))"""


_HEADERS = f"(SELECT file_id, path, {HEADER_LINE} AS header, {_parse_fields_sql('header')} AS headings FROM landing_files)"
_RECORDS = f"(SELECT file_id, {_parse_fields_sql('line')} AS record FROM {DATA_LINES})"

ROUND_TRIP_SQL = """
    SELECT nullif(specie_name, '') AS specie_name, nullif(specie_url, '') AS specie_url,
           nullif(generation_name, '') AS generation_name, specie_id
    FROM stg_generations_species"""

INFERRED_COLUMNS_SQL = f"""
    SELECT file_id, position, column_name, count(record[position]) AS value_count,
           CASE WHEN value_count = 0 THEN 'empty'
                WHEN bool_and(regexp_full_match(record[position], '[+-]?[0-9]{{1,18}}')) THEN 'bigint'
                WHEN bool_and(regexp_full_match(record[position], '[+-]?[0-9]+([.][0-9]+)?')) THEN 'double'
                ELSE 'string' END AS inferred_type
    FROM (
        SELECT file_id, generate_subscripts(headings, 1)::INT AS position, unnest(headings) AS column_name
        FROM {_HEADERS} WHERE ends_with(path, '.csv') AND header <> ''
    ) LEFT JOIN {_RECORDS} USING (file_id)
    GROUP BY file_id, position, column_name"""

FILES_BY_HEADER_SQL = f"""
    SELECT file_id, record[list_position(headings, 'creature')] AS creature_name,
           record[list_position(headings, 'type')] AS creature_type, record[list_position(headings, 'slot')] AS slot
    FROM {_HEADERS} JOIN {_RECORDS} USING (file_id) WHERE path = 'creatures_types.csv'"""

CLEANUP_REPORT_SQL = """
    SELECT catalog, path, file_id, coalesce(strlen(content), 0) AS size_bytes,
           NOT contains(path, '/') AND ends_with(path, '.csv') AS deleted
    FROM landing_files
    QUALIFY row_number() OVER (PARTITION BY catalog, path ORDER BY landed_at DESC, file_id DESC) = 1"""

RECOVERED_LINES_SQL = rf"""
    SELECT file_id, line_number, path[:-5] AS dataset,
           record[list_position(headings, if(path LIKE 'generations%', 'generation', 'creature'))] AS name,
           {parse_bigint("id")} AS specie_id, if(NOT {is_number("id")}, 'quarantined', 'recovered') AS outcome
    FROM (
        SELECT *, {_parse_fields_sql("line")} AS record, record[list_position(headings, 'specie_id')] AS id
        FROM (
            SELECT file_id, generate_subscripts(lines, 1) AS line_number, unnest(lines) AS line
            FROM (SELECT file_id, regexp_split_to_array(content, '\r?\n') AS lines FROM landing_files)
        ) JOIN {_HEADERS} USING (file_id)
        WHERE file_id IN ({REJECTED_FILES}) AND line_number > 1 AND trim(line, ' ') <> '')"""
