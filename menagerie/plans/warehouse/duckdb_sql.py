"""DuckDB reference queries for the core tables and warehouse job results, used by the tests."""

from __future__ import annotations

from menagerie.duckdb_sql import (
    CURRENT_STATS,
    DATA_LINES,
    VALID_STATS,
    floor_to_five_minutes,
    select_inserts,
    is_number,
    links,
    parse_bigint,
)

_MOVES = select_inserts("stg_creatures_moves")
_LISTS = select_inserts("stg_resources")


def _core_sql(table: str, columns: str, condition: str = "true") -> str:
    batch_start = floor_to_five_minutes("changed_at")
    return f"SELECT DISTINCT {batch_start} AS batch_start, {columns} FROM {select_inserts(table)} WHERE {condition}"


CORE_LISTS_SQL = _core_sql(
    "stg_resources",
    "dataset, name",
    "dataset IN ('creatures', 'types', 'moves', 'generations')",
)
CORE_TYPES_SQL = _core_sql("stg_creatures_types", "creature_name, creature_type")
CORE_MOVES_SQL = _core_sql("stg_creatures_moves", "creature_name, move_name")
CORE_SPECIES_SQL = _core_sql("stg_creatures_species", "creature_name, specie_id")
CORE_GENERATIONS_SQL = _core_sql(
    "stg_generations_species", "generation_name, specie_id"
)
CORE_STATS_SQL = _core_sql(
    "stg_creatures_stats",
    f"{parse_bigint('power')} AS power, characteristic, creature_name",
    f"power IS NULL OR {is_number('power')}",
)

DEPLOYED_OBJECTS_SQL = f"""
    WITH datasets(object_name, staged, core, row_count) AS (
        SELECT list_name, 'name,url', 'name', (SELECT count(*) FROM {_LISTS} WHERE dataset = list_name)
        FROM unnest(['creatures', 'types', 'moves', 'generations']) AS lists(list_name)
        UNION ALL SELECT 'creatures_stats', 'power,characteristic,creature_name', 'power,characteristic,creature_name',
                         count(*) FROM {select_inserts("stg_creatures_stats")}
        UNION ALL SELECT 'creatures_types', 'creature_name,creature_type', 'creature_name,creature_type',
                         count(*) FROM {select_inserts("stg_creatures_types")}
        UNION ALL SELECT 'creatures_moves', 'creature_name,move_name', 'creature_name,move_name',
                         count(*) FROM {_MOVES}
        UNION ALL SELECT 'generations_species', 'specie_name,specie_url,generation_name,specie_id',
                         'generation_name,specie_id', count(*) FROM {select_inserts("stg_generations_species")}
        UNION ALL SELECT 'creatures_species', 'creature_name,specie_id', 'creature_name,specie_id',
                         count(*) FROM {select_inserts("stg_creatures_species")}
    )
    SELECT 'staging' AS layer, object_name, 'table' AS kind,
           staged || ',filename,editor,modify_date' AS column_names, row_count FROM datasets
    UNION ALL SELECT 'warehouse', object_name, 'table', core, 0 FROM datasets
    UNION ALL SELECT 'data_marts', unnest(['types', 'moves', 'stats', 'types_generations']) || '_statistics',
                     'view', NULL, 0"""

MERGED_MOVES_SQL = f"""
    WITH stored AS (SELECT DISTINCT creature_name, move_name, true AS is_stored FROM {_MOVES}),
    landed AS (
        SELECT fields[1] AS creature, fields[2] AS move, min(landed_at) AS first_landed_at
        FROM {DATA_LINES} WHERE path = 'creatures_moves.csv' GROUP BY ALL)
    SELECT coalesce(creature_name, creature) AS creature_name, coalesce(move_name, move) AS move_name,
           CASE WHEN is_stored IS NULL THEN 'inserted' WHEN first_landed_at IS NULL THEN 'kept' ELSE 'matched' END
               AS outcome,
           first_landed_at
    FROM stored FULL JOIN landed
        ON creature_name IS NOT DISTINCT FROM creature AND move_name IS NOT DISTINCT FROM move"""

COMPACTED_MOVES_SQL = f"""
    SELECT move_name, sum(copies)::BIGINT AS rows_before, count(*) AS rows_after,
           rows_before - rows_after AS rows_removed
    FROM (SELECT creature_name, move_name, count(*) AS copies FROM ({CORE_MOVES_SQL}) GROUP BY ALL)
    GROUP BY move_name"""

LOAD_DIFFERENCES_SQL = f"""
    WITH loads AS (
        SELECT filename, modify_date AS later,
               lag(modify_date) OVER (PARTITION BY filename ORDER BY modify_date) AS earlier
        FROM (SELECT DISTINCT filename, modify_date FROM {_MOVES}) QUALIFY earlier IS NOT NULL
    ), old AS (
        SELECT filename, later, earlier, creature_name, move_name
        FROM loads JOIN {_MOVES} USING (filename) WHERE modify_date = earlier
    ), new AS (
        SELECT filename, later, earlier, creature_name, move_name
        FROM loads JOIN {_MOVES} USING (filename) WHERE modify_date = later
    )
    SELECT filename, later AS modify_date, creature_name, move_name, change_kind, earlier AS previous_modify_date
    FROM (SELECT *, 'added' AS change_kind FROM (FROM new EXCEPT FROM old)
          UNION ALL SELECT *, 'removed' FROM (FROM old EXCEPT FROM new))"""

STATS_HISTORY_SQL = f"""
    WITH changes AS (
        SELECT *
        FROM (SELECT creature_name, characteristic, modify_date, max(power) AS power FROM {VALID_STATS} GROUP BY ALL)
        QUALIFY power IS DISTINCT FROM lag(power) OVER (PARTITION BY creature_name, characteristic ORDER BY modify_date)
    )
    SELECT creature_name, characteristic, (row_number() OVER stat)::INT AS version_number, power,
           modify_date AS valid_from, lead(modify_date) OVER stat AS valid_to
    FROM changes WINDOW stat AS (PARTITION BY creature_name, characteristic ORDER BY modify_date)"""

WIDE_STATS_SQL = f"""
    SELECT creature_name,
           max(power) FILTER (characteristic = 'vigor') AS vigor,
           max(power) FILTER (characteristic = 'might') AS might,
           max(power) FILTER (characteristic = 'guard') AS guard,
           max(power) FILTER (characteristic = 'focus') AS focus,
           max(power) FILTER (characteristic = 'resolve') AS resolve,
           max(power) FILTER (characteristic = 'haste') AS haste,
           count(*) FILTER (characteristic NOT IN ('vigor', 'might', 'guard', 'focus', 'resolve', 'haste'))
               AS other_count,
           sum(power)::BIGINT AS total_power
    FROM {CURRENT_STATS} GROUP BY creature_name"""

CREATURE_DIMENSION_SQL = f"""
    SELECT creature_name, first_loaded_at, specie_id, generation_name, type_names, coalesce(moves, 0) AS move_count
    FROM (
        SELECT name AS creature_name, min(modify_date) AS first_loaded_at
        FROM {_LISTS} WHERE dataset = 'creatures' AND name IS NOT NULL GROUP BY name
    ) LEFT JOIN (
        SELECT creature_name, first(specie_id ORDER BY modify_date DESC, specie_id) AS specie_id
        FROM {select_inserts("stg_creatures_species")} WHERE specie_id IS NOT NULL GROUP BY creature_name
    ) USING (creature_name) LEFT JOIN (
        SELECT specie_id, first(generation_name ORDER BY modify_date DESC, generation_name) AS generation_name
        FROM {select_inserts("stg_generations_species")} WHERE generation_name IS NOT NULL GROUP BY specie_id
    ) USING (specie_id) LEFT JOIN (
        SELECT creature_name, string_agg(creature_type, '|' ORDER BY creature_type) AS type_names
        FROM {links("stg_creatures_types", "creature_name", "creature_type")} GROUP BY creature_name
    ) USING (creature_name) LEFT JOIN (
        SELECT creature_name, count(DISTINCT move_name) AS moves FROM {_MOVES} GROUP BY creature_name
    ) USING (creature_name)"""

# The joined star schema, excluding the surrogate keys because their values are arbitrary.
STAR_FACTS_SQL = f"""
    SELECT creature_name, move_name, count(DISTINCT (filename, modify_date)) AS load_count,
           EXISTS (FROM {_LISTS} WHERE dataset = 'creatures' AND name = creature_name) AS creature_listed,
           EXISTS (FROM {_LISTS} WHERE dataset = 'moves' AND name = move_name) AS move_listed
    FROM {_MOVES} WHERE creature_name IS NOT NULL AND move_name IS NOT NULL
    GROUP BY creature_name, move_name"""
