"""DuckDB reference queries for testing the marts."""

from __future__ import annotations

from menagerie.duckdb_sql import (
    REPORTED_GENERATIONS_SQL,
    NUMERALS,
    select_inserts,
    utc_date,
    with_rank_deltas,
)
from menagerie.plans.warehouse.duckdb_sql import (
    CORE_GENERATIONS_SQL,
    CORE_MOVES_SQL,
    CORE_SPECIES_SQL,
    CORE_STATS_SQL,
    CORE_TYPES_SQL,
)


def popularity_sql(core_sql: str, key: str, measure: str) -> str:
    return with_rank_deltas(
        f"SELECT {key}, count(*) AS {measure} FROM ({core_sql}) GROUP BY ALL",
        key,
        measure,
    )


def power_rating_sql(core_sql: str) -> str:
    return f"SELECT creature_name, sum(power)::BIGINT AS total_power FROM ({core_sql}) GROUP BY ALL"


def crosstab_sql(types_sql: str, species_sql: str, generations_sql: str) -> str:
    count_exprs = (
        f"count(*) FILTER (generation_name = 'generation-{numeral}') AS gen_{numeral}"
        for numeral in NUMERALS
    )
    return f"""
        SELECT creature_type, {", ".join(count_exprs)}
        FROM ({types_sql}) JOIN ({species_sql}) USING (creature_name) JOIN ({generations_sql}) USING (specie_id)
        GROUP BY creature_type"""


def all_metrics_sql(
    types_sql: str,
    moves_sql: str,
    stats_sql: str,
    species_sql: str,
    generations_sql: str,
) -> str:
    return f"""
        SELECT 'types' AS mart, creature_type AS row_key, 'total' AS column_key, count(*) AS amount
        FROM ({types_sql}) GROUP BY creature_type
        UNION ALL SELECT 'moves', move_name, 'total', count(*) FROM ({moves_sql}) GROUP BY move_name
        UNION ALL SELECT 'stats', creature_name, 'total', sum(power)::BIGINT FROM ({stats_sql}) GROUP BY creature_name
        UNION ALL SELECT 'types_generations', creature_type, generation_name, count(*)
        FROM ({types_sql}) JOIN ({species_sql}) USING (creature_name) JOIN ({generations_sql}) USING (specie_id)
        WHERE generation_name IN ({REPORTED_GENERATIONS_SQL}) GROUP BY creature_type, generation_name"""


TYPES_STATISTICS_SQL = popularity_sql(CORE_TYPES_SQL, "creature_type", "creature_count")
MOVES_STATISTICS_SQL = popularity_sql(CORE_MOVES_SQL, "move_name", "attack_usage")
STATS_STATISTICS_SQL = power_rating_sql(CORE_STATS_SQL)
TYPES_GENERATIONS_STATISTICS_SQL = crosstab_sql(
    CORE_TYPES_SQL, CORE_SPECIES_SQL, CORE_GENERATIONS_SQL
)

CATALOG_TYPES_STATISTICS_SQL = with_rank_deltas(
    f"""SELECT catalog, creature_type, count(*) AS creature_count
        FROM (
            SELECT DISTINCT split_part(filename, '/', 1) AS catalog, creature_name, creature_type
            FROM {select_inserts("stg_creatures_types")}
            QUALIFY modify_date = max(modify_date) OVER (PARTITION BY split_part(filename, '/', 1)))
        GROUP BY ALL""",
    "creature_type",
    "creature_count",
    "PARTITION BY catalog",
)

TYPES_HISTORY_SQL = f"""
    SELECT DISTINCT creature_type, day, count(*) OVER (PARTITION BY creature_type, day) AS added,
           count(*) OVER (PARTITION BY creature_type ORDER BY day) AS creature_count
    FROM (SELECT creature_type, {utc_date("batch_start")} AS day FROM ({CORE_TYPES_SQL}))"""

TOP_TEN_SQL = f"""
    WITH amounts(mart, row_key, amount) AS (
        SELECT 'types', creature_type, creature_count FROM ({TYPES_STATISTICS_SQL})
        UNION ALL SELECT 'moves', move_name, attack_usage FROM ({MOVES_STATISTICS_SQL})
        UNION ALL SELECT 'stats', creature_name, total_power FROM ({STATS_STATISTICS_SQL})
        UNION ALL SELECT 'types_generations', creature_type, {" + ".join(f"gen_{numeral}" for numeral in NUMERALS)}
                  FROM ({TYPES_GENERATIONS_STATISTICS_SQL})
    )
    SELECT mart,
           row_number() OVER (
               PARTITION BY mart
               ORDER BY if(mart = 'types_generations', 0, amount) DESC NULLS LAST, row_key NULLS LAST)::INT AS position,
           row_key, amount
    FROM amounts QUALIFY position <= 10"""
