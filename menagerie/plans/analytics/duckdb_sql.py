"""Reference SQL for tests: expected analytics results and exact baselines for the estimates."""

from __future__ import annotations

from menagerie.duckdb_sql import (
    CURRENT_STATS,
    MEMBERSHIPS,
    TOTAL_POWERS,
    VALID_STATS,
    select_inserts,
    links,
    utc_date,
    with_rank_deltas,
)

CREATURE_MOVE_LINKS = links("stg_creatures_moves", "creature_name", "move_name")
CREATURE_TYPE_LINKS = links("stg_creatures_types", "creature_name", "creature_type")
_CREATURE_SPECIES_LINKS = links("stg_creatures_species", "creature_name", "specie_id")

MEMBERSHIPS_SQL = f"SELECT * FROM {MEMBERSHIPS}"

MEMBERSHIP_TOTALS_SQL = f"""
    SELECT ['cell', 'type', 'generation', 'all'][grouping(creature_type, generation_name) + 1] AS grain,
           creature_type, generation_name,
           count(DISTINCT creature_name) AS creature_count, count(DISTINCT specie_id) AS species_count
    FROM {MEMBERSHIPS} WHERE creature_type IS NOT NULL AND generation_name IS NOT NULL
    GROUP BY CUBE (creature_type, generation_name)"""

SPECIES_FAMILIES_SQL = f"""
    WITH RECURSIVE linked AS MATERIALIZED (
        SELECT DISTINCT one.specie_id AS source, other.specie_id AS target
        FROM {_CREATURE_SPECIES_LINKS} AS one JOIN {_CREATURE_SPECIES_LINKS} AS other USING (creature_name)
    ), reachable(specie_id, relative) AS (
        SELECT source, target FROM linked
        UNION SELECT specie_id, target FROM reachable JOIN linked ON source = relative
    ), members AS (SELECT specie_id, min(relative) AS family_id FROM reachable GROUP BY ALL)
    SELECT specie_id, family_id, family_species, family_creatures
    FROM members JOIN (
        SELECT family_id, count(DISTINCT specie_id) AS family_species, count(DISTINCT creature_name) AS family_creatures
        FROM members JOIN {_CREATURE_SPECIES_LINKS} USING (specie_id) GROUP BY ALL
    ) USING (family_id)"""

POWER_RANKING_SQL = with_rank_deltas(
    f"SELECT *, rank() OVER (ORDER BY total_power DESC) AS power_rank FROM {TOTAL_POWERS}",
    "creature_name",
    "total_power",
)

STRONGEST_PER_TYPE_SQL = f"""
    SELECT creature_type,
           row_number() OVER (PARTITION BY creature_type ORDER BY total_power DESC, creature_name)::INT AS position,
           creature_name, total_power
    FROM {CREATURE_TYPE_LINKS} JOIN {TOTAL_POWERS} USING (creature_name) QUALIFY position <= 10"""

GENERATION_PROFILE_SQL = f"""
    SELECT generation_name, characteristic, count(*) AS creature_count, avg(power) AS mean_power,
           stddev_samp(power) AS stddev_power, median(power) AS median_power
    FROM {CURRENT_STATS} JOIN (
        SELECT DISTINCT creature_name, generation_name
        FROM {_CREATURE_SPECIES_LINKS} JOIN {links("stg_generations_species", "generation_name", "specie_id")} USING (specie_id)
    ) USING (creature_name)
    GROUP BY ALL"""

MOVE_PAIRS_SQL = f"""
    WITH learned AS (SELECT *, count(*) OVER (PARTITION BY move_name) AS learners FROM {CREATURE_MOVE_LINKS})
    SELECT a.move_name AS move_a, b.move_name AS move_b, count(*) AS shared_learners,
           count(*) * (SELECT count(DISTINCT creature_name) FROM learned) / (a.learners * b.learners) AS lift
    FROM learned AS a JOIN learned AS b ON a.creature_name = b.creature_name AND a.move_name < b.move_name
    GROUP BY a.move_name, b.move_name, a.learners, b.learners"""

MOVES_BY_TYPE_SQL = with_rank_deltas(
    f"""SELECT creature_type, move_name, count(*) AS learners, count(*) / any_value(members) AS share
        FROM (SELECT *, count(*) OVER (PARTITION BY creature_type) AS members FROM {CREATURE_TYPE_LINKS})
        JOIN {CREATURE_MOVE_LINKS} USING (creature_name) GROUP BY ALL""",
    "move_name",
    "learners",
    "PARTITION BY creature_type",
)

# Finds every qualifying pair by comparing all creatures that share a move. The approximate job may miss a few.
ALL_SIMILAR_MOVESETS_SQL = f"""
    WITH learned AS (SELECT *, count(*) OVER (PARTITION BY creature_name) AS moves FROM {CREATURE_MOVE_LINKS} QUALIFY moves >= 5)
    SELECT a.creature_name AS creature_a, b.creature_name AS creature_b, count(*) AS shared_moves,
           count(*) / (a.moves + b.moves - count(*)) AS similarity
    FROM learned AS a JOIN learned AS b ON a.move_name = b.move_name AND a.creature_name < b.creature_name
    GROUP BY a.creature_name, b.creature_name, a.moves, b.moves
    HAVING 5 * count(*) >= 4 * (a.moves + b.moves - count(*))"""

EXACT_MOVE_LEARNERS_SQL = f"""
    SELECT move_name, count(*) AS staged_rows, count(DISTINCT creature_name) AS learners
    FROM {select_inserts("stg_creatures_moves")} WHERE creature_name IS NOT NULL AND move_name IS NOT NULL GROUP BY ALL"""

EXACT_WEEKLY_CREATURES_SQL = f"""
    WITH loaded AS (
        SELECT {utc_date("modify_date")} AS load_date, name
        FROM {select_inserts("stg_resources")} WHERE dataset = 'creatures' AND name IS NOT NULL)
    SELECT *, (SELECT count(DISTINCT name) FROM loaded WHERE days.load_date - load_date BETWEEN 0 AND 6) AS of_week
    FROM (SELECT load_date, count(*) AS staged_rows, count(DISTINCT name) AS of_day FROM loaded GROUP BY ALL) AS days"""

SORTED_POWERS_SQL = f"SELECT characteristic, list(power ORDER BY power) AS powers FROM {VALID_STATS} GROUP BY ALL"

ROWS_PER_MOVE_SQL = f"""
    SELECT move_name, count(*) AS staged_rows
    FROM {select_inserts("stg_creatures_moves")} WHERE move_name IS NOT NULL GROUP BY ALL"""

PLAUSIBLE_STATS_SQL = f"""
    PIVOT (SELECT creature_name, characteristic, power FROM {CURRENT_STATS} WHERE power BETWEEN 1 AND 255)
    ON characteristic IN ('vigor', 'might', 'guard', 'focus', 'resolve', 'haste') USING max(power)"""
