"""DuckDB reference queries that define the expected results of the extraction jobs for tests."""

from __future__ import annotations

from menagerie.duckdb_sql import DOCUMENTS, LISTINGS, RESPONSES

_ENTRIES = f"""(
    SELECT run_id, endpoint, element ->> '$.name' AS name, element ->> '$.url' AS url
    FROM (SELECT run_id, endpoint, unnest(json_extract(document, '$.results[*]')) AS element FROM {LISTINGS}))"""


def _entries_sql(endpoint: str) -> str:
    return f"(SELECT * FROM {_ENTRIES} WHERE endpoint = '{endpoint}')"


def _children(parent_sql: str, array_name: str) -> str:
    return f"""(
        SELECT parents.*, unnest(json_extract(document, '$.{array_name}[*]')) AS element
        FROM {parent_sql} AS parents JOIN {DOCUMENTS} USING (run_id, url))"""


RESOURCE_LISTS_SQL = (
    f"SELECT run_id, endpoint || 's' AS dataset, name, url FROM {_ENTRIES}"
)

EXTRACTED_STATS_SQL = f"""
    SELECT run_id, element ->> '$.base_stat' AS power, element ->> '$.stat.name' AS characteristic,
           name AS creature_name
    FROM {_children(_entries_sql("creature"), "stats")}"""

EXTRACTED_TYPES_SQL = f"""
    SELECT run_id, element ->> '$.creature.name' AS creature_name, name AS creature_type
    FROM {_children(_entries_sql("type"), "creature")}"""

EXTRACTED_MOVES_SQL = f"""
    SELECT run_id, element ->> '$.name' AS creature_name, name AS move_name
    FROM {_children(_entries_sql("move"), "learned_by_creature")}"""

EXTRACTED_GENERATIONS_SQL = f"""
    SELECT run_id, element ->> '$.name' AS specie_name, element ->> '$.url' AS specie_url, name AS generation_name,
           string_split(specie_url, '/')[-2] AS specie_id
    FROM {_children(_entries_sql("generation"), "creature_species")}"""

_SPECIES_URLS = (
    f"(SELECT DISTINCT run_id, specie_url AS url FROM ({EXTRACTED_GENERATIONS_SQL}))"
)

EXTRACTED_SPECIES_SQL = f"""
    SELECT run_id, element ->> '$.creature.name' AS creature_name, string_split(url, '/')[-2] AS specie_id
    FROM {_children(_SPECIES_URLS, "varieties")}"""


def _array_length_sql(array_name: str) -> str:
    return f"CASE WHEN json_type(document, '$.{array_name}') = 'ARRAY' THEN json_array_length(document, '$.{array_name}') END"


def _requests_sql(dataset: str, parent_sql: str, array_name: str) -> str:
    return f"SELECT run_id, '{dataset}', {_array_length_sql(array_name)} FROM {parent_sql} LEFT JOIN {DOCUMENTS} USING (run_id, url)"


DATASET_STATES_SQL = f"""
    WITH RECURSIVE requests(run_id, dataset, elements) AS (
        SELECT run_id, endpoint || 's', {_array_length_sql("results")} FROM {LISTINGS}
        UNION ALL {_requests_sql("creatures_stats", _entries_sql("creature"), "stats")}
        UNION ALL {_requests_sql("creatures_types", _entries_sql("type"), "creature")}
        UNION ALL {_requests_sql("creatures_moves", _entries_sql("move"), "learned_by_creature")}
        UNION ALL {_requests_sql("generations_species", _entries_sql("generation"), "creature_species")}
        UNION ALL {_requests_sql("creatures_species", _SPECIES_URLS, "varieties")}
    ), parents(dataset, parent) AS (
        VALUES ('creatures', NULL), ('types', NULL), ('moves', NULL), ('generations', NULL),
               ('creatures_stats', 'creatures'), ('creatures_types', 'types'), ('creatures_moves', 'moves'),
               ('generations_species', 'generations'), ('creatures_species', 'generations_species')
    ), own AS (
        SELECT run_id, dataset, parent, coalesce(elements, 0) AS elements, if(failed, 'failed', 'landed') AS state
        FROM (SELECT run_id, dataset, parent FROM crawl_runs, parents)
        LEFT JOIN (
            SELECT run_id, dataset, sum(elements) AS elements, bool_or(elements IS NULL) AS failed
            FROM requests GROUP BY ALL
        ) USING (run_id, dataset)
    ), states AS (
        SELECT run_id, dataset, elements, state FROM own WHERE parent IS NULL
        UNION ALL
        SELECT own.run_id, own.dataset, own.elements, if(states.state = 'landed', own.state, 'skipped')
        FROM states JOIN own ON own.run_id = states.run_id AND own.parent = states.dataset
    )
    SELECT run_id, dataset, state, if(state = 'landed', elements, NULL)::BIGINT AS row_count,
           bool_and(state = 'landed') OVER (PARTITION BY run_id) AS run_succeeded
    FROM states"""

REQUEST_OUTCOMES_SQL = f"""
    SELECT run_id, url, body IS NOT NULL AS ok, coalesce(attempt, last_attempt, 0) AS attempts, response_id, body
    FROM (
        SELECT run_id, url, max(attempt) FILTER (attempt BETWEEN 1 AND 3) AS last_attempt
        FROM api_responses GROUP BY ALL
    ) LEFT JOIN {DOCUMENTS} USING (run_id, url)"""

CRAWL_FRONTIER_SQL = f"""
    WITH needed(run_id, url) AS (
        SELECT run_id, first_url FROM {LISTINGS}
        UNION SELECT run_id, full_url FROM {LISTINGS}
        UNION SELECT run_id, url FROM {_ENTRIES}
        UNION SELECT run_id, url FROM {_SPECIES_URLS}
    )
    SELECT run_id, url, count(DISTINCT response_id) AS logged_attempts, max(requested_at) AS last_requested_at
    FROM (SELECT * FROM needed WHERE url IS NOT NULL EXCEPT SELECT run_id, url FROM {DOCUMENTS})
    LEFT JOIN api_responses USING (run_id, url)
    GROUP BY ALL"""

CHANGED_DOCUMENTS_SQL = f"""
    SELECT run_id, url, lag(run_id) OVER runs AS previous_run_id,
           CASE body = lag(body) OVER runs WHEN true THEN 'unchanged' WHEN false THEN 'changed' ELSE 'new' END
               AS change_kind
    FROM {DOCUMENTS} JOIN crawl_runs USING (run_id)
    WINDOW runs AS (PARTITION BY url ORDER BY started_at, run_id)"""

_FIELDS = f"""(
    SELECT response_id, url, requested_at, unnest(json_keys(document)) AS field_name,
           unnest(json_extract(document, '$.*')) AS value
    FROM {RESPONSES})"""

FLAT_RECORDS_SQL = f"""
    WITH RECURSIVE nodes AS (
        SELECT response_id, field_name AS array_name, generate_subscripts(elements, 1)::INT - 1 AS position,
               NULL::VARCHAR AS field_path, unnest(elements) AS value
        FROM (SELECT *, json_extract(value, '$[*]') AS elements FROM {_FIELDS})
        UNION ALL
        SELECT response_id, array_name, position, concat_ws('.', field_path, unnest(json_keys(value))),
               unnest(json_extract(value, '$.*'))
        FROM nodes WHERE json_type(value) = 'OBJECT'
    )
    SELECT response_id, array_name, position, field_path, value ->> '$' AS field_value
    FROM nodes WHERE field_path IS NOT NULL AND json_type(value) NOT IN ('OBJECT', 'ARRAY', 'NULL')"""

SCHEMA_DRIFT_SQL = f"""
    SELECT CASE WHEN contains(url, '/api/') THEN regexp_extract(url, '/api/([^/?]*)', 1) END AS resource, field_name,
           CASE coalesce(json_type(value), 'NULL')
               WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
               WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
           count(*) AS responses, min(requested_at) AS first_seen_at, max(requested_at) AS last_seen_at
    FROM {_FIELDS} GROUP BY ALL"""

LINK_DEPTHS_SQL = f"""
    WITH RECURSIVE links AS MATERIALIZED (
        SELECT DISTINCT run_id, url, node.value ->> '$' AS target
        FROM {DOCUMENTS}, json_tree(document) AS node WHERE node.key = 'url' AND node.type = 'VARCHAR'
    ), reached(run_id, endpoint, url, depth) USING KEY (run_id, endpoint, url) AS (
        SELECT run_id, endpoint, full_url, 0 FROM {LISTINGS} WHERE full_url IS NOT NULL
        UNION ALL
        SELECT DISTINCT reached.run_id, reached.endpoint, target, reached.depth + 1
        FROM reached JOIN links USING (run_id, url)
        ANTI JOIN recurring.reached AS seen
            ON seen.run_id = reached.run_id AND seen.endpoint = reached.endpoint AND seen.url = target
    )
    SELECT run_id, endpoint, url, depth, body IS NOT NULL AS has_document
    FROM reached LEFT JOIN {DOCUMENTS} USING (run_id, url)"""
