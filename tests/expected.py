"""Reference SQL for each job's expected result, excluding the columns in ``NONDETERMINISTIC_COLUMNS``."""

from menagerie.plans.analytics import duckdb_sql as analytics_sql
from menagerie.plans.audits import duckdb_sql as audits_sql
from menagerie.plans.extraction import duckdb_sql as extraction_sql
from menagerie.plans.landing import duckdb_sql as landing_sql
from menagerie.plans.marts import duckdb_sql as marts_sql
from menagerie.plans.warehouse import duckdb_sql as warehouse_sql
from menagerie.streaming import duckdb_sql as streaming_sql

NONDETERMINISTIC_COLUMNS = ("editor", "creature_key", "move_key")

EXPECTED_SQL = {
    "data_load": extraction_sql.DATASET_STATES_SQL,
    "extract_resource_lists": extraction_sql.RESOURCE_LISTS_SQL,
    "extract_creatures_stats": extraction_sql.EXTRACTED_STATS_SQL,
    "extract_creatures_types": extraction_sql.EXTRACTED_TYPES_SQL,
    "extract_creatures_moves": extraction_sql.EXTRACTED_MOVES_SQL,
    "extract_generations_species": extraction_sql.EXTRACTED_GENERATIONS_SQL,
    "extract_creatures_species": extraction_sql.EXTRACTED_SPECIES_SQL,
    "fetch_with_retry": extraction_sql.REQUEST_OUTCOMES_SQL,
    "resume_crawl_frontier": extraction_sql.CRAWL_FRONTIER_SQL,
    "changed_documents": extraction_sql.CHANGED_DOCUMENTS_SQL,
    "flatten_json_records": extraction_sql.FLAT_RECORDS_SQL,
    "payload_schema_drift": extraction_sql.SCHEMA_DRIFT_SQL,
    "crawl_link_depth": extraction_sql.LINK_DEPTHS_SQL,
    "csv_round_trip": landing_sql.ROUND_TRIP_SQL,
    "csv_infer_schema": landing_sql.INFERRED_COLUMNS_SQL,
    "union_files_by_header": landing_sql.FILES_BY_HEADER_SQL,
    "landing_cleanup": landing_sql.CLEANUP_REPORT_SQL,
    "landing_auto_ingest": streaming_sql.LOAD_HISTORY_SQL,
    "load_resource_lists": streaming_sql.STAGED_LISTS_SQL,
    "load_creatures_stats": streaming_sql.STAGED_STATS_SQL,
    "load_creatures_types": streaming_sql.STAGED_TYPES_SQL,
    "load_creatures_moves": streaming_sql.STAGED_MOVES_SQL,
    "load_generations_species": streaming_sql.STAGED_GENERATIONS_SQL,
    "load_creatures_species": streaming_sql.STAGED_SPECIES_SQL,
    "recover_rejected_files": landing_sql.RECOVERED_LINES_SQL,
    "stream_landing_retention": streaming_sql.FILE_LOCATIONS_SQL,
    "core_promotion": streaming_sql.PROMOTION_REPORT_SQL,
    "promote_resource_lists": warehouse_sql.CORE_LISTS_SQL,
    "promote_creatures_stats": warehouse_sql.CORE_STATS_SQL,
    "promote_creatures_types": warehouse_sql.CORE_TYPES_SQL,
    "promote_creatures_moves": warehouse_sql.CORE_MOVES_SQL,
    "promote_generations_species": warehouse_sql.CORE_GENERATIONS_SQL,
    "promote_creatures_species": warehouse_sql.CORE_SPECIES_SQL,
    "warehouse_deploy": warehouse_sql.DEPLOYED_OBJECTS_SQL,
    "merge_new_moves": warehouse_sql.MERGED_MOVES_SQL,
    "compact_core_moves": warehouse_sql.COMPACTED_MOVES_SQL,
    "moves_load_diff": warehouse_sql.LOAD_DIFFERENCES_SQL,
    "stats_history": warehouse_sql.STATS_HISTORY_SQL,
    "creature_stats_wide": warehouse_sql.WIDE_STATS_SQL,
    "creature_dimension": warehouse_sql.CREATURE_DIMENSION_SQL,
    "star_schema_moves": warehouse_sql.STAR_FACTS_SQL,
    "types_statistics": marts_sql.TYPES_STATISTICS_SQL,
    "moves_statistics": marts_sql.MOVES_STATISTICS_SQL,
    "stats_statistics": marts_sql.STATS_STATISTICS_SQL,
    "types_generations_statistics": marts_sql.TYPES_GENERATIONS_STATISTICS_SQL,
    "catalog_types_statistics": marts_sql.CATALOG_TYPES_STATISTICS_SQL,
    "types_statistics_history": marts_sql.TYPES_HISTORY_SQL,
    "marts_top_ten": marts_sql.TOP_TEN_SQL,
    "landing_to_marts": streaming_sql.LANDED_METRICS_SQL,
    "data_load_to_warehouse": streaming_sql.RUN_LAYER_COUNTS_SQL,
    "api_to_marts": streaming_sql.CRAWLED_METRICS_SQL,
    "api_to_types_statistics": streaming_sql.CRAWLED_TYPES_STATISTICS_SQL,
    "api_to_moves_statistics": streaming_sql.CRAWLED_MOVES_STATISTICS_SQL,
    "api_to_stats_statistics": streaming_sql.CRAWLED_STATS_STATISTICS_SQL,
    "api_to_types_generations_statistics": streaming_sql.CRAWLED_CROSSTAB_SQL,
    "upsert_latest_stats": streaming_sql.LATEST_STATS_SQL,
    "stream_total_power": streaming_sql.TOTAL_POWER_SQL,
    "apply_type_changes": streaming_sql.LIVE_TYPE_PAIRS_SQL,
    "replace_by_latest_load": streaming_sql.LATEST_LOADS_SQL,
    "stream_promote_once": streaming_sql.DISTINCT_MOVE_PAIRS_SQL,
    "stream_moves_statistics": streaming_sql.DISTINCT_LEARNERS_SQL,
    "stream_types_generations": streaming_sql.MEMBERSHIP_COUNTS_SQL,
    "generation_count_check": streaming_sql.CHECK_LOG_SQL,
    "stream_generation_count_changes": streaming_sql.COUNT_CHANGES_SQL,
    "stream_extract_learners": streaming_sql.LEARNERS_SQL,
    "stream_fetch_health": streaming_sql.FETCH_HEALTH_SQL,
    "stream_landing_deliveries": streaming_sql.DELIVERIES_SQL,
    "crawl_run_summary": audits_sql.RUN_COSTS_SQL,
    "fetch_rate_audit": audits_sql.REQUEST_RATES_SQL,
    "fetch_failure_causes": audits_sql.FAILURE_CAUSES_SQL,
    "listing_completeness": audits_sql.LISTING_COMPLETENESS_SQL,
    "generation_check_gaps": audits_sql.CHECK_GAPS_SQL,
    "repeated_uploads": audits_sql.DUPLICATE_UPLOADS_SQL,
    "landing_damaged_lines": audits_sql.MALFORMED_LINES_SQL,
    "landing_line_validation": audits_sql.LINE_FAULTS_SQL,
    "stat_conflicts": audits_sql.STAT_CONFLICTS_SQL,
    "species_renumbering": audits_sql.RENUMBERED_SPECIES_SQL,
    "load_lineage_audit": audits_sql.LOAD_LINEAGE_SQL,
    "load_volume_check": audits_sql.RELOAD_VOLUMES_SQL,
    "mart_input_freshness": audits_sql.INPUT_FRESHNESS_SQL,
    "generation_reload_check": audits_sql.RELOAD_NEEDS_SQL,
    "name_variants": audits_sql.NAME_VARIANTS_SQL,
    "orphan_references": audits_sql.ORPHANS_SQL,
    "entities_missing_from_marts": audits_sql.MISSING_ENTITIES_SQL,
    "type_generation_membership": analytics_sql.MEMBERSHIPS_SQL,
    "types_generations_totals": analytics_sql.MEMBERSHIP_TOTALS_SQL,
    "species_families": analytics_sql.SPECIES_FAMILIES_SQL,
    "power_ranking_deltas": analytics_sql.POWER_RANKING_SQL,
    "strongest_per_type": analytics_sql.STRONGEST_PER_TYPE_SQL,
    "generation_stat_profile": analytics_sql.GENERATION_PROFILE_SQL,
    "moves_by_type": analytics_sql.MOVES_BY_TYPE_SQL,
    "move_pairs": analytics_sql.MOVE_PAIRS_SQL,
}
