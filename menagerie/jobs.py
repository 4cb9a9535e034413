"""Registry of jobs by name, in pipeline order.

Each job takes a SparkSession and the data directory, and returns a DataFrame. Jobs that persist state also take a
``work_dir`` and resume from their saved progress when rerun with the same one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from menagerie.plans.analytics import (
    estimates,
    membership,
    move_models,
    moves,
    power,
    stat_models,
)
from menagerie.plans.audits import crawls, integrity, loads, uploads
from menagerie.plans.extraction import crawl, documents, extractors, full_load, payloads
from menagerie.plans.landing import by_header, cleanup
from menagerie.plans.marts import reports
from menagerie.plans.warehouse import deployment, dimensions, reloads, stats
from menagerie.streaming import (
    count_checks,
    crawled_runs,
    deliveries,
    end_to_end,
    ingest,
    live_marts,
    promotion,
    recovery,
    responses,
    retention,
    upserts,
)

_TABLE_JOBS = (
    full_load.data_load,
    extractors.extract_resource_lists,
    extractors.extract_creatures_stats,
    extractors.extract_creatures_types,
    extractors.extract_creatures_moves,
    extractors.extract_generations_species,
    extractors.extract_creatures_species,
    documents.fetch_with_retry,
    crawl.resume_crawl_frontier,
    crawl.changed_documents,
    payloads.flatten_json_records,
    payloads.payload_schema_drift,
    payloads.crawl_link_depth,
    by_header.csv_round_trip,
    by_header.csv_infer_schema,
    by_header.union_files_by_header,
    cleanup.landing_cleanup,
    ingest.landing_auto_ingest,
    ingest.load_resource_lists,
    ingest.load_creatures_stats,
    ingest.load_creatures_types,
    ingest.load_creatures_moves,
    ingest.load_generations_species,
    ingest.load_creatures_species,
    recovery.recover_rejected_files,
    retention.stream_landing_retention,
    promotion.core_promotion,
    promotion.promote_resource_lists,
    promotion.promote_creatures_stats,
    promotion.promote_creatures_types,
    promotion.promote_creatures_moves,
    promotion.promote_generations_species,
    promotion.promote_creatures_species,
    deployment.warehouse_deploy,
    reloads.merge_new_moves,
    reloads.compact_core_moves,
    reloads.moves_load_diff,
    stats.stats_history,
    stats.creature_stats_wide,
    dimensions.creature_dimension,
    dimensions.star_schema_moves,
    reports.types_statistics,
    reports.moves_statistics,
    reports.stats_statistics,
    reports.types_generations_statistics,
    reports.catalog_types_statistics,
    reports.types_statistics_history,
    reports.marts_top_ten,
    end_to_end.landing_to_marts,
    crawled_runs.data_load_to_warehouse,
    end_to_end.api_to_marts,
    end_to_end.api_to_types_statistics,
    end_to_end.api_to_moves_statistics,
    end_to_end.api_to_stats_statistics,
    end_to_end.api_to_types_generations_statistics,
    upserts.upsert_latest_stats,
    upserts.stream_total_power,
    upserts.apply_type_changes,
    upserts.replace_by_latest_load,
    live_marts.stream_promote_once,
    live_marts.stream_moves_statistics,
    live_marts.stream_types_generations,
    count_checks.generation_count_check,
    count_checks.stream_generation_count_changes,
    responses.stream_extract_learners,
    responses.stream_fetch_health,
    deliveries.stream_landing_deliveries,
    crawls.crawl_run_summary,
    crawls.fetch_rate_audit,
    crawls.fetch_failure_causes,
    crawls.listing_completeness,
    crawls.generation_check_gaps,
    uploads.repeated_uploads,
    uploads.landing_damaged_lines,
    uploads.landing_line_validation,
    loads.stat_conflicts,
    loads.species_renumbering,
    loads.load_lineage_audit,
    loads.load_volume_check,
    loads.mart_input_freshness,
    loads.generation_reload_check,
    integrity.name_variants,
    integrity.orphan_references,
    integrity.entities_missing_from_marts,
    membership.type_generation_membership,
    membership.types_generations_totals,
    membership.species_families,
    power.power_ranking_deltas,
    power.strongest_per_type,
    power.generation_stat_profile,
    moves.moves_by_type,
    moves.move_pairs,
    moves.similar_movesets,
    estimates.approx_move_learners,
    estimates.approx_weekly_creatures,
    estimates.approx_power_quantiles,
    estimates.approx_frequent_moves,
    stat_models.stat_clusters,
    stat_models.impute_missing_stats,
    move_models.predict_creature_type,
    move_models.recommend_moves,
)

# These jobs perform I/O beyond the input tables: network requests, or reading a directory that other systems write to.
_EXTERNAL_IO_JOBS = (
    crawl.crawl_live,
    crawl.resume_crawl_live,
    crawl.check_generations_live,
    end_to_end.landing_folder_to_marts,
)

TABLE_JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job for job in _TABLE_JOBS
}
JOBS = TABLE_JOBS | {job.__name__: job for job in _EXTERNAL_IO_JOBS}
