"""Crawl the live API and derive pending requests from the response log."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_distinct,
    desc,
    explode,
    sha2,
    unhex,
    when,
)

from menagerie.datasets import ENTITY_DATASETS, GENERATIONS, GENERATIONS_SPECIES
from menagerie.functions.json_text import ANY_OBJECT_SCHEMA
from menagerie.operators.ordered import scan_in_order, time_slice
from menagerie.operators.ranking import first_per_group
from menagerie.operators.sets import semi_join, union_by_name, unseen
from menagerie.plans.extraction.chains import (
    ENDPOINTS,
    EXPANSIONS,
    LINK_SCHEMA,
    build_first_page_requests,
    build_listing_requests,
    reported_count,
)
from menagerie.plans.extraction.documents import (
    REQUEST_KEY,
    get_first_documents,
    read_attempts,
)
from menagerie.plans.extraction.extractors import extract
from menagerie.sources.api import fetch_urls
from menagerie.sources.folders import Folder
from menagerie.sources.inputs import SCHEMAS, has_table, read_table
from menagerie.sources.tables import AppendTable, OutputTable
from menagerie.sources.workspace import materialize, resolve_workspace

# Takes (run_id, url) rows and returns the log of their request attempts.
Fetch = Callable[[DataFrame], DataFrame]


def crawl_live(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Crawl the live API for runs with no logged responses, and return the new ``api_responses`` rows.

    Uses two threads per host, each rate-limited to five requests per second, and up to three attempts per URL.
    """
    runs = read_table(spark, data_dir, "crawl_runs")
    if has_table(spark, data_dir, "api_responses"):
        runs = materialize(
            unseen(runs, read_table(spark, data_dir, "api_responses"), ["run_id"])
        )
    return semi_join(
        crawl(runs, resolve_workspace(spark, "crawl", work_dir)), runs, ["run_id"]
    )


def resume_crawl_live(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fetch each run's pending URLs over HTTP, and return the new ``api_responses`` rows."""
    return materialize(
        fetch_urls(
            resume_crawl_frontier(spark, data_dir, work_dir).select(*REQUEST_KEY)
        )
    )


def crawl(runs: DataFrame, workspace: Folder, fetch: Fetch = fetch_urls) -> DataFrame:
    """Fetch all URLs required by the nine datasets, and return the log with the ``api_responses`` schema.

    The crawl runs in four batches: first pages, full listings, listed entries and species. Each is persisted before
    the next is derived from it and skips URLs already logged, so a restart repeats at most one batch of requests.
    """
    response_log = AppendTable(workspace / "api_responses", SCHEMAS["api_responses"])

    def fetch_batch(requests: DataFrame) -> DataFrame:
        pending = (
            requests.select(*REQUEST_KEY)
            .dropna()
            .distinct()
            .join(response_log.read(), REQUEST_KEY, "left_anti")
        )
        response_log.append(fetch(pending), response_log.next_batch())
        return response_log.read()

    first_pages = build_first_page_requests(runs)
    counts = get_first_documents(
        fetch_batch(first_pages), "struct<count:variant>", reported_count()
    )
    listings = materialize(build_listing_requests(first_pages, counts))
    entries = materialize(
        _extract_array_urls(listings, fetch_batch(listings), "results")
    )
    generations = entries.filter(col("endpoint") == ENDPOINTS[GENERATIONS])
    species = _extract_array_urls(
        generations, fetch_batch(entries), EXPANSIONS[GENERATIONS_SPECIES].array
    )
    return fetch_batch(species)


def request_generation_counts(runs: DataFrame, fetch: Fetch = fetch_urls) -> DataFrame:
    """Fetch the first page of generations from each catalog's latest base URL, and return ``count_checks`` rows."""
    latest_runs = first_per_group(
        runs, ["catalog"], [desc("started_at"), desc("run_id")]
    )
    attempts = materialize(
        fetch(
            build_first_page_requests(latest_runs, [GENERATIONS]).select(*REQUEST_KEY)
        )
    )
    last_attempts = first_per_group(attempts, ["run_id"], [desc("attempt")]).join(
        latest_runs, "run_id"
    )
    return last_attempts.select(
        col("response_id").alias("check_id"),
        "catalog",
        col("requested_at").alias("checked_at"),
        "body",
    )


def check_generations_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch each catalog's current generation count over HTTP, and return the new ``count_checks`` rows."""
    return request_generation_counts(read_table(spark, data_dir, "crawl_runs"))


def resume_crawl_frontier(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """List each run's known required URLs that have no document yet, and persist them for the next fetch."""
    extraction = extract(spark, data_dir, [*ENTITY_DATASETS, GENERATIONS_SPECIES])
    listing_urls = concat(array("first_url", "url"), coalesce("results.url", array()))
    required_urls = extraction.listings.select(
        "run_id", explode(listing_urls).alias("url")
    )
    required_urls = required_urls.union(
        extraction.rows(GENERATIONS_SPECIES).select("run_id", "specie_url")
    )
    fetched_urls = get_first_documents(
        read_attempts(spark, data_dir), ANY_OBJECT_SCHEMA
    )
    pending = materialize(
        required_urls.dropna().distinct().join(fetched_urls, REQUEST_KEY, "left_anti")
    )
    # Use a semi-join and union to handle skew: an outer join cannot split a URL with many attempts across tasks.
    attempts = union_by_name(
        [
            pending,
            read_table(spark, data_dir, "api_responses").join(
                pending, REQUEST_KEY, "left_semi"
            ),
        ]
    )

    frontier = OutputTable(
        resolve_workspace(spark, "crawl_frontier", work_dir) / "pending_urls",
        "run_id bigint, url string, logged_attempts bigint, last_requested_at timestamp",
    )
    frontier.replace(
        attempts.groupBy(*REQUEST_KEY).agg(
            count_distinct("response_id").alias("logged_attempts"),
            F.max("requested_at").alias("last_requested_at"),
        )
    )
    return frontier.read()


def changed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each document as new, changed or unchanged relative to the previous run with a document for its URL.

    Bodies are compared by SHA-256 hash, so only 32 bytes per body are shuffled.
    """
    body_hash = unhex(sha2("body", 256)).alias("digest")
    documents = get_first_documents(
        read_attempts(spark, data_dir), ANY_OBJECT_SCHEMA, body_hash
    )
    document_history = scan_in_order(
        documents.join(read_table(spark, data_dir, "crawl_runs"), "run_id"),
        group=["url"],
        order=["started_at", "run_id"],
        slice_by=time_slice("started_at"),
        previous={"previous_run_id": "run_id", "previous_digest": "digest"},
    )
    change_kind = (
        when(col("previous_run_id").isNull(), "new")
        .when(col("digest") == col("previous_digest"), "unchanged")
        .otherwise("changed")
    )
    return document_history.select(
        *REQUEST_KEY, "previous_run_id", change_kind.alias("change_kind")
    )


def _extract_array_urls(
    requests: DataFrame, responses: DataFrame, array_name: str
) -> DataFrame:
    """Extract the ``url`` of each element of the named array in the requested documents."""
    matched_responses = responses.join(requests, REQUEST_KEY, "left_semi")
    links = col(f"payload.{array_name}.url").alias("links")
    documents = get_first_documents(
        matched_responses, f"struct<{array_name}:array<{LINK_SCHEMA}>>", links
    )
    return requests.join(documents, REQUEST_KEY).select(
        "run_id", "endpoint", explode("links").alias("url")
    )
