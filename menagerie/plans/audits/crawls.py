"""Audits of the requests made to the API."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    lit,
    octet_length,
    sequence,
    unix_micros,
    when,
)

from menagerie.datasets import ENTITY_DATASETS
from menagerie.functions.json_text import extract_integer_field, is_json_object
from menagerie.functions.numbers import floor_div
from menagerie.functions.times import SECOND, micros_between, utc_date
from menagerie.functions.urls import url_resource
from menagerie.operators.balance import repartition_small_scan
from menagerie.operators.sets import join_lookup
from menagerie.plans.extraction.documents import (
    REQUEST_KEY,
    is_allowed_attempt,
    read_attempts,
)
from menagerie.plans.extraction.extractors import extract
from menagerie.sources.api import FetchPolicy
from menagerie.sources.inputs import read_table

# Rates are computed in time buckets of this length to distribute one thread's requests across many tasks.
_TIME_BUCKET_MICROS = 10 * SECOND


def crawl_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run's requests, retries, bytes received, and seconds from its start to its last request."""
    responses = read_table(spark, data_dir, "api_responses").withColumn(
        "bytes", octet_length("body")
    )
    requests = responses.select(
        "response_id", "run_id", "attempt", "requested_at", "bytes"
    ).distinct()
    metrics = {
        "requests": count("*"),
        "retries": count_if(col("attempt") > 1),
        "received_bytes": F.sum("bytes"),
    }
    totals = requests.groupBy("run_id").agg(
        *(metric.alias(name) for name, metric in metrics.items()),
        F.max("requested_at").alias("last_requested_at"),
    )
    runs = join_lookup(
        read_table(spark, data_dir, "crawl_runs"), totals, ["run_id"], "left"
    ).fillna(0, list(metrics))
    duration = floor_div(micros_between("started_at", "last_requested_at"), SECOND)
    return runs.select(
        "run_id", "catalog", "started_at", *metrics, duration.alias("duration_seconds")
    )


def fetch_rate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each crawl thread's peak requests per second and how many requests exceeded the rate limit."""
    requests = read_table(spark, data_dir, "api_responses").select(
        "response_id", "run_id", "worker", "requested_at"
    )
    over_limit = when(
        col("rate") > FetchPolicy().requests_per_second, col("requests")
    ).otherwise(0)
    return (
        compute_request_rates(requests.distinct())
        .groupBy("run_id", "worker")
        .agg(
            F.sum("requests").alias("requests"),
            F.max("rate").alias("peak_rate"),
            F.sum(over_limit).alias("requests_over_limit"),
        )
    )


def compute_request_rates(requests: DataFrame) -> DataFrame:
    """Count ``requests`` per thread and timestamp, with the ``rate`` over a trailing one-second window.

    Timestamps in the last second of a bucket are replicated into the next bucket, where they contribute to the rate
    but produce no output row.
    """
    timestamp = col("instant")
    counts = requests.groupBy(
        "run_id", "worker", unix_micros("requested_at").alias("instant")
    ).count()
    source_bucket = floor_div(timestamp, _TIME_BUCKET_MICROS)
    replicated = counts.withColumn(
        "stretch",
        explode(
            sequence(source_bucket, floor_div(timestamp + SECOND, _TIME_BUCKET_MICROS))
        ),
    )
    bucket_window = Window.partitionBy("run_id", "worker", "stretch").orderBy(timestamp)

    def count_requests_until(offset: int) -> Column:
        return coalesce(
            F.sum("count").over(
                bucket_window.rangeBetween(Window.unboundedPreceding, offset)
            ),
            lit(0),
        )

    # Subtracting two running totals takes constant time per row; a sliding frame would be re-summed for every row.
    rates = replicated.withColumn(
        "rate", count_requests_until(0) - count_requests_until(-SECOND)
    )
    return rates.filter(col("stretch") == source_bucket).withColumnRenamed(
        "count", "requests"
    )


def fetch_failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count affected URLs by resource type and failure cause, and how many returned a document on another attempt.

    This shows which failures are worth retrying and which need to be escalated to the API owner.
    """
    body = col("body")
    causes = {
        "no_answer": body.isNull(),
        "empty": body.rlike(r"\A\s*\z"),
        "broken_json": body.rlike(r"\A\s*\{"),
        "other_text": lit(True),
    }
    outcome = coalesce(
        when(is_json_object(body), "document"), *map(when, causes.values(), causes)
    )
    attempts = (
        read_attempts(spark, data_dir)
        .filter(is_allowed_attempt())
        .withColumn("outcome", outcome)
    )
    outcome_flags = (
        bool_or(col("outcome") == name).alias(name) for name in ("document", *causes)
    )
    requests = attempts.groupBy(*REQUEST_KEY).agg(*outcome_flags)
    failures = requests.unpivot(
        ["url", "document"], list(causes), "cause", "was_seen"
    ).filter("was_seen")
    return failures.groupBy(url_resource("url").alias("resource"), "cause").agg(
        count("*").alias("urls"), count_if("document").alias("recovered_urls")
    )


def listing_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag a listing as complete if its two reported counts, entry count and distinct URL count all match."""
    listings = extract(spark, data_dir, ENTITY_DATASETS).listings.select(
        "run_id",
        "endpoint",
        "first_count",
        "full_count",
        array_size("results").cast("bigint").alias("entries"),
        array_size(array_distinct(array_compact("results.url")))
        .cast("bigint")
        .alias("distinct_urls"),
    )
    expected = col("first_count")
    counts_match = (
        (col("full_count") == expected)
        & (col("entries") == expected)
        & (col("distinct_urls") == expected)
    )
    return listings.withColumn("complete", coalesce(counts_match, lit(False)))


def generation_check_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges with no successful check between each catalog's first and last check."""
    checks = repartition_small_scan(
        read_table(spark, data_dir, "count_checks"), "check_id"
    ).select(
        "catalog",
        utc_date("checked_at").alias("day"),
        when(extract_integer_field("body", "count").isNull(), col("check_id")).alias(
            "failed_id"
        ),
    )
    # Aggregate to one row per catalog and day, which bounds each window partition by the number of days.
    daily_checks = checks.groupBy("catalog", "day").agg(
        bool_or(col("failed_id").isNull()).alias("is_good"),
        count_distinct("failed_id").alias("failed"),
    )
    success_date = when(col("is_good"), col("day"))
    prior_days_window = (
        Window.partitionBy("catalog")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Each group spans from one successful day (exclusive) to the next (inclusive).
    gaps = (
        daily_checks.withColumn(
            "last_good_day", F.max(success_date).over(prior_days_window)
        )
        .groupBy("catalog", "last_good_day")
        .agg(
            coalesce(date_add("last_good_day", 1), F.min("day")).alias("gap_start"),
            coalesce(date_sub(F.max(success_date), 1), F.max("day")).alias("gap_end"),
            F.sum(when(col("is_good"), 0).otherwise(col("failed"))).alias(
                "failed_checks"
            ),
        )
    )
    gap_days = (datediff("gap_end", "gap_start") + 1).alias("gap_days")
    return gaps.select(
        "catalog", "gap_start", "gap_end", gap_days, "failed_checks"
    ).filter(col("gap_days") > 0)
