"""Apply the retry policy to select one document per run and URL from the logged attempts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, explode, when

from menagerie.functions.json_text import is_json_object, parse_object
from menagerie.operators.balance import repartition_small_scan
from menagerie.operators.ranking import first_per_group
from menagerie.operators.sets import filter_to_range_of
from menagerie.sources.api import MAX_ATTEMPTS
from menagerie.sources.inputs import read_table
from menagerie.sources.tables import OutputTable
from menagerie.sources.workspace import resolve_workspace

REQUEST_KEY = ["run_id", "url"]


def read_attempts(
    spark: SparkSession, data_dir: str, runs: DataFrame | None = None
) -> DataFrame:
    """Read logged attempts for parsing. If ``runs`` is given, filter to them and prune the scan to their id range."""
    attempts = read_table(spark, data_dir, "api_responses").select(
        *REQUEST_KEY, "attempt", "response_id", "body"
    )
    if runs is not None:
        attempts = filter_to_range_of(attempts, runs, "run_id").join(
            runs, "run_id", "left_semi"
        )
    return repartition_small_scan(attempts, "response_id")


def parse_json_responses(responses: DataFrame, schema: str) -> DataFrame:
    """Parse each body into ``payload``, dropping responses that are not well-formed JSON objects."""
    # Explode instead of filtering on the parsed column: predicate pushdown would parse every body twice.
    return responses.withColumn(
        "payload", explode(array_compact(array(parse_object("body", schema))))
    )


def get_first_documents(
    responses: DataFrame, schema: str, *digest: Column
) -> DataFrame:
    """Return one document per run and URL, projected to the ``digest`` expressions over ``body`` and ``payload``.

    The document is the first body, by attempt and then response id, that is a well-formed JSON object. HTTP status
    is ignored. The projection is applied before deduplication so that only the required columns are shuffled.
    """
    parsed = parse_json_responses(responses.filter(is_allowed_attempt()), schema)
    projected = parsed.select(*REQUEST_KEY, "attempt", "response_id", *digest)
    return first_per_group(projected, REQUEST_KEY, ["attempt", "response_id"]).drop(
        "attempt", "response_id"
    )


def get_request_outcomes(responses: DataFrame) -> DataFrame:
    """Return one row per run and requested URL, with its document or the number of failed attempts."""
    flagged = responses.withColumns(
        {
            "ok": is_allowed_attempt() & is_json_object("body"),
            "attempts": when(is_allowed_attempt(), col("attempt")).otherwise(0),
        }
    )
    ok, attempts = col("ok"), col("attempts")
    success_columns = (
        when(ok, col(name)).alias(name) for name in ("response_id", "body")
    )
    first_success_or_last_failure = [
        ok.desc(),
        when(ok, attempts).otherwise(-attempts),
        "response_id",
    ]
    return first_per_group(
        flagged.select(*REQUEST_KEY, ok, attempts, *success_columns),
        REQUEST_KEY,
        first_success_or_last_failure,
    )


def fetch_with_retry(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Resolve every requested URL to its JSON body within three attempts, retaining failures as rows.

    Each body is stored once, in ``outcomes``. URLs that exhausted their retries are also written to ``exhausted_urls``.
    """
    workspace = resolve_workspace(spark, "fetch_with_retry", work_dir)
    outcomes = OutputTable(
        workspace / "outcomes",
        "run_id bigint, url string, ok boolean, attempts int, response_id bigint, body string",
    )
    outcomes.replace(get_request_outcomes(read_attempts(spark, data_dir)))
    exhausted_urls = OutputTable(
        workspace / "exhausted_urls", "run_id bigint, url string, attempts int"
    )
    exhausted_urls.replace(outcomes.read().filter(~col("ok")))
    return outcomes.read()


def is_allowed_attempt() -> Column:
    """Check whether an attempt is within the retry limit. Other attempts are ignored, even if they succeeded."""
    return col("attempt").between(1, MAX_ATTEMPTS)
