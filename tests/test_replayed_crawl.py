"""Run the live crawler on a full sample, replaying recorded responses with a clock that skips sleeps."""

import sys
from functools import partial
from itertools import count

from pyspark import cloudpickle
from pyspark.sql.functions import collect_list, struct

from menagerie.operators.ranking import first_per_group
from menagerie.plans.audits.duckdb_sql import REQUEST_RATES_SQL
from menagerie.plans.extraction.crawl import crawl
from menagerie.plans.extraction.documents import REQUEST_KEY, is_allowed_attempt
from menagerie.plans.extraction.duckdb_sql import DATASET_STATES_SQL
from menagerie.sources.api import Clock, fetch_urls
from menagerie.sources.inputs import read_table
from menagerie.sources.workspace import materialize
from tests.support import assert_same_table, run_sql, fetch_sql_rows

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SECONDS_BETWEEN_WAVES = 86_400


class FastForwardClock(Clock):
    def __init__(self, offset_seconds):
        self._skipped = offset_seconds

    def now_micros(self):
        return super().now_micros() + round(self._skipped * 1e6)

    def sleep(self, seconds):
        self._skipped += seconds


def recorded_answer(request, attempt):
    for response in request["answers"] or []:
        if response["attempt"] == attempt and response["body"] is not None:
            return response["status"], response["body"]
    raise ConnectionError("no answer was recorded")


def test_replayed_crawl_respects_rate_limit_and_matches_recorded_crawl(
    spark, odd_sample, data, work
):
    responses_df = read_table(spark, odd_sample, "api_responses").filter(
        is_allowed_attempt()
    )
    grouped_attempts = first_per_group(
        responses_df, [*REQUEST_KEY, "attempt"], ["response_id"]
    ).groupBy(*REQUEST_KEY)
    recorded_df = materialize(
        grouped_attempts.agg(
            collect_list(struct("attempt", "status", "body")).alias("answers")
        )
    )
    wave_counter = count()

    def fetch(requests_df):
        clock_factory = partial(
            FastForwardClock, next(wave_counter) * SECONDS_BETWEEN_WAVES
        )
        return fetch_urls(
            requests_df.join(recorded_df, REQUEST_KEY, "left"),
            recorded_answer,
            new_clock=clock_factory,
        )

    data.add_arrow("crawl_runs", run_sql(odd_sample, "FROM crawl_runs"))
    data.add_arrow(
        "api_responses",
        crawl(read_table(spark, odd_sample, "crawl_runs"), work, fetch).toArrow(),
    )
    assert_same_table(
        run_sql(data.path, DATASET_STATES_SQL), run_sql(odd_sample, DATASET_STATES_SQL)
    )
    limits_sql = (
        f"SELECT min(worker), max(worker), max(peak_rate) FROM ({REQUEST_RATES_SQL})"
    )
    assert fetch_sql_rows(data.path, limits_sql) == [(0, 1, 5)]
