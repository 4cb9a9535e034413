"""Tests for fetching and crawling, using fake transports that return synthetic responses."""

import io
import json
from collections import Counter
from datetime import timedelta
from functools import partial
from itertools import count, pairwise, product
from urllib.error import HTTPError

import pytest

from menagerie.plans.extraction.crawl import crawl, request_generation_counts
from menagerie.sources import api
from menagerie.sources.api import FetchPolicy, HttpTransport, fetch_urls
from menagerie.sources.inputs import SCHEMAS
from tests import tiny_api
from tests.support import at, collect_multiset, collect_rows

DEFAULT_POLICY = FetchPolicy()
HIGH_RATE_POLICY = FetchPolicy(requests_per_second=10_000)


def create_requests_df(spark, urls):
    return spark.createDataFrame(
        [(1, url) for url in urls], "run_id bigint, url string"
    )


def make_tiny_api_fetch():
    pages = tiny_api.build_documents()
    return partial(
        fetch_urls,
        transport=lambda request, _: (200, json.dumps(pages[request["url"]])),
        policy=HIGH_RATE_POLICY,
    )


def test_fetch_retries_until_json_object_up_to_three_attempts(spark):
    responses = {
        "at-once": ["{}"],
        "at-last": [None, "<html>", "{}"],
        "never": ["[]", '{"a": NaN}', '{"a"', "{}"],
    }

    def fake_transport(request, attempt):
        body = responses[request["url"]][attempt - 1]
        if body is None:
            raise TimeoutError
        return 500, body

    log_df = fetch_urls(
        create_requests_df(spark, responses), fake_transport, HIGH_RATE_POLICY
    )
    expected = (
        (url, attempt, body)
        for url in responses
        for attempt, body in enumerate(responses[url][:3], start=1)
    )
    assert collect_multiset(log_df.select("url", "attempt", "body")) == Counter(
        expected
    )


def test_fetch_uses_two_rate_limited_threads_per_host_including_retries(spark):
    urls = [f"https://{host}.example/{i}" for host in ("one", "two") for i in range(8)]
    log_df = fetch_urls(
        create_requests_df(spark, urls),
        lambda _, attempt: (200, "{}" if attempt == 2 else ""),
        DEFAULT_POLICY,
    )
    times_by_thread = {}
    for url, worker, requested_at in collect_rows(
        log_df.select("url", "worker", "requested_at")
    ):
        times_by_thread.setdefault((url.split("/")[2], worker), []).append(requested_at)

    assert set(times_by_thread) == {
        (f"{host}.example", worker) for host in ("one", "two") for worker in (0, 1)
    }
    assert sum(map(len, times_by_thread.values())) == 2 * len(urls)
    intervals = (
        later - earlier
        for times in times_by_thread.values()
        for earlier, later in pairwise(sorted(times))
    )
    assert min(intervals) >= timedelta(seconds=0.2)


def test_resumed_crawl_fetches_each_document_once_per_run(spark, work):
    runs_df = spark.createDataFrame(
        [(run_id, "home", tiny_api.BASE_URL, at()) for run_id in (1, 2)],
        SCHEMAS["crawl_runs"],
    )
    call_counter, request_counts = count(), Counter()

    def flaky_fetch(requests_df):
        if next(call_counter) == 2:
            raise ConnectionError
        request_counts.update(collect_rows(requests_df))
        return make_tiny_api_fetch()(requests_df)

    with pytest.raises(ConnectionError):
        crawl(runs_df.filter("run_id = 1"), work, flaky_fetch)
    log_df = crawl(runs_df, work, flaky_fetch)
    assert (
        collect_multiset(log_df.select("run_id", "url"))
        == request_counts
        == Counter(product((1, 2), tiny_api.build_documents()))
    )


def test_generation_count_check_uses_latest_base_url(spark):
    runs = [
        (1, "home", "https://gone.example/api/", at()),
        (2, "home", tiny_api.BASE_URL, at(days=1)),
    ]
    checks_df = request_generation_counts(
        spark.createDataFrame(runs, SCHEMAS["crawl_runs"]), make_tiny_api_fetch()
    )
    ((catalog, body),) = collect_rows(checks_df.select("catalog", "body"))
    assert (catalog, json.loads(body)["count"]) == ("home", len(tiny_api.GENERATIONS))


def test_http_transport_returns_body_on_error_status(monkeypatch):
    def raise_http_error(request, timeout):
        raise HTTPError(
            request.full_url,
            429,
            "Too Many Requests",
            {},
            io.BytesIO(b'{"detail": "slow down"}'),
        )

    monkeypatch.setattr(api, "urlopen", raise_http_error)
    assert HttpTransport()({"url": tiny_api.BASE_URL}, 1) == (
        429,
        '{"detail": "slow down"}',
    )


def test_http_transport_rejects_local_file_urls():
    with pytest.raises(OSError, match="not an HTTP URL"):
        HttpTransport()({"url": f"file://{__file__}"}, 1)
