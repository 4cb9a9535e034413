"""Fetch a DataFrame of URLs from the live API with rate limiting and retries."""

from __future__ import annotations

import json
import sys
import time
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from http.client import HTTPException
from typing import Any
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from menagerie.functions.urls import url_host

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_ATTEMPTS = 3

# Takes a request row and the attempt number, and returns (status, body). Raises OSError if there is no response.
Transport = Callable[[Mapping[str, Any], int], tuple[int, str]]

_ATTEMPT_LOG_SCHEMA = pa.schema(
    {
        "run_id": pa.int64(),
        "url": pa.string(),
        "attempt": pa.int32(),
        "worker": pa.int32(),
        "requested_at": pa.timestamp("us", "UTC"),
        "elapsed_ms": pa.int32(),
        "status": pa.int32(),
        "body": pa.string(),
    }
)


@dataclass(frozen=True)
class FetchPolicy:
    """Concurrency, rate and retry limits for a host. ``requests_per_second`` is per thread and includes retries."""

    threads_per_host: int = 2
    requests_per_second: float = 5.0
    attempts: int = MAX_ATTEMPTS
    threads_per_task: int = 64


@dataclass(frozen=True)
class HttpTransport:
    """Transport that sends real HTTP requests."""

    timeout_seconds: float = 30.0

    def __call__(self, request: Mapping[str, Any], attempt: int) -> tuple[int, str]:
        url = request["url"]
        # URLs come from untrusted remote documents, so restrict the scheme to prevent local file reads on executors.
        if not url.lower().startswith(("http://", "https://")):
            raise OSError(f"not an HTTP URL: {url}")
        headers = {"Accept": "application/json", "User-Agent": "menagerie"}
        try:
            response = urlopen(
                Request(url, headers=headers), timeout=self.timeout_seconds
            )
        except HTTPError as error_response:
            response = error_response
        with response:
            return response.status, response.read().decode("utf-8", errors="replace")


class Clock:
    """Time source for a single fetch worker."""

    def now_micros(self) -> int:
        return time.time_ns() // 1000

    def sleep(self, seconds: float) -> None:
        time.sleep(seconds)


def fetch_urls(
    requests: DataFrame,
    transport: Transport = HttpTransport(),
    policy: FetchPolicy = FetchPolicy(),
    new_clock: Callable[[], Clock] = Clock,
) -> DataFrame:
    """Fetch each (``run_id``, ``url``), retrying unless the body is a JSON object, and return a log of all attempts.

    A host's URLs are hash-partitioned across its workers, and each worker runs in exactly one task. The per-host
    limit therefore holds at any cluster size, while different hosts are fetched in parallel. Evaluating the result
    sends the requests, so write it to a table once and keep speculative execution disabled.
    """

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        workers = defaultdict(
            lambda: _RateLimitedWorker(transport, policy, new_clock())
        )
        with ThreadPoolExecutor(policy.threads_per_task) as pool:
            for batch in batches:
                queues = defaultdict(list)
                for request in batch.to_pylist():
                    queues[workers[request["host"], request["worker"]]].append(request)
                for attempts in pool.map(
                    _RateLimitedWorker.fetch_all, queues.keys(), queues.values()
                ):
                    yield pa.RecordBatch.from_pylist(attempts, _ATTEMPT_LOG_SCHEMA)

    worker_id = pmod(F.hash("url"), lit(policy.threads_per_host))
    assigned = requests.withColumns({"host": url_host("url"), "worker": worker_id})
    # The tasks are I/O-bound, so set the partition count explicitly to stop AQE from coalescing the small partitions.
    num_partitions = requests.sparkSession.sparkContext.defaultParallelism
    assigned = assigned.repartition(
        num_partitions, "host", "worker"
    ).sortWithinPartitions(xxhash64("url"))
    attempts = assigned.mapInArrow(
        fetch_partition, from_arrow_schema(_ATTEMPT_LOG_SCHEMA)
    )
    return attempts.select(
        xxhash64("run_id", "url", "attempt", "requested_at").alias("response_id"), "*"
    )


class _RateLimitedWorker:
    """Sends rate-limited requests to a single host sequentially."""

    def __init__(self, transport: Transport, policy: FetchPolicy, clock: Clock):
        self._transport = transport
        self._policy = policy
        self._clock = clock

    def fetch_all(self, requests: list[dict[str, Any]]) -> list[dict[str, Any]]:
        attempt_log = []
        for request in requests:
            for attempt in range(1, self._policy.attempts + 1):
                attempt_log.append(self._attempt(request, attempt))
                if _is_json_object(attempt_log[-1]["body"]):
                    break
        return attempt_log

    def _attempt(self, request: dict[str, Any], attempt: int) -> dict[str, Any]:
        start_micros = self._clock.now_micros()
        try:
            status, body = self._transport(request, attempt)
            elapsed_ms = (self._clock.now_micros() - start_micros) // 1000
        except (OSError, HTTPException, ValueError):
            status = body = elapsed_ms = None
        # Sleep after the request rather than before, so the rate limit also holds across batches and jobs.
        elapsed_seconds = (self._clock.now_micros() - start_micros) / 1e6
        self._clock.sleep(
            max(0.0, 1 / self._policy.requests_per_second - elapsed_seconds)
        )
        return dict(
            request,
            attempt=attempt,
            requested_at=start_micros,
            elapsed_ms=elapsed_ms,
            status=status,
            body=body,
        )


def _is_json_object(body: str | None) -> bool:
    try:
        # parse_constant=int raises on NaN and Infinity, which are not valid JSON.
        return isinstance(json.loads(body or "", parse_constant=int), dict)
    except (ValueError, RecursionError):
        return False
