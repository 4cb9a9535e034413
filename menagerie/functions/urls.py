"""Column expressions for building and parsing API URLs."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    contains,
    lit,
    lower,
    regexp_extract,
    rlike,
    split,
    try_element_at,
    when,
)

# Query string prefix for fetching all of an endpoint's entries. The entry count is appended as the limit.
_FULL_LISTING_QUERY = "?offset=0&limit="


def full_listing_url(first_page_url: Column | str, count: Column) -> Column:
    """Build the URL that lists ``count`` entries on one page. A null count yields null."""
    return concat(first_page_url, lit(_FULL_LISTING_QUERY), count.cast("string"))


def is_listing_url_candidate(url: Column | str, endpoints: Iterable[str]) -> Column:
    """Check whether the URL suffix matches the first page or full listing of any of the endpoints."""
    endpoint_pattern = "|".join(map(re.escape, endpoints))
    return rlike(
        url,
        lit(rf"(?:{endpoint_pattern})(?:{re.escape(_FULL_LISTING_QUERY)}-?[0-9]+)?\z"),
    )


def url_id(url: Column | str) -> Column:
    """Return the second-to-last ``/``-separated segment (the id, given a trailing slash), or null if there is none."""
    return try_element_at(split(url, "/"), lit(-2))


def url_resource(url: Column | str) -> Column:
    """Return the resource type (the path segment after the first ``/api/``), or null if there is no ``/api/``."""
    return when(contains(url, lit("/api/")), regexp_extract(url, "/api/([^/?]*)", 1))


def url_host(url: Column | str) -> Column:
    """Return the lowercased host and port, or an empty string if the input is not an absolute URL."""
    return lower(regexp_extract(url, r"\A[^:/?#]+://(?:[^/?#@]*@)?([^/?#]*)", 1))
