"""Jobs that inspect API payloads without a known schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    from_json,
    inline_outer,
    map_entries,
    posexplode,
    struct,
    transform,
)

from menagerie.functions.json_text import (
    ANY_OBJECT_SCHEMA,
    json_type,
    quote_numbers,
    extract_strings_under_key,
)
from menagerie.functions.urls import url_resource
from menagerie.operators.balance import repartition_small_scan
from menagerie.operators.flatten import array_elements, flatten_objects
from menagerie.operators.graph import breadth_first_search
from menagerie.operators.ranking import first_per_group
from menagerie.plans.extraction.chains import (
    build_first_page_requests,
    build_listing_requests,
    reported_count,
)
from menagerie.plans.extraction.documents import (
    REQUEST_KEY,
    get_first_documents,
    parse_json_responses,
    read_attempts,
)
from menagerie.sources.inputs import read_table
from menagerie.sources.workspace import materialize

_VARIANT_MAP_SCHEMA = "map<string,variant>"


def flatten_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the objects in each response's top-level arrays into dotted field paths, one row per value."""
    responses = repartition_small_scan(
        read_table(spark, data_dir, "api_responses").select("response_id", "body"),
        "response_id",
    )
    responses = parse_json_responses(
        first_per_group(responses, ["response_id"], ["response_id"]), ANY_OBJECT_SCHEMA
    )
    fields = explode(from_json(quote_numbers("body"), _VARIANT_MAP_SCHEMA)).alias(
        "array_name", "value"
    )
    elements = posexplode(array_elements("value")).alias("position", "record")
    records = responses.select("response_id", fields).select(
        "response_id", "array_name", elements
    )
    return flatten_objects(records, "record")


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count responses by resource type, top-level field and JSON type to detect API schema drift."""
    responses = parse_json_responses(
        repartition_small_scan(
            read_table(spark, data_dir, "api_responses"), "response_id"
        ),
        _VARIANT_MAP_SCHEMA,
    )
    fields = transform(
        map_entries("payload"),
        lambda field: struct(
            field["key"].alias("field_name"),
            json_type(field["value"]).alias("json_type"),
        ),
    )
    resource = url_resource("url").alias("resource")
    response_schemas = responses.select(
        "response_id", "requested_at", resource, fields.alias("fields")
    )
    return (
        response_schemas.distinct()
        .select("resource", "requested_at", inline_outer("fields"))
        .groupBy("resource", "field_name", "json_type")
        .agg(
            count("field_name").alias("responses"),
            F.min("requested_at").alias("first_seen_at"),
            F.max("requested_at").alias("last_seen_at"),
        )
        .filter(col("responses") > 0)
    )


def crawl_link_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traverse ``url`` links from each full listing to find a run's reachable URLs and flag those never fetched."""
    links = array_distinct(extract_strings_under_key("body", "url")).alias("links")
    attempts = read_attempts(spark, data_dir)
    documents = materialize(
        get_first_documents(attempts, "struct<count:variant>", reported_count(), links)
    )
    listings = build_listing_requests(
        build_first_page_requests(read_table(spark, data_dir, "crawl_runs")), documents
    )
    seed_urls = listings.select("run_id", "endpoint", "url").dropna()
    reachable = breadth_first_search(
        seed_urls, documents.select(*REQUEST_KEY, "links"), scope=["run_id"], node="url"
    )
    return reachable.withColumnRenamed("is_known", "has_document")
