"""Join-based resolution of the request chains from a run's base URL to the nine datasets.

An entity list requires two requests: the endpoint's first page returns a count, and the full listing returns that many
entries. Every other dataset looks up the URLs in a parent dataset and flattens one array from each document.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, coalesce, col, concat, explode, lit, when

from menagerie import datasets
from menagerie.datasets import ALL_DATASETS, Dataset
from menagerie.functions.json_text import json_integer, quote_numbers_under_key
from menagerie.functions.urls import full_listing_url, is_listing_url_candidate, url_id
from menagerie.operators.sets import union_by_name
from menagerie.plans.extraction.documents import REQUEST_KEY, get_first_documents
from menagerie.session import run_concurrently
from menagerie.sources.folders import Folder
from menagerie.sources.workspace import materialize

FAILURE_SCHEMA = "run_id bigint, dataset string, url string, missing_field string"

# Schema of a link from one document to another.
LINK_SCHEMA = "struct<name:string,url:string>"
_NAME_SCHEMA = "struct<name:string>"

ENDPOINTS = {
    datasets.CREATURES: "creature",
    datasets.TYPES: "type",
    datasets.MOVES: "move",
    datasets.GENERATIONS: "generation",
}


@dataclass(frozen=True)
class Expansion:
    """Specification for extracting a dataset's rows from the documents at its parent's URLs.

    ``element`` is the element schema of ``array``. ``fields`` maps output columns to paths within an element, and
    ``inherited`` maps output columns to columns of the parent row.
    """

    parent: Dataset
    array: str
    element: str
    fields: Mapping[str, str]
    inherited: Mapping[str, str]
    link: str = "url"
    visit_once: bool = False


EXPANSIONS = {
    datasets.CREATURES_STATS: Expansion(
        parent=datasets.CREATURES,
        array="stats",
        element=f"struct<base_stat:string,stat:{_NAME_SCHEMA}>",
        fields={"power": "base_stat", "characteristic": "stat.name"},
        inherited={"creature_name": "name"},
    ),
    datasets.CREATURES_TYPES: Expansion(
        parent=datasets.TYPES,
        array="creature",
        element=f"struct<creature:{_NAME_SCHEMA}>",
        fields={"creature_name": "creature.name"},
        inherited={"creature_type": "name"},
    ),
    datasets.CREATURES_MOVES: Expansion(
        parent=datasets.MOVES,
        array="learned_by_creature",
        element=_NAME_SCHEMA,
        fields={"creature_name": "name"},
        inherited={"move_name": "name"},
    ),
    datasets.GENERATIONS_SPECIES: Expansion(
        parent=datasets.GENERATIONS,
        array="creature_species",
        element=LINK_SCHEMA,
        fields={"specie_name": "name", "specie_url": "url"},
        inherited={"generation_name": "name"},
    ),
    datasets.CREATURES_SPECIES: Expansion(
        parent=datasets.GENERATIONS_SPECIES,
        array="varieties",
        element=f"struct<creature:{_NAME_SCHEMA}>",
        fields={"creature_name": "creature.name"},
        inherited={"specie_url": "specie_url"},
        link="specie_url",
        visit_once=True,
    ),
}


def get_dependency_chain(dataset: Dataset) -> list[Dataset]:
    """Return the dependency chain from the root entity list to this dataset, inclusive."""
    return (
        [*get_dependency_chain(EXPANSIONS[dataset].parent), dataset]
        if dataset in EXPANSIONS
        else [dataset]
    )


def build_first_page_requests(
    runs: DataFrame, entity_datasets: Iterable[Dataset] = datasets.ENTITY_DATASETS
) -> DataFrame:
    """Build the first-page ``url`` for each run and ``endpoint``."""
    endpoints = explode(lit([ENDPOINTS[dataset] for dataset in entity_datasets])).alias(
        "endpoint"
    )
    pages = runs.select("run_id", "base_url", endpoints)
    return pages.select(
        "run_id", "endpoint", concat("base_url", "endpoint").alias("url")
    )


def reported_count() -> Column:
    """Return the variant-typed ``count`` of a listing's ``payload`` as an integer, or null if it is not one."""
    return json_integer("payload.count").alias("count")


def build_listing_requests(first_pages: DataFrame, documents: DataFrame) -> DataFrame:
    """Build full-listing requests from first pages. The ``url`` is null where a page has no ``count``."""
    counts = documents.filter(col("count").isNotNull()).select(*REQUEST_KEY, "count")
    return first_pages.join(counts, REQUEST_KEY, "left").select(
        "run_id",
        "endpoint",
        col("url").alias("first_url"),
        col("count").alias("first_count"),
        full_listing_url("url", col("count")).alias("url"),
    )


class Extraction:
    """Extract the target datasets and their upstream dependencies across multiple runs.

    Only the required fields are parsed. Each step in a chain left-joins its requests to the documents, so failed
    requests are retained as rows. A step first filters the response log to its own URLs. When all datasets are
    required, nearly every body is needed, so the full log is parsed in a single pass instead.
    """

    def __init__(
        self,
        runs: DataFrame,
        responses: DataFrame,
        targets: Iterable[Dataset],
        scratch: Folder | None = None,
    ):
        required = {
            dependency
            for dataset in targets
            for dependency in get_dependency_chain(dataset)
        }
        self.datasets = [dataset for dataset in ALL_DATASETS if dataset in required]
        self.run_ids = runs.select("run_id")
        self._responses = responses
        self._scratch = scratch
        self._visits: dict[Dataset, DataFrame] = {}
        self._whole_log = None
        if required == set(ALL_DATASETS):
            element_schemas = {
                "results": LINK_SCHEMA,
                **{step.array: step.element for step in EXPANSIONS.values()},
            }
            self._whole_log = materialize(
                _parse_responses(responses, element_schemas), scratch
            )
        entity_datasets = [dataset for dataset in self.datasets if dataset in ENDPOINTS]
        self.listings = materialize(
            self._follow_listings(runs, entity_datasets), scratch
        )
        run_concurrently(
            runs.sparkSession,
            (partial(self._follow_chain, dataset) for dataset in entity_datasets),
        )

    def rows(self, dataset: Dataset) -> DataFrame:
        """Return ``run_id`` plus the staging columns as strings. Failed requests and empty arrays produce no rows."""
        fields = (
            EXPANSIONS[dataset].fields
            if dataset in EXPANSIONS
            else {"name": "name", "url": "url"}
        )
        rows = self._visits[dataset].withColumn("element", explode("elements"))
        rows = rows.withColumns(
            {name: col(f"element.{path}") for name, path in fields.items()}
        )
        if "specie_id" in dataset.staging_columns:
            rows = rows.withColumn("specie_id", url_id("specie_url"))
        return rows.select("run_id", *dataset.staging_columns)

    @cached_property
    def requests(self) -> DataFrame:
        """One row per request required by a ``dataset``, with its ``row_count`` or ``missing_field``."""
        row_count = array_size("elements").alias("row_count")
        return union_by_name(
            self._visits[dataset].select(
                lit(dataset.name).alias("dataset"),
                *REQUEST_KEY,
                "missing_field",
                row_count,
            )
            for dataset in self.datasets
        )

    def failures(self) -> DataFrame:
        """Return the requests whose document is missing or lacks the required field."""
        return self.requests.dropna(subset="missing_field").select(
            "run_id", "dataset", "url", "missing_field"
        )

    def _follow_listings(
        self, runs: DataFrame, entity_datasets: Sequence[Dataset]
    ) -> DataFrame:
        documents = self._whole_log
        if documents is None:
            # Listing URLs are built here rather than read from a document, so the log can be prefiltered by suffix.
            attempts = self._responses.filter(
                is_listing_url_candidate("url", map(ENDPOINTS.get, entity_datasets))
            )
            documents = materialize(
                _parse_responses(attempts, {"results": LINK_SCHEMA}), self._scratch
            )
        listings = documents.filter(
            col("count").isNotNull() | col("results").isNotNull()
        )
        listings = listings.select(
            *REQUEST_KEY, col("count").alias("full_count"), "results"
        )
        return build_listing_requests(
            build_first_page_requests(runs, entity_datasets), documents
        ).join(listings, REQUEST_KEY, "left")

    def _follow_chain(self, entity_dataset: Dataset) -> None:
        self._visits[entity_dataset] = self.listings.filter(
            col("endpoint") == ENDPOINTS[entity_dataset]
        ).select(
            "run_id",
            coalesce("url", "first_url").alias("url"),
            col("results").alias("elements"),
            _first_missing_field({"count": "first_count", "results": "results"}),
        )
        for dataset in self.datasets:
            if (
                dataset in EXPANSIONS
                and get_dependency_chain(dataset)[0] == entity_dataset
            ):
                self._visits[dataset] = materialize(
                    self._expand(EXPANSIONS[dataset]), self._scratch
                )

    def _expand(self, step: Expansion) -> DataFrame:
        inherited_columns = (
            col(source).alias(name) for name, source in step.inherited.items()
        )
        requests = self.rows(step.parent).select(
            "run_id", col(step.link).alias("url"), *inherited_columns
        )
        if step.visit_once:
            requests = requests.distinct()
        documents = self._whole_log
        if documents is None:
            # Materialize for accurate size statistics, so Spark can broadcast small request sets and not shuffle bodies.
            requests = materialize(requests, self._scratch)
            documents = _parse_responses(
                self._responses.join(requests, REQUEST_KEY, "left_semi"),
                {step.array: step.element},
            )
        documents = documents.select(
            *REQUEST_KEY, col(step.array).alias("elements")
        ).dropna(subset="elements")
        request_results = requests.join(documents, REQUEST_KEY, "left")
        return request_results.select(
            "*", _first_missing_field({"url": "url", step.array: "elements"})
        )


def _parse_responses(
    responses: DataFrame, element_schemas: Mapping[str, str]
) -> DataFrame:
    """Parse each document with the payload schema. A count or array with the wrong JSON type becomes null."""
    array_fields = ",".join(
        f"{array}:array<{schema}>" for array, schema in element_schemas.items()
    )
    if EXPANSIONS[datasets.CREATURES_STATS].array in element_schemas:
        responses = responses.withColumn(
            "body", quote_numbers_under_key("body", "base_stat")
        )
    array_columns = (col("payload")[array].alias(array) for array in element_schemas)
    return get_first_documents(
        responses,
        f"struct<count:variant,{array_fields}>",
        reported_count(),
        *array_columns,
    )


def _first_missing_field(columns_by_field: Mapping[str, str]) -> Column:
    missing = (
        when(col(column).isNull(), field) for field, column in columns_by_field.items()
    )
    return coalesce(*missing).alias("missing_field")
