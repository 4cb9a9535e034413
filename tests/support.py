"""Helpers for building small input tables and comparing results."""

import json
from collections import Counter
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from menagerie.datasets import ENTITY_DATASETS
from menagerie.sources.inputs import SCHEMAS
from tests.expected import EXPECTED_SQL, NONDETERMINISTIC_COLUMNS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(**offset):
    """Return the timestamp at the given offset from 2024-02-01 00:00 UTC."""
    return datetime(2024, 2, 1, tzinfo=UTC) + timedelta(**offset)


class DataFolder:
    """An input directory with one subdirectory per table. Each append writes a new Parquet file."""

    def __init__(self, path):
        self.path = str(path)
        self._ids = count(10**12)
        for table_name in SCHEMAS:
            Path(path, f"{table_name}.parquet").mkdir(parents=True)
            self.add(table_name, [])

    def add(self, table_name, rows):
        columns = (column.split() for column in SCHEMAS[table_name].split(","))
        schema = pa.schema(
            {name: _ARROW_TYPES[data_type] for name, data_type in columns}
        )
        self.add_arrow(table_name, pa.Table.from_pylist(list(rows), schema))

    def add_arrow(self, table_name, arrow_table):
        pq.write_table(
            arrow_table,
            f"{self.path}/{table_name}.parquet/part-{next(self._ids)}.parquet",
        )

    def add_all_of(self, data_dir):
        for table_name in SCHEMAS:
            self.add_arrow(
                table_name, pq.read_table(f"{data_dir}/{table_name}.parquet")
            )

    def stage(
        self,
        dataset,
        rows,
        loaded_at=at(),
        changed=None,
        action="INSERT",
        filename=None,
    ):
        """Append the rows to a dataset's change feed as a single file load."""
        metadata = {
            "filename": filename or f"home/{dataset.file_name}",
            "editor": "loader",
            "modify_date": loaded_at,
            "change_action": action,
            "changed_at": changed or loaded_at,
        }
        if dataset in ENTITY_DATASETS:
            metadata["dataset"] = dataset.name
        self.add(
            dataset.feed,
            ({**dict(zip(dataset.staging_columns, row)), **metadata} for row in rows),
        )

    def upload(self, path, content, landed_at=at(), catalog="home"):
        file_id = next(self._ids)
        row = dict(
            file_id=file_id,
            catalog=catalog,
            path=path,
            landed_at=landed_at,
            content=content,
        )
        self.add("landing_files", [row])
        return file_id

    def check(self, catalog, checked_at, body, copies=1):
        row = dict(
            check_id=next(self._ids), catalog=catalog, checked_at=checked_at, body=body
        )
        self.add("count_checks", [row] * copies)
        return row["check_id"]

    def answer(self, run_id, responses, requested_at=at()):
        """Log ``(url, attempt, body)`` responses. Bodies other than strings and None are serialized as JSON."""
        rows = (
            dict(
                response_id=next(self._ids),
                run_id=run_id,
                url=url,
                attempt=attempt,
                worker=0,
                requested_at=requested_at,
                status=200,
                body=(
                    body if body is None or isinstance(body, str) else json.dumps(body)
                ),
            )
            for url, attempt, body in responses
        )
        self.add("api_responses", rows)

    def run(self, run_id, base_url, documents, started_at=at()):
        """Add a crawl run in which every URL in ``documents`` responded on the first attempt."""
        self.answer(
            run_id, ((url, 1, body) for url, body in documents.items()), started_at
        )
        self.add(
            "crawl_runs",
            [
                dict(
                    run_id=run_id,
                    catalog="home",
                    base_url=base_url,
                    started_at=started_at,
                )
            ],
        )


def collect_rows(df):
    """Collect a DataFrame's rows as tuples, preserving their order."""
    return _to_tuples(df.toArrow())


def collect_multiset(df):
    return Counter(collect_rows(df))


def read_stored_rows(folder, *columns):
    """Read the given columns from the non-hidden Parquet files under a work folder as a multiset, without Spark."""
    files = (
        file
        for file in Path(folder.path).rglob("*.parquet")
        if "/_" not in str(file).removeprefix(folder.path)
    )
    return Counter(
        row
        for file in files
        for row in _to_tuples(pq.read_table(file, columns=list(columns)))
    )


def run_sql(data_dir, query):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
        return connection.sql(query).to_arrow_table()


def fetch_sql_rows(data_dir, query):
    return _to_tuples(run_sql(data_dir, query))


def assert_matches_sql(job_name, result_df, data_dir):
    """Assert that a job's columns, types and rows match those of its reference SQL query."""
    expected = run_sql(data_dir, EXPECTED_SQL[job_name])
    assert_same_table(
        result_df.drop(
            *set(NONDETERMINISTIC_COLUMNS) - set(expected.schema.names)
        ).toArrow(),
        expected,
    )


def assert_same_table(actual, expected):
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    if pa.float64() in expected.schema.types:
        assert sorted(_to_tuples(actual), key=repr) == [
            pytest.approx(row) for row in sorted(_to_tuples(expected), key=repr)
        ]
    else:
        actual, expected = Counter(_to_tuples(actual)), Counter(_to_tuples(expected))
        assert (actual - expected, expected - actual) == ({}, {})


def get_file_mtimes(path):
    """Map every file under a directory to its last modification time."""
    return {
        file: file.stat().st_mtime_ns
        for file in Path(path).rglob("*")
        if file.is_file()
    }


def _to_tuples(arrow_table):
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))
