"""Test that incremental jobs produce the same tables regardless of input batching or interruptions."""

from functools import partial

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from menagerie.jobs import JOBS
from menagerie.sources.folders import TempFolder
from menagerie.sources.inputs import SCHEMAS
from tests.support import DataFolder, assert_matches_sql, get_file_mtimes

INCREMENTAL_JOBS = [
    "data_load_to_warehouse",
    "landing_auto_ingest",
    "load_creatures_species",
    "recover_rejected_files",
    "stream_landing_retention",
    "promote_creatures_stats",
    "core_promotion",
    "landing_to_marts",
    "api_to_types_generations_statistics",
    "upsert_latest_stats",
    "stream_total_power",
    "apply_type_changes",
    "replace_by_latest_load",
    "stream_promote_once",
    "stream_moves_statistics",
    "stream_types_generations",
    "generation_count_check",
    "stream_generation_count_changes",
    "stream_extract_learners",
    "stream_fetch_health",
    "stream_landing_deliveries",
]


class Crash(Exception):
    pass


def split_into_random_batches(data_dir, num_batches):
    """Split the tables into random batches to simulate late-arriving rows and duplicates across batches."""
    tables = {name: pq.read_table(f"{data_dir}/{name}.parquet") for name in SCHEMAS}
    rng = np.random.default_rng(1)
    batch_ids = {
        name: rng.permutation(len(table)) % num_batches
        for name, table in tables.items()
    }
    return [
        {
            name: table.filter(batch_ids[name] == batch_id)
            for name, table in tables.items()
        }
        for batch_id in range(num_batches)
    ]


@pytest.fixture(scope="module")
def doomed():
    """Yield a mutable set of work folders whose jobs crash immediately after publishing a write."""
    crash_dirs = set()
    original_publish = TempFolder.publish

    def publish_and_crash(temp_folder, name):
        original_publish(temp_folder, name)
        if any(work_dir in temp_folder.path for work_dir in crash_dirs.copy()):
            raise Crash

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(TempFolder, "publish", publish_and_crash)
        yield crash_dirs


@pytest.mark.parametrize("name", INCREMENTAL_JOBS)
def test_late_data_and_crash_recovery_do_not_affect_results(
    check_job, odd_sample, doomed, tmp_path
):
    def run_scenario(spark, name):
        data = DataFolder(tmp_path / name / "data")
        work_dir = str(tmp_path / name / "work")
        run_job = partial(JOBS[name], spark, data.path, work_dir)
        for batch_id, batch in enumerate(split_into_random_batches(odd_sample, 3)):
            for table_name, arrow_table in batch.items():
                data.add_arrow(table_name, arrow_table)
            if batch_id == 1:
                doomed.add(work_dir)
                with pytest.raises(StreamingQueryException, match="Crash"):
                    run_job()
                doomed.remove(work_dir)
            else:
                run_job()

        mtimes_before = get_file_mtimes(work_dir)
        assert_matches_sql(name, run_job(), odd_sample)
        assert get_file_mtimes(work_dir) == mtimes_before

    check_job(run_scenario)
