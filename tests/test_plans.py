"""Check the physical plan properties that the jobs rely on to scale."""

import inspect
import re

import pytest

from menagerie import datasets
from menagerie.jobs import JOBS, TABLE_JOBS

# These jobs materialize nothing, so the result's plan covers all of their work.
READ_ONLY_JOBS = [
    name
    for name, job in TABLE_JOBS.items()
    if "work_dir" not in inspect.signature(job).parameters
]


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def as_if_large(spark):
    """Return a session that simulates large inputs by disabling auto-broadcast and lowering size thresholds."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.files.maxPartitionBytes", "4m")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4k"
    )
    return session


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_plan_has_no_cross_join_forced_broadcast_or_python_udf(
    as_if_large, empty_sample, plan_of, name
):
    plan = plan_of(JOBS[name](as_if_large, empty_sample))
    assert not re.search(
        "Cartesian|NestedLoop|BroadcastExchange|EvalPython|InPandas|InArrow", plan
    )


def test_mart_uses_predicate_pushdown_and_column_pruning(spark, small_sample, plan_of):
    plan = plan_of(JOBS["moves_statistics"](spark, small_sample), "formatted")
    assert "EqualTo(change_action,INSERT)" in plan
    assert "filename" not in plan and "editor" not in plan


def test_top_n_limit_is_applied_before_shuffle(spark, small_sample, plan_of):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial",
        plan_of(JOBS["strongest_per_type"](spark, small_sample)),
    )


def test_response_body_is_parsed_once(spark, small_sample, plan_of):
    assert (
        plan_of(JOBS["changed_documents"](spark, small_sample)).count("parseJson") == 1
    )


@pytest.mark.parametrize(
    "name", ["types_generations_statistics", "entities_missing_from_marts"]
)
def test_hot_species_key_triggers_skew_join_optimization(
    as_if_large, data, plan_of, name
):
    creatures = [f"creature-{i}" for i in range(20_000)]
    data.stage(datasets.CREATURES_TYPES, [(creature, "fire") for creature in creatures])
    data.stage(datasets.GENERATIONS_SPECIES, [("hot", None, "generation-i", 7)])
    for offset in range(4):
        data.stage(
            datasets.CREATURES_SPECIES,
            [(creature, 7) for creature in creatures[offset::4]],
        )
    result_df = JOBS[name](as_if_large, data.path)
    result_df.collect()
    assert "skew=true" in plan_of(result_df)
