"""Tests for the Spark settings that limit task size as the input grows."""

from menagerie.operators.balance import TASK_BYTES, small_tasks


def test_small_tasks_keeps_stricter_settings_and_restores_config(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16K")
    original_conf = session.conf.getAll
    with small_tasks(session, 100 * TASK_BYTES):
        assert session.conf.get("spark.sql.shuffle.partitions") == "200"
        assert session.conf.get("spark.sql.files.maxPartitionBytes") == str(TASK_BYTES)
        assert (
            session.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
            == "16384"
        )
    assert session.conf.getAll == original_conf
