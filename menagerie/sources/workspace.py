"""Job workspaces for tables, files, streaming checkpoints and intermediate results."""

from __future__ import annotations

import logging
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from menagerie.sources.folders import TempFolder, Folder

log = logging.getLogger(__name__)

_scratch_by_application: dict[str, TempFolder] = {}


def resolve_workspace(
    spark: SparkSession, job_name: str, work_dir: str | None = None
) -> Folder:
    """Return the job's workspace: ``work_dir`` to resume from earlier runs, or a new one in the shared folder."""
    path = work_dir or f"{get_shared_folder(spark)}/{job_name}-{uuid.uuid4().hex}"
    workspace = Folder(spark, Folder(spark, path).qualified())
    log.info("%s works in %s", job_name, workspace.path)
    return workspace


def materialize(
    df: DataFrame, scratch: Folder | None = None, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` to a scratch folder (the application's by default) and read it back.

    This truncates the lineage, and the result survives executor loss. Unlike ``checkpoint()``, it also allows
    column pruning and gives the optimizer accurate size statistics for choosing a join strategy.
    """
    path = ((scratch or get_scratch_folder(df.sparkSession)) / uuid.uuid4().hex).path
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def get_scratch_folder(spark: SparkSession) -> TempFolder:
    """Return this application's folder for intermediate results, located under the shared folder."""
    candidate = TempFolder(Folder(spark, get_shared_folder(spark)))
    return _scratch_by_application.setdefault(
        spark.sparkContext.applicationId, candidate
    )


def cleanup_scratch(spark: SparkSession) -> None:
    """Remove this application's intermediate results. Call it once the jobs' results have been consumed."""
    scratch = _scratch_by_application.pop(spark.sparkContext.applicationId, None)
    if scratch:
        scratch.remove()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="menagerie-"))
    return context.getCheckpointDir()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None
