"""Intermediate tables in the cluster's shared checkpoint folder."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from quayside.filesystem import ManagedFolder

_job_folders: ContextVar[list[ManagedFolder]] = ContextVar("folders_of_job")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`; only a local session may do without one."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="quayside-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> ManagedFolder:
    """Create a checkpoint subfolder scoped to the current job, or to the application outside a job."""
    folder = ManagedFolder(spark, get_shared_folder(spark), "quayside")
    _job_folders.get([]).append(folder)
    return folder


def frees_scratch[**P, R](job: Callable[P, R]) -> Callable[P, R]:
    """Decorate `job` to delete its intermediate tables on exit, whether it succeeds or fails.

    Cleanup of tables that a returned DataFrame still reads is deferred to the calling job.
    """

    @wraps(job)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> R:
        created_folders, result = [], None
        token = _job_folders.set(created_folders)
        try:
            result = job(*args, **kwargs)
            return result
        finally:
            _job_folders.reset(token)
            in_use = _get_input_folders(result) if created_folders else set()
            for folder in created_folders:
                if folder.name in in_use:
                    _job_folders.get([]).append(folder)
                else:
                    folder.remove()

    return wrapper


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `rows` to the shared folder and read them back in `spark` (default: their own session).

    This avoids recomputing results used by several steps, and the data survives executor loss. Spark
    also plans downstream joins using the table's actual size: it broadcasts a lookup table below
    `spark.sql.autoBroadcastJoinThreshold`, and otherwise reshuffles both sides, which lets adaptive
    query execution split skewed partitions.
    """
    spark = spark or rows.sparkSession
    return _write_and_read(spark, rows, create_scratch_folder(spark))


@contextmanager
def staged(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows`, read them back in `spark`, and delete the files when the context exits."""
    folder = create_scratch_folder(spark)
    try:
        yield _write_and_read(spark, rows, folder)
    finally:
        folder.remove()


def _write_and_read(
    spark: SparkSession, rows: DataFrame, folder: ManagedFolder
) -> DataFrame:
    rows.write.mode("append").parquet(folder.path)
    return spark.read.schema(rows.schema).parquet(folder.path)


def _get_input_folders(result: object) -> set[str]:
    """Return the components of all paths scanned by a DataFrame, recursing into tuples and dicts."""
    if isinstance(result, dict | tuple):
        return set().union(
            *map(
                _get_input_folders,
                result.values() if isinstance(result, dict) else result,
            )
        )
    if not isinstance(result, DataFrame):
        return set()
    # `inputFiles` would miss tables read by scalar subqueries.
    plan = result._jdf.queryExecution().analyzed()
    leaves = (
        leaf
        for root in (plan, *_items(plan.subqueriesAll()))
        for leaf in _items(root.collectLeaves())
    )
    scans = (leaf.relation() for leaf in leaves if leaf.nodeName() == "LogicalRelation")
    file_scans = (
        scan for scan in scans if scan.getClass().getSimpleName() == "HadoopFsRelation"
    )
    return {
        name
        for scan in file_scans
        for name in scan.location().rootPaths().mkString("/").split("/")
    }


def _items(scala_seq: Any) -> list[Any]:
    return [scala_seq.apply(index) for index in range(scala_seq.size())]
