"""Working space for intermediate tables, in the shared folder that `spark.checkpoint.dir` names.

What is written here survives the loss of any executor. Each working folder gets a fresh random name and is
removed when the application ends, or earlier inside `short_lived`.
"""

import functools
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from gateclock.errors import StorageError
from gateclock.sources import files
from gateclock.sources.store import Store

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_ROWS_PER_TASK = 500_000
_scoped_folders: ContextVar[list[str]] = ContextVar("made_in_block")


def _remove_at_exit(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
    fs.deleteOnExit(hadoop_path)


@functools.cache
def _local_scratch_root(context: SparkContext) -> str:
    folder = "file:" + tempfile.mkdtemp(prefix="gateclock-")
    _remove_at_exit(SparkSession.active(), folder)
    return folder


def _shared_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    if (
        root := spark.conf.get("spark.checkpoint.dir", None)
        or context.getCheckpointDir()
    ):
        return root
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise StorageError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return _local_scratch_root(context)


def create_app_scoped_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory that persists until the application exits, even inside `short_lived`."""
    folder = f"{_shared_root(spark)}/gateclock-{label}-{uuid.uuid4().hex}"
    files.make_folder(spark, folder)
    _remove_at_exit(spark, folder)
    return folder


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty scratch directory, scoped to the enclosing `short_lived` block if there is one."""
    folder = create_app_scoped_folder(spark, label)
    _scoped_folders.get([]).append(folder)
    return folder


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories that the current thread created inside the block.

    Long-running jobs wrap each step in this context manager to keep scratch usage bounded.
    """
    created_folders: list[str] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)


def open_store(spark: SparkSession, root: str | None = None) -> Store:
    """Open the store at `root`, or create a temporary store in a scratch directory if `root` is omitted."""
    return Store(spark, root or create_scratch_folder(spark, "store"))


def _write_and_read(
    rows: DataFrame, folder: str, spark: SparkSession, compression: str | None = None
) -> DataFrame:
    writer = rows.write.mode("append").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.parquet(folder, compression=compression)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, compression: str | None = None
) -> DataFrame:
    """Write `rows` to a scratch Parquet table and read it back with `spark` (by default, the DataFrame's session).

    This truncates lineage and gives Spark accurate size statistics. In a join, the table is then broadcast
    only if it is below `spark.sql.autoBroadcastJoinThreshold`. Otherwise Spark uses a regular shuffle join,
    where adaptive query execution can split skewed partitions.
    """
    spark = spark or rows.sparkSession
    return _write_and_read(
        rows, create_scratch_folder(spark, "table"), spark, compression
    )


def materialize_with_metric(
    rows: DataFrame, agg_expr: Column
) -> tuple[DataFrame, object]:
    """Materialize `rows` and return the result with the value of `agg_expr`, observed during the write."""
    observation = Observation()
    return (
        materialize(rows.observe(observation, agg_expr.alias("value"))),
        observation.get["value"],
    )


@contextmanager
def _override_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


def _eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Configure Spark to delete shuffle files when each query finishes instead of waiting for garbage collection."""
    return _override_conf(spark, _SHUFFLE_CLEANUP, "true")


def small_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit input split size so tasks can sort without spilling. Flight data expands about 20x in memory."""
    return _override_conf(spark, "spark.sql.files.maxPartitionBytes", "16m")


def shuffle_partitions_for(rows: DataFrame) -> int:
    """Return the session's shuffle partition count, increased if needed so each partition of `rows` sorts in memory."""
    return max(
        int(rows.sparkSession.conf.get(_SHUFFLE_PARTITIONS)),
        rows.count() // _ROWS_PER_TASK,
    )


@contextmanager
def small_tasks(rows: DataFrame) -> Iterator[None]:
    """Run the enclosed queries with `small_splits` and the partition count from `shuffle_partitions_for(rows)`."""
    spark = rows.sparkSession
    with small_splits(spark), _override_conf(
        spark, _SHUFFLE_PARTITIONS, str(shuffle_partitions_for(rows))
    ):
        yield


def materialized(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transform to materialize its result and delete intermediate scratch and shuffle files."""

    @functools.wraps(step)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        spark = rows.sparkSession
        folder = create_scratch_folder(spark, "table")
        with short_lived(spark), _eager_shuffle_cleanup(spark):
            return _write_and_read(step(rows, *args, **kwargs), folder, spark)

    return wrapper
