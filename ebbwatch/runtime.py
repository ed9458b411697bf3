"""Helpers for Spark sessions, shared scratch storage, materialization and small DataFrames."""

from __future__ import annotations

import atexit
import math
import shutil
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ebbwatch.errors import DataValidationError, EbbwatchError

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Per-task targets: wide rows to sort or aggregate, and compressed bytes to read.
TASK_ROWS = 1_000_000
TASK_BYTES = 16 * 2**20

_TASK_BYTES_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

SESSION_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming reruns the same wide plans in every micro-batch; the default cache is too small.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session.

    Under spark-submit, leave `master` and resource sizing to the cluster configuration.
    """
    builder = SparkSession.builder.appName("ebbwatch")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_OPTIONS, **(options or {})}).getOrCreate()


@contextmanager
def session_option(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config option, restoring its previous value on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def small_tasks(spark: SparkSession, n_rows: int) -> Iterator[None]:
    """Temporarily use more, smaller partitions for queries that process up to `n_rows` rows.

    Spark sizes partitions by compressed bytes, but rows of sparse counts are far larger in memory.
    """
    n_partitions = max(get_shuffle_partitions(spark), math.ceil(n_rows / TASK_ROWS))
    options = dict.fromkeys(_TASK_BYTES_SETTINGS, TASK_BYTES)
    with ExitStack() as stack:
        for name, value in {
            **options,
            "spark.sql.shuffle.partitions": n_partitions,
        }.items():
            stack.enter_context(session_option(spark, name, str(value)))
        yield


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave the setting out. It gets a temporary folder for its lifetime.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not checkpoint_dir:
            if not sc.master.startswith("local"):
                raise EbbwatchError(
                    f"Set {CHECKPOINT_SETTING} to a folder that executors share"
                )
            checkpoint_dir = _get_temp_folder()
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def _get_temp_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="ebbwatch-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize `df` as Parquet in the shared directory, or in a `folder` created within it.

    Unlike a checkpoint, the table is compressed and has accurate size statistics, which iterative
    jobs need. Upstream shuffle files are cleaned up immediately, so peak disk usage depends on the
    job's largest step rather than the sum of all steps.
    """
    spark = df.sparkSession
    path = f"{folder or get_shared_folder(spark)}/table-{uuid.uuid4().hex}"
    with session_option(spark, _SHUFFLE_CLEANUP, "true"):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def kept_on_disk(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` to executor-local disk and unpersist it on exit.

    Unlike `materialize_as_parquet`, this leaves no data behind. Partitions on a lost executor are
    recomputed.
    """
    df.persist(StorageLevel.DISK_ONLY)
    try:
        yield df
    finally:
        df.unpersist()


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, raising rather than truncating if it exceeds `limit` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise DataValidationError(f"Expected at most {limit} {description}")
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from Python rows.

    Converting through Arrow embeds the rows in the plan as a local relation, avoiding a Spark job.
    """
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
