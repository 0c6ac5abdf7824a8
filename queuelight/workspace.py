"""Materialise intermediate results in the cluster's shared checkpoint directory so they survive executor loss.

Each staged or checkpointed DataFrame gets its own directory, which is deleted when the application exits,
or earlier by :func:`scratch_scope`. Nothing else in the checkpoint directory is deleted: output that
a job writes to a :func:`new_staging_path` because no destination was given is retained.
"""

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from queuelight import files

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_staging_dirs: ContextVar[list[str]] = ContextVar("made_in_scope")
_cleanup_ref_counts: Counter[SparkSession] = Counter()
_cleanup_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="queuelight-"))
    return sc.getCheckpointDir()


def new_staging_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/queuelight/{prefix}-{uuid.uuid4().hex}"


def stage(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialise ``df`` as a Parquet table and read it back.

    Downstream steps benefit from column and partition pruning, and Spark has accurate size statistics when
    deciding whether to broadcast the table. The ``partition_by`` columns come last in the schema.
    """
    spark = df.sparkSession
    path = new_staging_path(spark, "stage")
    df.write.parquet(path, partitionBy=list(partition_by) or None, compression="zstd")
    _register_for_cleanup(spark, path)
    return spark.read.schema(df.schema).parquet(path)


def stage_batches(
    spark: SparkSession, schema: StructType | str, batches: Iterable[DataFrame]
) -> DataFrame:
    """Stage any number of DataFrames as one table. Each batch is written before the next is requested."""
    path = new_staging_path(spark, "stage")
    batch_count = 0
    for batch_count, batch_df in enumerate(batches, 1):
        batch_df.write.parquet(f"{path}/page-{batch_count}", compression="zstd")
    if not batch_count:
        return create_empty_df(spark, schema)
    _register_for_cleanup(spark, path)
    return spark.read.schema(schema).parquet(path, recursiveFileLookup=True)


def stage_bucketed(df: DataFrame, key: str) -> DataFrame:
    """Stage ``df`` with one bucket per shuffle partition, so later joins and aggregations on ``key`` don't shuffle it.

    Input that is already hash-partitioned by ``key`` produces one file per bucket.
    """
    spark = df.sparkSession
    path = new_staging_path(spark, "stage")
    table_name = f"queuelight_{uuid.uuid4().hex}"
    writer = df.write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), key)
    writer.saveAsTable(table_name, "parquet", path=path, compression="zstd")
    _register_for_cleanup(spark, path)
    # Bucketing requires a catalog table. After the drop, the plan retains the bucket spec and the files remain.
    bucketed_df = spark.table(table_name).select("*")
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimiser recognises as an empty relation."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .select(F.lit(None).cast(struct_type).alias("row"))
        .select("row.*")
        .limit(0)
    )


def run_staged(
    spark: SparkSession,
    compute: Callable[[], DataFrame],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Run a computation with several staged steps and retain only the staged final result.

    Spark deletes each step's shuffle files once the step is written, so only one step's shuffle is on disk at a time.
    """
    with scratch_scope(spark), _shuffle_cleanup_enabled(spark):
        result_df = stage(compute(), partition_by)
        result_path = _scoped_staging_dirs.get().pop()
    _scoped_staging_dirs.get([]).append(result_path)
    return result_df


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint, which preserves partitioning and row order."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(df.sparkSession))
    checkpointed_df = df.checkpoint()
    _register_for_cleanup(
        df.sparkSession,
        checkpointed_df._jdf.queryExecution()
        .analyzed()
        .rdd()
        .getCheckpointFile()
        .get(),
    )
    return checkpointed_df


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete data staged or checkpointed in the block. Use for blocks that write their results elsewhere."""
    staging_dirs: list[str] = []
    token = _scoped_staging_dirs.set(staging_dirs)
    try:
        yield
    finally:
        _scoped_staging_dirs.reset(token)
        for staging_dir in staging_dirs:
            fs, hadoop_path = files.resolve_hadoop_path(spark, staging_dir)
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle cleanup temporarily. If left on, a second action on a DataFrame would fetch deleted shuffle files."""
    with _cleanup_lock:
        needs_override = (
            spark in _cleanup_ref_counts
            or spark.conf.get(_SHUFFLE_CLEANUP_KEY) == "false"
        )
        if needs_override:
            _cleanup_ref_counts[spark] += 1
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            if needs_override:
                _cleanup_ref_counts[spark] -= 1
                if not _cleanup_ref_counts[spark]:
                    del _cleanup_ref_counts[spark]
                    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "false")


def _register_for_cleanup(spark: SparkSession, staging_dir: str) -> None:
    fs, hadoop_path = files.resolve_hadoop_path(spark, staging_dir)
    fs.deleteOnExit(hadoop_path)
    _scoped_staging_dirs.get([]).append(staging_dir)
