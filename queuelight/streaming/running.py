"""Helpers for creating streaming sources and running streaming queries.

The ``run_*_stream`` functions accept streaming DataFrames from any source, process all available
data and return. Their checkpoints and tables are stored in a ``state_dir``, so calling them again
resumes where they stopped. The ``stream_*`` jobs run them on the input tables.

Exports can arrive weeks late and no row may be dropped, so no stream has a watermark. State is
therefore kept on disk, and no state entry grows with the number of rows processed.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from math import ceil
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelight import files
from queuelight.sources.inputs import input_path, read_input
from queuelight.sources.schemas import Input
from queuelight.workspace import scratch_scope

_REPLAY_BATCHES = 3
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = Lock()


def read_parquet_stream(
    spark: SparkSession,
    directory: str,
    input_table: Input,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files in a directory as a stream with the input table's schema."""
    reader = spark.readStream.schema(input_table.schema).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(directory).select(*input_table.schema.names)


def replay_as_stream(
    spark: SparkSession, data_dir: str, input_table: Input, state_dir: str
) -> DataFrame:
    """Replay an input table as a stream of several micro-batches.

    A directory is streamed in place, so a later run picks up newly added files. A single file cannot
    be used as a streaming source, so its rows are hash-partitioned by export into the state directory,
    and a later run appends only the rows added since.
    """
    path = input_path(data_dir, input_table)
    replay_dir = f"{state_dir}/arrivals/{input_table.name}"
    df = read_input(spark, data_dir, input_table)
    if files.is_directory(spark, path) and not files.exists(spark, replay_dir):
        return read_parquet_stream(
            spark, path, input_table, ceil(len(df.inputFiles()) / _REPLAY_BATCHES)
        )

    if files.exists(spark, replay_dir):
        df = df.exceptAll(
            spark.read.schema(df.schema).parquet(replay_dir).select(*df.columns)
        )
    file_column = "source_file" if "source_file" in df.columns else "file_path"
    partitioned_df = df.withColumn(
        "delivery", F.pmod(F.hash(file_column), F.lit(_REPLAY_BATCHES))
    )
    partitioned_df.write.mode("append").partitionBy("delivery").parquet(replay_dir)
    file_count = len(spark.read.schema(df.schema).parquet(replay_dir).inputFiles())
    return read_parquet_stream(
        spark, replay_dir, input_table, ceil(file_count / _REPLAY_BATCHES)
    )


def process_available_batches(
    stream: DataFrame,
    state_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> None:
    """Call ``process_batch`` on each available batch. It must be idempotent, as a restart may replay the last one."""

    def process_with_cleanup(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch.sparkSession):
            process_batch(batch, batch_id)

    writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{state_dir}/progress"
    )
    with _stream_defaults(stream.sparkSession):
        query = (
            writer.foreachBatch(process_with_cleanup).trigger(availableNow=True).start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, so that a query can copy them on startup."""
    # Unlike batch shuffles, state cannot be repartitioned at run time, so size it to the cluster.
    defaults = _ROCKSDB_STATE_CONFIG | {
        "spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism
    }
    with _QUERY_START_LOCK:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, defaults[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
