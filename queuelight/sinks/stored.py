"""Parquet tables persisted between runs.

Keyed, daily and appended tables tolerate interrupted writes. Each supports a single writer at a time.
"""

import uuid
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from queuelight import files
from queuelight.functions.times import is_in_dates
from queuelight.operators.dedup import top_n_per_key
from queuelight.operators.joins import join_null_safe
from queuelight.workspace import create_empty_df

_MAX_LAYERS = 8
_SMALL_TABLE_BYTES = 16 << 20
# Spark's partition name for null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def replace_table(
    rows: DataFrame, base_dir: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Fully overwrite ``<base_dir>/<name>.parquet`` and read it back. The rest of ``base_dir`` is unaffected."""
    path = f"{base_dir}/{name}.parquet"
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    ).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _read_folders(
    spark: SparkSession, schema: StructType, paths: Sequence[str]
) -> DataFrame:
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_empty_df(spark, schema)
    )


def read_last_commit(spark: SparkSession, path: str) -> dict | None:
    commit_files = files.list_directory(spark, f"{path}/commits")
    return (
        files.read_json(spark, f"{path}/commits/{commit_files[-1]}")
        if commit_files
        else None
    )


def write_commit(spark: SparkSession, path: str, commit: dict) -> None:
    files.create_json(spark, f"{path}/commits/{commit['version']:010d}.json", commit)


class KeyedTable:
    """A merge-on-read table with one row per key, where upsert cost is proportional to batch size.

    An upsert writes its batch as a new layer without reading the table, then writes a commit file listing
    the layers. Until that file exists, readers see the complete previous version. The table is fully compacted
    once the delta layers have more rows than the base layer. If the layer limit is exceeded first, only the
    delta layers are compacted.

    Args:
        order: Sort order for deduplication. The first row per key is retained; ties go to the latest upsert.
        keep: Retention condition. A key is deleted if its top-ranked row does not satisfy it.
        sorted_by: The column that readers filter on. Data files are sorted by it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        sorted_by: str,
        order: Sequence[Column | str] = (),
        keep: Column | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self.sorted_by = sorted_by
        self.order = list(order)
        self.keep = F.lit(True) if keep is None else keep
        self._written: set[str] = set()

    def read(self) -> DataFrame:
        """Read the last committed version, which is valid until the next upsert. Only changed keys are deduplicated."""
        layers = self._current()["layers"]
        df = self._read(layers[:1])
        if layers[1:]:
            delta_df = self._read(layers[1:])
            changed_keys = delta_df.select(*self.key).distinct()
            unchanged_df, matched_df = (
                join_null_safe(df, changed_keys, self.key, how)
                for how in ("left_anti", "left_semi")
            )
            df = unchanged_df.union(self._winners(matched_df.union(delta_df)))
        return df.filter(self.keep).drop("_version")

    def last_note(self) -> dict:
        """Return the commit metadata of the latest upsert, or an empty dict for a new table."""
        return self._current()["note"]

    def upsert(self, batch: DataFrame, note: dict | None = None) -> None:
        """Merge a batch into the table. ``note`` is JSON metadata committed atomically with the rows."""
        last_commit = self._current()
        version = last_commit["version"] + 1
        versioned_df = batch.select(
            *self.schema.names, F.lit(version).cast("bigint").alias("_version")
        )
        base_layer, *delta_layers = layers = [
            *last_commit["layers"],
            self._write(versioned_df),
        ]
        if sum(layer["rows"] for layer in delta_layers) > base_layer["rows"]:
            layers = [self._write(self._read(layers), self.keep)]
        elif len(layers) > _MAX_LAYERS:
            layers = [base_layer, self._write(self._read(delta_layers))]

        write_commit(
            self.spark,
            self.path,
            {"version": version, "layers": layers, "note": note or {}},
        )
        for obsolete_folder in self._written - {layer["folder"] for layer in layers}:
            fs, hadoop_path = files.resolve_hadoop_path(
                self.spark, f"{self.path}/data/{obsolete_folder}"
            )
            fs.delete(hadoop_path, True)
            self._written.remove(obsolete_folder)

    def superseded(self) -> list[str]:
        """List unreferenced data directories from earlier runs, for a retention job. Each run cleans up its own."""
        in_use = {layer["folder"] for layer in self._current()["layers"]}
        data_folders = files.list_directory(self.spark, f"{self.path}/data")
        return [
            f"{self.path}/data/{folder}"
            for folder in data_folders
            if folder not in in_use
        ]

    def _winners(self, rows: DataFrame) -> DataFrame:
        return top_n_per_key(rows, self.key, [*self.order, F.desc("_version")])

    def _write(self, rows: DataFrame, keep: Column | str = "true") -> dict:
        """Deduplicate ``rows`` by key and write those that satisfy ``keep`` as a new layer."""
        folder = uuid.uuid4().hex
        self._winners(rows).filter(keep).sortWithinPartitions(
            self.sorted_by
        ).write.parquet(f"{self.path}/data/{folder}")
        self._written.add(folder)
        return {"folder": folder, "rows": self._read([{"folder": folder}]).count()}

    def _read(self, layers: Sequence[dict]) -> DataFrame:
        layer_paths = [f"{self.path}/data/{layer['folder']}" for layer in layers]
        return _read_folders(
            self.spark,
            StructType(list(self.schema)).add("_version", "long"),
            layer_paths,
        )

    def _current(self) -> dict:
        return read_last_commit(self.spark, self.path) or {
            "version": 0,
            "layers": [],
            "note": {},
        }


class DailyTable:
    """A table partitioned by the date column ``day``, updated by overwriting whole partitions.

    New partitions are written to a new directory, followed by a commit file that maps each partition to its location.
    Until that file exists, readers see the complete previous version. Other partitions are neither read nor written.
    """

    def __init__(self, spark: SparkSession, path: str, day: str):
        self.spark = spark
        self.path = path
        self.day = day

    def read(
        self,
        days: Collection[date | None] | None = None,
        schema: StructType | None = None,
    ) -> DataFrame:
        """Read the last committed version, optionally limited to ``days``. A new table requires ``schema``."""
        last_commit = self._current()
        if not (schema or last_commit["version"]):
            raise FileNotFoundError(f"{self.path} holds no table")
        schema = schema or StructType.fromJson(last_commit["schema"])
        partitions = last_commit["partitions"]
        selected = (
            partitions.keys()
            if days is None
            else partitions.keys() & map(self._partition, days)
        )
        if not selected:
            return create_empty_df(self.spark, schema)
        partition_paths = [
            f"{self.path}/data/{partitions[partition]}/{partition}"
            for partition in sorted(selected)
        ]
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/data")
        return reader.parquet(*partition_paths).select(*schema.names)

    def replace(
        self, days: Collection[date | None], rows: DataFrame, note: dict | None = None
    ) -> None:
        """Overwrite the partitions for ``days``, clearing any without ``rows``. ``note`` is committed with the data.

        Columns prefixed with an underscore are stored, but are only returned if the read schema includes them.
        """
        last_commit = self._current()
        folder = f"write=w{uuid.uuid4().hex}"
        replaced = set(map(self._partition, days))
        partitions = {
            name: location
            for name, location in last_commit["partitions"].items()
            if name not in replaced
        }
        if days:
            output_df = self._dealt_by_day(
                rows.filter(is_in_dates(self.day, days)), len(days)
            )
            output_df.write.partitionBy(self.day).parquet(f"{self.path}/data/{folder}")
            partitions |= dict.fromkeys(
                files.list_directory(self.spark, f"{self.path}/data/{folder}"), folder
            )
        public_schema = StructType(
            [field for field in rows.schema if not field.name.startswith("_")]
        )
        commit = {
            "version": last_commit["version"] + 1,
            "schema": public_schema.jsonValue(),
            "partitions": partitions,
        }
        write_commit(self.spark, self.path, commit | {"note": note or {}})

    def last_note(self) -> dict:
        """Return the commit metadata of the latest run, or an empty dict for a new table."""
        return self._current()["note"]

    def notes(self, schema: str) -> DataFrame:
        """Return the commit metadata of all runs, one row per run, with the given DDL schema."""
        commit_schema = StructType().add("note", StructType.fromDDL(schema))
        return (
            self.spark.read.schema(commit_schema)
            .json(f"{self.path}/commits")
            .select("note.*")
        )

    def superseded(self) -> list[str]:
        """List partition directories that were replaced or never committed, for a retention job."""
        in_use = self._current()["partitions"]
        return [
            f"{self.path}/data/{folder}/{partition}"
            for folder in files.list_directory(self.spark, f"{self.path}/data")
            for partition in files.list_directory(
                self.spark, f"{self.path}/data/{folder}"
            )
            if in_use.get(partition) != folder
        ]

    def _dealt_by_day(self, rows: DataFrame, num_days: int) -> DataFrame:
        """Repartition by day. Rebalancing writes one file for a small partition and splits a large one across tasks.

        It would also coalesce a small table into a single task, so small tables are repartitioned across the cores instead.
        """
        if (
            int(str(rows._jdf.queryExecution().analyzed().stats().sizeInBytes()))
            > _SMALL_TABLE_BYTES
        ):
            return rows.hint("rebalance", self.day)
        return rows.repartition(
            min(num_days, self.spark.sparkContext.defaultParallelism), self.day
        )

    def _partition(self, day: date | None) -> str:
        return f"{self.day}={day or _NULL_PARTITION}"

    def _current(self) -> dict:
        return read_last_commit(self.spark, self.path) or {
            "version": 0,
            "partitions": {},
            "note": {},
        }


class AppendedTable:
    """A table of batches appended in batch ID order. Writing the same batch ID again overwrites that batch."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def append(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch and read it back."""
        batch_dir = f"{self.path}/batch-{batch_id:010d}"
        rows.select(*self.schema.names).write.mode("overwrite").parquet(batch_dir)
        files.create_json(self.spark, f"{batch_dir}/_batch.json", {"batch": batch_id})
        return _read_folders(self.spark, self.schema, [batch_dir])

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, or only those with an ID less than ``before``."""
        batch_dirs = [
            batch_dir
            for batch_dir in self._finished()
            if before is None or int(batch_dir[-10:]) < before
        ]
        return _read_folders(self.spark, self.schema, batch_dirs)

    def read_last(self) -> DataFrame:
        """Read the latest committed batch, for tables where each batch is a full snapshot."""
        return _read_folders(self.spark, self.schema, self._finished()[-1:])

    def _finished(self) -> list[str]:
        """List committed batch directories. Batches are written sequentially, so only the last can be incomplete."""
        batch_dirs = [
            f"{self.path}/{name}"
            for name in files.list_directory(self.spark, self.path)
        ]
        return (
            batch_dirs
            if batch_dirs and files.exists(self.spark, f"{batch_dirs[-1]}/_batch.json")
            else batch_dirs[:-1]
        )
