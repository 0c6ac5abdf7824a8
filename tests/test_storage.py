"""Tests for reading inputs, publishing tables and persisting them across runs."""

import csv
import random
import re
import threading
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from queuelight import files, workspace
from queuelight.plans.warehouse import Warehouse
from queuelight.sinks.publishing import (
    Publisher,
    UnfinishedTableError,
    is_published,
    read_published,
)
from queuelight.sinks.stored import AppendedTable, DailyTable, KeyedTable
from queuelight.sources import footers, schemas
from queuelight.sources.inputs import MissingColumnsError, read_input
from tests.support import (
    assert_same_rows,
    configured,
    make_df,
    make_input_table,
    get_physical_plan,
    rows_of,
    corrupt_parquet_data,
    write_inputs,
)

JANUARY = date(2024, 1, 3)
MARCH = date(2024, 3, 6)
MAY = date(2024, 5, 8)


def with_failing_column(df):
    return df.withColumn(
        df.columns[-1], F.raise_error("lost").cast(df.schema[-1].dataType)
    )


def test_read_input_allows_missing_optional_columns_but_not_required_ones(
    spark, tmp_path
):
    table = make_input_table(
        schemas.CONTACTS, [{"cola": "q", "numero_de_esperas": "1"}]
    )
    pq.write_table(
        table.drop_columns("numero_de_esperas"), tmp_path / "contacts.parquet"
    )
    assert rows_of(
        read_input(spark, tmp_path, schemas.CONTACTS), "cola", "numero_de_esperas"
    ) == [("q", None)]
    pq.write_table(
        table.drop_columns(["cola", "row_no"]), tmp_path / "contacts.parquet"
    )
    with pytest.raises(MissingColumnsError, match="cola, row_no"):
        read_input(spark, tmp_path, schemas.CONTACTS)


def test_new_measure_columns_propagate_to_interval_tables(spark, tmp_path):
    warehouse = Warehouse(spark, write_inputs(tmp_path))
    for schema, row in (
        (schemas.AGENT_INTERVALS, {}),
        (schemas.QUEUE_INTERVALS, {"channel": "Voice", "queue": "q"}),
    ):
        pq.write_table(
            make_input_table(schema, [row]).append_column("new_v1.2", pa.array([4.0])),
            tmp_path / f"{schema.name}.parquet",
        )
    assert rows_of(warehouse.agent_state_facts, "state", "seconds") == [
        ("new v1.2", 4.0)
    ]
    assert rows_of(warehouse.queue_facts, "channel", "`new_v1.2`") == [("Voz", 4.0)]


def test_stage_writes_to_configured_checkpoint_dir(spark, tmp_path):
    with configured(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}):
        with configured(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            staged_df = workspace.stage(spark.range(3))
    assert all(str(tmp_path) in path for path in staged_df.inputFiles())


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    outer_df = workspace.stage(spark.range(3))
    with workspace.scratch_scope(spark):
        (scoped_file,) = workspace.stage(spark.range(3, numPartitions=1)).inputFiles()
        assert files.exists(spark, scoped_file)
    assert not files.exists(spark, scoped_file)
    assert outer_df.count() == 3


def test_run_staged_keeps_result_and_deletes_intermediate_files(spark):
    original_conf = spark.conf.getAll
    intermediate_files = []

    def compute():
        staged_df = workspace.stage(spark.range(3))
        intermediate_files.extend(staged_df.inputFiles())
        return staged_df.distinct()

    assert workspace.run_staged(spark, compute).count() == 3
    assert intermediate_files and not any(
        files.exists(spark, path) for path in intermediate_files
    )
    assert {
        value
        for key, value in spark.conf.getAll.items()
        if original_conf.get(key) != value
    } <= {"false"}


def test_cluster_without_checkpoint_dir_raises():
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(session)


def test_published_csv_round_trips_arbitrary_text(spark, tmp_path):
    rng = random.Random(9)
    # Build synthetic text from tokens that commonly break CSV parsers.
    tokens = [
        '"',
        '""',
        ",",
        "\\",
        "\n",
        "\r\n",
        "\r",
        " ",
        "\t",
        "#",
        "ñ",
        "🙂",
        "a",
        "null",
        "\x00",
    ]
    texts = [
        None,
        *("".join(rng.choices(tokens, k=rng.randrange(1, 6))) for _ in range(1500)),
        "x\n" * 100_000,
    ]
    rows = [
        (a, Decimal("-1.50"), datetime(2024, 3, 10, 2, 30, 0, 7), b)
        for a, b in zip(texts, reversed(texts), strict=True)
    ]
    df = make_df(
        spark, "a string, amount decimal(18,2), at timestamp_ntz, b string", rows
    ).repartition(3)
    publisher = Publisher(spark, [tmp_path / "global", tmp_path / "local"])
    for _ in range(2):
        publisher.publish("notes", df)

    csv.field_size_limit(1 << 20)
    for path in publisher.paths("notes"):
        assert_same_rows(read_published(spark, path).collect(), rows)
        stdlib_csv_rows = []
        for part in Path(path).glob("part-*"):
            with part.open(encoding="utf-8", newline="") as stream:
                stdlib_csv_rows += [
                    (row["a"] or None, row["b"] or None)
                    for row in csv.DictReader(stream)
                ]
        assert_same_rows(stdlib_csv_rows, [(row[0], row[3]) for row in rows])


def test_failed_publish_preserves_previous_version_and_hides_partial_output(
    spark, tmp_path, monkeypatch
):
    publisher = Publisher(spark, [tmp_path])
    df = spark.range(3)
    publisher.publish("t", df)
    with pytest.raises(Exception, match="lost"):
        publisher.publish("t", with_failing_column(df))
    assert publisher.read("t").count() == 3

    monkeypatch.setattr(
        publisher,
        "write",
        lambda output_df, path: Publisher.write(
            publisher, with_failing_column(output_df), path
        ),
    )
    for name in ("t", "new"):
        with pytest.raises(Exception, match="lost"):
            publisher.publish(name, spark.range(5))
    assert rows_of(publisher.read("t")) == [(0,), (1,), (2,)]
    with pytest.raises(UnfinishedTableError):
        publisher.read("new")


def test_tables_are_written_concurrently_and_commits_stop_at_first_failure(
    spark, tmp_path, monkeypatch
):
    publisher = Publisher(spark, [tmp_path])
    names = ("first", "failing", "later", "new")
    publisher.deliver(*(publisher.prepare(name, spark.range(1)) for name in names[:-1]))
    write_barrier = threading.Barrier(len(names), timeout=120)

    def write(df, path):
        Publisher.write(publisher, df, path)
        write_barrier.wait()
        if path.endswith("failing"):
            raise OSError("disk full")

    monkeypatch.setattr(publisher, "write", write)
    with pytest.raises(OSError, match="disk full"):
        publisher.deliver(*(publisher.prepare(name, spark.range(2)) for name in names))
    assert [is_published(spark, f"{tmp_path}/{name}") for name in names] == [
        True,
        True,
        True,
        False,
    ]
    assert [publisher.read(name).count() for name in names[:-1]] == [2, 1, 1]


def test_publish_overwrites_corrupt_table(spark, tmp_path):
    publisher = Publisher(spark, [tmp_path])
    publisher.publish("t", spark.range(3))
    # Deliberately corrupt the table with a malformed part file.
    (tmp_path / "t/part-stray.csv").write_text("id\nnot a number\n")
    publisher.publish("t", spark.range(1))
    assert rows_of(publisher.read("t")) == [(0,)]


class SimulatedCrash(BaseException):
    """Simulate process termination by bypassing the library's exception handlers."""


class CrashingPublisher(Publisher):
    def write(self, df, path):
        super().write(df.limit(1), path)
        raise SimulatedCrash


def test_readers_and_next_run_recover_last_good_version_after_crash(spark, tmp_path):
    destinations = [tmp_path / "global", tmp_path / "local"]
    valid_df = spark.range(40, 0, -1, 4).withColumn("note", F.lit(""))
    Publisher(spark, destinations).publish("t", valid_df, ordered=True)
    for _ in range(2):
        with pytest.raises(SimulatedCrash):
            CrashingPublisher(spark, destinations).publish("t", spark.range(7))

    restarted_publisher = Publisher(spark, destinations)
    for path in restarted_publisher.paths("t"):
        assert not is_published(spark, path)
        assert rows_of(read_published(spark, path)) == [(n, None) for n in range(1, 41)]
    with pytest.raises(Exception, match="lost"):
        restarted_publisher.publish("t", with_failing_column(valid_df))
    for path in restarted_publisher.paths("t"):
        lines = [
            line
            for part in sorted(Path(path).glob("part-*"))
            for line in part.read_text().splitlines()[1:]
        ]
        assert is_published(spark, path) and [
            int(line.partition(",")[0]) for line in lines
        ] == list(range(40, 0, -1))


def test_publish_shares_one_backup_across_destinations_without_parsing_old_files(
    spark, tmp_path
):
    publisher = Publisher(spark, [tmp_path / "global", tmp_path / "local"])
    for row_count in range(1, 5):
        publisher.publish("t", spark.range(row_count))
        for path in publisher.paths("t"):
            # Deliberately corrupt the table with a malformed part file.
            Path(path, "part-stray.csv").write_text("id\nnot a number\n")
    assert [
        path.relative_to(tmp_path).parts[0]
        for path in tmp_path.glob("*/_backups/t/copies/*")
    ] == ["global"] * 4
    assert sorted(
        spark.read.parquet(backup).count() for backup in publisher.superseded("t")
    ) == [1, 2, 3]
    assert publisher.read_for_summary("t").count() == 4


def test_summary_uses_published_files_and_recovery_fails_without_backup(
    spark, tmp_path, monkeypatch
):
    destinations = [tmp_path / "global", tmp_path / "local"]
    original_exists = files.exists
    Publisher(spark, destinations).publish("t", spark.range(1))
    monkeypatch.setattr(
        files,
        "exists",
        lambda session, path: "/global/" not in path and original_exists(session, path),
    )
    local_publisher = CrashingPublisher(spark, destinations[1:])
    assert local_publisher.read_for_summary("t").count() == 1
    with pytest.raises(SimulatedCrash):
        local_publisher.publish("t", spark.range(4))
    with pytest.raises(UnfinishedTableError):
        local_publisher.read("t")


@pytest.mark.parametrize(
    "days", [[None, None, MARCH, JANUARY], [None], [date.min, None], []]
)
def test_counts_and_latest_dates_use_only_parquet_footers(spark, tmp_path, days):
    publisher = Publisher(spark, [tmp_path])
    with configured(spark, {"spark.sql.files.maxRecordsPerFile": 1}):
        publisher.publish("t", make_df(spark, "n int, day date", enumerate(days)))
    for part in tmp_path.glob("_backups/t/copies/*/*.parquet"):
        corrupt_parquet_data(part)
    summary_df = publisher.read_for_summary("t").agg(
        F.count("*"), F.count("day"), footers.latest("day")
    )
    non_null_days = [day for day in days if day]
    assert rows_of(summary_df) == [
        (len(days), len(non_null_days), max(non_null_days, default=None))
    ]
    assert not days or "PushedAggregation: [COUNT(*)" in get_physical_plan(summary_df)


def test_read_bytes_returns_whole_file_or_raises_above_size_limit(spark, tmp_path):
    (tmp_path / "model").write_bytes(b"12345")
    assert files.read_bytes(spark, f"{tmp_path}/model", most=5) == b"12345"
    with pytest.raises(ValueError, match="more than 4 bytes"):
        files.read_bytes(spark, f"{tmp_path}/model", most=4)


@pytest.fixture
def batch(spark):
    return lambda *rows: make_df(spark, "id string, day date, version int", rows)


@pytest.fixture
def table(spark, tmp_path, batch) -> KeyedTable:
    keyed_table = KeyedTable(
        spark,
        str(tmp_path),
        batch().schema,
        ["id"],
        "day",
        [F.desc("version")],
        F.col("version") < 9,
    )
    assert keyed_table.read().isEmpty()
    keyed_table.upsert(
        batch(("a", JANUARY, 1), ("b", MARCH, 5), (None, None, 1)), note={"batch": 1}
    )
    return keyed_table


def test_upsert_keeps_top_ranked_row_per_key_and_applies_deletes(table, batch):
    table.upsert(batch(("a", MAY, 1), (None, None, 0)), note={"batch": 2})
    assert rows_of(table.read()) == [(None, None, 1), ("a", MAY, 1), ("b", MARCH, 5)]
    assert table.last_note() == {"batch": 2}
    table.upsert(batch(("b", MARCH, 9)))
    assert rows_of(table.read(), "id") == [(None,), ("a",)]


def test_small_scattered_upserts_avoid_full_rewrite_and_leave_no_stale_files(
    table, batch, tmp_path
):
    expected = {str(n): (str(n), JANUARY + timedelta(n), 1) for n in range(400)}
    expected |= {row[0]: row for row in rows_of(table.read())}
    table.upsert(batch(*expected.values()))
    base_files = set(table.read().inputFiles())
    for batch_id in range(10):
        changes = {
            str(n): (str(n), MAY + timedelta(batch_id), 1)
            for n in range(batch_id % 3, 400, 90)
        }
        table.upsert(batch(*changes.values()))
        expected |= changes
    assert_same_rows(table.read().collect(), expected.values())
    assert base_files <= set(table.read().inputFiles())
    assert (
        sum(
            pq.read_metadata(part).num_rows
            for part in tmp_path.glob("data/*/*.parquet")
        )
        <= len(expected) + 50
    )
    assert table.superseded() == [] and len(list(tmp_path.glob("data/*"))) <= 8


def test_exceeding_batch_limit_triggers_compaction_regardless_of_size(
    table, batch, tmp_path
):
    expected = rows_of(table.read())
    for batch_id, row_count in enumerate([200, 50, *[1] * 7]):
        rows = [(f"{batch_id}-{n}", MAY, 1) for n in range(row_count)]
        table.upsert(batch(*rows))
        expected += rows
    assert_same_rows(table.read().collect(), expected)
    assert len(list(tmp_path.glob("data/*"))) == 2


def test_upsert_failure_before_commit_leaves_table_unchanged(table, batch, monkeypatch):
    original_rows = rows_of(table.read())

    def fail_commit(*_):
        raise OSError("lost")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost"):
        patch.setattr(files, "create_json", fail_commit)
        table.upsert(batch(("a", MAY, 2)))
    assert rows_of(table.read()) == original_rows
    table.upsert(batch(("a", MAY, 2)))
    assert rows_of(table.read()) == [original_rows[0], ("a", MAY, 2), original_rows[2]]


def test_append_is_idempotent_and_atomic(spark, tmp_path):
    log = AppendedTable(spark, str(tmp_path), spark.range(0).schema)
    for batch_id in (0, 1, 1):
        log.append(spark.range(batch_id, batch_id + 1), batch_id)
    with pytest.raises(Exception, match="lost"):
        log.append(with_failing_column(spark.range(1)), 2)
    assert (rows_of(log.read()), rows_of(log.read_last())) == ([(0,), (1,)], [(1,)])


def test_replace_overwrites_or_clears_only_requested_date_partitions(
    spark, batch, tmp_path
):
    table = DailyTable(spark, str(tmp_path), "day")
    assert table.read(schema=batch().schema).isEmpty()
    table.replace(
        [JANUARY, MARCH, date.min, None],
        batch(*(("a", day, 1) for day in (JANUARY, MARCH, date.min, None))),
    )
    january_files = table.read([JANUARY]).inputFiles()

    table.replace(
        [MARCH, MAY, None],
        batch(("b", MAY, 2), ("b", None, 2), ("not asked for", JANUARY, 2)),
        {"run": 2},
    )
    assert rows_of(table.read()) == [
        ("a", date.min, 1),
        ("a", JANUARY, 1),
        ("b", None, 2),
        ("b", MAY, 2),
    ]
    assert table.read([JANUARY, MARCH]).inputFiles() == january_files
    assert re.search(
        r"PartitionFilters: \[[^]]*2024-05-08",
        get_physical_plan(table.read().filter(F.col("day") == MAY)),
    )
    assert len(table.superseded()) == 2 and rows_of(table.notes("run int")) == [
        (None,),
        (2,),
    ]

    with pytest.raises(Exception, match="lost"):
        table.replace([MAY], with_failing_column(batch(("c", MAY, 3))), {"run": 3})
    assert table.last_note() == {"run": 2} and rows_of(table.read([MAY])) == [
        ("b", MAY, 2)
    ]


def test_small_date_partitions_are_written_in_parallel_with_one_file_each(
    spark, tmp_path
):
    days = [JANUARY + timedelta(n) for n in range(12)]
    table = DailyTable(spark, str(tmp_path), "day")
    table.replace(
        days,
        spark.range(120).withColumn(
            "day", F.date_add(F.lit(JANUARY), F.expr("int(id % 12)"))
        ),
    )
    task_ids = [re.search(r"part-(\d+)", path)[1] for path in table.read().inputFiles()]
    assert len(task_ids) == len(days) and len(set(task_ids)) >= min(
        2, spark.sparkContext.defaultParallelism
    )
    assert table.read().count() == 120


def test_large_date_partition_is_split_into_multiple_files(spark, tmp_path):
    table = DailyTable(spark, str(tmp_path), "day")
    row_count = 3_000_000
    with configured(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "2m"}):
        table.replace(
            [MAY], spark.range(row_count, numPartitions=8).withColumn("day", F.lit(MAY))
        )
    assert len(table.read().inputFiles()) > 2 and table.read().count() == row_count
