"""Streaming tests, including recovery from a failure after a batch is written but before it is checkpointed."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from queuelight.definitions import sql_definition
from queuelight.jobs import JOBS
from queuelight.sources.schemas import CONTACTS
from queuelight.streaming.contacts import (
    run_caller_sessions_stream,
    stream_latest_contacts,
)
from queuelight.streaming.running import read_parquet_stream
from tests.support import (
    assert_matches_reference_sql,
    configured,
    exported,
    make_input_table,
    rows_of,
    get_sample_dir,
)


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with configured(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


@pytest.mark.parametrize(
    "name",
    [name for name in JOBS if name.startswith("stream_") and sql_definition(name)],
)
def test_batch_replay_is_idempotent(spark, tmp_path, monkeypatch, name):
    processed_batch_ids = []
    original_foreach_batch = DataStreamWriter.foreachBatch

    def foreach_batch_failing_once(writer, process_batch):
        def process_then_fail_once(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            processed_batch_ids.append(batch_id)
            if processed_batch_ids == [0, 1]:
                raise OSError("lost")

        return original_foreach_batch(writer, process_then_fail_once)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_failing_once)
    data_dir = get_sample_dir("sf0.001")
    with pytest.raises(StreamingQueryException, match="lost"):
        JOBS[name](spark, data_dir, str(tmp_path))
    assert_matches_reference_sql(
        JOBS[name](spark, data_dir, str(tmp_path)), name, data_dir
    )
    assert processed_batch_ids == [0, 1, 1, 2]


@pytest.mark.parametrize("layout", ["folder", "file"])
def test_stream_ingests_new_rows_as_single_file_source_grows(spark, tmp_path, layout):
    path, all_rows = tmp_path / "contacts.parquet", []

    def ingest_contacts(day, **queues):
        rows = [
            {
                "id_de_contacto": contact_id,
                "cola": q,
                "file_date": datetime(2024, 1, day),
            }
            for contact_id, q in queues.items()
        ]
        all_rows.extend(rows)
        if layout == "file":
            pq.write_table(make_input_table(CONTACTS, all_rows), path)
        else:
            exported(spark, CONTACTS, rows).coalesce(1).write.mode("append").parquet(
                str(path)
            )
        return rows_of(
            stream_latest_contacts(spark, str(tmp_path), f"{tmp_path}/state"),
            "contact_id",
        )

    assert ingest_contacts(20, withdrawn=None, kept="q") == [("kept",)]
    assert ingest_contacts(1, withdrawn="q", new="q") == [("kept",), ("new",)]


def test_late_arriving_call_merges_two_sessions(spark, tmp_path):
    def ingest_calls(*start_times):
        rows = [
            {
                "id_de_contacto": start,
                "numero_de_telefono_del_cliente": "1",
                "marca_de_tiempo_de_inicio": start,
            }
            for start in start_times
        ]
        exported(spark, CONTACTS, rows).write.mode("append").parquet(
            str(tmp_path / "in")
        )
        sessions_df = run_caller_sessions_stream(
            read_parquet_stream(spark, str(tmp_path / "in"), CONTACTS),
            str(tmp_path / "state"),
        )
        return [
            (f"{start:%H:%M}", f"{end:%H:%M}", count)
            for _, start, end, count in rows_of(sessions_df)
        ]

    initial_sessions = [
        ("23:30", "23:30", 1),
        ("00:30", "00:30", 1),
        ("01:01", "01:01", 1),
    ]
    assert (
        ingest_calls("7/1/2024 23:30", "8/1/2024 0:30", "8/1/2024 1:01")
        == initial_sessions
    )
    assert ingest_calls("8/1/2024 0:00", "8/1/2024 0:30") == [
        ("23:30", "00:30", 3),
        initial_sessions[2],
    ]
