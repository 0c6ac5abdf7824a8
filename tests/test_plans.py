"""Test the physical plan properties that the jobs rely on to scale."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from queuelight.operators.dedup import LINEAGE_COLUMNS, top_n_per_key
from queuelight.operators.joins import Bucketed, join_all_matches, lookup
from queuelight.operators.skew import MAX_GROUP_ROWS_KEY
from queuelight.operators.windows import with_window_measures, position
from queuelight.plans.warehouse import Warehouse
from queuelight.tables import contacts as contact_rules
from queuelight.workspace import stage_bucketed
from tests.support import (
    assert_same_rows,
    configured,
    get_physical_plan,
    get_sample_dir,
)

NO_AQE_OR_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.enabled": False,
}


def find_bucketed_scans(node, is_shuffled=False):
    """For each bucketed scan in a physical plan, yield whether it is shuffled before its first join."""
    name = node.nodeName()
    if name.startswith("Scan parquet") and node.relation().bucketSpec().isDefined():
        yield is_shuffled
    for child in map(node.children().apply, range(node.children().size())):
        yield from find_bucketed_scans(
            child, "Exchange" in name or (is_shuffled and "Join" not in name)
        )


def count_shuffles_with_column(column: str, df) -> int:
    """Count the shuffles in a DataFrame's plan that include a column, either top-level or nested in a struct."""

    def count_in_subtree(node) -> int:
        shuffles_column = node.nodeName() == "Exchange" and re.search(
            rf"[<,]{column}:", node.schema().catalogString()
        )
        return bool(shuffles_column) + sum(
            count_in_subtree(node.children().apply(n))
            for n in range(node.children().size())
        )

    return count_in_subtree(df._jdf.queryExecution().executedPlan())


@pytest.fixture(scope="module")
def warehouse(spark) -> Warehouse:
    return Warehouse(spark, get_sample_dir("sf0.001"))


@pytest.mark.parametrize(
    "table",
    [
        "case_facts",
        "identified_contacts",
        "agent_state_facts",
        "queue_facts",
        "sales_case_facts",
        "sales",
    ],
)
def test_fact_tables_use_only_equi_joins_and_no_python_udfs(warehouse, table):
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop",
        get_physical_plan(getattr(warehouse, table)),
    )


def test_joins_respect_broadcast_threshold(spark):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert "Broadcast" not in get_physical_plan(
            Warehouse(spark, get_sample_dir("sf0.001")).case_facts
        )


def test_duplicates_are_dropped_before_shuffle_and_unused_columns_are_pruned(warehouse):
    plan = get_physical_plan(warehouse.contacts.select("contact_id", "queue"))
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange.*WindowGroupLimit[^\n]*Partial", plan, re.DOTALL)
    scanned_columns = re.findall(
        r"(\w+)#", re.search(r"FileScan parquet \[(.*?)]", plan)[1]
    )
    assert scanned_columns == [
        "id_de_contacto",
        "cola",
        "source_file",
        "file_date",
        "row_no",
    ]


@pytest.mark.parametrize("hot_key", ["7", None])
def test_aqe_splits_skewed_lookup_partition(spark, hot_key):
    key = F.when(F.col("id") % 3 == 0, F.lit(hot_key)).otherwise(
        F.col("id").cast("string")
    )
    df = spark.range(30_000, numPartitions=8).select(
        key.alias("key"), F.md5(F.col("id").cast("string"))
    )
    lookup_df = top_n_per_key(
        spark.range(1000).select(F.col("id").cast("string").alias("key"), "id"),
        ["key"],
        ["id"],
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }
    with configured(spark, skew_join_conf):
        joined_df = lookup(df, lookup_df, {"key": "key"}, ["id"])
        assert len(joined_df.collect()) == 30_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_oversized_window_group_is_split_across_partitions(spark):
    df = spark.range(24_000).withColumn("key", F.lit("hot"))
    with configured(
        spark,
        {
            MAX_GROUP_ROWS_KEY: 1000,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        },
    ):
        numbered_df = with_window_measures(df, ["key"], ["id"], place=position())
        partition_counts = (
            numbered_df.groupBy(F.spark_partition_id())
            .agg(F.count_if(F.col("place") == F.col("id") + 1))
            .collect()
        )
    assert sum(size for _, size in partition_counts) == 24_000
    assert max(size for _, size in partition_counts) < 12_000


def test_high_fanout_join_key_is_split_across_partitions_by_default(spark):
    sales_df, cases_df = (
        spark.range(n).selectExpr("id * 0 AS key", f"id AS n{n}") for n in (500, 49_000)
    )
    by_partition = join_all_matches(sales_df, cases_df, ["key"]).groupBy(
        F.spark_partition_id()
    )
    _, sizes, products = zip(
        *by_partition.agg(
            F.count("*"), F.sum(F.col("n500") * F.col("n49000"))
        ).collect(),
        strict=True,
    )
    assert (sum(sizes), sum(products)) == (
        500 * 49_000,
        sum(range(500)) * sum(range(49_000)),
    )
    assert max(sizes) < sum(sizes) / 3


def test_narrow_case_projection_shuffles_only_required_columns(warehouse):
    plan = (
        warehouse.current_cases.select("case_id", "level_1")
        ._jdf.queryExecution()
        .optimizedPlan()
    )
    while plan.nodeName() != "WindowGroupLimit" or "_digest" not in plan.simpleString(
        99
    ):
        plan = plan.children().head()
    assert set(plan.schema().fieldNames()) <= {
        "radicado",
        "producto",
        "subtipo",
        *LINEAGE_COLUMNS,
        "_digest",
    }


def test_joins_do_not_shuffle_shared_contacts(spark):
    with configured(spark, NO_AQE_OR_BROADCAST_CONF):
        shared = Warehouse(spark, get_sample_dir("sf0.001"), shared=["contacts"])
        surveys_df = lookup(
            shared.survey_sessions,
            shared.contacts_by_id,
            {"session_id": "contact_id"},
            ["agent"],
        )
        for df in (
            shared.case_facts,
            shared.sales_case_facts,
            shared.identified_contacts,
            surveys_df,
        ):
            assert list(
                find_bucketed_scans(df._jdf.queryExecution().executedPlan())
            ) == [False]
    assert len(shared.contacts.inputFiles()) <= int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    assert spark.catalog.listTables(pattern="queuelight*") == []


@pytest.mark.parametrize("hot_key", ["7", "unknown", " - ", None])
def test_hot_key_is_split_without_shuffling_bucketed_table(spark, hot_key):
    key = F.when(F.col("id") % 2 == 0, F.lit(hot_key)).otherwise(
        F.col("id").cast("string")
    )
    lineage = {
        "source_file": F.lit("f"),
        "file_date": F.lit(None).cast("timestamp_ntz"),
        "row_no": F.col("id"),
    }
    df = spark.range(8000).withColumns({"key": key} | lineage)
    lookup_df = (
        spark.range(1000)
        .selectExpr("if(id = 0, ' - ', string(id)) AS key", "id * 2 AS twice")
        .repartition("key")
    )
    with configured(spark, NO_AQE_OR_BROADCAST_CONF | {MAX_GROUP_ROWS_KEY: 500}):
        bucketed = Bucketed.serving(df, stage_bucketed(lookup_df, "key"), "key")
        joined_df = lookup(df, bucketed, {"key": "key"}, ["twice"]).withColumn(
            "task", F.spark_partition_id()
        )
        assert list(
            find_bucketed_scans(joined_df._jdf.queryExecution().executedPlan())
        ) == [False]
        actual = joined_df.collect()
    assert_same_rows(
        (row[:-1] for row in actual),
        lookup(df, lookup_df, {"key": "key"}, ["twice"]).collect(),
    )
    assert max(Counter(row.task for row in actual).values()) < 8000 / 5


def test_dedup_does_not_shuffle_unique_cases(spark):
    with configured(spark, {"spark.sql.adaptive.enabled": False}):
        assert (
            count_shuffles_with_column(
                "nombre_cliente",
                Warehouse(spark, get_sample_dir("sf0.001")).distinct_case_rows,
            )
            == 0
        )


def test_solution_lookup_does_not_shuffle_contacts(spark, monkeypatch):
    original_with_solution = contact_rules.with_solution
    shuffle_counts = []

    def with_solution_spy(rows, comments):
        shuffle_counts.append(
            count_shuffles_with_column(
                "routing_profile", result_df := original_with_solution(rows, comments)
            )
        )
        return result_df

    monkeypatch.setattr(contact_rules, "with_solution", with_solution_spy)
    with configured(spark, NO_AQE_OR_BROADCAST_CONF):
        assert (
            "solution"
            in Warehouse(spark, get_sample_dir("sf0.001")).contact_facts.columns
        )
    assert shuffle_counts == [0]


def test_case_facts_shuffle_contacts_and_comments_only_for_dedup(spark):
    with configured(spark, NO_AQE_OR_BROADCAST_CONF):
        node = (
            Warehouse(spark, get_sample_dir("sf0.001"))
            .case_facts._jdf.queryExecution()
            .executedPlan()
        )
    lookup_plans = []
    while node.children().size():
        if "Join" in node.nodeName():
            lookup_plans.append(node.right().toString())
        node = node.children().head()
    for column in ("comentario#", "id_de_contacto#"):
        assert [plan.count("Exchange") for plan in lookup_plans if column in plan] == [
            1
        ]
