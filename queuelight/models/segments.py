"""Agent segmentation by share of time spent in each state."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelight.functions.text import is_present
from queuelight.models.clustering import cluster
from queuelight.plans.warehouse import Warehouse
from queuelight.workspace import stage

SHARE_COLUMNS = {
    "contact_share": "agent_on_contact_time",
    "idle_share": "agent_idle_time",
    "back_office_share": "back_office_time",
    "training_share": "capacitacion_time",
    "break_share": "descanso_time",
}


def agent_time_segments(
    spark: SparkSession, data_dir: str, segments: int = 4
) -> DataFrame:
    """Cluster agents into segments by their share of time in each state."""
    return segment_agents(Warehouse(spark, data_dir).agent_intervals, segments)


def segment_agents(intervals: DataFrame, segments: int) -> DataFrame:
    """Return each agent's time shares, one-based ``segment`` and Euclidean ``distance`` to the segment centroid."""
    by_agent = intervals.filter(is_present("agent")).groupBy("agent")
    sums = by_agent.agg(
        *(
            F.sum(_valid_seconds_or_zero(F.col(state))).alias(name)
            for name, state in SHARE_COLUMNS.items()
        )
    )
    total = sum(map(F.col, SHARE_COLUMNS))
    shares = stage(
        sums.filter(total > 0).select(
            "agent", *((F.col(name) / total).alias(name) for name in SHARE_COLUMNS)
        )
    )

    clustered, _ = cluster(
        shares.withColumn("features", array_to_vector(F.array(*SHARE_COLUMNS))),
        segments,
    )
    assigned = clustered.withColumn("segment", F.col("cluster") + 1)
    # Safe to broadcast: there is only one row per segment.
    centroids = F.broadcast(
        assigned.groupBy("segment").agg(
            *(F.avg(name).alias(f"mean_{name}") for name in SHARE_COLUMNS)
        )
    )
    distance = F.sqrt(
        sum((F.col(name) - F.col(f"mean_{name}")) ** 2 for name in SHARE_COLUMNS)
    )
    return assigned.join(centroids, "segment").select(
        "agent", *SHARE_COLUMNS, "segment", distance.alias("distance")
    )


def _valid_seconds_or_zero(seconds: Column) -> Column:
    # Spark orders NaN above infinity, so the upper bound excludes both.
    return F.when((seconds > 0) & (seconds < float("inf")), seconds).otherwise(0.0)
