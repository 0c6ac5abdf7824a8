"""Erlang C queueing model for agent staffing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Search radius, in standard deviations of the traffic. Probabilities beyond it are negligible in double precision.
_REACH = 10


def agents_needed(
    traffic: Column, talk_seconds: Column, threshold_seconds: Column, target: float
) -> Column:
    """Return a struct with the minimum ``agents`` needed to meet the target and the resulting ``service_level``.

    ``traffic`` is in erlangs and must be positive. The inverse Erlang B recurrence avoids factorial
    overflow and converges regardless of its initial value. It is therefore evaluated only for agent
    counts close to the traffic, which takes O(sqrt(traffic)) iterations.
    """
    if not 0 < target < 1:
        raise ValueError("the target must lie between 0 and 1")

    def make_state(inverse_b: Column, agents: Column, level: Column) -> Column:
        return F.struct(
            inverse_b.alias("inverse_b"),
            agents.alias("agents"),
            level.alias("service_level"),
        )

    def add_agent(acc: Column, agents: Column) -> Column:
        inverse_b = 1 + agents / traffic * acc["inverse_b"]
        surplus = agents - traffic
        wait_prob = agents / (surplus * inverse_b + traffic)
        level = F.when(
            surplus > 0,
            1 - wait_prob * F.exp(-surplus * threshold_seconds / talk_seconds),
        ).otherwise(0.0)
        return F.when(acc["service_level"] >= target, acc).otherwise(
            make_state(inverse_b, agents, level)
        )

    search_radius = _REACH * (F.sqrt(traffic) + 2)
    agent_counts = F.sequence(
        F.greatest(F.floor(traffic - search_radius), F.lit(1)),
        F.ceil(traffic + search_radius),
    )
    return F.aggregate(
        agent_counts,
        make_state(F.lit(1.0), F.lit(0).cast("bigint"), F.lit(0.0)),
        add_agent,
    )
