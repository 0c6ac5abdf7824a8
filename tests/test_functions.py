"""Test column expressions against hand-calculated values and Python and NumPy reference results."""

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from queuelight.functions import labels, numbers, queueing, text, times
from queuelight.functions.workdays import WorkCalendar
from tests.support import make_df


def evaluate(spark, function, values, data_type="string"):
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return [result for (result,) in df.select(function(F.col("value"))).collect()]


EXAMPLES = {
    text.trim: {" a b\t": "a b", "\xa0\u3000x\r\n": "x", " ": "", None: None},
    text.fold: {
        "Ñandú çà": "Nandu ca",
        "a\u0301\u0308": "a",
        "ßæÆøØ\xa0ǽ": "ssaeAEoO ae",
        "й ł … и\u0306": "й ł … и\u0306",
    },
    text.tidy: {
        " uno_dos y/o 3er ": "Uno_Dos Y/O 3Er",
        "CAFÉ D'ÁVILA": "Cafe D'Avila",
        "": "",
        None: None,
    },
    text.column_name: {
        " Marca de tiempo de DESCONEXIÓN ": "marca_de_tiempo_de_desconexion"
    },
    text.is_present: {"x": True, "--": True, " - ": False, "\xa0": False, None: False},
    numbers.number: {
        " +3.70 ": 3.7,
        "1e3": None,
        "NaN": None,
        ".5": None,
        "5.": None,
        "1" * 16: None,
        "٣": None,
    },
    numbers.whole_number: {
        "3.7": 3,
        "-3.7": -3,
        "-0.9": 0,
        "9" * 15 + ".999999": 10**15 - 1,
        "x": None,
    },
    numbers.money: {
        "$ 1.234,50": Decimal("1234.5"),
        "-$1.000": Decimal(-1000),
        "$ -": None,
        "1,2,3": None,
    },
    times.day_first_date: {
        "3/4/2024": date(2024, 4, 3),
        " 29/02/2024": date(2024, 2, 29),
        "29/02/2023": None,
        "3/4/24": None,
    },
    times.day_first_time: {
        "10/3/2024 2:30": datetime(2024, 3, 10, 2, 30),
        "05/01/2024 08:03:00": None,
        "05/01/2024 24:00": None,
        "05/01/2024": None,
    },
    times.wall_time: {
        "2024-01-05T08:00:00.000-05:00": datetime(2024, 1, 5, 8),
        "2024-01-05 08:00Z": datetime(2024, 1, 5, 8),
        "2024-01-05": datetime(2024, 1, 5),
        "2024-01-05Z": None,
        "2024-1-5": None,
        "2024-01-05T08:00:00.1234567": None,
    },
    times.mixed_time: {
        "2024-01-05T22:00-05:30": datetime(2024, 1, 6, 3, 30),
        "2024-01-05T00:10:00.5+00:30": datetime(2024, 1, 4, 23, 40, 0, 500_000),
        "2024-01-05T00:10-00:30": datetime(2024, 1, 5, 0, 40),
        "1/2/2024": datetime(2024, 1, 2),
        "13/2/2024 7:05:09": datetime(2024, 2, 13, 7, 5, 9),
        "2/30/2024": None,
        "0000-01-01T00:00:00Z": None,
        "\xa02024-01-05T08:00:00Z\n": datetime(2024, 1, 5, 8),
        "soon-05:00": None,
    },
    times.date_in_name: {
        "tree_01_02_2024 b_05_05_2025.xlsx": date(2024, 2, 1),
        "t_31_02_2024": None,
        "draft": None,
    },
}


@pytest.mark.parametrize("function", EXAMPLES, ids=lambda function: function.__name__)
def test_functions_return_expected_values(spark, function):
    assert evaluate(spark, function, EXAMPLES[function]) == list(
        EXAMPLES[function].values()
    )


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.text("abzAZñÉß _/-'3\t…", max_size=12), min_size=40, max_size=60))
def test_title_case_matches_python(spark, values):
    assert evaluate(spark, text.title_case, values) == [
        value.title() for value in values
    ]


def test_round_to_cents_rounds_half_to_even(spark):
    values = ["0.005", "0.015", "-2.665", "0.0050001"]
    result = evaluate(
        spark, lambda value: numbers.round_to_cents(numbers.exact_number(value)), values
    )
    assert result == [
        Decimal("0.00"),
        Decimal("0.02"),
        Decimal("-2.66"),
        Decimal("0.01"),
    ]


@pytest.mark.parametrize(
    "holidays",
    [[], [date(2024, 1, 1), date(2024, 1, 8), date(2024, 1, 8), date(2024, 1, 20)]],
)
def test_business_days_match_numpy(spark, holidays):
    rng = random.Random(1)
    days = [date(2024, 1, 1) + timedelta(n) for n in range(-10, 30)] + [
        date(1969, 12, 27),
        date(2031, 6, 1),
    ]
    pairs = [(rng.choice(days), rng.choice(days)) for _ in range(800)]
    business_days = WorkCalendar(holidays).business_days(F.col("a"), F.col("b"))
    result = (
        make_df(spark, "a date, b date", [*pairs, (None, days[0])])
        .select(business_days)
        .collect()
    )
    expected = [
        max(0, np.busday_count(a + timedelta(1), b + timedelta(1), holidays=holidays))
        for a, b in pairs
    ]
    assert [n for (n,) in result] == [*expected, None]


def test_hours_between_matches_numpy_across_dst_transition(spark):
    start = F.expr("TIMESTAMP_NTZ '2024-03-09 23:00:00'")
    hours_df = spark.range(-100, 90_000).select(
        times.hours_between(start, start + times.seconds(1) * F.col("id"))
    )
    assert np.array_equal(
        hours_df.toArrow().column(0).to_numpy(),
        np.round(np.arange(-100, 90_000) / 3600, 2),
    )


def test_time_parts_ignore_session_time_zone_dst_gap(spark):
    dst_gap_times = [datetime(2024, 3, 10, 2, 59, 1, 5)]
    assert evaluate(spark, times.time_of_day, dst_gap_times, "timestamp_ntz") == [
        "02:59:01"
    ]
    assert evaluate(spark, times.half_hour_of, dst_gap_times, "timestamp_ntz") == [
        datetime(2024, 3, 10, 2, 30)
    ]


def test_null_passes_deny_list_and_gets_default_label(spark):
    values = [1, 2, 9, None]
    assert evaluate(spark, lambda value: ~labels.is_in(value, [1]), values, "int") == [
        False,
        True,
        True,
        True,
    ]
    assert evaluate(
        spark, lambda value: labels.bucket(value, {1: "a", 3: "b"}, "c"), values, "int"
    ) == list("abcc")
    assert evaluate(
        spark, lambda value: labels.recode(value, {2: 20}, value), values, "int"
    ) == [1, 20, 9, None]


def test_agents_needed_matches_full_erlang_recurrence(spark):
    def compute_expected_staffing(traffic):
        blocking_prob, agents = 1.0, 0
        while True:
            agents += 1
            blocking_prob = traffic * blocking_prob / (agents + traffic * blocking_prob)
            if agents > traffic:
                wait_prob = (
                    agents * blocking_prob / (agents - traffic * (1 - blocking_prob))
                )
                if (
                    service_level := 1
                    - wait_prob * math.exp(-(agents - traffic) * 20 / 3000)
                ) >= 0.8:
                    return agents, pytest.approx(service_level, rel=1e-9)

    loads = [1e-6, 0.4, 1.0, 7.0, 171.3, 5000.0, 400_000.5]
    result = evaluate(
        spark,
        lambda load: queueing.agents_needed(load, F.lit(3000.0), F.lit(20), 0.8),
        loads,
        "double",
    )
    assert [(row.agents, row.service_level) for row in result] == [
        compute_expected_staffing(load) for load in loads
    ]
