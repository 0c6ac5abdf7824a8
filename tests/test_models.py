"""Test models on held-out cases and approximate aggregates against exact results."""

from collections import defaultdict
from datetime import date, timedelta
from itertools import product

import numpy as np
import pandas as pd
import pytest

from queuelight.definitions import sql_definition
from queuelight.functions.workdays import WorkCalendar
from queuelight.models import drivers, forecast, propensity, segments
from queuelight.reports import customers, queues
from tests.support import assert_same_rows, make_df, rows_of, run_sql, get_sample_dir

BEFORE, CUT = date(2024, 2, 1), date(2024, 3, 1)


def query_reference_sql(name: str, data_dir: str, select_clause: str) -> list[tuple]:
    return run_sql(data_dir, f"FROM ({sql_definition(name)}) SELECT {select_clause}")[1]


@pytest.mark.parametrize(
    ("job", "label", "least_auc"),
    [
        (propensity.target_breach_model, "ans_verdict = 'No Cumple'", 0.72),
        (
            propensity.offer_acceptance_model,
            "CASE offer WHEN 'Si' THEN true WHEN 'No' THEN false END",
            0.70,
        ),
    ],
    ids=["breach", "acceptance"],
)
@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_propensity_model_meets_min_auc_and_beats_base_rate(
    spark, job, label, least_auc, size
):
    cases = query_reference_sql(
        "judged_current_cases",
        get_sample_dir(size),
        f"case_id, CAST({label} AS INT), start_date WHERE start_date IS NOT NULL",
    )
    base_rate = np.mean(
        [outcome for _, outcome, day in cases if day < CUT and outcome is not None]
    )
    predictions = job(spark, get_sample_dir(size)).collect()
    assert {row[:2] for row in predictions} == {
        row[:2] for row in cases if row[2] >= CUT
    }
    assert all(0 <= row[2] <= 1 for row in predictions)

    outcome, probability = np.array(
        [row[1:] for row in predictions if row[1] is not None]
    ).T
    ranks = pd.Series(probability).rank()
    positives = outcome.sum()
    assert (ranks[outcome == 1].mean() - (positives + 1) / 2) / (
        len(outcome) - positives
    ) >= least_auc
    assert np.mean((outcome - probability) ** 2) < np.mean((outcome - base_rate) ** 2)


def test_holdout_labels_do_not_leak_and_unseen_categories_are_scored(spark):
    def score_holdout(holdout_label):
        rows = [("old", BEFORE, n % 2, "xy"[n % 2]) for n in range(40)]
        rows += [(str(v), CUT, holdout_label, v) for v in (None, "new", "x", "y")]
        df = make_df(
            spark, "case_id string, start_date date, label int, trait string", rows
        )
        return dict(
            rows_of(
                propensity.score_later_cases(df, [["trait"]], CUT),
                "case_id",
                "probability",
            )
        )

    scores = score_holdout(0)
    assert scores["x"] < scores["new"] == scores["None"] < scores["y"]
    assert score_holdout(1) == pytest.approx(scores)


def test_forecast_beats_seasonal_naive_baseline(spark):
    forecast_pdf = forecast.contact_volume_forecast(
        spark, get_sample_dir("sf0.1")
    ).toPandas()
    counts = {
        (queue, day): n
        for queue, day, n in query_reference_sql(
            "latest_contacts",
            get_sample_dir("sf0.1"),
            "queue, start_date, count(*) GROUP BY ALL",
        )
    }
    for row in forecast_pdf.itertuples():
        lag_weeks = 1 if row.forecast_date < date(2024, 4, 3) else 2
        assert row.actual == counts.get((row.queue, row.forecast_date), 0)
        assert row.baseline == counts.get(
            (row.queue, row.forecast_date - timedelta(weeks=lag_weeks)), 0
        )
    assert set(forecast_pdf.groupby("queue").size()) == {14}
    assert (forecast_pdf.forecast >= 0).all()
    assert (forecast_pdf.forecast - forecast_pdf.actual).abs().sum() <= 0.9 * (
        forecast_pdf.baseline - forecast_pdf.actual
    ).abs().sum()


def test_forecast_repeats_stable_weekly_pattern_and_ignores_future_data(spark):
    days = [CUT + timedelta(n) for n in range(-28, 7)]
    rows = [("q", day, 1000 if day >= CUT else 10) for day in days if day.weekday() < 5]
    forecast_df = forecast.forecast_volume(
        make_df(spark, "queue string, work_date date, contacts long", rows),
        WorkCalendar(),
        CUT,
        7,
    )
    assert [value for _, _, value in rows_of(forecast_df)] == pytest.approx(
        [10, 0, 0, 10, 10, 10, 10]
    )


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_segments_explain_most_of_the_variance(spark, size):
    agents_pdf = segments.agent_time_segments(spark, get_sample_dir(size)).toPandas()
    shares = agents_pdf[list(segments.SHARE_COLUMNS)]
    assert np.allclose(shares.sum(axis=1), 1)
    assert set(agents_pdf.segment) == {1, 2, 3, 4}
    assert np.allclose(
        agents_pdf.distance,
        np.linalg.norm(
            shares - shares.groupby(agents_pdf.segment).transform("mean"), axis=1
        ),
    )
    assert (agents_pdf.distance**2).sum() <= 0.4 * (
        (shares - shares.mean()) ** 2
    ).to_numpy().sum()


def test_agents_with_equal_time_shares_get_same_segment(spark):
    rows = [
        ("a", 1.0, 1.0, float("nan"), -5.0, None),
        ("b", 9.0, 9.0, float("inf"), 0.0, 0.0),
        ("c", *[0.0] * 5),
        ("-", *[1.0] * 5),
    ]
    df = make_df(
        spark,
        "agent string, "
        + ", ".join(f"{state} double" for state in segments.SHARE_COLUMNS.values()),
        rows,
    )
    agents_df = segments.segment_agents(df, 4)
    assert rows_of(agents_df, "agent", "idle_share", "segment", "distance") == [
        ("a", 0.5, 1, 0),
        ("b", 0.5, 1, 0),
    ]


def test_approx_distinct_customers_are_within_five_percent(spark, rough_dir):
    select_clause = (
        "channel, start_date, customer_id WHERE customer_id NOT IN ('', '-')"
    )
    for data_dir in (rough_dir, get_sample_dir("sf0.1")):
        groups = defaultdict(list)
        for channel, day, customer_id in query_reference_sql(
            "clean_cases", data_dir, select_clause
        ):
            for period in (
                (("day", day), ("month", day.replace(day=1)), ("all", None))
                if day
                else ()
            ):
                groups[channel, *period].append(customer_id)
        estimates = {
            row[:3]: row
            for row in customers.approx_distinct_customers(spark, data_dir).collect()
        }
        assert estimates.keys() == groups.keys()
        for key, customer_ids in groups.items():
            assert estimates[key].case_rows == len(customer_ids)
            assert estimates[key].customers == pytest.approx(
                len(set(customer_ids)), rel=0.05, abs=2
            )


def test_approx_percentiles_are_within_one_percent_rank_error(spark, rough_dir):
    select_clause = "channel, queue, start_date, talk_seconds WHERE start_date IS NOT NULL AND talk_seconds >= 0"
    for data_dir in (rough_dir, get_sample_dir("sf0.1")):
        groups = defaultdict(list)
        for channel, queue, day, seconds in query_reference_sql(
            "latest_contacts", data_dir, select_clause
        ):
            groups[channel, queue, day.replace(day=1)].append(seconds)
        estimates = {
            row[:3]: row
            for row in queues.approx_duration_percentiles(spark, data_dir).collect()
        }
        assert estimates.keys() == groups.keys()
        for key, row in estimates.items():
            values = np.array(groups[key])
            size = len(groups[key])
            assert (row.contacts, row.max_seconds) == (size, values.max())
            for quantile, estimate in zip((0.5, 0.9, 0.99), row[-3:], strict=True):
                assert estimate in values
                assert (values < estimate).sum() <= (quantile + 0.01) * size + 1
                assert (values <= estimate).sum() >= (quantile - 0.01) * size - 1


def test_frequent_phone_is_found_regardless_of_row_order(spark):
    rare_rows = [(str(n),) for n in range(9_980)]
    frequent_rows = [("switchboard",)] * 20
    for rows in (frequent_rows + rare_rows, rare_rows + frequent_rows):
        assert rows_of(
            customers.find_frequent_phones(make_df(spark, "phone string", rows), 0.002)
        ) == [("switchboard", 20, 10_000)]


def test_satisfaction_drivers_match_ordinary_least_squares(spark, rough_dir):
    terms, observations = run_sql(
        rough_dir, sql_definition("satisfaction_observations")
    )
    design, outcome = np.hsplit(np.array(observations, float), [-1])
    coefficients, (rss,), *_ = np.linalg.lstsq(design, outcome)
    std_errors = np.sqrt(
        rss / (len(design) - 5) * np.linalg.inv(design.T @ design).diagonal()
    )
    term_stats = np.column_stack(
        [design.mean(axis=0), coefficients, std_errors]
    ).tolist()
    expected = [
        (term, len(design), *stats)
        for term, stats in zip(terms, term_stats, strict=False)
    ]
    assert_same_rows(drivers.satisfaction_drivers(spark, rough_dir).collect(), expected)


@pytest.mark.parametrize(
    "rows",
    [
        [(n, n * n, n % 3) for n in range(3)],
        [(n, 0.1, n % 3) for n in range(30)],
        [(n / 7, 3 - n / 3, n % 3) for n in range(30)],
    ],
    ids=["too few", "constant", "dependent"],
)
def test_degenerate_fit_returns_only_means(spark, rows):
    fit_df = drivers.fit_least_squares(
        make_df(spark, "a double, b double, y double", rows).repartition(3), "y"
    )
    mean_a, mean_b, _ = np.mean(rows, axis=0).tolist()
    means = {"a": mean_a, "b": mean_b, "intercept": 1.0}
    assert_same_rows(
        fit_df.collect(),
        [(term, len(rows), mean, None, None) for term, mean in means.items()],
    )
