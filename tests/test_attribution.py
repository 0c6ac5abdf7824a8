"""Crediting sales to offers, at the very edges of the time window."""

import random
from datetime import datetime, timedelta

import pytest

from queuelight.plans import sales
from queuelight.settings import Settings
from tests.support import (
    assert_matches_reference_sql,
    configured,
    rows_of,
    write_inputs,
)


def case(opened, closed=None, offer="Si", customer="1"):
    times = {"fecha_de_inicio": opened, "fecha_fin": closed}
    local = {name: f"{time.isoformat()}-05:00" for name, time in times.items() if time}
    return {
        "radicado": str(opened),
        "numero_documento_del_cliente": customer,
        "ofrecimiento_efectivo": offer,
        **local,
    }


def sale(sold, customer="1", zone=""):
    return {
        "feed": "vouchers",
        "numero_documento": customer,
        "order_date": sold.isoformat() + zone,
    }


def test_the_window_is_judged_on_hours_with_two_decimals(spark, tmp_path):
    opened = datetime(2024, 1, 5, 10)
    sold = [opened + timedelta(seconds=n) for n in (5400, -10, -60, 15 * 3600)]
    data_dir = write_inputs(
        tmp_path, crm_cases=[case(opened)], sale_feeds=map(sale, sold)
    )
    assert rows_of(
        sales.attributed_sales(spark, data_dir), "row_no", "hours_since_open", "verdict"
    ) == [
        (1, 1.5, "Venta efectiva"),
        (2, 0.0, "Venta efectiva"),
        (3, -0.02, "Venta no efectiva"),
        (4, None, "Venta no efectiva"),
    ]
    overnight = rows_of(
        sales.attribution_across_midnight(spark, data_dir),
        "row_no",
        "seconds_after",
        "crosses_midnight",
    )
    assert overnight == [
        (1, 5400, False),
        (2, None, None),
        (3, None, None),
        (4, 54_000, True),
    ]


def test_a_feed_table_repeats_a_sale_per_case_unless_asked_for_the_best(
    spark, tmp_path
):
    cases = [case(datetime(2024, 1, 5, 9)), case(datetime(2024, 1, 5, 10), offer="No")]
    data_dir = write_inputs(
        tmp_path, crm_cases=cases, sale_feeds=[sale(datetime(2024, 1, 5, 11))]
    )
    assert rows_of(sales.voucher_sales(spark, data_dir), "offer") == [("No",), ("Si",)]
    assert rows_of(
        sales.voucher_sales(spark, data_dir, settings=Settings(best_case_only=True)),
        "offer",
    ) == [("Si",)]


def test_zones_follow_the_settings(spark, tmp_path):
    moment = datetime(2024, 2, 1, 3)
    data_dir = write_inputs(
        tmp_path,
        crm_cases=[case(moment)],
        sale_feeds=[sale(moment), sale(moment, zone="Z")],
    )
    settings = Settings(zone="Europe/Madrid", local_sale_times=True)
    assert rows_of(sales.clean_sales(spark, data_dir), "sold_at") == [
        (moment,),
        (moment,),
    ]
    assert rows_of(sales.clean_sales(spark, data_dir, settings), "sold_at") == [
        (moment,),
        (datetime(2024, 2, 1, 4),),
    ]
    assert rows_of(sales.clean_sales_cases(spark, data_dir, settings), "opened_at") == [
        (datetime(2024, 2, 1, 9),)
    ]


@pytest.mark.usefixtures("tiny_groups")
@pytest.mark.parametrize(
    "job",
    [sales.best_match_attribution, sales.attribution_across_midnight],
    ids=lambda job: job.__name__,
)
def test_timelines_choose_what_pairing_everything_would(spark, tmp_path, job):
    rng = random.Random(8)

    def near_an_edge():
        nudge = rng.choice([0, 0, 0, 17.999999, 18, 18.000001]) * rng.choice([-1, 1])
        return datetime(2024, 1, 5) + timedelta(
            hours=12 * rng.randrange(5), seconds=nudge
        )

    customers = ["crowded"] * 20 + [str(n) for n in range(150)]
    offers = ["Si", "Si", "Si", "No", None]
    cases = [
        case(
            near_an_edge(),
            rng.choice([None, near_an_edge(), near_an_edge()]),
            rng.choice(offers),
            rng.choice(customers),
        )
        for _ in range(900)
    ]
    data_dir = write_inputs(
        tmp_path,
        crm_cases=cases,
        sale_feeds=[sale(near_an_edge(), rng.choice(customers)) for _ in range(4000)],
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        assert_matches_reference_sql(job(spark, data_dir), job.__name__, data_dir)
