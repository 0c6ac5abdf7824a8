"""The four sales feeds, and the sales cases in which agents make offers."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuelight.functions.numbers import (
    round_to_cents,
    exact_number,
    money,
    number,
    zero_if_null,
    whole_number,
)
from queuelight.functions.text import trim
from queuelight.functions.times import has_timezone, mixed_time, to_local
from queuelight.operators.dedup import LINEAGE_COLUMNS, keep_latest
from queuelight.operators.joins import Bucketed, lookup
from queuelight.settings import DEFAULTS, Settings
from queuelight.sources.schemas import FEEDS
from queuelight.tables.taxonomy import with_month_version


@dataclass(frozen=True)
class FeedSpec:
    """Column expressions for one feed: customer id, raw sale timestamp and feed-specific output columns."""

    customer: Column
    time_text: Column
    details: Mapping[str, Column]


def _build_vouchers_spec() -> FeedSpec:
    details = {
        "supplier": F.col("supplier"),
        "order_id": F.col("order_id"),
        "points": whole_number("puntos"),
    }
    return FeedSpec(
        F.coalesce(trim("numero_documento"), F.lit("")), F.col("order_date"), details
    )


def _build_insurance_spec() -> FeedSpec:
    cash_paid = zero_if_null(money("pagado_dinero"))
    points_value = zero_if_null(money("puntos_red_dinero"))
    details = {
        "points": whole_number("puntos_redimidos"),
        "cash_paid": round_to_cents(cash_paid),
        "points_worth": round_to_cents(points_value),
        "amount": round_to_cents(cash_paid + points_value),
    }
    return FeedSpec(F.col("nro_documento"), F.col("fecha_homologada"), details)


def _build_ecommerce_spec() -> FeedSpec:
    text_columns = (
        "order_code",
        "order_sequence",
        "client_name",
        "client_last_name",
        "sla_type",
        "courrier",
    )
    amount_columns = (
        "total_value",
        "shipping_value",
        "sku_total_price",
        "payment_value",
    )
    details = {
        **{name: F.col(name) for name in text_columns},
        "delivery_at": mixed_time("estimate_delivery_date"),
        "quantity_sku": whole_number("quantity_sku"),
        **{name: round_to_cents(exact_number(name)) for name in amount_columns},
        "amount": round_to_cents(
            exact_number("shipping_value") + exact_number("sku_total_price")
        ),
    }
    return FeedSpec(F.col("client_document"), F.col("creation_date"), details)


def _build_travel_spec() -> FeedSpec:
    details = {
        "agency": F.col("agencia"),
        "booking_status": F.col("estado"),
        "booking_type": F.col("tipo"),
        "services": number("servicios"),
        "amount": round_to_cents(exact_number("total_dinero")),
    }
    return FeedSpec(
        F.col("numero_de_documento_del_titular"),
        F.concat("fecha", F.lit(" "), "hora"),
        details,
    )


FEED_SPECS: Mapping[str, Callable[[], FeedSpec]] = {
    "vouchers": _build_vouchers_spec,
    "insurance": _build_insurance_spec,
    "ecommerce": _build_ecommerce_spec,
    "travel": _build_travel_spec,
}


def parse_sales(
    raw_sales: DataFrame, feed: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse the customer id, timestamps and amounts of one feed, without deduplicating.

    Source timestamps are local unless they specify a time zone. ``sold_local`` is always local. ``sold_at``
    keeps zone-aware timestamps in UTC to match the existing reports, unless ``settings.local_sale_times`` is set.
    """
    spec = FEED_SPECS[feed]()
    parsed_time = mixed_time(spec.time_text)
    local_time = F.when(
        has_timezone(spec.time_text), to_local(parsed_time, settings.zone)
    ).otherwise(parsed_time)
    sold_at = local_time if settings.local_sale_times else parsed_time
    return raw_sales.filter(F.col("feed") == feed).select(
        "feed",
        spec.customer.alias("customer_id"),
        sold_at.alias("sold_at"),
        F.to_date(sold_at).alias("sale_date"),
        *(value.alias(name) for name, value in spec.details.items()),
        *LINEAGE_COLUMNS,
        local_time.alias("sold_local"),
    )


def get_latest_sales(
    raw_sales: DataFrame, feed: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the latest record for each sale in one feed.

    No feed has a sale id, so its required columns are the deduplication key and identical purchases count as one.
    """
    feed_sales = raw_sales.filter(F.col("feed") == feed)
    return parse_sales(keep_latest(feed_sales, FEEDS[feed].required), feed, settings)


def union_feeds(feeds: list[DataFrame]) -> DataFrame:
    """Union the four feeds into a common schema. ``amount`` and ``points`` are null for feeds that lack them."""
    all_sales = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), feeds
    )
    return all_sales.select(
        "feed",
        "customer_id",
        "sold_at",
        "sale_date",
        "amount",
        "points",
        *LINEAGE_COLUMNS,
        "sold_local",
    )


def sales_case_facts(
    cases: DataFrame,
    *,
    versions: DataFrame,
    contacts: DataFrame | Bucketed,
    skills: DataFrame,
    staff: DataFrame,
    tidy_keys: bool = False,
) -> DataFrame:
    """Build the sales case fact table, joining the opening month's taxonomy and the contact's skill and agent."""
    return (
        lookup(cases, contacts, {"contact_id": "contact_id"}, ["raw_queue", "agent"])
        .transform(with_month_version, versions)
        .transform(
            lookup,
            skills,
            {"channel": "channel", "raw_queue": "queue"},
            ["skill_id", "queue"],
            tidy_keys,
        )
        .transform(lookup, staff, {"agent": "login"}, ["roster_id", "login"], tidy_keys)
        .drop("raw_queue", "agent")
    )
