"""Attribute sales to the offers that agents made.

A sale is effective when the customer accepted an offer in a case opened on the sale's date, and
the sale occurred 0 to 24 hours after that case was opened or closed.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuelight.functions.text import is_present, trim
from queuelight.functions.times import (
    hours_between,
    descending_time_key,
    seconds,
    seconds_between,
)
from queuelight.operators.dedup import SOURCE_ORDER
from queuelight.operators.joins import join_all_matches
from queuelight.operators.windows import (
    Measure,
    Scope,
    count_where,
    running_max,
    least,
    with_window_measures,
)
from queuelight.tables.taxonomy import LEVEL_COLUMNS
from queuelight.tables.tickets import YES
from queuelight.workspace import stage

EFFECTIVE = "Venta efectiva"
NOT_EFFECTIVE = "Venta no efectiva"
WINDOW_HOURS = 24
CUSTOMER_DAY_KEY = ("customer_id", "sale_date")
# Sales case columns needed to select the best case for a sale.
CASE_COLUMNS = (
    "source_file",
    "row_no",
    "case_id",
    "customer_id",
    "start_date",
    "opened_at",
    "closed_at",
    "offer",
    "offer_priority",
)
# Case columns included in the published sales tables, in addition to those that determine ``verdict``.
CASE_DETAILS = (
    "taxonomy_id",
    *LEVEL_COLUMNS,
    "tipo_de_llamada",
    "nombre_cliente",
    "contacto_de_cliente",
    "nombre_aliado",
    "roster_id",
    "nombre_asesor",
    "login",
    "end_date",
    "start_month",
    "offer_applies",
    "valor_puntos",
    "channel",
    "queue",
    "skill",
    "skill_id",
    "estado_gestion",
    "numero_pedido",
)

_RANKING_COLUMNS = (
    "case_file",
    "case_row",
    "case_id",
    "opened_at",
    "closed_at",
    "offer",
)
# Hours are rounded to two decimals before comparison, which widens the window by 0.005 hours at both ends.
_TOLERANCE_SECONDS = 18
_WINDOW_SECONDS = WINDOW_HOURS * 3600
# Tie-break order for timeline events with the same timestamp, which makes both window bounds inclusive.
_BEGINS, _SALE, _ENDS = range(3)


def candidate_cases(cases: DataFrame, detail_columns: Sequence[str] = ()) -> DataFrame:
    """Return the sales cases eligible for attribution, keyed by customer and day."""
    return cases.filter(
        is_present("customer_id") & F.col("start_date").isNotNull()
    ).select(
        "customer_id",
        F.col("start_date").alias("sale_date"),
        F.col("source_file").alias("case_file"),
        F.col("row_no").alias("case_row"),
        "case_id",
        "opened_at",
        "closed_at",
        "offer",
        *detail_columns,
    )


def candidates_by_feed(candidates: DataFrame, feeds: Sequence[DataFrame]) -> DataFrame:
    """Return each :func:`candidate_cases` row once per ``feed`` that has a sale for the same customer and day."""
    sale_keys = reduce(
        DataFrame.union, (sales.select(*CUSTOMER_DAY_KEY, "feed") for sales in feeds)
    ).dropna()
    return candidates.join(sale_keys.distinct(), list(CUSTOMER_DAY_KEY))


def with_attribution_status(pairs: DataFrame) -> DataFrame:
    """Add elapsed hours and ``verdict`` to sale-case pairs. Case columns may be null for unmatched sales."""
    pairs_with_hours = pairs.withColumns(
        {
            "hours_since_open": hours_between("opened_at", "sold_at"),
            "hours_since_close": hours_between("closed_at", "sold_at"),
        }
    )
    in_window = F.col("hours_since_open").between(0, WINDOW_HOURS) | F.col(
        "hours_since_close"
    ).between(0, WINDOW_HOURS)
    return pairs_with_hours.withColumn(
        "verdict",
        F.when((F.col("offer") == YES) & in_window, EFFECTIVE).otherwise(NOT_EFFECTIVE),
    )


def attribute_to_all_cases(sales: DataFrame, candidates: DataFrame) -> DataFrame:
    """Left join each sale to all cases for the same customer and day, and add the attribution status.

    A sale's amount is repeated for each matching case, so use :func:`attribute_to_best_case` for sums.
    ``candidates`` comes from :func:`candidate_cases` and should be staged.
    """
    detail_columns = [
        name
        for name in candidates.columns
        if name not in (*CUSTOMER_DAY_KEY, *_RANKING_COLUMNS)
    ]
    return with_attribution_status(
        join_all_matches(stage(sales), candidates, CUSTOMER_DAY_KEY)
    ).select(
        *sales.columns,
        *_RANKING_COLUMNS,
        "hours_since_open",
        "hours_since_close",
        "verdict",
        *detail_columns,
    )


def attribute_to_best_case(
    sales: DataFrame, cases: DataFrame, detail_columns: Sequence[str] = ()
) -> DataFrame:
    """Return each sale with its best case, that case's ``detail_columns``, the status and the candidate count.

    Cases are ranked by accepted offer, then by whether they make the sale effective, then by latest
    opening time. Sales are never joined to cases. Within a day, an accepted offer covers all sales
    from a start time onward and, if it is recorded as closed before that day, all sales up to an end
    time. The best covering offer is therefore a running minimum over the customer's timeline for the day.
    """
    candidates = candidate_cases(cases, ["offer_priority", *detail_columns])
    case_struct = F.struct(
        "offer_priority",
        descending_time_key("opened_at").alias("recency"),
        *_RANKING_COLUMNS,
        *detail_columns,
    )
    closed_before_sale_date = F.to_date("closed_at") < F.col("sale_date")
    window_start = F.least(
        "opened_at", F.when(~closed_before_sale_date, F.col("closed_at"))
    ) - seconds(_TOLERANCE_SECONDS)
    window_end = F.col("closed_at") + seconds(_WINDOW_SECONDS + _TOLERANCE_SECONDS)
    start_event = _timeline_event(window_start, _BEGINS)
    end_event = _timeline_event(window_end, _ENDS)
    boundary_events = F.inline(
        F.when(closed_before_sale_date, F.array(start_event, end_event)).otherwise(
            F.array(start_event)
        )
    )
    case_events = candidates.select(
        *CUSTOMER_DAY_KEY, case_struct.alias("case"), boundary_events
    )
    sale_events = sales.withColumn("at", F.col("sold_at"))

    def case_if_accepted(kind: int) -> Column:
        return F.when(
            (F.col("kind") == kind) & (F.col("case.offer") == YES), F.col("case")
        )

    sales_with_measures = _evaluate_on_timeline(
        sale_events,
        case_events,
        CUSTOMER_DAY_KEY,
        begun=least(Scope.EARLIER, case_if_accepted(_BEGINS)),
        best_of_day=least(Scope.ALL, F.col("case")),
        candidates=count_where(F.col("kind") == _BEGINS),
        not_ended=least(Scope.LATER, case_if_accepted(_ENDS)),
    )
    best_case = F.coalesce(F.least("begun", "not_ended"), "best_of_day")
    best_case_columns = [
        f"best.{name}" for name in (*_RANKING_COLUMNS, *detail_columns)
    ]
    return with_attribution_status(
        sales_with_measures.withColumn("best", best_case).select(
            *sales.columns, *best_case_columns, "candidates"
        )
    )


def attribute_to_last_offer(sales: DataFrame, cases: DataFrame) -> DataFrame:
    """Return each sale with the last offer that its customer accepted in the preceding 24 hours.

    Unlike the same-day rules, this compares local times on both sides and can match across midnight.
    """
    accepted_cases = cases.filter(
        (F.col("offer") == YES)
        & is_present("customer_id")
        & F.col("opened_at").isNotNull()
    )
    case_events = accepted_cases.select(
        F.col("customer_id").alias("buyer"),
        F.struct("opened_at", *SOURCE_ORDER, "case_id").alias("case"),
        F.col("opened_at").alias("at"),
        F.lit(_BEGINS).alias("kind"),
    )
    sale_events = sales.withColumns(
        {"buyer": trim("customer_id"), "at": F.col("sold_local")}
    )
    sales_with_measures = _evaluate_on_timeline(
        sale_events,
        case_events,
        ["buyer"],
        last=running_max(Scope.EARLIER, F.col("case")),
    )

    in_window = (
        seconds_between(F.col("last.opened_at"), "sold_local") <= _WINDOW_SECONDS
    )
    sales_with_offer = sales_with_measures.withColumn(
        "offer", F.when(in_window, F.col("last"))
    )
    return sales_with_offer.select(
        *sales.columns, "offer.case_id", "offer.opened_at"
    ).withColumns(
        {
            "seconds_after": seconds_between("opened_at", "sold_local").cast("bigint"),
            "crosses_midnight": F.to_date("opened_at") != F.to_date("sold_local"),
        }
    )


def _timeline_event(event_time: Column, kind: int) -> Column:
    return F.struct(event_time.alias("at"), F.lit(kind).alias("kind"))


def _evaluate_on_timeline(
    sale_events: DataFrame,
    case_events: DataFrame,
    partition_keys: Sequence[str],
    **measures: Measure,
) -> DataFrame:
    """Union sale and case events, compute the window measures ordered by ``at``, and return the sale rows."""
    timeline = sale_events.withColumn("kind", F.lit(_SALE)).unionByName(
        case_events, allowMissingColumns=True
    )
    order_by = ["at", "kind", "feed", "source_file", "row_no", "case"]
    return with_window_measures(
        stage(timeline), partition_keys, order_by, **measures
    ).filter(F.col("kind") == _SALE)
