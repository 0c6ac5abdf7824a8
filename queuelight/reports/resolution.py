"""Case resolution and backlog reports. Each case is counted once, using its latest export."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from queuelight.functions.numbers import zero_if_null
from queuelight.functions.text import is_present
from queuelight.functions.times import month_start, seconds_between
from queuelight.operators.windows import Scope, adjacent_row, with_window_measures
from queuelight.plans.warehouse import Warehouse
from queuelight.settings import DEFAULTS, Settings
from queuelight.tables import cases
from queuelight.tables.taxonomy import LEVEL_COLUMNS
from queuelight.tables.tickets import YES
from queuelight.workspace import stage


def fcr_rate_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute first-contact resolution rates by month, channel and product, with subtotals and a grand total.

    ``depth`` is the number of grouping columns, which distinguishes a subtotal from a group with null keys.
    """
    flagged = cases.with_fcr_flags(
        Warehouse(spark, data_dir, settings).current_cases_with_targets, settings.fcr
    )
    eligible = flagged.filter(F.col("fcr_eligible") == 1).withColumn(
        "start_month", month_start("start_date")
    )
    keys = ["start_month", "channel", "level_1"]
    totals = eligible.rollup(*keys).agg(
        (len(keys) - F.bit_count(F.grouping_id())).alias("depth"),
        F.count("*").alias("eligible"),
        F.count_if(F.col("resolved") == YES).alias("resolved_cases"),
        F.sum("fcr_disagrees").alias("disagreeing"),
    )
    rate = F.try_divide("resolved_cases", "eligible").alias("fcr_rate")
    return totals.select(
        "depth", *keys, "eligible", "resolved_cases", "disagreeing", rate
    )


def verified_resolution(
    spark: SparkSession, data_dir: str, within_days: int = 7
) -> DataFrame:
    """Check each reported first-contact resolution for a repeat case with the same reason within ``within_days``."""
    return verify_resolution_claims(
        Warehouse(spark, data_dir).current_cases, within_days
    )


def verify_resolution_claims(current_cases: DataFrame, within_days: int) -> DataFrame:
    """For each resolved case, return the customer's next case with that reason and whether the resolution ``held``."""
    keys = ["customer_id", *LEVEL_COLUMNS]
    timeline = stage(current_cases.select(*keys, "case_id", "opened_at", "resolved"))
    timeline = timeline.filter(
        is_present("customer_id") & F.col("opened_at").isNotNull()
    )
    with_next = with_window_measures(
        timeline,
        keys,
        ["opened_at", "case_id"],
        next=adjacent_row(Scope.LATER, "case_id", "opened_at"),
    )
    gap = seconds_between("opened_at", F.col("next.opened_at")).cast("bigint")
    return with_next.filter(F.col("resolved") == YES).select(
        "case_id",
        "customer_id",
        F.col("next.case_id").alias("next_case_id"),
        gap.alias("gap_seconds"),
        F.coalesce(gap > within_days * 86_400, F.lit(True)).alias("held"),
    )


def compliance_by_back_office(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute monthly target compliance per back office, with exact median and 90th-percentile closing times."""
    warehouse = Warehouse(spark, data_dir, settings)
    closed = warehouse.current_cases_with_targets.filter(~cases.is_open())
    compliance = cases.with_compliance(closed, warehouse.calendar, settings.as_of)
    compliance = compliance.withColumn("end_month", month_start("end_date"))

    # Derive percentiles from a histogram of whole days to avoid sorting the cases in each group.
    keys = ["back_office", "end_month"]
    histogram = compliance.groupBy(
        *keys, "ans_elapsed", "ans_verdict", "sla_verdict"
    ).agg(F.count("*").alias("cases"), F.count("ans_elapsed").alias("timed"))
    window = Window.partitionBy(*keys)
    histogram = histogram.withColumns(
        {
            "so_far": F.sum("timed").over(window.orderBy("ans_elapsed")),
            "in_all": F.sum("timed").over(window),
        }
    )

    def count_cases_where(condition: Column) -> Column:
        return zero_if_null(F.sum(F.when(condition, F.col("cases"))))

    def count_met(target: str) -> Column:
        return count_cases_where(F.col(f"{target}_verdict") == cases.TARGET_MET)

    def compliance_rate(target: str) -> Column:
        return F.try_divide(
            count_met(target), count_cases_where(F.col(f"{target}_verdict").isNotNull())
        )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(
                F.col("so_far") * 100 >= F.col("in_all") * percent, F.col("ans_elapsed")
            )
        )

    return histogram.groupBy(*keys).agg(
        F.sum("cases").alias("closed_cases"),
        count_met("ans").alias("ans_met"),
        count_met("sla").alias("sla_met"),
        compliance_rate("ans").alias("ans_rate"),
        compliance_rate("sla").alias("sla_rate"),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
    )


def backlog_ageing_matrix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count open cases per back office and time without a comment, pivoted by traffic-light status."""
    warehouse = Warehouse(spark, data_dir, settings)
    backlog = (
        warehouse.current_cases_with_targets.filter(cases.is_open())
        .transform(cases.with_backlog_status, warehouse.calendar, settings.as_of)
        .transform(cases.with_last_comment, warehouse.comments, settings.as_of)
    )
    traffic_light = F.col("traffic_light")
    labels = [*cases.LIGHTS_BY_SHARE_USED.values(), cases.OVERDUE_LIGHT]
    colour_labels = zip(("green", "yellow", "red", "black"), labels, strict=True)
    return backlog.groupBy("back_office", "untouched_bucket").agg(
        F.count("*").alias("open_cases"),
        *(
            F.count_if(traffic_light == label).alias(colour)
            for colour, label in colour_labels
        ),
        F.count_if(traffic_light.isNull()).alias("unrated"),
        F.count_if(F.col("due_bucket") == cases.OVERDUE).alias("overdue"),
        F.min("start_date").alias("oldest_start"),
    )


def daily_backlog(
    spark: SparkSession,
    data_dir: str,
    first_day: date | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count opened, closed and open cases per product and day, from ``first_day`` (default 1 January) to ``as_of``."""
    first_day = first_day or settings.as_of.replace(month=1, day=1)
    return backlog_by_day(
        Warehouse(spark, data_dir, settings).current_cases, first_day, settings.as_of
    )


def backlog_by_day(
    current_cases: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Compute the backlog as a running sum of opened minus closed cases. End dates are floored at the start date."""

    def build_event(day: Column, opened: Column, closed: Column) -> Column:
        return F.struct(
            day.alias("report_date"), opened.alias("opened"), closed.alias("closed")
        )

    close_date = F.when(
        F.col("end_date").isNotNull(), F.greatest("start_date", "end_date")
    )
    one = F.lit(1).cast("bigint")
    zero = F.lit(0).cast("bigint")
    events = current_cases.filter(F.col("start_date").isNotNull()).select(
        "level_1",
        F.inline(
            F.array(
                build_event(F.col("start_date"), one, zero),
                build_event(close_date, zero, one),
            )
        ),
    )
    sums = [F.sum(name).alias(name) for name in ("opened", "closed")]
    event_counts = stage(events.groupBy("level_1", "report_date").agg(*sums))

    report_dates = F.explode(F.sequence(F.lit(first_day), F.lit(last_day)))
    date_spine = (
        event_counts.select("level_1")
        .distinct()
        .select("level_1", report_dates, zero, zero)
    )
    # This filter also drops the close events of open cases, which have a null date.
    daily_counts = event_counts.filter(F.col("report_date") <= last_day).union(
        date_spine
    )
    daily_counts = daily_counts.groupBy("level_1", "report_date").agg(*sums)
    backlog = F.sum(F.col("opened") - F.col("closed")).over(
        Window.partitionBy("level_1").orderBy("report_date")
    )
    return daily_counts.withColumn("backlog", backlog).filter(
        F.col("report_date") >= first_day
    )


def case_closing_curve(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of cases still open, per product and age in days.

    Cases that have not closed by the reporting date are right-censored at their age on that date.
    """
    as_of = F.lit(settings.as_of)
    started = Warehouse(spark, data_dir, settings).current_cases.filter(
        F.col("start_date") <= as_of
    )
    age = (
        F.greatest(F.datediff(F.least("end_date", as_of), "start_date"), F.lit(0))
        .cast("bigint")
        .alias("age_days")
    )
    closed_count = F.count_if(F.col("end_date") <= as_of).alias("closed")
    counts_by_age = started.groupBy("level_1", age).agg(
        closed_count, F.count("*").alias("cases")
    )
    # Each window partition has one row per age, so its size is bounded by the date range.
    window = Window.partitionBy("level_1")
    return counts_by_age.withColumn(
        "at_risk", F.sum("cases").over(window.orderBy(F.desc("age_days")))
    ).select(
        "level_1",
        "age_days",
        "at_risk",
        "closed",
        (F.col("cases") - F.col("closed")).alias("still_open"),
        F.product(1 - F.col("closed") / F.col("at_risk"))
        .over(window.orderBy("age_days"))
        .alias("open_share"),
    )
