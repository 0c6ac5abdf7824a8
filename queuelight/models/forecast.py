"""Daily contact volume forecasts per queue."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from queuelight.functions.numbers import zero_if_null
from queuelight.functions.workdays import WorkCalendar
from queuelight.plans.warehouse import Warehouse
from queuelight.reports.queues import daily_volume
from queuelight.settings import DEFAULTS, Settings
from queuelight.workspace import stage

_HOLIDAY_DAY_TYPE = 7
_HALF_LIFE_DAYS = 28
# Prior strength: the weighted days of history a queue needs to outweigh the seasonality pooled across all queues.
_PRIOR_DAYS = 6


def contact_volume_forecast(
    spark: SparkSession, data_dir: str, days: int = 14, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest each queue's contact forecast against the actuals for the ``days`` days before the reporting date.

    ``baseline`` is the seasonal naive forecast: the volume on the same weekday in the last week of training data.
    """
    warehouse = Warehouse(spark, data_dir, settings)
    start_date = settings.as_of - timedelta(days)
    volume = daily_volume(warehouse.contacts)
    baseline_date = F.date_add(
        F.lit(start_date), F.datediff("forecast_date", F.lit(start_date)) % 7 - 7
    )
    return (
        forecast_volume(volume, warehouse.calendar, start_date, days)
        .withColumn("baseline_date", baseline_date)
        .join(
            volume.toDF("queue", "forecast_date", "actual"),
            ["queue", "forecast_date"],
            "left",
        )
        .join(
            volume.toDF("queue", "baseline_date", "baseline"),
            ["queue", "baseline_date"],
            "left",
        )
        .select(
            "queue",
            "forecast_date",
            zero_if_null("actual").alias("actual"),
            zero_if_null("baseline").alias("baseline"),
            "forecast",
        )
    )


def forecast_volume(
    volume: DataFrame, calendar: WorkCalendar, start_date: date, days: int
) -> DataFrame:
    """Return the ``forecast`` per ``queue`` and ``forecast_date``, using only the daily volume before ``start_date``.

    A day's type is its weekday, or holiday. The forecast is the queue's exponentially weighted mean for
    that day type. Small queues are noisy, so the mean is shrunk toward the queue's overall level times
    a seasonal factor pooled across all queues.
    """

    def get_day_type(date_col: str) -> Column:
        return (
            F.when(calendar.is_holiday(F.col(date_col)), _HOLIDAY_DAY_TYPE)
            .otherwise(F.weekday(date_col))
            .alias("kind")
        )

    train_df = volume.filter(F.col("work_date") < start_date)
    date_spine = F.explode(
        F.sequence("opened", F.lit(start_date - timedelta(1)))
    ).alias("work_date")
    queues = train_df.groupBy("queue").agg(F.min("work_date").alias("opened"))
    history = queues.select("queue", date_spine).join(
        train_df, ["queue", "work_date"], "left"
    )

    weight = F.pow(0.5, F.datediff(F.lit(start_date), "work_date") / _HALF_LIFE_DAYS)
    day_type_stats = history.groupBy("queue", get_day_type("work_date")).agg(
        F.sum(weight * zero_if_null("contacts")).alias("contacts"),
        F.sum(weight).alias("days"),
    )
    by_queue = Window.partitionBy("queue")
    day_type_stats = stage(
        day_type_stats.withColumn(
            "level", F.sum("contacts").over(by_queue) / F.sum("days").over(by_queue)
        )
    )
    seasonality = day_type_stats.groupBy("kind").agg(
        F.try_divide(F.sum("contacts"), F.sum(F.col("level") * F.col("days"))).alias(
            "factor"
        )
    )

    horizon = F.explode(
        F.sequence(F.lit(start_date), F.lit(start_date + timedelta(days - 1)))
    ).alias("forecast_date")
    future_df = (
        day_type_stats.select("queue", "level")
        .distinct()
        .select("*", horizon)
        .select("*", get_day_type("forecast_date"))
    )
    prior_mean = F.col("level") * F.coalesce("factor", F.lit(1.0))
    forecast = (zero_if_null("contacts") + _PRIOR_DAYS * prior_mean) / (
        zero_if_null("days") + _PRIOR_DAYS
    )
    return (
        future_df.join(day_type_stats.drop("level"), ["queue", "kind"], "left")
        .join(seasonality, "kind", "left")
        .select("queue", "forecast_date", forecast.alias("forecast"))
    )
