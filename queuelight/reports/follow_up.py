"""Customer-level reports: customer profiles and recovery of abandoned contacts."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelight.functions.labels import is_in
from queuelight.functions.numbers import zero_if_null
from queuelight.functions.text import is_present, tidy, trim
from queuelight.functions.times import seconds_between
from queuelight.operators.joins import lookup
from queuelight.operators.windows import Scope, least, with_window_measures
from queuelight.plans.warehouse import Warehouse
from queuelight.settings import DEFAULTS, Settings
from queuelight.tables.cases import is_open
from queuelight.tables.contacts import CALLBACK, OUTBOUND
from queuelight.tables.surveys import score
from queuelight.workspace import stage

_RECOVERY_SECONDS = 24 * 3600


def customer_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per customer with their contact, case, survey and sales metrics.

    Each source is aggregated before joining, which prevents double counting and skew from placeholder customer IDs.
    """
    warehouse = Warehouse(spark, data_dir, settings)

    def aggregate_by_customer(df: DataFrame, **metrics: Column) -> DataFrame:
        identified = df.withColumn("customer_id", tidy("customer_id")).filter(
            is_present("customer_id")
        )
        return identified.groupBy("customer_id").agg(
            *(metric.alias(name) for name, metric in metrics.items())
        )

    products = warehouse.current_cases.groupBy("customer_id", "level_1")
    products = products.agg(
        F.count("*").alias("cases"), F.count_if(is_open()).alias("open_cases")
    )
    top_product = F.min(
        F.when(is_present("level_1"), F.struct(-F.col("cases"), "level_1"))
    )["level_1"]
    cases = aggregate_by_customer(
        products,
        cases=F.sum("cases"),
        open_cases=F.sum("open_cases"),
        top_product=top_product,
    )

    satisfaction = score("satisfaction")
    scores = warehouse.survey_sessions.groupBy("session_id")
    scores = scores.agg(
        F.count(satisfaction).alias("rated"), F.sum(satisfaction).alias("score")
    )
    contacts = aggregate_by_customer(
        lookup(
            warehouse.identified_contacts,
            scores,
            {"contact_id": "session_id"},
            ["rated", "score"],
        ),
        contacts=F.count("*"),
        first_contact=F.min("started_at"),
        last_contact=F.max("started_at"),
        rated=F.sum("rated"),
        mean_satisfaction=F.try_divide(F.sum("score"), F.sum("rated")),
    )
    sales = aggregate_by_customer(
        warehouse.sales,
        sales=F.count("*"),
        revenue=F.sum("amount"),
        points=F.sum("points"),
        last_sale=F.max("sold_at"),
    )
    profiles = reduce(
        lambda left, right: left.join(right, "customer_id", "full"),
        (cases, contacts, sales),
    )
    zero_filled = profiles.fillna(
        0, ["cases", "open_cases", "contacts", "rated", "sales", "points"]
    )
    return zero_filled.withColumn(
        "revenue", zero_if_null("revenue").cast("decimal(28,2)")
    )


def abandoned_contact_recovery(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify each unanswered contact by whether the customer returned, was called back or was lost within a day."""
    return find_next_answered_contact(Warehouse(spark, data_dir, settings).contacts)


def find_next_answered_contact(contacts: DataFrame) -> DataFrame:
    """Find the next answered contact per phone number in one reverse-chronological pass, avoiding a self-join."""
    output_columns = ("contact_id", "channel", "queue", "phone", "started_at")
    answered = F.col("answered")
    method = F.col("method")
    valid = contacts.filter(is_present("contact_id") & F.col("started_at").isNotNull())
    valid = valid.withColumns(
        {"phone": trim("phone"), "answered": F.col("agent").isNotNull()}
    )
    valid = stage(
        valid.filter(answered | ~is_in(method, [OUTBOUND])).select(
            *output_columns, "method", "answered"
        )
    )

    next_answered = least(
        Scope.LATER, F.when(answered, F.struct("started_at", "contact_id", "method"))
    )
    order_by = ["started_at", "answered", "contact_id"]
    with_next = with_window_measures(
        valid.filter(is_present("phone")), ["phone"], order_by, answer=next_answered
    )
    unanswered = with_next.unionByName(
        valid.filter(~is_present("phone")), allowMissingColumns=True
    ).filter(~answered)

    gap = seconds_between(F.col("started_at"), F.col("answer.started_at")).cast(
        "bigint"
    )
    recovered = gap <= _RECOVERY_SECONDS
    outcome = (
        F.when(~is_present("phone"), "no_phone")
        .when(
            recovered & is_in(F.col("answer.method"), [OUTBOUND, CALLBACK]),
            "called_back",
        )
        .when(recovered, "came_back")
        .otherwise("lost")
    )
    return unanswered.select(
        *output_columns,
        F.when(recovered, F.col("answer.contact_id")).alias("follow_up_id"),
        F.when(recovered, gap).alias("gap_seconds"),
        outcome.alias("outcome"),
    )
