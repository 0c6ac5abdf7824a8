"""Propensity models that train on earlier cases and predict outcome probabilities for later ones."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelight.functions.labels import recode
from queuelight.plans.warehouse import Warehouse
from queuelight.settings import DEFAULTS, Settings
from queuelight.tables import cases
from queuelight.tables.taxonomy import LEVEL_COLUMNS
from queuelight.tables.tickets import NO, YES
from queuelight.workspace import stage

SCORING_START_DATE = date(2024, 3, 1)

# Each categorical feature is a single column or a cross of columns, with one weight per distinct value.
_CONTACT_END_FEATURES = (
    ("level_1",),
    ("level_2",),
    LEVEL_COLUMNS,
    ("channel",),
    ("nombre_aliado",),
    ("resolved",),
    ("back_office",),
    ("ans_day_type",),
    ("ans_days",),
    ("resolved", "ans_days"),
    ("weekday", "ans_day_type"),
)
_PRE_OFFER_FEATURES = (
    ("level_1",),
    ("level_2",),
    ("channel",),
    ("es_cliente_app",),
    ("resolved",),
    ("tipo_de_llamada",),
)
_NUM_HASHED_FEATURES = 1 << 14


def target_breach_model(
    spark: SparkSession,
    data_dir: str,
    scored_from: date = SCORING_START_DATE,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train on past cases and predict the probability that each new case misses its operational target."""
    warehouse = Warehouse(spark, data_dir, settings)
    compliance_df = cases.with_compliance(
        warehouse.current_cases_with_targets, warehouse.calendar, settings.as_of
    )
    labelled = compliance_df.withColumns(
        {
            "label": recode(
                F.col("ans_verdict"), {cases.TARGET_MISSED: 1, cases.TARGET_MET: 0}
            ),
            "weekday": F.weekday("start_date"),
        }
    )
    scored = score_later_cases(labelled, _CONTACT_END_FEATURES, scored_from)
    return scored.toDF("case_id", "breached", "breach_probability")


def offer_acceptance_model(
    spark: SparkSession, data_dir: str, scored_from: date = SCORING_START_DATE
) -> DataFrame:
    """Predict the probability that a customer accepts an offer, so that agents know when to make one."""
    labelled = Warehouse(spark, data_dir).current_cases.withColumn(
        "label", recode(F.col("offer"), {YES: 1, NO: 0})
    )
    scored = score_later_cases(labelled, _PRE_OFFER_FEATURES, scored_from)
    return scored.toDF("case_id", "accepted", "acceptance_probability")


def score_later_cases(
    labelled: DataFrame, features: Sequence[Sequence[str]], scored_from: date
) -> DataFrame:
    """Fit a logistic regression on the labelled cases before ``scored_from``, and score all cases from that date on.

    Returns ``case_id``, ``label`` and ``probability``. Feature hashing gives the model a fixed size,
    null is treated as its own category, and unseen values carry no weight.
    """
    tokens = F.array(
        *(
            F.to_json(F.struct(*feature), {"ignoreNullFields": "false"})
            for feature in features
        )
    )
    features_df = stage(
        labelled.select("case_id", "start_date", "label", tokens.alias("traits"))
    )
    train_df = features_df.filter(
        (F.col("start_date") < scored_from) & F.col("label").isNotNull()
    )
    scoring_df = features_df.filter(F.col("start_date") >= scored_from)

    num_train, num_positives = train_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if num_positives in (0, num_train):
        return scoring_df.select(
            "case_id",
            "label",
            F.lit((num_positives + 1) / (num_train + 2)).alias("probability"),
        )

    hashing_tf = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    # Cases with the same features and label collapse into one weighted row. The L2 penalty is a standard
    # normal prior on each weight, which regularises rare values and weakens as the training set grows.
    examples = train_df.groupBy("traits", "label").count()
    estimator = LogisticRegression(
        weightCol="count",
        regParam=1 / num_train,
        standardization=False,
        maxIter=40,
        tol=1e-4,
    )
    scored = estimator.fit(hashing_tf.transform(examples)).transform(
        hashing_tf.transform(scoring_df)
    )
    return scored.select(
        "case_id", "label", vector_to_array("probability")[1].alias("probability")
    )
