"""Customer satisfaction driver analysis: a linear regression of survey scores on contact features."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelight.functions.labels import flag
from queuelight.functions.text import is_present
from queuelight.functions.times import seconds_between
from queuelight.plans.warehouse import Warehouse
from queuelight.tables.contacts import TRANSFER
from queuelight.tables.surveys import score
from queuelight.tables.tickets import YES

INTERCEPT = "intercept"

# Terms are treated as collinear if a linear combination of the standardised terms has less variance than this.
_MIN_VARIANCE = 1e-10


def satisfaction_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effects of wait time, talk time, transfer and resolution on satisfaction, controlling for each other.

    Each response on the 1 to 5 scale is one observation, provided it matches a contact with a wait time and a
    talk time. Both times are log-transformed, since the first minute matters more than the tenth.
    """
    warehouse = Warehouse(spark, data_dir)
    responses = warehouse.survey_sessions.filter(is_present("session_id")).select(
        F.col("session_id").alias("contact_id"),
        score("satisfaction").alias("satisfaction"),
    )
    wait_seconds = seconds_between("queued_at", "connected_at").cast("double")
    contact_features = warehouse.contacts.filter(
        (wait_seconds >= 0) & (F.col("talk_seconds") >= 0)
    ).select(
        "contact_id",
        F.log1p(wait_seconds).alias("log_wait"),
        F.log1p("talk_seconds").alias("log_talk"),
        flag(F.col("method") == TRANSFER).alias("transferred"),
    )
    resolved_df = (
        warehouse.current_cases.filter(F.col("resolved") == YES)
        .select("contact_id", "resolved")
        .distinct()
    )
    observations = (
        responses.dropna()
        .join(contact_features, "contact_id")
        .join(resolved_df, "contact_id", "left")
    )
    observations = observations.withColumn(
        "resolved", flag(F.col("resolved").isNotNull())
    )
    return fit_least_squares(observations.drop("contact_id"), "satisfaction")


def fit_least_squares(observations: DataFrame, label_col: str) -> DataFrame:
    """Fit OLS of ``label_col`` on an intercept and all other columns in one aggregation. No column may contain nulls.

    Returns one row per ``term`` with the number of ``observations``, its ``mean_value``, ``coefficient`` and classical
    ``std_error``. The last two are null if the terms are collinear or there are no residual degrees of freedom.
    """
    terms = [name for name in observations.columns if name != label_col]
    variables = [F.col(name).cast("double") for name in (*terms, label_col)]
    # Central moments avoid the catastrophic cancellation that raw sums of products would suffer.
    moments = F.array(
        *(F.array(*(F.covar_pop(x, y) for y in variables)) for x in variables)
    )
    count, means, covariances = observations.agg(
        F.count("*"), F.array(*map(F.avg, variables)), moments
    ).first()

    fit = (
        _solve_normal_equations(count, np.array(means), np.array(covariances))
        if count > len(terms) + 1
        else None
    )
    coefficients, std_errors = fit or [[None] * (len(terms) + 1)] * 2
    stats = {
        "mean_value": [1.0 if count else None, *means[:-1]],
        "coefficient": coefficients,
        "std_error": std_errors,
    }
    columns = {"term": [INTERCEPT, *terms], "observations": [count] * (len(terms) + 1)}
    columns |= {name: pa.array(values, pa.float64()) for name, values in stats.items()}
    return observations.sparkSession.createDataFrame(pa.table(columns))


def _solve_normal_equations(
    count: int, means: np.ndarray, covariances: np.ndarray
) -> tuple[np.ndarray, np.ndarray] | None:
    """Return coefficients and standard errors, intercept first, or None if collinear. The label is the last variable."""
    cov_xx = covariances[:-1, :-1]
    cov_xy = covariances[:-1, -1]
    term_means = means[:-1]
    scale = np.sqrt(np.outer(cov_xx.diagonal(), cov_xx.diagonal()))
    if not scale.all() or np.linalg.eigvalsh(cov_xx / scale).min() < _MIN_VARIANCE:
        return None
    inverse = np.linalg.inv(cov_xx / scale) / scale
    slopes = inverse @ cov_xy
    scaled_residual_var = max(covariances[-1, -1] - slopes @ cov_xy, 0) / (
        count - len(means)
    )
    variance_factors = np.append(
        1 + term_means @ inverse @ term_means, inverse.diagonal()
    )
    return np.append(means[-1] - slopes @ term_means, slopes), np.sqrt(
        scaled_residual_var * variance_factors
    )
