"""Quarantine tables for records rejected by a job."""

import logging

from pyspark.sql import DataFrame

from queuelight.sinks.stored import replace_table
from queuelight.workspace import new_staging_path

log = logging.getLogger(__name__)


def quarantine(
    rejected_df: DataFrame, name: str, output_dir: str | None = None
) -> None:
    """Overwrite the named quarantine table with ``rejected_df``, and log a warning if it is not empty."""
    output_dir = output_dir or new_staging_path(rejected_df.sparkSession, "quarantine")
    if rejected_count := replace_table(rejected_df, output_dir, name).count():
        log.warning("%s: %d set aside in %s", name, rejected_count, output_dir)
