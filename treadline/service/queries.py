"""Workshop service reports on the tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from treadline.service import visits
from treadline.session import job
from treadline.sources.tables import Tables


@job
def service_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the days between repeat visits by service type and customer segment.

    Useful for scheduling service reminders. Multiple visits on the same day count as one.
    """
    tables = Tables(spark, data_dir)
    return visits.days_between_visits(tables["service_events"], tables["customers"])
