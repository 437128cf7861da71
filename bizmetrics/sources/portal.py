"""Learning-portal inputs: the cleaned learner export and the de-duplicated event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizmetrics.functions.columns import normalize_code
from bizmetrics.operators.dedup import one_per_key
from bizmetrics.sources.tables import read_table

LEARNER_COLUMNS = ["user_id", "registered_at", "campaign", "source", "client_id", "acquisition_cost", "city"]


def clean_learners(learners: DataFrame) -> DataFrame:
    """One row per user (repeats are identical) with the campaign trimmed, lower-cased, empty -> NULL."""
    return one_per_key(learners, ["user_id"]).select(
        "user_id", "registered_at", normalize_code("campaign").alias("campaign"), "source", "client_id",
        "acquisition_cost", "city")


def read_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_learners(read_table(spark, data_dir, "learners"))


def read_events(spark: SparkSession, data_dir: str, known_users_only: bool = True) -> DataFrame:
    """Portal events, each event_id once; by default only events with a user."""
    events = one_per_key(read_table(spark, data_dir, "portal_events"), ["event_id"])
    if known_users_only:
        events = events.where(F.col("user_id").isNotNull())
    return events


def user_days(events: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Distinct (user_id, day) pairs, optionally restricted to days in [start, end]."""
    d = events.select("user_id", F.to_date("ts").alias("day"))
    if start is not None:
        d = d.where(F.col("day") >= F.lit(start).cast("date"))
    if end is not None:
        d = d.where(F.col("day") <= F.lit(end).cast("date"))
    return d.distinct()
