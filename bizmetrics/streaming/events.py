"""Daily active learners kept current from the portal event log read as a stream.

Events are never dropped for lateness: every micro-batch adds its events to the seen
ones, each event_id once, and recomputes the distinct users and events of only the
days it touched. Copies of an event have the same day, and a batch opens only the
buckets of its own days.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizmetrics.sources.tables import SCHEMAS
from bizmetrics.sources.upserts import UpsertTable

class DailyActiveStream:
    """Seen events and daily actives under ``root``, with the stream's checkpoint."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.seen = UpsertTable(spark, os.path.join(root, "seen_events"), ["event_id"], bucket_by=["day"])
        self.daily = UpsertTable(spark, os.path.join(root, "daily_active"), ["day"])
        self.checkpoint = os.path.join(root, "_checkpoint")

    def process(self, batch: DataFrame, version: int) -> None:
        events = batch.where(F.col("user_id").isNotNull()).select("event_id", "user_id", F.to_date("ts").alias("day")).persist()
        self.seen.upsert(events, version)
        days = events.select("day").distinct()
        self.daily.upsert(self.seen.read(version, days).groupBy("day")
                          .agg(F.countDistinct("user_id").alias("dau"), F.count("*").alias("events")), version)
        events.unpersist()

    def run(self, landing: str, max_files: int | None = None) -> None:
        reader = self.spark.readStream.schema(SCHEMAS["portal_events"])
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        query = (reader.parquet(landing).writeStream.foreachBatch(self.process)
                 .option("checkpointLocation", self.checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()

    def result(self) -> DataFrame:
        return self.daily.read()
