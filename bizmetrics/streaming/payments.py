"""Continuous detection of payment-limit breaches from gateway log files streamed into a landing folder.

Each micro-batch parses its lines, quarantines payment lines that do not parse,
adds the valid payments to the stored ones, and recomputes the breaches of
only the payers it touched from all their payments so far - so payments that
arrive out of time order are still placed by timestamp, and a replayed batch
gives the same alerts. Payments are stored by id and by payer, so a batch opens
only the buckets of its own payments and payers.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizmetrics.operators.payments import rule_breaches
from bizmetrics.sources import payment_log as L
from bizmetrics.sources.tables import MONEY
from bizmetrics.sources.upserts import UpsertTable
from bizmetrics.streaming.landing import BatchTable, process_landed_lines

PAYMENT_SCHEMA = T.StructType([
    T.StructField("payment_id", T.LongType()), T.StructField("payer_id", T.LongType()),
    T.StructField("ts", T.TimestampType()), T.StructField("amount", MONEY), T.StructField("currency", T.StringType()),
    T.StructField("merchant", T.StringType()), T.StructField("method", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("host", T.StringType()),
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())])
NEWEST_LINE = ["ts", "host", "file_name", "line_no"]


class ViolationStream:
    """Payments, quarantine and alerts under ``root``, with the stream's checkpoint."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.payments = UpsertTable(spark, os.path.join(root, "payments"), ["payment_id"], NEWEST_LINE)
        self.by_payer = UpsertTable(spark, os.path.join(root, "payments_by_payer"), ["payer_id", "payment_id"], NEWEST_LINE)
        self.alerts = UpsertTable(spark, os.path.join(root, "alerts"), ["payer_id"])
        self.quarantine = BatchTable(os.path.join(root, "quarantine"), L.LOG_LINE_SCHEMA)
        self.checkpoint = os.path.join(root, "_checkpoint")

    def _changes(self, version: int) -> DataFrame:
        """Current rows of the batch's payments by payer.

        A payment can be logged again under another payer; the earlier payer's row is
        then replaced by one that is marked as moved.
        """
        earlier = F.max(F.when(F.col("was_current"), F.col("payer_id"))).over(Window.partitionBy("payment_id"))
        now = self.payments.read_change(version).withColumn("earlier_payer", earlier).where("is_current")
        left = F.when(F.col("earlier_payer") != F.col("payer_id"), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
        return (now.withColumn("moved", F.explode(left))
                .withColumn("payer_id", F.when(F.col("moved"), F.col("earlier_payer")).otherwise(F.col("payer_id")))
                .select(*PAYMENT_SCHEMA.names, "moved"))

    def process(self, batch: DataFrame, version: int) -> None:
        log = batch.select(F.split("file_name", "/")[0].alias("host"), "file_name",
                           F.col("line_no").cast("bigint").alias("line_no"), "line")
        lines = L.payment_lines(log).persist()
        self.quarantine.write(L.rejected(lines), version)
        parsed = lines.where("valid").select(*PAYMENT_SCHEMA.fieldNames())
        self.payments.upsert(parsed, version)
        changes = self._changes(version).persist()
        self.by_payer.upsert(changes, version)
        payers = changes.select("payer_id").distinct()
        # Each rule reads the payments again. They grow with the payers' history, so they are kept on disk, not in memory.
        theirs = (self.by_payer.read(version, payers).where("status = 'success' and not moved")
                  .select("payment_id", "payer_id", "ts", "amount").persist(StorageLevel.DISK_ONLY))
        breaches = rule_breaches(theirs)
        listed = breaches.groupBy("payer_id").agg(F.collect_list(F.struct("rule", "first_breach_ts", "breaches")).alias("found"))  # one for each rule
        self.alerts.upsert(payers.join(listed, "payer_id", "left"), version)
        for frame in (theirs, changes, lines):
            frame.unpersist()

    def run(self, landing: str, max_files: int | None = None) -> None:
        process_landed_lines(self.spark, landing, self.process, self.checkpoint, max_files)

    def result(self) -> DataFrame:
        return self.alerts.read().select("payer_id", F.inline("found"))

    def quarantined(self) -> DataFrame:
        return self.quarantine.read(self.spark)
