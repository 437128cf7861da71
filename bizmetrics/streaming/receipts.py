"""Automatic receipt load: drop files streamed from a landing folder, upserted into the line table,
with per-pharmacy daily totals kept current.

Each micro-batch parses and validates its files' lines, writes the rejected
lines to the quarantine store, upserts the good lines by (receipt_id, line_no)
and changes the daily totals of only the (store, day) pairs the batch
touched - including the day a corrected line used to belong to.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizmetrics.functions.columns import SUM_MONEY, money_sum, return_only, sale_only
from bizmetrics.sources import receipt_drops as D
from bizmetrics.sources.receipts import LINE_KEY
from bizmetrics.sources.tables import MONEY, QTY
from bizmetrics.sources.upserts import UpsertTable
from bizmetrics.streaming.landing import BatchTable, process_landed_lines

LINE_SCHEMA = T.StructType([
    T.StructField("receipt_id", T.LongType()), T.StructField("line_no", T.IntegerType()),
    T.StructField("store_id", T.LongType()), T.StructField("product_id", T.LongType()),
    T.StructField("customer_id", T.LongType()), T.StructField("sold_at", T.TimestampType()),
    T.StructField("qty", QTY), T.StructField("amount", MONEY), T.StructField("cost", MONEY),
    T.StructField("is_return", T.BooleanType()), T.StructField("loaded_at", T.TimestampType()),
    T.StructField("file_line_no", T.IntegerType())])
KPI_SCHEMA = T.StructType([
    T.StructField("store_id", T.LongType()), T.StructField("day", T.DateType()), T.StructField("lines", T.LongType()),
    T.StructField("revenue", T.DecimalType(38, 4)), T.StructField("returns", T.DecimalType(38, 4)),
    T.StructField("net", T.DecimalType(38, 4)), T.StructField("receipts", T.LongType())])
TOTALS = [field.name for field in KPI_SCHEMA.fields[2:]]
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType()),
    T.StructField("arrived_at", T.TimestampType()), T.StructField("line", T.StringType()),
    T.StructField("reason", T.StringType())])


def store_day_kpis(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Lines, revenue, returns, net and receipts per (store_id, sale day), and per value of the ``by`` columns."""
    out = lines.groupBy(*by, "store_id", F.to_date("sold_at").alias("day")).agg(
        F.count("*").alias("lines"), money_sum(sale_only("amount")).alias("revenue"),
        money_sum(return_only("amount")).alias("returns"), F.countDistinct("receipt_id").alias("receipts"))
    return out.select(*by, "store_id", "day", "lines", "revenue", "returns",
                      (F.col("revenue") - F.col("returns")).cast(SUM_MONEY).alias("net"), "receipts")


def _change(lines: DataFrame) -> DataFrame:
    """What the store-day totals gain, or lose where negative, by a load; ``lines`` has all lines of its receipts before and after."""
    signs = F.array_compact(F.array(F.when(F.col("was_current"), -1), F.when(F.col("is_current"), 1)))
    totals = store_day_kpis(lines.withColumn("sign", F.explode(signs)), ["sign"])
    return _summed(totals.select("store_id", "day", *[(F.col("sign") * F.col(c)).cast(KPI_SCHEMA[c].dataType).alias(c) for c in TOTALS]))


def _summed(totals: DataFrame) -> DataFrame:
    return totals.groupBy("store_id", "day").agg(*[F.sum(c).cast(KPI_SCHEMA[c].dataType).alias(c) for c in TOTALS])


class ReceiptStream:
    """The tables of one automatic load under ``root``: lines, quarantine, store-day totals, checkpoint.

    All lines of a receipt lie in one bucket. So a batch reads the buckets of its own receipts,
    and adds to the totals by how much these receipts changed.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.lines = UpsertTable(spark, os.path.join(root, "receipt_lines"), LINE_KEY, ["loaded_at", "file_line_no"])
        self.kpis = UpsertTable(spark, os.path.join(root, "store_day_kpis"), ["store_id", "day"])
        self.quarantine = BatchTable(os.path.join(root, "quarantine"), QUARANTINE_SCHEMA)
        self.checkpoint = os.path.join(root, "_checkpoint")

    def initialize(self, current_lines: DataFrame) -> None:
        """Version 0 of the line and totals tables: the current lines before any drop file."""
        columns = [f.name for f in LINE_SCHEMA.fields if f.name != "file_line_no"]
        self.lines.upsert(current_lines.select(*columns).withColumn("file_line_no", F.lit(0)), 0)
        self.kpis.upsert(store_day_kpis(self.lines.read(0)), 0)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        parsed = D.parse_drop_lines(batch.select("file_name", "line_no", "line", "arrived_at")).persist()
        self.quarantine.write(D.rejected_lines(parsed), batch_id)
        self.lines.upsert(D.good_lines(parsed), version)
        change = _change(self.lines.read_change(version)).persist()
        touched = self.kpis.read_before(version, change).join(change, ["store_id", "day"], "left_semi")
        self.kpis.upsert(_summed(touched.unionByName(change)), version)
        for frame in (change, parsed):
            frame.unpersist()

    def run(self, landing: str, max_files: int | None = None) -> None:
        """Process every file landed so far, then stop; a later call resumes from the checkpoint."""
        process_landed_lines(self.spark, landing, self.process, self.checkpoint, max_files)

    def current_lines(self) -> DataFrame:
        return self.lines.read().drop("file_line_no")

    def store_day_totals(self) -> DataFrame:
        """Totals of the days that have lines."""
        return self.kpis.read().where("lines > 0")

    def quarantined(self) -> DataFrame:
        return self.quarantine.read(self.spark)
