"""Loyalty-card holders of the pharmacy chain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizmetrics.functions.columns import SUM_MONEY, sale_only, signed, utc_date
from bizmetrics.functions.running import prefix_sum
from bizmetrics.plans.assortment import CURRENT_LINES_SQL
from bizmetrics.session import checkpointed
from bizmetrics.sources.receipts import read_current_lines


def _scored(customers: DataFrame, value: str, score: str) -> DataFrame:
    """Add a score from 1 to 5 by the share of customers with a lower value; equal values score alike."""
    counts = customers.groupBy(value).agg(F.count("*").alias("n"))
    ranked = prefix_sum(counts, "n", value, False, [], out="lower", group_total="customers")
    return customers.join(ranked.select(value, F.expr("cast(1 + 5 * lower div customers as int)").alias(score)), value)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments of card holders by how recently, how often and for how much they buy.

    Each measure scores from 1 to 5, best last, and the segment is the three scores in that order.
    Customers with returns alone are left out.
    """
    customers = checkpointed(
        read_current_lines(spark, data_dir).where("customer_id is not null").groupBy("customer_id")
        .agg(F.max(sale_only(utc_date("sold_at"))).alias("last_day"), F.count_distinct(sale_only("receipt_id")).alias("receipts"),
             F.sum(signed("amount")).cast(SUM_MONEY).alias("spent"))
        .where("last_day is not null"))
    for value, score in (("last_day", "recency"), ("receipts", "frequency"), ("spent", "money")):
        customers = _scored(customers, value, score)
    return customers.select("customer_id", "last_day", "receipts", "spent", "recency", "frequency", "money",
                            F.concat("recency", "frequency", "money").alias("segment"))


CUSTOMER_SEGMENTS_SQL = f"""
WITH {CURRENT_LINES_SQL},
c AS (SELECT customer_id, max(CAST(timezone('UTC', sold_at) AS DATE)) FILTER (WHERE NOT is_return) AS last_day,
        count(DISTINCT receipt_id) FILTER (WHERE NOT is_return) AS receipts,
        sum(CASE WHEN is_return THEN -amount ELSE amount END)::DECIMAL(38,4) AS spent
      FROM current_lines WHERE customer_id IS NOT NULL GROUP BY ALL HAVING last_day IS NOT NULL),
s AS (SELECT *, (1 + 5 * (rank() OVER (ORDER BY last_day) - 1) // count(*) OVER ())::INT AS recency,
        (1 + 5 * (rank() OVER (ORDER BY receipts) - 1) // count(*) OVER ())::INT AS frequency,
        (1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER ())::INT AS money FROM c)
SELECT *, concat(recency, frequency, money) AS segment FROM s
"""
