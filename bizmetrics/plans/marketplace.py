"""Marketplace sales by seller."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizmetrics.functions.columns import month_start, ratio
from bizmetrics.operators.kpi import top_k
from bizmetrics.sources.tables import read_table


def marketplace_seller_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each seller's monthly sales, returns, orders, buyers and share of the marketplace.

    Order lines repeated in full count once. Lines whose order is missing or undated form
    the null month, and lines without a seller the null seller; a missing price, discount or
    quantity counts as 0.
    """
    zero = F.lit(0.0)
    value = F.coalesce("l_extendedprice", zero) * (1 - F.coalesce("l_discount", zero))
    returned = F.coalesce(F.col("l_returnflag") == "R", F.lit(False))
    # One row per seller and order before the joins: orders are then counted, not told apart.
    per_order = (read_table(spark, data_dir, "lineitem").distinct()
                 .groupBy(F.col("l_suppkey").alias("seller_id"), F.col("l_orderkey").alias("o_orderkey"))
                 .agg(F.sum(value).alias("sales"), F.sum(F.when(returned, value).otherwise(zero)).alias("returns"),
                      F.sum(F.when(returned, zero).otherwise(value)).alias("net_sales"),
                      F.sum(F.coalesce("l_quantity", zero)).alias("units")))
    orders = read_table(spark, data_dir, "orders").select("o_orderkey", "o_custkey", month_start("o_orderdate").alias("month"))
    monthly = per_order.join(orders, "o_orderkey", "left").groupBy("month", "seller_id").agg(
        *[F.sum(c).alias(c) for c in ("sales", "returns", "net_sales", "units")],
        F.count("*").alias("orders"), F.countDistinct("o_custkey").alias("buyers"))
    market = monthly.groupBy(F.col("month").alias("_month")).agg(F.sum("sales").alias("_market"))
    sellers = read_table(spark, data_dir, "supplier").join(
        read_table(spark, data_dir, "nation"), F.col("s_nationkey") == F.col("n_nationkey"), "left")
    return (monthly.join(market, F.col("month").eqNullSafe(F.col("_month")))
            .join(sellers, F.col("seller_id") == F.col("s_suppkey"), "left")
            .select("month", "seller_id", F.col("s_name").alias("seller_name"), F.col("n_name").alias("country"),
                    "sales", "returns", "net_sales", "units", "orders", "buyers",
                    ratio("returns", "sales").alias("return_rate"), ratio("sales", "_market").alias("share")))


MARKETPLACE_SELLER_MONTHLY_SQL = """
WITH li AS (SELECT DISTINCT * FROM lineitem),
v AS (SELECT date_trunc('month', o_orderdate)::DATE AS month, l_suppkey AS seller_id, l_orderkey, o_custkey,
        coalesce(l_extendedprice, 0) * (1 - coalesce(l_discount, 0)) AS value, coalesce(l_quantity, 0) AS qty,
        coalesce(l_returnflag = 'R', false) AS returned
      FROM li LEFT JOIN orders ON o_orderkey = l_orderkey),
m AS (SELECT month, seller_id, sum(value) AS sales, coalesce(sum(value) FILTER (WHERE returned), 0) AS returns,
        coalesce(sum(value) FILTER (WHERE NOT returned), 0) AS net_sales, sum(qty) AS units,
        count(DISTINCT l_orderkey) AS orders, count(DISTINCT o_custkey) AS buyers
      FROM v GROUP BY ALL)
SELECT month, seller_id, s_name AS seller_name, n_name AS country, sales, returns, net_sales, units, orders, buyers,
  returns / nullif(sales, 0) AS return_rate, sales / nullif(sum(sales) OVER (PARTITION BY month), 0) AS share
FROM m LEFT JOIN supplier ON s_suppkey = seller_id LEFT JOIN nation ON n_nationkey = s_nationkey
"""


def seller_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each month's marketplace sales the largest sellers hold.

    Sales and months are those of marketplace_seller_monthly. Lines without a seller count in
    the month's sales only. concentration is the sum of squared shares: 1 with a
    single seller, near 0 with many equal ones.
    """
    value = F.coalesce("l_extendedprice", F.lit(0.0)) * (1 - F.coalesce("l_discount", F.lit(0.0)))
    per_order = (read_table(spark, data_dir, "lineitem").distinct()
                 .groupBy("l_suppkey", F.col("l_orderkey").alias("o_orderkey")).agg(F.sum(value).alias("sales")))
    orders = read_table(spark, data_dir, "orders").select("o_orderkey", month_start("o_orderdate").alias("month"))
    sellers = per_order.join(orders, "o_orderkey", "left").groupBy("month", "l_suppkey").agg(F.sum("sales").alias("sales"))
    known = F.when(F.col("l_suppkey").isNotNull(), F.col("sales"))
    months = sellers.groupBy("month").agg(F.count("l_suppkey").alias("sellers"), F.sum("sales").alias("sales"), F.sum(known * known).alias("squares"))
    largest = (top_k(sellers.where("l_suppkey is not null"), ["month"], [F.desc("sales"), F.asc("l_suppkey")], 10)
               .groupBy(F.col("month").alias("of_month")).agg(F.max("sales").alias("top"), F.sum("sales").alias("top10")))
    return (months.join(largest, F.col("month").eqNullSafe(F.col("of_month")), "left")
            .select("month", "sellers", "sales", ratio("top", "sales").alias("top_share"), ratio("top10", "sales").alias("top10_share"),
                    ratio("squares", F.col("sales") * F.col("sales")).alias("concentration")))


SELLER_CONCENTRATION_SQL = """
WITH li AS (SELECT DISTINCT * FROM lineitem),
s AS (SELECT date_trunc('month', o_orderdate)::DATE AS month, l_suppkey, sum(coalesce(l_extendedprice, 0) * (1 - coalesce(l_discount, 0))) AS v
      FROM li LEFT JOIN orders ON o_orderkey = l_orderkey GROUP BY ALL),
r AS (SELECT *, sum(v) OVER (PARTITION BY month) AS total,
        row_number() OVER (PARTITION BY month ORDER BY l_suppkey IS NULL, v DESC) AS place FROM s)
SELECT month, count(l_suppkey) AS sellers, any_value(total) AS sales,
  max(v / nullif(total, 0)) FILTER (WHERE l_suppkey IS NOT NULL) AS top_share,
  sum(v / nullif(total, 0)) FILTER (WHERE l_suppkey IS NOT NULL AND place <= 10) AS top10_share,
  sum((v / nullif(total, 0)) ** 2) FILTER (WHERE l_suppkey IS NOT NULL) AS concentration
FROM r GROUP BY month
"""
