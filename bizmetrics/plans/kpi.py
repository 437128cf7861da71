"""Pharmacy-chain dashboard tables built from current receipt lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizmetrics.functions.columns import SUM_MONEY, month_start, money_sum, qty_sum, sale_only, signed
from bizmetrics.operators import kpi as K
from bizmetrics.plans.assortment import CURRENT_LINES_SQL
from bizmetrics.session import checkpointed, partitions_for, session_settings
from bizmetrics.sources.receipts import current_lines, read_current_lines
from bizmetrics.sources.tables import read_table


def sales_kpis_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPIs per pharmacy and calendar month, unknown stores kept."""
    lines = read_current_lines(spark, data_dir).withColumn("month", month_start("sold_at"))
    out = K.sales_kpis(lines, ["month", "store_id"])
    return out.select("month", "store_id", "revenue", "returns", "net_revenue", "units", "receipts", "buyers",
                      "avg_receipt", "margin", "return_rate")


KPI_MEASURES_SQL = """
    coalesce(sum(amount) FILTER (WHERE NOT is_return), 0)::DECIMAL(38,4) AS revenue,
    coalesce(sum(amount) FILTER (WHERE is_return), 0)::DECIMAL(38,4) AS returns,
    coalesce(sum(qty) FILTER (WHERE NOT is_return), 0)::DECIMAL(38,3) AS units,
    count(DISTINCT receipt_id) FILTER (WHERE NOT is_return) AS receipts,
    count(DISTINCT customer_id) FILTER (WHERE NOT is_return) AS buyers"""

SALES_KPIS_MONTHLY_SQL = f"""
WITH {CURRENT_LINES_SQL},
k AS (
  SELECT date_trunc('month', timezone('UTC', sold_at))::DATE AS month, store_id, {KPI_MEASURES_SQL},
    coalesce(sum(amount - cost) FILTER (WHERE NOT is_return AND cost IS NOT NULL), 0)::DECIMAL(38,4) AS margin
  FROM current_lines GROUP BY ALL
)
SELECT month, store_id, revenue, returns, (revenue - returns)::DECIMAL(38,4) AS net_revenue, units, receipts, buyers,
  revenue::DOUBLE / nullif(receipts, 0) AS avg_receipt, margin,
  returns::DOUBLE / nullif(revenue::DOUBLE, 0) AS return_rate
FROM k
"""


#: A task of the cube holds up to 24 rows for each of its lines: 8 groupings, each for the sums and two distinct counts.
CUBE_LINES_PER_TASK = 100_000


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPI cube over month, region and category with every subtotal level."""
    loaded = read_table(spark, data_dir, "receipt_lines")
    with session_settings(spark, partitions_for(spark, loaded.count(), CUBE_LINES_PER_TASK)):
        return checkpointed(_cube_of_lines(spark, data_dir, current_lines(loaded)))


def _cube_of_lines(spark: SparkSession, data_dir: str, lines: DataFrame) -> DataFrame:
    stores = read_table(spark, data_dir, "pharmacies").select("store_id", "region")
    products = read_table(spark, data_dir, "products").select("product_id", "category")
    enriched = (lines.join(stores, "store_id", "left").join(products, "product_id", "left")
                .select(month_start("sold_at").alias("month"),
                        F.coalesce("region", F.lit("unknown")).alias("region"),
                        F.coalesce("category", F.lit("unknown")).alias("category"),
                        "receipt_id", "customer_id", "amount", "qty", "is_return"))
    # The cube multiplies its input by every grouping and distinct count, so lines are summed
    # per receipt first. Receipts with returns alone keep their groups but count nowhere.
    dimensions = ["month", "region", "category"]
    receipts = enriched.groupBy(*dimensions, "receipt_id", "customer_id").agg(
        F.sum(sale_only("amount")).alias("revenue"), F.sum(sale_only("qty")).alias("units"),
        F.bool_or(~F.col("is_return")).alias("sold"))
    out = K.kpi_cube(receipts, dimensions, {
        "revenue": money_sum("revenue"), "units": qty_sum("units"),
        "receipts": F.countDistinct(F.when(F.col("sold"), F.col("receipt_id"))),
        "buyers": F.countDistinct(F.when(F.col("sold"), F.col("customer_id")))})
    return out.select("level", *dimensions, "revenue", "units", "receipts", "buyers")


KPI_CUBE_SQL = f"""
WITH {CURRENT_LINES_SQL},
e AS (
  SELECT date_trunc('month', timezone('UTC', sold_at))::DATE AS month, coalesce(s.region, 'unknown') AS region,
    coalesce(p.category, 'unknown') AS category, l.*
  FROM current_lines l LEFT JOIN pharmacies s USING (store_id) LEFT JOIN products p USING (product_id)
)
SELECT grouping(month, region, category)::INT AS level, month, region, category,
  coalesce(sum(amount) FILTER (WHERE NOT is_return), 0)::DECIMAL(38,4) AS revenue,
  coalesce(sum(qty) FILTER (WHERE NOT is_return), 0)::DECIMAL(38,3) AS units,
  count(DISTINCT receipt_id) FILTER (WHERE NOT is_return) AS receipts,
  count(DISTINCT customer_id) FILTER (WHERE NOT is_return) AS buyers
FROM e GROUP BY CUBE (month, region, category)
"""


def kpi_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly net revenue per pharmacy over 2023-2024 with change, 3-month mean and year to date."""
    lines = read_current_lines(spark, data_dir)
    stores = lines.select("store_id").distinct()
    monthly = (lines.where((F.col("sold_at") >= F.lit("2023-01-01").cast("timestamp"))
                           & (F.col("sold_at") < F.lit("2025-01-01").cast("timestamp")))
               .groupBy("store_id", month_start("sold_at").alias("month"))
               .agg(F.sum(signed("amount")).alias("net")))
    # Stores with lines only outside the range still get their 24 zero months.
    monthly = monthly.unionByName(stores.select("store_id", F.lit("2023-01-01").cast("date").alias("month"),
                                                F.lit(0).cast(SUM_MONEY).alias("net")))
    monthly = monthly.groupBy("store_id", "month").agg(F.sum("net").alias("net"))
    out = K.monthly_trend(monthly, "store_id", "month", "net", "2023-01-01", 24)
    return out.select("store_id", "month", "net", F.col("prev_net").cast(SUM_MONEY).alias("prev_net"),
                      "change", "ma3", "ytd")


KPI_TREND_SQL = f"""
WITH {CURRENT_LINES_SQL},
s AS (SELECT DISTINCT store_id FROM current_lines),
m AS (SELECT (DATE '2023-01-01' + INTERVAL (i) MONTH)::DATE AS month FROM range(24) t(i)),
v AS (SELECT store_id, date_trunc('month', timezone('UTC', sold_at))::DATE AS month,
        sum(CASE WHEN is_return THEN -amount ELSE amount END) AS net
      FROM current_lines GROUP BY ALL),
d AS (SELECT s.store_id, m.month, coalesce(v.net, 0)::DECIMAL(38,4) AS net
      FROM s CROSS JOIN m LEFT JOIN v ON v.store_id = s.store_id AND v.month = m.month)
SELECT store_id, month, net,
  lag(net) OVER w AS prev_net,
  CASE WHEN lag(net) OVER w <> 0 THEN (net - lag(net) OVER w)::DOUBLE / (lag(net) OVER w)::DOUBLE END AS change,
  avg(net::DOUBLE) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS ma3,
  sum(net) OVER (PARTITION BY store_id, year(month) ORDER BY month)::DECIMAL(38,4) AS ytd
FROM d WINDOW w AS (PARTITION BY store_id ORDER BY month)
"""


def top_products_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten products with the highest net revenue in each region, with their share of the region."""
    lines = read_current_lines(spark, data_dir)
    stores = read_table(spark, data_dir, "pharmacies").select("store_id", "region")
    # Sum per (store, product) before the store join; the join then sees product totals.
    per_store = lines.groupBy("store_id", "product_id").agg(F.sum(signed("amount")).alias("net"))
    per_region = per_store.join(stores, "store_id").groupBy("region", "product_id").agg(F.sum("net").alias("net"))
    region_total = per_region.groupBy("region").agg(F.sum("net").alias("_total"))
    ranked = K.top_k(per_region, ["region"], [F.col("net").desc(), F.col("product_id").asc()], 10)
    return ranked.join(region_total, "region").select(
        "region", F.col("rank").cast("int").alias("rank"), "product_id", F.col("net").cast(SUM_MONEY).alias("net"),
        F.when(F.col("_total") != 0, F.col("net").cast("double") / F.col("_total").cast("double")).alias("share"))


TOP_PRODUCTS_PER_REGION_SQL = f"""
WITH {CURRENT_LINES_SQL},
n AS (SELECT region, product_id, sum(CASE WHEN is_return THEN -amount ELSE amount END) AS net
      FROM current_lines JOIN pharmacies USING (store_id) GROUP BY ALL)
SELECT region, row_number() OVER (PARTITION BY region ORDER BY net DESC, product_id)::INT AS rank, product_id,
  net::DECIMAL(38,4) AS net,
  CASE WHEN sum(net) OVER (PARTITION BY region) <> 0 THEN net::DOUBLE / (sum(net) OVER (PARTITION BY region))::DOUBLE END AS share
FROM n QUALIFY rank <= 10
"""

# The dashboard's current filter settings; None leaves a filter unset.
DASHBOARD_CATEGORIES = ("Лекарственные средства", "Витамины и БАД")
DASHBOARD_FROM, DASHBOARD_TO = "2024-03-01", "2024-09-01"
DASHBOARD_REGIONS = None


def filtered_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, units and receipts per month and category under the dashboard's field filters."""
    lines = read_current_lines(spark, data_dir).where(~F.col("is_return"))
    products = read_table(spark, data_dir, "products").select("product_id", "category")
    stores = read_table(spark, data_dir, "pharmacies").select("store_id", "region")
    df = lines.join(products, "product_id", "left")
    if DASHBOARD_REGIONS is not None:
        df = df.join(stores, "store_id", "left")
    pred = K.field_filter(
        values={"category": DASHBOARD_CATEGORIES, "region": DASHBOARD_REGIONS},
        ranges={"sold_at": (F.lit(DASHBOARD_FROM).cast("timestamp"), F.lit(DASHBOARD_TO).cast("timestamp"))})
    out = df.where(pred).groupBy(month_start("sold_at").alias("month"), "category").agg(
        money_sum("amount").alias("revenue"), qty_sum("qty").alias("units"),
        F.countDistinct("receipt_id").alias("receipts"))
    return out


FILTERED_METRICS_SQL = f"""
WITH {CURRENT_LINES_SQL}
SELECT date_trunc('month', timezone('UTC', sold_at))::DATE AS month, category,
  sum(amount)::DECIMAL(38,4) AS revenue, sum(qty)::DECIMAL(38,3) AS units, count(DISTINCT receipt_id) AS receipts
FROM current_lines JOIN products USING (product_id)
WHERE NOT is_return AND category IN ('Лекарственные средства', 'Витамины и БАД')
  AND timezone('UTC', sold_at) >= TIMESTAMP '2024-03-01' AND timezone('UTC', sold_at) < TIMESTAMP '2024-09-01'
GROUP BY ALL
"""
