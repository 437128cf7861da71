"""Running a pharmacy: whether it scales, and how its stock moves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizmetrics.functions.columns import SUM_MONEY, SUM_QTY, month_start, qty_sum, ratio, return_only, sale_only, signed
from bizmetrics.operators.dedup import latest_per_key
from bizmetrics.operators.economics import growth_scenarios
from bizmetrics.plans.assortment import CURRENT_LINES_SQL
from bizmetrics.plans.invoices import INVOICE_LINES_SQL
from bizmetrics.sources.invoices import goods_lines
from bizmetrics.sources.receipts import LINE_KEY, read_current_lines
from bizmetrics.sources.tables import read_table

YEAR = 2024


def unit_economics_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit economics of each pharmacy in 2024, as it was and with each lever moved by a tenth.

    Shows whether a pharmacy earns on each visitor, and which lever raises its profit most.
    Pharmacies without management reports are left out; those without receipts sold nothing.
    """
    reports = (latest_per_key(read_table(spark, data_dir, "pharmacy_reports"), ["report_id"], "sent_at")
               .where(F.year("month") == YEAR).groupBy("store_id")
               .agg(*[F.sum(c).alias(c) for c in ("visitors", "advertising", "overheads")]))
    sales = (read_current_lines(spark, data_dir).where(F.year("sold_at") == YEAR).groupBy("store_id")
             .agg(F.countDistinct(sale_only("receipt_id")).alias("orders"), F.sum(signed("amount")).alias("revenue"),
                  F.sum(signed(F.coalesce("cost", "amount"))).alias("cost")))
    return growth_scenarios(reports.join(sales, "store_id", "left").fillna(0, ["orders", "revenue", "cost"]))


UNIT_ECONOMICS_SCENARIOS_SQL = f"""
WITH {CURRENT_LINES_SQL},
rp AS (SELECT * FROM pharmacy_reports QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY sent_at DESC) = 1),
r AS (SELECT store_id, sum(visitors) AS vis, sum(advertising) AS adv, sum(overheads) AS fix FROM rp
      WHERE year(month) = 2024 GROUP BY ALL),
s AS (SELECT store_id, count(DISTINCT receipt_id) FILTER (WHERE NOT is_return) AS n,
        sum(CASE WHEN is_return THEN -amount ELSE amount END) AS rev,
        sum(CASE WHEN is_return THEN -coalesce(cost, amount) ELSE coalesce(cost, amount) END) AS cst
      FROM current_lines WHERE year(timezone('UTC', sold_at)) = 2024 GROUP BY ALL),
x AS (SELECT r.*, coalesce(n, 0) AS n, coalesce(rev, 0) AS rev, coalesce(cst, 0) AS cst FROM r LEFT JOIN s USING (store_id)),
m(scenario, v, k, p, c, a) AS (VALUES ('base', 1.0, 1.0, 1.0, 1.0, 1.0), ('visitors', 1.1, 1.0, 1.0, 1.0, 1.0),
  ('conversion', 1.0, 1.1, 1.0, 1.0, 1.0), ('order_value', 1.0, 1.0, 1.1, 1.0, 1.0),
  ('order_cost', 1.0, 1.0, 1.0, 0.9, 1.0), ('advertising', 1.0, 1.0, 1.0, 1.0, 0.9)),
y AS (SELECT *, k::DOUBLE * (p * rev - c * cst)::DOUBLE - (a * adv)::DOUBLE AS margin FROM x CROSS JOIN m),
z AS (SELECT *, v::DOUBLE * margin - fix::DOUBLE AS profit FROM y)
SELECT store_id, scenario, k::DOUBLE * n / nullif(vis, 0) AS conversion, p::DOUBLE * rev::DOUBLE / nullif(n, 0) AS order_value,
  c::DOUBLE * cst::DOUBLE / nullif(n, 0) AS order_cost, a::DOUBLE * adv::DOUBLE / nullif(vis, 0) AS visitor_cost,
  margin / nullif(vis, 0) AS visitor_profit, profit::DECIMAL(38,5) AS profit,
  (profit - first(profit) OVER (PARTITION BY store_id ORDER BY scenario <> 'base'))::DECIMAL(38,5) AS gain
FROM z
"""


def pharmacy_stock_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goods received on invoices against goods sold: monthly movement and running balance per pharmacy and product.

    Balances start from 0, since the opening stock is unknown, and may be negative. Invoices
    without a readable date or pharmacy are left out.
    """
    key = ["store_id", "product_id", "month"]
    none = F.lit(0).cast(SUM_QTY)
    received = (goods_lines(read_table(spark, data_dir, "invoice_exports")).where("invoice_date is not null and store_id is not null")
                .groupBy("store_id", F.col("product_code").alias("product_id"), F.trunc("invoice_date", "month").alias("month"))
                .agg(qty_sum("qty").alias("received"), none.alias("sold"), none.alias("returned")))
    sold = (read_current_lines(spark, data_dir).groupBy("store_id", "product_id", month_start("sold_at").alias("month"))
            .agg(none.alias("received"), qty_sum(sale_only("qty")).alias("sold"), qty_sum(return_only("qty")).alias("returned")))
    moved = received.unionByName(sold).groupBy(*key).agg(*[qty_sum(c).alias(c) for c in ("received", "sold", "returned")])
    # A product has one row a month in each pharmacy, so these windows stay short.
    so_far = Window.partitionBy("store_id", "product_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return (moved.withColumn("change", (F.col("received") - F.col("sold") + F.col("returned")).cast(SUM_QTY))
            .withColumn("balance", F.sum("change").over(so_far).cast(SUM_QTY)))


PHARMACY_STOCK_MOVEMENT_SQL = f"""
WITH {CURRENT_LINES_SQL}, {INVOICE_LINES_SQL},
u AS (
  SELECT store_id, product_code AS product_id, date_trunc('month', invoice_date)::DATE AS month, coalesce(qty, 0) AS r, 0 AS s, 0 AS b
  FROM il WHERE invoice_date IS NOT NULL AND store_id IS NOT NULL
  UNION ALL
  SELECT store_id, product_id, date_trunc('month', timezone('UTC', sold_at))::DATE, 0,
    CASE WHEN is_return THEN 0 ELSE qty END, CASE WHEN is_return THEN qty ELSE 0 END FROM current_lines
),
m AS (SELECT store_id, product_id, month, sum(r)::DECIMAL(38,3) AS received, sum(s)::DECIMAL(38,3) AS sold,
        sum(b)::DECIMAL(38,3) AS returned FROM u GROUP BY ALL)
SELECT *, (received - sold + returned)::DECIMAL(38,3) AS change,
  sum(received - sold + returned) OVER (PARTITION BY store_id, product_id ORDER BY month)::DECIMAL(38,3) AS balance
FROM m
"""


def sales_restatement_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pharmacy's monthly revenue as known when the month was closed, and as known today.

    A month is closed one day after its end. late is revenue of lines that were first loaded
    after that, corrected what later versions of known lines changed.
    """
    line = Window.partitionBy(*LINE_KEY)
    month = month_start("sold_at")
    versions = (read_table(spark, data_dir, "receipt_lines").dropDuplicates([*LINE_KEY, "loaded_at"])
                .select("store_id", month.alias("month"), signed("amount").alias("net"), "loaded_at",
                        F.date_add(F.add_months(month, 1), 1).cast("timestamp").alias("closed"),
                        F.lead("loaded_at").over(line.orderBy("loaded_at")).alias("replaced"), F.min("loaded_at").over(line).alias("first")))
    reported = F.expr("loaded_at < closed and coalesce(replaced >= closed, true)")
    current = F.col("replaced").isNull()

    def total(which: Column) -> Column:
        return F.coalesce(F.sum(F.when(which, F.col("net"))), F.lit(0)).cast(SUM_MONEY)

    out = versions.where(reported | current).groupBy("store_id", "month").agg(
        total(reported).alias("reported"), total(current & (F.col("first") >= F.col("closed"))).alias("late"), total(current).alias("current"))
    return out.select("store_id", "month", "reported", "late", F.expr("current - reported - late").cast(SUM_MONEY).alias("corrected"), "current",
                      ratio(F.col("current") - F.col("reported"), "reported").alias("change"))


SALES_RESTATEMENT_MONTHLY_SQL = """
WITH v AS (SELECT DISTINCT receipt_id, line_no, loaded_at, store_id, date_trunc('month', timezone('UTC', sold_at))::DATE AS month,
             CASE WHEN is_return THEN -amount ELSE amount END AS net FROM receipt_lines),
c AS (SELECT DISTINCT month, timezone('UTC', month + INTERVAL 1 MONTH + INTERVAL 1 DAY) AS closed FROM v),
closing AS (SELECT v.*, c.month AS for_month FROM v JOIN c ON loaded_at < closed
            QUALIFY row_number() OVER (PARTITION BY receipt_id, line_no, c.month ORDER BY loaded_at DESC) = 1),
now AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY receipt_id, line_no ORDER BY loaded_at DESC) = 1),
parts AS (
  SELECT store_id, month, net AS reported, 0 AS late, 0 AS cur FROM closing WHERE for_month = month
  UNION ALL
  SELECT n.store_id, n.month, 0, CASE WHEN k.receipt_id IS NULL THEN n.net ELSE 0 END, n.net
  FROM now n LEFT JOIN closing k ON k.receipt_id = n.receipt_id AND k.line_no = n.line_no AND k.for_month = n.month)
SELECT store_id, month, sum(reported)::DECIMAL(38,4) AS reported, sum(late)::DECIMAL(38,4) AS late,
  (sum(cur) - sum(reported) - sum(late))::DECIMAL(38,4) AS corrected, sum(cur)::DECIMAL(38,4) AS current,
  (sum(cur) - sum(reported))::DOUBLE / nullif(sum(reported), 0)::DOUBLE AS change
FROM parts GROUP BY ALL
"""
