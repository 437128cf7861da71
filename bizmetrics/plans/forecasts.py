"""Per-pharmacy daily revenue forecast for the 28 days after the observed two years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizmetrics.functions.columns import signed
from bizmetrics.operators.forecast import day_range, fit_trend_weekday, forecast_days
from bizmetrics.plans.assortment import CURRENT_LINES_SQL
from bizmetrics.sources.receipts import read_current_lines

FIT_START, FIT_END = "2023-01-01", "2024-12-31"
HORIZON_START, HORIZON_END = "2025-01-01", "2025-01-28"


def pharmacy_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily net revenue forecast per pharmacy from a trend-plus-weekday fit over 2023-2024."""
    lines = read_current_lines(spark, data_dir)
    stores = lines.select("store_id").distinct()
    daily = (lines.withColumn("day", F.to_date("sold_at"))
             .where((F.col("day") >= F.lit(FIT_START).cast("date")) & (F.col("day") <= F.lit(FIT_END).cast("date")))
             .groupBy("store_id", "day").agg(F.sum(signed("amount")).alias("y")))
    calendar = day_range(spark, FIT_START, FIT_END)
    coef = fit_trend_weekday(daily, ["store_id"], calendar, [], stores, FIT_START)
    out = forecast_days(coef, ["store_id"], day_range(spark, HORIZON_START, HORIZON_END), [], FIT_START)
    return out.select("store_id", "day", "forecast")


# Equivalent DuckDB SQL, for the tests: a dense zero-filled series and population moments per weekday.
PHARMACY_REVENUE_FORECAST_SQL = f"""
WITH {CURRENT_LINES_SQL},
s AS (SELECT DISTINCT store_id FROM current_lines),
c AS (SELECT d::DATE AS day FROM range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 DAY) t(d)),
v AS (SELECT store_id, CAST(timezone('UTC', sold_at) AS DATE) AS day,
        sum(CASE WHEN is_return THEN -amount ELSE amount END)::DOUBLE AS y FROM current_lines GROUP BY ALL),
x AS (SELECT s.store_id, c.day, (c.day - DATE '2023-01-01')::DOUBLE AS t, isodow(c.day) AS w, coalesce(v.y, 0) AS y
      FROM s CROSS JOIN c LEFT JOIN v ON v.store_id = s.store_id AND v.day = c.day),
m AS (SELECT store_id, w, count(*) AS n, avg(t) AS mt, avg(y) AS my, covar_pop(t, y) AS cty, var_pop(t) AS vt
      FROM x GROUP BY ALL),
b AS (SELECT store_id, sum(n * cty) / sum(n * vt) AS b FROM m GROUP BY ALL),
h AS (SELECT d::DATE AS day FROM range(DATE '2025-01-01', DATE '2025-01-29', INTERVAL 1 DAY) t(d))
SELECT m.store_id, h.day, greatest(0, m.my - b.b * m.mt + b.b * (h.day - DATE '2023-01-01')) AS forecast
FROM m JOIN b USING (store_id) JOIN h ON isodow(h.day) = m.w
"""
