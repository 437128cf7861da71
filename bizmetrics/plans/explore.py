"""Exploratory analysis of current receipt lines: profiles, amount histogram, amount outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizmetrics.operators.explore import equal_width_histogram, iqr_outliers, profile_columns
from bizmetrics.plans.assortment import CURRENT_LINES_SQL
from bizmetrics.session import checkpointed, partitions_for, session_settings
from bizmetrics.sources.receipts import current_lines, read_current_lines
from bizmetrics.sources.tables import SCHEMAS, read_table

PROFILE_COLUMNS = SCHEMAS["receipt_lines"].fieldNames()
#: A task that counts values holds up to one for each column of its lines.
LINES_PER_TASK = 200_000


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact profile of every column of the current receipt lines."""
    loaded = read_table(spark, data_dir, "receipt_lines")
    with session_settings(spark, partitions_for(spark, loaded.count(), LINES_PER_TASK)):
        return checkpointed(profile_columns(current_lines(loaded).select(*PROFILE_COLUMNS), exact=True))


def column_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate profile (sketch-based distinct counts and quartiles) for very large tables."""
    return profile_columns(read_current_lines(spark, data_dir).select(*PROFILE_COLUMNS), exact=False)


# Equivalent DuckDB SQL, for the tests: one SELECT per column, stacked.
COLUMN_PROFILE_SQL = f"""
WITH {CURRENT_LINES_SQL},
p(column_name, rows, nulls, "distinct", min_value, max_value, mean, stddev, q1, median, q3) AS (
""" + "\nUNION ALL ".join(
    "SELECT '{c}', count(*), count(*) - count({c}), count(DISTINCT {c}), {mn}, {mx}, {st} FROM current_lines".format(
        c=c,
        mn=(f"strftime(timezone('UTC', min({c})), '%Y-%m-%d %H:%M:%S.%f')" if c in ("sold_at", "loaded_at")
            else f"CAST(min({c}) AS VARCHAR)"),
        mx=(f"strftime(timezone('UTC', max({c})), '%Y-%m-%d %H:%M:%S.%f')" if c in ("sold_at", "loaded_at")
            else f"CAST(max({c}) AS VARCHAR)"),
        st=(f"avg({c}::DOUBLE), stddev_samp({c}::DOUBLE), quantile_cont({c}::DOUBLE, 0.25), "
            f"quantile_cont({c}::DOUBLE, 0.5), quantile_cont({c}::DOUBLE, 0.75)"
            if c in ("receipt_id", "line_no", "store_id", "product_id", "customer_id", "qty", "amount", "cost")
            else "NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE"))
    for c in PROFILE_COLUMNS) + """
)
SELECT * FROM p
"""


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width histogram of sale-line amounts in 20 bins."""
    sales = read_current_lines(spark, data_dir).where(~F.col("is_return")).select("amount")
    return equal_width_histogram(sales, "amount", 20)


AMOUNT_HISTOGRAM_SQL = f"""
WITH {CURRENT_LINES_SQL},
s AS (SELECT amount AS v FROM current_lines WHERE NOT is_return),
r AS (SELECT min(v) AS lo, max(v) AS hi FROM s),
b AS (
  SELECT CASE WHEN hi = lo THEN 1 ELSE least(20, 1 + (
    SELECT max(k) FROM range(0, 21) t(k) WHERE 20 * (v - lo) >= k * (hi - lo))) END AS bin
  FROM s, r
),
c AS (SELECT bin, count(*) AS lines FROM b GROUP BY bin)
SELECT g.i::INT AS bin, lo::DOUBLE + (g.i - 1) * (hi - lo)::DOUBLE / 20 AS lower,
  lo::DOUBLE + g.i * (hi - lo)::DOUBLE / 20 AS upper, coalesce(c.lines, 0) AS lines
FROM range(1, 21) g(i) CROSS JOIN r LEFT JOIN c ON c.bin = g.i
"""


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale lines whose amount lies more than 1.5 IQR outside their product category's quartiles."""
    sales = read_current_lines(spark, data_dir).where(~F.col("is_return")).select("receipt_id", "line_no",
                                                                                  "product_id", "amount")
    products = read_table(spark, data_dir, "products").select("product_id", "category")
    known = sales.join(products, "product_id")
    out = iqr_outliers(known, "amount", ["category"], 1.5)
    return out.select("receipt_id", "line_no", "category", "amount", "q1", "q3", "direction")


AMOUNT_OUTLIERS_SQL = f"""
WITH {CURRENT_LINES_SQL},
s AS (SELECT receipt_id, line_no, category, amount FROM current_lines JOIN products USING (product_id)
      WHERE NOT is_return),
q AS (SELECT category, quantile_cont(amount::DOUBLE, 0.25) AS q1, quantile_cont(amount::DOUBLE, 0.75) AS q3
      FROM s GROUP BY category)
SELECT receipt_id, line_no, category, amount, q1, q3,
  CASE WHEN amount < q1 - 1.5 * (q3 - q1) THEN 'low' ELSE 'high' END AS direction
FROM s JOIN q USING (category)
WHERE amount < q1 - 1.5 * (q3 - q1) OR amount > q3 + 1.5 * (q3 - q1)
"""
