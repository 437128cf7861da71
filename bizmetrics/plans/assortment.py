"""Pharmacy assortment jobs: ABC, XYZ, the ABC-XYZ matrix, category structure, the full grid.

Every job reads the raw tables from ``data_dir`` and works on current receipt
lines (latest loaded version per line). Net values negate return lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizmetrics.functions.columns import SUM_MONEY, SUM_QTY, signed
from bizmetrics.operators.abc import classify_totals, xyz_classes
from bizmetrics.sources.receipts import read_current_lines
from bizmetrics.sources.tables import read_table

# Equivalent DuckDB SQL, shared by the tests of the jobs below: current receipt lines.
CURRENT_LINES_SQL = """
current_lines AS (
  SELECT * FROM receipt_lines
  QUALIFY row_number() OVER (PARTITION BY receipt_id, line_no ORDER BY loaded_at DESC) = 1
)"""


def _net_revenue_totals(lines: DataFrame, keys: list[str]) -> DataFrame:
    return lines.groupBy(*keys).agg(F.sum(signed("amount")).alias("revenue"))


def abc_products_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """ABC classes of products by net revenue over all current receipt lines."""
    totals = _net_revenue_totals(read_current_lines(spark, data_dir), ["product_id"])
    out = classify_totals(totals, "product_id", "revenue")
    return out.select("product_id", F.col("revenue").cast(SUM_MONEY).alias("revenue"),
                      "share", "prior_share", "abc_class")


def _abc_sql(keys: str, by: str, table: str, total: str) -> str:
    part = f"PARTITION BY {by}" if by else ""
    return f"""
  SELECT *,
    CASE WHEN {total} > 0 THEN {total} END AS pos,
    sum(CASE WHEN {total} > 0 THEN {total} ELSE 0 END) OVER ({part}) AS den,
    coalesce(sum(CASE WHEN {total} > 0 THEN {total} ELSE 0 END) OVER ({part} ORDER BY {total} DESC, {keys}
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS prior
  FROM {table}"""


def _abc_select(total: str) -> str:
    return f"""
    CASE WHEN {total} > 0 AND den > 0 THEN {total}::DOUBLE / den::DOUBLE END AS share,
    CASE WHEN den > 0 THEN prior::DOUBLE / den::DOUBLE END AS prior_share,
    CASE WHEN {total} <= 0 THEN 'C' WHEN prior < 0.80 * den THEN 'A'
         WHEN prior < 0.95 * den THEN 'B' ELSE 'C' END"""


ABC_PRODUCTS_REVENUE_SQL = f"""
WITH {CURRENT_LINES_SQL},
totals AS (
  SELECT product_id, sum(CASE WHEN is_return THEN -amount ELSE amount END) AS revenue
  FROM current_lines GROUP BY product_id
),
ranked AS ({_abc_sql('product_id', '', 'totals', 'revenue')})
SELECT product_id, revenue::DECIMAL(38,4) AS revenue, {_abc_select('revenue')} AS abc_class
FROM ranked
"""


def abc_by_pharmacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """ABC classes of products by net revenue, computed separately inside each pharmacy."""
    totals = _net_revenue_totals(read_current_lines(spark, data_dir), ["store_id", "product_id"])
    out = classify_totals(totals, "product_id", "revenue", by=["store_id"])
    return out.select("store_id", "product_id", F.col("revenue").cast(SUM_MONEY).alias("revenue"),
                      "share", "prior_share", "abc_class")


ABC_BY_PHARMACY_SQL = f"""
WITH {CURRENT_LINES_SQL},
totals AS (
  SELECT store_id, product_id, sum(CASE WHEN is_return THEN -amount ELSE amount END) AS revenue
  FROM current_lines GROUP BY store_id, product_id
),
ranked AS ({_abc_sql('product_id', 'store_id', 'totals', 'revenue')})
SELECT store_id, product_id, revenue::DECIMAL(38,4) AS revenue, {_abc_select('revenue')} AS abc_class
FROM ranked
"""


def abc_multi_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """ABC class of each product by units, net revenue and margin, with the combined code.

    The three measures are aggregated in one pass and unpivoted, so one grouped
    classification orders each measure on its own; a pivot turns the classes back
    into columns.
    """
    lines = read_current_lines(spark, data_dir)
    margin = F.when(F.col("cost").isNotNull(), signed(F.col("amount") - F.col("cost")))
    totals = lines.groupBy("product_id").agg(
        F.sum(signed("qty")).alias("units"),
        F.sum(signed("amount")).alias("revenue"),
        F.coalesce(F.sum(margin), F.lit(0)).alias("margin"))
    measures = ["units", "revenue", "margin"]
    long = totals.select("product_id", *[F.col(m).cast(SUM_MONEY).alias(m) for m in measures]).unpivot(
        "product_id", measures, "measure", "total")
    ranked = classify_totals(long, "product_id", "total", by=["measure"])
    classes = ranked.groupBy("product_id").pivot("measure", measures).agg(F.first("abc_class"))
    out = totals.join(classes.select("product_id", *[F.col(m).alias(f"{m}_class") for m in measures]), "product_id")
    return out.select(
        "product_id",
        F.col("units").cast(SUM_QTY).alias("units"),
        F.col("revenue").cast(SUM_MONEY).alias("revenue"),
        F.col("margin").cast(SUM_MONEY).alias("margin"),
        "units_class", "revenue_class", "margin_class",
        F.concat("units_class", "revenue_class", "margin_class").alias("code"))


ABC_MULTI_MEASURE_SQL = f"""
WITH {CURRENT_LINES_SQL},
totals AS (
  SELECT product_id,
    sum(CASE WHEN is_return THEN -qty ELSE qty END) AS units,
    sum(CASE WHEN is_return THEN -amount ELSE amount END) AS revenue,
    coalesce(sum(CASE WHEN cost IS NULL THEN NULL WHEN is_return THEN -(amount - cost) ELSE amount - cost END), 0) AS margin
  FROM current_lines GROUP BY product_id
),
u AS (SELECT product_id, units, {_abc_select('units')} AS units_class FROM ({_abc_sql('product_id', '', 'totals', 'units')})),
r AS (SELECT product_id, revenue, {_abc_select('revenue')} AS revenue_class FROM ({_abc_sql('product_id', '', 'totals', 'revenue')})),
m AS (SELECT product_id, margin, {_abc_select('margin')} AS margin_class FROM ({_abc_sql('product_id', '', 'totals', 'margin')}))
SELECT u.product_id, units::DECIMAL(38,3) AS units, revenue::DECIMAL(38,4) AS revenue, margin::DECIMAL(38,4) AS margin,
  units_class, revenue_class, margin_class, units_class || revenue_class || margin_class AS code
FROM u JOIN r USING (product_id) JOIN m USING (product_id)
"""

# Demand stability range: the 24 calendar months of 2023 and 2024.
XYZ_START, XYZ_END, XYZ_MONTHS = "2023-01-01", "2025-01-01", 24


def _xyz(lines: DataFrame, items: list[str] | None = None) -> DataFrame:
    in_range = lines.filter((F.col("sold_at") >= F.lit(XYZ_START).cast("timestamp"))
                            & (F.col("sold_at") < F.lit(XYZ_END).cast("timestamp")))
    return xyz_classes(in_range, items or ["product_id"], signed("qty"), F.trunc(F.to_date("sold_at"), "month"),
                       XYZ_MONTHS)


def xyz_demand_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """XYZ class of each product from the variation of its monthly net units over 2023-2024."""
    return _xyz(read_current_lines(spark, data_dir))


def xyz_by_pharmacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """XYZ class of each product inside each pharmacy from its monthly net units over 2023-2024.

    Store-level stability is what replenishment decides on: a product steady
    chain-wide can be erratic in one store.
    """
    return _xyz(read_current_lines(spark, data_dir), ["store_id", "product_id"])


XYZ_DEMAND_STABILITY_SQL = f"""
WITH {CURRENT_LINES_SQL},
monthly AS (
  SELECT product_id, date_trunc('month', timezone('UTC', sold_at)) AS m,
         sum(CASE WHEN is_return THEN -qty ELSE qty END) AS q
  FROM current_lines
  WHERE timezone('UTC', sold_at) >= TIMESTAMP '2023-01-01' AND timezone('UTC', sold_at) < TIMESTAMP '2025-01-01'
  GROUP BY ALL
),
s AS (SELECT product_id, sum(q) AS s, sum(q * q) AS s2 FROM monthly GROUP BY product_id)
SELECT product_id, 24 AS periods, s::DECIMAL(38,3) AS total_units, s::DOUBLE / 24 AS mean_units,
  CASE WHEN s > 0 THEN sqrt(greatest((24 * s2 - s * s)::DOUBLE, 0)) / s::DOUBLE END AS cv,
  CASE WHEN s <= 0 THEN 'Z' WHEN 100 * (24 * s2 - s * s) <= s * s THEN 'X'
       WHEN 16 * (24 * s2 - s * s) <= s * s THEN 'Y' ELSE 'Z' END AS xyz_class
FROM s
"""


XYZ_BY_PHARMACY_SQL = f"""
WITH {CURRENT_LINES_SQL},
monthly AS (
  SELECT store_id, product_id, date_trunc('month', timezone('UTC', sold_at)) AS m,
         sum(CASE WHEN is_return THEN -qty ELSE qty END) AS q
  FROM current_lines
  WHERE timezone('UTC', sold_at) >= TIMESTAMP '2023-01-01' AND timezone('UTC', sold_at) < TIMESTAMP '2025-01-01'
  GROUP BY ALL
),
s AS (SELECT store_id, product_id, sum(q) AS s, sum(q * q) AS s2 FROM monthly GROUP BY ALL)
SELECT store_id, product_id, 24 AS periods, s::DECIMAL(38,3) AS total_units, s::DOUBLE / 24 AS mean_units,
  CASE WHEN s > 0 THEN sqrt(greatest((24 * s2 - s * s)::DOUBLE, 0)) / s::DOUBLE END AS cv,
  CASE WHEN s <= 0 THEN 'Z' WHEN 100 * (24 * s2 - s * s) <= s * s THEN 'X'
       WHEN 16 * (24 * s2 - s * s) <= s * s THEN 'Y' ELSE 'Z' END AS xyz_class
FROM s
"""


def abc_xyz_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's ABC-XYZ cell with the cell's product count and revenue share."""
    lines = read_current_lines(spark, data_dir)
    abc = classify_totals(_net_revenue_totals(lines, ["product_id"]), "product_id", "revenue")
    xyz = _xyz(lines).select("product_id", "xyz_class")
    both = (abc.select("product_id", "abc_class", "revenue").join(xyz, "product_id")
            .withColumn("cell", F.concat("abc_class", "xyz_class"))
            .withColumn("_pos", F.when(F.col("revenue") > 0, F.col("revenue")).otherwise(F.lit(0))))
    # At most nine cells: the per-cell table and the overall total are of fixed size.
    cells = both.groupBy("cell").agg(F.count("*").alias("cell_products"), F.sum("_pos").alias("_cell_pos"))
    overall = cells.agg(F.sum("_cell_pos").alias("_all_pos"))
    cells = cells.crossJoin(F.broadcast(overall)).select(
        "cell", "cell_products",
        F.when(F.col("_all_pos") > 0, F.col("_cell_pos").cast("double") / F.col("_all_pos").cast("double"))
        .alias("cell_revenue_share"))
    return both.join(F.broadcast(cells), "cell").select(
        "product_id", "abc_class", "xyz_class", "cell", F.col("revenue").cast(SUM_MONEY).alias("revenue"),
        "cell_products", "cell_revenue_share")


ABC_XYZ_MATRIX_SQL = f"""
WITH a AS ({ABC_PRODUCTS_REVENUE_SQL}),
x AS ({XYZ_DEMAND_STABILITY_SQL}),
b AS (SELECT a.product_id, abc_class, xyz_class, abc_class || xyz_class AS cell, revenue
      FROM a JOIN x USING (product_id))
SELECT product_id, abc_class, xyz_class, cell, revenue,
  count(*) OVER (PARTITION BY cell) AS cell_products,
  sum(CASE WHEN revenue > 0 THEN revenue ELSE 0 END) OVER (PARTITION BY cell)::DOUBLE
    / nullif(sum(CASE WHEN revenue > 0 THEN revenue ELSE 0 END) OVER (), 0)::DOUBLE AS cell_revenue_share
FROM b
"""


def category_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by category and subcategory with product counts and shares of the parent node.

    Lines are reduced to one row per product before the join to the catalogue, so
    the join and the rollup work on product totals, not on lines.
    """
    per_product = _net_revenue_totals(read_current_lines(spark, data_dir), ["product_id"])
    products = read_table(spark, data_dir, "products").select("product_id", "category", "subcategory")
    known = per_product.join(products, "product_id")
    nodes = (known.rollup("category", "subcategory")
             .agg(F.sum("revenue").alias("revenue"), F.count("product_id").alias("products"),
                  F.grouping_id().alias("_gid")))
    level = F.when(F.col("_gid") == 3, "total").when(F.col("_gid") == 1, "category").otherwise("subcategory")
    nodes = nodes.withColumn("level", level)
    parents = nodes.select(F.col("level").alias("_plevel"), F.col("category").alias("_pcat"),
                           F.col("revenue").alias("_prev"))
    parent_level = F.when(F.col("level") == "category", "total").when(F.col("level") == "subcategory", "category")
    joined = nodes.withColumn("_want", parent_level).join(
        parents,
        (F.col("_want") == F.col("_plevel"))
        & ((F.col("_plevel") == "total") | (F.col("category") == F.col("_pcat"))),
        "left")
    share = F.when(F.col("_prev") != 0, F.col("revenue").cast("double") / F.col("_prev").cast("double"))
    return joined.select(
        "level", "category", F.when(F.col("level") == "subcategory", F.col("subcategory")).alias("subcategory"),
        F.col("revenue").cast(SUM_MONEY).alias("revenue"), F.col("products").cast("bigint").alias("products"),
        share.alias("share_of_parent"))


CATEGORY_STRUCTURE_SQL = f"""
WITH {CURRENT_LINES_SQL},
pp AS (
  SELECT l.product_id, p.category, p.subcategory, sum(CASE WHEN is_return THEN -amount ELSE amount END) AS revenue
  FROM current_lines l JOIN products p USING (product_id) GROUP BY ALL
),
n AS (
  SELECT CASE grouping(category, subcategory) WHEN 3 THEN 'total' WHEN 1 THEN 'category' ELSE 'subcategory' END AS level,
    category, subcategory, sum(revenue) AS revenue, count(*) AS products
  FROM pp GROUP BY ROLLUP (category, subcategory)
)
SELECT n.level, n.category, n.subcategory, n.revenue::DECIMAL(38,4) AS revenue, n.products,
  CASE WHEN p.revenue <> 0 THEN n.revenue::DOUBLE / p.revenue::DOUBLE END AS share_of_parent
FROM n LEFT JOIN n p ON (n.level = 'category' AND p.level = 'total')
                     OR (n.level = 'subcategory' AND p.level = 'category' AND p.category = n.category)
"""


def product_store_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold for every catalogue product in every pharmacy, 0 where nothing sold.

    Lines are summed per (product, store) first; the grid itself is the product of
    the two dimensions, which is the size of the requested output, and the sparse
    totals are joined onto it.
    """
    lines = read_current_lines(spark, data_dir)
    products = read_table(spark, data_dir, "products").select("product_id")
    stores = read_table(spark, data_dir, "pharmacies").select("store_id")
    totals = lines.groupBy("product_id", "store_id").agg(F.sum(signed("qty")).alias("_units"))
    grid = products.crossJoin(stores)
    return grid.join(totals, ["product_id", "store_id"], "left").select(
        "product_id", "store_id", F.coalesce(F.col("_units"), F.lit(0)).cast(SUM_QTY).alias("units"))


PRODUCT_STORE_GRID_SQL = f"""
WITH {CURRENT_LINES_SQL},
t AS (SELECT product_id, store_id, sum(CASE WHEN is_return THEN -qty ELSE qty END) AS u FROM current_lines GROUP BY ALL)
SELECT p.product_id, s.store_id, coalesce(t.u, 0)::DECIMAL(38,3) AS units
FROM products p CROSS JOIN pharmacies s LEFT JOIN t ON t.product_id = p.product_id AND t.store_id = s.store_id
"""

