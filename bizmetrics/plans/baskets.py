"""Which products, and which subcategories, are bought together in one receipt."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizmetrics.operators import baskets as B
from bizmetrics.plans.assortment import CURRENT_LINES_SQL
from bizmetrics.sources.receipts import read_current_lines
from bizmetrics.sources.tables import read_table


def _sale_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    sales = read_current_lines(spark, data_dir).where(~F.col("is_return"))
    return B.basket_items(sales, "receipt_id", "product_id")


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts holding each unordered product pair (sale lines; a product counts once per receipt)."""
    pairs = B.pair_counts(_sale_baskets(spark, data_dir))
    return pairs.select(F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"),
                        F.col("baskets").alias("receipts"))


BASKETS_SQL = f"""
{CURRENT_LINES_SQL},
bi AS (SELECT DISTINCT receipt_id, product_id FROM current_lines WHERE NOT is_return)"""

BASKET_PAIRS_SQL = f"""
WITH {BASKETS_SQL}
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS receipts
FROM bi a JOIN bi b ON a.receipt_id = b.receipt_id AND a.product_id < b.product_id
GROUP BY ALL
"""


def basket_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Association rules a -> b seen in at least two receipts, the ten with the highest lift per product."""
    return B.association_rules(_sale_baskets(spark, data_dir), min_count=2, top_k=10)


BASKET_RULES_SQL = f"""
WITH {BASKETS_SQL},
n AS (SELECT count(DISTINCT receipt_id) AS n FROM bi),
c AS (SELECT product_id, count(*) AS n_a FROM bi GROUP BY product_id),
p AS (SELECT a.product_id AS x, b.product_id AS y, count(*) AS nab
      FROM bi a JOIN bi b ON a.receipt_id = b.receipt_id AND a.product_id <> b.product_id
      GROUP BY ALL HAVING count(*) >= 2),
r AS (SELECT x AS antecedent, y AS consequent, nab AS pair_receipts,
        nab / n.n::DOUBLE AS support, nab / ca.n_a::DOUBLE AS confidence,
        n.n::DOUBLE * nab / (ca.n_a::DOUBLE * cb.n_a) AS lift
      FROM p, n, c ca, c cb WHERE ca.product_id = x AND cb.product_id = y)
SELECT *, row_number() OVER (PARTITION BY antecedent ORDER BY lift DESC, pair_receipts DESC, consequent)::INT AS rank
FROM r QUALIFY rank <= 10
"""


def basket_rules_by_pharmacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Association rules inside each pharmacy, since assortments and baskets differ by store format.

    A receipt with lines in two pharmacies gives a basket in each; every pair seen in two baskets counts.
    """
    sales = read_current_lines(spark, data_dir).where(~F.col("is_return"))
    items = (sales.select("store_id", F.col("receipt_id").alias("basket"), F.col("product_id").alias("item"))
             .dropDuplicates())
    return B.rules_within(items, "store_id").withColumnRenamed("pair_baskets", "pair_receipts")


BASKET_RULES_BY_PHARMACY_SQL = f"""
WITH {CURRENT_LINES_SQL},
bi AS (SELECT DISTINCT store_id, receipt_id, product_id FROM current_lines WHERE NOT is_return),
n AS (SELECT store_id, count(DISTINCT receipt_id)::DOUBLE AS n FROM bi GROUP BY ALL),
c AS (SELECT store_id, product_id, count(*)::DOUBLE AS k FROM bi GROUP BY ALL),
p AS (SELECT a.store_id, a.product_id AS antecedent, b.product_id AS consequent, count(*) AS pair_receipts
      FROM bi a JOIN bi b ON a.store_id = b.store_id AND a.receipt_id = b.receipt_id AND a.product_id <> b.product_id
      GROUP BY ALL HAVING count(*) >= 2)
SELECT p.store_id, antecedent, consequent, pair_receipts, pair_receipts / n.n AS support,
  pair_receipts / ca.k AS confidence, n.n * pair_receipts / (ca.k * cb.k) AS lift
FROM p JOIN n USING (store_id) JOIN c ca ON ca.store_id = p.store_id AND ca.product_id = antecedent
JOIN c cb ON cb.store_id = p.store_id AND cb.product_id = consequent
"""


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product sets of any size bought together in at least 0.1% of receipts."""
    out = B.frequent_itemsets(_sale_baskets(spark, data_dir), min_support_per_mille=1)
    return out.select(F.col("items").cast("array<bigint>").alias("items"), "size", "receipts", "support")


def basket_category_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts holding each unordered subcategory pair, with lift (known products, sale lines)."""
    sales = read_current_lines(spark, data_dir).where(~F.col("is_return")).select("receipt_id", "product_id")
    # Reduce to distinct (receipt, product) before the catalogue join.
    sales = sales.dropDuplicates(["receipt_id", "product_id"])
    products = read_table(spark, data_dir, "products").select("product_id", "subcategory")
    items = B.basket_items(sales.join(products, "product_id"), "receipt_id", "subcategory")
    out = B.pair_lift(items)
    return out.select(F.col("item_a").alias("subcategory_a"), F.col("item_b").alias("subcategory_b"),
                      F.col("baskets").alias("receipts"), "lift")


BASKET_CATEGORY_PAIRS_SQL = f"""
WITH {CURRENT_LINES_SQL},
bi AS (SELECT DISTINCT receipt_id, subcategory FROM current_lines JOIN products USING (product_id) WHERE NOT is_return),
n AS (SELECT count(DISTINCT receipt_id) AS n FROM bi),
c AS (SELECT subcategory, count(*) AS k FROM bi GROUP BY ALL),
p AS (SELECT a.subcategory AS subcategory_a, b.subcategory AS subcategory_b, count(*) AS receipts
      FROM bi a JOIN bi b ON a.receipt_id = b.receipt_id AND a.subcategory < b.subcategory GROUP BY ALL)
SELECT subcategory_a, subcategory_b, receipts, n.n::DOUBLE * receipts / (ca.k::DOUBLE * cb.k) AS lift
FROM p, n, c ca, c cb WHERE ca.subcategory = subcategory_a AND cb.subcategory = subcategory_b
"""
