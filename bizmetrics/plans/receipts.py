"""Receipt pipeline: current lines, line validation, drop-file loads with quarantine, the sales mart."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizmetrics.operators.etl import known_key_flag, sales_mart, validate_rows
from bizmetrics.plans.assortment import CURRENT_LINES_SQL
from bizmetrics.session import checkpointed, scratch_dir
from bizmetrics.sources import receipt_drops as D
from bizmetrics.sources.receipts import LINE_KEY, read_current_lines
from bizmetrics.sources.sinks import VersionedTable, write_partitioned
from bizmetrics.sources.tables import read_table
from bizmetrics.sources.upserts import SmallFile, UpsertTable

LOADED_COLUMNS = ["receipt_id", "line_no", "store_id", "product_id", "customer_id", "sold_at", "qty", "amount",
                  "cost", "is_return", "loaded_at"]


def receipt_lines_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest loaded version of every receipt line, all columns unchanged."""
    return read_current_lines(spark, data_dir).select(*LOADED_COLUMNS, "payment_type", "source_file")


RECEIPT_LINES_CURRENT_SQL = f"""
WITH {CURRENT_LINES_SQL}
SELECT receipt_id, line_no, store_id, product_id, customer_id, sold_at, qty, amount, cost, is_return, loaded_at,
  payment_type, source_file
FROM current_lines
"""


def receipt_line_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current lines that break a foreign-key or value rule, with every failed rule listed."""
    lines = read_current_lines(spark, data_dir).select("receipt_id", "line_no", "product_id", "store_id",
                                                        "amount", "cost", "is_return")
    lines = known_key_flag(lines, read_table(spark, data_dir, "products"), "product_id", "_known_product")
    lines = known_key_flag(lines, read_table(spark, data_dir, "pharmacies"), "store_id", "_known_store")
    sale = ~F.col("is_return")
    rules = {
        "unknown_product": F.col("_known_product"),
        "unknown_store": F.col("_known_store"),
        "missing_cost": F.col("cost").isNotNull(),
        "zero_amount": ~(sale & (F.col("amount") == 0)),
        "cost_above_amount": F.col("cost").isNull() | ~(sale & (F.col("amount") > 0) & (F.col("cost") > F.col("amount"))),
    }
    checked = validate_rows(lines, rules)
    return checked.where(F.size("failed") > 0).select("receipt_id", "line_no", "failed")


RECEIPT_LINE_VALIDATION_SQL = f"""
WITH {CURRENT_LINES_SQL},
f AS (
  SELECT receipt_id, line_no, list_sort(list_filter([
    CASE WHEN product_id NOT IN (SELECT product_id FROM products) THEN 'unknown_product' END,
    CASE WHEN store_id NOT IN (SELECT store_id FROM pharmacies) THEN 'unknown_store' END,
    CASE WHEN cost IS NULL THEN 'missing_cost' END,
    CASE WHEN NOT is_return AND amount = 0 THEN 'zero_amount' END,
    CASE WHEN NOT is_return AND amount > 0 AND cost > amount THEN 'cost_above_amount' END], lambda x: x IS NOT NULL)) AS failed
  FROM current_lines
)
SELECT * FROM f WHERE len(failed) > 0
"""


def sales_mart_daily_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_mart(read_current_lines(spark, data_dir), read_table(spark, data_dir, "products"),
                      read_table(spark, data_dir, "pharmacies"))


def build_sales_mart(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """Write the day-store-product mart partitioned by day to ``target`` and return it as read back.

    Only the days present in this build are replaced; other days' partitions stay.
    """
    write_partitioned(sales_mart_daily_frame(spark, data_dir), target, ["day"], ["store_id", "product_id"])
    mart = spark.read.parquet(target)
    return mart.select(*sales_mart_daily_frame(spark, data_dir).columns)


def sales_mart_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily sales mart into a fresh folder under the checkpoint root and return it."""
    return build_sales_mart(spark, data_dir, scratch_dir(spark, "sales_mart_daily"))


_MART_SQL = """
g AS (
  SELECT CAST(timezone('UTC', sold_at) AS DATE) AS day, store_id, product_id, count(*) AS lines,
    coalesce(sum(qty) FILTER (WHERE NOT is_return), 0) AS units,
    coalesce(sum(amount) FILTER (WHERE NOT is_return), 0) AS gross,
    coalesce(sum(qty) FILTER (WHERE is_return), 0) AS return_units,
    coalesce(sum(amount) FILTER (WHERE is_return), 0) AS returns
  FROM current_lines GROUP BY ALL
)
SELECT day, store_id, product_id, p.name AS product_name, p.category, s.city, s.region, lines,
  units::DECIMAL(38,3) AS units, gross::DECIMAL(38,4) AS gross, return_units::DECIMAL(38,3) AS return_units,
  returns::DECIMAL(38,4) AS returns, (gross - returns)::DECIMAL(38,4) AS net
FROM g LEFT JOIN products p USING (product_id) LEFT JOIN pharmacies s USING (store_id)
"""

SALES_MART_DAILY_SQL = f"WITH {CURRENT_LINES_SQL}, {_MART_SQL}"


def receipt_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the receipt drop lines that fail parsing or validation as a quarantine table and return it."""
    table = VersionedTable(spark, os.path.join(scratch_dir(spark, "receipt_quarantine"), "quarantine"))
    table.write(D.rejected_lines(D.parse_drop_lines(read_table(spark, data_dir, "receipt_drops"))))
    return table.read()


def receipt_table(spark: SparkSession, root: str) -> UpsertTable:
    """The receipt lines at ``root``: the latest ``loaded_at`` of a line counts, then the higher file line."""
    return UpsertTable(spark, root, LINE_KEY, ["loaded_at", "file_line_no"])


def as_loaded(current: DataFrame) -> DataFrame:
    """Current lines in the columns of the receipt table; they give way to a drop line of the same time."""
    return current.select(*LOADED_COLUMNS).withColumn("file_line_no", F.lit(0))


def load_drops(current: DataFrame, drops: DataFrame, table_root: str, quarantine_root: str) -> DataFrame:
    """One scheduled batch load of drop lines into the receipt-line table.

    ``current`` fills the table at ``table_root`` if it has no version yet. Rejected
    lines go to the quarantine table keyed by (file, line, arrival); good lines are
    upserted by (receipt_id, line_no). Loading the same drops again changes no row.
    """
    spark = drops.sparkSession
    parsed = D.parse_drop_lines(drops).persist()
    UpsertTable(spark, quarantine_root, ["file_name", "line_no", "arrived_at"]).upsert(D.rejected_lines(parsed))
    table = receipt_table(spark, table_root)
    if not table.exists():
        table.upsert(as_loaded(current))
    table.upsert(D.good_lines(parsed))
    parsed.unpersist()
    return table.read().select(*LOADED_COLUMNS)


def receipt_batch_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-load every receipt drop into the current receipt-line table and return the loaded table."""
    root = scratch_dir(spark, "receipt_batch_load")
    current = read_current_lines(spark, data_dir)
    drops = read_table(spark, data_dir, "receipt_drops")
    return load_drops(current, drops, os.path.join(root, "receipt_lines"), os.path.join(root, "quarantine"))


# Equivalent DuckDB SQL, for the tests, of the drop-line rules: parsed lines with an ok flag.
DROP_LINES_SQL = r"""
d AS (
  SELECT file_name, line_no, line, arrived_at,
    regexp_replace(regexp_replace(line, '^' || chr(65279), ''), '[\r ]+$', '') AS t
  FROM receipt_drops
),
e AS (SELECT *, string_split(t, ',') AS f FROM d WHERE line_no <> 1 AND t <> ''),
v AS (
  SELECT *, coalesce(len(f) = 10
    AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
    AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL
    AND (f[5] = '' OR (regexp_full_match(f[5], '[+-]?[0-9]+') AND TRY_CAST(f[5] AS BIGINT) IS NOT NULL))
    AND regexp_full_match(f[6], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(f[6], '%Y-%m-%d %H:%M:%S') IS NOT NULL
    AND regexp_full_match(f[7], '[0-9]+(\.[0-9]+)?') AND TRY_CAST(f[7] AS DECIMAL(18,3)) > 0
    AND regexp_full_match(f[8], '[0-9]+(\.[0-9]+)?')
    AND (f[9] = '' OR regexp_full_match(f[9], '[+-]?[0-9]+(\.[0-9]+)?'))
    AND lower(f[10]) IN ('true', 'false'), false) AS ok
  FROM e
)"""

RECEIPT_QUARANTINE_KEYS_SQL = f"""
WITH {DROP_LINES_SQL}
SELECT file_name, line_no, arrived_at, line FROM v WHERE NOT ok
"""

RECEIPT_BATCH_LOAD_SQL = f"""
WITH {CURRENT_LINES_SQL}, {DROP_LINES_SQL},
g AS (
  SELECT f[1]::BIGINT AS receipt_id, f[2]::INTEGER AS line_no, f[4]::BIGINT AS store_id, f[3]::BIGINT AS product_id,
    nullif(f[5], '')::BIGINT AS customer_id, timezone('UTC', strptime(f[6], '%Y-%m-%d %H:%M:%S')) AS sold_at,
    f[7]::DECIMAL(18,3) AS qty, f[8]::DECIMAL(18,4) AS amount, nullif(f[9], '')::DECIMAL(18,4) AS cost,
    lower(f[10]) = 'true' AS is_return, arrived_at AS loaded_at, line_no AS file_line_no, 1 AS from_batch
  FROM v WHERE ok
),
u AS (
  SELECT receipt_id, line_no, store_id, product_id, customer_id, sold_at, qty, amount, cost, is_return, loaded_at,
    0 AS file_line_no, 0 AS from_batch FROM current_lines
  UNION ALL SELECT * FROM g
)
SELECT receipt_id, line_no, store_id, product_id, customer_id, sold_at, qty, amount, cost, is_return, loaded_at
FROM u QUALIFY row_number() OVER (PARTITION BY receipt_id, line_no
                                  ORDER BY loaded_at DESC, file_line_no DESC, from_batch DESC) = 1
"""


MART_SPREAD = ["store_id", "product_id"]
#: What a line contributes to the mart.
MART_FIELDS = [*LINE_KEY, "sold_at", "store_id", "product_id", "qty", "amount", "is_return"]


def build_refreshable_mart(products: DataFrame, stores: DataFrame, table_root: str, mart_root: str) -> None:
    """Write the mart of the receipt table's latest version and note the version."""
    table = receipt_table(products.sparkSession, table_root)
    version = table.versions()[-1]
    write_partitioned(sales_mart(table.read(version), products, stores), mart_root, ["day"], MART_SPREAD)
    _reflected(products.sparkSession, mart_root).write(str(version))


def _reflected(spark: SparkSession, mart_root: str) -> SmallFile:
    """Holds the version of the receipt table that the mart was built from; readers of the mart skip it."""
    return SmallFile(spark, f"{mart_root}/_receipts_version")


def refresh_sales_mart(drops: DataFrame, products: DataFrame, stores: DataFrame, table_root: str, quarantine_root: str,
                       mart_root: str) -> DataFrame:
    """Load newly arrived drop lines, then rebuild only the mart's days whose lines changed; returns the whole mart.

    The receipt-line table at ``table_root`` and the mart at ``mart_root`` exist already. A day counts
    as changed when a line came, went or differs in a value the mart shows since the version that
    the mart reflects. So loading the same drops again rewrites nothing, and a refresh that
    stopped halfway is completed by the next one. A day left without lines is overwritten with no rows.
    """
    spark = drops.sparkSession
    load_drops(None, drops, table_root, quarantine_root)
    table, reflected = receipt_table(spark, table_root), _reflected(spark, mart_root)
    built, latest = int(reflected.read()), table.versions()[-1]
    loaded = table.loaded_since(built).select(*LINE_KEY).distinct()
    old, new = (table.read(v, holding=loaded).join(loaded, list(LINE_KEY), "left_semi").select(*MART_FIELDS) for v in (built, latest))
    days = checkpointed(old.exceptAll(new).unionByName(new.exceptAll(old)).select(F.to_date("sold_at").alias("day")).distinct())
    lines = table.read(latest).withColumn("day", F.to_date("sold_at")).join(days, "day", "left_semi")
    rebuilt = sales_mart(lines, products, stores)
    write_partitioned(rebuilt, mart_root, ["day"], MART_SPREAD)
    for emptied in days.join(lines.select("day").distinct(), "day", "left_anti").collect():  # days of the calendar
        rebuilt.drop("day").limit(0).write.mode("overwrite").parquet(f"{mart_root}/day={emptied.day}")
    reflected.write(str(latest))
    return spark.read.parquet(mart_root).select(*rebuilt.columns)


def sales_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nightly refresh of the sales mart from the receipt drops that arrived since it was built."""
    root = scratch_dir(spark, "sales_mart_refresh")
    table_root, mart_root = os.path.join(root, "receipt_lines"), os.path.join(root, "mart")
    products, stores = read_table(spark, data_dir, "products"), read_table(spark, data_dir, "pharmacies")
    receipt_table(spark, table_root).upsert(as_loaded(read_current_lines(spark, data_dir)))
    build_refreshable_mart(products, stores, table_root, mart_root)
    return refresh_sales_mart(read_table(spark, data_dir, "receipt_drops"), products, stores, table_root,
                              os.path.join(root, "quarantine"), mart_root)


SALES_MART_REFRESH_SQL = f"WITH current_lines AS ({RECEIPT_BATCH_LOAD_SQL}), {_MART_SQL}"
