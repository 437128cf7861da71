"""Goods-invoice jobs: typed invoice lines, total reconciliation and monthly goods received."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizmetrics.functions.columns import SUM_MONEY, SUM_QTY
from bizmetrics.session import scratch_dir
from bizmetrics.sources import invoices as I
from bizmetrics.sources.sinks import VersionedTable
from bizmetrics.sources.tables import read_table


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoice_exports")


def import_invoices(docs: DataFrame, lines_root: str, quarantine_root: str) -> DataFrame:
    """Write the typed invoice lines as a table and the documents with unreadable headers to a quarantine list."""
    spark = docs.sparkSession
    _, bad = I.counted_documents(docs)
    VersionedTable(spark, quarantine_root).write(bad)
    table = VersionedTable(spark, lines_root)
    table.write(I.goods_lines(docs))
    return table.read()


def invoice_lines_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed goods lines of the latest export of every invoice, with header number, date, store and supplier."""
    root = scratch_dir(spark, "invoice_lines_import")
    return import_invoices(_docs(spark, data_dir), os.path.join(root, "invoice_lines"), os.path.join(root, "quarantine"))


# Equivalent DuckDB SQL, for the tests: documents, their latest export and the goods lines.
INVOICE_LINES_SQL = r"""
dl AS (
  SELECT doc_id, exported_at, u.pos - 1 AS pos, u.line
  FROM invoice_exports, LATERAL (SELECT unnest(string_split(replace(text, chr(13), ''), chr(10))) AS line,
                                        generate_subscripts(string_split(replace(text, chr(13), ''), chr(10)), 1) AS pos) u
),
hd AS (
  SELECT doc_id, exported_at,
    trim(regexp_extract(line, '^Накладная № (.+?) от ([0-9]{2}\.[0-9]{2}\.[0-9]{4});([^;]*);(.*)$', 1)) AS invoice_no,
    try_strptime(regexp_extract(line, '^Накладная № (.+?) от ([0-9]{2}\.[0-9]{2}\.[0-9]{4});([^;]*);(.*)$', 2), '%d.%m.%Y')::DATE AS invoice_date,
    nullif(regexp_extract(regexp_extract(line, '^Накладная № (.+?) от ([0-9]{2}\.[0-9]{2}\.[0-9]{4});([^;]*);(.*)$', 3), '([0-9]+)', 1), '')::BIGINT AS store_id,
    trim(regexp_extract(line, '^Накладная № (.+?) от ([0-9]{2}\.[0-9]{2}\.[0-9]{4});([^;]*);(.*)$', 4)) AS supplier
  FROM dl WHERE pos = 0 AND regexp_matches(line, '^Накладная № (.+?) от ([0-9]{2}\.[0-9]{2}\.[0-9]{4});([^;]*);(.*)$')
),
cd AS (SELECT * FROM hd QUALIFY row_number() OVER (PARTITION BY invoice_no, store_id ORDER BY exported_at DESC, doc_id DESC) = 1),
fl AS (SELECT doc_id, pos, string_split(line, ';') AS f FROM dl WHERE pos > 0),
gl AS (
  SELECT fl.doc_id, row_number() OVER (PARTITION BY fl.doc_id ORDER BY pos)::INT AS line_pos,
    trim(f[1])::BIGINT AS product_code, regexp_replace(trim(f[2]), ' +', ' ', 'g') AS name,
    TRY_CAST(replace(regexp_replace(f[3], '[ \x{00A0}]', '', 'g'), ',', '.') AS DECIMAL(18,3)) AS qty,
    TRY_CAST(replace(regexp_replace(f[4], '[ \x{00A0}]', '', 'g'), ',', '.') AS DECIMAL(18,4)) AS amount
  FROM fl WHERE len(f) = 4 AND regexp_full_match(trim(f[1]), '[0-9]+')
),
il AS (
  SELECT gl.doc_id, line_pos, invoice_no, invoice_date, store_id, supplier, product_code, name, qty, amount
  FROM gl JOIN cd USING (doc_id)
),
tl AS (
  SELECT doc_id, TRY_CAST(replace(regexp_replace(f[3], '[ \x{00A0}]', '', 'g'), ',', '.') AS DECIMAL(18,3)) AS stated_qty,
    TRY_CAST(replace(regexp_replace(f[4], '[ \x{00A0}]', '', 'g'), ',', '.') AS DECIMAL(18,4)) AS stated_amount
  FROM fl WHERE trim(f[1]) = 'Итого'
  QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY pos) = 1
)"""

INVOICE_LINES_IMPORT_SQL = f"WITH {INVOICE_LINES_SQL} SELECT * FROM il"


def invoice_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each counted invoice's stated total against the sum of its goods lines."""
    docs = _docs(spark, data_dir)
    heads, _ = I.counted_documents(docs)
    sums = I.goods_lines(docs).groupBy("doc_id").agg(
        F.count("*").alias("_lines"), F.sum("qty").alias("_q"), F.sum("amount").alias("_a"))
    out = heads.join(sums, "doc_id", "left").join(I.stated_totals(docs), "doc_id", "left")
    line_qty = F.coalesce("_q", F.lit(0)).cast(SUM_QTY)
    line_amount = F.coalesce("_a", F.lit(0)).cast(SUM_MONEY)
    status = (F.when(F.col("has_total").isNull(), "missing_total")
              .when((F.col("stated_qty") == line_qty) & (F.col("stated_amount") == line_amount), "matched")
              .otherwise("mismatched"))
    return out.select("doc_id", "invoice_no", "store_id", F.coalesce("_lines", F.lit(0)).cast("int").alias("lines"),
                      line_qty.alias("line_qty"), line_amount.alias("line_amount"), "stated_qty", "stated_amount",
                      status.alias("status"))


INVOICE_RECONCILIATION_SQL = f"""
WITH {INVOICE_LINES_SQL},
s AS (SELECT doc_id, count(*) AS n, sum(qty) AS q, sum(amount) AS a FROM gl GROUP BY ALL),
has_total AS (SELECT DISTINCT doc_id FROM fl WHERE trim(f[1]) = 'Итого')
SELECT cd.doc_id, invoice_no, store_id, coalesce(n, 0)::INT AS lines, coalesce(q, 0)::DECIMAL(38,3) AS line_qty,
  coalesce(a, 0)::DECIMAL(38,4) AS line_amount, stated_qty, stated_amount,
  CASE WHEN cd.doc_id NOT IN (SELECT doc_id FROM has_total) THEN 'missing_total'
       WHEN stated_qty = coalesce(q, 0) AND stated_amount = coalesce(a, 0) THEN 'matched' ELSE 'mismatched' END AS status
FROM cd LEFT JOIN s USING (doc_id) LEFT JOIN tl USING (doc_id)
"""


def invoice_goods_received(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goods received per pharmacy, month and product from the imported invoice lines with a readable date."""
    lines = I.goods_lines(_docs(spark, data_dir)).where(F.col("invoice_date").isNotNull())
    return lines.groupBy("store_id", F.trunc("invoice_date", "month").alias("month"), "product_code").agg(
        F.coalesce(F.sum("qty"), F.lit(0)).cast(SUM_QTY).alias("qty"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(SUM_MONEY).alias("amount"),
        F.countDistinct("invoice_no").alias("invoices"))


INVOICE_GOODS_RECEIVED_SQL = f"""
WITH {INVOICE_LINES_SQL}
SELECT store_id, date_trunc('month', invoice_date)::DATE AS month, product_code,
  coalesce(sum(qty), 0)::DECIMAL(38,3) AS qty, coalesce(sum(amount), 0)::DECIMAL(38,4) AS amount,
  count(DISTINCT invoice_no) AS invoices
FROM il WHERE invoice_date IS NOT NULL GROUP BY ALL
"""
