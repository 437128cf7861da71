"""Goods invoices exported as text from an accounting system.

A document is one text: a header line
``Накладная № <number> от <dd.MM.yyyy>;<store>;<supplier>``, a column-title line,
goods lines ``code;name;quantity;amount`` and a closing ``Итого;;<qty>;<amount>``
total. Numbers use a decimal comma and spaces or no-break spaces between digit
groups. Each document is split into lines inside its own row, so the work per
document is its own length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizmetrics.operators.dedup import latest_per_key
from bizmetrics.sources.tables import MONEY, QTY

# Header and total-line markers of the export format.
HEADER = r"^Накладная № (.+?) от ([0-9]{2}\.[0-9]{2}\.[0-9]{4});([^;]*);(.*)$"
TOTAL_MARK = "Итого"


def parse_number(text: Column, dtype) -> Column:
    """Read '1 234,50' (spaces or no-break spaces between groups, decimal comma) as a decimal."""
    cleaned = F.regexp_replace(F.regexp_replace(text, "[ \u00a0]", ""), ",", ".")
    return F.when(cleaned.rlike(r"^-?[0-9]+(\.[0-9]+)?$"), cleaned.try_cast(dtype))


def document_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, file_name, exported_at, pos, line): lines split on \\n after removing \\r, pos from 0."""
    text = F.regexp_replace(F.col("text"), "\r", "")
    return docs.select("doc_id", "file_name", "exported_at",
                       F.posexplode(F.split(text, "\n", -1)).alias("pos", "line"))


def headers(lines: DataFrame) -> DataFrame:
    """The parsed first line of every document; ``readable`` is false when it does not match the layout."""
    h = lines.where(F.col("pos") == 0)
    line = F.col("line")
    ok = line.rlike(HEADER)
    store = F.regexp_extract(F.regexp_extract(line, HEADER, 3), r"([0-9]+)", 1)
    return h.select(
        "doc_id", "file_name", "exported_at", ok.alias("readable"),
        F.when(ok, F.trim(F.regexp_extract(line, HEADER, 1))).alias("invoice_no"),
        F.when(ok, F.try_to_date(F.regexp_extract(line, HEADER, 2), "dd.MM.yyyy")).alias("invoice_date"),
        F.when(ok, F.nullif(store, F.lit("")).cast("bigint")).alias("store_id"),
        F.when(ok, F.trim(F.regexp_extract(line, HEADER, 4))).alias("supplier"))


def counted_documents(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Readable headers of the latest export per (invoice number, store), and the unreadable documents."""
    lines = document_lines(docs)
    h = headers(lines)
    latest = latest_per_key(h.where(F.col("readable")), ["invoice_no", "store_id"], ["exported_at"],
                            tiebreak=["doc_id"])
    bad = h.where(~F.col("readable")).select("doc_id", "file_name", "exported_at")
    return latest.drop("readable", "file_name"), bad


def _fields(lines: DataFrame) -> DataFrame:
    parts = F.split(F.col("line"), ";", -1)
    return lines.where(F.col("pos") > 0).withColumn("_f", parts).withColumn("_n", F.size("_f"))


def goods_lines(docs: DataFrame) -> DataFrame:
    """Typed goods lines of the counted documents with their header fields."""
    heads, _ = counted_documents(docs)
    f = _fields(document_lines(docs))
    code = F.trim(F.try_element_at("_f", F.lit(1)))
    goods = f.where((F.col("_n") == 4) & code.rlike(r"^[0-9]+$"))
    w = Window.partitionBy("doc_id").orderBy("pos")
    goods = goods.select(
        "doc_id", F.row_number().over(w).cast("int").alias("line_pos"), code.cast("bigint").alias("product_code"),
        F.regexp_replace(F.trim(F.try_element_at("_f", F.lit(2))), " +", " ").alias("name"),
        parse_number(F.try_element_at("_f", F.lit(3)), QTY).alias("qty"), parse_number(F.try_element_at("_f", F.lit(4)), MONEY).alias("amount"))
    return goods.join(heads, "doc_id").select(
        "doc_id", "line_pos", "invoice_no", "invoice_date", "store_id", "supplier", "product_code", "name", "qty",
        "amount")


def stated_totals(docs: DataFrame) -> DataFrame:
    """The first total line of each document: doc_id, stated_qty, stated_amount, has_total (always true)."""
    f = _fields(document_lines(docs))
    tot = f.where(F.trim(F.try_element_at("_f", F.lit(1))) == TOTAL_MARK)
    w = Window.partitionBy("doc_id").orderBy("pos")
    tot = tot.withColumn("_k", F.row_number().over(w)).where(F.col("_k") == 1)
    return tot.select("doc_id", parse_number(F.try_element_at("_f", F.lit(3)), QTY).alias("stated_qty"),
                      parse_number(F.try_element_at("_f", F.lit(4)), MONEY).alias("stated_amount"),
                      F.lit(True).alias("has_total"))
