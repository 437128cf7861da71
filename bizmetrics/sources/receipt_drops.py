"""Parse and validate raw receipt CSV drop lines.

Drop files are one pharmacy export each, comma-separated and unquoted, with a
header on line 1. Lines arrive as text rows (file_name, line_no, line,
arrived_at); every check is a built-in Column expression, so parsing runs inside
whole-stage code generation with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizmetrics.sources.tables import MONEY, QTY

# Column order of a drop file's header line.
DROP_COLUMNS = ["receipt_id", "line_no", "product_id", "store_id", "customer_id", "sold_at", "qty", "amount",
                "cost", "is_return"]

DROP_LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()), T.StructField("arrived_at", T.TimestampType())])

_INT = r"^[+-]?[0-9]+$"
_DEC = r"^[+-]?[0-9]+(\.[0-9]+)?$"
_UDEC = r"^[0-9]+(\.[0-9]+)?$"
_TS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def clean_line(line: Column) -> Column:
    """Drop a leading byte-order mark and trailing carriage returns and spaces."""
    return F.regexp_replace(F.regexp_replace(line, "^\ufeff", ""), "[\r ]+$", "")


def parse_drop_lines(drops: DataFrame) -> DataFrame:
    """Typed receipt lines with ``reason`` (NULL for a good line) for every data line.

    The header (file line 1) and blank lines are skipped. A good line has exactly
    ten fields in header order, integer keys, an optional integer customer and
    optional decimal cost, a ``yyyy-MM-dd HH:mm:ss`` time, qty > 0 and amount >= 0 as
    dot decimals, and is_return true/false in any case. ``reason`` names the first
    failed check.
    """
    text = clean_line(F.col("line"))
    d = drops.withColumn("_text", text).where((F.col("line_no") != 1) & (F.col("_text") != ""))
    d = d.withColumn("_f", F.split("_text", ",", -1))
    f = {name: F.try_element_at("_f", F.lit(i + 1)) for i, name in enumerate(DROP_COLUMNS)}
    n_fields = F.size("_f")

    def opt(c: Column) -> Column:
        return F.nullif(c, F.lit(""))

    typed = {
        "receipt_id": F.when(f["receipt_id"].rlike(_INT), f["receipt_id"].try_cast("bigint")),
        "line_no_value": F.when(f["line_no"].rlike(_INT), f["line_no"].try_cast("int")),
        "product_id": F.when(f["product_id"].rlike(_INT), f["product_id"].try_cast("bigint")),
        "store_id": F.when(f["store_id"].rlike(_INT), f["store_id"].try_cast("bigint")),
        "customer_id": F.when(opt(f["customer_id"]).rlike(_INT), f["customer_id"].try_cast("bigint")),
        "sold_at": F.when(f["sold_at"].rlike(_TS), F.try_to_timestamp(f["sold_at"], F.lit("yyyy-MM-dd HH:mm:ss"))),
        "qty": F.when(f["qty"].rlike(_UDEC), f["qty"].try_cast(QTY)),
        "amount": F.when(f["amount"].rlike(_UDEC), f["amount"].try_cast(MONEY)),
        "cost": F.when(opt(f["cost"]).rlike(_DEC), f["cost"].try_cast(MONEY)),
        "is_return": F.when(F.lower(f["is_return"]).isin("true", "false"), F.lower(f["is_return"]) == "true"),
    }
    d = d.select("file_name", "line_no", "line", "arrived_at", "_f", n_fields.alias("_n"),
                 *[v.alias(k) for k, v in typed.items()])
    fc = {name: F.try_element_at("_f", F.lit(i + 1)) for i, name in enumerate(DROP_COLUMNS)}
    checks = [
        ("field_count", F.col("_n") == len(DROP_COLUMNS)),
        ("receipt_id", F.col("receipt_id").isNotNull()),
        ("line_no", F.col("line_no_value").isNotNull()),
        ("product_id", F.col("product_id").isNotNull()),
        ("store_id", F.col("store_id").isNotNull()),
        ("customer_id", (fc["customer_id"] == "") | F.col("customer_id").isNotNull()),
        ("sold_at", F.col("sold_at").isNotNull()),
        ("qty", F.col("qty").isNotNull() & (F.col("qty") > 0)),
        ("amount", F.col("amount").isNotNull()),
        ("cost", (fc["cost"] == "") | F.col("cost").isNotNull()),
        ("is_return", F.col("is_return").isNotNull()),
    ]
    reason = F.lit(None).cast("string")
    for name, ok in reversed(checks):
        reason = F.when(~F.coalesce(ok, F.lit(False)), F.lit(f"bad {name}")).otherwise(reason)
    return d.withColumn("reason", reason).drop("_f", "_n")


def good_lines(parsed: DataFrame) -> DataFrame:
    """Good drop lines as receipt-line versions: loaded_at is the file copy's arrival time."""
    return parsed.where(F.col("reason").isNull()).select(
        "receipt_id", F.col("line_no_value").alias("line_no"), "store_id", "product_id", "customer_id", "sold_at",
        "qty", "amount", "cost", "is_return", F.col("arrived_at").alias("loaded_at"),
        F.col("line_no").cast("int").alias("file_line_no"))


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Rejected drop lines with the raw text and the reason, for manual review."""
    return parsed.where(F.col("reason").isNotNull()).select(
        "file_name", F.col("line_no").cast("int").alias("line_no"), "arrived_at", "line", "reason")


def read_drop_files(spark: SparkSession, path: str) -> DataFrame:
    """Drop files on storage as drop lines (file_name, line_no, line, arrived_at).

    Each file is read whole and split into its lines, so every line keeps its
    position; the file's modification time is its arrival time. A drop file is
    one pharmacy's export, which bounds the size of a row.
    """
    files = spark.read.schema("value string").text(path, wholetext=True).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("arrived_at"), F.col("value"))
    body = F.regexp_replace("value", "\n$", "")
    lines = files.select("file_name", "arrived_at", F.posexplode(F.split(body, "\n", -1)).alias("_pos", "line"))
    return lines.select("file_name", (F.col("_pos") + 1).cast("int").alias("line_no"), "line", "arrived_at")
