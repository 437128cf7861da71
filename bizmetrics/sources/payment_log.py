"""Payment gateway logs: typed payments from raw log lines.

A payment line looks like
``yyyy-MM-dd HH:mm:ss.SSSSSS INFO payment id=.. user=.. amount=d.dd currency=.. merchant=.. method=.. status=..``
with the key=value pairs in any order. Everything else in the log (heartbeats,
retries, timeouts, stack traces) is not a payment. Parsing is built-in regular
expressions only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizmetrics.operators.dedup import latest_per_key
from bizmetrics.sources.tables import MONEY

PAYMENT_PREFIX = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{6}) INFO payment (.*)$"
PAIRS = r"^[a-z_]+=\S+( [a-z_]+=\S+)*$"
# Value format of each required key.
KEY_FORMATS = {
    "id": r"^[0-9]+$",
    "user": r"^[0-9]+$",
    "amount": r"^[0-9]+\.[0-9]{2}$",
    "currency": r"^[A-Z]{3}$",
    "merchant": r"^m_[0-9]{4,}$",
    "method": r"^(card|sbp|wallet)$",
    "status": r"^(success|declined|error)$",
}

PAYMENT_COLUMNS = ["payment_id", "payer_id", "ts", "amount", "currency", "merchant", "method", "status", "host"]


def parse_payment_lines(log: DataFrame) -> DataFrame:
    """Classify each log line: payment-like lines get the typed fields and ``valid``.

    Returns the input columns with ``is_payment_like`` (INFO payment lines),
    ``valid`` and the typed payment columns, which are meaningful only when
    ``valid``. Typed columns are plain casts of the extracted text rather than
    values guarded by the validity test, so each regular expression runs once per
    line instead of once per output column.
    """
    line = F.col("line")
    d = log.select(*log.columns, F.regexp_extract(line, PAYMENT_PREFIX, 1).alias("_ts_text"),
                   F.regexp_extract(line, PAYMENT_PREFIX, 2).alias("_rest"))
    d = d.select(*log.columns, "_ts_text", "_rest",
                 *[F.regexp_extract("_rest", rf"(?:^| ){k}=(\S*)", 1).alias(f"_k_{k}") for k in KEY_FORMATS])
    ts = F.try_to_timestamp(F.col("_ts_text"), F.lit("yyyy-MM-dd HH:mm:ss.SSSSSS"))
    payment_id, payer_id, amount = (F.col(f"_k_{k}").try_cast(t) for k, t in (("id", "bigint"), ("user", "bigint"), ("amount", MONEY)))
    ok = (F.col("_ts_text") != "") & F.col("_rest").rlike(PAIRS)
    for k, fmt in KEY_FORMATS.items():
        ok = ok & F.col(f"_k_{k}").rlike(fmt)
    return d.select(
        *log.columns, line.contains(" INFO payment").alias("is_payment_like"), (ok & ts.isNotNull() & payment_id.isNotNull() & payer_id.isNotNull() & amount.isNotNull()).alias("valid"),
        payment_id.alias("payment_id"),
        payer_id.alias("payer_id"),
        ts.alias("ts"),
        amount.alias("amount"),
        F.col("_k_currency").alias("currency"),
        F.col("_k_merchant").alias("merchant"),
        F.col("_k_method").alias("method"),
        F.col("_k_status").alias("status"))


def payment_lines(log: DataFrame) -> DataFrame:
    """Parsed payment-like lines; all other lines are dropped before any regular expression runs."""
    return parse_payment_lines(log.where(F.col("line").contains(" INFO payment")))


def latest_payments(parsed: DataFrame) -> DataFrame:
    """One typed payment per id; lines logged twice collapse, and the later timestamp wins a conflict."""
    latest = latest_per_key(parsed.where("valid"), ["payment_id"], ["ts"], tiebreak=["host", "file_name", "line_no"])
    return latest.select(*PAYMENT_COLUMNS)


def payments(log: DataFrame) -> DataFrame:
    """The log's payments, one per id."""
    return latest_payments(payment_lines(log))


def rejected(parsed: DataFrame) -> DataFrame:
    """Payment-like lines that fail parsing, for the quarantine table."""
    return parsed.where("not valid").select("host", "file_name", "line_no", "line")


def rejected_payment_lines(log: DataFrame) -> DataFrame:
    """The log's payment-like lines that fail parsing."""
    return rejected(payment_lines(log))


LOG_LINE_SCHEMA = T.StructType([
    T.StructField("host", T.StringType()), T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType())])


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Log lines of text files laid out as ``<root>/<host>/<day>.log``, numbered from 1 within each file.

    Large files are read in blocks by several tasks. A block's lines have consecutive
    ids in the order of the file, so a line's number follows from its distance to the
    block's first line and the number of lines in the blocks before.
    """
    lines = (spark.read.option("lineSep", "\n").text(path)
             .select(F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_block_start").alias("_block"),
                     F.monotonically_increasing_id().alias("_id"), F.col("value").alias("line")))
    blocks = lines.groupBy("_path", "_block").agg(F.min("_id").alias("_first"), F.count("*").alias("_n"))
    before = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("_path", "_block", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    parts = F.split("_path", "/")
    host = F.element_at(parts, -2)
    return lines.join(blocks, ["_path", "_block"]).select(
        host.alias("host"), F.concat_ws("/", host, F.element_at(parts, -1)).alias("file_name"),
        (F.col("_id") + F.col("_shift")).alias("line_no"), "line")
