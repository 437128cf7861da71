"""Landed pages of the portal's balance-transaction API.

Each fetch is one row (endpoint, page_no, fetched_at, http_status, body). A good
body is a JSON object with a ``results`` array of transactions. Bodies are
parsed with an explicit schema; a fetch is readable when its status is 200 and
its body is valid JSON holding a results array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizmetrics.operators.dedup import latest_per_key
from bizmetrics.sources.tables import MONEY

TRANSACTION = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user", T.StructType([T.StructField("id", T.LongType()), T.StructField("email", T.StringType())])),
    T.StructField("created_at", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("reason", T.StringType()),
    # Amounts arrive as JSON strings or numbers; a string field keeps either as text.
    T.StructField("amount", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("course", T.StructType([T.StructField("id", T.LongType()), T.StructField("title", T.StringType())])),
])
PAGE_SCHEMA = T.StructType([
    T.StructField("page", T.LongType()), T.StructField("per_page", T.LongType()), T.StructField("count", T.LongType()),
    T.StructField("next", T.StringType()), T.StructField("results", T.ArrayType(TRANSACTION)),
])

TRANSACTION_COLUMNS = ["txn_id", "user_id", "created_at", "type", "reason", "amount", "currency", "status",
                       "course_id", "page_no", "fetched_at"]


def classify_pages(pages: DataFrame) -> DataFrame:
    """Add ``_page`` (the parsed body) and ``problem``: NULL, 'http_status' or 'invalid_body'."""
    parsed = F.from_json(F.col("body"), PAGE_SCHEMA)
    valid_json = F.try_parse_json(F.col("body")).isNotNull()
    d = pages.withColumn("_page", F.when(valid_json, parsed))
    problem = (F.when(F.col("http_status") != 200, "http_status")
               .when(F.col("_page").isNull() | F.col("_page.results").isNull(), "invalid_body"))
    return d.withColumn("problem", problem)


def unreadable(pages: DataFrame) -> DataFrame:
    """Fetches that cannot be used, so they can be fetched again."""
    return (classify_pages(pages).where(F.col("problem").isNotNull())
            .select("page_no", "fetched_at", "http_status", "problem"))


def transaction_versions(pages: DataFrame) -> DataFrame:
    """Every transaction of every readable fetch, stamped with the fetch's page and time."""
    good = classify_pages(pages).where(F.col("problem").isNull())
    rows = good.select("page_no", "fetched_at", F.explode("_page.results").alias("t"))
    return rows.select(
        F.col("t.id").alias("txn_id"), F.col("t.user.id").alias("user_id"),
        F.try_to_timestamp(F.col("t.created_at"), F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")).alias("created_at"),
        F.col("t.type").alias("type"), F.col("t.reason").alias("reason"),
        F.col("t.amount").try_cast(MONEY).alias("amount"), F.col("t.currency").alias("currency"),
        F.col("t.status").alias("status"), F.col("t.course.id").alias("course_id"),
        F.col("t.course.title").alias("course_title"), "page_no", "fetched_at")


def current_transactions(pages: DataFrame) -> DataFrame:
    """One row per transaction id: the version from the latest fetch."""
    return _latest(pages).select(*TRANSACTION_COLUMNS)


def _latest(pages: DataFrame) -> DataFrame:
    return latest_per_key(transaction_versions(pages), ["txn_id"], ["fetched_at"], tiebreak=["page_no"])


def purchases(pages: DataFrame) -> DataFrame:
    """Completed debits, with the title of the course bought."""
    return _latest(pages).where("status = 'completed' and type = 'debit'")


def completed_ledger(pages: DataFrame) -> DataFrame:
    """Completed transactions with a signed amount: credits positive, debits negative."""
    t = current_transactions(pages).where(F.col("status") == "completed")
    signed = F.when(F.col("type") == "debit", -F.col("amount")).otherwise(F.col("amount"))
    return t.withColumn("signed_amount", signed)
