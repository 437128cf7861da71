"""Payment chains and limit rules over successful payments (payment_id, payer_id, ts, amount)."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizmetrics.functions.columns import SUM_MONEY
from bizmetrics.operators.sessions import gap_sessions, trailing_sums

# The gateway's limits: a breach is strictly above the cap.
CHAIN_GAP_SECONDS = 30 * 60
MAX_CHAIN_PAYMENTS = 10
MAX_HOURLY_PAYMENTS = 5
MAX_DAILY_TOTAL = Decimal("100000.00")


def payment_chains_of(payments: DataFrame, gap_seconds: int = CHAIN_GAP_SECONDS) -> DataFrame:
    """Payments with ``chain_no``: a new chain starts after a gap strictly longer than ``gap_seconds``."""
    return gap_sessions(payments, "payer_id", "ts", ["payment_id"], gap_seconds, out="chain_no")


def chain_summary(chains: DataFrame) -> DataFrame:
    return chains.groupBy("payer_id", "chain_no").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count("*").alias("payments"),
        F.sum("amount").cast(SUM_MONEY).alias("total"))


def long_chain_breaches(chains: DataFrame, max_payments: int = MAX_CHAIN_PAYMENTS) -> DataFrame:
    """Chains longer than ``max_payments``, breached at their (max_payments + 1)-th payment.

    The per-chain ``row_number`` filter becomes a partial per-group limit before
    the shuffle, so no chain ships more than max_payments + 1 rows.
    """
    w = Window.partitionBy("payer_id", "chain_no").orderBy("ts", "payment_id")
    nth = chains.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") == max_payments + 1)
    return nth.select("payer_id", F.lit("long_chain").alias("rule"), F.col("ts").alias("breach_ts"))


def rule_breaches(payments: DataFrame) -> DataFrame:
    """One row per payer and broken rule: first_breach_ts and the number of breaches."""
    s = payments.select("payment_id", "payer_id", "ts", "amount")
    long_chain = long_chain_breaches(payment_chains_of(s))
    hourly = (trailing_sums(s, "payer_id", "ts", "amount", 3600, "_n", "_s")
              .where(F.col("_n") > MAX_HOURLY_PAYMENTS)
              .select("payer_id", F.lit("hourly_count").alias("rule"), F.col("ts").alias("breach_ts")))
    daily = (trailing_sums(s, "payer_id", "ts", "amount", 24 * 3600, "_n", "_s")
             .where(F.col("_s") > F.lit(MAX_DAILY_TOTAL))
             .select("payer_id", F.lit("daily_total").alias("rule"), F.col("ts").alias("breach_ts")))
    breaches = long_chain.unionByName(hourly).unionByName(daily)
    return breaches.groupBy("payer_id", "rule").agg(F.min("breach_ts").alias("first_breach_ts"),
                                                    F.count("*").alias("breaches"))
