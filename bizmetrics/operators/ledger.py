"""In-app balance ledgers: period summaries, running balances and daily balance distributions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizmetrics.functions.columns import SUM_MONEY
from bizmetrics.functions.running import prefix_sum
from bizmetrics.operators.forecast import day_range
from bizmetrics.session import checkpointed


def transaction_summary(ledger: DataFrame, period: Column) -> DataFrame:
    """Credits, debits (positive), net change, transactions and distinct users per period."""
    credit = F.col("signed_amount") > 0
    out = ledger.groupBy(period.alias("period")).agg(
        F.coalesce(F.sum(F.when(credit, F.col("signed_amount"))), F.lit(0)).cast(SUM_MONEY).alias("credits"),
        F.coalesce(F.sum(F.when(~credit, -F.col("signed_amount"))), F.lit(0)).cast(SUM_MONEY).alias("debits"),
        F.count("*").alias("transactions"), F.countDistinct("user_id").alias("users"))
    return out.withColumn("net", (F.col("credits") - F.col("debits")).cast(SUM_MONEY))


def running_balance(ledger: DataFrame, opening: float = 0) -> DataFrame:
    """Each user's balance after each transaction (ordered by created_at, then txn_id).

    The per-user running sum is the parallel ``prefix_sum``: a user with a huge
    ledger is split into time buckets instead of being sorted in one task.
    """
    d = ledger.withColumn("_t", F.unix_micros("created_at"))
    out = prefix_sum(d, "signed_amount", "_t", False, ["txn_id"], ["user_id"], out="_run", inclusive=True)
    balance = (F.col("_run") + F.lit(opening)).cast(SUM_MONEY)
    return out.withColumn("balance", balance).withColumn("overdraft", F.col("balance") < 0).drop("_t", "_run")


def _held_balances(ledger: DataFrame, start: str, end: str) -> DataFrame:
    """(close, day, until, n): n users have this closing balance from day up to the day before until.

    Days before start count as start. Users who end a day with equal balances share a row.
    """
    first, after = F.lit(start).cast("date"), F.date_add(F.lit(end).cast("date"), 1)
    daily = ledger.groupBy("user_id", F.to_date("created_at").alias("day")).agg(F.sum("signed_amount").alias("change"))
    per_user = Window.partitionBy("user_id").orderBy("day")
    spans = (daily.withColumn("close", F.sum("change").over(per_user))
             .select("close", F.greatest("day", first).alias("day"), F.least(F.coalesce(F.lead("day").over(per_user), after), after).alias("until"))
             .where("day < until"))
    changes = (spans.select("close", F.inline(F.array(F.struct("day", F.lit(1).alias("n")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("n")))))
               .groupBy("close", "day").agg(F.sum("n").alias("change")))
    per_balance = Window.partitionBy("close").orderBy("day")
    return (changes.withColumn("n", F.sum("change").over(per_balance)).withColumn("until", F.coalesce(F.lead("day").over(per_balance), after))
            .where("n > 0 and day < until").select("close", "day", "until", "n"))


def _by_day(held: DataFrame, days: DataFrame, by: list[str]) -> DataFrame:
    """Users and the sum of their balances on each day, from what begins and ends; days holds every day and ``by``."""
    signed = F.array(F.struct("day", F.col("n").alias("users"), (F.col("n") * F.col("close")).alias("total")),
                     F.struct(F.col("until").alias("day"), (-F.col("n")).alias("users"), (-F.col("n") * F.col("close")).alias("total")))
    changes = held.select(*by, F.inline(signed)).groupBy(*by, "day").agg(F.sum("users").alias("users"), F.sum("total").alias("total"))
    so_far = Window.partitionBy(*by).orderBy("day")
    return days.join(changes, [*by, "day"], "left").select(
        *by, "day", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in ("users", "total")])


def daily_balances(ledger: DataFrame, start: str, end: str, ranges: int = 128) -> DataFrame:
    """Per day in [start, end]: users started, total, mean and median closing balance.

    A user counts from the day of their first transaction, and their closing
    balance carries over idle days. Users are counted in ranges of balances first;
    single balances are looked at only in the range that holds a day's median.
    """
    held = checkpointed(_held_balances(ledger, start, end))
    cuts = held.agg(F.percentile_approx("close", [i / ranges for i in range(1, ranges)], 10_000).alias("cuts"))  # one row
    held = held.join(F.broadcast(cuts)).withColumn("range", F.coalesce(F.size(F.filter("cuts", lambda cut: cut < F.col("close"))), F.lit(0))).drop("cuts")
    calendar = day_range(ledger.sparkSession, start, end)
    grid = calendar.withColumn("range", F.explode(F.sequence(F.lit(0), F.lit(ranges - 1))))
    counts = _by_day(held, grid, ["range"])
    per_day = Window.partitionBy("day")
    counts = (counts.withColumn("upto", F.sum("users").over(per_day.orderBy("range"))).withColumn("all", F.sum("users").over(per_day))
              .withColumn("low", F.expr("(all + 1) div 2")).withColumn("high", F.expr("all div 2 + 1"))
              .withColumn("below", F.col("upto") - F.col("users")))
    middle = counts.where("users > 0 and below < high and low <= upto").select(F.col("day").alias("on"), "range", "below", "low", "high")
    near = (held.join(F.broadcast(middle), "range").where("day <= on and on < until")  # two ranges a day at most
            .withColumn("upto", F.col("below") + F.sum("n").over(Window.partitionBy("on", "range").orderBy("close"))))

    def at(rank: str) -> Column:
        return F.max(F.when(F.expr(f"upto - n < {rank} and {rank} <= upto"), F.col("close").cast("double")))

    medians = near.groupBy(F.col("on").alias("day")).agg(((at("low") + at("high")) / 2).alias("median"))
    totals = counts.groupBy("day").agg(F.sum("users").cast("bigint").alias("users"), F.sum("total").cast(SUM_MONEY).alias("total"))
    mean = F.when(F.col("users") > 0, F.col("total").cast("double") / F.col("users"))
    return totals.join(medians, "day", "left").select("day", "users", "total", mean.alias("mean"), "median")
