"""Active users, activity profiles, peaks, correlation and retention."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizmetrics.functions.running import prefix_sum
from bizmetrics.operators.forecast import day_range


def fill_calendar(values: DataFrame, calendar: DataFrame, on: Sequence[str], zero_cols: Sequence[str]) -> DataFrame:
    """Left join ``values`` onto a fixed ``calendar`` and turn missing measures into 0."""
    out = calendar.join(values, list(on), "left")
    for c in zero_cols:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)))
    return out


def distinct_per_period(user_days: DataFrame, period: Column, name: str) -> DataFrame:
    """Distinct users per period from distinct (user_id, day) rows."""
    return (user_days.select("user_id", period.alias(name)).distinct()
            .groupBy(name).agg(F.count("*").alias("users")))


def trailing_distinct(user_days: DataFrame, window_days: int, start: str, end: str, out: str) -> DataFrame:
    """Distinct users active in [d - window + 1, d] for every day d in [start, end].

    Each active day covers the window of days that follow it; a user's covered
    days form islands (runs of active days no more than ``window_days`` apart).
    Each island adds +1 on its first covered day and -1 after its last, and a
    running total over the fixed calendar gives the count. This never multiplies
    the user-days by the window length.
    """
    per_user = Window.partitionBy("user_id").orderBy("day")
    d = user_days.withColumn("_gap", F.datediff("day", F.lag("day").over(per_user)))
    d = d.withColumn("_island", F.sum(F.when(F.col("_gap").isNull() | (F.col("_gap") > window_days), 1)
                                      .otherwise(0)).over(per_user.rowsBetween(Window.unboundedPreceding, 0)))
    islands = d.groupBy("user_id", "_island").agg(F.min("day").alias("_from"), F.max("day").alias("_to"))
    deltas = (islands.select(F.col("_from").alias("day"), F.lit(1).alias("_delta"))
              .unionByName(islands.select(F.date_add("_to", window_days).alias("day"), F.lit(-1).alias("_delta")))
              .groupBy("day").agg(F.sum("_delta").alias("_delta")))
    spark = user_days.sparkSession
    calendar = day_range(spark, start, end)
    before = deltas.where(F.col("day") < F.lit(start).cast("date")).agg(F.coalesce(F.sum("_delta"), F.lit(0))
                                                                        .alias("_base"))
    days = calendar.join(deltas, "day", "left").crossJoin(F.broadcast(before))
    # The calendar is a fixed number of days, so one ordered pass over it is small.
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.select("day", (F.col("_base") + F.sum(F.coalesce("_delta", F.lit(0))).over(w)).cast("bigint")
                       .alias(out))


def top_ranked(counts: DataFrame, value: str, k: int) -> DataFrame:
    """Rows whose rank (1 + number of rows with a larger ``value``) is at most ``k``; ties included."""
    w = Window.orderBy(F.col(value).desc())
    return counts.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= k)


def average_ranks(df: DataFrame, value: str, out: str) -> DataFrame:
    """Add ``out``: the 1-based rank of ``value``, tied values sharing their average rank.

    Ranks come from a parallel running count over distinct values.
    """
    counts = df.groupBy(F.col(value).alias("_v")).agg(F.count("*").alias("_c"))
    ranked = prefix_sum(counts, "_c", "_v", False, [], [], out="_cum", inclusive=True)
    ranks = ranked.select(F.col("_v"), (F.col("_cum") - F.col("_c") + (F.col("_c") + 1) / 2.0).alias(out))
    return df.join(ranks, df[value].eqNullSafe(ranks["_v"])).drop("_v")


def average_ranks_of(df: DataFrame, key: str, columns: dict[str, str]) -> DataFrame:
    """Average ranks of several numeric columns in one pass: key plus one rank column per entry.

    The columns are unpivoted to (variable, value), ranked together by one
    grouped running count, and pivoted back by key with conditional aggregates.
    """
    long = df.select(key, F.explode(F.array(*[
        F.struct(F.lit(c).alias("_var"), F.col(c).cast("double").alias("_v")) for c in columns])).alias("_e")).select(
        key, "_e._var", "_e._v")
    counts = long.groupBy("_var", "_v").agg(F.count("*").alias("_c"))
    ranked = prefix_sum(counts, "_c", "_v", False, [], ["_var"], out="_cum", inclusive=True)
    ranks = ranked.select("_var", "_v", (F.col("_cum") - F.col("_c") + (F.col("_c") + 1) / 2.0).alias("_r"))
    joined = long.join(ranks, ["_var", "_v"])
    return joined.groupBy(key).agg(*[F.max(F.when(F.col("_var") == c, F.col("_r"))).alias(out)
                                     for c, out in columns.items()])


def pearson(x: str, y: str) -> Column:
    """Pearson correlation as an aggregate; NULL with zero variance or fewer than two rows."""
    den = F.stddev_pop(x) * F.stddev_pop(y)
    return F.when((F.count("*") >= 2) & (den > 0), F.covar_pop(x, y) / den)


def weekday_number(ts: str | Column) -> Column:
    """ISO weekday of a timestamp: 1 for Monday to 7 for Sunday."""
    return (F.weekday(ts) + 1).cast("int")


def retention_profile(users: DataFrame, user_days: DataFrame, as_of: str, max_n: int) -> DataFrame:
    """Per user: cohort day, a bit mask of active offsets 1..max_n and the largest active offset.

    ``users`` has (user_id, cohort); ``user_days`` distinct (user_id, day). Offsets
    are calendar days from the cohort day; activity before it or after ``as_of`` is
    ignored. Users without activity keep mask 0 and offset -1.
    """
    off = F.datediff("day", "cohort")
    acts = (user_days.join(users.select("user_id", "cohort"), "user_id")
            .where((F.col("day") >= F.col("cohort")) & (F.col("day") <= F.lit(as_of).cast("date")))
            .withColumn("_off", off))
    bits = F.when((F.col("_off") >= 1) & (F.col("_off") <= max_n), F.expr("shiftleft(1L, _off)"))
    per_user = acts.groupBy("user_id").agg(F.coalesce(F.bit_or(bits), F.lit(0).cast("long")).alias("mask"),
                                           F.max("_off").alias("max_off"))
    return (users.select("user_id", "cohort").join(per_user, "user_id", "left")
            .select("user_id", "cohort", F.coalesce("mask", F.lit(0).cast("long")).alias("mask"),
                    F.coalesce("max_off", F.lit(-1)).alias("max_off")))


RETENTION_KINDS = ("n_day", "rolling", "full")


def retention_by_cohort(profile: DataFrame, as_of: str, kind: str, max_n: int) -> DataFrame:
    """cohort, n, cohort_size, retained, rate for n = 1..max_n where cohort + n <= as_of.

    n_day: active exactly on day n; rolling: on day n or later; full: on every day 1..n.
    Users are first reduced to distinct (cohort, mask, capped offset) patterns.
    """
    patterns = profile.groupBy("cohort", "mask", F.least("max_off", F.lit(max_n + 1)).alias("mo")).agg(
        F.count("*").alias("_users"))
    n = F.col("n")
    rows = patterns.withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(max_n)))).where(
        F.date_add("cohort", n) <= F.lit(as_of).cast("date"))
    bit = F.expr("shiftleft(1L, n)")
    if kind == "n_day":
        hit = (F.col("mask").bitwiseAND(bit)) != 0
    elif kind == "rolling":
        hit = F.col("mo") >= n
    elif kind == "full":
        need = bit * 2 - 2
        hit = F.col("mask").bitwiseAND(need) == need
    else:
        raise ValueError(kind)
    out = rows.groupBy("cohort", "n").agg(F.sum("_users").alias("cohort_size"),
                                          F.sum(F.when(hit, F.col("_users")).otherwise(0)).alias("retained"))
    return out.select("cohort", F.col("n").cast("int").alias("n"), F.col("cohort_size").cast("bigint"),
                      F.col("retained").cast("bigint"),
                      (F.col("retained") / F.col("cohort_size").cast("double")).alias("rate"))
