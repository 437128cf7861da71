"""Ordered per-key runs and trailing windows that stay parallel for very hot keys.

A plain ``Window.partitionBy(key)`` sorts all rows of a key in one task, so a
key holding a third of the data would hold a third of the work. Both operators
here partition by (key, time bucket) instead and stitch the buckets together
through small per-(key, bucket) tables:

* ``gap_sessions`` - split each key's events into sessions wherever the gap to the
  previous event exceeds ``gap_seconds`` (sessionization, payment chains).
* ``trailing_sums`` - count and sum over (t - window, t] at each event, ties at t
  included; each event is also copied into the next bucket so that every bucket
  holds the whole history its window reaches back to.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _micros(ts: str) -> Column:
    return F.unix_micros(F.col(ts))


def gap_sessions(df: DataFrame, key: str, ts: str, tiebreak: Sequence[str], gap_seconds: int,
                 bucket_seconds: int = 3600, out: str = "session_no") -> DataFrame:
    """Number each row's session within its key: a new session starts at the key's
    first row and wherever the time since the previous row is strictly greater
    than ``gap_seconds``. Rows are ordered by ``ts`` then ``tiebreak``.

    Returns the input rows with ``out`` (int, from 1 per key).
    """
    gap = gap_seconds * 1_000_000
    size = bucket_seconds * 1_000_000
    order = [F.col(ts), *[F.col(c) for c in tiebreak]]
    d = df.withColumn("_bk", F.floor(_micros(ts) / F.lit(size)))
    local = Window.partitionBy(key, "_bk").orderBy(*order)
    d = d.withColumn("_prev", F.lag(_micros(ts)).over(local))
    # One row per non-empty (key, bucket): bounded by the number of buckets a key spans.
    buckets = d.groupBy(key, "_bk").agg(F.max(_micros(ts)).alias("_last"))
    per_key = Window.partitionBy(key).orderBy("_bk")
    buckets = buckets.withColumn("_prev_last", F.lag("_last").over(per_key))
    d = d.join(buckets.select(key, "_bk", "_prev_last"), [key, "_bk"])
    prev = F.coalesce(F.col("_prev"), F.col("_prev_last"))
    d = d.withColumn("_new", F.when(prev.isNull() | (_micros(ts) - prev > gap), 1).otherwise(0))
    starts = d.groupBy(key, "_bk").agg(F.sum("_new").alias("_starts"))
    starts = starts.withColumn("_before", F.coalesce(
        F.sum("_starts").over(per_key.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    d = d.join(starts.select(key, "_bk", "_before"), [key, "_bk"])
    running = F.sum("_new").over(local.rowsBetween(Window.unboundedPreceding, 0))
    return (d.withColumn(out, (F.col("_before") + running).cast("int"))
            .drop("_bk", "_prev", "_prev_last", "_new", "_before"))


def session_summary(sessions: DataFrame, key: str, ts: str, session: str = "session_no",
                    measures: dict[str, Column] | None = None) -> DataFrame:
    """One row per (key, session): start_ts, end_ts, rows and any extra ``measures``."""
    extra = [v.alias(k) for k, v in (measures or {}).items()]
    return sessions.groupBy(key, session).agg(
        F.min(ts).alias("start_ts"), F.max(ts).alias("end_ts"), F.count("*").alias("rows"), *extra)


def trailing_sums(df: DataFrame, key: str, ts: str, value: str, window_seconds: int,
                  count_out: str = "count_w", sum_out: str = "sum_w") -> DataFrame:
    """For every row at time t: count and sum of ``value`` over the key's rows in (t - window, t].

    Buckets are ``window_seconds`` wide, so a row's window reaches at most into the
    previous bucket; each row is therefore also emitted as a carry row into the
    next bucket, where it contributes to sums but is not an output row.
    """
    width = window_seconds * 1_000_000
    own = F.floor(_micros(ts) / F.lit(width))
    both = (df.withColumn("_copy", F.explode(F.array(F.struct(own.alias("bk"), F.lit(True).alias("own")),
                                                     F.struct((own + 1).alias("bk"), F.lit(False).alias("own")))))
            .withColumn("_bk", F.col("_copy.bk")).withColumn("_own", F.col("_copy.own")).drop("_copy"))
    w = (Window.partitionBy(key, "_bk").orderBy(_micros(ts))
         .rangeBetween(-(width - 1), 0))
    out = (both.withColumn(count_out, F.count("*").over(w))
           .withColumn(sum_out, F.sum(value).over(w)))
    return out.where(F.col("_own")).drop("_bk", "_own")
