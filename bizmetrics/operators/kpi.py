"""Dashboard tables: sales KPIs, cubes with subtotals, trends, top-k and field filters."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizmetrics.functions.columns import SUM_MONEY, money_sum, qty_sum, ratio, return_only, sale_only


def sales_measures() -> dict[str, Column]:
    """Aggregates of receipt lines shared by the KPI tables (amounts and quantities stay positive)."""
    return {
        "revenue": money_sum(sale_only("amount")),
        "returns": money_sum(return_only("amount")),
        "units": qty_sum(sale_only("qty")),
        "receipts": F.countDistinct(sale_only("receipt_id")),
        "buyers": F.countDistinct(sale_only("customer_id")),
        "margin": money_sum(F.when(~F.col("is_return") & F.col("cost").isNotNull(), F.col("amount") - F.col("cost"))),
    }


def sales_kpis(lines: DataFrame, by: Sequence[str | Column]) -> DataFrame:
    """Revenue, returns, net revenue, units, receipts, buyers, average receipt, margin and return rate."""
    m = sales_measures()
    out = lines.groupBy(*by).agg(*[v.alias(k) for k, v in m.items()])
    return (out.withColumn("net_revenue", (F.col("revenue") - F.col("returns")).cast(SUM_MONEY))
            .withColumn("avg_receipt", ratio("revenue", "receipts"))
            .withColumn("return_rate", ratio("returns", "revenue")))


def kpi_cube(lines: DataFrame, dimensions: Sequence[str], measures: Mapping[str, Column]) -> DataFrame:
    """``measures`` at every combination of rolled-up ``dimensions`` (a full cube).

    ``level`` is Spark's grouping id: bit 2**(d-1-i) is set when dimension i is
    rolled up. Distinct counts in ``measures`` are recomputed for every grouping
    set, never summed from finer levels.
    """
    return (lines.cube(*dimensions)
            .agg(F.grouping_id().cast("int").alias("level"), *[v.alias(k) for k, v in measures.items()]))


def monthly_trend(values: DataFrame, key: str, month: str, value: str, start: str, months: int) -> DataFrame:
    """Dense monthly series per key with previous value, change, 3-month mean and year-to-date total.

    ``values`` holds (key, month, value) for months with data. Every key gets all
    ``months`` months from ``start``; missing months are 0. The calendar is a fixed
    number of rows, so joining it to the keys is bounded by keys x months.
    """
    spark = values.sparkSession
    calendar = spark.range(months).select(
        F.add_months(F.lit(start).cast("date"), F.col("id").cast("int")).alias(month))
    keys = values.select(key).distinct()
    dense = (keys.crossJoin(F.broadcast(calendar))
             .join(values, [key, month], "left")
             .withColumn(value, F.coalesce(F.col(value), F.lit(0)).cast(SUM_MONEY)))
    w = Window.partitionBy(key).orderBy(month)
    ytd = Window.partitionBy(key, F.year(month)).orderBy(month).rowsBetween(Window.unboundedPreceding, 0)
    prev = F.lag(value).over(w)
    return dense.select(
        key, month, value,
        prev.alias("prev_" + value),
        F.when(prev != 0, (F.col(value) - prev).cast("double") / prev.cast("double")).alias("change"),
        F.avg(F.col(value).cast("double")).over(w.rowsBetween(-2, 0)).alias("ma3"),
        F.sum(value).over(ytd).cast(SUM_MONEY).alias("ytd"))


def top_k(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each ``by`` group in ``order`` (ties broken by the order itself).

    Filtering on ``row_number`` lets Spark insert a partial per-group limit before
    the shuffle, so each task ships at most k rows per group.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def field_filter(values: Mapping[str, Sequence] | None = None,
                 ranges: Mapping[str, tuple] | None = None) -> Column:
    """A predicate from optional dashboard filters; an unset filter keeps every row.

    ``values`` maps a column to the allowed values (``None`` = unset); ``ranges``
    maps a column to a half-open ``[lo, hi)`` pair where either end may be ``None``.
    A NULL in a filtered column fails the filter (a WHERE drops NULL predicates),
    and the plain comparisons reach the Parquet scan as pushed filters.
    """
    pred = F.lit(True)
    for c, allowed in (values or {}).items():
        if allowed is not None:
            pred = pred & F.col(c).isin(list(allowed))
    for c, (lo, hi) in (ranges or {}).items():
        if lo is not None:
            pred = pred & (F.col(c) >= F.lit(lo))
        if hi is not None:
            pred = pred & (F.col(c) < F.lit(hi))
    return pred

