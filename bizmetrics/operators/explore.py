"""Exploratory profiling: column profiles, exact quantiles, histograms and IQR outliers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizmetrics.functions.running import prefix_sum
from bizmetrics.session import checkpointed

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics, per ``by`` group.

    Values are reduced to (value, multiplicity) first and a parallel running count
    gives each distinct value the 0-based rank range [cum - c, cum - 1]. A value
    whose range holds floor((n-1)p) or ceil((n-1)p) reports itself for p, and a
    grouped aggregate picks the two order statistics. No group is ever gathered
    into one task or held in memory, unlike a percentile aggregate.

    Returns ``by``, ``p`` and ``q`` (double), one row per non-empty group and probability.
    """
    counts = (df.where(F.col(value).isNotNull()).groupBy(*by, F.col(value).alias("_x"))
              .agg(F.count("*").alias("_c")))
    return _quantiles_of_counts(counts, probs, list(by))


def _quantiles_of_counts(counts: DataFrame, probs: Sequence[float], by: list[str], few_groups: bool = False) -> DataFrame:
    """Quantiles of values _x that occur _c times each."""
    ranked = prefix_sum(counts, "_c", "_x", False, [], by, out="_cum", inclusive=True, group_total="_n", few_groups=few_groups)
    first, last, x = F.col("_cum") - F.col("_c"), F.col("_cum"), F.col("_x").cast("double")
    picks = []
    for p in probs:
        h = (F.col("_n") - 1) * F.lit(float(p))
        lo, hi = F.floor(h), F.ceil(h)
        has_lo = (lo >= first) & (lo < last)
        has_hi = (hi >= first) & (hi < last)
        picks.append(F.when(has_lo | has_hi, F.struct(
            F.lit(float(p)).alias("p"), F.when(has_lo, x).alias("vlo"), F.when(has_hi, x).alias("vhi"),
            (h - lo).alias("frac"))))
    hits = ranked.select(*by, F.explode(F.array_compact(F.array(*picks))).alias("_e"))
    out = hits.groupBy(*by, F.col("_e.p").alias("p")).agg(
        F.max("_e.vlo").alias("_vlo"), F.max("_e.vhi").alias("_vhi"), F.max("_e.frac").alias("_frac"))
    q = F.col("_vlo") + F.col("_frac") * (F.col("_vhi") - F.col("_vlo"))
    return out.select(*by, "p", q.alias("q"))


def approx_distinct(c: str | Column, lg_k: int = 14) -> Column:
    """Approximate distinct count from a DataSketches HLL sketch (lg_k=14: about 0.8% relative error).

    The sketch is a compact binary buffer, unlike ``approx_count_distinct``, whose
    buffer holds one field per register word and slows down sharply at small rsd.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def profile_columns(df: DataFrame, exact: bool = True, columns: Sequence[str] | None = None,
                    accuracy: int = 10000, lg_k: int = 14) -> DataFrame:
    """One row per column: rows, nulls, distinct, min/max as text, and for numbers mean, stddev, quartiles.

    Counts, ranges and moments come from one aggregate over the wide table. Exact
    mode counts distinct values and computes quartiles from (column, value)
    rows; approximate mode uses HLL sketches and a quantile sketch instead.
    """
    fields = [f for f in df.schema.fields if columns is None or f.name in columns]
    aggs = [F.count("*").alias("rows")]
    for f in fields:
        c = f.name
        aggs += [F.count(c).alias(f"{c}__n"),
                 _min_text(c, f.dataType).alias(f"{c}__min"), _max_text(c, f.dataType).alias(f"{c}__max")]
        if isinstance(f.dataType, NUMERIC):
            x = F.col(c).cast("double")
            aggs += [F.avg(x).alias(f"{c}__mean"), F.stddev_samp(x).alias(f"{c}__sd")]
        if not exact:
            as_key = F.col(c) if isinstance(f.dataType, (T.IntegerType, T.LongType, T.StringType)) else F.col(c).cast("string")
            aggs.append(approx_distinct(as_key, lg_k).alias(f"{c}__d"))
            if isinstance(f.dataType, NUMERIC):
                aggs.append(F.percentile_approx(F.col(c).cast("double"), [0.25, 0.5, 0.75], accuracy).alias(f"{c}__q"))
    wide = df.agg(*aggs)
    rows = []
    for f in fields:
        c = f.name
        numeric = isinstance(f.dataType, NUMERIC)
        rows.append(F.struct(
            F.lit(c).alias("column_name"), F.col("rows"), (F.col("rows") - F.col(f"{c}__n")).alias("nulls"),
            (F.col(f"{c}__d") if not exact else F.lit(None).cast("bigint")).alias("distinct"),
            F.col(f"{c}__min").alias("min_value"), F.col(f"{c}__max").alias("max_value"),
            (F.col(f"{c}__mean") if numeric else F.lit(None).cast("double")).alias("mean"),
            (F.col(f"{c}__sd") if numeric else F.lit(None).cast("double")).alias("stddev"),
            *[(F.col(f"{c}__q")[i] if (numeric and not exact) else F.lit(None).cast("double")).alias(n)
              for i, n in enumerate(("q1", "median", "q3"))]))
    # One aggregate row turned into one row per column: the size is the column count.
    profile = wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    if not exact:
        return profile

    # Each value of each column with its number of rows, for distinct counts and quartiles alike.
    values = df.select(F.inline(F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).cast("string").alias("_s")) for f in fields])))
    values = checkpointed(values.where("_s is not null").groupBy("column_name", "_s").agg(F.count("*").alias("_c")))
    distinct = values.groupBy("column_name").agg(F.count("*").alias("_distinct"))
    numeric_cols = [f.name for f in fields if isinstance(f.dataType, NUMERIC)]
    quart = None
    if numeric_cols:
        numbers = values.where(F.col("column_name").isin(numeric_cols)).select("column_name", F.expr("try_cast(_s as double)").alias("_x"), "_c")
        q = _quantiles_of_counts(numbers, [0.25, 0.5, 0.75], ["column_name"], few_groups=True)
        quart = q.groupBy("column_name").agg(*[F.max(F.when(F.col("p") == p, F.col("q"))).alias(n)
                                               for p, n in ((0.25, "_q1"), (0.5, "_q2"), (0.75, "_q3"))])
    out = profile.join(distinct, "column_name", "left")
    if quart is not None:
        out = out.join(quart, "column_name", "left")
    else:
        out = out.select("*", *[F.lit(None).cast("double").alias(n) for n in ("_q1", "_q2", "_q3")])
    return out.select(
        "column_name", "rows", "nulls", F.coalesce("_distinct", F.lit(0)).cast("bigint").alias("distinct"),
        "min_value", "max_value", "mean", "stddev",
        F.col("_q1").alias("q1"), F.col("_q2").alias("median"), F.col("_q3").alias("q3"))


def _min_text(c: str, dtype: T.DataType) -> Column:
    return _as_text_agg(F.min(c), dtype)


def _max_text(c: str, dtype: T.DataType) -> Column:
    return _as_text_agg(F.max(c), dtype)


def _as_text_agg(value: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.TimestampType):
        return F.date_format(value, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return value.cast("string")


def equal_width_histogram(df: DataFrame, value: str, bins: int) -> DataFrame:
    """Equal-width histogram over [min, max] with ``bins`` bins; the maximum falls in the last bin.

    Bin b holds lo + (b-1)*w <= v < lo + b*w with w = (hi-lo)/bins. Bins are found
    with exact decimal comparisons (bins*(v-lo) against k*(hi-lo)), so a value on
    an edge lands in the upper bin. All bins are returned, empty ones with 0.
    """
    x = F.col(value)
    rng = df.agg(F.min(x).alias("_lo"), F.max(x).alias("_hi"))
    d = df.select(x.alias("_v")).where(F.col("_v").isNotNull()).crossJoin(F.broadcast(rng))
    span = F.col("_hi") - F.col("_lo")
    scaled = (F.col("_v") - F.col("_lo")) * F.lit(bins)
    guess = F.floor(F.try_divide(scaled, span))
    k = (F.when(scaled < guess * span, guess - 1)
         .when(scaled >= (guess + 1) * span, guess + 1).otherwise(guess))
    b = F.when(span == 0, F.lit(1)).otherwise(F.least(k + 1, F.lit(bins)))
    counts = d.groupBy(b.cast("int").alias("bin")).agg(F.count("*").alias("lines"))
    spark = df.sparkSession
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(rng))
    width = (F.col("_hi") - F.col("_lo")).cast("double") / F.lit(float(bins))
    return all_bins.join(counts, "bin", "left").select(
        "bin",
        (F.col("_lo").cast("double") + (F.col("bin") - 1) * width).alias("lower"),
        (F.col("_lo").cast("double") + F.col("bin") * width).alias("upper"),
        F.coalesce("lines", F.lit(0)).alias("lines"))


def iqr_outliers(df: DataFrame, value: str, by: Sequence[str], k: float = 1.5) -> DataFrame:
    """Rows more than ``k`` interquartile ranges below q1 or above q3 of their group.

    Adds q1, q3 and direction ('low' or 'high'). Quartiles are exact; the per-group
    bounds table has one row per group.
    """
    q = exact_quantiles(df, value, [0.25, 0.75], by)
    bounds = q.groupBy(*by).agg(F.max(F.when(F.col("p") == 0.25, F.col("q"))).alias("q1"),
                                F.max(F.when(F.col("p") == 0.75, F.col("q"))).alias("q3"))
    v = F.col(value).cast("double")
    iqr = F.col("q3") - F.col("q1")
    joined = df.join(bounds, list(by))
    direction = (F.when(v < F.col("q1") - F.lit(k) * iqr, "low").when(v > F.col("q3") + F.lit(k) * iqr, "high"))
    return joined.withColumn("direction", direction).where(F.col("direction").isNotNull())
