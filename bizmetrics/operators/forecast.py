"""Daily forecasting for many series at once: a linear trend plus one intercept per weekday.

Model: y(t) = a_w + b*t with t = days since the first fitted day and w the
weekday. Least squares has a closed form in per-weekday moments:

    b   = sum_w n_w*cov_w(t, y) / sum_w n_w*var_w(t)
    a_w = mean_w(y) - b*mean_w(t)

Days without data have y = 0, so the fit needs only sums over days that have
data (sum y, sum t*y per weekday) and sums over the calendar (n_w, sum t,
sum t^2), which are known without building a dense series. Forecasts are
clipped at 0; with fewer than ``min_days`` fitted days the forecast is the last
fitted value on the same weekday.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _t(day: str, t0) -> F.Column:
    return F.datediff(F.col(day), F.lit(t0).cast("date") if isinstance(t0, str) else t0)


def fit_trend_weekday(data: DataFrame, keys: Sequence[str], calendar: DataFrame, cal_keys: Sequence[str],
                      series: DataFrame, t0: str) -> DataFrame:
    """Coefficients per series and weekday: keys, _w, _a, _b, _days, _ylast.

    ``data`` holds (keys, day, y) for fitted days that have a value; ``calendar``
    holds (cal_keys, day) for every fitted day of each calendar group (cal_keys is
    a subset of keys, empty when all series share one calendar); ``series`` lists
    the keys of every series to fit, including those without data.
    """
    keys, cal_keys = list(keys), list(cal_keys)
    cal = calendar.select(*cal_keys, "day", _t("day", t0).alias("_tt"), F.dayofweek("day").alias("_w"))
    cstats = cal.groupBy(*cal_keys, "_w").agg(
        F.count("*").alias("_n"), F.sum(F.col("_tt").cast("double")).alias("_st"),
        F.sum(F.col("_tt").cast("double") * F.col("_tt")).alias("_stt"), F.max("day").alias("_last_day"))
    d = data.select(*keys, "day", F.col("y").cast("double").alias("_y"), _t("day", t0).alias("_tt"),
                    F.dayofweek("day").alias("_w"))
    dstats = d.groupBy(*keys, "_w").agg(F.sum("_y").alias("_sy"), F.sum(F.col("_y") * F.col("_tt")).alias("_sty"))
    # Every series gets all weekdays of its calendar; cstats has at most 7 rows per calendar group.
    grid = series.join(cstats, cal_keys) if cal_keys else series.crossJoin(F.broadcast(cstats))
    full = (grid.join(dstats, [*keys, "_w"], "left")
            .fillna(0.0, subset=["_sy", "_sty"]))
    num = F.col("_sty") - F.col("_st") * F.col("_sy") / F.col("_n")
    den = F.col("_stt") - F.col("_st") * F.col("_st") / F.col("_n")
    per = full.groupBy(*keys).agg(F.sum(num).alias("_num"), F.sum(den).alias("_den"),
                                  F.sum("_n").alias("_days"))
    slope = F.when(F.col("_den") != 0, F.col("_num") / F.col("_den")).otherwise(F.lit(0.0))
    coef = full.join(per.select(*keys, slope.alias("_b"), "_days"), keys)
    last = d.select(*keys, F.col("day").alias("_last_day"), F.col("_y").alias("_ylast"))
    coef = coef.join(last, [*keys, "_last_day"], "left").fillna(0.0, subset=["_ylast"])
    a = F.col("_sy") / F.col("_n") - F.col("_b") * F.col("_st") / F.col("_n")
    return coef.select(*keys, "_w", a.alias("_a"), "_b", "_days", "_ylast")


def forecast_days(coef: DataFrame, keys: Sequence[str], horizon: DataFrame, cal_keys: Sequence[str], t0: str,
                  min_days: int = 14) -> DataFrame:
    """Forecast for each series on each day of ``horizon`` (cal_keys, day): keys, day, forecast."""
    keys, cal_keys = list(keys), list(cal_keys)
    h = horizon.select(*cal_keys, "day", _t("day", t0).alias("_tt"), F.dayofweek("day").alias("_w"))
    joined = coef.join(h, [*cal_keys, "_w"]) if cal_keys else coef.join(F.broadcast(h), "_w")
    model = F.greatest(F.lit(0.0), F.col("_a") + F.col("_b") * F.col("_tt"))
    value = F.when(F.col("_days") < min_days, F.col("_ylast")).otherwise(model)
    return joined.select(*keys, "day", value.alias("forecast"))


def day_range(spark, start: str, end: str) -> DataFrame:
    """Every day from ``start`` to ``end`` inclusive, one column ``day``."""
    return spark.range(1).select(F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date")))
                                 .alias("day"))
