"""Forecast jobs against equivalent DuckDB SQL and the closed-form worked example."""

import pytest
from pyspark.sql import functions as F

from bizmetrics.operators.forecast import day_range, fit_trend_weekday, forecast_days
from bizmetrics.plans import forecasts as P
from conftest import assert_same


def test_pharmacy_forecast_matches_duckdb_sql(spark, duck, sf01):
    assert_same(P.pharmacy_revenue_forecast(spark, sf01), duck, P.PHARMACY_REVENUE_FORECAST_SQL, float_tol=1e-6)


def test_worked_example(spark):
    # y = 10 + 2t, plus 5 when t mod 7 = 5, for t = 0..27, from 2024-01-01.
    rows = [(1, t, 10.0 + 2 * t + (5.0 if t % 7 == 5 else 0.0)) for t in range(28)]
    data = spark.createDataFrame(rows, "k int, t int, y double").select(
        "k", F.date_add(F.lit("2024-01-01").cast("date"), F.col("t")).alias("day"), "y")
    cal = day_range(spark, "2024-01-01", "2024-01-28")
    series = spark.createDataFrame([(1,)], "k int")
    coef = fit_trend_weekday(data, ["k"], cal, [], series, "2024-01-01")
    assert coef.first()["_b"] == pytest.approx(2.0)
    horizon = day_range(spark, "2024-01-29", "2024-02-03")
    out = {r["day"].isoformat(): r["forecast"] for r in forecast_days(coef, ["k"], horizon, [], "2024-01-01").collect()}
    assert out["2024-01-29"] == pytest.approx(66.0)
    assert out["2024-02-03"] == pytest.approx(81.0)
