"""Profiles, histogram and outliers against equivalent DuckDB SQL; approximate profile within its bounds."""

from decimal import Decimal

import pytest

from bizmetrics.operators.explore import equal_width_histogram, exact_quantiles
from bizmetrics.plans import explore as P
from conftest import assert_same


@pytest.mark.parametrize("job, sql", [
    (P.column_profile, P.COLUMN_PROFILE_SQL),
    (P.amount_histogram, P.AMOUNT_HISTOGRAM_SQL),
    (P.amount_outliers, P.AMOUNT_OUTLIERS_SQL),
])
def test_matches_duckdb_sql(spark, duck, sf01, job, sql):
    assert_same(job(spark, sf01), duck, sql)


def test_approx_profile_bounds(spark, sf01):
    exact = {r["column_name"]: r for r in P.column_profile(spark, sf01).collect()}
    approx = {r["column_name"]: r for r in P.column_profile_approx(spark, sf01).collect()}
    assert exact.keys() == approx.keys()
    for name, e in exact.items():
        a = approx[name]
        assert (a["rows"], a["nulls"], a["min_value"], a["max_value"]) == (e["rows"], e["nulls"], e["min_value"],
                                                                          e["max_value"])
        assert abs(a["distinct"] - e["distinct"]) <= 0.05 * e["distinct"]
        if e["mean"] is not None:
            assert a["mean"] == pytest.approx(e["mean"], rel=1e-9)


def test_exact_quantiles_small(spark):
    df = spark.createDataFrame([(g, float(v)) for g, vals in {"a": [1, 2, 3, 4], "b": [5, 5, 5, 9, 1]}.items()
                                for v in vals], "g string, v double")
    got = {(r["g"], r["p"]): r["q"] for r in exact_quantiles(df, "v", [0.25, 0.5, 0.75], ["g"]).collect()}
    assert got[("a", 0.25)] == pytest.approx(1.75) and got[("a", 0.5)] == pytest.approx(2.5)
    assert got[("b", 0.5)] == 5 and got[("b", 0.75)] == 5 and got[("b", 0.25)] == 5


def test_histogram_edges(spark):
    df = spark.createDataFrame([(Decimal(v),) for v in [0, 1, 2, 5, 10]], "v decimal(18,4)")
    bins = {r["bin"]: r["lines"] for r in equal_width_histogram(df, "v", 5).collect()}
    assert bins == {1: 2, 2: 1, 3: 1, 4: 0, 5: 1}
    same = spark.createDataFrame([(Decimal(3),), (Decimal(3),)], "v decimal(18,4)")
    assert {r["bin"]: r["lines"] for r in equal_width_histogram(same, "v", 3).collect()} == {1: 2, 2: 0, 3: 0}
