"""Dashboard tables against equivalent DuckDB SQL, and the filter law."""

import pytest
from pyspark.sql import functions as F

from bizmetrics.plans import kpi as P
from conftest import assert_same


@pytest.mark.parametrize("job, sql", [
    (P.sales_kpis_monthly, P.SALES_KPIS_MONTHLY_SQL),
    (P.kpi_cube, P.KPI_CUBE_SQL),
    (P.kpi_trend, P.KPI_TREND_SQL),
    (P.top_products_per_region, P.TOP_PRODUCTS_PER_REGION_SQL),
    (P.filtered_metrics, P.FILTERED_METRICS_SQL),
])
def test_matches_duckdb_sql(spark, duck, sf01, job, sql):
    assert_same(job(spark, sf01), duck, sql)


def test_unset_filter_keeps_everything(spark):
    from bizmetrics.operators.kpi import field_filter
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "b")], "k int, c string")
    assert df.where(field_filter({"c": None})).count() == 3
    assert df.where(field_filter({"c": ["a"]})).count() == 1
    assert df.where(field_filter({"c": ["a", "b"]})).count() == 2
    assert df.where(field_filter(ranges={"k": (2, None)})).count() == 2
    assert df.where(field_filter(ranges={"k": (None, None)})).count() == 3


def test_cube_levels(spark, sf01):
    levels = {r[0] for r in P.kpi_cube(spark, sf01).select("level").distinct().collect()}
    assert levels == set(range(8))
    top = P.kpi_cube(spark, sf01).where(F.col("level") == 7).collect()
    assert len(top) == 1


def test_partitions_follow_the_rows(spark):
    from bizmetrics.session import partitions_for, session_settings
    own = spark.conf.get("spark.sql.shuffle.partitions")
    assert partitions_for(spark, 5, 10)["spark.sql.shuffle.partitions"] == own
    with session_settings(spark, partitions_for(spark, 10_001, 100)):
        assert spark.range(1000).groupBy((F.col("id") % 500).alias("k")).count().rdd.getNumPartitions() == 101
    assert spark.conf.get("spark.sql.shuffle.partitions") == own
