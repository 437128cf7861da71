"""Traffic and delivery jobs against equivalent DuckDB SQL."""

import pytest
from bizmetrics.plans import traffic as T
from conftest import assert_same


@pytest.mark.parametrize("job, sql", [
    (T.traffic_profile, T.TRAFFIC_PROFILE_SQL),
    (T.unlimited_app_recommendations, T.UNLIMITED_APP_RECOMMENDATIONS_SQL),
])
def test_matches_duckdb_sql(spark, duck, sf01, job, sql):
    assert_same(job(spark, sf01), duck, sql)
