"""Assortment jobs against their equivalent DuckDB SQL, plus worked examples of the ABC and XYZ rules."""

import pytest
from pyspark.sql import functions as F
from bizmetrics.plans import assortment as A
from conftest import assert_same


@pytest.mark.parametrize("job, sql", [
    (A.abc_products_revenue, A.ABC_PRODUCTS_REVENUE_SQL),
    (A.abc_by_pharmacy, A.ABC_BY_PHARMACY_SQL),
    (A.abc_multi_measure, A.ABC_MULTI_MEASURE_SQL),
    (A.xyz_demand_stability, A.XYZ_DEMAND_STABILITY_SQL),
    (A.xyz_by_pharmacy, A.XYZ_BY_PHARMACY_SQL),
    (A.abc_xyz_matrix, A.ABC_XYZ_MATRIX_SQL),
    (A.category_structure, A.CATEGORY_STRUCTURE_SQL),
    (A.product_store_grid, A.PRODUCT_STORE_GRID_SQL),
])
def test_matches_duckdb_sql(spark, duck, sf01, job, sql):
    assert_same(job(spark, sf01), duck, sql)


def test_grid_laws(spark, sf01):
    grid = A.product_store_grid(spark, sf01)
    from bizmetrics.sources.tables import read_table
    n_products = read_table(spark, sf01, "products").count()
    n_stores = read_table(spark, sf01, "pharmacies").count()
    assert grid.count() == n_products * n_stores
    total = grid.agg(F.sum("units")).first()[0]
    from bizmetrics.sources.receipts import read_current_lines
    lines = (read_current_lines(spark, sf01)
             .join(read_table(spark, sf01, "products").select("product_id"), "product_id")
             .join(read_table(spark, sf01, "pharmacies").select("store_id"), "store_id"))
    expected = lines.agg(F.sum(F.when(F.col("is_return"), -F.col("qty")).otherwise(F.col("qty")))).first()[0]
    assert total == expected
