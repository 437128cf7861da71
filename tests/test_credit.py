"""Loan jobs against equivalent DuckDB SQL, the worked example and the allocation law."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bizmetrics.operators.credit import installment_status
from bizmetrics.plans import credit as P
from conftest import assert_same


@pytest.mark.parametrize("job, sql", [
    (P.overdue_installments, P.OVERDUE_INSTALLMENTS_SQL),
    (P.overdue_aging, P.OVERDUE_AGING_SQL),
    (P.overdue_aging_monthly, P.OVERDUE_AGING_MONTHLY_SQL),
])
def test_matches_duckdb_sql(spark, duck, sf01, job, sql):
    assert_same(job(spark, sf01), duck, sql)


def test_worked_example(spark):
    d = dt.date
    dues = spark.createDataFrame([(10 + k, 1, k, due, Decimal(100)) for k, due in
                                  [(1, d(2024, 1, 31)), (2, d(2024, 2, 29)), (3, d(2024, 3, 31))]],
                                 "op_id long, loan_id long, installment_no int, due_on date, amount decimal(18,4)")
    pays = spark.createDataFrame([(1, d(2024, 1, 31), Decimal(150)), (1, d(2024, 3, 5), Decimal(50))],
                                 "loan_id long, paid_on date, amount decimal(18,4)")
    as_of = spark.createDataFrame([(d(2024, 4, 10),)], "as_of date")
    rows = {r["installment_no"]: r for r in installment_status(dues, pays, as_of).collect()}
    assert (rows[1]["status"], rows[1]["days_late"]) == ("paid", 0)
    assert (rows[2]["status"], rows[2]["days_late"], rows[2]["settled_on"]) == ("paid_late", 5, d(2024, 3, 5))
    assert (rows[3]["status"], rows[3]["days_late"], rows[3]["outstanding"]) == ("overdue", 10, Decimal(100))


def test_reversal_unsettles(spark):
    d = dt.date
    dues = spark.createDataFrame([(11, 1, 1, d(2024, 1, 31), Decimal(100))],
                                 "op_id long, loan_id long, installment_no int, due_on date, amount decimal(18,4)")
    pays = spark.createDataFrame([(1, d(2024, 1, 20), Decimal(100)), (1, d(2024, 2, 10), Decimal(-100)),
                                  (1, d(2024, 3, 1), Decimal(100))], "loan_id long, paid_on date, amount decimal(18,4)")
    as_of = spark.createDataFrame([(d(2024, 4, 1),)], "as_of date")
    r = installment_status(dues, pays, as_of).first()
    assert (r["settled_on"], r["status"], r["days_late"]) == (d(2024, 3, 1), "paid_late", 30)


def test_allocation_law(spark, sf01):
    inst = P.overdue_installments(spark, sf01)
    per_loan = inst.groupBy("loan_id").agg(F.sum("paid").alias("paid"), F.sum("amount").alias("due"))
    dues, pays, _ = P._operations(spark, sf01)
    paid = pays.where(F.col("paid_on") <= F.lit("2024-12-31").cast("date")).groupBy("loan_id").agg(
        F.sum("amount").alias("total"))
    j = per_loan.join(paid, "loan_id", "left").fillna(0, ["total"])
    bad = j.where(F.col("paid") != F.least("due", F.greatest(F.lit(0), "total")))
    assert bad.count() == 0


def test_oldest_due_is_paid_first_with_or_without_a_number(spark):
    d = dt.date
    dues = spark.createDataFrame([(11, 1, None, d(2024, 1, 15), Decimal(50)), (12, 1, 1, d(2024, 1, 31), Decimal(100))],
                                 "op_id long, loan_id long, installment_no int, due_on date, amount decimal(18,4)")
    pays = spark.createDataFrame([(1, d(2024, 1, 20), Decimal(120))], "loan_id long, paid_on date, amount decimal(18,4)")
    as_of = spark.createDataFrame([(d(2024, 2, 10),)], "as_of date")
    rows = {r["installment_no"]: r for r in installment_status(dues, pays, as_of).collect()}
    assert (rows[1]["paid"], rows[1]["status"]) == (Decimal(70), "overdue")
    assert (rows[None]["paid"], rows[None]["status"], rows[None]["days_late"]) == (Decimal(50), "paid_late", 5)
