"""Balance-API jobs against equivalent DuckDB SQL, the ledger worked example and the balance law."""

import datetime as dt
import random
import statistics
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bizmetrics.operators import ledger as G
from bizmetrics.plans import ledger as P
from bizmetrics.sources import api_pages as API
from conftest import assert_same


@pytest.mark.parametrize("job, sql", [
    (P.balance_api_load, P.BALANCE_API_LOAD_SQL),
    (P.unreadable_api_pages, P.UNREADABLE_API_PAGES_SQL),
    (P.balance_transaction_summary, P.BALANCE_TRANSACTION_SUMMARY_SQL),
    (P.running_balance, P.RUNNING_BALANCE_SQL),
    (P.balance_dynamics, P.BALANCE_DYNAMICS_SQL),
    (P.unit_economics, P.UNIT_ECONOMICS_SQL),
    (P.cohort_payback, P.COHORT_PAYBACK_SQL),
])
def test_matches_duckdb_sql(spark, duck, sf01, job, sql):
    assert_same(job(spark, sf01), duck, sql)


def test_ledger_worked_example(spark):
    d1, d3 = dt.datetime(2024, 1, 1, 9), dt.datetime(2024, 1, 3, 9)
    rows = [(1, 7, d1, Decimal(100)), (2, 7, d1 + dt.timedelta(hours=1), Decimal(-30)), (3, 7, d3, Decimal(-90))]
    ledger = spark.createDataFrame(rows, "txn_id long, user_id long, created_at timestamp, signed_amount decimal(18,4)")
    bal = [r["balance"] for r in G.running_balance(ledger).orderBy("txn_id").collect()]
    assert bal == [Decimal(100), Decimal(70), Decimal(-20)]
    days = {r["day"].day: r["total"] for r in G.daily_balances(ledger, "2024-01-01", "2024-01-03").collect()}
    assert days == {1: Decimal(70), 2: Decimal(70), 3: Decimal(-20)}


def test_last_balance_equals_credits_minus_debits(spark, sf01):
    rb = P.running_balance(spark, sf01)
    last = rb.groupBy("user_id").agg(F.max_by("balance", F.struct("created_at", "txn_id")).alias("last"))
    ledger = API.completed_ledger(P._pages(spark, sf01)).groupBy("user_id").agg(F.sum("signed_amount").alias("s"))
    assert last.join(ledger, "user_id").where(F.col("last") != F.col("s")).count() == 0


def test_reload_changes_nothing(spark, sf01, tmp_path):
    pages = P._pages(spark, sf01)
    first = sorted(map(tuple, P.load_api_pages(pages, str(tmp_path / "l"), str(tmp_path / "u")).collect()))
    second = sorted(map(tuple, P.load_api_pages(pages, str(tmp_path / "l"), str(tmp_path / "u")).collect()))
    assert first == second


@pytest.mark.parametrize("ranges", [2, 128])
def test_daily_median_equals_sorting_all_balances(spark, ranges):
    rng = random.Random(4)
    rows = [(rng.randrange(40), dt.datetime(2024, 1, 1) + dt.timedelta(days=rng.randrange(-5, 12), hours=rng.randrange(24)),
             Decimal(rng.choice([-5, 0, 5, 5, 10]))) for _ in range(150)]
    ledger = spark.createDataFrame(rows, "user_id bigint, created_at timestamp, signed_amount decimal(18,4)")
    got = {r.day: (r.users, r.total, r.median) for r in G.daily_balances(ledger, "2024-01-01", "2024-01-10", ranges).collect()}
    assert len(got) == 10
    for day, (users, total, median) in got.items():
        balances = defaultdict(Decimal)
        for user, at, amount in rows:
            if at.date() <= day:
                balances[user] += amount
        assert (users, total, median) == (len(balances), sum(balances.values()), float(statistics.median(balances.values())))
