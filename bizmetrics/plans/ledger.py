"""In-app balance jobs over the landed balance-API pages, and the portal's unit economics."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizmetrics.functions.columns import SUM_MONEY, month_start, ratio
from bizmetrics.operators import ledger as G
from bizmetrics.session import scratch_dir
from bizmetrics.sources import api_pages as API
from bizmetrics.sources.portal import read_learners
from bizmetrics.sources.sinks import VersionedTable
from bizmetrics.sources.tables import read_table
from bizmetrics.sources.upserts import UpsertTable

YEAR_START, YEAR_END = "2024-01-01", "2024-12-31"


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "portal_api_pages")


def load_api_pages(pages: DataFrame, ledger_root: str, unreadable_root: str) -> DataFrame:
    """Upsert the transactions of readable pages into the ledger table; list unreadable fetches.

    The newest fetch of a transaction wins (then the higher page number), whether
    it arrives in this load or an earlier one, so loading the same pages again
    writes the same rows.
    """
    spark = pages.sparkSession
    VersionedTable(spark, unreadable_root).write(API.unreadable(pages))
    table = UpsertTable(spark, ledger_root, ["txn_id"], ["fetched_at", "page_no"])
    table.upsert(API.current_transactions(pages).select(*API.TRANSACTION_COLUMNS))
    return table.read()


def balance_api_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the landed pages into one current record per transaction and load the ledger table."""
    root = scratch_dir(spark, "balance_api_load")
    return load_api_pages(_pages(spark, data_dir), os.path.join(root, "ledger"), os.path.join(root, "unreadable"))


# Equivalent DuckDB SQL, for the tests: readable pages, transaction versions and the latest version per id.
TRANSACTIONS_SQL = """
pg AS (SELECT *, json_valid(body) AS okj FROM portal_api_pages),
good AS (SELECT * FROM pg WHERE http_status = 200 AND okj AND json_type(body, '$.results') = 'ARRAY'),
r AS (SELECT page_no, fetched_at, unnest(json_extract(body, '$.results[*]')) AS t FROM good),
tv AS (
  SELECT (t->>'$.id')::BIGINT AS txn_id, (t->>'$.user.id')::BIGINT AS user_id,
    (t->>'$.created_at')::TIMESTAMPTZ AS created_at, t->>'$.type' AS type, t->>'$.reason' AS reason,
    TRY_CAST(t->>'$.amount' AS DECIMAL(18,4)) AS amount, t->>'$.currency' AS currency, t->>'$.status' AS status,
    (t->>'$.course.id')::BIGINT AS course_id, page_no, fetched_at
  FROM r
),
tx AS (SELECT * FROM tv QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY fetched_at DESC, page_no DESC) = 1),
lg AS (SELECT *, CASE WHEN type = 'debit' THEN -amount ELSE amount END AS signed_amount FROM tx
       WHERE status = 'completed')"""

BALANCE_API_LOAD_SQL = f"WITH {TRANSACTIONS_SQL} SELECT * FROM tx"


def unreadable_api_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetches with a non-200 status or a body that is not valid JSON with a results array."""
    return API.unreadable(_pages(spark, data_dir))


UNREADABLE_API_PAGES_SQL = """
SELECT page_no, fetched_at, http_status,
  CASE WHEN http_status <> 200 THEN 'http_status' ELSE 'invalid_body' END AS problem
FROM portal_api_pages
WHERE http_status <> 200 OR NOT json_valid(body) OR coalesce(json_type(body, '$.results') <> 'ARRAY', true)
"""


def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return API.completed_ledger(_pages(spark, data_dir))


def balance_transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly credits, debits, net change, completed transactions and distinct users."""
    out = G.transaction_summary(_ledger(spark, data_dir), month_start("created_at"))
    return out.select(F.col("period").alias("month"), "credits", "debits", "net", "transactions", "users")


BALANCE_TRANSACTION_SUMMARY_SQL = f"""
WITH {TRANSACTIONS_SQL}
SELECT date_trunc('month', timezone('UTC', created_at))::DATE AS month,
  coalesce(sum(signed_amount) FILTER (WHERE signed_amount > 0), 0)::DECIMAL(38,4) AS credits,
  coalesce(sum(-signed_amount) FILTER (WHERE signed_amount <= 0), 0)::DECIMAL(38,4) AS debits,
  (coalesce(sum(signed_amount) FILTER (WHERE signed_amount > 0), 0)
   - coalesce(sum(-signed_amount) FILTER (WHERE signed_amount <= 0), 0))::DECIMAL(38,4) AS net,
  count(*) AS transactions, count(DISTINCT user_id) AS users
FROM lg GROUP BY ALL
"""


def running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each learner's balance after every completed transaction, with an overdraft flag."""
    out = G.running_balance(_ledger(spark, data_dir))
    return out.select("txn_id", "user_id", "created_at", "amount", "balance", "overdraft")


RUNNING_BALANCE_SQL = f"""
WITH {TRANSACTIONS_SQL}
SELECT txn_id, user_id, created_at, amount,
  sum(signed_amount) OVER (PARTITION BY user_id ORDER BY created_at, txn_id ROWS UNBOUNDED PRECEDING)::DECIMAL(38,4) AS balance,
  sum(signed_amount) OVER (PARTITION BY user_id ORDER BY created_at, txn_id ROWS UNBOUNDED PRECEDING) < 0 AS overdraft
FROM lg
"""


def balance_dynamics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily total, mean and median closing balance over learners who have started transacting."""
    return G.daily_balances(_ledger(spark, data_dir), YEAR_START, YEAR_END)


BALANCE_DYNAMICS_SQL = f"""
WITH {TRANSACTIONS_SQL},
yd AS (SELECT d::DATE AS day FROM range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 DAY) t(d)),
u AS (SELECT user_id, min(CAST(timezone('UTC', created_at) AS DATE)) AS first_day FROM lg GROUP BY ALL),
ub AS (
  SELECT yd.day, u.user_id,
    (SELECT coalesce(sum(signed_amount), 0) FROM lg WHERE lg.user_id = u.user_id
       AND CAST(timezone('UTC', lg.created_at) AS DATE) <= yd.day) AS bal
  FROM yd JOIN u ON u.first_day <= yd.day
)
SELECT yd.day, count(ub.user_id) AS users, coalesce(sum(bal), 0)::DECIMAL(38,4) AS total, avg(bal::DOUBLE) AS mean,
  quantile_cont(bal::DOUBLE, 0.5) AS median
FROM yd LEFT JOIN ub USING (day) GROUP BY yd.day
"""


def _purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ledger(spark, data_dir).where(F.col("type") == "debit").select("user_id", "created_at", "amount")


def unit_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per monthly registration cohort: conversion, order value, orders per buyer, acquisition cost and profit."""
    learners = read_learners(spark, data_dir).select(
        "user_id", month_start("registered_at").alias("cohort"), "acquisition_cost")
    per_user = _purchases(spark, data_dir).groupBy("user_id").agg(
        F.count("*").alias("_orders"), F.sum("amount").alias("_revenue"))
    j = learners.join(per_user, "user_id", "left")
    out = j.groupBy("cohort").agg(
        F.count("*").alias("users"), F.count("_orders").alias("buyers"),
        F.coalesce(F.sum("_orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.sum("_revenue"), F.lit(0)).cast(SUM_MONEY).alias("revenue"),
        F.coalesce(F.sum("acquisition_cost"), F.lit(0)).cast(SUM_MONEY).alias("spend"))
    return out.select(
        "cohort", "users", "buyers", "orders", "revenue", "spend", ratio("buyers", "users").alias("conversion"),
        ratio("revenue", "orders").alias("aov"), ratio("orders", "buyers").alias("orders_per_buyer"),
        ratio("spend", "users").alias("cac"), ratio("spend", "buyers").alias("cost_per_buyer"),
        (F.col("revenue") - F.col("spend")).cast(SUM_MONEY).alias("profit"))


LEARNERS_COHORT_SQL = """
lrn AS (SELECT DISTINCT ON (user_id) user_id, date_trunc('month', timezone('UTC', registered_at))::DATE AS cohort,
          acquisition_cost FROM learners ORDER BY user_id),
pu AS (SELECT user_id, created_at, amount FROM lg WHERE type = 'debit')"""

UNIT_ECONOMICS_SQL = f"""
WITH {TRANSACTIONS_SQL}, {LEARNERS_COHORT_SQL},
u AS (SELECT user_id, count(*) AS o, sum(amount) AS r FROM pu GROUP BY ALL),
c AS (SELECT cohort, count(*) AS users, count(o) AS buyers, coalesce(sum(o), 0)::BIGINT AS orders,
        coalesce(sum(r), 0)::DECIMAL(38,4) AS revenue, coalesce(sum(acquisition_cost), 0)::DECIMAL(38,4) AS spend
      FROM lrn LEFT JOIN u USING (user_id) GROUP BY cohort)
SELECT cohort, users, buyers, orders, revenue, spend, buyers::DOUBLE / nullif(users, 0) AS conversion,
  revenue::DOUBLE / nullif(orders, 0) AS aov, orders::DOUBLE / nullif(buyers, 0) AS orders_per_buyer,
  spend::DOUBLE / nullif(users, 0) AS cac, spend::DOUBLE / nullif(buyers, 0) AS cost_per_buyer,
  (revenue - spend)::DECIMAL(38,4) AS profit
FROM c
"""


def cohort_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative revenue per acquired learner by cohort age in months, against spend per learner."""
    learners = read_learners(spark, data_dir).select(
        "user_id", month_start("registered_at").alias("cohort"), "acquisition_cost")
    last_month = F.lit(YEAR_END).cast("date")
    cohorts = learners.groupBy("cohort").agg(
        F.count("*").alias("users"), F.coalesce(F.sum("acquisition_cost"), F.lit(0)).alias("_spend"))
    max_age = F.months_between(F.trunc(last_month, "month"), F.col("cohort")).cast("int")
    # A cohort has at most one row per month up to the report month.
    grid = cohorts.withColumn("age", F.explode(F.sequence(F.lit(0), max_age)))
    buys = (_purchases(spark, data_dir).join(learners.select("user_id", "cohort"), "user_id")
            .withColumn("_age", F.months_between(month_start("created_at"), F.col("cohort")).cast("int"))
            .groupBy("cohort", "_age").agg(F.sum("amount").alias("_rev")))
    # Revenue by age, accumulated over ages up to each grid age.
    by_age = grid.join(buys, (grid.cohort == buys.cohort) & (buys._age <= grid.age), "left").drop(buys.cohort)
    cum = by_age.groupBy("cohort", "age", "users", "_spend").agg(
        F.coalesce(F.sum("_rev"), F.lit(0)).cast(SUM_MONEY).alias("cum_revenue"))
    rpu = ratio("cum_revenue", "users")
    spu = ratio("_spend", "users")
    return cum.select("cohort", F.col("age").cast("int").alias("age"), "users", "cum_revenue",
                      rpu.alias("revenue_per_user"), spu.alias("spend_per_user"), (rpu >= spu).alias("paid_back"))


COHORT_PAYBACK_SQL = f"""
WITH {TRANSACTIONS_SQL}, {LEARNERS_COHORT_SQL},
c AS (SELECT cohort, count(*) AS users, coalesce(sum(acquisition_cost), 0) AS spend FROM lrn GROUP BY cohort),
g AS (SELECT cohort, users, spend, a.age::INT AS age FROM c,
        LATERAL (SELECT unnest(range(0, datediff('month', cohort, DATE '2024-12-01') + 1)) AS age) a),
b AS (SELECT lrn.cohort, datediff('month', lrn.cohort, date_trunc('month', timezone('UTC', pu.created_at))::DATE) AS age,
        sum(amount) AS rev FROM pu JOIN lrn USING (user_id) GROUP BY ALL),
x AS (SELECT g.cohort, g.age, g.users, g.spend, coalesce(sum(b.rev), 0)::DECIMAL(38,4) AS cum_revenue
      FROM g LEFT JOIN b ON b.cohort = g.cohort AND b.age <= g.age GROUP BY ALL)
SELECT cohort, age, users, cum_revenue, cum_revenue::DOUBLE / users AS revenue_per_user,
  spend::DOUBLE / users AS spend_per_user, cum_revenue::DOUBLE / users >= spend::DOUBLE / users AS paid_back
FROM x
"""
