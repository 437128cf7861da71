"""Portal jobs against equivalent DuckDB SQL, the retention worked example, and their laws."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bizmetrics.operators import activity as A
from bizmetrics.operators.churn import churn_risk
from bizmetrics.operators.sessions import gap_sessions, trailing_sums
from bizmetrics.plans import portal as P
from conftest import assert_same


@pytest.mark.parametrize("job, sql", [
    (P.learners_current, P.LEARNERS_CURRENT_SQL),
    (P.daily_active_users, P.DAILY_ACTIVE_USERS_SQL),
    (P.weekly_active_users, P.WEEKLY_ACTIVE_USERS_SQL),
    (P.monthly_active_users, P.MONTHLY_ACTIVE_USERS_SQL),
    (P.trailing_active_users, P.TRAILING_ACTIVE_USERS_SQL),
    (P.activity_by_weekday, P.ACTIVITY_BY_WEEKDAY_SQL),
    (P.activity_by_hour, P.ACTIVITY_BY_HOUR_SQL),
    (P.activity_weekday_hour, P.ACTIVITY_WEEKDAY_HOUR_SQL),
    (P.activity_by_campaign, P.ACTIVITY_BY_CAMPAIGN_SQL),
    (P.activity_performance_correlation, P.ACTIVITY_PERFORMANCE_CORRELATION_SQL),
    (P.retention_n_day, P.RETENTION_N_DAY_SQL),
    (P.retention_rolling, P.RETENTION_ROLLING_SQL),
    (P.retention_full, P.RETENTION_FULL_SQL),
    (P.campaign_retention_day7, P.CAMPAIGN_RETENTION_DAY7_SQL),
    (P.peak_registrations, P.PEAK_REGISTRATIONS_SQL),
    (P.peak_unique_users, P.PEAK_UNIQUE_USERS_SQL),
    (P.learner_sessions, P.LEARNER_SESSIONS_SQL),
    (P.learner_engagement, P.LEARNER_ENGAGEMENT_SQL),
    (P.corporate_client_report, P.CORPORATE_CLIENT_REPORT_SQL),
])
def test_matches_duckdb_sql(spark, duck, sf01, job, sql):
    assert_same(job(spark, sf01), duck, sql)


def test_dau_approx_within_bounds(spark, sf01):
    exact = {r["day"]: r["dau"] for r in P.daily_active_users(spark, sf01).collect()}
    approx = {r["day"]: r["dau_approx"] for r in P.daily_active_users_approx(spark, sf01).collect()}
    assert exact.keys() == approx.keys() and len(exact) == 366
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n


def test_retention_worked_example(spark):
    base = dt.date(2024, 1, 1)
    users = spark.createDataFrame([(u, base) for u in range(1, 5)], "user_id long, cohort date")
    offsets = {1: [0, 1, 2, 3], 2: [0, 2], 3: [0, 3], 4: [0]}
    ud = spark.createDataFrame([(u, base + dt.timedelta(days=o)) for u, os in offsets.items() for o in os],
                               "user_id long, day date")
    as_of = "2024-01-04"
    profile = A.retention_profile(users, ud, as_of, 30)
    got = {}
    for kind in A.RETENTION_KINDS:
        for r in A.retention_by_cohort(profile, as_of, kind, 30).collect():
            got.setdefault(r["n"], {})[kind] = r["retained"]
            assert r["cohort_size"] == 4
    assert got == {1: {"n_day": 1, "rolling": 3, "full": 1}, 2: {"n_day": 2, "rolling": 3, "full": 1},
                   3: {"n_day": 2, "rolling": 2, "full": 1}}


def test_retention_laws(spark, sf01):
    key = ["cohort", "n"]
    nd = P.retention_n_day(spark, sf01).select(*key, F.col("retained").alias("nd"))
    ro = P.retention_rolling(spark, sf01).select(*key, F.col("retained").alias("ro"))
    fu = P.retention_full(spark, sf01).select(*key, F.col("retained").alias("fu"))
    j = nd.join(ro, key).join(fu, key)
    assert j.where((F.col("fu") > F.col("nd")) | (F.col("nd") > F.col("ro"))).count() == 0


def test_trailing_laws(spark, sf01):
    t = P.trailing_active_users(spark, sf01)
    assert t.count() == 366
    assert t.where((F.col("dau") > F.col("wau7")) | (F.col("wau7") > F.col("mau30"))).count() == 0


def _times(*hm):
    return [dt.datetime(2024, 1, 1, h, m) for h, m in hm]


def test_sessions_and_trailing_windows_worked_example(spark):
    ts = _times((10, 0), (10, 20), (10, 50), (11, 21))
    df = spark.createDataFrame([(1, i, t, 1.0) for i, t in enumerate(ts)], "k int, id int, ts timestamp, v double")
    s = {r["id"]: r["session_no"] for r in gap_sessions(df, "k", "ts", ["id"], 30 * 60).collect()}
    assert s == {0: 1, 1: 1, 2: 1, 3: 2}
    w = {r["id"]: r["count_w"] for r in trailing_sums(df, "k", "ts", "v", 50 * 60).collect()}
    assert w == {0: 1, 1: 2, 2: 2, 3: 2}


def test_sessions_across_buckets_match_single_window(spark):
    # A hot key spread over many hour buckets, with gaps just under, at and over the limit.
    import random
    rng = random.Random(7)
    t = dt.datetime(2024, 3, 1)
    rows = []
    for i in range(400):
        t += dt.timedelta(seconds=rng.choice([60, 1799, 1800, 1801, 5000, 0]))
        rows.append((1 if i % 5 else 2, i, t))
    df = spark.createDataFrame(rows, "k int, id int, ts timestamp")
    got = {r["id"]: r["session_no"] for r in gap_sessions(df, "k", "ts", ["id"], 1800, bucket_seconds=600).collect()}
    expected = {}
    for k in (1, 2):
        prev, n = None, 0
        for key, i, ts in sorted((r for r in rows if r[0] == k), key=lambda r: (r[2], r[1])):
            if prev is None or (ts - prev).total_seconds() > 1800:
                n += 1
            expected[i] = n
            prev = ts
    assert got == expected


def test_churn_risk_beats_one_rate_for_all_and_knows_no_later_event(spark, sf01):
    start = F.lit(P.CHURN_MONTH).cast("timestamp")
    learners, events = P.read_learners(spark, sf01), P.read_events(spark, sf01)
    rows = P.learner_churn_risk(spark, sf01).collect()
    known = events.where((F.col("ts") < start) & (F.col("received_at") < start))
    assert {r.user_id for r in rows} == {r.user_id for r in known.join(learners, "user_id", "left_semi").select("user_id").distinct().collect()}
    back = {r.user_id for r in events.where((F.col("ts") >= start) & (F.col("ts") < "2025-01-01")).select("user_id").distinct().collect()}
    assert all(r.churned == (r.user_id not in back) for r in rows)
    rate = sum(r.churned for r in rows) / len(rows)
    assert sum((r.risk - r.churned) ** 2 for r in rows) / len(rows) < 0.9 * rate * (1 - rate)
    blind = {r.user_id: r.risk for r in churn_risk(learners, known, P.CHURN_MONTH).collect()}
    assert blind == {r.user_id: r.risk for r in rows}
