"""Learning-portal jobs: active users, activity profiles, retention, peaks, sessions, clients."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizmetrics.functions.columns import ratio
from bizmetrics.operators import activity as A
from bizmetrics.operators.churn import churn_risk
from bizmetrics.operators.explore import approx_distinct
from bizmetrics.operators.forecast import day_range
from bizmetrics.operators.sessions import gap_sessions
from bizmetrics.sources.portal import read_events, read_learners, user_days

YEAR_START, YEAR_END = "2024-01-01", "2024-12-31"
AS_OF = "2024-12-31"
SESSION_GAP_SECONDS = 30 * 60
CHURN_MONTH = dt.date(2024, 12, 1)

# Equivalent DuckDB SQL fragments, for the tests: cleaned learners and de-duplicated events.
LEARNERS_SQL = """
lrn AS (
  SELECT DISTINCT ON (user_id) user_id, registered_at, nullif(lower(trim(campaign)), '') AS campaign, source,
    client_id, acquisition_cost, city
  FROM learners ORDER BY user_id
)"""
EVENTS_SQL = """
ev AS (SELECT DISTINCT ON (event_id) * FROM portal_events ORDER BY event_id),
evu AS (SELECT *, CAST(timezone('UTC', ts) AS DATE) AS day FROM ev WHERE user_id IS NOT NULL)"""
YEAR_DAYS_SQL = "yd AS (SELECT d::DATE AS day FROM range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 DAY) t(d))"


def learners_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per learner with the campaign code trimmed and lower-cased."""
    return read_learners(spark, data_dir)


LEARNERS_CURRENT_SQL = f"WITH {LEARNERS_SQL} SELECT * FROM lrn"


def _year_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_events(spark, data_dir).withColumn("day", F.to_date("ts")).where(
        F.col("day").between(F.lit(YEAR_START).cast("date"), F.lit(YEAR_END).cast("date")))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct active learners and their events for every day of 2024."""
    per_day = _year_events(spark, data_dir).groupBy("day").agg(
        F.countDistinct("user_id").alias("dau"), F.count("*").alias("events"))
    return A.fill_calendar(per_day, day_range(spark, YEAR_START, YEAR_END), ["day"], ["dau", "events"])


DAILY_ACTIVE_USERS_SQL = f"""
WITH {EVENTS_SQL}, {YEAR_DAYS_SQL},
p AS (SELECT day, count(DISTINCT user_id) AS dau, count(*) AS events FROM evu GROUP BY day)
SELECT yd.day, coalesce(dau, 0) AS dau, coalesce(events, 0) AS events FROM yd LEFT JOIN p USING (day)
"""


def daily_active_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct active learners per day (HLL sketches, under 1% typical relative error)."""
    per_day = _year_events(spark, data_dir).groupBy("day").agg(approx_distinct("user_id").alias("dau_approx"))
    return A.fill_calendar(per_day, day_range(spark, YEAR_START, YEAR_END), ["day"], ["dau_approx"])


def weekly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active learners per Monday-start week covering 2024."""
    ud = user_days(read_events(spark, data_dir), YEAR_START, YEAR_END)
    per_week = A.distinct_per_period(ud, F.date_trunc("week", "day").cast("date"), "week_start")
    weeks = spark.range(1).select(F.explode(F.sequence(
        F.date_trunc("week", F.lit(YEAR_START)).cast("date"), F.date_trunc("week", F.lit(YEAR_END)).cast("date"),
        F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    out = A.fill_calendar(per_week, weeks, ["week_start"], ["users"])
    return out.select("week_start", F.col("users").alias("wau"))


WEEKLY_ACTIVE_USERS_SQL = f"""
WITH {EVENTS_SQL},
w AS (SELECT d::DATE AS week_start FROM range(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 7 DAY) t(d)),
p AS (SELECT date_trunc('week', day)::DATE AS week_start, count(DISTINCT user_id) AS wau FROM evu
      WHERE day BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' GROUP BY ALL)
SELECT w.week_start, coalesce(wau, 0) AS wau FROM w LEFT JOIN p USING (week_start)
"""


def monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active learners per calendar month of 2024."""
    ud = user_days(read_events(spark, data_dir), YEAR_START, YEAR_END)
    per_month = A.distinct_per_period(ud, F.trunc("day", "month"), "month")
    months = spark.range(12).select(F.add_months(F.lit(YEAR_START).cast("date"), F.col("id").cast("int"))
                                    .alias("month"))
    return A.fill_calendar(per_month, months, ["month"], ["users"]).select("month", F.col("users").alias("mau"))


MONTHLY_ACTIVE_USERS_SQL = f"""
WITH {EVENTS_SQL},
m AS (SELECT (DATE '2024-01-01' + INTERVAL (i) MONTH)::DATE AS month FROM range(12) t(i)),
p AS (SELECT date_trunc('month', day)::DATE AS month, count(DISTINCT user_id) AS mau FROM evu
      WHERE year(day) = 2024 GROUP BY ALL)
SELECT m.month, coalesce(mau, 0) AS mau FROM m LEFT JOIN p USING (month)
"""


def trailing_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of 2024: daily, trailing 7-day and trailing 30-day distinct learners, and stickiness."""
    ud = user_days(read_events(spark, data_dir), YEAR_START, YEAR_END)
    dau = ud.groupBy("day").agg(F.count("*").alias("dau"))
    out = A.fill_calendar(dau, day_range(spark, YEAR_START, YEAR_END), ["day"], ["dau"])
    out = (out.join(A.trailing_distinct(ud, 7, YEAR_START, YEAR_END, "wau7"), "day")
           .join(A.trailing_distinct(ud, 30, YEAR_START, YEAR_END, "mau30"), "day"))
    return out.select("day", "dau", "wau7", "mau30", ratio("dau", "mau30").alias("stickiness"))


TRAILING_ACTIVE_USERS_SQL = f"""
WITH {EVENTS_SQL}, {YEAR_DAYS_SQL},
ud AS (SELECT DISTINCT user_id, day FROM evu WHERE year(day) = 2024),
x AS (
  SELECT yd.day,
    count(DISTINCT user_id) FILTER (WHERE ud.day = yd.day) AS dau,
    count(DISTINCT user_id) FILTER (WHERE ud.day > yd.day - 7) AS wau7,
    count(DISTINCT user_id) AS mau30
  FROM yd LEFT JOIN ud ON ud.day <= yd.day AND ud.day > yd.day - 30
  GROUP BY yd.day
)
SELECT day, dau, wau7, mau30, dau::DOUBLE / nullif(mau30, 0) AS stickiness FROM x
"""


def _profile(events: DataFrame, keys: list[str], grid: DataFrame, share: bool) -> DataFrame:
    counts = events.groupBy(*keys).agg(F.count("*").alias("events"), F.countDistinct("user_id").alias("users"))
    out = A.fill_calendar(counts, grid, keys, ["events", "users"])
    if share:
        total = events.agg(F.count("*").alias("_total"))
        out = out.crossJoin(F.broadcast(total)).withColumn("share", ratio("events", "_total")).drop("_total")
    return out


def activity_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, distinct learners and share of events per ISO weekday."""
    ev = read_events(spark, data_dir).withColumn("weekday", A.weekday_number("ts"))
    grid = spark.range(1, 8).select(F.col("id").cast("int").alias("weekday"))
    return _profile(ev, ["weekday"], grid, True)


ACTIVITY_BY_WEEKDAY_SQL = f"""
WITH {EVENTS_SQL},
g AS (SELECT i::INT AS weekday FROM range(1, 8) t(i)),
p AS (SELECT isodow(day)::INT AS weekday, count(*) AS events, count(DISTINCT user_id) AS users FROM evu GROUP BY ALL)
SELECT g.weekday, coalesce(events, 0) AS events, coalesce(users, 0) AS users,
  coalesce(events, 0)::DOUBLE / nullif((SELECT count(*) FROM evu), 0) AS share
FROM g LEFT JOIN p USING (weekday)
"""


def activity_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, distinct learners and share of events per hour of day (UTC)."""
    ev = read_events(spark, data_dir).withColumn("hour", F.hour("ts").cast("int"))
    grid = spark.range(24).select(F.col("id").cast("int").alias("hour"))
    return _profile(ev, ["hour"], grid, True)


ACTIVITY_BY_HOUR_SQL = f"""
WITH {EVENTS_SQL},
g AS (SELECT i::INT AS hour FROM range(24) t(i)),
p AS (SELECT hour(timezone('UTC', ts))::INT AS hour, count(*) AS events, count(DISTINCT user_id) AS users
      FROM evu GROUP BY ALL)
SELECT g.hour, coalesce(events, 0) AS events, coalesce(users, 0) AS users,
  coalesce(events, 0)::DOUBLE / nullif((SELECT count(*) FROM evu), 0) AS share
FROM g LEFT JOIN p USING (hour)
"""


def activity_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday by hour heat map of events and distinct learners (all 168 cells)."""
    ev = (read_events(spark, data_dir).withColumn("weekday", A.weekday_number("ts"))
          .withColumn("hour", F.hour("ts").cast("int")))
    grid = (spark.range(1, 8).select(F.col("id").cast("int").alias("weekday"))
            .crossJoin(spark.range(24).select(F.col("id").cast("int").alias("hour"))))
    return _profile(ev, ["weekday", "hour"], grid, False)


ACTIVITY_WEEKDAY_HOUR_SQL = f"""
WITH {EVENTS_SQL},
g AS (SELECT w::INT AS weekday, h::INT AS hour FROM range(1, 8) a(w), range(24) b(h)),
p AS (SELECT isodow(day)::INT AS weekday, hour(timezone('UTC', ts))::INT AS hour, count(*) AS events,
        count(DISTINCT user_id) AS users FROM evu GROUP BY ALL)
SELECT g.weekday, g.hour, coalesce(events, 0) AS events, coalesce(users, 0) AS users
FROM g LEFT JOIN p USING (weekday, hour)
"""


def activity_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered learners, active learners and events per learner for each campaign (NULL = organic)."""
    learners = read_learners(spark, data_dir)
    per_user = read_events(spark, data_dir).groupBy("user_id").agg(F.count("*").alias("_events"))
    joined = learners.select("user_id", "campaign").join(per_user, "user_id", "left")
    out = joined.groupBy("campaign").agg(
        F.count("*").alias("registered"), F.count("_events").alias("active"),
        F.coalesce(F.sum("_events"), F.lit(0)).cast("bigint").alias("events"))
    return out.withColumn("events_per_user", ratio("events", "registered"))


ACTIVITY_BY_CAMPAIGN_SQL = f"""
WITH {LEARNERS_SQL}, {EVENTS_SQL},
pu AS (SELECT user_id, count(*) AS n FROM evu GROUP BY ALL)
SELECT campaign, count(*) AS registered, count(n) AS active, coalesce(sum(n), 0)::BIGINT AS events,
  coalesce(sum(n), 0)::DOUBLE / count(*) AS events_per_user
FROM lrn LEFT JOIN pu USING (user_id) GROUP BY campaign
"""


def activity_performance_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson and Spearman correlation of learners' event counts with their task pass rate."""
    ev = read_events(spark, data_dir)
    attempt = F.col("action") == "task_attempt"
    per_user = ev.groupBy("user_id").agg(
        F.count("*").cast("double").alias("x"),
        F.sum(F.when(attempt, 1).otherwise(0)).alias("_attempts"),
        F.sum(F.when(attempt & F.col("passed"), 1).otherwise(0)).alias("_passed"))
    users = per_user.where(F.col("_attempts") > 0).withColumn("y", F.col("_passed") / F.col("_attempts"))
    ranked = A.average_ranks_of(users, "user_id", {"x": "rx", "y": "ry"})
    stats = users.agg(F.count("*").alias("users"), A.pearson("x", "y").alias("pearson"))
    spearman = ranked.agg(A.pearson("rx", "ry").alias("spearman"))
    return stats.crossJoin(spearman).select("users", "pearson", "spearman")


ACTIVITY_PERFORMANCE_CORRELATION_SQL = f"""
WITH {EVENTS_SQL},
u AS (SELECT user_id, count(*)::DOUBLE AS x, count(*) FILTER (WHERE action = 'task_attempt') AS a,
        count(*) FILTER (WHERE action = 'task_attempt' AND passed) AS p FROM evu GROUP BY ALL),
v AS (SELECT x, p / a AS y FROM u WHERE a > 0),
r AS (SELECT x, y, rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
        rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM v)
SELECT count(*) AS users,
  CASE WHEN count(*) >= 2 AND stddev_pop(x) * stddev_pop(y) > 0 THEN covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)) END AS pearson,
  CASE WHEN count(*) >= 2 AND stddev_pop(rx) * stddev_pop(ry) > 0 THEN covar_pop(rx, ry) / (stddev_pop(rx) * stddev_pop(ry)) END AS spearman
FROM r
"""


def _retention_profile(spark: SparkSession, data_dir: str, max_n: int) -> DataFrame:
    users = read_learners(spark, data_dir).select("user_id", F.to_date("registered_at").alias("cohort"))
    ud = user_days(read_events(spark, data_dir))
    return A.retention_profile(users, ud, AS_OF, max_n)


def _retention(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return A.retention_by_cohort(_retention_profile(spark, data_dir, 30), AS_OF, kind, 30)


def retention_n_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each daily registration cohort active exactly on day N, N = 1..30."""
    return _retention(spark, data_dir, "n_day")


def retention_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each daily cohort active on day N or any later day up to the report date."""
    return _retention(spark, data_dir, "rolling")


def retention_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each daily cohort active on every day from 1 to N."""
    return _retention(spark, data_dir, "full")


def _retention_sql(condition: str) -> str:
    return f"""
WITH {LEARNERS_SQL}, {EVENTS_SQL},
c AS (SELECT user_id, CAST(timezone('UTC', registered_at) AS DATE) AS cohort FROM lrn),
o AS (SELECT DISTINCT c.user_id, (e.day - c.cohort) AS off FROM c JOIN evu e USING (user_id)
      WHERE e.day >= c.cohort AND e.day <= DATE '2024-12-31'),
n AS (SELECT i::INT AS n FROM range(1, 31) t(i)),
un AS (SELECT c.user_id, c.cohort, n.n FROM c CROSS JOIN n WHERE c.cohort + n.n <= DATE '2024-12-31'),
hit AS (
  SELECT un.cohort, un.n, un.user_id,
    (SELECT {condition} FROM o WHERE o.user_id = un.user_id) AS retained
  FROM un
)
SELECT cohort, n, count(*) AS cohort_size, count(*) FILTER (WHERE retained) AS retained,
  count(*) FILTER (WHERE retained)::DOUBLE / count(*) AS rate
FROM hit GROUP BY ALL
"""


RETENTION_N_DAY_SQL = _retention_sql("coalesce(bool_or(off = un.n), false)")
RETENTION_ROLLING_SQL = _retention_sql("coalesce(bool_or(off >= un.n), false)")
RETENTION_FULL_SQL = _retention_sql("count(DISTINCT off) FILTER (WHERE off BETWEEN 1 AND un.n) = un.n")


def campaign_retention_day7(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-1 and day-7 retention per acquisition campaign, over learners registered a week before the report date.

    A campaign without such learners keeps its row, with null rates.
    """
    learners = read_learners(spark, data_dir).select("user_id", "campaign",
                                                     F.to_date("registered_at").alias("cohort"))
    eligible = learners.where(F.date_add("cohort", 7) <= F.lit(AS_OF).cast("date"))
    profile = A.retention_profile(eligible.select("user_id", "cohort"), user_days(read_events(spark, data_dir)),
                                  AS_OF, 7)
    mask = F.col("mask")
    joined = learners.join(profile.select("user_id", "mask"), "user_id", "left")
    out = joined.groupBy("campaign").agg(
        F.count_if(F.date_add("cohort", 7) <= F.lit(AS_OF).cast("date")).alias("eligible7"),
        F.sum(F.when(mask.bitwiseAND(F.lit(2)) != 0, 1).otherwise(0)).cast("bigint").alias("retained1"),
        F.sum(F.when(mask.bitwiseAND(F.lit(128)) != 0, 1).otherwise(0)).cast("bigint").alias("retained7"))
    return out.select("campaign", "eligible7", "retained1", "retained7", ratio("retained1", "eligible7").alias("rate1"),
                      ratio("retained7", "eligible7").alias("rate7"))


CAMPAIGN_RETENTION_DAY7_SQL = f"""
WITH {LEARNERS_SQL}, {EVENTS_SQL},
c AS (SELECT user_id, campaign, CAST(timezone('UTC', registered_at) AS DATE) AS r, r + 7 <= DATE '2024-12-31' AS old FROM lrn),
a AS (SELECT DISTINCT user_id, day FROM evu)
SELECT campaign, count(*) FILTER (WHERE old) AS eligible7,
  count(*) FILTER (WHERE old AND EXISTS (SELECT 1 FROM a WHERE a.user_id = c.user_id AND a.day = c.r + 1)) AS retained1,
  count(*) FILTER (WHERE old AND EXISTS (SELECT 1 FROM a WHERE a.user_id = c.user_id AND a.day = c.r + 7)) AS retained7,
  retained1::DOUBLE / nullif(eligible7, 0) AS rate1, retained7::DOUBLE / nullif(eligible7, 0) AS rate7
FROM c GROUP BY campaign
"""


def peak_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days with the most learner registrations: ranks 1 to 3, ties included."""
    per_day = (read_learners(spark, data_dir).groupBy(F.to_date("registered_at").alias("day"))
               .agg(F.count("*").alias("registrations")))
    return A.top_ranked(per_day, "registrations", 3)


PEAK_REGISTRATIONS_SQL = f"""
WITH {LEARNERS_SQL},
d AS (SELECT CAST(timezone('UTC', registered_at) AS DATE) AS day, count(*) AS registrations FROM lrn GROUP BY ALL)
SELECT day, registrations, rank() OVER (ORDER BY registrations DESC)::INT AS rank FROM d QUALIFY rank <= 3
"""


def peak_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days with the most distinct active learners: ranks 1 to 3, ties included."""
    per_day = user_days(read_events(spark, data_dir)).groupBy("day").agg(F.count("*").alias("users"))
    return A.top_ranked(per_day, "users", 3)


PEAK_UNIQUE_USERS_SQL = f"""
WITH {EVENTS_SQL},
d AS (SELECT day, count(DISTINCT user_id) AS users FROM evu GROUP BY ALL)
SELECT day, users, rank() OVER (ORDER BY users DESC)::INT AS rank FROM d QUALIFY rank <= 3
"""


def _sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = read_events(spark, data_dir).select("user_id", "event_id", "ts", "action", "task_id", "passed")
    return gap_sessions(ev, "user_id", "ts", ["event_id"], SESSION_GAP_SECONDS)


def _minutes(start: str, end: str) -> F.Column:
    return (F.unix_micros(F.col(end)) - F.unix_micros(F.col(start))) / 60_000_000.0


def learner_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each learner's sessions: runs of events no more than 30 minutes apart."""
    s = _sessions(spark, data_dir).groupBy("user_id", "session_no").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count("*").alias("events"))
    return s.withColumn("minutes", _minutes("start_ts", "end_ts"))


SESSIONS_SQL = f"""
{EVENTS_SQL},
g AS (SELECT user_id, event_id, ts, action, task_id, passed,
        CASE WHEN lag(ts) OVER (PARTITION BY user_id ORDER BY ts, event_id) IS NULL
               OR ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts, event_id) > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS nw
      FROM evu),
s AS (SELECT *, sum(nw) OVER (PARTITION BY user_id ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING)::INT AS session_no FROM g),
ss AS (SELECT user_id, session_no, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS events,
         (epoch_us(max(ts)) - epoch_us(min(ts))) / 60000000.0 AS minutes FROM s GROUP BY ALL)"""

LEARNER_SESSIONS_SQL = f"WITH {SESSIONS_SQL} SELECT * FROM ss"


def learner_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per learner: active days, sessions, minutes in sessions, tasks tried and passed, first and last event."""
    s = _sessions(spark, data_dir)
    per_session = s.groupBy("user_id", "session_no").agg(_minutes_agg().alias("_m"))
    sessions = per_session.groupBy("user_id").agg(F.count("*").alias("sessions"), F.sum("_m").alias("session_minutes"))
    attempt = F.col("action") == "task_attempt"
    per_user = s.groupBy("user_id").agg(
        F.countDistinct(F.to_date("ts")).alias("active_days"),
        F.countDistinct(F.when(attempt, F.col("task_id"))).alias("tasks_tried"),
        F.countDistinct(F.when(attempt & F.col("passed"), F.col("task_id"))).alias("tasks_passed"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    return per_user.join(sessions, "user_id").select(
        "user_id", "active_days", "sessions", "session_minutes", "tasks_tried", "tasks_passed", "first_ts", "last_ts")


def _minutes_agg() -> F.Column:
    return (F.unix_micros(F.max("ts")) - F.unix_micros(F.min("ts"))) / 60_000_000.0


LEARNER_ENGAGEMENT_SQL = f"""
WITH {SESSIONS_SQL},
pu AS (SELECT user_id, count(DISTINCT CAST(timezone('UTC', ts) AS DATE)) AS active_days,
         count(DISTINCT task_id) FILTER (WHERE action = 'task_attempt') AS tasks_tried,
         count(DISTINCT task_id) FILTER (WHERE action = 'task_attempt' AND passed) AS tasks_passed,
         min(ts) AS first_ts, max(ts) AS last_ts FROM s GROUP BY ALL),
ps AS (SELECT user_id, count(*) AS sessions, sum(minutes) AS session_minutes FROM ss GROUP BY ALL)
SELECT user_id, active_days, sessions, session_minutes, tasks_tried, tasks_passed, first_ts, last_ts
FROM pu JOIN ps USING (user_id)
"""


def corporate_client_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per corporate client and month of 2024: enrolled, active share, attempts and pass rate; idle clients too."""
    learners = read_learners(spark, data_dir).where(F.col("client_id").isNotNull()).select(
        "user_id", "client_id", "registered_at")
    months = spark.range(12).select(F.add_months(F.lit(YEAR_START).cast("date"), F.col("id").cast("int"))
                                    .alias("month"))
    clients = learners.select("client_id").distinct()
    grid = clients.crossJoin(F.broadcast(months))
    month_end = F.add_months("month", 1).cast("timestamp")
    # Each learner meets at most 12 months: the join is bounded by 12 x learners.
    enrolled = (learners.crossJoin(F.broadcast(months)).where(F.col("registered_at") < month_end)
                .groupBy("client_id", "month").agg(F.count("*").alias("enrolled")))
    ev = (read_events(spark, data_dir).select("user_id", "ts", "action", "passed")
          .join(learners, "user_id").withColumn("month", F.trunc(F.to_date("ts"), "month"))
          .where(F.year("month") == 2024))
    attempt = F.col("action") == "task_attempt"
    acts = ev.groupBy("client_id", "month").agg(
        F.countDistinct(F.when(F.col("registered_at") < month_end, F.col("user_id"))).alias("active"),
        F.sum(F.when(attempt, 1).otherwise(0)).alias("attempts"),
        F.sum(F.when(attempt & F.col("passed"), 1).otherwise(0)).alias("passed"))
    out = grid.join(enrolled, ["client_id", "month"], "left").join(acts, ["client_id", "month"], "left")
    for c in ("enrolled", "active", "attempts", "passed"):
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("bigint"))
    return out.select("client_id", "month", "enrolled", "active", ratio("active", "enrolled").alias("active_share"),
                      "attempts", "passed", ratio("passed", "attempts").alias("pass_rate"))


CORPORATE_CLIENT_REPORT_SQL = f"""
WITH {LEARNERS_SQL}, {EVENTS_SQL},
l AS (SELECT user_id, client_id, registered_at FROM lrn WHERE client_id IS NOT NULL),
m AS (SELECT (DATE '2024-01-01' + INTERVAL (i) MONTH)::DATE AS month FROM range(12) t(i)),
g AS (SELECT DISTINCT client_id, month FROM l, m),
en AS (SELECT client_id, month, count(*) AS enrolled FROM l, m
       WHERE timezone('UTC', registered_at) < month + INTERVAL 1 MONTH GROUP BY ALL),
e AS (SELECT l.client_id, l.user_id, l.registered_at, date_trunc('month', evu.day)::DATE AS month, action, passed
      FROM evu JOIN l USING (user_id)),
ac AS (SELECT client_id, month,
         count(DISTINCT user_id) FILTER (WHERE timezone('UTC', registered_at) < month + INTERVAL 1 MONTH) AS active,
         count(*) FILTER (WHERE action = 'task_attempt') AS attempts,
         count(*) FILTER (WHERE action = 'task_attempt' AND passed) AS passed
       FROM e GROUP BY ALL)
SELECT g.client_id, g.month, coalesce(enrolled, 0) AS enrolled, coalesce(active, 0) AS active,
  coalesce(active, 0)::DOUBLE / nullif(coalesce(enrolled, 0), 0) AS active_share,
  coalesce(attempts, 0) AS attempts, coalesce(passed, 0) AS passed,
  coalesce(passed, 0)::DOUBLE / nullif(coalesce(attempts, 0), 0) AS pass_rate
FROM g LEFT JOIN en USING (client_id, month) LEFT JOIN ac USING (client_id, month)
"""


def learner_churn_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each learner's risk of staying away in December 2024, from what was known before, and whether they did."""
    return churn_risk(read_learners(spark, data_dir), read_events(spark, data_dir), CHURN_MONTH)
