"""Payment gateway jobs: parsed payments, daily series, method and merchant reports, chains,
velocity, rule breaches, and the daily forecast with its backtest."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizmetrics.functions.columns import SUM_MONEY, money_sum, month_start, ratio
from bizmetrics.functions.running import prefix_sum
from bizmetrics.operators import kpi as K
from bizmetrics.operators.activity import fill_calendar
from bizmetrics.operators.forecast import day_range, fit_trend_weekday, forecast_days
from bizmetrics.operators.payments import chain_summary, payment_chains_of, rule_breaches
from bizmetrics.operators.sessions import gap_sessions, trailing_sums
from bizmetrics.session import checkpointed, scratch_dir
from bizmetrics.sources import payment_log as L
from bizmetrics.sources.sinks import VersionedTable
from bizmetrics.sources.tables import read_table

YEAR_START, YEAR_END = "2024-01-01", "2024-12-31"
CHAIN_GAP_SECONDS = 30 * 60
HORIZON_DAYS = 28


def _payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.payments(read_table(spark, data_dir, "payment_log"))


def _successful(spark: SparkSession, data_dir: str) -> DataFrame:
    return _payments(spark, data_dir).where(F.col("status") == "success")


def load_payment_log(log: DataFrame, payments_root: str, quarantine_root: str) -> DataFrame:
    """Write typed payments and the quarantine of unparsable payment lines as new table versions.

    Both tables come from one parse of the log, kept in the checkpoint folder.
    """
    spark = log.sparkSession
    parsed = checkpointed(L.payment_lines(log))
    VersionedTable(spark, quarantine_root).write(L.rejected(parsed))
    table = VersionedTable(spark, payments_root)
    table.write(L.latest_payments(parsed))
    return table.read()


def payment_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the gateway log into one typed payment per id, quarantining payment lines that do not parse."""
    root = scratch_dir(spark, "payment_log_parse")
    return load_payment_log(read_table(spark, data_dir, "payment_log"), os.path.join(root, "payments"),
                            os.path.join(root, "quarantine"))


# Equivalent DuckDB SQL, for the tests: valid payment lines, one per id.
PAYMENTS_SQL = r"""
pl AS (
  SELECT host, file_name, line_no, line,
    regexp_extract(line, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{6}) INFO payment (.*)$', 1) AS h,
    regexp_extract(line, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{6}) INFO payment (.*)$', 2) AS r
  FROM payment_log
),
kv AS (
  SELECT *, regexp_extract(r, '(?:^| )id=(\S*)', 1) AS k_id, regexp_extract(r, '(?:^| )user=(\S*)', 1) AS k_user,
    regexp_extract(r, '(?:^| )amount=(\S*)', 1) AS k_amount, regexp_extract(r, '(?:^| )currency=(\S*)', 1) AS k_cur,
    regexp_extract(r, '(?:^| )merchant=(\S*)', 1) AS k_mer, regexp_extract(r, '(?:^| )method=(\S*)', 1) AS k_met,
    regexp_extract(r, '(?:^| )status=(\S*)', 1) AS k_st
  FROM pl WHERE h <> ''
),
ok AS (
  SELECT * FROM kv
  WHERE regexp_full_match(r, '[a-z_]+=\S+( [a-z_]+=\S+)*') AND regexp_full_match(k_id, '[0-9]+')
    AND regexp_full_match(k_user, '[0-9]+') AND regexp_full_match(k_amount, '[0-9]+\.[0-9]{2}')
    AND regexp_full_match(k_cur, '[A-Z]{3}') AND regexp_full_match(k_mer, 'm_[0-9]{4,}')
    AND k_met IN ('card', 'sbp', 'wallet') AND k_st IN ('success', 'declined', 'error')
),
pay AS (
  SELECT k_id::BIGINT AS payment_id, k_user::BIGINT AS payer_id,
    timezone('UTC', strptime(h, '%Y-%m-%d %H:%M:%S.%f')) AS ts, k_amount::DECIMAL(18,4) AS amount,
    k_cur AS currency, k_mer AS merchant, k_met AS method, k_st AS status, host
  FROM ok
  QUALIFY row_number() OVER (PARTITION BY k_id::BIGINT ORDER BY h DESC, host DESC, file_name DESC, line_no DESC) = 1
),
succ AS (SELECT * FROM pay WHERE status = 'success')"""

PAYMENT_LOG_PARSE_SQL = f"WITH {PAYMENTS_SQL} SELECT * FROM pay"


def daily_payment_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful payments and their total per day of 2024, with failed attempts; empty days are 0."""
    pays = _payments(spark, data_dir).withColumn("day", F.to_date("ts"))
    ok = F.col("status") == "success"
    per_day = pays.groupBy("day").agg(
        F.sum(F.when(ok, 1).otherwise(0)).cast("bigint").alias("payments"),
        money_sum(F.when(ok, F.col("amount"))).alias("amount"),
        F.sum(F.when(~ok, 1).otherwise(0)).cast("bigint").alias("failed"))
    out = fill_calendar(per_day, day_range(spark, YEAR_START, YEAR_END), ["day"], ["payments", "amount", "failed"])
    return out.select("day", "payments", F.col("amount").cast(SUM_MONEY).alias("amount"), "failed")


DAILY_PAYMENT_SERIES_SQL = f"""
WITH {PAYMENTS_SQL},
yd AS (SELECT d::DATE AS day FROM range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 DAY) t(d)),
p AS (SELECT CAST(ts AS DATE) AS day, count(*) FILTER (WHERE status = 'success') AS payments,
        coalesce(sum(amount) FILTER (WHERE status = 'success'), 0) AS amount,
        count(*) FILTER (WHERE status <> 'success') AS failed FROM pay GROUP BY ALL)
SELECT yd.day, coalesce(payments, 0) AS payments, coalesce(amount, 0)::DECIMAL(38,4) AS amount,
  coalesce(failed, 0) AS failed
FROM yd LEFT JOIN p USING (day)
"""


def payment_success_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily attempts, successes, declines, errors, success rate and successful amount per method."""
    pays = _payments(spark, data_dir)
    st = F.col("status")
    out = pays.groupBy(F.to_date("ts").alias("day"), "method").agg(
        F.count("*").alias("attempts"),
        F.sum(F.when(st == "success", 1).otherwise(0)).cast("bigint").alias("successes"),
        F.sum(F.when(st == "declined", 1).otherwise(0)).cast("bigint").alias("declined"),
        F.sum(F.when(st == "error", 1).otherwise(0)).cast("bigint").alias("errors"),
        money_sum(F.when(st == "success", F.col("amount"))).alias("amount"))
    return out.select("day", "method", "attempts", "successes", "declined", "errors",
                      ratio("successes", "attempts").alias("success_rate"), "amount")


PAYMENT_SUCCESS_BY_METHOD_SQL = f"""
WITH {PAYMENTS_SQL}
SELECT CAST(ts AS DATE) AS day, method, count(*) AS attempts, count(*) FILTER (WHERE status = 'success') AS successes,
  count(*) FILTER (WHERE status = 'declined') AS declined, count(*) FILTER (WHERE status = 'error') AS errors,
  (count(*) FILTER (WHERE status = 'success'))::DOUBLE / count(*) AS success_rate,
  coalesce(sum(amount) FILTER (WHERE status = 'success'), 0)::DECIMAL(38,4) AS amount
FROM pay GROUP BY ALL
"""


def top_merchants_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten merchants with the largest successful volume each month, with their share of the month."""
    per = (_successful(spark, data_dir).groupBy(F.trunc(F.to_date("ts"), "month").alias("month"), "merchant")
           .agg(F.sum("amount").alias("amount"), F.count("*").alias("payments")))
    totals = per.groupBy("month").agg(F.sum("amount").alias("_total"))
    top = K.top_k(per, ["month"], [F.col("amount").desc(), F.col("merchant").asc()], 10)
    return top.join(totals, "month").select(
        "month", F.col("rank").cast("int").alias("rank"), "merchant", F.col("amount").cast(SUM_MONEY).alias("amount"),
        "payments", ratio("amount", "_total").alias("share"))


TOP_MERCHANTS_MONTHLY_SQL = f"""
WITH {PAYMENTS_SQL},
m AS (SELECT date_trunc('month', ts)::DATE AS month, merchant, sum(amount) AS amount, count(*) AS payments
      FROM succ GROUP BY ALL)
SELECT month, row_number() OVER (PARTITION BY month ORDER BY amount DESC, merchant)::INT AS rank, merchant,
  amount::DECIMAL(38,4) AS amount, payments, amount::DOUBLE / (sum(amount) OVER (PARTITION BY month))::DOUBLE AS share
FROM m QUALIFY rank <= 10
"""


def payment_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of a payer's successful payments no more than 30 minutes apart."""
    chains = payment_chains_of(_successful(spark, data_dir), CHAIN_GAP_SECONDS)
    return chain_summary(chains)


PAYMENT_CHAINS_SQL = f"""
WITH {PAYMENTS_SQL},
g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS nw
      FROM succ WINDOW w AS (PARTITION BY payer_id ORDER BY ts, payment_id)),
c AS (SELECT *, sum(nw) OVER (PARTITION BY payer_id ORDER BY ts, payment_id ROWS UNBOUNDED PRECEDING)::INT AS chain_no FROM g)
SELECT payer_id, chain_no, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS payments,
  sum(amount)::DECIMAL(38,4) AS total
FROM c GROUP BY ALL
"""


def payment_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each successful payment: the payer's count and total of successful payments in the hour up to it."""
    s = _successful(spark, data_dir).select("payment_id", "payer_id", "ts", "amount")
    out = trailing_sums(s, "payer_id", "ts", "amount", 3600, "count_1h", "total_1h")
    return out.select("payment_id", "payer_id", "ts", "count_1h", F.col("total_1h").cast(SUM_MONEY).alias("total_1h"))


PAYMENT_VELOCITY_SQL = f"""
WITH {PAYMENTS_SQL}
SELECT a.payment_id, a.payer_id, a.ts, count(*) AS count_1h, sum(b.amount)::DECIMAL(38,4) AS total_1h
FROM succ a JOIN succ b ON a.payer_id = b.payer_id AND b.ts <= a.ts AND b.ts > a.ts - INTERVAL 1 HOUR
GROUP BY ALL
"""


def payment_rule_violators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payers breaking the limits (chain length, hourly count, daily total), one row per payer and rule."""
    # Each rule reads the payments again, so the log is parsed once beforehand.
    return rule_breaches(checkpointed(_successful(spark, data_dir).select("payment_id", "payer_id", "ts", "amount")))


PAYMENT_RULE_VIOLATORS_SQL = f"""
WITH {PAYMENTS_SQL},
g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS nw
      FROM succ WINDOW w AS (PARTITION BY payer_id ORDER BY ts, payment_id)),
c AS (SELECT *, sum(nw) OVER (PARTITION BY payer_id ORDER BY ts, payment_id ROWS UNBOUNDED PRECEDING) AS chain_no FROM g),
p AS (SELECT *, row_number() OVER (PARTITION BY payer_id, chain_no ORDER BY ts, payment_id) AS pos FROM c),
lc AS (SELECT payer_id, 'long_chain' AS rule, min(ts) AS first_breach_ts, count(*) AS breaches FROM p WHERE pos = 11
       GROUP BY ALL),
h AS (SELECT a.payer_id, a.payment_id, a.ts, count(*) AS n FROM succ a JOIN succ b
      ON a.payer_id = b.payer_id AND b.ts <= a.ts AND b.ts > a.ts - INTERVAL 1 HOUR GROUP BY ALL),
d AS (SELECT a.payer_id, a.payment_id, a.ts, sum(b.amount) AS s FROM succ a JOIN succ b
      ON a.payer_id = b.payer_id AND b.ts <= a.ts AND b.ts > a.ts - INTERVAL 24 HOUR GROUP BY ALL)
SELECT * FROM lc
UNION ALL SELECT payer_id, 'hourly_count', min(ts), count(*) FROM h WHERE n > 5 GROUP BY ALL
UNION ALL SELECT payer_id, 'daily_total', min(ts), count(*) FROM d WHERE s > 100000.00 GROUP BY ALL
"""


def _daily_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _successful(spark, data_dir).withColumn("day", F.to_date("ts")).where(
        F.col("day").between(F.lit(YEAR_START).cast("date"), F.lit(YEAR_END).cast("date")))
    return s.groupBy("day").agg(F.sum("amount").alias("y"))


def payment_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast of the daily successful amount for the 28 days after 2024 (trend plus weekday model)."""
    daily = _daily_amounts(spark, data_dir).withColumn("series", F.lit(1))
    series = spark.range(1).select(F.lit(1).alias("series"))
    coef = fit_trend_weekday(daily, ["series"], day_range(spark, YEAR_START, YEAR_END), [], series, YEAR_START)
    horizon = day_range(spark, "2025-01-01", "2025-01-28")
    return forecast_days(coef, ["series"], horizon, [], YEAR_START).select("day", "forecast")


PAYMENT_FORECAST_SQL = f"""
WITH {PAYMENTS_SQL},
yd AS (SELECT d::DATE AS day FROM range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 DAY) t(d)),
v AS (SELECT CAST(ts AS DATE) AS day, sum(amount)::DOUBLE AS y FROM succ GROUP BY ALL),
x AS (SELECT yd.day, (yd.day - DATE '2024-01-01')::DOUBLE AS t, isodow(yd.day) AS w, coalesce(v.y, 0) AS y
      FROM yd LEFT JOIN v USING (day)),
m AS (SELECT w, count(*) AS n, avg(t) AS mt, avg(y) AS my, covar_pop(t, y) AS cty, var_pop(t) AS vt FROM x GROUP BY w),
b AS (SELECT sum(n * cty) / sum(n * vt) AS b FROM m),
h AS (SELECT d::DATE AS day FROM range(DATE '2025-01-01', DATE '2025-01-29', INTERVAL 1 DAY) t(d))
SELECT h.day, greatest(0, m.my - b.b * m.mt + b.b * (h.day - DATE '2024-01-01')) AS forecast
FROM h JOIN m ON isodow(h.day) = m.w CROSS JOIN b
"""


def _origins(spark: SparkSession) -> DataFrame:
    """The last day of each month from January to November: eleven rows."""
    return spark.range(11).select(
        F.last_day(F.add_months(F.lit(YEAR_START).cast("date"), F.col("id").cast("int"))).alias("origin"))


def _horizon(origins: DataFrame) -> DataFrame:
    days = F.sequence(F.date_add("origin", 1), F.date_add("origin", HORIZON_DAYS))
    return origins.select("origin", F.explode(days).alias("day"))


def _trend_forecasts(daily: DataFrame) -> DataFrame:
    """(origin, day, forecast) of the trend-plus-weekday model fitted on the days up to each origin."""
    spark = daily.sparkSession
    origins = _origins(spark)
    data = daily.crossJoin(F.broadcast(origins)).where(F.col("day") <= F.col("origin"))
    calendar = (day_range(spark, YEAR_START, YEAR_END).crossJoin(F.broadcast(origins))
                .where(F.col("day") <= F.col("origin")))
    coef = fit_trend_weekday(data, ["origin"], calendar, ["origin"], origins, YEAR_START)
    return forecast_days(coef, ["origin"], _horizon(origins), ["origin"], YEAR_START)


def _naive_forecasts(actual: DataFrame) -> DataFrame:
    """(origin, day, forecast) that repeats the last week up to each origin."""
    weeks_back = F.ceil(F.datediff("day", "origin") / 7).cast("int")
    horizon = _horizon(_origins(actual.sparkSession)).withColumn("_seen", F.date_sub("day", weeks_back * 7))
    seen = actual.select(F.col("day").alias("_seen"), F.col("y").cast("double").alias("forecast"))
    return horizon.join(seen, "_seen").select("origin", "day", "forecast")


def _forecast_errors(forecasts: DataFrame, actual: DataFrame, keys: list[str]) -> DataFrame:
    """Errors of (keys, day, forecast) against (day, y): keys, days, mae, rmse and wape."""
    err = forecasts.join(actual, "day").withColumn("_e", F.col("forecast") - F.col("y").cast("double"))
    out = err.groupBy(*keys).agg(
        F.count("*").cast("int").alias("days"), F.avg(F.abs("_e")).alias("mae"),
        F.sqrt(F.avg(F.col("_e") * F.col("_e"))).alias("rmse"),
        F.sum(F.abs("_e")).alias("_abs"), F.sum(F.col("y").cast("double")).alias("_y"))
    return out.select(*keys, "days", "mae", "rmse", ratio("_abs", "_y").alias("wape"))


def _daily_series(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Daily amounts of days with payments, written once, and the whole year with zeros."""
    daily = checkpointed(_daily_amounts(spark, data_dir))
    return daily, fill_calendar(daily, day_range(spark, YEAR_START, YEAR_END), ["day"], ["y"])


def payment_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, RMSE and WAPE of 28-day forecasts fitted only on days up to each month end, January to November."""
    daily, actual = _daily_series(spark, data_dir)
    return _forecast_errors(_trend_forecasts(daily), actual, ["origin"])


def payment_forecast_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Is the forecast worth using? Its backtest errors beside those of repeating the last known week.

    One row per origin and model. mae_to_naive below 1 beats the naive forecast; preferred marks the
    model with the lower mean MAE over all origins, the naive one on a tie.
    """
    daily, actual = _daily_series(spark, data_dir)
    forecasts = (_trend_forecasts(daily).withColumn("model", F.lit("trend_weekday"))
                 .unionByName(_naive_forecasts(actual).withColumn("model", F.lit("seasonal_naive"))))
    errors = checkpointed(_forecast_errors(forecasts, actual, ["origin", "model"]))
    naive = F.col("model") == "seasonal_naive"
    base = errors.where(naive).select("origin", F.col("mae").alias("_naive"))
    best = errors.agg((F.avg(F.when(~naive, F.col("mae"))) < F.avg(F.when(naive, F.col("mae")))).alias("_trend_wins"))
    return errors.join(base, "origin").crossJoin(F.broadcast(best)).select(
        "origin", "model", "mae", "rmse", "wape", ratio("mae", "_naive").alias("mae_to_naive"),
        (F.col("_trend_wins") != naive).alias("preferred"))


_BACKTEST_SQL = f"""
{PAYMENTS_SQL},
yd AS (SELECT d::DATE AS day FROM range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 DAY) t(d)),
v AS (SELECT CAST(ts AS DATE) AS day, sum(amount)::DOUBLE AS y FROM succ GROUP BY ALL),
x AS (SELECT yd.day, (yd.day - DATE '2024-01-01')::DOUBLE AS t, isodow(yd.day) AS w, coalesce(v.y, 0) AS y
      FROM yd LEFT JOIN v USING (day)),
o AS (SELECT last_day(DATE '2024-01-01' + INTERVAL (i) MONTH) AS origin FROM range(11) t(i)),
m AS (SELECT origin, w, count(*) AS n, avg(t) AS mt, avg(y) AS my, covar_pop(t, y) AS cty, var_pop(t) AS vt
      FROM x JOIN o ON x.day <= o.origin GROUP BY ALL),
b AS (SELECT origin, sum(n * cty) / sum(n * vt) AS b FROM m GROUP BY origin),
f AS (SELECT o.origin, x.day, x.y, greatest(0, m.my - b.b * m.mt + b.b * x.t) AS fc
      FROM o JOIN x ON x.day > o.origin AND x.day <= o.origin + 28
      JOIN m ON m.origin = o.origin AND m.w = x.w JOIN b ON b.origin = o.origin)"""

PAYMENT_FORECAST_BACKTEST_SQL = f"""
WITH {_BACKTEST_SQL}
SELECT origin, count(*)::INT AS days, avg(abs(fc - y)) AS mae, sqrt(avg((fc - y) * (fc - y))) AS rmse,
  sum(abs(fc - y)) / nullif(sum(y), 0) AS wape
FROM f GROUP BY origin
"""

PAYMENT_FORECAST_COMPARISON_SQL = f"""
WITH {_BACKTEST_SQL},
nf AS (SELECT f.origin, f.day, f.y, (SELECT arg_max(p.y, p.day) FROM x p WHERE p.day <= f.origin AND p.w = isodow(f.day)) AS fc FROM f),
e AS (SELECT 'trend_weekday' AS model, origin, y, fc FROM f UNION ALL SELECT 'seasonal_naive', origin, y, fc FROM nf),
s AS (SELECT origin, model, avg(abs(fc - y)) AS mae, sqrt(avg((fc - y) * (fc - y))) AS rmse,
        sum(abs(fc - y)) / nullif(sum(y), 0) AS wape FROM e GROUP BY ALL),
w AS (SELECT model FROM s GROUP BY model ORDER BY avg(mae), model LIMIT 1)
SELECT s.origin, s.model, s.mae, s.rmse, s.wape, s.mae / nullif(n.mae, 0) AS mae_to_naive, s.model = w.model AS preferred
FROM s JOIN s n ON n.origin = s.origin AND n.model = 'seasonal_naive' CROSS JOIN w
"""


PURCHASE_GAP_SECONDS = 24 * 3600


def failed_payment_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases saved by a later try and money lost to failed payments, per month and method of the first try.

    A payer's tries at one merchant make up one purchase until one succeeds or a day passes without another.
    """
    tries = _payments(spark, data_dir).select(
        F.struct("payer_id", "merchant").alias("buyer"), "payment_id", "ts", "method", "amount", F.unix_micros("ts").alias("at"),
        (F.col("status") == "success").cast("int").alias("paid"))
    tries = gap_sessions(tries, "buyer", "ts", ["payment_id"], PURCHASE_GAP_SECONDS)
    tries = prefix_sum(tries, "paid", "at", False, ["payment_id"], ["buyer"], out="paid_before")
    order = F.struct("ts", "payment_id")
    purchases = tries.groupBy("buyer", "session_no", "paid_before").agg(
        F.min_by(F.struct(month_start("ts").alias("month"), "method", "paid"), order).alias("first"),
        F.max_by("amount", order).alias("last_amount"), F.max("paid").alias("paid"))
    saved, lost = F.expr("paid = 1 and first.paid = 0"), F.expr("paid = 0")
    return purchases.groupBy("first.month", "first.method").agg(
        F.count("*").alias("purchases"), F.count_if(F.expr("first.paid = 1")).alias("first_try"), F.count_if(saved).alias("recovered"),
        F.count_if(lost).alias("lost"), F.coalesce(F.sum(F.when(lost, F.col("last_amount"))), F.lit(0)).cast(SUM_MONEY).alias("lost_amount")
    ).withColumn("recovery_rate", ratio("recovered", F.col("recovered") + F.col("lost")))


FAILED_PAYMENT_RECOVERY_SQL = f"""
WITH {PAYMENTS_SQL},
l AS (SELECT *, lag(status) OVER w AS before, lag(ts) OVER w AS before_ts FROM pay WINDOW w AS (PARTITION BY payer_id, merchant ORDER BY ts, payment_id)),
n AS (SELECT *, sum(CASE WHEN before IS NULL OR before = 'success' OR ts - before_ts > INTERVAL 24 HOUR THEN 1 ELSE 0 END)
        OVER (PARTITION BY payer_id, merchant ORDER BY ts, payment_id) AS purchase FROM l),
p AS (SELECT arg_min(date_trunc('month', timezone('UTC', ts))::DATE, (ts, payment_id)) AS month, arg_min(method, (ts, payment_id)) AS method,
        arg_min(status, (ts, payment_id)) = 'success' AS at_once, bool_or(status = 'success') AS paid, arg_max(amount, (ts, payment_id)) AS amount
      FROM n GROUP BY payer_id, merchant, purchase)
SELECT month, method, count(*) AS purchases, count(*) FILTER (WHERE at_once) AS first_try, count(*) FILTER (WHERE paid AND NOT at_once) AS recovered,
  count(*) FILTER (WHERE NOT paid) AS lost, coalesce(sum(amount) FILTER (WHERE NOT paid), 0)::DECIMAL(38,4) AS lost_amount,
  count(*) FILTER (WHERE paid AND NOT at_once) / nullif(count(*) FILTER (WHERE NOT at_once), 0) AS recovery_rate
FROM p GROUP BY month, method
"""
