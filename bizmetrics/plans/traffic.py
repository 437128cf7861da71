"""Mobile-traffic jobs: per-app usage profile and unlimited-option recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizmetrics.functions.columns import ratio
from bizmetrics.operators import kpi as K
from bizmetrics.sources.tables import read_table


def _traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_table(spark, data_dir, "app_traffic").distinct()
    return t.withColumn("bytes", F.col("bytes_down") + F.col("bytes_up"))


def _subscriber_bytes(t: DataFrame) -> DataFrame:
    return t.groupBy("subscriber_id").agg(F.sum("bytes").alias("_total"))


def traffic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subscriber and classified app: bytes, active days and share of the subscriber's traffic."""
    t = _traffic(spark, data_dir)
    per_app = t.where(F.col("app_id").isNotNull()).groupBy("subscriber_id", "app_id").agg(
        F.sum("bytes").alias("bytes"), F.countDistinct("day").alias("active_days"))
    return per_app.join(_subscriber_bytes(t), "subscriber_id").select(
        "subscriber_id", "app_id", "bytes", "active_days", ratio("bytes", "_total").alias("share"))


TRAFFIC_SQL = """
t AS (SELECT DISTINCT * FROM app_traffic),
tb AS (SELECT *, bytes_down + bytes_up AS bytes FROM t),
st AS (SELECT subscriber_id, sum(bytes) AS total FROM tb GROUP BY ALL)"""

TRAFFIC_PROFILE_SQL = f"""
WITH {TRAFFIC_SQL}
SELECT subscriber_id, app_id, sum(bytes)::BIGINT AS bytes, count(DISTINCT day) AS active_days,
  sum(bytes)::DOUBLE / nullif(any_value(total), 0) AS share
FROM tb JOIN st USING (subscriber_id) WHERE app_id IS NOT NULL GROUP BY ALL
"""


def unlimited_app_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each subscriber's three heaviest apps that an unlimited option covers and no held option covers yet."""
    t = _traffic(spark, data_dir)
    latest = t.groupBy("subscriber_id").agg(F.max("day").alias("day"))
    held = (t.join(latest, ["subscriber_id", "day"]).select("subscriber_id", F.explode("active_options").alias("option_code"))
            .distinct())
    options = t.where(F.col("app_id").isNotNull()).groupBy("app_id").agg(F.max("option_code").alias("option_code"))
    per_app = t.where(F.col("app_id").isNotNull()).groupBy("subscriber_id", "app_id").agg(F.sum("bytes").alias("bytes"))
    cand = (per_app.join(options.where(F.col("option_code").isNotNull()), "app_id")
            .join(held, ["subscriber_id", "option_code"], "left_anti"))
    top = K.top_k(cand, ["subscriber_id"], [F.col("bytes").desc(), F.col("app_id").asc()], 3)
    return top.join(_subscriber_bytes(t), "subscriber_id").select(
        "subscriber_id", F.col("rank").cast("int").alias("rank"), "app_id", "option_code", "bytes",
        ratio("bytes", "_total").alias("share"))


UNLIMITED_APP_RECOMMENDATIONS_SQL = f"""
WITH {TRAFFIC_SQL},
ld AS (SELECT subscriber_id, max(day) AS day FROM tb GROUP BY ALL),
held AS (SELECT DISTINCT tb.subscriber_id, unnest(active_options) AS option_code FROM tb JOIN ld USING (subscriber_id, day)),
ao AS (SELECT app_id, max(option_code) AS option_code FROM tb WHERE app_id IS NOT NULL GROUP BY ALL),
pa AS (SELECT subscriber_id, app_id, sum(bytes)::BIGINT AS bytes FROM tb WHERE app_id IS NOT NULL GROUP BY ALL),
c AS (SELECT pa.*, ao.option_code FROM pa JOIN ao USING (app_id) WHERE ao.option_code IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM held h WHERE h.subscriber_id = pa.subscriber_id AND h.option_code = ao.option_code))
SELECT c.subscriber_id, row_number() OVER (PARTITION BY c.subscriber_id ORDER BY bytes DESC, app_id)::INT AS rank,
  app_id, option_code, bytes, bytes::DOUBLE / nullif(total, 0) AS share
FROM c JOIN st USING (subscriber_id) QUALIFY rank <= 3
"""
