"""Sales of the learning portal: courses sold, and the way from registration to the first purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizmetrics.functions.columns import SUM_MONEY, money_sum, month_start, ratio
from bizmetrics.plans.ledger import TRANSACTIONS_SQL
from bizmetrics.sources.api_pages import purchases
from bizmetrics.sources.portal import read_learners
from bizmetrics.sources.tables import read_table


def course_sales_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-app sales per course and month: orders, buyers, new buyers, revenue and share.

    A new buyer bought nothing at all in an earlier month. Purchases without a course form a
    group of their own. Refunds are credits and do not change sales.
    """
    bought = purchases(read_table(spark, data_dir, "portal_api_pages"))
    per_buyer = bought.groupBy(month_start("created_at").alias("month"), "course_id", "user_id").agg(
        F.count("*").alias("orders"), F.sum("amount").alias("revenue"), F.max("course_title").alias("title"),
        F.sum(F.when(F.col("reason") == "subscription", F.col("amount"))).alias("subscription_revenue"))
    first = per_buyer.groupBy("user_id").agg(F.min("month").alias("first_month"))
    sales = per_buyer.join(first, "user_id", "left").groupBy("month", "course_id").agg(
        F.max("title").alias("title"), F.sum("orders").alias("orders"), F.count("user_id").alias("buyers"),
        F.count(F.when(F.col("month") == F.col("first_month"), F.col("user_id"))).alias("new_buyers"),
        money_sum("revenue").alias("revenue"), money_sum("subscription_revenue").alias("subscription_revenue"))
    # From here on there is one row per course and month.
    title = F.when(F.col("course_id").isNotNull(), F.max("title").over(Window.partitionBy("course_id")))
    return sales.select("month", "course_id", title.alias("title"), "orders", "buyers", "new_buyers",
                        F.col("revenue").cast(SUM_MONEY).alias("revenue"), "subscription_revenue",
                        ratio("revenue", F.sum("revenue").over(Window.partitionBy("month"))).alias("share"))


COURSE_SALES_MONTHLY_SQL = f"""
WITH {TRANSACTIONS_SQL},
t AS (SELECT (t->>'$.course.id')::BIGINT AS course_id, max(t->>'$.course.title') AS title FROM r GROUP BY ALL),
p AS (SELECT *, date_trunc('month', timezone('UTC', created_at))::DATE AS month FROM lg WHERE type = 'debit'),
f AS (SELECT user_id, min(month) AS first_month FROM p GROUP BY ALL),
s AS (SELECT month, course_id, count(*) AS orders, count(DISTINCT p.user_id) AS buyers,
        count(DISTINCT p.user_id) FILTER (WHERE month = first_month) AS new_buyers, coalesce(sum(amount), 0)::DECIMAL(38,4) AS revenue,
        coalesce(sum(amount) FILTER (WHERE reason = 'subscription'), 0)::DECIMAL(38,4) AS subscription_revenue
      FROM p LEFT JOIN f ON f.user_id = p.user_id GROUP BY ALL)
SELECT month, s.course_id, title, orders, buyers, new_buyers, revenue, subscription_revenue,
  revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY month), 0)::DOUBLE AS share
FROM s LEFT JOIN t ON t.course_id = s.course_id
"""

#: Steps after registration; all but the purchase are actions in the event log.
FUNNEL_ACTIONS = {"lesson": "lesson_view", "attempt": "task_attempt", "payment_page": "payment_page"}


def learner_purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many learners of each campaign get from registration through lessons and tasks to a first purchase.

    A learner reaches a step at the first such event at or after the moment of the step before.
    """
    # Repeated events do not change a first moment, so the log needs no de-duplication.
    events = read_table(spark, data_dir, "portal_events")
    moments = {name: events.where(F.col("action") == action).select(F.col("user_id").alias("_user"), F.col("ts").alias("_at"))
               for name, action in FUNNEL_ACTIONS.items()}
    moments["purchase"] = purchases(read_table(spark, data_dir, "portal_api_pages")).select(
        F.col("user_id").alias("_user"), F.col("created_at").alias("_at"))
    path = read_learners(spark, data_dir).select("user_id", "campaign", F.col("registered_at").alias("registered"))
    for name, moment in moments.items():
        done = path.columns
        path = (path.join(moment, (F.col("user_id") == F.col("_user")) & (F.col("_at") >= F.col(done[-1])), "left")
                .groupBy(*done).agg(F.min("_at").alias(name)))
    steps = ["registered", *moments]
    reached = path.groupBy("campaign").agg(*[F.count(s).alias(s) for s in steps])
    rows = [F.struct(F.lit(i + 1).alias("step"), F.lit(s).alias("step_name"), F.col(s).alias("learners"),
                     ratio(s, "registered").alias("share_of_registered"),
                     (ratio(s, steps[i - 1]) if i else F.lit(None).cast("double")).alias("share_of_previous"))
            for i, s in enumerate(steps)]
    return reached.select("campaign", F.explode(F.array(*rows)).alias("_row")).select("campaign", "_row.*")


LEARNER_PURCHASE_FUNNEL_SQL = f"""
WITH {TRANSACTIONS_SQL},
l AS (SELECT DISTINCT ON (user_id) user_id, nullif(lower(trim(campaign)), '') AS campaign, registered_at AS t1 FROM learners),
a2 AS (SELECT l.*, (SELECT min(ts) FROM portal_events e WHERE e.user_id = l.user_id AND action = 'lesson_view' AND ts >= t1) AS t2 FROM l),
a3 AS (SELECT a2.*, (SELECT min(ts) FROM portal_events e WHERE e.user_id = a2.user_id AND action = 'task_attempt' AND ts >= t2) AS t3 FROM a2),
a4 AS (SELECT a3.*, (SELECT min(ts) FROM portal_events e WHERE e.user_id = a3.user_id AND action = 'payment_page' AND ts >= t3) AS t4 FROM a3),
a5 AS (SELECT a4.*, (SELECT min(created_at) FROM lg WHERE lg.user_id = a4.user_id AND type = 'debit' AND created_at >= t4) AS t5 FROM a4),
c AS (SELECT campaign, [count(t1), count(t2), count(t3), count(t4), count(t5)] AS n FROM a5 GROUP BY campaign)
SELECT campaign, i::INT AS step, ['registered', 'lesson', 'attempt', 'payment_page', 'purchase'][i] AS step_name, n[i] AS learners,
  n[i]::DOUBLE / n[1] AS share_of_registered, CASE WHEN i > 1 THEN n[i]::DOUBLE / nullif(n[i - 1], 0) END AS share_of_previous
FROM c, range(1, 6) t(i)
"""
