"""Risk that a user stays away next month, learned from how earlier months went."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EXAMPLE_MONTHS = 6
ACTIVE_WINDOW_DAYS = 90
MOST_ACTIVE_DAYS = 12
#: A wider group's rate counts as much as this many examples of the narrower one.
PRIOR_WEIGHT = 5


def _month_starts(as_of: dt.date) -> list[dt.date]:
    """The first days of the months of the examples, then as_of, then the month after."""
    months = [as_of.year * 12 + as_of.month - 1 + k for k in range(-EXAMPLE_MONTHS, 2)]
    return [dt.date(m // 12, m % 12 + 1, 1) for m in months]


def monthly_absence(events: DataFrame, as_of: dt.date) -> DataFrame:
    """(user_id, start, recency, active, churned) for each month start at which a user had been seen.

    recency is the binary logarithm of the days since the last visit and active the
    number of active days in the 90 days before, in pairs and up to 12. Both go by
    what had arrived by then. churned tells whether no event followed within the
    month; for months before as_of, only events that had arrived by as_of count.
    """
    days = (events.groupBy("user_id", F.to_date("ts").alias("day")).agg(F.min("received_at").alias("arrived"))
            .where("user_id is not null and day is not null"))
    starts = _month_starts(as_of)
    months = F.array(*[F.struct(F.lit(a).alias("start"), F.lit(b).alias("end")) for a, b in zip(starts, starts[1:])])
    seen = days.select("user_id", "day", "arrived", F.explode(months).alias("month")).where("day < month.end").select("*", "month.*")

    def arrived_by(day: Column) -> Column:
        return F.coalesce(F.col("arrived") < day.cast("timestamp"), F.lit(False))

    known = (F.col("day") < F.col("start")) & arrived_by(F.col("start"))
    back = (F.col("day") >= F.col("start")) & ((F.col("start") == F.lit(as_of)) | arrived_by(F.lit(as_of)))
    recent = known & (F.col("day") >= F.date_sub("start", ACTIVE_WINDOW_DAYS))
    return (seen.groupBy("user_id", "start")
            .agg(F.max(F.when(known, F.col("day"))).alias("last"), F.count_if(recent).alias("days"), (~F.bool_or(back)).alias("churned"))
            .where("last is not null")
            .select("user_id", "start", F.floor(F.log2(F.datediff("start", "last"))).alias("recency"),
                    F.floor(F.least("days", F.lit(MOST_ACTIVE_DAYS)) / 2).alias("active"), "churned"))


def churn_risk(users: DataFrame, events: DataFrame, as_of: dt.date) -> DataFrame:
    """(user_id, churned, risk) for users (user_id) with an event known at as_of, the first day of a month.

    risk is the share of users with like recency and activity who stayed away in the
    six months before. Rare combinations lean on the share of their recency, and that
    on the share of all; without any example the risk is one half.
    """
    rows = monthly_absence(events, as_of).join(users.select("user_id").distinct(), "user_id", "left_semi")
    example = F.col("start") < F.lit(as_of)
    # At most a row for each recency and activity level, whatever the number of users.
    cells = rows.groupBy("recency", "active").agg(F.count_if(example).alias("n"), F.count_if(example & F.col("churned")).alias("gone"))

    def share(within: Window, prior: Column) -> Column:
        return (F.sum("gone").over(within) + PRIOR_WEIGHT * prior) / (F.sum("n").over(within) + PRIOR_WEIGHT)

    overall = share(Window.partitionBy(), F.lit(0.5))
    of_recency = share(Window.partitionBy("recency"), overall)
    rates = cells.select("recency", "active", share(Window.partitionBy("recency", "active"), of_recency).alias("risk"))
    return rows.where(~example).join(F.broadcast(rates), ["recency", "active"]).select("user_id", "churned", "risk")
