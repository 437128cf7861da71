"""Overdue instalments and aging of a loan book.

Repayments pay the oldest instalment first and any excess carries forward, with
no interest. Everything is computed per (as_of, loan), so one job can evaluate
many report dates at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizmetrics.functions.columns import SUM_MONEY

AGE_EDGES = (30, 60, 90)


def installment_status(dues: DataFrame, payments: DataFrame, as_of: DataFrame) -> DataFrame:
    """Paid, outstanding, settlement date, days late and status of every instalment at every as_of.

    ``dues``: op_id, loan_id, installment_no, due_on, amount. ``payments``: loan_id,
    paid_on, amount (signed; reversals are negative). ``as_of``: one column as_of.
    Dues are taken by due date, then by instalment number (none last), then by
    ``op_id``, which identifies a due inside the job.

    With P(d) the payments up to day d and D_k the dues 1..k summed:
    paid_k = min(amount_k, max(0, P(as_of) - D_{k-1})); the instalment is settled on
    the earliest payment day from which P stays >= D_k through as_of. That day is
    found without a per-instalment search: S(x) = min of P over payment days from
    x to as_of never decreases, so the answer is the smallest (S(x), x) with
    S(x) >= D_k, read off one ordered pass over instalments and payment days.
    """
    loan = ["as_of", "loan_id"]
    d = dues.crossJoin(F.broadcast(as_of))
    per_loan = Window.partitionBy(*loan).orderBy("due_on", F.col("installment_no").asc_nulls_last(), "op_id")
    d = d.withColumn("_cum_due", F.sum("amount").over(per_loan.rowsBetween(Window.unboundedPreceding, 0)))
    p = (payments.crossJoin(F.broadcast(as_of)).where(F.col("paid_on") <= F.col("as_of"))
         .groupBy(*loan, "paid_on").agg(F.sum("amount").alias("_day_amount")))
    by_day = Window.partitionBy(*loan).orderBy("paid_on")
    p = p.withColumn("_cum_paid", F.sum("_day_amount").over(by_day.rowsBetween(Window.unboundedPreceding, 0)))
    later = Window.partitionBy(*loan).orderBy(F.col("paid_on").desc())
    p = p.withColumn("_stays", F.min("_cum_paid").over(later.rowsBetween(Window.unboundedPreceding, 0)))
    total = p.groupBy(*loan).agg(F.max_by("_cum_paid", "paid_on").alias("_paid_total"))

    marks = (d.select(*loan, "op_id", F.col("_cum_due").alias("_v"), F.lit(0).alias("_kind"),
                      F.lit(None).cast("date").alias("_x"))
             .unionByName(p.select(*loan, F.lit(None).cast("long").alias("op_id"), F.col("_stays").alias("_v"),
                                   F.lit(1).alias("_kind"), F.col("paid_on").alias("_x"))))
    scan = Window.partitionBy(*loan).orderBy(F.col("_v").desc(), F.col("_kind").desc(), F.col("_x").desc())
    settled = (marks.withColumn("settled_on", F.last("_x", ignorenulls=True).over(
        scan.rowsBetween(Window.unboundedPreceding, 0)))
        .where(F.col("_kind") == 0).select(*loan, "op_id", "settled_on"))

    out = (d.join(total, loan, "left").join(settled, [*loan, "op_id"], "left")
           .withColumn("_paid_total", F.coalesce("_paid_total", F.lit(0))))
    prev_due = F.col("_cum_due") - F.col("amount")
    paid = F.least(F.col("amount"), F.greatest(F.lit(0), F.col("_paid_total") - prev_due))
    late_to = F.coalesce(F.col("settled_on"), F.col("as_of"))
    days_late = F.greatest(F.lit(0), F.datediff(late_to, F.col("due_on")))
    status = (F.when(F.col("settled_on").isNotNull() & (days_late == 0), "paid")
              .when(F.col("settled_on").isNotNull(), "paid_late")
              .when(F.col("due_on") < F.col("as_of"), "overdue").otherwise("open"))
    return out.select(
        "as_of", "loan_id", "installment_no", "due_on", "amount", paid.cast(SUM_MONEY).alias("paid"),
        (F.col("amount") - paid).cast(SUM_MONEY).alias("outstanding"), "settled_on",
        days_late.cast("int").alias("days_late"), status.alias("status"))


def age_bucket(days, edges: Sequence[int] = AGE_EDGES) -> F.Column:
    """'current' when NULL, else '1-30', '31-60', '61-90' or '90+' (upper edges inclusive)."""
    col = F.col(days) if isinstance(days, str) else days
    out = F.when(col.isNull(), "current")
    lo = 1
    for hi in edges:
        out = out.when(col <= hi, f"{lo}-{hi}")
        lo = hi + 1
    return out.otherwise(f"{edges[-1]}+")


def overdue_aging(installments: DataFrame, loans: DataFrame, edges: Sequence[int] = AGE_EDGES) -> DataFrame:
    """Loans and overdue amount per (as_of, product, bucket) by each loan's oldest overdue instalment.

    ``loans``: as_of, loan_id, product - the loans to report at each as_of. An
    unsettled instalment is late by as_of - due_on, so the oldest overdue one is
    the one with the most days late.
    """
    overdue = F.col("status") == "overdue"
    per_loan = installments.groupBy("as_of", "loan_id").agg(
        F.max(F.when(overdue, F.col("days_late"))).alias("_age"),
        F.sum(F.when(overdue, F.col("outstanding")).otherwise(0)).alias("_overdue"))
    joined = loans.join(per_loan, ["as_of", "loan_id"], "left")
    return joined.groupBy("as_of", "product", age_bucket("_age", edges).alias("bucket")).agg(
        F.countDistinct("loan_id").alias("loans"),
        F.coalesce(F.sum("_overdue"), F.lit(0)).cast(SUM_MONEY).alias("overdue_amount"))
