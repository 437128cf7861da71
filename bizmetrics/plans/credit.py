"""Consumer-loan jobs: instalment status as of the report date, and overdue aging."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizmetrics.operators.credit import installment_status, overdue_aging as aging
from bizmetrics.operators.dedup import one_per_key
from bizmetrics.sources.tables import read_table

AS_OF = "2024-12-31"


def _operations(spark: SparkSession, data_dir: str):
    ops = one_per_key(read_table(spark, data_dir, "loan_operations"), ["op_id"])
    dues = ops.where(F.col("op_kind") == "due").select(
        "op_id", "loan_id", "installment_no", F.col("op_date").alias("due_on"), "amount")
    pays = ops.where(F.col("op_kind") == "payment").select("loan_id", F.col("op_date").alias("paid_on"), "amount")
    loans = ops.groupBy("loan_id").agg(F.first("product").alias("product"),
                                       F.min(F.when(F.col("op_kind") == "due", F.col("op_date"))).alias("first_due"))
    return dues, pays, loans


def _as_of(spark: SparkSession, dates: list[str]) -> DataFrame:
    return spark.createDataFrame([(d,) for d in dates], "as_of string").select(F.col("as_of").cast("date"))


def overdue_installments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid, outstanding, settlement date, days late and status of every instalment as of 2024-12-31."""
    dues, pays, _ = _operations(spark, data_dir)
    out = installment_status(dues, pays, _as_of(spark, [AS_OF]))
    return out.drop("as_of")


def overdue_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans and overdue amount per loan product and age bucket as of 2024-12-31.

    Every loan with instalments counts; one whose first instalment is still to come is current.
    """
    dues, pays, loans = _operations(spark, data_dir)
    as_of = _as_of(spark, [AS_OF])
    inst = installment_status(dues, pays, as_of)
    book = loans.where("first_due IS NOT NULL").crossJoin(F.broadcast(as_of))
    return aging(inst, book.select("as_of", "loan_id", "product")).drop("as_of")


MONTH_ENDS_2024 = ["2024-01-31", "2024-02-29", "2024-03-31", "2024-04-30", "2024-05-31", "2024-06-30",
                   "2024-07-31", "2024-08-31", "2024-09-30", "2024-10-31", "2024-11-30", "2024-12-31"]


def overdue_aging_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overdue aging of the loan book at every month end of 2024, evaluated in one job."""
    dues, pays, loans = _operations(spark, data_dir)
    as_of = _as_of(spark, MONTH_ENDS_2024)
    book = loans.crossJoin(F.broadcast(as_of)).where(F.col("first_due") <= F.col("as_of"))
    # Instalments of loans with no due yet at a month end carry no row in that month's book.
    inst = installment_status(dues, pays, as_of)
    return aging(inst, book.select("as_of", "loan_id", "product"))


# Equivalent DuckDB SQL, for the tests: settlement by direct search over payment days.
def _installments_sql(as_of_values: str) -> str:
    return f"""
ops AS (SELECT DISTINCT ON (op_id) * FROM loan_operations ORDER BY op_id),
a AS (SELECT CAST(d AS DATE) AS as_of FROM (VALUES {as_of_values}) v(d)),
du AS (SELECT a.as_of, op_id, loan_id, installment_no, op_date AS due_on, amount,
         sum(amount) OVER (PARTITION BY a.as_of, loan_id ORDER BY op_date, installment_no NULLS LAST, op_id
                           ROWS UNBOUNDED PRECEDING) AS cum_due
       FROM ops, a WHERE op_kind = 'due'),
pd AS (SELECT a.as_of, loan_id, op_date AS d, sum(amount) AS amt FROM ops, a
       WHERE op_kind = 'payment' AND op_date <= a.as_of GROUP BY ALL),
pc AS (SELECT *, sum(amt) OVER (PARTITION BY as_of, loan_id ORDER BY d) AS cp FROM pd),
tot AS (SELECT as_of, loan_id, arg_max(cp, d) AS total FROM pc GROUP BY ALL),
st AS (
  SELECT du.as_of, du.loan_id, du.op_id, min(pc.d) AS settled_on
  FROM du JOIN pc ON pc.as_of = du.as_of AND pc.loan_id = du.loan_id AND pc.cp >= du.cum_due
  WHERE NOT EXISTS (SELECT 1 FROM pc q WHERE q.as_of = pc.as_of AND q.loan_id = pc.loan_id AND q.d > pc.d
                    AND q.cp < du.cum_due)
  GROUP BY ALL
),
inst AS (
  SELECT du.as_of, du.loan_id, du.installment_no, du.due_on, du.amount,
    least(du.amount, greatest(0, coalesce(tot.total, 0) - (du.cum_due - du.amount)))::DECIMAL(38,4) AS paid,
    st.settled_on
  FROM du LEFT JOIN tot USING (as_of, loan_id) LEFT JOIN st USING (as_of, loan_id, op_id)
),
inst2 AS (
  SELECT *, (amount - paid)::DECIMAL(38,4) AS outstanding,
    greatest(0, coalesce(settled_on, as_of) - due_on)::INT AS days_late FROM inst
),
inst3 AS (
  SELECT *, CASE WHEN settled_on IS NOT NULL AND days_late = 0 THEN 'paid'
                 WHEN settled_on IS NOT NULL THEN 'paid_late'
                 WHEN due_on < as_of THEN 'overdue' ELSE 'open' END AS status FROM inst2
)"""


OVERDUE_INSTALLMENTS_SQL = f"""
WITH {_installments_sql("('2024-12-31')")}
SELECT loan_id, installment_no, due_on, amount, paid, outstanding, settled_on, days_late, status FROM inst3
"""


def _aging_sql(as_of_values: str, with_as_of: bool, in_book: str) -> str:
    keys = "as_of, product, bucket" if with_as_of else "product, bucket"
    return f"""
WITH {_installments_sql(as_of_values)},
ln AS (SELECT loan_id, any_value(product) AS product, min(op_date) FILTER (WHERE op_kind = 'due') AS first_due
       FROM ops GROUP BY loan_id),
book AS (SELECT a.as_of, ln.* FROM ln, a WHERE {in_book}),
pl AS (SELECT as_of, loan_id, max(days_late) FILTER (WHERE status = 'overdue') AS age,
         coalesce(sum(outstanding) FILTER (WHERE status = 'overdue'), 0) AS od FROM inst3 GROUP BY ALL),
b AS (SELECT book.as_of, book.loan_id, product, od,
        CASE WHEN age IS NULL THEN 'current' WHEN age <= 30 THEN '1-30' WHEN age <= 60 THEN '31-60'
             WHEN age <= 90 THEN '61-90' ELSE '90+' END AS bucket
      FROM book LEFT JOIN pl USING (as_of, loan_id))
SELECT {keys}, count(DISTINCT loan_id) AS loans, coalesce(sum(od), 0)::DECIMAL(38,4) AS overdue_amount
FROM b GROUP BY ALL
"""


OVERDUE_AGING_SQL = _aging_sql("('2024-12-31')", False, "first_due IS NOT NULL")
OVERDUE_AGING_MONTHLY_SQL = _aging_sql(", ".join(f"('{d}')" for d in MONTH_ENDS_2024), True, "first_due <= a.as_of")


def _first_late(ops: DataFrame, days: int) -> DataFrame:
    """(loan_id, late_on): the first day on which instalments due more than so many days ago are not paid in full."""
    due = F.col("op_kind") == "due"
    changes = (ops.select("loan_id", F.when(due, F.date_add("op_date", days + 1)).otherwise(F.col("op_date")).alias("day"),
                          F.when(due, F.col("amount")).otherwise(-F.col("amount")).alias("owed"), due.cast("int").alias("dues"))
               .where(F.col("day") <= F.lit(AS_OF)).groupBy("loan_id", "day").agg(F.sum("owed").alias("owed"), F.sum("dues").alias("dues")))
    so_far = Window.partitionBy("loan_id").orderBy("day")
    return (changes.select("loan_id", "day", F.sum("owed").over(so_far).alias("owed"), F.sum("dues").over(so_far).alias("dues"))
            .where("owed > 0 and dues > 0").groupBy("loan_id").agg(F.min("day").alias("late_on")))


def loan_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's new loans that have ever been over 30 or 90 days late, by age in months.

    A loan belongs to the month and product of its first instalment. Loans without instalments
    up to the report date are left out. A loan that caught up still counts as late.
    """
    ops = one_per_key(read_table(spark, data_dir, "loan_operations"), ["op_id"]).where(F.col("op_kind").isin("due", "payment"))
    loans = (ops.where("op_kind = 'due'").groupBy("loan_id")
             .agg(F.min(F.struct("op_date", "op_id", "product")).alias("first")).where(F.col("first.op_date") <= F.lit(AS_OF))
             .select("loan_id", "first.product", F.trunc("first.op_date", "month").alias("vintage")))

    def age(day: str | Column) -> Column:
        return F.months_between(F.trunc(day, "month"), "vintage").cast("int")

    for days in (30, 90):
        loans = loans.join(_first_late(ops, days).withColumnRenamed("late_on", f"late{days}"), "loan_id", "left")
    lates = F.inline(F.array(*[F.struct(age(f"late{d}").alias("age"), F.lit(d).alias("days")) for d in (30, 90)]))
    counts = (loans.select("product", "vintage", lates).where("age is not null").groupBy("product", "vintage", "age")
              .agg(*[F.count_if(F.col("days") == d).alias(f"new{d}") for d in (30, 90)]))
    grid = (loans.groupBy("product", "vintage").agg(F.count("*").alias("loans"))
            .withColumn("age", F.explode(F.sequence(F.lit(0), age(F.lit(AS_OF).cast("date"))))))
    so_far = Window.partitionBy("product", "vintage").orderBy("age")  # one row for each month
    late = [F.coalesce(F.sum(f"new{d}").over(so_far), F.lit(0)).alias(f"late{d}") for d in (30, 90)]
    return (grid.join(counts, ["product", "vintage", "age"], "left").select("product", "vintage", "age", "loans", *late)
            .withColumns({f"share{d}": F.col(f"late{d}") / F.col("loans") for d in (30, 90)}))


LOAN_VINTAGES_SQL = """
WITH o AS (SELECT DISTINCT ON (op_id) * FROM loan_operations),
l AS (SELECT loan_id, arg_min(product, (op_date, op_id)) AS product, date_trunc('month', min(op_date))::DATE AS vintage
      FROM o WHERE op_kind = 'due' GROUP BY loan_id HAVING min(op_date) <= DATE '2024-12-31'),
x AS (SELECT DISTINCT loan_id, n, CASE WHEN op_kind = 'due' THEN op_date + n + 1 ELSE op_date END AS day
      FROM o, (VALUES (30), (90)) t(n)),
s AS (SELECT x.loan_id, n, day, sum(amount) FILTER (WHERE op_kind = 'due' AND op_date + n < day) AS due,
        coalesce(sum(amount) FILTER (WHERE op_kind = 'payment' AND op_date <= day), 0) AS paid
      FROM x JOIN o USING (loan_id) WHERE day <= DATE '2024-12-31' GROUP BY ALL),
f AS (SELECT loan_id, n, min(day) AS late_on FROM s WHERE due > paid GROUP BY ALL),
m AS (SELECT d::DATE AS month FROM range(DATE '2020-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) t(d))
SELECT product, vintage, datediff('month', vintage, month)::INT AS age, count(DISTINCT l.loan_id) AS loans,
  count(*) FILTER (WHERE n = 30 AND late_on < month + INTERVAL 1 MONTH) AS late30,
  count(*) FILTER (WHERE n = 90 AND late_on < month + INTERVAL 1 MONTH) AS late90,
  late30 / loans AS share30, late90 / loans AS share90
FROM l JOIN m ON month >= vintage LEFT JOIN f USING (loan_id) GROUP BY ALL
"""
