"""Receipt pipeline: current lines, validation, drop parsing, batch loads and the sales mart."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bizmetrics.operators.etl import merge_increment
from bizmetrics.plans import receipts as P
from bizmetrics.sources import receipt_drops as D
from conftest import assert_same


@pytest.mark.parametrize("job, sql", [
    (P.receipt_lines_current, P.RECEIPT_LINES_CURRENT_SQL),
    (P.receipt_line_validation, P.RECEIPT_LINE_VALIDATION_SQL),
    (P.sales_mart_daily, P.SALES_MART_DAILY_SQL),
    (P.receipt_batch_load, P.RECEIPT_BATCH_LOAD_SQL),
])
def test_matches_duckdb_sql(spark, duck, sf01, job, sql):
    assert_same(job(spark, sf01), duck, sql)


def test_quarantine_keys(spark, duck, sf01):
    got = P.receipt_quarantine(spark, sf01)
    assert got.where(F.col("reason").isNull() | (F.col("reason") == "")).count() == 0
    assert_same(got.drop("reason"), duck, P.RECEIPT_QUARANTINE_KEYS_SQL)


def test_batch_load_rerun_changes_nothing(spark, sf01, tmp_path):
    from bizmetrics.sources.receipts import read_current_lines
    from bizmetrics.sources.tables import read_table
    current = read_current_lines(spark, sf01)
    drops = read_table(spark, sf01, "receipt_drops")
    first = P.load_drops(current, drops, str(tmp_path / "t"), str(tmp_path / "q"))
    rows1 = sorted(map(tuple, first.collect()))
    second = P.load_drops(current, drops, str(tmp_path / "t"), str(tmp_path / "q"))
    assert sorted(map(tuple, second.collect())) == rows1
    q = P.UpsertTable(spark, str(tmp_path / "q"), ["file_name", "line_no", "arrived_at"]).read()
    assert q.count() == q.dropDuplicates(["file_name", "line_no", "arrived_at"]).count()


def test_drop_line_rules(spark):
    # Made-up drop lines for the test, one per rule.
    at = dt.datetime(2025, 1, 3)
    lines = [
        (1, "receipt_id,line_no,product_id,store_id,customer_id,sold_at,qty,amount,cost,is_return"),
        (2, "\ufeff10,1,100,7,,2025-01-02 08:05:21,0.5,197.34,138.13,FALSE\r"),
        (3, ""),
        (4, "10,2,100,7,5,2025-01-02 08:05:21,1,197,34,138.13,false"),
        (5, "10,3,100,7,5,02.01.2025 08:05,1,197.34,138.13,false"),
        (6, "10,4,100,7,5,2025-01-02 08:05:21,-1,197.34,138.13,false"),
        (7, ",5,100,7,5,2025-01-02 08:05:21,1,197.34,138.13,false"),
        (8, "10,6,100,7,5,2025-01-02 08:05:21,one,197.34,,true"),
        (9, "10,7,100,7,5,2025-01-02 08:05:21,2,0,,True   "),
    ]
    df = spark.createDataFrame([("f.csv", n, s, at) for n, s in lines], D.DROP_LINE_SCHEMA)
    parsed = {r["line_no"]: r for r in D.parse_drop_lines(df).collect()}
    assert set(parsed) == {2, 4, 5, 6, 7, 8, 9}
    assert parsed[2]["reason"] is None and parsed[2]["qty"] == Decimal("0.5") and parsed[2]["is_return"] is False
    assert parsed[9]["reason"] is None and parsed[9]["amount"] == 0 and parsed[9]["is_return"] is True
    assert parsed[4]["reason"] == "bad field_count"
    assert parsed[5]["reason"] == "bad sold_at"
    assert parsed[6]["reason"] == "bad qty" and parsed[8]["reason"] == "bad qty"
    assert parsed[7]["reason"] == "bad receipt_id"


def test_merge_is_idempotent(spark):
    cur = spark.createDataFrame([("k1", 2, "cur"), ("k2", 1, "cur")], "k string, v int, src string")
    batch = spark.createDataFrame([("k1", 1, "b"), ("k2", 2, "b"), ("k3", 1, "b")], "k string, v int, src string")
    once = merge_increment(cur, batch, ["k"], ["v"])
    assert sorted(map(tuple, once.collect())) == [("k1", 2, "cur"), ("k2", 2, "b"), ("k3", 1, "b")]
    twice = merge_increment(once, batch, ["k"], ["v"])
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_read_drop_files_round_trip(spark, tmp_path):
    # Made-up drop file for the test: header, a BOM-free good line, a CR-terminated line and a bad date.
    text = ("receipt_id,line_no,product_id,store_id,customer_id,sold_at,qty,amount,cost,is_return\n"
            "7,1,100,3,,2025-01-02 08:05:21,1,10.50,7.00,false\n"
            "7,2,101,3,9,2025-01-02 08:05:21,2,21.00,,TRUE\r\n"
            "7,3,102,3,9,02.01.2025 08:05,1,5.00,3.00,false\n")
    path = tmp_path / "drop.csv"
    path.write_text(text, encoding="utf-8")
    lines = D.read_drop_files(spark, str(path))
    assert [r["line_no"] for r in lines.orderBy("line_no").collect()] == [1, 2, 3, 4]
    parsed = {r["line_no"]: r for r in D.parse_drop_lines(lines).collect()}
    assert parsed[2]["reason"] is None and parsed[3]["reason"] is None and parsed[3]["is_return"] is True
    assert parsed[4]["reason"] == "bad sold_at"
    assert all(r["file_name"] == "drop.csv" for r in lines.collect())


def test_rebuilding_a_day_replaces_only_that_day(spark, tmp_path):
    from bizmetrics.sources.sinks import write_partitioned
    target = str(tmp_path / "mart")
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    first = spark.createDataFrame([(d1, 1, 10), (d1, 2, 20), (d2, 1, 30)], "day date, store_id int, v int")
    write_partitioned(first, target, ["day"], ["store_id"])
    rebuilt = spark.createDataFrame([(d2, 1, 99)], "day date, store_id int, v int")
    write_partitioned(rebuilt, target, ["day"], ["store_id"])
    rows = sorted((r["day"], r["store_id"], r["v"]) for r in spark.read.parquet(target).collect())
    assert rows == [(d1, 1, 10), (d1, 2, 20), (d2, 1, 99)]
