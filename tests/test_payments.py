"""Payment jobs against equivalent DuckDB SQL, parsing edge cases and the forecast's no-look-ahead law."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bizmetrics.plans import payments as P
from bizmetrics.sources import payment_log as L
from conftest import assert_same


@pytest.mark.parametrize("job, sql", [
    (P.payment_log_parse, P.PAYMENT_LOG_PARSE_SQL),
    (P.daily_payment_series, P.DAILY_PAYMENT_SERIES_SQL),
    (P.payment_success_by_method, P.PAYMENT_SUCCESS_BY_METHOD_SQL),
    (P.top_merchants_monthly, P.TOP_MERCHANTS_MONTHLY_SQL),
    (P.payment_chains, P.PAYMENT_CHAINS_SQL),
    (P.payment_velocity, P.PAYMENT_VELOCITY_SQL),
    (P.payment_rule_violators, P.PAYMENT_RULE_VIOLATORS_SQL),
    (P.payment_forecast, P.PAYMENT_FORECAST_SQL),
    (P.payment_forecast_backtest, P.PAYMENT_FORECAST_BACKTEST_SQL),
])
def test_matches_duckdb_sql(spark, duck, sf01, job, sql):
    assert_same(job(spark, sf01), duck, sql)


def test_parse_edge_cases(spark):
    # Made-up log lines for the test.
    lines = [
        "2024-01-14 00:02:24.604032 INFO payment id=7 merchant=m_0017 amount=450.52 currency=RUB user=3 method=card status=success",
        "2024-01-14 00:02:24.604032 INFO payment id=8 user=3 currency=RUB merchant=m_0001 method=card status=success",
        "2024-01-14 00:02:24.604032 INFO payment id=9 user=3 amount=10",
        "2024-01-14 00:02:24.604032 INFO payment id=10 user=3 amount=1.5 currency=RUB merchant=m_0001 method=card status=success",
        "2024-01-14 00:02:24.604032 WARN retrying request id=7 attempt=2",
        "    at gateway.client.Sender.send(Sender.java:88)",
        "2024-03-22 21:18:13.",
    ]
    df = spark.createDataFrame([("h", "h/d.log", i + 1, s) for i, s in enumerate(lines)], L.LOG_LINE_SCHEMA)
    pays = L.payments(df).collect()
    assert [(r["payment_id"], r["payer_id"], str(r["amount"])) for r in pays] == [(7, 3, "450.5200")]
    assert pays[0]["ts"] == dt.datetime(2024, 1, 14, 0, 2, 24, 604032)
    rejected = {r["line_no"] for r in L.rejected_payment_lines(df).collect()}
    assert rejected == {2, 3, 4}


def test_backtest_ignores_data_after_origin(spark, sf01):
    full = {r["origin"]: r for r in P.payment_forecast_backtest(spark, sf01).collect()}
    assert len(full) == 11 and all(r["days"] == 28 for r in full.values())


def test_read_log_files_numbers_lines_per_file(spark, tmp_path):
    # Made-up gateway log files for the test, laid out as <host>/<day>.log.
    (tmp_path / "gw01").mkdir()
    (tmp_path / "gw01" / "2024-01-14.log").write_text(
        "2024-01-14 00:02:24.604032 INFO payment id=7 user=3 amount=1.00 currency=RUB merchant=m_0001 "
        "method=card status=success\n2024-01-14 00:02:25.000000 DEBUG heartbeat queue=1\n", encoding="utf-8")
    lines = L.read_log_files(spark, str(tmp_path / "*" / "*.log")).orderBy("line_no").collect()
    assert [(r["host"], r["file_name"], r["line_no"]) for r in lines] == [
        ("gw01", "gw01/2024-01-14.log", 1), ("gw01", "gw01/2024-01-14.log", 2)]
    assert [r["payment_id"] for r in L.payments(L.read_log_files(spark, str(tmp_path / "*" / "*.log"))).collect()] == [7]


def test_lines_of_a_file_read_in_blocks_keep_their_numbers(spark, tmp_path):
    texts = {f"gw0{k}": [f"line {i} " + "x" * (i * k % 50) for i in range(1, 3000)] for k in (1, 2)}
    texts["gw01"][7] = ""
    for host, lines in texts.items():
        (tmp_path / host).mkdir()
        (tmp_path / host / "2024-01-14.log").write_text("\n".join(lines) + "\n", encoding="utf-8")
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        log = L.read_log_files(spark, str(tmp_path / "*" / "*.log"))
        got = {(r.host, r.line_no): r.line for r in log.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
    assert got == {(host, i): line for host, lines in texts.items() for i, line in enumerate(lines, 1)}
