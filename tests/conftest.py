"""Shared fixtures: one local Spark session and DuckDB views over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import time
from decimal import Decimal

import duckdb
import pytest

from bizmetrics.session import build_session

# Python turns collected timestamps into local wall-clock times; pin them to UTC.
os.environ["TZ"] = "UTC"
time.tzset()

TABLES = ["products", "pharmacies", "receipt_lines", "receipt_drops", "invoice_exports", "learners",
          "portal_events", "portal_api_pages", "payment_log", "loan_operations", "app_traffic", "deliveries",
          "pharmacy_reports", "orders", "lineitem", "supplier", "nation"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", 8, extra={"spark.ui.showConsoleProgress": "false"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def duck(sf01):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf01, t + '.parquet')}')")
    yield con
    con.close()


def _norm(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, Decimal):
        return ("n", float(round(v, 6)))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("n", float(f"{v:.9g}"))
    if isinstance(v, int):
        return ("n", float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("s", str(v))


def normalize_rows(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same(spark_df, duck_con, sql: str, float_tol: float = 1e-6):
    """Order-insensitive comparison of a Spark result with a DuckDB query."""
    got = normalize_rows([tuple(r) for r in spark_df.collect()])
    exp_cur = duck_con.execute(sql)
    exp_cols = [d[0] for d in exp_cur.description]
    exp = normalize_rows(exp_cur.fetchall())
    assert list(spark_df.columns) == exp_cols, (spark_df.columns, exp_cols)
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        for a, b in zip(g, e):
            if isinstance(a, tuple) and isinstance(b, tuple) and a[:1] == ("n",) and b[:1] == ("n",):
                assert math.isclose(a[1], b[1], rel_tol=float_tol, abs_tol=1e-9), (g, e)
            else:
                assert a == b, (g, e)
