"""Marketplace, pharmacy and portal sales, the forecast comparison and the mart refresh: SQL and worked examples."""

import datetime as dt
from decimal import Decimal

import pytest

from bizmetrics.operators.economics import growth_scenarios
from bizmetrics.plans import credit, customers, marketplace, payments, portal_sales, receipts, stores
from bizmetrics.sources.tables import SCHEMAS
from conftest import assert_same

UTC = dt.timezone.utc


def save(spark, folder, name, rows):
    """Write rows (dicts; missing columns are null) as one of the raw tables."""
    fields = SCHEMAS[name].fieldNames()
    spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], SCHEMAS[name]).write.mode("overwrite").parquet(
        f"{folder}/{name}.parquet")


@pytest.mark.parametrize("job, sql", [
    (marketplace.marketplace_seller_monthly, marketplace.MARKETPLACE_SELLER_MONTHLY_SQL),
    (credit.loan_vintages, credit.LOAN_VINTAGES_SQL),
    (payments.failed_payment_recovery, payments.FAILED_PAYMENT_RECOVERY_SQL),
    (marketplace.seller_concentration, marketplace.SELLER_CONCENTRATION_SQL),
    (customers.customer_segments, customers.CUSTOMER_SEGMENTS_SQL),
    (stores.sales_restatement_monthly, stores.SALES_RESTATEMENT_MONTHLY_SQL),
    (stores.unit_economics_scenarios, stores.UNIT_ECONOMICS_SCENARIOS_SQL),
    (stores.pharmacy_stock_movement, stores.PHARMACY_STOCK_MOVEMENT_SQL),
    (portal_sales.course_sales_monthly, portal_sales.COURSE_SALES_MONTHLY_SQL),
    (portal_sales.learner_purchase_funnel, portal_sales.LEARNER_PURCHASE_FUNNEL_SQL),
    (payments.payment_forecast_comparison, payments.PAYMENT_FORECAST_COMPARISON_SQL),
    (receipts.sales_mart_refresh, receipts.SALES_MART_REFRESH_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_duckdb_sql(spark, duck, sf01, job, sql):
    assert_same(job(spark, sf01), duck, sql)


def test_seller_month_with_a_return_a_repeat_and_a_lost_order(spark, tmp_path):
    line = {"l_orderkey": 1, "l_suppkey": 7, "l_quantity": 2.0, "l_extendedprice": 100.0, "l_discount": 0.1}
    save(spark, tmp_path, "lineitem", [line, line, line | {"l_extendedprice": 10.0, "l_discount": None, "l_returnflag": "R"},
                                       line | {"l_orderkey": 2}])
    save(spark, tmp_path, "orders", [{"o_orderkey": 1, "o_custkey": 5, "o_orderdate": dt.datetime(2024, 3, 9)}])
    save(spark, tmp_path, "supplier", [{"s_suppkey": 7, "s_name": "seller", "s_nationkey": 1}])
    save(spark, tmp_path, "nation", [])
    got = {r.month: r for r in marketplace.marketplace_seller_monthly(spark, str(tmp_path)).collect()}
    march, lost = got[dt.date(2024, 3, 1)], got[None]
    assert (march.sales, march.returns, march.net_sales, march.units, march.orders, march.buyers) == (100.0, 10.0, 90.0, 4.0, 1, 1)
    assert (march.return_rate, march.share, march.seller_name, march.country) == (0.1, 1.0, "seller", None)
    assert (lost.sales, lost.orders, lost.buyers) == (90.0, 1, 0)


def test_growth_scenarios_by_hand(spark):
    row = (1, 100, Decimal(50), Decimal(200), 20, Decimal(1000), Decimal(600))
    df = spark.createDataFrame([row, (2, 0, Decimal(0), Decimal(10), 0, Decimal(0), Decimal(0))],
                               "store int, visitors long, advertising decimal(28,4), overheads decimal(28,4), orders long, "
                               "revenue decimal(28,4), cost decimal(28,4)")
    got = {(r.store, r.scenario): r for r in growth_scenarios(df).collect()}
    # 1000 - 600 - 50 - 200 = 150; each lever then adds a tenth of what it moves.
    assert {s: int(r.gain) for (store, s), r in got.items() if store == 1} == {
        "base": 0, "visitors": 35, "conversion": 40, "order_value": 100, "order_cost": 60, "advertising": 5}
    base = got[1, "base"]
    assert (base.profit, base.conversion, base.order_value, base.order_cost, base.visitor_cost, base.visitor_profit) == (
        150, 0.2, 50.0, 30.0, 0.5, 3.5)
    assert tuple(got[2, "visitors"])[2:] == (None, None, None, None, None, Decimal(-10), Decimal(0))


def test_steps_out_of_order_do_not_count(spark, tmp_path):
    at = lambda hour: dt.datetime(2024, 3, 1, hour, tzinfo=UTC)
    save(spark, tmp_path, "learners", [{"user_id": 1, "registered_at": at(8), "campaign": " AD "},
                                       {"user_id": 2, "registered_at": at(8), "campaign": "ad"}])
    save(spark, tmp_path, "portal_events", [
        {"event_id": 1, "user_id": 1, "ts": at(8), "action": "lesson_view"}, {"event_id": 2, "user_id": 1, "ts": at(9), "action": "task_attempt"},
        {"event_id": 3, "user_id": 2, "ts": at(10), "action": "lesson_view"}, {"event_id": 4, "user_id": 2, "ts": at(9), "action": "task_attempt"},
        {"event_id": 5, "user_id": 2, "ts": at(11), "action": "payment_page"}])
    save(spark, tmp_path, "portal_api_pages", [])
    rows = portal_sales.learner_purchase_funnel(spark, str(tmp_path)).orderBy("step").collect()
    assert [(r.campaign, r.learners, r.share_of_previous) for r in rows] == [
        ("ad", 2, None), ("ad", 2, 1.0), ("ad", 1, 0.5), ("ad", 0, 0.0), ("ad", 0, None)]


@pytest.mark.parametrize("stopped", [False, True])
def test_refresh_moves_a_corrected_line_and_leaves_other_days_alone(spark, tmp_path, stopped):
    line = {"store_id": 1, "product_id": 5, "qty": Decimal(1), "amount": Decimal(10), "is_return": False, "loaded_at": dt.datetime(2024, 2, 1)}
    save(spark, tmp_path, "receipt_lines", [line | {"receipt_id": 1, "line_no": 1, "sold_at": dt.datetime(2024, 1, 1, 9)},
                                            line | {"receipt_id": 2, "line_no": 1, "sold_at": dt.datetime(2024, 1, 2, 9)}])
    # A made-up drop that moves receipt 1 to the third of January.
    save(spark, tmp_path, "receipt_drops", [
        {"file_name": "f", "line_no": 1, "line": "header", "arrived_at": dt.datetime(2025, 1, 2)},
        {"file_name": "f", "line_no": 2, "line": "1,1,5,1,,2024-01-03 09:00:00,2,30.00,,false", "arrived_at": dt.datetime(2025, 1, 2)}])
    for name in ("products", "pharmacies"):
        save(spark, tmp_path, name, [])
    data = str(tmp_path)
    roots = [f"{data}/state/{name}" for name in ("lines", "quarantine", "mart")]
    receipts.receipt_table(spark, roots[0]).upsert(receipts.as_loaded(receipts.read_current_lines(spark, data)))
    tables = [receipts.read_table(spark, data, name) for name in ("receipt_drops", "products", "pharmacies")]
    receipts.build_refreshable_mart(*tables[1:], roots[0], roots[2])

    def files():
        return {str(p): p.stat().st_mtime_ns for p in (tmp_path / "state" / "mart").glob("day=*/*.parquet")}

    start = files()
    if stopped:  # an earlier refresh loaded the lines and ended before it came to the mart
        receipts.load_drops(None, tables[0], *roots[:2])
    got = {r.day.day: (r.lines, r.net) for r in receipts.refresh_sales_mart(*tables, *roots).collect()}
    assert got == {2: (1, 10), 3: (1, 30)}
    assert spark.read.parquet(roots[2]).count() == 2  # the first day has no row left, whoever reads the files
    first = files()
    assert {p for p in start if "2024-01-02" in p} <= set(first)
    assert {r.day.day: (r.lines, r.net) for r in receipts.refresh_sales_mart(*tables, *roots).collect()} == got
    assert files() == first
