"""Jobs over a few hand-made rows whose answers can be read off."""

import datetime as dt
from decimal import Decimal
from bizmetrics.plans import credit, portal
from bizmetrics.sources.payment_log import parse_payment_lines
from bizmetrics.sources.tables import SCHEMAS
from bizmetrics.streaming.events import DailyActiveStream
from bizmetrics.streaming.payments import ViolationStream


def save(spark, folder, name, rows):
    """Write rows (dicts; missing columns are null) as one of the raw tables."""
    fields = SCHEMAS[name].fieldNames()
    spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")


def payment(number, payer, second=0, merchant="m_0001", amount="10.00"):
    # A made-up gateway log line.
    return (f"2024-03-01 10:00:{second:02d}.000000 INFO payment id={number} user={payer} amount={amount} currency=RUB "
            f"merchant={merchant} method=card status=success")


def log(spark, lines):
    return spark.createDataFrame([("h/2024-03-01.log", i + 1, line, "h") for i, line in enumerate(lines)],
                                 "file_name string, line_no bigint, line string, host string")


def test_ids_that_do_not_fit_are_invalid_and_long_merchant_codes_are_not(spark):
    rows = parse_payment_lines(log(spark, [payment(1, 2), payment("9" * 20, 2), payment(3, 2, merchant="m_12345"),
                                           payment(4, 2, merchant="m_123")])).orderBy("line_no").collect()
    assert [r.valid for r in rows] == [True, False, True, False]


def test_a_loan_not_yet_due_is_current(spark, tmp_path):
    save(spark, tmp_path, "loan_operations", [
        {"op_id": 1, "loan_id": 1, "product": "cash", "op_kind": "due", "installment_no": 1, "op_date": dt.date(2025, 1, 10), "amount": Decimal(5)},
        {"op_id": 2, "loan_id": 2, "product": "cash", "op_kind": "due", "installment_no": 1, "op_date": dt.date(2024, 12, 1), "amount": Decimal(7)}])
    got = {r.bucket: (r.loans, r.overdue_amount) for r in credit.overdue_aging(spark, str(tmp_path)).collect()}
    assert got == {"current": (1, 0), "1-30": (1, 7)}


def test_a_new_campaign_has_no_rates_yet(spark, tmp_path):
    save(spark, tmp_path, "learners", [{"user_id": 1, "registered_at": dt.datetime(2024, 12, 30), "campaign": "new"},
                                       {"user_id": 2, "registered_at": dt.datetime(2024, 12, 1), "campaign": "old"}])
    save(spark, tmp_path, "portal_events", [{"event_id": 1, "user_id": 2, "ts": dt.datetime(2024, 12, 8, 9)}])
    got = {r.campaign: tuple(r)[1:] for r in portal.campaign_retention_day7(spark, str(tmp_path)).collect()}
    assert got == {"new": (0, 0, 0, None, None), "old": (1, 0, 1, 0.0, 1.0)}


def test_alerts_without_payments_or_breaches_are_empty(spark, tmp_path):
    stream = ViolationStream(spark, str(tmp_path))
    stream.process(log(spark, ["2024-03-01 10:00:00.000000 DEBUG heartbeat"]), 0)
    stream.process(log(spark, [payment(1, 5)]), 1)
    assert stream.result().count() == 0


def test_a_payment_logged_again_for_another_payer_clears_the_first(spark, tmp_path):
    stream = ViolationStream(spark, str(tmp_path))
    stream.process(log(spark, [payment(1, 5, amount="99999999.00")]), 0)
    assert {r.payer_id for r in stream.result().select("payer_id").collect()} == {5}
    stream.process(log(spark, [payment(1, 6, second=30, amount="99999999.00")]), 1)
    assert {r.payer_id for r in stream.result().select("payer_id").collect()} == {6}


def test_anonymous_events_alone_give_no_days(spark, tmp_path):
    names = SCHEMAS["portal_events"].fieldNames()
    event = {"event_id": 1, "ts": dt.datetime(2024, 3, 1, 9)}
    events = spark.createDataFrame([tuple(event.get(n) for n in names)], SCHEMAS["portal_events"])
    stream = DailyActiveStream(spark, str(tmp_path))
    stream.process(events, 0)
    assert stream.result().count() == 0
