"""Loads of landed files and of drop lines do costly steps once."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizmetrics.plans.receipts import load_drops
from bizmetrics.sources import payment_log as L
from bizmetrics.sources.receipt_drops import DROP_LINE_SCHEMA
from bizmetrics.sources.upserts import UpsertTable
from bizmetrics.streaming import payments
from bizmetrics.streaming.landing import process_landed_lines
from bizmetrics.streaming.payments import ViolationStream
from bizmetrics.streaming.receipts import LINE_SCHEMA, ReceiptStream, store_day_kpis

LISTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def test_many_folders_are_listed_by_few_tasks(spark, tmp_path):
    for i in range(3):
        folder = tmp_path / "landing" / f"copy={i}-{b'a'.hex()}"
        folder.mkdir(parents=True)
        (folder / "part.txt").write_text("x\ny\n")
    seen, before = [], spark.conf.get(LISTING)

    def process(batch, _):
        seen.append((batch.count(), int(batch.sparkSession.conf.get(LISTING))))

    process_landed_lines(spark, str(tmp_path / "landing"), process, str(tmp_path / "checkpoint"))
    assert seen == [(6, 4 * spark.sparkContext.defaultParallelism)]
    assert spark.conf.get(LISTING) == before


def test_a_batch_of_payments_is_parsed_once(spark, tmp_path, monkeypatch):
    # The log lines are made up for this test.
    good = "2024-01-01 10:00:00.000000 INFO payment id=1 user=7 amount=5.00 currency=RUB merchant=m_0001 method=card status=success"
    batch = spark.createDataFrame([("h/a.log", 1, good), ("h/a.log", 2, "2024-01-01 10:00:00.000000 INFO payment id=x")],
                                  "file_name string, line_no int, line string")
    calls, parse = [], L.parse_payment_lines
    monkeypatch.setattr(L, "parse_payment_lines", lambda log: calls.append(1) or parse(log))
    stream = ViolationStream(spark, str(tmp_path))
    stream.process(batch, 0)
    assert len(calls) == 1
    assert [r.payment_id for r in stream.payments.read().collect()] == [1]
    assert [r.line_no for r in stream.quarantined().collect()] == [2]


def test_daily_totals_follow_all_stores_and_lines_without_a_time(spark, tmp_path):
    start = dt.datetime(2024, 1, 1, 10)
    lines = [(i, 1, i % 20, start + dt.timedelta(days=i // 20), Decimal(1), False, start) for i in range(800)] + [(800, 1, 3, None, Decimal(1), False, start)]
    names = ["receipt_id", "line_no", "store_id", "sold_at", "amount", "is_return", "loaded_at"]
    current = spark.createDataFrame(lines, T.StructType([LINE_SCHEMA[n] for n in names]))
    stream = ReceiptStream(spark, str(tmp_path))
    stream.initialize(current.select("*", *[F.lit(None).cast(LINE_SCHEMA[n].dataType).alias(n) for n in ("product_id", "customer_id", "qty", "cost")]))
    batch = [("a.csv", 2 + i, f"{900 + i},1,5,{i},,2024-01-02 10:00:00,1,2.50,,false", start + dt.timedelta(days=9)) for i in range(20)]
    batch.append(("a.csv", 30, "800,1,5,3,,2024-01-02 10:00:00,1,1.00,,false", start + dt.timedelta(days=9)))  # its stored line has no time
    stream.process(spark.createDataFrame(batch, DROP_LINE_SCHEMA), 0)
    assert {tuple(r) for r in stream.store_day_totals().collect()} == {tuple(r) for r in store_day_kpis(stream.lines.read()).collect()}


def test_a_batch_of_payments_reads_earlier_payments_once(spark, tmp_path, monkeypatch):
    def log(*logged):
        # The log lines are made up for this test.
        lines = [f"2024-01-01 10:{minute}:00.000000 INFO payment id={i} user={payer} amount=100001.00 currency=RUB merchant=m_0001 "
                 "method=card status=success" for i, payer, minute in logged]
        return spark.createDataFrame([("h/a.log", i, line) for i, line in enumerate(lines, 1)], "file_name string, line_no int, line string")

    stream = ViolationStream(spark, str(tmp_path))
    stream.process(log((1, 5, 30), (2, 5, 31), (3, 6, 32), (4, 7, 33), (4, 7, 33)), 0)
    reads, kept, stored, rules = [], [], UpsertTable._stored, payments.rule_breaches
    monkeypatch.setattr(UpsertTable, "_stored", lambda table, schema, places: reads.extend((table, load) for load in places) or stored(table, schema, places))
    monkeypatch.setattr(payments, "rule_breaches", lambda theirs: kept.append(theirs.storageLevel.useDisk) or rules(theirs))
    stream.process(log((1, 8, 40), (3, 9, 20), (4, 7, 33)), 1)  # 1 moves to another payer, 3 is older than the stored one, 4 is a copy
    assert reads.count((stream.payments, 0)) == 1 and kept == [True]
    assert {(r.payer_id, r.first_breach_ts.minute, r.breaches) for r in stream.result().collect()} == {(5, 31, 1), (6, 32, 1), (7, 33, 1), (8, 40, 1)}
    assert {(r.payment_id, r.payer_id) for r in stream.by_payer.read().where("not moved").collect()} == {(1, 8), (2, 5), (3, 6), (4, 7)}


def test_drop_lines_are_parsed_once(spark, tmp_path):
    at = dt.datetime(2024, 1, 2)
    lines = ["header", "1,1,5,7,,2024-01-01 10:00:00,1,2.50,,false", "not a line"]
    drops = spark.createDataFrame([("a.csv", i + 1, line, at) for i, line in enumerate(lines)], DROP_LINE_SCHEMA)
    read = spark.sparkContext.accumulator(0)

    def count(line):
        read.add(1)
        return line

    counted = drops.withColumn("line", F.udf(count, "string").asNondeterministic()("line"))
    loaded = load_drops(spark.createDataFrame([], LINE_SCHEMA), counted, str(tmp_path / "lines"), str(tmp_path / "bad"))
    assert [r.receipt_id for r in loaded.collect()] == [1]
    assert read.value == len(lines)


def test_a_batch_of_receipts_reads_older_lines_once(spark, tmp_path, monkeypatch):
    day = dt.datetime(2024, 1, 1, 10)
    columns = T.StructType(LINE_SCHEMA.fields[:-1])  # all but the line's place in its file
    line = {"store_id": 7, "product_id": 5, "sold_at": day, "qty": Decimal(1), "is_return": False, "loaded_at": dt.datetime(2024, 1, 3)}
    current = [{"receipt_id": 1, "line_no": 1, "amount": Decimal(2)}, {"receipt_id": 1, "line_no": 2, "amount": Decimal(3)},
               {"receipt_id": None, "line_no": 1, "amount": Decimal(4)}, {"receipt_id": 9, "line_no": 1, "amount": None}]
    stream = ReceiptStream(spark, str(tmp_path))
    stream.initialize(spark.createDataFrame([tuple((line | c).get(f) for f in columns.names) for c in current], columns))
    reads, stored = [], UpsertTable._stored
    monkeypatch.setattr(UpsertTable, "_stored", lambda table, schema, places: reads.extend((table, load) for load in places) or stored(table, schema, places))
    late, early = dt.datetime(2024, 1, 4), dt.datetime(2024, 1, 2)
    lines = [("a.csv", 2, "1,1,5,7,,2024-01-02 10:00:00,1,2.50,,false", late),  # moves to another day
             ("a.csv", 3, "1,2,5,7,,2024-01-01 10:00:00,1,9.00,,false", early),  # older than the stored line
             ("a.csv", 4, "2,1,5,8,,2024-01-02 10:00:00,1,1.00,,true", late), ("a.csv", 4, "2,1,5,8,,2024-01-02 10:00:00,1,1.00,,true", late)]
    batch = spark.createDataFrame(lines, DROP_LINE_SCHEMA)
    stream.process(batch, 0)
    assert reads.count((stream.lines, 0)) == 1
    for _ in range(2):  # a batch that is given again changes nothing
        totals = {(r.store_id, r.day.day): (r.lines, r.revenue, r.returns, r.receipts) for r in stream.store_day_totals().collect()}
        assert totals == {(7, 1): (3, 7, 0, 2), (7, 2): (1, Decimal("2.5"), 0, 1), (8, 2): (1, 0, 1, 1)}
        assert sorted(map(tuple, store_day_kpis(stream.lines.read()).collect())) == sorted(map(tuple, stream.store_day_totals().collect()))
        stream.process(batch, 0)
