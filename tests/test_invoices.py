"""Invoice jobs against equivalent DuckDB SQL and the worked example."""

import datetime as dt
from decimal import Decimal

import pytest

from bizmetrics.plans import invoices as P
from bizmetrics.sources import invoices as I
from conftest import assert_same


@pytest.mark.parametrize("job, sql", [
    (P.invoice_lines_import, P.INVOICE_LINES_IMPORT_SQL),
    (P.invoice_reconciliation, P.INVOICE_RECONCILIATION_SQL),
    (P.invoice_goods_received, P.INVOICE_GOODS_RECEIVED_SQL),
])
def test_matches_duckdb_sql(spark, duck, sf01, job, sql):
    assert_same(job(spark, sf01), duck, sql)


def test_worked_example(spark):
    # A made-up export for the test, with a no-break space in one number and padding in the name.
    text = ("Накладная № 17 от 05.01.2024;Аптека № 7;ООО \"Склад; Север\"\r\nКод;Товар;Количество;Сумма\r\n"
            "42;  Бинт   стерильный ;2,5;1 234,50\r\n\r\nИтого;;2,5;1 234,50")
    docs = spark.createDataFrame([(1, "a.txt", dt.datetime(2024, 1, 6), text)],
                                 "doc_id long, file_name string, exported_at timestamp, text string")
    (row,) = I.goods_lines(docs).collect()
    assert (row["invoice_no"], row["invoice_date"], row["store_id"], row["supplier"]) == (
        "17", dt.date(2024, 1, 5), 7, "ООО \"Склад; Север\"")
    assert (row["product_code"], row["name"], row["qty"], row["amount"]) == (42, "Бинт стерильный", Decimal("2.5"),
                                                                            Decimal("1234.5"))
    (tot,) = I.stated_totals(docs).collect()
    assert tot["stated_amount"] == Decimal("1234.5")
