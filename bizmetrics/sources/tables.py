"""Explicit schemas of the raw tables and a typed Parquet reader.

Readers never infer: every table is read with the schema declared here, so a
changed upstream file fails loudly instead of silently changing types.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)
QTY = T.DecimalType(18, 3)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "products": _schema(
        ("product_id", T.LongType()), ("sku", T.StringType()), ("name", T.StringType()),
        ("category", T.StringType()), ("subcategory", T.StringType()), ("brand", T.StringType()),
        ("is_rx", T.BooleanType()), ("list_price", MONEY)),
    "pharmacies": _schema(
        ("store_id", T.LongType()), ("name", T.StringType()), ("city", T.StringType()),
        ("region", T.StringType()), ("format", T.StringType()), ("opened_on", T.DateType()),
        ("closed_on", T.DateType())),
    "receipt_lines": _schema(
        ("receipt_id", T.LongType()), ("line_no", T.IntegerType()), ("store_id", T.LongType()),
        ("product_id", T.LongType()), ("customer_id", T.LongType()), ("sold_at", T.TimestampType()),
        ("qty", QTY), ("amount", MONEY), ("cost", MONEY), ("is_return", T.BooleanType()),
        ("payment_type", T.StringType()), ("source_file", T.StringType()),
        ("loaded_at", T.TimestampType())),
    "receipt_drops": _schema(
        ("file_name", T.StringType()), ("line_no", T.IntegerType()), ("line", T.StringType()),
        ("arrived_at", T.TimestampType())),
    "invoice_exports": _schema(
        ("doc_id", T.LongType()), ("file_name", T.StringType()), ("exported_at", T.TimestampType()),
        ("text", T.StringType())),
    "learners": _schema(
        ("user_id", T.LongType()), ("registered_at", T.TimestampType()), ("campaign", T.StringType()),
        ("source", T.StringType()), ("client_id", T.LongType()), ("acquisition_cost", MONEY),
        ("city", T.StringType()), ("exported_at", T.TimestampType())),
    "portal_events": _schema(
        ("event_id", T.LongType()), ("user_id", T.LongType()), ("ts", T.TimestampType()),
        ("action", T.StringType()), ("course_id", T.LongType()), ("task_id", T.LongType()),
        ("passed", T.BooleanType()), ("duration_sec", T.IntegerType()), ("platform", T.StringType()),
        ("received_at", T.TimestampType())),
    "portal_api_pages": _schema(
        ("endpoint", T.StringType()), ("page_no", T.LongType()), ("fetched_at", T.TimestampType()),
        ("http_status", T.IntegerType()), ("body", T.StringType())),
    "payment_log": _schema(
        ("host", T.StringType()), ("file_name", T.StringType()), ("line_no", T.LongType()),
        ("line", T.StringType())),
    "loan_operations": _schema(
        ("op_id", T.LongType()), ("loan_id", T.LongType()), ("borrower_id", T.LongType()),
        ("product", T.StringType()), ("op_kind", T.StringType()), ("installment_no", T.IntegerType()),
        ("op_date", T.DateType()), ("amount", MONEY), ("loaded_at", T.TimestampType())),
    "app_traffic": _schema(
        ("subscriber_id", T.LongType()), ("day", T.DateType()), ("app_id", T.LongType()),
        ("app_name", T.StringType()), ("app_category", T.StringType()), ("option_code", T.StringType()),
        ("bytes_down", T.LongType()), ("bytes_up", T.LongType()),
        ("active_options", T.ArrayType(T.StringType(), True))),
    "deliveries": _schema(
        ("order_id", T.LongType()), ("status", T.StringType()), ("zone", T.StringType()),
        ("tier", T.StringType()), ("courier_id", T.LongType()), ("ordered_at", T.TimestampType()),
        ("promised_at", T.TimestampType()), ("picked_at", T.TimestampType()),
        ("delivered_at", T.TimestampType()), ("order_value", MONEY), ("distance_km", T.DoubleType()),
        ("updated_at", T.TimestampType())),
    "pharmacy_reports": _schema(
        ("report_id", T.LongType()), ("store_id", T.LongType()), ("month", T.DateType()),
        ("visitors", T.LongType()), ("advertising", MONEY), ("overheads", MONEY), ("sent_at", T.TimestampType())),
    "orders": _schema(
        ("o_orderkey", T.LongType()), ("o_custkey", T.LongType()), ("o_orderstatus", T.StringType()),
        ("o_totalprice", T.DoubleType()), ("o_orderdate", T.TimestampNTZType()), ("o_orderpriority", T.StringType())),
    "lineitem": _schema(
        ("l_orderkey", T.LongType()), ("l_partkey", T.LongType()), ("l_suppkey", T.LongType()),
        ("l_linenumber", T.IntegerType()), ("l_quantity", T.DoubleType()), ("l_extendedprice", T.DoubleType()),
        ("l_discount", T.DoubleType()), ("l_tax", T.DoubleType()), ("l_returnflag", T.StringType()),
        ("l_linestatus", T.StringType()), ("l_shipdate", T.TimestampNTZType())),
    "supplier": _schema(
        ("s_suppkey", T.LongType()), ("s_name", T.StringType()), ("s_nationkey", T.IntegerType()),
        ("s_acctbal", T.DoubleType())),
    "nation": _schema(("n_nationkey", T.IntegerType()), ("n_name", T.StringType()), ("n_regionkey", T.IntegerType())),
}


def table_path(data_dir: str, name: str) -> str:
    """Location of one table: ``<data_dir>/<name>.parquet`` (a file or a folder of parts)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
