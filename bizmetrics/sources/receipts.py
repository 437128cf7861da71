"""Receipt lines: current versions of loaded lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bizmetrics.operators.dedup import latest_per_key
from bizmetrics.sources.tables import read_table

LINE_KEY = ("receipt_id", "line_no")


def current_lines(lines: DataFrame) -> DataFrame:
    """Per (receipt_id, line_no) the version with the latest ``loaded_at``.

    Exact repeats share key and ``loaded_at``, so they collapse to one row; a later
    corrected version replaces the earlier one.
    """
    return latest_per_key(lines, LINE_KEY, "loaded_at")


def read_current_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_lines(read_table(spark, data_dir, "receipt_lines"))
