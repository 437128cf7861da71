"""Reduce versioned or repeated rows to one current row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], version: str | Sequence[str | Column],
                   tiebreak: Sequence[str] = ()) -> DataFrame:
    """Keep, per key, the row with the greatest ``version`` (then greatest ``tiebreak``).

    One shuffle by key and a sort inside each partition (``row_number`` over the key).
    The window lets Catalyst prune columns the caller never reads, which an
    aggregate of the whole row as a struct would not. Rows equal in key, version
    and tiebreak must be identical copies, so which one survives does not matter.
    """
    versions = [version] if isinstance(version, (str, Column)) else list(version)
    order = [(F.col(v) if isinstance(v, str) else v).desc() for v in versions]
    order += [F.col(c).desc() for c in tiebreak]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def one_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key where rows sharing a key are known to be identical copies.

    A hash aggregate with map-side reduction: copies collapse before the shuffle.
    """
    return df.dropDuplicates(list(keys))
