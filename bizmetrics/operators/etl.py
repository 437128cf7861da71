"""Row validation, idempotent merges and the day-store-product sales mart."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizmetrics.functions.columns import SUM_MONEY, SUM_QTY, money_sum, qty_sum, return_only, sale_only
from bizmetrics.operators.dedup import latest_per_key


def validate_rows(df: DataFrame, rules: Mapping[str, Column], out: str = "failed") -> DataFrame:
    """Add ``out``: the sorted names of the rules a row fails.

    Each rule is a predicate that holds for a good row; a rule that evaluates to
    NULL fails.
    """
    flags = [F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)) for name, ok in rules.items()]
    return df.withColumn(out, F.array_sort(F.array_compact(F.array(*flags))))


def known_key_flag(df: DataFrame, ref: DataFrame, key: str, flag: str) -> DataFrame:
    """Left join a boolean ``flag`` that tells whether ``df[key]`` exists in ``ref[key]``.

    ``ref`` is reduced to distinct keys first, so the join never multiplies rows.
    """
    keys = ref.select(key).distinct().withColumn(flag, F.lit(True))
    return df.join(keys, key, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def merge_increment(current: DataFrame, batch: DataFrame, keys: Sequence[str], version: Sequence[str]) -> DataFrame:
    """Upsert ``batch`` into ``current``: the highest ``version`` per key wins, the batch on a tie.

    Merging the same batch twice gives the same table, because identical rows
    collapse to one.
    """
    cur = current.withColumn("_from_batch", F.lit(0))
    new = batch.withColumn("_from_batch", F.lit(1))
    both = cur.unionByName(new, allowMissingColumns=True)
    return latest_per_key(both, keys, list(version) + ["_from_batch"]).drop("_from_batch")


def sales_mart(lines: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Day, store and product totals with dimension labels; unknown keys are kept with NULL labels.

    Lines are summed to the mart grain before the dimension joins.
    """
    grain = lines.groupBy(F.to_date("sold_at").alias("day"), "store_id", "product_id").agg(
        F.count("*").alias("lines"),
        qty_sum(sale_only("qty")).alias("units"),
        money_sum(sale_only("amount")).alias("gross"),
        qty_sum(return_only("qty")).alias("return_units"),
        money_sum(return_only("amount")).alias("returns"))
    p = products.select("product_id", F.col("name").alias("product_name"), "category")
    s = stores.select("store_id", "city", "region")
    out = grain.join(p, "product_id", "left").join(s, "store_id", "left")
    return out.select(
        "day", "store_id", "product_id", "product_name", "category", "city", "region", "lines",
        F.col("units").cast(SUM_QTY).alias("units"), F.col("gross").cast(SUM_MONEY).alias("gross"),
        F.col("return_units").cast(SUM_QTY).alias("return_units"), F.col("returns").cast(SUM_MONEY).alias("returns"),
        (F.col("gross") - F.col("returns")).cast(SUM_MONEY).alias("net"))
