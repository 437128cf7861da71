"""Market-basket analysis: co-occurring pairs, association rules and frequent itemsets.

A basket is the set of distinct items of one transaction. Everything starts from
the distinct (basket, item) rows, reduced map-side before any shuffle. Pairs are
produced by an equi-join of that table with itself on the basket key, so the
work per basket is the number of pairs it really holds and adaptive execution
can split a very large basket across tasks.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def basket_items(df: DataFrame, basket: str, item: str) -> DataFrame:
    """Distinct (basket, item) rows, renamed to ``basket`` and ``item``."""
    return (df.select(F.col(basket).alias("basket"), F.col(item).alias("item"))
            .where(F.col("item").isNotNull()).dropDuplicates(["basket", "item"]))


def pair_counts(items: DataFrame, min_count: int = 1) -> DataFrame:
    """Baskets holding each unordered pair: columns item_a < item_b, baskets."""
    a = items.select("basket", F.col("item").alias("item_a"))
    b = items.select("basket", F.col("item").alias("item_b"))
    pairs = (a.join(b, "basket").where(F.col("item_a") < F.col("item_b"))
             .groupBy("item_a", "item_b").agg(F.count("*").alias("baskets")))
    return pairs.where(F.col("baskets") >= min_count) if min_count > 1 else pairs


def item_counts(items: DataFrame) -> DataFrame:
    return items.groupBy("item").agg(F.count("*").alias("n"))


def basket_total(items: DataFrame) -> DataFrame:
    """One row, one column ``n_baskets``: the number of non-empty baskets."""
    return items.agg(F.countDistinct("basket").alias("n_baskets"))


def pair_lift(items: DataFrame, min_count: int = 1) -> DataFrame:
    """Unordered pairs with their basket count and lift N*n(ab)/(n(a)*n(b))."""
    pairs = pair_counts(items, min_count)
    n = item_counts(items)
    out = (pairs.join(n.select(F.col("item").alias("item_a"), F.col("n").alias("n_a")), "item_a")
           .join(n.select(F.col("item").alias("item_b"), F.col("n").alias("n_b")), "item_b")
           .crossJoin(F.broadcast(basket_total(items))))
    lift = F.col("n_baskets").cast("double") * F.col("baskets") / (F.col("n_a").cast("double") * F.col("n_b"))
    return out.withColumn("lift", lift)


def association_rules(items: DataFrame, min_count: int = 2, top_k: int = 10) -> DataFrame:
    """Rules a -> b over pairs seen in at least ``min_count`` baskets, best ``top_k`` per a.

    support = n(ab)/N, confidence = n(ab)/n(a), lift = N*n(ab)/(n(a)*n(b)). Per
    antecedent the rules are ranked by lift, then n(ab) descending, then consequent.
    """
    pairs = pair_lift(items, min_count)
    both = pairs.select(
        F.col("item_a").alias("antecedent"), F.col("item_b").alias("consequent"), "baskets",
        F.col("n_a").alias("n_ante"), "n_baskets", "lift").unionByName(pairs.select(
        F.col("item_b").alias("antecedent"), F.col("item_a").alias("consequent"), "baskets",
        F.col("n_b").alias("n_ante"), "n_baskets", "lift"))
    w = Window.partitionBy("antecedent").orderBy(F.col("lift").desc(), F.col("baskets").desc(),
                                                 F.col("consequent").asc())
    ranked = both.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top_k)
    return ranked.select(
        "antecedent", "consequent", F.col("baskets").alias("pair_receipts"),
        (F.col("baskets") / F.col("n_baskets").cast("double")).alias("support"),
        (F.col("baskets") / F.col("n_ante").cast("double")).alias("confidence"),
        "lift", F.col("rank").cast("int").alias("rank"))


def rules_within(items: DataFrame, group: str, min_count: int = 2) -> DataFrame:
    """Association rules a -> b inside each ``group`` (a store, say), over pairs in ``min_count`` baskets or more.

    ``items`` holds distinct (group, basket, item) rows. All such rules are returned, in both
    directions; support, confidence and lift count the group's own baskets only.
    """
    a, b = (items.select(group, "basket", F.col("item").alias(name)) for name in ("_a", "_b"))
    pairs = (a.join(b, [group, "basket"]).where("_a < _b").groupBy(group, "_a", "_b").agg(F.count("*").alias("_ab"))
             .where(F.col("_ab") >= min_count))
    holding = items.groupBy(group, "item").agg(F.count("*").alias("n"))
    baskets = items.select(group, "basket").distinct().groupBy(group).agg(F.count("*").cast("double").alias("_all"))
    counted = (pairs.join(holding.toDF(group, "_a", "_n_a"), [group, "_a"])
               .join(holding.toDF(group, "_b", "_n_b"), [group, "_b"]).join(baskets, group))

    def rule(antecedent: str, consequent: str) -> Column:
        return F.struct(F.col(antecedent).alias("antecedent"), F.col(consequent).alias("consequent"),
                        F.col(f"_n{antecedent}").alias("n"))

    lift = F.col("_all") * F.col("_ab") / (F.col("_n_a").cast("double") * F.col("_n_b"))
    return (counted.withColumn("_rule", F.explode(F.array(rule("_a", "_b"), rule("_b", "_a"))))
            .select(group, "_rule.antecedent", "_rule.consequent", F.col("_ab").alias("pair_baskets"),
                    (F.col("_ab") / F.col("_all")).alias("support"),
                    (F.col("_ab") / F.col("_rule.n").cast("double")).alias("confidence"), lift.alias("lift")))


def frequent_itemsets(items: DataFrame, min_support_per_mille: int = 1) -> DataFrame:
    """Every item set held by at least ``min_support_per_mille``/1000 of the baskets, found by FP-growth.

    FP-growth takes its threshold as a share in floating point. Half a basket below the
    exact minimum count is safe from rounding and admits no further set.
    """
    n_baskets = items.select("basket").distinct().count()
    least = max(1, -(-min_support_per_mille * n_baskets // 1000))
    baskets = items.groupBy("basket").agg(F.collect_set("item").alias("items"))
    found = FPGrowth(minSupport=(least - 0.5) / max(1, n_baskets)).fit(baskets).freqItemsets
    return found.select(
        F.array_sort("items").alias("items"), F.size("items").cast("int").alias("size"), F.col("freq").alias("receipts"),
        (F.col("freq") / F.lit(float(max(1, n_baskets)))).alias("support"))
