"""Basket jobs against equivalent DuckDB SQL, a brute-force itemset count and the worked example."""

from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from bizmetrics.operators import baskets as B
from bizmetrics.plans import baskets as P
from bizmetrics.sources.receipts import read_current_lines
from conftest import assert_same


@pytest.mark.parametrize("job, sql", [
    (P.basket_pairs, P.BASKET_PAIRS_SQL),
    (P.basket_rules, P.BASKET_RULES_SQL),
    (P.basket_category_pairs, P.BASKET_CATEGORY_PAIRS_SQL),
    (P.basket_rules_by_pharmacy, P.BASKET_RULES_BY_PHARMACY_SQL),
])
def test_matches_duckdb_sql(spark, duck, sf01, job, sql):
    assert_same(job(spark, sf01), duck, sql)


def test_worked_example(spark):
    rows = [(1, "a"), (1, "b"), (1, "b"), (2, "a"), (2, "b"), (2, "c"), (3, "a"), (3, "c"), (4, "d")]
    items = B.basket_items(spark.createDataFrame(rows, "r long, p string"), "r", "p")
    pairs = {(r["item_a"], r["item_b"]): r["baskets"] for r in B.pair_counts(items).collect()}
    assert pairs == {("a", "b"): 2, ("a", "c"): 2, ("b", "c"): 1}
    rules = {(r["antecedent"], r["consequent"]): r for r in B.association_rules(items, 1).collect()}
    ab = rules[("a", "b")]
    assert ab["support"] == pytest.approx(0.5)
    assert ab["confidence"] == pytest.approx(2 / 3)
    assert ab["lift"] == pytest.approx(4 / 3)


def test_frequent_itemsets_brute_force(spark, sf01):
    got = {tuple(r["items"]): r["receipts"] for r in P.frequent_itemsets(spark, sf01).collect()}
    sales = read_current_lines(spark, sf01).where(~F.col("is_return"))
    baskets = {}
    for r in sales.select("receipt_id", "product_id").collect():
        baskets.setdefault(r[0], set()).add(r[1])
    n = len(baskets)
    expected = {}
    size = 1
    while True:
        counts = Counter()
        for items in baskets.values():
            for combo in combinations(sorted(items), size):
                counts[combo] += 1
        level = {k: v for k, v in counts.items() if v * 1000 >= n}
        if not level:
            break
        expected.update(level)
        # Larger sets can only hold items of the sets just found.
        left = {item for items in level for item in items}
        baskets = {r: items & left for r, items in baskets.items() if len(items & left) > size}
        size += 1
    assert got == expected


def test_threshold_of_itemsets_is_exact(spark):
    # Three baskets in a thousand are the least that counts at 3 per mille; two are too few.
    rows = [(i, "a") for i in range(3)] + [(i, "b") for i in range(2)] + [(i, "c") for i in range(1000)]
    items = spark.createDataFrame(rows, "basket int, item string")
    got = {tuple(r["items"]): r["receipts"] for r in B.frequent_itemsets(items, 3).collect()}
    assert got == {("a",): 3, ("c",): 1000, ("a", "c"): 3}
    assert B.frequent_itemsets(items.limit(0)).count() == 0


def test_rules_stay_inside_their_store(spark):
    # Store 1: a and b together in two of three baskets. Store 2 sees them together once only.
    rows = [(1, 1, "a"), (1, 1, "b"), (1, 2, "a"), (1, 2, "b"), (1, 3, "a"), (2, 1, "a"), (2, 1, "b")]
    items = spark.createDataFrame(rows, "store int, basket int, item string")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in B.rules_within(items, "store").collect()}
    assert got == {(1, "a", "b"): (2, 2 / 3, 2 / 3, 1.0), (1, "b", "a"): (2, 2 / 3, 1.0, 1.0)}
