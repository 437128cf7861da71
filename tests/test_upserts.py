"""Tables updated by key: small loads, repeats, merging of loads, older versions."""

import os

import pytest

from bizmetrics.sources.upserts import UpsertTable

SCHEMA = "k bigint, v int, note string"


def files(root):
    return {os.path.join(folder, name): os.path.getmtime(os.path.join(folder, name))
            for folder, _, names in os.walk(root) for name in names if name.endswith(".parquet")}


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture
def table(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path / "t"), ["k"], ["v"], n_buckets=8, max_loads=2)
    table.upsert(spark.createDataFrame([(i, 1, "first") for i in range(100)], SCHEMA))
    return table


def test_small_load_leaves_all_other_files_alone(spark, table):
    before = files(table.root)
    table.upsert(spark.createDataFrame([(5, 2, "new"), (5, 1, "older in the same load"), (200, 1, "added")], SCHEMA))
    after = files(table.root)
    assert before.items() <= after.items() and len(after) - len(before) <= 2
    want = [(i, 1, "first") for i in range(100) if i != 5] + [(5, 2, "new"), (200, 1, "added")]
    assert rows(table.read()) == sorted(want)
    assert rows(table.read(0)) == [(i, 1, "first") for i in range(100)]


def test_ties_go_to_the_later_load_and_older_rows_lose(spark, table):
    table.upsert(spark.createDataFrame([(1, 1, "tie"), (2, 0, "old"), (3, None, "no version")], SCHEMA))
    assert rows(table.read().where("k < 4")) == [(0, 1, "first"), (1, 1, "tie"), (2, 1, "first"), (3, 1, "first")]


def test_repeated_version_changes_nothing(spark, table):
    batch = spark.createDataFrame([(1, 5, "x")], SCHEMA)
    assert table.upsert(batch, 7) == table.upsert(batch, 7) == 7
    before = files(table.root)
    table.upsert(spark.createDataFrame([(1, 9, "y")], SCHEMA), 7)
    assert files(table.root) == before and (1, 5, "x") in rows(table.read())


def test_full_buckets_are_merged_and_only_those(spark, table):
    for v in range(2, 8):
        table.upsert(spark.createDataFrame([(1, v, "again")], SCHEMA))
    loads = table._manifest(None)["loads"]
    assert max(map(len, loads.values())) <= 2
    assert sum(own == [0] for own in loads.values()) == len(loads) - 1
    assert rows(table.read().where("k = 1")) == [(1, 7, "again")] and table.read().count() == 100
    assert rows(table.loaded_since(5)) == [(1, 7, "again")]


def test_reading_by_key_opens_the_buckets_of_the_keys(spark, table):
    part = table.read(holding=spark.createDataFrame([(3,)], "k int"))
    assert 0 < part.count() < 50 and part.where("k = 3").count() == 1


def test_empty_loads(spark, tmp_path, table):
    none = spark.createDataFrame([], SCHEMA)
    table.upsert(none)
    assert table.read().count() == 100 and table.loaded_since(0).count() == 0
    empty = UpsertTable(spark, str(tmp_path / "e"), ["k"])
    assert not empty.exists() and empty.read_before(3) is None
    empty.upsert(none)
    assert rows(empty.read()) == [] and empty.read().columns == ["k", "v", "note"]


def test_reading_by_key_leaves_out_other_keys_of_the_bucket(spark, table):
    table.upsert(spark.createDataFrame([(3, 2, "new"), (4, 2, "new")], SCHEMA))
    wanted = spark.createDataFrame([(3,), (5,), (3,), (None,)], "k int")
    assert rows(table.read(holding=wanted)) == [(3, 2, "new"), (5, 1, "first")]
    assert rows(table.read_before(1, wanted)) == [(3, 1, "first"), (5, 1, "first")]


def test_change_of_a_load_marks_rows_before_and_after(spark, table):
    table.upsert(spark.createDataFrame([(3, 2, "new"), (4, 0, "old"), (5, 1, "tie"), (200, 1, "added"), (None, 1, "no key")], SCHEMA), 1)
    table.upsert(spark.createDataFrame([(3, 9, "later")], SCHEMA), 2)
    assert {tuple(r) for r in table.read_change(1).collect()} == {
        (3, 1, "first", True, False), (3, 2, "new", False, True), (4, 1, "first", True, True), (4, 0, "old", False, False),
        (5, 1, "first", True, False), (5, 1, "tie", False, True), (200, 1, "added", False, True)}
    assert table.read_change(0).where("is_current and not was_current").count() == 100
    table.upsert(spark.createDataFrame([], SCHEMA), 3)
    assert table.read_change(3).count() == 0
