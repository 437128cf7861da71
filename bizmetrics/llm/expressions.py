"""Column helpers for text measures."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Word separators: space and the control characters from tab to carriage return.
WHITE = r"[ \x09-\x0D]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value), with value computed once for each row however often body uses it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The words of a text: runs of characters that are no separators."""
    return F.array_remove(F.split(text, WHITE + "+"), "")


def has_word(text: Column) -> Column:
    return text.rlike(r"[^ \x09-\x0D]")


def unused_name(df: DataFrame, name: str) -> str:
    """name, with as many underscores in front as it takes to clash with no column of df."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def running_totals(values: Column, block: int = 1000) -> Column:
    """For each element of a bigint array, the sum up to and including it.

    Sums run inside blocks first and are then shifted by the blocks before, so the
    time stays nearly in proportion to the length of the array.
    """
    def appended(done: Column, value: Column) -> Column:
        return F.concat(done, F.array(F.coalesce(F.get(done, F.size(done) - 1), F.lit(0)) + value))

    def totals(part: Column) -> Column:
        return F.aggregate(part, F.array().cast("array<bigint>"), appended)

    def shifted(parts: Column) -> Column:
        sums = totals(F.transform(parts, lambda part: F.get(part, F.size(part) - 1)))
        return let(sums, lambda sums: F.flatten(F.transform(
            parts, lambda part, i: F.transform(part, lambda value: value + F.coalesce(F.get(sums, i - 1), F.lit(0))))))

    def cut(whole: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(whole), F.lit(1)), F.lit(block))
        return F.transform(starts, lambda start: totals(F.slice(whole, start, block)))

    return let(values, lambda whole: let(cut(whole), shifted))
