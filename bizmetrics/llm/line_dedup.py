"""Removal of passages of whole lines that occur earlier in the corpus.

A passage is a run of lines with MIN_WORDS words or more. Two windows stand for each
line: the shortest passage that starts there and the shortest that ends there. Every
line of a longer passage lies in a window that the passage holds as a whole, so a
repeated passage is found to its first and last line, whatever surrounds it. A window
whose lines all agree with an earlier window is a later copy; overlapping copies make
up one repeated run, which is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .expressions import WHITE, has_word, let, unused_name, words_of
from .tables import written

MIN_WORDS = 50


def _windows(docs: DataFrame) -> DataFrame:
    """A row for each line with a word: where it starts and ends, in words, and hashes of its two windows."""
    lines = (docs.select("doc_id", "row_key", F.posexplode(F.split("text", "\n")).alias("line", "content"))
             .where(has_word(F.col("content")))
             .select("doc_id", "row_key", "line", F.xxhash64(F.regexp_replace("content", f"^{WHITE}+|{WHITE}+$", "")).alias("hash"),
                     F.size(words_of(F.col("content"))).cast("bigint").alias("n_words")))
    before = Window.partitionBy("row_key").orderBy("line").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lines = lines.withColumn("end", F.sum("n_words").over(before)).withColumn("place", F.col("end") - F.col("n_words"))
    ahead = Window.partitionBy("row_key").orderBy("place").rangeBetween(0, MIN_WORDS - 1)
    behind = Window.partitionBy("row_key").orderBy("end").rangeBetween(1 - MIN_WORDS, 0)
    # A window that ends here and is long enough without this line is no shortest passage from its
    # start. All others that end here are among those that start somewhere.
    return (lines.withColumn("ahead", F.when(F.sum("n_words").over(ahead) >= MIN_WORDS, F.xxhash64(F.collect_list("hash").over(ahead))))
            .withColumn("behind", F.when(F.sum("n_words").over(behind) - F.col("n_words") >= MIN_WORDS,
                                         F.xxhash64(F.collect_list("hash").over(behind))))
            .drop("hash", "n_words"))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(row_key, lines): the numbers of the lines of each text that belong to later copies."""
    rows = written(_windows(docs.dropDuplicates(["row_key"])), "line-windows")
    windows = (rows.select("doc_id", "row_key", "place", F.posexplode(F.array("ahead", "behind")).alias("side", "passage"))
               .where("passage is not null"))
    first = (windows.groupBy("passage").agg(F.min(F.struct("doc_id", "row_key", "place")).alias("first"), F.count("*").alias("n"))
             .where("n > 1").select("passage", "first"))
    later = (windows.join(first, "passage")
             .where((F.col("row_key") != F.col("first.row_key")) | (F.col("place") >= F.col("first.place") + MIN_WORDS))
             .select("row_key", "place", "side"))
    touched = rows.select("row_key", "line", "place", "end").join(later.select("row_key").distinct(), "row_key", "left_semi")
    started = Window.partitionBy("row_key").orderBy("place").rangeBetween(1 - MIN_WORDS, 0)
    ended = Window.partitionBy("row_key").orderBy("end").rangeBetween(0, MIN_WORDS - 1)
    return (touched.join(later, ["row_key", "place"], "left")
            .withColumn("from_start", F.max(F.col("side") == 0).over(started))
            .withColumn("to_end", F.max(F.col("side") == 1).over(ended))
            .where("from_start or to_end").groupBy("row_key").agg(F.array_sort(F.collect_set("line")).alias("lines")))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """docs (doc_id, text, ...) with later copies of passages deleted, and removed_lines.

    A passage's first occurrence stays: that of the smallest doc_id (null first), then
    the earliest place. removed_lines holds the deleted lines' numbers, from 0, and is
    empty where nothing was deleted. Lines match when they are equal up to white space
    at their ends; lines without a word always stay. Rows equal in doc_id and text are one
    document and get the same result. A null text stays null. An older column
    removed_lines is replaced.
    """
    return _cleaned(docs.drop("removed_lines"), "removed_lines")


def _cleaned(docs: DataFrame, removed: str) -> DataFrame:
    """docs without later copies of passages, and the removed lines in a column of the given name."""
    key = unused_name(docs, "row_key")
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    gone = repeated_lines(keyed.where("text is not null").select("doc_id", F.col(key).alias("row_key"), "text")).toDF(key, removed)
    joined = keyed.join(gone, key, "left").drop(key)
    kept = let(F.split("text", "\n"), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(removed)), lambda i: F.get(lines, i)), "\n"))
    return (joined.withColumn("text", F.when(F.col(removed).isNull(), F.col("text")).otherwise(kept))
            .withColumn(removed, F.coalesce(removed, F.array().cast("array<int>")))
            .select(*docs.columns, removed))


def deduplicated(docs: DataFrame) -> DataFrame:
    """docs with their columns, without later copies of passages.

    n_chars, where there is such a column, follows the text. Documents that lose their
    last word go; those that had none before stay.
    """
    removed = unused_name(docs, "removed_lines")
    cleaned = _cleaned(docs, removed).where((F.size(removed) == 0) | has_word(F.col("text"))).drop(removed)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned
