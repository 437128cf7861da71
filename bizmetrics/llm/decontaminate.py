"""Benchmark passages inside training documents, found with spaced seeds.

A seed is a hash over some of the words in a 12-word window; the fixed masks say
which. A word that was replaced at a position that a mask ignores does not change
the seed, so a passage is still found after edits. Seeds that a document shares
with a benchmark item are confirmed by laying both texts over each other: a
passage counts when, along one alignment, at least MIN_EQUAL words agree and
they make up four fifths of the stretch or more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .expressions import let, unused_name
from .tables import may_contain, membership_bits, written
from .textblocks import Words, as_signed, blocks, list_column, mix, salts, split_words

SPAN = 12
MASKS = ("111010011011", "110110101101", "101101110110")
MIN_EQUAL = 12

_OFFSETS = [[i for i, kept in enumerate(mask) if kept == "1"] for mask in MASKS]
_PLACE = salts(SPAN, 21)


def _seeds(words: Words) -> tuple[np.ndarray, list[np.ndarray]]:
    """The window's document for each window of SPAN words, and its seed under each mask."""
    n = max(0, len(words.key) - SPAN + 1)
    whole = words.doc[:n] == words.doc[SPAN - 1:] if n else np.zeros(0, dtype=bool)
    seeds = []
    for number, offsets in enumerate(_OFFSETS):
        total = np.full(n, number, dtype=np.uint64)
        for i in offsets:
            total += words.key[i:i + n] * _PLACE[i]
        seeds.append(mix(total)[whole])
    return words.doc[:n][whole], seeds


def _rows(batch: pa.RecordBatch, id_name: str, wanted: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    for block in blocks(batch["text"]):
        words = split_words(block)
        doc, seeds = _seeds(words)
        if wanted is not None:
            hits = [may_contain(wanted, seed) for seed in seeds]
        else:
            hits = [np.ones(len(seed), dtype=bool) for seed in seeds]
        owner = np.concatenate([doc[hit] for hit in hits])
        order = np.argsort(owner, kind="stable")
        found = np.concatenate([seed[hit] for seed, hit in zip(seeds, hits)])[order]
        rows, first = np.unique(owner[order], return_index=True)
        ends = np.searchsorted(words.doc, rows, side="right")
        starts = np.searchsorted(words.doc, rows)
        texts = [words.key[a:b] for a, b in zip(starts, ends)] or [np.zeros(0, dtype=np.uint64)]
        yield pa.RecordBatch.from_arrays(
            [batch[c].take(pa.array(rows + block.first)) for c in (id_name, "text_key")]
            + [list_column(as_signed(np.concatenate(texts)), np.concatenate(([0], np.cumsum(ends - starts)))),
               list_column(as_signed(found), np.append(first, len(found)))],
            names=[id_name, "text_key", "words", "seeds"])


def _with_seeds(df: DataFrame, id_name: str, wanted: np.ndarray | None = None) -> DataFrame:
    """Rows that have a (wanted) seed, with the hashes of all their words."""
    shared = df.sparkSession.sparkContext.broadcast(wanted)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _rows(batch, id_name, shared.value)

    # By way of capitals, so that ß and SS both become ss. Spark drops upper() directly inside lower().
    return (df.select(id_name, let(F.upper("text"), F.lower).alias("text"), F.xxhash64("text").alias("text_key"))
            .mapInArrow(read, f"{id_name} {dict(df.dtypes)[id_name]}, text_key bigint, words array<bigint>, seeds array<bigint>"))


def _overlaps(doc: np.ndarray, item: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(first word in doc, words, equal words) of each stretch where the two texts agree."""
    order = np.argsort(doc, kind="stable")
    lo, hi = np.searchsorted(doc[order], item), np.searchsorted(doc[order], item, side="right")
    places = np.concatenate([order[a:b] - j for j, (a, b) in enumerate(zip(lo, hi))])
    shifts, equal = np.unique(places, return_counts=True)
    for shift in shifts[equal >= MIN_EQUAL]:
        a, b = max(0, -shift), min(len(item), len(doc) - shift)
        same = doc[a + shift:b + shift] == item[a:b]
        total = np.concatenate(([0], np.cumsum(np.where(same, 1, -4))))
        end = int(np.argmax(total - np.minimum.accumulate(total)))
        start = int(np.argmin(total[:end + 1]))
        count = int(same[start:end].sum())
        if count >= MIN_EQUAL:
            yield int(a + shift + start), end - start, count


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row, found = [], []
        for i in range(batch.num_rows):
            for overlap in _overlaps(batch["words"][i].values.to_numpy(), batch["item_words"][i].values.to_numpy()):
                row.append(i)
                found.append(overlap)
        columns = np.array(found, dtype=np.int64).reshape(-1, 3).T
        yield pa.RecordBatch.from_arrays(
            [batch[c].take(pa.array(row, type=pa.int64())) for c in ("doc_id", "text_key", "item_id")]
            + [pa.array(c) for c in columns],
            names=["doc_id", "text_key", "item_id", "first_word", "n_words", "n_equal"])


def benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Passages of benchmark (item_id, text) found in docs (doc_id, text, ...).

    One row per document, item and place: doc_id, text_key (a hash of the text), item_id,
    first_word and n_words of the stretch in the document, n_equal of them equal.
    Capitals match small letters, in all alphabets. Items of fewer than 12 words are too short to tell from
    chance and match nothing, as do null and empty texts. Rows that repeat are
    reported once. Only documents that share a seed travel beyond the first scan.
    """
    items = written(_with_seeds(benchmark, "item_id").dropDuplicates(["item_id", "text_key"]), "benchmark-seeds")
    seeds = items.select("item_id", F.explode("seeds").alias("seed")).distinct()
    marked = written(_with_seeds(docs, "doc_id", membership_bits(seeds, "seed"))
                     .withColumn("seeds", F.array_distinct("seeds")).dropDuplicates(["doc_id", "text_key"]), "seeded")
    pairs = (marked.select("text_key", F.explode("seeds").alias("seed")).join(seeds, "seed")
             .select("text_key", "item_id").distinct())
    return (pairs.join(marked.select("doc_id", "text_key", "words"), "text_key")
            .join(items.select("item_id", F.col("words").alias("item_words")), "item_id")
            .mapInArrow(_confirm, f"doc_id bigint, text_key bigint, item_id {dict(benchmark.dtypes)['item_id']}, "
                                  "first_word bigint, n_words bigint, n_equal bigint"))


def decontaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """docs without the documents that hold a benchmark passage; columns and other rows stay as they are."""
    key = unused_name(docs, "text_key")
    found = benchmark_passages(docs, benchmark).select(F.col("text_key").alias(key)).distinct()
    return docs.join(found, F.xxhash64("text") == F.col(key), "left_anti")
