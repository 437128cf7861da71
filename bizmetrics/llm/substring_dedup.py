"""Removal of every byte covered by a 200-byte string that occurs more than once.

Sorting all suffixes of a corpus is out of reach, but only positions whose first
bytes recur matter. Buckets are refined as in bucket-pointer refinement: a bucket
identifier for 2n bytes comes from the identifiers for n bytes at a position and at
the offset n, level after level, until it covers 200 bytes; positions alone in
their bucket drop out on the way.

1. Of the 80-byte strings inside each 200-byte string, the one with the smallest
   identifier is its anchor. Equal strings have equal anchors, so only anchors
   are counted over the corpus: about one for 60 bytes.
2. Neighbouring starts with the same anchor form a run. A run whose whole text
   recurs is repeated from end to end.
3. Other runs with a recurring anchor lie at the edge of a match. Their texts meet
   in the anchor's bucket, where the 200-byte identifiers of their starts are
   sorted. Buckets with very many different texts are split by those identifiers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import may_contain, membership_bits, passing, written
from .textblocks import Block, as_signed, blocks, mix, salts

LENGTH = 200
ANCHOR = 80
WINDOW = LENGTH - ANCHOR + 1   # anchors to choose from in one string
WIDE = 20_000                  # different texts in a bucket from which it is split further
BLOCK_BYTES = 1 << 18

_PAIR = salts(3, 31)


def _pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    both = left * _PAIR[0]
    both ^= right
    both *= _PAIR[1]
    both ^= both >> np.uint64(32)
    return both


def _refined(ids: np.ndarray, offset: int) -> np.ndarray:
    """Identifiers of longer strings from those at each position and at a later offset."""
    return _pair(ids[:-offset], ids[offset:]) if len(ids) > offset else ids[:0]


def _identifiers(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Identifiers of the ANCHOR-byte and the LENGTH-byte strings that start at each position."""
    n = max(0, len(data) - 7)
    ids = mix(np.ndarray(n, dtype="<u8", buffer=np.ascontiguousarray(data), strides=(1,)).copy())
    for size in (8, 16, 32):
        ids = _refined(ids, size)
    return _refined(ids, ANCHOR - 64), _refined(_refined(ids, 64), LENGTH - 128)


def _first_smallest(ids: np.ndarray) -> np.ndarray:
    """For each position, how far on the first smallest of the next WINDOW identifiers lies."""
    least, shift, covered = ids, np.zeros(len(ids), dtype=np.uint8), 1
    while covered < WINDOW:
        step = min(covered, WINDOW - covered)
        later = least[step:] < least[:-step]
        shift = np.where(later, shift[step:] + np.uint8(step), shift[:-step])
        least = np.minimum(least[step:], least[:-step])
        covered += step
    return shift


def _runs(block: Block) -> tuple[np.ndarray, ...]:
    """Runs of starts with one anchor: document, first and last start, anchor's and whole text's identifier."""
    short, long = _identifiers(block.data)
    if not len(long):
        none = np.zeros(0, dtype=np.int64)
        return none, none, none, none.view(np.uint64), none.view(np.uint64)
    start = np.arange(len(long))
    anchor = start + _first_smallest(short)
    doc = np.repeat(np.arange(len(block.offsets) - 1), np.diff(block.offsets))[:len(long)]
    fits = start + LENGTH <= block.offsets[1:][doc]
    new = np.ones(len(long), dtype=bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1])
    first = np.flatnonzero(new & fits)
    edge = np.flatnonzero(np.append(new[1:] | ~fits[1:], True) & fits)
    text = _pair(long[first], long[edge]) + (edge - first).astype(np.uint64)
    base = block.offsets[doc[first]]
    return doc[first], first - base, edge - base, short[anchor[first]], mix(text)


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch["text"], BLOCK_BYTES):
            anchors, n = np.unique(_runs(block)[3], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(as_signed(anchors)), pa.array(n)], names=["anchor", "n"])


def _repeated_runs(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"], BLOCK_BYTES):
                doc, first, last, anchor, text = _runs(block)
                keep = may_contain(shared.value, anchor)
                yield pa.RecordBatch.from_arrays(
                    [batch["row_key"].take(pa.array(doc[keep] + block.first)), pa.array(first[keep]), pa.array(last[keep]),
                     pa.array(as_signed(anchor[keep])), pa.array(as_signed(text[keep]))],
                    names=["row_key", "first", "last", "anchor", "run_text"])

    return docs.mapInArrow(read, "row_key bigint, first bigint, last bigint, anchor bigint, run_text bigint")


def _window_ids(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start within its text and identifier of each LENGTH-byte string of the runs' texts."""
    rows, starts, ids = [], [], []
    for block in blocks(batch["piece"], BLOCK_BYTES):
        long = _identifiers(block.data)[1]
        count = np.diff(block.offsets) - LENGTH + 1
        row = np.repeat(np.arange(len(count)), count)
        start = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        rows.append(row + block.first)
        starts.append(start)
        ids.append(long[block.offsets[row] + start])
    return np.concatenate(rows), np.concatenate(starts), np.concatenate(ids)


def _sorted_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated starts of the runs that occur once; batches come in order of anchor, which may span them."""
    def emit(batch: pa.RecordBatch) -> pa.RecordBatch:
        row, start, ids = _window_ids(batch)
        _, which = np.unique(ids, return_inverse=True)
        copies = batch["copies"].to_numpy()[row]
        again = (np.bincount(which, weights=copies)[which] > 1) & (copies == 1)
        row, start = row[again], start[again]
        place = start + batch["first"].to_numpy()[row]
        new = np.ones(len(row), dtype=bool)
        new[1:] = (row[1:] != row[:-1]) | (start[1:] != start[:-1] + 1)
        end = np.append(new[1:], True)[:len(new)]
        return pa.RecordBatch.from_arrays(
            [batch["row_key"].take(pa.array(row[new])), pa.array(place[new]), pa.array(place[end])],
            names=["row_key", "first", "last"])

    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
        batch = table.to_batches()[0]
        anchors = batch["anchor"].to_numpy()
        cut = int(np.searchsorted(anchors, anchors[-1]))
        held = batch.slice(cut)
        if cut:
            yield emit(batch.slice(0, cut))
    if held is not None:
        yield emit(held)


def _single_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            row, start, ids = _window_ids(batch)
            yield pa.RecordBatch.from_arrays(
                [batch["row_key"].take(pa.array(row)), pa.array(start + batch["first"].to_numpy()[row]),
                 pa.array(as_signed(ids)), pa.array(batch["copies"].to_numpy()[row])],
                names=["row_key", "first", "window", "copies"])


def repeated_starts(docs: DataFrame) -> DataFrame:
    """(row_key, first, last): ranges of byte positions where a repeated LENGTH-byte string starts."""
    counts = docs.select("text").mapInArrow(_anchors, "anchor bigint, n bigint").groupBy("anchor").agg(F.sum("n").alias("n"))
    runs = written(_repeated_runs(docs, membership_bits(counts.where("n > 1"), "anchor")), "runs")
    # One of the runs stands for all with its text; all three values come from the same row.
    texts = written(runs.groupBy("anchor", "run_text").agg(
        F.count("*").alias("copies"), *[F.first(c).alias(c) for c in ("row_key", "first", "last")]), "run-texts")
    whole = (runs.join(texts.where("copies > 1").select("anchor", "run_text"), ["anchor", "run_text"])
             .select("row_key", "first", "last"))

    edges = (texts.groupBy("anchor").agg(F.count("*").alias("texts"), F.min("copies").alias("least"))
             .where("texts > 1 and least = 1").select("anchor", "texts"))
    chosen = written(texts.join(edges, "anchor"), "edge-runs")
    sources = passing(docs.select("row_key", "text"), "row_key", membership_bits(chosen, "row_key"))
    pieces = written(chosen.join(sources.dropDuplicates(["row_key"]), "row_key")
                     .select("row_key", "first", "anchor", "copies", "texts",
                             F.expr(f"cast(substring(cast(text as binary), cast(first + 1 as int), "
                                    f"cast(last - first + {LENGTH} as int)) as binary)").alias("piece")), "edge-texts")
    sorted_ = (pieces.where(f"texts <= {WIDE}").repartition("anchor").sortWithinPartitions("anchor")
               .mapInArrow(_sorted_buckets, "row_key bigint, first bigint, last bigint"))
    single = pieces.where(f"texts > {WIDE}").mapInArrow(
        _single_windows, "row_key bigint, first bigint, window bigint, copies bigint")
    again = single.groupBy("window").agg(F.sum("copies").alias("n")).where("n > 1").select("window")
    split = single.where("copies = 1").join(again, "window").select("row_key", "first", F.col("first").alias("last"))
    return whole.unionByName(sorted_).unionByName(split)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, firsts, lasts in zip(batch["text"].cast(pa.binary()), batch["firsts"], batch["lasts"]):
            data = np.frombuffer(text.as_py(), dtype=np.uint8)
            edge = np.zeros(len(data) + 1, dtype=np.int64)
            np.add.at(edge, firsts.values.to_numpy(), 1)
            np.add.at(edge, lasts.values.to_numpy() + LENGTH, -1)
            gone = np.cumsum(edge[:-1]) > 0
            spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
            out.append((int(gone.sum()), spans, data[~gone].tobytes()))
        removed, spans, kept = zip(*out) if out else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch["row_key"], pa.array(removed, type=pa.int64()), pa.array(spans, type=pa.int64()), pa.array(kept, type=pa.binary()),
             pa.array([hashlib.sha256(k).hexdigest() for k in kept], type=pa.string())],
            names=["row_key", "n_removed", "n_spans", "kept", "kept_sha256"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """Each document of docs (doc_id, text, ...) without its repeated strings.

    Returns doc_id, n_bytes, n_removed, n_spans (runs of removed bytes), kept (the bytes
    left, null where nothing was removed) and kept_sha256. All copies of a repeated
    string go, the first included, and strings are judged on the texts as given. A
    null text counts as empty; texts under 200 bytes stay whole. A repeated row is a
    repeated text. kept may begin or end within a character.
    """
    docs = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .withColumn("row_key", F.xxhash64("doc_id", "text")))
    places = written(repeated_starts(docs), "repeated").groupBy("row_key").agg(
        F.sort_array(F.collect_list(F.struct("first", "last"))).alias("places"))
    places = written(places.select("row_key", F.col("places.first").alias("firsts"), F.col("places.last").alias("lasts")), "places")
    sources = passing(docs.select("row_key", "text"), "row_key", membership_bits(places, "row_key"))
    changed = places.join(sources.dropDuplicates(["row_key"]), "row_key").mapInArrow(
        _cut, "row_key bigint, n_removed bigint, n_spans bigint, kept binary, kept_sha256 string")
    return (docs.select("doc_id", "row_key", F.octet_length("text").cast("bigint").alias("n_bytes"),
                        F.sha2("text", 256).alias("whole"))
            .join(changed, "row_key", "left")
            .select("doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
                    F.coalesce("n_spans", F.lit(0)).alias("n_spans"), "kept",
                    F.coalesce("kept_sha256", "whole").alias("kept_sha256")))
