"""Packing of tokenised documents into training sequences of bounded length, in order.

Where to cut is chosen by dynamic programming over the ends of documents and
sentences, and a few places inside long sentences: the cost of a cut list is the
padding of its sequences plus a penalty for each document or sentence interrupted. The best start for a sequence that ends at a
given place is the smallest of (cost so far + position) in a sliding window, which
a monotone queue keeps at hand, so the work is linear in the number of places.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from .tokens import encode, load, sentence_ends

LENGTH = 2048
END = 1                  # the id that closes a document
SENTENCE_PENALTY = 4     # tokens of padding that an uninterrupted document is worth
INSIDE_PENALTY = 16      # the same for an uninterrupted sentence
STRIDE = 32              # tokens between the places where a long sentence may be cut
CHUNK = 1 << 20          # tokens that are laid out together


def best_cuts(places: np.ndarray, penalties: np.ndarray, length: int = LENGTH) -> list[int]:
    """The places at which sequences end, at least total cost; the last place is always one.

    places are ascending, at most length apart, and the first lies at most length from 0.
    """
    where, extra = [0, *places.tolist()], [0, *penalties.tolist()]
    keys, back, queue = [0], [0], deque()
    for j in range(1, len(where)):
        key = keys[j - 1]
        while queue and keys[queue[-1]] >= key:
            queue.pop()
        queue.append(j - 1)
        place = where[j]
        while where[queue[0]] < place - length:
            queue.popleft()
        best = queue[0]
        # cost(j) + place(j), where cost(j) = cost(best) + padding + penalty
        keys.append(keys[best] + length + extra[j])
        back.append(best)
    cuts, j = [], len(where) - 1
    while j:
        cuts.append(where[j])
        j = back[j]
    return cuts[::-1]


def _places(ids: np.ndarray, doc_ends: np.ndarray, ends_sentence: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where a sequence may end, and the penalty there."""
    inside = np.flatnonzero(ends_sentence[ids]) + 1
    places = np.union1d(inside, doc_ends)
    gaps = np.diff(places, prepend=0)
    count = (gaps - 1) // min(STRIDE, length)
    step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + 1
    within = np.repeat(places - gaps, count) + step * min(STRIDE, length)
    all_places = np.union1d(places, within)
    penalties = np.full(len(all_places), SENTENCE_PENALTY)
    penalties[np.searchsorted(all_places, within)] = INSIDE_PENALTY
    penalties[np.searchsorted(all_places, doc_ends)] = 0
    return all_places, penalties


class _Layout:
    """Pieces of documents that wait for their place: ids, document, start in it, tokens of it."""

    def __init__(self, path: str, length: int, with_ids: bool):
        self.path, self.length, self.with_ids = path, length, with_ids
        self.waiting: list[tuple[np.ndarray, object, int, int]] = []
        self.tokens = 0
        self.sequence = TaskContext.get().partitionId() << 40

    def add(self, doc_id: object, ids: np.ndarray) -> None:
        self.waiting.append((ids, doc_id, 0, len(ids)))
        self.tokens += len(ids)

    def flush(self, last: bool) -> pa.RecordBatch:
        """Lay out what waits; unless it is the last of the partition, the final sequence goes on waiting."""
        ids = np.concatenate([w[0] for w in self.waiting])
        ends = np.cumsum([len(w[0]) for w in self.waiting])
        cuts = best_cuts(*_places(ids, ends, sentence_ends(self.path), self.length), self.length)
        if not last:
            cuts.pop()
        done = cuts[-1] if cuts else 0
        edges = np.union1d(np.concatenate(([0], cuts)), ends[ends < done]).astype(np.int64)
        begin, length = edges[:-1], np.diff(edges)
        doc = np.searchsorted(ends, begin, side="right")
        sequence = np.searchsorted(cuts, begin, side="right")
        first = np.concatenate(([0], ends))[doc]
        before = np.array([w[2] for w in self.waiting])
        columns = [pa.array([self.waiting[d][1] for d in doc], type=pa.int64()), pa.array(begin - first + before[doc]), pa.array(length),
                   pa.array([zlib.crc32(ids[a:a + n]) for a, n in zip(begin, length)], type=pa.int64()),
                   pa.array(np.array([w[3] for w in self.waiting])[doc]), pa.array(sequence + self.sequence),
                   pa.array(begin - np.concatenate(([0], cuts)).astype(np.int64)[sequence])]
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
        if self.with_ids:
            columns.append(pa.ListArray.from_arrays(pa.array(edges if len(edges) else [0], type=pa.int32()), pa.array(ids[:done].astype(np.int32))))
            names.append("ids")
        self.sequence += len(cuts)
        rest, at = [], 0
        for part, doc_id, start, total in self.waiting:
            if at + len(part) > done:
                cut = max(0, done - at)
                rest.append((part[cut:], doc_id, start + cut, total))
            at += len(part)
        self.waiting, self.tokens = rest, len(ids) - done
        return pa.RecordBatch.from_arrays(columns, names=names)


def packed(docs: DataFrame, tokenizer: str, length: int = LENGTH, with_ids: bool = True) -> DataFrame:
    """Pieces of docs (doc_id, text, ...), each with its place in a sequence of at most length tokens.

    Returns doc_id, start (tokens of the document before the piece), length, ids_crc32 (of the
    ids as little-endian 32-bit numbers), doc_tokens, sequence_id, offset (place in the
    sequence) and, if asked for, ids. A document is its text's ids and then END; a null
    or empty text is END alone. Order within an input partition is kept, and
    only the last sequence of a partition may be far from full. Rows that repeat are
    packed as often as they occur. tokenizer is the path of a byte-level BPE file.
    """
    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        layout, bpe = _Layout(tokenizer, length, with_ids), load(tokenizer)
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                layout.add(doc_id, np.append(encode(bpe, text.as_py() or ""), np.uint32(END)))
                if layout.tokens >= CHUNK:
                    yield layout.flush(last=False)
        if layout.tokens:
            yield layout.flush(last=True)

    schema = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
              "sequence_id bigint, offset bigint" + ", ids array<int>" * with_ids)
    return docs.select("doc_id", "text").mapInArrow(lay_out, schema)
