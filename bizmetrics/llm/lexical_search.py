"""The best documents for each of a set of query texts, by the terms that they share.

Documents are reduced to the terms that occur in a query. Each task arranges its documents
as a tree: their terms, the most frequent first, are the path, so documents with
the same frequent terms lie in one subtree. Every subtree knows the most often that each
term occurs in one of its documents, and its shortest document. That bounds the score of
all its documents, and a query leaves out subtrees that cannot reach its best ones so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from .tables import written
from .textblocks import NO_LETTER_OR_DIGIT, blocks, list_column, split_words

BLOCK_CHARS = 1 << 20  # of query texts looked for in one pass, which bounds what is broadcast
_CELLS = 1 << 24       # documents times query terms in one tree
_LEAF = 128


class Queries(NamedTuple):
    ids: list
    terms: list[np.ndarray]  # of each query, positions in keys
    keys: np.ndarray         # sorted hashes of all terms


def _term_keys(texts: Iterable[str]) -> Iterator[np.ndarray]:
    for text in texts:
        for block in blocks(pa.array([text])):
            yield np.unique(split_words(block, True, NO_LETTER_OR_DIGIT).key)


def _in_blocks(items: Iterable[Row]) -> Iterator[Queries]:
    """Queries in groups of about BLOCK_CHARS characters; rows come by id, and equal ids are one query."""
    def packed(found: dict) -> Queries:
        keys = np.unique(np.concatenate(list(found.values())))
        return Queries(list(found), [np.searchsorted(keys, own) for own in found.values()], keys)

    found, size = {}, 0
    for row in items:
        if size >= BLOCK_CHARS and row[0] not in found:
            yield packed(found)
            found, size = {}, 0
        for keys in _term_keys([row[1]]):
            found[row[0]] = np.union1d(found[row[0]], keys) if row[0] in found else keys
        size += len(row[1])
    if found:
        yield packed(found)


def _restricted(docs: DataFrame, keys: np.ndarray) -> DataFrame:
    """(doc_id, n, terms, tf): number of all terms, and the terms of queries with their occurrences."""
    shared = docs.sparkSession.sparkContext.broadcast(keys)

    def reduce(batches):
        keys = shared.value
        for batch in batches:
            for block in blocks(batch["text"]):
                n_docs = len(block.offsets) - 1
                words = split_words(block, True, NO_LETTER_OR_DIGIT)
                at = np.minimum(np.searchsorted(keys, words.key), len(keys) - 1)
                hit = keys[at] == words.key
                cells, tf = np.unique(words.doc[hit] * len(keys) + at[hit], return_counts=True)
                ends = np.searchsorted(cells, np.arange(n_docs + 1) * len(keys))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(block.first, n_docs), pa.array(np.bincount(words.doc, minlength=n_docs)),
                     list_column((cells % len(keys)).astype(np.int32), ends), list_column(tf, ends)], ["doc_id", "n", "terms", "tf"])

    schema = StructType([docs.schema["doc_id"], *StructType.fromDDL("n bigint, terms array<int>, tf array<bigint>")])
    return docs.select("doc_id", "text").mapInArrow(reduce, schema)


class Tree:
    """Documents in the order of their paths; every node is a range of them."""

    def __init__(self, tf: np.ndarray, length: np.ndarray, order: np.ndarray):
        """tf has a row for each document and a column for each term, the most frequent first; order ranks the ids."""
        place = np.packbits(tf > 0, axis=1)
        by_path = np.argsort(place.view(f"V{place.shape[1]}").ravel(), kind="stable")[::-1]
        self.rows, self.tf, self.length, self.order = by_path, tf[by_path], length[by_path], order[by_path]
        row, self._path = np.nonzero(self.tf)
        self._starts = np.searchsorted(row, np.arange(len(tf) + 1))
        self._grow(len(tf))
        self.most = np.zeros((len(self.ranges), tf.shape[1]), dtype=tf.dtype)
        self.shortest = np.zeros(len(self.ranges), dtype=np.int64)
        self.first = np.zeros(len(self.ranges), dtype=np.int64)
        for node in reversed(range(len(self.ranges))):
            kids, part = self.children[node], slice(*self.ranges[node])
            self.most[node] = self.most[kids].max(axis=0) if kids else self.tf[part].max(axis=0)
            self.shortest[node], self.first[node] = self.length[part].min(), self.order[part].min()

    def _grow(self, n_docs: int) -> None:
        """Set ranges and children of all nodes; a chain without branches is one node, small branches share one."""
        self.ranges, self.children = [(0, n_docs)], [[]]
        waiting = [(0, 0)]
        while waiting:
            node, depth = waiting.pop()
            lo, hi = self.ranges[node]
            while hi - lo > _LEAF:
                at = self._starts[lo:hi] + depth
                inside = at < self._starts[lo + 1:hi + 1]
                following = np.where(inside, self._path[np.minimum(at, len(self._path) - 1)], -1)
                cuts = np.flatnonzero(following[1:] != following[:-1]) + 1 + lo
                if len(cuts) or following[0] < 0:  # at the end of the path all documents have the same terms
                    break
                depth += 1
            else:
                continue
            start = lo
            for cut, after in pairwise([*cuts, hi]):
                if cut - start >= _LEAF or after - cut >= _LEAF:
                    self._add(node, start, cut, depth, waiting)
                    start = cut
            if start > lo:
                self._add(node, start, hi, depth, waiting)

    def _add(self, parent: int, lo: int, hi: int, depth: int, waiting: list) -> None:
        self.ranges.append((int(lo), int(hi)))
        self.children.append([])
        self.children[parent].append(len(self.ranges) - 1)
        waiting.append((len(self.ranges) - 1, depth))

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores of the k best documents for a query, leaving out any below floor."""
        rows, scores, order = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        waiting = [(0, math.inf)]
        while waiting:
            node, bound = waiting.pop()
            if bound < floor or (len(rows) == k and (bound, -self.first[node]) < (scores[-1], -order[-1])):
                continue
            kids = self.children[node]
            if kids:
                bounds = _scores(self.most[kids][:, terms], self.shortest[kids], weights)
                waiting += [(kids[i], int(bounds[i])) for i in np.argsort(bounds, kind="stable")]
                continue
            lo, hi = self.ranges[node]
            own = _scores(self.tf[lo:hi, terms], self.length[lo:hi], weights)
            good = np.flatnonzero(own >= max(floor, 1))
            rows, scores, order = np.append(rows, good + lo), np.append(scores, own[good]), np.append(order, self.order[good + lo])
            kept = np.lexsort((order, -scores))[:k]
            rows, scores, order = rows[kept], scores[kept], order[kept]
            if len(rows) == k:
                floor = max(floor, int(scores[-1]))
        return self.rows[rows], scores


def _scores(tf: np.ndarray, length: np.ndarray, weights: np.ndarray) -> np.ndarray:
    tf = tf.astype(np.int64)
    return (1_000_000_000 * tf // (1000 * tf + 8 * length[:, None])) @ weights


def _searched(vectors: DataFrame, queries: Queries, item_field: StructField, k: int) -> DataFrame:
    """(item_id, doc_id, score): for each query, the best documents of each task."""
    n_docs, n_terms = vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(queries.keys), dtype=np.int64)
    for term, df in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # no more than the queries have
        holding[term] = df
    column = np.empty(len(holding), dtype=np.int64)
    column[np.argsort(-holding, kind="stable")] = np.arange(len(holding))
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holding.tolist()], dtype=np.int64)
    shared = vectors.sparkSession.sparkContext.broadcast((queries.ids, [(column[own], weight[own]) for own in queries.terms], column))
    n_rows = max(512, _CELLS // len(holding))

    def search(batches):
        ids, sought, column = shared.value
        floors = [1] * len(ids)
        for batch in batches:
            for start in range(0, len(batch), n_rows):
                part = batch.slice(start, n_rows)
                sizes = part["terms"].value_lengths().to_numpy()
                tf = np.zeros((len(part), len(column)), dtype=np.uint32)
                tf[np.repeat(np.arange(len(part)), sizes), column[part["terms"].flatten().to_numpy()]] = part["tf"].flatten().to_numpy()
                length = np.array([10 + 90 * n * n_docs // n_terms for n in part["n"].to_pylist()], dtype=np.int64)
                order = np.empty(len(part), dtype=np.int64)
                order[pc.sort_indices(part["doc_id"]).to_numpy()] = np.arange(len(part))
                tree = Tree(tf, length, order)
                for i, (terms, weights) in enumerate(sought):
                    rows, scores = tree.best(terms, weights, k, floors[i])
                    if len(rows) == k:
                        floors[i] = max(floors[i], int(scores[-1]))
                    if len(rows):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([str(ids[i])] * len(rows)), part["doc_id"].take(pa.array(rows)), pa.array(scores)], ["item_id", "doc_id", "score"])

    schema = StructType([StructField("item_id", StringType()), vectors.schema["doc_id"], StructField("score", LongType())])
    return vectors.where("size(terms) > 0").mapInArrow(search, schema).withColumn("item_id", F.col("item_id").cast(item_field.dataType))


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the k documents that score highest for each item, from rank 1.

    Terms are runs of ASCII letters, digits and characters beyond ASCII, with A-Z as
    a-z. A rare term weighs more than a frequent one; each further occurrence adds
    less, and the less the longer the document. Equal scores go by doc_id, a null id
    last. Null and empty texts match nothing; items of one id count as one text; repeated
    documents are ranked side by side. Terms are compared by 64-bit hashes.
    """
    ordered = items.select("item_id", "text").where("text is not null and item_id is not null").orderBy("item_id")
    found = docs.sparkSession.createDataFrame([], StructType(
        [items.schema["item_id"], docs.schema["doc_id"], StructField("score", LongType())]))
    for queries in _in_blocks(ordered.toLocalIterator()):
        if len(queries.keys):
            vectors = written(_restricted(docs, queries.keys), "term-vectors")
            found = found.unionByName(_searched(vectors, queries, items.schema["item_id"], k))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
