"""Near-duplicate documents: a join on MinHash coordinates, confirmed on whole shingle sets.

A document's shingles are its distinct five-word windows. Its signature holds,
for each of 32 hash functions, the smallest hash over the shingles; two
documents agree in a coordinate with a probability equal to their similarity.
Each document is posted under its coordinate-value pairs, and the lists of
documents under one pair are joined:

* Only pairs of documents that agree in MATCHES coordinates or more count. Such
  a pair must meet in one of the rarest coordinates of both (a prefix), so long
  lists, made by passages that many documents share, are skipped; the count of
  agreeing coordinates is then taken from the signatures themselves.
* In each list the most typical document stands for the rest: all others are
  compared with it alone. Only documents that remain in different groups after
  that are compared with each other. A family of copies thus costs a number of
  comparisons in proportion to its size.
* Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .expressions import unused_name
from .tables import may_contain, membership_bits, written
from .textblocks import Block, as_signed, blocks, list_column, mix, salts, split_words

WIDTH = 5         # words in a shingle
SIMILARITY = 75   # percent of the union that two documents share
COORDINATES = 32
#: A pair at the similarity above agrees in fewer coordinates about once in a million.
MATCHES = 12
MARK_WORDS = 16

_PLACE = salts(WIDTH, 5)
_FUNCTIONS = salts(2 * COORDINATES, 9)


def shingle_sets(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each document, end to end, and their offsets."""
    n_docs = len(block.offsets) - 1
    words = split_words(block, lower=True)
    size = np.bincount(words.doc, minlength=n_docs)
    head = np.concatenate(([0], np.cumsum(size)))
    total = np.zeros(max(0, len(words.key) - WIDTH + 1), dtype=np.uint64)
    for i, place in enumerate(_PLACE):
        total += words.key[i:i + len(total)] * place
    total = mix(total)
    whole = words.doc[:len(total)] == words.doc[WIDTH - 1:]
    hashes, doc = total[whole], words.doc[:len(total)][whole]
    short = np.flatnonzero((size > 0) & (size < WIDTH))
    if len(short):
        alone = np.zeros(len(short), dtype=np.uint64)
        for i in range(WIDTH - 1):
            has = size[short] > i
            alone[has] += words.key[head[short[has]] + i] * _PLACE[i]
        alone = mix(alone + size[short].astype(np.uint64))
        order = np.argsort(np.concatenate((doc, short)), kind="stable")
        hashes, doc = np.concatenate((hashes, alone))[order], np.concatenate((doc, short))[order]
    ends = np.cumsum(np.bincount(doc, minlength=n_docs))
    for a, b in zip(np.concatenate(([0], ends[:-1])), ends):
        hashes[a:b].sort()
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1])
    return hashes[new], np.concatenate(([0], np.cumsum(np.bincount(doc[new], minlength=n_docs))))


def _set_ids(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One hash for each shingle set; 0 for an empty one."""
    sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(mix(hashes + np.uint64(1)), dtype=np.uint64)))
    size = np.diff(offsets)
    return np.where(size > 0, mix(sums[offsets[1:]] - sums[offsets[:-1]] + size.astype(np.uint64)), np.uint64(0))


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch["text"]):
            hashes, offsets = shingle_sets(block)
            size = np.diff(offsets)
            full = size > 0
            values = np.empty((full.sum(), COORDINATES), dtype=np.int64)
            for k in range(COORDINATES if len(hashes) else 0):
                hashed = (hashes ^ _FUNCTIONS[2 * k]) * _FUNCTIONS[2 * k + 1]
                least = np.minimum.reduceat(hashed, offsets[:-1][full])
                values[:, k] = (least >> np.uint64(8)).astype(np.int64) + (k << 56)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(block.first, len(size)), batch["text_key"].slice(block.first, len(size)), pa.array(size),
                 pa.array(as_signed(_set_ids(hashes, offsets))),
                 list_column(values.ravel(), np.concatenate(([0], np.cumsum(full * COORDINATES))))],
                names=["doc_id", "text_key", "n_shingles", "set_id", "signature"])


def _sets_of(wanted: np.ndarray):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(may_contain(wanted, batch["doc_key"].to_numpy())))
            for block in blocks(batch["text"]):
                hashes, offsets = shingle_sets(block)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(as_signed(_set_ids(hashes, offsets))), list_column(as_signed(hashes), offsets)],
                    names=["set_id", "shingles"])
    return read


def _with_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) with both full sets, their sizes and the size of their intersection."""
    def side(name: str) -> DataFrame:
        return sets.select(F.col("set_id").alias(name), F.col("shingles").alias(f"set_{name}"),
                           F.size("shingles").alias(f"size_{name}"))

    return (pairs.join(side("b"), "b").join(side("a"), "a")
            .withColumn("common", F.size(F.array_intersect("set_a", "set_b"))))


def _similar(common: Column, size_a: Column, size_b: Column, similarity: int) -> Column:
    return (100 + similarity) * common >= similarity * (size_a + size_b)


def _marks(hashes: Column) -> Column:
    """A bitmap of hashes in MARK_WORDS longs; several hashes can share a bit."""
    one = F.lit(1).cast("bigint")
    return F.transform(F.sequence(F.lit(0), F.lit(MARK_WORDS - 1)), lambda word: F.aggregate(
        F.filter(hashes, lambda h: F.pmod(h, F.lit(MARK_WORDS)) == word), F.lit(0).cast("bigint"),
        lambda bits, h: bits.bitwiseOR(F.call_function("shiftleft", one, F.shiftrightunsigned(h, 58).cast("int")))))


def _marked(a: Column, b: Column) -> Column:
    """Number of bits set in either bitmap, which is at most the size of the union."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseOR(y))), F.lit(0), lambda total, n: total + n)


def _across(stars: DataFrame, groups: DataFrame, similarity: int) -> DataFrame:
    """Pairs of a star's members that lie in different groups and may still be similar.

    stars holds, for each centre and member, the member's size, how many shingles it
    has in common with the centre, a bitmap of those it lacks, and the rest of its
    shingles. Rest shingles that many members hold count as common too. Two members
    share at most the smaller of their common parts, plus what they share of the rest.
    So a similar pair either meets in the rest, where it must share so much that a
    prefix of the rest, in one order for all, suffices; or both are so small that the
    common part alone can do. The latter must do without all that either of them lacks
    of the centre, which leaves few pairs besides those that are similar.
    """
    parts = groups.select(F.col("node").alias("member"), F.col("component").alias("part"))
    members = stars.join(parts, "member", "left").withColumn("part", F.coalesce("part", "member"))
    split = (members.groupBy("centre").agg(F.min("part").alias("low"), F.max("part").alias("high"), F.count("*").alias("star"))
             .where("low < high").select("centre", "star"))
    members = members.join(split, "centre")

    rest = members.select("centre", "member", "star", F.explode("rest").alias("shingle"))
    usual = (rest.groupBy("centre", "shingle").agg(F.count("*").alias("held"), F.first("star").alias("star"))
             .where("held > 10 + star / 20").select("centre", "shingle"))
    moved = (rest.join(usual, ["centre", "shingle"]).groupBy("centre", "member")
             .agg(F.collect_set("shingle").alias("moved")))
    members = written(
        members.join(moved, ["centre", "member"], "left")
        .withColumn("moved", F.coalesce("moved", F.array().cast("array<bigint>")))
        .select("centre", "member", "part", "size", (F.col("common") + F.size("moved")).alias("common"),
                F.size("moved").alias("moved"), "centre_size", "lacks",
                F.array_sort(F.array_except("rest", "moved")).alias("rest"))
        .withColumn("missing", F.ceil(F.col("size") * similarity / 100) - F.col("common")), "members")

    prefix = (members.where("size(rest) >= greatest(1, missing)")
              .select("centre", "member", "part",
                      F.explode(F.expr("slice(rest, 1, cast(size(rest) - greatest(1, missing) + 1 as int))")).alias("shingle")))
    in_rest = (prefix.withColumnsRenamed({"member": "a", "part": "part_a"})
               .join(prefix.withColumnsRenamed({"member": "b", "part": "part_b"}), ["centre", "shingle"])
               .where("part_a < part_b").select("a", "b"))

    def step(size: Column) -> Column:
        return F.floor(F.log(size) / F.log(F.lit(1.05))).cast("int")

    largest = (100 + similarity) / similarity * F.col("common") - F.col("size")
    # Two members can share several centres; any of them will do, so the pair is looked at in the first only.
    able = members.where("missing <= 0")
    able = (able.join(able.groupBy("member").agg(F.collect_set("centre").alias("centres")), "member")
            .select("centre", "member", "part", "common", "size", F.struct("centre_size", "moved", "lacks", "centres").alias("held")))
    shared = (F.col("held_a.centre_size") - _marked(F.col("held_a.lacks"), F.col("held_b.lacks"))
              + F.least("held_a.moved", "held_b.moved"))
    in_common = (able.where(largest >= F.col("size") * similarity / 100)
                 .withColumn("step", F.explode(F.sequence(step(F.col("size") * similarity / 100), step(F.least(largest, F.col("size"))))))
                 .toDF("centre", "a", "part_a", "common_a", "size_a", "held_a", "step")
                 .join(able.withColumn("step", step(F.col("size")))
                       .toDF("centre", "b", "part_b", "common_b", "size_b", "held_b", "step"), ["centre", "step"])
                 .where("part_a != part_b and (size_b < size_a or (size_b = size_a and b < a))")
                 .where("centre = array_min(array_intersect(held_a.centres, held_b.centres))")
                 .where(_similar(F.least("common_a", "common_b"), F.col("size_a"), F.col("size_b"), similarity))
                 .where(_similar(shared, F.col("size_a"), F.col("size_b"), similarity))
                 .select("a", "b"))
    return in_rest.union(in_common).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _links(docs: DataFrame, signed: DataFrame, similarity: int) -> DataFrame:
    """Links (a, b) between set ids that connect all sets connected by similarity."""
    unique = written(signed.where("n_shingles > 0").dropDuplicates(["set_id"])
                     .select("set_id", "doc_id", "signature"), "shingle-sets")
    posted = unique.select("set_id", F.explode("signature").alias("slot"))
    lists = posted.groupBy("slot").agg(F.count("*").alias("length")).where("length > 1")
    # At most COORDINATES rows are gathered for a set. Of its shared coordinates, the last
    # MATCHES - 1 in order of list length can be left out: a pair that agrees in MATCHES
    # coordinates agrees in one of the others.
    prefix = written(
        posted.join(lists, "slot").groupBy("set_id")
        .agg(F.sort_array(F.collect_list(F.struct("length", "slot"))).alias("shared"), F.sum("length").alias("typical"))
        .where(F.size("shared") >= MATCHES)
        .select("set_id", "typical", F.explode(F.expr(f"slice(shared, 1, size(shared) - {MATCHES - 1}).slot")).alias("slot")),
        "prefixes")
    candidates = unique.join(prefix.select("set_id").distinct(), "set_id", "left_semi")
    wanted = docs.sparkSession.sparkContext.broadcast(
        membership_bits(candidates.select(F.xxhash64("doc_id").alias("doc_key")), "doc_key"))
    sets = written(docs.select("text", F.xxhash64("doc_id").alias("doc_key"))
                   .mapInArrow(lambda batches: _sets_of(wanted.value)(batches), "set_id bigint, shingles array<bigint>")
                   .join(candidates.select("set_id"), "set_id", "left_semi").dropDuplicates(["set_id"]), "full-sets")

    centres = prefix.groupBy("slot").agg(F.max(F.struct("typical", "set_id"))["set_id"].alias("a"), F.count("*").alias("n"))
    spokes = prefix.join(centres.where("n > 1"), "slot").select("a", F.col("set_id").alias("b")).distinct()
    stars = written(_with_sets(spokes, sets)
                    .select(F.col("a").alias("centre"), F.col("b").alias("member"), "common", F.col("size_b").alias("size"),
                            F.array_except("set_b", "set_a").alias("rest"),
                            F.col("size_a").alias("centre_size"), _marks(F.array_except("set_a", "set_b")).alias("lacks"),
                            _similar(F.col("common"), F.col("size_a"), F.col("size_b"), similarity).alias("linked")), "stars")
    links = stars.where("linked and centre != member").select(F.col("centre").alias("a"), F.col("member").alias("b"))

    def signature(name: str) -> DataFrame:
        return candidates.select(F.col("set_id").alias(name), F.col("signature").alias(f"signature_{name}"))

    across = (_across(stars, connected_components(links), similarity)
              .join(signature("a"), "a").join(signature("b"), "b")
              .where(F.size(F.array_intersect("signature_a", "signature_b")) >= MATCHES).select("a", "b"))
    more = _with_sets(across, sets).where(_similar(F.col("common"), F.col("size_a"), F.col("size_b"), similarity))
    return links.unionByName(more.select("a", "b"))


def _judged(docs: DataFrame, similarity: int) -> DataFrame:
    """near_duplicates() with text_key, a hash of each text."""
    docs = docs.select("doc_id", "text")
    signed = written(docs.withColumn("text_key", F.xxhash64("text")).mapInArrow(
        _sign, "doc_id bigint, text_key bigint, n_shingles bigint, set_id bigint, signature array<bigint>"), "signatures")
    groups = connected_components(_links(docs, signed, similarity)).withColumnRenamed("node", "set_id")
    plain = signed.drop("signature")
    # A class of equal sets is a group even without a link to another set.
    least = plain.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("least"), F.count("*").alias("n"))
    classes = least.join(groups, "set_id", "left").where("n > 1 or component is not null")
    classes = written(classes.select("set_id", "least", F.coalesce("component", "set_id").alias("component")), "classes")
    names = classes.groupBy("component").agg(F.min("least").alias("component_id"))
    named = classes.join(names, "component").select("set_id", "component_id")
    kept = F.col("component_id").isNull() | F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False))
    return (plain.join(named, "set_id", "left")
            .select("doc_id", "text_key", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", kept))


def near_duplicates(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row of docs (doc_id, text, ...).

    Documents are linked when their shingle sets share `similarity` percent of
    their union; component_id is the smallest doc_id reachable over links and kept
    marks that document. A text of fewer than five words is one shingle. A null or
    blank text has no shingles and is linked with nothing. Rows that repeat a
    doc_id are judged by their own texts. A document without a doc_id gets the
    component of those it is linked with and is kept only if none of them has a doc_id.
    """
    return _judged(docs, similarity).drop("text_key")


def deduplicated(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """docs with their columns, reduced to one document of each group; equal rows become one."""
    gone_id, text_key = unused_name(docs, "gone_id"), unused_name(docs, "text_key")
    gone = _judged(docs, similarity).where("not kept").select("doc_id", "text_key").distinct().toDF(gone_id, text_key)
    rest = docs.join(gone, F.col("doc_id").eqNullSafe(F.col(gone_id)) & (F.xxhash64("text") == F.col(text_key)), "left_anti")
    return rest.dropDuplicates(["doc_id", "text"])
