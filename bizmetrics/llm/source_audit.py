"""How far the vocabularies of a language's sources differ, and by which terms.

Only terms in enough documents of their language count. They are found without
counting every rare term: documents are counted for short prefixes of terms first,
and only prefixes in enough documents are extended, until whole terms remain. No term
can be in more documents than any of its prefixes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import may_contain, membership_bits, written
from .textblocks import NO_LETTER, Words, as_signed, blocks, mix, span_keys, split_words

FIRST_PREFIX = 4  # bytes; each level doubles the length
_WHOLE = np.uint64(0x5851F42D4C957F2D)  # sets a whole term apart from a prefix with the same bytes
_BLOCK_BYTES = 8 << 20
_BUCKET_ROWS = 500_000


def _prefix_keys(data: np.ndarray, terms: Words, lang: np.ndarray, length: int) -> np.ndarray:
    """A hash of each term's language and first bytes; terms shorter than length are marked as whole."""
    size = terms.end - terms.start
    keys = span_keys(data, terms.start, terms.start + np.minimum(size, length), True)
    return mix(np.where(size < length, keys ^ _WHOLE, keys) + lang[terms.doc])


def _terms_of(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, Words, np.ndarray]]:
    """First row, bytes, terms and language hashes of each block of texts."""
    lang = batch["lang_key"].to_numpy().view(np.uint64)
    for block in blocks(batch["text"], _BLOCK_BYTES):
        yield block.first, block.data, split_words(block, True, NO_LETTER), lang[block.first:block.first + len(block.offsets) - 1]


def _chosen(terms: Words, which: np.ndarray) -> Words:
    return Words(*(values[which] for values in terms))


def _starts(values: np.ndarray) -> np.ndarray:
    """Where a value differs from the one before it."""
    new = np.ones(len(values), dtype=bool)
    new[1:] = values[1:] != values[:-1]
    return new


def _spelled(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The spans of data as strings, with A-Z as a-z."""
    offsets = np.concatenate([[0], np.cumsum(end - start)])
    text = data[np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], end - start)]
    text = np.where((text >= 65) & (text <= 90), text + 32, text).astype(np.uint8)
    return pa.Array.from_buffers(pa.string(), len(start), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(text)])


def _frequent_prefixes(texts: DataFrame, length: int, parents: np.ndarray | None, min_docs: int) -> DataFrame:
    """(key, whole): prefixes of the given length, and whole terms below it, in at least min_docs documents.

    Only terms whose prefix of half that length may be among the parents are looked at.
    """
    shared = texts.sparkSession.sparkContext.broadcast(parents)

    def count(batches):
        for batch in batches:
            for _, data, terms, lang in _terms_of(batch):
                if shared.value is not None:
                    terms = _chosen(terms, terms.end - terms.start >= length // 2)
                    terms = _chosen(terms, may_contain(shared.value, as_signed(_prefix_keys(data, terms, lang, length // 2))))
                keys = _prefix_keys(data, terms, lang, length)
                order = np.argsort(keys, kind="stable")  # documents stay in order within a key
                keys, doc = keys[order], terms.doc[order]
                new_doc = _starts(keys) | _starts(doc)
                heads = np.flatnonzero(_starts(keys))
                if len(heads):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(as_signed(keys[heads])), pa.array((terms.end - terms.start < length)[order[heads]]),
                         pa.array(np.add.reduceat(new_doc.astype(np.int64), heads))], ["key", "whole", "n"])

    return (texts.mapInArrow(count, "key bigint, whole boolean, n bigint")
            .groupBy("key").agg(F.first("whole").alias("whole"), F.sum("n").alias("n")).where(F.col("n") >= min_docs).select("key", "whole"))


def _frequent_terms(texts: DataFrame, min_docs: int) -> np.ndarray:
    """A filter of fixed size that lets all terms in at least min_docs documents of their language pass."""
    length, parents, whole = FIRST_PREFIX, None, None
    while True:
        kept = written(_frequent_prefixes(texts, length, parents, min_docs), "prefixes")
        complete = kept.where("whole")
        whole = complete if whole is None else whole.unionByName(complete)
        if kept.where("not whole").isEmpty():
            return membership_bits(whole, "key")
        parents = membership_bits(kept.where("not whole"), "key")
        length *= 2


def term_counts(docs: DataFrame, min_docs: int = 10) -> DataFrame:
    """(lang, source, term, n, n_lang): occurrences in a source and in all of the language.

    Terms are runs of letters and of characters beyond ASCII, with A-Z as a-z. Only those
    in at least min_docs documents of the language are kept. Nulls count as ''.
    """
    texts = docs.select(*[F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")])
    texts = texts.withColumn("lang_key", F.xxhash64("lang"))
    shared = texts.sparkSession.sparkContext.broadcast(_frequent_terms(texts, min_docs))

    def count(batches):
        for batch in batches:
            group = pd.MultiIndex.from_arrays([batch["lang"].to_pandas(), batch["source"].to_pandas()]).factorize()[0]
            for first, data, terms, lang in _terms_of(batch):
                keys = _prefix_keys(data, terms, lang, len(data) + 1)
                passed = may_contain(shared.value, as_signed(keys))
                terms, (_, use, code) = _chosen(terms, passed), np.unique(keys[passed], return_index=True, return_inverse=True)
                pairs, n = np.unique(code * len(lang) + terms.doc, return_counts=True)  # a term in a document
                code, doc = pairs // max(len(lang), 1), pairs % max(len(lang), 1)
                order = np.lexsort((group[first + doc], code))
                heads = np.flatnonzero(_starts(code[order]) | _starts(group[first + doc[order]]))
                if len(heads):
                    rows = pa.array(first + doc[order[heads]])
                    yield pa.RecordBatch.from_arrays(
                        [batch["lang"].take(rows), batch["source"].take(rows),
                         _spelled(data, terms.start[use], terms.end[use]).take(pa.array(code[order[heads]])),
                         pa.array(np.add.reduceat(n[order], heads)), pa.array(np.diff(np.append(heads, len(order))))],
                        ["lang", "source", "term", "n", "n_docs"])

    counted = written(texts.mapInArrow(count, "lang string, source string, term string, n bigint, n_docs bigint")
                      .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs")), "term-counts")
    kept = (counted.groupBy("lang", "term").agg(F.sum("n").alias("n_lang"), F.sum("n_docs").alias("n_docs"))
            .where(F.col("n_docs") >= min_docs).drop("n_docs"))
    return counted.drop("n_docs").join(kept, ["lang", "term"])


def _share(n: str, total: str) -> Column:
    """Smoothed share of a term in billionths; exact for counts of any size."""
    return F.expr(f"1 + (1000000000BD * ({n} + 2)) div greatest({total} + 2 * n_terms, 1)")


def _pair_sums(rows: pd.DataFrame) -> pd.DataFrame:
    """Distances between all sources of a language, summed over the terms of one bucket.

    Rows without a term carry the share of a term that the source lacks.
    """
    absent = rows[rows["term"].isna()].sort_values("source")
    present = rows[rows["term"].notna()]
    sources = pd.Index(absent["source"])
    codes, terms = pd.factorize(present["term"])
    shares = np.repeat(absent["p"].to_numpy()[:, None], len(terms), axis=1)
    shares[sources.get_indexer(present["source"]), codes] = present["p"]
    sums = [((shares - own) ** 2 // (shares + own)).sum(axis=1) for own in shares]
    n = len(sources)
    return pd.DataFrame({"lang": rows["lang"].iloc[0], "source": np.repeat(sources, n), "item": np.tile(sources, n), "value": np.concatenate(sums)})


def divergence(docs: DataFrame, min_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """(lang, source, part, item, value, rank): what sets the sources of each language apart.

    Part `pair` compares a source with each other source of its language, part `term`
    names the top_terms terms that it uses more than the language as a whole. Values
    are triangular discriminations of smoothed shares in billionths, in whole
    numbers. A source without any term takes part with equal shares; a lone source has no
    pairs. Repeated rows count as documents of their own. No documents give no rows.
    """
    counts = written(term_counts(docs, min_docs), "kept-terms")
    names = docs.select(*[F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source")]).distinct()
    langs = counts.groupBy("lang").agg(F.count_distinct("term").alias("n_terms"))
    groups = (names.join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
              .join(langs, "lang", "left").na.fill(0, ["total", "n_terms"])
              .withColumn("lang_total", F.sum("total").over(Window.partitionBy("lang"))))
    groups = written(groups, "sources")
    shares = counts.join(groups, ["lang", "source"]).withColumn("p", _share("n", "total")).withColumn("q", _share("n_lang", "lang_total"))

    value = F.expr("(p - q) * (p - q) div (p + q)")
    terms = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), value.alias("value"))

    n_buckets = 1 + counts.count() // _BUCKET_ROWS
    absent = groups.select("lang", "source", F.lit(None).cast("string").alias("term"), _share("0", "total").alias("p"),
                           F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n_buckets - 1).cast("bigint"))).alias("bucket"))
    bucketed = shares.select("lang", "source", "term", "p", F.pmod(F.xxhash64("term"), F.lit(n_buckets)).alias("bucket"))
    pairs = (bucketed.unionByName(absent).groupBy("lang", "bucket")
             .applyInPandas(_pair_sums, "lang string, source string, item string, value bigint")
             .where("source <> item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
             .select("lang", "source", F.lit("pair").alias("part"), "item", "value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (pairs.withColumn("rank", F.row_number().over(order))
            .unionByName(terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)))
