"""Log probabilities of texts under a word model kept in a log-frequency Bloom filter.

The filter holds words and word pairs with the logarithm of their counts: an n-gram
of level q is stored once for each level from 0 to q, and its count is read back by
asking for one level after another until one is missing. The filter is cut into
segments by hash. Each n-gram's counts from all over the corpus meet in its segment,
which is built by itself, as large as its n-grams need. Segments are broadcast in
groups of bounded size. Where there are several groups, a task looks up many texts in
one group after another and holds one at a time.

The probability of a word mixes its share of all tokens with how often it followed
the word before. How much the pair counts depends on how often the word before
occurs, and is fitted on all training texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizmetrics.session import scratch_dir

from .tables import written
from .textblocks import Block, as_signed, blocks, list_column, mix, salts, split_words

ENTRY_BITS = 12           # of the filter for each n-gram and level; 1 in 90 absent n-grams seems present
GROUP_BYTES = 1 << 27     # of the filter that a task holds at a time, at most
TOGETHER = 1 << 22        # tokens that are looked up in one group after another
HEAD_WORDS = 1 << 20      # most frequent words, whose exact counts are broadcast
FLUSH = 1 << 22           # n-grams that a task counts before it passes them on
KEY_BYTES = 6             # of an n-gram's 56-bit key; the segment's number gives the rest

#: Counts at which the levels begin: powers of the square root of two.
LEVELS = np.unique(np.round(2 ** (np.arange(80) / 2)).astype(np.int64))
END = np.uint64(0x5E5E5E5E5E5E5E5F)
_PAIR = salts(2, 41)
_LEVEL = salts(len(LEVELS), 43)
_LOW = np.uint64((1 << 32) - 1)


class Model(NamedTuple):
    tokens: int               # N, all training tokens
    distinct: int             # V
    head: np.ndarray          # sorted keys of frequent words
    counts: np.ndarray        # and their counts
    log2_segments: int
    starts: np.ndarray        # first bit of each segment of the filter, within its group
    sizes: np.ndarray         # and its bits
    weights: np.ndarray       # share of the pair in the mixture, by level of the word before


def _tokens(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all tokens of a block, each text closed by END, and the texts' offsets."""
    words = split_words(block, lower=True)
    n = len(block.offsets) - 1
    offsets = np.searchsorted(words.doc, np.arange(n + 1)) + np.arange(n + 1)
    keys = np.full(len(words.key) + n, END)
    keys[np.arange(len(words.key)) + words.doc] = words.key
    return keys, offsets


def _pairs(keys: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each token that has one before it in its text, and the pair's key."""
    later = np.ones(len(keys), dtype=bool)
    later[offsets[:-1]] = False
    at = np.flatnonzero(later)
    return at, mix(keys[at - 1] * _PAIR[0] + keys[at] * _PAIR[1])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def total() -> pa.RecordBatch:
        keys, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(as_signed(keys)), pa.array(n)], names=["word", "n"])

    held, size = [], 0
    for batch in batches:
        for block in blocks(batch["text"]):
            held.append(_tokens(block)[0])
            size += len(held[-1])
            if size >= FLUSH:
                yield total()
                held, size = [], 0
    if held:
        yield total()


def _post_ngrams(log2_segments: int):
    """Counted n-grams of each segment, packed: one row for a segment and flush."""
    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed() -> pa.RecordBatch:
            keys, n = np.unique(np.concatenate(held) >> np.uint64(8), return_counts=True)
            segment = (keys >> np.uint64(56 - log2_segments)).astype(np.int64)
            numbers, first = np.unique(segment, return_index=True)
            edges = np.append(first, len(keys))
            raw = keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES]
            few = np.minimum(n, 255).astype(np.uint8)
            large = [np.flatnonzero(n[a:b] >= 255) for a, b in zip(edges[:-1], edges[1:])]
            return pa.RecordBatch.from_arrays(
                [pa.array(numbers), pa.array([raw[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])], type=pa.binary()),
                 pa.array([few[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])], type=pa.binary()),
                 pa.array([n[a:b][i].tobytes() for a, b, i in zip(edges[:-1], edges[1:], large)], type=pa.binary())],
                names=["segment", "keys", "counts", "large"])

        held, size = [], 0
        for batch in batches:
            for block in blocks(batch["text"]):
                keys, offsets = _tokens(block)
                held += [keys, _pairs(keys, offsets)[1]]
                size += len(held[-1]) + len(held[-2])
                if size >= FLUSH:
                    yield packed()
                    held, size = [], 0
        if held:
            yield packed()
    return post


def _bits_of(keys: np.ndarray, level: int, size: np.ndarray | np.uint64) -> Iterator[np.ndarray]:
    """The three bits, within a segment of so many bits, that stand for an n-gram (56-bit key) at a level."""
    hashed = mix(keys + _LEVEL[level])
    low, high = hashed & _LOW, hashed >> np.uint64(32)
    for part in (low, high, (low + high * np.uint64(3)) & _LOW):
        yield (part * size) >> np.uint64(32)


def _build_segments(log2_segments: int):
    """Filter segments from rows that come in order of their segment."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finished() -> pa.RecordBatch:
            keys, where = np.unique(np.concatenate([k for k, _ in held]), return_inverse=True)
            n = np.bincount(where, weights=np.concatenate([c for _, c in held]))
            entries = int(np.searchsorted(LEVELS, n, side="right").sum())
            bits = np.zeros(64 * -(-entries * ENTRY_BITS // 64), dtype=bool)
            for level, least in enumerate(LEVELS):
                keys, n = keys[n >= least], n[n >= least]
                if not len(keys):
                    break
                for bit in _bits_of(keys, level, np.uint64(len(bits))):
                    bits[bit] = True
            return pa.RecordBatch.from_arrays(
                [pa.array([current]), pa.array([np.packbits(bits, bitorder="little").tobytes()], type=pa.binary())], names=["segment", "bits"])

        held, current = [], None
        for batch in batches:
            for segment, raw, few, large in zip(*(batch[c].to_pylist() for c in ("segment", "keys", "counts", "large"))):
                if held and segment != current:
                    yield finished()
                    held = []
                current = segment
                wide = np.zeros((len(few), 8), dtype=np.uint8)
                wide[:, :KEY_BYTES] = np.frombuffer(raw, dtype=np.uint8).reshape(-1, KEY_BYTES)
                keys = wide.view("<u8").ravel() | np.uint64((segment >> (log2_segments - 8)) << 48)
                counts = np.frombuffer(few, dtype=np.uint8).astype(np.int64)
                counts[counts == 255] = np.frombuffer(large, dtype=np.int64)
                held.append((keys, counts))
        if held:
            yield finished()
    return build


def _levels(model: Model, filters: list[Broadcast], wanted: list[np.ndarray]) -> list[np.ndarray]:
    """Level of each n-gram in each of the arrays, -1 if it is not in the filter."""
    out = [np.full(len(keys), -1, dtype=np.int8) for keys in wanted]
    shift = np.uint64(64 - (len(filters) - 1).bit_length())
    for number, group in enumerate(filters):
        bits = group.value
        for all_keys, levels in zip(wanted, out):
            left = np.flatnonzero(all_keys >> shift == number) if len(filters) > 1 else np.arange(len(all_keys))
            keys = all_keys[left] >> np.uint64(8)
            segment = keys >> np.uint64(56 - model.log2_segments)
            start, size = model.starts[segment], model.sizes[segment]
            some = np.flatnonzero(size)
            for level in range(len(LEVELS)):
                left, keys, start, size = (x[some] for x in (left, keys, start, size))
                if not len(left):
                    break
                found = np.ones(len(left), dtype=bool)
                for bit in _bits_of(keys, level, size):
                    bit += start
                    found &= (bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
                some = np.flatnonzero(found)
                levels[left[some]] = level
        if len(filters) > 1:
            del bits
            vars(group).pop("_value", None)  # the broadcast's copy in this process, which value reads again
    return out


def _log10_share(model: Model, counts: np.ndarray) -> np.ndarray:
    return np.log10((counts + 0.5) / (model.tokens + 0.5 * (model.distinct + 1)))


def _head_counts(model: Model, keys: np.ndarray) -> np.ndarray:
    """Exact counts of frequent words, 0 for all others."""
    at = np.minimum(np.searchsorted(model.head, keys), max(0, len(model.head) - 1))
    return np.where(model.head[at] == keys, model.counts[at], 0) if len(model.head) else np.zeros(len(keys), dtype=np.int64)


class Text(NamedTuple):
    ids: pa.Array             # of a block's texts
    keys: np.ndarray          # their tokens
    offsets: np.ndarray
    head: np.ndarray          # exact counts of frequent words
    pairs: np.ndarray         # levels of the pairs
    rare: np.ndarray          # levels of the words that are not frequent


def _looked_up(model: Model, filters: list[Broadcast], batches: Iterator[pa.RecordBatch]) -> Iterator[Text]:
    """Blocks of texts with all that the model knows of their n-grams."""
    def known() -> Iterator[Text]:
        wanted = [x for _, keys, offsets, head in held for x in (_pairs(keys, offsets)[1], keys[head == 0])]
        levels = _levels(model, filters, wanted)
        for block, pairs, rare in zip(held, levels[::2], levels[1::2]):
            yield Text(*block, pairs, rare)

    held, size = [], 0
    for batch in batches:
        for block in blocks(batch["text"]):
            keys, offsets = _tokens(block)
            held.append((batch[0].slice(block.first, len(offsets) - 1), keys, offsets, _head_counts(model, keys)))
            size += len(keys)
            if len(filters) == 1 or size >= TOGETHER:
                yield from known()
                held, size = [], 0
    if held:
        yield from known()


def _pair_odds(model: Model, text: Text, own: int) -> tuple[np.ndarray, ...]:
    """For tokens with one before: place, level of the word before, and how many times likelier the pair makes the token.

    own occurrences (1 for a text that was counted itself) are taken off the counts.
    """
    later = np.ones(len(text.keys), dtype=bool)
    later[text.offsets[:-1]] = False
    at, head, level = np.flatnonzero(later), text.head, text.pairs
    counts = head.astype(np.float64)
    counts[head == 0] = np.where(text.rare >= 0, LEVELS[text.rare], 0)
    before = counts[at - 1]
    # The upper end of a rare word's level, so that what follows it never adds up to more than one.
    before = np.where(head[at - 1] > 0, before, LEVELS[np.minimum(np.searchsorted(LEVELS, before, side="right"), len(LEVELS) - 1)])
    together = np.where(level >= 0, LEVELS[level] - own, 0)
    share = np.minimum(1, together / np.maximum(1, before - own))
    odds = share * (model.tokens + 0.5 * (model.distinct + 1)) / (np.maximum(0, counts[at] - own) + 0.5)
    return at, np.searchsorted(LEVELS, before, side="right"), odds


def _count_odds(model: Model, filters: list[Broadcast], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each level of the word before comes with which odds, rounded to 1/128 of their power of two."""
    for text in _looked_up(model, filters, batches):
        _, level, odds = _pair_odds(model, text, 1)
        rounded = (odds.astype(np.float32).view(np.int32) + (1 << 15)) >> 16
        cases, n = np.unique(level.astype(np.int64) << 32 | rounded, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(cases), pa.array(n)], names=["odds_case", "n"])


def _fitted(cases: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Mixture weights by level of the word before, by expectation maximisation."""
    weights = np.full(len(LEVELS) + 1, 0.1)
    level, odds = cases >> 32, ((cases & 0xFFFF) << 16).astype(np.int32).view(np.float32).astype(np.float64)
    size = np.bincount(level, weights=n, minlength=len(weights))
    for _ in range(30):
        part = weights[level] * odds
        gained = np.bincount(level, weights=n * part / (1 - weights[level] + part), minlength=len(weights))
        weights = np.where(size > 0, (gained + 0.01) / (size + 1), 0.01)
    return np.minimum(weights, 0.99)


def _filters(texts: DataFrame, tokens: int, log2_segments: int) -> tuple[list[Broadcast], np.ndarray, np.ndarray]:
    """The filter's groups of segments, and the first bit and the size of each segment."""
    # An n-gram never has more levels than occurrences, and there are at most two n-grams for each token.
    log2_groups = (2 * tokens * ENTRY_BITS // 8 // GROUP_BYTES).bit_length()
    path = scratch_dir(texts.sparkSession, "filter")
    (texts.select("text")
     .mapInArrow(_post_ngrams(log2_segments), "segment bigint, keys binary, counts binary, large binary")
     .repartition("segment").sortWithinPartitions("segment")
     .mapInArrow(_build_segments(log2_segments), "segment bigint, bits binary")
     .withColumn("part", F.shiftright("segment", log2_segments - log2_groups))
     .write.partitionBy("part").parquet(path))
    segments = texts.sparkSession.read.schema("segment bigint, bits binary, part bigint").parquet(path)
    filters = []
    starts, sizes = np.zeros((2, 1 << log2_segments), dtype=np.uint64)
    for part in range(1 << log2_groups):
        rows = segments.where(F.col("part") == part).select("segment", "bits").toArrow()
        numbers = rows["segment"].to_numpy()
        bits = [np.frombuffer(x.as_buffer(), dtype=np.uint8) for x in rows["bits"]]
        ends = np.cumsum([8 * len(x) for x in bits], dtype=np.uint64)
        sizes[numbers] = [8 * len(x) for x in bits]
        starts[numbers] = ends - sizes[numbers]
        filters.append(texts.sparkSession.sparkContext.broadcast(np.concatenate([np.zeros(0, dtype=np.uint8), *bits])))
    return filters, starts, sizes


def learn(texts: DataFrame) -> tuple[Model, list[Broadcast], DataFrame]:
    """The model of a table of texts, its filter, and the exact counts (word, n) of its words."""
    counts = written(texts.select("text").mapInArrow(_count_words, "word bigint, n bigint")
                     .groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # The smallest count that at most HEAD_WORDS words reach.
    sizes = counts.groupBy(F.least("n", F.lit(100_000)).alias("n")).count().orderBy(F.desc("n")).collect()
    least, reached = 100_001, 0
    for row in sizes:
        reached += row["count"]
        if reached > HEAD_WORDS:
            break
        least = row["n"]
    head = counts.where(F.col("n") >= least).toArrow()
    keys = head["word"].to_numpy().view(np.uint64)
    order = np.argsort(keys)

    log2_segments = max(8, int(np.ceil(np.log2(max(1, tokens) / 1e6))))
    filters, starts, sizes = _filters(texts, tokens, log2_segments)
    model = Model(tokens, distinct, keys[order], head["n"].to_numpy()[order], log2_segments, starts, sizes, np.zeros(0))
    shared = texts.sparkSession.sparkContext.broadcast(model)
    odds = (texts.select("text").mapInArrow(lambda batches: _count_odds(shared.value, filters, batches), "odds_case bigint, n bigint")
            .groupBy("odds_case").agg(F.sum("n").alias("n")).orderBy("odds_case")).toArrow()
    return model._replace(weights=_fitted(odds["odds_case"].to_numpy(), odds["n"].to_numpy())), filters, counts


def _score(model: Model, filters: list[Broadcast], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    row = TaskContext.get().partitionId() << 40
    for text in _looked_up(model, filters, batches):
        n = len(text.ids)
        at, level, odds = _pair_odds(model, text, 0)
        gain = np.zeros(len(text.keys))
        gain[at] = np.log10(1 - model.weights[level] + model.weights[level] * odds)
        known = text.head > 0
        base = np.where(known, _log10_share(model, np.maximum(text.head, 1)), 0)
        rare = np.concatenate(([0], np.cumsum(~known)))[text.offsets]
        sums = [np.add.reduceat(x, text.offsets[:-1]) for x in (known.astype(np.int64), base, gain)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(row, row + n)), text.ids, pa.array(np.diff(text.offsets)),
             *map(pa.array, sums), list_column(as_signed(text.keys[~known]), rare)],
            names=["row", "doc_id", "n_tokens", "n_head", "head_score", "gain", "rare"])
        row += n


def scored(docs: DataFrame, model: Model, filters: list[Broadcast], counts: DataFrame) -> DataFrame:
    """Scores of docs (doc_id, text, ...) under a learned model.

    Returns doc_id, n_tokens (words and one end), n_known (tokens that occur in training),
    train_tokens, base_score (log10 probability from exact word counts alone) and score
    (with word pairs). A null or empty text is its end alone. Repeated rows score alike.
    Frequent words are looked up in place; the others are joined with the counts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = written(docs.select("doc_id", "text").mapInArrow(
        lambda batches: _score(shared.value, filters, batches),
        "row bigint, doc_id bigint, n_tokens bigint, n_head bigint, head_score double, gain double, rare array<bigint>"), "scores")
    size = model.tokens + 0.5 * (model.distinct + 1)
    rare = (rows.select("row", F.explode("rare").alias("word")).join(counts, "word")
            .groupBy("row").agg(F.count("*").alias("n_rare"), F.sum(F.log10((F.col("n") + 0.5) / 0.5)).alias("more")))
    unseen = F.size("rare") * F.log10(F.lit(0.5 / size))
    return (rows.join(rare, "row", "left")
            .withColumn("base_score", F.col("head_score") + unseen + F.coalesce("more", F.lit(0.0)))
            .select("doc_id", "n_tokens", (F.col("n_head") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
                    F.lit(model.tokens).cast("bigint").alias("train_tokens"), "base_score",
                    (F.col("base_score") + F.col("gain")).alias("score")))


def score_held_out(docs: DataFrame, training: Column) -> DataFrame:
    """Scores of all of docs under the model of those where `training` holds."""
    return scored(docs, *learn(docs.where(training)))
