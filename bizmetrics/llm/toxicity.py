"""Toxicity scores from a small convolutional network over hashed words.

Each word has an embedding, the sum of those found by hash for the word and for its
first four and six bytes, so that forms of one stem are alike. Filters one, two and three words wide
slide over the text, and the strongest response of each filter anywhere in the text
feeds a logistic output, so a few toxic words count the same in a short text and in
a long one. The network is trained in numpy on a bounded sample of labelled
documents. Part of the sample is held back to find, for each language, the response
from which a document counts as toxic; the language is guessed from the words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .textblocks import Block, blocks, list_column, mix, span_keys, split_words

LOG2_WORDS = 18
PREFIXES = (4, 6)          # bytes
PARTS = 1 + len(PREFIXES)
PAD = 1 << LOG2_WORDS      # stands between documents, with an embedding of zeros
DIM, FILTERS, WIDTHS = 8, 8, (1, 2, 3)
SAMPLE = 3000              # documents of each class to learn from
EPOCHS, BATCH, RATE = 5, 32, 0.05


class Network(NamedTuple):
    words: np.ndarray          # (PAD + 1, DIM) embeddings
    filters: list[np.ndarray]  # for each width, (width, DIM, FILTERS)
    bias: np.ndarray           # (widths, FILTERS)
    output: np.ndarray         # weights of the strongest responses, then a constant
    languages: np.ndarray      # (PAD + 1, languages) evidence of a word for each language
    thresholds: np.ndarray     # response that counts as toxic, by language


def word_ids(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """PARTS ids for each word of a block, and the word's document."""
    words = split_words(block, lower=True)
    keys = [words.key] + [mix(span_keys(block.data, words.start, np.minimum(words.end, words.start + n), True) + np.uint64(n))
                          for n in PREFIXES]
    return (np.stack(keys, axis=1) >> np.uint64(64 - LOG2_WORDS)).astype(np.int64), words.doc


def _padded(ids: np.ndarray, doc: np.ndarray, n_docs: int) -> tuple[np.ndarray, np.ndarray]:
    """Word ids with PAD after each document, as wide as the widest filter, and where documents start."""
    size = np.bincount(doc, minlength=n_docs)
    starts = np.concatenate(([0], np.cumsum(size + WIDTHS[-1])[:-1])).astype(np.int64)
    out = np.full((len(ids) + n_docs * WIDTHS[-1], PARTS), PAD, dtype=np.int64)
    out[np.arange(len(ids)) + doc * WIDTHS[-1]] = ids
    return out, starts


def _summed(table: np.ndarray, ids: np.ndarray) -> np.ndarray:
    return sum(table[ids[:, k]] for k in range(PARTS))


def _responses(network: Network, vectors: np.ndarray) -> list[np.ndarray]:
    out = []
    for k, weights in enumerate(network.filters):
        n = len(vectors) - len(weights) + 1
        out.append(sum(vectors[j:j + n] @ weights[j] for j in range(len(weights))) + network.bias[k])
    return out


def _probability(network: Network, strongest: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(np.maximum(strongest, 0) @ network.output[:-1] + network.output[-1], -30, 30)))


def _forward(network: Network, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return _probability(network, np.hstack([np.maximum.reduceat(r, starts) for r in _responses(network, _summed(network.words, ids))]))


def _initial(docs: list[np.ndarray], toxic: np.ndarray, rng: np.random.Generator) -> Network:
    """Embeddings start from how much more often toxic documents hold a word; rare words start at zero."""
    held = [np.bincount(np.concatenate([np.unique(d) for d, t in zip(docs, toxic) if t == label] or [np.zeros(0, np.int64)]),
                        minlength=PAD + 1) for label in (0, 1)]
    share = [(h + 0.5) / (max(1, (toxic == label).sum()) + 1) for label, h in enumerate(held)]
    words = rng.normal(0, 0.01, (PAD + 1, DIM)).astype(np.float32)
    words[:, 0] = np.where(held[0] + held[1] >= 8, np.log(share[1] / share[0]) / 3, 0)
    words[PAD] = 0
    filters = [rng.normal(0, 0.1, (w, DIM, FILTERS)).astype(np.float32) for w in WIDTHS]
    for weights in filters:
        weights[0, 0] += 0.5
    output = np.append(np.full(len(WIDTHS) * FILTERS, 0.2), -2.0)
    return Network(words, filters, np.zeros((len(WIDTHS), FILTERS), np.float32), output, np.zeros((PAD + 1, 1), np.float32), np.array([0.5]))


def _step(network: Network, docs: list[np.ndarray], toxic: np.ndarray, squares: list[np.ndarray]) -> None:
    """One gradient step on a few documents; only the strongest places of each filter learn."""
    ids, starts = _padded(np.concatenate(docs), np.repeat(np.arange(len(docs)), [len(d) for d in docs]), len(docs))
    ends = np.append(starts[1:], len(ids))
    vectors, places, strongest = _summed(network.words, ids), [], []
    for response in _responses(network, vectors):
        at = np.array([a + response[a:b].argmax(axis=0) for a, b in zip(starts, ends)])
        places.append(at)
        strongest.append(np.take_along_axis(response, at, axis=0))
    top = np.hstack(strongest)
    error = (_probability(network, top) - toxic) / len(docs)
    back = np.where(top > 0, error[:, None] * network.output[:-1], 0)
    grads = [np.append(np.maximum(top, 0).T @ error, error.sum()), np.zeros_like(network.bias)]
    moved = np.zeros_like(vectors)
    for k, (weights, at) in enumerate(zip(network.filters, places)):
        flow = back[:, k * FILTERS:(k + 1) * FILTERS]
        grads[1][k] = flow.sum(axis=0)
        grad = np.zeros_like(weights)
        for j in range(len(weights)):
            grad[j] = np.einsum("df,dfe->ef", flow, vectors[at + j])
            np.add.at(moved, at + j, flow[:, :, None] * weights[j].T[None])
        grads.append(grad)
    for value, grad, square in zip([network.output, network.bias, *network.filters], grads, squares):
        square += grad ** 2
        value -= RATE * grad / np.sqrt(square + 1e-6)
    used = np.flatnonzero(np.any(moved, axis=1) & (ids[:, 0] != PAD))
    for k in range(PARTS):
        np.add.at(network.words, ids[used, k], -RATE * moved[used])


def _language_evidence(docs: list[np.ndarray], langs: np.ndarray, n_langs: int) -> np.ndarray:
    counts = np.stack([np.bincount(np.concatenate([d.ravel() for d, k in zip(docs, langs) if k == lang] or [np.zeros(0, np.int64)]),
                                   minlength=PAD + 1) for lang in range(n_langs)], axis=1) + 0.1
    evidence = np.log(counts / counts.sum(axis=0))
    evidence -= evidence.mean(axis=1, keepdims=True)
    evidence[PAD] = 0
    return evidence.astype(np.float32)


def _threshold(scores: np.ndarray, toxic: np.ndarray, weights: np.ndarray) -> float:
    """The threshold with the fewest errors, in the middle of the gap between neighbouring scores."""
    order = np.argsort(scores)
    s, t, w = scores[order], toxic[order], weights[order]
    errors = np.concatenate(([0], np.cumsum(w * t))) + np.concatenate((np.cumsum((w * (1 - t))[::-1])[::-1], [0]))
    best = np.flatnonzero(errors <= errors.min() + 1e-9)
    edges = np.concatenate(([0], s, [1]))
    middle = (edges[best] + edges[best + 1]) / 2
    return float(np.clip(middle[np.argmax(edges[best + 1] - edges[best])], 0.02, 0.98))


def train(docs: list[np.ndarray], toxic: np.ndarray, langs: list[str | None], weights: np.ndarray) -> Network:
    """A network from word ids, labels, languages and the share of the corpus each document stands for."""
    rng = np.random.default_rng(7)
    names = sorted({x for x in langs if x is not None}) or [""]
    lang = np.array([names.index(x) if x in names else -1 for x in langs])
    order = rng.permutation(len(docs))
    held, fit = order[:len(docs) // 4], order[len(docs) // 4:]
    network = _initial([docs[i] for i in fit], toxic[fit], rng)
    squares = [np.zeros_like(x) for x in [network.output, network.bias, *network.filters]]
    for _ in range(EPOCHS):
        for part in np.array_split(rng.permutation(fit), max(1, len(fit) // BATCH)):
            if len(part):
                _step(network, [docs[i] for i in part], toxic[part], squares)
    network = network._replace(languages=_language_evidence(docs, lang, len(names)), thresholds=np.full(len(names), 0.5))
    if len(held):
        ids, starts = _padded(np.concatenate([docs[i] for i in held]),
                              np.repeat(np.arange(len(held)), [len(docs[i]) for i in held]), len(held))
        scores = _forward(network, ids, starts)
        guess = np.add.reduceat(_summed(network.languages, ids), starts).argmax(axis=1)
        everywhere = _threshold(scores, toxic[held], weights[held])
        for k in range(len(names)):
            mine = guess == k
            enough = min((toxic[held][mine] == label).sum() for label in (0, 1)) >= 10
            network.thresholds[k] = _threshold(scores[mine], toxic[held][mine], weights[held][mine]) if enough else everywhere
    return network


def _scores(network: Network, ids: np.ndarray, doc: np.ndarray, n_docs: int) -> np.ndarray:
    """Between 0 and 1, with the language's threshold moved to one half."""
    padded, starts = _padded(ids, doc, n_docs)
    raw = _forward(network, padded, starts)
    edge = network.thresholds[np.add.reduceat(_summed(network.languages, padded), starts).argmax(axis=1)]
    return np.where(raw < edge, raw / edge / 2, 0.5 + (raw - edge) / (1 - edge) / 2)


def _word_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch["text"]):
            ids, doc = word_ids(block)
            n = len(block.offsets) - 1
            yield pa.RecordBatch.from_arrays(
                [*(batch[c].slice(block.first, n) for c in ("toxic", "lang")),
                 list_column(ids.astype(np.int32).ravel(), PARTS * np.searchsorted(doc, np.arange(n + 1)))],
                names=["toxic", "lang", "words"])


def fit(docs: DataFrame, labels: DataFrame, learn: Column, sample: int = SAMPLE) -> Network | None:
    """Train on up to `sample` labelled documents of each class among those where `learn` holds.

    labels has doc_id and toxic (0 or 1). The sample is chosen by a hash of doc_id.
    None without a labelled document of either class.
    """
    known = (labels.where("toxic in (0, 1) and doc_id is not null").where(learn)
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    total = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    if len(total) < 2:
        return None
    chosen = None
    for label in (0, 1):
        part = known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
        chosen = part if chosen is None else chosen.unionByName(part)
    rows = (docs.select("doc_id", "text", "lang").join(F.broadcast(chosen), "doc_id").select("text", "lang", F.col("toxic").cast("int"))
            .mapInArrow(_word_ids, "toxic int, lang string, words array<int>")).toArrow()
    toxic = rows["toxic"].to_numpy()
    if len(set(toxic.tolist())) < 2:
        return None
    words = [np.asarray(w.values, dtype=np.int64).reshape(-1, PARTS) for w in rows["words"]]
    shares = np.array([total[t] / max(1, (toxic == t).sum()) for t in toxic])
    return train(words, toxic, rows["lang"].to_pylist(), shares)


def scored(docs: DataFrame, network: Network | None) -> DataFrame:
    """(doc_id, score, predicted) for each row of docs (doc_id, text, ...).

    score lies between 0 and 1 and predicted is 1 from one half on. A null or empty
    text gets the score of a text without any toxic word. Without a network
    (no labels to learn from) every score is 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"], 1 << 18):
                (ids, doc), n = word_ids(block), len(block.offsets) - 1
                found = _scores(shared.value, ids, doc, n) if shared.value is not None else np.zeros(n)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(block.first, n), pa.array(found.astype(np.float64)), pa.array((found >= 0.5).astype(np.int32))],
                    names=["doc_id", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id bigint, score double, predicted int")
