"""Language identification by the nearest of several centroids per language.

A text becomes a vector of hashed two- and three-byte n-grams of its words in lower-cased
UTF-8, weighted by TF-IDF and scaled to length one. The training texts of each
language are clustered by cosine, so a language that is written in several ways has
several centroids. A text gets the language of the nearest centroid, and is
marked as rejected when it lies farther from it than nearly all training texts do.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .textblocks import Block, blocks

LOG2_DIM = 12
CLUSTERS = 4
SAMPLE = 1000             # texts of each language to learn from
SHARPNESS = 12.0          # how fast the score rises with the lead of the nearest language
REJECTED = 0.002          # share of training texts that lie beyond the accepted distance

#: Letters A-Z and accented Latin capitals (by their second byte) as small ones, all other ASCII as spaces.
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
_LOWER[0x80:0x9F] += 32
_LOWER[[c for c in range(128) if not chr(c).isalpha()]] = 32


class Centroids(NamedTuple):
    languages: list[str]
    owner: np.ndarray     # language of each centroid
    vectors: np.ndarray   # one row for each centroid, of length one
    idf: np.ndarray
    least: np.ndarray     # smallest accepted cosine for each centroid


def _counts(block: Block) -> np.ndarray:
    """Hashed n-gram counts, one row for each text."""
    n, dim = len(block.offsets) - 1, 1 << LOG2_DIM
    data = _LOWER[block.data]
    doc = np.repeat(np.arange(n), np.diff(block.offsets))
    total = np.zeros(n * dim, dtype=np.float32)
    grams, apart = data, data == 32
    for size in (2, 3):
        grams = (grams[:-1] << np.uint32(8)) | data[size - 1:] if len(data) >= size else grams[:0]
        whole = doc[:len(grams)] == doc[size - 1:] if len(grams) else np.zeros(0, dtype=bool)
        for i in range(size - 1):
            whole &= ~(apart[i:i + len(whole)] & apart[i + 1:i + 1 + len(whole)])
        cell = ((grams + np.uint32(size << 24)) * np.uint32(0x9E3779B1)) >> np.uint32(32 - LOG2_DIM)
        total += np.bincount((doc[:len(grams)] * dim + cell)[whole], minlength=n * dim)
    return total.reshape(n, dim)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _clustered(vectors: np.ndarray, k: int) -> np.ndarray:
    """Centroids by spherical k-means; each next start is the text farthest from those before."""
    starts = [_unit(vectors.mean(axis=0, keepdims=True))[0]]
    while len(starts) < min(k, len(vectors)):
        starts.append(vectors[np.argmin((vectors @ np.array(starts).T).max(axis=1))])
    centres = np.array(starts)
    for _ in range(10):
        nearest = (vectors @ centres.T).argmax(axis=1)
        centres = _unit(np.array([vectors[nearest == j].mean(axis=0) if (nearest == j).any() else centres[j] for j in range(len(centres))]))
    return centres


def learn(docs: DataFrame, training: Column, sample: int = SAMPLE) -> Centroids | None:
    """Centroids from up to `sample` texts of each lang among the docs where `training` holds.

    The sample is chosen by a hash of doc_id. None without a labelled text.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (docs.where(training).where("lang is not null").select("doc_id", "lang")
              .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= sample).select("doc_id").distinct())
    rows = (docs.where("lang is not null and text is not null").select("doc_id", "text", "lang")
            .join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "text").select("text", "lang")).toArrow()
    if not rows.num_rows:
        return None
    counts = np.vstack([_counts(block) for block in blocks(rows["text"])])
    idf = np.log((len(counts) + 1) / ((counts > 0).sum(axis=0) + 1)).astype(np.float32) + 0.1
    vectors = _unit(np.log1p(counts) * idf)
    lang = np.array(rows["lang"].to_pylist())
    names = sorted(set(lang.tolist()))
    groups = [_clustered(vectors[lang == name], CLUSTERS) for name in names]
    centres, owner = np.vstack(groups), np.repeat(np.arange(len(names)), [len(g) for g in groups])
    near = vectors @ centres.T
    nearest = near.argmax(axis=1)
    least = np.array([np.quantile(near[nearest == j, j], REJECTED) if (nearest == j).any() else 1 for j in range(len(centres))])
    return Centroids(names, owner, centres.astype(np.float32), idf, np.maximum(least, 0.01))


def _has_letter(block: Block, texts: pa.Array) -> np.ndarray:
    lower = _LOWER[block.data]
    found = np.concatenate(([0], np.cumsum((lower >= 97) & (lower <= 122))))
    has = found[block.offsets[1:]] > found[block.offsets[:-1]]
    for i in np.flatnonzero(~has):
        has[i] = any(c.isalpha() for c in texts[block.first + int(i)].as_py() or "")
    return has


def identified(docs: DataFrame, model: Centroids | None) -> DataFrame:
    """(doc_id, lang_pred, score, accepted) for each row of docs (doc_id, text, ...).

    score lies between 0 and 1 and says how clearly the nearest language leads.
    accepted is false for texts unlike all training texts; they keep their nearest
    language. A text that is null or has no letter is 'und', with score 0, and so is
    every text without a model.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for block in blocks(batch["text"], 1 << 18):
                n = len(block.offsets) - 1
                names, score, accepted = ["und"] * n, np.zeros(n), np.zeros(n, dtype=bool)
                if known is not None:
                    near = _unit(np.log1p(_counts(block)) * known.idf) @ known.vectors.T
                    by_language = np.stack([near[:, known.owner == k].max(axis=1) for k in range(len(known.languages))], axis=1)
                    lead = np.exp(SHARPNESS * (by_language - by_language.max(axis=1, keepdims=True)))
                    has = _has_letter(block, batch["text"])
                    names = [known.languages[k] if h else "und" for k, h in zip(by_language.argmax(axis=1), has)]
                    score = np.where(has, 1 / lead.sum(axis=1), 0).astype(np.float64)
                    accepted = has & (near.max(axis=1) >= known.least[near.argmax(axis=1)])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(block.first, n), pa.array(names, type=pa.string()), pa.array(score), pa.array(accepted)],
                    names=["doc_id", "lang_pred", "score", "accepted"])

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id bigint, lang_pred string, score double, accepted boolean")
