"""Models learned from texts: held-out accuracy and exact counts."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from bizmetrics.llm import language, language_model, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_toxic_words_are_learned(spark, sentence, odd_docs, no_docs):
    # Invented insults stand in for toxic words.
    texts = [sentence(i, 60) + (" zugblat frumpel " if i % 4 == 0 else " ") + sentence(i + 999, 30) for i in range(400)]
    docs = spark.createDataFrame([(i, t, "xx") for i, t in enumerate(texts)], "doc_id bigint, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id bigint, toxic bigint")
    network = toxicity.fit(docs, labels, F.col("doc_id") < 300)
    rows = [r for r in toxicity.scored(docs, network).collect() if r.doc_id >= 300]
    assert sum(r.predicted == (r.doc_id % 4 == 0) for r in rows) >= 97
    odd = toxicity.scored(odd_docs, network).collect()
    assert len(odd) == odd_docs.count() and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in odd)
    assert toxicity.fit(docs, labels.limit(0), F.lit(True)) is None
    assert toxicity.scored(docs, None).agg(F.max("score")).first()[0] == 0
    assert toxicity.scored(no_docs, network).count() == 0


def test_languages_are_told_apart(spark, odd_docs, no_docs):
    # Invented languages with endings of their own.
    words = {"aa": ["baron", "kelon", "mirton", "salon"], "bb": ["vizeya", "truneya", "poleya", "kiteya"]}
    rows = [(i, " ".join(words[k][(i * j + j) % 4] for j in range(1, 30)), k) for i in range(200) for k in ("aa", "bb")]
    docs = spark.createDataFrame([(2 * i + (k == "bb"), t, k) for i, t, k in rows], "doc_id bigint, text string, lang string")
    model = language.learn(docs, F.col("doc_id") < 300)
    got = language.identified(docs, model).join(docs, "doc_id").where("doc_id >= 300")
    assert got.where("lang_pred != lang or not score between 0 and 1").count() == 0
    odd = {r.doc_id: r for r in language.identified(odd_docs, model).collect()}
    assert {i for i, r in odd.items() if r.lang_pred == "und"} == {0, 1, 2, 11}
    assert not odd[10].accepted
    assert language.learn(no_docs, F.lit(True)) is None
    assert {r.lang_pred for r in language.identified(docs, None).collect()} == {"und"}


def test_word_scores_are_exact_and_pairs_help(spark, sentence, odd_docs, no_docs):
    line = sentence(70, 25)
    texts = [f"{line} {sentence(i, 20)}" for i in range(200)] + ["The the", "", None, sentence(999, 10)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r for r in language_model.score_held_out(docs, F.col("doc_id") % 5 != 1).collect()}
    tokens = [[*WORD.findall((t or "").lower()), None] for t in texts]
    seen = Counter(w for i, ws in enumerate(tokens) if i % 5 != 1 for w in ws)
    total, distinct = sum(seen.values()), len(seen)
    for i, words in enumerate(tokens):
        base = sum(math.log10((seen[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(words), sum(w in seen for w in words), total)
        assert math.isclose(got[i].base_score, base, rel_tol=1e-9)
    held = [got[i] for i in range(200) if i % 5 == 1]
    assert all(r.base_score < r.score < 0 for r in held)
    assert language_model.score_held_out(odd_docs, F.lit(True)).count() == odd_docs.count()
    assert language_model.score_held_out(no_docs, F.lit(True)).count() == 0


def test_mixture_is_fitted_on_all_texts_in_any_order(spark, sentence):
    # The first source's words follow each other by chance, the second repeats its phrases.
    phrases = [sentence(k, 6) for k in range(300, 340)]
    loose = " ".join(phrases).split()
    texts = [" ".join(loose[(i * 7 + j * j * (i + 3)) % len(loose)] for j in range(40)) for i in range(500)]
    texts += [" ".join(phrases[(i * 3 + j * (i + 1)) % 40] for j in range(7)) for i in range(500)]
    forth, back = (language_model.learn(spark.createDataFrame([(t,) for t in order], "text string").coalesce(1))[0].weights
                   for order in (texts, texts[::-1]))
    assert max(abs(forth - back)) < 1e-9


def test_filter_grows_with_the_texts_and_is_used_in_groups(spark, sentence, monkeypatch):
    texts = [sentence(k, 200) for k in range(400, 1000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    model, filters, counts = language_model.learn(docs)
    half = language_model.learn(docs.where("doc_id < 300"))[0]
    assert len(filters) == 1 and 1.8 < model.sizes.sum() / half.sizes.sum() < 2.1
    # Pairs that occur once are known, and few of those that never occur seem to be.
    words = [language_model._tokens(b)[0] for b in language_model.blocks(pa.array([texts[0], " ".join(f"absent{k}" for k in range(20_000))]), 1)]
    seen, unseen = language_model._levels(model, filters, [language_model._pairs(w, np.array([0, len(w)]))[1] for w in words])
    assert min(seen) >= 0 and np.mean(unseen >= 0) < 0.02
    whole = {r.doc_id: r.score for r in language_model.scored(docs, model, filters, counts).collect()}
    monkeypatch.setattr(language_model, "GROUP_BYTES", 1 << 16)
    model, filters, counts = language_model.learn(docs)
    assert len(filters) > 4
    parts = {r.doc_id: r.score for r in language_model.scored(docs, model, filters, counts).collect()}
    assert all(math.isclose(parts[i], whole[i], rel_tol=1e-9) for i in whole)
