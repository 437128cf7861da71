"""Quality rules and benchmark decontamination."""

import re
from collections import Counter

from bizmetrics.llm import decontaminate, quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_measures_equal_plain_python(odd_docs, odd_texts):
    got = {r.doc_id: r for r in quality.measures(odd_docs).collect() if r.doc_id is not None}
    for i, text in enumerate(odd_texts):
        text = text or ""
        words = WORD.findall(text)
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        seen = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if seen[w] > 1 for j in range(5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        expected = (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))
        row = got[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected
        assert row.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_outliers_are_rejected_and_the_bulk_stays(spark, sentence):
    clean = [(i, sentence(i, 40 + i % 60).capitalize() + ".", "xx", "s") for i in range(400)]
    junk = [(1000 + i, " ".join(w + "###" for w in sentence(i, 60).split()), "xx", "s") for i in range(60)]
    docs = spark.createDataFrame(clean + junk, "doc_id bigint, text string, lang string, source string")
    kept = {r.doc_id for r in quality.accepted(docs).collect()}
    assert not {i for i, *_ in junk} & kept
    assert len(kept) >= 396


def test_outliers_of_small_tables_and_rare_languages_are_rejected(spark, sentence):
    def rows(first, n, lang, mark=""):
        return [(first + i, " ".join(w + mark for w in sentence(first + i, 60).split()), lang, "s") for i in range(n)]
    rare = rows(1000, 20, "yy") + rows(2000, 4, "yy", "###")
    for others in ([], rows(0, 250, "xx")):
        docs = spark.createDataFrame(others + rare, "doc_id bigint, text string, lang string, source string")
        kept = {r.doc_id for r in quality.accepted(docs).collect()}
        assert {i for i, *_ in rare} & kept == set(range(1000, 1020))


def test_quality_of_odd_rows(odd_docs, no_docs):
    rows = quality.judged(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert {r.doc_id for r in rows if r.kept} == {None, 6, 7, 8, 9}
    assert quality.accepted(odd_docs).columns == odd_docs.columns
    assert quality.accepted(no_docs).count() == 0


def test_benchmark_passage_is_found_despite_edits(spark, sentence, odd_docs, no_docs):
    item = sentence(50, 40)
    words = item.split()
    words[13] = words[27] = "changed"
    texts = [f"{sentence(51, 100)} {item} {sentence(52, 20)}", f"{sentence(53, 30)} {' '.join(words).upper()}", sentence(54, 200),
             " ".join(item.split()[:8]), None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(1, item), (2, "too short to tell"), (3, None)], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): (r.first_word, r.n_words, r.n_equal)
             for r in decontaminate.benchmark_passages(docs, benchmark).collect()}
    assert found == {(0, 1): (100, 40, 40), (1, 1): (30, 40, 38)}
    assert sorted(r.doc_id for r in decontaminate.decontaminated(docs, benchmark).collect()) == [2, 3, 4]
    assert decontaminate.decontaminated(odd_docs, benchmark).count() == odd_docs.count()
    assert decontaminate.decontaminated(odd_docs, benchmark.limit(0)).count() == odd_docs.count()
    assert decontaminate.decontaminated(no_docs, benchmark).count() == 0


def test_benchmark_passage_in_capitals_is_found_in_any_alphabet(spark, sentence):
    items = ["él pidió más café según costumbre después añadió azúcar también limón y canela allí",
             "größere Straßen führen über schöne Brücken während kühle Flüsse äußerst träge vorüberfließen müssen",
             "давно уже стоит тёплая погода и дети снова весело играют возле старой реки вечером"]
    docs = spark.createDataFrame([(i, f"{sentence(60 + i, 20)} {t.upper()}") for i, t in enumerate(items)], "doc_id bigint, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    found = {(r.doc_id, r.item_id, r.first_word, r.n_words, r.n_equal) for r in decontaminate.benchmark_passages(docs, benchmark).collect()}
    assert found == {(i, i, 20, len(t.split()), len(t.split())) for i, t in enumerate(items)}
    assert decontaminate.decontaminated(docs, benchmark).count() == 0
