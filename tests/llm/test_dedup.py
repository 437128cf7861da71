"""Duplicate removal against brute force over small tables."""

import hashlib
import re
from collections import Counter

from bizmetrics.llm import line_dedup, near_dedup, substring_dedup

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    words = WORD.findall((text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(texts):
    """Smallest index reachable over pairs that share three quarters of their shingles."""
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return group


def edited(text, places):
    words = text.split()
    for i in places:
        words[i] = f"edit{i}"
    return " ".join(words)


def test_near_duplicates_equal_brute_force(spark, sentence):
    base = sentence(5, 120)
    texts = [edited(base, range(k % 7, 120, 20 + k)) for k in range(40)]                 # one family, centre not among them
    texts += [edited(sentence(6, 60), [k, 59 - k]) for k in range(12)]
    texts += [" ".join(base.split()[:n]) for n in range(40, 120, 4)]                      # ever longer beginnings
    texts += [sentence(100 + k, 50) for k in range(20)] + [base, base, "A b c", "a B c", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r for r in near_dedup.near_duplicates(docs).collect()}
    assert [got[i].component_id for i in range(len(texts))] == components(texts)
    assert [got[i].n_shingles for i in range(len(texts))] == [len(shingles(t)) for t in texts]
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_near_dedup_keeps_one_of_each_group_and_all_columns(odd_docs, no_docs):
    kept = near_dedup.deduplicated(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 3, 4, 5, 6, 7, 9, 10, 11, 12]
    assert near_dedup.deduplicated(no_docs).count() == 0


def without_repeats(texts, length=200):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(b[i:i + length] for b in raw for i in range(len(b) - length + 1))
    out = []
    for b in raw:
        gone = bytearray(len(b))
        for i in range(len(b) - length + 1):
            if seen[b[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        out.append((len(b), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(bytes(c for c, g in zip(b, gone) if not g)).hexdigest()))
    return out


def test_repeated_strings_equal_brute_force(spark, sentence, monkeypatch):
    base = sentence(8, 200)
    texts = [sentence(20, 30) + base[300:300 + n] + sentence(21 + n, 30) for n in (198, 199, 200, 201, 260, 500)]
    texts += [base, edited(base, [50, 120]), "ab" * 400, "x" * 199, "x" * 200, "x" * 201, "é" * 150, None, "", sentence(9, 40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for wide in (20_000, 1):  # the second splits every bucket further
        monkeypatch.setattr(substring_dedup, "WIDE", wide)
        got = substring_dedup.without_repeats(docs).orderBy("doc_id").collect()
        assert [(r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got] == without_repeats(texts)


def test_repeated_strings_in_odd_rows(odd_docs, no_docs):
    got = substring_dedup.without_repeats(odd_docs).collect()
    assert len(got) == odd_docs.count()
    assert {r.n_removed for r in got if r.doc_id == 12} == {5000}
    assert substring_dedup.without_repeats(no_docs).count() == 0


def test_later_passage_goes_and_the_first_stays(spark, sentence):
    passage = "\n".join(sentence(k, 20) for k in (31, 32, 33))
    short = sentence(34, 30)
    texts = [f"{sentence(35, 10)}\n{passage}", f"{passage}\n{sentence(36, 10)}\n{short}", f"{short}\nend", sentence(37, 60), None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r for r in line_dedup.without_repeated_lines(docs).collect()}
    assert got[0].text == texts[0]
    assert got[1].text == f"{sentence(36, 10)}\n{short}" and got[1].removed_lines == [0, 1, 2]
    assert [got[i].text for i in (2, 3, 4)] == texts[2:]


def repeated_lines(texts, least=50):
    """Lines of all runs of `least` words or more that occur earlier, by comparing every run."""
    seen, out = {}, []
    for k, text in enumerate(texts):
        lines = [(i, x.strip(), len(x.split())) for i, x in enumerate(text.split("\n")) if x.split()]
        gone = set()
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                if sum(n for *_, n in lines[a:b]) >= least:
                    doc, end = seen.setdefault(tuple(x for _, x, _ in lines[a:b]), (k, b))
                    if doc != k or a >= end:
                        gone |= {i for i, *_ in lines[a:b]}
        out.append(sorted(gone))
    return out


def test_repeated_passage_goes_to_its_last_line(spark, sentence):
    lines = [sentence(200 + k, n) for k, n in enumerate((60, 40, 3, 20, 35, 1, 70, 2))]
    whole, end = "\n".join(lines), sentence(210, 12)
    texts = [whole, whole, "\n".join([*lines[:2], end]), "\n".join([end, *lines[2:6], "", end]), "\n".join([*lines[3:5], end, *lines[5:]]),
             "\n".join([sentence(211, 9)] * 30), "\n".join([lines[1], lines[2], end, lines[7]]), f"{end}\n{whole}\n{whole}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = [r.removed_lines for r in line_dedup.without_repeated_lines(docs).orderBy("doc_id").collect()]
    assert got[1] == list(range(8)) and got[2] == [0, 1]
    assert got == repeated_lines(texts)


def test_line_dedup_of_odd_rows(odd_docs, odd_texts, no_docs):
    kept = line_dedup.deduplicated(odd_docs)
    assert kept.columns == odd_docs.columns
    rows = [(r.doc_id, r.text) for r in kept.collect()]
    assert (0, None) in rows and (1, "") in rows and rows.count((12, odd_texts[12])) == 2
    assert (None, odd_texts[7]) in rows and 7 not in [i for i, _ in rows]   # a missing id comes first
    assert line_dedup.deduplicated(no_docs).count() == 0
