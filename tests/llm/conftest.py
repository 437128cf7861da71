"""Small document tables for the corpus jobs. All texts are made up for these tests."""

import os
import random

import pytest

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, hash string"


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def sentence():
    """Deterministic invented prose: sentence(seed, words)."""
    def build(seed: int, n: int) -> str:
        rng = random.Random(seed)
        return " ".join("".join(rng.choice("bdklmnrst") + rng.choice("aeiou") for _ in range(rng.randint(1, 4))) for _ in range(n))
    return build


@pytest.fixture(scope="session")
def odd_texts(sentence):
    """Null, empty, blank, short, repetitive, very long, repeated and non-Latin texts."""
    long = sentence(1, 30_000)
    return [None, "", " \t\n", "one", "one two three four", "word " * 500, long, sentence(2, 80), sentence(2, 80),
            sentence(3, 40) + "\n" + sentence(2, 80), "Привет, мир! " * 30, "123 456 *** !!!", "a" * 5000]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The texts above with an extra column; the last row comes twice and one row has no id."""
    rows = [(i, t, "en" if i % 2 else None, None if i % 3 else "s", None, "x") for i, t in enumerate(odd_texts)]
    return spark.createDataFrame([*rows, rows[-1], (None, odd_texts[7], None, None, None, None)], DOCS).coalesce(2).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
