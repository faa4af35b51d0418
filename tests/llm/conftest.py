"""Small document tables for the text operators. All texts are made up for the tests."""

import os
import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def tokenizer_json():
    def read(name):
        with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
            return file.read()

    return read


@pytest.fixture(scope="session")
def make_docs(spark):
    """A documents table of the given texts, with ids from 0, two sources and an extra column ``n_words``."""

    def make(texts):
        rows = [(n, text, "en", None if n % 5 == 4 else f"s{n % 2}", None) for n, text in enumerate(texts)]
        df = spark.createDataFrame(rows, DOCUMENTS).repartition(3)
        return df.selectExpr("*", "'x' AS n_words", "1 AS size")

    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Missing, empty, blank and repeated texts, unusual characters, and a very long one."""
    rng = random.Random(7)
    parts = ["the", "Of", "ein", " ", "  ", "\n", "\t", "\x0b", "\x1c", "\xa0", "é", "É", "ß", "中文", "🙂", "'s", "12", "#", "$", "!", "."]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(60)]
    words = ["alpha", "beta", "gamma", "delta", "omega"]
    lines = [" ".join(rng.choices(words, k=rng.randint(1, 9))) for _ in range(12)]
    texts += ["\n".join(rng.choices(lines, k=rng.randint(1, 12))) for _ in range(20)]
    return [None, "", " ", "\n\n", "one", "one", *texts, " ".join(rng.choices(words, k=30_000))]
