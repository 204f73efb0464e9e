"""Small tables for the operators on training data. All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, id string, key int, part string, n_chars long"


def prose(seed: int, words: int) -> str:
    """Words of random syllables, so that two seeds have no run of words in common."""
    r = random.Random(seed)
    return " ".join("".join(r.choice("an the is re no mi la to ve ku".split()) for _ in range(r.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_rows():
    """Nulls in every column, empty and blank texts, repeated rows, a repeated id, ties, and a very long text."""
    base = prose(1, 200).split()
    near = " ".join([*base[:100], "changed", *base[101:]])
    texts = [(1, " ".join(base)), (2, near), (3, " ".join(base)), (4, ""), (5, None), (6, "  \n\t "), (None, prose(2, 80)),
             (7, prose(3, 60)), (7, prose(3, 60)), (8, prose(4, 70)), (8, prose(5, 70)), (9, "one two three"),
             (10, "One TWO three"), (11, prose(6, 30_000)), (12, "Ünïcödé – 日本 🎉 'll\r\n" * 20), (None, None)]
    return [(k, t, None, "x", 1, "p", None) for k, t in texts]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizers():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder
