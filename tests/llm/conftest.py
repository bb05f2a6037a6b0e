"""Fixtures of the corpus tests: brute force on small invented rows, and the tokenizer folder."""

from __future__ import annotations

import os

import pytest

TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "Two words",
    "two WORDS",
    "É é it's we'll  x \n\n y'",
    "repeat " * 300,
    "漢字 and 😀 signs, 1234 ½   end ",
    " ".join(f"w{i}" for i in range(200)),
    " ".join(f"w{i}" for i in range(199)) + " other",
    " ".join(f"w{i}" for i in range(0, 400, 2)),
    "long" * 9000 + " tail\nwith lines " * 2000,
]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Invented rows with NULL, empty, blank, repeated, equal and very long texts, and columns whose names clash."""
    rows = [(i, t, "key", 1) for i, t in enumerate([*TEXTS, *TEXTS[4:7]])]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, n_tokens int").repartition(3)


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.where("false")


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]
