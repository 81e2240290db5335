"""Small documents for the text operators. All texts are made up for the tests."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, score double, tokens string"


@pytest.fixture()
def documents(spark):
    """A function from texts to a table with two extra columns whose names clash with results."""

    def make(texts, first=1, langs=None):
        rows = [(first + i, t, (langs or ["en"] * len(texts))[i], None if i % 3 else "web", 9.0, "own") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, SCHEMA)

    return make


ODD = [None, "", " \n\t ", "a", "One word more.", "x" * 200_000, "long words here " * 20_000, "same text here", "same text here",
       "é  ü\n\n  <|endoftext|> tail "]


@pytest.fixture()
def odd(documents):
    """Null, empty, blank, tiny, very long and repeated texts."""
    return documents(ODD)
