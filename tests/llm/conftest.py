"""Small corpora that tests build, odd rows included. All texts are made up for the tests."""

from __future__ import annotations

import pytest

from made_up import prose

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, target string, _size int"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Builds a documents table from (doc_id, text, lang, source) rows; two more columns carry clashing names."""

    def make(rows):
        full = [(i, t, lang, src, None if t is None else len(t), "x", 1) for i, t, lang, src in rows]
        return spark.createDataFrame(full, COLUMNS)

    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Null, empty, blank, short, very long and repeated texts, null sources, and a null and a repeated id."""
    long_text = prose(1, 60_000)
    return [
        (1, None, "en", "b"),
        (2, "", "en", None),
        (3, " \t\n\x0b ", None, "b"),
        (4, "one", "en", "a"),
        (5, "Zwei Wörter hier", "de", "a"),
        (6, long_text, "en", "a"),
        (7, long_text, "en", "b"),
        (8, prose(2, 300), "en", "c"),
        (8, prose(2, 300), "en", "c"),
        (None, prose(3, 120), None, None),
        (9, prose(4, 80) + "\n" + prose(4, 80) + "\n" + prose(5, 70), "en", "c"),
        (10, "A B C " * 40, "en", "é"),
    ]
