"""Small document tables made for the tests."""

import re

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """A documents table from (doc_id, text) pairs; the other columns are made up."""
    def make(rows, **columns):
        return spark.createDataFrame(
            [(i, t, columns.get("lang", "en"), columns.get("source", "src"), len(t or "")) for i, t in rows], SCHEMA)
    return make


@pytest.fixture(scope="session")
def words_of():
    """The words of a text: runs of bytes other than ASCII white space."""
    def split(text, lower=False):
        data = (text or "").encode()
        if lower:
            data = re.sub(rb"[A-Z]", lambda m: m[0].lower(), data)
        return [w for w in re.split(rb"[ \t-\r]+", data) if w]
    return split


#: Null, empty, blank and very long texts, repeated rows and ids, odd white space and scripts.
ODD_ROWS = [
    (1, None), (2, ""), (3, " \n\t "), (4, "one"), (4, "one"), (4, "other text under the same id"), (None, "a row without id"),
    (5, "tab\tand\x0bvertical\r\nline\x0c  end "), (6, "no break   space ünï çødé 漢字 \U0001f600"), (7, "a " * 30_000), (8, "x" * 100_000),
    (9, "<|endoftext|> as text"), (10, "12345 67890 --- !!!"),
]


@pytest.fixture(scope="session")
def odd_docs(make_docs):
    return make_docs(ODD_ROWS)


@pytest.fixture(scope="session")
def no_docs(make_docs):
    return make_docs([])
