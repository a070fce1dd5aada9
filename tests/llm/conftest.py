"""Small document tables, made up for the tests."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def rows(texts, sources=("a", "b", None)):
    return [(i, t, "en", sources[i % len(sources)], len(t or "")) for i, t in enumerate(texts)]


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefghij") for _ in range(r.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls, empty and blank texts, a very long one, repeated rows, and columns that clash with results."""
    texts = [None, "", " \n\t", "a", prose(1, 60), prose(1, 60), "line\n" * 30, "é漢🙂 x y  z \n w", prose(2, 40_000), "7 " * 3000]
    given = [*rows(texts), (4, prose(1, 60), "en", "b", 0), (None, "no id here", None, None, None)]
    docs = spark.createDataFrame(given, SCHEMA)
    clashing = "fingerprint", "failed", "node", "size", "copies", "kept", "spans", "range", "row", "_text", "n_words"
    return docs.selectExpr("*", *(f"'mine' AS {c}" for c in clashing))


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def vocabulary():
    from comove.llm.tokens import read_vocabulary, tokenizer_path

    return read_vocabulary(tokenizer_path())
