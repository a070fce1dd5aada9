"""Ranked search against scoring every document for every item."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from comove.llm import search
from tests.llm.conftest import SCHEMA, rows
from tests.llm.test_leaks import WORDS, lower


def plain(texts, items, top_n=10):
    docs = [(i, Counter(WORDS.findall(lower(t)))) for i, t in texts]
    docs = [(i, c, c.total()) for i, c in docs if c]
    n_docs, n_words = len(docs), sum(n for _, _, n in docs)
    df = Counter(t for _, c, _ in docs for t in c)
    out = []
    for item_id, text in items:
        scores = []
        for i, c, n in docs:
            m = 100 - 75 + 75 * n * n_docs // n_words
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m))
                        for t in WORDS.findall(lower(text)) if c[t])
            if score and i is not None:
                scores.append((-score, i))
        out += [(item_id, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:top_n], 1)]
    return sorted(out)


@pytest.mark.parametrize("held", [7, 4096])
def test_ranks_equal_scoring_everything(spark, monkeypatch, held):
    monkeypatch.setattr(search, "HELD_DOCUMENTS", held)
    monkeypatch.setattr(search, "_SHORT", 4)
    monkeypatch.setattr(search, "BLOCK_WORDS", 60)
    r = random.Random(5)
    common, rare = ["the", "of", "É", "a1"], [f"w{i}" for i in range(60)]

    def text(n):
        return " ".join(r.choice(common if r.random() < 0.6 else rare) for _ in range(n))

    texts = [text(r.randint(1, 60)) for _ in range(300)] + [text(20_000), None, "", "The THE the", "..."]
    texts += [texts[0]] * 40 + ["of w1 w2"] * 30
    items = [(i, text(r.randint(1, 25))) for i in range(12)] + [(50, None), (51, ""), (52, "nowhere"), (53, "of w1 w2"), (54, texts[0])]
    given = [*rows(texts), (None, "w1 w1 w1 w2", None, None, 0)]
    docs = spark.createDataFrame(given, SCHEMA).repartition(3).selectExpr("*", "'mine' AS key", "'mine' AS rank", "'mine' AS terms")
    found = search.search(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted(map(tuple, found)) == plain([(x[0], x[1]) for x in given], items)


def test_no_documents_and_no_items(spark, no_docs, odd_docs):
    items = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert search.search(no_docs, items).count() == search.search(odd_docs, items.limit(0)).count() == 0
    assert search.search(odd_docs, items).count() > 0


def test_few_documents_are_scored():
    # One document in a thousand has the rare word, so nearly all intervals can be left out.
    n = 4096
    rare = np.arange(0, n, 1000)
    document, term = np.concatenate([np.arange(n), rare]), np.concatenate([np.zeros(n, np.int64), np.ones(len(rare), np.int64)])
    held = search.Postings(np.arange(n), document, term, np.full(len(term), 500_000), 2)
    best, scored = search.Best(3), []
    held._score = lambda weights, start, end, best, own=held._score: (scored.append(int((end - start).max(initial=0))), own(weights, start, end, best))
    held.search(np.array([0, 1]), np.array([1, 1000]), best)
    assert best.ids.tolist() == [0, 1000, 2000] and sum(scored) < n / 4
