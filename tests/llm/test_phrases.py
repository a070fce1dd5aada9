"""Collocations against counting every phrase at every place."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from comove.llm import phrases
from tests.llm.conftest import SCHEMA
from tests.llm.test_leaks import lower


def plain(docs, least, top_n):
    f, n = Counter(), Counter()
    for lang, text in docs:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            own = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(own)
            f.update((lang, *own[i : i + size]) for size in range(1, 6) for i in range(len(own) - size + 1))
    frequent = {x: a for x, a in f.items() if len(x) > 2 and a >= least}
    inside = {(x[0], *x[i : i + size]) for x, a in frequent.items() for size in range(2, len(x) - 1) for i in range(1, len(x) - size + 1)
              if f[(x[0], *x[i : i + size])] <= a}
    out = []
    for x, a in frequent.items():
        if x not in inside:
            cuts = [(1000 * a * n[x[0]] // (f[x[: k + 1]] * f[(x[0], *x[k + 1 :])]), k) for k in range(1, len(x) - 1)]
            score, k = min(cuts)
            out.append((x[0], " ".join(x[1:]), a, f[x[: k + 1]], f[(x[0], *x[k + 1 :])], n[x[0]], score))
    ranked = []
    for lang in n:
        own = sorted((x for x in out if x[0] == lang), key=lambda x: (-x[6], -x[2], x[1].encode()))[:top_n]
        ranked += [(lang, i, *x[1:]) for i, x in enumerate(own, 1)]
    return sorted(ranked)


@pytest.mark.parametrize("dense", [4, 1 << 16])
def test_collocations_equal_counting_everything(spark, monkeypatch, dense):
    monkeypatch.setattr(phrases, "_DENSE", dense)
    monkeypatch.setattr(phrases, "_TILE", 4 if dense == 4 else 1024)
    monkeypatch.setattr(phrases, "_TEXT_BYTES", 4000)
    r = random.Random(3)
    common, fixed = ["the", "OF", "é", "b-c", "\x00x", "🙂"], ["New York City Hall", "by and large", "in spite of the rain"]

    def text():
        return "".join((r.choice(fixed) if r.random() < 0.2 else r.choice(common)) + r.choice([" "] * 8 + ["  ", "\t ", ". ", "\n", ",", " ;"]) for _ in range(r.randint(1, 80)))

    docs = [(r.choice(["en", "fr", None, "und"]), text()) for _ in range(150)] + [("en", None), ("de", ""), ("xx", " . \n"), ("en", text() * 300)]
    given = spark.createDataFrame([(i, text, lang, None, 0) for i, (lang, text) in enumerate(docs)], SCHEMA).repartition(4).withColumn("phrase", F.lit("mine"))
    found = phrases.collocations(given, least=12, top_n=60)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    want = plain(docs, 12, 60)
    assert sorted(map(tuple, found.collect())) == want and len(want) > 100


def test_large_products_are_exact(spark):
    a, n, low, high = 123_456_789_012, 9_999_999_999_999, 123_456_789_013, 223_456_789_013
    got = spark.createDataFrame([(a, n, low, high)], "a long, n long, l long, r long").selectExpr(
        "(1000 * cast(a AS decimal(19, 0)) * cast(n AS decimal(19, 0))) div (cast(l AS decimal(19, 0)) * cast(r AS decimal(19, 0)))").first()[0]
    assert got == 1000 * a * n // (low * high)


def test_pairs_of_dense_and_sparse_tiles():
    r = np.random.default_rng(1)
    left, right = (r.zipf(1.3, 300_000) % 5000 for _ in range(2))
    want = Counter(zip(left.tolist(), right.tolist(), strict=True))
    a, b, n = phrases.count_pairs(left, right, 5000)
    assert dict(zip(zip(a.tolist(), b.tolist(), strict=True), n.tolist(), strict=True)) == want


def test_no_documents(spark, no_docs, odd_docs):
    assert phrases.collocations(no_docs).count() == 0
    assert phrases.collocations(odd_docs).count() > 0


def test_counts_of_hashes_are_dealt_in_five_bytes_each():
    hashes = np.sort(np.random.default_rng(1).integers(0, 2**64, 5_000, np.uint64))
    n = np.arange(5_000) % 300 + 1
    rows = list(phrases.packed(hashes, n, 6, 100))
    assert len(rows) == 64 and sum(len(x) + len(y) for _, x, y in rows) == 5 * 5_000
    own, counts = map(np.concatenate, zip(*(phrases.unpacked(*row, 100) for row in rows)))
    assert (own % 2**32 == hashes % 2**32).all() and (own >> np.uint64(32) == hashes >> np.uint64(58)).all()
    assert (counts == np.minimum(n, 100)).all()
