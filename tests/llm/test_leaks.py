"""Benchmark leaks against a search of every window at every place."""

import hashlib
import random
import re

from comove.llm import leaks
from tests.llm.conftest import SCHEMA, rows

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain(texts, items, window=10):
    out = {}
    for doc_id, text in texts:
        own, hit, ids = WORDS.findall(lower(text)), set(), set()
        for item_id, item in items:
            given = WORDS.findall(lower(item))
            size = min(window, len(given))
            for i in range(len(given) - size + 1 if given else 0):
                for at in range(len(own) - size + 1):
                    if own[at : at + size] == given[i : i + size]:
                        hit |= set(range(at, at + size))
                        ids |= {str(item_id)} - {"None"}
        listed = ",".join(sorted(ids))
        out[doc_id] = len(own), len(hit), len(ids), hashlib.sha256(listed.encode()).hexdigest(), bool(hit)
    return out


def test_leaks_equal_a_search_everywhere(spark):
    r = random.Random(7)
    few = ["a", "b", "É", "ö1"]
    items = [(i, " ".join(r.choice("abcdefgh") + r.choice("xyz") for _ in range(r.randint(11, 40)))) for i in range(30)]
    items += [(100, "Two words"), (101, ""), (102, None), (103, "one"), (11, "six short words, no more here"), (None, "nobody asks for this item at all"),
              (3, items[5][1]), (104, items[5][1]), (105, " ".join(r.choice(few) for _ in range(14)))]
    texts = [None, "", " .,", "one", "Two\nWORDS!", "x" * 50_000, " ".join(r.choice(few) for _ in range(3000)), "one " * 40]
    for _ in range(60):
        whole = (r.choice(items)[1] or "").split()
        cut = whole[r.randint(0, 3) : len(whole) - r.randint(0, 12)]
        texts.append(" ".join([*(r.choice("pqr") for _ in range(r.randint(0, 9))), *cut, r.choice(["end", "", "(nobody asks: for this ITEM at all)"]), *cut]))
    docs = spark.createDataFrame(rows(texts), SCHEMA).repartition(5).selectExpr("*", "'mine' AS key", "'mine' AS number", "'mine' AS words")
    found = {x[0]: tuple(x)[1:] for x in leaks.leak_report(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert found == plain(list(enumerate(texts)), items)


def test_no_documents_and_no_items(spark, no_docs, odd_docs):
    items = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert leaks.leak_report(no_docs, items).count() == 0
    clean = leaks.leak_report(odd_docs, items.limit(0)).collect()
    assert len(clean) == odd_docs.count() and not any(x.contaminated for x in clean)
    assert leaks.leak_report(odd_docs, items).columns == ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
