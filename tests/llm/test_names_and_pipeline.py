"""Columns with any name, speakers that look alike, counts of private data, and the whole pipeline."""

import hashlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from comove.llm import dialogues, near_copies, private_data, quality
from comove.llm.tokens import encoder
from tests.llm.conftest import SCHEMA, prose, rows
from tests.llm.test_copies_privacy_and_language import plain_entities

KINDS = ("email", "ip", "card", "phone")


def test_counts_and_digests_of_private_data_equal_the_plain_patterns(spark):
    # Made-up addresses and numbers, in every order.
    parts = ["zed@mail.example.com", "10.0.0.1", "4111 1111 1111 1111", "+1 (555) 010-0000"]
    texts = [None, "", "nothing", *parts, " and ".join(parts), " and ".join(parts[::-1]), f"{parts[3]}, {parts[3]}; {parts[1]}", f"{parts[2]} é {parts[0]}"]
    found = {r.doc_id: r for r in private_data.private_spans(spark.createDataFrame(rows(texts), SCHEMA)).collect()}
    for i, text in enumerate(texts):
        want = plain_entities(text or "")
        n = Counter(KINDS[kind] for _, kind, _ in want)
        assert [found[i][f"n_{k}"] for k in KINDS] == [n[k] for k in KINDS]
        listed = ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(want))
        assert found[i].spans == listed and found[i].base_sha256 == hashlib.sha256(listed.encode()).hexdigest()


def test_other_columns_may_have_any_name(spark):
    texts = [prose(1, 60), prose(1, 60), prose(2, 60), None, "ask zed@mail.example.com " + prose(3, 30)]
    docs = spark.createDataFrame(rows(texts), SCHEMA).selectExpr("*", *(f"doc_id AS `{c}`" for c in ("_key", "_gone", "gone", "a.b", "terms", "x``y")))
    for kept, ids in ((near_copies.keep_one(docs), {0, 2, 3, 4}), (quality.keep_good(docs), {0, 1, 2, 4}), (private_data.redact(docs), {0, 1, 2, 3, 4})):
        assert kept.columns == docs.columns
        found = kept.collect()
        assert {r.doc_id for r in found} == ids and all(r["a.b"] == r["_key"] == r["x`y"] == r.doc_id for r in found)
    assert quality.ledger(docs).columns[:-10] == [c for c in docs.columns if c != "text"]


def test_perspectives_equal_a_plain_rendering(spark):
    # Made-up turns by speakers whose names look alike.
    turns = [(1, 0, "Bo B", "one"), (1, 1, "Bo_B", "two"), (1, 2, None, "three"), (1, 3, "unknown", "four"), (1, 4, " ", "five"), (1, 5, "system", "rules"),
             (1, 5, "Bo#B", "six"), (2, 0, "Bo_B", "alone"), (2, 1, "system", None)]
    names = {1: {"Bo_B": "Bo_B", "Bo B": "Bo_B#2", "Bo#B": "Bo_B#3", "unknown": "unknown", " ": "unknown#2", None: "unknown#3"}, 2: {"Bo_B": "Bo_B"}}
    want = []
    for conv, turn, role, text in turns:
        for own in names[conv]:
            name = names[conv].get(role, "system")
            as_role = "system" if role == "system" else "assistant" if role == own else "user"
            head = f"<|user name={name}|>\n" if as_role == "user" else f"<|{as_role}|>\n"
            body = f"{text or ''}<|end|>\n"
            learn = (len(head), len(head + body) - 1) if as_role == "assistant" else (0, 0)
            want.append((conv, names[conv][own], turn, as_role, name, head + body, *learn))
    found = dialogues.perspectives(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()
    assert sorted(map(tuple, found)) == sorted(want)


@pytest.fixture
def corpus(spark, scratch_dir):
    texts = [prose(i, 80) for i in range(30)] + [prose(3, 80), "too short", None, "write to zed@mail.example.com " + prose(99, 40)]
    spark.createDataFrame(rows(texts), SCHEMA).write.parquet(f"{scratch_dir}/documents.parquet")
    return scratch_dir


def test_the_pipeline_returns_the_tokens_of_what_it_kept(spark, corpus, vocabulary):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    mixed = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        mixed = stage(spark, mixed, corpus)
        assert mixed.columns == docs.columns
    texts = [r.text for r in mixed.collect()]
    assert texts and not any("@" in x or x == "too short" for x in texts) and set(Counter(texts).values()) <= {1, 2}
    tokens = encoder(vocabulary)
    want = sum(len(tokens._plain([x])[0]) + 1 for x in texts)
    sequences = corpus_pipeline.run(spark, corpus).collect()
    assert sum(len(np.frombuffer(r.ids, "<u4")) for r in sequences) == want
