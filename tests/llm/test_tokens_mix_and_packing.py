"""Token files and packing as round trips, the source mix against a plain resharing."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import corpus_pipeline
from comove.llm import id_files, mixing, packing
from comove.llm.tokens import encoder


def plain_ids(vocabulary, text, end):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.encode_special_tokens = True
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end]


def test_words_give_the_ids_of_whole_texts(vocabulary):
    r = random.Random(5)
    parts = [" ", "a", "B", "1", "\n", "\t", "'s", "é", "漢", ".", " ", "🙂", "<|endoftext|>"]
    texts = [None, "", *("".join(r.choices(parts, k=r.randint(1, 40))) for _ in range(3000))]
    found = [x.tolist() for x in encoder(vocabulary).encode(pa.array(texts))]
    from tokenizers import Tokenizer

    whole = Tokenizer.from_str(vocabulary)
    whole.encode_special_tokens = True
    assert found == [x.ids for x in whole.encode_batch([t or "" for t in texts], add_special_tokens=False)]


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(-(2**63), 2**63 - 1), st.lists(st.integers(0, 2**32 - 1), max_size=30)), max_size=6))
def test_chunks_are_read_back_as_written(documents):
    doc_ids, ids = [d for d, _ in documents], [np.array(x, np.uint32) for _, x in documents]
    found = id_files.decode_chunk(id_files.encode_chunk(doc_ids, ids, 7), 7)
    assert found[0] == doc_ids
    assert [x.tolist() for x in found[1]] == [x.tolist() for x in ids]


def test_id_files_hold_every_document_in_order(odd_docs, no_docs, vocabulary):
    found = sorted(id_files.read_ids(id_files.write_ids(odd_docs, vocabulary)).collect(), key=lambda r: r.start)
    docs = sorted(odd_docs.collect(), key=lambda r: (-(2**63) if r.doc_id is None else r.doc_id, r.text or ""))
    start = 0
    for row, doc in zip(found, docs, strict=True):
        ids = plain_ids(vocabulary, doc.text, 0)
        assert (row.start, row.n_tokens, list(row.ids)) == (start, len(ids), ids)
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert id_files.read_ids(id_files.write_ids(no_docs, vocabulary)).count() == 0


def test_sequences_hold_every_token_once(odd_docs, no_docs, vocabulary):
    sequences = packing.pack(odd_docs, vocabulary, size=100).collect()
    held = defaultdict(list)
    for row in sequences:
        ids, at = np.frombuffer(row.ids, "<u4"), 0
        assert len(ids) == row.n_tokens <= 100
        for p in sorted(row.pieces, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
            held[p.doc_id].append((p.start, ids[p.offset : at].tolist()))
        assert at == len(ids)
    total = 0
    for doc_id in {r.doc_id for r in odd_docs.collect()}:
        texts = [r.text for r in odd_docs.collect() if r.doc_id == doc_id]
        want = sorted(x for t in texts for x in plain_ids(vocabulary, t, 2))
        assert sorted(x for _, piece in held[doc_id] for x in piece) == want
        total += len(want)
    assert len(sequences) <= total / 100 * 1.02 + 2
    assert packing.pack(no_docs, vocabulary).count() == 0


def test_placements_are_read_from_the_tokens(spark, odd_docs, vocabulary):
    packed = packing.pack(odd_docs, vocabulary, size=100)
    given = {(r.sequence_id, p.offset): (p.length, p.ids_crc32) for r in packed.collect() for p in r.pieces}
    assert {(r.sequence_id, r.offset): (r.length, r.ids_crc32) for r in packing.placements(packed).collect()} == given
    spoilt = packing.placements(packed.withColumn("ids", F.lit(b"")))
    assert {r.length for r in spoilt.collect()} == {0}


def test_the_last_stage_returns_the_tokens(spark, odd_docs):
    name, stage = corpus_pipeline.STAGES[-1]
    found = stage(spark, odd_docs, "").collect()
    assert name == "packed sequences" and found
    assert all(len(r.ids) == 4 * r.n_tokens == 4 * sum(p.length for p in r.pieces) for r in found)


@settings(deadline=None)
@given(st.lists(st.integers(1, 50), max_size=80))
def test_best_fit_fills_bins(lengths):
    bins = packing.best_fit(np.array(lengths, np.int64), 50)
    assert sorted(i for b in bins for i in b) == list(range(len(lengths)))
    filled = sorted(sum(lengths[i] for i in b) for b in bins)
    assert not filled or filled[-1] <= 50
    assert len(filled) < 2 or filled[0] + filled[1] > 50  # no two bins could have been one


def plain_targets(sizes, share=1.5, most=2.0, weights=(5, 2, 1)):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    left, out, still = share * sum(sizes.values()), {}, set(names)
    while still:
        level = left / sum(weight[s] for s in still)
        above = {s for s in still if weight[s] * level > most * sizes[s]}
        if not above:
            return out | {s: weight[s] * level for s in still}
        out |= {s: most * sizes[s] for s in above}
        left -= sum(most * sizes[s] for s in above)
        still -= above
    return out


def test_targets_equal_repeated_resharing(spark):
    r = random.Random(3)
    for n in (1, 2, 7, 12):
        sizes = {s: r.choice([0, 3, 50, 1000, 40_000]) for s in [None, *"abcdefghijklm"][:n]}
        rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        found = {x.source: x.target for x in mixing.targets(rows).collect()}
        want = plain_targets(sizes)
        assert all(abs(found[s] - want[s]) < 1e-6 * (1 + want[s]) for s in sizes)


def test_the_mix_comes_near_its_targets(spark, odd_docs, no_docs):
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", "repeat('word ', cast(1 + id * 7 % 90 AS int)) AS text", "concat('s', id % 4) AS source")
    found = mixing.copies(docs).collect()
    taken = defaultdict(int)
    for row in found:
        taken[row.source, row.target] += row.taken
        assert row.taken <= 2 * row.size
    assert all(abs(n - target) <= 0.02 * target for (_, target), n in taken.items())
    assert sorted(found) == sorted(mixing.copies(docs.repartition(7)).collect())
    assert mixing.mix(docs).count() == sum(r.copies for r in found)
    assert mixing.mix(odd_docs).columns == odd_docs.columns
    assert mixing.copies(odd_docs).count() == odd_docs.count()
    assert mixing.copies(no_docs).count() == 0
