"""Ranked search for words: the best documents for every item of a query set.

1. Every text is read once. What is kept of it is its number of words and how
   often it has each word that an item asks for.
2. A task holds some thousand documents at a time, as one posting list for each
   word. A list has a sparse table, which tells the largest impact between any
   two documents at once.
3. For an item, the answers of its words' tables add up to a bound for all
   documents of an interval. The most promising intervals come first: each is
   split at the document with the largest impact, which is scored, and what lies
   before and after it gets bounds of its own. Short intervals are scored whole.
   An interval that can't reach the best documents so far is left out.
4. The best of all tasks are ranked together.

The query set may be of any size: it is answered in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comove.llm import words
from comove.llm.shared import BitFilter, parts, stored

#: Best documents of each item; documents that a task holds at once; and distinct words of the items of a block.
TOP_N, HELD_DOCUMENTS, BLOCK_WORDS = 10, 4096, 200_000
#: Intervals that are split at once, and the documents of an interval that is scored whole.
_AT_ONCE, _SHORT = 32, 64


def _counted(table: DataFrame, key: str, some: BitFilter | None = None) -> DataFrame:
    """``key, n, terms, counts``: each text's number of words, and which it has how often, as hashes; only ``some`` if given."""
    kind = table.schema[key].dataType.simpleString()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in parts(batch, batch.column(1)):
                found = words.split(texts)
                spelled = words.word_hashes(found.spellings)
                wanted = some.passes(spelled) if some else np.ones(len(spelled), bool)
                text = np.repeat(np.arange(len(texts)), found.sizes)
                kept = wanted[found.codes]
                pairs, n = np.unique(text[kept] * max(1, len(spelled)) + found.codes[kept], return_counts=True)
                of, code = np.divmod(pairs, max(1, len(spelled)))
                ends = pa.array(np.searchsorted(of, np.arange(len(texts) + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array(found.sizes, pa.int64()), pa.ListArray.from_arrays(ends, pa.array(spelled[code].view(np.int64))),
                    pa.ListArray.from_arrays(ends, pa.array(n, pa.int32())),
                ], names=["key", "n", "terms", "counts"])

    given = table.select(F.col(key).alias("key"), F.col("text").cast("string").alias("text"))
    return given.mapInArrow(rows, f"key {kind}, n long, terms array<long>, counts array<int>")


@dataclass
class Best:
    """An item's best documents so far, best first: higher scores, then smaller ids."""

    size: int
    scores: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        first = np.lexsort((ids, -scores))[: self.size]
        self.scores, self.ids = scores[first], ids[first]

    def open_to(self, bounds: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Whether documents with at most these scores and at least these ids could still come in."""
        if len(self.ids) < self.size:
            return bounds > 0
        return (bounds > self.scores[-1]) | ((bounds == self.scores[-1]) & (ids < self.ids[-1]))


class Postings:
    """The posting lists of some documents, in ascending order of their ids, with a sparse table of the largest impacts.

    Lists lie one after another, and so do their tables. An entry holds an
    impact and its place, so that the largest one also tells its document.
    """

    def __init__(self, ids: np.ndarray, document: np.ndarray, term: np.ndarray, impact: np.ndarray, n_terms: int):
        """``document``, ``term`` and ``impact`` of each posting: places in ``ids`` and below ``n_terms``."""
        order = np.argsort(ids, kind="stable")
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        self.ids, self.n = ids[order], len(ids)
        keys = term * self.n + place[document]
        order = np.argsort(keys)
        # One more at the end, which belongs to no term.
        self.keys = np.append(keys[order], n_terms * self.n)
        self.documents, self.impacts = self.keys % self.n, np.append(impact[order], 0)
        self.ends = np.searchsorted(self.keys, np.arange(n_terms + 1) * self.n)
        longest = int(np.diff(self.ends).max(initial=1))
        self.tables = np.zeros((longest.bit_length(), len(self.keys)), np.int64)
        self.tables[0] = (self.impacts << 32) | np.arange(len(self.keys))
        for i in range(1, len(self.tables)):
            half = 1 << (i - 1)
            self.tables[i, :-half] = np.maximum(self.tables[i - 1, :-half], self.tables[i - 1, half:])

    def largest(self, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The largest impact between two places of a list, 0 if they are the same, and where it is."""
        size = end - start
        level = np.frexp(np.maximum(size, 1))[1] - 1
        found = np.maximum(self.tables[level, start], self.tables[level, np.maximum(end - (1 << level), 0)])
        return np.where(size > 0, found >> 32, 0), found & 0xFFFFFFFF

    def search(self, terms: np.ndarray, weights: np.ndarray, best: Best) -> None:
        """Let the documents with the largest sums of weighted impacts into ``best``."""
        weights, first = weights[:, None], terms[:, None] * self.n

        def bounded(low, high, start, end):
            impact, place = self.largest(start, end)
            own = weights * impact
            split = self.documents[place[own.argmax(axis=0), np.arange(len(low))]]
            return [low, high, own.sum(axis=0), split, start, end]

        front = bounded(np.zeros(1, np.int64), np.array([self.n]), self.ends[terms][:, None], self.ends[terms + 1][:, None])
        while True:
            kept = np.flatnonzero(best.open_to(front[2], self.ids[front[0]]))
            if not len(kept):
                return
            kept = kept[np.argsort(-front[2][kept], kind="stable")]
            now, later = ([x[..., y] for x in front] for y in (kept[:_AT_ONCE], kept[_AT_ONCE:]))
            short = now[1] - now[0] <= _SHORT
            self._score(weights, *(x[:, short] for x in now[4:]), best)
            low, high, _, split, start, end = (x[..., ~short] for x in now)
            at = np.searchsorted(self.keys, first + split)
            has = self.keys[at] == first + split
            best.add((weights * self.impacts[at] * has).sum(axis=0), self.ids[split])
            low, high = np.concatenate([low, split + 1]), np.concatenate([split, high])
            start, end = np.concatenate([start, at + has], axis=1), np.concatenate([at, end], axis=1)
            some = high > low
            parted = bounded(low[some], high[some], start[:, some], end[:, some]) if some.any() else [x[..., :0] for x in now]
            front = [np.concatenate(x, axis=-1) for x in zip(later, parted, strict=True)]

    def _score(self, weights: np.ndarray, start: np.ndarray, end: np.ndarray, best: Best) -> None:
        """Score all documents that have postings in the given parts of the lists."""
        sizes = (end - start).ravel()
        upto = np.cumsum(sizes)
        at = np.repeat(start.ravel() - upto + sizes, sizes) + np.arange(upto[-1] if len(upto) else 0)
        own = np.repeat(np.broadcast_to(weights, start.shape).ravel(), sizes) * self.impacts[at]
        # Scores are whole numbers below 2**53, so sums of doubles are exact.
        scores = np.bincount(self.documents[at], own, self.n).astype(np.int64)
        good = np.flatnonzero(scores)
        good = good[best.open_to(scores[good], self.ids[good])]
        best.add(scores[good], self.ids[good])


def _answers(index: DataFrame, block: pa.Table, n_docs: int, n_words: int, top_n: int) -> DataFrame:
    """``item, doc_id, score``: for each item of a block its best documents in every task."""
    items, lists = block.column("item").to_numpy(), block.column("terms").combine_chunks()
    term, repeats, n_with = (lists.flatten().field(x).to_numpy() for x in ("term", "n", "n_docs"))
    ends = np.cumsum(pc.list_value_length(lists).to_numpy())[:-1]
    known = np.unique(term)
    terms = np.split(np.searchsorted(known, term), ends)
    rarity = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * x + 1))) for x in n_with.tolist()]
    weights = np.split(repeats * np.array(rarity, np.int64), ends)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(top_n) for _ in items]
        for batch in batches:
            for at in range(0, batch.num_rows, HELD_DOCUMENTS):
                held = _postings(batch.slice(at, HELD_DOCUMENTS), known, n_docs, n_words)
                for own, weighs, found in zip(terms, weights, best, strict=True):
                    held.search(own, weighs, found)
        ids, scores = (np.concatenate([getattr(x, name) for x in best]) for name in ("ids", "scores"))
        item = np.repeat(items, [len(x.ids) for x in best])
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(ids), pa.array(scores)], names=["item", "doc_id", "score"])

    return index.mapInArrow(rows, "item long, doc_id long, score long")


def _postings(batch: pa.RecordBatch, known: np.ndarray, n_docs: int, n_words: int) -> Postings:
    """Posting lists of the ``known`` terms in a batch of counted documents."""
    ids, n, terms, counts = (batch.column(i) for i in range(4))
    term, count = terms.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)
    document = np.repeat(np.arange(len(ids)), np.diff(terms.offsets.to_numpy()))
    place = np.minimum(np.searchsorted(known, term), len(known) - 1)
    has = known[place] == term
    document, count = document[has], count[has]
    length = 25 + 75 * n.to_numpy()[document] * n_docs // max(1, n_words)
    return Postings(ids.to_numpy(), document, place[has], 1_000_000_000 * count // (1000 * count + 8 * length), len(known))


def search(docs: DataFrame, items: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """The best ``top_n`` documents of every item: ``item_id, rank, doc_id, score``.

    Words are runs of letters and digits, A-Z in lower case. A word that few
    documents have weighs more; a document's score grows with how often it has
    an item's words, ever more slowly, and falls with its length. Documents that
    have none of them are not listed. Equal scores go by ascending ``doc_id``.

    Null, empty and blank texts have no words; such items have no rows. Rows that
    repeat a document or an item are documents or items of their own. Documents
    with a null id count, but can't be found. Other columns are not used.
    """
    asked = stored(_counted(items, "item_id").withColumn("item", F.monotonically_increasing_id()).where("n > 0"), "item-terms")
    pairs = asked.select("item", F.explode(F.arrays_zip("terms", "counts")).alias("x")).select("item", F.col("x.terms").alias("term"), F.col("x.counts").alias("n"))
    index = stored(_counted(docs.withColumn("doc_id", F.col("doc_id").cast("long")), "doc_id", BitFilter(pairs.select("term"))), "document-terms")
    n_docs, n_words = index.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequent = index.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n_docs"))
    n_blocks = 1 + (pairs.count() // BLOCK_WORDS)
    queries = stored(pairs.join(frequent, "term").groupBy("item").agg(F.collect_list(F.struct("term", "n", "n_docs")).alias("terms")).withColumn(
        "block", F.pmod(F.xxhash64("item"), F.lit(n_blocks))), "queries")
    found = None
    named = index.where("key is not null")
    for i in range(n_blocks):
        block = queries.where(F.col("block") == i).toArrow()
        if block.num_rows:
            answers = stored(_answers(named, block, n_docs, n_words, top_n), "answers")
            found = answers if found is None else found.unionAll(answers)
    if found is None:
        found = docs.sparkSession.createDataFrame([], "item long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    ranked = found.withColumn("rank", rank).where(F.col("rank") <= top_n)
    return ranked.join(asked.select("item", F.col("key").alias("item_id")), "item").select("item_id", "rank", "doc_id", "score")
