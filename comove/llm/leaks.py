"""Passages of a benchmark that stand in documents, by a prefix-filtered join of shingle sets.

A passage is what an item has in a window of so many words, or a whole shorter
item. A document leaks it only if it has all of the passage's shingles, so it is
enough to look for one of them, and the rarest one is met least often.

1. Every text is read once. A filter of fixed size knows the shingles of all
   items; only stretches of a document whose shingles all pass are kept.
   Stretches that many documents share become one row.
2. Each passage's shingles are put in order of how many documents have them,
   and the rarest is joined with the stretches.
3. Where it stands in both tells where the passage would begin and end. If that
   lies inside the stretch, the words there are compared with the passage's.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comove.llm import words
from comove.llm.shared import BitFilter, parts, stored

WINDOW, SHINGLE = 10, 5


def _item_words(items: DataFrame) -> DataFrame:
    """``item_id, words, n, shingles``: each item's words with a space between, their number, and its shingles' hashes."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in parts(batch, batch.column(1)):
                found = words.split(texts)
                spelled, hashes = found.spellings.take(pa.array(found.codes)).to_pylist(), found.hashes()
                own = [slice(*x) for x in zip(found.bounds, found.bounds[1:])]
                shingles = [words.run_hashes(hashes[x], min(SHINGLE, x.stop - x.start)).view(np.int64) if x.stop > x.start else [] for x in own]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([b" ".join(spelled[x]).decode() for x in own], pa.string()), pa.array(found.sizes, pa.int64()),
                     pa.array(shingles, pa.list_(pa.int64()))], names=["item_id", "words", "n", "shingles"])

    given = items.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    return given.mapInArrow(rows, "item_id string, words string, n long, shingles array<long>")


def stretches(found: words.Words, some: BitFilter, lengths: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Where stretches of words begin and end in which passages of the given lengths may stand."""
    hashes, n = found.hashes(), len(found.codes)
    text = np.repeat(np.arange(len(found.sizes)), found.sizes)
    change = np.zeros(n + 1, np.int64)
    passed: dict[int, np.ndarray] = {}
    for length in lengths:
        size = min(length, SHINGLE)
        if size not in passed:
            passed[size] = np.concatenate([[0], np.cumsum(some.passes(words.run_hashes(hashes, size)))])
        together, upto = length - size + 1, passed[size]
        if len(upto) <= together:
            continue
        at = np.flatnonzero(upto[together:] - upto[:-together] == together)
        at = at[text[at] == text[at + length - 1]]
        change[at] += 1
        change[at + length] -= 1
    inside = np.cumsum(change) > 0
    parted = np.zeros(n + 1, bool)
    parted[found.bounds] = True
    starts = np.flatnonzero(inside & (parted | ~np.concatenate([[False], inside[:-1]])))
    ends = np.flatnonzero(inside[:-1] & (parted[1:] | ~inside[1:])) + 1
    return starts, ends


_STRETCHES = pa.list_(pa.struct([("start", pa.int32()), ("words", pa.string())]))


def _documents(docs: DataFrame, some: BitFilter, lengths: list[int]) -> DataFrame:
    """``doc_id, number, n_words, stretches`` of every document; ``number`` is each row's own."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            for part, texts in parts(batch, batch.column(1)):
                found = words.split(texts)
                kept: list[list] = [[] for _ in range(len(texts))]
                starts, ends = stretches(found, some, lengths)
                for start, end, of in zip(starts.tolist(), ends.tolist(), (np.searchsorted(found.bounds, starts, "right") - 1).tolist(), strict=True):
                    own = found.spellings.take(pa.array(found.codes[start:end])).to_pylist()
                    kept[of].append({"start": start - int(found.bounds[of]), "words": b" ".join(own).decode()})
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(range(number, number + len(texts)), pa.int64()),
                                                  pa.array(found.sizes, pa.int64()), pa.array(kept, _STRETCHES)],
                                                 names=["doc_id", "number", "n_words", "stretches"])
                number += len(texts)

    given = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return given.mapInArrow(rows, "doc_id long, number long, n_words long, stretches array<struct<start: int, words: string>>")


def _shingles(own: Column, size: Column, around: int = 0) -> Column:
    """Each shingle of an array of words: ``at``, ``shingle``, and so many words ``before`` it and as many from it on."""
    def shingle(at: Column) -> Column:
        first = F.greatest(at - around, F.lit(0))
        near = [F.slice(own, first + 1, at - first + around + 1).alias("near"), (at - first).alias("before")] if around else []
        return F.struct(at.alias("at"), F.array_join(F.slice(own, at + 1, size), " ").alias("shingle"), *near)

    places = F.when(F.size(own) >= size, F.sequence(F.lit(0), F.size(own) - size))
    return F.transform(F.coalesce(places, F.array().cast("array<int>")), shingle)


def _occurrences(shared: DataFrame, passages: DataFrame, lengths: list[int], window: int) -> DataFrame:
    """``key, start, end, passage``: the passages in each stretch of ``shared``."""
    own = F.split("words", " ")
    # Items of fewer words than a shingle are looked for as a whole.
    shingled = F.concat(*(_shingles(own, F.lit(x), window - 1) for x in sorted({min(x, SHINGLE) for x in lengths})))
    met = stored(shared.select("key", "copies", F.size(own).alias("size"), F.explode(shingled).alias("s")).select("key", "copies", "size", "s.*"), "leak-shingles")
    n_docs = met.groupBy("shingle").agg(F.sum("copies").alias("n_docs"))
    spelled = F.split("passage", " ")
    each = passages.select("passage").distinct().select(
        "passage", F.size(spelled).cast("int").alias("n"), F.explode(_shingles(spelled, F.least(F.size(spelled), F.lit(SHINGLE)))).alias("s"))
    rarest = F.min(F.struct(F.col("n_docs"), F.col("s.at").alias("offset"), F.col("s.shingle").alias("shingle"))).alias("first")
    prefixes = each.join(n_docs, F.col("s.shingle") == n_docs["shingle"]).groupBy("passage", "n").agg(rarest).select("passage", "n", "first.offset", "first.shingle")
    start = F.col("at") - F.col("offset")
    fits = (start >= 0) & (start + F.col("n") <= F.col("size"))
    same = F.array_join(F.expr("slice(near, before - offset + 1, n)"), " ") == F.col("passage")
    return met.join(prefixes, "shingle").where(fits).where(same).select("key", start.alias("start"), (start + F.col("n")).alias("end"), "passage")


def _merged(found: DataFrame) -> DataFrame:
    """``key, spans``: what the occurrences in each stretch cover, without overlaps."""
    order = Window.partitionBy("key").orderBy("start", "end")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = found.withColumn("opens", F.coalesce(F.col("start") > before, F.lit(True)).cast("int"))
    spans = apart.withColumn("span", F.sum("opens").over(order)).groupBy("key", "span").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return spans.groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def find_leaks(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """What every document leaks of the items: ``doc_id, n_words, passages, items``.

    Words are runs of letters and digits, A-Z in lower case. ``passages`` are the
    words that belong to a leaked passage, as ``start, end`` in words, in order and
    without overlaps; ``items`` are the ids of the items that leak, in their order as
    strings.

    Null, empty and blank texts have no words and no leaks, whether they are
    documents or items. Rows that repeat a document are documents of their own.
    Items that repeat an id are one item, and an item without id marks its words
    but is not listed. Other columns are not used.
    """
    given = stored(_item_words(items), "item-words")
    lengths = sorted(r[0] for r in given.where("n > 0").select(F.least("n", F.lit(window)).cast("int")).distinct().collect())
    found = stored(_documents(docs, BitFilter(given.select(F.explode("shingles"))), lengths), "leak-stretches")
    if not lengths:
        return found.select("doc_id", "n_words", F.array().cast("array<struct<start: int, end: int>>").alias("passages"),
                            F.array().cast("array<string>").alias("items"))
    own = F.split("words", " ")
    windows = F.transform(F.sequence(F.lit(1), F.greatest(F.size(own) - window + 1, F.lit(1))), lambda i: F.array_join(F.slice(own, i, window), " "))
    passages = stored(given.where("n > 0").select("item_id", F.explode(windows).alias("passage")).distinct(), "item-passages")
    each = found.select("number", F.explode("stretches").alias("s")).select("number", "s.start", "s.words", F.md5("s.words").alias("key"))
    shared = each.groupBy("key").agg(F.first("words").alias("words"), F.count("*").alias("copies"))
    leaked = stored(_occurrences(shared, passages, lengths, window), "leaked-passages")
    named = leaked.select("key", "passage").distinct().join(passages, "passage").groupBy("key").agg(F.collect_set("item_id").alias("items"))
    known = stored(_merged(leaked).join(named, "key"), "leaks-by-stretch")
    moved = F.transform("spans", lambda x: F.struct((x["start"] + F.col("start")).alias("start"), (x["end"] + F.col("start")).alias("end")))
    hits = stored(each.drop("words").join(known, "key").select("number", moved.alias("passages"), "items"), "leaks")
    of_document = hits.groupBy("number").agg(F.array_sort(F.flatten(F.collect_list("passages"))).alias("passages"),
                                             F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    none = (F.coalesce(c, F.array().cast(of_document.schema[c].dataType)).alias(c) for c in ("passages", "items"))
    return found.select("doc_id", "n_words", "number").join(of_document, "number", "left").select("doc_id", "n_words", *none)


def leak_report(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """The leaks of every document as numbers: words hit, items, and a digest of the items' ids."""
    hit = F.aggregate("passages", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return find_leaks(docs, items, window).select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))
