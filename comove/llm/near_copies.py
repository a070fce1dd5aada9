"""Near-duplicate documents by bottom-k sketches from one hash function.

1. Every text becomes the set of its shingles' hashes. Texts with equal sets
   are one node, whatever their number.
2. A node's sketch is its ``SKETCH`` smallest hashes. Two sets that are alike
   enough share more than half of their sketches (at 0.8, all but one pair in
   ten million), so they also share one of the rarer half of either.
   Only those values are put into inverted lists, and values of one node alone
   are left out; passages that many documents have in common hardly occur there.
3. The first node of each list gives its name to a bundle, which the list's
   nodes join. Nodes that share a list therefore meet in a bundle, most of them
   in one only. The sketch of the union of two nodes estimates how alike they
   are; a node without any promising partner leaves the bundle.
4. What is left is compared on whole sets. A large bundle is cut into blocks,
   and each two blocks meet in a group of their own, so no task gets all of it.
   Only as many links leave a group as connect what it found.
5. Links are joined into components by repeated minimum over neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comove.llm.shared import BitFilter, columns, parts, release_memory, shuffle_partitions, stored
from comove.llm.words import scatter

#: With so many values, about one pair in ten million that is just alike enough is missed.
SKETCH = 64
#: Shingles in a block of a bundle, up to MOST_BLOCKS blocks; and the most that a block may have.
BLOCK_SHINGLES, MOST_BLOCKS, LARGEST_BLOCK = 400_000, 32, 4_000_000
#: How far below the wanted likeness an estimate may lie, about six times its standard deviation.
MARGIN = 0.3

def shingle_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    """The hashes of each text's distinct shingles of so many words, in ascending order.

    A-Z are lower-cased. A text with fewer words is one shingle, one without words has none.
    """
    split = [(x or "").encode().lower().split() for x in texts]
    sizes = np.array([len(x) for x in split], np.int64)
    coded = pa.array([w for x in split for w in x], pa.large_binary()).dictionary_encode()
    known = np.array([xxhash.xxh3_64_intdigest(w) for w in coded.dictionary.to_pylist()], np.uint64)
    own = known[coded.indices.to_numpy()] if len(known) else known
    found = np.zeros(max(0, len(own) - words + 1), np.uint64)
    for i in range(words):
        found = scatter(found + own[i : i + len(found)])
    out, at = [], 0
    for n in sizes.tolist():
        if n >= words:
            out.append(np.unique(found[at : at + n - words + 1]))
        elif n:
            whole = np.uint64([n])
            for i in range(n):
                whole = scatter(whole + own[at + i : at + i + 1])
            out.append(whole)
        else:
            out.append(np.zeros(0, np.uint64))
        at += n
    return out


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, n_shingles, content, number, sketch, text_key`` of every document.

    ``content`` stands for the set, and is null for an empty one; ``number`` is each row's own.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            for part, texts in parts(batch, batch.column(1)):
                sets = shingle_sets(texts.to_pylist(), words)
                low = [x[:SKETCH].view(np.int64) for x in sets]
                ends = np.cumsum([0, *map(len, low)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array([len(x) for x in sets], pa.int64()), _contents(sets),
                    pa.array(range(number, number + len(sets)), pa.int64()),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(low))), part.column(2),
                ], names=["doc_id", "n_shingles", "content", "number", "sketch", "text_key"])
                number += len(sets)

    given = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), _text_key().alias("text_key"))
    return given.mapInArrow(rows, "doc_id long, n_shingles long, content binary, number long, sketch array<long>, text_key long")


def _text_key() -> Column:
    return F.xxhash64(F.col("text").cast("string"))


def _contents(sets: list[np.ndarray]) -> pa.Array:
    return pa.array([xxhash.xxh3_128_digest(x.tobytes()) if len(x) else None for x in sets], pa.binary())


def _bundles(nodes: DataFrame) -> DataFrame:
    """``node, bundle`` for every node that shares a value of its sketch's rarer half with another."""
    values = nodes.select("node", F.explode("sketch").alias("value"))
    common = stored(values.groupBy("value").agg(F.count("*").alias("n")).where("n > 1"), "common-values")
    # Values of this node alone come first in its order of rarity. They fill places, but have no list.
    shared = values.join(common, "value").groupBy("node").agg(F.array_sort(F.collect_list(F.struct("n", "value"))).alias("shared"))
    rarer = shared.join(nodes.select("node", F.size("sketch").alias("size")), "node").select(
        "node", F.slice("shared", 1, F.greatest(F.lit(0), F.ceil(F.col("size") / 2) - (F.col("size") - F.size("shared"))).cast("int")).alias("own"))
    lists = stored(rarer.select("node", F.explode("own.value").alias("value")), "inverted-lists")
    first = stored(lists.groupBy("value").agg(F.min("node").alias("bundle"), F.count("*").alias("n")).where("n > 1").drop("n"), "list-heads")
    return lists.join(first, "value").select("node", "bundle").distinct()


def _dealt(bundles: DataFrame) -> DataFrame:
    """``bundles`` with ``low`` and ``high``: rows of a bundle meet in a group for each two of its blocks."""
    weight = bundles.groupBy("bundle").agg(F.sum("n_shingles").alias("total"), F.count("*").alias("n")).where("n > 1")
    blocks = F.greatest(F.least(F.ceil(F.col("total") / BLOCK_SHINGLES), F.lit(MOST_BLOCKS)), F.ceil(F.col("total") / LARGEST_BLOCK))
    sized = bundles.join(stored(weight.select("bundle", blocks.cast("int").alias("blocks")), "bundle-blocks"), "bundle")
    met = sized.withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    met = met.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return met.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")).drop("own", "other", "blocks")


def promising(sketches: list[np.ndarray], least: float) -> np.ndarray:
    """Which sketches have a partner that is alike by at least ``least``, as the sketch of their union estimates it."""
    table = np.full((len(sketches), SKETCH), np.iinfo(np.uint64).max)
    sizes = np.array([len(x) for x in sketches])
    for i, x in enumerate(sketches):
        table[i, : len(x)] = x
    inside, found = np.arange(SKETCH) < sizes[:, None], np.zeros(len(sketches), bool)
    for i, own in enumerate(sketches):
        if found[i]:
            continue
        place = np.searchsorted(own, table)
        both = inside & (own[np.minimum(place, len(own) - 1)] == table)
        before = np.cumsum(both, axis=1) - both
        # A value's rank in the union is its rank in both sketches less what they share before it.
        both &= place + np.arange(SKETCH) - before < SKETCH
        union = np.minimum(SKETCH, sizes + len(own) - both.sum(axis=1))
        near = both.sum(axis=1) >= least * union
        near[i] = False
        if near.any():
            found |= near
            found[i] = True
    return found


def _candidates(bundles: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The rows of ``bundles`` whose node has a promising partner in the bundle."""
    rows = _dealt(bundles).select("bundle", "low", "high", "node").join(nodes.select("node", "sketch"), "node")

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bundle, own, found in _groups(batches):
            near = np.flatnonzero(promising(found, percent / 100 - MARGIN))
            yield pa.RecordBatch.from_arrays([pa.array([own[i] for i in near], pa.int64()), pa.array([bundle] * len(near), pa.int64())],
                                             names=["node", "bundle"])

    packed = rows.select("bundle", "low", "high", "node", "sketch")
    return _grouped(packed).mapInArrow(kept, "node long, bundle long").distinct()


def _whole_sets(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """``wanted`` with the whole sets of its nodes, computed again from the texts of their first documents.

    A filter of fixed size tells which texts to take; the join drops the few that pass it by chance.
    """
    some = BitFilter(wanted.select(F.xxhash64("doc_id")))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.filter(pa.array(some.passes(batch.column(2).to_numpy())))
            for part, texts in parts(wanted, wanted.column(1)):
                sets = shingle_sets(texts.to_pylist(), words)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), _contents(sets), pa.array([x.tobytes() for x in sets], pa.binary())], names=["_id", "content", "shingles"])

    given = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sets = given.withColumn("hash", F.xxhash64("doc_id")).mapInArrow(rows, "_id long, content binary, shingles binary")
    return wanted.join(sets, "content").where(F.col("doc_id").eqNullSafe(F.col("_id")))


def linked(sets: list[np.ndarray], percent: int) -> list[int]:
    """For each set the smallest number of a set that it is connected to by sets that are alike.

    A set is compared with all others at once. Those in the first set's
    component need no comparison of their own: every set outside has one.
    """
    sizes = np.array([len(x) for x in sets], np.int64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    every, places = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    label, marked = np.arange(len(sets)), np.zeros(len(every), bool)
    for i in range(len(sets)):
        if i and label[i] == 0:
            continue
        own = places[ends[i] - sizes[i] : ends[i]]
        marked[own] = True
        both = np.bincount(owner[marked[places]], minlength=len(sets))
        marked[own] = False
        near = np.unique(label[100 * both >= percent * (sizes + sizes[i] - both)])
        label[np.isin(label, near)] = near[0]
    return label.tolist()


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """``a, b``: links that connect all nodes of a group that are connected by whole sets that are alike."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, nodes, own in _groups(batches):
            to = [nodes[i] for i in linked(own, percent)]
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(to, pa.int64())], names=["a", "b"])

    packed = sets.select("bundle", "low", "high", "node", "shingles")
    return _grouped(packed).mapInArrow(rows, "a long, b long").where("a != b").distinct()


def _grouped(rows: DataFrame) -> DataFrame:
    key = ["bundle", "low", "high"]
    return rows.repartition(shuffle_partitions(rows.sparkSession), *key).sortWithinPartitions(*key)


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[int], list[np.ndarray]]]:
    """Bundle, nodes and hashes of each group of sorted rows that has more than one."""
    last, nodes, sets = (0, 0, 0), [], []
    for batch in batches:
        keys = zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True)
        for key, node, own in zip(keys, batch.column(3).to_pylist(), batch.column(4), strict=True):
            if key != last:
                if len(nodes) > 1:
                    yield last[0], nodes, sets
                last, nodes, sets = key, [], []
            nodes.append(node)
            sets.append(np.frombuffer(own.as_py(), np.uint64) if isinstance(own, pa.BinaryScalar)
                        else own.values.to_numpy().view(np.uint64))
    if len(nodes) > 1:
        yield last[0], nodes, sets
    del nodes, sets
    release_memory()


def components(links: DataFrame) -> DataFrame:
    """``node, root``: the smallest node that each linked node ``a`` or ``b`` can reach, without the roots themselves.

    Each round lets every node tell its larger neighbours, and then its smaller
    ones, the smallest that it knows. Links never become more, and each round
    at least halves long chains. Nothing is gathered by node, so a node may
    have any number of links.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")

    def state() -> tuple:
        return links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 31))).first()

    before = state()
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = stored(both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")), "least")
        up = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        up = stored(up, "links-up")
        least = stored(up.groupBy("a").agg(F.min("b").alias("m")), "least")
        down = up.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = stored(down.unionAll(least.select("a", F.col("m").alias("b"))).distinct(), "links")
        now = state()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now


def _verdicts(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id, text_key, n_shingles, component_id, kept`` of every row; one row of each group is kept."""
    found = stored(sketches(docs, words), "sketches")
    # The smallest id comes first, and null last; then the text decides, and between equal rows their number.
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key", "number")
    # Sets that are equal have equal sketches.
    nodes = stored(found.where("content is not null").groupBy("content").agg(
        F.min("number").alias("node"), F.min("doc_id").alias("doc_id"), F.count("*").alias("n"), F.min(row).alias("first"),
        F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")), "nodes")
    sized = nodes.select("node", "n_shingles")
    bundles = stored(_bundles(nodes).join(sized, "node"), "bundles")
    near = stored(_candidates(bundles, nodes, percent), "candidates")
    groups = _dealt(near.join(sized, "node")).join(nodes.select("node", "content", "doc_id"), "node")
    roots = components(_links(_whole_sets(docs, stored(groups, "groups-to-compare"), words), percent))
    grouped = nodes.select("node", "content", "first", "n").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = stored(grouped.groupBy("root").agg(F.min("first").alias("first"), F.sum("n").alias("all")).where("all > 1").select(
        "root", F.col("first.doc_id").alias("component_id"), F.col("first.number").alias("kept_number")), "groups")
    member = stored(grouped.join(least, "root").select("content", "component_id", "kept_number"), "members")
    return found.select("doc_id", "text_key", "n_shingles", "content", "number").join(member, "content", "left").select(
        "doc_id", "text_key", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("number") == F.col("kept_number"), F.lit(True)).alias("kept"))


def near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The group of every document: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked if their sets of ``words``-word shingles have at least
    ``percent`` hundredths of their union in common; a group is what links
    connect. ``component_id`` is its smallest ``doc_id``, and one row with that
    id is kept. Null, empty and blank texts have no shingles and are alone. A
    null id never names a group with other ids. Rows that repeat an id and text
    are copies of each other. Other columns are not used.
    """
    return _verdicts(docs, words, percent).drop("text_key")


def keep_one(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near copies, and all without any, with the columns they came with, whatever these are called."""
    # A document is its id and its text, since ids may be null or repeat.
    gone = _verdicts(docs, words, percent).groupBy("doc_id", "text_key").agg(F.bool_or("kept").alias("once"), F.bool_and("kept").alias("all"))
    gone = stored(gone.where("not all").select(F.col("doc_id").alias("gone"), F.col("text_key").alias("key"), "once"), "near-copies")
    rows = docs.select(F.struct(*columns(docs)).alias("row"), F.col("doc_id").cast("long").alias("own"), _text_key().alias("own_key"))
    same = F.col("own").eqNullSafe(F.col("gone")) & (F.col("own_key") == F.col("key"))
    # Only documents that the filter can't clear have to meet the list, so most texts are never shuffled.
    unclear = BitFilter(gone.select(F.xxhash64("gone", "key"))).may_have(F.xxhash64("own", "own_key"))
    clear, rows = rows.where(~unclear), rows.where(unclear)
    others = clear.select("row").unionAll(rows.join(gone, same, "left_anti").select("row"))
    repeated = gone.where("once")
    if repeated.isEmpty():
        return others.select("row.*")
    # Rows with equal id and text may differ in other columns; the first in the order of all columns stays.
    first = rows.join(repeated, same).groupBy("gone", "key").agg(F.min_by("row", F.to_json("row")).alias("row"))
    return others.unionAll(first.select("row")).select("row.*")
