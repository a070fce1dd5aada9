"""Phrases of two to five words that stand together more often than their parts would by chance.

1. Every text is read once, and becomes numbers: in each slice, words are ranked
   by frequency, so that frequent words have small numbers.
2. Pairs of neighbours are counted by tiles of the table of all pairs. A tile
   with many pairs is an array addressed by the pair itself; those of sparse
   tiles are sorted.
3. Pairs that the corpus has often enough are ranked again by frequency. Each is
   one number now, and is paired with the word that follows it, and so on.
   Which ones are frequent enough is counted over all documents, and tasks know
   it by a filter of fixed size.
4. Phrases, their parts and the longer phrases around them meet in joins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comove.llm import words
from comove.llm.shared import BitFilter, parts, release_memory, shuffle_partitions, stored

LONGEST, LEAST, TOP_N = 5, 100, 2000
_MARKS = b".,;:!?\n\v\f\r"
_IN_WORDS, _BREAKS = words.word_bytes(b" \t" + _MARKS), ~words.word_bytes(_MARKS)
#: Words along a tile's side, and the pairs that make a tile dense.
_TILE, _DENSE = 512, 1 << 14
_TEXT_BYTES = 1 << 20
#: Counts that a task adds up at once, and the most that it gets of each length of phrase.
_COUNTS_HELD, _COUNTS_PER_TASK = 1 << 20, 1 << 22


def _by_frequency(n: np.ndarray) -> np.ndarray:
    return np.argsort(-n, kind="stable")


def _sequences(docs: DataFrame) -> DataFrame:
    """``lang, words, counts, ids``: for each slice of documents and language its words by frequency, and the texts as places in them.

    -1 stands before each piece of text that no phrase crosses.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in parts(batch, batch.column(1), _TEXT_BYTES):
                found = words.split(texts, _IN_WORDS, _BREAKS)
                opens = np.diff(found.breaks, prepend=-1) > 0
                opens[found.bounds[:-1][found.sizes > 0]] = True
                langs = part.column(0).dictionary_encode()
                lang = np.repeat(langs.indices.to_numpy(), found.sizes)
                out = []
                for i, name in enumerate(langs.dictionary.to_pylist()):
                    own = lang == i
                    codes, first = found.codes[own], np.flatnonzero(opens[own])
                    n = np.bincount(codes, minlength=len(found.spellings))
                    order = _by_frequency(n)[: np.count_nonzero(n)]
                    rank = np.empty(len(n), np.int32)
                    rank[order] = np.arange(len(order))
                    out.append((name, found.spellings.take(pa.array(order)).cast(pa.large_string()).to_pylist(), n[order], np.insert(rank[codes], first, -1).tobytes()))
                columns = zip(*out, strict=True)
                kinds = pa.string(), pa.list_(pa.string()), pa.list_(pa.int64()), pa.binary()
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["lang", "words", "counts", "ids"])

    given = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    return given.mapInArrow(rows, "lang string, words array<string>, counts array<long>, ids binary")


def count_pairs(left: np.ndarray, right: np.ndarray, n_right: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each distinct pair of places and how often it occurs. Small numbers should stand for what is frequent."""
    tiles = n_right // _TILE + 1
    tile = left // _TILE * tiles + right // _TILE
    # Of all places, only those of the most frequent words can have dense tiles, and there are few of these.
    number, size = np.unique(tile, return_counts=True)
    out, sparse = [], np.ones(len(left), bool)
    for at in number[size >= _DENSE].tolist():
        inside = tile == at
        sparse &= ~inside
        table = np.bincount(left[inside] % _TILE * _TILE + right[inside] % _TILE)
        cells = np.flatnonzero(table)
        out.append((cells // _TILE + at // tiles * _TILE, cells % _TILE + at % tiles * _TILE, table[cells]))
    keys, n = np.unique(left[sparse] * n_right + right[sparse], return_counts=True)
    out.append((keys // max(1, n_right), keys % max(1, n_right), n))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def _hashes(lang: str, spelled: list[str]) -> np.ndarray:
    """A word's hash differs from language to language."""
    own = np.fromiter((xxhash.xxh3_64_intdigest(x) for x in spelled), np.uint64, len(spelled))
    return words.scatter(own + np.uint64(xxhash.xxh3_64_intdigest(lang)))


def phrases_of(lang: str, spelled: pa.Array, ids: np.ndarray, frequent: list[BitFilter], named: bool) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array | None]]:
    """For phrases of two words, three and so on: the hashes of those that pass, how often each occurs, and, if ``named``, their words.

    ``frequent`` has a filter for each length. All phrases whose parts pass are
    counted up to one word more than there are filters for.
    """
    single, space = _hashes(lang, spelled.to_pylist()), pa.scalar(" ", pa.large_string())
    known = np.append(frequent[0].passes(single), False)
    word = np.where(known[ids], ids, -1).astype(np.int64)
    unit, names, hashes = word, spelled, single
    for level in range(2, len(frequent) + 2):
        # A phrase's first words and its last ones must both be frequent.
        n = max(0, len(word) - level + 1)
        left, right = unit[:n], word[level - 1 :]
        at = np.flatnonzero((left >= 0) & (unit[1 : n + 1] >= 0) & (right >= 0))
        a, b, times = count_pairs(left[at], right[at], len(spelled))
        found = words.scatter(hashes[a] + single[b])
        if level > len(frequent):
            yield found, times, None
            return
        kept = np.flatnonzero(frequent[level - 1].passes(found))
        kept = kept[_by_frequency(times[kept])]
        if named:
            names = pc.binary_join_element_wise(names.take(pa.array(a[kept])), spelled.take(pa.array(b[kept])), space)
        yield found[kept], times[kept], names if named else None
        hashes, keys = found[kept], a[kept] * len(spelled) + b[kept]
        order = np.argsort(keys)
        own = left[at] * len(spelled) + right[at]
        place = np.minimum(np.searchsorted(keys[order], own), max(0, len(keys) - 1))
        unit = np.full(n + 1, -1, np.int64)
        if len(keys):
            has = keys[order][place] == own
            unit[at[has]] = order[place[has]]


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array, np.ndarray]]:
    for batch in batches:
        for lang, spelled, ids in zip(*(batch.column(i) for i in range(3)), strict=True):
            yield lang.as_py(), spelled.values.cast(pa.large_string()), np.frombuffer(ids.as_py(), np.int32)
        release_memory()


def summed(hashes: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes in ascending order, with the sums of their numbers."""
    order = np.argsort(hashes)
    hashes, first = hashes[order], np.zeros(len(hashes), bool)
    first[:1], first[1:] = True, hashes[1:] != hashes[:-1]
    starts = np.flatnonzero(first)
    return hashes[starts], np.add.reduceat(n[order], starts) if len(starts) else n[:0]


def packed(hashes: np.ndarray, n: np.ndarray, bits: int, least: int) -> Iterator[tuple[int, bytes, bytes]]:
    """Ascending hashes and their numbers by ranges: the first ``bits`` bits, which a range shares, the last 32 of each, and the numbers.

    Hashes that agree in all of these bits count as one. So more can seem to be
    frequent, but never fewer. Nor do numbers above ``least`` make a difference.
    """
    part = hashes >> np.uint64(64 - bits)
    starts = np.flatnonzero(np.diff(part, prepend=part[:1] + np.uint64(1)))
    n = np.minimum(n, least).astype(np.min_scalar_type(least))
    for i, j in zip(starts, [*starts[1:], len(part)]):
        yield int(part[i]), hashes[i:j].astype(np.uint32).tobytes(), n[i:j].tobytes()


def unpacked(part: int, hashes: bytes, n: bytes, least: int) -> tuple[np.ndarray, np.ndarray]:
    """A range of :func:`packed`: numbers that have the last 32 bits of the hashes, which is all that a filter looks at."""
    own = np.frombuffer(hashes, np.uint32).astype(np.uint64) + (np.uint64(part) << np.uint64(32))
    return own, np.frombuffer(n, np.min_scalar_type(least)).astype(np.int64)


def _frequent_hashes(texts: DataFrame, frequent: list[BitFilter], least: int, n_words: int) -> DataFrame:
    """``hash`` of all phrases with one word more than ``frequent`` has filters that occur at least so often.

    Tasks add up what they count and deal it out by ranges of hashes, a row for
    each range. There are as many ranges as keep what a task gets small.
    """
    tasks = max(shuffle_partitions(texts.sparkSession), n_words // _COUNTS_PER_TASK + 1)
    bits = (4 * tasks).bit_length()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def dealt() -> pa.RecordBatch:
            hashes, n = summed(*map(np.concatenate, zip(*held, strict=True)))
            rows = list(packed(hashes, n, bits, least))
            columns = zip(*rows, strict=True) if rows else [[]] * 3
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.binary(), pa.binary()), strict=True)],
                                              names=["part", "hashes", "counts"])

        for own in _texts(batches):
            *_, (hashes, n, _) = phrases_of(*own, frequent, False)
            held.append((hashes, n.astype(np.int64)))
            if sum(len(x[0]) for x in held) > _COUNTS_HELD:
                yield dealt()
                held.clear()
        if held:
            yield dealt()

    def enough(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, waiting = (np.zeros(0, np.uint64), np.zeros(0, np.int64)), []
        for batch in batches:
            for row in zip(*(batch.column(i) for i in range(3)), strict=True):
                waiting.append(unpacked(*(x.as_py() for x in row), least))
                if sum(len(x[0]) for x in waiting) > _COUNTS_HELD:
                    held, waiting = summed(*map(np.concatenate, zip(held, *waiting, strict=True))), []
                    release_memory()
        hashes, n = summed(*map(np.concatenate, zip(held, *waiting, strict=True)))
        found = hashes[n >= least].view(np.int64)
        del held, waiting, hashes, n
        release_memory()
        yield pa.RecordBatch.from_arrays([pa.array(found)], names=["hash"])

    parts = texts.mapInArrow(counted, "part long, hashes binary, counts binary").repartition(tasks, "part")
    return parts.mapInArrow(enough, "hash long")


_PHRASE = ["hash", "lang", "phrase", "size"]
_PHRASE_KINDS = pa.int64(), pa.string(), pa.string(), pa.int32(), pa.int64()


def _added(tables: list[pa.Table]) -> pa.Table:
    """The distinct phrases of some tables, with the sums of their numbers."""
    found = pa.concat_tables(tables).group_by(_PHRASE).aggregate([("n", "sum")])
    return found.rename_columns([x.removesuffix("_sum") for x in found.column_names]).select([*_PHRASE, "n"])


def _named(texts: DataFrame, frequent: list[BitFilter], least: int) -> DataFrame:
    """``lang, phrase, size, f`` of all phrases that pass and occur at least so often, counted by their words."""
    tasks = shuffle_partitions(texts.sparkSession)
    bits = (4 * tasks).bit_length()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []

        def dealt() -> pa.RecordBatch:
            found = _added(held).sort_by("hash").combine_chunks()
            part = found.column("hash").to_numpy().view(np.uint64) >> np.uint64(64 - bits)
            # Signed order has two halves, each of which ascends.
            starts = np.flatnonzero(np.diff(part.astype(np.int64), prepend=-1)).astype(np.int32)
            ends = pa.array(np.append(starts, len(part)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(ends, pa.concat_arrays(c.chunks) if c.num_chunks else pa.array([], k)) for c, k in zip(found.columns, _PHRASE_KINDS, strict=True)]
            return pa.RecordBatch.from_arrays([pa.array(part[starts].astype(np.int64)), *lists], names=["part", *_PHRASE, "n"])

        for lang, spelled, ids in _texts(batches):
            for size, (hashes, n, names) in zip(range(2, len(frequent) + 1), phrases_of(lang, spelled, ids, frequent, True)):
                columns = hashes.view(np.int64), [lang] * len(n), names.cast(pa.string()), np.full(len(n), size), n
                held.append(pa.table([pa.array(c, k) for c, k in zip(columns, _PHRASE_KINDS, strict=True)], names=[*_PHRASE, "n"]))
            if sum(map(len, held)) > _COUNTS_HELD:
                yield dealt()
                held.clear()
        if held:
            yield dealt()

    def enough(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in batches:
            held.append(pa.table([batch.column(i).flatten() for i in range(1, 6)], names=[*_PHRASE, "n"]))
            if sum(map(len, held)) > 2 * len(held[0]) + _COUNTS_HELD:
                held = [_added(held)]
                release_memory()
        if held:
            found = _added(held)
            yield from found.filter(pc.greater_equal(found.column("n"), least)).select([*_PHRASE[1:], "n"]).rename_columns(["lang", "phrase", "size", "f"]).to_batches()

    lists = "hash array<long>, lang array<string>, phrase array<string>, size array<int>, n array<long>"
    parts = texts.mapInArrow(counted, f"part long, {lists}").repartition(tasks, "part")
    return parts.mapInArrow(enough, "lang string, phrase string, size int, f long")


def _word_filter(frequent: DataFrame) -> BitFilter:

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_hashes(lang, [word])[0] for lang, word in zip(*(batch.column(i).to_pylist() for i in range(2)), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(np.array(found, np.uint64).view(np.int64))], names=["hash"])

    return BitFilter(frequent.select("lang", "phrase").mapInArrow(rows, "hash long"))


def frequent_phrases(docs: DataFrame, least: int = LEAST, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """``lang, phrase, size, f`` of all phrases, single words too, that occur at least so often, and ``lang, n``, all words of a language.

    Longer and longer phrases are counted by their hashes, which only tells what
    can't be frequent. The rest is counted by its words.
    """
    sequences = stored(_sequences(docs), "word-sequences")
    single = sequences.select("lang", F.explode(F.arrays_zip("words", "counts")).alias("x")).groupBy("lang", F.col("x.words").alias("phrase")).agg(F.sum("x.counts").alias("f"))
    single = stored(single, "word-counts")
    n_words = single.groupBy("lang").agg(F.sum("f").alias("n"))
    found = single.where(F.col("f") >= least)
    texts, filters = sequences.select("lang", "words", "ids"), [_word_filter(found)]
    total = single.agg(F.coalesce(F.sum("f"), F.lit(0))).first()[0]
    while len(filters) < longest:
        hashes = stored(_frequent_hashes(texts, filters, least, total), "frequent-hashes")
        if hashes.isEmpty():
            break
        filters.append(BitFilter(hashes))
    longer = _named(texts, filters, least)
    return found.withColumn("size", F.lit(1)).unionByName(stored(longer, "frequent-phrases")), n_words


def collocations(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, top_n: int = TOP_N) -> DataFrame:
    """Each language's best phrases: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase of up to ``longest`` words that occurs ``a`` times, at least
    ``least``, is cut in two; the parts occur ``l`` and ``r`` times, and ``n`` is
    the number of all words of the language. ``score`` is how often the phrase
    occurs for each time that its parts would meet by chance, in thousandths and
    rounded down, at the cut where that is least. A phrase that never
    occurs but inside one longer phrase is left out.

    A-Z are lower-cased; words end at blanks and tabs, and phrases at marks and
    line ends. Null, empty and blank texts have no words. The null language is
    ``und``. Rows that repeat a document count again. Ties go by ``a``,
    then by phrase. Other columns are not used.
    """
    frequent, n_words = frequent_phrases(docs, least, longest)
    phrases = frequent.where("size > 1").withColumnRenamed("f", "a")
    own = F.split("phrase", " ")
    # A longer phrase that occurs as often contains one that is just a word longer.
    inner = phrases.where("size > 2").select("lang", "a", F.explode(F.array(F.slice(own, 2, F.col("size") - 1), F.slice(own, 1, F.col("size") - 1))).alias("x"))
    inner = inner.select("lang", "a", F.array_join("x", " ").alias("phrase")).distinct()
    whole = phrases.join(inner, ["lang", "phrase", "a"], "left_anti")
    cut = F.explode(F.sequence(F.lit(1), F.col("size") - 1))
    cuts = whole.select("*", cut.alias("cut")).select("lang", "phrase", "a", "cut", F.array_join(F.slice(own, F.lit(1), F.col("cut")), " ").alias("left"),
                                                      F.array_join(F.slice(own, F.col("cut") + 1, F.col("size") - F.col("cut")), " ").alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(frequent.select("lang", F.col("phrase").alias(side), F.col("f").alias(name)), ["lang", side])
    exact = {x: f"cast({x} AS decimal(19, 0))" for x in "anlr"}
    score = F.expr(f"(1000 * {exact['a']} * {exact['n']}) div ({exact['l']} * {exact['r']})")
    scored = cuts.join(n_words, "lang").withColumn("score", score)
    least_cut = F.min(F.struct("score", "cut", "l", "r")).alias("x")
    scored = scored.groupBy("lang", "phrase", "a", "n").agg(least_cut).select("lang", "phrase", "a", "x.l", "x.r", "n", "x.score")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= top_n).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
