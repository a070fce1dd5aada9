"""Personal data in texts, and the terms that give it away.

Addresses and numbers are found by their form. Which other words reveal them is
learned from the corpus: a term discloses an entity if those who read the term
can guess the entity, that is if at least ``DISCLOSURE`` of all documents with
the term have that entity too, wherever in the text. It takes ``CONTEXTS``
documents that are unlike each other to tell, since in copies of one text every
word comes with the same entity. Such terms are private wherever they stand.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from comove.llm.shared import BitFilter, columns, stored

#: In the order in which spans that start together are listed.
KINDS = ("email", "ip", "card", "phone", "term")
DISCLOSURE, CONTEXTS = 0.5, 3
#: Documents whose gists differ in no more bits are taken for copies: about three quarters of their terms are the same.
COPY_BITS = 16
#: Pairs of entity and term that a task counts before it sends them.
PAIRS_HELD = 200_000

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TERM = re.compile(r"[^\W\d_]{3,}")
_NO_DIGIT = re.compile(r"[^0-9]+")
_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses by their domains, so that long runs of letters are read once."""
    free = 0
    for found in _DOMAIN.finditer(text):
        start = found.start()
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < found.start():
            free = found.end()
            yield start, free


def _luhn(digits: str) -> bool:
    values = [int(x) for x in reversed(digits)]
    return (sum(values[::2]) + sum(_DOUBLED[x] for x in values[1::2])) % 10 == 0


def entities(text: str) -> list[tuple[int, int, int]]:
    """Start, place in KINDS and end of all addresses and numbers in a text, in that order."""
    found = [(a, 0, b) for a, b in _emails(text)]
    if re.search("[0-9]", text):
        for m in _IP.finditer(text):
            if all(len(x.lstrip("0")) < 4 and int(x.lstrip("0") or 0) < 256 for x in m[0].split(".")):
                found.append((m.start(), 1, m.end()))
        for m in _CARD.finditer(text):
            digits = _NO_DIGIT.sub("", m[0])
            if 14 <= len(digits) <= 19 and _luhn(digits):
                found.append((m.start(), 2, m.end()))
        for m in _PHONE.finditer(text):
            if 10 <= len(_NO_DIGIT.sub("", m[0])) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def _entity_keys(text: str, found: list[tuple[int, int, int]]) -> list[int]:
    return sorted({xxhash.xxh3_64_intdigest(f"{kind}:{text[start:end].lower()}") >> 1 for start, kind, end in found})


def _terms(text: str) -> list[str]:
    """The distinct terms of a text, without those inside addresses."""
    if "@" in text:
        parts, at = [], 0
        for start, end in _emails(text):
            parts.append(text[at:start])
            at = end
        text = " ".join([*parts, text[at:]])
    return list({x.lower() for x in _TERM.findall(text)})


def _gist(terms: list[str]) -> int:
    """63 bits, each as in most of the terms' hashes, so texts with much the same terms share most of them."""
    bits = np.unpackbits(_hashes(terms).view(np.uint8)).reshape(-1, 64)
    return int(np.packbits(2 * bits.sum(axis=0) > len(bits)).view(np.uint64)[0]) >> 1


def _unlike(gists: Column) -> Column:
    """Up to ``CONTEXTS`` of the gists that are no copies of each other."""

    def more(own: Column, x: Column) -> Column:
        new = (F.size(own) < CONTEXTS) & F.forall(own, lambda y: F.bit_count(x.bitwiseXOR(y)) > COPY_BITS)
        return F.when(new, F.concat(own, F.array(x))).otherwise(own)

    return F.aggregate(gists, F.array().cast("array<bigint>"), more)


_SPANS = "array<struct<start: int, kind: int, end: int>>"
_SPAN_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))


def _keyed(docs: DataFrame) -> DataFrame:
    """A document is its id and its text's hash, since ids may repeat."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"), text.alias("text"))


def find_entities(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, found, keys, gist`` of every document: where its entities stand, which they are, and its gist if it has any."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, keys, gists = [], [], []
            for text in batch.column(2):
                text = text.as_py()
                own = entities(text)
                found.append([dict(zip(("start", "kind", "end"), x, strict=True)) for x in own])
                keys.append(_entity_keys(text, own))
                gists.append(_gist(_terms(text)) if own else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(found, _SPAN_TYPE), pa.array(keys, pa.list_(pa.int64())), pa.array(gists, pa.int64())],
                names=["doc_id", "text_key", "found", "keys", "gist"])

    return _keyed(docs).mapInArrow(rows, f"doc_id long, text_key long, found {_SPANS}, keys array<long>, gist long")


def _filter(terms: DataFrame) -> BitFilter:

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_hashes(batch.column(0).to_pylist()))], names=["hash"])

    return BitFilter(terms.select("term").mapInArrow(hashed, "hash long"))


def _hashes(terms: list[str]) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(x) for x in terms], np.uint64).view(np.int64)


def _marked(terms: list[str], some: BitFilter) -> list[str]:
    return [terms[i] for i in np.flatnonzero(some.passes(_hashes(terms)))]


def _documents_with(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``term, n_docs``: in how many documents each of the terms stands. Tasks count before they send."""
    some = _filter(terms)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["term", "n"])

        for batch in batches:
            for text in batch.column(0):
                counts.update(_marked(_terms(text.as_py() or ""), some))
            if len(counts) > 500_000:
                yield counted()
                counts.clear()
        yield counted()

    found = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(rows, "term string, n long")
    return found.groupBy("term").agg(F.sum("n").alias("n_docs")).join(terms.select("term").distinct(), "term")


def _together(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``entity, term, together``: in how many documents both stand, for those that ``CONTEXTS`` unlike documents have. Tasks count before they send."""
    named = found.select("text_key", "gist", F.explode("keys").alias("entity"))
    again = stored(named.groupBy("entity").agg(F.countDistinct("gist").alias("n")).where(F.col("n") >= CONTEXTS).select("entity"), "entities-again")
    texts, some = BitFilter(named.join(again, "entity").select("text_key")), BitFilter(again)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs: dict[tuple[int, str], list] = {}

        def counted() -> pa.RecordBatch:
            entity, term = zip(*pairs, strict=True) if pairs else ((), ())
            n, gists = zip(*pairs.values(), strict=True) if pairs else ((), ())
            return pa.RecordBatch.from_arrays([pa.array(entity, pa.int64()), pa.array(term, pa.string()), pa.array(n, pa.int64()),
                                               pa.array(gists, pa.list_(pa.int64()))], names=["entity", "term", "n", "gists"])

        for batch in batches:
            for text in batch.filter(pa.array(texts.passes(batch.column(1).to_numpy()))).column(2).to_pylist():
                keys = np.array(_entity_keys(text, entities(text)), np.int64)
                terms = _terms(text)
                gist = _gist(terms)
                for entity in keys[some.passes(keys)].tolist():
                    for term in terms:
                        own = pairs.setdefault((entity, term), [0, []])
                        own[0] += 1
                        if len(own[1]) < CONTEXTS and all((x ^ gist).bit_count() > COPY_BITS for x in own[1]):
                            own[1].append(gist)
                    if len(pairs) > PAIRS_HELD:
                        yield counted()
                        pairs.clear()
        yield counted()

    pairs = _keyed(docs).mapInArrow(rows, "entity long, term string, n long, gists array<long>").groupBy("entity", "term").agg(
        F.sum("n").alias("together"), F.flatten(F.collect_list("gists")).alias("gists"))
    return pairs.where(F.size(_unlike(F.col("gists"))) >= CONTEXTS).select("entity", "term", "together")


def disclosing_terms(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``term``: the terms that reveal an entity, by all documents of the corpus."""
    pairs = stored(_together(docs, found), "entity-terms")
    if pairs.isEmpty():
        return pairs.select("term")
    counts = stored(_documents_with(docs, pairs), "term-documents")
    return stored(pairs.join(counts, "term").where(F.col("together") >= DISCLOSURE * F.col("n_docs")).select("term").distinct(), "private-terms")


def find_terms(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``doc_id, text_key, terms``: where private terms stand, for the documents that have any."""
    some = _filter(terms)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, key, text in zip(*(batch.column(i) for i in range(3)), strict=True):
                places = [(m[0].lower(), m.start(), m.end()) for m in _TERM.finditer(text.as_py())]
                kept = set(_marked(list({x[0] for x in places}), some))
                out += [(doc_id.as_py(), key.as_py(), *x) for x in places if x[0] in kept]
            kinds = pa.int64(), pa.int64(), pa.string(), pa.int32(), pa.int32()
            columns = zip(*out, strict=True) if out else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                             names=["doc_id", "text_key", "term", "start", "end"])

    found = _keyed(docs).mapInArrow(rows, "doc_id long, text_key long, term string, start int, end int").join(terms, "term")
    # Rows that repeat a document have the same places.
    span = F.struct("start", F.lit(KINDS.index("term")).alias("kind"), "end")
    return found.groupBy("doc_id", "text_key").agg(F.collect_set(span).alias("terms"))


def _with_terms(rows: DataFrame, terms: DataFrame) -> DataFrame:
    terms = terms.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "terms")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))
    return rows.join(terms, same, "left").drop("_id", "_key")


def _listed(spans: Column) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.element_at(kinds, x["kind"] + 1), x["start"], x["end"])), ",")


def private_spans(docs: DataFrame) -> DataFrame:
    """What is private in every document.

    Returns ``doc_id``, the number of entities of each kind, ``base_sha256`` of
    their list, and ``spans``, the list of entities and terms, each as
    ``kind:start:end`` in code points. A null or empty text has none. Rows that
    repeat an id are documents of their own. Other columns are not used.
    """
    found = stored(find_entities(docs), "entities")
    terms = disclosing_terms(docs, found)
    every = F.col("found")
    if not terms.isEmpty():
        found = _with_terms(found, stored(find_terms(docs, terms), "term-places"))
        every = F.array_sort(F.concat("found", F.coalesce("terms", F.array().cast(_SPANS))))
    # F.filter passes an element's position to a function of two parameters, so these have one.
    count = [F.size(F.filter("found", lambda x: x["kind"] == i)).cast("long").alias(f"n_{kind}") for i, kind in enumerate(KINDS[:4])]
    return found.select("doc_id", *count, F.sha2(_listed(F.col("found")), 256).alias("base_sha256"), _listed(every).alias("spans"))


def redacted(text: str, terms: list[tuple[int, int, int]] = ()) -> str:
    """``text`` with entities named by their kind, and private terms removed to a mark. Spans that overlap become one."""
    out, at = [], 0
    for start, kind, end in sorted([*entities(text), *terms]):
        if start >= at:
            out += [text[at:start], f"[{KINDS[kind].upper()}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


@F.arrow_udf(StringType())
def _clean(texts: pa.Array, terms: pa.Array) -> pa.Array:
    pairs = zip(texts, terms, strict=True)
    return pa.array([None if x.as_py() is None else redacted(x.as_py(), [tuple(t.values()) for t in own.as_py() or ()]) for x, own in pairs], pa.string())


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with all that is private replaced in ``text``.

    A null text stays null, and an empty one empty. Rows that repeat get the same
    text. All other columns stay as they are, whatever they are called.
    """
    terms = disclosing_terms(docs, stored(find_entities(docs).where(F.size("keys") > 0), "entities"))
    text = F.col("row.text")
    rows = docs.select(F.struct(*columns(docs)).alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                       F.xxhash64(F.coalesce(F.col("text"), F.lit(""))).alias("text_key"))
    if terms.isEmpty():
        rows = rows.withColumn("terms", F.lit(None).cast(_SPANS))
    else:
        rows = _with_terms(rows, stored(find_terms(docs, terms), "term-places"))
    return rows.select(F.col("row").withField("text", _clean(text, "terms")).alias("row")).select("row.*")
