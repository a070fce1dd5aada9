"""Document fingerprints: a Merkle tree over pieces, paragraphs and sections.

A text's paragraphs are its lines; a blank line or a run of lines that ends at
a line chosen by its own hash closes a section, so an edit moves no section
border but those beside it. Each paragraph is cut into clauses, the leaves. A
node's hash is the hash of its children's hashes, so equal roots mean equal
texts, and following the branches that differ leads to the edit.

As a string, a fingerprint is the root, then the sections. ``/`` opens a
section, ``.`` a paragraph, and each leaf is eight hex digits::

    9f...e1/.a1b2c3d4e5f60718.00112233/.8899aabb
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comove.llm.shared import order_of, range_of, range_starts

_ROOT, _LEAF = 32, 8
#: A clause and what ends it; every character is in exactly one match.
_CLAUSE = re.compile(r"[^.!?,;:]{1,120}[.!?,;:]*|[.!?,;:]+")
#: One paragraph in so many closes its section.
_SECTION = 8


def fingerprint(text: str | None) -> str:
    """The fingerprint of a whole text; null counts as empty."""
    sections, section, digests, out = [], [], [], []
    for line in (text or "").split("\n"):
        leaves = [xxhash.xxh3_128_digest(x.encode()) for x in _CLAUSE.findall(line)]
        node = hashlib.blake2b(b"".join(leaves), digest_size=16).digest()
        digests.append(node)
        section.append("." + "".join([x[:4].hex() for x in leaves]))
        if not leaves or node[0] % _SECTION == 0:
            sections.append(hashlib.blake2b(b"".join(digests), digest_size=16).digest())
            out.append("/" + "".join(section))
            section, digests = [], []
    if section:
        sections.append(hashlib.blake2b(b"".join(digests), digest_size=16).digest())
        out.append("/" + "".join(section))
    return hashlib.blake2b(b"".join(sections), digest_size=_ROOT // 2).hexdigest() + "".join(out)


def _leaves(found: str) -> Counter:
    nodes = found[_ROOT:].replace("/", "").replace(".", "")
    return Counter([nodes[i : i + _LEAF] for i in range(0, len(nodes), _LEAF)])


def likeness(a: str, b: str) -> float:
    """Twice the leaves in both over the leaves of each: 1 for equal texts, 0 without a common leaf."""
    if a[:_ROOT] == b[:_ROOT]:
        return 1.0
    return _alike(_leaves(a), _leaves(b))


def _alike(a: Counter, b: Counter) -> float:
    total = a.total() + b.total()
    # Texts that differ are not wholly alike, even if their leaves are the same in another order.
    return min(2 * (a & b).total() / total, 1 - 1 / (total + 1)) if total else 0.0


def first_difference(a: str, b: str) -> int | None:
    """The number, from 0, of the first paragraph that differs; null if the roots are equal."""
    if a[:_ROOT] == b[:_ROOT]:
        return None
    left, right = ([s.split(".")[1:] for s in x[_ROOT:].split("/")[1:]] for x in (a, b))
    before = 0
    for x, y in zip(left, right, strict=False):
        if x != y:
            same = next((i for i, (p, q) in enumerate(zip(x, y, strict=False)) if p != q), min(len(x), len(y)))
            return before + same
        before += len(x)
    return before


def fingerprints(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the column ``fingerprint``, which replaces one of that name."""

    @F.pandas_udf("string")
    def of(texts):
        return texts.map(fingerprint)

    return docs.withColumn("fingerprint", of(F.col(text)))


_COMPARED = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double, edited_paragraph int"
)


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Compare each document with the next one by ``doc_id``, and with itself after an edit.

    The edit replaces the last half of the text, rounded down, by as much of
    the start of the next document. The first document follows the last. Rows
    with a null id come first, equal ids in the order of their texts; a null
    text is empty; no documents give no rows. Other columns are not used.

    Documents are dealt out in ranges of ids. Only the first document of a
    range is also needed by the range before it, and is sent there too.
    """
    rows = docs.select(order_of("doc_id").alias("at"), F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text"), F.lit("")).alias("text"))
    starts = range_starts(docs, "doc_id")
    if not starts:
        return docs.sparkSession.createDataFrame([], _COMPARED)
    n = len(starts)
    own = range_of(starts, F.col("at"))
    # The range before, which reads this row as what follows its last document.
    back = F.when(F.col("at").isin(starts), F.pmod(own - 1, F.lit(n)))
    dealt = (
        rows.withColumn("to", F.explode(F.array_compact(F.array(
            F.struct(own.alias("range"), F.lit(False).alias("ahead")),
            F.when(back.isNotNull(), F.struct(back.alias("range"), F.lit(True).alias("ahead"))),
        ))))
        .select("to.range", "to.ahead", "at", "doc_id", "text")
        .repartitionById(n, F.col("range"))
        .sortWithinPartitions("ahead", "at", "text")
    )
    return dealt.select("ahead", "doc_id", "text").mapInArrow(_compare, _COMPARED)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, str, str, bool]]:
    for batch in batches:
        for ahead, doc_id, text in zip(*(batch.column(i) for i in range(3)), strict=True):
            whole = text.as_py()
            yield doc_id.as_py(), whole, fingerprint(whole), ahead.as_py()


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([
        ("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
        ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64()),
        ("edited_paragraph", pa.int32()),
    ])
    out, size, last = [], 0, None
    for row in _rows(batches):
        if last:
            doc_id, text, own, _ = last
            _, following, ahead, _ = row
            half = len(text) // 2
            edited = text[: len(text) - half] + following[:half]
            changed = fingerprint(edited)
            out.append((
                doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(), own, changed,
                likeness(own, changed), likeness(own, ahead), first_difference(own, changed),
            ))
            size += len(own) + len(changed)
            if size > 8_000_000:
                yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*out), schema)], schema=schema)
                out, size = [], 0
        if row[3]:
            break
        last = row
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*out), schema)], schema=schema)
