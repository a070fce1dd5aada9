"""Best-fit packing of documents into sequences, in rounds over a tree of tasks.

Each task packs the pieces of its own documents best-fit, largest first.
Sequences that are nearly full are done. The others become items, as they are,
of a next round on fewer tasks, where sequences from different tasks are packed
into each other, until they fit one task or a round no longer joins any.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comove.llm.shared import stored
from comove.llm.tokens import encoder

SEQUENCE_TOKENS = 1024
#: A sequence with fewer free places than this is done.
NEARLY_FULL = 4
#: Sequences that one task of a later round packs, on average.
ITEMS_PER_TASK = 20_000
#: Pieces that a task packs at once, whatever the size of its partition, and sequences that it sends at once.
HELD_PIECES, _ROWS = 4096, 1000

_PIECE = "doc_id: bigint, piece: int, start: bigint, length: bigint, ids_crc32: bigint, offset: bigint"
_SEQUENCE = f"sequence_id bigint, n_tokens int, pieces array<struct<{_PIECE}>>, ids binary"
_FIELDS = ("doc_id", "piece", "start", "length", "ids_crc32", "offset")


def best_fit(lengths: np.ndarray, size: int) -> list[list[int]]:
    """Put items into as few bins of ``size`` as best-fit decreasing needs; gives the items of each bin.

    Bins are kept by their free places. The fullest one that still has room is
    found in a bit mask, so an item costs the same however many bins there are.
    """
    bins: list[list[int]] = []
    free: list[list[int]] = [[] for _ in range(size + 1)]
    open_sizes = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        room = open_sizes >> length
        if room:
            left = length + (room & -room).bit_length() - 1
            own = free[left].pop()
            if not free[left]:
                open_sizes ^= 1 << left
            bins[own].append(item)
        else:
            own, left = len(bins), size
            bins.append([item])
        left -= length
        if left:
            free[left].append(own)
            open_sizes |= 1 << left
    return bins


def cut(n: int, size: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces: all of ``size`` but the first, which may be shorter."""
    first = n % size or min(n, size)
    return [(0, first), *((at, size) for at in range(first, n, size))]


def _task(number: int) -> int:
    """The first sequence id of this task in a round; a round's and a task's ids are their own."""
    from pyspark import TaskContext

    return (number << 56) | (TaskContext.get().partitionId() << 32)


def _sequences(first: int, filled: list[tuple[int, list[dict], bytes | None]]) -> Iterator[pa.RecordBatch]:
    kinds = pa.struct([(f, pa.int32() if f == "piece" else pa.int64()) for f in _FIELDS])
    for at in range(0, len(filled), _ROWS):
        n_tokens, pieces, ids = zip(*filled[at : at + _ROWS], strict=True)
        yield pa.RecordBatch.from_arrays([
            pa.array(range(first + at, first + at + len(ids)), pa.int64()), pa.array(n_tokens, pa.int32()),
            pa.array(pieces, pa.list_(kinds)), pa.array(ids, pa.binary()),
        ], names=["sequence_id", "n_tokens", "pieces", "ids"])


def _join(items: list[tuple[int, list[dict], bytes | None]]) -> tuple[int, list[dict], bytes | None]:
    """One sequence of the items, one after another."""
    n, pieces = 0, []
    for length, own, _ in items:
        pieces += [p | {"offset": p["offset"] + n} for p in own] if n else own
        n += length
    return n, pieces, None if items[0][2] is None else b"".join([x[2] for x in items])


def _packed(items: list[tuple[int, list[dict], bytes | None]], size: int) -> list[tuple[int, list[dict], bytes | None]]:
    lengths = np.array([x[0] for x in items], np.int64)
    return [_join([items[i] for i in own]) for own in best_fit(lengths, size)]


def pack(docs: DataFrame, vocabulary: str, end_id: int = 2, size: int = SEQUENCE_TOKENS, with_ids: bool = True) -> DataFrame:
    """Pack all documents into sequences of at most ``size`` tokens.

    Returns ``sequence_id, n_tokens, pieces, ids``: ``ids`` holds the tokens as
    unsigned 32-bit little-endian integers, or null if they aren't asked for;
    ``pieces`` says which part of which document stands where. ``end_id``
    follows every document, so a null or empty text is one token. Only documents
    longer than ``size`` are cut. Repeated rows and null ids are packed like
    others; no documents give no sequences. Other columns are not used.
    """
    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end, first = encoder(vocabulary), np.array([end_id], np.uint32), _task(0)
        items, done = [], []
        for batch in batches:
            for doc_id, found in zip(batch.column(0).to_pylist(), encode.encode(batch.column(1)), strict=True):
                ids = np.concatenate([found, end]).astype("<u4")
                for piece, (start, length) in enumerate(cut(len(ids), size)):
                    own = ids[start : start + length].tobytes()
                    values = doc_id, piece, start, length, zlib.crc32(own), 0
                    item = length, [dict(zip(_FIELDS, values, strict=True))], own if with_ids else None
                    (done if length == size else items).append(item)
                if len(items) >= HELD_PIECES:
                    done, items = done + _packed(items, size), []
                if len(done) >= _ROWS:
                    yield from _sequences(first, done)
                    first, done = first + len(done), []
        yield from _sequences(first, done + _packed(items, size))

    def merge(number: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = []
            for batch in batches:
                items += zip(*(batch.column(i).to_pylist() for i in (1, 2, 3)), strict=True)
            yield from _sequences(_task(number), _packed(items, size))

        return run

    given = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text"))
    packed = stored(given.mapInArrow(local, _SEQUENCE), "sequences-0")
    done, number = [], 0
    while True:
        full = F.col("n_tokens") > size - NEARLY_FULL
        done.append(packed.where(full))
        rest = packed.where(~full)
        n, number = rest.count(), number + 1
        tasks = n // ITEMS_PER_TASK + 1
        if n < 2 or number > 100:
            break
        dealt = rest.repartition(tasks, F.xxhash64("sequence_id", F.lit(number)))
        packed = stored(dealt.mapInArrow(merge(number), _SEQUENCE), f"sequences-{number}")
        # One task has seen all that was left, or joining hardly saves any more.
        if tasks == 1 or packed.count() > 0.999 * n:
            rest = packed
            break
    for part in done:
        rest = rest.unionAll(part)
    return rest


def placements(sequences: DataFrame) -> DataFrame:
    """One row for each piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    Length and checksum are those of the tokens that the sequence holds there.
    """

    def read(p: Column) -> Column:
        own = F.substring("ids", (4 * p["offset"] + 1).cast("int"), (4 * p["length"]).cast("int"))
        return F.struct(p["doc_id"].alias("doc_id"), p["piece"].alias("piece"), p["start"].alias("start"), p["offset"].alias("offset"),
                        (F.octet_length(own) / 4).cast("long").alias("length"), F.crc32(own).alias("ids_crc32"))

    found = sequences.select("sequence_id", F.explode(F.transform("pieces", read)).alias("p"))
    return found.select("p.doc_id", "p.piece", "p.start", "p.length", "p.ids_crc32", "sequence_id", "p.offset")
