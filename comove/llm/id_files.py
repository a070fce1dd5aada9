"""Token ids as bit planes, in compressed chunks with an index.

A corpus is a Parquet table with one row for each chunk of whole documents:
the index columns ``part``, ``chunk``, ``first_doc``, ``start`` and ``n_ids``,
and ``planes``, the encoded ids. Readers select chunks by the index, which
Parquet's own statistics prune, and decode each chunk without any other.

A chunk's ids are cut into blocks of a fixed size. A block is transposed, so
that the lowest byte of every id comes first, then every second byte and so on;
each plane is compressed by itself with zstandard, and a plane of zeros takes a
few bytes. All numbers are little-endian and unsigned, 32 bits wide, but for
the 64-bit document ids::

    n_docs, n_ids, n_blocks
    doc_id of each document, n_ids of each document
    compressed size of planes 0 to 3 of each block
    the planes, one after another
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comove.llm.shared import order_of, range_of, range_starts, stored
from comove.llm.tokens import encoder

BLOCK_IDS = 65_536
#: A chunk ends with the document that fills it.
CHUNK_IDS = 1_000_000
_WIDTH = 4


def encode_chunk(doc_ids: list[int], documents: list[np.ndarray], block_ids: int = BLOCK_IDS) -> bytes:
    """The ids of whole documents as one chunk."""
    ids = np.concatenate([np.zeros(0, "<u4"), *documents]).astype("<u4")
    press, planes = zstandard.ZstdCompressor(level=3), []
    for at in range(0, len(ids), block_ids):
        block = ids[at : at + block_ids].view(np.uint8).reshape(-1, _WIDTH)
        planes += [press.compress(np.ascontiguousarray(block[:, i]).tobytes()) for i in range(_WIDTH)]
    head = np.array([len(doc_ids), len(ids), len(planes) // _WIDTH], "<u4")
    sizes = np.array([len(x) for x in documents], "<u4")
    return b"".join([head.tobytes(), np.array(doc_ids, "<i8").tobytes(), sizes.tobytes(),
                     np.array([len(x) for x in planes], "<u4").tobytes(), *planes])


def decode_chunk(chunk: bytes, block_ids: int = BLOCK_IDS) -> tuple[list[int], list[np.ndarray]]:
    """The document ids and the token ids of each document."""
    n_docs, n_ids, n_blocks = np.frombuffer(chunk, "<u4", 3).tolist()
    at = 12
    doc_ids = np.frombuffer(chunk, "<i8", n_docs, at)
    sizes = np.frombuffer(chunk, "<u4", n_docs, at := at + 8 * n_docs)
    packed = np.frombuffer(chunk, "<u4", n_blocks * _WIDTH, at := at + 4 * n_docs)
    at += 4 * len(packed)
    open_up, ids = zstandard.ZstdDecompressor(), np.empty((n_ids, _WIDTH), np.uint8)
    for i, size in enumerate(packed.tolist()):
        block, plane = divmod(i, _WIDTH)
        part = open_up.decompress(chunk[at : at + size])
        ids[block * block_ids : block * block_ids + len(part), plane] = np.frombuffer(part, np.uint8)
        at += size
    return doc_ids.tolist(), np.split(ids.reshape(-1).view("<u4"), np.cumsum(sizes.astype(np.int64))[:-1]) if n_docs else []


_CHUNKS = "part int, chunk int, first_doc long, start_in_part long, n_ids long, planes binary"


def write_ids(docs: DataFrame, vocabulary: str, end_id: int = 0) -> DataFrame:
    """Tokenize documents and write their ids in ascending order of ``doc_id``; returns the written corpus.

    ``end_id`` follows every document. A null or empty text has that id alone.
    Null ids of documents come first, as the smallest 64-bit number; rows that
    repeat an id follow each other in the order of their texts. No documents
    give a corpus without chunks. Other columns are not used.

    Each task writes one range of document ids. Where a range starts in the
    whole corpus is the sum of the ranges before it, one number for each.
    """
    starts = range_starts(docs, "doc_id")
    rows = docs.select(order_of("doc_id").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text"))
    dealt = rows.withColumn("part", range_of(starts, F.col("doc_id"))) if starts else rows.withColumn("part", F.lit(0))
    dealt = dealt.repartitionById(max(1, len(starts)), F.col("part")).sortWithinPartitions("doc_id", "text")

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(vocabulary), np.array([end_id], np.uint32)
        doc_ids, ids, size, number, start, part = [], [], 0, 0, 0, 0

        def row() -> pa.RecordBatch:
            values = [part], [number], [doc_ids[0]], [start], [size], [encode_chunk(doc_ids, ids)]
            kinds = pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()
            return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kinds, strict=True)],
                                              names=["part", "chunk", "first_doc", "start_in_part", "n_ids", "planes"])

        for batch in batches:
            part = batch.column(2)[0].as_py() if batch.num_rows else part
            for doc_id, found in zip(batch.column(0).to_pylist(), encode.encode(batch.column(1)), strict=True):
                doc_ids.append(doc_id)
                ids.append(np.concatenate([found, end]))
                size += len(ids[-1])
                if size >= CHUNK_IDS:
                    yield row()
                    doc_ids, ids, size, number, start = [], [], 0, number + 1, start + size
        if doc_ids:
            yield row()

    written = stored(dealt.select("doc_id", "text", "part").mapInArrow(chunks, _CHUNKS), "id-chunks")
    parts = written.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts_at = stored(parts.select("part", before.alias("before")), "id-parts")
    return written.join(starts_at, "part").select(
        "part", "chunk", "first_doc", (F.col("before") + F.col("start_in_part")).alias("start"), "n_ids", "planes")


def read_ids(corpus: DataFrame, with_ids: bool = True) -> DataFrame:
    """Decode a corpus: ``doc_id, start, n_tokens, ids_crc32`` and, if asked for, ``ids`` of each document."""
    names = ["doc_id", "start", "n_tokens", "ids_crc32", "ids"][: 4 + with_ids]

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, chunk in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                doc_ids, ids = decode_chunk(chunk.as_py())
                sizes = np.array([len(x) for x in ids], np.int64)
                offsets = np.concatenate([[0], np.cumsum(sizes)])
                columns = [pa.array(doc_ids, pa.int64()), pa.array(start + offsets[:-1]), pa.array(sizes),
                           pa.array([zlib.crc32(x) for x in ids], pa.int64())]
                if with_ids:
                    flat = pa.array(np.concatenate(ids).astype(np.int32))
                    columns.append(pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), flat))
                yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    return corpus.select("start", "planes").mapInArrow(documents, schema)
