"""Tables kept between steps, and documents dealt out in the order of their ids."""

from __future__ import annotations

import ctypes
import tempfile
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

#: ASCII white space; everything else belongs to a word.
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder in the shared checkpoint folder, and read it from there.

    What comes after doesn't depend on the executors that computed it. The
    folder comes from ``spark.checkpoint.dir``; only where that is unset, as in
    a local session, a temporary folder is set for the session.
    """
    spark = df.sparkSession
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("Set spark.checkpoint.dir to a folder that all executors share.")
        root = tempfile.mkdtemp(prefix="comove-tables-")
        spark.conf.set("spark.checkpoint.dir", root)
    path = f"{root.rstrip('/')}/comove-llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def parts(batch: pa.RecordBatch, texts: pa.Array, size: int = 1 << 20) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Slices of a batch and of its texts with about ``size`` bytes of text each, or one longer text.

    What a task makes of a slice is many times larger than the text, so slices bound its memory.
    """
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + size, "right")))
        yield batch.slice(at, end - at), texts.slice(at, end - at)
        at = end
    release_memory()


def release_memory() -> None:
    """Give memory that is free back to the system, since Python workers live on for later tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)


def columns(df: DataFrame, *without: str) -> list[Column]:
    """The columns of ``df``, whatever they are called, but for some."""
    return [F.col(f"`{c.replace('`', '``')}`") for c in df.columns if c not in without]


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def order_of(key: str) -> Column:
    """``key`` as a position in ascending order; null comes first."""
    return F.coalesce(F.col(key).cast("long"), F.lit(-(2**63)))


def range_starts(docs: DataFrame, key: str) -> list[int]:
    """The first ``key`` of each of about as many equal ranges as there are shuffle partitions.

    Each is a key that occurs, the first is the smallest. One number for each
    range reaches the driver.
    """
    n = shuffle_partitions(docs.sparkSession)
    shares = [i / n for i in range(n)]
    at = F.percentile_approx(F.col("at"), shares, max(10_000, 20 * n))
    found = docs.select(order_of(key).alias("at")).agg(at.alias("starts"), F.min("at").alias("least")).first()
    return sorted({found.least, *found.starts}) if found.starts else []


def range_of(starts: list[int], at: Column) -> Column:
    """The number of the range that ``at`` lies in."""
    return F.size(F.filter(F.array(*map(F.lit, starts)), lambda x: x <= at)) - 1


class BitFilter:
    """A filter of fixed size for 64-bit hashes: all that it was made of pass, and few others.

    It spares rows a place in a shuffle. Its size doesn't depend on the data;
    with very many hashes more rows pass, and what follows has to drop them anyway.
    """

    BITS = 1 << 24

    def __init__(self, hashes: DataFrame):
        """``hashes`` has one column of longs. At most one number for each 32 bits reaches the driver."""
        place = F.pmod(F.col(hashes.columns[0]), F.lit(self.BITS))
        words = hashes.select(place.alias("at")).selectExpr("at div 32 AS word", "shiftleft(1L, cast(at % 32 AS int)) AS bit")
        marked = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas()
        mask = np.zeros(self.BITS // 32, np.uint32)
        mask[marked["word"].to_numpy(np.int64)] = marked["bits"].to_numpy(np.int64).astype(np.uint32)
        self._mask = hashes.sparkSession.sparkContext.broadcast(mask)

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each signed 64-bit hash may be one of the filter's."""
        at = hashes.astype(np.int64) % self.BITS
        return (self._mask.value[at // 32] >> (at % 32).astype(np.uint32) & 1).astype(bool)

    def may_have(self, hashes: Column) -> Column:
        """``passes`` as a column; only the hashes go to Python."""

        @F.arrow_udf(BooleanType())
        def passed(own: pa.Array) -> pa.Array:
            return pa.array(self.passes(own.to_numpy()))

        return passed(hashes)
