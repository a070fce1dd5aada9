"""Mixing sources to target weights.

Sizes are summed per source, each source's target gives its repetition rate,
and a document is taken floor(rate) times plus one more time with the rate's
fraction as probability, drawn from a hash of its id and a seed. All of it is
DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comove.llm.shared import WORD, stored

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: Draws tried for each source; the one that comes closest to its target is used.
SEEDS = 64


def word_count(text: Column) -> Column:
    """The number of words in a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: DataFrame, share: float = 1.5, most: float = 2.0, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """The target of every source, from rows of ``source, source_size``.

    Sources share ``share`` times the sum of all sizes by weight. None gets
    more than ``most`` times its size; what is left over goes to the others by
    weight. So a source's target is the smaller of its limit and its weight
    times one level, and the level is the largest that the sources suggest in
    the order in which they reach their limits. Sources are named in code-point
    order with null last. The table has one short row for each source.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    limit = F.lit(most) * F.col("source_size")
    place = (F.row_number().over(named) - 1) % len(weights)
    rows = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place + 1).cast("int")))
    rows = rows.withColumn("limit", limit)
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("limit").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    still = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    rows = rows.withColumn("budget", F.lit(share) * F.sum("source_size").over(everything))
    rows = rows.withColumn("level", (F.col("budget") - before) / still)
    level = F.max("level").over(everything)
    return rows.withColumn("target", F.least(F.col("limit"), F.col("weight") * level)).select(
        "source", F.col("source_size").cast("long").alias("source_size"), F.col("target").cast("double").alias("target")
    )


def _draw(seed: Column) -> Column:
    """A number from 0 up to 1 for each document and seed."""
    return F.pmod(F.xxhash64(F.lit("mix"), seed, F.col("doc_id")), F.lit(1 << 52)) / float(1 << 52)


def sized(docs: DataFrame) -> DataFrame:
    """``doc_id, source, size`` of every document, stored, so that texts are counted once."""
    return stored(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                    word_count(F.col("text")).alias("size")), "sizes")


def _joined(rows: DataFrame, rates: DataFrame) -> DataFrame:
    """``rows`` with their source's rate. Null is a source too; a small table of rates is broadcast by its stored size."""
    rates = rates.withColumnRenamed("source", "_source")
    return rows.join(rates, F.col("source").cast("string").eqNullSafe(F.col("_source"))).drop("_source")


def rates(sizes: DataFrame, share: float = 1.5, most: float = 2.0, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """How each source is repeated: ``source, source_size, target, times, part, seed``.

    Every document is taken ``times`` times, and once more with probability
    ``part``. ``seed`` is the draw that brings the source closest to its target.
    """
    sources = targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), share, most, weights)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    sources = stored(
        sources.withColumn("times", F.floor(rate)).withColumn("part", rate - F.floor(rate)), "source-rates")
    # What each seed would take of each source, all summed in one pass.
    drawn = [F.sum(F.when(_draw(F.lit(i)) < F.col("part"), F.col("size")).otherwise(0)).alias(f"s{i}") for i in range(SEEDS)]
    of_source = ["source", "source_size", "target", "times", "part"]
    missing = F.col("target") - F.col("times") * F.col("source_size")
    nearest = F.array_min(F.array(*(F.struct(F.abs(missing - F.col(f"s{i}")), F.lit(i).alias("seed")) for i in range(SEEDS))))
    return stored(_joined(sizes, sources).groupBy(*of_source).agg(*drawn).select(*of_source, nearest["seed"].alias("seed")), "source-seeds")


def _taken() -> Column:
    return (F.col("times") + (_draw(F.col("seed")) < F.col("part")).cast("long")).cast("int")


def copies(docs: DataFrame) -> DataFrame:
    """How much the mix takes of each document: ``doc_id, size, source_size, target, taken, source, copies``.

    A null text or one without words has size 0. Rows that repeat an id are
    taken alike. An empty table gives no rows. The same rows give the same
    copies in every run and partitioning.
    """
    sizes = sized(docs)
    return _joined(sizes, rates(sizes)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * _taken()).alias("taken"), "source", _taken().alias("copies"))


def mix(docs: DataFrame) -> DataFrame:
    """The documents that the mix takes, each as often as it takes them, with the columns they came with."""
    named = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), "doc_id", "source")
    taken = _joined(named, rates(sized(docs))).withColumn("copy", F.explode(F.array_repeat(F.lit(0), _taken())))
    return taken.select("row.*")
