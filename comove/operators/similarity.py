"""Behaviour bits, MinHash signatures and the stock-ETF similarity joins.

A series' *bits* are the feature positions where its z-score is strictly
above 0: above the average series, not a positive return. Series with no bit
are left out of the index. The distance of two series is the Jaccard
distance of their bits, ``1 - |A n B| / |A u B|`` in doubles, and a pair is
similar when it is strictly below the threshold.

Hashed pairs come from ``hashed_join``. The exact join is an equi-join on
classes of similar set sizes. Bits are compared as 64-bit words.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comove.functions.columns import ETF, STOCK
from comove.operators.cleaning import SERIES
from comove.operators.features import _Z_CELLS_SQL
from comove.operators.hashed_join import hashed_pairs

MAX_DISTANCE = 0.6
NUM_TABLES = 10
PRIME = 2038074743
# MinHash coefficients (a_t, b_t) for tables t = 0..9, drawn by Spark's
# MinHashLSH with seed 42: h_t(i) = ((1 + i) * a_t + b_t) mod 2038074743.
MINHASH_COEFFICIENTS = [
    (1562431131, 117392763),
    (1467211249, 102948884),
    (662969971, 2023087525),
    (595021506, 1519796918),
    (1429255520, 196118093),
    (1939977183, 969067502),
    (791955277, 819572292),
    (592164477, 1482678032),
    (995688457, 1636576170),
    (1681268744, 1974241400),
]


def binary_features(z: DataFrame) -> DataFrame:
    """Ascending positions with ``z > 0``; series with no such position are dropped."""
    bits = F.filter(F.transform("z", lambda x, j: F.when(x > 0, j)), lambda j: j.isNotNull())
    out = z.select(*SERIES, bits.alias("bits"))
    return out.withColumn("n_bits", F.size("bits")).where(F.col("n_bits") > 0)


def unindexed_series(z: DataFrame) -> DataFrame:
    """Series whose z has no element strictly above 0."""
    return z.where(~F.exists("z", lambda x: x > 0)).select(*SERIES)


def minhash_signatures(index: DataFrame, coefficients=MINHASH_COEFFICIENTS) -> DataFrame:
    """Ten MinHash values per series, computed exactly in 64-bit integers."""
    def table_hash(a: int, b: int):
        return lambda i: ((i.cast("long") + 1) * a + b) % PRIME

    sig = F.array(*[F.array_min(F.transform("bits", table_hash(a, b))) for a, b in coefficients])
    return index.withColumn("signature", sig)


_WORDS = """transform(sequence(0, cast(array_max(bits) div 64 AS int)),
    w -> aggregate(filter(bits, b -> b div 64 = w), 0L, (x, b) -> x | shiftleft(1L, b % 64)))"""


def _packed(index: DataFrame) -> DataFrame:
    """``index`` with ``n``, each set's size, and ``words``, its positions as bits of 64-bit words."""
    return index.select("*", F.size("bits").alias("n"), F.expr(_WORDS).alias("words"))


def _side(packed: DataFrame, name: str, side: str, *keys) -> DataFrame:
    return packed.select(F.col("ticker").alias(name), F.col("n").alias(f"_n{side}"), F.col("words").alias(f"_{side}"), *keys)


def _distance() -> Column:
    """Jaccard distance of the packed sets ``_a`` and ``_b``; the shorter one has no bits beyond its end."""
    shared = F.zip_with("_a", "_b", lambda a, b: F.coalesce(F.bit_count(a.bitwiseAND(b)), F.lit(0)))
    both = F.aggregate(shared, F.lit(0), lambda total, n: total + n)
    return F.lit(1.0) - both / (F.col("_na") + F.col("_nb") - both)


def _stocks_and_etfs(sig: DataFrame) -> tuple[DataFrame, DataFrame]:
    packed = _packed(sig)
    return packed.where(F.col("source") == STOCK), packed.where(F.col("source") == ETF)


def lsh_candidate_pairs(sig: DataFrame) -> DataFrame:
    """Stock-ETF pairs equal in at least one MinHash table, with their distance."""
    return hashed_pairs(*_stocks_and_etfs(sig), "stock_ticker", "etf_ticker")


def similar_pairs(sig: DataFrame, max_distance: float = MAX_DISTANCE) -> DataFrame:
    """Approximate similarity join: hashed candidates strictly below the threshold."""
    return hashed_pairs(*_stocks_and_etfs(sig), "stock_ticker", "etf_ticker", 1, max_distance).drop("n_shared")


def banded_similar_pairs(sig: DataFrame, rows_per_band: int = 2, max_distance: float = MAX_DISTANCE) -> DataFrame:
    """Stricter hashed join: a candidate must agree on a whole band of values."""
    if NUM_TABLES % rows_per_band:
        raise ValueError("rows_per_band must divide the number of tables")
    return hashed_pairs(*_stocks_and_etfs(sig), "stock_ticker", "etf_ticker", rows_per_band, max_distance).drop("n_shared")


def exact_similar_pairs(index: DataFrame, max_distance: float = MAX_DISTANCE) -> DataFrame:
    """All stock-ETF pairs strictly below the threshold, found without hashing.

    Sets can only be that similar if their sizes are, so sizes are put into
    classes, each ``1 / similarity`` times as wide as the one before, and an ETF
    also looks into the classes beside its own. Each class is split into a
    square of cells by stock and by ETF, about as many as there are shuffle
    partitions: any two series meet in one cell only, and no task gets a whole
    class.
    """
    if not 0 < max_distance <= 1:
        raise ValueError("max_distance must be in (0, 1]")
    # Slightly below the true bound, so rounding cannot part a pair.
    min_sim = 1.0 - max_distance - 1e-9
    size_class = F.floor(F.log("n") / -math.log(min_sim)) if min_sim > 0 else F.lit(0).cast("long")
    side = math.isqrt(int(index.sparkSession.conf.get("spark.sql.shuffle.partitions")) - 1) + 1
    sets = _packed(index).withColumn("size_class", size_class)
    own = F.pmod(F.xxhash64("ticker"), F.lit(side)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(side - 1)))
    beside = F.explode(F.sequence(F.col("size_class") - 1, F.col("size_class") + 1))
    stocks = _side(sets.where(F.col("source") == STOCK), "stock_ticker", "a", "size_class", own.alias("row"), every.alias("column"))
    etfs = _side(sets.where(F.col("source") == ETF).withColumn("size_class", beside), "etf_ticker", "b",
                 "size_class", every.alias("row"), own.alias("column"))
    close = (F.col("_nb") >= F.col("_na") * min_sim) & (F.col("_na") >= F.col("_nb") * min_sim)
    pairs = stocks.join(etfs, ["size_class", "row", "column"]).where(close)
    return pairs.select("stock_ticker", "etf_ticker", _distance().alias("distance")).where(F.col("distance") < max_distance)


def lsh_recall(sig: DataFrame, max_distance: float = MAX_DISTANCE) -> DataFrame:
    """How many exact pairs the hashed join finds, in one aggregate.

    The pair tables are tagged and unioned so all counts come from one pass,
    and ``all_pairs`` is the product of two counts (no pairs are formed).
    """
    exact = exact_similar_pairs(sig, max_distance).select(F.lit("exact").alias("kind"))
    cands = lsh_candidate_pairs(sig).select(F.when(F.col("distance") < max_distance, "found").otherwise("far").alias("kind"))
    series = sig.select(F.when(F.col("source") == STOCK, "stock").when(F.col("source") == ETF, "etf").alias("kind"))
    u = exact.unionByName(cands).unionByName(series)
    counts = u.agg(
        *[F.count_if(F.col("kind") == k).alias(k) for k in ["exact", "found", "far", "stock", "etf"]]
    )
    return counts.select(
        (F.col("stock") * F.col("etf")).alias("all_pairs"),
        (F.col("found") + F.col("far")).alias("candidate_pairs"),
        F.col("exact").alias("exact_pairs"),
        F.col("found").alias("found_pairs"),
        F.when(F.col("exact") > 0, F.col("found") / F.col("exact")).alias("recall"),
    )


def top_etfs_per_stock(pairs: DataFrame, top_n: int = 5) -> DataFrame:
    """Each stock's nearest ETFs by distance, ties by ticker, ranks 1..top_n.

    ``row_number() <= n`` lets Spark cut each stock's rows before the shuffle.
    """
    w = Window.partitionBy("stock_ticker").orderBy("distance", "etf_ticker")
    return (
        pairs.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top_n)
        .select("stock_ticker", "rank", "etf_ticker", "distance")
    )


def etf_lookalikes(sig: DataFrame, max_distance: float = MAX_DISTANCE) -> DataFrame:
    """Unordered pairs of distinct ETFs that collide in a table and are close."""
    etfs = _packed(sig.where(F.col("source") == ETF))
    pairs = hashed_pairs(etfs, etfs, "etf_a", "etf_b", 1, max_distance)
    return pairs.where(F.col("etf_a") < F.col("etf_b")).select("etf_a", "etf_b", "distance")


# --- SQL over a ``price_bars`` view, for tests --------------------------------

BITS_CELLS_SQL = f"""
{_Z_CELLS_SQL},
bits AS (SELECT ticker, source, list(CAST(j AS INTEGER) ORDER BY j) FILTER (WHERE z > 0) AS bits
         FROM zc GROUP BY ticker, source)
"""

BINARY_FEATURES_SQL = f"""
WITH {BITS_CELLS_SQL}
SELECT ticker, source, bits, CAST(len(bits) AS INTEGER) AS n_bits FROM bits WHERE len(bits) > 0
"""

UNINDEXED_SERIES_SQL = f"""
WITH {BITS_CELLS_SQL}
SELECT ticker, source FROM bits WHERE bits IS NULL OR len(bits) = 0
"""

_SIG_SQL = f"""
{BITS_CELLS_SQL},
idx AS (SELECT ticker, source, bits FROM bits WHERE len(bits) > 0),
coef AS (SELECT * FROM (VALUES {", ".join(f"({t}, {a}, {b})" for t, (a, b) in enumerate(MINHASH_COEFFICIENTS))}) c(t, a, b)),
h AS (SELECT idx.ticker, idx.source, coef.t, min(((CAST(i AS BIGINT) + 1) * coef.a + coef.b) % {PRIME}) AS hv
      FROM idx, unnest(idx.bits) u(i), coef GROUP BY ALL),
sig AS (SELECT ticker, source, list(hv ORDER BY t) AS signature FROM h GROUP BY ticker, source)
"""

MINHASH_SIGNATURES_SQL = f"WITH {_SIG_SQL} SELECT ticker, source, signature FROM sig"

_PAIRS_SQL = f"""
{_SIG_SQL},
s AS (SELECT i.ticker, i.bits, g.signature FROM idx i JOIN sig g USING (ticker, source) WHERE i.source = 'STOCK'),
e AS (SELECT i.ticker, i.bits, g.signature FROM idx i JOIN sig g USING (ticker, source) WHERE i.source = 'ETF'),
allp AS (
  SELECT s.ticker AS stock_ticker, e.ticker AS etf_ticker,
         1.0 - len(list_intersect(s.bits, e.bits)) / len(list_distinct(list_concat(s.bits, e.bits))) AS distance,
         CAST((SELECT count(*) FROM range(10) r(t) WHERE s.signature[t + 1] = e.signature[t + 1]) AS INTEGER)
           AS n_shared
  FROM s CROSS JOIN e)
"""

EXACT_SIMILAR_PAIRS_SQL = f"WITH {_PAIRS_SQL} SELECT stock_ticker, etf_ticker, distance FROM allp WHERE distance < 0.6"

LSH_CANDIDATE_PAIRS_SQL = f"WITH {_PAIRS_SQL} SELECT stock_ticker, etf_ticker, distance, n_shared FROM allp WHERE n_shared > 0"

SIMILAR_PAIRS_SQL = (
    f"WITH {_PAIRS_SQL} SELECT stock_ticker, etf_ticker, distance FROM allp WHERE n_shared > 0 AND distance < 0.6"
)

BANDED_SIMILAR_PAIRS_SQL = f"""
WITH {_PAIRS_SQL}
SELECT a.stock_ticker, a.etf_ticker, a.distance FROM allp a
JOIN s ON s.ticker = a.stock_ticker JOIN e ON e.ticker = a.etf_ticker
WHERE a.distance < 0.6 AND (
  (s.signature[1] = e.signature[1] AND s.signature[2] = e.signature[2]) OR
  (s.signature[3] = e.signature[3] AND s.signature[4] = e.signature[4]) OR
  (s.signature[5] = e.signature[5] AND s.signature[6] = e.signature[6]) OR
  (s.signature[7] = e.signature[7] AND s.signature[8] = e.signature[8]) OR
  (s.signature[9] = e.signature[9] AND s.signature[10] = e.signature[10]))
"""

LSH_RECALL_SQL = f"""
WITH {_PAIRS_SQL}
SELECT (SELECT count(*) FROM s) * (SELECT count(*) FROM e) AS all_pairs,
       count(*) FILTER (WHERE n_shared > 0) AS candidate_pairs,
       count(*) FILTER (WHERE distance < 0.6) AS exact_pairs,
       count(*) FILTER (WHERE n_shared > 0 AND distance < 0.6) AS found_pairs,
       CASE WHEN count(*) FILTER (WHERE distance < 0.6) > 0
            THEN (count(*) FILTER (WHERE n_shared > 0 AND distance < 0.6))
                 / (count(*) FILTER (WHERE distance < 0.6)) END AS recall
FROM allp
"""

TOP_ETFS_PER_STOCK_SQL = f"""
WITH {_PAIRS_SQL},
p AS (SELECT stock_ticker, etf_ticker, distance FROM allp WHERE n_shared > 0 AND distance < 0.6)
SELECT stock_ticker, CAST(rank AS INTEGER) AS rank, etf_ticker, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY stock_ticker ORDER BY distance, etf_ticker) AS rank FROM p)
WHERE rank <= 5
"""

ETF_LOOKALIKES_SQL = f"""
WITH {_SIG_SQL},
e AS (SELECT i.ticker, i.bits, g.signature FROM idx i JOIN sig g USING (ticker, source) WHERE i.source = 'ETF'),
p AS (SELECT a.ticker AS etf_a, b.ticker AS etf_b,
             1.0 - len(list_intersect(a.bits, b.bits)) / len(list_distinct(list_concat(a.bits, b.bits))) AS distance,
             (SELECT count(*) FROM range(10) r(t) WHERE a.signature[t + 1] = b.signature[t + 1]) AS n_shared
      FROM e a JOIN e b ON a.ticker < b.ticker)
SELECT etf_a, etf_b, distance FROM p WHERE n_shared > 0 AND distance < 0.6
"""
