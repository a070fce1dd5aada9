"""Resolving holdings and ranking ETFs for portfolios.

A portfolio's *symbols* are the distinct upper-cased, non-null tickers typed
into it (spaces are kept, so a padded symbol matches nothing). Its *holdings*
are the indexed series whose ticker equals a symbol; a symbol with a stock
and an ETF file resolves to both. Holdings have equal weight.

Scores and ranks come from ``scoring``, which sums up distances where a
portfolio lies. Only ``holding_neighbours`` has a row for each holding and ETF.
For it, hashed candidates are found once between the *distinct* held series and
the ETFs, checked against the threshold, and only then fanned out to
portfolios. The pair table is broadcast when its measured size is small;
otherwise the fan-out join shuffles with salted sub-keys, so a very widely held
series is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comove.functions.columns import ETF
from comove.operators.hashed_join import hashed_pairs
from comove.operators.scoring import etf_lists, symbol_lists
from comove.operators.sizing import BROADCAST_BYTES, bounded_broadcast, fits_broadcast
from comove.operators.similarity import _SIG_SQL, MAX_DISTANCE, _packed
from comove.plans.storage import durable

TOP_N = 10
# Sub-keys of a held series when its portfolios are joined without broadcast.
FAN_OUT_SALTS = 16


def portfolio_symbols(holdings: DataFrame) -> DataFrame:
    """Distinct ``(portfolio_id, symbol)``: upper-cased non-null tickers, those of a portfolio in one task."""
    return symbol_lists(holdings).select("portfolio_id", F.explode("symbols").alias("symbol"))


def resolved_holdings(holdings: DataFrame, index: DataFrame) -> DataFrame:
    """``(portfolio_id, ticker, source)`` for every indexed series a portfolio holds."""
    series = bounded_broadcast(index.select("ticker", "source"))
    sym = portfolio_symbols(holdings)
    return sym.join(series, sym["symbol"] == series["ticker"]).select("portfolio_id", "ticker", "source")


def unresolved_holdings(holdings: DataFrame, index: DataFrame) -> DataFrame:
    """Holdings rows (repeats kept) with a null symbol or one no indexed series has."""
    known = bounded_broadcast(index.select(F.col("ticker").alias("_t")).distinct())
    flagged = holdings.withColumn("_u", F.upper("ticker"))
    missing = flagged.join(known, flagged["_u"] == known["_t"], "left_anti")
    return missing.select(
        "portfolio_id", "ticker", "shares", "added_at",
        F.when(F.col("ticker").isNull(), "null_symbol").otherwise("not_indexed").alias("reason"),
    )


def orphan_holdings(holdings: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Holdings rows (repeats kept) naming a portfolio that does not exist."""
    ids = portfolios.select("portfolio_id")
    return holdings.join(ids, "portfolio_id", "left_anti").select("portfolio_id", "ticker", "shares", "added_at")


def held_pairs(resolved: DataFrame, sig: DataFrame, max_distance: float = MAX_DISTANCE) -> DataFrame:
    """Similar (held series, ETF) pairs, computed once for all portfolios.

    Returns ``input_ticker, input_source, etf_ticker, distance``. The
    candidate join runs between the distinct held series and the ETFs only.
    """
    held = resolved.select("ticker", "source").distinct()
    packed = _packed(sig)
    left = packed.join(held, ["ticker", "source"], "left_semi").withColumn("ticker", F.concat_ws("\u0000", "ticker", "source"))
    pairs = hashed_pairs(left, packed.where(F.col("source") == ETF), "input_key", "etf_ticker", 1, max_distance)
    key = F.split("input_key", "\u0000")
    return pairs.select(key[0].alias("input_ticker"), key[1].alias("input_source"), "etf_ticker", "distance")


def _fan_out(held: DataFrame, pairs: DataFrame, max_bytes: int) -> DataFrame:
    """Join each held series' similar ETFs to every portfolio holding it.

    Small pair tables are broadcast. Otherwise the join shuffles,
    salted: one widely held series can carry a large share of all holdings,
    so its rows are spread over ``FAN_OUT_SALTS`` sub-keys (by portfolio) and
    its pairs are copied to each.
    """
    keys = ["input_ticker", "input_source"]
    if fits_broadcast(pairs, max_bytes):
        return held.join(F.broadcast(pairs), keys)
    left = held.withColumn("salt", F.pmod(F.xxhash64("portfolio_id"), F.lit(FAN_OUT_SALTS)).cast("int"))
    right = pairs.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(FAN_OUT_SALTS - 1))))
    return left.join(right, [*keys, "salt"])


def holding_neighbours(holdings: DataFrame, sig: DataFrame, max_distance: float = MAX_DISTANCE,
                       max_broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Per portfolio, each holding paired with every similar ETF it does not hold.

    Returns ``portfolio_id, input_ticker, input_source, etf_ticker, distance``.
    These rows are many times the holdings, so they are never shuffled: each
    holding brings the ETFs of its portfolio along, and held ones drop out
    where they are found.
    """
    resolved = resolved_holdings(holdings, sig)
    # The size check and the join read the same pairs.
    pairs = durable(held_pairs(resolved, sig, max_distance))
    lists = resolved.groupBy("portfolio_id").agg(F.collect_set(F.struct("ticker", "source")).alias("series"))
    etfs = F.transform(F.filter("series", lambda x: x["source"] == ETF), lambda x: x["ticker"])
    held = lists.select("portfolio_id", etfs.alias("held_etfs"), F.explode("series").alias("x")).select(
        "portfolio_id", "held_etfs", F.col("x.ticker").alias("input_ticker"), F.col("x.source").alias("input_source"))
    found = _fan_out(held, pairs, max_broadcast_bytes).where(~F.array_contains("held_etfs", F.col("etf_ticker")))
    return found.select("portfolio_id", "input_ticker", "input_source", "etf_ticker", "distance")


def etf_scores(neighbours: DataFrame, keys=("portfolio_id",)) -> DataFrame:
    """Mean distance (4 places) and match count per portfolio and ETF."""
    return neighbours.groupBy(*keys, "etf_ticker").agg(
        F.round(F.avg("distance"), 4).alias("avg_distance"),
        F.count(F.lit(1)).alias("n_matched"),
    )


def rank_top(scores: DataFrame, top_n: int = TOP_N, keys=("portfolio_id",)) -> DataFrame:
    """Ranks 1..top_n per portfolio by rounded score, ties by ticker.

    ``row_number() <= n`` over the portfolio lets Spark keep only each
    portfolio's best rows before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy("avg_distance", "etf_ticker")
    return (
        scores.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top_n)
        .select(*keys, "rank", "etf_ticker", "avg_distance", "n_matched")
    )


def portfolio_scores(holdings: DataFrame, sig: DataFrame, max_distance: float = MAX_DISTANCE) -> DataFrame:
    """:func:`etf_scores` of all :func:`holding_neighbours`, which are never written as rows."""
    found = etf_lists(holdings, sig, max_distance).select("portfolio_id", F.inline("scores"))
    return found.select("portfolio_id", "etf_ticker", F.round("mean", 4).alias("avg_distance"), "n_matched")


def recommend_portfolios(holdings: DataFrame, sig: DataFrame, top_n: int = TOP_N,
                         max_distance: float = MAX_DISTANCE) -> DataFrame:
    """The top ETFs for every portfolio in the holdings table, in one plan.

    These are the ranks of :func:`rank_top` over :func:`portfolio_scores`. Each
    portfolio is ranked where it is scored, so its ETFs aren't shuffled.
    """
    rounded = F.transform("scores", lambda x: F.struct(
        F.round(x["mean"], 4).alias("avg_distance"), x["etf_ticker"].alias("etf_ticker"), x["n_matched"].alias("n_matched")))
    best = F.slice(F.array_sort(rounded), 1, max(top_n, 0))
    found = etf_lists(holdings, sig, max_distance, max(top_n, 1)).select("portfolio_id", F.posexplode(best).alias("place", "x"))
    return found.select("portfolio_id", (F.col("place") + 1).alias("rank"), "x.etf_ticker", "x.avg_distance", "x.n_matched")


def recommendation_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """ETFs that entered or left a portfolio's top ranks, with their rank on the side that has them."""
    keys = ["portfolio_id", "etf_ticker"]
    both = before.select(*keys, F.col("rank").alias("rank_before")).join(
        after.select(*keys, F.col("rank").alias("rank_after")), keys, "full")
    change = F.when(F.col("rank_before").isNull(), "entered").when(F.col("rank_after").isNull(), "left")
    return both.withColumn("change", change).where("change is not null").select(*keys, "change", "rank_before", "rank_after")


def holdings_from_symbols(spark: SparkSession, symbols: list[str], portfolio_id: int = 0) -> DataFrame:
    """A one-portfolio holdings table from a list of typed symbols."""
    rows = [(portfolio_id, s) for s in symbols]
    return spark.createDataFrame(rows, "portfolio_id long, ticker string")


def recommend_etfs(spark: SparkSession, sig: DataFrame, symbols: list[str], top_n: int = TOP_N,
                   max_distance: float = MAX_DISTANCE) -> DataFrame:
    """Rank the ETFs that behave most like one list of held symbols.

    Symbols are upper-cased, repeats collapse, unknown ones are ignored, and
    ETFs in the list are never returned. No match gives no rows.
    """
    h = holdings_from_symbols(spark, symbols)
    return recommend_portfolios(h, sig, top_n, max_distance).drop("portfolio_id")


def portfolio_summary(portfolios: DataFrame, holdings: DataFrame, resolved: DataFrame,
                      recommendations: DataFrame) -> DataFrame:
    """Per portfolio: holdings rows, distinct symbols, resolved series, ETFs recommended.

    Each input is counted by portfolio first, so only one row for each portfolio
    goes into the sum of the three and the join to the portfolios.
    """
    names = ["n_rows", "n_symbols", "n_resolved", "n_recommended"]

    def counted(rows: DataFrame, **counts) -> DataFrame:
        found = rows.groupBy("portfolio_id").agg(*[c.alias(name) for name, c in counts.items()])
        return found.select("portfolio_id", *[F.col(c) if c in counts else F.lit(0).alias(c) for c in names])

    h = counted(holdings, n_rows=F.count("*"), n_symbols=F.size(F.collect_set(F.upper("ticker"))))
    r, c = counted(resolved, n_resolved=F.count("*")), counted(recommendations, n_recommended=F.count("*"))
    counts = h.unionByName(r).unionByName(c).groupBy("portfolio_id").agg(*[F.sum(n).alias(n) for n in names])
    out = portfolios.select("portfolio_id", "label").join(counts, "portfolio_id", "left")
    return out.select(
        "portfolio_id", "label",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in names],
    )


# --- SQL over ``price_bars``, ``holdings`` and ``portfolios`` views, for tests


_HALF_UP_4 = "CAST(round(CAST(CAST(avg(distance) AS VARCHAR) AS DECIMAL(38, 18)), 4) AS DOUBLE)"


def _recommend_sql(holdings_sql: str, top_n: int = TOP_N, max_distance: float = MAX_DISTANCE) -> str:
    """Brute-force recommendation CTEs over a holdings relation (portfolio_id, ticker)."""
    return f"""
{_SIG_SQL},
hold AS ({holdings_sql}),
sym AS (SELECT DISTINCT portfolio_id, upper(ticker) AS symbol FROM hold WHERE ticker IS NOT NULL),
res AS (SELECT sym.portfolio_id, idx.ticker, idx.source FROM sym JOIN idx ON idx.ticker = sym.symbol),
ix AS (SELECT i.ticker, i.source, i.bits, g.signature FROM idx i JOIN sig g USING (ticker, source)),
pairs AS (
  SELECT h.ticker AS input_ticker, h.source AS input_source, e.ticker AS etf_ticker,
         1.0 - len(list_intersect(h.bits, e.bits)) / len(list_distinct(list_concat(h.bits, e.bits))) AS distance,
         (SELECT count(*) FROM range(10) r(t) WHERE h.signature[t + 1] = e.signature[t + 1]) AS n_shared
  FROM ix h JOIN ix e ON e.source = 'ETF'
  WHERE (h.ticker, h.source) IN (SELECT ticker, source FROM res)),
nb AS (
  SELECT r.portfolio_id, p.input_ticker, p.input_source, p.etf_ticker, p.distance
  FROM res r JOIN pairs p ON p.input_ticker = r.ticker AND p.input_source = r.source
  WHERE p.n_shared > 0 AND p.distance < {max_distance}
    AND NOT EXISTS (SELECT 1 FROM sym s2 WHERE s2.portfolio_id = r.portfolio_id AND s2.symbol = p.etf_ticker)),
sc AS (SELECT portfolio_id, etf_ticker, {_HALF_UP_4} AS avg_distance, count(*) AS n_matched
       FROM nb GROUP BY portfolio_id, etf_ticker),
rk AS (SELECT portfolio_id,
              CAST(row_number() OVER (PARTITION BY portfolio_id ORDER BY avg_distance, etf_ticker) AS INTEGER) AS rank,
              etf_ticker, avg_distance, n_matched FROM sc
       QUALIFY row_number() OVER (PARTITION BY portfolio_id ORDER BY avg_distance, etf_ticker) <= {top_n})
"""


_ALL_HOLDINGS = "SELECT portfolio_id, ticker FROM holdings"

RESOLVED_HOLDINGS_SQL = f"WITH {_recommend_sql(_ALL_HOLDINGS)} SELECT portfolio_id, ticker, source FROM res"

UNRESOLVED_HOLDINGS_SQL = f"""
WITH {_SIG_SQL}
SELECT portfolio_id, ticker, shares, added_at,
       CASE WHEN ticker IS NULL THEN 'null_symbol' ELSE 'not_indexed' END AS reason
FROM holdings h
WHERE ticker IS NULL OR NOT EXISTS (SELECT 1 FROM idx WHERE idx.ticker = upper(h.ticker))
"""

ORPHAN_HOLDINGS_SQL = """
SELECT portfolio_id, ticker, shares, added_at FROM holdings h
WHERE NOT EXISTS (SELECT 1 FROM portfolios p WHERE p.portfolio_id = h.portfolio_id)
"""

HOLDING_NEIGHBOURS_SQL = f"WITH {_recommend_sql(_ALL_HOLDINGS)} SELECT * FROM nb"

ETF_SCORES_SQL = f"WITH {_recommend_sql(_ALL_HOLDINGS)} SELECT * FROM sc"

RECOMMEND_PORTFOLIOS_SQL = f"WITH {_recommend_sql(_ALL_HOLDINGS)} SELECT * FROM rk"

PORTFOLIO_SUMMARY_SQL = f"""
WITH {_recommend_sql(_ALL_HOLDINGS)}
SELECT p.portfolio_id, p.label,
       (SELECT count(*) FROM holdings h WHERE h.portfolio_id = p.portfolio_id) AS n_rows,
       (SELECT count(*) FROM sym WHERE sym.portfolio_id = p.portfolio_id) AS n_symbols,
       (SELECT count(*) FROM res WHERE res.portfolio_id = p.portfolio_id) AS n_resolved,
       (SELECT count(*) FROM rk WHERE rk.portfolio_id = p.portfolio_id) AS n_recommended
FROM portfolios p
"""


def recommend_etfs_sql(symbols: list[str], top_n: int = TOP_N, max_distance: float = MAX_DISTANCE) -> str:
    """Brute-force SQL of :func:`recommend_etfs` for one list of symbols."""
    values = ", ".join("(0, '" + s.replace("'", "''") + "')" for s in symbols)
    hold = f"SELECT * FROM (VALUES {values}) v(portfolio_id, ticker)"
    return (f"WITH {_recommend_sql(hold, top_n, max_distance)} "
            "SELECT rank, etf_ticker, avg_distance, n_matched FROM rk")

# The registered single-list query uses the symbols of the smallest portfolio id.
RECOMMEND_FIRST_PORTFOLIO_SQL = (
    "WITH "
    + _recommend_sql(
        "SELECT 0 AS portfolio_id, ticker FROM holdings WHERE portfolio_id = (SELECT min(portfolio_id) FROM holdings)"
    )
    + " SELECT rank, etf_ticker, avg_distance, n_matched FROM rk"
)
