"""What the positions of a portfolio cost, and what they are worth.

A position's entry price is its ticker's latest close on or before the day it
was entered. Every price stands for its day and the days without one after it,
so finding it is an equality join on ticker and day: positions of one very
widely held ticker are spread over their days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comove.operators.cleaning import VALID_BARS_SQL, valid_bars

_SECONDS_A_DAY = 86_400


def ticker_prices(bars: DataFrame) -> DataFrame:
    """``ticker, date, close``: closes above 0; a ticker with two series is priced as the stock."""
    priced = valid_bars(bars).where("close > 0").select("ticker", "source", "date", "close")
    preferred = F.max("source").over(Window.partitionBy("ticker"))
    return priced.withColumn("preferred", preferred).where("source = preferred").select("ticker", "date", "close")


def daily_prices(prices: DataFrame) -> DataFrame:
    """``ticker, day, entry_price`` for every calendar day from a ticker's first price to its last."""
    following = F.lead("date").over(Window.partitionBy("ticker").orderBy("date"))
    days = F.sequence(F.col("date"), F.coalesce(F.date_sub(following, 1), F.col("date")))
    return prices.select("ticker", F.col("close").alias("entry_price"), days.alias("days")).select(
        "ticker", F.explode("days").alias("day"), "entry_price")


def portfolio_valuation(holdings: DataFrame, bars: DataFrame) -> DataFrame:
    """``portfolio_id, ticker, shares, cost, value, weight`` of every position.

    Rows repeated in full count once. Rows without shares, or entered before
    their ticker had a price, are left out. ``weight`` is the position's share
    of the portfolio's value, null if that is 0.
    """
    prices = ticker_prices(bars)
    latest = prices.groupBy("ticker").agg(F.max("date").alias("last_date"), F.max_by("close", "date").alias("last_price"))
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("added_at").cast("timestamp")) / _SECONDS_A_DAY).cast("int"))
    rows = holdings.where(F.col("shares").isNotNull() & ~F.isnan("shares")).select(
        "portfolio_id", "ticker", "shares", "added_at").distinct()
    rows = rows.select("portfolio_id", F.upper("ticker").alias("ticker"), "shares", day.alias("day")).join(latest, "ticker")
    entry = F.when(F.col("day") >= F.col("last_date"), F.col("last_price")).otherwise(F.col("entry_price"))
    entered = rows.join(daily_prices(prices), ["ticker", "day"], "left").withColumn("entry", entry).where("entry is not null")
    positions = entered.groupBy("portfolio_id", "ticker").agg(
        F.sum("shares").alias("shares"), F.sum(F.col("shares") * F.col("entry")).alias("cost"), F.first("last_price").alias("price"))
    positions = positions.withColumn("value", F.col("shares") * F.col("price"))
    total = F.sum("value").over(Window.partitionBy("portfolio_id"))
    return positions.withColumn("total", total).select(
        "portfolio_id", "ticker", "shares", "cost", "value", F.expr("value / nullif(total, 0)").alias("weight"))


# SQL over ``price_bars`` and ``holdings`` views, for tests.
PORTFOLIO_VALUATION_SQL = f"""
WITH p0 AS (SELECT ticker, source, date, close FROM ({VALID_BARS_SQL}) WHERE close > 0),
p AS (SELECT * FROM p0 QUALIFY source = max(source) OVER (PARTITION BY ticker)),
latest AS (SELECT ticker, arg_max(close, date) AS price FROM p GROUP BY ticker),
h AS (SELECT DISTINCT portfolio_id, ticker, shares, added_at FROM holdings WHERE shares IS NOT NULL AND NOT isnan(shares)),
r AS (SELECT h.portfolio_id, p.ticker, h.shares, p.close
      FROM h ASOF JOIN p ON upper(h.ticker) = p.ticker AND CAST(h.added_at AS DATE) >= p.date),
g AS (SELECT portfolio_id, ticker, sum(shares) AS shares, sum(shares * close) AS cost FROM r GROUP BY ALL)
SELECT portfolio_id, ticker, shares, cost, shares * price AS value,
       shares * price / nullif(sum(shares * price) OVER (PARTITION BY portfolio_id), 0) AS weight
FROM g JOIN latest USING (ticker)
"""
