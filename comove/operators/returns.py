"""Daily log returns: the cleaned table every model reads.

Within a series the previous close is the close of the preceding *surviving*
bar, so removed rows and halts are skipped and nothing before the cutoff is
seen. ``ln(close / previous)`` is defined only when both closes are above 0.
Close, not the adjusted close, is used.

One exchange by series feeds a single window operator that counts history and
takes the lag; a series has at most one row per trading day, so no window
partition grows with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comove.operators.cleaning import (
    MIN_DATE,
    MIN_DAYS,
    MIN_HISTORY_BARS_SQL,
    SERIES,
    VALID_BARS_SQL,
    is_valid,
    valid_bars,
)

RETURN_COLUMNS = ["date", "ticker", "source", "close", "volume", "log_return"]


def series_by_date() -> Window:
    return Window.partitionBy(*SERIES).orderBy("date")


def previous_close():
    """Close of the series' preceding row in date order."""
    return F.lag("close").over(series_by_date())


def log_return(close: str = "close", prev: str = "prev_close"):
    """``ln(close / previous)`` when both are above 0, else null."""
    ok = (F.col(prev) > 0) & (F.col(close) > 0)
    return F.when(ok, F.log(F.col(close) / F.col(prev)))


def returns_from_valid(valid: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """Log returns of valid, de-duplicated bars of series with enough history."""
    whole = series_by_date().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    prev = previous_close()
    out = valid.select(
        "date",
        "ticker",
        "source",
        "close",
        "volume",
        F.count(F.lit(1)).over(whole).alias("n_days"),
        prev.alias("prev_close"),
    )
    out = out.where(F.col("n_days") >= min_days).withColumn("log_return", log_return())
    return to_returns_schema(drop_undefined_returns(out))


def drop_undefined_returns(df: DataFrame) -> DataFrame:
    """Rows with a defined return (each series' first row has none)."""
    return df.where(F.col("log_return").isNotNull())


def to_returns_schema(df: DataFrame) -> DataFrame:
    """The six columns of the returns table with their fixed types."""
    return df.select(
        F.col("date").cast("date"),
        "ticker",
        "source",
        F.col("close").cast("double"),
        F.col("volume").cast("double"),
        F.col("log_return").cast("double"),
    )


def log_returns(bars: DataFrame, min_date: str = MIN_DATE, min_days: int = MIN_DAYS) -> DataFrame:
    """Validity filters, minimum history and log returns over raw bars.

    Returns ``date, ticker, source, close, volume, log_return``, one row per
    bar with a defined return: each series' first bar, a bar with close at or
    below 0 and the bar after it have none.
    """
    return returns_from_valid(valid_bars(bars, min_date), min_days)


LOG_RETURNS_SQL = f"""
WITH e AS ({MIN_HISTORY_BARS_SQL}),
l AS (SELECT *, lag(close) OVER (PARTITION BY ticker, source ORDER BY date) AS prev FROM e)
SELECT date, ticker, source, close, volume, ln(close / prev) AS log_return
FROM l WHERE prev > 0 AND close > 0
"""


def market_days(bars: DataFrame, min_date: str = MIN_DATE) -> DataFrame:
    """``date, day_number`` of every day on which any series has a valid bar; one row for each day of the calendar."""
    days = bars.where(is_valid(min_date)).select("date").distinct()
    return days.withColumn("day_number", F.row_number().over(Window.orderBy("date")))


def gap_returns(bars: DataFrame, min_date: str = MIN_DATE, min_days: int = MIN_DAYS) -> DataFrame:
    """Returns that span market days on which their series has no bar.

    ``n_missing`` counts those days. Such a return covers a halt or missing
    rows, not one day, and so distorts the month's volatility.
    """
    # Market days are numbered, so the days between two bars are a difference.
    numbered = valid_bars(bars, min_date).join(F.broadcast(market_days(bars, min_date)), "date")
    whole = series_by_date().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = numbered.select(
        *SERIES, "date", "close", F.lag("date").over(series_by_date()).alias("previous_date"),
        (F.col("day_number") - F.lag("day_number").over(series_by_date()) - 1).cast("long").alias("n_missing"),
        previous_close().alias("prev_close"), F.count(F.lit(1)).over(whole).alias("n_days"))
    rows = rows.where((F.col("n_days") >= min_days) & (F.col("n_missing") > 0)).withColumn("log_return", log_return())
    return drop_undefined_returns(rows).select(*SERIES, "date", "previous_date", "n_missing", "log_return")


GAP_RETURNS_SQL = f"""
WITH days AS (SELECT DISTINCT date FROM ({VALID_BARS_SQL})),
e AS ({MIN_HISTORY_BARS_SQL}),
l AS (SELECT *, lag(close) OVER w AS prev, lag(date) OVER w AS previous_date FROM e
      WINDOW w AS (PARTITION BY ticker, source ORDER BY date)),
g AS (SELECT *, (SELECT count(*) FROM days d WHERE d.date > l.previous_date AND d.date < l.date) AS n_missing
      FROM l WHERE prev > 0 AND close > 0)
SELECT ticker, source, date, previous_date, n_missing, ln(close / prev) AS log_return FROM g WHERE n_missing > 0
"""
