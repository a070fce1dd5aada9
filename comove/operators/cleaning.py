"""Cleaning the raw bars: validity rules, minimum history and quarantine.

A bar is *valid* when it falls on or after the cutoff date, has a close that
is neither null nor NaN, and has a positive volume. Zero and negative closes
stay: they count as history and only make their returns undefined. History is
counted per series (ticker and source) after those rules, on rows repeated in
full counted once.

Rows that are copies share ticker, source and date, so de-duplication is a
keyed aggregate: Spark combines copies map-side before the shuffle, and a
series (at most one row per trading day) never grows with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comove.functions.columns import is_missing
from comove.sources.bars import BAR_COLUMNS, BARS_SQL

MIN_DATE = "2010-01-01"
MIN_DAYS = 252
SERIES = ["ticker", "source"]
BAR_KEY = ["ticker", "source", "date"]


def ticker_paths(raw: DataFrame) -> DataFrame:
    """One row per distinct ``file_path`` with the ticker and source it gives."""
    return raw.select("file_path", "ticker", "source").dropDuplicates(["file_path"])


def distinct_bars(bars: DataFrame) -> DataFrame:
    """Rows repeated in full counted once (copies share ticker, source, date)."""
    return bars.dropDuplicates(BAR_KEY)


def on_or_after(min_date: str = MIN_DATE):
    """Date at or after the cutoff; a null date never passes."""
    return F.col("date") >= F.lit(min_date).cast("date")


def has_close():
    """A close that is neither null nor NaN; zero and negative closes pass."""
    return ~is_missing("close")


def traded():
    """Volume present and above 0."""
    return F.col("volume").isNotNull() & (F.col("volume") > 0)


def is_valid(min_date: str = MIN_DATE):
    """The validity rule as one predicate."""
    return on_or_after(min_date) & has_close() & traded()


def since(bars: DataFrame, min_date: str = MIN_DATE) -> DataFrame:
    """Bars on or after the cutoff."""
    return bars.where(on_or_after(min_date))


def drop_missing_close(bars: DataFrame) -> DataFrame:
    """Bars whose close is neither null nor NaN."""
    return bars.where(has_close())


def drop_untraded(bars: DataFrame) -> DataFrame:
    """Bars with a positive volume."""
    return bars.where(traded())


def valid_bars(bars: DataFrame, min_date: str = MIN_DATE) -> DataFrame:
    """Bars on or after ``min_date`` with a close and positive volume, once each.

    The filters run before the de-duplicating shuffle and reach the Parquet
    scan as pushed filters.
    """
    filtered = drop_untraded(drop_missing_close(since(bars, min_date)))
    return distinct_bars(filtered).select(*BAR_COLUMNS)


def history_length(valid: DataFrame) -> DataFrame:
    """Number of valid trading days per series."""
    return valid.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("n_days"))


def eligible_tickers(valid: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """Series with at least ``min_days`` valid bars."""
    return history_length(valid).where(F.col("n_days") >= min_days)


def with_history(valid: DataFrame) -> DataFrame:
    """Attach each series' valid-day count as ``n_days`` with a window.

    The window shares its exchange (by series) with the lag that computes
    returns, so eligibility costs no join and no extra shuffle.
    """
    w = Window.partitionBy(*SERIES)
    return valid.withColumn("n_days", F.count(F.lit(1)).over(w))


def min_history_bars(valid: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """Valid bars of series with at least ``min_days`` of them, unchanged."""
    return with_history(valid).where(F.col("n_days") >= min_days).select(*BAR_COLUMNS)


def bar_quarantine(bars: DataFrame, min_date: str = MIN_DATE, min_days: int = MIN_DAYS) -> DataFrame:
    """Distinct raw bars that cleaning removes, each with the first rule it breaks.

    Reasons, in order: ``before_cutoff``, ``no_close`` (null or NaN),
    ``no_volume`` (null or not above 0), ``short_history``. Together with
    :func:`min_history_bars` these are exactly the distinct raw rows.
    """
    return classify_bars(bars, min_date, min_days).where(F.col("reason").isNotNull())


def classify_bars(bars: DataFrame, min_date: str = MIN_DATE, min_days: int = MIN_DAYS) -> DataFrame:
    """Every distinct raw bar with ``reason`` (null for bars that stay)."""
    d = distinct_bars(bars)
    rule = (
        F.when(F.col("date").isNull() | (F.col("date") < F.lit(min_date).cast("date")), "before_cutoff")
        .when(is_missing("close"), "no_close")
        .when(F.col("volume").isNull() | ~(F.col("volume") > 0), "no_volume")
    )
    d = d.withColumn("reason", rule)
    w = Window.partitionBy(*SERIES)
    n_valid = F.count(F.when(F.col("reason").isNull(), F.lit(1))).over(w)
    return d.withColumn(
        "reason",
        F.when(F.col("reason").isNull() & (n_valid < min_days), F.lit("short_history")).otherwise(
            F.col("reason")
        ),
    ).select(*BAR_COLUMNS, "reason")


def write_quarantine(bars: DataFrame, clean_path: str, quarantine_path: str,
                     min_date: str = MIN_DATE, min_days: int = MIN_DAYS) -> None:
    """Write kept bars and quarantined bars to separate Parquet folders."""
    classified = classify_bars(bars, min_date, min_days)
    classified.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(clean_path)
    classified.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine_path)


# --- The same rules in SQL over a ``price_bars`` view, for tests -------------

VALID_BARS_SQL = f"""
WITH bars AS ({BARS_SQL})
SELECT DISTINCT ticker, source, date, open, high, low, close, adj_close, volume
FROM bars
WHERE date >= DATE '{MIN_DATE}' AND close IS NOT NULL AND NOT isnan(close)
  AND volume IS NOT NULL AND volume > 0
"""

TICKER_PATHS_SQL = f"""
SELECT DISTINCT file_path,
       regexp_replace(regexp_extract(file_path, '([^/]*)$', 1), '\\.csv$', '') AS ticker,
       CASE regexp_extract(file_path, '([^/]+)/[^/]*$', 1)
            WHEN 'stocks' THEN 'STOCK' WHEN 'etfs' THEN 'ETF' END AS source
FROM price_bars
"""

HISTORY_LENGTH_SQL = f"""
WITH valid AS ({VALID_BARS_SQL})
SELECT ticker, source, count(*) AS n_days FROM valid GROUP BY ticker, source
"""

ELIGIBLE_TICKERS_SQL = f"""
WITH h AS ({HISTORY_LENGTH_SQL})
SELECT ticker, source, n_days FROM h WHERE n_days >= {MIN_DAYS}
"""

MIN_HISTORY_BARS_SQL = f"""
WITH valid AS ({VALID_BARS_SQL})
SELECT * FROM valid
QUALIFY count(*) OVER (PARTITION BY ticker, source) >= {MIN_DAYS}
"""

BAR_QUARANTINE_SQL = f"""
WITH bars AS ({BARS_SQL}),
d AS (SELECT DISTINCT * FROM bars),
r AS (
  SELECT *, CASE WHEN date < DATE '{MIN_DATE}' THEN 'before_cutoff'
                 WHEN close IS NULL OR isnan(close) THEN 'no_close'
                 WHEN volume IS NULL OR NOT (volume > 0) THEN 'no_volume' END AS reason0
  FROM d),
c AS (
  SELECT *, count(*) FILTER (WHERE reason0 IS NULL) OVER (PARTITION BY ticker, source) AS n_valid
  FROM r)
SELECT ticker, source, date, open, high, low, close, adj_close, volume,
       coalesce(reason0, CASE WHEN n_valid < {MIN_DAYS} THEN 'short_history' END) AS reason
FROM c
WHERE coalesce(reason0, CASE WHEN n_valid < {MIN_DAYS} THEN 'short_history' END) IS NOT NULL
"""
