import datetime as dt

import pytest
from pyspark.sql import functions as F

from comove.operators import cleaning, returns
from comove.sources.bars import read_bar_table
from tests.conftest import assert_same, data_dir


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
def test_valid_bars_match_sql(spark, sf):
    bars = read_bar_table(spark, f"{data_dir(sf)}/price_bars.parquet")
    assert_same(cleaning.valid_bars(bars), data_dir(sf), cleaning.VALID_BARS_SQL)


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
def test_log_returns_match_sql(spark, sf):
    bars = read_bar_table(spark, f"{data_dir(sf)}/price_bars.parquet")
    assert_same(returns.log_returns(bars), data_dir(sf), returns.LOG_RETURNS_SQL)


def test_quarantine_partitions_distinct_rows(spark):
    d = data_dir("sf0.01")
    bars = read_bar_table(spark, f"{d}/price_bars.parquet")
    assert_same(cleaning.bar_quarantine(bars), d, cleaning.BAR_QUARANTINE_SQL)
    kept = cleaning.min_history_bars(cleaning.valid_bars(bars)).count()
    quarantined = cleaning.bar_quarantine(bars).count()
    assert kept + quarantined == cleaning.distinct_bars(bars).count()


def test_hand_case_cleaning(spark):
    """Gaps, removed rows and non-positive closes, with a three-day minimum."""
    d = dt.date
    rows = [
        ("AAA", "STOCK", d(2009, 12, 31), 5.0, 10.0),
        ("AAA", "STOCK", d(2010, 1, 1), 10.0, 10.0),
        ("AAA", "STOCK", d(2010, 1, 4), 20.0, 10.0),
        ("AAA", "STOCK", d(2010, 1, 5), None, 10.0),
        ("AAA", "STOCK", d(2010, 1, 6), 99.0, 0.0),
        ("AAA", "STOCK", d(2010, 1, 7), 10.0, 10.0),
        ("AAA", "STOCK", d(2010, 1, 7), 10.0, 10.0),
        ("BBB", "STOCK", d(2010, 1, 4), 10.0, 10.0),
        ("BBB", "STOCK", d(2010, 1, 5), 11.0, 10.0),
        ("CCC", "ETF", d(2010, 2, 1), 10.0, 10.0),
        ("CCC", "ETF", d(2010, 2, 2), 0.0, 10.0),
        ("CCC", "ETF", d(2010, 2, 3), 5.0, 10.0),
        ("CCC", "ETF", d(2010, 2, 4), 10.0, 10.0),
        ("CCC", "ETF", d(2010, 2, 5), float("nan"), 10.0),
    ]
    bars = spark.createDataFrame(rows, "ticker string, source string, date date, close double, volume double")
    for c in ["open", "high", "low", "adj_close"]:
        bars = bars.withColumn(c, F.col("close"))
    out = returns.log_returns(bars, "2010-01-01", 3).orderBy("ticker", "date").collect()
    got = [(r.ticker, str(r.date), round(r.log_return, 6)) for r in out]
    assert got == [
        ("AAA", "2010-01-04", 0.693147),
        ("AAA", "2010-01-07", -0.693147),
        ("CCC", "2010-02-04", 0.693147),
    ]
    reasons = {(r.ticker, str(r.date)): r.reason for r in cleaning.bar_quarantine(bars, "2010-01-01", 3).collect()}
    assert reasons[("AAA", "2009-12-31")] == "before_cutoff"
    assert reasons[("AAA", "2010-01-05")] == "no_close"
    assert reasons[("AAA", "2010-01-06")] == "no_volume"
    assert reasons[("BBB", "2010-01-04")] == "short_history"
    assert reasons[("CCC", "2010-02-05")] == "no_close"
    assert ("CCC", "2010-02-02") not in reasons
