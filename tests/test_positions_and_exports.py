"""Gaps in returns, the value of positions, changed recommendations and their bucketed export."""

import math
from datetime import date, datetime, timedelta

import pytest

from comove.operators import recommend, returns, valuation
from comove.sources.bars import BAR_COLUMNS, read_bar_table
from tests.conftest import assert_same, data_dir, duck

BAR_TYPES = "ticker string, source string, date date, " + ", ".join(f"{c} double" for c in BAR_COLUMNS[3:])
RECS = "portfolio_id long, rank int, etf_ticker string, avg_distance double, n_matched long"


def bars_of(spark, closes):
    """Bars from ``(ticker, source, date, close)``; the other prices don't matter here."""
    return spark.createDataFrame([(t, s, d, c, c, c, c, c, 1.0) for t, s, d, c in closes], BAR_TYPES)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_gaps_and_values_match_sql(spark, sf):
    d = data_dir(sf)
    bars = read_bar_table(spark, f"{d}/price_bars.parquet")
    assert_same(returns.gap_returns(bars), d, returns.GAP_RETURNS_SQL)
    valued = valuation.portfolio_valuation(spark.read.parquet(f"{d}/holdings.parquet"), bars)
    columns, want = duck(d, valuation.PORTFOLIO_VALUATION_SQL)
    assert valued.columns == columns
    got, want = sorted(map(tuple, valued.collect())), sorted(want)
    assert [x[:2] for x in got] == [x[:2] for x in want]
    # Sums differ in their last digits by the order of their rows.
    for a, b in zip(got, want, strict=True):
        assert all(x == y or math.isclose(x, y, rel_tol=1e-9) for x, y in zip(a[2:], b[2:], strict=True)), (a, b)


def test_only_days_on_which_others_traded_are_missing(spark):
    day = [date(2020, 1, 1) + timedelta(i) for i in range(6)]
    rows = [("A", "STOCK", day[i], 10.0) for i in (0, 1, 3, 5)]
    # Nobody trades on the fifth day; A alone misses the third.
    rows += [("B", "STOCK", day[2], 7.0)]
    rows[2] = ("A", "STOCK", day[3], 20.0)
    got = returns.gap_returns(bars_of(spark, rows), min_days=2).collect()
    assert [(r.ticker, r.date, r.previous_date, r.n_missing) for r in got] == [("A", day[3], day[1], 1)]
    assert got[0].log_return == pytest.approx(math.log(2))


def test_value_of_positions(spark):
    bars = bars_of(spark, [
        ("A", "STOCK", date(2020, 1, 2), 10.0), ("A", "STOCK", date(2020, 1, 6), 20.0),
        ("A", "ETF", date(2020, 1, 7), 99.0),  # the stock's prices count
        ("E", "ETF", date(2020, 1, 2), 5.0),
    ])
    holdings = spark.createDataFrame([
        (1, "a", 2.0, datetime(2020, 1, 5, 23)), (1, "a", 2.0, datetime(2020, 1, 5, 23)),  # one row, twice
        (1, "A", 1.0, datetime(2020, 3, 1)), (1, "E", 4.0, datetime(2020, 1, 2)),
        (1, "E", 9.0, datetime(2020, 1, 1)),  # before the first price
        (2, "A ", 1.0, datetime(2020, 2, 1)), (2, "E", None, datetime(2020, 2, 1)), (2, "E", math.nan, datetime(2020, 2, 1)),
        (3, "E", 0.0, datetime(2020, 2, 1)), (4, None, 1.0, datetime(2020, 2, 1)), (5, "E", 1.0, None),
    ], "portfolio_id long, ticker string, shares double, added_at timestamp")
    got = sorted(map(tuple, valuation.portfolio_valuation(holdings, bars).collect()))
    assert got == [(1, "A", 3.0, 40.0, 60.0, 0.75), (1, "E", 4.0, 20.0, 20.0, 0.25), (3, "E", 0.0, 0.0, 0.0, None)]


def test_changed_recommendations(spark):
    before = spark.createDataFrame([(1, 1, "X", 0.1, 1), (1, 2, "Y", 0.2, 1), (2, 1, "X", 0.1, 1)], RECS)
    after = spark.createDataFrame([(1, 1, "Y", 0.1, 1), (1, 2, "Z", 0.2, 1), (3, 1, "X", 0.1, 1)], RECS)
    got = sorted(map(tuple, recommend.recommendation_changes(before, after).collect()))
    assert got == [(1, "X", "left", 1, None), (1, "Z", "entered", None, 2), (2, "X", "left", 1, None), (3, "X", "entered", None, 1)]
