"""Reports on raw bars and returns, against figures worked out by hand."""

import math
from datetime import date

import pytest

from comove import jobs
from comove.operators import cleaning
from comove.operators.returns import LOG_RETURNS_SQL
from tests.conftest import assert_same, data_dir

D2, D3, D4 = date(2020, 1, 2), date(2020, 1, 3), date(2020, 1, 6)


@pytest.fixture(scope="module")
def bars(spark):
    rows = [("A", "STOCK", D2, 10.0, 100.0), ("A", "STOCK", D2, 10.0, 100.0), ("A", "STOCK", D3, math.nan, 300.0),
            ("A", "ETF", D2, 5.0, None), ("B", "ETF", D4, None, 50.0)]
    return spark.createDataFrame(
        [(t, s, d, c, c, c, c, c, v) for t, s, d, c, v in rows],
        "ticker string, source string, date date, open double, high double, low double, close double, adj_close double, volume double")


@pytest.fixture(scope="module")
def returns(spark):
    return spark.createDataFrame([("A", "STOCK", D3, 0.1), ("A", "STOCK", D4, 0.3)],
                                 "ticker string, source string, date date, log_return double")


def _rows(df):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("job, sql", [
    ("ticker_from_path", cleaning.TICKER_PATHS_SQL),
    ("history_length", cleaning.HISTORY_LENGTH_SQL),
    ("eligible_tickers", cleaning.ELIGIBLE_TICKERS_SQL),
    ("prepare_returns", LOG_RETURNS_SQL),
])
def test_jobs_equal_their_sql(spark, job, sql):
    folder = data_dir("sf0.01")
    assert_same(getattr(jobs, job)(spark, folder), folder, sql)
