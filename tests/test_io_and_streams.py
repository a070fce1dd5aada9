import datetime as dt
import os

from pyspark.sql import functions as F

from comove.operators import returns
from comove.sources.bars import read_bar_files
from tests.conftest import  rows_of


def _rows(df):
    return rows_of(df.select(*sorted(df.columns)), places=12)[1]


def _write_csv(path, rows):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write("Date,Open,High,Low,Close,Adj Close,Volume\n")
        for r in rows:
            f.write(",".join(r) + "\n")


def test_csv_reader_keeps_odd_ticker_names(spark, scratch_dir):
    """File names with '.', '#', '+' and '-' give the ticker unchanged."""
    row = ["2010-01-04", "1.0", "2.0", "0.5", "1.5", "1.5", "100"]
    for folder, name in [("stocks", "X.B"), ("stocks", "Z#"), ("stocks", "W+"), ("etfs", "AB-"), ("etfs", "X.B")]:
        _write_csv(os.path.join(scratch_dir, folder, f"{name}.csv"), [row])
    _write_csv(os.path.join(scratch_dir, "stocks", "NUL.csv"), [["2010-01-05", "", "", "", "", "", ""]])
    got = sorted((r.ticker, r.source) for r in read_bar_files(spark, scratch_dir).collect())
    assert got == [("AB-", "ETF"), ("NUL", "STOCK"), ("W+", "STOCK"), ("X.B", "ETF"), ("X.B", "STOCK"), ("Z#", "STOCK")]
    nul = read_bar_files(spark, scratch_dir).where(F.col("ticker") == "NUL").collect()[0]
    assert nul.close is None and nul.date == dt.date(2010, 1, 5)
