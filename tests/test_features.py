import datetime as dt

import pytest
from pyspark.sql import functions as F

from comove.operators import features, returns
from comove.sources.bars import read_bar_table
from tests.conftest import assert_same, data_dir


@pytest.fixture(scope="module")
def pipeline(spark):
    d = data_dir("sf0.01")
    r = returns.log_returns(read_bar_table(spark, f"{d}/price_bars.parquet"))
    months, vectors, z = features.feature_pipeline(r)
    return d, r, months, vectors, z


def test_monthly_stats(spark, pipeline):
    d, r, *_ = pipeline
    assert_same(features.monthly_stats(r), d, features.MONTHLY_STATS_SQL, places=6)


def test_month_axis(spark, pipeline):
    d, r, *_ = pipeline
    assert_same(features.month_axis(features.monthly_stats(r)), d, features.MONTH_AXIS_SQL)


def test_feature_vectors(spark, pipeline):
    d, r, months, vectors, z = pipeline
    assert_same(vectors, d, features.FEATURE_VECTORS_SQL, places=6)
    assert vectors.select(F.size("features")).distinct().collect()[0][0] == 2 * len(months)


def test_moments_and_z(spark, pipeline):
    d, r, months, vectors, z = pipeline
    assert_same(features.feature_moments(vectors), d, features.FEATURE_MOMENTS_SQL, places=8)
    assert_same(z.select("ticker", "source", "z"), d, features.STANDARDIZED_FEATURES_SQL, places=7)


def test_z_law(spark, pipeline):
    """Each position with spread has z mean 0 and sample std 1."""
    *_, z = pipeline
    cells = z.select(F.posexplode("z").alias("j", "z")).groupBy("j").agg(
        F.avg("z").alias("m"), F.stddev_samp("z").alias("s"), F.max(F.abs("z")).alias("a")
    )
    for row in cells.collect():
        if row.a > 0:
            assert abs(row.m) < 1e-9 and abs(row.s - 1) < 1e-9


def test_wide_features_columns(spark, pipeline):
    d, r, months, vectors, z = pipeline
    wide = features.wide_features(vectors, months)
    assert wide.columns[2] == f"mean_{months[0]}"
    assert wide.columns[-1] == f"std_{months[-1]}"
    assert len(wide.columns) == 2 + 2 * len(months)


def test_hand_case_vectors(spark):
    """Two series over January and February give the documented vectors."""
    d = dt.date
    rows = [
        ("AAA", "STOCK", d(2010, 1, 4), 20.0, 10.0, 0.6931471805599453),
        ("AAA", "STOCK", d(2010, 1, 7), 10.0, 10.0, -0.6931471805599453),
        ("CCC", "STOCK", d(2010, 2, 4), 10.0, 10.0, 0.6931471805599453),
    ]
    r = spark.createDataFrame(rows, "ticker string, source string, date date, close double, volume double, log_return double")
    months, vectors, z = features.feature_pipeline(r)
    assert months == ["2010-01", "2010-02"]
    v = {row.ticker: [round(x, 6) for x in row.features] for row in vectors.collect()}
    assert v["AAA"] == [0.0, 0.0, 0.980258, 0.0]
    assert v["CCC"] == [0.0, 0.693147, 0.0, 0.0]
    zz = {row.ticker: [round(x, 6) for x in row.z] for row in z.collect()}
    assert zz["AAA"] == [0.0, -0.707107, 0.707107, 0.0]
    assert zz["CCC"] == [0.0, 0.707107, -0.707107, 0.0]
