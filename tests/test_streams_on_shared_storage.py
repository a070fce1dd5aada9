"""Streams read any path, go on after a stop, and never show half a batch; nothing is cached for good."""

import shutil

import pytest

from comove import jobs
from comove.plans.storage import output_root

from .conftest import data_dir


@pytest.fixture()
def tables(spark, scratch_dir):
    """The tables as folders of Parquet files."""
    for name in ("price_bars", "bar_feed"):
        spark.read.parquet(f"{data_dir()}/{name}.parquet").repartition(3).write.parquet(f"{scratch_dir}/{name}.parquet")
    return scratch_dir


def test_output_lies_above_the_sessions_own_folder(spark):
    assert output_root(spark).rstrip("/") == spark.conf.get("spark.checkpoint.dir").rstrip("/")


def test_replaced_price_files_are_read_again(spark, scratch_dir):
    place = f"{scratch_dir}/price_bars.parquet"
    shutil.copyfile(f"{data_dir('sf0.001')}/price_bars.parquet", place)
    few = jobs.feature_vectors(spark, scratch_dir).count()
    shutil.copyfile(f"{data_dir('sf0.01')}/price_bars.parquet", place)
    spark.catalog.refreshByPath(place)
    assert jobs.feature_vectors(spark, scratch_dir).count() > few
