"""Whole jobs over a folder of tables: their written output, and streams against batch statements."""

import pytest

from comove import jobs
from comove.operators import similarity
from tests.conftest import assert_same, data_dir


def test_index_job_labels_every_indexed_series(spark):
    d = data_dir("sf0.01")
    index = jobs.build_similarity_index(spark, d)
    assert_same(index.select("ticker", "source", "signature"), d,
                f"SELECT ticker, source, signature FROM ({similarity.MINHASH_SIGNATURES_SQL})")
    labels = {(r.ticker, r.source): r.cluster for r in jobs.ticker_labels(spark, d).collect()}
    assert all(labels[r.ticker, r.source] == r.cluster for r in index.collect())
