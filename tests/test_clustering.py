import random

import pytest
from pyspark.sql import functions as F

from comove.operators import clustering, returns
from comove.plans.index import build_similarity_index
from comove.sources.bars import read_bar_table
from tests.conftest import assert_same, data_dir


@pytest.fixture(scope="module")
def z(spark):
    d = data_dir("sf0.01")
    r = returns.log_returns(read_bar_table(spark, f"{d}/price_bars.parquet"))
    return d, build_similarity_index(r).z.select("ticker", "source", "z").cache()


def test_nearest_centroid_and_reports(spark, z):
    d, zz = z
    asg = clustering.nearest_centroid(zz).cache()
    assert_same(asg.select("ticker", "source", "cluster"), d, clustering.NEAREST_CENTROID_SQL)
    assert_same(clustering.cluster_composition(asg), d, clustering.CLUSTER_COMPOSITION_SQL)
    assert_same(clustering.silhouette(asg), d, clustering.SILHOUETTE_SQL, places=7)


def test_silhouette_hand_case(spark):
    rows = [(f"P{i}", "STOCK", [float(v)], c) for i, (v, c) in enumerate(zip([0, 1, 5, 7, 20], [0, 0, 1, 1, 2]))]
    df = spark.createDataFrame(rows, "ticker string, source string, z array<double>, cluster int")
    out = clustering.silhouette(df).collect()[0]
    assert round(out.silhouette, 6) == 0.729054 and out.n_clusters == 3
    one = df.withColumn("cluster", F.lit(0))
    assert clustering.silhouette(one).collect()[0].silhouette is None


def test_sweep_recovers_planted_groups(spark):
    rnd = random.Random(3)
    rows = []
    for g in range(5):
        for i in range(20):
            centre = [100.0 * g, -50.0 * g, 30.0 * (g % 2)]
            rows.append((f"G{g}_{i:02d}", "STOCK", [c + rnd.gauss(0, 0.5) for c in centre]))
    df = spark.createDataFrame(rows, "ticker string, source string, z array<double>")
    scores, labels = clustering.kmeans_sweep(df)
    best = [r.k for r in scores.where("selected").collect()]
    assert best == [5]
    groups = {}
    for r in labels.collect():
        groups.setdefault(r.ticker.split("_")[0], set()).add(r.cluster)
    assert all(len(v) == 1 for v in groups.values())
    assert sorted(next(iter(v)) for v in groups.values()) == [0, 1, 2, 3, 4]
    # Labels are numbered by smallest member: G0 holds the smallest ticker.
    assert groups["G0"] == {0}


def test_sweep_with_too_few_series(spark):
    df = spark.createDataFrame([("A", "ETF", [1.0]), ("B", "ETF", [2.0])], "ticker string, source string, z array<double>")
    scores, labels = clustering.kmeans_sweep(df)
    assert scores.count() == 0
    assert {r.cluster for r in labels.collect()} == {0}


def test_cluster_mates_excludes_self(spark):
    clusters = spark.createDataFrame(
        [("A", "STOCK", 0), ("B", "ETF", 0), ("C", "ETF", 1), ("A", "ETF", 0)], "ticker string, source string, cluster int"
    )
    resolved = spark.createDataFrame([(1, "A", "STOCK"), (2, "C", "ETF")], "portfolio_id long, ticker string, source string")
    got = sorted(tuple(r) for r in clustering.cluster_mates(resolved, clusters).collect())
    assert got == [(1, "A", "STOCK", "A", "ETF", 0), (1, "A", "STOCK", "B", "ETF", 0)]


def test_cluster_profiles_counts_members(spark):
    monthly = spark.createDataFrame(
        [("A", "STOCK", "2010-01", 0.1, 0.2), ("B", "ETF", "2010-01", 0.3, 0.4), ("C", "ETF", "2010-01", 1.0, 1.0)],
        "ticker string, source string, year_month string, monthly_mean_ret double, monthly_std_ret double",
    )
    clusters = spark.createDataFrame([("A", "STOCK", 0), ("B", "ETF", 0), ("C", "ETF", 1)], "ticker string, source string, cluster int")
    got = {r.cluster: (r.n_series, round(r.avg_mean_ret, 6), round(r.avg_std_ret, 6))
           for r in clustering.cluster_profiles(monthly, clusters).collect()}
    assert got == {0: (2, 0.2, 0.3), 1: (1, 1.0, 1.0)}


def test_kmeans_fit_law_and_best_score(spark, z):
    """Each series sits nearest its own cluster mean; labels keep the best score."""
    import numpy as np

    d, zz = z
    labels = clustering.kmeans_labels(zz, 5).join(zz, ["ticker", "source"]).collect()
    assert sorted({r.cluster for r in labels}) == [0, 1, 2, 3, 4]
    X = np.array([r.z for r in labels])
    c = np.array([r.cluster for r in labels])
    means = np.array([X[c == k].mean(axis=0) for k in range(5)])
    dist = ((X[:, None, :] - means[None, :, :]) ** 2).sum(axis=2)
    own = dist[np.arange(len(c)), c]
    assert np.all(own <= dist.min(axis=1) * (1 + 1e-6) + 1e-12)
    scores, best = clustering.kmeans_sweep(zz)
    top = max(r.silhouette for r in scores.collect())
    again = clustering.silhouette(best.join(zz, ["ticker", "source"])).collect()[0].silhouette
    assert abs(again - top) < 1e-9
