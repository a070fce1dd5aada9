"""Behaviour clusters: K-means on the z-scores, assignment and silhouette.

Fitting uses MLlib's ``KMeans`` (Euclidean, parallel initialisation). Labels
are renumbered so that cluster 0 holds the smallest member by (ticker,
source), cluster 1 the next, and so on: the numbering no longer depends on
the fit's internal order.

The silhouette is MLlib's, with squared Euclidean distance: only k cluster
summaries travel to the tasks, never pairs of points.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comove.operators.cleaning import SERIES
from comove.operators.features import _Z_CELLS_SQL
from comove.operators.sizing import bounded_broadcast
from comove.plans.storage import durable

SWEEP_KS = (5, 10, 15, 20, 25)
SEED = 42
MAX_ITER = 30
TOLERANCE = 1e-4


def relabel_by_smallest_member(assigned: DataFrame, col: str = "prediction") -> DataFrame:
    """Renumber clusters 0..k-1 by each cluster's smallest (ticker, source)."""
    first = assigned.groupBy(col).agg(F.min(F.struct(*SERIES)).alias("_first"))
    # One row per cluster, so the global order is over k rows only.
    order = first.select(col, (F.row_number().over(Window.orderBy("_first")) - 1).cast("int").alias("cluster"))
    return assigned.join(F.broadcast(order), col).drop(col)


def fit_kmeans(z: DataFrame, k: int, seed: int = SEED, max_iter: int = MAX_ITER, tol: float = TOLERANCE):
    """Fit MLlib K-means on ``z`` and return ``(model, labelled rows)``."""
    data = z.select(*SERIES, "z", array_to_vector("z").alias("v"))
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="v",
                   predictionCol="prediction").fit(data)
    labelled = relabel_by_smallest_member(model.transform(data).drop("v"))
    return model, labelled


def kmeans_labels(z: DataFrame, k: int = 5, seed: int = SEED, max_iter: int = MAX_ITER) -> DataFrame:
    """One K-means fit with a given k: ``ticker, source, cluster``."""
    n = z.count()
    if n < k:
        raise ValueError(f"{n} series cannot form {k} clusters")
    _, labelled = fit_kmeans(z, k, seed, max_iter)
    return labelled.select(*SERIES, "cluster")


def assign_nearest(z: DataFrame, centres: list[list[float]]) -> DataFrame:
    """Label each row with its nearest centre (Euclidean), ties to the lower number.

    The centres are few and short, so they are compiled into the expression
    like a fitted model's parameters.
    """
    dists = []
    for c in centres:
        arr = F.array(*[F.lit(float(v)) for v in c])
        d2 = F.aggregate(F.zip_with(F.col("z"), arr, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x)
        dists.append(d2)
    best = F.lit(0)
    best_d = dists[0]
    for i, d in enumerate(dists[1:], start=1):
        best = F.when(d < best_d, F.lit(i)).otherwise(best)
        best_d = F.least(best_d, d)
    return z.withColumn("cluster", best.cast("int"))


def first_series_centres(z: DataFrame, n: int = 5) -> list[list[float]]:
    """The z vectors of the first ``n`` series by (ticker, source)."""
    return [list(r.z) for r in z.orderBy(*SERIES).limit(n).collect()]


def nearest_centroid(z: DataFrame, n_centres: int = 5) -> DataFrame:
    """Assign every series to the nearest of the first ``n_centres`` series' vectors."""
    return assign_nearest(z, first_series_centres(z, n_centres)).select(*SERIES, "cluster", "z")


def silhouette_score(points: DataFrame, col: str = "cluster") -> tuple[float | None, int]:
    """Mean silhouette of the vectors ``v`` and the number of used clusters; one cluster has no score."""
    used = points.select(col).distinct().count()
    if used < 2:
        return None, used
    return ClusteringEvaluator(featuresCol="v", predictionCol=col).evaluate(points), used


def silhouette(assigned: DataFrame) -> DataFrame:
    """Mean silhouette and number of used clusters; null with one cluster."""
    points = durable(assigned.select("cluster", array_to_vector("z").alias("v")))
    return assigned.sparkSession.createDataFrame([silhouette_score(points)], "silhouette double, n_clusters int")


def cluster_composition(assigned: DataFrame) -> DataFrame:
    """Series per cluster and asset class, ordered by cluster then class."""
    return assigned.groupBy("cluster", "source").agg(F.count(F.lit(1)).alias("n")).orderBy("cluster", "source")


def kmeans_sweep(z: DataFrame, ks=SWEEP_KS, seed: int = SEED, max_iter: int = MAX_ITER):
    """Fit every k below the number of series and score each by silhouette.

    Returns ``(scores, best_labels)``: a ``k, silhouette, selected`` table and
    the labels of the best k (highest silhouette, smaller k on a tie), or
    every series in cluster 0 when no k qualifies.
    """
    spark = z.sparkSession
    # Every k reads the vectors about thirty times, so they are stored, in
    # partitions that adaptive execution sizes.
    data = durable(z.select(*SERIES, "z").repartition(*SERIES))
    n = data.count()
    results, best = [], None
    vec = data.select(*SERIES, "z", array_to_vector("z").alias("v"))
    for k in ks:
        if k >= n:
            continue
        model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=TOLERANCE, featuresCol="v",
                       predictionCol="prediction").fit(vec)
        # The score does not depend on how clusters are numbered, so only the
        # winning fit is relabelled.
        score, _ = silhouette_score(model.transform(vec), "prediction")
        results.append((k, score))
        if score is not None and (best is None or score > best[1]):
            best = (k, score, model)
    chosen = best[0] if best else None
    scores = spark.createDataFrame(
        [(k, s, k == chosen) for k, s in results], "k int, silhouette double, selected boolean"
    )
    if best is None:
        labels = data.select(*SERIES, F.lit(0).alias("cluster"))
    else:
        labels = relabel_by_smallest_member(best[2].transform(vec).drop("v")).select(*SERIES, "cluster")
    return scores, labels


def best_matching(shared: np.ndarray) -> list[int]:
    """For each row the column it is matched with, so that the matched cells' sum is the largest possible.

    There are at least as many columns as rows. Rows come in one by one; each
    takes the column at the end of the most rewarding chain of moves, in which
    rows matched earlier may move on to other columns.
    """
    owner = np.full(shared.shape[1], -1)
    for row in range(len(shared)):
        gain, came_from = shared[row].astype(np.int64), np.full(len(owner), -1)
        changed = True
        while changed:
            changed = False
            for column in np.flatnonzero(owner >= 0):
                moved = gain[column] + shared[owner[column]] - shared[owner[column], column]
                better = moved > gain
                if better.any():
                    gain, changed = np.where(better, moved, gain), True
                    came_from[better] = column
        free = np.flatnonzero(owner < 0)
        at = free[np.argmax(gain[free])]
        while came_from[at] >= 0:
            owner[at], at = owner[came_from[at]], came_from[at]
        owner[at] = row
    places = {int(row): column for column, row in enumerate(owner) if row >= 0}
    return [places[row] for row in range(len(shared))]


def carry_labels(previous: DataFrame, groups: DataFrame) -> DataFrame:
    """``ticker, source, previous_cluster, cluster``: new groups under the labels that most of their series had.

    Both tables have ``ticker, source, cluster``. A group takes over at most one
    earlier label, which one of its series had, and no two groups the same; as
    many series as possible keep theirs. Other groups are numbered on from the
    highest earlier label, in the order of their own. Series that are new have
    no previous cluster. Only the counts of series for each two clusters reach
    the driver.
    """
    both = groups.select(*SERIES, F.col("cluster").alias("group")).join(
        previous.select(*SERIES, F.col("cluster").alias("previous_cluster")), SERIES, "left")
    counts = both.groupBy("group", "previous_cluster").count().collect()
    highest = previous.agg(F.max("cluster")).first()[0]
    new = sorted({r.group for r in counts})
    old = sorted({r.previous_cluster for r in counts} - {None})
    # A column of zeros for each group lets it go without an earlier label.
    shared = np.zeros((len(new), len(old) + len(new)), np.int64)
    for r in counts:
        if r.previous_cluster is not None:
            shared[new.index(r.group), old.index(r.previous_cluster)] = r["count"]
    labels, fresh = [], -1 if highest is None else highest
    for i, column in enumerate(best_matching(shared)):
        if shared[i, column]:
            labels.append((new[i], old[column]))
        else:
            fresh += 1
            labels.append((new[i], fresh))
    table = groups.sparkSession.createDataFrame(labels, "group int, cluster int")
    return both.join(F.broadcast(table), "group").select(*SERIES, "previous_cluster", "cluster")


def cluster_profiles(monthly: DataFrame, clusters: DataFrame) -> DataFrame:
    """What each behaviour cluster does month by month.

    Per cluster and month: members with returns that month, and the average
    of their monthly mean return and monthly volatility. The label table has
    one row per series and is broadcast after a size check.
    """
    labelled = monthly.join(bounded_broadcast(clusters.select(*SERIES, "cluster")), SERIES)
    return labelled.groupBy("cluster", "year_month").agg(
        F.count(F.lit(1)).alias("n_series"),
        F.avg("monthly_mean_ret").alias("avg_mean_ret"),
        F.avg("monthly_std_ret").alias("avg_std_ret"),
    )


def cluster_mates(resolved: DataFrame, clusters: DataFrame) -> DataFrame:
    """For each held series, the other series sharing its cluster.

    The cluster table has one row per series, so both lookups broadcast it;
    the output is as large as the holdings times the cluster sizes.
    """
    c = bounded_broadcast(clusters.select(*SERIES, "cluster"))
    mates = bounded_broadcast(
        clusters.select(F.col("ticker").alias("mate_ticker"), F.col("source").alias("mate_source"),
                        F.col("cluster").alias("mate_cluster"))
    )
    held = resolved.join(c, SERIES)
    out = held.join(mates, held["cluster"] == mates["mate_cluster"])
    not_self = ~((F.col("ticker") == F.col("mate_ticker")) & (F.col("source") == F.col("mate_source")))
    return out.where(not_self).select("portfolio_id", "ticker", "source", "mate_ticker", "mate_source", "mate_cluster")


# --- SQL over a ``price_bars`` view, for tests --------------------------------

_ASSIGN_SQL = f"""
{_Z_CELLS_SQL},
ser5 AS (SELECT ticker, source, CAST(row_number() OVER (ORDER BY ticker, source) - 1 AS INTEGER) AS c
         FROM (SELECT DISTINCT ticker, source FROM zc) ORDER BY ticker, source LIMIT 5),
cz AS (SELECT ser5.c, zc.j, zc.z FROM zc JOIN ser5 USING (ticker, source)),
dd AS (SELECT zc.ticker, zc.source, cz.c, sum((zc.z - cz.z) * (zc.z - cz.z)) AS d2
       FROM zc JOIN cz USING (j) GROUP BY zc.ticker, zc.source, cz.c),
asg AS (SELECT ticker, source, c AS cluster FROM dd
        QUALIFY row_number() OVER (PARTITION BY ticker, source ORDER BY d2, c) = 1)
"""

NEAREST_CENTROID_SQL = f"WITH {_ASSIGN_SQL} SELECT ticker, source, cluster FROM asg"

CLUSTER_COMPOSITION_SQL = f"""
WITH {_ASSIGN_SQL}
SELECT cluster, source, count(*) AS n FROM asg GROUP BY cluster, source ORDER BY cluster, source
"""

SILHOUETTE_SQL = f"""
WITH {_ASSIGN_SQL},
pd AS (SELECT a.ticker, a.source, a.cluster AS ca, b.ticker AS bt, b.source AS bs, b.cluster AS cb, sum((za.z - zb.z) * (za.z - zb.z)) AS d2
       FROM asg a JOIN asg b ON NOT (a.ticker = b.ticker AND a.source = b.source)
       JOIN zc za ON za.ticker = a.ticker AND za.source = a.source
       JOIN zc zb ON zb.ticker = b.ticker AND zb.source = b.source AND zb.j = za.j
       GROUP BY ALL),
per AS (SELECT ticker, source, ca, cb, avg(d2) AS md FROM pd GROUP BY ALL),
pt AS (SELECT a.ticker, a.source, a.cluster,
              (SELECT md FROM per WHERE per.ticker = a.ticker AND per.source = a.source AND per.cb = a.cluster) AS ai,
              (SELECT min(md) FROM per WHERE per.ticker = a.ticker AND per.source = a.source AND per.cb <> a.cluster) AS bi
       FROM asg a),
sc AS (SELECT *, CASE WHEN ai IS NULL THEN 0.0
                      WHEN greatest(ai, coalesce(bi, 0)) = 0 THEN 0.0
                      ELSE (bi - ai) / greatest(ai, bi) END AS s FROM pt)
SELECT CASE WHEN count(DISTINCT cluster) > 1 THEN avg(s) END AS silhouette,
       CAST(count(DISTINCT cluster) AS INTEGER) AS n_clusters
FROM sc
"""
