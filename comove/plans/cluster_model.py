"""A saved clustering, which labels series that came later without a new fit.

What is saved is small: the month axis, the mean and deviation of each feature,
the centre of each cluster, and the labels of the series it was fitted on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comove.operators import clustering
from comove.operators.cleaning import SERIES
from comove.operators.features import Scaler, feature_moments, feature_pipeline, feature_vectors, monthly_stats
from comove.plans.storage import durable


def fit_clusters(spark: SparkSession, returns: DataFrame, path: str) -> None:
    """Fit clusters by the K-means sweep, and save the model below ``path``, replacing an earlier one."""
    months, vectors, z = feature_pipeline(returns)
    z = durable(z.select(*SERIES, "z"))
    _, labels = clustering.kmeans_sweep(z)
    members = durable(z.join(labels, SERIES))
    centres = members.select("cluster", F.posexplode("z").alias("position", "z")).groupBy("cluster", "position").agg(F.avg("z").alias("centre"))
    own = F.aggregate(F.zip_with("z", F.transform("at", lambda x: x["centre"]), lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda total, x: total + x)
    places = centres.groupBy("cluster").agg(F.array_sort(F.collect_list(F.struct("position", "centre"))).alias("at"))
    axis = spark.createDataFrame(list(enumerate(months)), "position int, year_month string")
    tables = {
        "months": axis, "moments": feature_moments(vectors), "centres": centres,
        "labels": members.join(F.broadcast(places), "cluster").select(*SERIES, "cluster", F.sqrt(own).alias("distance")),
    }
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{name}")


def _centres(saved: DataFrame) -> Column:
    """All centres as one constant: a few hundred numbers for each cluster."""
    found: dict[int, list[float]] = {}
    for row in saved.orderBy("cluster", "position").collect():
        found.setdefault(row.cluster, []).append(row.centre)
    return F.expr(f"array({', '.join(f'struct({k} AS cluster, array({", ".join(f"{x!r}D" for x in v)}) AS at)' for k, v in found.items())})")


def label_series(spark: SparkSession, returns: DataFrame, path: str) -> DataFrame:
    """``ticker, source, fitted, cluster, distance`` of the model's own series and of all in ``returns``.

    A new series gets the nearest centre's cluster; months that the model does
    not know are left out. Nothing that is saved changes, and no series has a
    part in another's label.
    """
    saved = {name: spark.read.parquet(f"{path.rstrip('/')}/{name}") for name in ("months", "moments", "centres", "labels")}
    months = [r.year_month for r in saved["months"].orderBy("position").collect()]
    moments = saved["moments"].orderBy("position").collect()
    monthly = durable(monthly_stats(returns.join(saved["labels"].select(*SERIES), SERIES, "left_anti")))
    known = feature_vectors(monthly.where(F.col("year_month").isin(months)), months)
    nothing = F.array_repeat(F.lit(0.0), 2 * len(months))
    vectors = monthly.select(*SERIES).distinct().join(known, SERIES, "left").withColumn("features", F.coalesce("features", nothing))
    z = Scaler(tuple(r["mean"] for r in moments), tuple(r["std"] for r in moments)).transform(vectors)

    def distance(centre: Column) -> Column:
        apart = F.zip_with("z", centre["at"], lambda a, b: (a - b) * (a - b))
        return F.struct(F.sqrt(F.aggregate(apart, F.lit(0.0), lambda total, x: total + x)).alias("distance"), centre["cluster"].alias("cluster"))

    nearest = z.select(*SERIES, F.array_min(F.transform(_centres(saved["centres"]), distance)).alias("nearest"))
    new = nearest.select(*SERIES, F.lit(False).alias("fitted"), F.col("nearest.cluster").cast("int").alias("cluster"), "nearest.distance")
    return saved["labels"].select(*SERIES, F.lit(True).alias("fitted"), "cluster", "distance").unionByName(new)
