"""Monthly return features, the month axis, dense vectors and scaling.

Each series becomes one vector: its monthly mean returns on the common month
axis, then its monthly volatilities, with 0 for months it has no returns in.
Vectors are ``array<double>`` columns so every step stays in built-in
expressions; MLlib vectors are made only where MLlib is called.

The month axis and the per-position moments are small by construction: one
entry per calendar month (twelve a year), whatever the number of series. They
are the only values brought to the driver, as a fitted scaler would be.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comove.functions.columns import year_month
from comove.operators.cleaning import SERIES
from comove.operators.returns import LOG_RETURNS_SQL
from comove.plans.storage import durable


def monthly_stats(returns: DataFrame) -> DataFrame:
    """Mean and sample std of log returns per series and month, to 6 places.

    A month with a single return has volatility 0.
    """
    r = F.col("log_return")
    return (
        returns.withColumn("year_month", year_month("date"))
        .groupBy(*SERIES, "year_month")
        .agg(
            F.round(F.avg(r), 6).alias("monthly_mean_ret"),
            F.round(F.coalesce(F.stddev_samp(r), F.lit(0.0)), 6).alias("monthly_std_ret"),
        )
    )


def month_axis(monthly: DataFrame) -> DataFrame:
    """Distinct months over all series, numbered from 0 in ascending order.

    The window has no partition key, but it runs over the distinct months
    only, which the calendar bounds.
    """
    months = monthly.select("year_month").distinct()
    return months.withColumn(
        "position", (F.row_number().over(Window.orderBy("year_month")) - 1).cast("int")
    )


def collect_axis(monthly: DataFrame) -> list[str]:
    """The month axis as a Python list (bounded by the calendar)."""
    return [r.year_month for r in month_axis(monthly).orderBy("position").collect()]


def feature_vectors(monthly: DataFrame, months: list[str]) -> DataFrame:
    """One dense vector per series: all monthly means, then all volatilities.

    A series' months become a map inside one aggregate (at most one entry per
    month), then the vector is read off the axis with ``transform``.
    """
    m = len(months)
    pos = F.create_map(*[x for i, ym in enumerate(months) for x in (F.lit(ym), F.lit(i))])
    per_series = monthly.groupBy(*SERIES).agg(
        F.map_from_entries(F.collect_list(F.struct(pos[F.col("year_month")], F.col("monthly_mean_ret")))).alias("mean_by_pos"),
        F.map_from_entries(F.collect_list(F.struct(pos[F.col("year_month")], F.col("monthly_std_ret")))).alias("std_by_pos"),
    )
    axis = F.sequence(F.lit(0), F.lit(m - 1)) if m > 0 else F.array().cast("array<int>")
    means = F.transform(axis, lambda p: F.coalesce(F.col("mean_by_pos")[p], F.lit(0.0)))
    stds = F.transform(axis, lambda p: F.coalesce(F.col("std_by_pos")[p], F.lit(0.0)))
    return per_series.select(*SERIES, F.concat(means, stds).alias("features"))


def wide_features(vectors: DataFrame, months: list[str]) -> DataFrame:
    """The vectors as columns ``mean_<yyyy-MM>`` then ``std_<yyyy-MM>``: an export form."""
    m = len(months)
    cols = [F.col("features")[i].alias(f"mean_{ym}") for i, ym in enumerate(months)]
    cols += [F.col("features")[m + i].alias(f"std_{ym}") for i, ym in enumerate(months)]
    return vectors.select(*SERIES, *cols)


def feature_moments(vectors: DataFrame) -> DataFrame:
    """Mean and sample std of every feature position across all series.

    std is 0 when every value at the position is equal (also for one series).
    Partial aggregation keeps one small buffer per position per task.
    """
    x = vectors.select(F.posexplode("features").alias("position", "x"))
    agg = x.groupBy("position").agg(
        F.avg("x").alias("mean"),
        F.stddev_samp("x").alias("sd"),
        F.min("x").alias("lo"),
        F.max("x").alias("hi"),
    )
    return agg.select(
        F.col("position").cast("int"),
        "mean",
        F.when(F.col("lo") == F.col("hi"), F.lit(0.0)).otherwise(F.col("sd")).alias("std"),
    )


@dataclass(frozen=True)
class Scaler:
    """Fitted per-position mean and std, the state of the z-score transform."""

    mean: tuple[float, ...]
    std: tuple[float, ...]

    def transform(self, vectors: DataFrame, in_col: str = "features", out_col: str = "z") -> DataFrame:
        mean = F.array(*[F.lit(float(v)) for v in self.mean]) if self.mean else F.array().cast("array<double>")
        std = F.array(*[F.lit(float(v)) for v in self.std]) if self.std else F.array().cast("array<double>")
        z = F.transform(
            F.col(in_col),
            lambda x, j: F.when(std[j] == 0, F.lit(0.0)).otherwise((x - mean[j]) / std[j]),
        )
        return vectors.withColumn(out_col, z)


def fit_scaler(vectors: DataFrame) -> Scaler:
    """Compute the moments (one aggregate) and keep them as a scaler."""
    rows = feature_moments(vectors).orderBy("position").collect()
    return Scaler(tuple(r["mean"] for r in rows), tuple(r["std"] for r in rows))


def feature_pipeline(returns: DataFrame):
    """Monthly stats, axis, vectors and z-scores from a returns table.

    Returns ``(months, vectors, z)``; ``z`` keeps the ``features`` column.
    """
    # Monthly stats and vectors are one row per series-month and per series:
    # small next to the returns, and read by the axis, the moments and the
    # transform, so they are stored instead of recomputed from the bars.
    monthly = durable(monthly_stats(returns))
    months = collect_axis(monthly)
    vectors = durable(feature_vectors(monthly, months))
    scaler = fit_scaler(vectors)
    return months, vectors, scaler.transform(vectors)


# --- SQL over a ``price_bars`` view, for tests --------------------------------

MONTHLY_STATS_SQL = f"""
WITH r AS ({LOG_RETURNS_SQL})
SELECT ticker, source, strftime(date, '%Y-%m') AS year_month,
       CAST(round(CAST(CAST(avg(log_return) AS VARCHAR) AS DECIMAL(38, 18)), 6) AS DOUBLE) AS monthly_mean_ret,
       CAST(round(CAST(CAST(coalesce(stddev_samp(log_return), 0) AS VARCHAR) AS DECIMAL(38, 18)), 6) AS DOUBLE)
         AS monthly_std_ret
FROM r GROUP BY ALL
"""

MONTH_AXIS_SQL = f"""
WITH m AS ({MONTHLY_STATS_SQL})
SELECT year_month, CAST(row_number() OVER (ORDER BY year_month) - 1 AS INTEGER) AS position
FROM (SELECT DISTINCT year_month FROM m)
"""

# Long form of every series' vector: (ticker, source, j, x).
_VECTOR_CELLS_SQL = f"""
m AS ({MONTHLY_STATS_SQL}),
ax AS (SELECT year_month, CAST(row_number() OVER (ORDER BY year_month) - 1 AS INTEGER) AS p
       FROM (SELECT DISTINCT year_month FROM m)),
nm AS (SELECT count(*) AS n FROM ax),
ser AS (SELECT DISTINCT ticker, source FROM m),
cells AS (
  SELECT ser.ticker, ser.source, ax.p AS j, coalesce(m.monthly_mean_ret, 0) AS x
  FROM ser CROSS JOIN ax LEFT JOIN m ON m.ticker = ser.ticker AND m.source = ser.source AND m.year_month = ax.year_month
  UNION ALL
  SELECT ser.ticker, ser.source, ax.p + (SELECT n FROM nm) AS j, coalesce(m.monthly_std_ret, 0) AS x
  FROM ser CROSS JOIN ax LEFT JOIN m ON m.ticker = ser.ticker AND m.source = ser.source AND m.year_month = ax.year_month)
"""

FEATURE_VECTORS_SQL = f"""
WITH {_VECTOR_CELLS_SQL}
SELECT ticker, source, list(x ORDER BY j) AS features FROM cells GROUP BY ticker, source
"""

FEATURE_MOMENTS_SQL = f"""
WITH {_VECTOR_CELLS_SQL}
SELECT CAST(j AS INTEGER) AS position, avg(x) AS mean,
       CASE WHEN min(x) = max(x) THEN 0.0 ELSE stddev_samp(x) END AS std
FROM cells GROUP BY j
"""

_Z_CELLS_SQL = f"""
{_VECTOR_CELLS_SQL},
mo AS (SELECT j, avg(x) AS mean, CASE WHEN min(x) = max(x) THEN 0.0 ELSE stddev_samp(x) END AS std
       FROM cells GROUP BY j),
zc AS (SELECT c.ticker, c.source, c.j, CASE WHEN mo.std = 0 THEN 0.0 ELSE (c.x - mo.mean) / mo.std END AS z
       FROM cells c JOIN mo USING (j))
"""

STANDARDIZED_FEATURES_SQL = f"""
WITH {_Z_CELLS_SQL}
SELECT ticker, source, list(z ORDER BY j) AS z FROM zc GROUP BY ticker, source
"""
