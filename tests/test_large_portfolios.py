"""Steps over all portfolios keep what they write and shuffle small, with the same rows."""

import os
import re

from pyspark.sql import functions as F

from comove.operators import recommend
from comove.plans.storage import durable, durable_table

HOLDINGS = "portfolio_id long, ticker string"


def index(spark):
    """Three ETFs and a stock that are alike enough to be recommended."""
    rows = [("E1", "ETF", [0, 1, 2]), ("E2", "ETF", [0, 1]), ("E3", "ETF", [0, 1, 2, 3]), ("S", "STOCK", [0, 1, 2])]
    return spark.createDataFrame([(*r, [7]) for r in rows], "ticker string, source string, bits array<int>, signature array<long>")


def shuffles(df):
    """The keys of each shuffle by hash."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [re.sub(r"#\d+L?", "", keys) for keys in re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)]


def test_summary_shuffles_by_portfolio_only(spark):
    held = spark.createDataFrame([(1, "s"), (1, "S"), (1, None), (1, "?"), (2, "E1"), (9, "S")], HOLDINGS)
    portfolios = spark.createDataFrame([(1, "a"), (2, None), (3, "c")], "portfolio_id long, label string")
    resolved = recommend.resolved_holdings(held, index(spark))
    summary = recommend.portfolio_summary(portfolios, held, resolved, recommend.recommend_portfolios(held, index(spark)))
    assert set(shuffles(summary)) == {"portfolio_id"}
    assert sorted(map(tuple, summary.collect())) == [(1, "a", 4, 2, 1, 3), (2, None, 1, 1, 1, 2), (3, "c", 0, 0, 0, 0)]


def test_durable_tables_are_small_and_keep_their_rows(spark):
    def folder_size(spark):
        root = spark.sparkContext.getCheckpointDir().removeprefix("file:")
        return sum(os.path.getsize(os.path.join(at, f)) for at, _, files in os.walk(root) for f in files)

    row = F.col("id")
    rows = spark.range(200_000).select((row * 7919 % 20_011).alias("hash"), "id").select(
        F.floor(row / 10).alias("portfolio_id"), (row % 10).cast("int").alias("rank"),
        F.concat(F.lit("E"), F.col("hash") % 500).alias("etf_ticker"), (F.col("hash") % 5_000 / 10_000).alias("avg_distance"))
    start = folder_size(spark)
    durable(rows)
    between = folder_size(spark)
    kept = durable_table(rows)
    assert folder_size(spark) - between < (between - start) / 3
    assert kept.schema == rows.schema and kept.exceptAll(rows).count() == 0 and kept.count() == 200_000
