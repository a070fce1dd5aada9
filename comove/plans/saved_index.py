"""A similarity index that is saved once and answers lists of held symbols later, without any prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comove.operators import recommend

ANSWERS = "rank int, etf_ticker string, avg_distance double, n_matched long"


def save_index(signatures: DataFrame, path: str) -> None:
    """Save each series' bits and signature, replacing an earlier index."""
    signatures.select("ticker", "source", "bits", "n_bits", "signature").write.mode("overwrite").parquet(path)


def answer_lists(spark: SparkSession, path: str, lists: dict[str, list[str]], top_n: int = recommend.TOP_N,
                 max_distance: float = recommend.MAX_DISTANCE) -> DataFrame:
    """The best ETFs for each named list: ``list_name, rank, etf_ticker, avg_distance, n_matched``.

    All lists are answered in one plan, each as if it were alone. A list without matches has no rows.
    """
    names = list(lists)
    held = [(i, symbol) for i, name in enumerate(names) for symbol in lists[name]]
    holdings = spark.createDataFrame(held, "portfolio_id long, ticker string")
    found = recommend.recommend_portfolios(holdings, spark.read.parquet(path), top_n, max_distance)
    named = spark.createDataFrame(list(enumerate(names)), "portfolio_id long, list_name string")
    return found.join(F.broadcast(named), "portfolio_id").select("list_name", "rank", "etf_ticker", "avg_distance", "n_matched")


def write_answers(answers: DataFrame, path: str) -> None:
    """One headed CSV folder for each list that has answers, replacing old output."""
    answers.repartition("list_name").write.mode("overwrite").option("header", True).partitionBy("list_name").csv(path)


def read_answers(spark: SparkSession, path: str) -> DataFrame:
    found = spark.read.schema(f"{ANSWERS}, list_name string").option("header", True).csv(path)
    return found.select("list_name", "rank", "etf_ticker", "avg_distance", "n_matched")
