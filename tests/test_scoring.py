"""ETFs are scored where a portfolio lies, with the same ranks as from one row for each holding and ETF."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from comove.operators import recommend, scoring
from comove.operators.similarity import _packed, minhash_signatures
from tests.conftest import rows_of


@pytest.fixture(scope="module")
def sig(spark):
    """40 series whose sets of bits overlap with those of their neighbours; one symbol is a stock and an ETF."""
    rows = [(f"T{i:02}", "ETF" if i % 2 else "STOCK", list(range(i % 9, i % 9 + 6 + i % 5)) + [70 + i % 3]) for i in range(40)]
    rows.append(("T01", "STOCK", [0, 1, 2, 3, 70]))
    return minhash_signatures(spark.createDataFrame(rows, "ticker string, source string, bits array<int>").withColumn("n_bits", F.size("bits"))).cache()


@pytest.fixture(scope="module")
def holdings(spark):
    rows = [(p, f"t{(p * 7 + k * k) % 45:02}") for p in range(60) for k in range(1 + p % 8)] + [(3, None), (99, "NOPE")]
    return spark.createDataFrame(rows, "portfolio_id long, ticker string").cache()


def test_same_ranks_as_from_neighbours(sig, holdings):
    scores = recommend.etf_scores(recommend.holding_neighbours(holdings, sig))
    assert scores.count() > 300
    assert rows_of(recommend.portfolio_scores(holdings, sig)) == rows_of(scores)
    for top_n in (1, 3, 100):
        assert rows_of(recommend.recommend_portfolios(holdings, sig, top_n)) == rows_of(recommend.rank_top(scores, top_n))


def test_only_holdings_are_shuffled(sig, holdings):
    plan = recommend.recommend_portfolios(holdings, sig)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "Join" not in plan


def test_neighbours_are_not_shuffled(spark, sig, holdings):
    """Nothing stands above the join that makes a row for each holding and ETF."""
    auto = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = recommend.holding_neighbours(holdings, sig)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", auto)
    assert "Exchange" not in plan[:plan.index("Join")]


def test_small_blocks_and_groups_change_nothing(sig, holdings, monkeypatch):
    class Shared:
        value = _packed(sig).select("ticker", "source", "words", "signature").toArrow()

    lists = holdings.where("ticker is not null").groupBy("portfolio_id").agg(F.collect_set(F.upper("ticker")).alias("symbols")).toArrow()

    def best(top_n):
        found = {}
        for batch in scoring._scorer(Shared, 0.6, top_n)(iter(lists.to_batches())):
            for row in pa.Table.from_batches([batch]).to_pylist():
                found.setdefault(row["portfolio_id"], []).extend((round(x["mean"], 9), x["etf_ticker"], x["n_matched"]) for x in row["scores"])
        return {k: sorted(v)[:top_n] for k, v in found.items()}

    want = [best(3), best(None)]
    monkeypatch.setattr(scoring, "BLOCK_CELLS", 60)
    monkeypatch.setattr(scoring, "_SUM_CELLS", 7)
    monkeypatch.setattr(scoring, "GROUP_SYMBOLS", 50)
    assert [best(3), best(None)] == want
