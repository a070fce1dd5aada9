import pytest
from pyspark.sql import functions as F

from comove.operators import recommend, returns
from comove.plans.index import build_similarity_index
from comove.sources.bars import read_bar_table
from tests.conftest import assert_same, data_dir


@pytest.fixture(scope="module")
def ctx(spark):
    d = data_dir("sf0.01")
    r = returns.log_returns(read_bar_table(spark, f"{d}/price_bars.parquet"))
    idx = build_similarity_index(r)
    sig = idx.signatures.cache()
    holdings = spark.read.parquet(f"{d}/holdings.parquet")
    portfolios = spark.read.parquet(f"{d}/portfolios.parquet")
    return d, sig, holdings, portfolios


def test_resolution_queries(spark, ctx):
    d, sig, holdings, portfolios = ctx
    assert_same(recommend.resolved_holdings(holdings, sig), d, recommend.RESOLVED_HOLDINGS_SQL)
    assert_same(recommend.unresolved_holdings(holdings, sig), d, recommend.UNRESOLVED_HOLDINGS_SQL)
    assert_same(recommend.orphan_holdings(holdings, portfolios), d, recommend.ORPHAN_HOLDINGS_SQL)


def test_neighbours_scores_and_ranks(spark, ctx):
    d, sig, holdings, portfolios = ctx
    nb = recommend.holding_neighbours(holdings, sig)
    assert_same(nb, d, recommend.HOLDING_NEIGHBOURS_SQL)
    assert_same(recommend.etf_scores(nb), d, recommend.ETF_SCORES_SQL)
    recs = recommend.recommend_portfolios(holdings, sig)
    assert_same(recs, d, recommend.RECOMMEND_PORTFOLIOS_SQL)
    resolved = recommend.resolved_holdings(holdings, sig)
    summary = recommend.portfolio_summary(portfolios, holdings, resolved, recs)
    assert_same(summary, d, recommend.PORTFOLIO_SUMMARY_SQL)


def test_recommend_etfs_rules(spark, ctx):
    d, sig, holdings, portfolios = ctx
    syms = ["VGS", "axmc", "ZYNX", "NOPE"]
    got = recommend.recommend_etfs(spark, sig, syms)
    assert_same(got, d, recommend.recommend_etfs_sql(syms))
    same = recommend.recommend_etfs(spark, sig, ["vgs", "VGS", "AXMC", "zynx"])
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, same.collect()))
    assert recommend.recommend_etfs(spark, sig, ["NOPE"]).count() == 0
    held = {r.etf_ticker for r in recommend.recommend_etfs(spark, sig, ["VGS", "EPI"]).collect()}
    assert "EPI" not in held


def test_portfolio_rows_equal_single_runs(spark, ctx):
    """One portfolio's batch rows equal the single-list call with its tickers."""
    d, sig, holdings, portfolios = ctx
    recs = recommend.recommend_portfolios(holdings, sig).cache()
    pids = [r.portfolio_id for r in recs.select("portfolio_id").distinct().orderBy("portfolio_id").limit(3).collect()]
    for pid in pids:
        syms = [r.ticker for r in holdings.where((F.col("portfolio_id") == pid) & F.col("ticker").isNotNull()).collect()]
        single = recommend.recommend_etfs(spark, sig, syms)
        batch = recs.where(F.col("portfolio_id") == pid).drop("portfolio_id")
        assert sorted(map(tuple, single.collect())) == sorted(map(tuple, batch.collect()))


def test_ranking_hand_case(spark):
    """Matched-only means, the strict threshold and the ticker tie-break."""
    from comove.functions.columns import jaccard_distance

    holdings = [("H1", [0, 1, 2]), ("H2", [3, 4, 5])]
    etfs = [("E1", [0, 1, 2, 3]), ("E2", [1, 2, 3, 4]), ("E3", [0, 1, 2, 3, 4, 5]), ("E4", [0, 1, 2, 3, 4, 5])]
    rows = [(1, h, "STOCK", e, hb, eb) for h, hb in holdings for e, eb in etfs]
    df = spark.createDataFrame(
        rows, "portfolio_id long, input_ticker string, input_source string, etf_ticker string, a array<int>, b array<int>"
    )
    nb = df.withColumn("distance", jaccard_distance("a", "b")).where(F.col("distance") < 0.6)
    got = [tuple(r) for r in recommend.rank_top(recommend.etf_scores(nb)).orderBy("rank").collect()]
    assert got == [(1, 1, "E1", 0.25, 1), (1, 2, "E3", 0.5, 2), (1, 3, "E4", 0.5, 2)]


def test_odd_tables_match_sql(spark):
    """Nulls, repeated rows and repeated keys: resolution and ranking still match."""
    d = data_dir("odd")
    r = returns.log_returns(read_bar_table(spark, f"{d}/price_bars.parquet"))
    sig = build_similarity_index(r).signatures
    h = spark.read.parquet(f"{d}/holdings.parquet")
    assert_same(recommend.unresolved_holdings(h, sig), d, recommend.UNRESOLVED_HOLDINGS_SQL)
    assert_same(recommend.recommend_portfolios(h, sig), d, recommend.RECOMMEND_PORTFOLIOS_SQL)


def test_salted_fan_out_equals_broadcast(spark, ctx):
    """Forcing the shuffled, salted fan-out gives the same neighbours."""
    d, sig, holdings, portfolios = ctx
    small = recommend.holding_neighbours(holdings, sig)
    big = recommend.holding_neighbours(holdings, sig, max_broadcast_bytes=0)
    assert sorted(map(tuple, small.collect())) == sorted(map(tuple, big.collect()))
