"""Physical plan shape of the core jobs: pushdown, pruning, exchanges, no Python."""

from comove.operators import features, recommend, returns, similarity
from comove.plans.index import build_similarity_index
from comove.sources.bars import read_bar_table
from tests.conftest import data_dir


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_returns_plan(spark):
    bars = read_bar_table(spark, f"{data_dir()}/price_bars.parquet")
    df = returns.log_returns(bars)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2010-01-01)" in plan
    assert "ReadSchema: struct<file_path:string,date:date,close:double,volume:double>" in plan
    # One exchange for the keyed de-duplication, one by series for the window.
    assert plan.count("Exchange hashpartitioning") == 2
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_index_and_ranking_stay_in_the_jvm(spark):
    bars = read_bar_table(spark, f"{data_dir()}/price_bars.parquet")
    idx = build_similarity_index(returns.log_returns(bars))
    h = spark.read.parquet(f"{data_dir()}/holdings.parquet")
    for df in [idx.signatures, similarity.similar_pairs(idx.signatures),
               recommend.recommend_portfolios(h, idx.signatures),
               features.feature_moments(idx.vectors)]:
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan
