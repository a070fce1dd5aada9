"""Ready-to-run jobs over a folder of tables.

Each function takes a ``SparkSession`` and a folder holding
``price_bars.parquet`` (and, where needed, ``holdings.parquet``,
``portfolios.parquet`` and ``bar_feed.parquet``) and returns a DataFrame.
Jobs that write output put it under ``<spark.checkpoint.dir>/comove/<job>``,
the shared folder the cluster names for durable intermediate data.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comove.operators import backtest, cleaning, clustering, feed, features, overlap, profile, recommend, returns, similarity, valuation
from comove.plans import cluster_model, saved_index
from comove.plans import model as model_plan
from comove.plans.index import build_similarity_index as index_from_returns
from comove.plans.prepare import prepare_returns as run_prepare
from comove.plans.storage import durable, durable_table, output_root, short_name, version
from comove.sources.bars import read_bar_table, read_bar_table_with_path, read_feed
from comove.streaming.feed import FeedStore, RecommendationStore
from comove.streaming.feed import stream_bar_ingest as stream_ingest
from comove.sources.sinks import (
    deal_to_buckets,
    read_clusters,
    read_recommendation_buckets,
    read_recommendations,
    read_returns,
    write_clusters,
    write_recommendation_buckets,
    write_recommendations,
    write_returns,
)


# --- inputs and outputs -------------------------------------------------------


def _table(tables: str, name: str) -> str:
    return os.path.join(tables, f"{name}.parquet")


def bars(spark: SparkSession, tables: str) -> DataFrame:
    return read_bar_table(spark, _table(tables, "price_bars"))


def holdings(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(_table(tables, "holdings"))


def portfolios(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(_table(tables, "portfolios"))


def output_dir(spark: SparkSession, job: str) -> str:
    """``<spark.checkpoint.dir>/comove/<job>`` (else under the warehouse): a job's output."""
    return f"{output_root(spark).rstrip('/')}/comove/{job}"


def _returns(spark, tables):
    return returns.log_returns(bars(spark, tables))


def _index(spark, tables):
    return index_from_returns(_returns(spark, tables))


def _signatures(spark, tables):
    return _index(spark, tables).signatures


# --- ingest and raw profile -----------------------------------------------


def bar_ingest(spark, tables):
    """The bar table: ticker from the file name, asset class from the folder."""
    return bars(spark, tables)


def ticker_from_path(spark, tables):
    raw = read_bar_table_with_path(spark, _table(tables, "price_bars"))
    return cleaning.ticker_paths(raw)


def dataset_overview(spark, tables):
    return profile.dataset_overview(bars(spark, tables))


def null_profile(spark, tables):
    return profile.null_profile(bars(spark, tables))


def ticker_profile(spark, tables):
    return profile.ticker_profile(bars(spark, tables))


def ticker_profile_preview(spark, tables):
    return profile.preview(profile.ticker_profile(bars(spark, tables)), 20)


def history_distribution(spark, tables):
    return profile.history_distribution(profile.ticker_profile(bars(spark, tables)))


def shared_symbols(spark, tables):
    return profile.shared_symbols(bars(spark, tables))


def duplicate_bars(spark, tables):
    return profile.duplicate_bars(bars(spark, tables))


# --- cleaning and returns ---------------------------------------------------


def bar_quarantine(spark, tables):
    """Quarantined bars, written apart from the kept bars, then read back."""
    out = output_dir(spark, "bar_quarantine")
    cleaning.write_quarantine(bars(spark, tables), f"{out}/clean", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def valid_bars(spark, tables):
    return cleaning.valid_bars(bars(spark, tables))


def history_length(spark, tables):
    return cleaning.history_length(cleaning.valid_bars(bars(spark, tables)))


def eligible_tickers(spark, tables):
    return cleaning.eligible_tickers(cleaning.valid_bars(bars(spark, tables)))


def min_history_bars(spark, tables):
    return cleaning.min_history_bars(cleaning.valid_bars(bars(spark, tables)))


def log_returns(spark, tables):
    return _returns(spark, tables)


def gap_returns(spark, tables):
    """Returns that span a halt or missing days."""
    return returns.gap_returns(bars(spark, tables))


def reduction_report(spark, tables):
    b = bars(spark, tables)
    return profile.reduction_report(profile.ticker_profile(b), returns.log_returns(b))


def return_distribution(spark, tables):
    return profile.return_distribution(_returns(spark, tables))


def return_quantiles_approx(spark, tables):
    return profile.return_quantiles_approx(_returns(spark, tables))


def ticker_return_summary(spark, tables):
    return profile.ticker_return_summary(_returns(spark, tables))


def returns_parquet_roundtrip(spark, tables):
    path = f"{output_dir(spark, 'returns_parquet_roundtrip')}/returns"
    write_returns(_returns(spark, tables), path)
    return read_returns(spark, path)


def prepare_returns(spark, tables):
    """The preparation job: reports, cleaning and the returns Parquet."""
    return run_prepare(spark, bars(spark, tables), output_dir(spark, "prepare_returns")).returns


# --- features ---------------------------------------------------------------


def monthly_stats(spark, tables):
    return features.monthly_stats(_returns(spark, tables))


def month_axis(spark, tables):
    return features.month_axis(features.monthly_stats(_returns(spark, tables)))


def wide_features(spark, tables):
    idx = _index(spark, tables)
    return features.wide_features(idx.vectors, idx.months)


def feature_vectors(spark, tables):
    return _index(spark, tables).vectors


def feature_moments(spark, tables):
    return features.feature_moments(_index(spark, tables).vectors)


def standardized_features(spark, tables):
    return _index(spark, tables).z.select("ticker", "source", "z")


def binary_features(spark, tables):
    return similarity.binary_features(_index(spark, tables).z)


def unindexed_series(spark, tables):
    return similarity.unindexed_series(_index(spark, tables).z)


def minhash_signatures(spark, tables):
    return _signatures(spark, tables).select("ticker", "source", "signature")


# --- similarity joins -----------------------------------------------------


def exact_similar_pairs(spark, tables):
    return similarity.exact_similar_pairs(_signatures(spark, tables))


def lsh_candidate_pairs(spark, tables):
    return similarity.lsh_candidate_pairs(_signatures(spark, tables))


def similar_pairs(spark, tables):
    return similarity.similar_pairs(_signatures(spark, tables))


def lsh_recall(spark, tables):
    return similarity.lsh_recall(_signatures(spark, tables))


def banded_similar_pairs(spark, tables):
    return similarity.banded_similar_pairs(_signatures(spark, tables))


def top_etfs_per_stock(spark, tables):
    return similarity.top_etfs_per_stock(similarity.similar_pairs(_signatures(spark, tables)))


def etf_lookalikes(spark, tables):
    return similarity.etf_lookalikes(_signatures(spark, tables))


# --- holdings and recommendations -------------------------------------------


def resolved_holdings(spark, tables):
    return recommend.resolved_holdings(holdings(spark, tables), _signatures(spark, tables))


def unresolved_holdings(spark, tables):
    """Unresolved holdings rows, written apart for review, then read back."""
    out = f"{output_dir(spark, 'unresolved_holdings')}/rows"
    recommend.unresolved_holdings(holdings(spark, tables), _signatures(spark, tables)).write.mode(
        "overwrite").parquet(out)
    return spark.read.parquet(out)


def orphan_holdings(spark, tables):
    return recommend.orphan_holdings(holdings(spark, tables), portfolios(spark, tables))


def holding_neighbours(spark, tables):
    return recommend.holding_neighbours(holdings(spark, tables), _signatures(spark, tables))


def etf_scores(spark, tables):
    return recommend.portfolio_scores(holdings(spark, tables), _signatures(spark, tables))


def recommend_portfolios(spark, tables):
    return recommend.recommend_portfolios(holdings(spark, tables), _signatures(spark, tables))


def first_portfolio_symbols(spark, tables) -> list[str]:
    """The typed symbols of the portfolio with the smallest id: a sample query list."""
    h = holdings(spark, tables)
    first = h.agg(F.min("portfolio_id")).collect()[0][0]
    syms = recommend.portfolio_symbols(h.where(F.col("portfolio_id") == first))
    return [r.symbol for r in syms.collect()]


def recommend_etfs(spark, tables, symbols: list[str] | None = None):
    """Rank ETFs for one list of symbols (default: a sample portfolio's symbols)."""
    symbols = symbols if symbols is not None else first_portfolio_symbols(spark, tables)
    return recommend.recommend_etfs(spark, _signatures(spark, tables), symbols)


def recommendations_csv(spark, tables):
    out = f"{output_dir(spark, 'recommendations_csv')}/recommendations"
    write_recommendations(recommend_portfolios(spark, tables), out)
    return read_recommendations(spark, out)


def recommendations_bucketed(spark, tables, n_buckets: int = 64):
    """All recommendations saved in a fixed number of folders, then read back."""
    out = f"{output_dir(spark, 'recommendations_bucketed')}/recommendations"
    recs = recommend.recommend_portfolios(deal_to_buckets(holdings(spark, tables), n_buckets), _signatures(spark, tables))
    write_recommendation_buckets(recs, out, n_buckets, dealt=True)
    return read_recommendation_buckets(spark, out)


def portfolio_valuation(spark, tables):
    """Cost, value and weight of every position."""
    return valuation.portfolio_valuation(holdings(spark, tables), bars(spark, tables))


def portfolio_overlap(spark, tables, min_overlap: float = overlap.MIN_OVERLAP):
    """Portfolios that hold largely the same series."""
    return overlap.portfolio_overlap(resolved_holdings(spark, tables), min_overlap)


def recommendation_backtest(spark, tables, split_date: str = "2021-01-01"):
    """Recommend from the bars before a date, and correlate the returns from it on."""
    every = bars(spark, tables)
    sig = index_from_returns(returns.log_returns(every.where(F.col("date") < split_date))).signatures
    resolved = durable_table(recommend.resolved_holdings(holdings(spark, tables), sig))
    recs = durable_table(recommend.recommend_portfolios(holdings(spark, tables), sig))
    later = durable(returns.log_returns(every).where(F.col("date") >= split_date).select("ticker", "source", "date", "log_return"))
    found = backtest.correlations(later, resolved.select("ticker", "source").distinct(), sig.where("source = 'ETF'"))
    return backtest.compare_recommended(resolved, recs, found)


def most_held_lists(spark, tables, signatures) -> dict[str, list[str]]:
    """Three sample lists of symbols, from those that most portfolios hold."""
    held = recommend.resolved_holdings(holdings(spark, tables), signatures).select("portfolio_id", "ticker").distinct()
    first = [r.ticker for r in held.groupBy("ticker").count().orderBy(F.desc("count"), "ticker").limit(9).collect()]
    return {"a": first[:3], "b": first[3:7], "c": first[7:9]}


def recommend_from_saved_index(spark, tables, lists: dict[str, list[str]] | None = None, top_n: int = recommend.TOP_N,
                               max_distance: float = recommend.MAX_DISTANCE):
    """Save the similarity index, then answer lists of symbols from it and save the answers."""
    out = output_dir(spark, "recommend_from_saved_index")
    saved_index.save_index(_signatures(spark, tables), f"{out}/index")
    lists = lists if lists is not None else most_held_lists(spark, tables, spark.read.parquet(f"{out}/index"))
    saved_index.write_answers(saved_index.answer_lists(spark, f"{out}/index", lists, top_n, max_distance), f"{out}/answers")
    return saved_index.read_answers(spark, f"{out}/answers")


def portfolio_summary(spark, tables):
    h, sig = holdings(spark, tables), _signatures(spark, tables)
    resolved = recommend.resolved_holdings(h, sig)
    recs = recommend.recommend_portfolios(h, sig)
    return recommend.portfolio_summary(portfolios(spark, tables), h, resolved, recs)


# --- clustering -------------------------------------------------------------


def _z(spark, tables):
    return _index(spark, tables).z.select("ticker", "source", "z")


def kmeans_fit(spark, tables, k: int = 5):
    return clustering.kmeans_labels(_z(spark, tables), k)


def kmeans_sweep(spark, tables):
    scores, _ = clustering.kmeans_sweep(_z(spark, tables))
    return scores


def ticker_labels(spark, tables) -> DataFrame:
    """Best-k K-means labels of every series with features."""
    _, labels = clustering.kmeans_sweep(_z(spark, tables))
    return labels


def ticker_clusters(spark, tables):
    out = f"{output_dir(spark, 'ticker_clusters')}/ticker_clusters"
    write_clusters(ticker_labels(spark, tables), out)
    return read_clusters(spark, out)


def label_new_series(spark, tables):
    """Save the clusters' model, and label with it the series that were too short for the fit."""
    out = f"{output_dir(spark, 'label_new_series')}/model"
    cluster_model.fit_clusters(spark, _returns(spark, tables), out)
    return cluster_model.label_series(spark, returns.log_returns(bars(spark, tables), min_days=1), out)


def nearest_centroid(spark, tables):
    return clustering.nearest_centroid(_z(spark, tables)).select("ticker", "source", "cluster")


def silhouette(spark, tables):
    return clustering.silhouette(clustering.nearest_centroid(_z(spark, tables)))


def cluster_composition(spark, tables):
    return clustering.cluster_composition(clustering.nearest_centroid(_z(spark, tables)))


def clusters_csv(spark, tables):
    out = f"{output_dir(spark, 'clusters_csv')}/clusters"
    write_clusters(nearest_centroid(spark, tables), out)
    return read_clusters(spark, out)


def cluster_profiles(spark, tables):
    """Per behaviour cluster and month: members, mean return and volatility."""
    r = _returns(spark, tables)
    m = model_plan.build_model(spark, r)
    return clustering.cluster_profiles(features.monthly_stats(r), m.clusters)


def cluster_mates(spark, tables):
    m = model_plan.build_model(spark, _returns(spark, tables))
    resolved = recommend.resolved_holdings(holdings(spark, tables), m.signatures)
    return clustering.cluster_mates(resolved, m.clusters)


def clustered_recommendations(spark, tables):
    m = model_plan.build_model(spark, _returns(spark, tables))
    recs = recommend.recommend_portfolios(holdings(spark, tables), m.signatures)
    return model_plan.clustered_recommendations(recs, m.clusters)


def recommend_outside_clusters(spark, tables):
    m = model_plan.build_model(spark, _returns(spark, tables))
    return model_plan.recommend_outside_clusters(holdings(spark, tables), m.signatures, m.clusters)


def build_similarity_index(spark, tables):
    """The modelling job over the returns written by the preparation job."""
    out = output_dir(spark, "build_similarity_index")
    prepared = run_prepare(spark, bars(spark, tables), out)
    return model_plan.model_index(spark, prepared.returns_path, out).index


def model_and_recommend(spark, tables):
    """Preparation, then modelling and ranking from the saved returns."""
    out = output_dir(spark, "model_and_recommend")
    prepared = run_prepare(spark, bars(spark, tables), out)
    return model_plan.model_and_recommend(spark, prepared.returns_path, holdings(spark, tables), out)


# --- the bar feed -----------------------------------------------------------


def feed_lateness(spark, tables):
    return feed.feed_lateness(read_feed(spark, _table(tables, "bar_feed")))


def feed_revisions(spark, tables):
    return feed.feed_revisions(read_feed(spark, _table(tables, "bar_feed")))


# --- streams ----------------------------------------------------------------


def _stream_dir(spark, job: str, tables: str) -> str:
    """A job's streaming state, which later sessions go on with.

    What streams add to was built from the price files, so new price files start anew.
    """
    return f"{output_dir(spark, job)}/{version(spark, _table(tables, 'price_bars'))}"


def _feed_store(spark, tables, job: str, derived: bool = True) -> FeedStore:
    store = FeedStore(spark, _table(tables, "price_bars"), _stream_dir(spark, job, tables), derived)
    store.run(_table(tables, "bar_feed"))
    return store


def feed_upsert_bars(spark, tables):
    """Bars with the streamed feed applied: newest delivery per file and day."""
    return _feed_store(spark, tables, "feed_upsert_bars", derived=False).merged_bars().drop("file_path")


def stream_log_returns(spark, tables):
    return _feed_store(spark, tables, "stream_log_returns").current_returns()


def stream_monthly_stats(spark, tables):
    return _feed_store(spark, tables, "stream_monthly_stats").current_monthly()


def _z_from_monthly(monthly: DataFrame) -> DataFrame:
    months = features.collect_axis(monthly)
    vectors = features.feature_vectors(monthly, months)
    return features.fit_scaler(vectors).transform(vectors)


def _index_from_monthly(monthly: DataFrame) -> DataFrame:
    z = _z_from_monthly(monthly)
    return similarity.minhash_signatures(similarity.binary_features(z))


def stream_similarity_index(spark, tables):
    """Bits and signatures rebuilt from the feed-updated monthly statistics."""
    monthly = _feed_store(spark, tables, "stream_similarity_index").current_monthly()
    return _index_from_monthly(monthly).select("ticker", "source", "bits", "signature")


def daily_refresh(spark, tables):
    """Merge the feed, rewrite returns, rebuild the index and re-rank every portfolio."""
    store = _feed_store(spark, tables, "daily_refresh")
    out = output_dir(spark, "daily_refresh")
    write_returns(store.current_returns(), f"{out}/returns")
    sig = durable(_index_from_monthly(store.current_monthly()))
    recs = durable_table(recommend.recommend_portfolios(holdings(spark, tables), sig))
    write_recommendations(recs, f"{out}/recommendations")
    return recs


def recommendation_changes(spark, tables):
    """ETFs that entered or left each portfolio's top ranks through the bar feed."""
    monthly = _feed_store(spark, tables, "recommendation_changes").current_monthly()
    after = recommend.recommend_portfolios(holdings(spark, tables), durable(_index_from_monthly(monthly)))
    return recommend.recommendation_changes(recommend_portfolios(spark, tables), after)


def refresh_clusters(spark, tables):
    """Clusters fitted anew after the bar feed, under the labels that their series had before it."""
    out = output_dir(spark, "refresh_clusters")
    previous = durable(ticker_labels(spark, tables))
    write_clusters(previous, f"{out}/ticker_clusters")
    monthly = _feed_store(spark, tables, "refresh_clusters").current_monthly()
    scores, groups = clustering.kmeans_sweep(_z_from_monthly(monthly).select("ticker", "source", "z"))
    scores.write.mode("overwrite").parquet(f"{out}/silhouettes")
    labelled = durable(clustering.carry_labels(previous, durable(groups)))
    write_clusters(labelled, f"{out}/ticker_clusters")
    return labelled


def stream_recommendations(spark, tables):
    """Recommendations kept current while holdings rows stream in."""
    sig = durable(_signatures(spark, tables))
    store = RecommendationStore(spark, sig, _stream_dir(spark, "stream_recommendations", tables))
    store.run(_table(tables, "holdings"), holdings(spark, tables).schema)
    return store.current()


def stream_bar_ingest(spark, tables):
    """Bars of all price files; a call reads only files that landed since the last one."""
    place = _table(tables, "price_bars")
    d = f"{output_dir(spark, 'stream_bar_ingest')}/{short_name(place)}"
    return stream_ingest(spark, place, f"{d}/bars", f"{d}/_checkpoint")
