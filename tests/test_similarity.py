import pytest
from pyspark.ml.feature import MinHashLSH
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comove.operators import features, returns, similarity
from comove.sources.bars import read_bar_table
from tests.conftest import assert_same, data_dir


@pytest.fixture(scope="module")
def index(spark):
    d = data_dir("sf0.01")
    r = returns.log_returns(read_bar_table(spark, f"{d}/price_bars.parquet"))
    _, _, z = features.feature_pipeline(r)
    z = z.cache()
    sig = similarity.minhash_signatures(similarity.binary_features(z)).cache()
    return d, z, sig


def test_bits_and_unindexed(spark, index):
    d, z, sig = index
    assert_same(similarity.binary_features(z), d, similarity.BINARY_FEATURES_SQL)
    assert_same(similarity.unindexed_series(z), d, similarity.UNINDEXED_SERIES_SQL)


def test_signatures(spark, index):
    d, z, sig = index
    assert_same(sig.select("ticker", "source", "signature"), d, similarity.MINHASH_SIGNATURES_SQL)


@pytest.mark.parametrize(
    "name",
    ["EXACT_SIMILAR_PAIRS", "LSH_CANDIDATE_PAIRS", "SIMILAR_PAIRS", "BANDED_SIMILAR_PAIRS",
     "LSH_RECALL", "TOP_ETFS_PER_STOCK", "ETF_LOOKALIKES"],
)
def test_pair_queries(spark, index, name):
    d, z, sig = index
    fn = {
        "EXACT_SIMILAR_PAIRS": lambda: similarity.exact_similar_pairs(sig),
        "LSH_CANDIDATE_PAIRS": lambda: similarity.lsh_candidate_pairs(sig),
        "SIMILAR_PAIRS": lambda: similarity.similar_pairs(sig),
        "BANDED_SIMILAR_PAIRS": lambda: similarity.banded_similar_pairs(sig),
        "LSH_RECALL": lambda: similarity.lsh_recall(sig),
        "TOP_ETFS_PER_STOCK": lambda: similarity.top_etfs_per_stock(similarity.similar_pairs(sig)),
        "ETF_LOOKALIKES": lambda: similarity.etf_lookalikes(sig),
    }[name]
    assert_same(fn(), d, getattr(similarity, name + "_SQL"))


def test_signatures_equal_mllib(spark):
    """The native signature equals MLlib's MinHashLSH with seed 42 and ten tables."""
    sets = [[0, 1, 2], [3, 4, 5], [0, 1, 2, 3], [1, 7, 99, 140], [5]]
    width = 142
    rows = [(f"S{i}", "STOCK", s) for i, s in enumerate(sets)]
    df = spark.createDataFrame(rows, "ticker string, source string, bits array<int>")
    ours = {r.ticker: list(r.signature) for r in similarity.minhash_signatures(df).collect()}
    to_vec = F.udf(lambda b: SparseVector(width, sorted(b), [1.0] * len(b)), VectorUDT())
    vec = df.withColumn("v", to_vec("bits"))
    model = MinHashLSH(inputCol="v", outputCol="h", numHashTables=10, seed=42).fit(vec)
    theirs = {r.ticker: [int(x[0]) for x in r.h] for r in model.transform(vec).collect()}
    assert ours == theirs


def test_exact_pairs_equal_brute_force(spark):
    """Prefix filtering finds exactly the pairs a full comparison finds."""
    import itertools
    import random

    rnd = random.Random(7)
    rows = []
    for i in range(40):
        src = "STOCK" if i % 2 else "ETF"
        base = set(range(0, 30)) if i % 5 else set(range(10, 40))
        bits = sorted(b for b in base if rnd.random() < 0.6) or [1]
        rows.append((f"T{i:02d}", src, bits, len(bits)))
    df = spark.createDataFrame(rows, "ticker string, source string, bits array<int>, n_bits int")
    for t in [0.3, 0.6, 0.9, 1.0]:
        got = {(r.stock_ticker, r.etf_ticker) for r in similarity.exact_similar_pairs(df, t).collect()}
        want = set()
        for a, b in itertools.product(rows, rows):
            if a[1] == "STOCK" and b[1] == "ETF":
                A, B = set(a[2]), set(b[2])
                if 1.0 - len(A & B) / len(A | B) < t:
                    want.add((a[0], b[0]))
        assert got == want, t


def test_lsh_pairs_subset_of_exact(spark, index):
    d, z, sig = index
    lsh = {tuple(r) for r in similarity.similar_pairs(sig).collect()}
    exact = {tuple(r) for r in similarity.exact_similar_pairs(sig).collect()}
    assert lsh <= exact
    banded = {tuple(r) for r in similarity.banded_similar_pairs(sig).collect()}
    assert banded <= lsh
