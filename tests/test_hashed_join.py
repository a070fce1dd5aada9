import random

from pyspark.sql import functions as F

from comove.operators import similarity


def _sets(spark, n=60):
    rnd = random.Random(3)
    rows = [(f"T{i:02d}", "ETF" if i % 3 == 0 else "STOCK", sorted(rnd.sample(range(150), rnd.randint(1, 90)))) for i in range(n)]
    return similarity.minhash_signatures(spark.createDataFrame(rows, "ticker string, source string, bits array<int>"))


def _expected(rows, rows_per_band, max_distance):
    found = set()
    for a in rows:
        for b in rows:
            bands = [a.signature[i:i + rows_per_band] == b.signature[i:i + rows_per_band] for i in range(0, 10, rows_per_band)]
            x, y = set(a.bits), set(b.bits)
            distance = 1.0 - len(x & y) / len(x | y)
            if a.source == "STOCK" and b.source == "ETF" and any(bands) and distance < max_distance:
                found.add((a.ticker, b.ticker, distance, sum(bands)))
    return found


def test_pairs_are_never_shuffled(spark):
    """Most series agree on some value, so rows for pairs that meet would be far more than the series."""
    plan = similarity.similar_pairs(_sets(spark))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_no_series_on_a_side_and_no_ticker(spark):
    sig = _sets(spark)
    assert similarity.similar_pairs(sig.where("source = 'ETF'")).count() == 0
    assert similarity.similar_pairs(sig.where("source = 'STOCK'")).count() == 0
    assert similarity.lsh_candidate_pairs(sig.withColumn("ticker", F.lit(None).cast("string"))).count() == 0
