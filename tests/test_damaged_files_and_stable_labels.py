"""Malformed lines of price files, and cluster labels that outlive a new fit."""

import itertools
import os
import random

import numpy as np
from comove.operators.clustering import best_matching, carry_labels

HEADER = "Date,Open,High,Low,Close,Adj Close,Volume"


def _files(root: str, lines: dict[str, list[str]]) -> None:
    for name, own in lines.items():
        os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
        with open(f"{root}/{name}", "w", encoding="utf-8") as file:
            file.write("\n".join([HEADER, *own]) + "\n")


def test_matching_equals_trying_every_way():
    rnd = random.Random(5)
    for _ in range(300):
        rows = rnd.randint(0, 5)
        columns = rnd.randint(max(rows, 1), 6)
        shared = np.array([[rnd.choice([0, 0, 1, 2, 5, 9]) for _ in range(columns)] for _ in range(rows)], np.int64).reshape(rows, columns)
        got = best_matching(shared)
        most = max(sum(int(shared[i, c]) for i, c in enumerate(way)) for way in itertools.permutations(range(columns), rows))
        assert len(set(got)) == rows and sum(int(shared[i, c]) for i, c in enumerate(got)) == most


def _labels(spark, clusters: dict[str, int]):
    return spark.createDataFrame([(t, "STOCK", c) for t, c in clusters.items()], "ticker string, source string, cluster int")


def test_groups_take_over_the_labels_of_their_series(spark):
    before = dict(A=0, B=0, C=0, D=1, E=1, F=4)
    # The same groups under other numbers keep their labels.
    same = carry_labels(_labels(spark, before), _labels(spark, dict(A=2, B=2, C=2, D=0, E=0, F=1))).collect()
    assert all(r.cluster == r.previous_cluster == before[r.ticker] for r in same)
    # A split cluster leaves its label to the larger part; the rest and new series get new numbers.
    split = carry_labels(_labels(spark, before), _labels(spark, dict(A=0, B=1, C=1, D=2, E=2, F=2, G=3))).collect()
    assert {r.ticker: r.cluster for r in split} == dict(A=5, B=0, C=0, D=1, E=1, F=1, G=6)
    assert {r.ticker for r in split if r.previous_cluster is None} == {"G"}
    none = carry_labels(_labels(spark, before).limit(0), _labels(spark, dict(A=0, B=1))).collect()
    assert {r.ticker: r.cluster for r in none} == dict(A=0, B=1)
