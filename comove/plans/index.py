"""Building the similarity index from a returns table.

returns -> monthly stats -> month axis -> vectors -> z-scores -> bits -> signatures

Two small actions run on the way: the month axis (one entry per calendar
month) and the per-position moments (two numbers per position). Everything
else stays one lazy plan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from comove.operators import features, similarity
from comove.plans.storage import durable


@dataclass
class SimilarityIndex:
    months: list[str]
    vectors: DataFrame  # ticker, source, features
    z: DataFrame  # ticker, source, features, z
    signatures: DataFrame  # ticker, source, bits, n_bits, signature

    @property
    def width(self) -> int:
        return 2 * len(self.months)


def build_similarity_index(returns: DataFrame) -> SimilarityIndex:
    """Feature vectors, z-scores, bits and MinHash signatures of every series."""
    months, vectors, z = features.feature_pipeline(returns)
    # Every join and size check reads the signatures.
    sig = durable(similarity.minhash_signatures(similarity.binary_features(z)))
    return SimilarityIndex(months, vectors, z, sig)
