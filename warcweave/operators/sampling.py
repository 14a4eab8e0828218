"""Seeded uniform sampling of k rows per group that never gathers a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sample_per_group(
    df: DataFrame, group: str, key: Sequence[str], k: int, seed: int, splits: int = 64
) -> DataFrame:
    """``min(k, n)`` rows of each group, every subset of that size equally likely.

    Each row gets a pseudo-random 64-bit score from a hash of ``seed`` and its key, so the sample
    depends only on the seed and the data, not on partitioning. The k lowest scores are the sample.
    To keep a hot group from landing in one task, each group is first split ``splits`` ways by
    score; each split keeps its own k lowest, and only those (at most ``splits * k`` rows per
    group) meet in the final ranking.
    """
    if k <= 0:
        raise ValueError("k must be positive")
    scored = df.withColumn("_score", F.xxhash64(F.lit(seed), *[F.col(c) for c in key]))
    scored = scored.withColumn("_split", F.pmod(F.col("_score"), F.lit(splits)))
    order = [F.col("_score")] + [F.col(c) for c in key]
    local = Window.partitionBy(group, "_split").orderBy(*order)
    candidates = scored.withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= k)
    final = Window.partitionBy(group).orderBy(*order)
    chosen = candidates.withColumn("_r", F.row_number().over(final)).where(F.col("_r") <= k)
    return chosen.drop("_score", "_split", "_r")
