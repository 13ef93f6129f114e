"""Top-k rows per group without sending a whole hot group to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Salt buckets per group for the first, partial ranking round.
DEFAULT_SALT = 64


def top_k_per_group(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    k: int,
    rank_col: str = "rank",
    salt_buckets: int = DEFAULT_SALT,
    salt_on: list[str] | None = None,
) -> DataFrame:
    """Keep the first ``k`` rows of each group under ``order`` and number them.

    Round one ranks inside (group, salt) buckets and keeps at most ``k`` rows
    per bucket; round two ranks those survivors per group. A hot group is
    therefore sorted in ``salt_buckets`` pieces, and the final per-group sort
    sees at most ``k * salt_buckets`` rows. ``order`` must be a total order
    (include a unique tie-breaker) for the ranks to be deterministic.
    """
    salt_cols = salt_on or [c for c in df.columns if c not in group]
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*salt_cols), F.lit(salt_buckets)))
    w1 = Window.partitionBy(*group, "_salt").orderBy(*order)
    local = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k).drop("_r", "_salt")
    w2 = Window.partitionBy(*group).orderBy(*order)
    return local.withColumn(rank_col, F.row_number().over(w2)).where(F.col(rank_col) <= k)
