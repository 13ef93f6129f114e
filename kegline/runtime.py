"""Session-level helpers shared by every job.

The caller owns the SparkSession. Library code reads settings from it and
never changes how it is configured, with two exceptions. Jobs that read JSON
bodies let objects repeat a key (``functions.body``). And when no checkpoint
folder is configured on a local master (tests, notebooks), a scratch folder is
created so that ``checkpoint()`` and job outputs have somewhere to go. On a
cluster the shared folder named by ``spark.checkpoint.dir`` is required.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest row count of a side that may be broadcast to every executor. Only
# tables whose size was counted (lookups, crawl-level tables) are compared
# against it; anything above falls back to a shuffle join.
BROADCAST_MAX_ROWS = 200_000

# Largest number of key values pushed into a scan as an IN-list literal.
LITERAL_KEYS_MAX = 10_000


def shared_root(spark: SparkSession) -> str:
    """Folder on shared storage for checkpoints and job outputs."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="kegline-")
    sc.setCheckpointDir(root)
    return root


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique output folder for one run of ``job``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_root(spark)}/runs/{job}-{stamp}-{uuid.uuid4().hex[:10]}"


def count_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> int | None:
    """Row count of ``df`` when it is at most ``max_rows``, else None.

    Stops counting as soon as the bound is exceeded, so a large input costs one
    short limited scan rather than a full count.
    """
    n = df.limit(max_rows + 1).count()
    return n if n <= max_rows else None


def maybe_broadcast(df: DataFrame, small: bool) -> DataFrame:
    """Broadcast hint only for a side whose size was checked by the caller."""
    return F.broadcast(df) if small else df


def restrict_to(df: DataFrame, column: str, keys: DataFrame, small: bool) -> DataFrame:
    """Rows of ``df`` whose ``column`` is one of the values in ``keys``.

    A bounded key set is turned into an IN-list so that the predicate reaches
    the Parquet scan (row-group skipping); otherwise it is a semi join.
    """
    key_col = keys.columns[0]
    if small:
        values = [r[0] for r in keys.select(key_col).distinct().limit(LITERAL_KEYS_MAX + 1).collect()]
        if len(values) <= LITERAL_KEYS_MAX:
            if not values:
                return df.where(F.lit(False))
            return df.where(F.col(column).isin(values))
    return df.join(maybe_broadcast(keys.select(F.col(key_col).alias(column)), small), column, "left_semi")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (survives lost executors)."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null matches null (nulls are groups here).

    The right side's keys are renamed first, so joining two results derived
    from the same input is never ambiguous.
    """
    renamed = right.select(*[F.col(f"`{c}`").alias(f"__r_{c}") if c in keys else F.col(f"`{c}`") for c in right.columns])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = c if cond is None else cond & c
    out = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return out
    return out.drop(*[f"__r_{k}" for k in keys])
