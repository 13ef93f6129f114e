"""Crawl ordering, per-crawl brewery versions and the current snapshot.

Most reports look at one of three views of ``brewery_records``:

* ``crawl_sequence`` - the crawls that landed records, ordered per endpoint by
  ``crawl_runs.started_at`` then ``crawl_id``; one row per crawl, so it is as
  small as the crawl log and may be broadcast once its size is checked.
* ``versions`` - one row per (crawl, brewery id): the row with the lowest
  page, then pos, then earliest landed_at. Computed with an aggregate over
  a struct minimum, so duplicates collapse map-side before the shuffle.
* ``current_breweries`` - the versions of each endpoint's latest crawl. The
  latest crawl ids are pushed into the Parquet scan, so only those crawls'
  row groups are read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kegline.runtime import count_if_small, maybe_broadcast, restrict_to

ORDER_COLUMNS = ["page", "pos", "landed_at"]


@dataclass
class CrawlSequence:
    """Crawl-level table and whether it is small enough to broadcast."""

    df: DataFrame
    small: bool

    def broadcastable(self) -> DataFrame:
        return maybe_broadcast(self.df, self.small)

    def latest_ids(self) -> DataFrame:
        return self.df.where("is_latest").select("crawl_id")


def crawl_sequence(records: DataFrame, crawl_runs: DataFrame) -> CrawlSequence:
    """One row per crawl present in ``records`` with its place in its endpoint.

    Columns: crawl_id, endpoint, started_at, per_page, start_page, seq (1-based
    per endpoint), prev_crawl_id, next_crawl_id, is_latest.
    """
    runs = crawl_runs.select("crawl_id", "endpoint", "started_at", "per_page", "start_page")
    small = count_if_small(runs) is not None
    present = records.select("crawl_id").distinct()
    crawls = present.join(maybe_broadcast(runs, small), "crawl_id")
    w = Window.partitionBy("endpoint").orderBy("started_at", "crawl_id")
    crawls = (
        crawls.withColumn("seq", F.row_number().over(w))
        .withColumn("prev_crawl_id", F.lag("crawl_id").over(w))
        .withColumn("next_crawl_id", F.lead("crawl_id").over(w))
        .withColumn("is_latest", F.col("next_crawl_id").isNull())
    )
    return CrawlSequence(crawls, small)


def versions(records: DataFrame, keys: tuple[str, ...] = ("crawl_id", "id")) -> DataFrame:
    """One row per ``keys`` group: lowest page, then pos, then earliest landed_at.

    Rows still tied are broken by the remaining columns, left to right in
    table order, nulls first, which makes the choice deterministic.
    """
    rest = [c for c in records.columns if c not in keys and c not in ORDER_COLUMNS]
    ordered = ORDER_COLUMNS + rest
    best = F.min(F.struct(*[F.col(c) for c in ordered])).alias("v")
    return records.groupBy(*keys).agg(best).select(*keys, *[F.col(f"v.{c}").alias(c) for c in ordered]).select(
        *[c for c in records.columns]
    )


def current_breweries(records: DataFrame, crawl_runs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Versions of each endpoint's latest crawl, one row per brewery id.

    ``columns`` limits the listing fields carried along, so the scan reads
    only those (plus id, crawl_id, page, pos, landed_at). Rows tied on page,
    pos and landed_at are then broken by the carried fields only.
    """
    seq = crawl_sequence(records, crawl_runs)
    if columns is not None:
        keep = ["id", "crawl_id", *ORDER_COLUMNS, *[c for c in columns if c not in ("id", "crawl_id", *ORDER_COLUMNS)]]
        records = records.select(*keep)
    latest = restrict_to(records, "crawl_id", seq.latest_ids(), seq.small)
    return versions(latest, keys=("id",))
