"""Per-brewery history across consecutive crawls of an endpoint.

``listed_versions`` picks one version per (crawl, id) with an aggregate
whose map-side partial step collapses repeats before the shuffle, so even an
id that held a large share of all rows would reach the shuffle as a handful
of rows. The windows that compare an id's versions then partition those
version rows by id: at most one row per crawl per id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kegline.operators.crawls import ORDER_COLUMNS, CrawlSequence

# Fields compared between two versions of a brewery, in output order.
DIFF_FIELDS = [
    "name", "brewery_type", "address_1", "address_2", "address_3", "city", "state_province",
    "postal_code", "country", "longitude", "latitude", "phone", "website_url",
]


def listed_versions(records: DataFrame, seq: CrawlSequence, fields: list[str]) -> DataFrame:
    """One row per (crawl, id) with ``fields`` and the crawl's place in its endpoint.

    Columns: id, crawl_id, endpoint, seq, started_at, prev_crawl_id,
    next_crawl_id, and ``fields``.
    """
    rest = [c for c in records.columns if c in fields and c not in ("id", "crawl_id") and c not in ORDER_COLUMNS]
    ordered = ORDER_COLUMNS + rest
    narrow = records.select("id", "crawl_id", *ordered)
    v = narrow.groupBy("id", "crawl_id").agg(F.min(F.struct(*ordered)).alias("_v"))
    v = v.select("id", "crawl_id", *[F.col(f"_v.{c}").alias(c) for c in fields])
    crawls = seq.broadcastable().select("crawl_id", "endpoint", "seq", "started_at", "prev_crawl_id", "next_crawl_id")
    return v.join(crawls, "crawl_id")


def with_neighbours(v: DataFrame, fields: list[str]) -> DataFrame:
    """Adds the id's previous listing (``_prev_seq``, ``prev_<field>``) and next listing seq."""
    w = Window.partitionBy("endpoint", "id").orderBy("seq")
    out = v.withColumn("_prev_seq", F.lag("seq").over(w)).withColumn("_next_seq", F.lead("seq").over(w))
    for f in fields:
        out = out.withColumn(f"prev_{f}", F.lag(f).over(w))
    return out


def listed_in_previous() -> Column:
    """The id was also listed in the immediately preceding crawl."""
    return F.col("_prev_seq") == F.col("seq") - 1


def added() -> Column:
    """Listed now, not in the preceding crawl (which exists)."""
    return F.col("prev_crawl_id").isNotNull() & (F.col("_prev_seq").isNull() | ~listed_in_previous())


def removed_next() -> Column:
    """Listed now and missing from the next crawl (which exists)."""
    return F.col("next_crawl_id").isNotNull() & (F.col("_next_seq").isNull() | (F.col("_next_seq") != F.col("seq") + 1))


def differs(f: str) -> Column:
    return ~F.col(f).eqNullSafe(F.col(f"prev_{f}"))
