"""Tables maintained crawl by crawl: a current brewery table and its history.

Both are kept as logs of changes, one partition per crawl. Merging a crawl compares its
listing with that of the crawl before it at the same endpoint, and writes only what changed:

* ``upsert``: the brewery is new or came back, or one of the tracked fields differs;
* ``delete``: it is no longer listed.

The newest change of a brewery tells its current row, and the change after an upsert tells
when that row ended. So rows that did not change, and closed history rows, are never written
again. All crawls that were not merged yet are compared in one pass. A merge that was stopped
replaces its own partitions when it is run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kegline.operators import history as H
from kegline.operators.crawls import CrawlSequence, crawl_sequence
from kegline.runtime import count_if_small, cut_lineage, maybe_broadcast, restrict_to, run_dir
from kegline.sources import tables
from kegline.sources.files import read_table_or_empty, write_table

# Fields whose change counts as an update of the current table.
MERGE_FIELDS = ["name", "brewery_type", "address_1", "city", "country", "phone", "website_url"]
# Fields tracked by the validity-dated history.
HISTORY_FIELDS = ["name", "brewery_type", "country", "phone", "website_url", "address_1"]

MERGED_DDL = "crawl_id BIGINT, prev_crawl_id BIGINT"


def _changes_ddl(fields: list[str]) -> str:
    return "id STRING, endpoint STRING, op STRING, started_at TIMESTAMP, " + ", ".join(f"{f} STRING" for f in fields) + ", crawl_id BIGINT"


def _changes(listed: DataFrame, crawls: DataFrame, fields: list[str]) -> DataFrame:
    """What each of ``crawls`` changed against the one before it at its endpoint.

    ``listed`` has the versions of the crawls and of those before them. A version can give
    two changes: its own upsert, and the delete by the next crawl. Both come from one window
    pass, so the versions are shuffled once.
    """
    v = H.with_neighbours(listed, fields)
    changed = F.lit(False)
    for f in fields:
        changed = changed | H.differs(f)
    v = v.withColumns({
        "_upsert": F.col("_prev_seq").isNull() | ~H.listed_in_previous() | changed, "_delete": H.removed_next(),
    }).where("_upsert OR _delete")
    ops = F.array(F.when(F.col("_upsert"), "upsert"), F.when(F.col("_delete"), "delete"))
    by = F.when(F.col("op") == "delete", F.col("next_crawl_id")).otherwise(F.col("crawl_id"))
    changes = v.withColumn("op", F.explode(ops)).where("op IS NOT NULL").select("id", "endpoint", "op", *fields, by.alias("crawl_id"))
    return changes.join(crawls, "crawl_id").select("id", "endpoint", "op", "started_at", *fields, "crawl_id")


def merge_crawls(spark: SparkSession, root: str, records: DataFrame, crawl_runs: DataFrame, fields: list[str]) -> int:
    """Merge all landed crawls into the change log at ``root`` that are not in it yet; return their number.

    A crawl is merged again if another one has landed between it and the crawl it was
    compared with. Merging the same crawls again changes nothing.
    """
    seq = crawl_sequence(records, crawl_runs)
    seq = CrawlSequence(cut_lineage(seq.df), seq.small)  # used twice; finding the crawls reads all records
    done = read_table_or_empty(spark, f"{root}/merged", MERGED_DDL).alias("d")
    known = (F.col("d.crawl_id") == F.col("c.crawl_id")) & F.col("d.prev_crawl_id").eqNullSafe(F.col("c.prev_crawl_id"))
    new = cut_lineage(seq.df.alias("c").join(done, known, "left_anti"))
    n = new.count()
    if not n:
        return 0
    compared = new.select("crawl_id").union(new.select("prev_crawl_id").where("prev_crawl_id IS NOT NULL")).distinct()
    listed = H.listed_versions(restrict_to(records, "crawl_id", compared, seq.small), seq, fields)
    small = count_if_small(new) is not None
    log = _changes(listed, maybe_broadcast(new.select("crawl_id", "started_at"), small), fields)
    crawls = [r[0] for r in new.select("crawl_id").collect()] if small else None
    write_table(log.hint("rebalance", "crawl_id"), f"{root}/changes", partition_by="crawl_id", values=crawls or [])
    new.select("crawl_id", "prev_crawl_id").coalesce(1).write.mode("append").parquet(f"{root}/merged")
    return n


def current_table(spark: SparkSession, root: str, fields: list[str] = MERGE_FIELDS) -> DataFrame:
    """The newest change of every brewery that is not a delete."""
    log = read_table_or_empty(spark, f"{root}/changes", _changes_ddl(fields))
    newest = F.max_by(F.struct(*log.columns), F.struct("started_at", "crawl_id")).alias("c")
    return log.groupBy("endpoint", "id").agg(newest).select("c.*").where("op = 'upsert'")


def silver_upsert_merge(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Merge every crawl in order into the current brewery table at ``root`` and return it."""
    root = root or run_dir(spark, "current_breweries")
    merge_crawls(spark, root, tables.records(spark, data_dir), tables.crawl_runs(spark, data_dir), MERGE_FIELDS)
    return current_table(spark, root).select(
        F.col("id").alias("brewery_id"), F.col("name").alias("brewery_name"), "brewery_type", "address_1", "city",
        "country", "phone", "website_url", F.col("crawl_id").alias("updated_crawl_id"),
    )


def history(spark: SparkSession, root: str, fields: list[str] = HISTORY_FIELDS) -> DataFrame:
    """Every row a brewery ever had, from the crawl that brought it to the one that ended it."""
    log = read_table_or_empty(spark, f"{root}/changes", _changes_ddl(fields))
    ended = F.lead("started_at").over(Window.partitionBy("endpoint", "id").orderBy("started_at", "crawl_id"))
    rows = log.withColumn("valid_to", ended).where("op = 'upsert'")
    return rows.select("id", F.col("started_at").alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current"), *fields)


def brewery_history_scd2(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Validity-dated history of each brewery's tracked attributes, extended by the crawls not merged yet."""
    root = root or run_dir(spark, "brewery_history")
    merge_crawls(spark, root, tables.records(spark, data_dir), tables.crawl_runs(spark, data_dir), HISTORY_FIELDS)
    return history(spark, root)


VERSIONS_SQL = """
WITH crawls AS (
  SELECT r.crawl_id, c.endpoint, c.started_at,
         row_number() OVER (PARTITION BY c.endpoint ORDER BY c.started_at, r.crawl_id) AS seq,
         count(*) OVER (PARTITION BY c.endpoint) AS n_crawls
  FROM (SELECT DISTINCT crawl_id FROM brewery_records) r JOIN crawl_runs c USING (crawl_id)
), v AS (
  SELECT * EXCLUDE (rk) FROM (
    SELECT b.*, k.endpoint, k.seq, k.started_at, k.n_crawls,
       row_number() OVER (PARTITION BY b.crawl_id, b.id ORDER BY b.page, b.pos, b.landed_at,
       name NULLS FIRST, brewery_type NULLS FIRST, address_1 NULLS FIRST, address_2 NULLS FIRST, address_3 NULLS FIRST,
       city NULLS FIRST, state_province NULLS FIRST, postal_code NULLS FIRST, country NULLS FIRST,
       longitude NULLS FIRST, latitude NULLS FIRST, phone NULLS FIRST, website_url NULLS FIRST,
       state NULLS FIRST, street NULLS FIRST) AS rk
    FROM brewery_records b JOIN crawls k USING (crawl_id)) WHERE rk = 1
)
"""


def _same_as_previous_sql(fields):
    same = " AND ".join(f"{f} IS NOT DISTINCT FROM lag({f}) OVER w" for f in fields)
    return f"(lag(seq) OVER w = seq - 1 AND {same})"


SILVER_UPSERT_MERGE_SQL = VERSIONS_SQL + f"""
, f AS (SELECT *, {_same_as_previous_sql(MERGE_FIELDS)} AS cont FROM v WINDOW w AS (PARTITION BY endpoint, id ORDER BY seq)),
g AS (SELECT *, max(CASE WHEN cont THEN NULL ELSE seq END) OVER (PARTITION BY endpoint, id ORDER BY seq) AS since FROM f)
SELECT g.id AS brewery_id, g.name AS brewery_name, g.brewery_type, g.address_1, g.city, g.country, g.phone, g.website_url,
       s.crawl_id AS updated_crawl_id
FROM g JOIN crawls s ON s.endpoint = g.endpoint AND s.seq = g.since
WHERE g.seq = g.n_crawls
"""

BREWERY_HISTORY_SCD2_SQL = VERSIONS_SQL + f"""
, f AS (SELECT *, {_same_as_previous_sql(HISTORY_FIELDS)} AS cont FROM v WINDOW w AS (PARTITION BY endpoint, id ORDER BY seq)),
g AS (SELECT *, sum(CASE WHEN cont THEN 0 ELSE 1 END) OVER (PARTITION BY endpoint, id ORDER BY seq) AS seg FROM f),
s AS (SELECT endpoint, id, seg, min(seq) AS first_seq, max(seq) AS last_seq, arg_min(started_at, seq) AS valid_from,
             arg_min_null(name, seq) AS name, arg_min_null(brewery_type, seq) AS brewery_type, arg_min_null(country, seq) AS country,
             arg_min_null(phone, seq) AS phone, arg_min_null(website_url, seq) AS website_url, arg_min_null(address_1, seq) AS address_1
      FROM g GROUP BY ALL)
SELECT s.id, s.valid_from, n.started_at AS valid_to, n.started_at IS NULL AS is_current,
       s.name, s.brewery_type, s.country, s.phone, s.website_url, s.address_1
FROM s LEFT JOIN crawls n ON n.endpoint = s.endpoint AND n.seq = s.last_seq + 1
"""
