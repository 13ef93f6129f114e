"""How the directory changes from crawl to crawl.

Crawls of an endpoint are ordered by ``crawl_runs.started_at`` then
``crawl_id``; each crawl after the first is compared with its predecessor.
A brewery's version in a crawl is its row with the lowest page, then pos,
then earliest landed_at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kegline.operators import history as H
from kegline.operators.crawls import crawl_sequence, versions
from kegline.sources import tables


def _seq_and_records(spark: SparkSession, data_dir: str):
    rec = tables.records(spark, data_dir)
    return rec, crawl_sequence(rec, tables.crawl_runs(spark, data_dir))


def _norm_lower(col: str) -> F.Column:
    return F.lower(F.regexp_replace(F.col(col), r"^\s+|\s+$", ""))


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breweries added, removed and changed between consecutive crawls.

    Each version row yields up to two events - its own 'added'/'changed'
    against the previous crawl and a 'removed' for the next crawl - from one
    window pass, so the records are shuffled once.
    """
    rec, seq = _seq_and_records(spark, data_dir)
    v = H.with_neighbours(H.listed_versions(rec, seq, H.DIFF_FIELDS), H.DIFF_FIELDS)
    changed_list = F.array_sort(F.array_compact(F.array(*[F.when(H.differs(f), F.lit(f)) for f in H.DIFF_FIELDS])))
    no_fields = F.array().cast("array<string>")
    now_change = F.when(H.added(), "added").when(H.listed_in_previous() & (F.size(changed_list) > 0), "changed")
    now = F.when(now_change.isNotNull(), F.struct(
        F.col("crawl_id").alias("crawl_id"), F.col("prev_crawl_id").alias("prev_crawl_id"), now_change.alias("change"),
        F.when(now_change == "changed", changed_list).otherwise(no_fields).alias("changed_fields"),
    ))
    gone = F.when(H.removed_next(), F.struct(
        F.col("next_crawl_id").alias("crawl_id"), F.col("crawl_id").alias("prev_crawl_id"), F.lit("removed").alias("change"),
        no_fields.alias("changed_fields"),
    ))
    events = v.select("id", F.explode(F.array_compact(F.array(now, gone))).alias("e"))
    return events.select("e.crawl_id", "e.prev_crawl_id", "id", "e.change", "e.changed_fields")


# Fields counted by field_change_counts, in output order.
CHANGE_COUNT_FIELDS = [
    "name", "brewery_type", "address_1", "city", "state_province", "postal_code", "country",
    "longitude", "latitude", "phone", "website_url",
]


def field_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per consecutive crawl pair and field: ids in both crawls, and how many changed it."""
    rec, seq = _seq_and_records(spark, data_dir)
    v = H.with_neighbours(H.listed_versions(rec, seq, CHANGE_COUNT_FIELDS), CHANGE_COUNT_FIELDS)
    common = v.where(H.listed_in_previous())
    counts = common.groupBy("crawl_id").agg(
        F.count("*").alias("n_common"),
        *[F.count(F.when(H.differs(f), 1)).alias(f"c_{f}") for f in CHANGE_COUNT_FIELDS],
    )
    pairs = seq.broadcastable().where(F.col("prev_crawl_id").isNotNull()).select("crawl_id", "prev_crawl_id")
    fields = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"c_{f}").alias("n")) for f in CHANGE_COUNT_FIELDS]))
    joined = pairs.join(counts, "crawl_id", "left")
    out = joined.select("crawl_id", "prev_crawl_id", F.coalesce("n_common", F.lit(0)).alias("n_common"), fields.alias("fc"))
    return out.select(
        "crawl_id", "prev_crawl_id", F.col("fc.field").alias("field"), F.col("n_common").cast("long"),
        F.coalesce(F.col("fc.n"), F.lit(0)).cast("long").alias("n_changed"),
    )


def _listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (id, crawl) listings with the crawl's endpoint, seq and start time."""
    rec, seq = _seq_and_records(spark, data_dir)
    pairs = rec.select("id", "crawl_id").distinct()
    return pairs.join(seq.broadcastable().select("crawl_id", "endpoint", "seq", "started_at"), "crawl_id")


def brewery_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last sighting, number of listing crawls, and crawls missed in between."""
    lst = _listings(spark, data_dir)
    per_ep = lst.groupBy("id", "endpoint").agg(
        F.min("started_at").alias("first_seen"), F.max("started_at").alias("last_seen"),
        F.count("*").alias("n_crawls"), (F.max("seq") - F.min("seq") + 1 - F.count("*")).alias("n_missing"),
    )
    return per_ep.groupBy("id").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
        F.sum("n_crawls").cast("long").alias("n_crawls"), F.sum("n_missing").cast("long").alias("n_missing"),
    )


CRAWLS_SQL = """
WITH crawls AS (
  SELECT r.crawl_id, c.endpoint, c.started_at,
         row_number() OVER (PARTITION BY c.endpoint ORDER BY c.started_at, r.crawl_id) AS seq
  FROM (SELECT DISTINCT crawl_id FROM brewery_records) r JOIN crawl_runs c USING (crawl_id)
)
"""

BREWERY_LIFECYCLE_SQL = CRAWLS_SQL + """
, l AS (SELECT DISTINCT b.id, k.* FROM brewery_records b JOIN crawls k USING (crawl_id))
SELECT id, min(started_at) AS first_seen, max(started_at) AS last_seen, count(*) AS n_crawls,
       max(seq) - min(seq) + 1 - count(*) AS n_missing
FROM l GROUP BY id
"""


def _utc_month(column: str) -> Column:
    """First day of the UTC month of a timestamp, whatever the session's time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(F.col(column)) / F.lit(86_400_000_000)).cast("int"))
    return F.trunc(day, "month")


def new_breweries_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breweries counted in the UTC calendar month of the first crawl listing them."""
    lst = _listings(spark, data_dir)
    first = lst.groupBy("id").agg(F.min(F.struct("started_at", "crawl_id")).alias("f"))
    return first.groupBy(_utc_month("f.started_at").alias("month")).agg(F.count("*").alias("n_new"))


NEW_BREWERIES_BY_MONTH_SQL = CRAWLS_SQL + """
, f AS (SELECT b.id, min(k.started_at) AS s FROM brewery_records b JOIN crawls k USING (crawl_id) GROUP BY b.id)
SELECT CAST(date_trunc('month', timezone('UTC', s)) AS DATE) AS month, count(*) AS n_new FROM f GROUP BY 1
"""


def churn_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breweries added and removed between consecutive crawls, per normalised country."""
    rec, seq = _seq_and_records(spark, data_dir)
    v = H.with_neighbours(H.listed_versions(rec, seq, ["country"]), [])
    key = _norm_lower("country")
    key = F.when(F.length(key) > 0, key)
    add = F.when(H.added(), F.struct(F.col("crawl_id").alias("crawl_id"), F.col("prev_crawl_id").alias("prev_crawl_id"),
                                       F.lit(1).alias("a"), F.lit(0).alias("r")))
    rem = F.when(H.removed_next(), F.struct(F.col("next_crawl_id").alias("crawl_id"), F.col("crawl_id").alias("prev_crawl_id"),
                                             F.lit(0).alias("a"), F.lit(1).alias("r")))
    events = v.select(key.alias("country_key"), F.explode(F.array_compact(F.array(add, rem))).alias("e"))
    return events.groupBy("e.crawl_id", "e.prev_crawl_id", "country_key").agg(
        F.sum("e.a").cast("long").alias("n_added"), F.sum("e.r").cast("long").alias("n_removed")
    )


def closures_by_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breweries that turned 'closed' in a crawl, by the type they had just before."""
    rec, seq = _seq_and_records(spark, data_dir)
    v = H.with_neighbours(H.listed_versions(rec, seq, ["brewery_type"]), ["brewery_type"])
    now = _norm_lower("brewery_type")
    before = _norm_lower("prev_brewery_type")
    closed = H.listed_in_previous() & (now == "closed") & (before.isNull() | (before != "closed"))
    return v.where(closed).groupBy("crawl_id", before.alias("prev_type")).agg(F.count("*").alias("n_closed"))


def record_count_anomalies(spark: SparkSession, data_dir: str, window: int = 5) -> DataFrame:
    """Crawls whose distinct-id count is outside 0.8..1.2 of the mean of the previous ``window`` crawls."""
    lst = _listings(spark, data_dir)
    per_crawl = lst.groupBy("crawl_id", "endpoint", "seq").agg(F.count("*").alias("n_ids"))
    w = Window.partitionBy("endpoint").orderBy("seq").rowsBetween(-window, -1)
    out = per_crawl.withColumn("baseline", F.avg("n_ids").over(w)).where(F.col("seq") > 1)
    ratio = F.col("n_ids") / F.col("baseline")
    return out.select(
        "crawl_id", "n_ids", "baseline", ratio.alias("ratio"), ((ratio < 0.8) | (ratio > 1.2)).alias("anomaly")
    )


RECORD_COUNT_ANOMALIES_SQL = CRAWLS_SQL + """
, n AS (SELECT k.crawl_id, k.endpoint, k.seq, count(DISTINCT b.id) AS n_ids
        FROM brewery_records b JOIN crawls k USING (crawl_id) GROUP BY ALL),
w AS (SELECT *, avg(n_ids) OVER (PARTITION BY endpoint ORDER BY seq ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS baseline FROM n)
SELECT crawl_id, n_ids, baseline, n_ids / baseline AS ratio, (n_ids / baseline < 0.8 OR n_ids / baseline > 1.2) AS anomaly
FROM w WHERE seq > 1
"""


LATEST_STATE_FIELDS = [
    "name", "brewery_type", "city", "state_province", "country", "longitude", "latitude", "phone", "website_url",
]


def latest_brewery_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every brewery's most recent version, when it was seen, and whether it is still listed."""
    rec, seq = _seq_and_records(spark, data_dir)
    v = versions(rec).join(
        seq.broadcastable().select("crawl_id", "started_at", "is_latest"), "crawl_id"
    )
    agg = v.groupBy("id").agg(
        F.max_by(F.struct(*LATEST_STATE_FIELDS, "crawl_id", "is_latest"), F.struct("started_at", "crawl_id")).alias("l"),
        F.min("started_at").alias("first_seen"), F.max("started_at").alias("last_seen"),
    )
    return agg.select(
        "id", *[F.col(f"l.{f}").alias(f) for f in LATEST_STATE_FIELDS], F.col("l.crawl_id").alias("last_crawl_id"),
        "first_seen", "last_seen", F.col("l.is_latest").alias("present_in_latest"),
    )


LATEST_BREWERY_STATE_SQL = """
WITH crawls AS (
  SELECT r.crawl_id, c.endpoint, c.started_at,
         row_number() OVER (PARTITION BY c.endpoint ORDER BY c.started_at DESC, r.crawl_id DESC) = 1 AS is_latest
  FROM (SELECT DISTINCT crawl_id FROM brewery_records) r JOIN crawl_runs c USING (crawl_id)
), v AS (
  SELECT * EXCLUDE (rk) FROM (
    SELECT b.*, row_number() OVER (PARTITION BY b.crawl_id, b.id ORDER BY b.page, b.pos, b.landed_at,
       name NULLS FIRST, brewery_type NULLS FIRST, address_1 NULLS FIRST, address_2 NULLS FIRST, address_3 NULLS FIRST,
       city NULLS FIRST, state_province NULLS FIRST, postal_code NULLS FIRST, country NULLS FIRST,
       longitude NULLS FIRST, latitude NULLS FIRST, phone NULLS FIRST, website_url NULLS FIRST,
       state NULLS FIRST, street NULLS FIRST) AS rk
    FROM brewery_records b) WHERE rk = 1
), j AS (SELECT v.*, k.started_at, k.is_latest FROM v JOIN crawls k USING (crawl_id))
SELECT id, arg_max_null(name, (started_at, crawl_id)) AS name, arg_max_null(brewery_type, (started_at, crawl_id)) AS brewery_type,
  arg_max_null(city, (started_at, crawl_id)) AS city, arg_max_null(state_province, (started_at, crawl_id)) AS state_province,
  arg_max_null(country, (started_at, crawl_id)) AS country, arg_max_null(longitude, (started_at, crawl_id)) AS longitude,
  arg_max_null(latitude, (started_at, crawl_id)) AS latitude, arg_max_null(phone, (started_at, crawl_id)) AS phone,
  arg_max_null(website_url, (started_at, crawl_id)) AS website_url, arg_max_null(crawl_id, (started_at, crawl_id)) AS last_crawl_id,
  min(started_at) AS first_seen, max(started_at) AS last_seen, arg_max_null(is_latest, (started_at, crawl_id)) AS present_in_latest
FROM j GROUP BY id
"""


# DuckDB: versions (one row per crawl and id, same tie-breaks as the jobs) and
# consecutive crawl pairs; ``cur`` is a later crawl's versions, ``prv`` the
# earlier crawl's versions keyed by the later crawl.
PAIRS_SQL = """
WITH crawls AS (
  SELECT r.crawl_id, c.endpoint, c.started_at,
         row_number() OVER (PARTITION BY c.endpoint ORDER BY c.started_at, r.crawl_id) AS seq
  FROM (SELECT DISTINCT crawl_id FROM brewery_records) r JOIN crawl_runs c USING (crawl_id)
), v AS (
  SELECT * EXCLUDE (rk) FROM (
    SELECT b.*, row_number() OVER (PARTITION BY b.crawl_id, b.id ORDER BY b.page, b.pos, b.landed_at,
       name NULLS FIRST, brewery_type NULLS FIRST, address_1 NULLS FIRST, address_2 NULLS FIRST, address_3 NULLS FIRST,
       city NULLS FIRST, state_province NULLS FIRST, postal_code NULLS FIRST, country NULLS FIRST,
       longitude NULLS FIRST, latitude NULLS FIRST, phone NULLS FIRST, website_url NULLS FIRST,
       state NULLS FIRST, street NULLS FIRST) AS rk
    FROM brewery_records b) WHERE rk = 1
), pairs AS (
  SELECT a.crawl_id, p.crawl_id AS prev_crawl_id FROM crawls a JOIN crawls p ON a.endpoint = p.endpoint AND p.seq = a.seq - 1
), cur AS (SELECT p.prev_crawl_id, v.* FROM pairs p JOIN v USING (crawl_id)),
prv AS (SELECT p.crawl_id AS next_id, v.* FROM pairs p JOIN v ON v.crawl_id = p.prev_crawl_id)
"""


def _diff_list_sql(fields):
    items = ", ".join(f"CASE WHEN c.{f} IS DISTINCT FROM r.{f} THEN '{f}' END" for f in fields)
    return f"list_sort(list_filter([{items}], lambda x: x IS NOT NULL))"


SNAPSHOT_DIFF_SQL = PAIRS_SQL + f"""
, j AS (
  SELECT coalesce(c.crawl_id, r.next_id) AS crawl_id, coalesce(c.prev_crawl_id, r.crawl_id) AS prev_crawl_id,
         coalesce(c.id, r.id) AS id, c.id IS NULL AS gone, r.id IS NULL AS new, {_diff_list_sql(H.DIFF_FIELDS)} AS diff
  FROM cur c FULL JOIN prv r ON c.crawl_id = r.next_id AND c.id = r.id
)
SELECT crawl_id, prev_crawl_id, id,
       CASE WHEN new THEN 'added' WHEN gone THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN new OR gone THEN []::VARCHAR[] ELSE diff END AS changed_fields
FROM j WHERE new OR gone OR len(diff) > 0
"""

FIELD_CHANGE_COUNTS_SQL = PAIRS_SQL + """
, common AS (SELECT c.crawl_id, """ + ", ".join(
    f"c.{f} IS DISTINCT FROM r.{f} AS d_{f}" for f in CHANGE_COUNT_FIELDS
) + """ FROM cur c JOIN prv r ON c.crawl_id = r.next_id AND c.id = r.id),
agg AS (SELECT crawl_id, count(*) AS n_common, """ + ", ".join(
    f"count(*) FILTER (WHERE d_{f}) AS n_{f}" for f in CHANGE_COUNT_FIELDS
) + """ FROM common GROUP BY crawl_id)
""" + " UNION ALL ".join(
    f"SELECT p.crawl_id, p.prev_crawl_id, '{f}' AS field, coalesce(a.n_common, 0) AS n_common, "
    f"coalesce(a.n_{f}, 0) AS n_changed FROM pairs p LEFT JOIN agg a USING (crawl_id)"
    for f in CHANGE_COUNT_FIELDS
)

CHURN_BY_COUNTRY_SQL = PAIRS_SQL + """
, j AS (
  SELECT coalesce(c.crawl_id, r.next_id) AS crawl_id, coalesce(c.prev_crawl_id, r.crawl_id) AS prev_crawl_id,
         CASE WHEN r.id IS NULL THEN c.country ELSE r.country END AS country, r.id IS NULL AS new, c.id IS NULL AS gone
  FROM cur c FULL JOIN prv r ON c.crawl_id = r.next_id AND c.id = r.id
)
SELECT crawl_id, prev_crawl_id, nullif(lower(trim(country, ' \t\n\r')), '') AS country_key,
       count(*) FILTER (WHERE new) AS n_added, count(*) FILTER (WHERE gone) AS n_removed
FROM j WHERE new OR gone GROUP BY ALL
"""

CLOSURES_BY_CRAWL_SQL = PAIRS_SQL + """
, b AS (SELECT c.crawl_id, lower(trim(r.brewery_type, ' \t\n\r')) AS prev_type, lower(trim(c.brewery_type, ' \t\n\r')) AS t
        FROM cur c JOIN prv r ON c.crawl_id = r.next_id AND c.id = r.id)
SELECT crawl_id, prev_type, count(*) AS n_closed FROM b
WHERE t = 'closed' AND (prev_type IS NULL OR prev_type <> 'closed') GROUP BY ALL
"""


# Columns that decide which of two tied rows a brewery's type and country come from.
GOLD_TIE_COLUMNS = [
    "name", "brewery_type", "address_1", "address_2", "address_3", "city", "state_province", "postal_code", "country",
]


def monthly_gold_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breweries per type and country at the end of every month, over all endpoints.

    A crawl stands for its endpoint from the month it started in to the month
    before the next crawl's. Breweries are counted once per crawl, and only
    these counts are repeated for the months.
    """
    rec, seq = _seq_and_records(spark, data_dir)
    month = _utc_month("started_at")
    last = seq.df.agg(F.max(month)).first()[0]
    following = F.lead(month).over(Window.partitionBy("endpoint").orderBy("seq"))
    spans = seq.df.select(
        "crawl_id", month.alias("_from"),
        F.coalesce(F.add_months(following, -1), F.lit(last).cast("date")).alias("_to"),
    ).where("_from <= _to")
    months = spans.select("crawl_id", F.explode(F.expr("sequence(_from, _to, interval 1 month)")).alias("month"))
    listed = versions(rec.select("crawl_id", "id", "page", "pos", "landed_at", *GOLD_TIE_COLUMNS))
    country = F.when(F.col("country") != "", F.col("country"))
    counts = listed.groupBy("crawl_id", "brewery_type", country.alias("country")).agg(F.count("*").alias("n"))
    return counts.join(months, "crawl_id").groupBy("month", "brewery_type", "country").agg(
        F.sum("n").alias("brewery_count")
    )


MONTHLY_GOLD_TREND_SQL = """
WITH c AS (SELECT crawl_id, endpoint, timezone('UTC', started_at::TIMESTAMPTZ) AS t0 FROM crawl_runs
           WHERE crawl_id IN (SELECT crawl_id FROM brewery_records)),
m AS (SELECT unnest(generate_series(date_trunc('month', min(t0))::TIMESTAMP, date_trunc('month', max(t0))::TIMESTAMP,
                                    INTERVAL 1 MONTH)) AS month FROM c),
l AS (SELECT month, crawl_id FROM m JOIN c ON c.t0 < m.month + INTERVAL 1 MONTH
      QUALIFY row_number() OVER (PARTITION BY month, endpoint ORDER BY t0 DESC, crawl_id DESC) = 1),
v AS (SELECT crawl_id, brewery_type, nullif(country, '') AS country FROM brewery_records
      QUALIFY row_number() OVER (PARTITION BY crawl_id, id ORDER BY page, pos, landed_at, name NULLS FIRST,
                                 brewery_type NULLS FIRST, country NULLS FIRST) = 1)
SELECT CAST(month AS DATE) AS month, brewery_type, country, count(*) AS brewery_count
FROM l JOIN v USING (crawl_id) GROUP BY ALL
"""
