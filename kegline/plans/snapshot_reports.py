"""Reports over the current snapshot of the directory.

"Current breweries" are the versions of each endpoint's latest crawl (see
``kegline.operators.crawls``). Every job takes the folder holding the landed
tables and returns a lazy DataFrame. The ``*_SQL`` constants state the same
result in DuckDB SQL over tables registered under their own names; tests
compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kegline.functions import geo, text
from kegline.operators.crawls import current_breweries
from kegline.operators.topk import top_k_per_group
from kegline.runtime import join_null_safe
from kegline.sources import tables

# Brewery type codes of the directory, in the order of the pivot's columns.
BREWERY_KINDS = [
    "micro", "brewpub", "planning", "regional", "contract", "proprietor",
    "large", "nano", "bar", "closed", "taproom", "location",
]

# DuckDB: the current snapshot, as a CTE named ``cur``.
CURRENT_SQL = """
WITH crawls AS (
  SELECT r.crawl_id,
         row_number() OVER (PARTITION BY c.endpoint ORDER BY c.started_at DESC, r.crawl_id DESC) AS rn
  FROM (SELECT DISTINCT crawl_id FROM brewery_records) r JOIN crawl_runs c USING (crawl_id)
), cur AS (
  SELECT * EXCLUDE (rk) FROM (
    SELECT b.*, row_number() OVER (PARTITION BY b.id ORDER BY b.page, b.pos, b.landed_at, b.crawl_id) AS rk
    FROM brewery_records b WHERE b.crawl_id IN (SELECT crawl_id FROM crawls WHERE rn = 1)
  ) WHERE rk = 1
)
"""


def _current(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Current breweries carrying only ``columns`` (the scan reads just those)."""
    return current_breweries(tables.records(spark, data_dir), tables.crawl_runs(spark, data_dir), list(columns))


def counts_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current breweries per raw (country, state_province)."""
    cur = _current(spark, data_dir, "country", "state_province")
    return cur.groupBy("country", "state_province").agg(F.count("*").alias("n_breweries"))


COUNTS_BY_STATE_SQL = CURRENT_SQL + """
SELECT country, state_province, count(*) AS n_breweries FROM cur GROUP BY ALL
"""


def top_cities_per_country(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` cities with most current breweries per country (ties by city bytes)."""
    cur = _current(spark, data_dir, "country", "city").where(F.col("city").isNotNull())
    counts = cur.groupBy("country", "city").agg(F.count("*").alias("n_breweries"))
    ranked = top_k_per_group(
        counts, ["country"], [F.desc("n_breweries"), F.asc("city")], k, salt_on=["city"]
    )
    return ranked.select("country", F.col("rank").cast("int"), "city", "n_breweries")


TOP_CITIES_PER_COUNTRY_SQL = CURRENT_SQL + """
SELECT country, rank, city, n_breweries FROM (
  SELECT country, city, count(*) AS n_breweries,
         CAST(row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, encode(city)) AS INTEGER) AS rank
  FROM cur WHERE city IS NOT NULL GROUP BY country, city
) WHERE rank <= 5
"""


def type_share_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each raw brewery type among a country's current breweries."""
    cur = _current(spark, data_dir, "country", "brewery_type")
    by_type = cur.groupBy("country", "brewery_type").agg(F.count("*").alias("n"))
    totals = by_type.groupBy("country").agg(F.sum("n").alias("total"))
    return join_null_safe(by_type, totals, ["country"]).select(
        "country", "brewery_type", "n", (F.col("n") / F.col("total")).alias("share")
    )


TYPE_SHARE_BY_COUNTRY_SQL = CURRENT_SQL + """
SELECT country, brewery_type, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY country) AS share
FROM cur GROUP BY country, brewery_type
"""


def country_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense rank of countries by current brewery count.

    The window runs over the per-country counts - one row per distinct country
    value - not over breweries.
    """
    cur = _current(spark, data_dir, "country")
    counts = cur.groupBy("country").agg(F.count("*").alias("n_breweries"))
    w = Window.orderBy(F.desc("n_breweries"))
    return counts.select("country", "n_breweries", F.dense_rank().over(w).cast("int").alias("rank"))


COUNTRY_RANK_SQL = CURRENT_SQL + """
SELECT country, count(*) AS n_breweries,
       CAST(dense_rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS rank
FROM cur GROUP BY country
"""


def state_type_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (country, state) a column of current counts for every brewery type."""
    cur = _current(spark, data_dir, "country", "state_province", "brewery_type")
    aggs = [F.count(F.when(F.col("brewery_type") == k, 1)).alias(f"n_{k}") for k in BREWERY_KINDS]
    other = F.count(F.when(~F.col("brewery_type").isin(BREWERY_KINDS) | F.col("brewery_type").isNull(), 1))
    return cur.groupBy("country", "state_province").agg(*aggs, other.alias("n_other"))


STATE_TYPE_PIVOT_SQL = CURRENT_SQL + "SELECT country, state_province, " + ", ".join(
    f"count(*) FILTER (WHERE brewery_type = '{k}') AS n_{k}" for k in BREWERY_KINDS
) + """, count(*) FILTER (WHERE brewery_type IS NULL OR brewery_type NOT IN (""" + ", ".join(
    f"'{k}'" for k in BREWERY_KINDS
) + """)) AS n_other
FROM cur GROUP BY country, state_province
"""


def country_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean coordinates of current breweries with usable coordinates per country."""
    cur = _current(spark, data_dir, "country", "latitude", "longitude").where(geo.usable())
    return cur.groupBy("country").agg(
        F.count("*").alias("n"),
        F.avg("latitude").alias("mean_latitude"),
        F.avg("longitude").alias("mean_longitude"),
    )


USABLE_SQL = """latitude IS NOT NULL AND longitude IS NOT NULL AND latitude BETWEEN -90 AND 90
  AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)"""

COUNTRY_CENTROIDS_SQL = CURRENT_SQL + f"""
SELECT country, count(*) AS n, avg(latitude) AS mean_latitude, avg(longitude) AS mean_longitude
FROM cur WHERE {USABLE_SQL} GROUP BY country
"""


def geo_grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current breweries per one-degree cell (floor of latitude and longitude)."""
    cur = _current(spark, data_dir, "latitude", "longitude").where(geo.usable())
    return cur.groupBy(
        F.floor("latitude").cast("int").alias("lat_cell"),
        F.floor("longitude").cast("int").alias("lon_cell"),
    ).agg(F.count("*").alias("n_breweries"))


GEO_GRID_DENSITY_SQL = CURRENT_SQL + f"""
SELECT CAST(floor(latitude) AS INTEGER) AS lat_cell, CAST(floor(longitude) AS INTEGER) AS lon_cell,
       count(*) AS n_breweries
FROM cur WHERE {USABLE_SQL} GROUP BY ALL
"""


def chain_domains(spark: SparkSession, data_dir: str, min_breweries: int = 3) -> DataFrame:
    """Website hosts shared by at least ``min_breweries`` current breweries."""
    cur = _current(spark, data_dir, "website_url").select("id", text.url_host(F.col("website_url")).alias("host"))
    by_host = cur.where(F.col("host").isNotNull()).groupBy("host").agg(
        F.count("*").alias("n_breweries"), F.sort_array(F.collect_list("id")).alias("brewery_ids")
    )
    return by_host.where(F.col("n_breweries") >= min_breweries)


CHAIN_DOMAINS_SQL = CURRENT_SQL + """
, h AS (
  SELECT id, regexp_replace(lower(regexp_extract(website_url, '://([^/?#:]*)', 1)), '^www\\.', '') AS host FROM cur
)
SELECT host, count(*) AS n_breweries, list_sort(list(id)) AS brewery_ids
FROM h WHERE host IS NOT NULL AND host <> '' GROUP BY host HAVING count(*) >= 3
"""


def name_token_frequency(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most common case-folded name tokens among current breweries."""
    cur = _current(spark, data_dir, "name").select("id", text.tokens(F.col("name")).alias("toks"))
    pairs = cur.select("id", F.explode(F.array_distinct("toks")).alias("token"))
    counts = pairs.groupBy("token").agg(F.count("*").alias("n_breweries"))
    ranked = top_k_per_group(
        counts.withColumn("_all", F.lit(1)), ["_all"], [F.desc("n_breweries"), F.asc("token")], k,
        salt_on=["token"],
    )
    return ranked.select(F.col("rank").cast("int"), "token", "n_breweries")


def stratified_sample_by_country(
    spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """Uniform sample of ``max(1, round(n * fraction))`` current breweries per country.

    Each brewery gets a seeded pseudo-random key; a stratum keeps the ids with
    the smallest keys. Sampling without replacement by smallest random keys
    makes every subset of the stratum's size equally likely.
    """
    cur = _current(spark, data_dir, "country", "name", "brewery_type").select("country", "id", "name", "brewery_type")
    keyed = cur.withColumn("_key", F.xxhash64(F.lit(seed), F.col("id")))
    sizes = keyed.groupBy("country").agg(F.count("*").alias("_n")).withColumn(
        "_m", F.greatest(F.lit(1), F.round(F.col("_n") * F.lit(fraction), 0).cast("long"))
    )
    return _smallest_per_stratum(keyed, sizes).select("country", "id", "name", "brewery_type")


def _smallest_per_stratum(keyed: DataFrame, sizes: DataFrame) -> DataFrame:
    """Rows whose (``_key``, id) is among the ``_m`` smallest of their country.

    Distributed selection instead of one sort per stratum: a histogram over the
    top 16 key bits (an aggregate) finds, per stratum, the bucket holding the
    ``_m``-th key; rows below it are taken outright and only that one bucket is
    ranked. The hot stratum is thus never sorted as a whole.
    """
    b = keyed.withColumn("_bucket", F.shiftright(F.col("_key"), 48))
    hist = b.groupBy("country", "_bucket").agg(F.count("*").alias("_c"))
    w = Window.partitionBy("country").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    hist = hist.withColumn("_cum", F.sum("_c").over(w))
    hist = join_null_safe(hist, sizes, ["country"])
    cut = (
        hist.where((F.col("_cum") >= F.col("_m")) & (F.col("_cum") - F.col("_c") < F.col("_m")))
        .select("country", F.col("_bucket").alias("_cut"), (F.col("_m") - (F.col("_cum") - F.col("_c"))).alias("_need"))
    )
    j = join_null_safe(b, cut, ["country"])
    below = j.where(F.col("_bucket") < F.col("_cut"))
    edge = j.where(F.col("_bucket") == F.col("_cut"))
    we = Window.partitionBy("country").orderBy("_key", "id")
    edge = edge.withColumn("_r", F.row_number().over(we)).where(F.col("_r") <= F.col("_need")).drop("_r")
    return below.unionByName(edge)
