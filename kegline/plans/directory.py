"""The published brewery directory: cleaned, up to date, located and without repeats.

Each job writes its result as a table under ``root`` (a new folder by default), replacing
what an earlier run left there, and returns it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kegline.functions import geo, text
from kegline.operators import responses as R
from kegline.operators.crawls import crawl_sequence, current_breweries, versions
from kegline.plans.geo_reports import duplicate_clusters
from kegline.plans.layers import BRONZE_FIELDS, bronze_lines
from kegline.plans.response_reports import BRONZE_SQL
from kegline.plans.snapshot_reports import CURRENT_SQL
from kegline.runtime import count_if_small, cut_lineage, maybe_broadcast, restrict_to, run_dir
from kegline.sources import tables
from kegline.sources.files import read_table, write_table

# Unicode white space, which plain \s leaves out.
SPACE = r"(?U)\s+"


def _replaced(df: DataFrame, path: str, partition_by: str) -> DataFrame:
    """Replace the table at ``path`` and read it back with the columns of ``df``."""
    write_table(df.hint("rebalance", partition_by), path, partition_by=partition_by)
    return read_table(df.sparkSession, path, df.schema).select(*df.columns)


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_breweries(tables.records(spark, data_dir), tables.crawl_runs(spark, data_dir))


# ---------------------------------------------------------------- cleaning

def tidy(column: str) -> Column:
    """Text without outer white space and with single blanks inside; null if nothing is left."""
    plain = F.trim(F.regexp_replace(column, SPACE, " "))
    return F.when(plain != "", plain)


def canonical_countries(spellings: DataFrame, aliases: DataFrame) -> DataFrame:
    """(spelling, country) for each row of ``spellings``: by alias, else by the country's own name, else null."""
    small = count_if_small(aliases) is not None
    by_alias = aliases.select(F.col("alias").alias("_key"), F.col("country").alias("_by_alias"))
    by_name = aliases.select(text.casefold(F.col("country")).alias("_key"), "country").groupBy("_key").agg(F.min("country").alias("_by_name"))
    keyed = spellings.select("spelling", text.casefold(tidy("spelling")).alias("_key"))
    return keyed.join(maybe_broadcast(by_alias, small), "_key", "left").join(maybe_broadcast(by_name, small), "_key", "left").select(
        "spelling", F.coalesce("_by_alias", "_by_name").alias("country"))


def clean_silver(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Current breweries with canonical type and country, tidy text, plain phones and usable coordinates.

    Unmatched values become null, and no brewery is dropped. The table is ``root``/silver,
    partitioned by country. ``root``/unmatched counts the type and country spellings that
    have no match.
    """
    root = root or run_dir(spark, "clean")
    cur = cut_lineage(_current(spark, data_dir).select(
        "id", "name", "brewery_type", "city", "state_province", "phone", "latitude", "longitude", "country"))
    names = cut_lineage(canonical_countries(
        cur.select(F.col("country").alias("spelling")).where("spelling IS NOT NULL").distinct(), tables.country_aliases(spark, data_dir)))
    kinds = tables.brewery_kinds(spark, data_dir).select(F.col("kind").alias("_kind"))
    matched = cur.withColumn("_type", F.lower(tidy("brewery_type"))).withColumnRenamed("country", "spelling").join(
        maybe_broadcast(names, count_if_small(names) is not None), "spelling", "left").join(
        maybe_broadcast(kinds, count_if_small(kinds) is not None), F.col("_type") == F.col("_kind"), "left")

    spellings = F.explode(F.array(
        F.struct(F.lit("brewery_type").alias("field"), F.col("brewery_type").alias("spelling"), F.col("_kind").isNull().alias("_open")),
        F.struct(F.lit("country").alias("field"), F.col("spelling"), F.col("country").isNull().alias("_open"))))
    unmatched = matched.select(spellings.alias("s")).select("s.*").where("_open AND spelling IS NOT NULL")
    write_table(unmatched.groupBy("field", "spelling").agg(F.count("*").alias("n_breweries")), f"{root}/unmatched")

    digits = F.regexp_replace("phone", "[^0-9]", "")
    place = lambda c: F.when(geo.usable(), F.col(c)).alias(c)
    return _replaced(matched.select(
        F.col("id").alias("brewery_id"), tidy("name").alias("brewery_name"), F.col("_kind").alias("brewery_type"), tidy("city").alias("city"),
        tidy("state_province").alias("state_province"), F.when(F.length(digits).between(7, 15), digits).alias("phone"),
        place("latitude"), place("longitude"), "country",
    ), f"{root}/silver", "country")


CLEAN_SILVER_SQL = CURRENT_SQL + r"""
, t AS (SELECT *, nullif(trim(regexp_replace(brewery_type, '\s+', ' ', 'g')), '') AS t,
               lower(nullif(trim(regexp_replace(country, '\s+', ' ', 'g')), '')) AS c,
               regexp_replace(phone, '[^0-9]', '', 'g') AS digits,
               coalesce(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0), false) AS placed
        FROM cur),
names AS (SELECT lower(country) AS c, min(country) AS by_name FROM country_aliases GROUP BY 1)
SELECT id AS brewery_id, nullif(trim(regexp_replace(name, '\s+', ' ', 'g')), '') AS brewery_name, kind AS brewery_type,
       nullif(trim(regexp_replace(city, '\s+', ' ', 'g')), '') AS city,
       nullif(trim(regexp_replace(state_province, '\s+', ' ', 'g')), '') AS state_province,
       CASE WHEN length(digits) BETWEEN 7 AND 15 THEN digits END AS phone,
       CASE WHEN placed THEN latitude END AS latitude, CASE WHEN placed THEN longitude END AS longitude,
       coalesce(a.country, by_name) AS country
FROM t LEFT JOIN brewery_kinds ON kind = lower(t) LEFT JOIN country_aliases a ON a.alias = t.c LEFT JOIN names ON names.c = t.c
"""


# ---------------------------------------------------------------- newest complete crawls

DIRECTORY_COLUMNS = [
    "endpoint", "id", "name", "brewery_type", "address_1", "city", "state_province", "postal_code", "country",
    "longitude", "latitude", "phone", "website_url", "crawl_id",
]


def current_directory(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The breweries of each endpoint's newest complete crawl, landed earlier or only logged.

    A landed crawl is complete. A logged one must have all its pages up to the first empty
    one, together with the crawls that resumed it. Written to ``root``, partitioned by endpoint.
    """
    records, runs = tables.records(spark, data_dir), tables.crawl_runs(spark, data_dir)
    landed = crawl_sequence(records, runs)
    lines, verdicts = bronze_lines(spark, tables.responses(spark, data_dir), runs, R.crawl_chains(runs))
    whole = verdicts.where("is_complete AND n_records > 0").select(F.col("chain_id").alias("crawl_id"))
    starts = runs.select("crawl_id", "endpoint", "started_at")
    candidates = whole.join(maybe_broadcast(starts, landed.small), "crawl_id").unionByName(
        landed.df.where("is_latest").select("crawl_id", "endpoint", "started_at"))
    chosen = cut_lineage(candidates.groupBy("endpoint").agg(F.max_by("crawl_id", F.struct("started_at", "crawl_id")).alias("crawl_id")))
    small = count_if_small(chosen) is not None

    logged = restrict_to(lines, "crawl_id", chosen.select("crawl_id"), small).select(
        "crawl_id", "page", "pos", *[F.try_variant_get("record", f"$.{n}", t).alias(n) for n, t in BRONZE_FIELDS])
    rows = restrict_to(records, "crawl_id", chosen.select("crawl_id"), small).unionByName(logged, allowMissingColumns=True)
    listed = versions(rows.where(F.col("id").isNotNull())).join(maybe_broadcast(chosen, small), "crawl_id")
    return _replaced(listed.select(*DIRECTORY_COLUMNS), root or run_dir(spark, "directory"), "endpoint")


CURRENT_DIRECTORY_SQL = BRONZE_SQL + """
, every AS (
  SELECT crawl_id, page, pos, id, name, brewery_type, address_1, address_2, address_3, city, state_province, postal_code, country,
         longitude, latitude, phone, website_url, NULL::TIMESTAMPTZ AS landed_at FROM bronze
  UNION ALL
  SELECT crawl_id, page, pos, id, name, brewery_type, address_1, address_2, address_3, city, state_province, postal_code, country,
         longitude, latitude, phone, website_url, landed_at FROM brewery_records),
chosen AS (SELECT endpoint, arg_max(crawl_id, (started_at, crawl_id)) AS crawl_id FROM crawl_runs
           WHERE crawl_id IN (SELECT crawl_id FROM every) GROUP BY endpoint)
SELECT endpoint, id, name, brewery_type, address_1, city, state_province, postal_code, country, longitude, latitude, phone, website_url, crawl_id
FROM every JOIN chosen USING (crawl_id) WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY endpoint, id ORDER BY page, pos, landed_at NULLS FIRST) = 1
"""


# ---------------------------------------------------------------- estimated places

# Parts of a degree that one bucket of the first count spans.
BUCKETS_PER_DEGREE = 1000


def grouped_medians(values: DataFrame) -> DataFrame:
    """(key, axis, median) of the rows (key, axis, value), exact for groups of any size.

    Values are counted in buckets first, which tells the buckets with the middle values. Only
    these are ranked, so no task sees a whole group.
    """
    group = ["key", "axis"]
    values = values.withColumn("_bucket", F.floor(F.col("value") * BUCKETS_PER_DEGREE))
    counts = values.groupBy(*group, "_bucket").agg(F.count("*").alias("_n"))
    upto = Window.partitionBy(*group).orderBy("_bucket")
    all_n = F.sum("_n").over(Window.partitionBy(*group))
    ranked = counts.select(*group, "_bucket", (F.sum("_n").over(upto) - F.col("_n")).alias("_before"), "_n",
                           F.floor((all_n + 1) / 2).alias("_low"), F.floor((all_n + 2) / 2).alias("_high"))
    holds = lambda rank, before, n: (F.col(rank) > before) & (F.col(rank) <= before + n)
    middle = ranked.where(holds("_low", F.col("_before"), F.col("_n")) | holds("_high", F.col("_before"), F.col("_n"))).drop("_n")
    inside = values.join(middle, [*group, "_bucket"]).groupBy(*group, "_bucket", "_before", "_low", "_high", "value").agg(F.count("*").alias("_n"))
    before = F.col("_before") + F.sum("_n").over(Window.partitionBy(*group, "_bucket").orderBy("value")) - F.col("_n")
    picked = inside.withColumn("_at", before)
    times = holds("_low", F.col("_at"), F.col("_n")).cast("int") + holds("_high", F.col("_at"), F.col("_n")).cast("int")
    return picked.groupBy(*group).agg((F.sum(F.col("value") * times) / 2).alias("median"))


# Coarser and coarser areas, and the columns that name them.
LEVELS = {"city": ["country", "state_province", "city"], "region": ["country", "state_province"], "country": ["country"]}


def _area(level: str) -> Column:
    """Names the area a row lies in; null if any part is blank. Case and outer white space don't count."""
    parts = [F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", "")) for c in LEVELS[level]]
    named = F.lit(True)
    for part in parts:
        named = named & (part != "")
    return F.when(named, F.to_json(F.array(F.lit(level), *parts)))


def locate_breweries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates of every current brewery: its own, or the median of its city, region or country."""
    fields = ["latitude", "longitude", "country", "state_province", "city"]
    cur = cut_lineage(_current(spark, data_dir).select("id", *fields))
    own = cur.where(geo.usable())
    areas = F.explode(F.array(*[_area(level) for level in LEVELS])).alias("key")
    stacked = own.select(areas, "latitude", "longitude").where("key IS NOT NULL").select(
        "key", F.explode(F.create_map(F.lit("latitude"), F.col("latitude"), F.lit("longitude"), F.col("longitude"))).alias("axis", "value"))
    medians = cut_lineage(grouped_medians(stacked).groupBy("key").agg(
        *[F.max(F.when(F.col("axis") == a, F.col("median"))).alias(a) for a in ("latitude", "longitude")]))
    small = count_if_small(medians) is not None
    found = cur.where(~geo.usable()).select("id", *[_area(level).alias(f"_{level}") for level in LEVELS])
    for level in LEVELS:
        place = medians.select(F.col("key").alias(f"_{level}"), F.struct("latitude", "longitude", F.lit(level).alias("level")).alias(f"_at_{level}"))
        found = found.join(maybe_broadcast(place, small), f"_{level}", "left")
    best = F.coalesce(*[F.col(f"_at_{level}") for level in LEVELS]).alias("_p")
    estimated = found.select("id", best).select("id", "_p.latitude", "_p.longitude", F.coalesce("_p.level", F.lit("none")).alias("level"))
    return own.select("id", "latitude", "longitude", F.lit("own").alias("level")).unionByName(estimated)


LOCATE_BREWERIES_SQL = CURRENT_SQL + r"""
, p AS (SELECT id, latitude, longitude,
               coalesce(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0), false) AS own,
               nullif(lower(trim(country, E' \t\n\r')), '') AS c, nullif(lower(trim(state_province, E' \t\n\r')), '') AS s,
               nullif(lower(trim(city, E' \t\n\r')), '') AS t
        FROM cur),
m3 AS (SELECT c, s, t, median(latitude) AS la, median(longitude) AS lo FROM p WHERE own GROUP BY ALL),
m2 AS (SELECT c, s, median(latitude) AS la, median(longitude) AS lo FROM p WHERE own GROUP BY ALL),
m1 AS (SELECT c, median(latitude) AS la, median(longitude) AS lo FROM p WHERE own GROUP BY ALL)
SELECT id, CASE WHEN own THEN latitude ELSE coalesce(m3.la, m2.la, m1.la) END AS latitude,
       CASE WHEN own THEN longitude ELSE coalesce(m3.lo, m2.lo, m1.lo) END AS longitude,
       CASE WHEN own THEN 'own' WHEN m3.la IS NOT NULL THEN 'city' WHEN m2.la IS NOT NULL THEN 'region'
            WHEN m1.la IS NOT NULL THEN 'country' ELSE 'none' END AS level
FROM p LEFT JOIN m3 ON m3.c = p.c AND m3.s = p.s AND m3.t = p.t LEFT JOIN m2 ON m2.c = p.c AND m2.s = p.s LEFT JOIN m1 ON m1.c = p.c
"""


# ---------------------------------------------------------------- one listing per place

def merged_directory(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """One row per real place, from the current breweries that duplicate each other.

    A place takes the smallest of its ids, and every column from the smallest id that has a
    value there. Coordinates are taken together. ``root``/places holds the result and
    ``root``/ids the place of every current id.
    """
    root = root or run_dir(spark, "merged")
    fields = ["name", "brewery_type", "address_1", "city", "state_province", "postal_code", "country", "phone", "website_url"]
    clusters = duplicate_clusters(spark, data_dir).select("id", F.col("cluster_id").alias("_cluster"))
    rows = cut_lineage(_current(spark, data_dir).select("id", *fields, "latitude", "longitude").join(clusters, "id", "left"))

    def listed(merged_ids: Column, brewery_id: Column, first: Callable[[Column, Column], Column]) -> list[Column]:
        values = {f: first(F.col(f), ~text.is_blank(F.col(f))).alias("brewery_name" if f == "name" else f) for f in fields}
        point = first(F.struct("latitude", "longitude"), geo.usable()).alias("_point")
        return [brewery_id.alias("brewery_id"), merged_ids.alias("merged_ids"), point, *values.values()]

    # A brewery without duplicates is a place as it stands. Only the others are brought together.
    alone = rows.where("_cluster IS NULL").select(*listed(F.array("id"), F.col("id"), lambda value, present: F.when(present, value)))
    merged = rows.where("_cluster IS NOT NULL").groupBy("_cluster").agg(*listed(
        F.sort_array(F.collect_list("id")), F.min("id"), lambda value, present: F.min_by(value, F.when(present, F.col("id"))))).drop("_cluster")
    places = alone.unionByName(merged).select(
        "brewery_id", "merged_ids", "brewery_name", *fields[1:7], "_point.longitude", "_point.latitude", "phone", "website_url")
    places.write.mode("overwrite").parquet(f"{root}/places")
    ids = spark.read.parquet(f"{root}/places").select(F.explode("merged_ids").alias("id"), "brewery_id")
    ids.write.mode("overwrite").parquet(f"{root}/ids")
    return spark.read.parquet(f"{root}/places")
