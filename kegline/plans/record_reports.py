"""Profiles and counts over every landed record (all crawls, repeats kept).

All of these are one scan of ``brewery_records`` followed by hash aggregates
with map-side partial aggregation; the lookups (brewery kinds, country
aliases) are broadcast after their size is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, TimestampType

from kegline.functions import geo, text
from kegline.operators.crawls import versions
from kegline.runtime import count_if_small, join_null_safe, maybe_broadcast
from kegline.sources import tables


def type_country_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per (type, country), per country, and in total, tagged by level.

    The subtotals are summed from the (type, country) counts rather than by
    expanding every input row three times.
    """
    rec = tables.records(spark, data_dir)
    base = rec.groupBy("brewery_type", "country").agg(F.count("*").alias("n"))
    by_country = base.groupBy("country").agg(F.sum("n").alias("n"))
    total = base.agg(F.sum("n").alias("n"))
    return (
        base.select(F.lit("type_country").alias("level"), "brewery_type", "country", "n")
        .unionByName(by_country.select(F.lit("country").alias("level"), F.lit(None).cast("string").alias("brewery_type"), "country", "n"))
        .unionByName(total.select(F.lit("total").alias("level"), F.lit(None).cast("string").alias("brewery_type"), F.lit(None).cast("string").alias("country"), F.coalesce("n", F.lit(0)).cast("long").alias("n")))
    )


TYPE_COUNTRY_ROLLUP_SQL = """
SELECT CASE grouping(brewery_type, country) WHEN 0 THEN 'type_country' WHEN 2 THEN 'country' ELSE 'total' END AS level,
       brewery_type, country, count(*) AS n
FROM brewery_records GROUP BY GROUPING SETS ((brewery_type, country), (country), ())
"""


def distinct_breweries_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct ids and rows per raw country value.

    Aggregating on (country, id) first spreads a hot country over many tasks;
    the second aggregate only sees one row per (country, id).
    """
    rec = tables.records(spark, data_dir)
    per_id = rec.groupBy("country", "id").agg(F.count("*").alias("c"))
    return per_id.groupBy("country").agg(
        F.count("id").alias("n_ids"), F.sum("c").alias("n_rows")
    )


DISTINCT_BREWERIES_PER_COUNTRY_SQL = """
SELECT country, count(DISTINCT id) AS n_ids, count(*) AS n_rows FROM brewery_records GROUP BY country
"""

# Relative standard deviation of the HyperLogLog++ sketch per country.
APPROX_RSD = 0.01
# Estimates below this are replaced by exact counts (small groups are cheap).
EXACT_BELOW = 1000


def approx_distinct_breweries_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct ids per raw country value in bounded memory.

    A HyperLogLog++ sketch per country (a few kB each, merged map-side). Small
    countries, where a relative error is visible, get an exact count from
    their own rows only.
    """
    rec = tables.records(spark, data_dir).select("country", "id")
    est = rec.groupBy("country").agg(F.approx_count_distinct("id", APPROX_RSD).alias("est"))
    small = est.where(F.col("est") < EXACT_BELOW).select("country")
    small_rows = join_null_safe(rec, small, ["country"], "left_semi")
    exact = small_rows.groupBy("country").agg(F.countDistinct("id").alias("exact"))
    out = join_null_safe(est, exact, ["country"], "left").select(
        "country", F.coalesce(F.col("exact"), F.col("est")).cast("long").alias("approx_ids")
    )
    return out


def normalize_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical country for every raw spelling, with its row count."""
    rec = tables.records(spark, data_dir)
    raw = rec.groupBy(F.col("country").alias("raw_country")).agg(F.count("*").alias("n_rows"))
    key = text.casefold(F.trim(F.regexp_replace("raw_country", r"\s+", " ")))
    keyed = raw.withColumn("_key", F.when(~text.is_blank(F.col("raw_country")), key))
    aliases = tables.country_aliases(spark, data_dir)
    small = count_if_small(aliases) is not None
    by_alias = aliases.select(F.col("alias").alias("_key"), F.col("country").alias("_alias_country"))
    canon = aliases.select("country").distinct().select(
        text.casefold(F.col("country")).alias("_key"), F.col("country").alias("_canon_country")
    )
    canon = canon.groupBy("_key").agg(F.min("_canon_country").alias("_canon_country"))
    out = keyed.join(maybe_broadcast(by_alias, small), "_key", "left").join(maybe_broadcast(canon, small), "_key", "left")
    return out.select(
        "raw_country", F.coalesce("_alias_country", "_canon_country").alias("country"), "n_rows"
    )


NORMALIZE_COUNTRY_SQL = """
WITH raw AS (
  SELECT country AS raw_country, count(*) AS n_rows,
         CASE WHEN trim(regexp_replace(country, '\\s+', ' ', 'g')) = '' THEN NULL
              ELSE lower(trim(regexp_replace(country, '\\s+', ' ', 'g'))) END AS k
  FROM brewery_records GROUP BY country
), canon AS (SELECT lower(country) AS k, min(country) AS c FROM country_aliases GROUP BY 1)
SELECT raw_country, coalesce(a.country, canon.c) AS country, n_rows
FROM raw LEFT JOIN country_aliases a ON a.alias = raw.k LEFT JOIN canon ON canon.k = raw.k
"""


def normalize_brewery_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known type code for every raw brewery_type spelling, with its row count."""
    rec = tables.records(spark, data_dir)
    raw = rec.groupBy(F.col("brewery_type").alias("raw_type")).agg(F.count("*").alias("n_rows"))
    kinds = tables.brewery_kinds(spark, data_dir).select(F.col("kind").alias("_k"))
    small = count_if_small(kinds) is not None
    keyed = raw.withColumn("_k", F.lower(F.regexp_replace("raw_type", r"^\s+|\s+$", "")))
    out = keyed.join(maybe_broadcast(kinds.withColumn("kind", F.col("_k")), small), "_k", "left")
    return out.select("raw_type", "kind", "n_rows")


NORMALIZE_BREWERY_TYPE_SQL = """
SELECT brewery_type AS raw_type, k.kind, count(*) AS n_rows
FROM brewery_records LEFT JOIN brewery_kinds k ON k.kind = lower(trim(brewery_type, ' \t\n\r'))
GROUP BY brewery_type, k.kind
"""


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, blanks and distinct non-null values of every column.

    One pass computes null and blank counts for all columns together. Distinct
    counts are exact: every (column, value) pair is aggregated once, so a
    column with many distinct values is spread over all tasks.
    """
    rec = tables.records(spark, data_dir)
    fields = rec.schema.fields
    counts = rec.agg(
        F.count("*").alias("n_rows"),
        *[F.count(F.when(F.col(f.name).isNull(), 1)).alias(f"null__{f.name}") for f in fields],
        *[
            F.count(F.when(F.col(f.name).isNotNull() & text.is_blank(F.col(f.name)), 1)).alias(f"blank__{f.name}")
            for f in fields if isinstance(f.dataType, StringType)
        ],
    )
    stack_args = []
    for f in fields:
        blank = f"blank__{f.name}" if isinstance(f.dataType, StringType) else "0L"
        stack_args.append(f"'{f.name}', null__{f.name}, {blank}")
    per_col = counts.selectExpr(
        "n_rows", f"stack({len(fields)}, {', '.join(stack_args)}) AS (column_name, n_null, n_blank)"
    )
    values = rec.select(
        F.explode(
            F.array(*[
                F.struct(F.lit(f.name).alias("c"), _distinct_key(F.col(f.name), f.dataType).alias("v")) for f in fields
            ])
        ).alias("cv")
    ).where(F.col("cv.v").isNotNull())
    distinct = values.select("cv.c", "cv.v").distinct().groupBy(F.col("c").alias("column_name")).agg(
        F.count("*").alias("n_distinct")
    )
    return per_col.join(distinct, "column_name", "left").select(
        "column_name", "n_rows", F.col("n_null").cast("long"), F.col("n_blank").cast("long"),
        F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct"),
    )


def _distinct_key(col, dtype):
    """Text key of a value for distinct counting.

    -0.0 and 0.0 are one value; the two instants of a repeated hour are two.
    """
    if isinstance(dtype, TimestampType):
        col = F.unix_micros(col)
    if isinstance(dtype, (DoubleType, FloatType)):
        col = F.when(col == 0, F.lit(0.0)).otherwise(col)
    return col.cast("string")


NULL_PROFILE_COLUMNS = [
    ("id", True), ("name", True), ("brewery_type", True), ("address_1", True), ("address_2", True),
    ("address_3", True), ("city", True), ("state_province", True), ("postal_code", True), ("country", True),
    ("longitude", False), ("latitude", False), ("phone", True), ("website_url", True), ("state", True),
    ("street", True), ("crawl_id", False), ("page", False), ("pos", False), ("landed_at", False),
]

NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) - count({c}) AS n_null, "
    + (f"count(*) FILTER (WHERE {c} IS NOT NULL AND trim({c}, ' \t\n\r') = '')" if is_text else "0")
    + f" AS n_blank, count(DISTINCT {c}) AS n_distinct FROM brewery_records"
    for c, is_text in NULL_PROFILE_COLUMNS
)


def phone_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digits of each distinct (id, phone) and whether their length is plausible."""
    rec = tables.records(spark, data_dir).where(F.col("phone").isNotNull())
    pairs = rec.select("id", "phone").distinct()
    digits = F.regexp_replace("phone", "[^0-9]", "")
    return pairs.select(
        "id", "phone", digits.alias("digits"), F.length(digits).cast("int").alias("n_digits")
    ).withColumn("plausible", F.col("n_digits").between(7, 15))


PHONE_DIGITS_SQL = """
SELECT id, phone, regexp_replace(phone, '[^0-9]', '', 'g') AS digits,
       CAST(length(regexp_replace(phone, '[^0-9]', '', 'g')) AS INTEGER) AS n_digits,
       length(regexp_replace(phone, '[^0-9]', '', 'g')) BETWEEN 7 AND 15 AS plausible
FROM (SELECT DISTINCT id, phone FROM brewery_records WHERE phone IS NOT NULL)
"""


def coordinate_quality_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, zero, out-of-range and usable coordinates per raw country."""
    rec = tables.records(spark, data_dir)
    la, lo = F.col("latitude"), F.col("longitude")
    missing = la.isNull() | lo.isNull()
    zero = (la == 0.0) & (lo == 0.0)
    out_of_range = la.isNotNull() & lo.isNotNull() & (~la.between(-90.0, 90.0) | ~lo.between(-180.0, 180.0))
    return rec.groupBy("country").agg(
        F.count("*").alias("n_rows"),
        F.count(F.when(missing, 1)).alias("n_missing"),
        F.count(F.when(zero, 1)).alias("n_zero"),
        F.count(F.when(out_of_range, 1)).alias("n_out_of_range"),
        F.count(F.when(geo.usable(), 1)).alias("n_usable"),
    )


COORDINATE_QUALITY_BY_COUNTRY_SQL = """
SELECT country, count(*) AS n_rows,
  count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL) AS n_missing,
  count(*) FILTER (WHERE latitude = 0 AND longitude = 0) AS n_zero,
  count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL
                   AND (latitude NOT BETWEEN -90 AND 90 OR longitude NOT BETWEEN -180 AND 180)) AS n_out_of_range,
  count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND latitude BETWEEN -90 AND 90
                   AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)) AS n_usable
FROM brewery_records GROUP BY country
"""


def deprecated_field_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crawl, rows whose deprecated copies (state, street) disagree."""
    rec = tables.records(spark, data_dir)
    return rec.groupBy("crawl_id").agg(
        F.count("*").alias("n_rows"),
        F.count(F.when(~F.col("state").eqNullSafe(F.col("state_province")), 1)).alias("n_state_mismatch"),
        F.count(F.when(~F.col("street").eqNullSafe(F.col("address_1")), 1)).alias("n_street_mismatch"),
    )


DEPRECATED_FIELD_MISMATCH_SQL = """
SELECT crawl_id, count(*) AS n_rows,
  count(*) FILTER (WHERE state IS DISTINCT FROM state_province) AS n_state_mismatch,
  count(*) FILTER (WHERE street IS DISTINCT FROM address_1) AS n_street_mismatch
FROM brewery_records GROUP BY crawl_id
"""


def duplicate_ids_in_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids listed more than once within one crawl, with position and exact-copy counts."""
    rec = tables.records(spark, data_dir)
    whole = rec.groupBy(*rec.columns).agg(F.count("*").alias("_copies"))
    per_pos = whole.groupBy("crawl_id", "id", "page", "pos").agg(F.sum("_copies").alias("_n"), F.count("*").alias("_rows"))
    out = per_pos.groupBy("crawl_id", "id").agg(
        F.sum("_n").alias("n_rows"), F.count("*").alias("n_positions"), F.sum("_rows").alias("_distinct_rows")
    )
    return out.where(F.col("n_rows") > 1).select(
        "crawl_id", "id", F.col("n_rows").cast("long"), "n_positions",
        (F.col("n_rows") - F.col("_distinct_rows")).cast("long").alias("exact_repeats"),
    )


DUPLICATE_IDS_IN_CRAWL_SQL = """
WITH w AS (SELECT *, count(*) AS copies FROM brewery_records GROUP BY ALL)
SELECT crawl_id, id, sum(copies)::BIGINT AS n_rows, count(DISTINCT (page, pos)) AS n_positions,
       (sum(copies) - count(*))::BIGINT AS exact_repeats
FROM w GROUP BY crawl_id, id HAVING sum(copies) > 1
"""


def dedup_crawl_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One landed row per (crawl, brewery id), chosen deterministically."""
    rec = tables.records(spark, data_dir)
    cols = [
        "crawl_id", "id", "name", "brewery_type", "address_1", "city", "state_province",
        "postal_code", "country", "longitude", "latitude", "phone", "website_url", "page", "pos", "landed_at",
    ]
    return versions(rec).select(*cols)


DEDUP_CRAWL_RECORDS_SQL = """
SELECT crawl_id, id, name, brewery_type, address_1, city, state_province, postal_code, country,
       longitude, latitude, phone, website_url, page, pos, landed_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY crawl_id, id ORDER BY page, pos, landed_at,
     name NULLS FIRST, brewery_type NULLS FIRST, address_1 NULLS FIRST, address_2 NULLS FIRST, address_3 NULLS FIRST,
     city NULLS FIRST, state_province NULLS FIRST, postal_code NULLS FIRST, country NULLS FIRST,
     longitude NULLS FIRST, latitude NULLS FIRST, phone NULLS FIRST, website_url NULLS FIRST,
     state NULLS FIRST, street NULLS FIRST) AS rk
  FROM brewery_records) WHERE rk = 1
"""
