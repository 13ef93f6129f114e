"""Record validation and duplicate-listing candidates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kegline.functions import text
from kegline.operators.crawls import current_breweries
from kegline.plans import layers
from kegline.runtime import count_if_small, maybe_broadcast, run_dir
from kegline.sources import tables

# Rule codes, in the sorted order in which they are reported.
RULES = ["bad_coordinates", "missing_country", "missing_id", "missing_name", "unknown_type"]


def check_records(records: DataFrame, kinds: DataFrame, kinds_small: bool) -> DataFrame:
    """Adds ``reasons`` (sorted failed rule codes) and ``is_valid`` to every record."""
    k = kinds.select(F.col("kind").alias("_kind")).distinct()
    norm_type = F.lower(F.regexp_replace(F.col("brewery_type"), r"^\s+|\s+$", ""))
    j = records.withColumn("_t", norm_type).join(maybe_broadcast(k, kinds_small), F.col("_t") == F.col("_kind"), "left")
    la, lo = F.col("latitude"), F.col("longitude")
    bad_coords = (
        (la.isNull() != lo.isNull())
        | (la.isNotNull() & ~la.between(-90.0, 90.0))
        | (lo.isNotNull() & ~lo.between(-180.0, 180.0))
        | ((la == 0.0) & (lo == 0.0))
    )
    checks = {
        "bad_coordinates": F.coalesce(bad_coords, F.lit(False)),
        "missing_country": text.is_blank(F.col("country")),
        "missing_id": text.is_blank(F.col("id")),
        "missing_name": text.is_blank(F.col("name")),
        "unknown_type": F.col("_kind").isNull(),
    }
    reasons = F.array_compact(F.array(*[F.when(checks[r], F.lit(r)) for r in RULES]))
    return j.withColumn("reasons", reasons).drop("_t", "_kind").withColumn("is_valid", F.size("reasons") == 0)


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every record; valid rows go on to silver, the rest to quarantine.

    Returns the per-row verdicts. The checked rows are materialised once in
    the shared folder so that the silver write, the quarantine write and the
    per-reason report do not re-read and re-check the input.
    """
    rec = tables.records(spark, data_dir)
    kinds = tables.brewery_kinds(spark, data_dir)
    checked = check_records(rec, kinds, count_if_small(kinds) is not None)
    base = run_dir(spark, "validation")
    checked.write.mode("errorifexists").parquet(f"{base}/checked")
    checked = spark.read.parquet(f"{base}/checked")
    layers.write_silver(checked.where("is_valid").drop("reasons", "is_valid"), f"{base}/silver")
    checked.where(~F.col("is_valid")).write.mode("errorifexists").parquet(f"{base}/quarantine")
    reason_counts(checked).coalesce(1).write.mode("errorifexists").parquet(f"{base}/report")
    return checked.select("id", "crawl_id", "page", "pos", "is_valid", "reasons")


def reason_counts(checked: DataFrame) -> DataFrame:
    """Rows failing each rule (a row can fail several)."""
    return checked.select(F.explode("reasons").alias("reason")).groupBy("reason").agg(F.count("*").alias("n_rows"))


VALIDATE_RECORDS_SQL = """
WITH k AS (SELECT DISTINCT kind FROM brewery_kinds),
c AS (
  SELECT b.id, b.crawl_id, b.page, b.pos, list_filter([
    CASE WHEN (latitude IS NULL) <> (longitude IS NULL) OR latitude NOT BETWEEN -90 AND 90
              OR longitude NOT BETWEEN -180 AND 180 OR (latitude = 0 AND longitude = 0) THEN 'bad_coordinates' END,
    CASE WHEN country IS NULL OR trim(country, ' \t\n\r') = '' THEN 'missing_country' END,
    CASE WHEN b.id IS NULL OR trim(b.id, ' \t\n\r') = '' THEN 'missing_id' END,
    CASE WHEN name IS NULL OR trim(name, ' \t\n\r') = '' THEN 'missing_name' END,
    CASE WHEN k.kind IS NULL THEN 'unknown_type' END], lambda x: x IS NOT NULL) AS reasons
  FROM brewery_records b LEFT JOIN k ON k.kind = lower(trim(b.brewery_type, ' \t\n\r'))
)
SELECT id, crawl_id, page, pos, len(reasons) = 0 AS is_valid, reasons FROM c
"""


def duplicate_brewery_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current breweries sharing a normalised name and postal code."""
    cur = current_breweries(tables.records(spark, data_dir), tables.crawl_runs(spark, data_dir), ["name", "postal_code"])
    postal = F.upper(F.regexp_replace(F.col("postal_code"), r"\s", ""))
    keyed = cur.select(
        "id", text.name_key(F.col("name")).alias("name_key"), F.when(F.length(postal) > 0, postal).alias("postal_key")
    ).where(F.col("name_key").isNotNull() & F.col("postal_key").isNotNull())
    groups = keyed.groupBy("name_key", "postal_key").agg(
        F.countDistinct("id").alias("n_ids"), F.array_sort(F.collect_set("id")).alias("ids")
    )
    return groups.where(F.col("n_ids") >= 2)
