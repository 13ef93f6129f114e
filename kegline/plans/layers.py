"""The bronze, silver and gold layers and the jobs that rebuild them.

* bronze: raw records as JSON Lines, one line per array element of the
  logged pages, with every key of the element and its provenance
  (chain crawl id, page, position). Partitioned by chain, so re-ingesting a
  chain replaces only that chain.
* silver: records with ``id``/``name`` renamed to ``brewery_id`` and
  ``brewery_name``, as Parquet partitioned by ``country`` (one folder per
  raw value; an empty-string country becomes the null partition).
* gold: counts per (brewery_type, country), sorted by country then type.

Each layer is replaced by Spark's own writers (``kegline.sources.files``). A write
that fails leaves the earlier layer readable. Jobs write to the folder that the caller
names, or to a new one.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kegline.operators import responses as R
from kegline.operators.crawls import crawl_sequence
from kegline.runtime import join_null_safe, maybe_broadcast, restrict_to, run_dir
from kegline.sources import rest, tables
from kegline.sources.files import check_format, read_json, read_table, rename_columns, write_json_lines, write_table

SILVER_RENAMES = {"id": "brewery_id", "name": "brewery_name"}
GOLD_KEYS = ("brewery_type", "country")
GOLD_SORT = ("country", "brewery_type")

BRONZE_FIELDS = [
    ("id", "string"), ("name", "string"), ("brewery_type", "string"), ("address_1", "string"),
    ("address_2", "string"), ("address_3", "string"), ("city", "string"), ("state_province", "string"),
    ("postal_code", "string"), ("country", "string"), ("longitude", "double"), ("latitude", "double"),
    ("phone", "string"), ("website_url", "string"), ("state", "string"), ("street", "string"),
]
GOLD_DDL = "brewery_type STRING, country STRING, brewery_count BIGINT"


def silver_schema(renamed: StructType, partition_col: str = "country") -> StructType:
    """Schema of silver as read back: the partition column comes last."""
    fields = [f.__class__(f.name, f.dataType, True) for f in renamed.fields]
    return StructType([f for f in fields if f.name != partition_col] + [f for f in fields if f.name == partition_col])


# ---------------------------------------------------------------- silver

def write_silver(records: DataFrame, root: str, *, partition_col: str = "country", fmt: str = "parquet",
                 renames: dict[str, str] | None = None) -> StructType:
    """Replace the silver table at ``root`` with the renamed ``records``; return its schema.

    The format and the renames are validated before any data is written. ``partition_col``
    is a name after renaming.
    Rows are rebalanced by the partition column so each country gets few
    files; adaptive execution splits a hot country over several tasks.
    """
    check_format(fmt)
    renamed = rename_columns(records, SILVER_RENAMES if renames is None else renames)
    if partition_col not in renamed.columns:
        raise ValueError(
            f"records have no {partition_col!r} column (an empty collection without a schema has no columns)"
        )
    write_table(renamed.hint("rebalance", partition_col), root, partition_by=partition_col, fmt=fmt)
    return silver_schema(renamed.schema, partition_col)


def read_silver(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    return read_table(spark, root, schema)


def bronze_to_silver(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Landed records to the country-partitioned silver table at ``root``, read back."""
    rec = tables.records(spark, data_dir)
    root = root or run_dir(spark, "silver")
    schema = write_silver(rec, root)
    return read_silver(spark, root, schema)


def silver_country_slice(spark: SparkSession, data_dir: str, country: str = "Ireland") -> DataFrame:
    """One country's rows of silver; the filter prunes to that partition folder."""
    root = run_dir(spark, "silver")
    schema = write_silver(tables.records(spark, data_dir), root)
    silver = read_silver(spark, root, schema)
    return silver.where(F.col("country") == country).select(
        "brewery_id", "brewery_name", "brewery_type", "city", "crawl_id", "country"
    )


SILVER_COUNTRY_SLICE_SQL = """
SELECT id AS brewery_id, name AS brewery_name, brewery_type, city, crawl_id, country
FROM brewery_records WHERE country = 'Ireland'
"""

BRONZE_TO_SILVER_SQL = """
SELECT id AS brewery_id, name AS brewery_name, brewery_type, address_1, address_2, address_3, city,
       state_province, postal_code, longitude, latitude, phone, website_url, state, street,
       crawl_id, page, pos, landed_at, nullif(country, '') AS country
FROM brewery_records
"""


# ---------------------------------------------------------------- gold

def gold_counts(silver: DataFrame, keys: tuple[str, ...] = GOLD_KEYS) -> DataFrame:
    """Rows per combination of ``keys``, sorted by the last key first (nulls first)."""
    return silver.groupBy(*keys).agg(F.count("*").alias("brewery_count")).orderBy(*reversed(keys))


def write_gold(counts: DataFrame, root: str, fmt: str = "parquet") -> None:
    """Replace gold with one sorted, unpartitioned file."""
    write_table(counts.coalesce(1), root, fmt=fmt)


def read_gold(spark: SparkSession, root: str) -> DataFrame:
    """Gold in its published order (a multi-file read does not keep order, so sort)."""
    return read_table(spark, root, GOLD_DDL).orderBy(*GOLD_SORT)


def silver_to_gold(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Build silver from the landed records, count it into gold, read gold back.

    The layers are ``silver`` and ``gold`` under ``root``.
    """
    rec = tables.records(spark, data_dir)
    root = root or run_dir(spark, "layers")
    silver_root, gold_root = f"{root}/silver", f"{root}/gold"
    schema = write_silver(rec, silver_root)
    # Gold needs only brewery_type; country comes from the folder names.
    write_gold(gold_counts(read_silver(spark, silver_root, schema).select(*GOLD_KEYS)), gold_root)
    return read_gold(spark, gold_root)


SILVER_TO_GOLD_SQL = """
SELECT brewery_type, nullif(country, '') AS country, count(*) AS brewery_count
FROM brewery_records GROUP BY 1, 2
"""


def refresh_gold(spark: SparkSession, root: str, new_rows: DataFrame) -> None:
    """Count newly landed crawls into the gold table at ``root``/gold.

    ``new_rows`` holds all rows of these crawls. Each crawl's counts are kept as its share
    under ``root``/shares, and gold is their sum. Only the new crawls are counted, and
    counting one again replaces its share, so a repeated refresh changes nothing.
    """
    shares = new_rows.groupBy("crawl_id", *GOLD_KEYS).agg(F.count("*").alias("brewery_count"))
    write_table(shares.repartition("crawl_id"), f"{root}/shares", partition_by="crawl_id", values=[])
    every = read_table(spark, f"{root}/shares", f"{GOLD_DDL}, crawl_id BIGINT")
    country = F.when(F.col("country") != "", F.col("country"))  # as the silver layer keeps it
    total = every.withColumn("country", country).groupBy(*GOLD_KEYS).agg(F.sum("brewery_count").alias("brewery_count"))
    write_gold(total.orderBy(*GOLD_SORT), f"{root}/gold")


def latest_crawl_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each endpoint's latest crawl (the ones a refresh adds)."""
    rec = tables.records(spark, data_dir)
    seq = crawl_sequence(rec, tables.crawl_runs(spark, data_dir))
    return restrict_to(rec, "crawl_id", seq.latest_ids(), seq.small)


# ---------------------------------------------------------------- gold per crawl

GOLD_PER_CRAWL_DDL = "brewery_type STRING, country STRING, n_breweries BIGINT, crawl_id BIGINT"


def write_gold_per_crawl(records: DataFrame, root: str, crawl_ids: list | None = None) -> None:
    """Distinct breweries per (crawl, type, country), partitioned by crawl.

    With ``crawl_ids`` only those crawls are recomputed and replaced; the
    other crawls' partitions stay as published.
    """
    rec = records
    if crawl_ids is not None:
        rec = rec.where(F.col("crawl_id").isin(crawl_ids))
    rec = rec.select("crawl_id", "id", "brewery_type", F.when(F.col("country") == "", None).otherwise(F.col("country")).alias("country"))
    per_id = rec.distinct()
    counts = per_id.groupBy("crawl_id", "brewery_type", "country").agg(F.count("*").alias("n_breweries"))
    write_table(counts.repartition("crawl_id"), root, partition_by="crawl_id", values=crawl_ids)


def gold_per_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-crawl snapshot counts, written partitioned by crawl and read back."""
    root = run_dir(spark, "gold_per_crawl")
    write_gold_per_crawl(tables.records(spark, data_dir), root)
    return read_table(spark, root, GOLD_PER_CRAWL_DDL).select(
        "crawl_id", "brewery_type", "country", "n_breweries"
    )


GOLD_PER_CRAWL_SQL = """
SELECT crawl_id, brewery_type, nullif(country, '') AS country, count(DISTINCT id) AS n_breweries
FROM brewery_records GROUP BY 1, 2, 3
"""


# ---------------------------------------------------------------- JSON round trip

def bronze_json_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every landed record as JSON Lines and read it back with the table schema."""
    rec = tables.records(spark, data_dir)
    path = f"{run_dir(spark, 'records_json')}/data"
    write_json_lines(rec, path)
    return read_json(spark, path, layout="lines", schema=rec.schema)


BRONZE_JSON_ROUND_TRIP_SQL = "SELECT * FROM brewery_records"


# ---------------------------------------------------------------- compaction

# Target rows per compacted file; a partition gets ceil(rows / target) files.
COMPACT_TARGET_ROWS = 1_000_000


def compact(spark: SparkSession, root: str, schema: StructType, partition_col: str = "country",
            target_rows: int = COMPACT_TARGET_ROWS) -> None:
    """Rewrite a partitioned table into few files of similar size per partition.

    Per-partition row counts (one row per partition value) decide how many
    files each partition gets; rows are spread over them by a hash of the
    whole row, so a hot partition is split into equal pieces written by
    parallel tasks. Old files go when all new ones are written.
    """
    df = read_table(spark, root, schema)
    counts = df.groupBy(partition_col).agg(F.count("*").alias("_n"))
    files = counts.select(partition_col, F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(target_rows))).alias("_files"))
    n_files = files.agg(F.sum("_files")).first()[0] or 1
    j = join_null_safe(df, F.broadcast(files) if n_files <= 100_000 else files, [partition_col])
    salted = j.withColumn("_slot", F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]), F.col("_files")))
    out = salted.repartition(int(n_files), F.col(partition_col), F.col("_slot")).drop("_slot", "_files")
    write_table(out, root, partition_by=partition_col)


def silver_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the silver table and report rows per country after the rewrite."""
    root = run_dir(spark, "silver")
    schema = write_silver(tables.records(spark, data_dir), root)
    compact(spark, root, schema)
    return read_silver(spark, root, schema).groupBy("country").agg(F.count("*").alias("n_rows"))


SILVER_COMPACTION_SQL = """
SELECT nullif(country, '') AS country, count(*) AS n_rows FROM brewery_records GROUP BY 1
"""


# ---------------------------------------------------------------- bronze from responses

def bronze_lines(spark: SparkSession, responses: DataFrame, crawl_runs: DataFrame,
                 chains: R.Chains | None = None) -> tuple[DataFrame, DataFrame]:
    """Bronze rows of every intact chain, and the per-chain verdicts.

    Returns (lines, verdicts). ``lines`` has crawl_id (the chain's first
    crawl), page, pos and ``record`` (the element as VARIANT, every key kept).
    ``chains`` may be passed in when it was already resolved from ``crawl_runs``.
    """
    chains = chains or R.crawl_chains(crawl_runs)
    _, verdicts = R.judge_chains(responses, chains)
    good = verdicts.where("is_complete").select("chain_id", "end_page")
    # Keep only kept pages' attempts before bodies are shuffled.
    members = maybe_broadcast(chains.members, chains.small)
    raw = responses.select("response_id", "crawl_id", "page", "attempt", "fetched_at", "body")
    raw = raw.join(members, "crawl_id").join(maybe_broadcast(good, chains.small), "chain_id")
    raw = raw.where(
        (F.col("page") >= F.col("member_start"))
        & (F.col("member_end").isNull() | (F.col("page") < F.col("member_end")))
        & (F.col("page") < F.col("end_page"))
    )
    best = R.effective(raw.select("chain_id", "page", "response_id", "attempt", "fetched_at", "body"), keys=("chain_id", "page"))
    lines = R.elements(best.select("chain_id", "page", "body")).select(
        F.col("chain_id").alias("crawl_id"), "page", F.col("pos").cast("int").alias("pos"), F.col("el").alias("record")
    )
    return lines, verdicts


BRONZE_DDL = "page BIGINT, pos INT, record VARIANT, crawl_id BIGINT"


def write_bronze(lines: DataFrame, root: str, chain_ids: list | None = None, partition_col: str = "crawl_id") -> None:
    """Replace bronze with JSON Lines, partitioned by chain.

    With ``chain_ids`` only these chains are replaced and the others stay.
    """
    write_table(lines.hint("rebalance", partition_col), root, partition_by=partition_col, fmt="json", values=chain_ids)


def read_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Bronze lines with the record's listing fields extracted (others stay in ``record``)."""
    return read_table(spark, root, BRONZE_DDL, "json").select(
        "crawl_id", "page", "pos",
        *[F.expr(f"try_variant_get(record, '$.{n}', '{t}')").alias(n) for n, t in BRONZE_FIELDS],
    )


# How the type names of VARIANT values map to columns: mixed and always-null values are
# text, fractions are doubles, and so are integers mixed with fractions.
COLUMN_TYPES = {"OBJECT<>": "STRING", "OBJECT<": "STRUCT<", "VARIANT": "STRING", "VOID": "STRING"}


def with_all_fields(lines: DataFrame, needed: tuple[str, ...] = ()) -> DataFrame:
    """Replaces ``record`` by a typed column for every key that any record has.

    One pass finds the keys and types, so a new key needs no change here. ``needed``
    columns exist even if no record has them. A key never replaces one of the other columns.
    """
    found = lines.agg(F.schema_of_variant_agg("record")).first()[0]
    quoted_or_type = r"`(?:[^`]|``)*`|OBJECT<>|OBJECT<|\bVARIANT\b|\bVOID\b|DECIMAL\(\d+,\s*[1-9]\d*\)"
    ddl = re.sub(quoted_or_type, lambda m: m[0] if m[0][0] == "`" else COLUMN_TYPES.get(m[0], "DOUBLE"), found or "VOID")
    rest = [c for c in lines.columns if c != "record"]
    if not ddl.startswith("STRUCT<"):  # no records, or none with a key
        return lines.select(*rest, *[F.lit(None).cast("string").alias(c) for c in needed])
    typed = lines.select(*rest, F.variant_get("record", "$", ddl).alias("_record"))
    keys = [f.name for f in typed.schema["_record"].dataType.fields if f.name.lower() not in {c.lower() for c in rest}]
    missing = [c for c in needed if c.lower() not in {k.lower() for k in keys}]
    return typed.select(*rest, *[F.col("_record")[k].alias(k) for k in keys], *[F.lit(None).cast("string").alias(c) for c in missing])


def write_ingest_report(verdicts: DataFrame, path: str) -> None:
    """Per chain: accepted record count, or the first bad page and its status when rejected."""
    verdicts.select(
        F.col("chain_id").alias("crawl_id"), "is_complete", "end_page", "n_records", "first_bad_page", "first_bad_status", "reason"
    ).coalesce(1).write.mode("errorifexists").parquet(path)


def ingest_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged responses of intact chains to bronze, read back as typed rows.

    Also writes ``_report`` beside bronze: one row per chain with its record
    count, or the first bad page and its status for a rejected chain.
    """
    lines, verdicts = bronze_lines(spark, tables.responses(spark, data_dir), tables.crawl_runs(spark, data_dir))
    root = run_dir(spark, "bronze")
    write_bronze(lines, f"{root}/bronze")
    write_ingest_report(verdicts, f"{root}/_report")
    return read_bronze(spark, f"{root}/bronze")


def ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per chain: records accepted, or the first bad page, its status and what is wrong with it."""
    chains = R.crawl_chains(tables.crawl_runs(spark, data_dir))
    _, verdicts = R.judge_chains(tables.responses(spark, data_dir), chains)
    return verdicts.select(
        F.col("chain_id").alias("crawl_id"), "n_records", F.col("first_bad_page").alias("bad_page"),
        F.col("first_bad_status").alias("bad_status"), "reason",
    )


def resume_stopped_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows of chains that were stopped and resumed (two or more crawls)."""
    runs = tables.crawl_runs(spark, data_dir)
    resumed = runs.where(F.col("resumed_from").isNotNull()).select("resumed_from").distinct()
    lines, _ = bronze_lines(spark, tables.responses(spark, data_dir), runs)
    lines = lines.join(resumed.withColumnRenamed("resumed_from", "crawl_id"), "crawl_id", "left_semi")
    root = run_dir(spark, "bronze")
    write_bronze(lines, root)
    return read_bronze(spark, root).select("crawl_id", "page", "pos", "id", "name", "brewery_type", "country")


def full_refresh(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild bronze, silver and gold from the logged responses; return gold.

    Each layer is read back from storage by the next step and is replaced
    only after the previous one succeeded. Silver has every key of the records.
    """
    root = root or run_dir(spark, "layers")
    lines, _ = bronze_lines(spark, tables.responses(spark, data_dir), tables.crawl_runs(spark, data_dir))
    # The bronze record count is observed while bronze is written (no extra pass).
    seen = Observation("bronze")
    write_bronze(lines.observe(seen, F.count(F.lit(1)).alias("records")), f"{root}/bronze")
    spark.createDataFrame([(seen.get["records"],)], "bronze_records BIGINT").coalesce(1).write.mode("overwrite").parquet(
        f"{root}/report"
    )
    return _silver_and_gold(spark, root, read_table(spark, f"{root}/bronze", BRONZE_DDL, "json"), SILVER_RENAMES, "country", GOLD_KEYS)


def _silver_and_gold(spark: SparkSession, root: str, bronze: DataFrame, renames: dict[str, str], partition_col: str,
                     keys: tuple[str, ...]) -> DataFrame:
    """Replaces silver and gold under ``root`` from bronze lines; returns gold in order."""
    sources = {new: old for old, new in renames.items()}
    needed = tuple(dict.fromkeys(sources.get(c, c) for c in (*keys, partition_col)))
    schema = write_silver(with_all_fields(bronze, needed), f"{root}/silver", partition_col=partition_col, renames=renames)
    counts = gold_counts(read_silver(spark, f"{root}/silver", schema).select(*keys), keys)
    write_gold(counts, f"{root}/gold")
    return read_table(spark, f"{root}/gold", counts.schema).orderBy(*reversed(keys))


# ---------------------------------------------------------------- from a live API

def api_to_gold(spark: SparkSession, source: rest.RestSource, endpoints: DataFrame, root: str, *, staging_dir: str | None = None,
                renames: dict[str, str] | None = None, partition_col: str = "country", keys: tuple[str, ...] = GOLD_KEYS) -> DataFrame:
    """Read all ``endpoints`` of a live API to their ends and replace the three layers under ``root``.

    All pages are received and checked before any layer is touched. A page that stays in
    error raises ``PagingError`` and leaves the earlier layers as they are. A second call
    with the same ``staging_dir`` then asks only for the missing pages; a new read needs a
    new one, which is the default.

    bronze has every field of the records as JSON Lines, nulls kept, partitioned by
    endpoint. silver has a typed column for each field, renamed, partitioned by
    ``partition_col``. gold counts records per combination of ``keys``. The number of
    records is written to ``root``/report. Returns gold, sorted by the last key first.
    """
    pages = rest.read_collections(spark, source, endpoints, staging_dir or run_dir(spark, "pages"))
    rest.require_records(pages)
    lines = R.elements(pages.select("endpoint", "page", "body")).select(
        "endpoint", "page", F.col("pos").cast("int").alias("pos"), F.col("el").alias("record"))
    write_bronze(lines, f"{root}/bronze", partition_col="endpoint")
    bronze = read_table(spark, f"{root}/bronze", "page BIGINT, pos INT, record VARIANT, endpoint STRING", "json").select("record")
    gold = _silver_and_gold(spark, root, bronze, SILVER_RENAMES if renames is None else renames, partition_col, keys)
    write_table(gold.agg(F.coalesce(F.sum("brewery_count"), F.lit(0)).alias("records")), f"{root}/report")
    return gold
