"""Readers for the landed tables of the brewery directory.

Every table is one Parquet dataset named ``<name>.parquet`` under a data
folder. Reads are lazy; column pruning and filters reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The brewery directory's own tables.
CRAWL_RUNS = "crawl_runs"
API_RESPONSES = "api_responses"
BREWERY_RECORDS = "brewery_records"
BREWERY_KINDS = "brewery_kinds"
COUNTRY_ALIASES = "country_aliases"

# Columns of brewery_records in table order.
RECORD_COLUMNS = [
    "id", "name", "brewery_type", "address_1", "address_2", "address_3", "city",
    "state_province", "postal_code", "country", "longitude", "latitude", "phone",
    "website_url", "state", "street", "crawl_id", "page", "pos", "landed_at",
]

# Listing fields of a record, as they arrive from the directory API.
LISTING_FIELDS = [
    "id", "name", "brewery_type", "address_1", "address_2", "address_3", "city",
    "state_province", "postal_code", "country", "longitude", "latitude", "phone",
    "website_url", "state", "street",
]

RECORD_DDL = (
    "id STRING, name STRING, brewery_type STRING, address_1 STRING, address_2 STRING, "
    "address_3 STRING, city STRING, state_province STRING, postal_code STRING, "
    "country STRING, longitude DOUBLE, latitude DOUBLE, phone STRING, website_url STRING, "
    "state STRING, street STRING, crawl_id BIGINT, page BIGINT, pos INT, landed_at TIMESTAMP"
)

RESPONSE_DDL = (
    "response_id BIGINT, crawl_id BIGINT, page BIGINT, attempt INT, status_code INT, "
    "body STRING, content_type STRING, error STRING, fetched_at TIMESTAMP, "
    "logged_at TIMESTAMP, elapsed_ms INT"
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazy scan of one table."""
    return spark.read.parquet(table_path(data_dir, name))


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, BREWERY_RECORDS)


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, API_RESPONSES)


def crawl_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, CRAWL_RUNS)


def brewery_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, BREWERY_KINDS)


def country_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, COUNTRY_ALIASES)
