"""Replacing tables: stale partitions, failed writes, tables that read themselves. All rows are made up."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from kegline.operators import history
from kegline.operators.crawls import crawl_sequence
from kegline.plans import layers, merges
from kegline.sources.files import exists, read_table, read_table_or_empty, write_table

DDL = "v STRING, part STRING"


def rows(spark, path, fmt="parquet"):
    return sorted(((r["v"], r["part"]) for r in read_table(spark, path, DDL, fmt).collect()), key=str)


@pytest.mark.parametrize("fmt", ["parquet", "json"])
def test_whole_table_is_replaced_with_its_stale_partitions(spark, tmp_path, fmt):
    path = str(tmp_path / "t")
    odd = [("a", "A/B c%"), ("b", "é=1"), ("c", None), ("d", "01")]
    write_table(spark.createDataFrame(odd, DDL), path, partition_by="part", fmt=fmt)
    assert rows(spark, path, fmt) == sorted(odd, key=str)
    write_table(spark.createDataFrame([("x", "01")], DDL), path, partition_by="part", fmt=fmt)
    assert rows(spark, path, fmt) == [("x", "01")]
    write_table(spark.createDataFrame([], DDL), path, partition_by="part", fmt=fmt)
    assert rows(spark, path, fmt) == []


def test_only_named_partitions_are_replaced(spark, tmp_path):
    path = str(tmp_path / "t")
    write_table(spark.createDataFrame([("a", "1"), ("b", "2"), ("c", "3"), ("n", None)], DDL), path, partition_by="part")
    write_table(spark.createDataFrame([("x", "2")], DDL), path, partition_by="part", values=["2", "3"])
    assert rows(spark, path) == [("a", "1"), ("n", None), ("x", "2")]


@pytest.mark.parametrize("partition_by", ["part", None])
def test_failed_write_leaves_the_old_rows(spark, tmp_path, partition_by):
    path = str(tmp_path / "t")
    old = spark.createDataFrame([("a", "1"), ("b", "2")], DDL)
    write_table(old, path, partition_by=partition_by)
    failing = old.withColumn("v", F.when(F.col("v") == "b", F.raise_error(F.lit("broken row"))).otherwise("new"))
    with pytest.raises(PySparkException, match="broken row"):
        write_table(failing, path, partition_by=partition_by)
    assert rows(spark, path) == [("a", "1"), ("b", "2")]


@pytest.mark.parametrize("partition_by", ["part", None])
def test_table_may_be_made_from_itself(spark, tmp_path, partition_by):
    path = str(tmp_path / "t")
    write_table(spark.createDataFrame([("a", "1"), ("b", "2")], DDL), path, partition_by=partition_by)
    write_table(read_table(spark, path, DDL).withColumn("v", F.upper("v")), path, partition_by=partition_by)
    assert rows(spark, path) == [("A", "1"), ("B", "2")]


def test_missing_table(spark, tmp_path):
    path = str(tmp_path / "none")
    assert not exists(spark, path) and read_table_or_empty(spark, path, DDL).count() == 0
    with pytest.raises(AnalysisException):
        read_table(spark, path, DDL)


def test_counting_a_crawl_twice_changes_nothing(spark, tmp_path):
    root = str(tmp_path / "gold")
    ddl = "brewery_type STRING, country STRING, crawl_id BIGINT"
    first = spark.createDataFrame([("micro", "Wales", 1), ("micro", "", 1)], ddl)
    second = spark.createDataFrame([("micro", "Wales", 2), ("bar", None, 2)], ddl)
    for crawl in (first, second, second):
        layers.refresh_gold(spark, root, crawl)
        got = [tuple(r) for r in layers.read_gold(spark, f"{root}/gold").collect()]
    assert got == [("bar", None, 1), ("micro", None, 1), ("micro", "Wales", 2)]


def landed(spark, crawls):
    """Landed rows and the crawl log for {crawl: {id: name}}; crawls start one a day."""
    import datetime as dt

    day = lambda c: dt.datetime(2026, 1, c)
    listings = [(i, name, c, 0, n, day(c)) for c, listing in crawls.items() for n, (i, name) in enumerate(listing.items())]
    records = spark.createDataFrame(listings, "id STRING, name STRING, crawl_id BIGINT, page BIGINT, pos INT, landed_at TIMESTAMP")
    for field in {*merges.MERGE_FIELDS, *merges.HISTORY_FIELDS} - {"name"}:
        records = records.withColumn(field, F.lit("same"))
    runs = spark.createDataFrame([(c, "/a", day(c), 200, 0) for c in range(1, 9)],
                                 "crawl_id BIGINT, endpoint STRING, started_at TIMESTAMP, per_page INT, start_page BIGINT")
    return records, runs


CRAWLS = {1: {"a": "A", "b": "B"}, 3: {"a": "A2", "c": "C"}, 5: {"a": "A2", "b": "B"}, 6: {"a": "A2", "b": "B"}}


def test_history_grows_without_repeats_after_a_stop(spark, tmp_path):
    whole, root = str(tmp_path / "whole"), str(tmp_path / "steps")
    merges.merge_crawls(spark, whole, *landed(spark, CRAWLS), merges.HISTORY_FIELDS)
    expected = sorted(tuple(r) for r in merges.history(spark, whole).select("id", F.dayofmonth("valid_from"), F.dayofmonth("valid_to").alias("to"), "name").na.fill(0).collect())
    assert expected == [("a", 1, 3, "A"), ("a", 3, 0, "A2"), ("b", 1, 3, "B"), ("b", 5, 0, "B"), ("c", 3, 5, "C")]

    for upto in (1, 3, 6):
        merges.merge_crawls(spark, root, *landed(spark, {c: v for c, v in CRAWLS.items() if c <= upto}), merges.HISTORY_FIELDS)
    # A stop before the last crawls were noted as merged: they are merged again.
    write_table(read_table(spark, f"{root}/merged", merges.MERGED_DDL).where("crawl_id < 5"), f"{root}/merged")
    assert merges.merge_crawls(spark, root, *landed(spark, CRAWLS), merges.HISTORY_FIELDS) == 2
    assert merges.merge_crawls(spark, root, *landed(spark, CRAWLS), merges.HISTORY_FIELDS) == 0
    assert merges.history(spark, root).exceptAll(merges.history(spark, whole)).count() == 0
    assert merges.history(spark, root).count() == len(expected)


def test_unchanged_rows_are_not_written_and_a_late_crawl_is_fitted_in(spark, tmp_path):
    root = str(tmp_path / "current")
    without = {c: v for c, v in CRAWLS.items() if c != 3}
    merges.merge_crawls(spark, root, *landed(spark, without), merges.MERGE_FIELDS)
    log = lambda: {(r["crawl_id"], r["op"], r["id"]) for r in spark.read.parquet(f"{root}/changes").select("crawl_id", "op", "id").collect()}
    assert log() == {(1, "upsert", "a"), (1, "upsert", "b"), (5, "upsert", "a")}
    merges.merge_crawls(spark, root, *landed(spark, CRAWLS), merges.MERGE_FIELDS)
    assert log() == {(1, "upsert", "a"), (1, "upsert", "b"), (3, "upsert", "a"), (3, "delete", "b"), (3, "upsert", "c"),
                     (5, "upsert", "b"), (5, "delete", "c")}
    assert {(r["id"], r["crawl_id"]) for r in merges.current_table(spark, root).collect()} == {("a", 3), ("b", 5)}


def test_changes_come_from_one_pass_over_the_versions(spark):
    records, runs = landed(spark, {1: {"a": None, "b": "B"}, 2: {"a": None, "b": "B2"}, 3: {"a": "A"}, 4: {}})
    seq = crawl_sequence(records.union(records), runs)  # every row landed twice
    versions = history.listed_versions(records.union(records), seq, merges.MERGE_FIELDS)
    log = merges._changes(versions, runs.select("crawl_id", "started_at"), merges.MERGE_FIELDS)
    assert sorted(((r["crawl_id"], r["started_at"].day, r["op"], r["id"], r["name"]) for r in log.collect()), key=str) == [
        (1, 1, "upsert", "a", None), (1, 1, "upsert", "b", "B"), (2, 2, "upsert", "b", "B2"), (3, 3, "delete", "b", "B2"), (3, 3, "upsert", "a", "A")]
    plan = log._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate [id#") == 1


def test_a_merge_reads_the_records_once_for_the_crawls_and_once_for_the_changes(spark, tmp_path):
    records, runs = landed(spark, CRAWLS)
    reads = spark.sparkContext.accumulator(0)

    def counted(crawl):
        reads.add(1)
        return crawl

    seen = records.withColumn("crawl_id", F.udf(counted, "bigint").asNondeterministic()("crawl_id"))
    assert merges.merge_crawls(spark, str(tmp_path / "t"), seen, runs, merges.MERGE_FIELDS) == len(CRAWLS)
    assert reads.value <= 2 * records.count()
