"""The published directory: against reference SQL, brute force and small made-up logs."""

from __future__ import annotations

import datetime as dt
import json
import random
import statistics

import pandas as pd
import pytest

from kegline.operators.crawls import current_breweries
from kegline.plans import directory, geo_reports
from kegline.sources import tables
from tests.conftest import assert_same_bag


@pytest.mark.parametrize("job,sql", [
    (directory.clean_silver, directory.CLEAN_SILVER_SQL),
    (directory.current_directory, directory.CURRENT_DIRECTORY_SQL),
    (directory.locate_breweries, directory.LOCATE_BREWERIES_SQL),
], ids=lambda x: getattr(x, "__name__", ""))
def test_job_matches_sql(spark, data_dir, job, sql):
    assert_same_bag(job(spark, data_dir), sql, data_dir)


def test_medians_of_any_group(spark):
    rng = random.Random(4)
    groups = {"one": [1.0], "two": [-3.5, 7.25], "same": [2.5] * 40, "many": [round(rng.uniform(-90, 90), 4) for _ in range(501)],
              "near": [10 + rng.randrange(5) / 10000 for _ in range(100)], "negative": [-0.0004, -0.0001, 0.0, 0.0003]}
    rows = [(k, "latitude", v) for k, values in groups.items() for v in values]
    got = {r["key"]: r["median"] for r in directory.grouped_medians(spark.createDataFrame(rows, "key STRING, axis STRING, value DOUBLE")).collect()}
    assert got == pytest.approx({k: statistics.median(v) for k, v in groups.items()})


def test_tidy_and_countries(spark):
    df = spark.createDataFrame([(" A \t  b\n",), ("  ",), (None,)], "v STRING")
    assert [r[0] for r in df.select(directory.tidy("v")).collect()] == ["A b", None, None]
    aliases = spark.createDataFrame([("usa", "United States"), ("eire", "Ireland")], "alias STRING, country STRING")
    spellings = spark.createDataFrame([(" USA ",), ("IRELAND",), ("Mars",)], "spelling STRING")
    assert sorted(r["country"] or "" for r in directory.canonical_countries(spellings, aliases).collect()) == ["", "Ireland", "United States"]


def test_broken_newest_crawl_is_passed_over(spark, tmp_path):
    # Made-up log: crawl 3 is the newest but lacks a page; crawl 2 is complete; crawl 1 was landed.
    folder, t = str(tmp_path), dt.datetime(2026, 1, 1)
    page = lambda *ids: json.dumps([{"id": i, "name": f"B{i}", "updated_at": "x"} for i in ids])
    log = [(1, 2, 0, page("a", "b")), (2, 2, 1, page("b", None)), (3, 2, 2, "[]"), (4, 3, 0, page("z")), (5, 3, 2, "[]")]
    responses = [(i, c, p, 1, 200, body, None, None, t, t, 1) for i, c, p, body in log]
    runs = [(c, "/e", t + dt.timedelta(days=c), 200, 0, None) for c in (1, 2, 3)]
    landed = spark.createDataFrame([("old", 1, 0, 0, t)], "id STRING, crawl_id BIGINT, page BIGINT, pos INT, landed_at TIMESTAMP")
    for name, df in {
        "api_responses": spark.createDataFrame(responses, tables.RESPONSE_DDL),
        "crawl_runs": spark.createDataFrame(runs, "crawl_id BIGINT, endpoint STRING, started_at TIMESTAMP, per_page INT, start_page BIGINT, resumed_from BIGINT"),
        "brewery_records": spark.createDataFrame([], tables.RECORD_DDL).unionByName(landed, allowMissingColumns=True),
    }.items():
        df.write.parquet(tables.table_path(folder, name))
    got = directory.current_directory(spark, folder)
    assert sorted((r["id"], r["name"], r["crawl_id"]) for r in got.collect()) == [("a", "Ba", 2), ("b", "Bb", 2)]


def test_each_place_is_listed_once(spark, data_dir):
    current = current_breweries(tables.records(spark, data_dir), tables.crawl_runs(spark, data_dir)).toPandas().set_index("id").sort_index()
    clusters = {r["id"]: r["cluster_id"] for r in geo_reports.duplicate_clusters(spark, data_dir).collect()}
    rows = directory.merged_directory(spark, data_dir).collect()
    assert sorted(i for r in rows for i in r["merged_ids"]) == list(current.index)
    for r in rows:
        assert r["brewery_id"] == r["merged_ids"][0] and {clusters.get(i, i) for i in r["merged_ids"]} == {r["brewery_id"]}
        for field, source in (("brewery_name", "name"), ("phone", "phone"), ("city", "city")):
            values = [v for v in current.loc[r["merged_ids"], source] if not pd.isna(v) and v.strip()]
            assert r[field] == (values[0] if values else None)


def test_names_are_compared_once(spark, data_dir):
    plan = geo_reports.duplicate_clusters(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" not in plan and "parquet" not in plan
