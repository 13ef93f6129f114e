"""Paged fetching through made-up transports: end of collection, errors, retries."""

from __future__ import annotations

import json

import pytest

from kegline.plans import layers
from kegline.sources import rest


def _replay(pages):
    """A transport that answers from {page: (status, body)}; other pages are 404."""
    def transport(url, params, headers, timeout):
        status, body = pages.get(params["page"], (404, None))
        return status, body, "application/json", None

    return transport


def _records(n, start=0):
    # Made-up records for the test.
    return json.dumps([{"id": str(i), "name": f"Brewery {i}", "country": "Österreich"} for i in range(start, start + n)])


def test_reads_until_first_empty_page(spark, tmp_path):
    pages = {0: (200, _records(3)), 1: (200, _records(3, 3)), 2: (200, _records(1, 6)), 3: (200, "[]"), 4: (500, "oops")}
    src = rest.RestSource(base_url="", transport=_replay(pages), concurrency=2, retries=0)
    resp = rest.read_paginated(spark, src, str(tmp_path / "staging"))
    assert sorted(r["page"] for r in resp.collect()) == [0, 1, 2]
    recs = rest.records_of(resp).collect()
    assert len(recs) == 7
    assert {json.loads(r["record"])["id"] for r in recs} == {str(i) for i in range(7)}


def test_error_before_end_fails(spark, tmp_path):
    pages = {0: (200, _records(2)), 1: (404, "{}"), 2: (200, "[]")}
    src = rest.RestSource(base_url="", transport=_replay(pages), concurrency=2, retries=0)
    with pytest.raises(rest.PagingError, match="page 1"):
        rest.read_paginated(spark, src, str(tmp_path / "staging"))


def test_no_end_within_max_pages_fails(spark, tmp_path):
    pages = {p: (200, _records(1, p)) for p in range(6)}
    src = rest.RestSource(base_url="", transport=_replay(pages), concurrency=2, retries=0, max_pages=5)
    with pytest.raises(rest.PagingError, match="max_pages"):
        rest.read_paginated(spark, src, str(tmp_path / "staging"))
    endpoints = spark.createDataFrame([("/a", 0)], "endpoint STRING, start_page BIGINT")
    with pytest.raises(rest.PagingError, match="max_pages"):
        rest.read_paginated_many(spark, src, endpoints, str(tmp_path / "staging_many"))


def test_transient_failure_is_retried(spark, tmp_path):
    marker = tmp_path / "failed_once"

    def flaky(url, params, headers, timeout):
        if params["page"] == 1 and not marker.exists():
            marker.write_text("x")
            return 503, "busy", "text/plain", None
        if params["page"] >= 2:
            return 200, "[]", "application/json", None
        return 200, _records(2, params["page"] * 2), "application/json", None

    src = rest.RestSource(base_url="", transport=flaky, concurrency=1, retries=2, backoff_seconds=0.01)
    resp = rest.read_paginated(spark, src, str(tmp_path / "staging"))
    rows = sorted((r["page"], r["attempt"], r["status_code"]) for r in resp.collect())
    assert rows == [(0, 1, 200), (1, 2, 200)]
    assert len(rest.records_of(resp).collect()) == 4


# ---------------------------------------------------------------- whole reads

def _api(pages, log, broken=()):
    """A made-up API of {endpoint: [records of each page]} that notes each request in the folder ``log``."""
    def transport(url, params, headers, timeout):
        page = params["page"]
        with open(f"{log}/requests", "a") as f:
            f.write(f"{url} {page}\n")
        if (url, page) in broken:
            return None, None, None, "TimeoutError: timed out"
        served = pages[url]
        return 200, json.dumps(served[page]) if page < len(served) else "[]", "application/json", None

    return rest.RestSource(base_url="", transport=transport, concurrency=2, retries=0)


def _requests(log):
    path = log / "requests"
    lines = path.read_text().splitlines()
    path.write_text("")
    return lines


API = {"/a": [[{"id": f"a{p}", "name": "n", "brewery_type": "micro", "country": "Wales"}] for p in range(5)],
       "/b?c=1": [[{"id": "b", "name": None, "brewery_type": "bar", "country": "", "extra": 1.5}] * 2]}


def test_failed_read_goes_on_from_the_pages_it_has(spark, tmp_path):
    endpoints = spark.createDataFrame([(e,) for e in API], "endpoint STRING")
    staging = str(tmp_path / "staging")
    with pytest.raises(rest.PagingError, match="page 2 of /a failed.*timed out"):
        rest.read_collections(spark, _api(API, tmp_path, [("/a", 2)]), endpoints, staging)
    first = set(_requests(tmp_path))
    got = rest.read_collections(spark, _api(API, tmp_path), endpoints, staging)
    assert set(_requests(tmp_path)) & first == {"/a 2"}
    fields = {"id": "string", "extra": "double"}
    rows = sorted((r["endpoint"], r["page"], r["pos"], r["id"], r["run"]) for r in rest.typed_records(got, fields).collect())
    assert rows == [("/a", p, 0, f"a{p}", 1 if p < 2 else 2 if p == 2 else rows[p][4]) for p in range(5)] + [
        ("/b?c=1", 0, 0, "b", 1), ("/b?c=1", 0, 1, "b", 1)]


def test_live_read_replaces_the_layers_only_when_whole(spark, tmp_path):
    endpoints = spark.createDataFrame([(e,) for e in API], "endpoint STRING")
    root = str(tmp_path / "layers")
    run = lambda *a, **k: [tuple(r) for r in layers.api_to_gold(spark, _api(*a), endpoints, root, **k).collect()]
    expected = [("bar", None, 2), ("micro", "Wales", 5)]
    assert run(API, tmp_path) == expected
    assert run(API, tmp_path) == expected
    silver = spark.read.parquet(f"{root}/silver")
    assert silver.count() == 7 and {"brewery_id", "brewery_name", "extra"} <= set(silver.columns)
    bronze = [json.loads(r["value"])["record"] for r in spark.read.text(f"{root}/bronze").collect()]
    assert len(bronze) == 7 and {"id": "b", "name": None, "brewery_type": "bar", "country": "", "extra": 1.5} in bronze
    assert spark.read.parquet(f"{root}/report").first()["records"] == 7

    with pytest.raises(rest.PagingError, match="page 3 of /a"):
        run(API, tmp_path, [("/a", 3)])
    assert [tuple(r) for r in layers.read_gold(spark, f"{root}/gold").collect()] == expected

    # The API has shrunk: nothing of the old layers stays.
    assert run({"/a": [], "/b?c=1": [[{"id": "z"}]]}, tmp_path) == [(None, None, 1)]
    assert spark.read.parquet(f"{root}/silver").count() == 1
    with pytest.raises(ValueError, match="partitioned by"):
        run(API, tmp_path, partition_col="brewery_type")
    root = str(tmp_path / "other")
    assert run(API, tmp_path, renames={"brewery_type": "sort"}, partition_col="sort", keys=("sort",)) == [("bar", 2), ("micro", 5)]
