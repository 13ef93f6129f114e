"""Response handling on a small made-up response log with known answers."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from kegline.operators.responses import crawl_chains, with_profile
from kegline.plans import layers, response_reports as rr
from kegline.sources import tables

T0 = dt.datetime(2026, 1, 1, 12, 0, 0)


def _recs(*ids):
    # Made-up brewery records.
    return json.dumps([{"id": i, "name": f"B{i}", "brewery_type": "micro", "country": "Wales", "longitude": "-3.5"}
                       for i in ids])


# (response_id, crawl_id, page, attempt, status, body)
RESPONSES = [
    (1, 10, 0, 1, 500, "<html>busy</html>"),
    (2, 10, 0, 2, 200, _recs("a", "b")),
    (2, 10, 0, 2, 200, _recs("a", "b")),          # logged twice
    (3, 10, 1, 1, 200, _recs("c")),                # short page
    (4, 10, 2, 1, 200, "[ ]"),                     # end of collection
    (5, 10, 3, 1, 404, "[]"),                      # past the end
    (6, 20, 0, 1, 200, "maintenance"),
    (7, 20, 1, 1, 200, '{"message": "hi"}'),
    (8, 20, 2, 1, 204, None),
    (9, 30, 0, 1, 200, _recs("d")),
    (10, 30, 1, 1, 200, _recs("e-old")),           # stopped crawl's last page
    (11, 40, 1, 1, 200, _recs("e")),               # resumer repeats page 1
    (12, 40, 2, 1, 200, _recs("f")),
    (13, 40, 3, 1, 200, "0.0"),
    (14, 50, 0, 1, 200, "[1] x"),
    (15, 50, 1, 1, 200, '[{"a": 1}, "x"]'),
    (16, 50, 2, 1, 200, "NaN"),
    (17, 50, 3, 1, None, None),
]

RUNS = [
    (10, "/e?shard=1", 200, 0, None, "succeeded", None),
    (20, "/e?shard=1", 200, 0, None, "failed", None),
    (30, "/e?shard=1", 200, 0, None, "stopped", None),
    (40, "/e?shard=1", 200, 1, None, "succeeded", 30),
    (50, "/e?shard=2", 200, 0, None, "failed", None),
]


@pytest.fixture(scope="module")
def log_dir(spark, tmp_path_factory):
    d = str(tmp_path_factory.mktemp("log"))
    rows = [
        (rid, cid, page, att, st, body, "application/json", "timeout" if st is None else None,
         T0 + dt.timedelta(seconds=rid), T0 + dt.timedelta(seconds=rid, milliseconds=5), 100 + rid)
        for rid, cid, page, att, st, body in RESPONSES
    ]
    spark.createDataFrame(rows, tables.RESPONSE_DDL).write.parquet(tables.table_path(d, "api_responses"))
    runs = [(c, e, pp, sp, mp, T0 + dt.timedelta(hours=i), None, st, rf) for i, (c, e, pp, sp, mp, st, rf) in enumerate(RUNS)]
    spark.createDataFrame(
        runs,
        "crawl_id BIGINT, endpoint STRING, per_page INT, start_page BIGINT, max_pages INT, started_at TIMESTAMP, "
        "ended_at TIMESTAMP, state STRING, resumed_from BIGINT",
    ).write.parquet(tables.table_path(d, "crawl_runs"))
    return d


def test_body_profile(spark):
    # Made-up bodies: valid, damaged and misleading JSON.
    expected = {
        "[]": ("array", 0, True), "[ ]": ("array", 0, True), "{}": ("object", None, None), "null": ("null", None, None),
        "0": ("number", None, None), "-0.0e5": ("number", None, None), "false": ("boolean", None, None),
        '""': ("string", None, None), "[1] x": (None, None, None), "NaN": (None, None, None), "[NaN]": (None, None, None),
        '[{"a": 1': (None, None, None), '[{"a": 1}, "x"]': ("array", 2, False), '{"message": "hi"}': ("object", None, None),
        '[{"a": 1, "a": 2}]': ("array", 1, True), '["{}"]': ("array", 1, False), '"[{}]"': ("string", None, None),
        "1,2": (None, None, None), "1],[2": (None, None, None), "": (None, None, None), None: (None, None, None),
    }
    df = spark.createDataFrame([(b,) for b in expected], "body STRING")
    got = {r["body"]: (r["json_type"], r["n_elements"], r["all_objects"]) for r in with_profile(df).collect()}
    assert got == expected


def test_decode(spark, log_dir):
    got = {r["response_id"]: (r["kind"], r["is_empty"], r["n_elements"]) for r in rr.decode_responses(spark, log_dir).collect()}
    assert len(got) == 17
    assert got[1] == ("error", False, None)
    assert got[4] == ("json", True, 0)
    assert got[5] == ("error", False, 0)
    assert got[6] == ("text", False, None)
    assert got[8] == ("text", True, None)
    assert got[13] == ("json", True, None)
    assert got[14] == ("text", False, None)
    assert got[16] == ("text", False, None)
    assert got[17] == ("error", False, None)


def test_effective_and_pages_until_empty(spark, log_dir):
    eff = {(r["crawl_id"], r["page"]): (r["response_id"], r["n_attempts"], r["n_failed"])
           for r in rr.effective_responses(spark, log_dir).collect()}
    assert eff[(10, 0)] == (2, 2, 1)
    kept = sorted((r["crawl_id"], r["page"]) for r in rr.pages_until_empty(spark, log_dir).collect())
    assert kept == [(10, 0), (10, 1), (20, 0), (20, 1), (30, 0), (30, 1), (40, 1), (40, 2),
                    (50, 0), (50, 1), (50, 2), (50, 3)]


def test_quarantine_reasons(spark, log_dir):
    got = {r["response_id"]: r["reason"] for r in rr.quarantine_bad_pages(spark, log_dir).collect()}
    assert got == {6: "not_json", 7: "not_array", 14: "not_json", 15: "non_object_element", 16: "not_json"}


def test_ingest_keeps_intact_chains_only(spark, log_dir):
    rows = sorted((r["crawl_id"], r["page"], r["pos"], r["id"], r["longitude"])
                  for r in layers.ingest_to_bronze(spark, log_dir).collect())
    assert rows == [
        (10, 0, 0, "a", -3.5), (10, 0, 1, "b", -3.5), (10, 1, 0, "c", -3.5),
        (30, 0, 0, "d", -3.5), (30, 1, 0, "e", -3.5), (30, 2, 0, "f", -3.5),
    ]
    report = {r["crawl_id"]: tuple(r)[1:] for r in layers.ingest_report(spark, log_dir).collect()}
    assert report == {
        10: (3, None, None, None), 20: (None, 0, 200, "not_records"), 30: (3, None, None, None),
        50: (None, 0, 200, "not_records"),
    }
    plan = sorted((r["crawl_id"], r["page"], r["reason"]) for r in rr.refetch_plan(spark, log_dir).collect())
    assert plan == [(20, 0, "not_records"), (20, 1, "not_records"), (50, 0, "not_records"), (50, 1, "not_records"),
                    (50, 2, "not_records"), (50, 3, "error"), (50, 4, "missing")]


def test_resume_and_health(spark, log_dir):
    resumed = sorted((r["crawl_id"], r["page"], r["id"]) for r in layers.resume_stopped_crawl(spark, log_dir).collect())
    assert resumed == [(30, 0, "d"), (30, 1, "e"), (30, 2, "f")]
    health = {r["crawl_id"]: (r["end_page"], r["n_records"], r["verdict"], r["logged_state"])
              for r in rr.crawl_health_report(spark, log_dir).collect()}
    assert health[10] == (2, 3, "complete", "succeeded")
    assert health[20] == (2, 0, "invalid", "failed")
    assert health[30] == (None, 2, "incomplete", "stopped")
    assert health[40] == (3, 2, "complete", "succeeded")  # judged alone, from its own start page 1


def test_short_pages_and_gaps(spark, log_dir):
    short = sorted((r["crawl_id"], r["page"], r["n_records"]) for r in rr.short_page_check(spark, log_dir).collect())
    assert short == [(10, 0, 2), (30, 0, 1), (40, 1, 1)]  # the last data page of a crawl is never flagged
    assert rr.page_gap_check(spark, log_dir).count() == 0


def test_long_chains_arrive_whole(spark):
    from kegline.operators.responses import crawl_chains

    rows = [(i, i - 1 if i else None, i, None) for i in range(40)]
    runs = spark.createDataFrame(rows, "crawl_id BIGINT, resumed_from BIGINT, start_page BIGINT, started_at TIMESTAMP")
    assert {r["chain_id"] for r in crawl_chains(runs).members.collect()} == {0}


def test_missing_page_and_repeated_key(spark, tmp_path):
    # Made-up log: crawl 1 lacks page 1; crawl 2 has a record that repeats a key.
    d = str(tmp_path)
    pages = [(1, 0, _recs("a")), (1, 2, _recs("b")), (1, 3, "oops"), (1, 4, "[]"),
             (2, 0, '[{"id": "x", "name": "old", "name": "new"}, {"id": "y"}]'), (2, 1, "[]")]
    rows = [(i, c, p, 1, 200, b, None, None, T0, T0, 1) for i, (c, p, b) in enumerate(pages)]
    spark.createDataFrame(rows, tables.RESPONSE_DDL).write.parquet(tables.table_path(d, "api_responses"))
    spark.createDataFrame(
        [(c, "/e", 200, 0, None, T0, None, "succeeded", None) for c in (1, 2)],
        "crawl_id BIGINT, endpoint STRING, per_page INT, start_page BIGINT, max_pages INT, started_at TIMESTAMP, "
        "ended_at TIMESTAMP, state STRING, resumed_from BIGINT",
    ).write.parquet(tables.table_path(d, "crawl_runs"))
    report = {r["crawl_id"]: tuple(r)[1:] for r in layers.ingest_report(spark, d).collect()}
    assert report == {1: (None, 1, None, "missing"), 2: (2, None, None, None)}
    assert sorted((r["id"], r["name"]) for r in layers.ingest_to_bronze(spark, d).collect()) == [("x", "new"), ("y", None)]
    flat = [json.loads(r["record"]) for r in rr.flatten_pages(spark, d).where("crawl_id = 2").orderBy("pos").collect()]
    assert flat == [{"id": "x", "name": "new"}, {"id": "y"}]


def test_host_comes_from_the_scheme_only(spark):
    from kegline.functions.text import url_host

    df = spark.createDataFrame([("foo/bar?next=http://x.com/",), ("HTTPS://www.Y.com:80/a",)], "u STRING")
    assert [r[0] for r in df.select(url_host(df.u)).collect()] == [None, "y.com"]


def test_pages_come_from_the_last_crawl_that_resumed(spark):
    # Made-up chain: the second resumer starts at an earlier page than the first.
    runs = [(1, 0, None), (2, 5, 1), (3, 3, 2), (4, 9, 3), (7, 2, None)]
    log = spark.createDataFrame([(c, s, r, T0) for c, s, r in runs], "crawl_id BIGINT, start_page BIGINT, resumed_from BIGINT, started_at TIMESTAMP")
    got = {r["crawl_id"]: (r["chain_id"], r["chain_start"], r["member_start"], r["member_end"]) for r in crawl_chains(log).members.collect()}
    assert got == {1: (1, 0, 0, 3), 2: (1, 0, 5, 3), 3: (1, 0, 3, 9), 4: (1, 0, 9, None), 7: (7, 2, 2, None)}
