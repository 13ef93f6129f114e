"""Jobs without plain SQL, checked against Python versions or the laws they promise."""

from __future__ import annotations

import unicodedata
from collections import Counter, defaultdict

import regex
from pyspark.sql import functions as F

from kegline.plans import layers, quality, snapshot_reports
from tests.conftest import duck


def _current(data_dir, cols):
    sql = snapshot_reports.CURRENT_SQL + f"SELECT id, {cols} FROM cur"
    return duck(data_dir).execute(sql).fetchall()


def _key(text):
    return regex.sub(r"[^\p{L}\p{Nd}]", "", unicodedata.normalize("NFKC", text).casefold())


def test_duplicate_candidates_match_python(spark, data_dir):
    groups = defaultdict(set)
    for i, name, postal in _current(data_dir, "name, postal_code"):
        if name is None or postal is None:
            continue
        nk, pk = _key(name), regex.sub(r"\s", "", postal).upper()
        if nk and pk:
            groups[(nk, pk)].add(i)
    expected = {(k[0], k[1], len(v), tuple(sorted(v))) for k, v in groups.items() if len(v) >= 2}
    got = {(r["name_key"], r["postal_key"], r["n_ids"], tuple(r["ids"]))
           for r in quality.duplicate_brewery_candidates(spark, data_dir).collect()}
    assert got == expected


def test_name_tokens_match_python(spark, data_dir):
    counts = Counter()
    for _, name in _current(data_dir, "name"):
        if name is not None:
            counts.update(set(regex.findall(r"[\p{L}\p{Nd}]+", name.casefold())))
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:100]
    expected = [(i + 1, t, n) for i, (t, n) in enumerate(ranked)]
    got = sorted((r["rank"], r["token"], r["n_breweries"]) for r in snapshot_reports.name_token_frequency(spark, data_dir).collect())
    assert got == expected


def test_stratified_sample_sizes_and_membership(spark, data_dir):
    per_country = defaultdict(set)
    for i, country in _current(data_dir, "country"):
        per_country[country].add(i)
    rows = snapshot_reports.stratified_sample_by_country(spark, data_dir, seed=11).collect()
    drawn = defaultdict(set)
    for r in rows:
        assert r["id"] in per_country[r["country"]]
        drawn[r["country"]].add(r["id"])
    assert len(rows) == sum(len(v) for v in drawn.values())
    for country, ids in per_country.items():
        want = max(1, int(len(ids) / 100 + 0.5))
        assert len(drawn[country]) == want, country
    again = snapshot_reports.stratified_sample_by_country(spark, data_dir, seed=11).collect()
    assert sorted(r["id"] for r in again) == sorted(r["id"] for r in rows)


def test_full_refresh_gold_counts_bronze(spark, data_dir):
    bronze = layers.ingest_to_bronze(spark, data_dir)
    expected = Counter()
    for r in bronze.select("brewery_type", "country").collect():
        expected[(r["brewery_type"], r["country"] if r["country"] != "" else None)] += 1
    gold = layers.full_refresh(spark, data_dir).collect()
    assert {(r["brewery_type"], r["country"]): r["brewery_count"] for r in gold} == dict(expected)
    keys = [((r["country"] is not None, r["country"].encode() if r["country"] else b""),
             (r["brewery_type"] is not None, r["brewery_type"].encode() if r["brewery_type"] else b"")) for r in gold]
    assert keys == sorted(keys)


def test_resume_equals_ingest_of_resumed_chains(spark, data_dir):
    cols = ["crawl_id", "page", "pos", "id", "name", "brewery_type", "country"]
    resumed = layers.resume_stopped_crawl(spark, data_dir).select(*cols)
    chains = [r[0] for r in resumed.select("crawl_id").distinct().collect()]
    bronze = layers.ingest_to_bronze(spark, data_dir).select(*cols).where(F.col("crawl_id").isin(chains))
    assert resumed.exceptAll(bronze).count() == 0 and bronze.exceptAll(resumed).count() == 0
    pages = resumed.groupBy("crawl_id", "page", "pos").count().where("count > 1").count()
    assert pages == 0


def test_approx_distinct_within_promise(spark, data_dir):
    from kegline.plans import record_reports

    exact = {c: n for c, n in duck(data_dir).execute(
        "SELECT country, count(DISTINCT id) FROM brewery_records GROUP BY country").fetchall()}
    got = {r["country"]: r["approx_ids"] for r in record_reports.approx_distinct_breweries_per_country(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for c, n in exact.items():
        if n < 100:
            assert got[c] == n, c
        else:
            assert abs(got[c] - n) <= 0.05 * n, c


def test_approx_latency_ranks_within_one_percent(spark, data_dir):
    import math

    from kegline.plans import response_reports

    sql = """SELECT CASE WHEN status_code IS NULL THEN 'transport' ELSE CAST(status_code // 100 AS VARCHAR) || 'xx' END,
                    list_sort(list(elapsed_ms))
             FROM (SELECT DISTINCT response_id, status_code, elapsed_ms FROM api_responses WHERE elapsed_ms IS NOT NULL)
             GROUP BY 1"""
    values = dict(duck(data_dir).execute(sql).fetchall())
    for r in response_reports.approx_latency_percentiles(spark, data_dir).collect():
        vals = values[r["status_class"]]
        n = len(vals)
        assert r["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n), (r["status_class"], col)


def test_flatten_pages_records_equal_as_parsed_json(spark, data_dir):
    import json

    from kegline.plans import response_reports

    sql = response_reports.FLAGS_SQL + """
    SELECT crawl_id, page, CAST(i AS INTEGER) AS pos, json_extract(body, '$[' || i || ']')::VARCHAR AS record
    FROM (SELECT *, unnest(range(json_array_length(body)::BIGINT)) AS i FROM e WHERE NOT is_error AND all_obj)"""
    expected = {(c, p, i): json.loads(r) for c, p, i, r in duck(data_dir).execute(sql).fetchall()}
    got = {(r["crawl_id"], r["page"], r["pos"]): json.loads(r["record"])
           for r in response_reports.flatten_pages(spark, data_dir).collect()}
    assert got.keys() == expected.keys()
    for k, want in expected.items():
        have = got[k]
        assert have.keys() == want.keys(), k
        for f, v in want.items():
            w = have[f]
            if isinstance(v, (int, float)) and not isinstance(v, bool):
                assert float(w) == float(v), (k, f)
            else:
                assert w == v, (k, f)


def test_months_are_utc_in_any_time_zone(spark, data_dir):
    from kegline.plans import history_reports as hr
    from tests.conftest import assert_same_bag

    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        assert_same_bag(hr.monthly_gold_trend(spark, data_dir), hr.MONTHLY_GOLD_TREND_SQL, data_dir)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
