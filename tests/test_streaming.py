"""Streaming jobs resume from their checkpoints without losing or repeating output."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import functions as F

from kegline.sources import tables
from kegline.streaming import responses as S

T0 = dt.datetime(2026, 3, 1, 8, 0, 0)


def _rows(ids, crawl=7, status=200):
    # Made-up response log rows; copies share every column.
    return [
        (i, crawl, i % 3, 1, status if i % 4 else 500, f"[{{\"id\": \"{i}\"}}]", "application/json", None,
         T0 + dt.timedelta(minutes=i), T0 + dt.timedelta(minutes=i, seconds=1), 10 * i)
        for i in ids
    ]


def _drop(spark, folder, name, rows):
    spark.createDataFrame(rows, tables.RESPONSE_DDL).coalesce(1).write.parquet(f"{folder}/{name}")
    time.sleep(0.05)


def test_dedup_resumes_without_repeats(spark, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    _drop(spark, src, "a", _rows([1, 2, 3]))
    S.dedup_responses(S.read_stream(spark, src, S.RESPONSE_DDL), f"{out}/t", f"{out}/ck")
    _drop(spark, src, "b", _rows([3, 4]))          # 3 is logged again
    S.dedup_responses(S.read_stream(spark, src, S.RESPONSE_DDL), f"{out}/t", f"{out}/ck")
    ids = sorted(r["response_id"] for r in spark.read.schema(S.RESPONSE_DDL).parquet(f"{out}/t").collect())
    assert ids == [1, 2, 3, 4]


def test_crawl_progress_keeps_state_across_restarts(spark, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    _drop(spark, src, "a", _rows([1, 2, 3, 4]))
    S.crawl_progress(S.read_stream(spark, src, S.RESPONSE_DDL), f"{out}/t", f"{out}/ck")
    _drop(spark, src, "b", _rows([4, 5, 6]))
    S.crawl_progress(S.read_stream(spark, src, S.RESPONSE_DDL), f"{out}/t", f"{out}/ck")
    (row,) = S.read_crawl_progress(spark, f"{out}/t").collect()
    assert (row["n_attempts"], row["n_pages"], row["n_errors"]) == (6, 3, 1)
    assert row["last_fetched_at"] == T0 + dt.timedelta(minutes=6)


def test_status_windows_emit_final_windows_once(spark, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    _drop(spark, src, "a", _rows([1, 2, 11, 12]))
    S.status_windows(S.read_stream(spark, src, S.RESPONSE_DDL), f"{out}/t", f"{out}/ck")
    # A row without a response, two hours later, closes the earlier windows.
    marker = [(None, None, None, None, None, None, None, None, T0 + dt.timedelta(hours=3), None, None)]
    _drop(spark, src, "b", _rows([12]) + marker)
    _drop(spark, src, "c", marker)
    S.status_windows(S.read_stream(spark, src, S.RESPONSE_DDL), f"{out}/t", f"{out}/ck")
    got = sorted((r["window_start"], r["status_class"], r["n"]) for r in S.read_status_windows(spark, f"{out}/t").collect())
    assert got == [
        (T0, "2xx", 2),
        (T0 + dt.timedelta(minutes=10), "2xx", 1),
        (T0 + dt.timedelta(minutes=10), "5xx", 1),
    ]


def test_ingest_counts_late_attempts_of_written_chains(spark, tmp_path):
    from kegline.plans import layers

    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    runs = spark.createDataFrame([(7, 0, None, T0), (8, 0, None, T0)], "crawl_id BIGINT, start_page BIGINT, resumed_from BIGINT, started_at TIMESTAMP")

    def run(name, rows):
        # Made-up responses: (id, crawl, page, attempt, status, body).
        full = [(i, c, p, a, s, b, None, None, T0 + dt.timedelta(minutes=i), T0, 1) for i, c, p, a, s, b in rows]
        _drop(spark, src, name, full)
        S.ingest_stream(S.read_stream(spark, src, S.RESPONSE_DDL), runs, out, f"{out}/ck")
        return sorted((r["crawl_id"], r["page"], r["id"]) for r in layers.read_bronze(spark, f"{out}/bronze").collect())

    first = [(1, 7, 0, 1, 200, '[{"id": "old"}]'), (2, 7, 1, 1, 200, "[]"), (3, 8, 0, 1, 200, '[{"id": "x"}]'), (4, 8, 1, 1, 200, "[]")]
    assert run("a", first) == [(7, 0, "old"), (8, 0, "x")]
    assert run("b", [(5, 7, 0, 2, 200, '[{"id": "new"}]')]) == [(7, 0, "new"), (8, 0, "x")]
    assert run("c", [(6, 7, 0, 3, 500, None)]) == [(8, 0, "x")]


def test_ingest_reads_a_batch_once_and_judges_no_body_again(spark, tmp_path):
    from kegline.operators import responses as R
    from kegline.plans import layers

    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    runs = spark.createDataFrame([(7, 0, None, T0)], "crawl_id BIGINT, start_page BIGINT, resumed_from BIGINT, started_at TIMESTAMP")
    reads = spark.sparkContext.accumulator(0)

    def counted(crawl):
        reads.add(1)
        return crawl

    # Made-up responses: a key that comes twice, a missing body, a crawl that is not in the log, a row without a response.
    bodies = [(1, 7, 0, '[{"id": "a", "id": "b"}]'), (2, 7, 1, None), (3, 9, 0, "[1"), (None, None, None, None)]
    first = [(i, c, p, 1, 200, b, None, None, T0, T0, 1) for i, c, p, b in bodies]
    for name, rows in (("a", first), ("b", first[:2]), ("c", first[3:])):
        _drop(spark, src, name, rows)
    stream = S.read_stream(spark, src, S.RESPONSE_DDL).withColumn("crawl_id", F.udf(counted, "bigint").asNondeterministic()("crawl_id"))
    S.ingest_stream(stream, runs, out, f"{out}/ck")
    assert [(r["crawl_id"], r["page"], r["id"]) for r in layers.read_bronze(spark, f"{out}/bronze").collect()] == [(7, 0, "b")]
    assert reads.value <= 7
    stored = spark.read.parquet(f"{out}/seen")
    assert "body" not in R.attempt_flags(stored)._jdf.queryExecution().executedPlan().toString()
    facts = {r["response_id"]: (r["is_empty"], r["is_data"], r["json_type"]) for r in R.attempt_flags(stored).collect()}
    assert facts == {1: (False, True, "array"), 2: (True, False, None), 3: (False, False, None)}


def test_ingest_goes_on_with_responses_stored_without_facts(spark, tmp_path):
    from kegline.plans import layers

    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    runs = spark.createDataFrame([(7, 0, None, T0)], "crawl_id BIGINT, start_page BIGINT, resumed_from BIGINT, started_at TIMESTAMP")
    # Made-up responses: a page with one record, then the end of the crawl in two attempts.
    page, end, again = [(i, 7, p, i, 200, b, None, None, T0, T0, 1) for i, p, b in ((1, 0, '[{"id": "a"}]'), (2, 1, "[]"), (3, 1, "[]"))]
    spark.createDataFrame([page], tables.RESPONSE_DDL).write.partitionBy("crawl_id").parquet(f"{out}/seen")
    for name, row in (("a", end), ("b", again)):
        _drop(spark, src, name, [row])
        S.ingest_stream(S.read_stream(spark, src, S.RESPONSE_DDL), runs, out, f"{out}/ck")
        assert [r["id"] for r in layers.read_bronze(spark, f"{out}/bronze").collect()] == ["a"]
