"""Reports over the logged page responses of the crawls.

Rows sharing a ``response_id`` are copies of one attempt. Per-page work uses
the effective attempt (highest attempt, then later fetched_at, then higher
response_id). Bodies are only shuffled by jobs that return them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kegline.functions import body as B
from kegline.operators import responses as R
from kegline.runtime import count_if_small, cut_lineage, maybe_broadcast, run_dir
from kegline.sources import tables

NARROW = ["response_id", "crawl_id", "page", "attempt", "status_code", "fetched_at"]

# DuckDB helpers shared by the reference SQL below.
EFFECTIVE_SQL = """
WITH d AS (SELECT DISTINCT * FROM api_responses),
e AS (
  SELECT * EXCLUDE (rk) FROM (
    SELECT *, row_number() OVER (PARTITION BY crawl_id, page ORDER BY attempt DESC, fetched_at DESC, response_id DESC) AS rk
    FROM d) WHERE rk = 1
)
"""
IS_ERROR_SQL = "(status_code IS NULL OR status_code BETWEEN 400 AND 599)"


def effective_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (crawl, page): the effective attempt and how many attempts were made and failed."""
    raw = tables.responses(spark, data_dir).select(*NARROW)
    per_id = raw.groupBy("crawl_id", "page", "response_id").agg(
        F.first("attempt").alias("attempt"), F.first("status_code").alias("status_code"),
        F.first("fetched_at").alias("fetched_at"),
    )
    err = B.is_error(F.col("status_code"))
    agg = per_id.groupBy("crawl_id", "page").agg(
        F.max_by(F.struct("response_id", "attempt", "status_code"), F.struct(*R.ATTEMPT_ORDER)).alias("e"),
        F.count("*").alias("n_attempts"),
        F.count(F.when(err, 1)).alias("_n_err"),
    )
    eff_err = B.is_error(F.col("e.status_code"))
    return agg.select(
        "crawl_id", "page", "e.response_id", "e.attempt", "e.status_code", "n_attempts",
        (F.col("_n_err") - F.when(eff_err, 1).otherwise(0)).cast("long").alias("n_failed"),
    )


EFFECTIVE_RESPONSES_SQL = EFFECTIVE_SQL + f"""
, c AS (
  SELECT crawl_id, page, count(*) AS n_attempts, count(*) FILTER (WHERE {IS_ERROR_SQL}) AS n_err
  FROM (SELECT DISTINCT response_id, crawl_id, page, status_code FROM api_responses) GROUP BY ALL
)
SELECT e.crawl_id, e.page, e.response_id, e.attempt, e.status_code, c.n_attempts,
       c.n_err - CASE WHEN e.status_code IS NULL OR e.status_code BETWEEN 400 AND 599 THEN 1 ELSE 0 END AS n_failed
FROM e JOIN c USING (crawl_id, page)
"""


def decode_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct response classified as error, JSON or text, with scan-ending flag."""
    err = B.is_error(F.col("status_code"))
    rows = R.with_profile(tables.responses(spark, data_dir)).select(
        "response_id", "crawl_id", "page", "attempt", "status_code",
        F.when(err, "error").when(F.col("json_type").isNotNull(), "json").otherwise("text").alias("kind"),
        (~err & R.empty_body(F.col("body"))).alias("is_empty"),
        "n_elements",
    )
    return rows.dropDuplicates(["response_id"])


def pages_until_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crawl, the effective responses of the pages before its first empty page."""
    raw = tables.responses(spark, data_dir)
    flags = raw.select(*NARROW, (~B.is_error(F.col("status_code")) & R.empty_body(F.col("body"))).alias("is_empty"))
    stops = R.crawl_stops(R.effective(flags))
    small = count_if_small(stops) is not None
    kept = raw.join(maybe_broadcast(stops, small), "crawl_id").where(
        F.col("stop").isNull() | (F.col("page") < F.col("stop"))
    )
    eff = R.effective(kept.select(*NARROW, "body"))
    return eff.select("crawl_id", "page", "response_id", "status_code", "body")


def flatten_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of every intact data page, one row per element, as JSON text."""
    el = _data_elements(spark, data_dir)
    return el.select("crawl_id", "page", F.col("pos").cast("int").alias("pos"), F.to_json("el").alias("record"))


QUARANTINE_DDL = "response_id BIGINT, crawl_id BIGINT, page BIGINT, attempt INT, status_code INT, reason STRING, body STRING"


def bad_pages(responses: DataFrame) -> DataFrame:
    """Non-error, non-empty responses that are not an array of objects, with a reason."""
    err = B.is_error(F.col("status_code"))
    reason = (
        F.when(F.col("json_type").isNull(), "not_json")
        .when(F.col("json_type") != "array", "not_array")
        .when(~F.col("all_objects"), "non_object_element")
    )
    rows = R.with_profile(responses.where(~err & ~R.empty_body(F.col("body")))).select(
        "response_id", "crawl_id", "page", "attempt", "status_code", reason.alias("reason"), "body"
    )
    return rows.where(F.col("reason").isNotNull()).dropDuplicates(["response_id"])


def quarantine_bad_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bad responses (with body and reason) to a quarantine table; return it."""
    path = f"{run_dir(spark, 'quarantine')}/responses"
    bad_pages(tables.responses(spark, data_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.schema(QUARANTINE_DDL).parquet(path).drop("body")


def crawl_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crawl: attempts, errors, end page, records fetched and a completeness verdict."""
    raw = tables.responses(spark, data_dir)
    runs = tables.crawl_runs(spark, data_dir).select("crawl_id", "start_page", F.col("state").alias("logged_state"))
    small = count_if_small(runs) is not None
    flags = cut_lineage(R.attempt_flags(raw))  # narrow; bodies are parsed once
    counts = R.distinct_attempts(flags.select("response_id", "crawl_id", "is_error")).groupBy("crawl_id").agg(
        F.count("*").alias("n_attempts"), F.count(F.when(F.col("is_error"), 1)).alias("n_errors")
    )
    eff = R.effective(flags).join(maybe_broadcast(runs, small), "crawl_id", "left")
    ends = eff.groupBy("crawl_id").agg(
        F.min(F.when(F.col("is_empty") & (F.col("page") >= F.col("start_page")), F.col("page"))).alias("end_page")
    )
    small_ends = small  # one row per crawl of the log, bounded like the crawl table
    below = eff.join(maybe_broadcast(ends, small_ends), "crawl_id").where(
        F.col("end_page").isNull() | (F.col("page") < F.col("end_page"))
    )
    in_range = (F.col("page") >= F.col("start_page"))
    stats = below.groupBy("crawl_id").agg(
        F.sum(F.when(F.col("is_data"), F.col("n_elements")).otherwise(0)).alias("n_records"),
        F.count(F.when(in_range & F.col("is_data"), 1)).alias("_ok_pages"),
    )
    out = counts.join(ends, "crawl_id", "left").join(stats, "crawl_id", "left").join(
        maybe_broadcast(runs, small), "crawl_id", "left"
    )
    complete = F.coalesce(F.col("_ok_pages"), F.lit(0)) == (F.col("end_page") - F.col("start_page"))
    verdict = F.when(F.col("end_page").isNull(), "incomplete").when(complete, "complete").otherwise("invalid")
    return out.select(
        "crawl_id", "n_attempts", "n_errors", "end_page",
        F.coalesce(F.col("n_records"), F.lit(0)).cast("long").alias("n_records"),
        verdict.alias("verdict"), "logged_state",
    )


def page_gap_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages never requested between a crawl's start page and its highest requested page."""
    raw = tables.responses(spark, data_dir).select("crawl_id", "page")
    runs = tables.crawl_runs(spark, data_dir).select("crawl_id", "start_page")
    small = count_if_small(runs) is not None
    present = raw.distinct()
    span = present.groupBy("crawl_id").agg(F.max("page").alias("hi")).join(maybe_broadcast(runs, small), "crawl_id")
    expected = span.where(F.col("hi") >= F.col("start_page")).select(
        "crawl_id", F.explode(F.sequence(F.col("start_page"), F.col("hi"))).alias("page")
    )
    missing = expected.join(present, ["crawl_id", "page"], "left_anti")
    return missing.select("crawl_id", F.col("page").alias("missing_page"))


PAGE_GAP_CHECK_SQL = """
WITH p AS (SELECT DISTINCT crawl_id, page FROM api_responses),
s AS (SELECT crawl_id, max(page) AS hi FROM p GROUP BY 1),
x AS (SELECT s.crawl_id, unnest(range(c.start_page, s.hi + 1)) AS page FROM s JOIN crawl_runs c USING (crawl_id))
SELECT crawl_id, page AS missing_page FROM x ANTI JOIN p USING (crawl_id, page)
"""


def short_page_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data pages with fewer records than requested that are followed by more data pages."""
    raw = tables.responses(spark, data_dir)
    runs = tables.crawl_runs(spark, data_dir).select("crawl_id", "per_page")
    small = count_if_small(runs) is not None
    eff = R.effective(R.attempt_flags(raw))
    data = eff.where(F.col("is_data") & (F.col("n_elements") >= 1))
    last = data.groupBy("crawl_id").agg(F.max("page").alias("_last"))
    out = data.join(maybe_broadcast(last, small), "crawl_id").join(maybe_broadcast(runs, small), "crawl_id")
    out = out.where((F.col("n_elements") < F.col("per_page")) & (F.col("page") < F.col("_last")))
    return out.select("crawl_id", "page", F.col("n_elements").cast("int").alias("n_records"), F.col("per_page").cast("int"))


# Percentiles reported per crawl, in percent.
LATENCY_PERCENTS = (50, 95, 99)


def response_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact nearest-rank duration percentiles per crawl.

    Works on the histogram of (crawl, duration) counts, so a crawl's window
    covers its distinct durations, never its individual requests.
    """
    raw = tables.responses(spark, data_dir).select("response_id", "crawl_id", "elapsed_ms").where(
        F.col("elapsed_ms").isNotNull()
    )
    per_id = raw.groupBy("response_id").agg(F.first("crawl_id").alias("crawl_id"), F.first("elapsed_ms").alias("ms"))
    hist = per_id.groupBy("crawl_id", "ms").agg(F.count("*").alias("c"))
    w = Window.partitionBy("crawl_id").orderBy("ms").rowsBetween(Window.unboundedPreceding, 0)
    hist = hist.withColumn("cum", F.sum("c").over(w)).withColumn(
        "n", F.sum("c").over(Window.partitionBy("crawl_id"))
    )
    aggs = [
        # nearest rank ceil(q * n) in integer arithmetic
        F.min(F.when(F.col("cum") * 100 >= F.col("n") * q, F.col("ms"))).alias(f"p{q}")
        for q in LATENCY_PERCENTS
    ]
    return hist.groupBy("crawl_id").agg(
        F.first("n").alias("n"), *aggs, F.max("ms").alias("max_ms")
    ).select("crawl_id", F.col("n").cast("long"), *[F.col(f"p{q}").cast("int") for q in LATENCY_PERCENTS], F.col("max_ms").cast("int"))


RESPONSE_LATENCY_PERCENTILES_SQL = """
WITH v AS (SELECT DISTINCT response_id, crawl_id, elapsed_ms FROM api_responses WHERE elapsed_ms IS NOT NULL),
r AS (SELECT crawl_id, elapsed_ms, row_number() OVER (PARTITION BY crawl_id ORDER BY elapsed_ms) AS rn,
             count(*) OVER (PARTITION BY crawl_id) AS n FROM v)
SELECT crawl_id, any_value(n) AS n,
  min(elapsed_ms) FILTER (WHERE rn * 100 >= n * 50) AS p50,
  min(elapsed_ms) FILTER (WHERE rn * 100 >= n * 95) AS p95,
  min(elapsed_ms) FILTER (WHERE rn * 100 >= n * 99) AS p99,
  max(elapsed_ms) AS max_ms
FROM r GROUP BY crawl_id
"""

# Rank accuracy of the approximate percentiles: rank error at most n / ACCURACY.
APPROX_ACCURACY = 10_000


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50/p90/p99 of durations per status class (bounded-memory sketches)."""
    raw = tables.responses(spark, data_dir).select("response_id", "status_code", "elapsed_ms").where(
        F.col("elapsed_ms").isNotNull()
    )
    per_id = raw.groupBy("response_id").agg(F.first("status_code").alias("status_code"), F.first("elapsed_ms").alias("ms"))
    q = F.percentile_approx("ms", [0.5, 0.9, 0.99], APPROX_ACCURACY)
    out = per_id.groupBy(B.status_class(F.col("status_code")).alias("status_class")).agg(
        F.count("*").alias("n"), q.alias("q")
    )
    return out.select("status_class", "n", *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def late_response_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct responses logged more than an hour after they arrived."""
    raw = tables.responses(spark, data_dir).select("response_id", "crawl_id", "page", "fetched_at", "logged_at")
    late = raw.where(F.col("logged_at") > F.col("fetched_at") + F.expr("INTERVAL 1 HOUR"))
    secs = (F.unix_micros("logged_at") - F.unix_micros("fetched_at")) / F.lit(1_000_000.0)
    return late.dropDuplicates(["response_id"]).withColumn("lateness_seconds", secs)


LATE_RESPONSE_REPORT_SQL = """
SELECT DISTINCT response_id, crawl_id, page, fetched_at, logged_at,
       (epoch_us(logged_at) - epoch_us(fetched_at)) / 1e6 AS lateness_seconds
FROM api_responses WHERE logged_at > fetched_at + INTERVAL 1 HOUR
"""

SESSION_GAP_SECONDS = 30 * 60


def crawl_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of each crawl's requests, split at pauses over thirty minutes.

    Two requests in the same 30-minute bucket are less than 30 minutes apart,
    so a session can only start at the first request of a bucket. Requests are
    summarised per (crawl, bucket) and sessions are found over those
    summaries; no crawl's requests are ever sorted in one task.
    """
    raw = tables.responses(spark, data_dir).select("response_id", "crawl_id", "page", "fetched_at")
    per_id = raw.groupBy("response_id").agg(
        F.first("crawl_id").alias("crawl_id"), F.first("page").alias("page"), F.first("fetched_at").alias("t")
    )
    us = F.unix_micros("t")
    buckets = per_id.groupBy("crawl_id", F.floor(us / F.lit(SESSION_GAP_SECONDS * 1_000_000)).alias("b")).agg(
        F.min("t").alias("t0"), F.max("t").alias("t1"), F.count("*").alias("n"),
        F.min("page").alias("p0"), F.max("page").alias("p1"),
    )
    w = Window.partitionBy("crawl_id").orderBy("b")
    gap = F.unix_micros("t0") - F.unix_micros(F.lag("t1").over(w))
    starts = buckets.withColumn("_start", F.when(gap.isNull() | (gap > SESSION_GAP_SECONDS * 1_000_000), 1).otherwise(0))
    numbered = starts.withColumn("session_no", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("crawl_id", "session_no").agg(
        F.min("t0").alias("session_start"), F.max("t1").alias("session_end"), F.sum("n").alias("n_attempts"),
        F.min("p0").alias("min_page"), F.max("p1").alias("max_page"),
    ).select("crawl_id", F.col("session_no").cast("int"), "session_start", "session_end",
             F.col("n_attempts").cast("long"), "min_page", "max_page")


CRAWL_SESSIONS_SQL = """
WITH d AS (SELECT DISTINCT response_id, crawl_id, page, fetched_at FROM api_responses),
g AS (SELECT *, CASE WHEN lag(fetched_at) OVER w IS NULL
                       OR epoch_us(fetched_at) - epoch_us(lag(fetched_at) OVER w) > 1800000000 THEN 1 ELSE 0 END AS st
      FROM d WINDOW w AS (PARTITION BY crawl_id ORDER BY fetched_at, response_id)),
s AS (SELECT *, sum(st) OVER (PARTITION BY crawl_id ORDER BY fetched_at, response_id ROWS UNBOUNDED PRECEDING) AS sn FROM g)
SELECT crawl_id, CAST(sn AS INTEGER) AS session_no, min(fetched_at) AS session_start, max(fetched_at) AS session_end,
       count(*) AS n_attempts, min(page) AS min_page, max(page) AS max_page
FROM s GROUP BY crawl_id, sn
"""


# ---------------------------------------------------------------- pages to request again

def refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages to request again so that rejected crawl chains become whole.

    A chain's pages run from its start to before its lowest empty page, or to
    the page after the last one with a response if none is empty. Each of them
    that is not a data page is listed with the reason.
    """
    runs = tables.crawl_runs(spark, data_dir)
    pages, verdicts = R.judge_chains(tables.responses(spark, data_dir), R.crawl_chains(runs))
    pages = pages.where(F.col("page") >= F.col("chain_start"))
    last = pages.groupBy("chain_id").agg(F.max("page").alias("_last"))
    end = F.coalesce(F.col("end_page") - 1, F.col("_last") + 1, F.col("chain_start"))
    broken = verdicts.where("not is_complete").join(last, "chain_id", "left").where(end >= F.col("chain_start"))
    wanted = broken.select("chain_id", F.explode(F.sequence("chain_start", end)).alias("page"))
    reason = F.when(F.col("is_error").isNull(), "missing").when(F.col("is_error"), "error").otherwise("not_records")
    todo = wanted.join(pages.select("chain_id", "page", "is_error", "is_data"), ["chain_id", "page"], "left").where(
        ~F.coalesce("is_data", F.lit(False))
    )
    first = runs.select(F.col("crawl_id").alias("chain_id"), "endpoint", "per_page")
    return todo.join(first, "chain_id").select(
        F.col("chain_id").alias("crawl_id"), "endpoint", "per_page", "page", reason.alias("reason")
    )


# ---------------------------------------------------------------- record keys

def _data_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = tables.responses(spark, data_dir).select(*NARROW, "body")
    eff = R.effective(raw)
    return R.elements(eff.where(~B.is_error(F.col("status_code"))).select("crawl_id", "page", "body"))


def _element_keys(el: DataFrame) -> DataFrame:
    """(crawl_id, key, value) for every top-level key of every element."""
    return el.selectExpr("crawl_id", "explode(cast(el as map<string, variant>)) AS (key, value)")


def infer_record_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column types the silver step would infer for the records of intact data pages."""
    kv = _element_keys(_data_elements(spark, data_dir))
    sch = F.expr("schema_of_variant(value)")
    is_null = F.expr("is_variant_null(value)")
    fits_long = F.expr("try_variant_get(value, '$', 'bigint')").isNotNull()
    scale = F.regexp_extract(sch, r"^DECIMAL\(\d+,(\d+)\)$", 1)
    t = (
        F.when(is_null, "null")
        .when(sch == "STRING", "string")
        .when(sch == "BOOLEAN", "boolean")
        .when(sch.startswith("OBJECT"), "struct")
        .when(sch.startswith("ARRAY"), "array")
        .when(sch.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), "int")
        .when(sch.isin("DOUBLE", "FLOAT"), "double")
        # VARIANT keeps 1.50 as DECIMAL(3,2) and 1.0 as DECIMAL(1,0); an integer
        # literal that fits 64 bits is never a decimal, so those are fractions.
        .when(sch.startswith("DECIMAL") & ((scale != "0") | fits_long), "double")
        .when(sch.startswith("DECIMAL"), "bigdec")
        .otherwise("string")
    )
    typed = kv.select(F.col("key").alias("key_name"), t.alias("t"))

    def has(name: str):
        return F.max(F.when(F.col("t") == name, 1).otherwise(0))

    agg = typed.groupBy("key_name").agg(
        F.count("*").alias("n_present"),
        F.count(F.when(F.col("t") == "null", 1)).alias("n_null"),
        *[has(n).alias(f"_{n}") for n in ("string", "boolean", "struct", "array", "int", "double", "bigdec")],
    )
    kinds = F.col("_string") + F.col("_boolean") + F.col("_struct") + F.col("_array") + F.greatest("_int", "_double", "_bigdec")
    numeric_only = (F.greatest("_int", "_double", "_bigdec") == 1) & (kinds == 1)
    spark_type = (
        F.when(kinds == 0, "STRING")
        .when(kinds > 1, "STRING")
        .when(F.col("_string") == 1, "STRING")
        .when(numeric_only & (F.col("_double") == 1), "DOUBLE")
        .when(numeric_only & (F.col("_bigdec") == 1), "DECIMAL")
        .when(numeric_only, "BIGINT")
        .when(F.col("_boolean") == 1, "BOOLEAN")
        .when(F.col("_struct") == 1, "STRUCT")
        .otherwise("ARRAY")
    )
    return agg.select("key_name", spark_type.alias("spark_type"), "n_present", "n_null")


def schema_drift_by_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record keys that appear or disappear between consecutive crawls of an endpoint."""
    found = _data_elements(spark, data_dir).selectExpr(
        "crawl_id", "explode_outer(map_keys(cast(el as map<string, variant>))) AS key_name"
    ).distinct()  # a crawl of records without keys still counts as a crawl
    keys = found.where(F.col("key_name").isNotNull())
    runs = tables.crawl_runs(spark, data_dir).select("crawl_id", "endpoint", "started_at")
    small = count_if_small(runs) is not None
    crawls = found.select("crawl_id").distinct().join(maybe_broadcast(runs, small), "crawl_id")
    w = Window.partitionBy("endpoint").orderBy("started_at", "crawl_id")
    pairs = crawls.select("crawl_id", F.lag("crawl_id").over(w).alias("prev_crawl_id")).where(
        F.col("prev_crawl_id").isNotNull()
    )
    cur = keys.join(maybe_broadcast(pairs, small), "crawl_id").withColumn("_cur", F.lit(True))
    prev = keys.withColumnRenamed("crawl_id", "prev_crawl_id").join(
        maybe_broadcast(pairs, small), "prev_crawl_id"
    ).withColumn("_prev", F.lit(True))
    both = cur.join(prev, ["crawl_id", "prev_crawl_id", "key_name"], "full_outer")
    change = F.when(F.col("_prev").isNull(), "added").when(F.col("_cur").isNull(), "removed")
    return both.select("crawl_id", "prev_crawl_id", "key_name", change.alias("change")).where(F.col("change").isNotNull())


# ---------------------------------------------------------------- reference SQL over the flags

# DuckDB regex for an empty JSON value (the same set as the job's pattern).
EMPTY_JSON_RE = r'[ \t\n\r]*(\[[ \t\n\r]*\]|\{[ \t\n\r]*\}|null|false|""|-?0(\.0+)?([eE][+-]?[0-9]+)?)[ \t\n\r]*'

# DuckDB: distinct responses with their flags (``g``) and the effective
# response per crawl page (``e``).
FLAGS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM api_responses),
f AS (
  SELECT *, (status_code IS NULL OR status_code BETWEEN 400 AND 599) AS is_error,
         coalesce(json_valid(body), false) AS valid,
         CASE WHEN coalesce(json_valid(body), false) THEN json_type(body) END AS jt
  FROM d
), g AS (
  SELECT *,
    NOT is_error AND (body IS NULL OR regexp_full_match(body, '[ \\t\\n\\r]*') OR regexp_full_match(body, '{EMPTY_JSON_RE}')) AS is_empty,
    CASE WHEN jt = 'ARRAY' THEN json_array_length(body) END AS n_el,
    coalesce(CASE WHEN jt = 'ARRAY' THEN coalesce(list_bool_and(list_transform(json_extract(body, '$[*]'),
                                                   lambda x: json_type(x) = 'OBJECT')), true) END, false) AS all_obj
  FROM f
), e AS (
  SELECT * EXCLUDE (rk) FROM (
    SELECT *, row_number() OVER (PARTITION BY crawl_id, page ORDER BY attempt DESC, fetched_at DESC, response_id DESC) AS rk
    FROM g) WHERE rk = 1
)
"""

DECODE_RESPONSES_SQL = FLAGS_SQL + """
SELECT response_id, crawl_id, page, attempt, status_code,
       CASE WHEN is_error THEN 'error' WHEN valid THEN 'json' ELSE 'text' END AS kind, is_empty,
       CAST(n_el AS INTEGER) AS n_elements
FROM g
"""

PAGES_UNTIL_EMPTY_SQL = FLAGS_SQL + """
, s AS (SELECT crawl_id, min(page) FILTER (WHERE is_empty) AS stop FROM e GROUP BY crawl_id)
SELECT crawl_id, page, response_id, status_code, body FROM e JOIN s USING (crawl_id)
WHERE stop IS NULL OR page < stop
"""

QUARANTINE_BAD_PAGES_SQL = FLAGS_SQL + """
SELECT response_id, crawl_id, page, attempt, status_code,
       CASE WHEN NOT valid THEN 'not_json' WHEN jt <> 'ARRAY' THEN 'not_array' ELSE 'non_object_element' END AS reason
FROM g WHERE NOT is_error AND NOT is_empty AND NOT all_obj
"""

SHORT_PAGE_CHECK_SQL = FLAGS_SQL + """
, data AS (SELECT * FROM e WHERE NOT is_error AND all_obj AND n_el >= 1),
last AS (SELECT crawl_id, max(page) AS lp FROM data GROUP BY crawl_id)
SELECT d.crawl_id, d.page, CAST(d.n_el AS INTEGER) AS n_records, r.per_page
FROM data d JOIN last USING (crawl_id) JOIN crawl_runs r USING (crawl_id)
WHERE d.n_el < r.per_page AND d.page < last.lp
"""

CRAWL_HEALTH_REPORT_SQL = FLAGS_SQL + """
, att AS (SELECT crawl_id, count(*) AS n_attempts, count(*) FILTER (WHERE is_error) AS n_errors FROM g GROUP BY crawl_id),
er AS (SELECT e.*, r.start_page FROM e LEFT JOIN crawl_runs r USING (crawl_id)),
ends AS (SELECT crawl_id, min(page) FILTER (WHERE is_empty AND page >= start_page) AS end_page FROM er GROUP BY crawl_id),
st AS (SELECT er.crawl_id,
              sum(CASE WHEN NOT is_error AND all_obj THEN n_el ELSE 0 END) AS n_records,
              count(*) FILTER (WHERE page >= start_page AND NOT is_error AND all_obj) AS ok
       FROM er JOIN ends USING (crawl_id) WHERE end_page IS NULL OR page < end_page GROUP BY er.crawl_id)
SELECT a.crawl_id, a.n_attempts, a.n_errors, ends.end_page, coalesce(st.n_records, 0) AS n_records,
       CASE WHEN ends.end_page IS NULL THEN 'incomplete'
            WHEN coalesce(st.ok, 0) = ends.end_page - r.start_page THEN 'complete' ELSE 'invalid' END AS verdict,
       r.state AS logged_state
FROM att a LEFT JOIN ends USING (crawl_id) LEFT JOIN st USING (crawl_id) LEFT JOIN crawl_runs r USING (crawl_id)
"""

# DuckDB: bronze rows of intact chains (a chain is a crawl and the crawls
# resuming it), as ``bronze``.
BRONZE_SQL = FLAGS_SQL + """
, runs AS (SELECT crawl_id, coalesce(resumed_from, crawl_id) AS chain_id, start_page, started_at FROM crawl_runs),
m AS (SELECT r.crawl_id, r.chain_id, root.start_page AS chain_start, r.started_at,
             CASE WHEN r.crawl_id = r.chain_id THEN root.start_page ELSE r.start_page END AS member_start
      FROM runs r JOIN crawl_runs root ON root.crawl_id = r.chain_id),
m2 AS (SELECT *, lead(member_start) OVER (PARTITION BY chain_id
              ORDER BY crawl_id <> chain_id, member_start, started_at, crawl_id) AS member_end FROM m),
p AS (SELECT m2.chain_id, m2.chain_start, e.* FROM e JOIN m2 USING (crawl_id)
      WHERE e.page >= m2.member_start AND (m2.member_end IS NULL OR e.page < m2.member_end)),
ends AS (SELECT chain_id, any_value(chain_start) AS cs, min(page) FILTER (WHERE is_empty) AS end_page FROM p GROUP BY chain_id),
ok AS (SELECT ends.chain_id, ends.end_page FROM ends
       LEFT JOIN p ON p.chain_id = ends.chain_id AND p.page < ends.end_page AND NOT p.is_error AND p.all_obj
       WHERE ends.end_page IS NOT NULL GROUP BY ends.chain_id, ends.end_page, ends.cs
       HAVING count(p.page) = ends.end_page - ends.cs),
el AS (SELECT p.chain_id AS crawl_id, p.page, unnest(range(json_array_length(p.body)::BIGINT)) AS pos, p.body
       FROM p JOIN ok ON ok.chain_id = p.chain_id AND p.page < ok.end_page),
bronze AS (
  SELECT crawl_id, page, CAST(pos AS INTEGER) AS pos,
""" + ",\n".join(
    f"    json_extract_string(body, '$[' || pos || '].{n}') AS {n}" if t == "string"
    else f"    TRY_CAST(json_extract_string(body, '$[' || pos || '].{n}') AS DOUBLE) AS {n}"
    for n, t in [
        ("id", "string"), ("name", "string"), ("brewery_type", "string"), ("address_1", "string"),
        ("address_2", "string"), ("address_3", "string"), ("city", "string"), ("state_province", "string"),
        ("postal_code", "string"), ("country", "string"), ("longitude", "double"), ("latitude", "double"),
        ("phone", "string"), ("website_url", "string"), ("state", "string"), ("street", "string"),
    ]
) + """
  FROM el
)
"""

INGEST_TO_BRONZE_SQL = BRONZE_SQL + "SELECT * FROM bronze"

RESUME_STOPPED_CRAWL_SQL = BRONZE_SQL + """
SELECT crawl_id, page, pos, id, name, brewery_type, country FROM bronze
WHERE crawl_id IN (SELECT resumed_from FROM crawl_runs WHERE resumed_from IS NOT NULL)
"""

FULL_REFRESH_SQL = BRONZE_SQL + """
SELECT brewery_type, nullif(country, '') AS country, count(*) AS brewery_count FROM bronze GROUP BY 1, 2
"""

STREAMING_INGEST_RESPONSES_SQL = BRONZE_SQL + """
SELECT crawl_id, page, pos, id, name, brewery_type, country FROM bronze
"""

# DuckDB: top-level keys of every element of every intact data page, as ``kv``.
ELEMENT_KEYS_SQL = FLAGS_SQL + """
, el AS (SELECT crawl_id, unnest(json_extract(body, '$[*]')) AS x FROM e WHERE NOT is_error AND all_obj),
kv AS (SELECT crawl_id, x, unnest(json_keys(x)) AS k FROM el)
"""

INFER_RECORD_SCHEMA_SQL = ELEMENT_KEYS_SQL + """
, t AS (SELECT k, json_type(x, '$."' || k || '"') AS jt FROM kv),
a AS (SELECT k, count(*) AS n_present, count(*) FILTER (WHERE jt = 'NULL') AS n_null,
             bool_or(jt = 'VARCHAR') AS s, bool_or(jt IN ('BIGINT', 'UBIGINT')) AS i, bool_or(jt = 'DOUBLE') AS dbl,
             bool_or(jt = 'HUGEINT') AS big, bool_or(jt = 'BOOLEAN') AS b, bool_or(jt = 'OBJECT') AS o,
             bool_or(jt = 'ARRAY') AS arr
      FROM t GROUP BY k),
c AS (SELECT *, s::INT + b::INT + o::INT + arr::INT + (i OR dbl OR big)::INT AS kinds FROM a)
SELECT k AS key_name,
       CASE WHEN kinds <> 1 OR s THEN 'STRING' WHEN dbl THEN 'DOUBLE' WHEN big THEN 'DECIMAL' WHEN i THEN 'BIGINT'
            WHEN b THEN 'BOOLEAN' WHEN o THEN 'STRUCT' ELSE 'ARRAY' END AS spark_type,
       n_present, n_null
FROM c
"""

SCHEMA_DRIFT_BY_CRAWL_SQL = ELEMENT_KEYS_SQL + """
, ks AS (SELECT DISTINCT crawl_id, k FROM kv),
cr AS (SELECT c.crawl_id, lag(c.crawl_id) OVER (PARTITION BY c.endpoint ORDER BY c.started_at, c.crawl_id) AS prev_crawl_id
       FROM crawl_runs c WHERE c.crawl_id IN (SELECT crawl_id FROM el)),
pairs AS (SELECT * FROM cr WHERE prev_crawl_id IS NOT NULL)
SELECT p.crawl_id, p.prev_crawl_id, k AS key_name, 'added' AS change
FROM pairs p JOIN ks a ON a.crawl_id = p.crawl_id
WHERE NOT EXISTS (SELECT 1 FROM ks b WHERE b.crawl_id = p.prev_crawl_id AND b.k = a.k)
UNION ALL
SELECT p.crawl_id, p.prev_crawl_id, k AS key_name, 'removed' AS change
FROM pairs p JOIN ks b ON b.crawl_id = p.prev_crawl_id
WHERE NOT EXISTS (SELECT 1 FROM ks a WHERE a.crawl_id = p.crawl_id AND a.k = b.k)
"""
