"""Paginated REST collections as Spark tables.

``fetch_pages`` turns a table of (endpoint, page) rows into a table of
responses: each task GETs its pages with retries and backoff, so the number
of partitions bounds the requests in flight. ``read_paginated`` reads a
collection of unknown length in waves of page numbers; every wave is written
to staging storage before it is judged. So later steps never call the API
again, a retried task re-fetches only its own pages, and a read that failed
goes on from the pages it has.

The HTTP call is a *transport*: a function
``(url, params, headers, timeout) -> (status_code, body, content_type, error)``.
The default uses the standard library.
"""

from __future__ import annotations

import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kegline.sources.files import read_table_or_empty

# Ship this module's code with each task, so Python workers need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Transport = Callable[[str, dict, dict, float], tuple]

RESPONSE_SCHEMA = (
    "endpoint STRING, page BIGINT, attempt INT, status_code INT, body STRING, content_type STRING, "
    "error STRING, fetched_at TIMESTAMP, elapsed_ms INT"
)

# Statuses worth retrying: rate limiting and server errors.
RETRY_STATUSES = (429, 500, 502, 503, 504)


def http_transport(url: str, params: dict, headers: dict, timeout: float) -> tuple:
    """GET with the standard library; HTTP errors are returned, not raised."""
    query = urllib.parse.urlencode(params)
    full = f"{url}{'&' if '?' in url else '?'}{query}" if query else url
    req = urllib.request.Request(full, headers=headers, method="GET")
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            raw = resp.read()
            return resp.status, raw.decode("utf-8", errors="replace") if raw else None, resp.headers.get("Content-Type"), None
    except urllib.error.HTTPError as exc:
        raw = exc.read()
        return exc.code, raw.decode("utf-8", errors="replace") if raw else None, exc.headers.get("Content-Type"), None
    except (urllib.error.URLError, TimeoutError, OSError) as exc:
        return None, None, None, f"{type(exc).__name__}: {exc}"


@dataclass
class RestSource:
    """Where and how to page through a collection."""

    base_url: str
    headers: dict = field(default_factory=dict)
    params: dict = field(default_factory=dict)
    timeout: float = 10.0
    per_page: int = 200
    start_page: int = 0
    max_pages: int | None = None
    concurrency: int = 8
    retries: int = 3
    backoff_seconds: float = 0.5
    transport: Transport = http_transport


# Characters of bodies a task holds before it hands them on.
BATCH_CHARS = 8_000_000

ARROW_SCHEMA = pa.schema([
    ("endpoint", pa.string()), ("page", pa.int64()), ("attempt", pa.int32()), ("status_code", pa.int32()),
    ("body", pa.string()), ("content_type", pa.string()), ("error", pa.string()),
    ("fetched_at", pa.timestamp("us", tz="UTC")), ("elapsed_ms", pa.int32()),
])


def _fetch_page(source: RestSource, endpoint: str | None, page: int) -> dict:
    """The last attempt at one page, after retries with growing pauses."""
    params = dict(source.params, per_page=source.per_page, page=page)
    attempt = 0
    while True:
        attempt += 1
        t0 = time.time()
        status, body, content_type, error = source.transport(
            f"{source.base_url}{endpoint or ''}", params, source.headers, source.timeout
        )
        elapsed = int((time.time() - t0) * 1000)
        if not (status is None or status in RETRY_STATUSES) or attempt > source.retries:
            return {
                "endpoint": endpoint, "page": page, "attempt": attempt, "status_code": status, "body": body,
                "content_type": content_type, "error": error, "fetched_at": int(t0 * 1_000_000), "elapsed_ms": elapsed,
            }
        time.sleep(source.backoff_seconds * (2 ** (attempt - 1)))


def _fetch_partition(source: RestSource) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for endpoint, page in zip(batch.column("endpoint").to_pylist(), batch.column("page").to_pylist()):
                rows.append(_fetch_page(source, endpoint, page))
                held += len(rows[-1]["body"] or "")
                if held >= BATCH_CHARS:
                    yield pa.RecordBatch.from_pylist(rows, ARROW_SCHEMA)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, ARROW_SCHEMA)

    return run


def fetch_pages(pages: DataFrame, source: RestSource) -> DataFrame:
    """One response row per (endpoint, page) row, fetched on the executors.

    ``pages`` needs columns ``endpoint`` (appended to ``base_url``; may be
    empty) and ``page``. It is spread over ``source.concurrency`` partitions,
    which bounds the number of requests in flight.
    """
    spread = pages.select(F.col("endpoint").cast("string"), F.col("page").cast("long")).repartition(
        source.concurrency, "endpoint", "page"
    )
    return spread.mapInArrow(_fetch_partition(source), RESPONSE_SCHEMA)


class PagingError(RuntimeError):
    """The collection could not be read to its end."""


def read_paginated(spark: SparkSession, source: RestSource, staging_dir: str, endpoint: str = "",
                   first_wave: int | None = None) -> DataFrame:
    """``read_collections`` for one endpoint, from ``source.start_page`` on."""
    only = spark.createDataFrame([(endpoint, source.start_page)], "endpoint STRING, start_page BIGINT")
    return read_collections(spark, source, only, staging_dir, first_wave)


def read_collections(spark: SparkSession, source: RestSource, endpoints: DataFrame, staging_dir: str,
                     first_wave: int | None = None) -> DataFrame:
    """Responses of all pages of the ``endpoints``, each up to its first empty page.

    Raises ``PagingError`` with the endpoint and page if any page stays in error. All other
    endpoints are read to their ends first. Pages received so far stay in ``staging_dir``,
    and a further call with that folder does not ask for them again.
    """
    responses, outcome = read_paginated_many(spark, source, endpoints, staging_dir, first_wave)
    failed = outcome.where(F.col("end_page").isNull()).orderBy("endpoint").limit(10).collect()
    if failed:
        raise PagingError("; ".join(
            f"page {r['failed_page']} of {r['endpoint'] or source.base_url} failed: status {r['status']} {r['error'] or ''}".strip() for r in failed))
    return responses


def _received(spark: SparkSession, staging_dir: str) -> DataFrame:
    """All staged responses, with the number of the run that received them."""
    ddl = f"{RESPONSE_SCHEMA}, is_error BOOLEAN, is_empty BOOLEAN, run INT, wave INT"
    return read_table_or_empty(spark, staging_dir, ddl)


def read_paginated_many(spark: SparkSession, source: RestSource, endpoints: DataFrame, staging_dir: str,
                        first_wave: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Page through many collections at once, each to its first empty page.

    ``endpoints`` has columns ``endpoint`` and, if not all start at ``source.start_page``,
    ``start_page``. Every wave fetches the next block of pages of all endpoints that are
    still open, in parallel, and stages it. Pages that an earlier run received into the same
    folder are not requested again, but those in error are. The outcome of a wave (first
    empty page, first failed page) is one row per open endpoint. An endpoint ends at its
    first empty page and fails at an error page before that. Reaching ``max_pages`` without
    an end raises ``PagingError``.

    Returns (responses of the pages before each finished endpoint's end, with ``run``,
    outcome per endpoint with ``end_page``, ``failed_page``, ``status``).
    """
    from kegline.operators.responses import empty_body

    size = first_wave or source.concurrency
    start = F.col("start_page") if "start_page" in endpoints.columns else F.lit(source.start_page)
    state = {r["endpoint"]: {"next": r["s"], "start": r["s"], "end": None, "bad": None}
             for r in endpoints.select("endpoint", start.alias("s")).distinct().collect()}
    run = (_received(spark, staging_dir).agg(F.max("run")).first()[0] or 0) + 1
    wave = 0
    while open_eps := [e for e, st in state.items() if st["end"] is None and st["bad"] is None]:
        ranges = []
        for e in open_eps:
            st = state[e]
            hi = st["next"] + size
            if source.max_pages is not None:
                hi = min(hi, st["start"] + source.max_pages)
            if hi <= st["next"]:
                raise PagingError(f"{e}: no empty page within max_pages={source.max_pages}")
            ranges.append((e, st["next"], hi))
            st["next"] = hi
        block = spark.createDataFrame(ranges, "endpoint STRING, lo BIGINT, hi BIGINT").select(
            "endpoint", F.explode(F.sequence(F.col("lo"), F.col("hi") - 1)).alias("page")
        )
        wanted = block
        if run > 1:
            have = _received(spark, staging_dir).where("run < {} and not is_error".format(run)).select("endpoint", "page")
            wanted = block.join(have, ["endpoint", "page"], "left_anti")
        err = F.col("status_code").isNull() | F.col("status_code").between(400, 599)
        fetched = fetch_pages(wanted, source).withColumn("is_error", err).withColumn("is_empty", ~err & empty_body(F.col("body")))
        fetched.write.mode("errorifexists").parquet(f"{staging_dir}/run={run}/wave={wave}")
        staged = _received(spark, staging_dir).where((F.col("run") == run) | ~F.col("is_error")).select(
            "endpoint", "page", "status_code", "error", "is_error", "is_empty")
        outcome = staged.join(block, ["endpoint", "page"], "left_semi").groupBy("endpoint").agg(
            F.min(F.when(F.col("is_empty"), F.col("page"))).alias("end"),
            F.min(F.when(F.col("is_error"), F.struct("page", "status_code", "error"))).alias("bad"),
        ).collect()
        for r in outcome:
            st = state[r["endpoint"]]
            bad, end = r["bad"], r["end"]
            if bad is not None and (end is None or bad["page"] < end):
                st["bad"] = (bad["page"], bad["status_code"], bad["error"])
            elif end is not None:
                st["end"] = end
        size, wave = size * 2, wave + 1
    result = spark.createDataFrame(
        [(e, st["end"], *(st["bad"] or (None, None, None))) for e, st in state.items()],
        "endpoint STRING, end_page BIGINT, failed_page BIGINT, status INT, error STRING",
    )
    done = result.where(F.col("end_page").isNotNull()).select("endpoint", "end_page")
    kept = _received(spark, staging_dir).where(~F.col("is_error")).join(F.broadcast(done), "endpoint").where(F.col("page") < F.col("end_page"))
    return kept.drop("end_page", "is_error", "is_empty", "wave"), result


def require_records(responses: DataFrame) -> None:
    """Raises ``PagingError`` unless every page is an array of objects."""
    from kegline.operators.responses import with_profile

    bad = with_profile(responses).where(~F.coalesce("all_objects", F.lit(False))).select("endpoint", "page").limit(1).collect()
    if bad:
        raise PagingError(f"page {bad[0]['page']} of {bad[0]['endpoint']} is not an array of records")


def records_of(responses: DataFrame) -> DataFrame:
    """Records of fetched pages, one row per array element, with page and position.

    Pages must be arrays of objects; anything else raises before records are
    returned, since a page that is not a list of records cannot be landed.
    """
    return _elements(responses).select("endpoint", "page", "pos", F.to_json("el").alias("record"))


def typed_records(responses: DataFrame, fields: dict[str, str]) -> DataFrame:
    """As ``records_of``, but with a column for each of the ``fields`` (name to type) and the ``run`` that received the page."""
    columns = [F.try_variant_get("el", f"$.{name}", kind).alias(name) for name, kind in fields.items()]
    return _elements(responses).select("endpoint", "page", "pos", *columns, "run")


def _elements(responses: DataFrame) -> DataFrame:
    from kegline.operators.responses import elements

    require_records(responses)
    return elements(responses).withColumn("pos", F.col("pos").cast("int"))
