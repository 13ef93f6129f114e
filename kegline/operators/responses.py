"""Logged page responses: retries, classification, crawl chains and records.

The raw log has one row per HTTP attempt, possibly logged twice. Everything
here avoids shuffling response bodies more than once:

* per-attempt flags (error, empty, data page, element count) are computed in
  the scan, so retries are resolved on narrow rows;
* crawl-level results (where a crawl ends, whether a chain is intact) are
  aggregates over those narrow rows, one row per crawl or chain, and are
  broadcast back after their size is checked;
* only the bodies of the pages that are finally kept travel through the one
  aggregate that picks the effective attempt, and their elements are
  exploded as VARIANT values by the parser that judged them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kegline.functions import body as B
from kegline.runtime import count_if_small, cut_lineage, maybe_broadcast

# A body that is JSON whitespace around one of [], {}, null, false, "" or a
# numeric zero. This is exactly the set of "empty" JSON values, so emptiness
# needs no full parse.
EMPTY_BODY_PATTERN = (
    r'^[ \t\n\r]*(\[[ \t\n\r]*\]|\{[ \t\n\r]*\}|null|false|""|-?0(\.0+)?([eE][+-]?[0-9]+)?)[ \t\n\r]*$'
)

ATTEMPT_ORDER = ["attempt", "fetched_at", "response_id"]


def empty_body(body: Column) -> Column:
    """Body is null, blank, or an empty JSON value."""
    return B.is_blank_body(body) | body.rlike(EMPTY_BODY_PATTERN)


# Facts needed to judge a page, as types of a stored table.
FLAGS_DDL = "is_error BOOLEAN, is_empty BOOLEAN, json_type STRING, n_elements INT, is_data BOOLEAN"


def with_flags(responses: DataFrame) -> DataFrame:
    """Adds is_error, is_empty, json_type, n_elements and is_data; each body is parsed once."""
    err = B.is_error(F.col("status_code"))
    return with_profile(responses).select(
        *responses.columns,
        err.alias("is_error"),
        (~err & empty_body(F.col("body"))).alias("is_empty"),
        "json_type", "n_elements",
        (~err & F.coalesce(F.col("all_objects"), F.lit(False))).alias("is_data"),
    )


def attempt_flags(responses: DataFrame) -> DataFrame:
    """Narrow per-attempt rows with the facts needed to judge pages.

    Responses that were stored ``with_flags`` keep them, and their bodies are not read.

    Columns: response_id, crawl_id, page, attempt, status_code, fetched_at,
    is_error, is_empty, json_type, n_elements, is_data.
    """
    flagged = responses if "is_data" in responses.columns else with_flags(responses)
    return flagged.select(
        "response_id", "crawl_id", "page", "attempt", "status_code", "fetched_at",
        "is_error", "is_empty", "json_type", "n_elements", "is_data",
    )


def with_profile(responses: DataFrame) -> DataFrame:
    """Adds json_type, n_elements and all_objects of each body, parsed once."""
    B.keep_last_of_repeated_keys(responses.sparkSession)
    return responses.withColumn("_p", B.profile()).select("*", "_p.*").drop("_p")


def effective(attempts: DataFrame, keys: tuple[str, ...] = ("crawl_id", "page")) -> DataFrame:
    """The attempt that counts for each page: highest attempt, then later
    fetched_at, then higher response_id. Logged copies are identical, so they
    need no separate de-duplication here.
    """
    carried = [c for c in attempts.columns if c not in keys]
    best = F.max_by(F.struct(*carried), F.struct(*ATTEMPT_ORDER)).alias("_e")
    return attempts.groupBy(*keys).agg(best).select(*keys, "_e.*")


def distinct_attempts(attempts: DataFrame) -> DataFrame:
    """One row per response_id (logged copies collapse map-side)."""
    cols = [c for c in attempts.columns if c != "response_id"]
    return attempts.groupBy("response_id").agg(*[F.first(c).alias(c) for c in cols])


def crawl_stops(eff: DataFrame) -> DataFrame:
    """Per crawl, the lowest page whose effective response is empty (null if none)."""
    return eff.groupBy("crawl_id").agg(F.min(F.when(F.col("is_empty"), F.col("page"))).alias("stop"))


@dataclass
class Chains:
    """Crawl-to-chain membership; ``small`` when it may be broadcast."""

    members: DataFrame
    small: bool


def crawl_chains(crawl_runs: DataFrame) -> Chains:
    """Resolve every crawl to its chain and the page range it supplies.

    A chain starts at a crawl with no ``resumed_from``; a crawl resuming a
    member joins the same chain. A page comes from the last crawl in order of
    resumption whose start_page is at or below it. So a member supplies the
    pages from its start up to the lowest start of those that resumed after it,
    which may be none. Columns: crawl_id, chain_id, chain_start, member_start,
    member_end (exclusive, null for the last).

    Each round doubles the distance looked back, so 64 rounds reach the start
    of any chain.
    """
    runs = crawl_runs.select("crawl_id", "resumed_from", "start_page", "started_at")
    small = count_if_small(runs) is not None
    links = runs.select("crawl_id", F.col("resumed_from").alias("up"), F.col("resumed_from").isNotNull().cast("long").alias("depth"))
    resolved = links
    for _ in range(64):
        parent = maybe_broadcast(resolved.select(F.col("crawl_id").alias("up"), F.col("up").alias("up2"), F.col("depth").alias("more")), small)
        step = cut_lineage(resolved.join(parent, "up", "left").select(
            "crawl_id", F.coalesce("up2", "up").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.col("up2").isNotNull().alias("_moved"),
        ))
        if step.where("_moved").limit(1).count() == 0:
            break
        resolved = step.drop("_moved")
    chain = resolved.select("crawl_id", F.coalesce("up", "crawl_id").alias("chain_id"), "depth")
    m = chain.join(maybe_broadcast(runs, small), "crawl_id")
    roots = runs.select(F.col("crawl_id").alias("chain_id"), F.col("start_page").alias("chain_start"))
    m = m.join(maybe_broadcast(roots, small), "chain_id")
    last_first = [F.desc(c) for c in ("depth", "started_at", "crawl_id")]
    later = Window.partitionBy("chain_id").orderBy(*last_first).rowsBetween(Window.unboundedPreceding, -1)
    m = m.select(
        "crawl_id", "chain_id", "chain_start", F.col("start_page").alias("member_start"), F.min("start_page").over(later).alias("member_end")
    )
    return Chains(m, small)


def chain_pages(eff: DataFrame, chains: Chains) -> DataFrame:
    """Effective pages assigned to their chain; pages a member does not supply are dropped."""
    m = maybe_broadcast(chains.members, chains.small)
    j = eff.join(m, "crawl_id")
    return j.where(
        (F.col("page") >= F.col("member_start"))
        & (F.col("member_end").isNull() | (F.col("page") < F.col("member_end")))
    )


def first_gaps(good: DataFrame, chains: DataFrame) -> DataFrame:
    """Per chain, the first page from its start on that is not in ``good`` (chain_id, page).

    A page is a candidate when the page before it is good, so the work is a
    join on (chain, page) and no chain is gathered in one task.
    """
    start = chains.select("chain_id", F.col("chain_start").alias("page"))
    candidates = start.unionByName(good.select("chain_id", (F.col("page") + 1).alias("page")))
    return candidates.join(good, ["chain_id", "page"], "left_anti").groupBy("chain_id").agg(F.min("page").alias("gap"))


def chain_verdicts(pages: DataFrame, chains: DataFrame) -> DataFrame:
    """Per chain: is it intact, and if not, which page breaks it?

    Going up from the chain's start, the first page that is not a data page
    decides: if it is empty, the collection ends there and the chain is intact.
    ``chains`` holds (chain_id, chain_start) of every chain to judge.

    Columns: chain_id, chain_start, end_page (lowest empty page), is_complete,
    n_records, first_bad_page, first_bad_status, reason ('missing', 'error' or
    'not_records').
    """
    pages = pages.where(F.col("page") >= F.col("chain_start")).drop("chain_start")
    good = pages.where(F.col("is_data") & ~F.col("is_empty")).select("chain_id", "page", "n_elements")
    ends = pages.where("is_empty").groupBy("chain_id").agg(F.min("page").alias("end_page"))
    gaps = first_gaps(good.select("chain_id", "page"), chains)
    n_records = good.join(gaps, "chain_id").where(F.col("page") < F.col("gap")).groupBy("chain_id").agg(
        F.sum("n_elements").alias("_n")
    )
    at_gap = pages.select("chain_id", F.col("page").alias("gap"), "status_code", "is_error", "is_empty")
    complete = F.coalesce(F.col("is_empty"), F.lit(False))
    reason = F.when(F.col("is_error").isNull(), "missing").when(F.col("is_error"), "error").otherwise("not_records")
    v = chains.join(gaps, "chain_id").join(at_gap, ["chain_id", "gap"], "left")
    return v.join(ends, "chain_id", "left").join(n_records, "chain_id", "left").select(
        "chain_id", "chain_start", "end_page", complete.alias("is_complete"),
        F.when(complete, F.coalesce("_n", F.lit(0))).cast("long").alias("n_records"),
        F.when(~complete, F.col("gap")).alias("first_bad_page"),
        F.when(~complete, F.col("status_code")).alias("first_bad_status"),
        F.when(~complete, reason).alias("reason"),
    )


def judge_chains(responses: DataFrame, chains: Chains) -> tuple[DataFrame, DataFrame]:
    """(pages, verdicts) of every chain with a response; both are narrow and stored once."""
    eff = cut_lineage(effective(attempt_flags(responses)))
    members = maybe_broadcast(chains.members, chains.small)
    logged = eff.select("crawl_id").distinct().join(members, "crawl_id").select("chain_id", "chain_start").distinct()
    pages = chain_pages(eff, chains)
    return pages, cut_lineage(chain_verdicts(pages, logged))


def elements(pages_with_body: DataFrame) -> DataFrame:
    """One row per record of each page whose body is an array of objects: adds ``pos`` and ``el`` (VARIANT)."""
    B.keep_last_of_repeated_keys(pages_with_body.sparkSession)
    return pages_with_body.select("*", F.posexplode(B.records()).alias("pos", "el")).drop("body")
