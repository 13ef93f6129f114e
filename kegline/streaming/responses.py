"""Structured Streaming jobs over the response log and the landed records.

Sources are folders of Parquet files picked up in arrival order (``readStream``
with a fixed schema). Every job writes through a checkpoint folder so a
restarted query resumes where it stopped, with no lost or repeated output.

Rows whose ``response_id`` is null carry no response: a replay may append
them with a late ``fetched_at`` to advance event time at the end of input
(closing the last windows). They are never counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kegline.functions import body as B
from kegline.sources import tables
from kegline.sources.files import exists, read_table, write_table

RESPONSE_DDL = tables.RESPONSE_DDL
RECORD_DDL = tables.RECORD_DDL


def read_stream(spark: SparkSession, source_dir: str, ddl: str, files_per_batch: int = 1) -> DataFrame:
    """A streaming DataFrame over Parquet files arriving in ``source_dir``."""
    return (
        spark.readStream.schema(ddl)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(source_dir)
    )


def _run(writer, checkpoint: str, until_done: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if until_done:
        writer = writer.trigger(availableNow=True)
    q = writer.start()
    if until_done:
        q.awaitTermination()
    return q


def write_batch(batch: DataFrame, sink: str, batch_id: int) -> None:
    """Write a micro-batch as its own partition, which a replay of the batch replaces."""
    write_table(batch.withColumn("batch_id", F.lit(batch_id)), sink, partition_by="batch_id", values=[])


# ---------------------------------------------------------------- dedup

def dedup_responses(stream: DataFrame, sink: str, checkpoint: str, until_done: bool = True) -> StreamingQuery:
    """Append each distinct response once to the Parquet table at ``sink``.

    Copies can arrive arbitrarily far apart, so the seen ids are kept in the
    state store (partitioned by response_id) without a time bound.
    """
    out = stream.where(F.col("response_id").isNotNull()).dropDuplicates(["response_id"])
    return _run(out.writeStream.outputMode("append").format("parquet").option("path", sink), checkpoint, until_done)


# ---------------------------------------------------------------- windows

WINDOW = "10 minutes"
LATENESS = "1 hour"


def status_windows(stream: DataFrame, sink: str, checkpoint: str, until_done: bool = True) -> StreamingQuery:
    """Responses per 10-minute fetched_at window and status class.

    Event time is ``fetched_at`` with a one-hour watermark: a window is
    appended once the watermark passes its end, and its state is dropped
    then. Rows later than that are dropped. Copies are removed within the
    watermark (both copies share fetched_at).
    """
    cls = F.when(F.col("response_id").isNull(), None).otherwise(B.status_class(F.col("status_code")))
    counted = (
        stream.withWatermark("fetched_at", LATENESS)
        .dropDuplicates(["response_id", "fetched_at"])
        .groupBy(F.window("fetched_at", WINDOW).alias("w"), cls.alias("status_class"))
        .agg(F.count("response_id").alias("n"))
    )
    out = counted.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "status_class", "n"
    )
    return _run(out.writeStream.outputMode("append").format("parquet").option("path", sink), checkpoint, until_done)


def read_status_windows(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.schema(
        "window_start TIMESTAMP, window_end TIMESTAMP, status_class STRING, n BIGINT"
    ).parquet(sink).where("n > 0")


# ---------------------------------------------------------------- crawl progress

def crawl_progress(stream: DataFrame, sink: str, checkpoint: str, until_done: bool = True) -> StreamingQuery:
    """Per crawl: distinct attempts, distinct pages, errors and last fetch time.

    Attempts are de-duplicated by response_id and pages by (crawl, page) in
    the state store - both keyed so that no crawl lands on one task - and the
    two feeds meet in one per-crawl aggregate of counters. Each micro-batch's
    updated crawl rows are appended with the batch id; the newest row per crawl
    is its progress.
    """
    real = stream.where(F.col("response_id").isNotNull())
    attempts = real.dropDuplicates(["response_id"]).select(
        "crawl_id", F.lit(1).alias("a"), F.lit(0).alias("p"),
        F.when(B.is_error(F.col("status_code")), 1).otherwise(0).alias("e"), "fetched_at",
    )
    pages = real.dropDuplicates(["crawl_id", "page"]).select(
        "crawl_id", F.lit(0).alias("a"), F.lit(1).alias("p"), F.lit(0).alias("e"), "fetched_at",
    )
    agg = attempts.unionByName(pages).groupBy("crawl_id").agg(
        F.sum("a").cast("long").alias("n_attempts"), F.sum("p").cast("long").alias("n_pages"),
        F.sum("e").cast("long").alias("n_errors"), F.max("fetched_at").alias("last_fetched_at"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, sink, batch_id)

    return _run(agg.writeStream.outputMode("update").foreachBatch(write), checkpoint, until_done)


PROGRESS_DDL = "crawl_id BIGINT, n_attempts BIGINT, n_pages BIGINT, n_errors BIGINT, last_fetched_at TIMESTAMP, batch_id BIGINT"


def read_crawl_progress(spark: SparkSession, sink: str) -> DataFrame:
    rows = read_table(spark, sink, PROGRESS_DDL)
    latest = rows.groupBy("crawl_id").agg(F.max_by(F.struct(*rows.columns), F.col("batch_id")).alias("r"))
    return latest.select("r.crawl_id", "r.n_attempts", "r.n_pages", "r.n_errors", "r.last_fetched_at")


# ---------------------------------------------------------------- silver upsert

def silver_upsert(stream: DataFrame, crawl_runs: DataFrame, sink: str, checkpoint: str,
                  until_done: bool = True) -> StreamingQuery:
    """Keep the newest version of every brewery as records stream in.

    A version is newer when its crawl started later (then higher crawl_id),
    and within one crawl the lowest page, then pos, wins - so a row landing
    late never replaces a version from a later crawl. The per-id best version
    lives in the aggregation state; each micro-batch appends the ids it
    changed, and the table is the newest appended row per id.
    """
    runs = F.broadcast(crawl_runs.select("crawl_id", "started_at"))
    j = stream.join(runs, "crawl_id")
    rank = F.struct("started_at", "crawl_id", (-F.col("page")).alias("np"), (-F.col("pos")).alias("npos"))
    fields = ["name", "brewery_type", "city", "country", "phone", "website_url", "crawl_id"]
    agg = j.groupBy("id").agg(F.max_by(F.struct(*fields, rank.alias("rank")), rank).alias("v"))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("id", "v.*"), sink, batch_id)

    return _run(agg.writeStream.outputMode("update").foreachBatch(write), checkpoint, until_done)


def read_silver_upsert(spark: SparkSession, sink: str) -> DataFrame:
    ddl = ("id STRING, name STRING, brewery_type STRING, city STRING, country STRING, phone STRING, "
           "website_url STRING, crawl_id BIGINT, rank STRUCT<started_at: TIMESTAMP, crawl_id: BIGINT, np: BIGINT, npos: INT>, "
           "batch_id BIGINT")
    rows = read_table(spark, sink, ddl)
    best = rows.groupBy("id").agg(F.max_by(F.struct(*rows.columns), F.struct("rank", "batch_id")).alias("r"))
    return best.select(
        F.col("r.id").alias("brewery_id"), F.col("r.name").alias("brewery_name"), "r.brewery_type", "r.city",
        "r.country", "r.phone", "r.website_url", "r.crawl_id",
    )


# ---------------------------------------------------------------- bronze ingestion

def ingest_stream(stream: DataFrame, crawl_runs: DataFrame, root: str, checkpoint: str,
                  until_done: bool = True) -> StreamingQuery:
    """Keep the bronze rows of every complete crawl chain at ``root``/bronze.

    Every micro-batch appends its responses to ``root/seen`` (partitioned by
    crawl) with the facts that judge their pages, so no body is judged again in
    a later batch. Then it re-judges only the chains the batch touched, from
    everything seen for them so far, and writes the rows of complete chains, one
    partition per chain. A late response may change a chain that was written
    before: a higher attempt then counts, and a chain that it breaks is taken
    back. Writing a chain replaces its partition, so neither that nor a batch
    replayed after a failure can repeat rows. Where ``root/seen`` already holds
    responses without those facts, it goes on without them.
    """
    from kegline.operators import responses as R
    from kegline.plans.layers import bronze_lines, write_bronze

    from kegline.runtime import cut_lineage, maybe_broadcast

    spark = stream.sparkSession
    resolved = R.crawl_chains(crawl_runs)
    chains = R.Chains(cut_lineage(resolved.members), resolved.small)  # resolved once for all batches
    members = chains.members.select("crawl_id", "chain_id")
    plain = exists(spark, f"{root}/seen") and "is_data" not in spark.read.parquet(f"{root}/seen").columns
    ddl = RESPONSE_DDL if plain else f"{RESPONSE_DDL}, {R.FLAGS_DDL}"

    def process(batch: DataFrame, batch_id: int) -> None:
        real = batch.where(F.col("response_id").isNotNull())
        logged = Observation()  # tells the crawls while the batch is stored, so it is read once
        stored = (real if plain else R.with_flags(real)).observe(logged, F.collect_set("crawl_id").alias("crawls"))
        stored.write.mode("append").partitionBy("crawl_id").parquet(f"{root}/seen")
        touched = members.where(F.col("crawl_id").isin(logged.get["crawls"])).select("chain_id")
        crawls = [(r["chain_id"], r["crawl_id"]) for r in members.join(maybe_broadcast(touched, chains.small), "chain_id", "left_semi").collect()]
        if crawls:
            seen = read_table(spark, f"{root}/seen", ddl).where(F.col("crawl_id").isin([c for _, c in crawls]))
            lines, _ = bronze_lines(spark, seen, crawl_runs, chains)
            write_bronze(lines, f"{root}/bronze", chain_ids=sorted({c for c, _ in crawls}))

    return _run(stream.writeStream.foreachBatch(process), checkpoint, until_done)
