"""Mixing of sources to target weights by capped water-filling.

Each source is to supply words in proportion to its weight, but a small source
can only be repeated so often. So every source's share is clamped at
``max_epochs`` times its size, and what the clamped sources leave over goes to
the others by weight until no share is above its clamp.

A source whose target is 1.6 times its size gives every document once, and
once more each document that comes early in a seeded random order, up to the
target. The document on which the target falls is taken in part: its first
words. So the words taken match the target of each source, whatever the
lengths of its documents, and only that one document is cut.

The order is by a hash of the row. The target's place in it is found from the
sizes of hash buckets, so no task sorts a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kegline.llm import corpus
from kegline.runtime import count_if_small, cut_lineage, maybe_broadcast

# Buckets of the random order of one source.
BUCKETS = 4096


def water_fill(sources: DataFrame, share: float = 1.5, max_epochs: float = 2.0) -> DataFrame:
    """Adds ``target`` to ``sources`` (source, weight, source_size).

    The targets add up to ``share`` times all sizes, as far as the clamps
    allow. Sources fill up in the order of size per weight. One is clamped if
    its clamp is at most what its weight would give it of what the sources
    before it have left.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    all_rows = Window.partitionBy()
    order = all_rows.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    budget = F.sum("source_size").over(all_rows) * F.lit(float(share))
    left = budget - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(all_rows) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = F.greatest(left, F.lit(0.0)) / weight_left
    levels = sources.withColumn("_level", level).withColumn("_full", cap <= F.col("weight") * F.col("_level"))
    # The first source that is not clamped sets the level for all that are not.
    common = F.max(F.when(~F.col("_full"), F.col("_level"))).over(all_rows)
    return levels.withColumn("target", F.when(F.col("_full"), cap).otherwise(F.least(cap, F.col("weight") * common))).drop("_level", "_full")


def repeating_weights(sources: DataFrame, weights: list[float]) -> DataFrame:
    """Adds ``weight``: the given weights in turn, by source name, null last."""
    nth = F.row_number().over(Window.partitionBy().orderBy(F.col("source").asc_nulls_last())) - 1
    values = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn("weight", F.element_at(values, (nth % len(weights) + 1).cast("int")))


def mix_plan(sized: DataFrame, weights: list[float], share: float, max_epochs: float) -> DataFrame:
    """One row per source: its target and where the target falls in the random order.

    ``sized`` has source, size and the columns of ``_order``. Documents before
    the cut are taken once more than ``_whole`` times; the one at the cut gives
    ``_cut_words`` words more.
    """
    by_bucket = cut_lineage(sized.groupBy("source", "_bucket").agg(F.sum("size").alias("_bucket_size")))
    sources = by_bucket.groupBy("source").agg(F.sum("_bucket_size").alias("source_size"))
    targets = water_fill(repeating_weights(sources, weights), share, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = cut_lineage(targets.select(
        F.col("source").alias("_source"), "source_size", "target", F.floor(epochs).alias("_whole"),
        F.round(F.col("target") - F.floor(epochs) * F.col("source_size")).cast("long").alias("_extra"),
    ))
    few = count_if_small(targets) is not None
    same = F.col("source").eqNullSafe(F.col("_source"))

    # The bucket on which the extra words end, then the document within it.
    earlier = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = by_bucket.withColumn("_before", F.coalesce(F.sum("_bucket_size").over(earlier), F.lit(0)))
    edge = buckets.join(maybe_broadcast(targets.select("_source", "_extra"), few), same).where(
        (F.col("_before") < F.col("_extra")) & (F.col("_extra") <= F.col("_before") + F.col("_bucket_size"))
    ).select("_source", F.col("_bucket").alias("_edge"), (F.col("_extra") - F.col("_before")).alias("_left"))
    edge = cut_lineage(edge)
    inside = sized.join(maybe_broadcast(edge, few), same & (F.col("_bucket") == F.col("_edge")))
    rows = inside.groupBy("source", "_key", "_edge", "_left").agg(F.sum("size").alias("_n"), F.count("*").alias("_repeats"))
    previous = Window.partitionBy("source").orderBy("_key").rowsBetween(Window.unboundedPreceding, -1)
    room = F.col("_left") - F.coalesce(F.sum("_n").over(previous), F.lit(0))
    cut = rows.withColumn("_room", room).where((F.col("_room") > 0) & (F.col("_room") <= F.col("_n"))).select(
        F.col("source").alias("_s"), "_edge", F.col("_key").alias("_cut"),
        F.floor(F.col("_room") / F.col("_repeats")).alias("_cut_words"),
    )
    return cut_lineage(targets.join(cut, F.col("_source").eqNullSafe(F.col("_s")), "left").drop("_s", "_extra"))


def _order(seed: int) -> list[Column]:
    """A row's place in the random order of its source."""
    a, b = corpus.row_key()
    key = F.struct(F.xxhash64(a, F.lit(seed)).alias("a"), b.alias("b"))
    return [key.alias("_key"), F.pmod(F.shiftright(key["a"], 8), F.lit(BUCKETS)).cast("int").alias("_bucket")]


def _taken() -> Column:
    once_more = (
        F.when(F.col("_bucket") < F.col("_edge"), F.col("size"))
        .when(F.col("_bucket") > F.col("_edge"), 0)
        .when(F.col("_key") < F.col("_cut"), F.col("size"))
        .when(F.col("_key") == F.col("_cut"), F.col("_cut_words"))
    )
    return (F.col("_whole") * F.col("size") + F.coalesce(once_more, F.lit(0))).cast("long")


def mix_sources(
    docs: DataFrame, weights: list[float], share: float = 1.5, max_epochs: float = 2.0, seed: int = 17
) -> DataFrame:
    """How much of every document the mix takes.

    Returns doc_id, source, size, source_size, target (of the source) and
    taken, all in words; ``taken`` counts repeats. ``weights`` are positive and
    go to the sources in turn, by name, null last. No document gives more than
    ``max_epochs``, rounded up, times its size. Null text has size 0; a null source
    is a source of its own. Repeated rows count as often as they occur. An
    empty table gives no rows. The same rows and seed give the same mix.
    """
    sized = cut_lineage(docs.select("doc_id", "source", corpus.word_count(corpus.text_or_empty()).alias("size"), *_order(seed)))
    plan = mix_plan(sized, weights, share, max_epochs)
    planned = sized.join(maybe_broadcast(plan, count_if_small(plan) is not None), F.col("source").eqNullSafe(F.col("_source")))
    return planned.select("doc_id", "source", "size", "source_size", "target", _taken().alias("taken"))


def first_words(text: Column, n: Column) -> Column:
    """``text`` up to the end of its ``n``-th word, white space kept."""
    words = F.regexp_extract_all(text, F.lit(rf"{corpus.SPACE}*+{corpus.WORD}+"), F.lit(0))
    return F.array_join(F.slice(words, F.lit(1), n.cast("int")), "")


def mixed_documents(
    docs: DataFrame, weights: list[float], share: float = 1.5, max_epochs: float = 2.0, seed: int = 17
) -> DataFrame:
    """The mix itself: each document as often as it is taken, the partly taken one cut.

    Returns the columns of ``docs``; texts are not shuffled. Documents without
    words are left out, as the mix takes nothing of them.
    """
    own = docs.columns
    facts = [corpus.word_count(corpus.text_or_empty()).alias("size"), *_order(seed)]
    sized = cut_lineage(docs.select("source", *facts))
    plan = mix_plan(sized, weights, share, max_epochs)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in own]).alias("_doc"), "source", *facts)
    planned = rows.join(maybe_broadcast(plan, count_if_small(plan) is not None), F.col("source").eqNullSafe(F.col("_source")))
    taken = planned.where("size > 0").select("_doc", "size", _taken().alias("_taken"))
    copies = F.transform(
        F.sequence(F.lit(1), F.ceil(F.col("_taken") / F.col("size"))),
        lambda i: F.least(F.col("size"), F.col("_taken") - (i - 1) * F.col("size")),
    )
    each = taken.where("_taken > 0").select("_doc", "size", F.explode(copies).alias("_words"))
    text = F.when(F.col("_words") < F.col("size"), first_words(F.col("_doc.text"), F.col("_words"))).otherwise(F.col("_doc.text"))
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return each.select(*[changed[c].alias(c) if c in changed else F.col(f"_doc.`{c}`") for c in own])


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken of all documents when sources weigh 3, 1 and 2 in turn and share 150% of all words."""
    return mix_sources(corpus.documents(spark, data_dir), [3, 1, 2])
