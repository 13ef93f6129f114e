"""Removal of lines that recur across documents, by their log template.

Lines are parsed as log messages are, in a tree of fixed depth: by their number
of words, then by their first ``LEADING`` words, with digits masked. A leaf may hold
several templates. In each line the words that most lines of the leaf have in the same
place come first, and ``MIN_FIXED_SHARE`` of its words must be fixed. The rarest of
these tells how many lines its template may have. Words found in at least half as many
lines are fixed, the others are variable fields. Lines with the same fixed words share a
template if they are at least half as many too, so that words which are frequent one by
one make none. Any other line is a template of its own.

A template found in enough documents is boilerplate. How many it takes depends on the
line's length (``MIN_DOCUMENTS``): long passages never recur by chance. The first document
that holds it keeps it, and it is dropped from the others. So no text vanishes from the corpus.

Lines of few words, like a closing brace or "Read more", recur everywhere. They are dropped
only as part of a recurring block: where the longer line before or after them is dropped,
and the same two stand together in other documents too.

Copies of a whole document also share all their lines. Cutting those would leave
fragments which no longer look like copies. So where a document and the first holder
of its lines are near duplicates, these lines stay, for near-duplicate removal to
decide. Both steps measure likeness in the same way.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kegline.llm import corpus
from kegline.llm.near_duplicates import MIN_SIMILARITY_PERCENT, SHINGLE_WORDS
from kegline.runtime import count_if_small, cut_lineage, maybe_broadcast

# Least number of words, and of documents that such a line must stand in.
MIN_DOCUMENTS = [(50, 2), (5, 3)]
# Shorter lines have too few words to tell fixed ones from variable fields.
MIN_TEMPLATE_WORDS = 5
LEADING = 3
MIN_FIXED_SHARE = 0.7

# Likeness is estimated from at least this many of the shingles of a text, if it has them.
# Estimates are off by less than 0.15 in all but one of 10,000 pairs. Pairs closer than that
# to the limit are compared in full.
SAMPLE, DOUBT_PERCENT = 128, 15

KEY = ["_key_a", "_key_b"]


def documents_needed() -> Column:
    """In how many documents a line of ``n`` words must stand to be boilerplate."""
    return F.coalesce(*[F.when(F.col("n") >= words, docs) for words, docs in MIN_DOCUMENTS])


def parsed_lines(docs: DataFrame) -> DataFrame:
    """(row key, line, n, leaf, own, raw) of each line with words; lines count from 0."""
    lines = docs.select(*KEY, F.posexplode(F.split("text", "\n")).alias("line", "_line")).where(F.col("_line").rlike(corpus.WORD))
    lines = lines.select(*KEY, "line", corpus.word_count(F.col("_line")).cast("int").alias("n"), "_line", masked("_line").alias("_masked"))
    more = rf"(?:{corpus.SPACE}++{corpus.WORD}+){{{LEADING - 1}}}"
    leading = F.regexp_extract("_masked", rf"^{corpus.SPACE}*+{corpus.WORD}+{more}", 0)
    return lines.select(
        *KEY, "line", "n", F.xxhash64("n", F.regexp_replace(leading, rf"{corpus.SPACE}++", "")).alias("leaf"),
        F.xxhash64("_masked").alias("own"), F.xxhash64("_line").alias("raw"),
    )


def masked(line: str) -> Column:
    return F.regexp_replace(line, "[0-9]++", "0")


def generalised(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """(own, shared): the template for each distinct line that has enough fixed words."""
    kinds = ["leaf", "own", "n"]
    held = lines.where(F.col("n") >= MIN_TEMPLATE_WORDS).groupBy(*kinds, *KEY).agg(F.min("raw").alias("raw"))
    counts = cut_lineage(held.groupBy(*kinds).agg(F.count("*").alias("docs"), F.min("raw").alias("raw")))
    leaves = corpus.stored(counts.groupBy("leaf", "n").agg(F.sum("docs").alias("_all"), F.count("*").alias("_kinds")).where(
        (F.col("_kinds") > 1) & (F.col("_all") >= documents_needed())).select("leaf"))
    counts = corpus.stored(counts.join(maybe_broadcast(leaves, count_if_small(leaves) is not None), "leaf"))
    # One line of each kind is read again for its words; it is found by its hash, without parsing.
    wanted = maybe_broadcast(counts.select("raw").distinct(), count_if_small(counts) is not None)
    again = docs.select(F.explode(F.split("text", "\n")).alias("_line")).select(F.xxhash64("_line").alias("raw"), "_line")
    texts = again.join(wanted, "raw").groupBy("raw").agg(F.first("_line").alias("_line"))
    words = texts.join(counts, "raw").select(
        "leaf", "own", "n", "docs", F.posexplode(corpus.words_of(masked("_line"))).alias("place", "word"))
    # One number names a word at its place in a leaf, which keeps the many rows narrow.
    words = cut_lineage(words.select("own", "n", "docs", F.xxhash64("leaf", "place", "word").alias("word")))
    frequent = words.groupBy("word").agg(F.sum("docs").alias("_with"), F.max("n").alias("n")).where(
        F.col("_with") >= documents_needed()).select("word", "_with")
    found = words.select("own", "word").join(frequent, "word").repartition("own").groupBy("own").agg(
        F.sort_array(F.collect_list(F.struct("_with", "word")), asc=False).alias("_words"))
    found = found.join(counts.select("own", "leaf", "n", "docs"), "own")
    # As many lines as have the rarest of the words that must be fixed.
    level = F.get("_words", F.ceil(MIN_FIXED_SHARE * F.col("n")).cast("int") - 1)["_with"]
    levelled = found.withColumn("_level", level).where(F.col("_level").isNotNull())
    fixed = F.transform(F.filter("_words", lambda w: 2 * w["_with"] >= F.col("_level")), lambda w: w["word"])
    named = cut_lineage(levelled.select("own", "docs", "_level", F.xxhash64("leaf", F.sort_array(fixed)).alias("shared")))
    together = named.groupBy("shared").agg(F.sum("docs").alias("_together"), F.max("_level").alias("_level")).where(
        2 * F.col("_together") >= F.col("_level"))
    return named.join(together, "shared", "left_semi").select("own", "shared")


def _with_shingles(texts: DataFrame) -> DataFrame:
    """(row key, _set): hashes of each text's distinct runs of five words, without regard to ASCII case. A shorter text is one run."""
    plain = F.translate("text", ascii_uppercase, ascii_lowercase)
    words = texts.select(*KEY, F.transform(corpus.words_of(plain), lambda w: F.xxhash64(w)).alias("_words"))
    run = lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(SHINGLE_WORDS)])
    starts = F.sequence(F.lit(0), F.greatest(F.size("_words") - SHINGLE_WORDS, F.lit(0)))
    return words.select(*KEY, F.array_distinct(F.transform(starts, run)).alias("_set"))


def _sets_of(docs: DataFrame, pairs: DataFrame, column: Column) -> DataFrame:
    """(row key, column) of the texts on either side of the pairs, from their ``_set``."""
    ends = corpus.stored(pairs.select(*KEY).unionByName(pairs.select("_holder.*")).distinct())
    texts = docs.join(maybe_broadcast(ends, count_if_small(ends) is not None), KEY, "left_semi")
    return _with_shingles(texts).select(*KEY, column.alias("_x")).dropDuplicates(KEY)


def _both_sides(pairs: DataFrame, facts: DataFrame) -> DataFrame:
    """The pairs with their facts, ``_x`` and the holder's ``_y``.

    Both joins are on the columns by which the facts are already dealt out, so these are shuffled once for both.
    """
    held = facts.select(F.col("_key_a").alias("_a"), F.col("_key_b").alias("_b"), F.col("_x").alias("_y"))
    return pairs.join(facts, KEY).join(held, (F.col("_holder._key_a") == F.col("_a")) & (F.col("_holder._key_b") == F.col("_b"))).drop("_a", "_b")


def _likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two arrays in percent."""
    common = F.size(F.array_intersect(a, b))
    return 100 * common / F.greatest(F.size(a) + F.size(b) - common, F.lit(1))


def copies_of_holders(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of the ``pairs`` (row key, _holder) whose texts are near duplicates.

    A text keeps the shingles whose hash is divisible by 2^level, where the level follows from
    their number. Two texts are compared at the higher level of both. The lower half of a hash
    is enough to tell so few shingles apart. Pairs at the limit are compared in full.
    """
    pairs = corpus.stored(pairs)
    size = F.size("_set")
    level = F.greatest(F.floor(F.log2(size / SAMPLE)), F.lit(0)).cast("int")
    samples = _sets_of(docs, pairs, F.struct(size.alias("size"), level.alias("level"), F.transform(F.array(level), lambda v: F.transform(F.filter(
        "_set", lambda x: F.pmod(x, F.pow(F.lit(2.0), v).cast("long")) == 0), lambda x: x.bitwiseAND(F.lit(2**31 - 1)).cast("int")))[0].alias("items")))
    sized = _both_sides(pairs, samples).where(
        100 * F.least("_x.size", "_y.size") >= MIN_SIMILARITY_PERCENT * F.greatest("_x.size", "_y.size"))
    step = F.pow(F.lit(2.0), F.greatest("_x.level", "_y.level")).cast("long")
    reduced = lambda side: F.when(F.col(f"{side}.level") == F.greatest("_x.level", "_y.level"), F.col(f"{side}.items")).otherwise(
        F.filter(F.col(f"{side}.items"), lambda x: F.pmod(x, F.col("_step")) == 0))
    judged = sized.withColumn("_step", step).select(*KEY, "_holder", (F.col("_step") == 1).alias("_whole"), _likeness(reduced("_x"), reduced("_y")).alias("_percent"))
    doubt = F.when(F.col("_whole"), 1).otherwise(DOUBT_PERCENT)
    judged = corpus.stored(judged.where(F.col("_percent") >= MIN_SIMILARITY_PERCENT - doubt).withColumn(
        "_sure", F.col("_percent") >= MIN_SIMILARITY_PERCENT + doubt).select(*KEY, "_holder", "_sure"))
    unsure = judged.where("not _sure").select(*KEY, "_holder")
    checked = _both_sides(unsure, _sets_of(docs, unsure, F.col("_set"))).where(_likeness(F.col("_x"), F.col("_y")) >= MIN_SIMILARITY_PERCENT)
    return judged.where("_sure").select(*KEY, "_holder").unionByName(checked.select(*KEY, "_holder"))


def short_lines_of_blocks(lines: DataFrame, dropped: DataFrame) -> DataFrame:
    """(row key, line) of the short lines next to a dropped one, where other documents have the same two lines together.

    ``dropped`` has row key, line and template. The first holder of a block isn't among its
    documents, so two others make three.
    """
    rows = lines.join(dropped.select(*KEY).distinct(), KEY, "left_semi").join(dropped, [*KEY, "line"], "left")
    long = F.when(F.col("n") >= MIN_TEMPLATE_WORDS, F.struct("template"))
    nearest = lambda order: F.last(long, True).over(Window.partitionBy(*KEY).orderBy(order).rowsBetween(Window.unboundedPreceding, -1))
    short = rows.select(*KEY, "line", "n", "own", nearest("line").alias("_up"), nearest(F.desc("line")).alias("_down"))
    sides = F.explode(F.array(F.struct(F.lit("up").alias("side"), "_up.template"), F.struct(F.lit("down").alias("side"), "_down.template")))
    beside = cut_lineage(short.where(F.col("n") < MIN_TEMPLATE_WORDS).select(*KEY, "line", "own", sides.alias("_s")).select(
        *KEY, "line", "own", "_s.*").where("template IS NOT NULL"))
    block = ["own", "side", "template"]
    recurring = beside.select(*block, *KEY).distinct().groupBy(*block).agg(F.count("*").alias("_docs")).where("_docs >= 2")
    return beside.join(recurring, block, "left_semi").select(*KEY, "line").distinct()


def recurring_lines(docs: DataFrame) -> DataFrame:
    """(row key, line) of the lines to drop. ``docs`` has a row key and text."""
    lines = cut_lineage(parsed_lines(docs))
    shared = corpus.stored(generalised(docs, lines))
    named = lines.where(F.col("n") >= MIN_TEMPLATE_WORDS).join(maybe_broadcast(shared, count_if_small(shared) is not None), "own", "left").select(
        *KEY, "line", "n", F.coalesce("shared", "own").alias("template"))
    first = F.min(F.struct(*KEY)).alias("_holder")
    holders = named.select("template", "n", *KEY).distinct().groupBy("template", "n").agg(first, F.count("*").alias("_docs")).where(
        F.col("_docs") >= documents_needed()).select("template", "_holder")
    repeated = corpus.stored(named.join(holders, "template").where(F.struct(*KEY) != F.col("_holder")))

    copies = copies_of_holders(docs, repeated.select(*KEY, "_holder").distinct())
    dropped = corpus.stored(repeated.join(copies, [*KEY, "_holder"], "left_anti").select(*KEY, "line", "template").distinct())
    return dropped.select(*KEY, "line").unionByName(short_lines_of_blocks(lines, dropped))


def without_recurring_lines(docs: DataFrame) -> DataFrame:
    """(_doc, text, _dropped) of every row: its columns, its remaining text, the number of dropped lines.

    Null texts stay null. Rows with the same id and text are one document and
    stay as many rows. A document may be left without text. An empty table
    gives no rows.
    """
    keyed = docs.select("text", *corpus.row_key())
    dropped = cut_lineage(recurring_lines(keyed).distinct().groupBy(*KEY).agg(F.collect_list("line").alias("_lines")))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_doc"), "text", *corpus.row_key())
    found = rows.join(maybe_broadcast(dropped, count_if_small(dropped) is not None), KEY, "left")
    split = found.withColumn("_split", F.when(F.col("_lines").isNotNull(), F.split("text", "\n")))
    kept = F.array_except(F.sequence(F.lit(0), F.size("_split") - 1), "_lines")
    text = F.when(F.col("_lines").isNull(), F.col("text")).otherwise(F.array_join(F.transform(kept, lambda i: F.get("_split", i)), "\n"))
    return split.select("_doc", text.alias("text"), F.coalesce(F.size("_lines"), F.lit(0)).alias("_dropped"))


def cleaned_documents(docs: DataFrame) -> DataFrame:
    """The documents without recurring lines, with all their columns."""
    changed = {"text": F.col("text"), "n_chars": F.when(F.col("_dropped") > 0, F.length("text")).otherwise(F.col("_doc.n_chars")) if "n_chars" in docs.columns else None}
    own = [changed[c].cast(docs.schema[c].dataType).alias(c) if c in changed else F.col(f"_doc.`{c}`") for c in docs.columns]
    return without_recurring_lines(docs).select(*own)


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, number of dropped lines and remaining text of every document."""
    cleaned = without_recurring_lines(corpus.documents(spark, data_dir))
    return cleaned.select(F.col("_doc.doc_id").alias("doc_id"), F.col("_dropped").cast("long").alias("dropped_lines"), "text")
