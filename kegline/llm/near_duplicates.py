"""Groups of near-duplicate documents, found with MinHash bands and odd sketches.

A document's set holds its distinct five-word shingles. Two documents are
linked when their sets have a Jaccard similarity of at least 0.75. A group is
all that can be reached over links.

1. Documents with equal sets form one class, so exact copies cost nothing
   further, however many there are.
2. Each class gets 128 MinHash samples. Four at a time they name 32 buckets.
   Classes with similarity 0.75 share a bucket in all but 5 of a million cases.
3. In each bucket all members are compared with the member that meets most
   others over all buckets, and those still apart with four leaders. In a group of
   edited copies the first is the one nearest to the original, in nearly every
   bucket the same. So each of thousands of near copies needs a few comparisons
   and has a few links, however many buckets they share. Members
   that are still apart are joined by their rarest shingles: a set must share one
   of the rarest quarter of its shingles with any set as similar as 0.75, early
   enough to leave room for the rest. Texts that only share a common passage do
   not meet there, and no link is lost.
4. A comparison first looks at the odd sketches: the samples folded into 1024
   parity bits. The number of bits in which two sketches differ tells how many
   samples differ. Pairs that are clearly dissimilar end here.
5. The others are confirmed on their full sets.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kegline.llm import corpus
from kegline.runtime import count_if_small, cut_lineage, maybe_broadcast

# Executors receive this module with each task and need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 75

BANDS, BAND_ROWS = 32, 4
SAMPLES = BANDS * BAND_ROWS
SKETCH_BITS = 1024
# Two sets with similarity 0.75 differ in 32 of 128 samples on average, which
# flips 60 bits of the sketch, with a standard deviation of 11. Pairs beyond
# seven deviations are dropped.
MAX_FLIPPED = 138

# Texts are hashed in slices of about this many bytes.
SLICE_BYTES = 1 << 20

SIGNATURE_DDL = (
    "doc_id BIGINT, _key_a BIGINT, _key_b INT, n_shingles BIGINT, class BINARY, bands ARRAY<BIGINT>, sketch ARRAY<BIGINT>"
)


# ---------------------------------------------------------------- hashing in tasks


def mix64(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def constants(n: int, stream: int) -> np.ndarray:
    """``n`` fixed odd 64-bit numbers."""
    return mix64(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(stream << 32)) | np.uint64(1)


class Shingler:
    """Distinct hashed shingles of many texts at once.

    A word's hash is a polynomial in its bytes. The sums of all words of a
    slice come from one running sum over its bytes.
    """

    BASE = 0x5851F42D4C957F2D

    def __init__(self, words: int = SHINGLE_WORDS) -> None:
        self.words = words
        letters = np.arange(256)
        space = np.isin(letters, [0x20, *range(0x09, 0x0E)])
        lower = np.where((letters >= 65) & (letters <= 90), letters + 32, letters)
        self.is_word = ~space
        self.letter = constants(256, 1)[lower]
        self.places = constants(words, 2)
        self.powers = self.inverse = np.empty(0, dtype=np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.powers) < n:
            steps = np.full(n, self.BASE, dtype=np.uint64)
            steps[0] = 1
            self.powers = np.cumprod(steps, dtype=np.uint64)
            steps[1:] = pow(self.BASE, -1, 1 << 64)
            self.inverse = np.cumprod(steps, dtype=np.uint64)

    def slices(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The sorted set of each text, in order; null counts as empty."""
        texts = texts.cast(pa.large_binary())
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
            last = min(last, len(texts))
            yield from self._sets(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
            first = last

    def _sets(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        n = len(data)
        if not n:
            yield from (np.empty(0, dtype=np.uint64) for _ in offsets[1:])
            return
        self._grow(n + 1)
        word = self.is_word[data]
        begins, ends = word.copy(), word.copy()
        begins[1:] &= ~word[:-1]
        ends[:-1] &= ~word[1:]
        edges = offsets[(offsets > 0) & (offsets < n)]  # a word never spans two texts
        begins[edges] = word[edges]
        ends[edges - 1] = word[edges - 1]
        begin, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(self.letter[data] * self.powers[:n], out=sums[1:])
        words = mix64((sums[end] - sums[begin]) * self.inverse[begin] + (end - begin).astype(np.uint64))
        bounds = np.searchsorted(begin, offsets)
        k = self.words
        shingles = np.zeros(max(0, len(words) - k + 1), dtype=np.uint64)
        for i in range(k):
            shingles += words[i:len(words) - k + 1 + i] * self.places[i]
        shingles = mix64(shingles)
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a >= k:
                yield np.unique(shingles[a:b - k + 1])
            else:  # too few words: the whole sequence is the only shingle
                whole = (words[a:b] * self.places[:b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
                yield mix64(np.array([whole] if b > a else [], dtype=np.uint64))


def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Signatures of (doc_id, _key_a, _key_b, text) rows."""
    shingler, factors, flips = Shingler(), constants(SAMPLES, 3)[:, None], constants(SAMPLES, 4)
    places, band = constants(BAND_ROWS, 5), constants(BANDS, 6)
    for batch in batches:
        sizes, classes, bands, sketches = [], [], [], []
        for items in shingler.slices(batch.column(3)):
            sizes.append(len(items))
            if not len(items):
                classes.append(None)
                bands.append(None)
                sketches.append(None)
                continue
            other = mix64(items + np.uint64(0x2545F4914F6CDD1D))
            classes.append(np.array([items.sum(dtype=np.uint64), other.sum(dtype=np.uint64)]).tobytes())
            samples = np.full(SAMPLES, np.uint64(2**64 - 1))
            for at in range(0, len(items), 1024):  # keeps the products in the processor's cache
                np.minimum(samples, (items[at:at + 1024] * factors).min(axis=1), out=samples)
            grouped = (mix64(samples).reshape(BANDS, BAND_ROWS) * places).sum(axis=1, dtype=np.uint64)
            bands.append(mix64(grouped + band).view(np.int64))
            bits = mix64(samples * flips) % np.uint64(SKETCH_BITS)
            parity = np.bincount(bits.astype(np.int64), minlength=SKETCH_BITS) & 1
            sketches.append(np.packbits(parity.astype(np.uint8)).view(np.int64))
        longs = pa.list_(pa.int64())
        yield pa.record_batch(
            [*batch.columns[:3], pa.array(sizes, pa.int64()), pa.array(classes, pa.binary()), pa.array(bands, longs), pa.array(sketches, longs)],
            names=["doc_id", "_key_a", "_key_b", "n_shingles", "class", "bands", "sketch"],
        )


def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The full sets of (class, text) rows."""
    shingler = Shingler()
    for batch in batches:
        sets = [x.view(np.int64) for x in shingler.slices(batch.column(1))]
        yield pa.record_batch([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], names=["class", "shingles"])


# ---------------------------------------------------------------- the join


def flipped_bits(a: Column, b: Column) -> Column:
    """Number of bits in which two sketches differ."""
    return sum(F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(SKETCH_BITS // 64))


class _Comparer:
    """Confirms pairs of classes; knows the classes and where their texts are."""

    def __init__(self, docs: DataFrame, classes: DataFrame) -> None:
        self.docs, self.classes = docs, classes

    def sets(self, wanted: DataFrame) -> DataFrame:
        """(class, shingles) of the wanted classes, from the text of one of their documents."""
        rows = corpus.stored(self.classes.join(wanted, "class", "left_semi").select("class", F.col("_row._key_a"), F.col("_row._key_b")))
        keyed = self.docs.select("text", *corpus.row_key())
        texts = keyed.join(maybe_broadcast(rows, count_if_small(rows) is not None), ["_key_a", "_key_b"]).select("class", "text")
        return cut_lineage(texts.mapInArrow(full_sets, "class BINARY, shingles ARRAY<BIGINT>").dropDuplicates(["class"]))

    def links(self, pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) with a similarity of 0.75 or more."""
        facts = lambda side: self.classes.select(*[F.col(c).alias(f"{c}_{side}") for c in ("class", "n_shingles", "sketch")])
        near = pairs.join(facts("a"), F.col("a") == F.col("class_a")).join(facts("b"), F.col("b") == F.col("class_b"))
        small, large = F.least("n_shingles_a", "n_shingles_b"), F.greatest("n_shingles_a", "n_shingles_b")
        near = corpus.stored(near.where(
            (100 * small >= MIN_SIMILARITY_PERCENT * large) & (flipped_bits(F.col("sketch_a"), F.col("sketch_b")) <= MAX_FLIPPED)
        ).select("a", "b"))
        sets = self.sets(near.select(F.col("a").alias("class")).unionByName(near.select(F.col("b").alias("class"))).distinct())
        side = lambda name: sets.select(F.col("class").alias(name), F.col("shingles").alias(f"set_{name}"))
        both = near.join(side("a"), "a").join(side("b"), "b")
        common = F.size(F.array_intersect("set_a", "set_b"))
        union = F.size("set_a") + F.size("set_b") - common
        return corpus.stored(both.where(100 * common >= MIN_SIMILARITY_PERCENT * union).select("a", "b"))


def _ordered(a: Column, b: Column) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def _may_be_similar(common: Column, n: Column, other: Column) -> Column:
    """Whether sets of sizes ``n`` and ``other`` with ``common`` shared items are similar enough."""
    return 100 * common >= MIN_SIMILARITY_PERCENT * (n + other - common)


def pairs_by_rare_shingles(sets: DataFrame) -> DataFrame:
    """(a, b) of all classes with different labels that may be similar enough.

    ``sets`` has class, label and shingles. All sets are put in one order, rarest
    shingles first. A set of n shingles shares at least 0.75 n with a similar one,
    so one of its first n - 0.75 n + 1. Shingles that no other set has come first
    and lead nowhere. Where two sets first meet, ``rest`` shingles of each are left,
    which bounds what they can have in common.
    """
    n = F.size("shingles")
    items = sets.select("class", "label", n.alias("n"), F.explode("shingles").alias("shingle"))
    shared = items.groupBy("shingle").agg(F.count("*").alias("_sets")).where("_sets > 1")
    found = items.join(shared, "shingle").groupBy("class", "label", "n").agg(
        F.sort_array(F.collect_list(F.struct("_sets", "shingle"))).alias("_shared"))
    prefix = found.select("class", "label", "n", F.size("_shared").alias("_common"), F.posexplode("_shared").alias("_at", "_item"))
    prefix = prefix.select("class", "label", "n", (F.col("_common") - F.col("_at")).alias("rest"), F.col("_item.shingle").alias("shingle"))
    prefix = corpus.stored(prefix.where(100 * F.col("rest") >= MIN_SIMILARITY_PERCENT * F.col("n")))
    split = prefix.groupBy("shingle").agg(F.min("label").alias("_lo"), F.max("label").alias("_hi"), F.min("n").alias("_least")).where("_lo != _hi")
    meeting = prefix.join(split, "shingle").where(_may_be_similar(F.col("rest"), F.col("n"), F.col("_least")))
    meeting = corpus.stored(meeting.select("shingle", "class", "label", "n", "rest"))
    l, r = meeting.alias("l"), meeting.alias("r")
    return l.join(r, F.col("l.shingle") == F.col("r.shingle")).where(
        (F.col("l.class") < F.col("r.class")) & (F.col("l.label") != F.col("r.label"))
        & _may_be_similar(F.least("l.rest", "r.rest"), F.col("l.n"), F.col("r.n"))
    ).select(F.col("l.class").alias("a"), F.col("r.class").alias("b")).distinct()


def _components(links: DataFrame) -> DataFrame:
    """(class, label) of all linked classes; the label is the smallest class in reach.

    In each round a class takes the smallest label among its own and its neighbours', and then
    the label which that label has. This goes on until nothing changes.
    """
    both = corpus.stored(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))))
    tasks = corpus.tasks_for(both.count())
    labels = both.groupBy(F.col("a").alias("class")).agg(F.least("class", F.min("b")).alias("label"))
    while True:
        labels = cut_lineage(labels).coalesce(tasks)
        offered = both.join(labels.withColumnRenamed("class", "b"), "b").select(F.col("a").alias("class"), "label", F.lit(None).cast("binary").alias("_old"))
        best = offered.unionByName(labels.withColumn("_old", F.col("label"))).coalesce(tasks).groupBy("class").agg(
            F.min("label").alias("label"), F.max("_old").alias("_old"))
        onward = labels.select(F.col("class").alias("label"), F.col("label").alias("_next"))
        found = cut_lineage(best.coalesce(tasks).join(onward, "label", "left").select(
            "class", F.least("label", "_next").alias("label"), "_old")).coalesce(tasks)
        labels = found.select("class", "label")
        if not found.where("label != _old").limit(1).count():
            return labels


def _joined(labels: DataFrame, links: DataFrame) -> DataFrame:
    """The ``labels`` after more ``links``. Only the labels that these join are gone through again."""
    ends = links.select(F.explode(F.array("a", "b")).alias("class")).distinct()
    known = corpus.stored(labels.unionByName(ends.withColumn("label", F.col("class"))).groupBy("class").agg(F.min("label").alias("label")))
    side = lambda name: known.select(F.col("class").alias(name), F.col("label").alias(f"_{name}"))
    between = links.join(side("a"), "a").join(side("b"), "b").where("_a != _b").select(*_ordered(F.col("_a"), F.col("_b"))).distinct()
    further = _components(between).select(F.col("class").alias("label"), F.col("label").alias("_next"))
    return corpus.stored(known.join(further, "label", "left").select("class", F.coalesce("_next", "label").alias("label")))


def _still_apart(members: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows (bucket, class, n) of buckets whose members have several labels, with their labels."""
    placed = members.join(labels, "class", "left").select("bucket", "class", "n", F.coalesce("label", "class").alias("label"))
    split = placed.groupBy("bucket").agg(F.min("label").alias("_lo"), F.max("label").alias("_hi")).where("_lo != _hi").select("bucket")
    return corpus.stored(placed.join(split, "bucket"))


def _with_sets(compare: _Comparer, members: DataFrame) -> DataFrame:
    """(class, label, shingles) of the members' classes."""
    classes = corpus.stored(members.select("class", "label").distinct())
    return compare.sets(classes.select("class")).join(classes, "class")


def pairs_with_centre(members: DataFrame) -> DataFrame:
    """(a, b): each bucket's most central member with those that have another label.

    ``members`` has bucket, class, label and n, the bucket's size. The most
    central member is the one whose buckets are the largest together.
    """
    reach = members.groupBy("class").agg(F.sum("n").alias("_reach"))
    centres = members.join(reach, "class").groupBy("bucket").agg(F.max(F.struct("_reach", "class", "label")).alias("_centre"))
    met = members.join(centres, "bucket").where(F.col("label") != F.col("_centre.label"))
    return met.select(*_ordered(F.col("_centre.class"), F.col("class"))).distinct()


def with_leaders(members: DataFrame) -> DataFrame:
    """The rows (bucket, class, label, n) with up to four ``leaders`` (class, label) of their bucket."""
    member = F.struct("class", "label")
    drawn = lambda seed: F.min_by(member, F.xxhash64("class", F.lit(seed)))
    leaders = members.groupBy("bucket").agg(F.array_distinct(F.array(F.min(member), F.max(member), drawn(1), drawn(2))).alias("leaders"))
    return members.join(leaders, "bucket")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """The group of every document row.

    Returns doc_id, _key_a, _key_b (the row's key), n_shingles, class and
    group. ``class`` names the document's set, ``group`` is the smallest class
    that links lead to. Both are null for documents without words, which are
    linked with nothing. Ids may be null or repeated.
    """
    signed = corpus.stored(docs.select("doc_id", *corpus.row_key(), "text").mapInArrow(sign, SIGNATURE_DDL))
    filled = signed.where("n_shingles > 0")
    classes = corpus.stored(
        filled.withColumn("_row", F.struct("_key_a", "_key_b")).select("class", "n_shingles", "bands", "sketch", "_row").dropDuplicates(["class"])
    )
    compare = _Comparer(docs, classes)

    members = classes.select("class", F.explode("bands").alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    shared = corpus.stored(members.join(sizes, "bucket").select("bucket", "class", "n"))
    labels = _components(compare.links(pairs_with_centre(shared.withColumn("label", F.col("class")))))

    # The centre has met all members of its bucket. The others may still have links among them.
    led = corpus.stored(with_leaders(_still_apart(shared.where("n > 2"), labels)))
    met = led.select("class", "label", F.explode("leaders").alias("_leader")).where("label != _leader.label")
    labels = _joined(labels, compare.links(met.select(*_ordered(F.col("_leader.class"), F.col("class"))).distinct()))

    # So have the leaders.
    others = led.where("not array_contains(leaders.class, class)").select("bucket", "class", "n")
    apart = _still_apart(others, labels)
    if apart.limit(1).count():
        labels = _joined(labels, compare.links(pairs_by_rare_shingles(_with_sets(compare, apart))))
    grouped = signed.join(labels, "class", "left")
    return grouped.select("doc_id", "_key_a", "_key_b", "n_shingles", "class", F.coalesce("label", "class").alias("group"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group, with all its columns: the one with the smallest id.

    Rows with the same id and text count as one document. Documents without
    words all stay. Null ids come last. An empty table gives no rows.
    """
    rows = cut_lineage(near_duplicate_groups(docs))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_key_a", "_key_b")
    first = rows.where(F.col("group").isNotNull()).groupBy("group").agg(F.min(order).alias("_first"))
    kept = first.select("_first._key_a", "_first._key_b").unionByName(
        rows.where(F.col("group").isNull()).select("_key_a", "_key_b").distinct())
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_doc"), *corpus.row_key())
    chosen = keyed.join(kept, ["_key_a", "_key_b"], "left_semi").dropDuplicates(["_key_a", "_key_b"])
    return chosen.select(*[F.col(f"_doc.`{c}`") for c in docs.columns])


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the smallest doc_id of its group and whether it is that one.

    Returns doc_id, n_shingles, component_id and kept.
    """
    rows = cut_lineage(near_duplicate_groups(corpus.documents(spark, data_dir)))
    smallest = rows.where(F.col("group").isNotNull()).groupBy("group").agg(F.min("doc_id").alias("_smallest"))
    found = rows.join(smallest, "group", "left").select("doc_id", "n_shingles", F.coalesce("_smallest", "doc_id").alias("component_id"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
