"""Spelling variants: words one letter apart, grouped under the form most texts use.

Near words are found over an index of grams of variable length.

1. Grams that stand in many words select little, so they are extended by a letter until
   they are selective or ``LONGEST`` letters long. The dictionary holds the grams that
   are extended. Its limit grows with the vocabulary, so that it never has more than
   ``DICTIONARY`` entries.
2. A word has one gram from each position on. Which one depends on its own letters
   alone. So a changed letter affects only the grams that cover it, and the most that
   cover any one letter bound how many grams a near word can lack.
3. With a gaps allowed, two near words share one of the first a + 1 grams of each, in any
   order that all words keep. Only these are indexed, those of the shortest lists first.
   A shared gram also keeps its distance from the start or from the end of the word, and
   near words differ by at most one in length. So lists are merged by gram, place and length.
4. Words that meet in a list are verified by their edit distance.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kegline.runtime import cut_lineage

# Executors receive this module with each task and need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Runs of Latin letters, A-Z lower-cased.
NO_LETTER = "[^a-zÀ-ÿ]++"

# Letters in a gram. A word of 6 letters with its two ends has 6 grams of 3 or more.
# A changed letter affects 5 of them at most, so one is always left.
SHORTEST, LONGEST = 3, 5
START, END = "\u0002", "\u0003"

# Most grams in the dictionary, and the least length of a list worth extending.
DICTIONARY = 200_000
SHORT_LIST = 20


def words_in(docs: DataFrame) -> DataFrame:
    """(doc_id, word) for each run of Latin letters in the texts; null texts have none."""
    lower = F.translate("text", ascii_uppercase, ascii_lowercase)
    return docs.select("doc_id", F.explode(F.split(lower, NO_LETTER)).alias("word")).where("word != ''")


def frequent_grams(words: DataFrame) -> dict[str, int]:
    """The dictionary: grams that stand in more places than a list should have, with their number.

    A limit of (all places / DICTIONARY) leaves at most DICTIONARY grams.
    """
    padded = F.concat(F.lit(START), "word", F.lit(END))
    places = F.sequence(F.lit(1), F.length("_w") - SHORTEST + 1)
    grams = words.select(padded.alias("_w")).select("_w", F.explode(places).alias("_at")).select(
        F.explode(F.array(*[F.when(F.col("_at") + q - 1 <= F.length("_w"), F.substring(F.col("_w"), F.col("_at"), F.lit(q)))
                            for q in range(SHORTEST, LONGEST + 1)])).alias("gram")).where("gram IS NOT NULL")
    counts = cut_lineage(grams.groupBy("gram").agg(F.count("*").alias("n")))
    everywhere = counts.agg(F.sum("n")).first()[0] or 0
    limit = max(SHORT_LIST, everywhere // DICTIONARY)
    return {r["gram"]: r["n"] for r in counts.where(F.col("n") > limit).collect()}


def decompose(word: str, dictionary: dict[str, int]) -> tuple[list[tuple[int, str]], int]:
    """The (position, gram) pairs of a word, and the most of them that one edit affects."""
    w = f"{START}{word}{END}"
    grams, covering = [], Counter()
    for at in range(len(w) - SHORTEST + 1):
        to = at + SHORTEST
        while to - at < LONGEST and to < len(w) and w[at:to] in dictionary:
            to += 1
        grams.append((at, w[at:to]))
        covering.update(range(at, to))
    return grams, max(covering.values())


def indexed_grams(words: DataFrame) -> DataFrame:
    """(word, n, at, gram): the grams of each word that any near word must share one of."""
    dictionary = words.sparkSession.sparkContext.broadcast(frequent_grams(words))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = dictionary.value
        for batch in batches:
            rows = []
            for word, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                grams, affected = decompose(word, lists)
                grams.sort(key=lambda g: (lists.get(g[1], 0), g[1], g[0]))
                rows += [(word, n, at, gram) for at, gram in grams[:affected + 1]]
            columns = list(zip(*rows)) or [[], [], [], []]
            yield pa.record_batch(
                [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int32(), pa.string()))], names=["word", "n", "at", "gram"])

    return words.select("word", "n").mapInArrow(index, "word STRING, n BIGINT, at INT, gram STRING")


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n): all ordered pairs of words that differ by one letter.

    ``words`` has distinct words of at least 6 letters, and n. The other word may have
    one letter more, one less, or another one in the same place.
    """
    grams = cut_lineage(indexed_grams(words))

    def lists(shorter_by: int) -> DataFrame:
        size, end = F.length("word"), F.length("word") - F.col("at")
        keys = [F.xxhash64(F.lit(0), size, "at", "gram"), F.xxhash64(F.lit(1), size - shorter_by, "at", "gram"),
                F.xxhash64(F.lit(2), size - shorter_by, end, "gram")]
        return grams.select("word", "n", F.explode(F.array(*keys)).alias("key"))

    a, b = lists(0).alias("a"), lists(1).alias("b")
    other = (F.length("a.word") < F.length("b.word")) | (F.col("a.word") < F.col("b.word"))
    met = a.join(b, (F.col("a.key") == F.col("b.key")) & other & (F.levenshtein(F.col("a.word"), F.col("b.word"), 1) == 1))
    pairs = cut_lineage(met.select(
        F.col("a.word").alias("x"), F.col("a.n").alias("nx"), F.col("b.word").alias("y"), F.col("b.n").alias("ny")).distinct())
    return pairs.select(F.col("x").alias("word"), F.col("y").alias("near"), F.col("ny").alias("near_n")).unionByName(
        pairs.select(F.col("y").alias("word"), F.col("x").alias("near"), F.col("nx").alias("near_n")))


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for the rows (word, form): where following forms from word to word ends.

    Each round doubles the steps taken. Forms are ever more frequent, so none leads back.
    """
    reached = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        step = cut_lineage(reached.join(onward, "root", "left").select(
            "word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")))
        reached = step.drop("_moved")
        if not step.where("_moved").limit(1).count():
            return reached


def variants(occurrences: DataFrame, min_letters: int = 6, min_count: int = 5, times: int = 5) -> DataFrame:
    """Every frequent word with its usual form.

    ``occurrences`` has a row for each time a ``word`` occurs; other columns are ignored,
    and so are null words. Words count if they have ``min_letters`` or more (at least 6)
    and occur ``min_count`` times. A word's form is its near word that occurs most (ties:
    the first in code-point order), if it occurs ``times`` as often as the word.

    Returns word, form (null if none), root (where forms lead in the end, the word itself
    if it has none), n, n_near (number of near words) and form_n. No words, no rows.
    """
    if min_letters < LONGEST + SHORTEST - 2:
        raise ValueError(f"words need at least {LONGEST + SHORTEST - 2} letters for the bound on affected grams")
    counted = occurrences.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n"))
    words = cut_lineage(counted.where(F.col("n") >= min_count))
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("_best"))
    usual = -F.col("_best.less") >= times * F.col("n")
    found = cut_lineage(words.join(best, "word", "left").select(
        "word", F.when(usual, F.col("_best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, -F.col("_best.less")).alias("form_n")))
    roots = last_forms(found.where(F.col("form").isNotNull()))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
