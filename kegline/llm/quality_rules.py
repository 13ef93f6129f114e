"""Rule-based quality filter: counts of a text held against a table of thresholds.

``THRESHOLDS`` lists ratios with the range that good texts keep to. The table
is compiled into one projection of built-in functions, so Spark evaluates all
rules in one pass over the texts, without user functions or shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kegline.llm import corpus

# Too few words, or too many that stand in repeated windows, fail any text.
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8

SYMBOLS = r"#*$%&|<>"

# Frequent words of English, German, French and Spanish.
STOP_WORDS = [
    "the", "of", "and", "to", "in", "is", "that", "for", "with", "on", "be", "this",
    "der", "die", "und", "das", "den", "von", "mit", "ist", "ein", "eine", "nicht", "auf",
    "le", "la", "les", "et", "des", "du", "que", "un", "une", "est", "dans", "pour",
    "el", "los", "de", "en", "y", "por", "con", "las", "se", "una", "no", "es",
]

# name, ratio over the counts, least, most
THRESHOLDS: list[tuple[str, str, float, float]] = [
    ("word length", "word_chars / n_words", 2.0, 15.0),
    ("symbols", "n_symbols / word_chars", 0.0, 0.05),
    ("stop words", "_stop_words / n_words", 0.01, 1.0),
    ("repeated lines", "n_dup_lines / _lines", 0.0, 0.4),
    ("exclamation marks", "_exclamations / n_words", 0.0, 0.2),
]


def _length_of(text: Column, characters: str) -> Column:
    """Number of characters of the given class."""
    return (F.length(text) - F.length(F.regexp_replace(text, f"[{characters}]++", ""))).cast("long")


def repeated_words(rows: DataFrame, words: str, out: str) -> DataFrame:
    """Adds ``out``: how many words stand in windows of 8 that occur twice or more in the text.

    Windows are compared by hash. Only texts in which a hash repeats have their
    windows sorted.
    """
    place = lambda i: [F.get(words, i + k) for k in range(WINDOW)]
    last = F.size(words) - WINDOW
    hashed = rows.withColumn("_windows", F.when(last > 0, F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*place(i)))))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    ranked = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    hashed = hashed.withColumn("_ranked", F.when(repeats, ranked)).drop("_windows")
    same = lambda x, i: F.coalesce(F.get("_ranked", i)["h"] == x["h"], F.lit(False))
    twice = F.filter("_ranked", lambda x, i: same(x, i - 1) | same(x, i + 1))
    hashed = hashed.withColumn("_starts", F.sort_array(F.transform(twice, lambda x: x["i"]))).drop("_ranked")
    # A window adds the words up to the next repeated window's start.
    added = F.transform("_starts", lambda s, i: F.least(F.lit(WINDOW), F.coalesce(F.get("_starts", i + 1) - s, F.lit(WINDOW))))
    total = F.aggregate(added, F.lit(0).cast("long"), lambda a, x: a + x)
    return hashed.withColumn(out, F.coalesce(total, F.lit(0).cast("long"))).drop("_starts")


def apply_rules(docs: DataFrame, thresholds: list[tuple[str, str, float, float]] = THRESHOLDS) -> DataFrame:
    """Counts, verdict and failed rules of every document.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept and failed_rules. ``docs`` needs doc_id
    and text. Null and empty texts have no words and fail. A ratio with nothing
    to divide by fails no rule. An empty table gives no rows.
    """
    text, lines = F.col("_text"), F.filter(F.split("_text", "\n"), lambda line: F.regexp_like(line, F.lit(r"[^\x20\x09-\x0D]")))
    rows = docs.select("doc_id", corpus.text_or_empty().alias("_text"))
    rows = rows.withColumns({"_words": corpus.words_of(text), "_filled": lines})
    rows = repeated_words(rows, "_words", "n_repeat_words")
    counts = rows.select(
        "doc_id", F.size("_words").cast("long").alias("n_words"), _length_of(text, r"^\x20\x09-\x0D").alias("word_chars"),
        _length_of(text, SYMBOLS).alias("n_symbols"),
        (F.size("_filled") - F.size(F.array_distinct("_filled"))).cast("long").alias("n_dup_lines"), "n_repeat_words",
        F.size("_filled").alias("_lines"), _length_of(text, "!").alias("_exclamations"),
        F.size(F.filter("_words", lambda w: F.lower(w).isin(STOP_WORDS))).alias("_stop_words"),
    )
    outside = lambda ratio, least, most: F.expr(f"coalesce(try_divide({ratio.replace(' / ', ', ')}) not between {least} and {most}, false)")
    failed = F.array_compact(F.array(*[F.when(outside(ratio, a, b), F.lit(name)) for name, ratio, a, b in thresholds]))
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    judged = counts.withColumns({"base_failed": base, "failed_rules": failed})
    kept = ~F.col("base_failed") & (F.size("failed_rules") == 0)
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept"), "failed_rules")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict of the quality rules on every document."""
    return apply_rules(corpus.documents(spark, data_dir))
