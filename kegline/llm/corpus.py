"""What the corpus operators share: table access, the word definition, row keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kegline.runtime import cut_lineage
from kegline.sources import tables

# Words are runs of characters other than ASCII white space.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

# Rows that one task reads of a stored table of narrow rows.
ROWS_A_TASK = 10_000

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, "documents")


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def words_of(text: Column) -> Column:
    """The words of ``text`` in order; an empty array when it has none."""
    return F.array_remove(F.split(text, rf"{SPACE}++"), "")


def word_count(text: Column) -> Column:
    """Number of words, without building the words.

    Each word and the space after it become one character. The word put in
    front makes sure that no space comes first.
    """
    marked = F.regexp_replace(F.concat(F.lit("a "), text), rf"{WORD}+{SPACE}*+", "x")
    return (F.length(marked) - 1).cast("long")


def row_key() -> tuple[Column, Column]:
    """Two hashes naming a document row by its id and text (96 bits, never null).

    A row can be found again by them where ids are null or repeated. Only rows
    with the same id and the same text share a key.
    """
    return F.xxhash64("doc_id", "text").alias("_key_a"), F.hash("text", "doc_id").alias("_key_b")


def stored(rows: DataFrame) -> DataFrame:
    """``rows``, narrow ones, stored in the checkpoint folder and read in tasks of a useful size.

    A shuffle writes files for each task that feeds it. After many shuffles of small tables in
    many tasks, these files would take more room than the rows.
    """
    kept = cut_lineage(rows)
    return kept.coalesce(tasks_for(kept.count()))


def tasks_for(n_rows: int) -> int:
    return n_rows // ROWS_A_TASK + 1
