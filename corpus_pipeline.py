"""Filters, deduplicates, mixes and packs the documents of a corpus.

STAGES lists the steps in order. Each takes (spark, docs, data folder) and
returns a DataFrame; all but the last return the columns of ``documents``.
``run`` applies them to the documents table and stores each step's result, so
a lost executor never repeats more than one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kegline.llm import corpus, line_templates, mixing, near_duplicates, packing, quality_model
from kegline.runtime import run_dir
from kegline.sources import tables


def reject_poor_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality_model.accepted_documents(docs, tables.load(spark, sf_dir, "labels"))


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return line_templates.cleaned_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_duplicates.without_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.mixed_documents(docs, weights=[3, 1, 2])


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.pack_documents(docs, keep_ids=True)


STAGES = [
    ("quality classifier", reject_poor_text),
    ("line dedup", drop_recurring_lines),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed training sequences of all documents under ``sf_dir``."""
    folder = run_dir(spark, "corpus")
    docs = corpus.documents(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
