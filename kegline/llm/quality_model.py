"""Quality scores from a factorisation machine.

A document is described by its hashed words and by statistics of its
structure: lengths, shares of symbols, capitals, digits and punctuation,
repeated words and lines. The machine gives every feature a weight and a short
vector. The weight of a pair of features is the product of their vectors, so
all pairs are covered with few parameters, and their sum takes time linear in
the number of features (half of the squared sum less the sum of squares).

Spark ML fits the machine on at most ``max_rows`` labelled documents, drawn by
a hash of their ids. All documents are scored, on their whole texts. Ids,
languages, sources and labels are not features.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kegline.llm import corpus
from kegline.runtime import cut_lineage, run_dir
from kegline.sources import tables

WORD_FEATURES = 1 << 10
ACCEPTED_FROM = 0.3
# Labelled documents used for fitting.
MAX_TRAINING_ROWS = 10_000

STATISTICS = [
    "log_words", "word_length", "symbols", "capitals", "digits", "punctuation", "distinct_words", "stutters", "distinct_lines",
    "lines",
]


def held_out() -> Column:
    """A fifth of the documents, by id, that fitting never sees."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def _share(text: Column, characters: str) -> Column:
    """Share of the text's characters that belong to a regular expression's class."""
    rest = F.length(F.regexp_replace(text, f"[{characters}]++", ""))
    return 1.0 - rest / F.greatest(F.length(text), F.lit(1))


def features(docs: DataFrame) -> DataFrame:
    """Adds the words and statistics from which the machine scores, each between about 0 and 2."""
    text = corpus.text_or_empty()
    words = F.col("_words")
    n = F.greatest(F.size(words), F.lit(1))
    lines = F.split(text, "\n")
    filled = F.greatest(F.length(text), F.lit(1))
    return docs.withColumn("_words", corpus.words_of(F.lower(text))).withColumns({
        "log_words": F.log1p(F.size(words)) / 5,
        "word_length": F.least(filled / n / 10, F.lit(2.0)),
        "symbols": _share(text, r"#*$%&|<>=\[\]{}\\^~_"),
        "capitals": _share(text, r"\p{Lu}"),
        "digits": _share(text, "0-9"),
        "punctuation": _share(text, r"!?.,;:"),
        "distinct_words": F.size(F.array_distinct(words)) / n,
        "stutters": F.size(F.filter(words, lambda w, i: w == F.get("_words", i + 1))) / n,
        "distinct_lines": F.size(F.array_distinct(lines)) / F.size(lines),
        "lines": F.least(F.size(lines) / n, F.lit(1.0)),
    })


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> PipelineModel | float:
    """A model fitted on labelled documents that are not held out.

    ``labels`` has doc_id and quality (0 or 1); of repeated labels the mean
    decides. Where only one label occurs, or none, no machine can be fitted:
    the result is then the score that all documents get.
    """
    known = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
    known = known.groupBy("doc_id").agg((F.avg("quality") >= 0.5).cast("double").alias("_label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most max_rows rows
    training = cut_lineage(features(texts).select("_label", "_words", *STATISTICS))
    seen = [r["_label"] for r in training.select("_label").distinct().collect()]
    if len(seen) < 2:
        return seen[0] if seen else 0.5
    stages = [
        HashingTF(inputCol="_words", outputCol="_counts", numFeatures=WORD_FEATURES),
        Normalizer(inputCol="_counts", outputCol="_terms"),
        VectorAssembler(inputCols=["_terms", *STATISTICS], outputCol="_features"),
        FMClassifier(
            featuresCol="_features", labelCol="_label", probabilityCol="_probability", rawPredictionCol="_raw",
            predictionCol="_predicted", factorSize=4, maxIter=80, stepSize=0.1, regParam=1e-4, seed=11,
        ),
    ]
    path = f"{run_dir(docs.sparkSession, 'quality_model')}/model"
    even = training.repartition(docs.sparkSession.sparkContext.defaultParallelism)
    Pipeline(stages=stages).fit(even).write().save(path)
    return PipelineModel.load(path)  # a fitted model holds its session and can't be sent to tasks


def with_score(docs: DataFrame, model: PipelineModel | float) -> DataFrame:
    """(_doc, _score) for every row, where ``_doc`` holds the row's columns.

    The score is between 0 and 1; higher means that label 1 is likelier. Null
    and empty texts are scored like any others.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_doc"), "text")
    if isinstance(model, float):
        return rows.select("_doc", F.lit(model).alias("_score"))
    return model.transform(features(rows)).select("_doc", vector_to_array("_probability")[1].alias("_score"))


def accepted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents scored 0.3 or more, with all their columns."""
    kept = with_score(docs, fit(docs, labels)).where(F.col("_score") >= ACCEPTED_FROM)
    return kept.select(*[F.col(f"_doc.`{c}`") for c in docs.columns])


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from a score of 0.3) of every document."""
    docs = corpus.documents(spark, data_dir)
    model = fit(docs, tables.load(spark, data_dir, "labels"))
    scored = with_score(docs.select("doc_id", "text"), model).select(F.col("_doc.doc_id").alias("doc_id"), F.col("_score").alias("score"))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= ACCEPTED_FROM).cast("int").alias("predicted"))
