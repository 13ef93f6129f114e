"""Scan for licence notices in documents.

Fixed phrases are looked up directly. Reworded notices are found by an exact
set-similarity join between blocks of all documents and a table of notices: a
block matches if it holds at least ``MIN_CONTAINMENT`` of a notice's words.
Blocks overlap and run on over line ends, so that any stretch of up to twice the
longest notice's length lies in one of them.

Words are ordered by how many blocks hold them, rarest first. A block that holds
the required o of a notice's m words must hold one of its m - o + 1 rarest, so
only blocks with such a word are paired with the notice (prefix filter). Blocks
with fewer than o words of any notice are dropped first (length filter). The
place of a shared word in both orders limits how many more can follow it
(position filter). What remains is counted exactly.

Some notices differ in a word or two, so that the text of one matches the other
too. Of these the best match counts, and another only where a stretch of the
text fits it better.

The table of notices is a parameter and small; so are all that is derived from
it and sent to executors. Only built-in functions are used.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kegline.llm import corpus
from kegline.runtime import cut_lineage

PHRASES = [
    ("under the mit license", "mit"), ("apache license version 2", "apache-2"), ("cc by nc", "cc-by-nc"),
]

# Public wording of common licence notices.
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("apache-2", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License"),
    ("gpl-3", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl-3", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
]
MIN_CONTAINMENT = 0.8


def spaced_words(text: Column) -> Column:
    """The words in lower case, each followed by one space."""
    # The Kelvin sign and the dotted capital I would turn into ASCII letters.
    plain = F.regexp_replace(text, "[Kİ]", "ĸ")
    kept = F.regexp_replace(plain, r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]++", " ")
    return F.concat(F.ltrim(F.lower(kept)), F.when(F.endswith(kept, F.lit(" ")) | (kept == ""), "").otherwise(" "))


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, " "), "")


def notice_words(text: str) -> list[str]:
    return sorted(set(re.findall(r"[a-z0-9]+", text.lower())))


def _blocks(docs: DataFrame, vocabulary: list[str], length: int) -> DataFrame:
    """(_key_a, _key_b, block, _known): the words of the vocabulary in each three successive pieces of ``length`` words."""
    words = docs.select("_key_a", "_key_b", _words(spaced_words(F.col("text"))).alias("_list"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("_list"), F.lit(1)), F.lit(length))
    known = F.array(*[F.lit(w) for w in vocabulary])
    pieces = words.select("_key_a", "_key_b", F.transform(starts, lambda i: F.array_intersect(F.slice("_list", i, length), known)).alias("_pieces"))
    piece = lambda i: F.coalesce(F.get("_pieces", i), F.array().cast("array<string>"))
    joined = F.transform("_pieces", lambda x, i: F.array_distinct(F.concat(x, piece(i + 1), piece(i + 2))))
    return pieces.select("_key_a", "_key_b", F.posexplode(joined).alias("block", "_known"))


def _outdone(docs: DataFrame, found: DataFrame, notices: list[tuple[str, str]], required: dict[int, int]) -> DataFrame:
    """(_key_a, _key_b, notice) of the matches that are due to the text of a similar notice."""
    spark = docs.sparkSession
    sets = [notice_words(text) for _, text in notices]
    similar = [
        (a, b, sets[a], sets[b], len(re.findall(r"[a-z0-9]+", notices[a][1].lower())), required[a])
        for a in range(len(sets)) for b in range(len(sets))
        if notices[a][0] != notices[b][0] and len({*sets[a]} & {*sets[b]}) >= required[a]
    ]
    table = spark.createDataFrame(similar, "notice INT, other INT, words ARRAY<STRING>, others ARRAY<STRING>, length INT, required INT")
    rival = found.select("_key_a", "_key_b", F.col("notice").alias("other"), F.col("match").alias("_better"))
    weaker = cut_lineage(found.join(F.broadcast(table), "notice").join(rival, ["_key_a", "_key_b", "other"]).where(F.col("_better") > F.col("match")))
    texts = docs.select("_key_a", "_key_b", "text").join(weaker.drop("match", "_better"), ["_key_a", "_key_b"])
    # Stored, because the search below would split the text anew at every word.
    texts = cut_lineage(texts.withColumn("_list", _words(spaced_words(F.col("text")))).drop("text"))
    match = lambda words, held: F.struct((F.size(F.array_intersect(held, words)) / F.size(words)).alias("containment"), F.size(F.array_intersect(held, words)).alias("shared"))

    def fits(i: Column) -> Column:
        own = match(F.col("words"), F.slice("_list", i, F.col("length")))
        # Words that are missing here may stand next to the stretch, with those of the other notice.
        slack = F.size("words") - F.col("required")
        start = F.greatest(i - slack, F.lit(1))
        other = match(F.col("others"), F.slice("_list", start, i - start + F.col("length") + slack))
        return (own["shared"] >= F.col("required")) & (own > other)

    stands = F.exists(F.sequence(F.lit(1), F.greatest(F.size("_list"), F.lit(1))), fits)
    return texts.where(~stands).select("_key_a", "_key_b", "notice").distinct()


def matching_notices(docs: DataFrame, notices: list[tuple[str, str]], containment: float = MIN_CONTAINMENT) -> DataFrame:
    """(_key_a, _key_b, label, containment) for each notice of which a document holds enough in one place.

    ``docs`` has _key_a, _key_b and text.
    """
    spark = docs.sparkSession
    sets = [(n, label, notice_words(text)) for n, (label, text) in enumerate(notices)]
    vocabulary = sorted({w for _, _, words in sets for w in words})
    required = {n: math.ceil(containment * len(words)) for n, _, words in sets}
    longest = max(len(re.findall(r"[a-z0-9]+", text.lower())) for _, text in notices)
    blocks = cut_lineage(_blocks(docs, vocabulary, longest).where(F.size("_known") >= min(required.values())))

    counted = blocks.select(F.explode("_known").alias("word")).groupBy("word").count().collect()  # at most the vocabulary
    frequency = {r["word"]: r["count"] for r in counted}
    order = {w: i for i, w in enumerate(sorted(vocabulary, key=lambda w: (frequency.get(w, 0), w)))}
    prefixes, full = [], []
    for n, label, words in sets:
        ranked = sorted(words, key=order.get)
        prefixes += [(w, n, len(ranked) - i, required[n]) for i, w in enumerate(ranked[:len(ranked) - required[n] + 1])]
        full.append((n, label, ranked, required[n]))
    prefix = F.broadcast(spark.createDataFrame(prefixes, "word STRING, notice INT, follow INT, required INT"))
    notice = F.broadcast(spark.createDataFrame(full, "notice INT, label STRING, words ARRAY<STRING>, required INT"))

    rank = F.create_map(*[F.lit(x) for pair in order.items() for x in pair])
    ordered = blocks.withColumn("_known", F.transform(
        F.sort_array(F.transform("_known", lambda w: F.struct(rank[w].alias("r"), w.alias("w")))), lambda x: x["w"]))
    pairs = ordered.select("*", F.posexplode("_known").alias("_at", "word")).join(prefix, "word")
    # The first word in common and all that can still follow it, on either side.
    first = pairs.groupBy("_key_a", "_key_b", "block", "notice").agg(F.min(F.struct("_at", "follow", "required", "_known")).alias("_first"))
    possible = first.where(F.least(F.col("_first.follow"), F.size("_first._known") - F.col("_first._at")) >= F.col("_first.required"))
    shared = F.size(F.array_intersect("_first._known", "words"))
    match = F.struct((shared / F.size("words")).alias("containment"), shared.alias("shared"))
    found = cut_lineage(possible.join(notice, "notice").where(shared >= F.col("required")).groupBy("_key_a", "_key_b", "notice", "label").agg(
        F.max(match).alias("match")))
    outdone = _outdone(docs, found.drop("label"), notices, required)
    return found.join(outdone, ["_key_a", "_key_b", "notice"], "left_anti").select("_key_a", "_key_b", "label", "match.containment")


def _places_of(phrase: list[str]) -> Column:
    """Where the phrase starts in ``_list``."""
    sought = F.array(*[F.lit(w) for w in phrase])
    start = lambda w, i: F.when((w == phrase[0]) & (F.slice("_list", i + 1, len(phrase)) == sought), i.cast("long"))
    return F.coalesce(F.array_compact(F.transform("_list", start)), F.array().cast("array<bigint>"))


def phrase_places(docs: DataFrame, phrases: list[tuple[str, str]]) -> DataFrame:
    """Adds n_words, _places (word index of each phrase found) and _phrase_labels to ``docs``."""
    spaced = docs.withColumn("_spaced", spaced_words(F.col("text")))
    counted = spaced.withColumn("n_words", (F.length("_spaced") - F.length(F.replace("_spaced", F.lit(" "), F.lit("")))).cast("long"))
    held = {label: F.contains(F.concat(F.lit(" "), "_spaced"), F.lit(f" {phrase} ")) for phrase, label in phrases}
    some = F.lit(False)
    for found in held.values():
        some = some | found
    # Only documents that hold a phrase need their words one by one.
    listed = counted.withColumn("_list", F.when(some, _words(F.col("_spaced"))))
    places = [_places_of(phrase.split()) for phrase, _ in phrases]
    labels = F.array_compact(F.array(*[F.when(found, F.lit(label)) for label, found in held.items()]))
    return listed.withColumns({"_places": F.concat(*places), "_phrase_labels": labels}).drop("_spaced", "_list")


def scan(docs: DataFrame, phrases: list[tuple[str, str]] = PHRASES, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """The licences that each document mentions.

    Returns doc_id, n_words, n_base, first_word, last_word, base_labels, labels
    and score. ``n_base`` counts the places of phrases, ``first_word`` and
    ``last_word`` are their smallest and largest word index from 0, null without
    any. ``labels`` adds those of matching notices. ``score`` is 1 with a phrase,
    else the largest containment of a notice, else 0. Null text counts as
    empty, repeated rows give repeated results, an empty table gives no rows.
    """
    texts = docs.select("doc_id", *corpus.row_key(), corpus.text_or_empty().alias("text"))
    facts = cut_lineage(phrase_places(texts, phrases).drop("text"))
    found = matching_notices(texts, notices).groupBy("_key_a", "_key_b").agg(
        F.collect_set("label").alias("_notices"), F.max("containment").alias("_containment"))
    none = F.array().cast("array<string>")
    joined = lambda labels: F.array_join(F.sort_array(F.array_distinct(labels)), ",")
    some = F.size("_places") > 0
    return facts.join(found, ["_key_a", "_key_b"], "left").select(
        "doc_id", "n_words", F.size("_places").cast("long").alias("n_base"),
        F.array_min("_places").alias("first_word"), F.array_max("_places").alias("last_word"),
        joined(F.col("_phrase_labels")).alias("base_labels"),
        joined(F.concat("_phrase_labels", F.coalesce("_notices", none))).alias("labels"),
        F.when(some, 1.0).otherwise(F.coalesce("_containment", F.lit(0.0))).alias("score"),
    )


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return scan(corpus.documents(spark, data_dir))
