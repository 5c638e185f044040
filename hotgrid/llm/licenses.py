"""License notices found by diagonal voting between texts and templates.

Every pair of neighbouring words of a text is hashed and looked up among the
word pairs of the templates. A match at word ``i`` of the text and word ``j`` of
a template votes for the diagonal ``i - j``. A diagonal that collects every pair
of a phrase is a verbatim occurrence; neighbouring diagonals of a longer notice
are merged, so that copies with added or missing words are found too. There, each
word pair of the notice counts once, however often the text repeats it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Phrases that name a license, with its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Sentences from the notices of common licenses, with their labels. Each has at most 63 word pairs, one bit for each.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "licensed under the apache license version 2 0": "apache",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu": "gpl",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this work is licensed under a creative commons attribution": "cc-by",
    "all rights reserved": "all-rights-reserved",
}
WORD_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def templates(spark: SparkSession) -> DataFrame:
    """One row per word pair of every template: ``template``, ``label``, ``base``, ``pairs``, ``at``, ``pair``."""
    rows = [(text, label, text in PHRASES, len(text.split()) - 1) for text, label in {**NOTICES, **PHRASES}.items()]
    words = F.split("template", " ")
    return (spark.createDataFrame(rows, "template string, label string, base boolean, pairs int")
            .select("*", F.posexplode(F.transform(F.sequence(F.lit(1), "pairs"), lambda i: _pair(F.get(words, i - 1), F.get(words, i)))).alias("at", "pair")))


def _pair(left: Column, right: Column) -> Column:
    return F.xxhash64(left, right)


def _first_words() -> list[str]:
    return sorted({w for text in [*PHRASES, *NOTICES] for w in text.split()[:-1]})


def find_licenses(docs: DataFrame, similarity: float = 0.7, drift: int = 3) -> DataFrame:
    """License mentions of every row of ``docs``, with a row number of its own in ``row``.

    Adds ``n_words``, ``n_base`` (places of the phrases), ``first_word`` and
    ``last_word`` (their smallest and largest start), ``base_labels``,
    ``labels`` (those of notices too; at least ``similarity`` of a notice's word
    pairs on diagonals at most ``drift`` apart) and ``license_score``, the best
    share of a template that was found. Null and empty texts have no words;
    repeated rows and repeated ids each keep a result of their own.
    """
    spark = docs.sparkSession
    words = F.filter(F.split(F.coalesce("text", F.lit("")), WORD_GAP), lambda w: w != "")
    split = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), words.alias("words"))
    # Only a word that some template holds can begin a matching pair, and only those places are hashed.
    places = F.filter(F.transform("words", lambda w, i: F.when(F.lower(w).isin(_first_words()), i)), lambda i: i.isNotNull())
    pairs = (split.select("doc_id", "row", F.size("words").cast("long").alias("n_words"), "words", places.alias("places"))
             .select("doc_id", "row", "n_words", F.explode_outer(F.transform("places", lambda i: F.struct(
                 i.alias("word"), _pair(F.lower(F.get("words", i)), F.lower(F.get("words", i + 1))).alias("pair")))).alias("place"))
             .select("doc_id", "row", "n_words", "place.*"))
    votes = (pairs.join(F.broadcast(templates(spark)), "pair", "left")
             .groupBy("doc_id", "row", "n_words", "template", "label", "base", "pairs", (F.col("word") - F.col("at")).alias("diagonal"))
             .agg(F.bit_or(F.expr("shiftleft(1L, at - 1)")).alias("found")))
    # Neighbouring diagonals of one template in one text form a run; phrases count on a single diagonal only.
    near = Window.partitionBy("row", "template").orderBy("diagonal")
    gap = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(near), F.lit(0))
    runs = (votes.withColumn("new", (F.col("base") | (gap > drift)).cast("int"))
            .withColumn("run", F.sum("new").over(near.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc_id", "row", "n_words", "template", "label", "base", "pairs", "run")
            .agg(F.min("diagonal").alias("start"), F.bit_count(F.bit_or("found")).alias("votes"))
            .withColumn("share", F.col("votes") / F.col("pairs")))
    phrase, notice = F.col("base") & (F.col("share") == 1), ~F.col("base") & (F.col("share") >= similarity)

    def labels(when: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(F.when(when, F.col("label")))), ",")

    return (runs.groupBy("doc_id", "row", "n_words")
            .agg(F.count_if(phrase).alias("n_base"), F.min(F.when(phrase, F.col("start"))).cast("long").alias("first_word"),
                 F.max(F.when(phrase, F.col("start"))).cast("long").alias("last_word"), labels(phrase).alias("base_labels"),
                 labels(phrase | notice).alias("labels"), F.coalesce(F.max("share"), F.lit(0.0)).alias("license_score")))
