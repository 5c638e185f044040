"""Turns a table of raw documents into packed training sequences.

``STAGES`` lists the steps in order. Each takes the session, the documents that
the step before kept, and the folder with the other tables, and returns the
documents it keeps, with the columns of ``documents``; the last returns their
places in training sequences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.llm import decontaminate, jaccard_join, packing, pii, quality
from hotgrid.llm.queries import tokenizer_path
from hotgrid.llm.stages import written
from hotgrid.session import checkpoint_root
from hotgrid.sources import read_table


def _counted(docs: DataFrame) -> DataFrame:
    """Brings ``n_chars`` in line with a changed text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def _beside(docs: DataFrame, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Applies ``change`` to ids and texts; all columns come back, even those named like one that it adds."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    changed = change(docs.select("doc_id", "text", F.struct(F.lit(0).alias("doc_id"), *others).alias("others")))
    return changed.select(*[F.col(c) if c in ("doc_id", "text") else F.col("others")[c].alias(c) for c in docs.columns])


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality network, trained on the labelled ones, rejects.

    With labels of one kind only, nothing can be told apart and all documents stay.
    """
    model = quality.train_quality(docs, read_table(spark, sf_dir, "labels"))
    if isinstance(model, float):
        return docs
    return _beside(docs, lambda texts: quality.score_quality(texts, model).filter("quality_score >= 0.5"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    checkpoint_root(spark)
    return jaccard_join.drop_near_duplicates(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes passages of benchmark items from the texts."""
    return _counted(decontaminate.find_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark"), cut=True))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data by the name of its kind."""
    return _counted(_beside(docs, lambda texts: pii.redact(pii.find_personal_data(texts))))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places every document in training sequences of 1024 tokens."""
    checkpoint_root(spark)
    return packing.pack_pieces(packing.tokenize_pieces(docs, tokenizer_path()))


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark passages", cut_benchmark_passages),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; each result is written and read again as the next stage's input."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs
