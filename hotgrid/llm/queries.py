"""The corpus operators applied to whole tables of one source folder.

Each function takes the session and the folder that holds the tables as
``<name>.parquet``, and returns one row per document, page, query or piece.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.llm import (
    decontaminate,
    html_text,
    jaccard_join,
    lexical_search,
    licenses,
    packing,
    pii,
    quality,
    sharding,
    substring_dedup,
    topk_search,
    toxicity,
)
from hotgrid.llm.labelled_pages import LABELLED_PAGES
from hotgrid.session import checkpoint_root
from hotgrid.sources import read_table


def _documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "documents").select("doc_id", "text")


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 most similar embeddings of every row whose ``vec_id`` is divisible by 20."""
    checkpoint_root(spark)
    return topk_search.top_k_search(read_table(spark, source_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of every document among those that share at least 80 % of their five-word shingles."""
    return jaccard_join.near_duplicates(_documents(spark, source_dir))


def tokenizer_path() -> str:
    """The byte-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's pieces with their places in training sequences of 1024 tokens."""
    checkpoint_root(spark)
    return packing.pack_pieces(packing.tokenize_pieces(_documents(spark, source_dir), tokenizer_path()))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document, from a network trained on labels outside the held-out third."""
    docs = _documents(spark, source_dir)
    model = quality.train_quality(docs, read_table(spark, source_dir, "labels"))
    score = F.col("quality_score")
    return quality.score_quality(docs, model).select(
        "doc_id", quality.held_out().alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))


def repeats_removed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's words left after passages of 50 words that a document with a smaller id also holds are cut."""
    checkpoint_root(spark)
    return substring_dedup.remove_repeats(_documents(spark, source_dir), keep_text=False)


def benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of every document that repeat ten consecutive words of a benchmark item, and a digest of those items."""
    found = decontaminate.find_benchmark_passages(_documents(spark, source_dir), read_table(spark, source_dir, "benchmark"))
    hit = F.aggregate("hit_spans", F.lit(0), lambda n, s: n + s["end"] - s["start"]).cast("long")
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, source_dir, "pages").select("page_id", "url", "html")
    return html_text.extract_main_text(pages, html_text.ContentModel(LABELLED_PAGES)).select(
        "page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, from a grammar fitted to labels outside the held-out third."""
    docs = _documents(spark, source_dir)
    model = toxicity.train_toxicity(docs, read_table(spark, source_dir, "labels"))
    score = F.col("toxicity_score")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", quality.held_out().alias("held_out"), score.alias("score"), (score >= 0.7).cast("int").alias("predicted"),
        "toxic_matches")


def _span_list(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the base kinds' spans, and all spans."""
    spans = F.col("pii_spans")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter(spans, lambda s: s["kind"].isin(*pii.BASE_KINDS))
    return pii.find_personal_data(_documents(spark, source_dir)).select(
        "doc_id", *map(count, pii.BASE_KINDS), F.sha2(_span_list(base), 256).alias("base_sha256"), _span_list(spans).alias("spans"))


def license_mentions(spark: SparkSession, source_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    return licenses.find_licenses(_documents(spark, source_dir)).select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", F.col("license_score").alias("score"))


def sharded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place in 40 equal shards, and its shard if there were one more."""
    text = F.coalesce("text", F.lit(""))
    sized = _documents(spark, source_dir).select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))
    return sharding.assign_shards(sized, [1] * 40).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", sharding.shard_of(["doc_id"], [1] * 41).alias("grown_shard"))


def benchmark_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 documents that rank highest for the words of every benchmark item."""
    return lexical_search.search_documents(_documents(spark, source_dir), read_table(spark, source_dir, "benchmark"), k=20)
