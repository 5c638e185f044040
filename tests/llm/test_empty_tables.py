"""Every operator on tables without rows."""

from __future__ import annotations

import pytest

import corpus_pipeline
from hotgrid.llm import queries

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long", "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string", "pages": "page_id long, url string, html string", "embeddings": "vec_id long, embedding array<float>, label int",
}
QUERIES = [queries.nearest_embeddings, queries.near_duplicate_groups, queries.packed_sequences, queries.quality_scores, queries.repeats_removed,
           queries.benchmark_passages, queries.page_texts, queries.personal_data, queries.toxicity_scores, queries.license_mentions,
           queries.sharded_documents, queries.benchmark_neighbours, corpus_pipeline.run]


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_no_rows_in_no_rows_out(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
