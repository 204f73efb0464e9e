"""The queries over small folders of tables: with nulls and repeated rows, and without any rows. All rows are made up."""

from __future__ import annotations

import pytest

import corpus_pipeline
from faultline.llm import queries
from faultline.llm.words import table
from tests.llm.conftest import SCHEMA

PAGES = "page_id long, url string, html string"
VECTORS = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def folders(spark, odd_rows, tmp_path_factory):
    """A folder of odd tables and one of empty tables."""
    pages = [(1, "http://a", "<p>same"), (2, None, "<p>same"), (None, "x", "no id"), (3, "y", None), (3, "y", None)]
    vectors = [(k, [float(k % 7), 1.0, 0.5, -1.0] * 16, k % 3 or None) for k in range(40)] + [(50, None, 1), (50, None, 1)]
    out = []
    for keep in (True, False):
        folder = tmp_path_factory.mktemp("tables")
        for name, rows, schema in (("documents", odd_rows, SCHEMA), ("pages", pages, PAGES), ("embeddings", vectors, VECTORS)):
            spark.createDataFrame(rows if keep else [], schema).write.parquet(str(folder / f"{name}.parquet"))
        out.append(str(folder))
    return out, len(odd_rows), len(pages)


@pytest.mark.parametrize("name", ["archived_pages", "page_texts"])
def test_page_queries_keep_every_row(spark, folders, name):
    (odd, empty), _, n_pages = folders
    assert len(getattr(queries, name)(spark, odd).collect()) == n_pages
    assert getattr(queries, name)(spark, empty).count() == 0


def test_vector_and_packing_queries(spark, folders, tokenizers):
    (odd, empty), n_documents, _ = folders
    assert queries.nearest_vectors(spark, odd).count() == 10
    assert queries.compressed_vectors(spark, odd).count() == queries.clustered_vectors(spark, odd).count() == 40
    assert queries.packed_sequences(spark, odd).count() >= n_documents
    for query in (queries.nearest_vectors, queries.packed_sequences):
        assert query(spark, empty).count() == 0


def test_pipeline(spark, folders, tokenizers):
    """Of good documents, one of each group of near copies is packed; each stage but the last keeps all columns."""
    (odd, empty), _, _ = folders
    packed = {r.doc_id for r in corpus_pipeline.run(spark, odd).collect()}
    assert 1 in packed and not packed & {2, 3, 4, 5, 6}
    docs = table(spark, odd, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, odd).columns == docs.columns
    assert corpus_pipeline.run(spark, empty).count() == 0


def test_pseudonyms_depend_on_the_jobs_key(spark):
    assert queries.pseudonym_key(spark) != queries.pseudonym_key(spark)
    spark.conf.set(queries.PSEUDONYM_KEY, "made up for the test")
    assert queries.pseudonym_key(spark) == b"made up for the test"
    spark.conf.unset(queries.PSEUDONYM_KEY)
