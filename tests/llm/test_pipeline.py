"""Tests for the corpus pipeline, using documents that each filter stage should reject."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from starloom.llm.corpus import checkpoint
from tests.llm.corpora import create_documents_df, replace_random_words, generate_text
from tests.llm.test_toxicity import TOXIC_WORDS, generate_toxic_text, make_labelled_rows
from tests.support import create_arrow_table

BENCHMARK_TEXT = generate_text("item", 20)
CLEAN_DOCUMENTS = [
    (1000, generate_text("a", 200)),
    (1002, generate_text("b", 200)),
    (1004, ""),
    (1005, generate_text("c", 30_000)),
]
REJECTED_DOCUMENTS_BY_STAGE = {
    "toxicity": [(2000, generate_toxic_text(2000, TOXIC_WORDS[0]))]
    + [r[:2] for r in make_labelled_rows() if r[2]],
    "exact_dedup": [(1001, generate_text("b", 200)), (1003, None)],
    "near_dedup": [(2001, replace_random_words(generate_text("a", 200), 0, 2))],
    "decontamination": [(2002, f"{generate_text('d', 100)} {BENCHMARK_TEXT}")],
}


def make_clean_rows():
    return [
        *CLEAN_DOCUMENTS,
        (None, generate_text("e", 50)),
        *(row[:2] for row in make_labelled_rows() if not row[2]),
    ]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = (
        make_clean_rows()
        + CLEAN_DOCUMENTS[:1]
        + [row for rejected in REJECTED_DOCUMENTS_BY_STAGE.values() for row in rejected]
    )
    create_documents_df(spark, rows).write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    labels = create_arrow_table(
        {"doc_id": "bigint", "toxic": "int"}, [row[::2] for row in make_labelled_rows()]
    )
    pq.write_table(labels, corpus_dir / "labels.parquet")
    benchmark = create_arrow_table(
        {"item_id": "bigint", "text": "string"}, [(1, BENCHMARK_TEXT)]
    )
    pq.write_table(benchmark, corpus_dir / "benchmark.parquet")
    return str(corpus_dir)


def ids(df):
    return {row.doc_id for row in df.select("doc_id").collect()}


def test_each_stage_drops_only_expected_documents(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = checkpoint(stage(spark, docs_df, folder)).rows
        assert filtered_df.dtypes == docs_df.dtypes
        assert ids(docs_df) - ids(filtered_df) == {
            doc_id for doc_id, _ in REJECTED_DOCUMENTS_BY_STAGE[name]
        }, name
        docs_df = filtered_df


def test_pipeline_packs_each_clean_document_once(spark, folder):
    first_chunks_df = corpus_pipeline.run(spark, folder).where("start = 0")
    assert ids(first_chunks_df) == {doc_id for doc_id, _ in make_clean_rows()}
    assert first_chunks_df.count() == len(make_clean_rows())


def test_each_stage_handles_empty_input(spark, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, create_documents_df(spark, []), folder).collect() == []
