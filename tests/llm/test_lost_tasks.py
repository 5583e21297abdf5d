"""Test that operator output is unchanged when every input task fails mid-run and is retried."""

import pytest
from pyspark import TaskContext

from starloom.llm.corpus import resolve_tokenizer_path
from starloom.llm.decontamination import find_benchmark_hits
from starloom.llm.exact_dedup import drop_exact_duplicates
from starloom.llm.near_dedup import near_duplicates
from starloom.llm.packing import pack_documents
from starloom.llm.passage_dedup import remove_repeated_passages
from starloom.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER
from starloom.llm.sharding import write_shards
from starloom.llm.token_counts import count_tokens
from starloom.llm.toxicity import fit_toxicity, toxicity_score
from starloom.llm.url_filter import classify_urls, build_url_rules
from starloom.llm.warc import list_archives, read_archives, write_archives
from starloom.sources.scratch import create_scratch_folder
from tests.llm.corpora import replace_random_words, generate_text
from tests.support import create_df, settings


@pytest.fixture(scope="module")
def corpus(spark):
    texts = [generate_text(n % 20, 80) for n in range(30)] + [
        replace_random_words(generate_text(0, 80), n, 1) for n in range(6)
    ]
    return create_df(
        spark, list(enumerate(texts)), doc_id="bigint", text="string"
    ).coalesce(2)


def inject_task_failure(df):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("this task is lost on purpose")

    return df.mapInArrow(fail_first_attempt, df.schema)


def documents_to_pages(docs_df):
    url_expr = "concat('https://', doc_id % 3, '.example.org/', doc_id) AS url"
    return docs_df.selectExpr("doc_id AS page_id", url_expr, "text AS html")


def packed(docs_df):
    return pack_documents(
        docs_df, resolve_tokenizer_path(PACKING_TOKENIZER), pool_documents=16
    )


def counted(docs_df):
    return count_tokens(docs_df, resolve_tokenizer_path(COUNTING_TOKENIZER))


def scored(docs_df):
    labels_df = docs_df.selectExpr("doc_id", "CAST(doc_id >= 30 AS int) AS toxic")
    return docs_df.select("doc_id", toxicity_score(fit_toxicity(docs_df, labels_df)))


def searched(docs_df):
    items = [(n, generate_text(n, 12)) for n in range(2)]
    benchmark_df = create_df(
        docs_df.sparkSession, items, item_id="bigint", text="string"
    )
    return find_benchmark_hits(docs_df, benchmark_df, portion_bytes=1)


def sharded(docs_df):
    return write_shards(
        docs_df,
        (create_scratch_folder(docs_df.sparkSession, "shards") / "rows").path,
        3,
    )


def judged(docs_df):
    return classify_urls(
        documents_to_pages(docs_df),
        build_url_rules(docs_df.sparkSession, ["1.example.org/"]),
    )


def archived(docs_df):
    archive_dir = create_scratch_folder(docs_df.sparkSession, "archives").path
    write_archives(documents_to_pages(docs_df), archive_dir, file_bytes=2000)
    records_df = read_archives(list_archives(docs_df.sparkSession, archive_dir))
    return records_df.select("page_id", "record_type", "refers_to", "payload")


@pytest.mark.parametrize(
    "operator",
    [
        packed,
        judged,
        drop_exact_duplicates,
        remove_repeated_passages,
        near_duplicates,
        scored,
        counted,
        sharded,
        searched,
        archived,
    ],
)
def test_task_retries_do_not_change_output(spark, corpus, operator):
    with settings(
        spark, execution_arrow_maxRecordsPerBatch="4", shuffle_partitions="2"
    ):
        baseline_rows, retried_rows = (
            operator(docs_df).collect()
            for docs_df in (corpus, inject_task_failure(corpus))
        )
    assert baseline_rows and sorted(retried_rows) == sorted(baseline_rows)
