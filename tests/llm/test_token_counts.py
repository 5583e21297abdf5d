"""Tests for token counting against the SentencePiece library."""

from collections import Counter
from functools import cache

from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.corpus import resolve_tokenizer_path
from starloom.llm.queries import COUNTING_TOKENIZER, document_token_counts
from starloom.llm.token_counts import MAX_VECTORISED_LENGTH, MergeTable, count_tokens
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    read_table_rows,
)
from tests.support import get_physical_plan, collect_sorted_rows


@cache
def table():
    return MergeTable(resolve_tokenizer_path(COUNTING_TOKENIZER).read_bytes())


def by_library(text):
    return len(table().processor.encode(text or ""))


TEXT_FRAGMENTS = [
    " ",
    "   ",
    "▁",
    "\n",
    "a",
    "aa",
    "the",
    "ing",
    "-",
    "=",
    ".",
    "é",
    "7",
    "<s>",
    "ᚠ",
    "日",
]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
def test_counts_match_sentencepiece(texts):
    assert table().count(texts).tolist() == list(map(by_library, texts))


def test_vectorised_and_heap_paths_match_sentencepiece_on_repetitive_text():
    patterns = (" ", "a", "-", "ab", "tion", "=")
    texts = [
        pattern * n + "x"
        for pattern in patterns
        for n in range(MAX_VECTORISED_LENGTH + 40)
    ]
    texts += ["a" * 200_000, " " * 100_000, generate_text(1, 20_000).replace(" ", "")]
    assert table().count(texts).tolist() == list(map(by_library, texts))


def test_counts_tokens_for_edge_case_rows(spark):
    rows = make_edge_case_documents()
    model_path = resolve_tokenizer_path(COUNTING_TOKENIZER)
    expected = [
        (doc_id, len((text or "").encode()), by_library(text)) for doc_id, text in rows
    ]
    assert Counter(
        collect_sorted_rows(count_tokens(create_documents_df(spark, rows), model_path))
    ) == Counter(expected)
    assert (
        collect_sorted_rows(count_tokens(create_documents_df(spark, []), model_path))
        == []
    )


def test_job_counts_sample_tokens_without_shuffle(spark, larger_sample_dir):
    counts_df = document_token_counts(spark, larger_sample_dir)
    assert "Exchange" not in get_physical_plan(counts_df)
    assert collect_sorted_rows(counts_df) == sorted(
        (doc_id, len(text.encode()), by_library(text), by_library(text) > 4096)
        for doc_id, text in read_table_rows(
            spark, larger_sample_dir, "documents", "doc_id", "text"
        )
    )
