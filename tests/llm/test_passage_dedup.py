"""Tests for suffix arrays and passage deduplication against brute-force implementations."""

import random
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.arrays import find_true_runs
from starloom.llm.passage_dedup import remove_repeated_passages
from starloom.llm.queries import repeated_passages
from starloom.llm.suffix_array import build_permuted_lcp, build_suffix_array
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    generate_text,
    read_table_rows,
)
from tests.support import collect_sorted_rows


def brute_force_passage_dedup(rows, window):
    """Yield each document's ID, retained bytes and removed spans."""
    seen = set()
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        data = (text or "").encode()
        is_removed = np.zeros(len(data), bool)
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                is_removed[start : start + window] = True
            seen.add(data[start : start + window])
        retained = np.frombuffer(data, np.uint8)[~is_removed].tobytes()
        yield doc_id, retained, list(zip(*find_true_runs(is_removed)))


def removed(spark, rows, **options):
    result = (
        remove_repeated_passages(create_documents_df(spark, rows), **options)
        .orderBy("doc_id")
        .collect()
    )
    return [
        (row.doc_id, bytes(row.kept), list(map(tuple, row.removed))) for row in result
    ]


def assert_valid_suffix_array(symbols):
    data = bytes([*symbols, 0])
    text = np.frombuffer(data, np.uint8).astype(np.int16)
    suffix_array = build_suffix_array(text)
    assert suffix_array.tolist() == sorted(
        range(len(data)), key=lambda start: data[start:]
    )
    expected_lcp = [
        len(commonprefix([data[a:], data[b:]]))
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    assert build_permuted_lcp(text, suffix_array)[suffix_array].tolist() == [
        0,
        *expected_lcp,
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 3), max_size=120))
def test_builds_suffix_array_for_short_texts(symbols):
    assert_valid_suffix_array(symbols)


def test_builds_suffix_array_for_long_and_repetitive_texts():
    previous, fibonacci = b"a", b"ab"
    while len(fibonacci) < 2000:
        previous, fibonacci = fibonacci, fibonacci + previous
    random_symbols = random.Random(0).choices([1, 2], k=12_000)
    for symbols in (
        fibonacci,
        b"a" * 1500,
        b"abc" * 600,
        generate_text(0, 1500).encode(),
        random_symbols,
    ):
        assert_valid_suffix_array(symbols)


def test_handles_duplicates_overlaps_and_edge_case_texts(spark):
    text = generate_text("text", 300)
    passage = generate_text("passage", 40).encode().decode("ascii", "ignore")
    texts = [
        *EDGE_CASE_TEXTS,
        text,
        text,
        replace_random_words(text, 1, 6),
        f"<{passage[:100]}> ({passage[:99]}) [{passage[:100]}]",
        passage[100:160],
        passage[160:220],
        passage[100:220],
        "a" * 100,
        "a" * 70_000,
        "xyz" * 3000,
        "é" * 51,
        generate_text("long", 30_000) + text,
    ]
    rows = [(len(texts) - i - 5, text) for i, text in enumerate(texts)]
    assert removed(spark, rows) == list(brute_force_passage_dedup(rows, 100))


@pytest.mark.parametrize(("window", "broadcast"), [(1, 100), (9, 0), (100, 100)])
def test_splitting_skewed_anchors_preserves_results(
    spark, monkeypatch, window, broadcast
):
    monkeypatch.setattr("starloom.llm.passage_dedup.BROADCAST_ANCHORS", broadcast)
    line = generate_text("line", 11)
    texts = [
        f"{generate_text(n % 70, 12)} {line} {generate_text(n % 50, 2)} {generate_text(n, 12)}"
        for n in range(120)
    ]
    rows = list(enumerate(texts))
    actual = removed(spark, rows, min_bytes=window, shard_bytes=600)
    assert actual == list(brute_force_passage_dedup(rows, window))


def test_handles_duplicate_and_null_ids(spark):
    short_text = generate_text(1, 40)
    long_text = generate_text(2, 20_000)
    rows = [
        (None, short_text),
        (1, short_text),
        (2, long_text),
        (2, long_text),
        (3, long_text),
        (3, "short"),
    ]
    actual = sorted((doc_id or 0, text) for doc_id, text, _ in removed(spark, rows))
    duplicate_rows = [(2, long_text.encode())] * 2
    assert actual == [
        (0, short_text.encode()),
        (1, b""),
        *duplicate_rows,
        (3, b""),
        (3, b"short"),
    ]
    assert removed(spark, []) == []


def test_job_matches_brute_force_on_sample(spark, larger_sample_dir):
    rows = read_table_rows(spark, larger_sample_dir, "documents", "doc_id", "text")
    sizes = {doc_id: len(text.encode()) for doc_id, text in rows}
    assert collect_sorted_rows(repeated_passages(spark, larger_sample_dir)) == [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(retained),
            len(spans),
            sha256(retained).hexdigest(),
        )
        for doc_id, retained, spans in brute_force_passage_dedup(rows, 100)
    ]
