"""Tests for sequence packing against the tokenizers library and a brute-force best fit."""

import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starloom.llm.corpus import resolve_tokenizer_path
from starloom.llm.packing import BestFitPacker, pack_documents, build_sequences
from starloom.llm.queries import PACKING_TOKENIZER, packed_documents
from starloom.llm.token_ids import TokenEncoder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    read_table_rows,
)
from tests.support import collect_sorted_rows


@cache
def library(name=PACKING_TOKENIZER):
    return Tokenizer.from_file(str(resolve_tokenizer_path(name)))


@cache
def encoder(name=PACKING_TOKENIZER):
    return TokenEncoder(resolve_tokenizer_path(name).read_text())


def get_reference_token_ids(text):
    return library().encode(text or "", add_special_tokens=False).ids + [0]


def assert_matches_reference_tokenizer(texts, name=PACKING_TOKENIZER):
    ids, offsets = encoder(name).encode(pa.array(texts, pa.string()))
    expected = [
        library(name).encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def assert_contiguous_sequences(chunks, window):
    """Assert that each sequence is contiguous and fits the window; return the padding ratio."""
    spans_by_sequence = defaultdict(list)
    for chunk in chunks:
        spans_by_sequence[chunk.sequence_id].append((chunk.offset, chunk.length))
    for spans in spans_by_sequence.values():
        offsets, lengths = zip(*sorted(spans))
        assert list(offsets) == list(accumulate(lengths, initial=0))[:-1]
        assert 0 < min(lengths) and sum(lengths) <= window
    return 1 - sum(chunk.length for chunk in chunks) / (window * len(spans_by_sequence))


TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\u00a0",
    "a",
    "the",
    "'s",
    "'",
    "|",
    "é",
    "7",
    "<|endoftext|>",
    "<|",
]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
def test_token_ids_match_reference_tokenizer(texts):
    assert_matches_reference_tokenizer(texts)


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "word_bpe_49k.json"])
def test_edge_case_texts_match_reference_tokenizer(name):
    assert_matches_reference_tokenizer(EDGE_CASE_TEXTS[1:], name)
    assert_matches_reference_tokenizer(["a" * 50_000, " " * 1_100_000 + "x"], name)


@given(
    st.integers(1, 40).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n)))
    )
)
def test_packer_selects_best_fit_window(case):
    window, lengths = case
    packer, fill_levels = BestFitPacker(window), []
    for length in lengths:
        best_fill = max(
            (fill for fill in fill_levels if fill + length <= window), default=0
        )
        window_index, offset = packer.place(length)
        fill_levels += [0] * (window_index + 1 - len(fill_levels))
        assert offset == fill_levels[window_index] == best_fill
        fill_levels[window_index] += length


def test_packs_each_token_of_edge_case_documents_exactly_once(spark):
    rows, window = make_edge_case_documents(), 64
    chunks = pack_documents(
        create_documents_df(spark, rows),
        resolve_tokenizer_path(PACKING_TOKENIZER),
        window,
    ).collect()
    expected = Counter(
        (
            doc_id,
            start,
            len(ids),
            np.array(ids[start : start + window], "<u4").tobytes(),
        )
        for doc_id, ids in (
            (doc_id, get_reference_token_ids(text)) for doc_id, text in rows
        )
        for start in range(0, len(ids), window)
    )
    assert (
        Counter((c.doc_id, c.start, c.doc_tokens, bytes(c.ids)) for c in chunks)
        == expected
    )
    assert_contiguous_sequences(chunks, window)


def test_pools_are_independent_of_partitioning(spark):
    rows = [(n, generate_text(n % 40, n % 90)) for n in range(300)]
    options = {
        "tokenizer": resolve_tokenizer_path(PACKING_TOKENIZER),
        "window": 128,
        "pool_documents": 100,
    }
    baseline_df = pack_documents(create_documents_df(spark, rows), **options)
    repartitioned_df = pack_documents(
        create_documents_df(spark, rows[::-1], 5), **options
    )
    assert collect_sorted_rows(baseline_df) == collect_sorted_rows(repartitioned_df)
    assert assert_contiguous_sequences(baseline_df.collect(), 128) < 0.05


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    chunks_df = spark.createDataFrame(
        [(0, 1, 2, b"bbbbcccc"), (0, 0, 1, b"aaaa"), (1, 0, 2, b"ddddeeee")],
        "sequence_id long, offset long, length long, ids binary",
    )
    assert collect_sorted_rows(build_sequences(chunks_df, window=5, pad_id=7)) == [
        (0, b"aaaabbbbcccc" + b"\x07\0\0\0" * 2, [1, 2]),
        (1, b"ddddeeee", [2]),
    ]


def test_empty_input_produces_no_chunks(spark):
    assert (
        pack_documents(
            create_documents_df(spark, []), resolve_tokenizer_path(PACKING_TOKENIZER)
        ).collect()
        == []
    )


def test_job_packs_sample_with_little_padding(spark, larger_sample_dir):
    chunks = packed_documents(spark, larger_sample_dir).collect()
    texts = read_table_rows(spark, larger_sample_dir, "documents", "doc_id", "text")
    ids_by_doc = {
        doc_id: np.array(get_reference_token_ids(text), "<u4") for doc_id, text in texts
    }
    assert sum(chunk.length for chunk in chunks) == sum(map(len, ids_by_doc.values()))
    for chunk in chunks:
        expected_ids = ids_by_doc[chunk.doc_id][
            chunk.start : chunk.start + chunk.length
        ]
        assert chunk.ids_crc32 == zlib.crc32(expected_ids.tobytes())
    assert assert_contiguous_sequences(chunks, 1024) < 0.02
