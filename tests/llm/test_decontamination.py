"""Test multi-pattern search and benchmark decontamination against a brute-force reference."""

import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm import decontamination
from starloom.llm.corpus import checkpoint
from starloom.llm.decontamination import find_benchmark_hits, drop_contaminated
from starloom.llm.wu_manber import WuManber
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
)
from tests.support import create_df, collect_sorted_rows

BENCHMARK_TEXT = generate_text("item", 25)
BENCHMARK_ITEMS = [
    (2, BENCHMARK_TEXT),
    (10, BENCHMARK_TEXT.upper().lower()),
    (10, generate_text("second", 10)),
    (3, "Two, words!"),
    (4, "日本語のテキスト"),
    (5, None),
    (6, "..."),
    (None, generate_text("nameless", 12)),
]


def tokenize_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force_overlap(text):
    words = tokenize_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_words in (
        (item_id, tokenize_words(text)) for item_id, text in BENCHMARK_ITEMS
    ):
        ngram_size = min(10, len(item_words))
        ngrams = (
            [
                item_words[i : i + ngram_size]
                for i in range(len(item_words) - ngram_size + 1)
            ]
            if item_words
            else []
        )
        for i in range(len(words)):
            if words[i : i + ngram_size] in ngrams:
                hit_positions.update(range(i, i + ngram_size))
                item_ids.add(item_id)
    return (
        len(words),
        tuple(sorted(hit_positions)),
        tuple(sorted(map(str, item_ids - {None}))),
    )


def make_contaminated_documents():
    words = BENCHMARK_TEXT.split()
    texts = [
        f"{generate_text(1, 30)} {' -- '.join(words[3:13])}. {generate_text(2, 5)} {' '.join(words[8:])}",
        " ".join(words[:9]),
        " ".join(words[9:18]),
        "x" + " ".join(words[:10]),
        f"{generate_text('second', 10)}\n{generate_text('second', 10)} two words",
        generate_text("nameless", 12),
        generate_text(4, 20_000) + " " + BENCHMARK_TEXT,
    ]
    return (
        make_edge_case_documents()
        + list(enumerate(texts, 100))
        + [(None, BENCHMARK_TEXT), (None, BENCHMARK_TEXT), (4, BENCHMARK_TEXT)]
    )


@settings(deadline=None, max_examples=200)
@given(
    st.text("ab", max_size=60),
    st.integers(1, 30),
    st.sets(st.text("ab", min_size=1)),
    st.data(),
)
def test_wu_manber_finds_all_occurrences(fragment, repeats, patterns, data):
    text = (fragment * repeats).encode()
    patterns = {pattern.encode() for pattern in patterns}
    patterns.add(
        text[data.draw(st.integers(0, 9)) :][: data.draw(st.integers(1, 90))] or b"a"
    )
    expected = [
        (i, p) for i in range(len(text)) for p in patterns if text.startswith(p, i)
    ]
    assert sorted(WuManber(patterns).search(text)) == sorted(expected)


@pytest.mark.parametrize("portion_bytes", [1 << 20, 300])
def test_benchmark_hits_match_brute_force(spark, portion_bytes):
    rows = make_contaminated_documents()
    benchmark_df = create_df(spark, BENCHMARK_ITEMS, item_id="bigint", text="string")
    actual = find_benchmark_hits(
        create_documents_df(spark, rows), benchmark_df, portion_bytes=portion_bytes
    ).collect()
    assert Counter(
        (
            doc_id,
            n_words,
            tuple(i for span in spans for i in range(*span)),
            tuple(item_ids),
        )
        for doc_id, n_words, spans, item_ids in actual
    ) == Counter((doc_id, *brute_force_overlap(text)) for doc_id, text in rows)


@pytest.mark.parametrize("portion_bytes", [1 << 20, 300])
def test_drops_only_contaminated_rows(spark, portion_bytes):
    rows = make_contaminated_documents()
    benchmark_df = create_df(spark, BENCHMARK_ITEMS, item_id="bigint", text="string")
    expected_df = create_documents_df(
        spark, [row for row in rows if not brute_force_overlap(row[1])[1]]
    )
    actual_df = drop_contaminated(
        create_documents_df(spark, rows), benchmark_df, portion_bytes=portion_bytes
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)
    assert drop_contaminated(
        create_documents_df(spark, rows), benchmark_df.limit(0)
    ).count() == len(rows)
    assert (
        collect_sorted_rows(
            find_benchmark_hits(
                create_documents_df(spark, []), benchmark_df, 10, portion_bytes
            )
        )
        == []
    )


def test_merges_spans_across_benchmark_chunks_without_checkpointing_text(
    spark, monkeypatch
):
    checkpoints = []

    def checkpoint_spy(df):
        checkpoints.append(checkpoint(df))
        return checkpoints[-1]

    monkeypatch.setattr(decontamination, "checkpoint", checkpoint_spy)
    items = [(1, "b c"), (2, "c d"), (3, "e"), (4, "g")]
    benchmark_df = create_df(spark, items, item_id="bigint", text="string")
    docs_df = create_documents_df(spark, [(1, "a b c d e f g"), (2, "x y")])
    contaminated_row, clean_row = sorted(
        find_benchmark_hits(docs_df, benchmark_df, portion_bytes=1).collect()
    )
    assert [(span.start, span.end) for span in contaminated_row.spans] == [
        (1, 5),
        (6, 7),
    ]
    assert (contaminated_row.item_ids, clean_row) == (
        ["1", "2", "3", "4"],
        (2, 2, [], []),
    )
    assert [(staged.size, staged.rows.columns) for staged in checkpoints] == [
        (1, ["key", "hits"])
    ] * 3
