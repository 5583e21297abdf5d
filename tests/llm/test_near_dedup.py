"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import re
from itertools import combinations

import numpy as np
import pytest

from starloom.llm.minhash import SimilarityConfig, posterior_at_least, prune_candidates
from starloom.llm.near_dedup import drop_near_duplicates, near_duplicates
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    generate_text,
)
from tests.support import collect_sorted_rows


def get_shingles(text, width):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    starts = range(max(1, len(words) - width + 1))
    return {tuple(words[i : i + width]) for i in starts} if words else set()


def brute_force_near_dedup(rows, width):
    shingles = {doc_id: get_shingles(text, width) for doc_id, text in rows}
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 80 * len(
            shingles[a] | shingles[b]
        ):
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return [
        (n, len(shingles[n]), min(clusters[n]), n == min(clusters[n]))
        for n in sorted(shingles)
    ]


def test_posterior_matches_beta_tail_probability():
    rates = np.linspace(0, 1, 200_001)
    for matches in (0, 20, 26, 32):
        density = rates**matches * (1 - rates) ** (32 - matches)
        tail_probability = density[rates >= 0.8].sum() / density.sum()
        assert posterior_at_least(0.8, 32)[matches] == pytest.approx(
            tail_probability, rel=1e-3
        )


def test_signature_match_rates_are_consistent_with_independent_hashes():
    config = SimilarityConfig(shingle_words=1)
    texts = []
    for pair in range(400):
        words = [f"w{pair}n{i}" for i in range(100)]
        texts += [" ".join(words[:90]).encode(), " ".join(words[10:]).encode()]
    _, signatures = config.sketch(texts)
    match_rates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert match_rates.mean() == pytest.approx(0.8, abs=0.005)
    assert match_rates.std() == pytest.approx((0.16 / config.hashes) ** 0.5, rel=0.2)
    bounds = config.pruning_bounds()
    for i in range(0, 800, 2):
        assert prune_candidates(signatures, i, np.array([i + 1]), bounds).tolist() == [
            i + 1
        ]


def test_prunes_dissimilar_candidates_in_first_hash_batch():
    config = SimilarityConfig(shingle_words=2)
    text = generate_text(0, 200)
    texts = [
        replace_random_words(text, seed, num_edits)
        for seed, num_edits in enumerate((0, 120, 40, 8, 1))
    ]
    _, signatures = config.sketch([text.encode() for text in texts])
    bounds = config.pruning_bounds()
    candidates = np.arange(1, 5)
    assert 1 not in prune_candidates(signatures, 0, candidates, bounds[:1])
    assert prune_candidates(signatures, 0, candidates, bounds).tolist() == [4, 3]


@pytest.mark.parametrize("width", [2, 5])
def test_handles_transitive_matches_threshold_boundary_and_edge_cases(spark, width):
    edit_chain = [generate_text("chain", 150)]
    long_text = generate_text("long", 40_000)
    for step in range(12):
        edit_chain.append(replace_random_words(edit_chain[-1], step, 3))
    words = [f"w{i}" for i in range(99 + width)]
    boundary_texts = [" ".join(words), " ".join(words[:-20]), " ".join(words[21:])]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "TWO\twords",
        *edit_chain,
        *boundary_texts,
    ]
    texts += [long_text, replace_random_words(long_text, 0, 50)]
    rows = [(i * 37 % 101 - 9, text) for i, text in enumerate(texts)]
    actual_df = near_duplicates(
        create_documents_df(spark, rows), SimilarityConfig(shingle_words=width)
    )
    assert collect_sorted_rows(actual_df) == brute_force_near_dedup(rows, width)


def test_finds_all_matches_when_buckets_exceed_block_size(spark):
    base_text = generate_text("family", 100)
    template = generate_text("template", 100)
    texts = [replace_random_words(base_text, n, 1 + n % 12) for n in range(70)]
    templated_texts = [f"{template} {generate_text(n, 14)}" for n in range(30)]
    texts += (
        templated_texts
        + [replace_random_words(text, n, 5) for n, text in enumerate(templated_texts)]
        + [base_text] * 50
    )
    rows = list(enumerate(texts))
    actual_df = near_duplicates(
        create_documents_df(spark, rows),
        SimilarityConfig(shingle_words=2),
        block_seats=2,
    )
    assert collect_sorted_rows(actual_df) == brute_force_near_dedup(rows, 2)


def test_handles_duplicate_and_null_ids(spark):
    text_a = generate_text(1, 50)
    text_b = generate_text(2, 50)
    docs_df = create_documents_df(
        spark,
        [
            (None, text_a),
            (1, text_a),
            (1, text_a),
            (2, text_a),
            (2, text_b),
            (3, text_b),
        ],
    )
    actual = collect_sorted_rows(near_duplicates(docs_df).drop("n_shingles"))
    assert actual == [
        (None, None, True),
        *[(1, 1, True)] * 2,
        *[(2, 1, False)] * 2,
        (3, 1, False),
    ]
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_rows(deduped_df.select("doc_id")) == [(None,), (1,), (1,)]


def test_empty_input_returns_no_clusters(spark):
    assert collect_sorted_rows(near_duplicates(create_documents_df(spark, []))) == []
