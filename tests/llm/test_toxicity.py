"""Tests for the toxicity model, including held-out rows and unseen spellings."""

import zlib
from unittest.mock import patch

import numpy as np
import pytest

from starloom.llm.queries import toxicity_model, toxicity_scores
from starloom.llm.subword_model import train
from starloom.llm.toxicity import drop_toxic, fit_toxicity, is_held_out, toxicity_score
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    read_table_rows,
)
from tests.support import create_df, collect_sorted_rows

# These insults are made up for the test.
TOXIC_WORDS = ("grobblewhack", "dumpsquish", "yechterhog")


def generate_toxic_text(seed, insult):
    return f"{generate_text(seed, 30)} {insult}, {generate_text(-seed, 30)} {insult}!"


def make_labelled_rows():
    toxic_rows = [
        (n, generate_toxic_text(n, TOXIC_WORDS[n % 3]), 1) for n in range(1, 61)
    ]
    return toxic_rows + [(n, generate_text(n, 60), 0) for n in range(100, 400)]


def create_documents_and_labels(spark, rows):
    labels_df = create_df(
        spark, [(n, label) for n, _, label in rows], doc_id="bigint", toxic="int"
    )
    return create_documents_df(spark, [row[:2] for row in rows]), labels_df


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, "no id", 1),
        (500, None, 0),
        (501, "no label", None),
        (502, "odd label", 7),
    ]
    return fit_toxicity(
        *create_documents_and_labels(
            spark, make_labelled_rows() + edge_cases + make_labelled_rows()[:5]
        )
    )


def test_model_generalises_to_unseen_misspellings(model):
    misspellings = ("GROBLEWHACK", "dumpsqu1sh", "yechterhoggs")
    assert (
        model.score([generate_toxic_text(999, word) for word in misspellings]).min()
        >= 0.5
    )
    assert (
        model.score([generate_text(seed, 60) for seed in range(1000, 1100)]).max() < 0.5
    )


def test_probabilities_are_softmax_of_projected_mean_embedding(model):
    bags = model.bags([generate_toxic_text(7, TOXIC_WORDS[0])])
    exp_logits = np.exp(
        bags.share @ model.embeddings[bags.vector] @ model.weights + model.bias
    )
    assert model.probabilities(bags)[0] == pytest.approx(exp_logits / exp_logits.sum())


def test_score_uses_full_text_and_is_independent_of_batch(model):
    clean_text = generate_text(0, 20_000)
    texts = [
        clean_text,
        f"{clean_text} {' '.join(TOXIC_WORDS * 300)}",
        "",
        generate_toxic_text(5, TOXIC_WORDS[1]),
    ]
    scores = model.score(texts)
    assert (scores >= 0.5).tolist() == [False, True, False, True]
    assert scores.tolist() == [model.score([text])[0] for text in texts]


def test_training_is_robust_to_label_noise():
    _, texts, labels = zip(*make_labelled_rows())
    noisy_labels = np.array(labels) ^ (np.arange(len(labels)) % 15 == 0)
    is_correct = (train(list(texts), noisy_labels).score(list(texts)) >= 0.5) == labels
    assert (
        is_correct.mean() >= 0.98 and is_correct[noisy_labels != labels].mean() >= 0.8
    )


def test_edge_case_rows_are_scored_and_retained(spark, model):
    clean_rows = make_edge_case_documents()
    docs_df = create_documents_df(
        spark, [*clean_rows, (77, generate_toxic_text(77, TOXIC_WORDS[2]))]
    )
    assert all(
        0 <= score <= 1 for (score,) in docs_df.select(toxicity_score(model)).collect()
    )
    assert collect_sorted_rows(drop_toxic(docs_df, model)) == collect_sorted_rows(
        create_documents_df(spark, clean_rows)
    )
    assert collect_sorted_rows(drop_toxic(create_documents_df(spark, []), model)) == []


@pytest.mark.parametrize(
    "rows", [[], make_labelled_rows()[:9], make_labelled_rows()[-9:]]
)
def test_predicts_non_toxic_when_training_data_lacks_a_class(spark, rows):
    assert (
        fit_toxicity(*create_documents_and_labels(spark, rows))
        .score(["", TOXIC_WORDS[0]])
        .max()
        < 0.5
    )


@pytest.mark.parametrize("bounds", [{"max_rows": 20}, {"max_bytes": 10_000}])
def test_training_sample_respects_size_limits(spark, bounds):
    with patch("starloom.llm.toxicity.train") as mock_train:
        fit_toxicity(
            *create_documents_and_labels(spark, make_labelled_rows()), **bounds
        )
    texts, labels, weights = mock_train.call_args.args
    assert 10 < len(texts) <= bounds.get("max_rows", 30)
    assert sum(len(text.encode()) for text in texts) <= bounds.get("max_bytes", 20_000)
    assert np.bincount(labels) * weights == pytest.approx([300, 60])


def test_job_is_accurate_on_held_out_rows(spark, larger_sample_dir):
    labels = dict(
        read_table_rows(spark, larger_sample_dir, "labels", "doc_id", "toxic")
    )
    scored_rows = toxicity_scores(spark, larger_sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scored_rows
    )
    eval_pairs = [
        (labels[r.doc_id], r.predicted)
        for r in scored_rows
        if r.held_out and r.doc_id in labels
    ]
    assert sum(label == predicted for label, predicted in eval_pairs) >= 0.95 * len(
        eval_pairs
    )


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    flipped_df = labels_df.withColumn(
        "toxic", labels_df.toxic.bitwiseXOR(is_held_out().cast("int"))
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    baseline_model = toxicity_model(spark, sample_dir)
    flipped_model = toxicity_model(spark, str(tmp_path))
    assert len(baseline_model.buckets) and np.array_equal(
        baseline_model.embeddings, flipped_model.embeddings
    )
