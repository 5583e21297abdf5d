"""A linear softmax classifier over averaged character n-gram embeddings, trained jointly in NumPy.

The design follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016),
with the subwords of Bojanowski et al. (2017): a spelling variant not seen in training still shares
most of its n-grams, and therefore their embeddings, with the original word.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, compress
from typing import NamedTuple

import numpy as np

from starloom.llm.arrays import lengths_to_offsets, positions_to_rows, find_run_starts

SHORTEST_GRAM, LONGEST_GRAM = 3, 6
BUCKET_BITS = 22
# Smooth every bag with this many zero vectors (about thirty words). Otherwise, one n-gram that a
# short text shares with an insult by chance would outweigh whole insults in a long text.
NEUTRAL_NGRAMS = 500

_BUCKET_MASK = (1 << BUCKET_BITS) - 1
_BLOCK_SIZE = 1 << 16
_SPACE = 0x20
_EPSILON = 1e-12
# Below this strength, weight decay would keep a bucket's embedding near zero.
_MIN_STRENGTH = 0.03
_MAX_DILUTION = 2
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Below the CJK blocks, a character is a word separator unless it is a letter, a mark, a digit, or
# a symbol commonly substituted for a letter.
_NORMALISATION_TABLE = np.array(
    [
        (
            code
            if unicodedata.category(chr(code))[0] in "LMN" or chr(code) in "@$"
            else _SPACE
        )
        for code in range(0x3040)
    ],
    np.uint32,
)


def _iter_ngram_buckets(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield character n-gram hash buckets and per-text offsets for each block and n-gram length.

    Words are lower-cased, and word boundaries count as characters.
    """
    padded = [f" {text.lower()} " for text in texts]
    offsets = lengths_to_offsets(list(map(len, padded)))
    characters = "".join(padded)
    for block_start in range(0, len(characters), _BLOCK_SIZE):
        size = min(_BLOCK_SIZE, len(characters) - block_start)
        block = characters[block_start : block_start + size + LONGEST_GRAM].ljust(
            size + LONGEST_GRAM
        )
        codes = np.frombuffer(block.encode("utf-32-le"), "<u4")
        codes = np.where(
            codes < len(_NORMALISATION_TABLE),
            _NORMALISATION_TABLE.take(codes, mode="clip"),
            codes,
        )
        in_word = codes != _SPACE
        hashes = codes[:size] * _HASH_MULTIPLIER
        is_valid_start = np.ones(size, bool)
        for shift in range(1, LONGEST_GRAM):
            hashes = (
                hashes ^ (hashes >> 15) ^ codes[shift : shift + size]
            ) * _HASH_MULTIPLIER
            if shift + 1 >= SHORTEST_GRAM:
                starts = is_valid_start.nonzero()[0]
                yield hashes[starts] >> (32 - BUCKET_BITS), starts.searchsorted(
                    offsets - block_start
                )
            is_valid_start &= in_word[shift : shift + size]


def _count_by_key(keys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    sorted_keys = np.sort(np.concatenate(keys))
    run_starts = find_run_starts(sorted_keys)
    return sorted_keys[run_starts], np.diff(run_starts, append=len(sorted_keys))


class NgramBags(NamedTuple):
    """Sparse COO matrix of n-gram frequencies: row ``text``, column ``vector``, value ``share``."""

    text: np.ndarray
    vector: np.ndarray
    share: np.ndarray
    texts: int

    def mean(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.text, self.share * values[self.vector], self.texts)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class SubwordModel:
    """Subword classifier. ``embeddings[i]`` embeds ``buckets[i]``; other buckets embed to zero."""

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def bags(self, texts: list[str]) -> NgramBags:
        has_embedding = np.zeros(1 << BUCKET_BITS, bool)
        has_embedding[self.buckets] = True
        totals = np.full(len(texts), NEUTRAL_NGRAMS)
        keys = [np.zeros(0, np.int64)]
        for buckets, offsets in _iter_ngram_buckets(texts):
            totals += np.diff(offsets)
            matches = has_embedding.take(buckets).nonzero()[0]
            keys.append(
                positions_to_rows(offsets, matches) << BUCKET_BITS | buckets[matches]
            )
        keys, counts = _count_by_key(keys)
        text_idx = keys >> BUCKET_BITS
        embedding_idx = self.buckets.searchsorted(keys & _BUCKET_MASK)
        return NgramBags(text_idx, embedding_idx, counts / totals[text_idx], len(texts))

    def probabilities(self, bags: NgramBags) -> np.ndarray:
        """Return class probabilities. Projecting before averaging is equivalent and cheaper."""
        projected = self.embeddings @ self.weights
        return _softmax(
            np.column_stack([bags.mean(column) for column in projected.T]) + self.bias
        )

    def score(self, texts: list[str]) -> np.ndarray:
        """Return each text's probability of label 1, using only the bias if it has no words."""
        return self.probabilities(self.bags(texts))[:, 1]


def _count_texts_per_bucket(texts: list[str]) -> np.ndarray:
    counts = np.zeros(1 << BUCKET_BITS, np.int32)
    for batch in batched(texts, 128):
        row_keys = np.arange(len(batch)) << BUCKET_BITS
        keys, _ = _count_by_key(
            [
                row_keys.repeat(np.diff(offsets)) | buckets
                for buckets, offsets in _iter_ngram_buckets(batch)
            ]
        )
        np.add.at(counts, keys & _BUCKET_MASK, np.int32(1))
    return counts


def _select_informative_buckets(
    texts: list[str], labels: np.ndarray, min_g_statistic: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets a G-test associates with a label, and their strengths scaled to [0, 1]."""
    class_doc_freqs = [
        _count_texts_per_bucket(list(compress(texts, labels == label)))
        for label in (0, 1)
    ]
    buckets = np.flatnonzero(class_doc_freqs[0] + class_doc_freqs[1] > 1)
    doc_freqs = np.stack([counts[buckets] for counts in class_doc_freqs])
    class_sizes = np.bincount(labels, minlength=2)[:, None]
    g_statistic = np.zeros(len(buckets))
    for observed in (doc_freqs, class_sizes - doc_freqs):
        expected = class_sizes * observed.sum(axis=0) / max(len(texts), 1)
        g_statistic += 2 * (
            observed * np.log((observed + _EPSILON) / (expected + _EPSILON))
        ).sum(axis=0)

    log_rates = np.log((doc_freqs + 0.5) / (class_sizes + 1))
    strength = np.sqrt(np.maximum(g_statistic - min_g_statistic, 0)) * abs(
        log_rates[1] - log_rates[0]
    )
    strength /= strength.max(initial=_EPSILON)
    return buckets[strength >= _MIN_STRENGTH], strength[strength >= _MIN_STRENGTH]


def train(
    texts: list[str],
    labels: np.ndarray,
    class_weights: tuple[float, float] = (1.0, 1.0),
    embedding_dim: int = 8,
    epochs: int = 150,
    min_g_statistic: float = 8.0,
    weight_decay: float = 1e-8,
) -> SubwordModel:
    """Jointly fit embeddings, weights and bias with full-batch Adam on the cross-entropy loss.

    Three measures limit overfitting on a small or noisy sample. Only buckets above
    ``min_g_statistic`` get an embedding. ``weight_decay`` penalises weakly associated buckets more
    heavily. The label noise rate is estimated during training, so the model need not fit
    mislabelled examples. Each epoch also randomly scales down each text's n-gram frequencies, as
    if neutral words were added, so that a few or partially matched insults are enough to flag it.

    If either class is missing, return an untrained model that scores every text near 0.
    """
    buckets, strength = _select_informative_buckets(texts, labels, min_g_statistic)
    bucket_scale = strength[:, None]
    rng = np.random.default_rng(0)
    output_weights = rng.normal(size=(embedding_dim, 2))
    model = SubwordModel(
        buckets,
        np.zeros((len(buckets), embedding_dim)),
        output_weights,
        np.array([2.0, -2]),
    )
    if len(set(labels)) < 2:
        return model

    base_bags = model.bags(texts)
    sample_weights = (
        np.take(class_weights, labels) / np.take(class_weights, labels).sum()
    )
    params = (model.embeddings, model.weights, model.bias)
    learning_rates = (bucket_scale, 1 / 3, 1 / 3)
    moments = [np.zeros((2, *param.shape)) for param in params]
    class_signs, noise_rate = np.array([-1, 1]), 0.01
    for epoch in range(epochs):
        dilution = rng.uniform(1, _MAX_DILUTION, len(texts))
        bags = base_bags._replace(share=base_bags.share / dilution[base_bags.text])
        probs = model.probabilities(bags)
        joint_probs = probs * np.where(
            labels[:, None] == [0, 1], 1 - noise_rate, noise_rate
        )
        posterior = joint_probs[:, 1] / joint_probs.sum(axis=1)
        if epoch >= epochs // 3:
            noise_rate = np.clip(sample_weights @ np.abs(posterior - labels), 1e-4, 0.2)

        error = sample_weights * (probs[:, 1] - posterior)
        bucket_error = np.bincount(
            bags.vector, bags.share * error[bags.text], len(buckets)
        )
        logit_grad = np.outer(bucket_error, class_signs)
        logit_grad = (
            logit_grad
            + weight_decay
            / len(texts)
            * (model.embeddings @ model.weights)
            / bucket_scale**2
        )
        gradients = (
            logit_grad @ model.weights.T,
            model.embeddings.T @ logit_grad,
            error.sum() * class_signs,
        )
        for value, gradient, lr, (first_moment, second_moment) in zip(
            params, gradients, learning_rates, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.05 * (gradient**2 - second_moment)
            value -= (
                lr
                * (1 - epoch / epochs)
                * first_moment
                / (np.sqrt(second_moment) + _EPSILON)
            )
    return model
