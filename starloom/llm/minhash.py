"""MinHash signatures of word shingles, and the Bayesian test that prunes candidate pairs.

A signature keeps one byte of each minimum (Li and König, "b-Bit Minwise Hashing", 2010). The test
is BayesLSH-Lite (Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing", 2012).
"""

from collections import defaultdict
from dataclasses import dataclass
from itertools import count
from math import ceil, lgamma, log

import numpy as np

from starloom.llm.arrays import (
    GOLDEN_GAMMA,
    sliding_uint64,
    lengths_to_offsets,
    ragged_range,
    find_run_starts,
    mix64,
    find_true_runs,
)

HASHES_PER_BATCH = 32
_SHINGLES_PER_BATCH = 512
_BYTE_COLLISION_PROBABILITY = 1 / 256


def _hash_words(texts: list[bytes]) -> list[np.ndarray]:
    """Hash the lower-cased words of each text, eight bytes at a time."""
    data = np.frombuffer(b" ".join(texts).lower(), np.uint8)
    starts, ends = find_true_runs((data != 0x20) & ((data < 0x09) | (data > 0x0D)))
    chunk_counts = (ends - starts + 7) >> 3
    chunk_indices = ragged_range(0, chunk_counts)
    chunk_starts = starts.repeat(chunk_counts) + 8 * chunk_indices
    excess_bits = 8 * np.maximum(chunk_starts + 8 - ends.repeat(chunk_counts), 0).view(
        np.uint64
    )
    chunks = sliding_uint64(data)[chunk_starts] << excess_bits
    chunk_hashes = mix64(
        chunks + (64 * chunk_indices.view(np.uint64) + excess_bits + 1) * GOLDEN_GAMMA
    )
    word_hashes = np.add.reduceat(chunk_hashes, lengths_to_offsets(chunk_counts)[:-1])
    text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
    return np.split(word_hashes, starts.searchsorted(text_starts[1:-1]))


def posterior_at_least(rate: float, trials: int) -> np.ndarray:
    """Return the posterior P(match rate >= ``rate``) for each match count from 0 to ``trials``.

    Under a uniform prior this is a Beta tail, which equals a binomial sum over one more trial.
    """
    k, n = np.arange(trials + 1), trials + 1
    log_binomials = np.array(
        [lgamma(n + 1) - lgamma(i + 1) - lgamma(n - i + 1) for i in k]
    )
    return np.cumsum(np.exp(log_binomials + k * log(rate) + (n - k) * log(1 - rate)))


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and false negative tolerance for near-duplicate detection.

    Words are split on ASCII whitespace, with A-Z lower-cased. A text is represented by its distinct
    shingles of ``shingle_words`` words, or by one shingle of all its words if it has fewer. Two
    texts match if neither set is empty and their Jaccard similarity is at least ``percent``.
    ``miss_probability`` bounds the probability that a matching pair shares no LSH band, and also
    the posterior probability, summed over all batches, that a pruned pair was a match.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_probability: float = 1e-6
    band_size: int = 6

    def __post_init__(self) -> None:
        sizes_valid = self.shingle_words >= 1 and 1 <= self.band_size <= 8
        if not (
            sizes_valid and 0 < self.percent < 100 and 0 < self.miss_probability < 1
        ):
            raise ValueError(f"a setting is out of range: {self}")

    @property
    def bands(self) -> int:
        return ceil(
            log(self.miss_probability) / log(1 - (self.percent / 100) ** self.band_size)
        )

    @property
    def hashes(self) -> int:
        return self.bands * self.band_size

    def shingles(self, text: bytes) -> set[bytes]:
        words = text.lower().split()
        width = min(self.shingle_words, len(words))
        return set(map(b" ".join, zip(*(words[offset:] for offset in range(width)))))

    def sketch(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle count and MinHash signature."""
        multipliers = (
            mix64(np.arange(1, self.hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        shingle_counts = np.zeros(len(texts), np.int64)
        min_hashes = np.full((len(texts), self.hashes), 2**32 - 1, np.uint32)
        for row, word_hashes in enumerate(_hash_words(texts)):
            shingle_hashes = word_hashes
            for offset in range(1, min(self.shingle_words, len(word_hashes))):
                shingle_hashes = (
                    shingle_hashes[:-1] * GOLDEN_GAMMA + word_hashes[offset:]
                )
            shingle_hashes = np.sort(mix64(shingle_hashes))
            distinct_hashes = (
                shingle_hashes[find_run_starts(shingle_hashes)].astype(np.uint32) | 1
            )
            shingle_counts[row] = len(distinct_hashes)
            for start in range(0, len(distinct_hashes), _SHINGLES_PER_BATCH):
                permuted = (
                    distinct_hashes[start : start + _SHINGLES_PER_BATCH, None]
                    * multipliers
                )
                np.minimum(min_hashes[row], permuted.min(axis=0), out=min_hashes[row])
        return shingle_counts, (min_hashes * GOLDEN_GAMMA >> 56).astype(np.uint8)

    def pruning_bounds(self) -> list[tuple[slice, int]]:
        """Return each hash batch with the minimum cumulative matches needed to avoid pruning."""
        rate = 1 - (1 - self.percent / 100) * (1 - _BYTE_COLLISION_PROBABILITY)
        starts = range(0, self.hashes, HASHES_PER_BATCH)
        batches = [
            slice(start, min(start + HASHES_PER_BATCH, self.hashes)) for start in starts
        ]
        batch_miss_prob = self.miss_probability / len(batches)
        return [
            (b, int(posterior_at_least(rate, b.stop).searchsorted(batch_miss_prob)))
            for b in batches
        ]


def prune_candidates(
    signatures: np.ndarray,
    row: int,
    candidates: np.ndarray,
    bounds: list[tuple[slice, int]],
) -> np.ndarray:
    """Prune a row's candidates batch by batch and return the rest by descending match count."""
    matches = np.zeros(len(candidates), np.int64)
    for batch, min_matches in bounds:
        if not len(candidates):
            break
        matches += (signatures[candidates, batch] == signatures[row, batch]).sum(axis=1)
        meets_bound = matches >= min_matches
        candidates = candidates[meets_bound]
        matches = matches[meets_bound]
    return candidates[np.argsort(-matches, kind="stable")]


class ShingleSets:
    """Lazily built shingle sets for exact comparison. Every text must have at least one word."""

    def __init__(self, texts: list[bytes], similarity: SimilarityConfig):
        self._texts, self._similarity = texts, similarity
        self._numbers: dict[bytes, int] = defaultdict(count().__next__)
        self._sets: dict[int, np.ndarray] = {}

    def _set_of(self, row: int) -> np.ndarray:
        if row not in self._sets:
            shingles = self._similarity.shingles(self._texts[row])
            self._sets[row] = np.fromiter(
                map(self._numbers.__getitem__, shingles), np.int64
            )
        return self._sets[row]

    def linked(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates whose exact Jaccard similarity to ``row`` meets the threshold."""
        row_set = self._set_of(row)
        candidate_sets = list(map(self._set_of, candidates.tolist()))
        in_row_set = np.zeros(len(self._numbers), bool)
        in_row_set[row_set] = True
        sizes = np.array(list(map(len, candidate_sets)))
        overlap = np.add.reduceat(
            in_row_set[np.concatenate(candidate_sets)],
            lengths_to_offsets(sizes)[:-1],
            dtype=int,
        )
        return candidates[
            100 * overlap >= self._similarity.percent * (len(row_set) + sizes - overlap)
        ]
