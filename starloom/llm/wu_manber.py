"""Multi-pattern string matching.

Implements Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching" (1994). The text is split
into lanes whose cursors advance in lockstep, so that the scan can be vectorised with NumPy.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np

from starloom.llm.arrays import GOLDEN_GAMMA, sliding_uint64

_LANE_BYTES = 512
_MAX_SPAN = 64


class _Tables:
    """Shift table and suffix buckets over the first ``span`` bytes of similar-length patterns."""

    def __init__(self, patterns: list[bytes]):
        self.span = min(_MAX_SPAN, min(map(len, patterns)))
        self.block = min(8, self.span - self.span // 3)
        self.last = self.span - self.block
        self.bits = min(26, (16 * len(patterns) * (self.last + 1)).bit_length())

        prefix_words = sliding_uint64(
            np.frombuffer(b"".join(p[: self.span] for p in patterns), np.uint8)
        )
        starts = np.arange(len(patterns)) * self.span
        self.shifts = np.full(1 << self.bits, self.last + 1, np.uint8)
        for offset in range(self.last + 1):
            self.shifts[self._slot(prefix_words, starts + offset)] = self.last - offset

        self.buckets: dict[int, list[bytes]] = {}
        for key, pattern in zip(self._bucket(prefix_words, starts).tolist(), patterns):
            self.buckets.setdefault(key, []).append(pattern)
        self.keys = np.array(sorted(self.buckets))

    def _slot(self, words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        block = words[offsets] & np.uint64(256**self.block - 1)
        return (block * GOLDEN_GAMMA >> np.uint64(64 - self.bits)).view(np.int64)

    def _bucket(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Combine the hashes of each span's last and first blocks into a bucket key."""
        return self._slot(words, starts + self.last) << 32 | self._slot(words, starts)

    def _unshifted(self, words: np.ndarray, text_length: int) -> np.ndarray:
        """Return the start offsets of candidate matches, where the shift is zero."""
        cursors = np.arange(0, text_length - self.span + 1, _LANE_BYTES)
        ends = np.minimum(cursors + _LANE_BYTES, text_length - self.span + 1)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._slot(words, cursors + self.last)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            in_bounds = cursors < ends
            cursors = cursors[in_bounds]
            ends = ends[in_bounds]
        return np.concatenate(candidates)

    def search(self, text: bytes, words: np.ndarray) -> Iterator[tuple[int, bytes]]:
        starts = self._unshifted(words, len(text))
        keys = self._bucket(words, starts)
        has_bucket = self.keys.take(self.keys.searchsorted(keys), mode="clip") == keys
        for start, key in zip(starts[has_bucket].tolist(), keys[has_bucket].tolist()):
            for pattern in self.buckets[key]:
                if text.startswith(pattern, start):
                    yield start, pattern


class WuManber:
    """Finds all occurrences of non-empty byte strings, including overlapping matches.

    The shortest pattern limits the shift, so patterns are grouped by length on a log2 scale, with
    separate tables for each group.
    """

    def __init__(self, patterns: Iterable[bytes]):
        length_groups = defaultdict(list)
        for pattern in patterns:
            length_groups[min(len(pattern), _MAX_SPAN // 2).bit_length()].append(
                pattern
            )
        self._tables = [_Tables(group) for group in length_groups.values()]

    def search(self, text: bytes) -> Iterator[tuple[int, bytes]]:
        """Yield the start offset and pattern of each match, in no guaranteed order."""
        words = sliding_uint64(np.frombuffer(text, np.uint8))
        for tables in self._tables:
            yield from tables.search(text, words)
