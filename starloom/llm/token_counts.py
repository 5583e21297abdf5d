"""Exact token counts for a SentencePiece BPE model, using vectorised merges.

The distinct pre-tokens of a batch are stored in one ragged array. Each pass merges the lowest-rank
pair of every pre-token at once. Pre-tokens with no merges left are counted and removed.
"""

import heapq
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length
from sentencepiece import SentencePieceProcessor

from starloom.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    iter_slices,
)
from starloom.llm.corpus import decodable_text, text_bytes

# Vectorised merging takes one pass per merge, so longer pre-tokens use a heap instead.
MAX_VECTORISED_LENGTH = 128

_NO_MERGE = 2**31 - 1
_NEIGHBOUR_MASK = (1 << 20) - 1
# The first code points that take two, three and four bytes in UTF-8, and the end of Unicode.
_UTF8_LIMITS = (0x80, 0x800, 0x10000, 0x110000)
_PROBE_TEXT = "  Unbelievable   tokenisations, antidisestablishmentarianism\n3.14 ᚠ\U0010fffd\U0010fffc"


def _neighbour_slot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * np.int32(1021) + right) & _NEIGHBOUR_MASK


class MergeTable:
    """Lookup tables for a BPE model's symbols and each mergeable pair's piece and rank."""

    def __init__(self, model_proto: bytes):
        self.processor = processor = SentencePieceProcessor(model_proto=model_proto)
        ids = list(range(len(processor)))
        reserved_flags = zip(
            processor.is_control(ids), processor.is_unknown(ids), processor.is_byte(ids)
        )
        ids = [idx for idx, flags in zip(ids, reserved_flags) if not any(flags)]
        pieces = processor.id_to_piece(ids)
        _, ranks = np.unique(-np.array(processor.get_score(ids)), return_inverse=True)

        # An out-of-vocabulary character falls back to one token per byte.
        oov_chars = sorted(set("".join(pieces)) - set(pieces))
        symbol_ids = {text: idx for idx, text in enumerate(pieces + oov_chars)}
        self._tokens = np.array(
            [1] * len(pieces) + [len(c.encode()) for c in oov_chars] + [1, 2, 3, 4]
        )
        fallback_ids = np.arange(len(symbol_ids), len(symbol_ids) + 4, dtype=np.int32)
        self._symbol_of = fallback_ids.repeat(np.diff(_UTF8_LIMITS, prepend=0))
        characters = [text for text in symbol_ids if len(text) == 1]
        self._symbol_of[list(map(ord, characters))] = [
            symbol_ids[text] for text in characters
        ]

        rules = {
            symbol_ids[piece[:split]] << 32 | symbol_ids[piece[split:]]: idx
            for idx, piece in enumerate(pieces)
            for split in range(1, len(piece))
            if piece[:split] in symbol_ids and piece[split:] in symbol_ids
        }
        self._rules = rules
        self._pairs = pd.Index(np.fromiter(rules, np.int64))
        self._merged = np.array([*rules.values(), -1], np.int32)
        self._rank = np.append(ranks, _NO_MERGE).astype(np.int64)

        piece_symbols = self._symbols("".join(pieces))
        slots = _neighbour_slot(piece_symbols[:-1], piece_symbols[1:])
        self._may_join = np.zeros(_NEIGHBOUR_MASK + 1, bool)
        self._may_join[
            np.delete(slots, lengths_to_offsets(list(map(len, pieces)))[1:-1] - 1)
        ] = True

    def _symbols(self, text: str) -> np.ndarray:
        return self._symbol_of.take(np.frombuffer(text.encode("utf-32-le"), "<i4"))

    def _piece_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the piece that each pair merges into, or -1."""
        return self._merged[
            self._pairs.get_indexer(left.astype(np.int64) << 32 | right)
        ]

    def merge_in_step(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Count tokens per sequence of a ragged array, merging the leftmost pair on rank ties."""
        counts = np.zeros(len(lengths), np.int64)
        active = np.arange(len(lengths))
        symbols = symbols.copy()
        pieces = self._piece_of(symbols, np.roll(symbols, -1))
        while len(active):
            offsets = lengths_to_offsets(lengths)
            pieces[offsets[1:] - 1] = -1
            merge_keys = self._rank[pieces] << 32 | np.arange(len(pieces))
            best_keys = np.minimum.reduceat(merge_keys, offsets[:-1])
            can_merge = best_keys >> 32 != _NO_MERGE
            keep_mask = can_merge.repeat(lengths)
            finished_counts = self._tokens[symbols[~keep_mask]]
            counts[active[~can_merge]] = np.add.reduceat(
                finished_counts, lengths_to_offsets(lengths[~can_merge])[:-1]
            )

            merge_pos = best_keys[can_merge] & 0xFFFFFFFF
            symbols[merge_pos] = pieces[merge_pos]
            keep_mask[merge_pos + 1] = False
            symbols = symbols[keep_mask]
            pieces = pieces[keep_mask]
            active = active[can_merge]
            lengths = lengths[can_merge] - 1
            merge_pos += lengths_to_offsets(lengths)[:-1] - offsets[:-1][can_merge]
            for left in (merge_pos - 1, merge_pos):
                pieces[left] = self._piece_of(
                    symbols[left], symbols.take(left + 1, mode="clip")
                )
        return counts

    def merge_from_heap(self, sequence: np.ndarray) -> int:
        """Count the tokens of one long sequence, applying the same merges in O(n log n) time."""
        symbols, size = sequence.tolist(), len(sequence)
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))
        ranks = self._rank[self._piece_of(sequence[:-1], sequence[1:])]
        heap = np.sort((ranks << 32 | np.arange(size - 1))[ranks != _NO_MERGE]).tolist()
        piece_ranks = memoryview(self._rank)

        def get_merged_piece(left: int) -> int:
            if left < 0 or next_pos[left] >= size:
                return -1
            return self._rules.get(symbols[left] << 32 | symbols[next_pos[left]], -1)

        while heap:
            rank, left = divmod(heapq.heappop(heap), 1 << 32)
            piece = get_merged_piece(left)
            right = next_pos[left]
            if piece_ranks[piece] == rank:
                symbols[left], symbols[right] = piece, -1
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                for pos in (prev_pos[left], left):
                    if (piece := get_merged_piece(pos)) >= 0:
                        heapq.heappush(heap, piece_ranks[piece] << 32 | pos)
        return int(self._tokens[[symbol for symbol in symbols if symbol >= 0]].sum())

    def count(self, texts: list[str]) -> np.ndarray:
        """Count tokens per text, splitting pre-tokens at character pairs that no piece contains."""
        normalised = [self.processor.normalize(text) for text in texts]
        offsets = lengths_to_offsets(list(map(len, normalised)))
        symbols = self._symbols("".join(normalised))
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = ~self._may_join.take(
            _neighbour_slot(symbols[:-1], symbols[1:])
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        words = to_binary_array(symbols, boundaries).dictionary_encode()
        word_bytes, word_offsets = flatten_bytes(words.dictionary)
        word_symbols = word_bytes.view(np.int32)
        word_offsets = word_offsets // symbols.itemsize
        lengths = np.diff(word_offsets)
        is_short = lengths <= MAX_VECTORISED_LENGTH
        counts = np.zeros(len(lengths), np.int64)
        counts[is_short] = self.merge_in_step(
            word_symbols[is_short.repeat(lengths)], lengths[is_short]
        )
        for idx in np.flatnonzero(~is_short):
            counts[idx] = self.merge_from_heap(
                word_symbols[word_offsets[idx] : word_offsets[idx + 1]]
            )
        return np.diff(
            lengths_to_offsets(counts[words.indices.to_numpy()])[
                boundaries.searchsorted(offsets)
            ]
        )


def count_tokens(documents: DataFrame, model_path: str | Path) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes`` and ``n_tokens``, without a shuffle.

    ``model_path`` must be a SentencePiece BPE model with byte fallback; other types are rejected.
    Counts match SentencePiece without BOS and EOS tokens, so a literal ``<s>`` is ordinary text.

    Null or empty text has zero tokens. Every row is counted without truncation, including rows with
    null or duplicate ids. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    model_proto = Path(model_path).read_bytes()
    probe_table = MergeTable(model_proto)
    if probe_table.count([_PROBE_TEXT])[0] != len(
        probe_table.processor.encode(_PROBE_TEXT)
    ):
        raise ValueError(f"{model_path} is not a BPE model with byte fallback")

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        merge_table = None
        for batch in batches:
            merge_table = merge_table or MergeTable(model_proto)
            for row_slice in iter_slices(batch["text"]):
                counts = pa.array(
                    merge_table.count(batch["text"][row_slice].to_pylist())
                )
                yield batch[row_slice].drop_columns("text").append_column(
                    "n_tokens", counts
                )

    texts = documents.select(
        col("doc_id").cast("bigint").alias("doc_id"),
        length(text_bytes()).cast("bigint").alias("n_bytes"),
        decodable_text().alias("text"),
    )
    return texts.mapInArrow(
        count_partition_tokens, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )
