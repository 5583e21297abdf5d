"""Split texts into segments so that identical windows always have the same anchor.

A window's anchor is the minimum hash of the shorter n-grams it contains, so it depends only on the
window's bytes (winnowing: Schleimer, Wilkerson and Aiken, 2003). Adjacent windows usually share an
anchor and are grouped into a single segment.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from starloom.llm.arrays import (
    GOLDEN_GAMMA,
    sliding_uint64,
    flatten_bytes,
    positions_to_rows,
    find_run_starts,
)

_BLOCK_SIZE = 1 << 15
_PERIODIC_WINDOWS = 1 << 10


class AnchorSegments(NamedTuple):
    """Runs of consecutive windows that share an anchor.

    A ``periodic`` segment contains its anchor more than once, so it may have internal repeats.
    """

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    periodic: np.ndarray


def _hash_ngrams(data: np.ndarray, gram: int) -> np.ndarray:
    hashed_bytes = 8 if gram >= 8 else 1
    hashes = (sliding_uint64(data)[:-8] if gram >= 8 else data) * GOLDEN_GAMMA
    while hashed_bytes < gram:
        step = min(hashed_bytes, gram - hashed_bytes)
        prefix_hashes = hashes[:-step]
        hashes = (
            (prefix_hashes ^ (prefix_hashes >> 29)) + hashes[step:]
        ) * GOLDEN_GAMMA
        hashed_bytes += step
    return hashes


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _find_block_runs(
    data: np.ndarray, block_start: int, window: int, gram: int
) -> tuple[np.ndarray, ...]:
    """Return the start, anchor and periodic flag of each run in a cache-sized block of windows."""
    hashes = _hash_ngrams(
        data[block_start : block_start + _BLOCK_SIZE + window - 1], gram
    )
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    indexed_hashes = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    minima = _sliding_minima(indexed_hashes, window - gram + 1)
    starts = find_run_starts(minima)
    anchors = hashes[minima[starts] & index_mask]
    run_indices = find_run_starts(
        anchors + (starts // _PERIODIC_WINDOWS).astype(np.uint64)
    )
    return (
        block_start + starts[run_indices],
        anchors[run_indices],
        np.diff(run_indices, append=len(starts)) > 1,
    )


def split_into_segments(texts: pa.Array, window: int, gram: int) -> AnchorSegments:
    """Assign each ``window``-byte substring to one segment. Texts must be at least that long."""
    data, offsets = flatten_bytes(texts)
    block_starts = range(0, len(data) - window + 1, _BLOCK_SIZE)
    blocks = (
        _find_block_runs(data, block_start, window, gram)
        for block_start in block_starts
    )
    run_offsets, anchors, periodic = map(np.concatenate, zip(*blocks))

    starts = np.sort(np.concatenate((run_offsets, offsets[:-1])))
    rows = positions_to_rows(offsets, starts)
    ends = np.minimum(np.append(starts[1:], len(data)), offsets[rows + 1] - window + 1)
    is_nonempty = ends > starts
    starts = starts[is_nonempty]
    ends = ends[is_nonempty]
    rows = rows[is_nonempty]
    runs = positions_to_rows(run_offsets, starts)
    anchors = anchors.view(np.int64)
    return AnchorSegments(
        rows, starts - offsets[rows], ends - starts, anchors[runs], periodic[runs]
    )
