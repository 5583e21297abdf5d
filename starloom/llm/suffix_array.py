"""Suffix array and permuted longest-common-prefix (PLCP) array construction.

Sorting uses SA-IS (Nong, Zhang and Chan, 2009). The PLCP array follows Kärkkäinen, Manzini and
Puglisi, "Permuted Longest-Common-Prefix Array" (2009).
"""

import numpy as np

from starloom.llm.arrays import (
    sliding_uint64,
    lengths_to_offsets,
    ragged_range,
    find_run_starts,
)

_PENDING = -1
_STRIDE_BITS = 15
_SHORT_STRIDE = 256
_STRIDE_INDICES = np.arange(1 << _STRIDE_BITS)


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes, which sort before the suffix that follows them."""
    starts = find_run_starts(text)
    symbols = text[starts]
    return np.repeat(
        np.append(symbols[:-1] < symbols[1:], True), np.diff(starts, append=len(text))
    )


def _place_vectorised(
    suffixes: np.ndarray,
    suffix_array: np.ndarray,
    predecessor_bucket: np.ndarray,
    heads: np.ndarray,
) -> None:
    indices = _STRIDE_INDICES[: len(suffixes)]
    keys = np.sort(
        predecessor_bucket.take(suffixes).astype(np.int64) << _STRIDE_BITS | indices
    )
    keys = keys[keys.searchsorted(0) :]
    run_starts = find_run_starts(keys >> _STRIDE_BITS)
    buckets = keys[run_starts] >> _STRIDE_BITS
    counts = np.append(run_starts[1:], len(keys)) - run_starts
    slots = (heads[buckets] - run_starts).repeat(counts) + indices[: len(keys)]
    suffix_array[slots] = suffixes.take(keys & (len(_STRIDE_INDICES) - 1)) - 1
    heads[buckets] += counts


def _place_sequentially(
    suffixes: memoryview,
    suffix_array: memoryview,
    predecessor_bucket: memoryview,
    heads: memoryview,
) -> None:
    for suffix in suffixes:
        bucket = predecessor_bucket[suffix]
        if bucket >= 0:
            slot = heads[bucket]
            suffix_array[slot] = suffix - 1
            heads[bucket] = slot + 1


def _induce_pass(
    suffix_array: np.ndarray, predecessor_bucket: np.ndarray, heads: np.ndarray
) -> None:
    """Scan ``suffix_array`` and insert each suffix's predecessor at the head of its bucket.

    A negative ``predecessor_bucket`` marks a predecessor of the other type. All slots up to the
    next pending one are final, so long strides can be processed with vectorised operations.
    """
    views = [memoryview(array) for array in (suffix_array, predecessor_bucket, heads)]
    pos, stride = 0, _SHORT_STRIDE
    while pos < len(suffix_array):
        lookahead = suffix_array[pos : pos + min(2 * stride, len(_STRIDE_INDICES))]
        min_idx = int(lookahead.argmin())
        stride = min_idx if lookahead[min_idx] == _PENDING else len(lookahead)
        if stride >= _SHORT_STRIDE:
            _place_vectorised(
                lookahead[:stride], suffix_array, predecessor_bucket, heads
            )
        else:
            stride = _SHORT_STRIDE
            _place_sequentially(views[0][pos : pos + stride], *views)
        pos += stride


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
) -> np.ndarray:
    """Induce the suffix order from the leftmost S-type (LMS) suffixes, presorted by first symbol."""
    sizes = np.bincount(text)
    bounds = lengths_to_offsets(sizes)
    l_counts = np.bincount(text[~is_s_type], minlength=len(sizes))
    lms_counts = np.bincount(text[lms_positions], minlength=len(sizes))

    # An unused slot holds suffix 0, which has no predecessor.
    suffix_array = np.zeros(len(text), np.int32)
    suffix_array[ragged_range(bounds[1:] - lms_counts, lms_counts)] = lms_positions
    is_l_slot = np.repeat(
        np.tile([True, False], len(sizes)), np.c_[l_counts, sizes - l_counts].ravel()
    )
    no_bucket = np.full(1, -1, text.dtype)

    suffix_array[is_l_slot] = _PENDING
    _induce_pass(
        suffix_array,
        np.append(no_bucket, np.where(is_s_type, no_bucket, text)),
        bounds[:-1].copy(),
    )
    suffix_array[1:][~is_l_slot[1:]] = _PENDING
    _induce_pass(
        suffix_array[::-1],
        np.append(no_bucket, np.where(is_s_type, text, no_bucket)),
        len(text) - bounds[1:],
    )
    return suffix_array


def _name_substrings(
    text: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Assign zero-based dense ranks to sorted substrings, so equal substrings share a rank."""
    differs = np.append(False, lengths[1:] != lengths[:-1])
    candidates = np.flatnonzero(~differs[1:]) + 1
    if len(candidates):
        positions = ragged_range(starts[candidates], lengths[candidates])
        prev_positions = positions + np.repeat(
            starts[candidates - 1] - starts[candidates], lengths[candidates]
        )
        offsets = lengths_to_offsets(lengths[candidates])[:-1]
        differs[candidates] = np.logical_or.reduceat(
            text[positions] != text[prev_positions], offsets
        )
    return np.cumsum(differs, dtype=np.int32)


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of signed integers, all positive except for a trailing 0 sentinel."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _classify_suffixes(text)
    lms_positions = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1
    lms_index = np.full(len(text), -1, np.int32)
    lms_index[lms_positions] = np.arange(len(lms_positions))

    initial_order = lms_index[
        _induced_sort(
            text,
            is_s_type,
            lms_positions[np.argsort(text[lms_positions], kind="stable")],
        )
    ]
    lms_order = initial_order[initial_order >= 0]
    lengths = np.diff(lms_positions, append=lms_positions[-1]) + 1
    names = _name_substrings(text, lms_positions[lms_order], lengths[lms_order])
    if names[-1] + 1 < len(names):
        reduced_text = np.empty_like(names)
        reduced_text[lms_order] = names
        lms_order = build_suffix_array(reduced_text)
    return _induced_sort(text, is_s_type, lms_positions[lms_order])


def build_permuted_lcp(text: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return, in text order, each suffix's LCP length with the previous suffix in sorted order.

    If both suffixes are preceded by the same symbol, the value is the previous value minus 1. Only
    the remaining (irreducible) pairs are compared, eight bytes at a time.
    """
    prev_suffix = np.empty_like(suffix_array)
    prev_suffix[suffix_array] = np.roll(suffix_array, 1)
    prev_symbol = np.roll(text, 1)
    active = np.flatnonzero((prev_symbol != prev_symbol[prev_suffix])[:-1])

    words = sliding_uint64(text)
    symbol_bits = 8 * text.itemsize
    match_end = np.arange(len(text))
    pos, other_pos = active, prev_suffix[active]
    while len(active):
        diff_bits = words[pos] ^ words[other_pos]
        equal_bits = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1)))
        match_end[active] = pos + equal_bits // symbol_bits
        matching = np.flatnonzero(diff_bits == 0)
        active = active[matching]
        pos = pos[matching] + 64 // symbol_bits
        other_pos = other_pos[matching] + 64 // symbol_bits
    return np.maximum.accumulate(match_end) - np.arange(len(text))
