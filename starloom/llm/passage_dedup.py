"""Exact substring deduplication across a corpus, using one suffix array per shard.

A suffix array only finds duplicates within its own shard, so the corpus is partitioned by content:
texts are split into segments, and identical windows are co-located because their segments share an
anchor. No duplicates are missed: identical segments are deduplicated to their earliest occurrence,
and a segment skips the suffix array search only if its anchor is unique.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    flatten,
    inline,
    length,
    lit,
    struct,
    substring,
)

from starloom.llm.anchors import split_into_segments
from starloom.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    merge_ranges,
    lengths_to_offsets,
    ragged_range,
    positions_to_rows,
    find_run_starts,
    iter_slices,
    find_true_runs,
    rebatch_by_key,
)
from starloom.llm.corpus import checkpoint, checkpoint_and_clean_up, text_bytes
from starloom.llm.suffix_array import build_permuted_lcp, build_suffix_array
from starloom.operators.joins import salted_join
from starloom.operators.rows import repartition_for_fanout, union_by_name

Batches = Iterator[pa.RecordBatch]

# N-gram lengths as fractions of the window size. Short n-grams produce long segments; each longer
# length splits the remaining hot anchors. At the last, only identical windows share an anchor.
NGRAM_WINDOW_RATIOS = (0.32, 0.64, 0.88, 1.0)
# Maximum number of hot anchors (16 bytes each) to broadcast.
BROADCAST_ANCHORS = 1 << 20

_DOCUMENT_KEY = ["id", "variant"]
_POSITION_KEY = [*_DOCUMENT_KEY, "start"]
_RUN_SCHEMA = "id bigint, variant int, start int, windows int"
_SEGMENT_SCHEMA = f"{_RUN_SCHEMA}, anchor bigint, periodic boolean"
_SEPARATOR = 1


def _with_document_key(documents: DataFrame) -> DataFrame:
    """Add a non-null composite key that distinguishes different texts with the same ``doc_id``."""
    doc_id = col("doc_id").cast("bigint")
    return documents.select(
        doc_id.alias("doc_id"),
        coalesce(doc_id, lit(-(2**63))).alias("id"),
        F.hash(doc_id, text_bytes()).alias("variant"),
        text_bytes().alias("text"),
    )


def _build_run_batch(
    rows: pa.RecordBatch, start: np.ndarray, windows: np.ndarray, **extra_cols
) -> pa.RecordBatch:
    position_cols = {
        "id": rows["id"],
        "variant": rows["variant"],
        "start": start.astype(np.int32),
    }
    return pa.record_batch(
        {**position_cols, "windows": windows.astype(np.int32), **extra_cols}
    )


def _extract_anchored_runs(batches: Batches, window: int, gram: int) -> Batches:
    """Split texts into segments, salting all but the first occurrence of each anchor per slice."""
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            segments = split_into_segments(batch["text"][row_slice], window, gram)
            _, first_indices, group_ids, counts = np.unique_all(segments.anchor)
            salt = np.arange(1, len(group_ids) + 1, dtype=np.int32)
            salt[first_indices] = 0
            is_repeated = segments.periodic | (counts[group_ids] > 1)
            rows = batch[row_slice].select(_DOCUMENT_KEY).take(segments.row)
            anchor_cols = {"anchor": segments.anchor, "periodic": segments.periodic}
            yield _build_run_batch(
                rows,
                segments.start,
                segments.windows,
                **anchor_cols,
                salt=salt,
                repeats=is_repeated,
            )


def _find_candidate_segments(texts: DataFrame, window: int, gram: int) -> DataFrame:
    """Collect each document's segments with a non-unique anchor, without shuffling any text."""
    runs = texts.where(length("text") >= window).mapInArrow(
        partial(_extract_anchored_runs, window=window, gram=gram),
        f"{_SEGMENT_SCHEMA}, salt int, repeats boolean",
    )
    is_shared = count("*").over(Window.partitionBy("anchor", "salt")) > 1
    return (
        runs.withColumn("repeats", col("repeats") | is_shared)
        .where("repeats")
        .repartition(*_DOCUMENT_KEY)
        .groupBy(*_DOCUMENT_KEY)
        .agg(
            collect_set(struct("start", "windows", "anchor", "periodic")).alias(
                "suspects"
            )
        )
    )


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    earliest = F.min(struct(*_POSITION_KEY, "periodic")).alias("earliest")
    deduplicated = segments.groupBy("anchor", "text").agg(earliest)
    return checkpoint(deduplicated.select("earliest.*", "anchor", "text")).rows


def _resplit_segments(batches: Batches, window: int, gram: int) -> Batches:
    for batch in batches:
        for row_slice in iter_slices(batch["text"], max(1, (4 << 20) // window)):
            data, offsets = flatten_bytes(batch["text"][row_slice])
            segments = split_into_segments(batch["text"][row_slice], window, gram)
            sizes = segments.windows + window - 1
            segment_bytes = data[
                ragged_range(offsets[segments.row] + segments.start, sizes)
            ]
            text = to_binary_array(segment_bytes, lengths_to_offsets(sizes))
            rows = batch[row_slice].select(_POSITION_KEY).take(segments.row)
            start = rows["start"].to_numpy() + segments.start
            anchor_cols = {"anchor": segments.anchor, "periodic": segments.periodic}
            yield _build_run_batch(
                rows, start, segments.windows, **anchor_cols, text=text
            )


def _split_hot_anchors(
    segments: DataFrame, window: int, gram_sizes: list[int], shard_bytes: int
) -> DataFrame:
    """Re-split segments with increasing n-gram sizes where an anchor's text exceeds ``shard_bytes``."""
    non_skewed_dfs = []
    for gram in gram_sizes:
        anchor_sizes = segments.groupBy("anchor").agg(
            F.sum(length("text")).alias("size")
        )
        hot_anchors = checkpoint(anchor_sizes.where(col("size") > shard_bytes))
        if not hot_anchors.size:
            break
        if hot_anchors.size <= BROADCAST_ANCHORS:
            joined = segments.join(broadcast(hot_anchors.rows), "anchor", "left")
        else:
            joined = checkpoint(
                salted_join(segments, hot_anchors.rows, ["anchor"], _POSITION_KEY)
            ).rows
        non_skewed_dfs.append(joined.where("size IS NULL").drop("size"))
        resplit = joined.where("size IS NOT NULL").mapInArrow(
            partial(_resplit_segments, window=window, gram=gram),
            f"{_SEGMENT_SCHEMA}, text binary",
        )
        segments = _deduplicate_segments(resplit)
    return union_by_name([*non_skewed_dfs, segments])


def _find_first_occurrences(shard: pa.Table, window: int) -> pa.RecordBatch:
    """Return the runs of windows that are first occurrences within the shard.

    Suffixes with a common prefix of ``window`` bytes are adjacent in the suffix array. The shard
    is sorted in corpus order, so the minimum position in each such group is the first occurrence.
    """
    sorted_shard = shard.sort_by([(name, "ascending") for name in _POSITION_KEY])
    (rows,) = sorted_shard.combine_chunks().to_batches()
    data, offsets = flatten_bytes(rows["text"])
    text = np.insert(data.astype(np.int16) + _SEPARATOR + 1, offsets[1:], _SEPARATOR)
    text[-1] = 0
    segment_starts = offsets[:-1] + np.arange(len(rows))
    is_window_start = np.zeros(len(text), bool)
    is_window_start[ragged_range(segment_starts, np.diff(offsets) - window + 1)] = True

    suffix_array = build_suffix_array(text)
    group_starts = np.flatnonzero(
        (build_permuted_lcp(text, suffix_array) < window)[suffix_array]
    )
    is_first = np.zeros(len(text) + 1, bool)
    is_first[
        np.minimum.reduceat(
            np.where(is_window_start[suffix_array], suffix_array, len(text)),
            group_starts,
        )
    ] = True

    run_starts, run_ends = find_true_runs(is_first[:-1])
    row_indices = positions_to_rows(segment_starts, run_starts)
    positions = rows.select(_POSITION_KEY).take(row_indices)
    return _build_run_batch(
        positions,
        positions["start"].to_numpy() + run_starts - segment_starts[row_indices],
        run_ends - run_starts,
    )


def _search_shards(batches: Batches, window: int, shard_bytes: int) -> Batches:
    """Group segments into shards and yield their first occurrences. Input must be sorted by anchor."""
    pending = None
    for table in rebatch_by_key(batches, "anchor"):
        counts = np.diff(find_run_starts(table["anchor"].to_numpy()), append=len(table))
        is_unique = (counts == 1).repeat(counts) & ~table["periodic"].to_numpy()
        for rows in table.filter(is_unique).to_batches():
            windows = pc.binary_length(rows["text"]).to_numpy() - window + 1
            yield _build_run_batch(rows, rows["start"].to_numpy(), windows)

        candidates = table.filter(~is_unique)
        pending = (
            candidates if pending is None else pa.concat_tables([pending, candidates])
        )
        anchor_starts = find_run_starts(pending["anchor"].to_numpy())
        sizes = pc.binary_length(pending["text"]).to_numpy()
        shard_starts = anchor_starts[
            find_run_starts(lengths_to_offsets(sizes)[anchor_starts] // shard_bytes)
        ]
        for start, end in pairwise(shard_starts):
            yield _find_first_occurrences(pending[start:end], window)
        pending = pending[shard_starts.max(initial=0) :]
    if pending:
        yield _find_first_occurrences(pending, window)


def _collect_window_ranges(
    texts: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    """Return the candidate and first-occurrence window ranges for each document.

    ``suspects`` holds the duplicate candidates and ``originals`` the first occurrences among them.
    """
    initial_gram_size, *resplit_gram_sizes = sorted(
        {max(1, round(window * ratio)) for ratio in NGRAM_WINDOW_RATIOS}
    )
    candidates = checkpoint(
        _find_candidate_segments(texts, window, initial_gram_size)
    ).rows

    exploded = texts.join(candidates, _DOCUMENT_KEY).select(
        *_DOCUMENT_KEY, "text", inline("suspects")
    )
    segment_text = substring("text", col("start") + 1, col("windows") + window - 1)
    raw_segments = exploded.withColumn("text", segment_text).drop("windows")
    segments = _deduplicate_segments(checkpoint(raw_segments).rows)
    segments = _split_hot_anchors(segments, window, resplit_gram_sizes, shard_bytes)

    search = partial(_search_shards, window=window, shard_bytes=shard_bytes)
    by_anchor = repartition_for_fanout(segments, "anchor").sortWithinPartitions(
        "anchor"
    )
    runs = by_anchor.mapInArrow(search, _RUN_SCHEMA)
    flattened_ranges = flatten(collect_list(expr("array(start, start + windows)")))
    first_occurrences = (
        runs.repartition(*_DOCUMENT_KEY)
        .groupBy(*_DOCUMENT_KEY)
        .agg(flattened_ranges.alias("originals"))
    )

    return candidates.join(first_occurrences, _DOCUMENT_KEY, "left").selectExpr(
        *_DOCUMENT_KEY,
        "flatten(transform(suspects, s -> array(s.start, s.start + s.windows))) AS suspects",
        "coalesce(originals, array()) AS originals",
    )


def _find_duplicate_spans(
    candidates: np.ndarray, first_occurrences: np.ndarray, window: int
) -> np.ndarray:
    """Subtract first-occurrence window ranges from candidate ranges and return the byte spans covered."""
    starts, ends = merge_ranges(candidates[::2], candidates[1::2])
    starts = np.sort(np.concatenate((starts, first_occurrences[1::2])))
    ends = np.sort(np.concatenate((ends, first_occurrences[::2])))
    return np.column_stack(
        merge_ranges(starts[ends > starts], ends[ends > starts] + window - 1)
    )


def _remove_duplicate_spans(batches: Batches, window: int) -> Batches:
    span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            rows = batch[row_slice]
            texts, removed_spans = rows["text"].to_pylist(), [[]] * len(rows)
            for row_idx in pc.indices_nonzero(rows["suspects"].is_valid()).to_pylist():
                ranges = (
                    rows[name][row_idx].values.to_numpy()
                    for name in ("suspects", "originals")
                )
                spans = _find_duplicate_spans(*ranges, window)
                bounds = [0, *spans.ravel().tolist(), len(texts[row_idx])]
                texts[row_idx] = b"".join(
                    texts[row_idx][start:end]
                    for start, end in zip(bounds[::2], bounds[1::2])
                )
                removed_spans[row_idx] = list(map(tuple, spans.tolist()))
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "kept": pa.array(texts, pa.binary()),
                    "removed": pa.array(removed_spans, span_type),
                }
            )


def remove_repeated_passages(
    documents: DataFrame, min_bytes: int = 100, shard_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by start offset, and may overlap. Matches are found
    in the original input and never cross document boundaries. Returns one row per input row, with
    its ``doc_id``, the ``kept`` bytes, and the maximal ``removed`` spans as ``start`` and exclusive
    ``end``. A span boundary can split a multi-byte character, so use ``make_valid_utf8`` to decode
    ``kept`` as text.

    Null ids sort first. Rows with the same id and text are treated as one document and get the same
    result; different texts with the same id are ordered by hash. Null text is treated as empty,
    long texts are not truncated, other columns are ignored, and empty input produces empty output.

    ``shard_bytes`` is the target shard size for each suffix array. It does not affect the result.
    """
    if min_bytes < 1:
        raise ValueError(f"min_bytes must be positive: {min_bytes}")
    texts = _with_document_key(documents)
    ranges = checkpoint_and_clean_up(
        documents.sparkSession,
        partial(_collect_window_ranges, texts, min_bytes, shard_bytes),
    )
    return texts.join(ranges, _DOCUMENT_KEY, "left").mapInArrow(
        partial(_remove_duplicate_spans, window=min_bytes),
        "doc_id bigint, kept binary, removed array<struct<start: bigint, end: bigint>>",
    )
