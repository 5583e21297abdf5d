"""Detect benchmark contamination by n-gram overlap and locate the matching word spans."""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    size,
    sort_array,
    struct,
)

from starloom.llm.arrays import (
    merge_ranges,
    lengths_to_offsets,
    positions_to_rows,
    iter_slices,
)
from starloom.llm.corpus import checkpoint, document_key, text_bytes
from starloom.llm.wu_manber import WuManber
from starloom.operators.rows import union_by_name

BenchmarkItem = tuple[str | None, bytes]

_WORD_BYTES = {*(ascii_letters + digits).encode(), *range(0x80, 0x100)}
_FOLD = bytes(byte if byte in _WORD_BYTES else 0x20 for byte in range(256)).lower()
# This separator never appears in normalised text, so a match cannot span two documents.
_BORDER = b"|"
_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_HITS_SCHEMA = (
    "struct<n_words: bigint, spans: array<struct<start: bigint, end: bigint>>, "
    "item_ids: array<string>>"
)


def _split_words(text: bytes) -> list[bytes]:
    return text.translate(_FOLD).split()


def _join_padded(words: list[bytes]) -> bytes:
    """Join words with spaces and pad both ends so that only whole words can match."""
    return b" %b " % b" ".join(words)


class BenchmarkMatcher:
    """Multi-pattern matcher for the word n-grams of a set of benchmark items."""

    def __init__(self, items: Iterable[BenchmarkItem], window: int):
        self._items_of: dict[bytes, list[str | None]] = defaultdict(list)
        for item_id, text in items:
            if words := _split_words(text):
                for start in range(max(1, len(words) - window + 1)):
                    self._items_of[_join_padded(words[start : start + window])].append(
                        item_id
                    )
        self._matcher = WuManber(self._items_of)

    def hits(self, texts: list[bytes]) -> pa.StructArray:
        """Return the word count, matched word spans and matched item IDs for each text."""
        n_words, normalised = zip(
            *((len(words), _join_padded(words)) for words in map(_split_words, texts))
        )
        offsets = lengths_to_offsets([len(text) + len(_BORDER) for text in normalised])
        matches = list(self._matcher.search(_BORDER.join(normalised)))
        matches_by_row = defaultdict(list)
        for row, match in zip(
            positions_to_rows(offsets, [start for start, _ in matches]).tolist(),
            matches,
        ):
            matches_by_row[row].append(match)

        spans = [[]] * len(texts)
        item_ids = [[]] * len(texts)
        for row, row_matches in matches_by_row.items():
            starts, ngrams = zip(*row_matches)
            space_offsets = (
                np.flatnonzero(np.frombuffer(normalised[row], np.uint8) == 0x20)
                + offsets[row]
            )
            byte_ranges = np.column_stack(
                (starts, np.add(starts, list(map(len, ngrams))) - 1)
            )
            spans[row] = list(
                zip(*merge_ranges(*space_offsets.searchsorted(byte_ranges).T))
            )
            matched_ids = {
                item_id for ngram in set(ngrams) for item_id in self._items_of[ngram]
            }
            item_ids[row] = sorted(matched_ids - {None})
        columns = [
            pa.array(n_words, pa.int64()),
            pa.array(spans, pa.list_(_SPAN)),
            pa.array(item_ids, pa.list_(pa.string())),
        ]
        return pa.StructArray.from_arrays(columns, ["n_words", "spans", "item_ids"])


def _iter_benchmark_chunks(
    benchmark: DataFrame, max_bytes: int
) -> Iterator[list[BenchmarkItem]]:
    """Yield items in chunks of about ``max_bytes`` of text. Always yields at least one chunk."""
    items_df = benchmark.select(col("item_id").cast("string"), text_bytes())
    chunk, chunk_bytes = [], 0
    for item_id, text in items_df.toLocalIterator():
        if chunk and chunk_bytes + len(text) > max_bytes:
            yield chunk
            chunk, chunk_bytes = [], 0
        chunk.append((item_id, bytes(text)))
        chunk_bytes += len(text) + 1
    yield chunk


def _find_hits(matcher: BenchmarkMatcher) -> Column:
    @arrow_udf(_HITS_SCHEMA)
    def search(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                matcher.hits(texts[row_slice].to_pylist())
                for row_slice in iter_slices(texts)
            ]
        )

    return search(text_bytes()).alias("hits")


def _search_chunks(
    documents: DataFrame, benchmark: DataFrame, window: int, max_bytes: int
) -> tuple[list[DataFrame], Column]:
    """Checkpoint the matching ``key`` and ``hits`` rows for every benchmark chunk but the last.

    Return the checkpointed DataFrames and the unevaluated ``hits`` column for the last chunk.
    """
    if window < 1:
        raise ValueError(f"window must be positive: {window}")
    hit_columns = (
        _find_hits(BenchmarkMatcher(items, window))
        for items in _iter_benchmark_chunks(benchmark, max_bytes)
    )
    hit_dfs, hits = [], next(hit_columns)
    for next_hits in hit_columns:
        hits_df = documents.select(document_key(), hits).where(size("hits.spans") > 0)
        hit_dfs.append(checkpoint(hits_df.distinct()).rows)
        hits = next_hits
    return hit_dfs, hits


def _merge_chunk_hits(hits_df: DataFrame, other_hits_df: DataFrame) -> DataFrame:
    """Merge each row's ``spans`` and ``item_ids`` with its hits from the other benchmark chunks."""
    grouped_df = other_hits_df.groupBy("key").agg(collect_list("hits").alias("more"))

    def concat_hits(field: str) -> Column:
        return concat(field, coalesce(flatten(f"more.{field}"), array()))

    merged_df = hits_df.join(grouped_df, "key", "left").withColumns(
        {
            "starts": sort_array(concat_hits("spans")["start"]),
            "ends": sort_array(concat_hits("spans")["end"]),
            "item_ids": sort_array(array_distinct(concat_hits("item_ids"))),
        }
    )
    starts = expr("filter(starts, (word, i) -> i = 0 OR word > ends[i - 1])")
    ends = expr("filter(ends, (word, i) -> i + 1 = size(ends) OR word < starts[i + 1])")
    return merged_df.withColumn(
        "spans", arrays_zip(starts.alias("start"), ends.alias("end"))
    )


def find_benchmark_hits(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    portion_bytes: int = 2 << 20,
) -> DataFrame:
    """Find spans where documents match ``window`` consecutive words of a benchmark item.

    ``benchmark`` has ``item_id`` and ``text`` columns. Words are runs of ASCII letters, digits and
    non-ASCII characters, with A-Z lower-cased. Items shorter than ``window`` must match in full,
    and items with no words never match. For each row, returns ``doc_id``, ``n_words``, the maximal
    ``spans`` of matched words (``start`` and exclusive ``end``), and the matched ``item_ids``,
    sorted as strings.

    Every row is searched in full, even if its ID is null or duplicated; null text has no words.
    Duplicate item IDs are listed once. Items with a null ID contribute spans but are not listed.
    Other columns are ignored. An empty benchmark produces no hits, and an empty corpus no rows.

    Texts are neither shuffled nor persisted. The matcher's lookup tables are sent to every task,
    so each chunk is limited to ``portion_bytes`` of items, or one oversized item. The tables use
    about 70 times the chunk size in memory. Larger benchmarks require one document scan per chunk;
    chunking does not affect the result.
    """
    hit_dfs, hits = _search_chunks(documents, benchmark, window, portion_bytes)
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    result_df = documents.select(doc_id, document_key(), hits).select(
        "doc_id", "key", "hits.*"
    )
    if hit_dfs:
        result_df = _merge_chunk_hits(result_df, union_by_name(hit_dfs))
    return result_df.select("doc_id", "n_words", "spans", "item_ids")


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    portion_bytes: int = 2 << 20,
) -> DataFrame:
    """Drop rows for which ``find_benchmark_hits`` finds a match, preserving all columns.

    With one benchmark chunk this is a filter. Any number of extra chunks adds a single anti-join.
    """
    hit_dfs, hits = _search_chunks(documents, benchmark, window, portion_bytes)
    annotated_df = documents.select(document_key(), struct("*").alias("row"), hits)
    clean_df = annotated_df.where(size("hits.spans") == 0)
    if hit_dfs:
        clean_df = clean_df.join(
            union_by_name(hit_dfs).select("key"), "key", "left_anti"
        )
    return clean_df.select("row.*")
