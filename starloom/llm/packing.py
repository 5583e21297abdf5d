"""Pack documents into training sequences using best-fit decreasing bin packing.

Based on Ding et al., "Fewer Truncations Improve Language Modeling" (2024): a document is split only
if it exceeds the context window, and then only into full windows and one remainder.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from starloom.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    ragged_range,
    iter_slices,
)
from starloom.llm.corpus import decodable_text
from starloom.llm.token_ids import TokenEncoder
from starloom.operators.rows import get_shuffle_partitions

Batches = Iterator[pa.RecordBatch]

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
_BYTES_PER_ID = 4


class BestFitPacker:
    """Best-fit bin packer backed by a segment tree with one leaf per remaining capacity.

    Each node stores the largest remaining capacity in its subtree, so one descent finds the best
    fit. The cost of placing a piece depends on the window size, not on the number of open bins.
    """

    def __init__(self, window: int):
        self.window = window
        self.opened = 0
        self._leaves = 1 << window.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._with_room: list[list[int]] = [[] for _ in range(window)]

    def _refresh(self, capacity: int) -> None:
        tree = self._most_room
        node = self._leaves + capacity
        max_capacity = capacity if self._with_room[capacity] else 0
        while node and tree[node] != max_capacity:
            tree[node] = max_capacity
            max_capacity = max(max_capacity, tree[node ^ 1])
            node >>= 1

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece in the best-fitting bin and return the bin id and the piece's offset."""
        tree = self._most_room
        if tree[1] < length:
            bin_id, capacity = self.opened, self.window
            self.opened += 1
        else:
            node = 1
            while node < self._leaves:
                node = 2 * node + (tree[2 * node] < length)
            capacity = node - self._leaves
            bin_id = self._with_room[capacity].pop()
            self._refresh(capacity)
        if capacity > length:
            self._with_room[capacity - length].append(bin_id)
            self._refresh(capacity - length)
        return bin_id, self.window - capacity


def _tokenize_and_split(
    batches: Batches, tokenizer_json: str, window: int, end_id: int
) -> Batches:
    encoder = None
    for batch in batches:
        encoder = encoder or TokenEncoder(tokenizer_json)
        for row_slice in iter_slices(batch["text"], 4 << 20):
            ids, offsets = encoder.encode(batch["text"][row_slice])
            ids_with_eos = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
            token_counts = np.diff(offsets) + 1
            piece_counts = -(-token_counts // window)
            row_indices = np.arange(len(token_counts)).repeat(piece_counts)
            starts = window * ragged_range(0, piece_counts)
            lengths = np.minimum(token_counts[row_indices] - starts, window)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice].take(row_indices),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": token_counts[row_indices],
                    "ids": to_binary_array(ids_with_eos, lengths_to_offsets(lengths)),
                }
            )


def _pack_pieces(batches: Batches, window: int, pools: int) -> Batches:
    """Pack pieces sorted by pool and descending length. Token ids pass through unchanged."""
    current_pool, packer = None, None
    for batch in batches:
        placements = np.empty((2, len(batch)), np.int64)
        pieces = zip(batch["pool"].to_pylist(), batch["length"].to_pylist())
        for row, (pool, length) in enumerate(pieces):
            if pool != current_pool:
                current_pool, packer = pool, BestFitPacker(window)
            bin_id, offset = packer.place(length)
            placements[:, row] = bin_id * pools + pool, offset
        columns = {
            name: batch[name]
            for name in batch.drop_columns(["lot", "pool"]).column_names
        }
        yield pa.record_batch(
            {**columns, "sequence_id": placements[0], "offset": placements[1]}
        )


def pack_documents(
    documents: DataFrame,
    tokenizer: str | Path,
    window: int = 1024,
    end_id: int = 0,
    pool_documents: int = 2048,
) -> DataFrame:
    """Tokenize documents, append ``end_id``, and pack into sequences of up to ``window`` tokens.

    ``tokenizer`` is the path to a ``tokenizers`` JSON file. Returns one row per piece: ``doc_id``,
    its ``start`` and ``length`` within the document's ``doc_tokens`` tokens, its token ``ids`` as
    little-endian 32-bit integers, its ``sequence_id``, and its ``offset`` in that sequence. Pieces
    within a sequence are contiguous.

    Pieces are hashed into one pool per ``pool_documents`` rows, and pools are packed in parallel,
    so no source or duplicate cluster can cause task skew. Ties are broken by hash, so the result
    does not depend on the order or partitioning of the input.

    A null or empty text produces a piece containing only ``end_id``. Every row is packed in full,
    even if its id is null or duplicated. Other columns are ignored; empty input gives empty output.
    """
    if window < 1:
        raise ValueError(f"window must be positive: {window}")
    tokenizer_json = Path(tokenizer).read_text(encoding="utf-8")
    texts = documents.select(
        col("doc_id").cast("bigint"), decodable_text().alias("text")
    )
    pools = max(1, ceil(texts.count() / pool_documents))

    tokenize = partial(
        _tokenize_and_split, tokenizer_json=tokenizer_json, window=window, end_id=end_id
    )
    pieces = texts.mapInArrow(tokenize, _PIECE_SCHEMA)
    hashed = pieces.withColumn("lot", xxhash64(*pieces.columns))
    pooled = hashed.withColumn("pool", pmod("lot", pools).cast("int"))
    partitioned = pooled.repartitionById(
        min(pools, get_shuffle_partitions(pooled)), "pool"
    )
    sorted_pieces = partitioned.sortWithinPartitions("pool", desc("length"), "lot")
    return sorted_pieces.mapInArrow(
        partial(_pack_pieces, window=window, pools=pools),
        f"{_PIECE_SCHEMA}, sequence_id bigint, offset bigint",
    )


def build_sequences(
    pieces: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate ``pack_documents`` pieces into ``sequence_id``, ``ids`` and ``piece_lengths``.

    A sequence is padded to ``window`` unless its length is a power of two. The piece lengths
    give the boundaries for an attention mask; tokens beyond their sum are padding.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids"))).alias(
        "parts"
    )
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("tokens")
    )
    unpadded_ids = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded_length = when(bit_count("tokens") == 1, col("tokens")).otherwise(window)
    padding = lit(pad_id.to_bytes(_BYTES_PER_ID, "little"))
    ids = rpad(unpadded_ids, (_BYTES_PER_ID * padded_length).cast("int"), padding)
    lengths = col("parts.length").alias("piece_lengths")
    return sequences.select("sequence_id", ids.alias("ids"), lengths)
