"""Near-duplicate detection: MinHash LSH, sequential Bayesian pruning, then exact comparison.

Candidate pairs are never materialised. Documents that share LSH buckets are assigned to tiles of
bounded size, and each tile emits only the group merges that its verified matches imply. The first
pass compares each bucket's members with the one that has the smallest id, which merges a large
duplicate cluster in linear time. The second pass compares every member still outside its bucket's
largest group with all the others, so no bucket is capped and no candidate is skipped.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from starloom.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    find_run_starts,
    iter_slices,
    rebatch_by_key,
)
from starloom.llm.corpus import (
    checkpoint,
    checkpoint_and_clean_up,
    text_bytes,
    text_digest,
)
from starloom.llm.minhash import ShingleSets, SimilarityConfig, prune_candidates
from starloom.operators.components import connected_components, links_by_shared_key
from starloom.operators.joins import salted_join, with_group_totals
from starloom.operators.rows import repartition_for_fanout

Batches = Iterator[pa.RecordBatch]

# Texts longer than this occupy multiple slots in a block.
BYTES_PER_SLOT = 8192


def _compute_signatures(
    texts: DataFrame, similarity: SimilarityConfig, keep_columns: list[str]
) -> DataFrame:
    def add_signatures(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                shingle_counts, signatures = similarity.sketch(
                    batch["text"][row_slice].to_pylist()
                )
                offsets = np.arange(len(shingle_counts) + 1) * similarity.hashes
                rows = (
                    batch[row_slice]
                    .select(keep_columns)
                    .append_column("n_shingles", pa.array(shingle_counts))
                )
                yield rows.append_column(
                    "signature", to_binary_array(signatures.ravel(), offsets)
                )

    base_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in texts.select(keep_columns).dtypes
    )
    return texts.mapInArrow(
        add_signatures, f"{base_schema}, n_shingles bigint, signature binary"
    )


def _find_bucket_members(
    signatures: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the distinct texts of each multi-member bucket, with its minimum node as ``arena``."""
    distinct_texts = signatures.groupBy("digest", "seats", "signature").agg(
        F.min("node").alias("node")
    )
    band_starts = sequence(lit(1), lit(similarity.hashes), lit(similarity.band_size))
    bucket = xxhash64(
        "first", substring("signature", col("first"), similarity.band_size)
    )
    banded = distinct_texts.withColumn("first", explode(band_starts))
    banded = banded.select(bucket.alias("bucket"), "node", "seats")
    node_bounds = {"arena": F.min("node"), "last": F.max("node")}
    return with_group_totals(
        banded, ["bucket"], ["node"], "arena != last", **node_bounds
    ).drop("last")


def _assign_blocks(members: DataFrame, block_seats: int) -> DataFrame:
    """Hash each ``arena``'s members into blocks, numbering probe blocks before non-probe blocks."""
    members = checkpoint(
        members.select("arena", "node", "seats", "group", "probe").distinct()
    ).rows

    def count_blocks(condition: Column) -> Column:
        return ceil(
            F.sum(when(condition, least("seats", lit(block_seats)))) / block_seats
        )

    block_counts = {
        "probing": count_blocks(col("probe")),
        "resting": count_blocks(~col("probe")),
    }
    block_expr = "if(probe, pmod(hash(node), probing), probing + pmod(hash(node), resting)) AS block"
    with_counts = with_group_totals(members, ["arena"], ["node"], **block_counts)
    return checkpoint(
        with_counts.selectExpr(
            "arena", "node", "group", "probing", "resting", block_expr
        )
    ).rows


def _find_group_merges(
    tile: pa.Table, similarity: SimilarityConfig, bounds: list
) -> np.ndarray:
    """Verify cross-group candidates and return (old group id, smallest merged group id) pairs."""
    initial_groups = tile["group"].to_numpy()
    groups = initial_groups.copy()
    signatures = flatten_bytes(tile["signature"].combine_chunks())[0].reshape(
        len(tile), -1
    )
    padded = np.zeros((len(tile), similarity.bands, 8), np.uint8)
    padded[:, :, : similarity.band_size] = signatures.reshape(
        len(tile), similarity.bands, -1
    )
    bands = padded.view(np.uint64)[:, :, 0]
    shingle_sets = ShingleSets(tile["text"].to_pylist(), similarity)

    for row in range(1, len(tile)):
        other_group_rows = np.flatnonzero(groups[:row] != groups[row])
        candidates = other_group_rows[
            (bands[other_group_rows] == bands[row]).any(axis=1)
        ]
        ranked_candidates = prune_candidates(signatures, row, candidates, bounds)
        # Verify the best candidate first: the rest are usually in its group and can be skipped.
        for subset in (ranked_candidates[:1], ranked_candidates[1:]):
            if len(unmerged := subset[groups[subset] != groups[row]]):
                matched_groups = groups[
                    np.append(shingle_sets.linked(row, unmerged), row)
                ]
                groups[(groups[:, None] == matched_groups).any(axis=1)] = (
                    matched_groups.min()
                )
    return np.column_stack((initial_groups, groups))[initial_groups != groups]


def _find_verified_links(
    blocks: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare each probe block with every other block in its ``arena``, one tile per block pair."""
    bounds = similarity.pruning_bounds()

    def verify_tiles(batches: Batches) -> Batches:
        for table in rebatch_by_key(batches, "tile"):
            tile_ranges = pairwise(
                [*find_run_starts(table["tile"].to_numpy()), len(table)]
            )
            links = np.vstack(
                [
                    _find_group_merges(table[a:b], similarity, bounds)
                    for a, b in tile_ranges
                ]
            )
            yield pa.record_batch({"node": links[:, 0], "root": links[:, 1]})

    partner_blocks = expr(
        "sequence(0, if(block < probing, probing + resting, probing) - 1)"
    )
    tile_id = xxhash64("arena", least("block", "partner"), greatest("block", "partner"))
    tile_members = (
        blocks.join(texts, "node")
        .withColumn("partner", explode(partner_blocks))
        .where("partner != block")
        .select(tile_id.alias("tile"), "node", "group", "signature", "text")
    )
    tiles = repartition_for_fanout(tile_members, "tile").sortWithinPartitions(
        "tile", "node"
    )
    return checkpoint(tiles.mapInArrow(verify_tiles, "node bigint, root bigint")).rows


def _filter_unresolved_buckets(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Keep buckets that span multiple groups, using each one's largest group as its ``arena``."""
    group = coalesce("root", "node").alias("group")
    grouped = members.join(roots, "node", "left").select(
        "bucket", "node", "seats", group
    )
    grouped = checkpoint(grouped).rows
    group_sizes = grouped.groupBy("bucket", "group").count()
    largest_group = F.max(struct("count", "group"))["group"].alias("arena")
    unresolved_buckets = (
        group_sizes.groupBy("bucket")
        .agg(largest_group, count("*").alias("groups"))
        .where("groups > 1")
    )
    unresolved_members = salted_join(
        grouped, unresolved_buckets, ["bucket"], ["node"], "inner"
    )
    return unresolved_members.withColumn("probe", col("group") != col("arena"))


def _find_group_roots(
    texts: DataFrame,
    signatures: DataFrame,
    similarity: SimilarityConfig,
    block_seats: int,
) -> DataFrame:
    """Map each linked ``node`` to its ``root``, the smallest id in its connected component."""
    exact_links = links_by_shared_key(signatures, "node", ["digest"])
    members = checkpoint(_find_bucket_members(signatures, similarity)).rows
    candidate_texts = texts.join(members.select("node").distinct(), "node", "left_semi")
    candidates = _compute_signatures(
        candidate_texts.select("node", "text").distinct(), similarity, ["node", "text"]
    )
    find_links = partial(
        _find_verified_links, texts=checkpoint(candidates).rows, similarity=similarity
    )

    singleton_groups = members.selectExpr("*", "node AS group", "node = arena AS probe")
    blocks = _assign_blocks(singleton_groups, block_seats)
    roots = connected_components(find_links(blocks).union(exact_links))

    # Members that all fit in a single tile have been fully compared and need no second pass.
    multi_tile_keys = checkpoint(blocks.where("resting > 1").select("arena").distinct())
    if not multi_tile_keys.size:
        return roots
    members = salted_join(
        members, multi_tile_keys.rows, ["arena"], ["node"], "left_semi"
    )
    new_links = find_links(
        _assign_blocks(_filter_unresolved_buckets(members, roots), block_seats)
    )
    return (
        roots if new_links.isEmpty() else connected_components(new_links.union(roots))
    )


def near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_seats: int = 256,
) -> DataFrame:
    """Cluster documents into connected components of near-duplicates, as defined by ``similarity``.

    Returns each row's ``doc_id``, ``n_shingles``, the smallest id in its component as
    ``component_id``, and ``kept``, which is true if the two ids are equal. Every match is verified
    on the full shingle sets. Texts without words never match. Rows with a null id never match
    either: they are kept and have no component. Rows with the same id share a component and a
    ``kept`` flag. Null text is treated as empty, long texts are not truncated, other columns are
    ignored, and empty input gives empty output.

    ``block_seats``, the slots per block, bounds task memory and does not affect the result.
    """
    texts = documents.select(
        col("doc_id").cast("bigint").alias("node"),
        text_bytes().alias("text"),
        text_digest().alias("digest"),
        ceil(length(text_bytes()) / BYTES_PER_SLOT).cast("int").alias("seats"),
    )
    signatures = checkpoint(
        _compute_signatures(texts, similarity, ["node", "digest", "seats"])
    ).rows
    valid_signatures = signatures.where("node IS NOT NULL AND n_shingles > 0")
    find_roots = partial(
        _find_group_roots, texts, valid_signatures, similarity, block_seats
    )
    roots = checkpoint_and_clean_up(documents.sparkSession, find_roots)
    return signatures.join(roots, "node", "left").selectExpr(
        "node AS doc_id",
        "n_shingles",
        "coalesce(root, node) AS component_id",
        "root IS NULL AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``near_duplicates`` marks as kept, with all their columns."""
    dropped_ids = (
        near_duplicates(documents, similarity)
        .where("NOT kept")
        .select("doc_id")
        .toDF("gone")
    )
    return documents.join(
        dropped_ids, documents["doc_id"] == dropped_ids["gone"], "left_anti"
    )
