"""Jobs that run each corpus operator on a directory of tables.

The jobs return one row per document, page or piece, with digests in place of texts, so that two
runs can be compared cheaply. Call the operators directly to get the texts, spans and files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lit, lower, substring_index

from starloom.llm.corpus import read_table, text_bytes, resolve_tokenizer_path
from starloom.llm.decontamination import find_benchmark_hits
from starloom.llm.exact_dedup import DigestIndex, compute_digests
from starloom.llm.minhash import SimilarityConfig
from starloom.llm.near_dedup import near_duplicates
from starloom.llm.packing import pack_documents
from starloom.llm.passage_dedup import remove_repeated_passages
from starloom.llm.sharding import shard_id, write_shards
from starloom.llm.subword_model import SubwordModel
from starloom.llm.token_counts import count_tokens
from starloom.llm.toxicity import fit_toxicity, is_held_out, toxicity_score
from starloom.llm.url_filter import classify_urls, build_url_rules
from starloom.llm.warc import read_archives, write_archives
from starloom.sources.scratch import create_scratch_folder

PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
URL_BLOCKLIST = ("net/", "example.com/de/")
URL_ALLOWLIST = ("example.net/en/", "org/fr/")


def _total_span_length_sql(spans_col: str) -> str:
    return f"aggregate({spans_col}, 0L, (total, span) -> total + span.end - span.start)"


def piece_layout(pieces: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the position of each packed piece and a checksum of its token ids."""
    checksum = crc32("ids").alias("ids_crc32")
    layout_cols = ("doc_tokens", "sequence_id", "offset")
    return pieces.select(
        "doc_id", "start", "length", checksum, *layout_cols, *extra_cols
    )


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens."""
    documents = read_table(spark, source_dir, "documents")
    return piece_layout(
        pack_documents(documents, resolve_tokenizer_path(PACKING_TOKENIZER))
    )


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, based on the URL rules or the pages it aliases."""
    return classify_urls(
        read_table(spark, source_dir, "pages"),
        build_url_rules(spark, URL_BLOCKLIST, URL_ALLOWLIST),
    )


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a digest index from all documents and flag the row to keep for each distinct text.

    The index keeps the first occurrence it sees, so it is backfilled: the newer half of the id
    range is loaded as one batch, and the older half is then deduplicated against it.
    """
    digests = compute_digests(read_table(spark, source_dir, "documents"))
    midpoint_id = digests.selectExpr("min(doc_id) DIV 2 + max(doc_id) DIV 2").first()[0]
    is_newer = (col("doc_id") > lit(midpoint_id)).eqNullSafe(True)
    index = DigestIndex(spark)
    for batch_filter in (is_newer, ~is_newer):
        index.admit(digests.where(batch_filter))
    result_df = index.verdicts(digests)
    return result_df.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove every 100-byte passage that already occurs earlier in the corpus."""
    return remove_repeated_passages(
        read_table(spark, source_dir, "documents")
    ).selectExpr(
        "doc_id",
        f"length(kept) + {_total_span_length_sql('removed')} AS n_bytes",
        f"{_total_span_length_sql('removed')} AS n_removed",
        "CAST(size(removed) AS bigint) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster documents whose word bigrams have a Jaccard similarity of at least 80%."""
    return near_duplicates(
        read_table(spark, source_dir, "documents"), SimilarityConfig(shingle_words=2)
    )


def toxicity_model(spark: SparkSession, source_dir: str) -> SubwordModel:
    """Train a toxicity classifier on the labelled documents outside the held-out fold."""
    labels = read_table(spark, source_dir, "labels").where(~is_held_out())
    return fit_toxicity(read_table(spark, source_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score all documents for toxicity and flag those held out for evaluation."""
    score = toxicity_score(toxicity_model(spark, source_dir))
    return (
        read_table(spark, source_dir, "documents")
        .select("doc_id", is_held_out().alias("held_out"), score.alias("score"))
        .withColumn("predicted", (col("score") >= 0.5).cast("int"))
    )


def document_token_counts(
    spark: SparkSession, source_dir: str, max_tokens: int = 4096
) -> DataFrame:
    """Count tokens per document and flag documents over the context limit ``max_tokens``."""
    documents = read_table(spark, source_dir, "documents")
    counts_df = count_tokens(documents, resolve_tokenizer_path(COUNTING_TOKENIZER))
    return counts_df.withColumn("over_limit", col("n_tokens") > max_tokens)


def document_shards(spark: SparkSession, source_dir: str, shards: int = 8) -> DataFrame:
    """Write documents to shards and return each one's shard, slot and shard at ``shards + 1``."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    folder = create_scratch_folder(spark, "shards") / "documents"
    return write_shards(documents, folder.path, shards).select(
        "doc_id",
        (length(text_bytes()).cast("bigint") + 1).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        lit("key").alias("law"),
        "shard",
        "slot",
        shard_id("doc_id", shards + 1).alias("grown_shard"),
    )


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark items."""
    documents, benchmark = (
        read_table(spark, source_dir, t) for t in ("documents", "benchmark")
    )
    return find_benchmark_hits(documents, benchmark).selectExpr(
        "doc_id",
        "n_words",
        f"{_total_span_length_sql('spans')} AS n_hit",
        "CAST(size(item_ids) AS bigint) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "size(spans) > 0 AS contaminated",
    )


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return the record metadata."""
    folder = create_scratch_folder(spark, "archives")
    manifest = write_archives(read_table(spark, source_dir, "pages"), folder.path)
    digest_value = substring_index("payload_digest", ":", -1).alias("payload_digest")
    records = read_archives(manifest)
    return records.select(
        "page_id", "payload_bytes", digest_value, "record_type", "refers_to"
    )
