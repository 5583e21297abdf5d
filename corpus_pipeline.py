"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels``
and ``benchmark`` tables. The first four stages only filter rows: toxicity filtering, exact
deduplication, near deduplication and benchmark decontamination. The last packs the remaining rows.

Null texts are treated as empty, so one is retained and packed as a single end-of-sequence (EOS)
token. Repeated rows are exact duplicates. Null IDs and extra columns pass through, and empty input
produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom.llm.corpus import (
    read_table,
    checkpoint_and_clean_up,
    resolve_tokenizer_path,
)
from starloom.llm.decontamination import drop_contaminated
from starloom.llm.exact_dedup import drop_exact_duplicates
from starloom.llm.minhash import SimilarityConfig
from starloom.llm.near_dedup import drop_near_duplicates
from starloom.llm.packing import pack_documents
from starloom.llm.queries import PACKING_TOKENIZER, piece_layout, toxicity_model
from starloom.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows scored 0.5 or higher by a toxicity model trained on the labelled ``documents``."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest ID. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each near-duplicate cluster, plus all rows with no words or no ID."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def without_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences. An empty document becomes one EOS token."""
    return piece_layout(
        pack_documents(docs, resolve_tokenizer_path(PACKING_TOKENIZER)), "ids"
    )


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_copies),
    ("decontamination", without_benchmark_quotes),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = checkpoint_and_clean_up(spark, partial(stage_fn, spark, docs, sf_dir))
    return docs
