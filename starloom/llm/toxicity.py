"""Train a toxicity classifier on labelled documents and score a corpus with it."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    crc32,
    octet_length,
    row_number,
    xxhash64,
)

from starloom.llm.arrays import iter_slices
from starloom.llm.corpus import checkpoint, decodable_text
from starloom.llm.subword_model import SubwordModel, train
from starloom.operators.rows import union_by_name


def is_held_out(id_col: str = "doc_id", num_folds: int = 5) -> Column:
    """Return whether a row is in the fold held out from training. Null ids are never held out."""
    checksum = crc32(col(id_col).cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(0)


def _sample_balanced(
    documents: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> pa.Table:
    """Sample untruncated texts by id hash, capping each class at half the row and byte limits."""
    hashed_df = labels.withColumn("lot", xxhash64("doc_id"))
    sampled_labels = union_by_name(
        hashed_df.where(hashed_df.toxic == c).orderBy("lot").limit(max_rows // 2)
        for c in (0, 1)
    )
    texts = documents.select("doc_id", decodable_text().alias("text"))
    labelled_df = checkpoint(
        texts.join(broadcast(sampled_labels), "doc_id").distinct()
    ).rows
    class_window = Window.partitionBy("toxic").orderBy("lot", "text")
    within_limits = F.sum(octet_length("text")).over(class_window) <= max_bytes // 2
    within_limits &= row_number().over(class_window) <= max_rows // 2
    eligible_df = labelled_df.where(octet_length("text") <= max_bytes // 2)
    sample_df = (
        eligible_df.withColumn("fits", within_limits)
        .where("fits")
        .select("toxic", "lot", "text")
    )
    return sample_df.toArrow().sort_by(
        [(name, "ascending") for name in sample_df.columns]
    )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 8000,
    max_bytes: int = 32 << 20,
) -> SubwordModel:
    """Train on a sample of at most ``max_rows`` labelled documents and ``max_bytes`` of text.

    ``labels`` has columns ``doc_id`` and ``toxic`` (0 or 1). Each class is sampled up to its limit,
    then reweighted to match the original class distribution. Rows with a null id or an invalid
    label are ignored, and an id with conflicting labels is treated as toxic. If either class is
    missing, the model classifies every text as non-toxic.
    """
    valid_labels = labels.select("doc_id", col("toxic").cast("int").alias("toxic"))
    valid_labels = valid_labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)")
    deduped_labels = checkpoint(
        valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")),
        n=F.sum("toxic"),
    )
    sample = _sample_balanced(documents, deduped_labels.rows, max_rows, max_bytes)
    sampled_labels = sample["toxic"].to_numpy()
    num_toxic = deduped_labels.metrics["n"] or 0
    class_weights = np.array([deduped_labels.size - num_toxic, num_toxic]) / np.maximum(
        np.bincount(sampled_labels, minlength=2), 1
    )
    return train(sample["text"].to_pylist(), sampled_labels, tuple(class_weights))


def toxicity_score(model: SubwordModel, text_col: str = "text") -> Column:
    """Return the probability that each text is toxic, scoring it independently and in full.

    Null, empty and wordless texts get the same baseline score as text with no informative n-grams.
    Identical texts get identical scores, and no other column is read.
    """

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [model.score(texts[s].to_pylist()) for s in iter_slices(texts)]
            )
        )

    return score(decodable_text(text_col))


def drop_toxic(
    documents: DataFrame, model: SubwordModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows that score below ``threshold``. Preserves all columns and requires no shuffle."""
    return documents.where(toxicity_score(model) < threshold)
