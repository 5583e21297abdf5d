"""Match strings at edit distance 1 using joins instead of pairwise comparison."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    left,
    length,
    lit,
    md5,
    sequence,
    substr,
    unhex,
)

from starloom.operators.components import links_by_shared_key
from starloom.operators.joins import lookup_join


def _digest(text: Column) -> Column:
    return unhex(md5(text))


def generate_deletion_variants(
    texts: DataFrame, column: str, whole: bool = False
) -> DataFrame:
    """Emit one row per ``position``, with the ``digest`` of the string without that character.

    If ``whole`` is set, position 0 represents the unmodified string. Digests keep the shuffle
    size linear rather than quadratic in string length.
    """
    text, position = col(column), col("position")
    positions = explode(sequence(lit(0 if whole else 1), length(text)))
    variant = concat(left(text, position - 1), substr(text, position + 1))
    exploded = texts.where(length(text) > 0).withColumn("position", positions)
    return exploded.withColumn("digest", _digest(variant))


def find_single_edit_edges(texts: DataFrame, key: str, column: str) -> DataFrame:
    """Build edges between keys so that distinct strings at edit distance 1 are connected.

    Two strings differ by a substitution if deleting the same position makes them equal, and by
    an insertion if deleting a character from one yields the other.
    """
    variants = generate_deletion_variants(texts, column).select(
        key, "position", "digest"
    )
    substitution_edges = links_by_shared_key(variants, key, ["position", "digest"])
    originals = texts.select(
        col(key).alias("root"), _digest(col(column)).alias("digest")
    )
    insertion_edges = lookup_join(variants, originals, "digest", "inner").select(
        col(key).alias("node"), "root"
    )
    return substitution_edges.unionByName(insertion_edges)
