"""Find duplicates that cleaning cannot fix: shared student emails and misspelt lecturer names."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, min_by, struct, when

from starloom.functions.text import collapse_whitespace, fold_lower, is_email
from starloom.operators.components import links_by_shared_key, with_component
from starloom.operators.joins import lookup_join
from starloom.operators.keys import assign_sequential_keys
from starloom.operators.spelling import find_single_edit_edges
from starloom.schemas import SECTIONS, STUDENTS
from starloom.sources.extracts import ParquetSource


def group_students_by_email(students: DataFrame) -> DataFrame:
    """Group student numbers into connected components by shared valid email addresses."""
    email = when(is_email("email"), fold_lower("email")).alias("email")
    student_emails = students.select("nrp", email)
    edges = links_by_shared_key(student_emails.dropna(), "nrp", ["email"])
    components = with_component(student_emails, "nrp", edges, "group_nrp")
    group_stats = components.groupBy("group_nrp").agg(
        count_distinct("nrp").alias("group_size"),
        count_distinct("email").alias("group_emails"),
    )
    return lookup_join(
        components.select("nrp", "group_nrp").distinct(), group_stats, "group_nrp"
    )


def normalise_spelling(name: Column | str) -> Column:
    """Return a name as ``spelling``: trimmed, lowercased and with whitespace collapsed."""
    return collapse_whitespace(fold_lower(name)).alias("spelling")


def group_lecturer_spellings(sections: DataFrame) -> DataFrame:
    """Group lecturer spellings transitively at edit distance 1; propose each group's most frequent."""
    spelling_counts = sections.groupBy(normalise_spelling("dosen")).agg(
        count("*").alias("sections")
    )
    spellings = assign_sequential_keys(
        spelling_counts.where(col("spelling") != ""), "id"
    ).rows
    components = with_component(
        spellings, "id", find_single_edit_edges(spellings, "id", "spelling"), "group"
    )
    group_stats = components.groupBy("group").agg(
        min_by("spelling", struct(-col("sections"), "spelling")).alias("proposed"),
        count("*").alias("group_size"),
    )
    return lookup_join(components, group_stats, "group").drop("id", "group")


def student_identity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find student numbers that may belong to the same person, for review before loading."""
    return group_students_by_email(ParquetSource(spark, source_dir).read(STUDENTS))


def lecturer_spelling_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find misspelt lecturer names and propose one spelling for each group."""
    return group_lecturer_spellings(ParquetSource(spark, source_dir).read(SECTIONS))
