"""Course recommendations based on what students with similar terms enrolled in next.

Students are clustered with MinHash, as in Das et al., "Google News Personalization" (2007): for
each of a few hash functions, a term is bucketed by its course with the minimum hash. The cost is
therefore linear in the number of enrolments, with no pairwise comparison of students or courses.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    avg,
    bool_or,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    lag,
    lead,
    lit,
    min_by,
    row_number,
    sequence,
    struct,
    transform,
    xxhash64,
)

from starloom.functions.dates import term_number
from starloom.functions.numbers import round_half_even
from starloom.models.forecasts import NEXT_TERM_START
from starloom.models.linear import EvaluationResult, log_evaluation
from starloom.operators.joins import lookup_join
from starloom.operators.keys import assign_sequential_keys
from starloom.plans.registration import get_course_adds, read_plans
from starloom.sources.extracts import ParquetSource, Source
from starloom.sources.scratch import scratch_scope, stage
from starloom.sources.tables import TableSpec
from starloom.sources.warehouse import Warehouse, create_scratch_warehouse

SUGGESTIONS = TableSpec(
    "course_suggestions",
    nrp="bigint",
    choice_rank="int",
    kode_mata_kuliah="string",
    score="double",
)

TOP_K = 10
NUM_HASH_FUNCTIONS = 4
# Each bucket contributes this many of its most frequent next courses, with no minimum support.
MAX_CANDIDATES = 3 * TOP_K
# Pseudo-count added to each bucket's student count to down-weight very small buckets.
GROUP_PRIOR_WEIGHT = 5

_COURSE_COLUMN = "kode_mata_kuliah"


def _build_student_terms(history: DataFrame) -> DataFrame:
    """Return ``courses``, ``size``, previous-term buckets and ``is_latest`` per student term."""
    course_hash = xxhash64(_COURSE_COLUMN)
    minhashes = [
        min_by(course_hash, xxhash64(course_hash, lit(n)))
        for n in range(NUM_HASH_FUNCTIONS)
    ]
    by_student = history.repartition("nrp")
    terms = by_student.groupBy("nrp", "term").agg(
        collect_list(_COURSE_COLUMN).alias("courses"),
        count("*").alias("size"),
        array_distinct(array(*minhashes)).alias("groups"),
    )
    term_window = Window.partitionBy("nrp").orderBy("term")
    return terms.withColumns(
        {
            "groups": lag("groups").over(term_window),
            "is_latest": lead("term").over(term_window).isNull(),
        }
    )


def _get_peer_candidates(terms: DataFrame) -> DataFrame:
    """Return candidate ``courses`` and ``scores`` for each course in a student's latest term.

    Courses are shuffled to their buckets as arrays and only then exploded, so the votes can be
    aggregated locally. Rebalancing splits any bucket that is too large for one task.
    """
    bucketed = terms.select(explode("groups").alias("course"), "courses", "size")
    votes = (
        bucketed.hint("rebalance", "course")
        .withColumn(_COURSE_COLUMN, explode("courses"))
        .groupBy("course", _COURSE_COLUMN)
        .agg(
            F.sum((1 / col("size")).cast("decimal(8,7)")).cast("double").alias("votes")
        )
    )
    votes = stage(votes).rows
    bucket_sizes = votes.groupBy("course").agg(F.round(F.sum("votes")).alias("members"))
    vote_rank = row_number().over(
        Window.partitionBy("course").orderBy(desc("votes"), _COURSE_COLUMN)
    )
    top_courses = votes.withColumn("place", vote_rank).where(
        col("place") <= MAX_CANDIDATES
    )
    top_by_bucket = top_courses.groupBy("course").agg(
        collect_list(struct(_COURSE_COLUMN, "votes")).alias("top")
    )
    vote_shares = transform(
        "top.votes", lambda x: x / (col("members") + GROUP_PRIOR_WEIGHT)
    )
    candidates = top_by_bucket.join(bucket_sizes, "course").select(
        "course",
        col(f"top.{_COURSE_COLUMN}").alias("courses"),
        vote_shares.alias("scores"),
    )
    latest = terms.where("is_latest").select(
        "nrp", explode("courses").alias(_COURSE_COLUMN)
    )
    latest = latest.select("nrp", xxhash64(_COURSE_COLUMN).alias("course"))
    return lookup_join(latest, candidates, "course", "inner").drop("course")


def _get_popular_candidates(history: DataFrame, students: DataFrame) -> DataFrame:
    """Return popular courses as fallback candidates for the students, with negative scores.

    Each of a student's ``TOP_K`` most popular untaken courses is at most ``TOP_K`` ranks below the
    top of the ranking or below a course they have taken, so no other ranks need to be checked.
    """
    course_counts = history.groupBy(_COURSE_COLUMN).count()
    ranks = assign_sequential_keys(
        course_counts, "place", order_by=[desc("count"), _COURSE_COLUMN]
    ).rows.drop("count")
    taken_ranks = lookup_join(
        lookup_join(history, students, "nrp", "inner"), ranks, _COURSE_COLUMN
    )
    start_ranks = taken_ranks.where(col("place") < col("taken") + TOP_K).select(
        "nrp", "place"
    )
    start_ranks = start_ranks.union(students.select("nrp", lit(0)))
    next_ranks = explode(sequence(col("place") + 1, col("place") + TOP_K))
    candidates = lookup_join(
        start_ranks.withColumn("place", next_ranks).distinct(), ranks, "place", "inner"
    )
    return candidates.select(
        "nrp", _COURSE_COLUMN, (1 / (col("place") + 1) - 1).alias("score")
    )


def _rank_candidates(
    candidates: DataFrame, terms: DataFrame, score_agg: Column
) -> DataFrame:
    """Return each student's top candidates by aggregate score, excluding courses already taken.

    Candidates are arrays of ``courses`` and ``scores``, which are shuffled once and then exploded.
    """
    taken = terms.select(
        "nrp", "courses", array().cast("array<double>").alias("scores")
    )
    null_score_count = count("*") - count("score")
    new_courses = (
        candidates.unionByName(taken)
        .repartition("nrp")
        .select(
            "nrp",
            inline(arrays_zip("courses", "scores")).alias(_COURSE_COLUMN, "score"),
        )
        .groupBy("nrp", _COURSE_COLUMN)
        .agg(
            round_half_even(score_agg, 9).alias("score"),
            null_score_count.alias("taken"),
        )
        .where("taken = 0")
    )
    score_window = Window.partitionBy("nrp").orderBy(desc("score"), _COURSE_COLUMN)
    ranked = new_courses.withColumn("choice_rank", row_number().over(score_window))
    return ranked.where(col("choice_rank") <= TOP_K).select(SUGGESTIONS.columns)


def suggest(history: DataFrame) -> DataFrame:
    """Recommend ``TOP_K`` new courses per student, padding short lists with popular courses.

    ``history`` has one row per student and course, with the ``term`` in which it was first added.
    """
    terms = stage(_build_student_terms(history)).rows
    peer_recs = stage(
        _rank_candidates(_get_peer_candidates(terms), terms, F.sum("score"))
    ).rows
    complete = peer_recs.where(col("choice_rank") == TOP_K).select("nrp")
    incomplete = (
        terms.join(complete, "nrp", "left_anti")
        .groupBy("nrp")
        .agg(F.sum("size").alias("taken"))
    )
    incomplete = stage(incomplete).rows
    candidates = peer_recs.join(incomplete, "nrp", "left_semi").drop("choice_rank")
    candidates = candidates.unionByName(_get_popular_candidates(history, incomplete))
    candidate_arrays = candidates.selectExpr(
        "nrp", f"array({_COURSE_COLUMN}) AS courses", "array(score) AS scores"
    )
    padded_recs = _rank_candidates(
        candidate_arrays,
        lookup_join(terms, incomplete, "nrp", "left_semi"),
        F.max("score"),
    )
    return peer_recs.join(incomplete, "nrp", "left_anti").unionByName(padded_recs)


@scratch_scope()
def recommend_courses(
    source: Source, warehouse: Warehouse, cutoff_date: date = NEXT_TERM_START
) -> EvaluationResult:
    """Write recommendations trained on lines before ``cutoff_date`` and evaluate on the rest.

    The hit rate is the fraction of students with new courses who were recommended one of them.
    """
    adds = lookup_join(
        get_course_adds(source),
        read_plans(source).dropna(subset="nrp"),
        "frs_id",
        "inner",
    )
    enrolments = stage(
        adds.groupBy("nrp", _COURSE_COLUMN).agg(F.min("tanggal").alias("first_day"))
    ).rows
    is_history = col("first_day") < cutoff_date
    history = enrolments.where(is_history).select(
        "nrp", _COURSE_COLUMN, term_number("first_day").alias("term")
    )
    table = warehouse.table(SUGGESTIONS)
    table.replace(suggest(history))
    students = (
        enrolments.join(table.read(), ["nrp", _COURSE_COLUMN], "left")
        .groupBy("nrp")
        .agg(
            (bool_or(is_history) & bool_or(~is_history)).alias("tested"),
            (count("score") > 0).cast("int").alias("hit"),
        )
    )
    metrics = students.where("tested").agg(
        count("*").alias("students_tested"), avg("hit").alias("hit_rate")
    )
    return log_evaluation(
        "course_recommendations", table.read(), **metrics.first().asDict()
    )


def course_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recommend ten courses for each student's next plan."""
    source = ParquetSource(spark, source_dir)
    return recommend_courses(source, create_scratch_warehouse(source.spark)).rows
