"""Student segmentation by grades, course drops and payment behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    lit,
    stddev_pop,
    when,
)

from starloom.functions.numbers import flag
from starloom.models.linear import EvaluationResult, log_evaluation
from starloom.operators.joins import lookup_join
from starloom.plans.registration import (
    DROP,
    STUDENT_SEMESTER_KEY,
    trim_upper_action,
    read_valid_grades,
    aggregate_payments,
    read_plans,
)
from starloom.schemas import LINES
from starloom.sources.extracts import ParquetSource, Source
from starloom.sources.scratch import stage

FEATURE_COLUMNS = ("mean_grade", "drop_share", "paid_share")
NUM_SEGMENTS = 5

# Retry k-means with the next seed while the fraction of unexplained variance exceeds this.
MAX_UNEXPLAINED_VARIANCE = 0.45
SEEDS = range(5)


def build_student_features(source: Source) -> DataFrame:
    """Return each student's mean grade and fractions of plans with a drop and with a payment."""
    drop_counts = (
        source.read(LINES).where(trim_upper_action() == DROP).groupBy("frs_id").count()
    )
    with_drops = read_plans(source).join(drop_counts, "frs_id", "left")
    shares = (
        lookup_join(with_drops, aggregate_payments(source), STUDENT_SEMESTER_KEY)
        .groupBy("nrp")
        .agg(
            avg(flag(col("count") > 0)).alias("drop_share"),
            avg(flag(col("payments") > 0)).alias("paid_share"),
        )
    )
    grades = (
        read_valid_grades(source).groupBy("nrp").agg(avg("nilai").alias("mean_grade"))
    )
    return grades.join(shares, "nrp")


def _nearest_centroid(point: list[Column], centroids: list[list[float]]) -> Column:
    """Return the zero-based index of the centroid closest to ``point``."""
    distances = array(
        *(
            sum((x - c) ** 2 for x, c in zip(point, centroid, strict=True))
            for centroid in centroids
        )
    )
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _fit_centroids(
    points: DataFrame, total_sum_of_squares: float
) -> tuple[float, list[list[float]]]:
    """Return the unexplained variance ratio and centroids of the best k-means fit.

    Seeds are tried until a fit has no empty clusters and is within ``MAX_UNEXPLAINED_VARIANCE``.
    """
    fits = []
    for seed in SEEDS:
        model = KMeans(k=NUM_SEGMENTS, seed=seed, tol=1e-2).fit(points)
        empty_clusters = NUM_SEGMENTS - sum(
            size > 0 for size in model.summary.clusterSizes
        )
        unexplained_variance = model.summary.trainingCost / total_sum_of_squares
        fits.append(
            (
                empty_clusters,
                unexplained_variance,
                sorted(c.tolist() for c in model.clusterCenters()),
            )
        )
        if not empty_clusters and unexplained_variance <= MAX_UNEXPLAINED_VARIANCE:
            break
    return min(fits)[1:]


def segment_students(features: DataFrame) -> EvaluationResult:
    """Cluster students on their standardised features. Segment 0 has the lowest grades."""
    stddevs = {
        name: when(F.min(name) < F.max(name), stddev_pop(name))
        for name in FEATURE_COLUMNS
    }
    students = stage(features, **stddevs)
    scaled_features = [
        col(name) / students.metrics[name]
        for name in FEATURE_COLUMNS
        if students.metrics[name]
    ]
    segment, unexplained_variance = lit(0), None
    if scaled_features:
        points = students.rows.select(
            array_to_vector(array(*scaled_features)).alias("features")
        )
        unexplained_variance, centroids = _fit_centroids(
            points, students.size * len(scaled_features)
        )
        segment = _nearest_centroid(scaled_features, centroids)
    segmented = students.rows.withColumn("segment", segment)
    return log_evaluation(
        "student_segments", segmented, unexplained_variance=unexplained_variance
    )


def student_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster students into five segments for advisor outreach."""
    return segment_students(
        build_student_features(ParquetSource(spark, source_dir))
    ).rows
