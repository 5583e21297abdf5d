"""Forecast next semester's grades and next term's course demand."""

from collections import Counter
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    greatest,
    lag,
    lead,
    least,
    lit,
    sqrt,
    stddev_pop,
)

from starloom.functions.dates import term_number
from starloom.functions.numbers import total, sum_if
from starloom.models.linear import (
    EvaluationResult,
    log_evaluation,
    fit_linear_regression,
)
from starloom.operators.measures import running_totals
from starloom.plans.registration import (
    STUDENT_SEMESTER_KEY,
    MAX_GRADE,
    get_course_adds,
    read_valid_grades,
)
from starloom.sources.extracts import ParquetSource, Source
from starloom.sources.scratch import stage

NEXT_TERM_START = date(2025, 7, 1)

# Shrinkage: with this many grades, a student's mean and the population mean are weighted equally.
GRADE_PRIOR_WEIGHT = 3

# Candidate annual decay factors for exponentially smoothing demand over all prior years.
DECAY_CANDIDATES = (0.5, 0.6, 0.7, 0.8)


def forecast_grades(source: Source) -> EvaluationResult:
    """Hold out each student's last graded semester, and predict its mean from the earlier ones."""
    student_window = Window.partitionBy("nrp").orderBy("semester")
    semester_mean = col("own_sum") / col("own_count")
    prior_count = col("prior_count")
    semesters = running_totals(
        read_valid_grades(source), *STUDENT_SEMESTER_KEY, "nilai"
    ).select(
        *STUDENT_SEMESTER_KEY,
        semester_mean.alias("actual_mean"),
        (prior_count / (prior_count + GRADE_PRIOR_WEIGHT)).alias("trust"),
        (col("prior_sum") / (prior_count + GRADE_PRIOR_WEIGHT)).alias("trusted_mean"),
        lag(semester_mean).over(student_window).alias("last_mean"),
        lead("semester").over(student_window).isNull().alias("held_out"),
    )
    features_df = stage(semesters.dropna(subset="last_mean")).rows
    feature_cols = ["trust", "trusted_mean", "last_mean"]
    raw_prediction = fit_linear_regression(
        features_df.where("NOT held_out"), feature_cols, "actual_mean", col("last_mean")
    )
    prediction = F.round(greatest(lit(0.0), least(lit(MAX_GRADE), raw_prediction)), 6)
    scored = stage(
        features_df.where("held_out").select(
            *STUDENT_SEMESTER_KEY, "actual_mean", prediction.alias("predicted_mean")
        ),
        rmse=sqrt(avg((col("predicted_mean") - col("actual_mean")) ** 2)),
        spread=stddev_pop("actual_mean"),
    )
    return log_evaluation("semester_grade_forecast", scored.rows, **scored.metrics)


def _term_demand(terms_ago: int) -> Column:
    """Return an aggregate expression for a course's demand in one term."""
    return sum_if(col("terms_ago") == terms_ago, "plans")


def _smoothed_demand(
    terms_ago: int, decay: float, campus_totals: Counter[int]
) -> Column:
    """Return an aggregate expression that forecasts a course's demand in a term from prior terms.

    The forecast is the course's share times the campus total. The share is a weighted average over
    the same term of all prior years. The total is last year's, scaled by the square root of the
    latest term's year-over-year growth. This damps the trend, since growth does not fully persist.
    """
    same_season_terms = [
        term
        for term in sorted(campus_totals)
        if term > terms_ago and term % 2 == terms_ago % 2
    ]
    weighted_total = sum(
        decay ** ((term - terms_ago) / 2) * campus_totals[term]
        for term in same_season_terms
    )
    if not campus_totals[terms_ago + 2]:
        return _term_demand(terms_ago + 1).cast("double")
    latest_total = campus_totals[terms_ago + 1]
    prior_year_total = campus_totals[terms_ago + 3]
    damped_growth = (
        (latest_total / prior_year_total) ** 0.5
        if latest_total and prior_year_total
        else 1.0
    )
    weighted_plans = decay ** ((col("terms_ago") - terms_ago) / 2) * col("plans")
    share = (
        sum_if(col("terms_ago").isin(same_season_terms), weighted_plans)
        / weighted_total
    )
    return F.round(share * campus_totals[terms_ago + 2] * damped_growth, 9)


def forecast_demand(
    source: Source, term_start: date = NEXT_TERM_START
) -> EvaluationResult:
    """Forecast how many plans will add each course in a term, using earlier registration lines.

    The decay factor is selected by backtesting on the two preceding terms.
    """
    demand_by_term = stage(
        get_course_adds(source)
        .withColumn("terms_ago", term_number(lit(term_start)) - term_number("tanggal"))
        .groupBy("kode_mata_kuliah", "terms_ago")
        .agg(count_distinct("frs_id").alias("plans"))
    ).rows
    campus_totals = Counter(
        dict(demand_by_term.groupBy("terms_ago").sum("plans").collect())
    )
    by_course = demand_by_term.groupBy("kode_mata_kuliah")

    def compute_backtest_error(decay: float) -> Column:
        return sum(
            F.abs(_smoothed_demand(term, decay, campus_totals) - _term_demand(term))
            for term in (1, 2)
        )

    errors = by_course.agg(
        *(
            compute_backtest_error(decay).alias(f"e{i}")
            for i, decay in enumerate(DECAY_CANDIDATES)
        )
    )
    _, decay = min(
        zip(
            errors.agg(*map(total, errors.columns[1:])).first(),
            DECAY_CANDIDATES,
            strict=True,
        )
    )
    forecasts = by_course.agg(
        _term_demand(0).alias("actual_plans"),
        _term_demand(2).alias("last_year_plans"),
        _smoothed_demand(0, decay, campus_totals).alias("forecast_plans"),
        F.max("terms_ago").alias("age"),
    )
    actual = col("actual_plans")
    scored = stage(
        forecasts.where("age > 0").drop("age"),
        error=total(F.abs(col("forecast_plans") - actual)),
        last_year_error=total(F.abs(col("last_year_plans") - actual)),
    )
    return log_evaluation(
        "course_demand_forecast", scored.rows, decay=decay, **scored.metrics
    )


def semester_grade_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each student's latest semester mean from their earlier grades."""
    return forecast_grades(ParquetSource(spark, source_dir)).rows


def course_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast how many plans will add each course next term, to set section capacities."""
    return forecast_demand(ParquetSource(spark, source_dir)).rows
