"""Detect anomalies in each source's daily volume and defect rate relative to prior terms.

Registration opens once a term and then declines in a consistent pattern. A day's expected row count
is therefore the median share of volume at the same offset from opening in prior terms, multiplied
by a term volume close to that of recent terms. Baselines never use later terms, so new rows do not
change past findings. One scan aggregates each source to daily counts, after which the data size is
bounded by the number of calendar days.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    asin,
    asinh,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    datediff,
    explode,
    get,
    greatest,
    lag,
    lead,
    lit,
    log,
    nullifzero,
    percentile,
    pmod,
    sequence,
    sort_array,
    sqrt,
    try_divide,
    unix_date,
    when,
)

from starloom.functions.dates import term_number, term_start
from starloom.functions.numbers import flag
from starloom.operators.joins import all_not_null
from starloom.operators.rows import union_with_labels
from starloom.plans.ingest import ACCEPTED, parse_deliveries
from starloom.plans.registration import ADD, DROP, STATUSES
from starloom.plans.timeline import LOAD_DATE
from starloom.schemas import DATE_COLUMNS, DECISION_LOG, DELIVERIES, LINES
from starloom.sources.extracts import ParquetSource, Source
from starloom.sources.scratch import stage
from starloom.sources.tables import TableSpec

# A day is flagged when it is more than this many standard deviations from the baseline.
ANOMALY_THRESHOLD = 4.0
# Number of prior terms required before a term's volume is scored.
MIN_HISTORY_TERMS = 2
# With this many prior terms, volume must also be within this factor of the last three terms' median.
TERMS_TO_LEARN_VOLUME, PLAUSIBLE_GROWTH = 4, 1.7
# A source's history starts after the last gap of more than this many terms (not days).
# Earlier dates are flagged as ``stray_day``.
MAX_GAP_DAYS = 10
# A source may be idle on fixed days of a cycle of this length, and deliver the backlog a day later.
IDLE_CYCLE_DAYS = 14
# Noise floors: minimum relative variation in volume, and maximum effective defect sample size.
LEAST_VARIATION, DEFECT_SAMPLE = 0.1, 2000
# Scales a median absolute deviation to be comparable to a standard deviation.
MAD_TO_SIGMA = 1.4826

_SOURCE_TERM_KEY = ("source_name", "term")


def _count_per_day(df: DataFrame, is_valid: Column, *keys: Column) -> DataFrame:
    counts = (F.count("*").alias("n_rows"), count_if(~is_valid).alias("defect_rows"))
    return df.groupBy(*keys).agg(*counts).dropna()


def daily_counts(source: Source) -> DataFrame:
    """Count total rows and rows with a null or an invalid label, per source and day."""
    label_checks = {
        LINES: col("action").isin(ADD, DROP),
        DECISION_LOG: col("status").isin(*STATUSES),
    }

    def count_table_rows(spec: TableSpec) -> DataFrame:
        is_valid = all_not_null(*spec.columns) & label_checks.get(spec, lit(True))
        day = col(DATE_COLUMNS[spec]).cast("date")
        return _count_per_day(source.read(spec), is_valid, day.alias("tanggal"))

    return union_with_labels(
        "source_name", {spec.name: count_table_rows(spec) for spec in DATE_COLUMNS}
    )


def delivery_counts(deliveries: DataFrame) -> DataFrame:
    """Count total rows and rows missing an ID or a parseable date, per feed and delivery."""
    is_valid = coalesce("frs_id", "nrp").isNotNull() & (col("verdict") == ACCEPTED)
    keys = (col("tabel").alias("source_name"), col("tanggal_kirim").alias("tanggal"))
    return _count_per_day(parse_deliveries(deliveries), is_valid, *keys)


def _term_window() -> WindowSpec:
    return Window.partitionBy(*_SOURCE_TERM_KEY)


def _prior_terms_window(
    *partition_cols: Column | str, including_own: bool = False
) -> WindowSpec:
    by_term = Window.partitionBy("source_name", *partition_cols).orderBy("term")
    return by_term.rangeBetween(Window.unboundedPreceding, 0 if including_own else -1)


def _historical_median(value: Column | str, *partition_cols: Column | str) -> Column:
    """Return the median over prior terms, using the lower median because faults inflate values."""
    return approx_percentile(value, 0.5).over(_prior_terms_window(*partition_cols))


def _build_date_spine(daily_df: DataFrame, load_date: date) -> DataFrame:
    """Build a zero-filled date spine per source, from the start of its history to the load date.

    ``opened`` is a term's first day that starts a five-day window with rows on at least three days.
    """
    third_day = lead("tanggal", 2).over(_term_window().orderBy("tanggal"))
    term_days = daily_df.where(col("tanggal") <= load_date).withColumn(
        "term", term_number("tanggal")
    )
    active_days = term_days.withColumn(
        "active", datediff(third_day, "tanggal") < 5
    ).where("active")
    terms = active_days.groupBy(*_SOURCE_TERM_KEY).agg(F.min("tanggal").alias("opened"))
    term_gap = col("term") - lag("term").over(
        Window.partitionBy("source_name").orderBy("term")
    )
    history_starts = terms.withColumn(
        "fresh", term_gap.isNull() | (term_gap > MAX_GAP_DAYS)
    ).where("fresh")
    date_range = sequence(term_start(F.max("opened")), lit(load_date))
    return (
        history_starts.groupBy("source_name")
        .agg(explode(date_range).alias("tanggal"))
        .withColumn("term", term_number("tanggal"))
        .join(terms, list(_SOURCE_TERM_KEY), "left")
        .join(daily_df, ["source_name", "tanggal"], "left")
        .fillna(0, ["n_rows", "defect_rows"])
        .repartition("source_name")
    )


def _with_seasonality(date_spine: DataFrame) -> DataFrame:
    """Add each day's ``offset`` from the term's opening and a recurring idle day flag, ``rests``.

    If prior terms opened on a fixed date, offsets use that date so that a late start is detected.
    """
    row_count = col("n_rows")
    by_day = _term_window().orderBy("tanggal")
    day_of_term = datediff("tanggal", term_start("tanggal"))
    actual_opening = datediff("opened", term_start("tanggal"))
    season_keys = (col("term") % 2, day_of_term)
    quartiles = percentile(actual_opening, [0.25, 0.75]).over(
        _prior_terms_window(*season_keys)
    )
    prior_term_count = F.count(actual_opening).over(_prior_terms_window(*season_keys))
    has_fixed_opening = (prior_term_count >= MIN_HISTORY_TERMS) & (
        quartiles[1] - quartiles[0] <= 1
    )
    median_opening = _historical_median(actual_opening, *season_keys)
    opening = coalesce(
        when(has_fixed_opening, median_opening), actual_opening, median_opening
    )

    between_active_days = (lag(row_count).over(by_day) > 0) & (
        lead(row_count).over(by_day) > 0
    )
    skipped = when(
        between_active_days, flag(row_count * 10 < lead(row_count).over(by_day))
    )
    phase_window = _prior_terms_window(
        pmod(unix_date("tanggal"), IDLE_CYCLE_DAYS), including_own=True
    )
    is_idle = (
        F.sum(skipped).over(phase_window) / (F.count(skipped).over(phase_window) + 1)
        > 0.6
    )
    return date_spine.withColumns(
        {"offset": day_of_term - opening, "rests": is_idle.eqNullSafe(True)}
    )


def _with_volume_shares(daily_df: DataFrame) -> DataFrame:
    """Add each term's ``volume``, smoothed to remove spikes, and each day's expected ``share``."""
    row_count = col("n_rows")
    by_day = _term_window().orderBy("tanggal")
    follows_idle_day = lag("rests", default=False).over(by_day)
    adjusted_count = (
        when(col("rests"), (row_count + lead(row_count, default=0).over(by_day)) / 2)
        .when(follows_idle_day, (row_count + lag(row_count).over(by_day)) / 2)
        .otherwise(row_count)
    )
    volume = when(
        col("opened").isNotNull(), nullifzero(F.sum("smooth").over(_term_window()))
    )
    share = col("evened") / col("volume")
    daily_df = (
        daily_df.withColumn("evened", adjusted_count)
        .withColumn("smooth", percentile("evened", 0.5).over(by_day.rowsBetween(-2, 2)))
        .withColumn("volume", volume)
        .withColumn("share", _historical_median(share, "offset"))
        .withColumn("history", F.count("volume").over(_prior_terms_window("offset")))
    )
    backlog_share = when(follows_idle_day, lag("share").over(by_day)).otherwise(0)
    return daily_df.withColumn(
        "share", when(col("rests"), 0).otherwise(col("share") + backlog_share)
    )


def _with_expected_rows(daily_df: DataFrame) -> DataFrame:
    """Scale shares by the term's estimated volume, or the recent median if that is implausible."""
    weight = ceil(1000 * coalesce("share", lit(0)))
    estimated_volume = percentile(
        try_divide(nullifzero("n_rows"), "share"), 0.5, weight
    ).over(_term_window())
    volumes = collect_list(when(col("tanggal") == col("opened"), col("volume")))
    recent_median = get(
        sort_array(F.slice(volumes.over(_prior_terms_window()), -3, 3)), 1
    )
    tolerance = log(lit(PLAUSIBLE_GROWTH)) + 2 / sqrt("recent")
    is_outlier = F.abs(log(col("pace") / col("recent"))) > tolerance
    volume_override = when(
        is_outlier & (col("history") >= TERMS_TO_LEARN_VOLUME), col("recent")
    )
    expected = col("share") * coalesce(volume_override, "pace", "recent")
    return daily_df.withColumns(
        {"pace": estimated_volume, "recent": recent_median}
    ).withColumn("expected_rows", when(col("history") >= MIN_HISTORY_TERMS, expected))


def _with_anomaly_scores(daily_df: DataFrame) -> DataFrame:
    """Add volume and defect scores, variance-stabilised across small and large counts."""
    row_count = col("n_rows")
    defect_count = col("defect_rows")
    expected = col("expected_rows")
    abs_log_error = when(
        (expected >= 1 / LEAST_VARIATION**2) & (row_count > 0),
        F.abs(log(row_count / expected)),
    )
    daily_df = daily_df.withColumns(
        {
            "term_miss": percentile(abs_log_error, 0.5).over(_term_window()),
            "term_rate": try_divide(
                *(F.sum(n).over(_term_window()) for n in (defect_count, row_count))
            ),
        }
    )
    variation = greatest(
        MAD_TO_SIGMA * _historical_median("term_miss"), lit(LEAST_VARIATION)
    )
    daily_df = daily_df.withColumns(
        {"variation": variation, "usual_defect_rate": _historical_median("term_rate")}
    )

    def stabilise_variance(count: Column) -> Column:
        return 2 * asinh(col("variation") * sqrt(count + 3 / 8)) / col("variation")

    arcsine_diff = asin(sqrt(try_divide(defect_count, row_count))) - asin(
        sqrt("usual_defect_rate")
    )
    return daily_df.withColumns(
        {
            "volume_score": stabilise_variance(row_count)
            - stabilise_variance(expected),
            "defect_score": 2
            * sqrt(row_count / (1 + row_count / DEFECT_SAMPLE))
            * arcsine_diff,
        }
    )


def flag_anomalous_days(daily_df: DataFrame, load_date: date = LOAD_DATE) -> DataFrame:
    """Score daily counts against their source's baseline, for every day up to the load date.

    Missing terms and stopped feeds therefore also produce rows. A day after the load date or before
    the source's history is flagged as ``stray_day``. The first terms have null ``expected_rows``.
    """
    date_spine = stage(
        _with_volume_shares(_with_seasonality(_build_date_spine(daily_df, load_date)))
    ).rows
    scored = _with_anomaly_scores(
        _with_expected_rows(date_spine.repartition("source_name"))
    )
    out_of_range_days = daily_df.join(
        date_spine, ["source_name", "tanggal"], "left_anti"
    )
    finding = (
        when(col("term").isNull(), "stray_day")
        .when(col("volume_score") > ANOMALY_THRESHOLD, "too_many_rows")
        .when(col("volume_score") < -ANOMALY_THRESHOLD, "too_few_rows")
        .when(col("defect_score") > ANOMALY_THRESHOLD, "too_many_defects")
    )
    return scored.unionByName(out_of_range_days, allowMissingColumns=True).select(
        "source_name",
        "tanggal",
        "n_rows",
        "expected_rows",
        "volume_score",
        "defect_rows",
        "usual_defect_rate",
        "defect_score",
        flag(finding.isNotNull()).alias("is_anomaly"),
        finding.alias("finding"),
    )


def load_anomaly_detection(
    spark: SparkSession, source_dir: str, load_date: date = LOAD_DATE
) -> DataFrame:
    """Score every day of each dated source, and flag anomalies for review before loading."""
    return flag_anomalous_days(
        stage(daily_counts(ParquetSource(spark, source_dir))).rows, load_date
    )


def faulty_deliveries(
    spark: SparkSession, source_dir: str, load_date: date = LOAD_DATE
) -> DataFrame:
    """Score every day of each feed to detect missing, truncated, resent or corrupt deliveries."""
    deliveries = ParquetSource(spark, source_dir).read(DELIVERIES)
    return flag_anomalous_days(stage(delivery_counts(deliveries)).rows, load_date)
