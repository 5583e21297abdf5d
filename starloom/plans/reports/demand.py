"""Reports on the demand for sections and courses.

Lines are pre-aggregated per plan or day, which shrinks hot keys (a campus-wide section or a plan
with very many changes) before the shuffle.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    explode,
    row_number,
    when,
)

from starloom.functions.dates import TERM_COLUMNS, term_number
from starloom.functions.numbers import flag
from starloom.operators.joins import all_not_null, lookup_join, semi_join
from starloom.operators.pairs import blocked_join, find_repeated_pairs
from starloom.plans.loading import LoadReport, report_load
from starloom.plans.registration import (
    ADD,
    DROP,
    count_actions,
    count_course_actions,
    trim_upper_action,
    get_plan_terms,
    get_section_course_codes,
    read_sections,
)
from starloom.schemas import LINES
from starloom.sources.extracts import ParquetSource, Source
from starloom.sources.scratch import stage
from starloom.sources.tables import TableSpec
from starloom.sources.warehouse import Warehouse, create_scratch_warehouse

DAILY_SEATS = TableSpec(
    "snapshot_section_seats",
    kelas_id="bigint",
    tanggal="date",
    adds="bigint",
    drops="bigint",
    balance="bigint",
    peak_balance="bigint",
    seats_left="bigint",
)


def _read_capacities(source: Source) -> DataFrame:
    return read_sections(source).select("kelas_id", "kapasitas")


def section_fill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare occupied seats with capacity for each section and term."""
    source = ParquetSource(spark, source_dir)
    applications = count_actions(source.read(LINES), "frs_id", "kelas_id").where(
        "adds > 0"
    )
    seat_counts = (
        lookup_join(applications, get_plan_terms(source), "frs_id", "inner")
        .groupBy("kelas_id", *TERM_COLUMNS)
        .agg(
            count("*").alias("applicants"),
            count_if(col("adds") > col("drops")).alias("seats_held"),
        )
    )
    seats_held = col("seats_held")
    capacity = col("kapasitas")
    return seat_counts.join(_read_capacities(source), "kelas_id").withColumns(
        {
            "fill_rate": when(capacity > 0, seats_held / capacity),
            "overbooked": flag(seats_held > capacity),
        }
    )


def load_daily_seats(source: Source, warehouse: Warehouse) -> LoadReport:
    """Rebuild the daily seat snapshot. Each window partition has at most a half-year of days."""
    table = warehouse.table(DAILY_SEATS)
    daily_counts = count_actions(
        source.read(LINES).dropna(subset="tanggal"), "kelas_id", "tanggal"
    )
    running_window = (
        Window.partitionBy("kelas_id", "term")
        .orderBy("tanggal")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    snapshot = (
        daily_counts.join(_read_capacities(source), "kelas_id")
        .withColumn("term", term_number("tanggal"))
        .withColumn("balance", F.sum(col("adds") - col("drops")).over(running_window))
        .withColumn("peak_balance", F.max("balance").over(running_window))
        .withColumn("seats_left", col("kapasitas") - col("balance"))
    )
    return report_load(table, loaded=table.replace(snapshot))


def section_daily_seats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the daily snapshot of each section's running seat balance within each term."""
    warehouse = create_scratch_warehouse(spark)
    load_daily_seats(ParquetSource(spark, source_dir), warehouse)
    return warehouse.read(DAILY_SEATS)


def top_dropped_courses(
    spark: SparkSession, source_dir: str, top_n: int = 10
) -> DataFrame:
    """Return the courses dropped by the most plans in each term, not counting section changes."""
    source = ParquetSource(spark, source_dir)
    added_courses = count_course_actions(source).where("adds > 0")
    drop_counts = (
        lookup_join(added_courses, get_plan_terms(source), "frs_id", "inner")
        .groupBy(*TERM_COLUMNS, "kode_mata_kuliah")
        .agg(
            count("*").alias("plans"),
            count_if(col("drops") >= col("adds")).alias("dropped_plans"),
        )
        .where("dropped_plans > 0")
    )
    rank_window = Window.partitionBy(*TERM_COLUMNS).orderBy(
        desc("dropped_plans"), "kode_mata_kuliah"
    )
    return drop_counts.select(
        *TERM_COLUMNS,
        row_number().over(rank_window).alias("drop_rank"),
        "kode_mata_kuliah",
        "plans",
        "dropped_plans",
        (col("dropped_plans") / col("plans")).alias("drop_rate"),
    ).where(col("drop_rank") <= top_n)


def section_swaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the plans that dropped one section and added another that day or the next."""
    source = ParquetSource(spark, source_dir)
    join_keys = ["frs_id", "tanggal"]
    lines = source.read(LINES).where(all_not_null(*join_keys)).distinct()
    lines = lookup_join(lines, read_sections(source), "kelas_id", "left_semi")
    drops = lines.where(trim_upper_action() == DROP).select(
        "frs_id",
        explode(array("tanggal", date_add("tanggal", 1))).alias("tanggal"),
        col("kelas_id").alias("from_kelas_id"),
    )
    drops = stage(drops.distinct()).rows
    adds = semi_join(lines.where(trim_upper_action() == ADD), drops, join_keys)
    adds = stage(
        adds.select(*join_keys, col("kelas_id").alias("to_kelas_id")).distinct()
    ).rows
    swaps = (
        blocked_join(drops, adds, join_keys)
        .where("from_kelas_id != to_kelas_id")
        .groupBy("from_kelas_id", "to_kelas_id")
        .agg(count_distinct("frs_id").alias("plans"))
    )
    course_codes = get_section_course_codes(source)
    swaps_with_codes = lookup_join(
        swaps, course_codes.toDF("from_kelas_id", "from_code"), "from_kelas_id"
    )
    swaps_with_codes = lookup_join(
        swaps_with_codes, course_codes.toDF("to_kelas_id", "to_code"), "to_kelas_id"
    )
    same_course = flag(col("from_code") == col("to_code"))
    return swaps_with_codes.select(*swaps.columns, same_course.alias("same_course"))


def course_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find course pairs that co-occur in two or more plans, to help avoid timetable clashes."""
    enrolments = count_course_actions(ParquetSource(spark, source_dir)).where(
        "adds > drops"
    )
    enrolments = stage(enrolments.select("frs_id", "kode_mata_kuliah")).rows
    total_plans = enrolments.agg(count_distinct("frs_id").cast("double")).scalar()
    pairs = find_repeated_pairs(enrolments, "frs_id", "kode_mata_kuliah").toDF(
        "course_a", "course_b", "plans_both", "plans_a", "plans_b"
    )
    count_product = col("plans_a").cast("double") * col("plans_b")
    return pairs.withColumn("lift", col("plans_both") * total_plans / count_product)
