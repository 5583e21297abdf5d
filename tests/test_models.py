"""Test the models for holdout accuracy, target leakage and robustness to messy or empty input."""

from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, expr, lit, struct, when

from starloom import models, schemas
from starloom.models import (
    anomalies,
    forecasts,
    recommendations,
    risks,
    segments,
    staff,
)
from starloom.plans.reports.sql import ADD_COUNT, COURSE_LINES, DROP_COUNT
from starloom.sources.extracts import ParquetSource
from tests.messy_source import messy_tables
from tests.support import (
    assert_tables_equal,
    create_df,
    collect_sorted_rows,
    run_sql,
    arrow_to_tuples,
    write_source_tables,
)

COURSES_TAKEN_SQL = f"""
SELECT nrp, kode_mata_kuliah, tanggal < DATE '2025-07-01' AS earlier
FROM {COURSE_LINES} JOIN frs ON id = frs_id
WHERE nrp NOTNULL AND tanggal NOTNULL GROUP BY ALL HAVING {ADD_COUNT} > 0"""

# For each job: SQL for the exact rows and columns, and the valid range of the predicted column.
GROUND_TRUTH = {
    "cancellation_risk": (
        """SELECT id AS frs_id, EXISTS (FROM pembatalan_frs r WHERE r.frs_id = id)::INT AS cancelled
        FROM frs WHERE tanggal_disetujui >= DATE '2025-01-01'""",
        (0, 1),
    ),
    "drop_risk": (
        f"""SELECT frs_id, kelas_id, ({DROP_COUNT} > 0)::INT AS dropped
        FROM detail_frs JOIN frs p ON p.id = frs_id JOIN kelas k ON k.id = kelas_id
        WHERE tanggal_disetujui >= DATE '2025-01-01' GROUP BY ALL HAVING {ADD_COUNT} > 0""",
        (0, 1),
    ),
    "semester_grade_forecast": (
        """SELECT nrp, max(semester) AS semester, arg_max(mean, semester) AS actual_mean
        FROM (SELECT nrp, semester, avg(nilai) AS mean FROM nilai_mahasiswa
              WHERE nilai BETWEEN 0 AND 4 AND nrp NOTNULL AND semester NOTNULL GROUP BY ALL)
        GROUP BY nrp HAVING count(*) > 1""",
        (0, 4),
    ),
    "course_demand_forecast": (
        f"""SELECT kode_mata_kuliah,
            count(DISTINCT frs_id) FILTER (year(tanggal) = 2025 AND month(tanggal) > 6)
                AS actual_plans,
            count(DISTINCT frs_id) FILTER (year(tanggal) = 2024 AND month(tanggal) > 6)
                AS last_year_plans
        FROM (SELECT kode_mata_kuliah, frs_id, tanggal FROM {COURSE_LINES}
              GROUP BY ALL HAVING {ADD_COUNT} > 0)
        GROUP BY ALL HAVING min(tanggal) < DATE '2025-07-01'""",
        (0, 1e9),
    ),
    "student_segments": (
        f"""SELECT * FROM (
            SELECT nrp, avg(nilai) AS mean_grade FROM nilai_mahasiswa
            WHERE nilai BETWEEN 0 AND 4 GROUP BY nrp)
        JOIN (
            SELECT nrp, count(frs_id) / count(*) AS drop_share, count(paid) / count(*) AS paid_share
            FROM frs
            LEFT JOIN (SELECT frs_id FROM detail_frs GROUP BY ALL HAVING {DROP_COUNT} > 0) ON frs_id = id
            LEFT JOIN (SELECT DISTINCT nrp, semester, 1 AS paid FROM pembayaran)
                 USING (nrp, semester)
            GROUP BY nrp
        ) USING (nrp)""",
        (0, 4),
    ),
}


@pytest.fixture(scope="module")
def sample(spark, larger_sample_dir):
    return ParquetSource(spark, larger_sample_dir)


@pytest.fixture(scope="module", params=["messy", "empty"])
def odd_dir(request, tmp_path_factory):
    tables = messy_tables() if request.param == "messy" else {}
    return write_source_tables(tmp_path_factory.mktemp(request.param), tables)


def compute_roc_auc(rows):
    labels, scores = np.array([row[-2:] for row in rows]).T
    score_diffs = scores[labels == 1, None] - scores[labels == 0]
    return (score_diffs > 0).mean() + (score_diffs == 0).mean() / 2


def exclude_scored_plan_rows(source, spec, condition):
    scored_plans_df = source.read(schemas.PLANS).where(
        col("tanggal_disetujui") >= risks.SCORING_START_DATE
    )
    join_condition = (col("frs_id") == col("id")) & condition
    return source.replacing(
        spec, source.read(spec).join(scored_plans_df, join_condition, "left_anti")
    )


def get_predictions(rows):
    return [row[-1] for row in rows]


@pytest.mark.parametrize("name", GROUND_TRUTH)
def test_output_matches_ground_truth_on_messy_or_empty_input(spark, odd_dir, name):
    query, (low, high) = GROUND_TRUTH[name]
    result = getattr(models, name)(spark, odd_dir).toArrow()
    assert_tables_equal(
        result.remove_column(result.num_columns - 1), run_sql(odd_dir, query)
    )
    assert all(low <= value <= high for value in result.columns[-1].to_pylist())


def test_cancellation_risk(sample):
    result = risks.score_cancellations(sample)
    rows = collect_sorted_rows(result.rows)
    assert result.quality["auc"] == pytest.approx(compute_roc_auc(rows))
    assert result.quality["auc"] >= 0.65
    masked_source = exclude_scored_plan_rows(sample, schemas.CANCELLATIONS, lit(True))
    masked_rows = collect_sorted_rows(risks.score_cancellations(masked_source).rows)
    assert get_predictions(masked_rows) == pytest.approx(
        get_predictions(rows), abs=2e-6
    )


def test_drop_risk(sample):
    rows = collect_sorted_rows(risks.score_drops(sample).rows)
    assert compute_roc_auc(rows) >= 0.68
    masked_source = exclude_scored_plan_rows(
        sample, schemas.LINES, col("action").ilike("%drop%")
    )
    masked_rows = collect_sorted_rows(risks.score_drops(masked_source).rows)
    assert get_predictions(masked_rows) == pytest.approx(
        get_predictions(rows), abs=2e-6
    )


def test_grade_forecast(sample):
    forecast = forecasts.forecast_grades(sample)
    actual, predicted = np.array(
        [row[2:] for row in collect_sorted_rows(forecast.rows)]
    ).T
    assert np.sqrt(np.mean((actual - predicted) ** 2)) <= 0.75 * actual.std()
    grades_df = sample.read(schemas.GRADES).join(
        forecast.rows, ["nrp", "semester"], "left"
    )
    is_held_out = col("actual_mean").isNotNull() & col("nilai").between(0, 4)
    masked_df = grades_df.withColumn(
        "nilai", when(is_held_out, 0.0).otherwise(col("nilai"))
    )
    masked_rows = collect_sorted_rows(
        forecasts.forecast_grades(sample.replacing(schemas.GRADES, masked_df)).rows
    )
    assert get_predictions(masked_rows) == pytest.approx(predicted, abs=2e-6)


def test_demand_forecast(sample):
    rows = collect_sorted_rows(forecasts.forecast_demand(sample).rows)
    actual, last_year, forecast = np.array([row[1:] for row in rows]).T
    assert abs(forecast - actual).sum() < abs(last_year - actual).sum()
    masked_source = sample.where(
        schemas.LINES, col("tanggal") < forecasts.NEXT_TERM_START
    )
    assert get_predictions(
        collect_sorted_rows(forecasts.forecast_demand(masked_source).rows)
    ) == get_predictions(rows)


def test_oldest_term_affects_demand_forecast(sample):
    downsampled = sample.where(
        schemas.LINES, expr("tanggal >= '2020-01-01' OR kelas_id % 2 = 0")
    )
    baseline_rows, downsampled_rows = (
        collect_sorted_rows(forecasts.forecast_demand(s).rows)
        for s in (sample, downsampled)
    )
    baseline_forecast = {row[0]: row[-1] for row in baseline_rows}
    assert (
        max(abs(row[-1] - baseline_forecast[row[0]]) for row in downsampled_rows) > 0.01
    )


def validate_and_compute_hit_rate(source_dir, recommendation_rows):
    """Validate each student's recommendations and return the hit rate on held-out courses."""
    history = defaultdict(set)
    holdout = defaultdict(set)
    recs_by_student = defaultdict(list)
    for student, course, is_before_cutoff in arrow_to_tuples(
        run_sql(source_dir, COURSES_TAKEN_SQL)
    ):
        (history if is_before_cutoff else holdout)[student].add(course)
    for student, *recommendation in recommendation_rows:
        recs_by_student[student].append(recommendation)
    known_courses = set().union(*history.values())
    hits = []
    assert set(recs_by_student) <= set(history)
    for student, taken_courses in history.items():
        ranks, courses, scores = (
            zip(*recs_by_student[student]) if recs_by_student[student] else ((), (), ())
        )
        assert list(ranks) == list(
            range(1, min(10, len(known_courses - taken_courses)) + 1)
        )
        assert len(set(courses) & (known_courses - taken_courses)) == len(ranks)
        assert list(scores) == sorted(scores, reverse=True)
        if holdout[student] - taken_courses:
            hits.append(bool(holdout[student] & set(courses)))
    return np.mean(hits) if hits else None


def test_recommendations(sample, warehouse):
    result = recommendations.recommend_courses(sample, warehouse)
    rows = collect_sorted_rows(result.rows)
    assert result.quality["hit_rate"] == pytest.approx(
        validate_and_compute_hit_rate(sample.folder, rows)
    )
    assert result.quality["hit_rate"] >= 0.6
    masked_source = sample.where(
        schemas.LINES, col("tanggal") < forecasts.NEXT_TERM_START
    )
    assert (
        collect_sorted_rows(
            recommendations.recommend_courses(masked_source, warehouse).rows
        )
        == rows
    )


def test_recommendations_on_messy_or_empty_input(spark, odd_dir):
    validate_and_compute_hit_rate(
        odd_dir, collect_sorted_rows(models.course_recommendations(spark, odd_dir))
    )


def test_students_who_took_popular_courses_get_full_recommendation_lists(
    spark, tmp_path
):
    courses_by_student = {
        1: range(60),
        2: range(55),
        3: range(0, 60, 2),
        4: range(30),
        5: [59],
    }
    tables = {
        schemas.SECTIONS: [(n, f"C{n:02d}", "A", None, None) for n in range(60)],
        schemas.PLANS: [(student, student, 1, None) for student in courses_by_student],
        schemas.LINES: [
            (s, n, "ADD", "2024-02-01")
            for s in courses_by_student
            for n in courses_by_student[s]
        ],
    }
    source_dir = write_source_tables(tmp_path, tables)
    validate_and_compute_hit_rate(
        source_dir,
        collect_sorted_rows(models.course_recommendations(spark, source_dir)),
    )


def test_sparse_peer_courses_outrank_globally_popular_courses(spark, tmp_path):
    # Course 0 is followed by courses 1-120. Unrelated students make 200-214 the most popular.
    lines = [(student, 0, "2024-02-01") for student in range(121)]
    lines += [(student, student, "2024-08-01") for student in range(1, 121)]
    lines += [
        (student, n, "2024-08-01")
        for student in range(200, 205)
        for n in range(200, 215)
    ]
    tables = {
        schemas.SECTIONS: [(n, f"{n:03d}", "A", None, None) for n in range(215)],
        schemas.PLANS: [(student, student, 1, None) for student in range(205)],
        schemas.LINES: [(student, n, "ADD", day) for student, n, day in lines],
    }
    recommendations_df = models.course_recommendations(
        spark, write_source_tables(tmp_path, tables)
    )
    assert [
        int(row[2]) for row in collect_sorted_rows(recommendations_df.where("nrp = 0"))
    ] == list(range(1, 11))


def test_segments_explain_at_least_half_of_variance(spark, larger_sample_dir):
    rows = np.array(
        [
            row[1:]
            for row in collect_sorted_rows(
                models.student_segments(spark, larger_sample_dir)
            )
        ]
    )
    features = rows[:, :3] / rows[:, :3].std(axis=0)
    labels = rows[:, 3]
    inertia = sum(
        features[labels == n].var(axis=0).sum() * (labels == n).sum() for n in range(5)
    )
    assert set(labels) == set(range(5))
    assert inertia <= 0.5 * features.var(axis=0).sum() * len(features)


def test_constant_features_do_not_affect_segments(spark):
    rows = [(n, n % 5, 0.1, 1.0) for n in range(50)]
    features_df = create_df(
        spark, rows, nrp="bigint", **dict.fromkeys(segments.FEATURE_COLUMNS, "double")
    )
    segmented_rows = collect_sorted_rows(segments.segment_students(features_df).rows)
    assert get_predictions(segmented_rows) == [n % 5 for n in range(50)]


def test_lecturers_link_despite_titles_and_typos(spark, tmp_path):
    # Fictional names, deliberately misspelt.
    advisors = [
        (1, "Dr. Budi Santoso, S.T., M.T.", "budi@example.org"),
        (2, "BUDI SANTOSO", " Budi@example.org"),
        (3, "Siti Rahayu phd", "siti.3@example.org"),
        (4, "Ir. Siti Rahayu", "siti.4@example.org"),
        (5, "José Wijaya", None),
        (6, "Ani Eka", "ani@example.org"),
        (7, None, None),
        (8, "Abudi Santos", "abudi@example.org"),
    ]
    expected_links = {
        "prof. dr.budi santoso skom mkom": (1, "same_name"),
        "budi santosa, ph.d": (1, "typo"),
        "budi sanotso": (1, "typo"),
        "budi sintosa, ph.d": (1, "spelling_group"),
        "proof. jose wijaya": (5, "same_name"),
        "ir. siti rahayu": (4, "same_name"),
        "siti rahayu": (3, "same_name"),
        "ana eka": (None, "doubtful"),
        "tono": (None, "lecturer_only"),
        "dr tono st": (None, "lecturer_only"),
        "tim dosen": (None, "placeholder"),
    }
    sections = [
        (n, "IF1", "A", name, 1) for n, name in enumerate([*expected_links, None, " "])
    ]
    source_dir = write_source_tables(
        tmp_path, {schemas.ADVISORS: advisors, schemas.SECTIONS: sections}
    )
    rows = models.lecturer_advisor_linkage(spark, source_dir).collect()
    assert {
        r.spelling: (r.dosen_wali_id, r.link) for r in rows if r.spelling
    } == expected_links
    assert {row.dosen_wali_id for row in rows if row.link == "advisor_only"} == {
        6,
        7,
        8,
    }
    assert len({row.staff_id for row in rows if row.link == "lecturer_only"}) == 1
    assert {row.staff_id for row in rows} == {*range(1, 10), None}


def test_linkage_uses_full_names_and_leaves_ties_unlinked(spark, tmp_path):
    # Fictional names, deliberately misspelt.
    names = [
        "Santoso, Budi",
        "Santoso, Rina",
        "Siti Rahayu",
        "Andi Wijaya",
        "Ardi Wijaya",
    ]
    advisors = [
        (n, name, None) for n, name in enumerate([*names, "Dewi Lestari", "M. Ali"], 1)
    ]
    expected_links = {
        "santoso, rina, s.t.": (2, "same_name", 1),
        "budi santoso": (1, "same_name", 1),
        "santoso, joko": (None, "lecturer_only", None),
        "dr., siti rahayu": (3, "same_name", 1),
        "andi wijaya": (4, "same_name", 1),
        "aldi wijaya": (None, "doubtful", 2),
        "dewi lestari m.sc.": (6, "same_name", 1),
        "drg. hj. dewi lestari, s.h, m.hum": (6, "same_name", 1),
        "dr. m.ali": (7, "same_name", 1),
    }
    sections = [(n, "IF1", "A", name, 1) for n, name in enumerate(expected_links)]
    source_dir = write_source_tables(
        tmp_path, {schemas.ADVISORS: advisors, schemas.SECTIONS: sections}
    )
    rows = (
        models.lecturer_advisor_linkage(spark, source_dir)
        .dropna(subset="spelling")
        .collect()
    )
    assert {
        r.spelling: (r.dosen_wali_id, r.link, r.closest_names) for r in rows
    } == expected_links
    assert [row.closest_advisor_id for row in rows if row.link == "doubtful"] == [4]
    assert all(row.staff_id for row in rows)


def test_normalise_name_accepts_custom_titles(spark):
    normalised_name = staff.normalise_name(
        lit("ustad dewi lestari, cpa"), titles=["ustad", "cpa"]
    )
    assert collect_sorted_rows(spark.range(1).select(normalised_name)) == [
        ("dewilestari",)
    ]


def test_held_out_typos_link_to_correct_advisor(spark, sample, tmp_path):
    # Derive a lecturer name from each sample advisor by corrupting the seventh character.
    advisors = [
        row for row in collect_sorted_rows(sample.read(schemas.ADVISORS)) if row[1]
    ]
    name_by_id = {
        advisor_id: " ".join(name.lower().split()) for advisor_id, name, _ in advisors
    }
    name_by_typo = {f"{name[:6]}x{name[7:]}": name for name in name_by_id.values()}
    sections = [(n, "IF1", "A", typo, 1) for n, typo in enumerate(name_by_typo)]
    source_dir = write_source_tables(
        tmp_path, {schemas.ADVISORS: advisors, schemas.SECTIONS: sections}
    )
    rows = (
        models.lecturer_advisor_linkage(spark, source_dir)
        .dropna(subset="spelling")
        .collect()
    )
    assert (
        np.mean(
            [
                name_by_id.get(row.dosen_wali_id) == name_by_typo[row.spelling]
                for row in rows
            ]
        )
        >= 0.95
    )


def test_flags_only_injected_anomalies(spark):
    rng, counts_by_day = np.random.default_rng(0), {}
    for year, start_day in zip(range(2019, 2025), (3, 9, 5, 12, 7, 4), strict=True):
        for offset in range(30):
            row_count = int(rng.poisson((year - 2017) * 900 * 0.87**offset))
            day = date(year, 2, start_day) + timedelta(offset)
            counts_by_day[str(day)] = (row_count, rng.binomial(row_count, 0.02))
    partial_term_counts = {
        f"2024-08-1{offset}": int(7000 * 0.87**offset) for offset in range(4)
    }
    counts_by_day |= {
        day: (row_count, row_count // 50)
        for day, row_count in partial_term_counts.items()
    }
    counts_by_day["2021-02-25"] = (counts_by_day["2021-02-25"][0] * 4, 10)
    counts_by_day["2022-02-15"] = (counts_by_day["2022-02-15"][0], 600)
    counts_by_day["2004-02-05"] = counts_by_day["3024-02-05"] = (3, 0)
    del counts_by_day["2023-02-20"]
    counts_df = create_df(
        spark,
        [("lines", day, *values) for day, values in counts_by_day.items()],
        source_name="string",
        tanggal="date",
        n_rows="bigint",
        defect_rows="bigint",
    )
    flagged_df = anomalies.flag_anomalous_days(counts_df, date(2024, 8, 13)).where(
        "is_anomaly = 1"
    )
    assert collect_sorted_rows(flagged_df.select("tanggal", "finding")) == [
        ("2004-02-05", "stray_day"),
        ("2021-02-25", "too_many_rows"),
        ("2022-02-15", "too_many_defects"),
        ("2023-02-20", "too_few_rows"),
        ("3024-02-05", "stray_day"),
    ]


# Each case scales the line counts in a date range. Its high-volume days must get the given finding.
ANOMALY_CASES = {
    "flooded day": ("2025-08-12", "2025-08-12", 1000, "too_many_rows"),
    "doubled term": ("2025-07-01", "2025-12-31", 2, "too_many_rows"),
    "missing term": ("2023-01-01", "2023-06-30", 0, "too_few_rows"),
    "missing first day": ("2025-08-12", "2025-08-12", 0, "too_few_rows"),
    "stopped feed": ("2025-08-13", "2025-12-31", 0, "too_few_rows"),
}


@pytest.fixture(scope="module")
def findings_by_fault(sample):
    """Score the sample's daily line counts unmodified and with each fault injected."""
    counts = collect_sorted_rows(
        anomalies.daily_counts(sample).where("source_name = 'detail_frs'")
    )
    rows = [("none", *row[1:]) for row in counts]
    for fault, (start, end, factor, _) in ANOMALY_CASES.items():
        counts_with_scale = (
            (day, n, defects, factor if start <= day <= end else 1)
            for _, day, n, defects in counts
        )
        rows += [
            (fault, day, n * scale, defects * scale)
            for day, n, defects, scale in counts_with_scale
            if scale
        ]
    schema = dict(
        source_name="string", tanggal="date", n_rows="bigint", defect_rows="bigint"
    )
    scored_df = anomalies.flag_anomalous_days(create_df(sample.spark, rows, **schema))
    findings = defaultdict(dict)
    for fault, day, finding in collect_sorted_rows(
        scored_df.select("source_name", "tanggal", "finding")
    ):
        findings[fault][day] = finding
    return findings, {day: n for _, day, n, _ in counts}


@pytest.mark.parametrize("fault", ANOMALY_CASES)
def test_flags_faulty_delivery_without_changing_earlier_findings(
    findings_by_fault, fault
):
    (findings, volumes), (start, end, _, expected) = (
        findings_by_fault,
        ANOMALY_CASES[fault],
    )
    high_volume_days = [
        day for day, n in volumes.items() if start <= day <= end and n >= 200
    ]
    assert high_volume_days and [findings[fault][day] for day in high_volume_days] == [
        expected
    ] * len(high_volume_days)
    term_start = start[:5] + ("01" if start[5:] < "07" else "07")
    earlier_days = [day for day in findings["none"] if day < term_start]
    assert [findings[fault][day] for day in earlier_days] == [
        findings["none"][day] for day in earlier_days
    ]


def test_faulty_delivery_precision_and_recall_against_live_tables(sample):
    live_df = anomalies.daily_counts(sample).selectExpr(
        "source_name", "tanggal", "n_rows AS live"
    )
    scored_df = models.faulty_deliveries(sample.spark, sample.folder).join(
        live_df, live_df.columns[:2]
    )
    evaluation_df = scored_df.where(
        "live >= 100 AND expected_rows IS NOT NULL"
    ).selectExpr(
        "n_rows / live NOT BETWEEN 0.8 AND 1.25 OR defect_rows > 0.1 * n_rows",
        "is_anomaly = 1",
    )
    is_faulty, is_flagged = np.array(collect_sorted_rows(evaluation_df)).T
    assert is_flagged[is_faulty].mean() >= 0.85 and is_faulty[is_flagged].mean() >= 0.85


def test_anomaly_false_positive_rate_is_low(spark, larger_sample_dir):
    scored_df = models.load_anomaly_detection(spark, larger_sample_dir)
    normal_days_df = scored_df.where(col("tanggal").between("2019-07-01", "2025-12-31"))
    assert normal_days_df.agg(avg("is_anomaly")).first()[0] < 0.05


@pytest.mark.parametrize(
    ("job", "key"),
    [
        (models.load_anomaly_detection, ["source_name", "tanggal"]),
        (models.faulty_deliveries, ["source_name", "tanggal"]),
        (models.lecturer_advisor_linkage, ["staff_id", "spelling"]),
    ],
)
def test_output_keys_are_unique_on_messy_or_empty_input(spark, odd_dir, job, key):
    rows = collect_sorted_rows(job(spark, odd_dir).select(*key, struct("*")))
    assert len({row[:2] for row in rows}) == len(rows)
