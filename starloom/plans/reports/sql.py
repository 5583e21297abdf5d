"""Reference DuckDB SQL for the report jobs' expected output, with exact values for estimates."""

from starloom.functions.sql import (
    flag,
    normalise_upper,
    in_date_range,
    normalised_status,
    strip,
    term_columns,
    sum_if,
    round_two_decimals,
)
from starloom.plans.dimensions.sql import DIM_ADVISOR, DIM_DATE, DIM_STUDENT
from starloom.plans.facts import sql as facts

ADD_COUNT = f"count(*) FILTER ({normalise_upper('action')} = 'ADD')"
DROP_COUNT = f"count(*) FILTER ({normalise_upper('action')} = 'DROP')"

_APPROVAL_MEASURES = f"""count(*) FILTER (is_frs_disetujui = 1) AS approved_plans,
       {sum_if("jumlah_sks", "is_frs_disetujui = 1")} AS approved_credits"""

COURSE_LINES = f"""(
    SELECT l.*, {strip("k.kode_mata_kuliah")} AS kode_mata_kuliah
    FROM detail_frs l JOIN kelas k ON k.id = l.kelas_id
    WHERE k.kode_mata_kuliah NOTNULL AND frs_id NOTNULL)"""

_MILESTONES = f"""(
    SELECT frs_id, min(tanggal) AS submitted_at,
           min(tanggal) FILTER ({normalise_upper("status")} = 'DISETUJUI') AS approved_at
    FROM log_frs WHERE frs_id NOTNULL GROUP BY frs_id)"""

PAYMENT_TOTALS = """(
    SELECT nrp, semester, count(*) AS payments, min(tanggal_bayar) AS paid_day
    FROM pembayaran GROUP BY nrp, semester)"""

APPROVALS_BY_DEPARTMENT_TERM = facts.with_star_ctes(f"""
SELECT nama_jurusan, tahun, semester_akademik, count(*) AS plans, {_APPROVAL_MEASURES},
       approved_plans / plans AS approval_rate
FROM ({facts.approval_rows_sql()}) LEFT JOIN students USING (mahasiswa_id)
JOIN days ON waktu_id = waktu_persetujuan_id
GROUP BY nama_jurusan, tahun, semester_akademik""")

ENROLMENT_CUBE = f"""
SELECT grouping(nama_jurusan, tahun, semester_akademik)::INT AS rollup_level,
       nama_jurusan, tahun, semester_akademik, count(*) AS n_lines,
       {sum_if("is_drop")} AS drop_lines,
       {sum_if("sudah_bayar_flag")} AS paid_lines, {sum_if("sks_diambil", "is_drop = 0")} AS credits,
       count(DISTINCT mahasiswa_id) AS students
FROM ({facts.FACT_ENROLMENT_PER_LINE})
LEFT JOIN ({DIM_STUDENT}) USING (mahasiswa_id) JOIN ({DIM_DATE}) USING (waktu_id)
GROUP BY CUBE (nama_jurusan, tahun, semester_akademik) HAVING count(*) > 0"""

STUDENT_TERM_DRILL_ACROSS = facts.with_star_ctes(f"""
SELECT nrp, tahun, semester_akademik, count(is_drop) AS enrolment_rows, {_APPROVAL_MEASURES},
       count(waktu_pengajuan_id) AS cancellations,
       {sum_if("jumlah_add")} AS adds, {sum_if("jumlah_drop")} AS drops
FROM (
    ({facts.enrolment_rows()}) UNION ALL BY NAME ({facts.approval_rows_sql()})
    UNION ALL BY NAME ({facts.cancellation_rows_sql()}) UNION ALL BY NAME ({facts.change_rows_sql()})) f
JOIN students USING (mahasiswa_id)
JOIN days d ON d.waktu_id = coalesce(f.waktu_id, waktu_persetujuan_id, waktu_pengajuan_id)
GROUP BY nrp, tahun, semester_akademik""")

CANCELLATIONS_BY_GRADE_BAND = facts.with_star_ctes(f"""
SELECT nama_jurusan, floor(ipk_terakhir * 2) / 2 AS grade_band, count(*) AS requests,
       count(DISTINCT mahasiswa_id) AS students,
       count(*) FILTER (lama_verifikasi_pembatalan < 0) AS after_approval,
       avg(lama_verifikasi_pembatalan) AS mean_days,
       median(lama_verifikasi_pembatalan::DOUBLE) AS median_days
FROM ({facts.cancellation_rows_sql()}) LEFT JOIN students USING (mahasiswa_id)
GROUP BY nama_jurusan, grade_band""")

ADVISOR_WORKLOAD = f"""
SELECT *, rank() OVER (PARTITION BY tahun, semester_akademik ORDER BY plans DESC) AS load_rank
FROM (
    SELECT dosen_wali_id, nama, {term_columns("tanggal")}, count(*) AS plans,
           count(DISTINCT mahasiswa_id) AS students, {_APPROVAL_MEASURES}
    FROM ({facts.FACT_APPROVAL_PER_PLAN}) JOIN ({DIM_ADVISOR}) USING (dosen_wali_id)
    GROUP BY ALL)"""

PLAN_LIFECYCLE = f"""
SELECT id AS frs_id, nrp, semester,
       (SELECT min(tanggal) FROM detail_frs WHERE frs_id = id) AS first_line_day,
       (SELECT max(tanggal) FROM detail_frs WHERE frs_id = id) AS last_line_day,
       submitted_at, approved_at, paid_day, cancel_day,
       floor(epoch(approved_at - submitted_at) / 86400)::INT AS days_to_approval,
       floor(epoch(cancel_day::TIMESTAMP - approved_at) / 86400)::INT AS days_to_cancel
FROM frs LEFT JOIN {_MILESTONES} m ON m.frs_id = id LEFT JOIN {PAYMENT_TOTALS} USING (nrp, semester)
LEFT JOIN (SELECT frs_id, min(tanggal_pengajuan) AS cancel_day FROM pembatalan_frs GROUP BY ALL) c
       ON c.frs_id = id"""

DECISION_TRANSITIONS = f"""
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT frs_id) AS plans,
       avg(gap) AS mean_hours, max(gap) AS max_hours
FROM (
    SELECT frs_id, label AS from_status, lead(label) OVER w AS to_status,
           epoch(lead(tanggal) OVER w - tanggal) / 3600 AS gap
    FROM (SELECT DISTINCT frs_id, tanggal, {normalised_status("status")} AS label
          FROM log_frs WHERE frs_id NOTNULL AND tanggal NOTNULL)
    WINDOW w AS (PARTITION BY frs_id ORDER BY tanggal, label))
WHERE to_status NOTNULL GROUP BY from_status, to_status"""

UNPAID_APPROVED_PLANS = f"""
WITH held AS (
    SELECT frs_id, sum(sks)::BIGINT AS credits
    FROM (SELECT frs_id, kelas_id FROM detail_frs GROUP BY ALL HAVING {ADD_COUNT} > {DROP_COUNT})
    JOIN kelas ON id = kelas_id JOIN mata_kuliah USING (kode_mata_kuliah) GROUP BY frs_id)
SELECT id AS frs_id, nrp, semester,
       CASE WHEN paid_day NOTNULL THEN 'late' WHEN payments > 0 THEN 'undated' ELSE 'unpaid' END
           AS payment_state,
       (paid_day - tanggal_disetujui)::INT AS days_late,
       {flag("id IN (SELECT frs_id FROM pembatalan_frs)")} AS cancelled,
       coalesce(credits, 0) AS credits_held
FROM frs LEFT JOIN {PAYMENT_TOTALS} USING (nrp, semester) LEFT JOIN held ON held.frs_id = id
WHERE tanggal_disetujui NOTNULL AND (paid_day <= tanggal_disetujui) IS NOT TRUE"""

GRADE_PROGRESS = f"""
SELECT t.nrp, semester, nama_jurusan, n_grades, semester_mean, {facts.prior_grade_sql("t")},
       rank() OVER (PARTITION BY nama_jurusan, semester ORDER BY semester_mean DESC)
           AS department_rank
FROM (
    SELECT nrp, semester, count(*) AS n_grades, {round_two_decimals("avg(nilai)")} AS semester_mean
    FROM nilai_mahasiswa WHERE nrp NOTNULL AND semester NOTNULL AND isfinite(nilai)
    GROUP BY nrp, semester) t
LEFT JOIN ({DIM_STUDENT}) s ON s.nrp = t.nrp::VARCHAR"""

COHORT_RETENTION = f"""
WITH dated AS (
    SELECT nrp, semester, year(tanggal_disetujui) * 2 + (month(tanggal_disetujui) - 1) // 6 AS half
    FROM frs WHERE nrp NOTNULL AND {in_date_range("tanggal_disetujui")}),
cohorts AS (
    SELECT nrp, min(half) AS cohort, count(*) OVER (PARTITION BY min(half)) AS cohort_size
    FROM dated WHERE semester = 1 GROUP BY nrp)
SELECT (cohort // 2)::INT AS cohort_year, ['Genap', 'Ganjil'][cohort % 2 + 1] AS cohort_half,
       (half - cohort)::INT AS terms_since, count(DISTINCT nrp) AS students, cohort_size,
       students / cohort_size AS retention
FROM dated JOIN cohorts USING (nrp) WHERE half >= cohort GROUP BY cohort, half, cohort_size"""

SECTION_FILL = f"""
SELECT kelas_id, tahun, semester_akademik, count(*) AS applicants,
       count(*) FILTER (adds > drops) AS seats_held, kapasitas,
       CASE WHEN kapasitas > 0 THEN seats_held / kapasitas END AS fill_rate,
       {flag("seats_held > kapasitas")} AS overbooked
FROM (
    SELECT frs_id, kelas_id, kapasitas, {term_columns("tanggal_disetujui")},
           {ADD_COUNT} AS adds, {DROP_COUNT} AS drops
    FROM detail_frs JOIN frs p ON p.id = frs_id JOIN kelas k ON k.id = kelas_id
    WHERE {in_date_range("tanggal_disetujui")} GROUP BY ALL)
WHERE adds > 0 GROUP BY kelas_id, tahun, semester_akademik, kapasitas"""

SECTION_DAILY_SEATS = f"""
WITH daily AS (
    SELECT kelas_id, tanggal, kapasitas, {term_columns("tanggal")}, {ADD_COUNT} AS adds, {DROP_COUNT} AS drops
    FROM detail_frs JOIN kelas ON id = kelas_id
    WHERE tanggal NOTNULL AND {normalise_upper("action")} IN ('ADD', 'DROP') GROUP BY ALL),
running AS (
    SELECT *, (sum(adds - drops) OVER w)::BIGINT AS balance FROM daily
    WINDOW w AS (PARTITION BY kelas_id, tahun, semester_akademik ORDER BY tanggal))
SELECT kelas_id, tanggal, adds, drops, balance, max(balance) OVER w AS peak_balance,
       kapasitas - balance AS seats_left
FROM running WINDOW w AS (PARTITION BY kelas_id, tahun, semester_akademik ORDER BY tanggal)"""

TOP_DROPPED_COURSES = f"""
WITH taken AS (
    SELECT frs_id, kode_mata_kuliah, {term_columns("tanggal_disetujui")}, {ADD_COUNT} AS adds, {DROP_COUNT} AS drops
    FROM {COURSE_LINES} JOIN frs ON id = frs_id WHERE {in_date_range("tanggal_disetujui")} GROUP BY ALL),
counted AS (
    SELECT tahun, semester_akademik, kode_mata_kuliah, count(*) AS plans,
           count(*) FILTER (drops >= adds) AS dropped_plans
    FROM taken WHERE adds > 0 GROUP BY ALL)
SELECT tahun, semester_akademik, (row_number() OVER w)::INT AS drop_rank, kode_mata_kuliah,
       plans, dropped_plans, dropped_plans / plans AS drop_rate
FROM counted WHERE dropped_plans > 0
WINDOW w AS (PARTITION BY tahun, semester_akademik ORDER BY dropped_plans DESC, kode_mata_kuliah)
QUALIFY drop_rank <= 10"""

SECTION_SWAPS = f"""
WITH acts AS (
    SELECT DISTINCT frs_id, kelas_id, tanggal, {normalise_upper("action")} AS act,
           {strip("kode_mata_kuliah")} AS code
    FROM detail_frs JOIN kelas ON id = kelas_id)
SELECT d.kelas_id AS from_kelas_id, a.kelas_id AS to_kelas_id, count(DISTINCT frs_id) AS plans,
       {flag("d.code = a.code")} AS same_course
FROM acts d JOIN acts a USING (frs_id)
WHERE d.act = 'DROP' AND a.act = 'ADD' AND d.kelas_id <> a.kelas_id
  AND a.tanggal - d.tanggal IN (0, 1)
GROUP BY ALL"""

COURSE_PAIRS = f"""
WITH held AS (
    SELECT frs_id, kode_mata_kuliah AS code, count(*) OVER (PARTITION BY kode_mata_kuliah) AS plans
    FROM {COURSE_LINES} GROUP BY frs_id, kode_mata_kuliah HAVING {ADD_COUNT} > {DROP_COUNT})
SELECT a.code AS course_a, b.code AS course_b, count(*) AS plans_both,
       a.plans AS plans_a, b.plans AS plans_b,
       count(*) * (SELECT count(DISTINCT frs_id) FROM held) / (a.plans * b.plans) AS lift
FROM held a JOIN held b USING (frs_id) WHERE a.code < b.code
GROUP BY a.code, b.code, a.plans, b.plans HAVING count(*) >= 2"""

EXACT_DISTINCT_STUDENTS = f"""
SELECT kode_mata_kuliah, tahun, count(DISTINCT nrp) AS students
FROM (SELECT *, year(tanggal)::INT AS tahun FROM {COURSE_LINES} JOIN frs ON id = frs_id)
WHERE tanggal NOTNULL AND nrp NOTNULL AND {normalise_upper("action")} = 'ADD'
GROUP BY CUBE (kode_mata_kuliah, tahun) HAVING count(*) > 0"""

EXACT_TURNAROUND_WAITS = f"""
SELECT {term_columns("approved_at")}, list_sort(list(epoch(approved_at - submitted_at) / 3600)) AS waits
FROM {_MILESTONES} WHERE approved_at NOTNULL GROUP BY ALL"""

EXACT_SECTION_LINES = """
SELECT *, (sum(n_lines) OVER (PARTITION BY tahun))::BIGINT AS year_lines
FROM (SELECT year(tanggal)::INT AS tahun, kelas_id, count(*) AS n_lines
      FROM detail_frs WHERE tanggal NOTNULL AND kelas_id NOTNULL GROUP BY ALL)"""
