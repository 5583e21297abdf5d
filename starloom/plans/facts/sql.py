"""What the fact jobs return with their default dates, stated in DuckDB SQL.

The statements build every pair that the jobs avoid building. They leave out a fact's own key,
which may be assigned in any order. The ``*_rows`` fragments read the dimensions ``students``,
``courses``, ``actions`` and ``days``.
"""

from starloom.functions.sql import (
    flag,
    normalise_upper,
    in_date_range,
    sum_if,
    round_two_decimals,
)
from starloom.plans.dimensions.sql import (
    DIM_ACTION,
    DIM_ADVISOR,
    DIM_COURSE,
    DIM_COURSE_INCREMENTAL,
    DIM_DATE,
    DIM_STUDENT,
    DIM_STUDENT_UPSERT,
    EARLIER_LOAD_SQL,
    OLD_DIM_COURSE,
    OLD_DIM_STUDENT,
    OLD_STUDENTS,
    clean_advisors_sql,
    clean_sections_sql,
    null_safe_equal_sql,
    section_key_match_sql,
)

EARLIER_LINES = f"(FROM detail_frs WHERE tanggal <= {EARLIER_LOAD_SQL})"
EARLIER_LOG = "(FROM log_frs WHERE tanggal < TIMESTAMP '2024-08-20 12:00:00')"
EARLIER_REQUESTS = (
    f"(FROM pembatalan_frs WHERE tanggal_pengajuan <= {EARLIER_LOAD_SQL})"
)

APPROVAL_FLAG = flag("upper(status) = 'DISETUJUI'") + " AS is_frs_disetujui"
DROP_FLAG = flag("upper(action) = 'DROP'") + " AS is_drop"


def with_star_ctes(query: str, days: str = DIM_DATE) -> str:
    return f"""
    WITH students AS ({DIM_STUDENT}), courses AS ({DIM_COURSE}), actions AS ({DIM_ACTION}),
         days AS ({days})
    SELECT * FROM ({query})"""


def latest_entries_sql(log: str) -> str:
    return f"""
    FROM {log} QUALIFY row_number() OVER (
        PARTITION BY frs_id ORDER BY tanggal DESC NULLS FIRST, status DESC NULLS LAST) = 1"""


def prior_grade_sql(plan: str) -> str:
    mean = f"""(
        SELECT avg(nilai) FROM nilai_mahasiswa g
        WHERE g.nrp = {plan}.nrp AND g.semester < {plan}.semester AND isfinite(nilai))"""
    return f"{round_two_decimals(mean)} AS ipk_terakhir"


def pooled_means_sql(rows: str) -> str:
    return f"""
    SELECT r.nrp, avg(nilai) AS mean FROM {rows} r
    JOIN nilai_mahasiswa g ON g.nrp = r.nrp AND g.semester < r.semester
    WHERE isfinite(nilai) GROUP BY r.nrp"""


def added_credits_sql(courses: str) -> str:
    return f"""
    SELECT frs_id, sum(sks)::BIGINT AS credits
    FROM detail_frs l JOIN kelas k ON k.id = l.kelas_id JOIN {courses} USING (kode_mata_kuliah)
    WHERE action = 'ADD' GROUP BY frs_id"""


def enrolment_candidates_sql(lines: str = "detail_frs") -> str:
    return f"""
    WITH lined AS (
        SELECT p.*, action, mata_kuliah_id, sks
        FROM {lines} l JOIN frs p ON p.id = l.frs_id
        LEFT JOIN kelas k ON k.id = l.kelas_id LEFT JOIN courses USING (kode_mata_kuliah))
    SELECT mahasiswa_id, mata_kuliah_id, waktu_id, sks AS sks_diambil,
           {round_two_decimals("mean")} AS ipk_terakhir, {flag("b.nrp IS NOT NULL")} AS sudah_bayar_flag,
           {DROP_FLAG}, tanggal_disetujui AS tanggal
    FROM lined l
    LEFT JOIN ({pooled_means_sql("lined")}) m ON m.nrp = l.nrp
    LEFT JOIN students s ON s.nrp = l.nrp::VARCHAR
    LEFT JOIN pembayaran b ON b.nrp = l.nrp AND b.semester = l.semester
    LEFT JOIN days d ON d.tanggal = l.tanggal_disetujui"""


def enrolment_rows(lines: str = "detail_frs") -> str:
    return f"SELECT * EXCLUDE (tanggal) FROM ({enrolment_candidates_sql(lines)}) WHERE waktu_id NOTNULL"


def approval_candidates_sql(log: str = "log_frs") -> str:
    return f"""
    SELECT mahasiswa_id, m.dosen_wali_id, waktu_id AS waktu_persetujuan_id, {APPROVAL_FLAG},
           coalesce(credits, 0) AS jumlah_sks, e.tanggal::DATE AS tanggal
    FROM frs p
    LEFT JOIN ({latest_entries_sql(log)}) e ON e.frs_id = p.id
    LEFT JOIN ({added_credits_sql("courses")}) c ON c.frs_id = p.id
    LEFT JOIN mahasiswa m ON m.nrp = p.nrp
    LEFT JOIN students s ON s.nrp = p.nrp::VARCHAR
    LEFT JOIN days d ON d.tanggal = e.tanggal::DATE"""


def approval_rows_sql(log: str = "log_frs") -> str:
    return f"""
    SELECT * EXCLUDE (tanggal) FROM ({approval_candidates_sql(log)})
    WHERE waktu_persetujuan_id NOTNULL"""


def valid_requests_sql(requests: str = "pembatalan_frs") -> str:
    return f"""
    SELECT *, (tanggal_disetujui - tanggal_pengajuan)::INT AS lama_verifikasi_pembatalan
    FROM {requests} r JOIN frs p ON p.id = r.frs_id
    WHERE {in_date_range("tanggal_pengajuan")} AND {in_date_range("tanggal_disetujui")}"""


def cancellation_rows_sql(requests: str = "pembatalan_frs") -> str:
    return f"""
    WITH kept AS ({valid_requests_sql(requests)})
    SELECT mahasiswa_id, a.waktu_id AS waktu_pengajuan_id, b.waktu_id AS waktu_verifikasi_id,
           {round_two_decimals("mean")} AS ipk_terakhir, lama_verifikasi_pembatalan
    FROM kept k
    JOIN days a ON a.tanggal = k.tanggal_pengajuan JOIN days b ON b.tanggal = k.tanggal_disetujui
    LEFT JOIN ({pooled_means_sql("kept")}) m ON m.nrp = k.nrp
    LEFT JOIN students s ON s.nrp = k.nrp::VARCHAR"""


def change_rows_sql(lines: str = "detail_frs") -> str:
    return f"""
    WITH combined AS (
        SELECT l.*, mata_kuliah_id, sks, mahasiswa_id, semester, status_perubahan_kelas_id,
               waktu_id,
               CASE WHEN mahasiswa_id NOTNULL AND mata_kuliah_id NOTNULL AND semester NOTNULL
                    THEN {normalise_upper("action")} END AS counted
        FROM {lines} l
        LEFT JOIN kelas k ON k.id = l.kelas_id LEFT JOIN courses USING (kode_mata_kuliah)
        LEFT JOIN frs p ON p.id = l.frs_id LEFT JOIN students s ON s.nrp = p.nrp::VARCHAR
        LEFT JOIN actions a ON {normalise_upper("a.status")} = {normalise_upper("action")}
        LEFT JOIN days d ON d.tanggal = l.tanggal)
    SELECT mata_kuliah_id, mahasiswa_id, status_perubahan_kelas_id, waktu_id,
           count(*) FILTER (counted = 'DROP') OVER w AS jumlah_drop,
           count(*) FILTER (counted = 'ADD') OVER w AS jumlah_add,
           jumlah_add * coalesce(sks, 0) AS sks_setelah_perubahan
    FROM combined
    WINDOW w AS (PARTITION BY mahasiswa_id, mata_kuliah_id, semester)
    QUALIFY row_number() OVER (
        w ORDER BY tanggal NULLS FIRST, frs_id NULLS FIRST, kelas_id NULLS FIRST,
                   action NULLS FIRST, status_perubahan_kelas_id NULLS FIRST) = 1"""


def new_rows_sql(rows: str, stored: str = "stored") -> str:
    key = null_safe_equal_sql("r", "s", "mahasiswa_id", "mata_kuliah_id", "waktu_id")
    return f"FROM ({rows}) r ANTI JOIN {stored} s ON {key}"


def mark(date_key: str, stored: str = "stored") -> str:
    return f"(SELECT tanggal FROM days WHERE waktu_id = (SELECT max({date_key}) FROM {stored}))"


def incremental_entries_sql(stored: str = "stored") -> str:
    day = mark("waktu_persetujuan_id", stored)
    return f"(FROM log_frs WHERE {day} IS NULL OR tanggal::DATE > {day})"


def incremental_requests_sql(stored: str = "stored") -> str:
    day = mark("waktu_pengajuan_id", stored)
    return f"(FROM pembatalan_frs WHERE {day} IS NULL OR tanggal_pengajuan > {day})"


def _union_batches_sql(first: str, second: str) -> str:
    return with_star_ctes(f"""WITH stored AS ({first})
        SELECT *, 1 AS batch FROM stored UNION ALL SELECT *, 2 FROM ({second})""")


FACT_ENROLMENT = with_star_ctes(enrolment_rows())
FACT_APPROVAL = with_star_ctes(approval_rows_sql())
FACT_CANCELLATION = with_star_ctes(cancellation_rows_sql())
FACT_CHANGE = with_star_ctes(change_rows_sql())

FACT_ENROLMENT_INCREMENTAL = _union_batches_sql(
    enrolment_rows(EARLIER_LINES), new_rows_sql(enrolment_rows())
)
FACT_APPROVAL_INCREMENTAL = _union_batches_sql(
    approval_rows_sql(EARLIER_LOG), approval_rows_sql(incremental_entries_sql())
)
FACT_CANCELLATION_INCREMENTAL = _union_batches_sql(
    cancellation_rows_sql(EARLIER_REQUESTS),
    cancellation_rows_sql(incremental_requests_sql()),
)
FACT_CHANGE_INCREMENTAL = _union_batches_sql(
    change_rows_sql(EARLIER_LINES), new_rows_sql(change_rows_sql())
)

_IS_PAID = "EXISTS (FROM pembayaran b WHERE b.nrp = p.nrp AND b.semester = p.semester)"

FACT_ENROLMENT_PER_LINE = with_star_ctes(f"""
WITH own AS (
    SELECT k.id AS kelas_id, min(mata_kuliah_id) AS mata_kuliah_id
    FROM ({clean_sections_sql()}) k JOIN courses c ON {section_key_match_sql("k", "c")} GROUP BY k.id)
SELECT mahasiswa_id, mata_kuliah_id, waktu_id, sks AS sks_diambil, {prior_grade_sql("p")},
       {flag(_IS_PAID)} AS sudah_bayar_flag, {DROP_FLAG}
FROM detail_frs l JOIN frs p ON p.id = l.frs_id JOIN days d ON d.tanggal = p.tanggal_disetujui
LEFT JOIN own USING (kelas_id) LEFT JOIN courses USING (mata_kuliah_id)
LEFT JOIN students s ON s.nrp = p.nrp::VARCHAR""")

FACT_ENROLMENT_STABLE_APPEND = f"""
WITH enrolments AS (
    SELECT nrp, kode_mata_kuliah, nama_kelas, tanggal_disetujui, min(l.tanggal) AS first_day
    FROM detail_frs l JOIN frs p ON p.id = l.frs_id
    JOIN ({clean_sections_sql()}) k ON k.id = l.kelas_id
    WHERE nrp NOTNULL AND kode_mata_kuliah NOTNULL AND nama_kelas NOTNULL
      AND tanggal_disetujui NOTNULL
    GROUP BY ALL),
early AS (
    SELECT * FROM enrolments SEMI JOIN ({OLD_DIM_COURSE}) USING (kode_mata_kuliah, nama_kelas)
    WHERE first_day <= {EARLIER_LOAD_SQL}
      AND nrp IN (SELECT nrp FROM {OLD_STUDENTS} WHERE email LIKE '%@%')),
versions AS (
    SELECT DISTINCT kode_mata_kuliah, nama_kelas, row_effective_date
    FROM ({DIM_COURSE_INCREMENTAL}) WHERE current_row_flag = 'Current')
SELECT * EXCLUDE (first_day), {EARLIER_LOAD_SQL} AS version_date, 1 AS batch FROM early
UNION ALL
SELECT * EXCLUDE (first_day), 2
FROM (FROM enrolments EXCEPT FROM early) JOIN versions USING (kode_mata_kuliah, nama_kelas)
WHERE nrp IN (SELECT nrp FROM mahasiswa WHERE email LIKE '%@%')"""

FACT_APPROVAL_PER_PLAN = f"""
WITH advised AS (
    SELECT nrp, d.dosen_wali_id
    FROM (SELECT nrp, min(dosen_wali_id) AS id FROM mahasiswa GROUP BY nrp)
    JOIN ({clean_advisors_sql()}) a USING (id)
    JOIN ({DIM_ADVISOR}) d ON {null_safe_equal_sql("a", "d", "nama", "email")})
SELECT e.frs_id, mahasiswa_id, dosen_wali_id, tanggal::DATE AS tanggal, {APPROVAL_FLAG},
       coalesce(credits, 0) AS jumlah_sks
FROM frs p
JOIN ({latest_entries_sql(f"(FROM log_frs WHERE {in_date_range('tanggal::DATE')})")}) e ON e.frs_id = p.id
LEFT JOIN ({added_credits_sql("mata_kuliah")}) c ON c.frs_id = p.id
LEFT JOIN ({DIM_STUDENT}) s ON s.nrp = p.nrp::VARCHAR
LEFT JOIN advised a ON a.nrp = p.nrp"""

FACT_APPROVAL_UPSERT = f"""
SELECT frs_id, nrp, status, tanggal, {APPROVAL_FLAG},
       CASE WHEN was IS NULL THEN 'inserted' WHEN was < tanggal THEN 'updated' ELSE 'kept' END
           AS outcome
FROM ({latest_entries_sql("(FROM log_frs WHERE tanggal NOTNULL)")}) e JOIN frs p ON p.id = e.frs_id
LEFT JOIN (SELECT frs_id, max(tanggal) AS was FROM {EARLIER_LOG} GROUP BY frs_id) USING (frs_id)"""

LATE_STUDENT_KEY_REPAIR = f"""
SELECT id AS frs_id, p.nrp, semester, coalesce(s.mahasiswa_id, u.mahasiswa_id) AS mahasiswa_id,
       CASE WHEN s.nrp NOTNULL THEN 'on_time' WHEN u.nrp NOTNULL THEN 'repaired' ELSE 'unknown' END
           AS outcome
FROM frs p
LEFT JOIN ({OLD_DIM_STUDENT}) s ON s.nrp = p.nrp::VARCHAR
LEFT JOIN ({DIM_STUDENT_UPSERT}) u ON u.nrp = p.nrp::VARCHAR"""

FACT_CANCELLATION_LOOKBACK = f"""
WITH requests AS (
    SELECT DISTINCT *,
           CASE WHEN tanggal_pengajuan <= DATE '2024-08-31' AND tanggal_disetujui <= {EARLIER_LOAD_SQL}
                THEN 1 ELSE 2 END AS batch
    FROM ({valid_requests_sql()}))
SELECT frs_id, tanggal_pengajuan, nrp, {prior_grade_sql("r")}, lama_verifikasi_pembatalan, batch
FROM requests r
WHERE batch = 1 OR coalesce(
    tanggal_pengajuan >= (SELECT max(tanggal_pengajuan) - 30 FROM requests WHERE batch = 1),
    true)"""

FACT_CHANGE_MERGE = f"""
SELECT nrp, semester, kelas_id,
       count(*) FILTER ({normalise_upper("action")} = 'ADD') AS jumlah_add,
       count(*) FILTER ({normalise_upper("action")} = 'DROP') AS jumlah_drop,
       min(tanggal) AS first_day, max(tanggal) AS last_day,
       {sum_if("sks", normalise_upper("action") + " = 'ADD'")} AS sks_setelah_perubahan,
       CASE count(*) FILTER (tanggal <= {EARLIER_LOAD_SQL})
            WHEN count(*) THEN 'kept' WHEN 0 THEN 'inserted' ELSE 'updated' END AS outcome
FROM detail_frs l JOIN frs p ON p.id = l.frs_id JOIN kelas k ON k.id = l.kelas_id
LEFT JOIN mata_kuliah USING (kode_mata_kuliah)
WHERE nrp NOTNULL AND semester NOTNULL GROUP BY nrp, semester, kelas_id"""
