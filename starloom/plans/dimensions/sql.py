"""DuckDB reference queries for the expected output of the dimension jobs with default dates."""

from starloom.functions.sql import (
    capitalise,
    clean_text,
    compact_degrees,
    flag,
    in_date_range,
    proper_case,
    punctuate_degrees,
    strip,
    term_columns,
)

EARLIER_LOAD_SQL = "DATE '2024-08-20'"
LOAD_DATE_SQL = "DATE '2026-01-01'"

_FROM_EARLIER_EXTRACT = (
    f"FROM arsip_master WHERE tanggal_ekstrak = {EARLIER_LOAD_SQL} AND tabel ="
)
_SECTION_COLUMNS = "kelas_id AS id, kode_mata_kuliah, nama_kelas, dosen, kapasitas"
OLD_ADVISORS = (
    f"(SELECT dosen_wali_id AS id, nama, email {_FROM_EARLIER_EXTRACT} 'dosen_wali')"
)
OLD_STUDENTS = f"""(
    SELECT nrp, nama, email, jurusan_id, dosen_wali_id {_FROM_EARLIER_EXTRACT} 'mahasiswa' AND nrp NOTNULL)"""
OLD_SECTIONS = f"(SELECT {_SECTION_COLUMNS} {_FROM_EARLIER_EXTRACT} 'kelas')"
ARCHIVED_SECTIONS = f"""
    SELECT {_SECTION_COLUMNS}, tanggal_ekstrak AS dated FROM arsip_master WHERE tabel = 'kelas'"""


def null_safe_equal_sql(left: str, right: str, *columns: str) -> str:
    return " AND ".join(
        f"{left}.{column} IS NOT DISTINCT FROM {right}.{column}" for column in columns
    )


def section_key_match_sql(left: str, right: str) -> str:
    return null_safe_equal_sql(left, right, "kode_mata_kuliah", "nama_kelas")


def clean_advisors_sql(advisors: str = "dosen_wali") -> str:
    return f"""
    SELECT id, {compact_degrees("nama")} AS nama, lower({strip("email")}) AS email
    FROM {advisors}"""


def advisor_dimension_sql(advisors: str) -> str:
    return f"""
    SELECT row_number() OVER (ORDER BY min(id) NULLS FIRST, nama NULLS FIRST, email NULLS FIRST)
               AS dosen_wali_id, nama, email
    FROM ({clean_advisors_sql(advisors)}) GROUP BY nama, email"""


DIM_ADVISOR = advisor_dimension_sql("dosen_wali")

DIM_ADVISOR_INSERT_MISSING = f"""
WITH stored AS ({advisor_dimension_sql(OLD_ADVISORS)})
SELECT *, 0 AS inserted FROM stored
UNION ALL
SELECT (SELECT count(*) FROM stored) + row_number() OVER (ORDER BY dosen_wali_id), nama, email, 1
FROM ({DIM_ADVISOR}) live ANTI JOIN stored ON {null_safe_equal_sql("live", "stored", "email")}"""

DIM_ADVISOR_INCREMENTAL = f"""
WITH stored AS ({advisor_dimension_sql(OLD_ADVISORS)}),
live AS (
    FROM ({clean_advisors_sql()}) QUALIFY row_number() OVER (PARTITION BY email ORDER BY id) = 1),
changed AS (
    SELECT DISTINCT l.nama, l.email FROM live l JOIN stored s ON {null_safe_equal_sql("l", "s", "email")}
    WHERE {compact_degrees("l.nama")} IS DISTINCT FROM {compact_degrees("s.nama")}),
added AS (
    SELECT nama, email, 'replaced' AS outcome FROM changed
    UNION ALL
    SELECT nama, email, 'new' FROM live l ANTI JOIN stored s ON {null_safe_equal_sql("l", "s", "email")})
SELECT *, 'kept' AS outcome FROM stored s ANTI JOIN changed c ON {null_safe_equal_sql("s", "c", "email")}
UNION ALL
SELECT (SELECT count(*) FROM stored)
           + row_number() OVER (ORDER BY outcome DESC, email NULLS FIRST), *
FROM added"""

ADVISOR_KEY_CROSSWALK = f"""
SELECT s.dosen_wali_id AS old_key, s.nama AS old_nama, s.email,
       n.dosen_wali_id AS new_key, n.nama AS new_nama
FROM ({advisor_dimension_sql(OLD_ADVISORS)}) s
JOIN ({DIM_ADVISOR_INCREMENTAL}) n ON {null_safe_equal_sql("s", "n", "email")} AND outcome = 'replaced'"""


def student_dimension_sql(students: str, advisors: str) -> str:
    return f"""
    SELECT row_number() OVER (ORDER BY number) AS mahasiswa_id, number::VARCHAR AS nrp,
           nama, email, nama_jurusan, nama_dosen_wali
    FROM (
        FROM (
            SELECT s.nrp AS number, {proper_case("s.nama")} AS nama, lower({strip("s.email")}) AS email,
                   {proper_case("d.nama_jurusan")} AS nama_jurusan,
                   {punctuate_degrees("a.nama")} AS nama_dosen_wali
            FROM {students} s
            LEFT JOIN jurusan d USING (jurusan_id)
            LEFT JOIN {advisors} a ON a.id = s.dosen_wali_id
            WHERE contains(s.email, '@'))
        QUALIFY row_number() OVER (
            PARTITION BY number
            ORDER BY nama NULLS FIRST, email, nama_jurusan NULLS FIRST, nama_dosen_wali NULLS FIRST
        ) = 1)"""


DIM_STUDENT = student_dimension_sql("mahasiswa", "dosen_wali")
OLD_DIM_STUDENT = student_dimension_sql(OLD_STUDENTS, OLD_ADVISORS)

_ATTRIBUTES = ("nama", "email", "nama_jurusan", "nama_dosen_wali")

_STUDENT_CTES = f"WITH stored AS ({OLD_DIM_STUDENT}), live AS ({DIM_STUDENT})"

DIM_STUDENT_UPSERT = f"""
{_STUDENT_CTES}
SELECT s.mahasiswa_id, l.* EXCLUDE (mahasiswa_id),
       CASE WHEN {null_safe_equal_sql("s", "l", *_ATTRIBUTES)} THEN 'kept' ELSE 'updated' END AS outcome
FROM stored s JOIN live l ON s.nrp = l.nrp
UNION ALL
SELECT *, 'absent' FROM stored ANTI JOIN live USING (nrp)
UNION ALL
SELECT (SELECT count(*) FROM stored) + row_number() OVER (ORDER BY mahasiswa_id),
       * EXCLUDE (mahasiswa_id), 'inserted'
FROM live ANTI JOIN stored USING (nrp)"""

DIM_STUDENT_INCREMENTAL = f"""
SELECT * EXCLUDE (outcome), {flag("outcome = 'updated'")} AS updated
FROM ({DIM_STUDENT_UPSERT}) WHERE outcome <> 'inserted'"""

STUDENT_COLUMN_DIFF = _STUDENT_CTES + " UNION ALL".join(
    f"""
    SELECT nrp, '{column}' AS column_name, s.{column} AS old_value, l.{column} AS new_value
    FROM stored s JOIN live l USING (nrp) WHERE s.{column} IS DISTINCT FROM l.{column}"""
    for column in _ATTRIBUTES
)

DIM_STUDENT_HISTORY = f"""
WITH members AS (
    FROM (SELECT nrp, jurusan_id, dosen_wali_id, tanggal_ekstrak AS dated FROM arsip_master
          WHERE tabel = 'mahasiswa' AND nrp NOTNULL AND dated < {LOAD_DATE_SQL}
          UNION ALL SELECT nrp, jurusan_id, dosen_wali_id, {LOAD_DATE_SQL} FROM mahasiswa)
    QUALIFY row_number() OVER (
        PARTITION BY nrp, dated ORDER BY jurusan_id NULLS FIRST, dosen_wali_id NULLS FIRST) = 1),
starts AS (
    FROM members WINDOW w AS (PARTITION BY nrp ORDER BY dated)
    QUALIFY row_number() OVER w = 1 OR jurusan_id IS DISTINCT FROM lag(jurusan_id) OVER w
         OR dosen_wali_id IS DISTINCT FROM lag(dosen_wali_id) OVER w)
SELECT row_number() OVER (ORDER BY dated, nrp) AS version_id, nrp, jurusan_id, dosen_wali_id,
       dated AS row_effective_date, lead(dated, 1, DATE '9999-12-31') OVER w AS row_expiration_date,
       CASE WHEN lead(dated) OVER w IS NULL THEN 'Current' ELSE 'Expired' END AS current_row_flag
FROM starts WINDOW w AS (PARTITION BY nrp ORDER BY dated)"""

AUDIT_KEY_CONFLICTS = f"""
SELECT mahasiswa_id, {flag("s.nrp IS NOT NULL")} AS conflict,
       s.nrp AS nrp_lama, s.nama AS nama_lama, l.nrp AS nrp_baru, l.nama AS nama_baru
FROM ({DIM_STUDENT}) l LEFT JOIN ({OLD_DIM_STUDENT}) s USING (mahasiswa_id)"""


def clean_sections_sql(sections: str = "kelas") -> str:
    return f"""
    SELECT k.* REPLACE ({strip("k.kode_mata_kuliah")} AS kode_mata_kuliah,
                        upper({clean_text("nama_kelas")}) AS nama_kelas, {clean_text("dosen")} AS dosen),
           {clean_text("c.nama")} AS nama, c.sks
    FROM {sections} k LEFT JOIN mata_kuliah c ON c.kode_mata_kuliah = k.kode_mata_kuliah"""


_COURSE_COLUMNS = "kode_mata_kuliah, nama, sks, nama_kelas, dosen, kapasitas"
_SECTION_ORDER = "kode_mata_kuliah NULLS FIRST, nama_kelas NULLS FIRST"
_ATTRIBUTE_ORDER = (
    "dosen NULLS FIRST, kapasitas NULLS FIRST, nama NULLS FIRST, sks NULLS FIRST"
)


def _current_version_columns_sql(effective_date: str) -> str:
    return f"""{_COURSE_COLUMNS}, {effective_date} AS row_effective_date,
        DATE '9999-12-31' AS row_expiration_date, 'Current' AS current_row_flag"""


def course_dimension_sql(sections: str, effective_date: str) -> str:
    return f"""
    SELECT row_number() OVER (ORDER BY id NULLS FIRST, {_SECTION_ORDER}, {_ATTRIBUTE_ORDER})
               AS mata_kuliah_id, {_current_version_columns_sql(effective_date)}
    FROM ({clean_sections_sql(sections)})"""


DIM_COURSE = course_dimension_sql("kelas", LOAD_DATE_SQL)
OLD_DIM_COURSE = course_dimension_sql(OLD_SECTIONS, EARLIER_LOAD_SQL)

DIM_COURSE_INSERT_MISSING = f"""
WITH stored AS ({OLD_DIM_COURSE})
SELECT *, 0 AS inserted FROM stored
UNION ALL
SELECT (SELECT count(*) FROM stored) + row_number() OVER (ORDER BY mata_kuliah_id),
       * EXCLUDE (mata_kuliah_id), 1
FROM ({DIM_COURSE}) l
ANTI JOIN stored s ON lower(l.kode_mata_kuliah) IS NOT DISTINCT FROM lower(s.kode_mata_kuliah)"""

DIM_COURSE_INCREMENTAL = f"""
WITH stored AS ({OLD_DIM_COURSE}),
live AS (
    FROM ({clean_sections_sql()})
    QUALIFY row_number() OVER (PARTITION BY kode_mata_kuliah, nama_kelas ORDER BY id) = 1),
changed AS (
    SELECT DISTINCT l.* FROM live l JOIN stored s ON {section_key_match_sql("l", "s")}
    WHERE NOT ({null_safe_equal_sql("l", "s", "dosen", "kapasitas")})),
added AS (
    SELECT *, 1 AS turn FROM live l ANTI JOIN stored s ON {section_key_match_sql("l", "s")}
    UNION ALL
    SELECT *, 2 FROM changed)
SELECT * FROM stored s ANTI JOIN changed c ON {section_key_match_sql("s", "c")}
UNION ALL
SELECT * REPLACE ({LOAD_DATE_SQL} AS row_expiration_date, 'Expired' AS current_row_flag)
FROM stored s SEMI JOIN changed c ON {section_key_match_sql("s", "c")}
UNION ALL
SELECT (SELECT count(*) FROM stored) + row_number() OVER (ORDER BY turn, {_SECTION_ORDER}),
       {_current_version_columns_sql(LOAD_DATE_SQL)}
FROM added"""


def section_history_sql(snapshots: str) -> str:
    return f"""
    WITH members AS (
        FROM ({clean_sections_sql(snapshots)})
        QUALIFY row_number() OVER (
            PARTITION BY kode_mata_kuliah, nama_kelas, dated ORDER BY id NULLS FIRST, {_ATTRIBUTE_ORDER}
        ) = 1),
    starts AS (
        FROM members
        WINDOW w AS (PARTITION BY kode_mata_kuliah, nama_kelas ORDER BY dated)
        QUALIFY row_number() OVER w = 1 OR dosen IS DISTINCT FROM lag(dosen) OVER w
             OR kapasitas IS DISTINCT FROM lag(kapasitas) OVER w)
    SELECT row_number() OVER (ORDER BY dated, {_SECTION_ORDER}) AS mata_kuliah_id, {_COURSE_COLUMNS},
           dated AS row_effective_date,
           lead(dated, 1, DATE '9999-12-31') OVER w AS row_expiration_date,
           CASE WHEN lead(dated) OVER w IS NULL THEN 'Current' ELSE 'Expired' END
               AS current_row_flag
    FROM starts WINDOW w AS (PARTITION BY kode_mata_kuliah, nama_kelas ORDER BY dated)"""


DIM_COURSE_HISTORY = section_history_sql(
    f"({ARCHIVED_SECTIONS} AND dated < {LOAD_DATE_SQL} UNION ALL SELECT *, {LOAD_DATE_SQL} FROM kelas)"
)

LINE_VERSION_AS_OF = f"""
SELECT l.*, v.row_effective_date AS version_date, v.dosen, v.kapasitas
FROM detail_frs l
LEFT JOIN (
    SELECT k.id, h.* FROM ({clean_sections_sql()}) k
    JOIN ({DIM_COURSE_HISTORY}) h ON {section_key_match_sql("k", "h")}
) v ON v.id = l.kelas_id
   AND v.row_effective_date <= l.tanggal AND l.tanggal < v.row_expiration_date"""

_STATUS_LABEL = proper_case("raw")
_ACTION_LABEL = capitalise(strip("raw"))

DIM_STATUS = f"""
SELECT row_number() OVER (ORDER BY raw NULLS FIRST) AS status_id, {_STATUS_LABEL} AS status
FROM (SELECT DISTINCT status AS raw FROM log_frs)"""

DIM_ACTION = f"""
SELECT row_number() OVER (ORDER BY raw NULLS FIRST) AS status_perubahan_kelas_id,
       {_ACTION_LABEL} AS status
FROM (SELECT DISTINCT action AS raw FROM detail_frs)"""

DIM_LABELS_CONFORMED = f"""
SELECT dimension_name, row_number() OVER (PARTITION BY dimension_name ORDER BY label) AS label_id,
       label, count(*) AS spellings, sum(n)::BIGINT AS source_rows
FROM (
    SELECT 'status' AS dimension_name, {_STATUS_LABEL} AS label, n
    FROM (SELECT status AS raw, count(*) AS n FROM log_frs GROUP BY raw)
    UNION ALL
    SELECT 'action', {_ACTION_LABEL}, n
    FROM (SELECT action AS raw, count(*) AS n FROM detail_frs GROUP BY raw))
WHERE label <> '' GROUP BY dimension_name, label"""

CALENDAR_DAYS = f"""
SELECT * FROM (
    SELECT tanggal_disetujui AS tanggal FROM frs UNION SELECT tanggal_bayar FROM pembayaran
    UNION SELECT tanggal FROM detail_frs UNION SELECT tanggal_pengajuan FROM pembatalan_frs)
WHERE {in_date_range("tanggal")}"""

CALENDAR_COLUMNS = f"tanggal, dayname(tanggal) AS hari, monthname(tanggal) AS bulan, {term_columns('tanggal')}"

DIM_DATE = f"""
SELECT row_number() OVER (ORDER BY tanggal) AS waktu_id, {CALENDAR_COLUMNS} FROM ({CALENDAR_DAYS})"""


def incremental_calendar_sql(initial_dates_sql: str) -> str:
    return f"""
    SELECT row_number() OVER (ORDER BY batch, tanggal) AS waktu_id, {CALENDAR_COLUMNS}, batch
    FROM (SELECT *, CASE WHEN tanggal IN ({initial_dates_sql}) THEN 1 ELSE 2 END AS batch
          FROM ({CALENDAR_DAYS}))"""


DIM_DATE_INCREMENTAL = incremental_calendar_sql(
    f"SELECT tanggal_disetujui FROM frs WHERE tanggal_disetujui <= {EARLIER_LOAD_SQL}"
)

CALENDAR_KEY_LOOKUP = f"""
WITH calendar AS ({DIM_DATE_INCREMENTAL}),
highest AS (SELECT coalesce(max(waktu_id), 0) AS top FROM calendar),
requests AS (
    SELECT unnest(range(1, 8))::INT AS request_no,
           unnest([1, 100, top, top + 1, 0, NULL, 100]) AS waktu_id
    FROM highest)
SELECT request_no, waktu_id, tanggal, (tanggal NOTNULL)::INT AS found
FROM requests LEFT JOIN calendar USING (waktu_id)"""
