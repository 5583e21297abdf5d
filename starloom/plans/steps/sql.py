"""DuckDB SQL for the expected output of each individual step, using the default dates."""

from starloom.functions import sql as fn
from starloom.plans.dimensions import sql as dimensions
from starloom.plans.facts import sql as facts
from starloom.plans.reports.sql import ADD_COUNT, DROP_COUNT

_PLANS = "(SELECT id AS frs_id, * EXCLUDE (id) FROM frs)"
_SECTIONS = "(SELECT id AS kelas_id, * EXCLUDE (id) FROM kelas)"

TYPED_LINES = "SELECT * FROM detail_frs"
PAYMENT_DAYS = (
    "SELECT tanggal_bayar AS tanggal FROM pembayaran WHERE tanggal_bayar NOTNULL"
)
ACTIVITY_DAYS = """
SELECT * FROM (
    SELECT 'frs' AS source_name, tanggal_disetujui AS tanggal FROM frs
    UNION ALL SELECT 'pembayaran', tanggal_bayar FROM pembayaran
    UNION ALL SELECT 'detail_frs', tanggal FROM detail_frs
    UNION ALL SELECT 'pembatalan_frs', tanggal_pengajuan FROM pembatalan_frs)
WHERE tanggal NOTNULL"""
STORED_SECTION_KEYS = (
    f"SELECT kode_mata_kuliah, nama_kelas FROM ({dimensions.DIM_COURSE})"
)
DAYS_TO_LOAD = dimensions.CALENDAR_DAYS
COPIED_PAYMENTS = "SELECT * FROM pembayaran"
LECTURER_CORRECTION_LOG = f"""
SELECT DISTINCT dosen AS original, {fn.clean_text("dosen")} AS cleaned
FROM kelas WHERE cleaned <> original"""
CREDITED_LINES = "SELECT * FROM detail_frs WHERE action = 'ADD'"
REACHABLE_STUDENTS = "SELECT * FROM mahasiswa WHERE email LIKE '%@%'"
DATED_REQUESTS = f"""
SELECT * FROM pembatalan_frs JOIN {_PLANS} USING (frs_id)
WHERE tanggal_pengajuan NOTNULL AND tanggal_disetujui NOTNULL"""
PLAUSIBLE_PAYMENTS = (
    f"SELECT * FROM pembayaran WHERE {fn.in_date_range('tanggal_bayar')}"
)

SECTION_CAPACITIES = "SELECT id AS kelas_id, kapasitas FROM kelas"
PLANS_WITH_TEXT_NUMBERS = f"SELECT * REPLACE (nrp::VARCHAR AS nrp) FROM {_PLANS}"
FLAGGED_ENTRIES = f"SELECT *, {facts.APPROVAL_FLAG} FROM log_frs"
STAMPED_SECTIONS = f"""
SELECT *, {dimensions.LOAD_DATE_SQL} AS row_effective_date, DATE '9999-12-31' AS row_expiration_date,
       'Current' AS current_row_flag
FROM {_SECTIONS}"""
STRIPPED_COURSE_CODES = f"""
SELECT id AS kelas_id, {fn.strip("k.kode_mata_kuliah")} AS kode_mata_kuliah
FROM kelas k WHERE k.kode_mata_kuliah NOTNULL"""
FOLDED_EMAILS = (
    f"SELECT nrp, email, lower({fn.strip('email')}) AS cleaned FROM mahasiswa"
)
TITLED_STUDENT_NAMES = (
    f"SELECT nrp, nama, {fn.proper_case('nama')} AS cleaned FROM mahasiswa"
)
LABELLED_LINES = (
    f"SELECT *, {fn.capitalise(fn.strip('action'))} AS label FROM detail_frs"
)
CLEANED_COURSE_TITLES = f"""
SELECT kode_mata_kuliah, nama, {fn.clean_text("nama")} AS cleaned FROM mata_kuliah"""
COMPACT_ADVISOR_NAMES = (
    f"SELECT id, nama, {fn.compact_degrees('nama')} AS cleaned FROM dosen_wali"
)
PUNCTUATED_ADVISOR_NAMES = f"""
SELECT id, nama, {fn.punctuate_degrees("nama")} AS cleaned FROM dosen_wali"""
ENTRIES_WITH_DAYS = "SELECT *, tanggal::DATE AS day FROM log_frs"
DECISION_CALENDAR = f"""
SELECT {dimensions.CALENDAR_COLUMNS} FROM (SELECT DISTINCT tanggal::DATE AS tanggal FROM log_frs)
WHERE {fn.in_date_range("tanggal")}"""
PLANS_WITH_TERMS = f"""
SELECT *, year(tanggal_disetujui)::INT AS tahun,
       ['Genap', 'Ganjil'][(month(tanggal_disetujui) + 5) // 6] AS semester_akademik
FROM {_PLANS}"""
ENTRY_OFFSETS = """
SELECT e.*, coalesce(floor(epoch(tanggal - tanggal_disetujui::TIMESTAMP) / 86400), 0)::INT
                AS days_after
FROM log_frs e LEFT JOIN frs ON id = frs_id"""

SECTIONS_WITH_COURSES = (
    f"SELECT * FROM {_SECTIONS} LEFT JOIN mata_kuliah USING (kode_mata_kuliah)"
)
LINES_WITH_PLANS = f"SELECT * FROM detail_frs JOIN {_PLANS} USING (frs_id)"
REQUEST_DATE_KEYS = f"""
WITH days AS ({dimensions.DIM_DATE})
SELECT r.*, tanggal_disetujui, a.waktu_id AS waktu_pengajuan_id, b.waktu_id AS waktu_verifikasi_id
FROM pembatalan_frs r JOIN frs ON id = frs_id
JOIN days a ON a.tanggal = tanggal_pengajuan JOIN days b ON b.tanggal = tanggal_disetujui"""
LINE_ACTION_KEYS = f"""
SELECT * EXCLUDE (status) FROM detail_frs
LEFT JOIN ({dimensions.DIM_ACTION}) ON {fn.normalise_upper("status")} = {fn.normalise_upper("action")}"""
PLANS_BY_PAYMENT = f"""
SELECT id AS frs_id, {fn.flag("b.nrp NOTNULL")} AS sudah_bayar_flag
FROM frs LEFT JOIN pembayaran b USING (nrp, semester)"""
_OLD_ADVISORS = dimensions.clean_advisors_sql(dimensions.OLD_ADVISORS)
NEW_ADVISORS = f"""
SELECT * FROM ({dimensions.clean_advisors_sql()}) l
ANTI JOIN ({_OLD_ADVISORS}) s ON {dimensions.null_safe_equal_sql("l", "s", "email")}"""
NEW_MAILBOXES = f"""
SELECT email FROM ({dimensions.clean_advisors_sql()}) EXCEPT SELECT email FROM ({_OLD_ADVISORS})"""
NEW_SECTIONS = f"""
SELECT id AS kelas_id, kode_mata_kuliah, nama_kelas FROM ({dimensions.clean_sections_sql()}) l
ANTI JOIN ({dimensions.OLD_DIM_COURSE}) s ON {dimensions.section_key_match_sql("l", "s")}"""
PLANS_WITH_REQUESTS = f"SELECT * FROM {_PLANS} SEMI JOIN pembatalan_frs USING (frs_id)"
PLANS_WITH_PRIOR_GRADES = """
SELECT id AS frs_id, p.nrp, p.semester, count(*) AS prior_count, sum(nilai) AS prior_sum
FROM frs p JOIN nilai_mahasiswa g ON g.nrp = p.nrp AND g.semester < p.semester
WHERE isfinite(nilai) GROUP BY ALL"""

HIGHEST_PLAN_ID = "SELECT coalesce(max(id), 0) AS max_key FROM frs"
NEWEST_PLAN = f"SELECT * FROM {_PLANS} ORDER BY frs_id DESC LIMIT 1"
LAST_CANCELLED_PLAN = """
SELECT id AS frs_id, * EXCLUDE (id) FROM frs WHERE id = (SELECT max(frs_id) FROM pembatalan_frs)"""
EARLIEST_REQUESTS = """
SELECT * FROM pembatalan_frs WHERE tanggal_pengajuan NOTNULL
ORDER BY tanggal_pengajuan, frs_id NULLS FIRST LIMIT 5"""
PLAN_PAYMENT_COUNTS = """
SELECT id AS frs_id, count(b.nrp) AS payments
FROM frs LEFT JOIN pembayaran b USING (nrp, semester) GROUP BY id"""
PLAN_CREDITS = f"""
SELECT frs_id, {fn.sum_if("sks")} AS sks
FROM detail_frs JOIN kelas ON id = kelas_id LEFT JOIN mata_kuliah USING (kode_mata_kuliah)
WHERE action = 'ADD' GROUP BY frs_id"""
PLAN_ACTION_COUNTS = f"""
SELECT frs_id, kelas_id, {ADD_COUNT} AS adds, {DROP_COUNT} AS drops
FROM detail_frs GROUP BY frs_id, kelas_id HAVING adds + drops > 0"""
POOLED_GRADE_MEANS = f"""
SELECT DISTINCT nrp, {fn.round_two_decimals("mean")} AS ipk_terakhir
FROM frs LEFT JOIN ({facts.pooled_means_sql("frs")}) USING (nrp)
WHERE nrp NOTNULL AND semester NOTNULL"""
OVERALL_GRADE_MEANS = f"""
SELECT nrp, {fn.round_two_decimals("avg(nilai)")} AS mean_grade
FROM nilai_mahasiswa WHERE isfinite(nilai) GROUP BY nrp"""
STATUS_SPELLINGS = "SELECT DISTINCT status FROM log_frs"
NUMBERED_PLANS = f"""
SELECT row_number() OVER (ORDER BY tanggal_disetujui NULLS FIRST, frs_id) AS plan_key, *
FROM {_PLANS}"""
MAILBOX_OWNERS = f"""
SELECT * FROM ({dimensions.clean_advisors_sql()})
QUALIFY row_number() OVER (PARTITION BY email ORDER BY id) = 1"""
DECIDING_ENTRIES = (
    f"SELECT * FROM ({facts.latest_entries_sql('log_frs')}) WHERE frs_id NOTNULL"
)
DAYS_IN_KEY_ORDER = f"{dimensions.CALENDAR_DAYS} ORDER BY tanggal"
