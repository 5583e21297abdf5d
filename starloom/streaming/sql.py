"""DuckDB batch queries that define the expected final output of each streaming job."""

from starloom.functions.sql import (
    flag,
    normalise_upper,
    in_date_range,
    normalised_status,
    term_columns,
)
from starloom.plans.dimensions.sql import ARCHIVED_SECTIONS, section_history_sql
from starloom.plans.facts.sql import (
    APPROVAL_FLAG,
    latest_entries_sql,
    prior_grade_sql,
    valid_requests_sql,
)
from starloom.plans.reports.sql import ADD_COUNT, DROP_COUNT, PAYMENT_TOTALS

_DATED_ENTRIES = (
    "(SELECT DISTINCT * FROM log_frs WHERE frs_id NOTNULL AND tanggal NOTNULL)"
)

STREAM_LATEST_DECISION = (
    f"SELECT *, {APPROVAL_FLAG} FROM ({latest_entries_sql(_DATED_ENTRIES)})"
)

STREAM_HOURLY_DECISIONS = f"""
SELECT date_trunc('hour', tanggal) AS hour_start, {normalised_status("status")} AS status,
       count(*) AS entries
FROM {_DATED_ENTRIES} GROUP BY ALL"""

STREAM_SECTION_SEATS = f"""
SELECT * EXCLUDE (kapasitas), jumlah_add - jumlah_drop AS balance, kapasitas,
       {flag("balance > kapasitas")} AS overbooked
FROM (
    SELECT kelas_id, {term_columns("tanggal")}, {ADD_COUNT} AS jumlah_add, {DROP_COUNT} AS jumlah_drop, kapasitas
    FROM detail_frs JOIN kelas ON id = kelas_id
    WHERE {in_date_range("tanggal")} AND {normalise_upper("action")} IN ('ADD', 'DROP') GROUP BY ALL)"""

STREAM_ENROLMENT_APPEND = f"""
SELECT DISTINCT nrp, kelas_id, tanggal_disetujui, sks AS sks_diambil
FROM detail_frs JOIN frs p ON p.id = frs_id JOIN kelas k ON k.id = kelas_id
LEFT JOIN mata_kuliah USING (kode_mata_kuliah)
WHERE nrp NOTNULL AND {in_date_range("tanggal_disetujui")}"""

STREAM_CANCELLATION_FACTS = f"""
SELECT frs_id, nrp, tanggal_pengajuan, tanggal_disetujui, {prior_grade_sql("v")},
       lama_verifikasi_pembatalan
FROM ({valid_requests_sql()}) v"""

STREAM_PAID_PLANS = f"""
SELECT id AS frs_id, nrp, semester, coalesce(t.payments, 0) AS payments,
       {flag("t.payments > 0")} AS sudah_bayar_flag, paid_day AS first_paid_day
FROM frs LEFT JOIN {PAYMENT_TOTALS} t USING (nrp, semester)"""

STREAM_COURSE_VERSIONS = f"""
SELECT * EXCLUDE (nama, sks) FROM ({section_history_sql(f"({ARCHIVED_SECTIONS})")})"""
