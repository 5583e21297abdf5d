"""DuckDB reference queries for the warehouse-wide and ingest jobs with default parameters."""

from starloom.functions.sql import in_date_range, strip
from starloom.plans.dimensions import sql as dimensions
from starloom.plans.dimensions.sql import EARLIER_LOAD_SQL
from starloom.plans.facts import sql as facts
from starloom.schemas import FACTS, STAR_TABLES

_FIRST_LOADS = {
    "dim_advisor": dimensions.DIM_ADVISOR,
    "dim_student": "FROM students",
    "dim_course": "FROM courses",
    "dim_status": dimensions.DIM_STATUS,
    "dim_action": "FROM actions",
    "dim_date": "FROM days",
    "fact_enrolment": facts.enrolment_rows(),
    "fact_approval": facts.approval_rows_sql(),
    "fact_cancellation": facts.cancellation_rows_sql(),
    "fact_change": facts.change_rows_sql(),
}


def _load_summary_sql(name: str) -> str:
    null_key_checks = [
        f"{column} IS NULL"
        for column in STAR_TABLES[name].columns[1:]
        if column.endswith("_id")
    ]
    return f"""
    SELECT '{name}' AS load_name, count(*) AS row_count, count(*) AS max_key,
           count(*) FILTER ({" OR ".join(null_key_checks) or "false"}) AS null_key_rows
    FROM ({_FIRST_LOADS[name]})"""


WAREHOUSE_FIRST_LOAD = facts.with_star_ctes(
    " UNION ALL ".join(map(_load_summary_sql, STAR_TABLES))
)


def _earlier_load_sql(name: str) -> str:
    """Build a first-load CTE that shadows the source tables with their state as of the earlier load."""
    return f"""
    old_{name} AS MATERIALIZED (
        WITH dosen_wali AS {dimensions.OLD_ADVISORS}, mahasiswa AS {dimensions.OLD_STUDENTS},
             kelas AS {dimensions.OLD_SECTIONS},
             frs AS (FROM frs WHERE tanggal_disetujui <= {EARLIER_LOAD_SQL}),
             detail_frs AS {facts.EARLIER_LINES},
             log_frs AS (FROM log_frs WHERE tanggal::DATE <= {EARLIER_LOAD_SQL}),
             pembayaran AS (FROM pembayaran WHERE tanggal_bayar <= {EARLIER_LOAD_SQL}),
             pembatalan_frs AS {facts.EARLIER_REQUESTS}
        FROM ({facts.with_star_ctes(_FIRST_LOADS[name])}))"""


_EARLIER_STAR_CTES = ",".join(map(_earlier_load_sql, STAR_TABLES))

_APPENDED_ROW_QUERIES = {
    "fact_enrolment": facts.new_rows_sql(facts.enrolment_rows(), "old_fact_enrolment"),
    "fact_approval": facts.approval_rows_sql(
        facts.incremental_entries_sql("old_fact_approval")
    ),
    "fact_cancellation": facts.cancellation_rows_sql(
        facts.incremental_requests_sql("old_fact_cancellation")
    ),
    "fact_change": facts.new_rows_sql(facts.change_rows_sql(), "old_fact_change"),
}

# Table contents after an earlier first load and a refresh. Use within ``with_refreshed_star_ctes``.
REFRESHED_TABLE_QUERIES = {
    "dim_advisor": dimensions.DIM_ADVISOR_INCREMENTAL,
    "dim_student": "FROM students",
    "dim_course": "FROM courses",
    "dim_status": "FROM old_dim_status",
    "dim_action": "FROM actions",
    "dim_date": "FROM days",
} | {
    name: f"FROM old_{name} UNION ALL FROM ({batch_sql})"
    for name, batch_sql in _APPENDED_ROW_QUERIES.items()
}


def with_refreshed_star_ctes(query: str) -> str:
    return f"""
    WITH {_EARLIER_STAR_CTES},
         students AS (FROM old_dim_student), actions AS (FROM old_dim_action),
         courses AS ({dimensions.DIM_COURSE_INCREMENTAL}),
         days AS ({dimensions.incremental_calendar_sql("SELECT tanggal FROM old_dim_date")})
    {query}"""


def _refresh_summary_sql(name: str) -> str:
    max_key = "coalesce(max(dosen_wali_id), 0)" if name == "dim_advisor" else "count(*)"
    return f"""
    SELECT '{name}' AS load_name, (SELECT count(*) FROM old_{name}) AS rows_before,
           count(*) AS rows_after, {max_key} AS max_key
    FROM ({REFRESHED_TABLE_QUERIES[name]})"""


WAREHOUSE_REFRESH = with_refreshed_star_ctes(
    " UNION ALL ".join(map(_refresh_summary_sql, STAR_TABLES))
)


def _purge_summary_sql(name: str) -> str:
    return f"""
    SELECT '{name}' AS load_name, count(*) AS rows_before,
           count(*) FILTER (erased ISNULL) AS rows_after,
           count(DISTINCT mahasiswa_id) AS students_before,
           count(DISTINCT mahasiswa_id) FILTER (erased ISNULL) AS students_after
    FROM old_{name} LEFT JOIN gone USING (mahasiswa_id)"""


WAREHOUSE_PURGE_STUDENTS = f"""
WITH {_EARLIER_STAR_CTES},
gone AS (
    SELECT mahasiswa_id, true AS erased
    FROM old_dim_student s ANTI JOIN mahasiswa m ON s.nrp = m.nrp::VARCHAR)
{" UNION ALL ".join(map(_purge_summary_sql, ["dim_student", *FACTS]))}"""


def _backfill_summary_sql(
    name: str, existing_sql: str, date_key: str, measure: str
) -> str:
    retain_condition = "fresh = coalesce(tanggal BETWEEN DATE '2024-07-01' AND DATE '2024-12-31', false)"
    return f"""
    SELECT '{name}' AS load_name, tanggal, count(*) FILTER (NOT fresh) AS rows_before,
           count(*) FILTER ({retain_condition}) AS rows_after,
           coalesce(sum({measure}) FILTER (NOT fresh), 0)::DOUBLE AS measure_before,
           coalesce(sum({measure}) FILTER ({retain_condition}), 0)::DOUBLE AS measure_after
    FROM (SELECT {date_key} AS waktu_id, {measure}, false AS fresh FROM ({existing_sql})
          UNION ALL SELECT {date_key}, {measure}, true FROM ({_FIRST_LOADS[name]}))
    LEFT JOIN days USING (waktu_id) GROUP BY tanggal HAVING rows_before + rows_after > 0"""


WAREHOUSE_BACKFILL = facts.with_star_ctes(
    " UNION ALL ".join(
        _backfill_summary_sql(
            name, getattr(facts, f"{name.upper()}_INCREMENTAL"), date_key, measure
        )
        for name, date_key, measure in (
            ("fact_enrolment", "waktu_id", "is_drop"),
            ("fact_approval", "waktu_persetujuan_id", "jumlah_sks"),
            ("fact_cancellation", "waktu_pengajuan_id", "ipk_terakhir"),
            ("fact_change", "waktu_id", "jumlah_drop"),
        )
    )
)

_DATETIME_PATTERN = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?"

DATE_PARSE = f"""
WITH parsed AS (
    SELECT *, {strip("tanggal")} AS bare,
           CASE WHEN bare SIMILAR TO '{_DATETIME_PATTERN}' THEN try_cast(bare AS TIMESTAMP) END AS moment
    FROM kiriman)
SELECT tanggal_kirim, tabel, frs_id, nrp, tanggal AS raw_text,
       CASE WHEN {in_date_range("moment::DATE")} THEN moment END AS parsed_at,
       CASE WHEN coalesce(bare, '') = '' THEN 'missing' WHEN moment ISNULL THEN 'bad_date'
            WHEN parsed_at ISNULL THEN 'out_of_range' ELSE 'ok' END AS verdict
FROM parsed"""
