"""DuckDB reference queries for the expected output of the audit jobs with default dates."""

from starloom.functions.sql import (
    clean_text,
    collapse_whitespace,
    normalise_upper,
    strip,
    sum_if,
)
from starloom.plans.dimensions.sql import (
    CALENDAR_DAYS,
    DIM_DATE_INCREMENTAL,
    LOAD_DATE_SQL,
    clean_advisors_sql,
    null_safe_equal_sql,
)
from starloom.plans.facts import sql as facts
from starloom.plans.sql import REFRESHED_TABLE_QUERIES, with_refreshed_star_ctes
from starloom.schemas import DIMENSION_BY_KEY, FACTS, SOURCE_TABLES, STAR_TABLES

_UNION_ALL = " UNION ALL "

AUDIT_CLEANING = f"""
SELECT * FROM (
    SELECT *, {clean_text("original")} AS cleaned FROM (
        SELECT 'nama' AS column_name, nama AS original
        FROM mata_kuliah SEMI JOIN kelas USING (kode_mata_kuliah)
        UNION SELECT 'nama_kelas', nama_kelas FROM kelas
        UNION SELECT 'dosen', dosen FROM kelas))
WHERE cleaned <> original"""

AUDIT_ORPHANS = _UNION_ALL.join(
    f"""
    SELECT '{child}.{foreign_key}' AS reference_name, count(*) AS n_rows,
           count(*) - count(value) AS null_rows, count(value) FILTER (lost) AS orphan_rows,
           count(DISTINCT value) FILTER (lost) AS orphan_values
    FROM (SELECT {foreign_key} AS value, {foreign_key} NOT IN (SELECT {parent_key} FROM {parent}) AS lost
          FROM {child})"""
    for child, foreign_key, parent, parent_key in (
        ("mahasiswa", "jurusan_id", "jurusan", "jurusan_id"),
        ("mahasiswa", "dosen_wali_id", "dosen_wali", "id"),
        ("kelas", "kode_mata_kuliah", "mata_kuliah", "kode_mata_kuliah"),
        ("detail_frs", "kelas_id", "kelas", "id"),
        ("frs", "nrp", "mahasiswa", "nrp"),
        ("nilai_mahasiswa", "nrp", "mahasiswa", "nrp"),
        ("pembayaran", "nrp", "mahasiswa", "nrp"),
        ("detail_frs", "frs_id", "frs", "id"),
        ("log_frs", "frs_id", "frs", "id"),
        ("pembatalan_frs", "frs_id", "frs", "id"),
    )
)

AUDIT_REPEATED_KEYS = _UNION_ALL.join(
    f"""
    SELECT '{table}' AS table_name, count(*) AS n_keys, count(*) FILTER (n > 1) AS repeated_keys,
           count(*) FILTER (variants > 1) AS conflicting_keys, {sum_if("n - 1")} AS surplus_rows,
           coalesce(max(n), 0) AS max_rows
    FROM (SELECT count(*) AS n, count(DISTINCT t) AS variants FROM {table} t
          WHERE {" AND ".join(f"{key} NOTNULL" for key in keys)} GROUP BY {", ".join(keys)})"""
    for table, *keys in (
        ("dosen_wali", f"lower({strip('email')})"),
        ("mahasiswa", "nrp"),
        ("kelas", strip("kode_mata_kuliah"), normalise_upper("nama_kelas")),
        ("frs", "nrp", "semester"),
        ("pembayaran", "nrp", "semester"),
        ("pembatalan_frs", "frs_id"),
        ("log_frs", "frs_id", "tanggal"),
        ("detail_frs", "frs_id", "kelas_id", "tanggal"),
    )
)

SOURCE_PROFILE = _UNION_ALL.join(
    f"""
    SELECT '{spec.name}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
           count(*) - count({column}) AS null_rows, count(DISTINCT {column}) AS distinct_values,
           CASE WHEN '{data_type}' = 'string' THEN count(*) FILTER (text <> {strip("text")}) END
               AS padded_rows,
           CASE WHEN '{data_type}' = 'string' THEN coalesce(max(length(text)), 0)::INT END AS max_length
    FROM (SELECT {column}, {column}::VARCHAR AS text FROM {spec.name})"""
    for spec in SOURCE_TABLES
    for column, data_type in spec.types.items()
)

AUDIT_DATE_COVERAGE = f"WITH calendar AS ({CALENDAR_DAYS})" + _UNION_ALL.join(
    f"""
    SELECT '{table}' AS source_name, count(*) AS distinct_days,
           count(*) FILTER (day NOT IN (FROM calendar)) AS missing_days,
           min(day) AS first_day, max(day) AS last_day,
           coalesce(array_to_string(list(day ORDER BY day)[:5], ','), '') AS sample_days
    FROM (SELECT DISTINCT {column}::DATE AS day FROM {table} WHERE {column} NOTNULL)"""
    for table, column in (
        ("frs", "tanggal_disetujui"),
        ("pembayaran", "tanggal_bayar"),
        ("detail_frs", "tanggal"),
        ("pembatalan_frs", "tanggal_pengajuan"),
        ("log_frs", "tanggal"),
        ("calendar", "tanggal"),
    )
)

SNAPSHOT_CHANGE_FEED = _UNION_ALL.join(
    f"""(
    WITH seen AS (
        SELECT tanggal_ekstrak AS day, {archive_id_column} AS member_id, {columns}
        FROM arsip_master WHERE tabel = '{table}' AND day < {LOAD_DATE_SQL}
        UNION SELECT {LOAD_DATE_SQL}, * FROM {table}),
    steps AS (
        SELECT day, lead(day) OVER (ORDER BY day) AS next_day
        FROM (SELECT day FROM seen UNION SELECT {LOAD_DATE_SQL})),
    states AS (
        SELECT day, member_id, list_sort(list(struct_pack({columns}))) AS state
        FROM seen WHERE member_id NOTNULL GROUP BY day, member_id)
    SELECT '{table}' AS tabel, member_id, snapshot_date,
           CASE WHEN a.state IS NULL THEN 'insert' WHEN b.state IS NULL THEN 'delete'
                ELSE 'update' END AS change_type
    FROM (SELECT *, next_day AS snapshot_date FROM states JOIN steps USING (day)) a
    FULL JOIN (SELECT *, day AS snapshot_date FROM states) b USING (member_id, snapshot_date)
    WHERE a.state IS DISTINCT FROM b.state AND snapshot_date IN (SELECT next_day FROM steps))"""
    for table, archive_id_column, columns in (
        ("dosen_wali", "dosen_wali_id", "nama, email"),
        ("mahasiswa", "nrp", "nama, email, jurusan_id, dosen_wali_id"),
        ("kelas", "kelas_id", "kode_mata_kuliah, nama_kelas, dosen, kapasitas"),
    )
)

AUDIT_UNMATCHED_DATES = facts.with_star_ctes(
    f"""
SELECT 'fact_enrolment' AS load_name, tanggal, count(*) AS dropped_rows
FROM ({facts.enrolment_candidates_sql()}) WHERE waktu_id IS NULL GROUP BY tanggal
UNION ALL
SELECT 'fact_approval', tanggal, count(*)
FROM ({facts.approval_candidates_sql()}) WHERE waktu_persetujuan_id IS NULL GROUP BY tanggal"""
)

_IN_CALENDAR = "IN (SELECT tanggal FROM days)"
_LINES_WITH_PLANS = "detail_frs JOIN frs ON id = frs_id"
_REQUESTS_WITH_PLANS = "pembatalan_frs JOIN frs ON id = frs_id"
_LATEST_ENTRIES = facts.latest_entries_sql("log_frs")

AUDIT_ROW_COUNTS = facts.with_star_ctes(
    _UNION_ALL.join(
        f"SELECT '{load_name}' AS load_name, '{measure}' AS measure, count(*) AS n_rows FROM {relation}"
        for load_name, measures in {
            "dim_student": {
                "read": "mahasiswa",
                "bad_email": "mahasiswa WHERE (email LIKE '%@%') IS NOT TRUE",
                "repeated_nrp": """(FROM mahasiswa WHERE email LIKE '%@%'
                                    QUALIFY row_number() OVER (PARTITION BY nrp) > 1)""",
                "loaded": "students",
            },
            "fact_enrolment": {
                "read": "detail_frs",
                "no_plan": "detail_frs ANTI JOIN frs ON id = frs_id",
                "no_date": f"{_LINES_WITH_PLANS} WHERE (tanggal_disetujui {_IN_CALENDAR}) IS NOT TRUE",
                "loaded": f"({facts.enrolment_rows()})",
            },
            "fact_approval": {
                "read": "frs",
                "no_entry": "frs ANTI JOIN log_frs ON id = frs_id",
                "no_date": f"""frs JOIN ({_LATEST_ENTRIES}) ON id = frs_id
                               WHERE (tanggal::DATE {_IN_CALENDAR}) IS NOT TRUE""",
                "loaded": f"({facts.approval_rows_sql()})",
            },
            "fact_cancellation": {
                "read": "pembatalan_frs",
                "no_plan": "pembatalan_frs ANTI JOIN frs ON id = frs_id",
                "no_date": f"""{_REQUESTS_WITH_PLANS}
                    WHERE (tanggal_pengajuan {_IN_CALENDAR} AND tanggal_disetujui {_IN_CALENDAR})
                          IS NOT TRUE""",
                "loaded": f"({facts.cancellation_rows_sql()})",
            },
        }.items()
        for measure, relation in measures.items()
    )
)


def _key_integrity_sql(fact_name: str, foreign_key: str) -> str:
    dimension = DIMENSION_BY_KEY[foreign_key]
    key = STAR_TABLES[dimension].key
    advisor_mismatch = f"""NOT EXISTS (
        FROM ({clean_advisors_sql()}) a WHERE a.id = d.{key} AND {null_safe_equal_sql("a", "d", "nama", "email")})"""
    return f"""
    SELECT '{fact_name}' AS load_name, '{foreign_key}' AS column_name, count(*) AS n_rows,
           count(*) - count(f.{foreign_key}) AS null_rows,
           count(f.{foreign_key}) - count(d.{key}) AS dangling_rows,
           count(d.{key}) FILTER ({advisor_mismatch if dimension == "dim_advisor" else "false"})
               AS mismatched_rows
    FROM ({REFRESHED_TABLE_QUERIES[fact_name]}) f LEFT JOIN ({REFRESHED_TABLE_QUERIES[dimension]}) d ON d.{key} = f.{foreign_key}
    HAVING count(*) > 0"""


AUDIT_STAR_INTEGRITY = with_refreshed_star_ctes(
    _UNION_ALL.join(
        _key_integrity_sql(fact_name, column)
        for fact_name, spec in FACTS.items()
        for column in spec.columns
        if column in DIMENSION_BY_KEY
    )
)

AUDIT_APPROVAL_CONFLICTS = f"""
SELECT id AS frs_id, tanggal_disetujui, status, tanggal AS decided_at,
       CASE WHEN {normalise_upper("status")} = 'DISETUJUI' THEN
                CASE WHEN tanggal_disetujui IS NULL THEN 'approval_not_recorded'
                     WHEN tanggal_disetujui <> tanggal::DATE THEN 'approved_on_another_day' END
            WHEN tanggal_disetujui NOTNULL THEN
                CASE WHEN tanggal IS NULL THEN 'approval_not_logged' ELSE 'decided_otherwise' END
       END AS conflict
FROM frs LEFT JOIN ({facts.latest_entries_sql("(FROM log_frs WHERE tanggal NOTNULL)")}) e
                ON e.frs_id = id
WHERE conflict NOTNULL"""

AUDIT_EARLY_DROPS = f"""
WITH daily AS (
    SELECT frs_id, kelas_id, tanggal,
           count(*) FILTER ({normalise_upper("action")} = 'DROP')
               - count(*) FILTER ({normalise_upper("action")} = 'ADD') AS net
    FROM detail_frs WHERE frs_id NOTNULL AND kelas_id NOTNULL AND tanggal NOTNULL GROUP BY ALL)
SELECT frs_id, kelas_id, min(tanggal) AS first_day, max(surplus)::BIGINT AS surplus_drops
FROM (
    SELECT frs_id, kelas_id, a.tanggal, sum(b.net) AS surplus
    FROM daily a JOIN daily b USING (frs_id, kelas_id) WHERE b.tanggal <= a.tanggal GROUP BY ALL)
WHERE surplus > 0 GROUP BY ALL"""

WRONG_YEAR_REPAIRS = """
WITH stray AS (
    SELECT source_name, frs_id, tanggal, count(*) AS n_rows, logged_day
    FROM (SELECT 'frs' AS source_name, id AS frs_id, tanggal_disetujui AS tanggal FROM frs
          UNION ALL SELECT 'detail_frs', frs_id, tanggal FROM detail_frs
          UNION ALL SELECT 'pembatalan_frs', frs_id, tanggal_pengajuan FROM pembatalan_frs)
    JOIN (SELECT frs_id, min(tanggal)::DATE AS logged_day FROM log_frs GROUP BY ALL) USING (frs_id)
    WHERE abs(tanggal - logged_day) > 365 AND frs_id IN (SELECT id FROM frs) GROUP BY ALL)
SELECT *, (
    SELECT min(moved) FROM (
        SELECT (tanggal + to_years((year(logged_day) - year(tanggal) + step)::INT))::DATE AS moved
        FROM range(-1, 2) steps(step))
    WHERE abs(moved - logged_day) <= 120
      AND tanggal NOT IN (DATE '1899-12-30', DATE '1900-01-01', DATE '1970-01-01')
) AS proposed_day
FROM stray"""

AUDIT_CREDIT_INFLATION = facts.with_star_ctes(f"""
SELECT id AS frs_id, coalesce(t.credits, 0) AS true_credits,
       coalesce(l.credits, 0) AS loaded_credits, loaded_credits - true_credits AS excess_credits
FROM frs
LEFT JOIN ({facts.added_credits_sql("mata_kuliah")}) t ON t.frs_id = id
LEFT JOIN ({facts.added_credits_sql("courses")}) l ON l.frs_id = id
WHERE excess_credits <> 0""")

AUDIT_INCREMENTAL_DRIFT = _UNION_ALL.join(
    f"""(
    WITH reloaded AS ({full_reload_sql}), grown AS (SELECT * EXCLUDE (batch) FROM ({incremental_sql}))
    SELECT '{fact_name}' AS load_name,
           (SELECT count(*) FROM (FROM reloaded INTERSECT ALL FROM grown)) AS matching_rows,
           (SELECT count(*) FROM (FROM reloaded EXCEPT ALL FROM grown)) AS reload_only_rows,
           (SELECT count(*) FROM (FROM grown EXCEPT ALL FROM reloaded)) AS incremental_only_rows)"""
    for fact_name, full_reload_sql, incremental_sql in (
        ("fact_enrolment", facts.FACT_ENROLMENT, facts.FACT_ENROLMENT_INCREMENTAL),
        ("fact_approval", facts.FACT_APPROVAL, facts.FACT_APPROVAL_INCREMENTAL),
        (
            "fact_cancellation",
            facts.FACT_CANCELLATION,
            facts.FACT_CANCELLATION_INCREMENTAL,
        ),
        ("fact_change", facts.FACT_CHANGE, facts.FACT_CHANGE_INCREMENTAL),
    )
)


def _high_water_mark_sql(
    fact_name: str, stored_sql: str, date_key: str, pending_sql: str
) -> str:
    return f"""(
    WITH stored AS ({stored_sql})
    SELECT '{fact_name}' AS load_name, count(*) AS max_fact_key, max({date_key}) AS max_date_key,
           arg_max(tanggal, waktu_id) AS mark, max(tanggal) AS latest_day,
           (SELECT count(*) FROM {pending_sql}) AS rows_past_mark
    FROM stored JOIN days ON waktu_id = {date_key})"""


HIGH_WATER_MARKS = facts.with_star_ctes(
    _high_water_mark_sql(
        "fact_approval",
        facts.approval_rows_sql(facts.EARLIER_LOG),
        "waktu_persetujuan_id",
        facts.incremental_entries_sql(),
    )
    + _UNION_ALL
    + _high_water_mark_sql(
        "fact_cancellation",
        facts.cancellation_rows_sql(facts.EARLIER_REQUESTS),
        "waktu_pengajuan_id",
        facts.incremental_requests_sql(),
    ),
    days=DIM_DATE_INCREMENTAL,
)

STUDENT_IDENTITY_GROUPS = f"""
WITH RECURSIVE
mailboxes AS (
    SELECT DISTINCT nrp, lower({strip("email")}) AS email FROM mahasiswa WHERE email LIKE '%@%'),
links AS (SELECT DISTINCT a.nrp AS a, b.nrp AS b FROM mailboxes a JOIN mailboxes b USING (email)),
reach(origin, nrp) AS (
    SELECT nrp, nrp FROM mahasiswa WHERE nrp NOT IN (SELECT a FROM links WHERE b < a)
    UNION SELECT origin, b FROM reach JOIN links ON a = nrp),
members AS (SELECT nrp, min(origin) AS group_nrp FROM reach GROUP BY nrp)
SELECT * FROM members JOIN (
    SELECT group_nrp, count(DISTINCT nrp) AS group_size, count(DISTINCT email) AS group_emails
    FROM members LEFT JOIN mailboxes USING (nrp) GROUP BY group_nrp
) USING (group_nrp)"""

LECTURER_SPELLING_GROUPS = f"""
WITH RECURSIVE
spellings AS (
    SELECT {collapse_whitespace(f"lower({strip('dosen')})")} AS spelling, count(*) AS sections
    FROM kelas GROUP BY spelling HAVING spelling <> ''),
cuts AS (
    SELECT spelling, i, substr(spelling, 1, i - 1) || substr(spelling, i + 1) AS rest
    FROM (SELECT spelling, unnest(generate_series(1, length(spelling))) AS i FROM spellings)),
links AS (
    SELECT a.spelling AS a, b.spelling AS b FROM cuts a JOIN cuts b USING (i, rest)
    UNION SELECT c.spelling, rest FROM cuts c JOIN spellings s ON s.spelling = rest
    UNION SELECT rest, c.spelling FROM cuts c JOIN spellings s ON s.spelling = rest),
reach(origin, spelling) AS (
    SELECT spelling, spelling FROM spellings
    UNION SELECT origin, b FROM reach JOIN links ON a = spelling)
SELECT * FROM spellings JOIN (
    SELECT origin AS spelling, first(s.spelling ORDER BY sections DESC, s.spelling) AS proposed,
           count(*) AS group_size
    FROM reach r JOIN spellings s ON s.spelling = r.spelling GROUP BY origin
) USING (spelling)"""
