"""Campus test data, small enough to verify by hand. Names and email addresses are fictional."""

from datetime import date

from starloom import schemas
from starloom.sources.extracts import ParquetSource
from tests.support import write_source_tables

FIRST_LOAD_DATE = date(2024, 9, 1)
SECOND_LOAD_DATE = date(2024, 10, 1)

CAMPUS_TABLES = {
    schemas.DEPARTMENTS: [(1, " informatika ")],
    schemas.ADVISORS: [
        (10, "dr budi skom", " Budi@Example.org"),
        (20, "ani, s.t.", "ani@example.org"),
    ],
    schemas.STUDENTS: [
        (101, " eka putri", " Eka@Example.org", 1, 10),
        (102, "joko", "no-at-sign", 1, 20),
    ],
    schemas.COURSES: [("IF1", "basis  data", 3), ("IF2", "kalkulus", 2)],
    schemas.SECTIONS: [
        (1, "IF1", "a", "sari", 30),
        (2, "IF1", "b", "tono", 40),
        (3, "IF2", "a", "sari", 50),
    ],
    schemas.PLANS: [
        (1, 101, 2, "2024-02-05"),
        (2, 101, 3, "2024-08-12"),
        (3, 102, 1, None),
    ],
    schemas.LINES: [
        (1, 1, "ADD", "2024-02-01"),
        (2, 3, "ADD", "2024-08-01"),
        (3, 3, "ADD", "2024-08-01"),
        (2, 3, "DROP", "2024-08-20"),
    ],
    schemas.DECISION_LOG: [
        (1, "disetujui", "2024-02-05 10:00:00"),
        (1, "ditolak", "2024-02-01 09:00:00"),
        (2, "disetujui", "2024-08-13 08:00:00"),
        (3, "ditolak", "2024-08-01 12:00:00"),
    ],
    schemas.GRADES: [(101, 1, 4.0), (101, 2, 3.0)],
    schemas.PAYMENTS: [(101, 2, "2024-02-01"), (101, 2, "2024-02-05")],
    schemas.CANCELLATIONS: [(2, "2024-08-20"), (3, "2024-08-20")],
}


def create_campus_source(spark, folder, overrides=None, extra_rows=None):
    """Create a Parquet source of the campus data, with optional table overrides and extra rows."""
    tables = CAMPUS_TABLES | (overrides or {})
    tables |= {
        spec: tables.get(spec, []) + rows for spec, rows in (extra_rows or {}).items()
    }
    return ParquetSource(spark, write_source_tables(folder, tables))
