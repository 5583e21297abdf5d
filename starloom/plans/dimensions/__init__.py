"""Initial loads, incremental refreshes and standalone jobs for the six dimensions."""

from starloom.plans.dimensions.courses import (
    dim_course,
    dim_course_history,
    dim_course_incremental,
    dim_course_insert_missing,
    line_version_as_of,
)
from starloom.plans.dimensions.days import (
    calendar_key_lookup,
    dim_date,
    dim_date_incremental,
)
from starloom.plans.dimensions.students import (
    audit_key_conflicts,
    dim_student,
    dim_student_history,
    dim_student_incremental,
    dim_student_upsert,
    student_column_diff,
)

__all__ = [
    "dim_student",
    "dim_student_incremental",
    "dim_student_upsert",
    "dim_student_history",
    "student_column_diff",
    "audit_key_conflicts",
    "dim_course",
    "dim_course_incremental",
    "dim_course_insert_missing",
    "dim_course_history",
    "line_version_as_of",
    "dim_date",
    "dim_date_incremental",
    "calendar_key_lookup",
]
