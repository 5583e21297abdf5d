"""Reports for registrars, advisors and timetablers."""

from starloom.plans.reports.demand import (
    course_pairs,
    section_daily_seats,
    section_fill,
    section_swaps,
    top_dropped_courses,
)
from starloom.plans.reports.sketches import (
    approx_busiest_sections,
    approx_distinct_students,
    approx_turnaround_quantiles,
)
from starloom.plans.reports.star import (
    advisor_workload,
    approvals_by_department_term,
    cancellations_by_grade_band,
    enrolment_cube,
    student_term_drill_across,
)
from starloom.plans.reports.students import cohort_retention, grade_progress
from starloom.plans.reports.study_plans import (
    decision_transitions,
    plan_lifecycle,
    unpaid_approved_plans,
)

__all__ = [
    "approvals_by_department_term",
    "enrolment_cube",
    "student_term_drill_across",
    "cancellations_by_grade_band",
    "advisor_workload",
    "plan_lifecycle",
    "decision_transitions",
    "unpaid_approved_plans",
    "grade_progress",
    "cohort_retention",
    "section_fill",
    "section_daily_seats",
    "top_dropped_courses",
    "section_swaps",
    "course_pairs",
    "approx_distinct_students",
    "approx_turnaround_quantiles",
    "approx_busiest_sections",
]
