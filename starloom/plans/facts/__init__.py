"""The star schema's four fact tables, plus stricter variants for teams that can change the grain."""

from starloom.plans.facts.approvals import fact_approval, fact_approval_incremental
from starloom.plans.facts.decisions import (
    fact_approval_per_plan,
    fact_approval_upsert,
    late_student_key_repair,
)
from starloom.plans.facts.enrolment_lines import (
    fact_enrolment_per_line,
    fact_enrolment_stable_append,
)

__all__ = [
    "fact_enrolment_per_line",
    "fact_enrolment_stable_append",
    "fact_approval",
    "fact_approval_incremental",
    "fact_approval_per_plan",
    "fact_approval_upsert",
    "late_student_key_repair",
]
