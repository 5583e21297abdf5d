"""Data-quality reports on the source tables and load outputs."""

from starloom.plans.audits.consistency import (
    audit_approval_conflicts,
    audit_early_drops,
    wrong_year_repairs,
)
from starloom.plans.audits.extracts import (
    audit_cleaning,
    audit_date_coverage,
    audit_orphans,
    audit_repeated_keys,
    snapshot_change_feed,
    source_profile,
)
from starloom.plans.audits.identities import (
    lecturer_spelling_groups,
    student_identity_groups,
)

__all__ = [
    "audit_cleaning",
    "audit_orphans",
    "audit_repeated_keys",
    "audit_date_coverage",
    "source_profile",
    "snapshot_change_feed",
    "audit_approval_conflicts",
    "audit_early_drops",
    "wrong_year_repairs",
    "student_identity_groups",
    "lecturer_spelling_groups",
]
