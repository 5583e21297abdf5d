"""Individual load steps exposed as standalone jobs, for debugging missing rows or incorrect values."""

from starloom.plans.steps.cleaning import (
    cleaned_course_titles,
    compact_advisor_names,
    decision_calendar,
    entries_with_days,
    entry_offsets,
    flagged_entries,
    folded_emails,
    labelled_lines,
    plans_with_terms,
    plans_with_text_numbers,
    punctuated_advisor_names,
    section_capacities,
    stamped_sections,
    stripped_course_codes,
    titled_student_names,
)
from starloom.plans.steps.extracting import (
    activity_days,
    copied_payments,
    credited_lines,
    dated_requests,
    days_to_load,
    lecturer_correction_log,
    payment_days,
    plausible_payments,
    reachable_students,
    stored_section_keys,
    typed_lines,
)
from starloom.plans.steps.matching import (
    line_action_keys,
    lines_with_plans,
    new_advisors,
    new_mailboxes,
    new_sections,
    plans_by_payment,
    plans_with_prior_grades,
    plans_with_requests,
    request_date_keys,
    sections_with_courses,
)
from starloom.plans.steps.measuring import (
    days_in_key_order,
    deciding_entries,
    earliest_requests,
    highest_plan_id,
    last_cancelled_plan,
    mailbox_owners,
    newest_plan,
    numbered_plans,
    overall_grade_means,
    plan_action_counts,
    plan_credits,
    plan_payment_counts,
    pooled_grade_means,
    status_spellings,
)

__all__ = [
    "activity_days",
    "cleaned_course_titles",
    "compact_advisor_names",
    "copied_payments",
    "credited_lines",
    "dated_requests",
    "days_in_key_order",
    "days_to_load",
    "deciding_entries",
    "decision_calendar",
    "earliest_requests",
    "last_cancelled_plan",
    "entries_with_days",
    "entry_offsets",
    "flagged_entries",
    "folded_emails",
    "highest_plan_id",
    "labelled_lines",
    "lecturer_correction_log",
    "line_action_keys",
    "lines_with_plans",
    "mailbox_owners",
    "new_advisors",
    "new_mailboxes",
    "new_sections",
    "newest_plan",
    "numbered_plans",
    "overall_grade_means",
    "payment_days",
    "plan_action_counts",
    "plan_credits",
    "plan_payment_counts",
    "plans_by_payment",
    "plans_with_prior_grades",
    "plans_with_requests",
    "plans_with_terms",
    "plans_with_text_numbers",
    "plausible_payments",
    "pooled_grade_means",
    "punctuated_advisor_names",
    "reachable_students",
    "request_date_keys",
    "section_capacities",
    "sections_with_courses",
    "stamped_sections",
    "status_spellings",
    "stored_section_keys",
    "stripped_course_codes",
    "titled_student_names",
    "typed_lines",
]
