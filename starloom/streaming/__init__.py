"""Structured Streaming implementations of the incremental loads.

The writer functions take streaming DataFrames and return a stream writer; the caller configures
its checkpoint location and trigger. Each ``stream_*`` job replays the stored source tables
through one of these writers and returns the resulting table.
"""

from starloom.streaming.cancellations import stream_cancellation_facts
from starloom.streaming.course_versions import stream_course_versions
from starloom.streaming.decisions import stream_hourly_decisions, stream_latest_decision
from starloom.streaming.lines import stream_enrolment_append, stream_section_seats
from starloom.streaming.payments import stream_paid_plans

__all__ = [
    "stream_latest_decision",
    "stream_hourly_decisions",
    "stream_section_seats",
    "stream_enrolment_append",
    "stream_cancellation_facts",
    "stream_paid_plans",
    "stream_course_versions",
]
