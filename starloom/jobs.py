"""Registry of all jobs that take ``(spark, source_dir)`` and return a DataFrame, keyed by name."""

from starloom import models, streaming
from starloom.plans import audits, dimensions, facts, reports, steps
from starloom.plans.ingest import date_parse
from starloom.plans.runs import warehouse_first_load, warehouse_refresh
from starloom.plans.upkeep import warehouse_backfill, warehouse_purge_students

_WAREHOUSE_JOBS = (
    warehouse_first_load,
    warehouse_refresh,
    warehouse_backfill,
    warehouse_purge_students,
)

JOBS = {job.__name__: job for job in (*_WAREHOUSE_JOBS, date_parse)} | {
    name: getattr(package, name)
    for package in (dimensions, facts, audits, reports, streaming, models, steps)
    for name in package.__all__
}
