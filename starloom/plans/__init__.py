"""Loads, audits and reports for the course-registration warehouse.

``load_*`` and ``refresh_*`` functions take a source and a warehouse, and modify stored tables.
Jobs take ``(spark, source_dir)`` and return a DataFrame. Jobs that load data use a scratch
warehouse, so they act as a dry run and leave the real warehouse untouched.
"""
