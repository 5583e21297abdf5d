"""Helpers for building small test inputs and comparing results regardless of row order."""

from collections import Counter
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from starloom.schemas import ARCHIVE, DELIVERIES, SOURCE_TABLES
from starloom.sources.files import Folder
from starloom.sources.tables import TableSpec

ALL_TABLES = (*SOURCE_TABLES, ARCHIVE, DELIVERIES)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def create_arrow_table(types, rows):
    """Build an Arrow table from tuples. Dates and timestamps may be given as ISO strings."""
    columns = list(zip(*rows)) or [[] for _ in types]
    return pa.table(
        {
            name: pa.array(list(values)).cast(ARROW_TYPES[dtype])
            for (name, dtype), values in zip(types.items(), columns, strict=True)
        }
    )


def create_df(spark, rows, /, **types):
    return spark.createDataFrame(
        create_arrow_table(types, rows), TableSpec("rows", **types).ddl
    )


def write_source_tables(folder, tables):
    """Write all source tables as Parquet and return the folder path. Omitted tables are empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for spec in ALL_TABLES:
        table = create_arrow_table(spec.types, tables.get(spec, []))
        pq.write_table(table, Path(folder) / f"{spec.name}.parquet")
    return str(folder)


def arrow_to_tuples(table):
    """Return an Arrow table's rows as tuples, with dates and timestamps as ISO strings."""
    columns = [
        column.cast(pa.string()) if pa.types.is_temporal(column.type) else column
        for column in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def collect_sorted_rows(rows):
    """Return a DataFrame's rows as sorted tuples, nulls first."""
    return sorted(
        arrow_to_tuples(rows.toArrow()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def run_sql(source_dir, statement):
    with duckdb.connect() as connection:
        for spec in ALL_TABLES:
            connection.execute(
                f"CREATE VIEW {spec.name} AS FROM '{source_dir}/{spec.name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def _to_row_multiset(table):
    """Count each distinct row, rounding doubles to ignore differences from summation order."""
    return Counter(
        tuple(f"{value:.11g}" if isinstance(value, float) else value for value in row)
        for row in arrow_to_tuples(table)
    )


def assert_tables_equal(actual, expected):
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    actual_rows = _to_row_multiset(actual)
    expected_rows = _to_row_multiset(expected)
    extra = list((actual_rows - expected_rows).items())
    missing = list((expected_rows - actual_rows).items())
    assert not extra and not missing, f"surplus {extra[:5]}, missing {missing[:5]}"


@contextmanager
def settings(spark, **overrides):
    """Temporarily override Spark SQL configs. The keyword ``a_b`` maps to ``spark.sql.a.b``."""
    overrides = {
        f"spark.sql.{name.replace('_', '.')}": value
        for name, value in overrides.items()
    }
    original_conf = {name: spark.conf.get(name) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def get_physical_plan(rows):
    """Return a DataFrame's physical plan as text. After an action, this is the executed plan."""
    with redirect_stdout(StringIO()) as output:
        rows.explain("formatted")
    return output.getvalue()


class Stopped(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stop_before_commit(table_name):
    """Make writes to a table fail after writing their data files but before committing."""
    original_mark = Folder.mark

    def failing_mark(folder, marker):
        if f"/{table_name}/" in folder.path:
            raise Stopped(table_name)
        original_mark(folder, marker)

    with patch.object(Folder, "mark", failing_mark):
        yield
