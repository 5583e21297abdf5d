"""Lossless CSV I/O that preserves whitespace, quotes, line breaks and nulls versus empty strings.

Multiline CSV is not splittable, so Spark reads each file in one task. Deliver data as many files.
"""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

_LOSSLESS_CSV_OPTIONS = {
    "header": "true",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files to a new folder, with nulls as empty fields and empty strings as ``""``."""
    df.write.options(**_LOSSLESS_CSV_OPTIONS).csv(path)


def read_csv(
    spark: SparkSession, paths: Sequence[str], ddl: str, **options: str
) -> DataFrame:
    """Read CSV files with an explicit schema, failing if a header does not match it.

    By default Spark also parses quoted empty strings as null. Setting ``nullValue`` to a unique
    sentinel ensures that only unquoted empty fields become null.
    """
    defaults = {"multiLine": "true", "enforceSchema": "false", "nullValue": uuid4().hex}
    return (
        spark.read.schema(ddl)
        .options(**_LOSSLESS_CSV_OPTIONS | defaults | options)
        .csv(list(paths))
    )
