"""Tables handed on as CSV files with a header, without losing a character.

Every value is quoted, quotes are doubled, and spaces, backslashes and line breaks stay as they are. A missing value and an
empty text look alike in CSV; both are read as missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FORMAT = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
           "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS", "nullValue": "", "emptyValue": ""}
ROWS_PER_FILE = 1_000_000  # one task reads a file whole, as a value may hold line breaks


def write_csv(table: DataFrame, path: str) -> None:
    """Write a table of plain columns to a new folder."""
    table.write.options(**_FORMAT, quoteAll=True, maxRecordsPerFile=ROWS_PER_FILE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table that ``write_csv`` wrote, with the given types; a value that doesn't fit its type fails the read."""
    rows = spark.read.schema(schema).options(**_FORMAT, multiLine=True, mode="FAILFAST").csv(path)
    return rows.select(*[F.nullif(F.col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
                         for f in schema])
