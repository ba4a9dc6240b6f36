"""File sources and sinks: CSV, Parquet and ORC.

CSV dialect: comma separator, ``"`` quotes escaped by doubling, a header
row, no trimming of outer spaces, and microsecond timestamps.  A missing
value is written as an empty field; empty text as a quoted empty field.
Reading with a ``nullValue`` that never occurs keeps the two apart: only
the unquoted empty field becomes NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Options shared by CSV readers and writers of this library.
CSV_DIALECT = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "multiLine": "true",
}

# A null marker that never occurs in data, so empty quoted text stays ''.
_NEVER = "\u0000"


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists",
              partition_by: Sequence[str] = (), compression: str | None = None) -> None:
    """Headed CSV; NULL as an empty field, empty text as ``""``."""
    writer = df.write.mode(mode).options(**CSV_DIALECT).option("emptyValue", '""')
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def csv_read_options(keep_empty_text: bool = True, recursive: bool = False,
                     glob: str | None = None, multiline: bool = True,
                     check_header: bool = False) -> dict[str, str]:
    """Reader options of the library's CSV dialect (see ``read_csv``); shared
    by batch and streaming readers."""
    options = dict(CSV_DIALECT, multiLine="true" if multiline else "false", mode="PERMISSIVE")
    if keep_empty_text:
        options.update(nullValue=_NEVER, emptyValue="")
    if check_header:
        options["enforceSchema"] = "false"
    if recursive:
        options["recursiveFileLookup"] = "true"
    if glob:
        options["pathGlobFilter"] = glob
    return options


def read_csv(spark: SparkSession, path: str, schema: str, keep_empty_text: bool = True,
             recursive: bool = False, glob: str | None = None,
             multiline: bool = True, check_header: bool = False) -> DataFrame:
    """Headed CSV with a declared schema (no inference).

    ``keep_empty_text`` reads a quoted empty field as '' and only an
    unquoted empty field as NULL.  ``multiline`` allows line breaks inside
    quoted fields; it reads each file whole, so leave it off for large
    files known to hold none.  ``check_header`` validates every file's
    header against the schema's column names, so a file with other or
    shifted columns fails the read instead of loading misplaced values.
    """
    options = csv_read_options(keep_empty_text, recursive, glob, multiline, check_header)
    return spark.read.schema(schema).options(**options).csv(path)


def read_csv_inferred(spark: SparkSession, path: str, widen_integers: bool = True, multiline: bool = True) -> DataFrame:
    """Headed CSV with column types inferred from the content (an extra
    pass over the data); empty fields read as NULL.  ``widen_integers``
    returns every inferred integer column as bigint, so a column's type does
    not depend on the size of the values in one export.  Types come from all
    rows; declare a schema instead when the input is large and its columns
    are known.  ``multiline`` is as in ``read_csv``."""
    df = (spark.read.option("header", "true").option("inferSchema", "true")
          .option("escape", '"').option("multiLine", multiline).csv(path))
    if not widen_integers:
        return df
    narrow = (T.IntegerType, T.ShortType, T.ByteType)
    return df.select(*[F.col(f"`{f.name}`").cast("bigint").alias(f.name)
                       if isinstance(f.dataType, narrow) else F.col(f"`{f.name}`")
                       for f in df.schema.fields])


def write_orc(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).orc(path)


def read_orc(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.orc(path)
