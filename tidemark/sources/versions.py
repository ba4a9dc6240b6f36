"""Stored tables that a job replaces as a whole.

Every version is written to a folder of its own; then one row in a small log beside
the folders makes it the current one.  A run that dies before that row leaves the
previous version in place, and readers never see half a version.  Nothing is ever
deleted here: ``superseded_folders`` names what the owner of the storage may remove.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None where none was written yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def _log(path: str) -> str:
    return f"{path.rstrip('/')}/_versions"


def new_folder(path: str) -> str:
    """A folder for the next version; nothing counts until ``commit``."""
    return f"{path.rstrip('/')}/data-{uuid.uuid4().hex}"


def _versions(spark: SparkSession, path: str) -> list[tuple[int, str]]:
    log = read_or_none(spark, _log(path))
    return sorted((r.version, r.folder) for r in log.collect()) if log is not None else []


def commit(spark: SparkSession, path: str, folder: str) -> int:
    """Make ``folder`` the current version of the table at ``path``."""
    version = len(_versions(spark, path)) + 1
    row = spark.createDataFrame([(version, folder.rsplit("/", 1)[1])], "version int, folder string")
    row.withColumn("committed_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(_log(path))
    return version


def current_folder(spark: SparkSession, path: str) -> str | None:
    found = _versions(spark, path)
    return f"{path.rstrip('/')}/{found[-1][1]}" if found else None


def superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """Folders of all versions before the current one."""
    return [f"{path.rstrip('/')}/{folder}" for _, folder in _versions(spark, path)[:-1]]


def read_current(spark: SparkSession, path: str, part: str = "", schema: str | None = None) -> DataFrame:
    """The current version (or its sub-folder ``part``).  With a ``schema`` a version
    without rows can be read too."""
    folder = current_folder(spark, path)
    if folder is None:
        raise FileNotFoundError(f"no version was committed at {path}")
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{folder}/{part}".rstrip("/"))
