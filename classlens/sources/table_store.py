"""Write-once table versions with a commit log.

A table lives under one folder::

    <path>/data/version=<v>/part-*   one complete copy per successful write
    <path>/commits/                  one JSON line per committed version

A write puts a whole new version beside the old ones and only then appends
its commit line. Readers take the newest committed version. A job stopped
half-way leaves an uncommitted version that no reader ever sees, and running
it again commits a fresh complete copy, so the table never holds partial or
doubled rows. Nothing is overwritten or deleted; expiring old versions is left
to the storage retention policy.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

_COMMIT_SCHEMA = "version STRING, committed_at TIMESTAMP_NTZ, format STRING, number BIGINT, part STRING"


def new_version() -> str:
    """A unique version id; the time in it only helps people who look at the folder."""
    now = dt.datetime.now(dt.timezone.utc)
    return now.strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def data_path(path: str, version: str) -> str:
    return f"{path.rstrip('/')}/data/version={version}"


def commit(spark: SparkSession, path: str, version: str, fmt: str = "parquet", part: str | None = None) -> None:
    """Append the commit line that makes ``version``, of the whole table or of one part, visible to readers."""
    newest = _newest(spark, path)
    number = (newest["number"] if newest else 0) + 1
    line = spark.createDataFrame(
        [(version, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), fmt, number, part)], _COMMIT_SCHEMA
    )
    line.coalesce(1).write.mode("append").json(f"{path.rstrip('/')}/commits")


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new committed version of the table at ``path``; returns the version."""
    version = new_version()
    writer = df.write.format(fmt).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(data_path(path, version))
    commit(df.sparkSession, path, version, fmt)
    return version


def _newest(spark: SparkSession, path: str) -> Row | None:
    """Number and version of the newest commit. Commits are numbered in order, so clocks of different hosts don't matter."""
    try:
        commits = spark.read.schema(_COMMIT_SCHEMA).json(f"{path.rstrip('/')}/commits")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return commits.agg(F.max(F.struct(F.coalesce("number", F.lit(0)).alias("number"), "version")).alias("newest")).first()["newest"]


def latest_version(spark: SparkSession, path: str) -> str | None:
    """Newest committed version of the table at ``path``, or None when nothing is committed."""
    newest = _newest(spark, path)
    return newest["version"] if newest else None


def read_table(spark: SparkSession, path: str, schema=None, fmt: str = "parquet") -> DataFrame:
    """The newest committed version of the table at ``path``."""
    version = latest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no committed version under {path}")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(data_path(path, version))


def parts(spark: SparkSession, path: str) -> dict[str, str]:
    """The version of each committed part of a table that grows part by part."""
    if _newest(spark, path) is None:
        return {}
    commits = spark.read.schema(_COMMIT_SCHEMA).json(f"{path.rstrip('/')}/commits").where("part is not null")
    newest = commits.groupBy("part").agg(F.min(F.struct("number", "version")).alias("first"))
    return {r["part"]: r["first"]["version"] for r in newest.collect()}


def add_part(df: DataFrame, path: str, part: str) -> None:
    """Write ``df`` as one part of the table at ``path``, beside the others. A part that is already there stays as it is."""
    if part not in parts(df.sparkSession, path):
        version = new_version()
        df.write.mode("errorifexists").parquet(data_path(path, version))
        commit(df.sparkSession, path, version, part=part)


def read_parts(spark: SparkSession, path: str) -> DataFrame:
    """All parts of the table at ``path`` together."""
    versions = parts(spark, path).values()
    if not versions:
        raise FileNotFoundError(f"no committed part under {path}")
    return spark.read.parquet(*[data_path(path, version) for version in versions])
