"""Reading input tables with a fixed schema.

A load first looks at the column names the files carry (for Parquet this
reads footers only) and fails, naming every missing column, when a required
one is absent. It then reads the files with the fixed schema, so types never
depend on inference and extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from classlens.sources import schemas, table_store


STORE, CATALOG = "store:", "catalog:"


class MissingColumnError(ValueError):
    """Raised when delivered files lack a column that a job requires."""


def _check_columns(path: str, names: Collection[str], schema: StructType, required: tuple[str, ...] | None) -> None:
    wanted = required if required is not None else tuple(schema.fieldNames())
    missing = [c for c in wanted if c not in names]
    if missing:
        raise MissingColumnError(f"{path}: missing required column(s): {', '.join(missing)}")


def check_every_file(table: DataFrame, required: tuple[str, ...]) -> None:
    """Fail if any Parquet file of ``table`` lacks a required column.

    Such a file reads as nulls. Spark therefore counts each file's values, and
    only files that have none in a required column get their own footer read.
    """
    counts = table.groupBy(F.col("_metadata.file_path").alias("file")).agg(*[F.count(c).alias(c) for c in required])
    empty = counts.where(F.least(*[F.col(c) for c in required]) == 0) if len(required) > 1 else counts.where(F.col(required[0]) == 0)
    for row in empty.select("file").toLocalIterator():
        _check_columns(row["file"], table.sparkSession.read.parquet(row["file"]).columns, table.schema, required)


def load_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    required: tuple[str, ...] | None = None,
    fmt: str = "parquet",
    rename: dict[str, str] | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``path`` as ``schema``, failing with a message that names missing required columns.

    ``path`` is a file or folder, ``store:`` with the folder of a table that a
    load job committed, or ``catalog:`` with the name of a catalogue table.
    ``rename`` maps source column names to ours (for example ``SCHOOLCODE`` to
    ``school_code``); with it the files are read as they are and each column is
    cast to its fixed type. CSV files always take that path, matching columns
    by header name, because Spark applies a given CSV schema by position.
    """
    if path.startswith((STORE, CATALOG)):
        stored = table_store.read_table(spark, path.removeprefix(STORE)) if path.startswith(STORE) else spark.table(path.removeprefix(CATALOG))
        stored = stored.withColumnsRenamed(rename or {})
        _check_columns(path, stored.columns, schema, required)
        return stored.select([(F.col(f.name) if f.name in stored.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields])
    opts = dict(options or {})
    if fmt == "csv":
        opts.setdefault("header", "true")
    present = spark.read.format(fmt).options(**opts).load(path)
    if rename:
        present = present.withColumnsRenamed(rename)
    names = set(present.columns)
    _check_columns(path, names, schema, required)
    if rename or fmt == "csv":
        return present.select(
            [
                (F.col(f.name) if f.name in names else F.lit(None)).cast(f.dataType).alias(f.name)
                for f in schema.fields
            ]
        )
    return spark.read.format(fmt).options(**opts).schema(schema).load(path)


def load_sessions(spark: SparkSession, path: str, **kwargs) -> DataFrame:
    """The session log: one row per delivered session row."""
    return load_table(spark, path, schemas.SESSIONS, schemas.SESSIONS_REQUIRED, **kwargs)


def load_answers(spark: SparkSession, path: str, **kwargs) -> DataFrame:
    """Survey answers in long format: one row per answer."""
    return load_table(spark, path, schemas.ANSWERS, schemas.ANSWERS_REQUIRED, **kwargs)


def load_schools(spark: SparkSession, path: str, **kwargs) -> DataFrame:
    """The school dimension."""
    return load_table(spark, path, schemas.SCHOOLS, schemas.SCHOOLS_REQUIRED, **kwargs)


def load_locations(spark: SparkSession, path: str, **kwargs) -> DataFrame:
    """School coordinates by exact school name."""
    return load_table(spark, path, schemas.LOCATIONS, schemas.LOCATIONS_REQUIRED, **kwargs)


def load_postings(spark: SparkSession, path: str, **kwargs) -> DataFrame:
    """The staff list: one row per posting of a teacher to a school."""
    return load_table(spark, path, schemas.POSTINGS, **kwargs)
