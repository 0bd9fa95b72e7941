"""Where the jobs find their input tables, and their default report parameters.

A tables folder holds one Parquet dataset per table, named
``<table>.parquet``: ``analysis_sessions``, ``survey_answers``, ``schools``
and ``school_locations``. Instead of a folder, jobs also take
``store:<folder>``, which holds the tables that the load jobs committed (there
the log is named ``sessions`` and the survey ``answers``), and
``catalog:<schema>``, a schema of the catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from classlens.sources.loader import CATALOG, STORE, load_answers, load_locations, load_postings, load_schools, load_sessions

# Default scope of the usage reports: the East zone over the autumn term.
REPORT_ZONE = "1"
# Default narrower scope of the session listing: one cluster and school type of that zone.
REPORT_CLUSTER, REPORT_SCHOOL_TYPE = "E3", "PRIMARY"
USAGE_START, USAGE_END = "2024-09-02", "2024-11-29"
# The product's launch and the last day of the session log.
LAUNCH_DAY, LAST_DAY = "2024-01-02", "2025-06-30"
# Default window of the survey reports: the 2024/25 survey season.
SURVEY_START, SURVEY_END = "2024-09-02", "2025-03-31"
# Periods whose adoption is compared by default: the whole log, the autumn term, and the turn of the year.
PERIODS = ((LAUNCH_DAY, LAST_DAY), (USAGE_START, USAGE_END), ("2024-11-01", "2025-01-31"))


#: Names of the committed tables that differ from those of the delivered files.
STORED_NAMES = {"analysis_sessions": "sessions", "survey_answers": "answers"}


def table_path(tables_dir: str, name: str) -> str:
    """Where a table lies: a Parquet dataset, a committed table (``store:<folder>``) or a catalogue table (``catalog:<schema>``)."""
    if tables_dir.startswith(STORE):
        return f"{tables_dir.rstrip('/')}/{STORED_NAMES.get(name, name)}"
    if tables_dir.startswith(CATALOG):
        return f"{tables_dir}.{name}"
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_sessions(spark, table_path(tables_dir, "analysis_sessions"))


def answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_answers(spark, table_path(tables_dir, "survey_answers"))


def schools(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_schools(spark, table_path(tables_dir, "schools"))


def locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_locations(spark, table_path(tables_dir, "school_locations"))


def postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_postings(spark, table_path(tables_dir, "staff_postings"))
