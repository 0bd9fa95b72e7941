"""Load jobs: delivered files into typed tables, and the school reference table.

Each job writes a new committed version of its output table (see
``classlens.sources.table_store``), so a rerun after a stop leaves neither
partial nor doubled rows, and returns the table as written. Without an
explicit output path the table goes to a fresh folder under the shared work
root named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from classlens.functions.dates import DateLike
from classlens.operators import conform, daily_summary, feeds, geo, usage
from classlens.plans import inputs, survey_reports, usage_reports
from classlens.session import checkpointed, work_path
from classlens.sources import schemas, sinks, table_store
from classlens.sources.loader import check_every_file, load_answers, load_sessions

#: Reports that a refresh rebuilds from the stored tables.
REPORT_TABLES = {
    "filter_choices": usage_reports.filter_choices,
    "school_usage_all_time": usage_reports.school_usage_all_time,
    "all_zone_usage_tiers": usage_reports.all_zone_usage_tiers,
    "confidence_by_school_subject": survey_reports.confidence_by_school_subject,
    "time_saved_by_zone": survey_reports.time_saved_by_zone,
    "word_frequencies_by_zone": survey_reports.word_frequencies_by_zone,
}


def _delivered_sessions(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """The delivered session rows; fails if any file lacks a required column."""
    source = load_sessions(spark, inputs.table_path(tables_dir, "analysis_sessions"), fmt=fmt)
    if fmt == "parquet":
        check_every_file(source, schemas.SESSIONS_REQUIRED)
    return source


def _delivered_answers(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """The delivered answer rows; fails if any file lacks a required column."""
    source = load_answers(spark, inputs.table_path(tables_dir, "survey_answers"), fmt=fmt)
    if fmt == "parquet":
        check_every_file(source, schemas.ANSWERS_REQUIRED)
    return source


def _delivered_schools(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The school dimension with coordinates; fails if a code or a located name occurs twice."""
    schools, locations = inputs.schools(spark, tables_dir), inputs.locations(spark, tables_dir)
    geo.assert_unique(schools, "school_code", "schools")
    geo.assert_unique(locations, "school_name", "school_locations")
    return geo.school_reference(schools, locations)


def ingest_analysis_sessions(
    spark: SparkSession,
    tables_dir: str,
    table: str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Every delivered session row, typed and unchanged, as the sessions table.

    Rows are sorted by ts within each write task (no shuffle), so each Parquet
    row group covers a narrow time range and date filters skip most of them.
    """
    source = _delivered_sessions(spark, tables_dir, fmt)
    target = table or work_path(spark, "sessions")
    table_store.write_table(source.sortWithinPartitions("ts"), target)
    return table_store.read_table(spark, target, schemas.SESSIONS)


def ingest_survey_answers(
    spark: SparkSession,
    tables_dir: str,
    table: str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Every delivered answer row, typed and unchanged, as the answers table.

    Rows are sorted by survey_ts within each write task (no shuffle), so date
    filters skip most row groups.
    """
    source = _delivered_answers(spark, tables_dir, fmt)
    target = table or work_path(spark, "survey_answers")
    table_store.write_table(source.sortWithinPartitions("survey_ts"), target)
    return table_store.read_table(spark, target, schemas.ANSWERS)


def load_school_reference(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """The school dimension with coordinates by exact name, after checking both keys are unique."""
    source = _delivered_schools(spark, tables_dir)
    target = table or work_path(spark, "school_reference")
    table_store.write_table(source, target)
    return table_store.read_table(spark, target)


def chat_usage_feed(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The chat assistant's data feed: writes JSON lines in rank order and returns (rank, record)."""
    records = checkpointed(feeds.usage_json_records(usage.school_usage_all_time(inputs.sessions(spark, tables_dir))))
    target = folder or work_path(spark, "chat_usage_feed")
    sinks.write_json_lines(records, target)
    return records


def conformed_sessions(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Every session once with its school's current attributes; unusable rows go to a quarantine table."""
    schools = inputs.schools(spark, tables_dir)
    judged = conform.with_fault(inputs.sessions(spark, tables_dir), schools)
    target = folder or work_path(spark, "conformed_sessions")
    table_store.write_table(judged.where("reason is not null"), f"{target}/quarantine")
    usable = judged.where("reason is null").drop("reason")
    table_store.write_table(conform.conformed_sessions(usable, schools), f"{target}/sessions")
    return table_store.read_table(spark, f"{target}/sessions")


def conformed_survey_forms(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Every survey form once, as one row with a typed column per question; the answers of unusable forms go to a quarantine table."""
    answers = inputs.answers(spark, tables_dir)
    target = folder or work_path(spark, "conformed_survey_forms")
    judged = checkpointed(conform.judged_forms(answers, inputs.schools(spark, tables_dir)))
    unusable = judged.where("reason is not null").select("response_id", "reason")
    table_store.write_table(answers.join(unusable, "response_id").select(*answers.columns, "reason"), f"{target}/quarantine")
    table_store.write_table(conform.conformed_forms(judged.where("reason is null")), f"{target}/forms")
    return table_store.read_table(spark, f"{target}/forms")


def adoption_by_period(
    spark: SparkSession, tables_dir: str, periods: Sequence[tuple[DateLike, DateLike]] = inputs.PERIODS, summary: str | None = None, delivery: str = "first"
) -> DataFrame:
    """Usage and approximate adoption per school for each period, answered from a stored daily summary of the log.

    The log in ``tables_dir`` is summarised as one ``delivery`` and added to
    the summary table, unless that holds it already; deliveries that were added
    before are not read again.
    """
    target = summary or work_path(spark, "daily_summary")
    table_store.add_part(daily_summary.summarise_days(inputs.sessions(spark, tables_dir)), target, delivery)
    return daily_summary.adoption_by_period(table_store.read_parts(spark, target), periods)


def refresh_report_tables(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Store all deliveries as tables, rebuild the report tables from them, and list the row count of each.

    All deliveries are checked before the first table changes, so a refused one
    leaves every table as it was. Other jobs read the stored tables as
    ``store:<folder>``; every listed table lies in ``<folder>/<its name>``.
    """
    target = folder or work_path(spark, "report_tables")
    deliveries = {
        "sessions": _delivered_sessions(spark, tables_dir).sortWithinPartitions("ts"),
        "answers": _delivered_answers(spark, tables_dir).sortWithinPartitions("survey_ts"),
        "schools": _delivered_schools(spark, tables_dir),
    }
    for name, rows in deliveries.items():
        table_store.write_table(rows, f"{target}/{name}")
    for name, report in REPORT_TABLES.items():
        table_store.write_table(report(spark, f"store:{target}"), f"{target}/{name}")
    written = [(name, "stored") for name in deliveries] + [(name, "report") for name in REPORT_TABLES]
    counts = [(name, layer, table_store.read_table(spark, f"{target}/{name}").count()) for name, layer in written]
    return spark.createDataFrame(counts, "table_name string, layer string, rows bigint")
