"""Table versions, approximate reports against exact answers, and physical plan checks."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from classlens.operators import usage
from classlens.plans import inputs, loads, survey_reports, usage_reports
from classlens.sources import table_store
from tests.conftest import data_dir


def test_rewrite_replaces_rather_than_doubles(spark, tmp_path):
    path = str(tmp_path / "t")
    df = spark.range(5)
    table_store.write_table(df, path)
    table_store.write_table(df, path)
    assert table_store.read_table(spark, path).count() == 5


def test_uncommitted_version_is_invisible(spark, tmp_path):
    path = str(tmp_path / "t")
    table_store.write_table(spark.range(3), path)
    # A version whose job stopped before its commit line: data files but no commit.
    spark.range(100).write.parquet(table_store.data_path(path, "99999999T999999999999-stopped"))
    assert table_store.read_table(spark, path).count() == 3


def test_ingest_keeps_every_row(spark, tmp_path):
    tables = data_dir("odd")
    out = loads.ingest_analysis_sessions(spark, tables, str(tmp_path / "sessions"))
    assert out.count() == inputs.sessions(spark, tables).count()
    again = loads.ingest_analysis_sessions(spark, tables, str(tmp_path / "sessions"))
    assert again.count() == out.count()


def test_school_reference_rejects_repeated_codes(spark, tmp_path):
    src = str(tmp_path / "tables")
    schools = inputs.schools(spark, data_dir("sf0.001"))
    schools.unionByName(schools.limit(1)).write.parquet(f"{src}/schools.parquet")
    inputs.locations(spark, data_dir("sf0.001")).write.parquet(f"{src}/school_locations.parquet")
    with pytest.raises(ValueError, match="school_code"):
        loads.load_school_reference(spark, src, str(tmp_path / "ref"))


def test_chat_feed_writes_json_lines_in_rank_order(spark, tmp_path):
    import json

    folder = str(tmp_path / "feed")
    records = loads.chat_usage_feed(spark, data_dir("sf0.001"), folder).collect()
    lines = [r[0] for r in table_store.read_table(spark, folder, fmt="text").collect()]
    assert [json.loads(x) for x in lines] == [json.loads(r["record"]) for r in records]
    assert all(set(json.loads(x)) == {"school_name", "school_code", "total_usage", "unique_users"} for x in lines)


@pytest.mark.parametrize("dataset", ["sf0.01", "sf0.1"])
def test_approx_adoption_within_bounds(spark, dataset):
    sessions = inputs.sessions(spark, data_dir(dataset))
    exact = {(r[0], r[1]): (r[2], r[3]) for r in usage.school_usage_all_time(sessions).collect()}
    approx = {(r[0], r[1]): (r[2], r[3]) for r in usage.approx_school_adoption(sessions).collect()}
    assert exact.keys() == approx.keys()
    for key, (total, users) in exact.items():
        est_total, est_users = approx[key]
        assert est_total == total
        if users < 100:
            assert est_users == users
        else:
            assert abs(est_users - users) <= 0.05 * users


PLAN_QUERIES = [
    (usage_reports.school_usage_search, "analysis_sessions"),
    (usage_reports.school_usage_map, "analysis_sessions"),
    (survey_reports.survey_search, "survey_answers"),
    (survey_reports.feedback_excerpts, "survey_answers"),
    (survey_reports.confidence_matrix, "survey_answers"),
    (survey_reports.avg_time_saved, "survey_answers"),
]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("job,table", PLAN_QUERIES)
def test_plans_stay_in_the_jvm_and_push_filters(spark, job, table):
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "PushedFilters: [" in plan
    pushed = [line for line in plan.splitlines() if table in line and "PushedFilters" in line]
    assert pushed and all("PushedFilters: []" not in line for line in pushed)


def test_survey_search_broadcasts_the_school_dimension(spark):
    plan = _plan(survey_reports.survey_search(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_matrix_never_builds_pairs_row_by_row(spark):
    plan = _plan(survey_reports.confidence_matrix(spark, data_dir("sf0.001")))
    # Both join inputs are aggregated per (school, time) before they meet.
    assert plan.count("HashAggregate") >= 4


def test_survey_search_reads_only_needed_columns(spark):
    plan = _plan(survey_reports.survey_search(spark, data_dir("sf0.001")))
    read = [line for line in plan.splitlines() if "ReadSchema" in line and "answer_id" in line]
    assert read and "question_text" not in read[0] and "response_id" not in read[0]


def test_tables_dir_comes_from_environment():
    assert os.path.isdir(data_dir("sf0.001"))


def test_no_report_plan_leaves_the_jvm(spark):
    from classlens import cli

    writing = {"ingest_analysis_sessions", "ingest_survey_answers", "load_school_reference", "chat_usage_feed"}
    # Spark has no multinomial draws, so the survey ranges take them from numpy, on counts per school.
    drawing = {"survey_mean_intervals"}
    for name, job in sorted(cli.jobs().items()):
        if name in writing | drawing:
            continue
        plan = _plan(job(spark, data_dir("sf0.001")))
        assert "PythonUDF" not in plan and "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan, name


def test_table_without_commits_is_absent(spark, tmp_path):
    path = str(tmp_path / "t")
    # Data written by a job that stopped before its first commit line.
    spark.range(3).write.parquet(table_store.data_path(path, "20250101T000000000000-stopped"))
    assert table_store.latest_version(spark, path) is None
    with pytest.raises(FileNotFoundError):
        table_store.read_table(spark, path)
