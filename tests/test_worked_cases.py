"""Reports on small made-up tables, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from classlens.operators import outcomes, survey, time_saved, usage
from classlens.plans import loads, usage_reports
from classlens.sources import table_store
from classlens.sources.loader import MissingColumnError, check_every_file, load_answers

T1, T2, T3 = (dt.datetime(2025, 1, day, 9) for day in (6, 7, 8))
ANSWERS = "answer_id long, school_name string, survey_ts timestamp_ntz, question_id string, answer string"


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_confidence_matrix_pairs_answers_of_one_time(spark):
    # Two subjects and two ratings at T1 make four pairs; "n/a" is no rating.
    search = spark.createDataFrame(
        [
            (1, "Ash", T1, "Q1", "English"), (2, "Ash", T1, "Q1", "Science"),
            (3, "Ash", T1, "Q7", "2"), (4, "Ash", T1, "Q7", "4"),
            (5, "Ash", T2, "Q1", "English"), (6, "Ash", T2, "Q7", "5"),
            (7, "Ash", T3, "Q1", "English"), (8, "Ash", T3, "Q7", "n/a"),
        ],
        ANSWERS,
    )
    (row,) = survey.confidence_matrix(search).collect()
    assert row["school"] == "Ash" and row["sci"] == 3.0 and row["math"] is None
    assert row["lang"] == pytest.approx((2 + 4 + 5) / 3)
    assert survey.rated_pairs(search).count() == 5


def test_busy_slot_keeps_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(survey, "SLOT_ROWS", 7)
    data = [(i, "Ash", T1, "Q1", "English") for i in range(40)] + [(100 + i, "Ash", T1, "Q7", "3") for i in range(30)]
    pairs = survey.pair_answers(spark.createDataFrame(data, ANSWERS))
    assert pairs.count() == 1200 == pairs.distinct().count()


def test_minutes_before_and_after_the_median_time(spark):
    # Ash: the lower median of four times is the second one. Elm has one time only, so nothing after it.
    strict = spark.createDataFrame(
        [("Ash", T1, 10), ("Ash", T2, 20), ("Ash", T3, 30), ("Ash", T3, 50), ("Elm", T1, 5)],
        "school_name string, survey_ts timestamp_ntz, time_minutes long",
    )
    assert rows(time_saved.before_after_minutes(strict)) == [("Ash", 15.0, 40.0)]


def test_usage_change_and_adoption_rate(spark):
    day = lambda text: dt.date.fromisoformat(text)
    at = lambda text: dt.datetime.fromisoformat(text + "T10:00:00")
    sessions = spark.createDataFrame(
        [
            ("a", "t1", at("2025-01-11"), "1"), ("b", "t1", at("2025-01-20"), "1"), (None, "t2", at("2025-01-15"), "1"),
            ("c", "t1", at("2025-01-10"), "1"), ("d", "t3", at("2025-01-01"), "1"), ("e", "t3", at("2024-12-31"), "1"),
        ],
        "session_id string, teacher_id string, ts timestamp_ntz, school_code string",
    )
    schools = spark.createDataFrame([("1", "Ash", "1"), ("2", "Elm", None)], "school_code string, school_name string, zone_code string")
    period = day("2025-01-11"), day("2025-01-20")
    assert rows(usage.school_usage_change(sessions, schools, *period)) == [("1", "Ash", "1", 2, 2, 0, 2, 2, 1), ("2", "Elm", None, 0, 0, 0, 0, 0, 0)]
    postings = spark.createDataFrame(
        [("t1", "1", None, day("2025-01-11")), ("t4", "1", day("2025-01-20"), None), ("t5", "1", day("2025-01-21"), None), ("t6", "1", day("2025-01-15"), day("2025-01-12"))],
        "teacher_id string, school_code string, start_date date, end_date date",
    )
    assert rows(usage.school_adoption_rate(sessions, postings, schools, *period)) == [("1", "Ash", "1", 2, 1, 1, 0.5), ("2", "Elm", None, 0, 0, 0, None)]


def test_onboarding_curve_by_hand(spark):
    """Of four who could start, one does in week 0, one leaves in week 1 and one starts in week 2; the fourth never does."""
    day = lambda text: dt.date.fromisoformat("2025-01-" + text)
    sessions = spark.createDataFrame(
        [(t, dt.datetime.combine(day(d), dt.time(9))) for t, d in [("a", "03"), ("a", "20"), ("c", "17"), ("late", "08"), ("b", "20")]]
        + [("d", dt.datetime(1970, 1, 1)), (None, dt.datetime(2025, 1, 1))],
        "teacher_id string, ts timestamp_ntz",
    )
    postings = spark.createDataFrame(
        [
            ("a", "1", None, None), ("a", "1", None, None), ("b", "1", None, day("08")), ("c", "2", day("01"), None), ("d", "1", dt.date(2020, 1, 1), None),
            ("late", "1", day("09"), None), ("e", "other", None, None), ("f", "1", day("09"), day("08")), (None, "1", None, None),
        ],
        "teacher_id string, school_code string, start_date date, end_date date",
    )
    schools = spark.createDataFrame([("1", None), ("2", None), ("3", "1")], "school_code string, zone_code string")
    found = usage.onboarding_curve(sessions, postings, schools, day("01"), day("31")).orderBy("week").collect()
    assert [tuple(r)[:4] for r in found] == [(None, 0, 4, 1), (None, 1, 3, 0), (None, 2, 2, 1), (None, 3, 1, 0), (None, 4, 1, 0)]
    assert [r["share_started"] for r in found] == pytest.approx([0.25, 0.25, 0.625, 0.625, 0.625])


def test_incomplete_file_fails_wherever_it_lies(spark, tmp_path):
    for place in range(3):
        path = str(tmp_path / str(place))
        for i in range(3):
            part = spark.range(5).selectExpr("id as answer_id", "id as response_id", "'1' as school_code", "timestamp_ntz'2025-01-01 00:00:00' as survey_ts", "'Q1' as question_id", "'x' as question_text", "'y' as answer")
            (part.drop("question_id") if i == place else part).coalesce(1).write.mode("append").parquet(path)
        with pytest.raises(MissingColumnError, match="question_id"):
            check_every_file(load_answers(spark, path), ("answer_id", "question_id"))


def test_slow_clock_does_not_hide_a_write(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "t")
    table_store.write_table(spark.range(3), path)
    monkeypatch.setattr(table_store, "new_version", lambda: "19990101T000000000000-slow")
    table_store.write_table(spark.range(10), path)
    assert table_store.read_table(spark, path).count() == 10


def test_reports_read_committed_and_catalogue_tables(spark, tmp_path, monkeypatch):
    from tests.conftest import data_dir

    log = spark.read.parquet(data_dir("sf0.001") + "/analysis_sessions.parquet")
    expected = rows(usage_reports.school_usage_search(spark, data_dir("sf0.001")))
    for _ in range(2):
        table_store.write_table(log, str(tmp_path / "sessions"))
    assert rows(usage_reports.school_usage_search(spark, f"store:{tmp_path}")) == expected
    log.createOrReplaceTempView("analysis_sessions_view")
    from classlens.sources.loader import load_sessions

    assert load_sessions(spark, "catalog:analysis_sessions_view").count() == log.count()


def test_refresh_keeps_tables_when_a_delivery_is_refused(spark, tmp_path):
    from tests.conftest import data_dir

    source, target = data_dir("sf0.001"), str(tmp_path / "tables")
    first = rows(loads.refresh_report_tables(spark, source, target))
    assert all(table_store.read_table(spark, f"{target}/{name}").count() == n for name, _, n in first)
    assert len(first) == 9 and rows(loads.refresh_report_tables(spark, source, target)) == first
    reports = {name: rows(table_store.read_table(spark, f"{target}/{name}")) for name in ("time_saved_by_zone", "filter_choices")}
    assert all(reports[name] == rows(loads.REPORT_TABLES[name](spark, source)) for name in reports)
    bad = str(tmp_path / "bad")
    for name in ("analysis_sessions", "survey_answers", "schools", "school_locations"):
        table = spark.read.parquet(f"{source}/{name}.parquet")
        (table.drop("question_id") if name == "survey_answers" else table.limit(5)).write.parquet(f"{bad}/{name}.parquet")
    kept = table_store.latest_version(spark, f"{target}/sessions")
    with pytest.raises(MissingColumnError, match="question_id"):
        loads.refresh_report_tables(spark, bad, target)
    assert table_store.latest_version(spark, f"{target}/sessions") == kept


def test_profile_means_count_a_form_for_each_of_its_profiles(spark):
    # Form 1 has two profiles (one stated twice); form 3 has none.
    answers = spark.createDataFrame(
        [
            (1, "Q5", "Novice"), (1, "Q5", "Novice"), (1, "Q5", "Coach"), (1, "Q6", "2"), (1, "Q4", "no idea"),
            (2, "Q5", "Novice"), (2, "Q6", "5"), (2, "Q7", "n/a"), (2, "Q4", "about 30 min"), (3, "Q6", "1"),
        ],
        "response_id long, question_id string, answer string",
    )
    assert rows(outcomes.teacher_profile_outcomes(answers)) == [("Coach", 1, 2.0, None, 0.0), ("Novice", 2, 3.5, None, 15.0)]
