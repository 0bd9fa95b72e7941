"""Operator edge cases on small hand-built tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from classlens.operators import filters, geo, ranking, survey, time_saved, usage
from classlens.sources import schemas
from classlens.sources.loader import MissingColumnError, load_sessions

D = dt.datetime


def sessions_df(spark, rows):
    """Sessions from (session_id, teacher_id, ts, school_code, school_name, zone_code) tuples."""
    full = [(s, t, ts, code, name, "000001", zone, "E1", "PRIMARY", D(2025, 1, 1)) for s, t, ts, code, name, zone in rows]
    return spark.createDataFrame(full, schemas.SESSIONS)


def usage_rows(spark, rows):
    return spark.createDataFrame(rows, "school_name string, school_code string, total_usage bigint, unique_users bigint")


def test_load_fails_naming_missing_columns(spark, tmp_path):
    df = spark.createDataFrame([("s1", "T1")], "session_id string, teacher_id string")
    path = str(tmp_path / "sessions")
    df.write.parquet(path)
    with pytest.raises(MissingColumnError) as err:
        load_sessions(spark, path)
    for name in ("ts", "school_code", "school_name", "zone_code"):
        assert name in str(err.value)


def test_session_dates_keep_the_whole_last_day(spark):
    df = sessions_df(
        spark,
        [
            ("a", "t", D(2024, 9, 2, 0, 0), "1", "A", "1"),
            ("b", "t", D(2024, 11, 29, 23, 59, 59, 999999), "1", "A", "1"),
            ("c", "t", D(2024, 11, 30), "1", "A", "1"),
            ("d", "t", None, "1", "A", "1"),
        ],
    )
    kept = {r[0] for r in filters.filter_session_dates(df, "2024-09-02", "2024-11-29").select("session_id").collect()}
    assert kept == {"a", "b"}
    assert {r[0] for r in filters.filter_session_dates(df).select("session_id").collect()} == {"a", "b", "c"}


def test_scope_filter_skips_empty_cluster(spark):
    df = sessions_df(spark, [("a", "t", D(2024, 9, 2), "1", "A", "1"), ("b", "t", D(2024, 9, 2), "1", "A", None)])
    assert filters.filter_session_scope(df, "1", cluster="").count() == 1
    assert filters.filter_session_scope(df, "1", cluster="E1", school_type="Primary").count() == 0


def test_survey_dates_stop_at_midnight_of_last_day(spark):
    df = spark.createDataFrame(
        [(1, D(2025, 3, 31, 0, 0, 0)), (2, D(2025, 3, 31, 0, 0, 1)), (3, D(2024, 9, 1, 23, 59, 59))],
        "answer_id bigint, survey_ts timestamp_ntz",
    )
    assert [r[0] for r in filters.filter_survey_dates(df, "2024-09-02", "2025-03-31").collect()] == [1]
    whole = filters.filter_survey_dates(df, "2024-09-02", "2025-03-31", whole_end_day=True)
    assert sorted(r[0] for r in whole.collect()) == [1, 2]


def test_usage_counts_repeats_and_distinct_teachers(spark):
    df = sessions_df(
        spark,
        [
            ("s1", "t1", D(2024, 9, 3), "1", "A", "1"),
            ("s1", None, D(2024, 9, 3), "1", "A", "1"),
            (None, "t2", D(2024, 9, 3), "1", "A", "1"),
            ("s9", "t9", D(2024, 9, 3), "1", None, "1"),
        ],
    )
    rows = {(r[0], r[1]): (r[2], r[3]) for r in usage.school_usage(df, "2024-09-02", "2024-09-05", "1").collect()}
    assert rows == {("A", "1"): (2, 2), (None, "1"): (1, 1)}


def test_tiers_are_strict_and_each_row_gets_one(spark):
    u = usage_rows(spark, [("A", "1", 40, 1), ("B", "2", 75, 1), ("C", "3", 76, 1), ("D", "4", 209, 1)])
    got = {r["school_name"]: (r["tier"], r["mean_usage"]) for r in geo.usage_tiers(u).collect()}
    assert got == {"A": ("low", 100.0), "B": ("medium", 100.0), "C": ("high", 100.0), "D": ("high", 100.0)}


def test_map_drops_unlocated_school_but_counts_it_in_the_mean(spark):
    u = spark.createDataFrame(
        [("Busy", "1", "p", 300, 3), ("Quiet", "2", "p", 100, 1), ("Zero", "3", "p", 10, 1)],
        "school_name string, school_code string, postal_code string, total_usage bigint, unique_users bigint",
    )
    loc = spark.createDataFrame([("Quiet", 1.3, 103.8), ("Zero", 0.0, 103.8)], schemas.LOCATIONS)
    rows = geo.usage_map_points(u, loc).collect()
    assert [(r["school_name"], r["tier"], r["mean_usage"], r["color"], r["radius"]) for r in rows] == [
        ("Quiet", "medium", pytest.approx(410 / 3), "#f5b03b", 5)
    ]


def test_headline_rounds_half_to_even_and_sums_teachers(spark):
    u = usage_rows(spark, [("A", "1", 5, 2), ("A", "2", 4, 2)])
    row = usage.usage_summary(u).first()
    assert (row["n_schools"], row["n_teachers"], row["total_usage"], row["avg_usage_per_teacher"]) == (1, 4, 9, 2.2)
    empty = usage.usage_summary(u.where("false")).first()
    assert (empty["n_schools"], empty["n_teachers"], empty["total_usage"], empty["avg_usage_per_teacher"]) == (0, 0, 0, None)


def test_top_and_bottom_ranks(spark):
    u = usage_rows(spark, [("A", "1", 10, 4), ("B", "2", 8, 3), ("C", "3", 8, 2), ("D", "4", 1, 1)])
    assert [(r["school_name"], r["rank"]) for r in ranking.top_usage(u).collect()] == [("A", 1), ("B", 2), ("C", 3)]
    assert [(r["school_name"], r["rank"]) for r in ranking.bottom_usage(u).collect()] == [("B", 2), ("C", 3), ("D", 4)]
    bands = {r["school_name"]: r["usage_band"] for r in ranking.leaderboard(u).collect()}
    assert bands == {"A": "top", "B": "both", "C": "both", "D": "bottom"}


def _answers(spark, rows):
    """Search rows from (answer_id, school_name, survey_ts, question_id, answer)."""
    full = [(a, "c" + n, n, ts, q, ans) for a, n, ts, q, ans in rows]
    return spark.createDataFrame(
        full, "answer_id bigint, school_code string, school_name string, survey_ts timestamp_ntz, question_id string, answer string"
    )


def test_pairs_multiply_within_a_time_slot(spark):
    t = D(2024, 10, 1)
    s = _answers(spark, [(1, "A", t, "Q1", "Art"), (2, "A", t, "Q1", "ICT"), (3, "A", t, "Q7", "4"), (4, "A", t, "Q7", "n/a")])
    assert survey.pair_answers(s).count() == 4
    grouped = survey.grouped_pairs(s)
    assert sorted((r["subject_group"], r["confidence"]) for r in grouped.collect()) == [("Arts", 4.0), ("Tech", 4.0)]


def test_subject_groups_are_exact(spark):
    t = D(2024, 10, 1)
    s = _answers(spark, [(1, "A", t, "Q1", "Art"), (2, "A", t, "Q1", "art"), (3, "A", t, "Q1", "History"), (4, "A", t, "Q7", "3")])
    grouped = survey.grouped_pairs(s)
    assert [r["subject"] for r in grouped.collect()] == ["Art"]


def test_matrix_picks_first_names_after_cleaning(spark):
    t = D(2024, 10, 1)
    rows = [(1, "S00", t, "Q1", "Art"), (2, "S00", t, "Q7", "n/a")]
    for i in range(1, 16):
        rows += [(10 * i, f"S{i:02d}", t, "Q1", "Music"), (10 * i + 1, f"S{i:02d}", t, "Q7", str(i % 5 + 1))]
    matrix = survey.confidence_matrix(_answers(spark, rows))
    assert matrix.columns == ["school", "lang", "math", "sci", "social_sci", "arts", "pe", "tech"]
    out = matrix.collect()
    assert [r["school"] for r in out] == [f"S{i:02d}" for i in range(1, 16)]
    assert all(r["lang"] is None and r["arts"] is not None for r in out)


def test_matrix_means_equal_means_over_materialised_pairs(spark):
    t1, t2 = D(2024, 10, 1), D(2024, 10, 2)
    s = _answers(
        spark,
        [
            (1, "A", t1, "Q1", "English"), (2, "A", t1, "Q1", "English"), (3, "A", t1, "Q1", "Science"),
            (4, "A", t1, "Q7", "2"), (5, "A", t1, "Q7", "5"), (6, "A", t2, "Q1", "Malay"), (7, "A", t2, "Q7", "4.5"),
        ],
    )
    pairs = survey.grouped_pairs(s)
    want = {(r[0], r[1]): (r[2], r[3]) for r in pairs.groupBy("school_name", "subject_group").agg(F.count("*"), F.avg("confidence")).collect()}
    got = {(r[0], r[1]): (r[2], r[3]) for r in survey.confidence_by_school_subject(s).collect()}
    assert got == want


def test_median_split_and_before_after(spark):
    rows = [(1, "A", D(2024, 10, 1), 10), (2, "A", D(2024, 10, 2), 20), (3, "A", D(2024, 10, 2), 20), (4, "A", D(2024, 10, 3), 60)]
    rows += [(5, "B", D(2024, 10, 1), 30)]
    df = spark.createDataFrame(rows, "answer_id bigint, school_name string, survey_ts timestamp_ntz, time_minutes bigint")
    tags = {r["answer_id"]: r["tag"] for r in time_saved.median_split(df).collect()}
    assert tags == {1: "before", 2: "before", 3: "before", 4: "after", 5: "before"}
    three = df.where("answer_id in (1, 2, 4)")
    out = [tuple(r) for r in time_saved.before_after_minutes(three.unionByName(df.where("answer_id = 5"))).collect()]
    assert out == [("A", 15.0, 60.0)]


def test_median_split_even_count_uses_midpoint(spark):
    # Two answers: the median is their midpoint, so the first is before and the second after.
    rows = [(1, "A", D(2024, 10, 1), 10), (2, "A", D(2024, 10, 3), 20)]
    df = spark.createDataFrame(rows, "answer_id bigint, school_name string, survey_ts timestamp_ntz, time_minutes bigint")
    assert {r["answer_id"]: r["tag"] for r in time_saved.median_split(df).collect()} == {1: "before", 2: "after"}


def test_orphans_include_null_and_padded_codes(spark):
    answers = spark.createDataFrame(
        [(1, 1, "1001", D(2024, 10, 1)), (2, 1, " 1001", D(2024, 10, 1)), (3, 2, None, D(2024, 10, 2)), (4, 3, None, D(2024, 10, 3))],
        "answer_id bigint, response_id bigint, school_code string, survey_ts timestamp_ntz",
    )
    schools = spark.createDataFrame([("1001", "A", "1")], "school_code string, school_name string, zone_code string")
    got = {r[0]: (r[1], r[2]) for r in survey.orphan_survey_answers(answers, schools).collect()}
    assert got == {" 1001": (1, 1), None: (2, 2)}


def test_results_do_not_depend_on_partitioning(spark):
    import os

    from classlens.plans import inputs

    sessions = inputs.sessions(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    a = usage.school_usage_all_time(sessions).collect()
    b = usage.school_usage_all_time(sessions.repartition(13, "teacher_id")).collect()
    assert a == b


def test_median_split_matches_brute_force_on_random_schools(spark):
    import random
    import statistics

    rng = random.Random(7)
    base = D(2024, 9, 1)
    rows, answer_id = [], 0
    for school in range(60):
        pool = [base + dt.timedelta(days=rng.randint(0, 5), hours=rng.choice([0, 0, 9, 13])) for _ in range(4)]
        for _ in range(rng.randint(1, 12)):
            answer_id += 1
            rows.append((answer_id, f"S{school}", rng.choice(pool), 10))
    df = spark.createDataFrame(rows, "answer_id bigint, school_name string, survey_ts timestamp_ntz, time_minutes bigint")
    got = {r["answer_id"]: r["tag"] for r in time_saved.median_split(df).collect()}
    by_school: dict[str, list] = {}
    for a, s, t, _ in rows:
        by_school.setdefault(s, []).append((a, t))
    want = {}
    for items in by_school.values():
        median = statistics.median((t - base).total_seconds() for _, t in items)
        for a, t in items:
            want[a] = "before" if (t - base).total_seconds() <= median else "after"
    assert got == want


def test_zone_filters_accept_names(spark):
    df = sessions_df(spark, [("a", "t", D(2024, 9, 2), "1", "A", "1"), ("b", "t", D(2024, 9, 2), "2", "B", "2")])
    assert [r[0] for r in filters.filter_session_scope(df, "East").select("session_id").collect()] == ["a"]
    assert [r[0] for r in filters.filter_session_scope(df, "2").select("session_id").collect()] == ["b"]


def test_usage_feed_as_one_array(spark):
    import json

    from classlens.operators import feeds

    u = usage_rows(spark, [("A", "1", 3, 1), (None, "2", 9, 2), ("C", "3", 3, 1)])
    records = json.loads(feeds.usage_json_records(u, as_array=True).first()["records"])
    assert [r["school_code"] for r in records] == ["2", "1", "3"]
    assert records[0] == {"school_name": None, "school_code": "2", "total_usage": 9, "unique_users": 2}


def test_pair_totals_match_materialised_pairs_on_random_forms(spark):
    import random

    rng = random.Random(11)
    subjects = ["English", "Art", "ICT", "History", "art", None, "Mathematics"]
    ratings = ["1", "2", "3", "4", "5", "4.5", "n/a", None, "0", "6"]
    times = [D(2024, 10, d, h) for d in (1, 2) for h in (0, 9)]
    rows, answer_id = [], 0
    for school in ("A", "B", "C", "D"):
        for _ in range(rng.randint(3, 25)):
            answer_id += 1
            question = rng.choice(["Q1", "Q7"])
            value = rng.choice(subjects if question == "Q1" else ratings)
            rows.append((answer_id, school, rng.choice(times), question, value))
    s = _answers(spark, rows)
    pairs = survey.grouped_pairs(s)
    want = {
        (r[0], r[1]): (r[2], r[3])
        for r in pairs.groupBy("school_name", "subject_group").agg(F.count("*"), F.avg("confidence")).collect()
    }
    got = {(r[0], r[1]): (r[2], pytest.approx(r[3])) for r in survey.confidence_by_school_subject(s).collect()}
    assert got == want


def test_csv_columns_are_matched_by_header_name(spark, tmp_path):
    from classlens.sources.loader import load_schools

    path = str(tmp_path / "schools.csv")
    with open(path, "w") as out:
        out.write("zone_code,school_name,school_code\n1,A School,1001\n")
    row = load_schools(spark, path, fmt="csv").first()
    assert (row["school_code"], row["school_name"], row["zone_code"], row["postal_code"]) == ("1001", "A School", "1", None)


def test_bounds_on_empty_input_give_one_row_of_nulls(spark):
    empty_sessions = spark.createDataFrame([], schemas.SESSIONS)
    assert [tuple(r) for r in usage.session_date_bounds(empty_sessions).collect()] == [(None, None)]
    empty_answers = spark.createDataFrame([], schemas.ANSWERS)
    assert [tuple(r) for r in survey.survey_time_bounds(empty_answers).collect()] == [(None, None, None, None)]


def test_filter_options_keep_nulls_and_case_variants(spark):
    df = sessions_df(spark, [("a", "t", D(2024, 9, 2), "1", "A", "1"), ("b", "t", D(2024, 9, 2), "2", None, None)])
    df = df.unionByName(df.limit(1).withColumn("school_type", F.lit("Primary")))
    got = {(r[0], r[1]) for r in usage.filter_options(df).collect()}
    assert ("school_name", None) in got and ("zone_code", None) in got
    assert ("school_type", "PRIMARY") in got and ("school_type", "Primary") in got


def test_zone_labels_are_exact(spark):
    schools = spark.createDataFrame(
        [("1", "A", "1"), ("2", "B", " 1"), ("3", "C", None), ("4", "D", "9")], "school_code string, school_name string, zone_code string"
    )
    assert {r[0]: r[3] for r in geo.label_zones(schools).collect()} == {"1": "East", "2": None, "3": None, "4": None}


def test_load_with_renamed_source_columns(spark, tmp_path):
    from classlens.sources.loader import load_schools

    path = str(tmp_path / "dim")
    spark.createDataFrame([("1001", "A School", "1", "x")], "SCHOOLCODE string, SCHOOLNAME string, ZONECODE string, EXTRA string").write.parquet(path)
    df = load_schools(spark, path, rename={"SCHOOLCODE": "school_code", "SCHOOLNAME": "school_name", "ZONECODE": "zone_code"})
    assert df.columns == schemas.SCHOOLS.fieldNames()
    assert tuple(df.first())[:3] == ("1001", "A School", "1")
