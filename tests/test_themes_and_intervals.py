"""Feedback themes, phrases, survey ranges, areas and the daily summary on small made-up rows and against exact counts."""

from __future__ import annotations

import collections
import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from classlens.operators import conform, daily_summary, geo, intervals, themes, usage
from classlens.plans import inputs, loads
from classlens.sources import table_store
from tests.conftest import data_dir


def test_themes_recover_planted_ones(spark):
    """Made-up answers, each from one of four word lists, with common words mixed in."""
    rng = random.Random(4)
    lists = ["printer paper toner cable plug", "marking grading rubric feedback essay", "timetable hours meeting deadline rush", "login password account reset email"]
    rows = []
    for i in range(600):
        words = rng.choices(lists[i % 4].split(), k=5) + rng.choices("lesson students really the and school".split(), k=3)
        rng.shuffle(words)
        rows.append((i, " ".join(words)))
    rows += [(1000, "   "), (1001, None), (1002, "the and !!"), (1003, "zyzzyva")]
    answers = spark.createDataFrame(rows, "answer_id long, answer string")
    found = {r["answer_id"]: r for r in themes.feedback_themes(answers, n_themes=4).collect()}
    assert set(found) == {i for i, text in rows if text and text.strip()}
    planted = collections.Counter((found[i]["theme"], i % 4) for i in range(600))
    assert sum(max(n for (t, _), n in planted.items() if t == theme) for theme in range(1, 5)) > 590
    assert all(set(found[i]["theme_words"].split()) <= set((lists[i % 4] + " lesson students really school").split()) for i in range(4))
    assert found[1002]["theme"] == found[1003]["theme"] == 0
    assert {r["theme_answers"] for r in found.values()} == set(collections.Counter(r["theme"] for r in found.values()).values())

    again = themes.feedback_themes(answers.orderBy(F.rand(3)).repartition(5), n_themes=4).collect()
    assert {r["answer_id"]: r["theme"] for r in again} == {i: r["theme"] for i, r in found.items()}
    assert themes.feedback_themes(answers.where("answer_id > 5000")).collect() == []
    assert [r["theme"] for r in themes.feedback_themes(answers.where("answer_id > 1001")).collect()] == [0, 0]
    assert len(themes.feedback_themes(spark.createDataFrame([(i, "printer broken") for i in range(3)], "answer_id long, answer string")).collect()) == 3


def test_survey_ranges_match_all_draws(spark):
    """With four forms all 256 draws can be listed; low and high must lie between the allowed points of their means."""
    forms = {1: ["1"], 2: ["2", "4"], 3: ["5"], 4: ["3.5"]}
    rows = [(r, "A", "Q7", v) for r, values in forms.items() for v in values] + [(9, "B", "Q7", "4"), (9, "B", "Q4", "none"), (7, "A", "Q7", "n/a"), (8, "X", "Q7", "1")]
    answers = spark.createDataFrame(rows, "response_id long, school_code string, question_id string, answer string")
    schools = spark.createDataFrame([("A",), ("B",)], "school_code string")
    found = {(r["school_code"], r["measure"]): r for r in intervals.survey_mean_intervals(answers, schools).collect()}
    draws = [[float(v) for i in draw for v in forms[i]] for draw in itertools.product(forms, repeat=4)]
    means = np.sort([sum(d) / len(d) for d in draws])
    point = lambda share: np.quantile(means, share, method="inverted_cdf")
    r = found["A", "confidence"]
    assert r["forms"] == 4 and r["mean"] == 3.1
    assert point(0.01) - 1e-12 <= r["low"] <= point(0.05) + 1e-12 and point(0.95) - 1e-12 <= r["high"] <= point(0.99) + 1e-12
    assert tuple(found["B", "confidence"])[2:] == (1, 4.0, 4.0, 4.0) and tuple(found["B", "minutes_saved"])[2:] == (1, 0.0, 0.0, 0.0)
    assert len(found) == 3
    again = intervals.survey_mean_intervals(answers.orderBy(F.rand(1)).repartition(3), schools).collect()
    assert {(r["school_code"], r["measure"]): r for r in again} == found


def test_areas_across_seams(spark):
    """Places at a pole, at the date line and at one spot, against the distances of all pairs."""
    places = [("a", 89.99, 0.0), ("b", 89.99, 180.0), ("c", 10.0, 179.995), ("d", 10.0, -179.995), ("e", 1.3, 103.8), ("f", 1.3, 103.8), ("g", 1.3179, 103.8), ("h", 1.318, 103.8)]
    found = geo.within_radius(spark.createDataFrame(places, "k string, latitude double, longitude double"), "k", 2.0).collect()
    point = {k: np.array([np.cos(a) * np.cos(b), np.cos(a) * np.sin(b), np.sin(a)]) for k, a, b in ((k, np.radians(a), np.radians(b)) for k, a, b in places)}
    near = {(a, b) for a in point for b in point if 2 * 6371 * np.arcsin(np.linalg.norm(point[a] - point[b]) / 2) <= 2}
    assert sorted(map(tuple, found)) == sorted(near) and ("e", "g") in near and ("e", "h") not in near


def test_weeks_run_on_across_the_year(spark):
    rows = [("T", f"{day} 10:00:00", sid) for day, sid in (("2024-12-29", "a"), ("2024-12-30", None), ("2025-01-06", "b"), ("2025-01-06", "b"), ("2025-01-27", "c"))]
    sessions = spark.createDataFrame(rows, "teacher_id string, ts string, session_id string").withColumn("ts", F.col("ts").cast("timestamp_ntz"))
    found = usage.teacher_usage_spells(sessions).orderBy("first_week").collect()
    assert [(str(r["first_week"]), str(r["last_week"]), r["weeks"], r["sessions"], r["weeks_until_next"]) for r in found] == [
        ("2024-12-23", "2025-01-06", 3, 3, 2),
        ("2025-01-27", "2025-01-27", 1, 1, None),
    ]


def test_quarantined_forms_keep_their_answers(spark, tmp_path):
    source = data_dir("odd")
    loads.conformed_survey_forms(spark, source, str(tmp_path))
    bad = table_store.read_table(spark, f"{tmp_path}/quarantine")
    judged = conform.judged_forms(inputs.answers(spark, source), inputs.schools(spark, source)).where("reason is not null")
    assert bad.count() > 0 and bad.join(judged, "response_id", "left_anti").count() == 0
    assert bad.count() == inputs.answers(spark, source).join(judged.select("response_id"), "response_id").count()


def test_daily_summary_counts_teachers_over_any_days(spark, tmp_path):
    """The log arrives in three deliveries, one of them twice; estimates are compared with exact counts."""
    log, table = inputs.sessions(spark, data_dir("sf0.01")), str(tmp_path / "summary")
    for i in (0, 1, 2, 1):
        table_store.add_part(daily_summary.summarise_days(log.where(F.pmod(F.xxhash64(*log.columns), F.lit(3)) == i)), table, f"delivery {i}")
    found = {tuple(r)[:3]: r for r in daily_summary.adoption_by_period(table_store.read_parts(spark, table), inputs.PERIODS).collect()}
    exact = 0
    for first, last in inputs.PERIODS:
        inside = log.where(F.to_date("ts").between(first, last)).groupBy("school_code")
        for r in inside.agg(F.count("session_id").alias("sessions"), F.countDistinct("teacher_id").alias("teachers")).collect():
            row = next(v for k, v in found.items() if (str(k[0]), str(k[1]), k[2]) == (first, last, r["school_code"]))
            assert row["sessions"] == r["sessions"]
            assert row["teachers_approx"] == r["teachers"] if r["teachers"] < 100 else abs(row["teachers_approx"] - r["teachers"]) <= 0.05 * r["teachers"]
            exact += 1
    assert exact == len(found)
