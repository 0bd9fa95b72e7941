"""The clean tables: every session once with its school's current attributes, and every survey form once as one row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classlens.functions.numbers import minutes_any, rating_value

SCHOOL_ATTRIBUTES = ("school_name", "postal_code", "zone_code", "cluster_code", "school_type")


def with_fault(sessions: DataFrame, schools: DataFrame) -> DataFrame:
    """``sessions`` with the reason why a row cannot be used, else null: 'no session id' or 'unknown school'."""
    known = schools.select("school_code", F.lit(True).alias("_known"))
    fault = F.when(F.col("session_id").isNull(), "no session id").when(F.col("_known").isNull(), "unknown school")
    return sessions.join(known, "school_code", "left").select(*sessions.columns, fault.alias("reason"))


def conformed_sessions(sessions: DataFrame, schools: DataFrame) -> DataFrame:
    """One row per session id, from its latest delivery, with the attributes of the school dimension.

    Of deliveries loaded at the same time, the one with the smallest ts counts,
    then the smallest teacher and school, nulls last. The choice is a minimum,
    which Spark takes in each task before the shuffle, so repeated deliveries
    cost little. ``sessions`` has no unusable rows (see ``with_fault``).
    """
    newest_first = F.expr("-(loaded_at - timestamp_ntz'1970-01-01 00:00:00')").alias("age")
    order = [c for name in ("ts", "teacher_id", "school_code") for c in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))]
    chosen = sessions.groupBy("session_id").agg(F.min(F.struct(newest_first, *order, "loaded_at")).alias("row"))
    rows = chosen.select("session_id", "row.teacher_id", "row.ts", "row.school_code", "row.loaded_at")
    return rows.join(schools.select("school_code", *SCHOOL_ATTRIBUTES), "school_code").select(
        "session_id", "teacher_id", "ts", "school_code", *SCHOOL_ATTRIBUTES, "loaded_at"
    )


def judged_forms(answers: DataFrame, schools: DataFrame) -> DataFrame:
    """One row per response_id: its school, time, answers q1 to q8, whether it has a q4 row, and why it is unusable, else null.

    Of several answers to one question the one with the smallest id counts.
    Question ids match in any case.
    """
    asked = lambda n: F.when(F.upper("question_id") == f"Q{n}", F.struct("answer_id", "answer"))
    forms = answers.groupBy("response_id").agg(
        F.min("school_code").alias("school_code"),
        F.max("school_code").alias("_last_code"),
        F.min("survey_ts").alias("survey_ts"),
        (~F.min("survey_ts").eqNullSafe(F.max("survey_ts")) | ~F.count("survey_ts").isin(0, F.count(F.lit(1)))).alias("_times"),
        *[F.min(asked(n)).alias(f"_q{n}") for n in range(1, 9)],
    )
    fault = (
        F.when(F.col("school_code").isNull(), "no school code")
        .when(F.col("school_code") != F.col("_last_code"), "several school codes")
        .when(F.col("school_name").isNull(), "unknown school")
        .when(F.col("_times"), "several times")
    )
    known = schools.select("school_code", "school_name", "zone_code")
    texts = [F.col(f"_q{n}.answer").alias(f"q{n}") for n in range(1, 9)]
    return forms.join(known, "school_code", "left").select(
        "response_id", "school_code", "school_name", "zone_code", "survey_ts", *texts, F.col("_q4").isNotNull().alias("has_q4"), fault.alias("reason")
    )


def conformed_forms(forms: DataFrame) -> DataFrame:
    """Usable forms with a typed column per question; of equal submissions only the one with the smallest id."""
    same = ["school_code", "school_name", "zone_code", "survey_ts", *[f"q{n}" for n in range(1, 9)]]
    once = forms.groupBy(*same).agg(F.min(F.struct("response_id", "has_q4")).alias("form"))
    return once.select(
        "form.response_id",
        "school_code",
        "school_name",
        "zone_code",
        "survey_ts",
        F.col("q1").alias("subject"),
        F.col("q2").alias("technology_use"),
        F.col("q3").alias("planning_time"),
        F.when(F.col("form.has_q4"), minutes_any(F.col("q4"))).alias("minutes_saved"),
        F.col("q5").alias("profile"),
        rating_value(F.col("q6")).alias("knowledge"),
        rating_value(F.col("q7")).alias("confidence"),
        F.col("q8").alias("challenges"),
    )
