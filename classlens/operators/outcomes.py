"""Product use beside survey results: per school, and per profile that respondents choose for themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classlens.functions.lookups import CONFIDENCE_QUESTION, KNOWLEDGE_QUESTION, PROFILE_QUESTION, TIME_SAVED_QUESTION
from classlens.functions.numbers import minutes_any, rating_value

MEASURES = ("minutes_saved", "knowledge", "confidence")


def form_totals(answers: DataFrame, *keys: str) -> DataFrame:
    """Sum and number of the readable values of each measure, per ``keys`` and form.

    Minutes that cannot be read count as 0; knowledge and confidence ratings
    that are no numbers are left out.
    """
    question, answer = F.col("question_id"), F.col("answer")
    measured = answers.select(
        *keys,
        "response_id",
        F.when(question == TIME_SAVED_QUESTION, minutes_any(answer)).alias("minutes_saved"),
        F.when(question == KNOWLEDGE_QUESTION, rating_value(answer)).alias("knowledge"),
        F.when(question == CONFIDENCE_QUESTION, rating_value(answer)).alias("confidence"),
    )
    totals = [f(m).alias(f"{m}_{name}") for m in MEASURES for f, name in ((F.sum, "sum"), (F.count, "count"))]
    return measured.groupBy(*keys, "response_id").agg(*totals)


def _means(*names: str) -> list:
    return [(F.sum(f"{m}_sum") / F.nullif(F.sum(f"{m}_count"), F.lit(0))).alias(f"mean_{m}") for m in names]


def school_usage_outcomes(sessions: DataFrame, answers: DataFrame, schools: DataFrame) -> DataFrame:
    """Every school's sessions, teachers and survey forms, with mean minutes saved, knowledge and confidence.

    Sessions and answers belong to the school with their exact code. Both are
    first summed per teacher or form, so a busy school is spread over many tasks.
    Schools without use or answers have counts of 0 and null means.
    """
    teachers = sessions.groupBy("school_code", "teacher_id").agg(F.count("session_id").alias("sessions"))
    used = teachers.groupBy("school_code").agg(F.sum("sessions").alias("total_usage"), F.count("teacher_id").alias("unique_users"))
    surveyed = form_totals(answers, "school_code").groupBy("school_code").agg(F.count("response_id").alias("forms"), *_means(*MEASURES))
    return (
        schools.select("school_code", "school_name", "zone_code")
        .join(used, "school_code", "left")
        .join(surveyed, "school_code", "left")
        .fillna(0, ["total_usage", "unique_users", "forms"])
    )


def teacher_profile_outcomes(answers: DataFrame) -> DataFrame:
    """Forms, mean knowledge, confidence and minutes saved per profile.

    A form with several profiles counts once for each of them; forms without a
    profile take no part.
    """
    profiles = answers.where((F.col("question_id") == PROFILE_QUESTION) & F.col("answer").isNotNull())
    profiles = profiles.select("response_id", F.col("answer").alias("profile")).distinct()
    joined = profiles.join(form_totals(answers), "response_id")
    return joined.groupBy("profile").agg(F.count("response_id").alias("forms"), *_means("knowledge", "confidence", "minutes_saved"))
