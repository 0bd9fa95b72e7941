"""Row filters for sessions and survey answers.

All filters compare the raw columns with literals, so Catalyst pushes them
into the Parquet scan (``PushedFilters``) and prunes row groups by their
min/max statistics.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classlens.functions.dates import DateLike, as_date, midnight, within_days
from classlens.functions.lookups import zone_code


def filter_session_dates(sessions: DataFrame, start: DateLike | None = None, end: DateLike | None = None) -> DataFrame:
    """Sessions whose calendar day of ``ts`` lies in [start, end], both days included.

    A missing bound means the data's own first or last day, so it applies no
    limit. Rows with a null ``ts`` never pass.
    """
    return sessions.where(within_days(sessions, "ts", start, end))


def filter_session_scope(
    sessions: DataFrame, zone: str, cluster: str | None = None, school_type: str | None = None
) -> DataFrame:
    """Sessions of one zone, optionally narrowed to one cluster and one school type.

    Comparison is exact (case and spaces matter) and null never matches. An
    empty or absent cluster or type applies no filter; the zone always does.
    The zone may be given by code or by name ('East').
    """
    out = sessions.where(F.col("zone_code") == F.lit(zone_code(zone)))
    if cluster:
        out = out.where(F.col("cluster_code") == F.lit(cluster))
    if school_type:
        out = out.where(F.col("school_type") == F.lit(school_type))
    return out


def filter_survey_dates(
    answers: DataFrame, start: DateLike, end: DateLike, whole_end_day: bool = False
) -> DataFrame:
    """Answers stamped from 00:00:00 of ``start`` to 00:00:00 of ``end``, both included.

    This is the survey page's date rule: on the last day only answers stamped
    exactly at midnight pass. With ``whole_end_day`` the whole last day is kept.
    Null timestamps never pass.
    """
    first, last = as_date(start), as_date(end)
    ts = F.col("survey_ts")
    cond = ts >= midnight(answers, "survey_ts", first)
    if whole_end_day:
        cond = cond & (ts < midnight(answers, "survey_ts", last + dt.timedelta(days=1)))
    else:
        cond = cond & (ts <= midnight(answers, "survey_ts", last))
    return answers.where(cond)


def filter_questions(answers: DataFrame, question_ids: Sequence[str] | None) -> DataFrame:
    """Answers to the listed questions (exact ids); an empty or absent list keeps all."""
    if not question_ids:
        return answers
    return answers.where(F.col("question_id").isin(list(question_ids)))


def filter_survey_scope(
    answers_with_schools: DataFrame, zone: str | None = None, question_ids: Sequence[str] | None = None
) -> DataFrame:
    """Answers already joined to their school, limited to one zone and a list of questions.

    Both filters are optional. A null zone never matches a given zone. The
    zone may be given by code or by name ('East').
    """
    out = answers_with_schools
    if zone:
        out = out.where(F.col("zone_code") == F.lit(zone_code(zone)))
    return filter_questions(out, question_ids)


def question_answers(search: DataFrame, question_id: str, alias: str) -> DataFrame:
    """One question's rows of a survey search, the answer column renamed to ``alias``."""
    return search.where(F.col("question_id") == F.lit(question_id)).select(
        "answer_id", "school_name", "survey_ts", F.col("answer").alias(alias)
    )
