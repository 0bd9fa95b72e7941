"""Every report job returns the same rows as its reference SQL, with the promised columns.

Runs on the sf0.001 and sf0.01 tables and on the small ``odd`` tables, which
carry nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import _parse_datatype_string

from classlens.plans import loads, survey_reports, usage_reports
from classlens.plans import survey_sql as sv
from classlens.plans import usage_sql as us
from tests.conftest import data_dir
from tests.oracle import compare, duck

SESSION_COLS = (
    "session_id string, teacher_id string, ts timestamp_ntz, school_code string, school_name string, "
    "postal_code string, zone_code string, cluster_code string, school_type string, loaded_at timestamp_ntz"
)
ANSWER_COLS = (
    "answer_id bigint, response_id bigint, school_code string, survey_ts timestamp_ntz, question_id string, "
    "question_text string, answer string"
)
SEARCH_COLS = "answer_id bigint, school_code string, school_name string, survey_ts timestamp_ntz, question_id string, answer string"
USAGE_COLS = "school_name string, school_code string, total_usage bigint, unique_users bigint"
RANK_COLS = USAGE_COLS + ", rank bigint"
PAIR_COLS = "subject_answer_id bigint, confidence_answer_id bigint, school_name string, survey_ts timestamp_ntz, subject string"
GROUPED_COLS = PAIR_COLS + ", subject_group string, confidence double"

CASES = {
    "ingest_analysis_sessions": (loads.ingest_analysis_sessions, us.ALL_SESSIONS, SESSION_COLS),
    "session_preview": (usage_reports.session_preview, us.FIRST_SESSIONS, SESSION_COLS),
    "filter_session_dates": (usage_reports.filter_session_dates, us.SESSIONS_IN_TERM, SESSION_COLS),
    "filter_session_scope": (usage_reports.filter_session_scope, us.SESSIONS_IN_SCOPE, SESSION_COLS),
    "school_usage_search": (usage_reports.school_usage_search, us.USAGE_PER_SCHOOL, USAGE_COLS),
    "school_usage_by_postal": (
        usage_reports.school_usage_by_postal,
        us.USAGE_PER_SCHOOL_POSTAL,
        "school_name string, school_code string, postal_code string, total_usage bigint, unique_users bigint",
    ),
    "school_usage_all_time": (usage_reports.school_usage_all_time, us.USAGE_PER_SCHOOL_ALL_TIME, USAGE_COLS),
    "filter_choices": (usage_reports.filter_choices, us.FILTER_VALUES, "dimension string, value string"),
    "session_date_bounds": (usage_reports.session_date_bounds, us.SESSION_DAY_RANGE, "min_date date, max_date date"),
    "usage_summary": (
        usage_reports.usage_summary,
        us.HEADLINE_FIGURES,
        "n_schools bigint, n_teachers bigint, total_usage bigint, avg_usage_per_teacher double",
    ),
    "zone_usage_summary": (
        usage_reports.zone_usage_summary,
        us.HEADLINE_FIGURES_PER_ZONE,
        "zone_code string, n_schools bigint, n_teachers bigint, total_usage bigint, avg_usage_per_teacher double",
    ),
    "monthly_zone_usage": (
        usage_reports.monthly_zone_usage,
        us.MONTHLY_ZONE_USAGE,
        "zone_code string, month date, sessions bigint, active_teachers bigint",
    ),
    "new_teachers_by_month": (usage_reports.new_teachers_by_month, us.NEW_TEACHERS_PER_MONTH, "month date, new_teachers bigint"),
    "multi_school_teachers": (
        usage_reports.multi_school_teachers,
        us.TEACHERS_AT_SEVERAL_SCHOOLS,
        "teacher_id string, n_schools bigint, sessions bigint",
    ),
    "usage_ranking": (usage_reports.usage_ranking, us.USAGE_RANKING, RANK_COLS),
    "top_usage": (usage_reports.top_usage, us.TOP_THREE_BY_USAGE, RANK_COLS),
    "bottom_usage": (usage_reports.bottom_usage, us.BOTTOM_THREE_BY_USAGE, RANK_COLS),
    "adoption_ranking": (usage_reports.adoption_ranking, us.ADOPTION_RANKING, RANK_COLS),
    "top_adoption": (usage_reports.top_adoption, us.TOP_THREE_BY_ADOPTION, RANK_COLS),
    "bottom_adoption": (usage_reports.bottom_adoption, us.BOTTOM_THREE_BY_ADOPTION, RANK_COLS),
    "school_leaderboard": (
        usage_reports.school_leaderboard,
        us.LEADERBOARD,
        USAGE_COLS + ", usage_rank bigint, adoption_rank bigint, usage_band string, adoption_band string",
    ),
    "usage_tiers": (
        usage_reports.usage_tiers,
        us.USAGE_TIERS,
        "school_name string, school_code string, postal_code string, total_usage bigint, unique_users bigint, "
        "mean_usage double, tier string",
    ),
    "locate_schools": (usage_reports.locate_schools, us.LOCATED_SCHOOLS, USAGE_COLS + ", latitude double, longitude double"),
    "school_usage_map": (
        usage_reports.school_usage_map,
        us.MAP_POINTS,
        "school_name string, school_code string, postal_code string, total_usage bigint, unique_users bigint, "
        "mean_usage double, tier string, latitude double, longitude double, color string, radius int",
    ),
    "all_zone_usage_tiers": (
        usage_reports.all_zone_usage_tiers,
        us.ZONE_TIERS,
        "zone_code string, school_name string, school_code string, postal_code string, total_usage bigint, "
        "unique_users bigint, mean_usage double, tier string",
    ),
    "label_zones": (
        usage_reports.label_zones,
        us.SCHOOL_ZONE_NAMES,
        "school_code string, school_name string, zone_code string, zone_name string",
    ),
    "load_school_reference": (
        loads.load_school_reference,
        us.SCHOOL_REFERENCE,
        "school_code string, school_name string, zone_code string, latitude double, longitude double",
    ),
    "conformed_sessions": (loads.conformed_sessions, us.CONFORMED_SESSIONS, SESSION_COLS),
    "school_usage_outcomes": (
        usage_reports.school_usage_outcomes,
        sv.SCHOOL_USAGE_OUTCOMES,
        "school_code string, school_name string, zone_code string, total_usage bigint, unique_users bigint, forms bigint, "
        "mean_minutes_saved double, mean_knowledge double, mean_confidence double",
    ),
    "teacher_profile_outcomes": (
        survey_reports.teacher_profile_outcomes,
        sv.TEACHER_PROFILE_OUTCOMES,
        "profile string, forms bigint, mean_knowledge double, mean_confidence double, mean_minutes_saved double",
    ),
    "chat_usage_feed": (loads.chat_usage_feed, us.USAGE_RECORDS, "rank bigint, record string"),
    "school_name_variants": (
        usage_reports.school_name_variants,
        us.SCHOOL_NAME_VARIANTS,
        "school_code string, school_name string, sessions bigint, is_current boolean",
    ),
    "unlocated_schools": (
        usage_reports.unlocated_schools,
        us.UNLOCATED_SCHOOLS,
        "school_name string, school_codes bigint, sessions bigint, reason string",
    ),
    "redelivered_sessions": (
        usage_reports.redelivered_sessions,
        us.REDELIVERED_SESSIONS,
        "session_id string, deliveries bigint, load_times bigint, first_loaded_at timestamp_ntz, "
        "last_loaded_at timestamp_ntz",
    ),
    "teacher_activity_bands": (
        usage_reports.teacher_activity_bands,
        us.TEACHER_ACTIVITY_BANDS,
        "zone_code string, band string, teachers bigint, sessions bigint",
    ),
    "late_arrivals": (
        usage_reports.late_arrivals,
        us.LATE_ARRIVALS,
        "month date, rows bigint, on_time bigint, late bigint, very_late bigint, no_ts bigint",
    ),
    "school_attribute_drift": (
        usage_reports.school_attribute_drift,
        us.SCHOOL_ATTRIBUTE_DRIFT,
        "school_code string, rows bigint, zone_mismatches bigint, cluster_mismatches bigint, type_mismatches bigint",
    ),
    "teacher_cohort_retention": (
        usage_reports.teacher_cohort_retention,
        us.TEACHER_COHORT_RETENTION,
        "cohort_month date, months_since int, teachers bigint, cohort_size bigint",
    ),
    "duplicate_survey_forms": (
        survey_reports.duplicate_survey_forms,
        sv.DUPLICATE_FORMS,
        "school_code string, survey_ts timestamp_ntz, forms bigint, first_response_id bigint, last_response_id bigint",
    ),
    "zone_survey_summary": (
        survey_reports.zone_survey_summary,
        sv.ZONE_SURVEY_SUMMARY,
        "zone_code string, schools bigint, forms bigint, answers bigint, mean_confidence double, mean_minutes_saved double",
    ),
    "ingest_survey_answers": (loads.ingest_survey_answers, sv.ALL_ANSWERS, ANSWER_COLS),
    "survey_time_bounds": (
        survey_reports.survey_time_bounds,
        sv.SURVEY_TIME_RANGE,
        "min_ts timestamp_ntz, max_ts timestamp_ntz, min_date date, max_date date",
    ),
    "filter_survey_dates": (survey_reports.filter_survey_dates, sv.ANSWERS_IN_SEASON, ANSWER_COLS),
    "filter_survey_scope": (survey_reports.filter_survey_scope, sv.SUBJECT_AND_CONFIDENCE_ANSWERS, SEARCH_COLS),
    "survey_search": (survey_reports.survey_search, sv.SURVEY_SEARCH, SEARCH_COLS),
    "question_answers": (
        survey_reports.question_answers,
        sv.TIME_SAVED_ANSWERS,
        "answer_id bigint, school_name string, survey_ts timestamp_ntz, time_saved_answer string",
    ),
    "pair_answers": (survey_reports.pair_answers, sv.ANSWER_PAIRS, PAIR_COLS + ", confidence string"),
    "numeric_answers": (survey_reports.numeric_answers, sv.NUMERIC_PAIRS, PAIR_COLS + ", confidence double"),
    "group_subjects": (survey_reports.group_subjects, sv.GROUPED_PAIRS, GROUPED_COLS),
    "first_n_schools": (survey_reports.first_n_schools, sv.FIRST_FIFTEEN_SCHOOLS, GROUPED_COLS),
    "confidence_matrix": (
        survey_reports.confidence_matrix,
        sv.CONFIDENCE_MATRIX,
        "school string, lang double, math double, sci double, social_sci double, arts double, pe double, tech double",
    ),
    "confidence_by_school_subject": (
        survey_reports.confidence_by_school_subject,
        sv.CONFIDENCE_PER_SCHOOL_SUBJECT,
        "school_name string, subject_group string, pairs bigint, mean_confidence double",
    ),
    "orphan_survey_answers": (
        survey_reports.orphan_survey_answers,
        sv.ORPHAN_ANSWERS,
        "school_code string, answers bigint, forms bigint, first_ts timestamp_ntz, last_ts timestamp_ntz",
    ),
    "minutes_lenient": (
        survey_reports.minutes_lenient,
        sv.LENIENT_MINUTES,
        "answer_id bigint, school_name string, survey_ts timestamp_ntz, answer string, time_saved_minutes double",
    ),
    "avg_time_saved": (
        survey_reports.avg_time_saved,
        sv.AVG_TIME_SAVED_FIRST_FIFTEEN,
        "school string, average_time_saved_minutes double",
    ),
    "minutes_strict": (
        survey_reports.minutes_strict,
        sv.STRICT_MINUTES,
        "answer_id bigint, school_name string, survey_ts timestamp_ntz, answer string, time_minutes bigint",
    ),
    "median_split": (
        survey_reports.median_split,
        sv.MEDIAN_SPLIT,
        "answer_id bigint, school_name string, survey_ts timestamp_ntz, time_minutes bigint, tag string",
    ),
    "before_after_minutes": (
        survey_reports.before_after_minutes,
        sv.BEFORE_AFTER_MINUTES,
        "school string, time_before double, time_after double",
    ),
    "time_saved_by_zone": (
        survey_reports.time_saved_by_zone,
        sv.TIME_SAVED_PER_ZONE,
        "zone_code string, answers bigint, mean_minutes double",
    ),
    "feedback_tokens": (survey_reports.feedback_tokens, sv.FEEDBACK_TOKENS, "answer_id bigint, position int, word string"),
    "feedback_content_words": (
        survey_reports.feedback_content_words,
        sv.CONTENT_WORDS,
        "answer_id bigint, position int, word string",
    ),
    "word_frequencies": (survey_reports.word_frequencies, sv.WORD_FREQUENCIES, "word string, frequency bigint"),
    "top_words": (survey_reports.top_words, sv.TOP_TWENTY_WORDS, "rank int, word string, frequency bigint"),
    "keyword_matches": (survey_reports.keyword_matches, sv.KEYWORD_MATCHES, "word string, answer_id bigint, answer string"),
    "highlight_keyword": (
        survey_reports.highlight_keyword,
        sv.HIGHLIGHTED_MATCHES,
        "word string, answer_id bigint, excerpt string",
    ),
    "feedback_excerpts": (
        survey_reports.feedback_excerpts,
        sv.FEEDBACK_EXCERPTS,
        "word string, frequency bigint, position int, answer_id bigint, excerpt string",
    ),
    "word_frequencies_by_zone": (
        survey_reports.word_frequencies_by_zone,
        sv.WORD_FREQUENCIES_PER_ZONE,
        "zone_code string, word string, frequency bigint",
    ),
    "onboarding_curve": (
        usage_reports.onboarding_curve,
        us.ONBOARDING_CURVE,
        "zone_code string, week int, at_risk bigint, started bigint, share_started double",
    ),
    "teacher_usage_spells": (
        usage_reports.teacher_usage_spells,
        us.TEACHER_USAGE_SPELLS,
        "teacher_id string, first_week date, last_week date, weeks int, sessions bigint, weeks_until_next int",
    ),
    "low_usage_areas": (
        usage_reports.low_usage_areas,
        us.LOW_USAGE_AREAS,
        "school_code string, school_name string, latitude double, longitude double, total_usage bigint, area_schools bigint, area_usage double, tier string",
    ),
    "feedback_phrases": (
        # Sums of logarithms differ in their last digits.
        lambda spark, tables: survey_reports.feedback_phrases(spark, tables).withColumn("score", F.round("score", 6)),
        f"SELECT * REPLACE (round(score, 6) AS score) FROM ({sv.FEEDBACK_PHRASES})",
        "first_word string, second_word string, frequency bigint, score double",
    ),
    "conformed_survey_forms": (
        loads.conformed_survey_forms,
        sv.CONFORMED_FORMS,
        "response_id bigint, school_code string, school_name string, zone_code string, survey_ts timestamp_ntz, subject string, technology_use string, "
        "planning_time string, minutes_saved double, profile string, knowledge double, confidence double, challenges string",
    ),
}

DATASETS = ["sf0.001", "sf0.01", "odd"]


def _schema_pairs(df):
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]


def _expected_pairs(ddl: str):
    return [(f.name, f.dataType.simpleString()) for f in _parse_datatype_string(ddl).fields]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, dataset):
    job, sql, columns = CASES[name]
    tables = data_dir(dataset)
    df = job(spark, tables)
    assert _schema_pairs(df) == _expected_pairs(columns)
    got, want = compare(df, duck(tables), sql)
    assert len(got) == len(want)
    assert got == want


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_usage_search_with_cluster_and_type(spark, dataset):
    tables = data_dir(dataset)
    df = usage_reports.school_usage_search(spark, tables, cluster="E3", school_type="PRIMARY")
    sql = us.USAGE_PER_SCHOOL.replace("WHERE zone_code = '1'", "WHERE zone_code = '1' AND cluster_code = 'E3' AND school_type = 'PRIMARY'")
    got, want = compare(df, duck(tables), sql)
    assert got == want and len(got) > 0


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_survey_search_by_zone_name_over_whole_last_day(spark, dataset):
    tables = data_dir(dataset)
    df = survey_reports.survey_search(spark, tables, zone="West", whole_end_day=True)
    sql = (
        sv.SURVEY_SEARCH.replace("s.zone_code = '1'", "s.zone_code = '2'")
        .replace("a.survey_ts <= TIMESTAMP '2025-03-31'", "a.survey_ts < TIMESTAMP '2025-04-01'")
    )
    assert "'2'" in sql and "2025-04-01" in sql
    got, want = compare(df, duck(tables), sql)
    assert got == want and len(got) > 0
