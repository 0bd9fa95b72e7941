"""Survey page: confidence by subject, time saved, feedback words and excerpts.

Each job takes a SparkSession and the folder holding the input tables, plus
the report's parameters (defaults in ``classlens.plans.inputs``), and returns
a lazy DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classlens.functions.dates import DateLike
from classlens.functions.lookups import (
    ANSWER_COLUMNS,
    CHALLENGES_QUESTION,
    CONFIDENCE_QUESTION,
    SUBJECT_QUESTION,
    TIME_SAVED_QUESTION,
)
from classlens.operators import feedback, filters, intervals, outcomes, quality, survey, themes, time_saved
from classlens.plans import inputs
from classlens.plans.inputs import REPORT_ZONE, SURVEY_END, SURVEY_START
from classlens.session import checkpointed, work_path

PAIR_QUESTIONS = [SUBJECT_QUESTION, CONFIDENCE_QUESTION]


def survey_search(
    spark: SparkSession,
    tables_dir: str,
    zone: str | None = REPORT_ZONE,
    start: DateLike = SURVEY_START,
    end: DateLike = SURVEY_END,
    question_ids: Sequence[str] | None = None,
    whole_end_day: bool = False,
) -> DataFrame:
    """Answers of known schools in a zone, date range and question list, with school names."""
    return survey.survey_search(
        inputs.answers(spark, tables_dir),
        inputs.schools(spark, tables_dir),
        start,
        end,
        zone,
        question_ids,
        whole_end_day,
    )


def survey_time_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last submission time over all answers."""
    return survey.survey_time_bounds(inputs.answers(spark, tables_dir))


def filter_survey_dates(
    spark: SparkSession,
    tables_dir: str,
    start: DateLike = SURVEY_START,
    end: DateLike = SURVEY_END,
    whole_end_day: bool = False,
) -> DataFrame:
    """Answers within the survey page's date rule."""
    return filters.filter_survey_dates(inputs.answers(spark, tables_dir), start, end, whole_end_day)


def filter_survey_scope(
    spark: SparkSession,
    tables_dir: str,
    zone: str | None = REPORT_ZONE,
    question_ids: Sequence[str] | None = tuple(PAIR_QUESTIONS),
) -> DataFrame:
    """Answers of known schools in one zone for the listed questions, any time."""
    answers, schools = inputs.answers(spark, tables_dir), inputs.schools(spark, tables_dir)
    return survey.scope_answers(answers, schools, zone, question_ids)


def _scoped(
    spark: SparkSession,
    tables_dir: str,
    questions: Sequence[str] | None,
    zone,
    start,
    end,
    whole_end_day,
) -> DataFrame:
    return survey_search(spark, tables_dir, zone, start, end, questions, whole_end_day)


def question_answers(
    spark: SparkSession,
    tables_dir: str,
    question: str = TIME_SAVED_QUESTION,
    zone: str | None = REPORT_ZONE,
    start: DateLike = SURVEY_START,
    end: DateLike = SURVEY_END,
    whole_end_day: bool = False,
) -> DataFrame:
    """One question's answers of a survey search, the answer column named for the question."""
    alias = ANSWER_COLUMNS.get(question, f"{question.lower()}_answer")
    search = _scoped(spark, tables_dir, None, zone, start, end, whole_end_day)
    return filters.question_answers(search, question, alias)


def pair_answers(
    spark: SparkSession,
    tables_dir: str,
    zone: str | None = REPORT_ZONE,
    start: DateLike = SURVEY_START,
    end: DateLike = SURVEY_END,
    whole_end_day: bool = False,
) -> DataFrame:
    """Subject and confidence answer pairs by school name and submission time."""
    return survey.pair_answers(_scoped(spark, tables_dir, PAIR_QUESTIONS, zone, start, end, whole_end_day))


def numeric_answers(
    spark: SparkSession,
    tables_dir: str,
    zone: str | None = REPORT_ZONE,
    start: DateLike = SURVEY_START,
    end: DateLike = SURVEY_END,
    whole_end_day: bool = False,
) -> DataFrame:
    """Pairs with a numeric confidence rating."""
    return survey.rated_pairs(_scoped(spark, tables_dir, PAIR_QUESTIONS, zone, start, end, whole_end_day))


def group_subjects(
    spark: SparkSession,
    tables_dir: str,
    zone: str | None = REPORT_ZONE,
    start: DateLike = SURVEY_START,
    end: DateLike = SURVEY_END,
    whole_end_day: bool = False,
) -> DataFrame:
    """Numerically rated pairs with their subject group."""
    return survey.grouped_pairs(_scoped(spark, tables_dir, PAIR_QUESTIONS, zone, start, end, whole_end_day))


def first_n_schools(
    spark: SparkSession,
    tables_dir: str,
    n: int = 15,
    zone: str | None = REPORT_ZONE,
    start: DateLike = SURVEY_START,
    end: DateLike = SURVEY_END,
    whole_end_day: bool = False,
) -> DataFrame:
    """Rated, grouped pairs of the first n school names.

    The names come from pair totals computed without building pairs, and only
    those schools' answers enter the pair join.
    """
    search = _scoped(spark, tables_dir, PAIR_QUESTIONS, zone, start, end, whole_end_day)
    names = F.broadcast(survey.first_names(survey.rated_pair_totals(search), n))
    chosen = search.join(names, "school_name", "left_semi")
    return survey.grouped_pairs(chosen)


def confidence_matrix(
    spark: SparkSession,
    tables_dir: str,
    n: int = 15,
    zone: str | None = REPORT_ZONE,
    start: DateLike = SURVEY_START,
    end: DateLike = SURVEY_END,
    whole_end_day: bool = False,
) -> DataFrame:
    """Mean confidence per school and subject group for the first n school names."""
    return survey.confidence_matrix(_scoped(spark, tables_dir, PAIR_QUESTIONS, zone, start, end, whole_end_day), n)


def confidence_by_school_subject(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean confidence per school and subject group over all zones and times."""
    answers, schools = inputs.answers(spark, tables_dir), inputs.schools(spark, tables_dir)
    scoped = survey.scope_answers(answers, schools, None, PAIR_QUESTIONS)
    return survey.confidence_by_school_subject(scoped)


def orphan_survey_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers whose school code is missing or unknown, per code."""
    return survey.orphan_survey_answers(inputs.answers(spark, tables_dir), inputs.schools(spark, tables_dir))


def _time_saved_rows(
    spark: SparkSession,
    tables_dir: str,
    zone: str | None = REPORT_ZONE,
    start: DateLike = SURVEY_START,
    end: DateLike = SURVEY_END,
    whole_end_day: bool = False,
) -> DataFrame:
    search = _scoped(spark, tables_dir, [TIME_SAVED_QUESTION], zone, start, end, whole_end_day)
    return time_saved.time_saved_answers(search)


def minutes_lenient(
    spark: SparkSession,
    tables_dir: str,
    zone: str | None = REPORT_ZONE,
    start: DateLike = SURVEY_START,
    end: DateLike = SURVEY_END,
    whole_end_day: bool = False,
) -> DataFrame:
    """Time-saved answers with leniently read minutes."""
    return time_saved.minutes_lenient(_time_saved_rows(spark, tables_dir, zone, start, end, whole_end_day))


def avg_time_saved(
    spark: SparkSession,
    tables_dir: str,
    n: int = 15,
    zone: str | None = REPORT_ZONE,
    start: DateLike = SURVEY_START,
    end: DateLike = SURVEY_END,
    whole_end_day: bool = False,
) -> DataFrame:
    """Mean minutes saved for the first n school names."""
    return time_saved.avg_time_saved(minutes_lenient(spark, tables_dir, zone, start, end, whole_end_day), n)


def minutes_strict(
    spark: SparkSession,
    tables_dir: str,
    zone: str | None = REPORT_ZONE,
    start: DateLike = SURVEY_START,
    end: DateLike = SURVEY_END,
    whole_end_day: bool = False,
) -> DataFrame:
    """Time-saved answers that plainly state minutes."""
    return time_saved.minutes_strict(_time_saved_rows(spark, tables_dir, zone, start, end, whole_end_day))


def median_split(
    spark: SparkSession,
    tables_dir: str,
    zone: str | None = REPORT_ZONE,
    start: DateLike = SURVEY_START,
    end: DateLike = SURVEY_END,
    whole_end_day: bool = False,
) -> DataFrame:
    """Strictly read answers tagged before or after their school's median time."""
    return time_saved.median_split(minutes_strict(spark, tables_dir, zone, start, end, whole_end_day)).select(
        "answer_id", "school_name", "survey_ts", "time_minutes", "tag"
    )


def before_after_minutes(
    spark: SparkSession,
    tables_dir: str,
    zone: str | None = REPORT_ZONE,
    start: DateLike = SURVEY_START,
    end: DateLike = SURVEY_END,
    whole_end_day: bool = False,
) -> DataFrame:
    """Mean minutes per school before and after its median time."""
    return time_saved.before_after_minutes(minutes_strict(spark, tables_dir, zone, start, end, whole_end_day))


def time_saved_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean minutes saved per zone over all time."""
    return time_saved.time_saved_by_zone(inputs.answers(spark, tables_dir), inputs.schools(spark, tables_dir))


def _challenges(
    spark: SparkSession,
    tables_dir: str,
    zone: str | None = REPORT_ZONE,
    start: DateLike = SURVEY_START,
    end: DateLike = SURVEY_END,
    whole_end_day: bool = False,
) -> DataFrame:
    search = _scoped(spark, tables_dir, [CHALLENGES_QUESTION], zone, start, end, whole_end_day)
    return feedback.challenge_answers(search)


def feedback_tokens(
    spark: SparkSession,
    tables_dir: str,
    zone: str | None = REPORT_ZONE,
    start: DateLike = SURVEY_START,
    end: DateLike = SURVEY_END,
    whole_end_day: bool = False,
) -> DataFrame:
    """Cleaned words of challenge answers with their positions."""
    return feedback.feedback_tokens(_challenges(spark, tables_dir, zone, start, end, whole_end_day))


def feedback_content_words(
    spark: SparkSession,
    tables_dir: str,
    zone: str | None = REPORT_ZONE,
    start: DateLike = SURVEY_START,
    end: DateLike = SURVEY_END,
    whole_end_day: bool = False,
) -> DataFrame:
    """Cleaned words without stop words."""
    return feedback.content_words(_challenges(spark, tables_dir, zone, start, end, whole_end_day))


def word_frequencies(
    spark: SparkSession,
    tables_dir: str,
    zone: str | None = REPORT_ZONE,
    start: DateLike = SURVEY_START,
    end: DateLike = SURVEY_END,
    whole_end_day: bool = False,
) -> DataFrame:
    """Occurrences of each non-stop word in challenge answers."""
    return feedback.word_frequencies(feedback_content_words(spark, tables_dir, zone, start, end, whole_end_day))


def top_words(
    spark: SparkSession,
    tables_dir: str,
    k: int = 20,
    zone: str | None = REPORT_ZONE,
    start: DateLike = SURVEY_START,
    end: DateLike = SURVEY_END,
    whole_end_day: bool = False,
) -> DataFrame:
    """The k most frequent non-stop words."""
    return feedback.top_words(word_frequencies(spark, tables_dir, zone, start, end, whole_end_day), k)


def keyword_matches(
    spark: SparkSession,
    tables_dir: str,
    n_words: int = 5,
    zone: str | None = REPORT_ZONE,
    start: DateLike = SURVEY_START,
    end: DateLike = SURVEY_END,
    whole_end_day: bool = False,
) -> DataFrame:
    """Challenge answers holding each of the top words as a whole word."""
    words = top_words(spark, tables_dir, n_words, zone, start, end, whole_end_day)
    answers = _challenges(spark, tables_dir, zone, start, end, whole_end_day)
    return feedback.keyword_matches(answers, words).select("word", "answer_id", "answer")


def highlight_keyword(
    spark: SparkSession,
    tables_dir: str,
    n_words: int = 5,
    zone: str | None = REPORT_ZONE,
    start: DateLike = SURVEY_START,
    end: DateLike = SURVEY_END,
    whole_end_day: bool = False,
) -> DataFrame:
    """Matched answers with each whole-word occurrence of the word in bold."""
    words = top_words(spark, tables_dir, n_words, zone, start, end, whole_end_day)
    matches = feedback.keyword_matches(_challenges(spark, tables_dir, zone, start, end, whole_end_day), words)
    return feedback.highlight_keyword(matches).select("word", "answer_id", "excerpt")


def feedback_excerpts(
    spark: SparkSession,
    tables_dir: str,
    n_words: int = 5,
    per_word: int = 10,
    zone: str | None = REPORT_ZONE,
    start: DateLike = SURVEY_START,
    end: DateLike = SURVEY_END,
    whole_end_day: bool = False,
) -> DataFrame:
    """Up to ten highlighted excerpts for each of the five top words."""
    answers = _challenges(spark, tables_dir, zone, start, end, whole_end_day)
    top = top_words(spark, tables_dir, n_words, zone, start, end, whole_end_day)
    return feedback.feedback_excerpts(answers, top, n_words, per_word)


def word_frequencies_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-stop word counts per zone over all time."""
    return feedback.word_frequencies_by_zone(inputs.answers(spark, tables_dir), inputs.schools(spark, tables_dir))


def approx_top_words(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent feedback words over all challenge answers, from a bounded-memory sketch."""
    return feedback.approx_top_words(inputs.answers(spark, tables_dir), k)


def survey_feedback_report(
    spark: SparkSession,
    tables_dir: str,
    zone: str = REPORT_ZONE,
    start: DateLike = SURVEY_START,
    end: DateLike = SURVEY_END,
) -> DataFrame:
    """The whole survey page for one zone and date range as one long table.

    Sections: ``confidence`` (school, subject group, mean rating),
    ``time_saved`` (school, mean minutes), ``top_word`` (rank, word, count)
    and ``excerpt`` (word, position, highlighted answer). One search over the
    questions the page reads is written once to the shared work folder, split
    by question, so each section reads only its own questions' answers.
    """
    questions = [SUBJECT_QUESTION, TIME_SAVED_QUESTION, CONFIDENCE_QUESTION, CHALLENGES_QUESTION]
    found = survey_search(spark, tables_dir, zone, start, end, question_ids=questions)
    stored = work_path(spark, "survey_search")
    found.write.partitionBy("question_id").parquet(stored)
    search = spark.read.schema(found.schema).parquet(stored)
    matrix = survey.confidence_matrix(search)
    groups = [c for c in matrix.columns if c != "school"]
    confidence = matrix.select(
        F.lit("confidence").alias("section"),
        F.col("school"),
        F.expr("stack({}, {}) as (item, value)".format(len(groups), ", ".join(f"'{g}', {g}" for g in groups))),
    ).where(F.col("value").isNotNull())
    minutes = time_saved.avg_time_saved(time_saved.minutes_lenient(time_saved.time_saved_answers(search))).select(
        F.lit("time_saved").alias("section"), "school", F.lit(None).cast("string").alias("item"),
        F.col("average_time_saved_minutes").alias("value"),
    )
    challenges = feedback.challenge_answers(search)
    top = checkpointed(feedback.top_words(feedback.word_frequencies(feedback.content_words(challenges))))
    words = top.select(
        F.lit("top_word").alias("section"), F.lit(None).cast("string").alias("school"), F.col("word").alias("item"),
        F.col("frequency").cast("double").alias("value"), F.col("rank").alias("position"),
    )
    excerpts = feedback.feedback_excerpts(challenges, top).select(
        F.lit("excerpt").alias("section"), F.lit(None).cast("string").alias("school"), F.col("word").alias("item"),
        F.col("frequency").cast("double").alias("value"), "position", "answer_id", F.col("excerpt").alias("text"),
    )
    return (
        confidence.unionByName(minutes, allowMissingColumns=True)
        .unionByName(words, allowMissingColumns=True)
        .unionByName(excerpts, allowMissingColumns=True)
        .select("section", "school", "item", "value", "position", "answer_id", "text")
    )


def duplicate_survey_forms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forms submitted more than once with the same school, time and answers."""
    return quality.duplicate_survey_forms(inputs.answers(spark, tables_dir))


def zone_survey_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responding schools, forms, answers, mean confidence and mean minutes saved per zone."""
    return survey.zone_survey_summary(inputs.answers(spark, tables_dir), inputs.schools(spark, tables_dir))


def teacher_profile_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean knowledge, confidence and minutes saved per teacher profile, over all time."""
    return outcomes.teacher_profile_outcomes(inputs.answers(spark, tables_dir))


def feedback_themes(spark: SparkSession, tables_dir: str, n_themes: int = 8) -> DataFrame:
    """All challenge answers in groups of like wording, each with its leading words."""
    return themes.feedback_themes(feedback.challenge_answers(inputs.answers(spark, tables_dir)), n_themes)


def feedback_phrases(spark: SparkSession, tables_dir: str, min_score: float = 10.83) -> DataFrame:
    """Word pairs that challenge answers use together more often than chance explains."""
    return feedback.feedback_phrases(feedback.challenge_answers(inputs.answers(spark, tables_dir)), min_score)


def survey_mean_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each school's mean confidence and minutes saved, with the range that its number of forms leaves open."""
    return intervals.survey_mean_intervals(inputs.answers(spark, tables_dir), inputs.schools(spark, tables_dir))
