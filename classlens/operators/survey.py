"""Survey answers: the page's search, subject/confidence pairing and the confidence matrix.

Answers join the school dimension by exact code (380 rows, which
Spark broadcasts by its size, so the answers are not shuffled for the lookup). Pairing joins
subject answers to confidence answers of the same school name and submission
time. Where only means are needed, pairs are never materialised: each side is
first reduced to counts and sums per (school, time), and the pair totals are
products of those, which keeps bulk-keyed forms that share one timestamp from
multiplying rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classlens.functions.dates import DateLike
from classlens.functions.lookups import (
    CONFIDENCE_QUESTION,
    GROUP_COLUMNS,
    SUBJECT_GROUPS,
    SUBJECT_QUESTION,
    TIME_SAVED_QUESTION,
    zone_code,
)
from classlens.functions.mapping import lookup
from classlens.functions.numbers import minutes_any, rating_value
from classlens.operators.filters import filter_questions, filter_survey_dates, filter_survey_scope

SEARCH_COLUMNS = ["answer_id", "school_code", "school_name", "survey_ts", "question_id", "answer"]
PAIR_KEY = ["school_name", "survey_ts"]
# Subject answers of one school and time that one task pairs up.
SLOT_ROWS = 1000


def with_schools(answers: DataFrame, schools: DataFrame) -> DataFrame:
    """Answers of known schools with the school's name and zone; null or unknown codes drop."""
    dim = schools.select("school_code", F.col("school_name"), F.col("zone_code"))
    return answers.join(dim, "school_code", "inner")


def scope_answers(
    answers: DataFrame, schools: DataFrame, zone: str | None = None, question_ids: Sequence[str] | None = None
) -> DataFrame:
    """Answers of known schools, optionally one zone and a question list, with school names."""
    # Filter the school side first so the broadcast only carries the zone's schools.
    dim = schools.where(F.col("zone_code") == F.lit(zone_code(zone))) if zone else schools
    joined = with_schools(filter_questions(answers, question_ids), dim)
    return filter_survey_scope(joined, zone, None).select(*SEARCH_COLUMNS)


def survey_search(
    answers: DataFrame,
    schools: DataFrame,
    start: DateLike,
    end: DateLike,
    zone: str | None = None,
    question_ids: Sequence[str] | None = None,
    whole_end_day: bool = False,
) -> DataFrame:
    """The survey page's fetch: answers of known schools in a zone, date range and question list."""
    dated = filter_survey_dates(answers, start, end, whole_end_day)
    return scope_answers(dated, schools, zone, question_ids)


def survey_time_bounds(answers: DataFrame) -> DataFrame:
    """First and last submission time and their calendar days; one row."""
    return answers.agg(F.min("survey_ts").alias("min_ts"), F.max("survey_ts").alias("max_ts")).select(
        "min_ts", "max_ts", F.to_date("min_ts").alias("min_date"), F.to_date("max_ts").alias("max_date")
    )


def _side(search: DataFrame, question: str, id_name: str, value_name: str) -> DataFrame:
    return search.where(F.col("question_id") == F.lit(question)).select(
        F.col("answer_id").alias(id_name), *PAIR_KEY, F.col("answer").alias(value_name)
    )


def _paired(subjects: DataFrame, ratings: DataFrame) -> DataFrame:
    """All pairs of equal school name and time; a slot with many subject answers is spread over several tasks.

    The subject answers of a busy slot are dealt into parts by their id, and
    its ratings are copied to each part.
    """
    sizes = subjects.groupBy(*PAIR_KEY).agg(F.ceil(F.count(F.lit(1)) / SLOT_ROWS).cast("int").alias("_parts"))
    busy = sizes.where(F.col("_parts") > 1)
    parts = F.coalesce("_parts", F.lit(1))
    left = subjects.join(busy, PAIR_KEY, "left").withColumn("_part", F.pmod(F.xxhash64("subject_answer_id"), parts).cast("int"))
    right = ratings.join(busy, PAIR_KEY, "left").withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1)))
    return left.drop("_parts").join(right.drop("_parts"), [*PAIR_KEY, "_part"], "inner").drop("_part")


def pair_answers(search: DataFrame, left: str = SUBJECT_QUESTION, right: str = CONFIDENCE_QUESTION) -> DataFrame:
    """Every (subject, confidence) answer pair with equal school name and submission time.

    Schools sharing a name merge and forms sharing a time multiply: two subject
    and two confidence rows give four pairs.
    """
    subjects = _side(search, left, "subject_answer_id", "subject")
    ratings = _side(search, right, "confidence_answer_id", "confidence")
    return _paired(subjects, ratings).select("subject_answer_id", "confidence_answer_id", *PAIR_KEY, "subject", "confidence")


def numeric_ratings(ratings: DataFrame, column: str = "confidence") -> DataFrame:
    """Rows whose rating text is a finite decimal number, with the rating as a double."""
    return ratings.withColumn(column, rating_value(F.col(column))).where(F.col(column).isNotNull())


def rated_pairs(search: DataFrame) -> DataFrame:
    """Answer pairs with a numeric rating; each rating is read once, before the join."""
    subjects = _side(search, SUBJECT_QUESTION, "subject_answer_id", "subject")
    ratings = numeric_ratings(_side(search, CONFIDENCE_QUESTION, "confidence_answer_id", "confidence"))
    return _paired(subjects, ratings).select("subject_answer_id", "confidence_answer_id", *PAIR_KEY, "subject", "confidence")


def grouped_pairs(search: DataFrame, mapping: dict[str, str] = SUBJECT_GROUPS) -> DataFrame:
    """Rated pairs with the group of their subject, by its exact text; subjects outside ``mapping`` drop before the join."""
    subjects = _side(search, SUBJECT_QUESTION, "subject_answer_id", "subject").withColumn("subject_group", lookup(F.col("subject"), mapping))
    ratings = numeric_ratings(_side(search, CONFIDENCE_QUESTION, "confidence_answer_id", "confidence"))
    return _paired(subjects.where(F.col("subject_group").isNotNull()), ratings).select(
        "subject_answer_id", "confidence_answer_id", *PAIR_KEY, "subject", "subject_group", "confidence"
    )


def first_names(rows: DataFrame, n: int = 15, column: str = "school_name") -> DataFrame:
    """The first ``n`` distinct non-null values of ``column`` in code-point order (at most n rows)."""
    return rows.where(F.col(column).isNotNull()).select(column).distinct().orderBy(column).limit(n)


def first_n_schools(rows: DataFrame, n: int = 15, column: str = "school_name") -> DataFrame:
    """Rows whose school name is among the first ``n`` distinct names in code-point order.

    The name list has at most ``n`` rows and is joined as a broadcast. ``rows``
    is evaluated twice (once for the names), so pass a cheap frame; for pair
    rows, take the names from ``rated_pair_totals`` instead, as the
    first_n_schools report job does, so the pair join runs once and only for
    the chosen schools.
    """
    return rows.join(F.broadcast(first_names(rows, n, column)), column, "left_semi").select(*rows.columns)


def rated_pair_totals(search: DataFrame) -> DataFrame:
    """Pair counts and confidence sums per (school_name, subject_group), without building pairs.

    Subject answers are mapped to groups and counted per (name, time, group);
    ratings are read and reduced to a count and sum per (name, time). A time
    slot with s subject answers in a group and r ratings summing to c yields
    s x r pairs whose ratings sum to s x c.
    """
    subjects = (
        search.where(F.col("question_id") == F.lit(SUBJECT_QUESTION))
        .select(*PAIR_KEY, lookup(F.col("answer"), SUBJECT_GROUPS).alias("subject_group"))
        .where(F.col("subject_group").isNotNull() & F.col("school_name").isNotNull())
        .groupBy(*PAIR_KEY, "subject_group")
        .agg(F.count(F.lit(1)).alias("n_subject"))
    )
    ratings = (
        search.where(F.col("question_id") == F.lit(CONFIDENCE_QUESTION))
        .select(*PAIR_KEY, rating_value(F.col("answer")).alias("rating"))
        .where(F.col("rating").isNotNull() & F.col("school_name").isNotNull())
        .groupBy(*PAIR_KEY)
        .agg(F.count(F.lit(1)).alias("n_rating"), F.sum("rating").alias("rating_sum"))
    )
    return (
        subjects.join(ratings, PAIR_KEY, "inner")
        .groupBy("school_name", "subject_group")
        .agg(
            F.sum(F.col("n_subject") * F.col("n_rating")).alias("pairs"),
            F.sum(F.col("n_subject") * F.col("rating_sum")).alias("confidence_sum"),
        )
    )


def confidence_by_school_subject(search: DataFrame) -> DataFrame:
    """Mean confidence and pair count per school name and subject group, for every school."""
    totals = rated_pair_totals(search)
    return totals.select(
        "school_name",
        "subject_group",
        F.col("pairs").cast("bigint").alias("pairs"),
        (F.col("confidence_sum") / F.col("pairs")).alias("mean_confidence"),
    ).orderBy("school_name", "subject_group")


def confidence_matrix(search: DataFrame, n_schools: int = 15) -> DataFrame:
    """Mean confidence per school and subject group for the first ``n_schools`` names, as a matrix.

    One row per school with the fixed columns lang, math, sci, social_sci,
    arts, pe and tech; a group without pairs is null. Schools are chosen by
    name after cleaning, so only schools with at least one valid pair count.
    """
    totals = rated_pair_totals(search)
    means = totals.select(
        F.col("school_name").alias("school"),
        "subject_group",
        (F.col("confidence_sum") / F.col("pairs")).alias("mean"),
    )
    groups = [g for g, _ in GROUP_COLUMNS]
    wide = means.groupBy("school").pivot("subject_group", groups).agg(F.first("mean"))
    # One row per school with a valid pair; a school's row depends on its own pairs only.
    return (
        wide.select("school", *[F.col(f"`{g}`").alias(c) for g, c in GROUP_COLUMNS])
        .orderBy("school")
        .limit(n_schools)
    )


def orphan_survey_answers(answers: DataFrame, schools: DataFrame) -> DataFrame:
    """Answers whose school code is null or matches no school, per distinct code value."""
    known = schools.select("school_code")
    orphans = answers.join(known, "school_code", "left_anti")
    return (
        orphans.groupBy("school_code")
        .agg(
            F.count(F.lit(1)).alias("answers"),
            F.count_distinct("response_id").alias("forms"),
            F.min("survey_ts").alias("first_ts"),
            F.max("survey_ts").alias("last_ts"),
        )
        .orderBy(F.col("school_code").asc_nulls_first())
    )


def zone_survey_summary(answers: DataFrame, schools: DataFrame) -> DataFrame:
    """Survey headline figures per school zone over all answers of known schools, in one pass.

    schools and forms count distinct school codes and form ids that answered;
    mean_confidence averages the numeric confidence ratings (finite decimals
    only) and mean_minutes_saved the leniently read time-saved answers (first
    run of digits, else 0). A null zone is its own group.
    """
    rows = with_schools(answers, schools)
    rating = F.when(F.col("question_id") == F.lit(CONFIDENCE_QUESTION), rating_value(F.col("answer")))
    minutes = F.when(F.col("question_id") == F.lit(TIME_SAVED_QUESTION), minutes_any(F.col("answer")))
    return (
        rows.groupBy("zone_code")
        .agg(
            F.count_distinct("school_code").alias("schools"),
            F.count_distinct("response_id").alias("forms"),
            F.count(F.lit(1)).alias("answers"),
            F.avg(rating).alias("mean_confidence"),
            F.avg(minutes).alias("mean_minutes_saved"),
        )
        .orderBy(F.col("zone_code").asc_nulls_last())
    )
