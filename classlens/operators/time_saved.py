"""Minutes saved per lesson: two answer readers, the median split and per-school means.

The median split never sorts a school's answers in one task. A row is
'before' exactly when its time is at or before the school's lower median, the
ceil(n/2)-th smallest time among its n answers (for an even count this is the
same as comparing with the midpoint of the two middle times). That order
statistic is found in two steps of counts: running counts per (school, day)
locate the day holding it and its offset within that day, then running counts
over that day's distinct times locate the time itself. Forms keyed in bulk at
one timestamp collapse into one count, and only one day of one school's
distinct times is ever ordered in one task. The median day and the threshold
are one row per school name, small enough for Spark to broadcast them, so
answer rows are not shuffled by school (the hot key).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from classlens.functions.lookups import TIME_SAVED_QUESTION
from classlens.functions.numbers import minutes_any, minutes_stated
from classlens.operators.survey import with_schools
from classlens.session import checkpointed


def time_saved_answers(search: DataFrame, question: str = TIME_SAVED_QUESTION) -> DataFrame:
    """The time-saved rows of a survey search (exact question id)."""
    return search.where(F.col("question_id") == F.lit(question))


def minutes_lenient(rows: DataFrame) -> DataFrame:
    """Every row with time_saved_minutes: the first run of digits in the answer, else 0."""
    return rows.select(
        "answer_id", "school_name", "survey_ts", "answer", minutes_any(F.col("answer")).alias("time_saved_minutes")
    )


def minutes_strict(rows: DataFrame) -> DataFrame:
    """Rows whose answer plainly states minutes, with time_minutes; all others drop."""
    out = rows.select(
        "answer_id", "school_name", "survey_ts", "answer", minutes_stated(F.col("answer")).alias("time_minutes")
    )
    return out.where(F.col("time_minutes").isNotNull())


def time_slots(rows: DataFrame, key: str, ts: str, *more: Column) -> DataFrame:
    """Rows per ``key`` and time, kept in the shared work folder because the median needs them several times."""
    timed = rows.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
    return checkpointed(timed.groupBy(key, ts).agg(F.count(F.lit(1)).alias("_c"), *more))


def median_thresholds(slots: DataFrame, key: str = "school_name", ts: str = "survey_ts") -> DataFrame:
    """Per ``key``, its lower median time: the ceil(n/2)-th smallest ``ts`` of the n rows that ``slots`` counts."""
    slots = slots.select(key, ts, "_c", F.to_date(ts).alias("_day"))
    days = slots.groupBy(key, "_day").agg(F.sum("_c").alias("_c"))
    by_day = Window.partitionBy(key).orderBy("_day")
    days = days.select(
        key,
        "_day",
        "_c",
        F.coalesce(F.sum("_c").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.sum("_c").over(Window.partitionBy(key)).alias("_n"),
    )
    target = F.floor((F.col("_n") + 1) / 2)
    median_day = days.where((F.col("_before") < target) & (F.col("_before") + F.col("_c") >= target)).select(
        key, "_day", (target - F.col("_before")).alias("_offset")
    )
    day_slots = slots.join(median_day, [key, "_day"], "inner")
    by_time = Window.partitionBy(key).orderBy(ts)
    ranked = day_slots.select(
        key,
        ts,
        "_offset",
        F.coalesce(F.sum("_c").over(by_time.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.sum("_c").over(by_time.rowsBetween(Window.unboundedPreceding, 0)).alias("_upto"),
    )
    found = ranked.where((F.col("_before") < F.col("_offset")) & (F.col("_upto") >= F.col("_offset")))
    return found.select(key, F.col(ts).alias("median_cut"))


def median_split(rows: DataFrame, key: str = "school_name", ts: str = "survey_ts") -> DataFrame:
    """Tags each row 'before' when its time is at or before its school's median time, else 'after'."""
    cuts = median_thresholds(time_slots(rows, key, ts), key, ts)
    tagged = rows.where(F.col(key).isNotNull() & F.col(ts).isNotNull()).join(cuts, key, "inner")
    tag = F.when(F.col(ts) <= F.col("median_cut"), "before").otherwise("after")
    return tagged.withColumn("tag", tag).drop("median_cut")


def before_after_minutes(strict_rows: DataFrame) -> DataFrame:
    """Mean strictly read minutes per school before and after its median time.

    Schools lacking either side are absent. There is no cap on schools. The
    answers are read once, into a count and a sum for each school and time.
    """
    slots = time_slots(strict_rows, "school_name", "survey_ts", F.sum("time_minutes").alias("_minutes"))
    tagged = slots.join(median_thresholds(slots), "school_name")
    early = F.col("survey_ts") <= F.col("median_cut")
    mean = lambda side: F.sum(F.when(side, F.col("_minutes").cast("double"))) / F.sum(F.when(side, F.col("_c")))
    out = tagged.groupBy(F.col("school_name").alias("school")).agg(mean(early).alias("time_before"), mean(~early).alias("time_after"))
    return out.where(F.col("time_before").isNotNull() & F.col("time_after").isNotNull()).orderBy("school")


def avg_time_saved(lenient_rows: DataFrame, n_schools: int = 15) -> DataFrame:
    """Mean leniently read minutes per school name for the first ``n_schools`` names.

    Unreadable answers count as 0. A school's mean depends on its own rows
    only, so all schools are averaged in one pass and the first names in
    code-point order are then taken as a top-n.
    """
    return (
        lenient_rows.where(F.col("school_name").isNotNull())
        .groupBy(F.col("school_name").alias("school"))
        .agg(F.avg("time_saved_minutes").alias("average_time_saved_minutes"))
        .orderBy("school")
        .limit(n_schools)
    )


def time_saved_by_zone(answers: DataFrame, schools: DataFrame) -> DataFrame:
    """Answer count and mean leniently read minutes per school zone, over all time-saved answers."""
    rows = with_schools(answers.where(F.col("question_id") == F.lit(TIME_SAVED_QUESTION)), schools)
    return (
        rows.groupBy("zone_code")
        .agg(F.count(F.lit(1)).alias("answers"), F.avg(minutes_any(F.col("answer"))).alias("mean_minutes"))
        .orderBy(F.col("zone_code").asc_nulls_last())
    )
