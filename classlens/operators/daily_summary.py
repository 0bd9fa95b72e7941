"""A daily summary of the session log that answers usage and adoption for any range of days.

For each school and day the summary holds the number of sessions and a sketch
of the teachers. Sketches can be merged, so a teacher who is active on many
days counts once in a range, and each delivery of the log can be summarised by
itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classlens.functions.dates import DateLike, as_date

#: Size of a sketch, as a power of two: a standard error below 1%, and nearly exact counts of small groups.
SKETCH_SIZE = 14


def summarise_days(sessions: DataFrame) -> DataFrame:
    """Sessions and a sketch of the teachers per school and calendar day; rows without a time drop."""
    timed = sessions.where(F.col("ts").isNotNull())
    return timed.groupBy("school_code", F.to_date("ts").alias("day")).agg(
        F.count("session_id").alias("sessions"), F.hll_sketch_agg("teacher_id", F.lit(SKETCH_SIZE)).alias("teachers")
    )


def adoption_by_period(summary: DataFrame, periods: Sequence[tuple[DateLike, DateLike]]) -> DataFrame:
    """Sessions and the approximate number of teachers per school for each period (first and last day, both included).

    ``summary`` holds what ``summarise_days`` made of any number of deliveries. Periods may overlap.
    """
    days = F.array(*[F.struct(F.lit(as_date(a)).alias("first_day"), F.lit(as_date(b)).alias("last_day")) for a, b in periods])
    inside = F.filter(days, lambda p: F.col("day").between(p["first_day"], p["last_day"]))
    rows = summary.select("school_code", "sessions", "teachers", F.explode(inside).alias("period"))
    return rows.groupBy("period", "school_code").agg(
        F.sum("sessions").alias("sessions"), F.hll_sketch_estimate(F.hll_union_agg("teachers")).alias("teachers_approx")
    ).select("period.first_day", "period.last_day", "school_code", "sessions", "teachers_approx")
