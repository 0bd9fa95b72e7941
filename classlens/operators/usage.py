"""Usage and adoption measures over the session log.

Usage is the number of sessions (rows with a session id, repeated rows
included) and adoption the number of distinct teachers. Every aggregate here
is a hash aggregation with a map-side partial step, so a school that holds a
large share of all rows is reduced inside each scan task before the shuffle.
Distinct teacher counts plan as a two-level aggregation whose first shuffle is
keyed by (group, teacher), which spreads a busy school over many partitions.
"""

from __future__ import annotations

import datetime

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from classlens.functions.dates import DateLike
from classlens.functions.lookups import ZONES
from classlens.operators.filters import filter_session_dates, filter_session_scope

SCHOOL_KEY = ("school_name", "school_code")


def usage_measures() -> list[Column]:
    """total_usage (non-null session ids, repeats included) and unique_users (distinct non-null teachers)."""
    return [
        F.count("session_id").alias("total_usage"),
        F.count_distinct("teacher_id").alias("unique_users"),
    ]


def usage_order(*extra: str) -> list[Column]:
    """Busiest first; ties by school name, code and any extra keys ascending, nulls last."""
    keys = [*SCHOOL_KEY, *extra]
    return [F.col("total_usage").desc()] + [F.col(k).asc_nulls_last() for k in keys]


def usage_by(sessions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Usage and adoption per exact key; nulls form their own groups."""
    return sessions.groupBy(*keys).agg(*usage_measures())


def school_usage(
    sessions: DataFrame,
    start: DateLike | None,
    end: DateLike | None,
    zone: str,
    cluster: str | None = None,
    school_type: str | None = None,
) -> DataFrame:
    """Usage and adoption per (school_name, school_code) for one zone and day range, busiest first."""
    scoped = filter_session_scope(filter_session_dates(sessions, start, end), zone, cluster, school_type)
    return usage_by(scoped, SCHOOL_KEY).orderBy(*usage_order())


def school_usage_by_postal(
    sessions: DataFrame, start: DateLike | None, end: DateLike | None, zone: str
) -> DataFrame:
    """Usage and adoption per (school_name, school_code, postal_code) for one zone and day range."""
    scoped = filter_session_scope(filter_session_dates(sessions, start, end), zone)
    keys = [*SCHOOL_KEY, "postal_code"]
    return usage_by(scoped, keys).orderBy(*usage_order("postal_code"))


def school_usage_all_time(sessions: DataFrame) -> DataFrame:
    """Usage and adoption per (school_name, school_code) over the whole log, busiest first."""
    return usage_by(sessions, SCHOOL_KEY).orderBy(*usage_order())


def approx_school_adoption(sessions: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """All-time usage with an estimated distinct-teacher count per school, in one pass.

    Each school keeps one HyperLogLog sketch with ``2 ** lg_config_k`` slots
    (about 16 KB at the default), built map-side and merged after the shuffle,
    so memory per school stays fixed however many teachers it has and no
    (school, teacher) pairs are shuffled. The relative standard error is about
    0.8% at the default size. Until a school passes about 1,500 teachers
    (three quarters of 2 ** (lg_config_k - 3)) the sketch still holds their
    hashes one by one, so small counts come out exact.
    """
    return (
        sessions.groupBy(*SCHOOL_KEY)
        .agg(
            F.count("session_id").alias("total_usage"),
            F.hll_sketch_agg("teacher_id", lg_config_k).alias("sketch"),
        )
        .select(*SCHOOL_KEY, "total_usage", F.hll_sketch_estimate("sketch").alias("unique_users_approx"))
        .orderBy(*usage_order())
    )


def filter_options(sessions: DataFrame, columns: Sequence[str] = ("school_name", "school_type", "zone_code", "cluster_code")) -> DataFrame:
    """Distinct values of each filter column, one (dimension, value) row each, in one scan.

    Values compare exactly; a column holding nulls contributes one null value.
    """
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    stacked = sessions.select(F.expr(f"stack({len(columns)}, {pairs}) as (dimension, value)"))
    return stacked.distinct().orderBy(F.col("dimension"), F.col("value").asc_nulls_first())


def session_date_bounds(sessions: DataFrame) -> DataFrame:
    """First and last calendar day with a session; one row, nulls when no row has a time."""
    return sessions.agg(
        F.to_date(F.min("ts")).alias("min_date"),
        F.to_date(F.max("ts")).alias("max_date"),
    )


def headline_figures(usage: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Schools, summed teachers, sessions and sessions per teacher over per-school usage rows.

    n_schools counts distinct non-null names (codes sharing a name count
    once); n_teachers sums unique_users, so a teacher at two schools counts
    twice. The ratio is rounded to one decimal with halves to even and is null
    when there are no teachers.
    """
    measures = [
        F.count_distinct("school_name").alias("n_schools"),
        F.coalesce(F.sum("unique_users"), F.lit(0)).cast("bigint").alias("n_teachers"),
        F.coalesce(F.sum("total_usage"), F.lit(0)).cast("bigint").alias("total_usage"),
    ]
    out = usage.groupBy(*by).agg(*measures) if by else usage.agg(*measures)
    ratio = F.try_divide(F.col("total_usage").cast("double"), F.col("n_teachers").cast("double"))
    return out.withColumn("avg_usage_per_teacher", F.rint(ratio * 10) / 10)


def usage_summary(usage: DataFrame) -> DataFrame:
    """One row of headline figures for a selection of schools (see ``headline_figures``)."""
    return headline_figures(usage)


def zone_usage_summary(sessions: DataFrame, start: DateLike | None, end: DateLike | None) -> DataFrame:
    """Headline figures for every zone in one pass, each over that zone's per-school usage rows."""
    dated = filter_session_dates(sessions, start, end).where(F.col("zone_code").isin(list(ZONES)))
    per_school = usage_by(dated, ["zone_code", *SCHOOL_KEY])
    return headline_figures(per_school, ["zone_code"]).orderBy("zone_code")


def monthly_zone_usage(sessions: DataFrame) -> DataFrame:
    """Sessions and distinct active teachers per zone and calendar month of ``ts``."""
    timed = sessions.where(F.col("ts").isNotNull()).withColumn("month", F.trunc(F.to_date("ts"), "month"))
    return (
        timed.groupBy("zone_code", "month")
        .agg(F.count("session_id").alias("sessions"), F.count_distinct("teacher_id").alias("active_teachers"))
        .orderBy(F.col("zone_code").asc_nulls_last(), "month")
    )


def new_teachers_by_month(sessions: DataFrame) -> DataFrame:
    """Teachers by the calendar month of their first session anywhere."""
    first = (
        sessions.where(F.col("teacher_id").isNotNull() & F.col("ts").isNotNull())
        .groupBy("teacher_id")
        .agg(F.min("ts").alias("first_ts"))
    )
    return (
        first.groupBy(F.trunc(F.to_date("first_ts"), "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("new_teachers"))
        .orderBy("month")
    )


def multi_school_teachers(sessions: DataFrame) -> DataFrame:
    """Teachers whose sessions carry at least two distinct school codes (unsorted; grows with the teacher base)."""
    return (
        sessions.where(F.col("teacher_id").isNotNull())
        .groupBy("teacher_id")
        .agg(F.count_distinct("school_code").alias("n_schools"), F.count("session_id").alias("sessions"))
        .where(F.col("n_schools") >= 2)
    )


def preview(df: DataFrame, n: int = 10, order_by: Sequence[Column] | None = None) -> DataFrame:
    """The first ``n`` rows with all columns, in ``order_by`` order when given.

    An ordered preview plans as a distributed top-n (``TakeOrderedAndProject``).
    """
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)


def session_preview(sessions: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` sessions by delivery time, then ``ts`` and session id."""
    order = [F.col("loaded_at").asc_nulls_last(), F.col("ts").asc_nulls_last(), F.col("session_id").asc_nulls_last()]
    return preview(sessions, n, order)


# Bands of sessions per teacher, as (label, lowest, highest); None is open-ended.
ACTIVITY_BANDS: list[tuple[str, int, int | None]] = [
    ("0", 0, 0),
    ("1", 1, 1),
    ("2-5", 2, 5),
    ("6-20", 6, 20),
    ("21+", 21, None),
]


def teacher_activity_bands(sessions: DataFrame, bands: list[tuple[str, int, int | None]] = ACTIVITY_BANDS) -> DataFrame:
    """How much teachers use the product: teachers and sessions per zone and band of sessions per teacher.

    A teacher's sessions are counted per zone over the whole log (rows with a
    session id, repeats included); teachers whose rows all lack a session id
    fall in band '0'. Each teacher is one row per zone before banding, so the
    final grouping is over at most zones x bands keys.
    """
    per_teacher = (
        sessions.where(F.col("teacher_id").isNotNull())
        .groupBy("zone_code", "teacher_id")
        .agg(F.count("session_id").alias("_sessions"))
    )
    label = None
    for name, low, high in reversed(bands):
        cond = F.col("_sessions") >= low if high is None else F.col("_sessions").between(low, high)
        label = F.when(cond, F.lit(name)) if label is None else F.when(cond, F.lit(name)).otherwise(label)
    order = F.create_map(*[x for i, (name, _, _) in enumerate(bands) for x in (F.lit(name), F.lit(i))])
    return (
        per_teacher.groupBy("zone_code", label.alias("band"))
        .agg(F.count(F.lit(1)).alias("teachers"), F.sum("_sessions").cast("bigint").alias("sessions"))
        .orderBy(F.col("zone_code").asc_nulls_last(), order[F.col("band")])
    )


def teacher_cohort_retention(sessions: DataFrame) -> DataFrame:
    """Teachers active in each month after the month of their first session, per first-session month.

    A teacher is active in a month when any row with its teacher_id has a ts in
    that month. cohort_month is the month of the teacher's first ts anywhere;
    months_since counts calendar months from it (0 is the first month);
    cohort_size is the number of teachers in the cohort.
    """
    active = (
        sessions.where(F.col("teacher_id").isNotNull() & F.col("ts").isNotNull())
        .select("teacher_id", F.trunc(F.to_date("ts"), "month").alias("month"))
        .distinct()
    )
    first = F.min("month").over(Window.partitionBy("teacher_id"))
    aged = active.withColumn("cohort_month", first).withColumn("months_since", F.months_between("month", "cohort_month").cast("int"))
    counts = aged.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("teachers"))
    # Every teacher of a cohort is active in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("teachers"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size).orderBy("cohort_month", "months_since")


def school_usage_change(sessions: DataFrame, schools: DataFrame, start: datetime.date, end: datetime.date) -> DataFrame:
    """Sessions and teachers of every school from ``start`` to ``end``, beside the equally long period before.

    Sessions belong to the school with their exact code. ``returning_teachers``
    used the product at the school in both periods. Schools without use have zeros.
    """
    before = start - (end - start) - datetime.timedelta(days=1)
    day = F.to_date("ts")
    rows = sessions.where(day.between(F.lit(before), F.lit(end))).select("school_code", "teacher_id", "session_id", (day >= F.lit(start)).alias("now"))
    now = F.col("now")
    teachers = rows.groupBy("school_code", "teacher_id").agg(
        F.count(F.when(now, F.col("session_id"))).alias("sessions"),
        F.count(F.when(~now, F.col("session_id"))).alias("previous_sessions"),
        (F.max(now) & F.col("teacher_id").isNotNull()).cast("int").alias("now"),
        (F.max(~now) & F.col("teacher_id").isNotNull()).cast("int").alias("earlier"),
    )
    totals = teachers.groupBy("school_code").agg(
        F.sum("sessions").alias("sessions"),
        F.sum("previous_sessions").alias("previous_sessions"),
        F.sum("now").alias("teachers"),
        F.sum("earlier").alias("previous_teachers"),
        F.sum(F.col("now") * F.col("earlier")).alias("returning_teachers"),
    )
    out = schools.select("school_code", "school_name", "zone_code").join(totals, "school_code", "left").fillna(0, totals.columns[1:])
    change = (F.col("sessions") - F.col("previous_sessions")).alias("change")
    return out.select("school_code", "school_name", "zone_code", "sessions", "previous_sessions", change, "teachers", "previous_teachers", "returning_teachers")


def school_adoption_rate(sessions: DataFrame, postings: DataFrame, schools: DataFrame, start: datetime.date, end: datetime.date) -> DataFrame:
    """Share of each school's posted teachers who used the product there from ``start`` to ``end``.

    A posting counts if it covers a day of the period; a missing date leaves
    its side open. ``unlisted_users`` used the product at the school without
    such a posting. The rate is null for schools without teachers.
    """
    begun = F.coalesce(F.col("start_date") <= F.lit(end), F.lit(True))
    running = F.coalesce(F.col("end_date") >= F.lit(start), F.lit(True))
    posted = postings.where(begun & running & F.coalesce(F.col("start_date") <= F.col("end_date"), F.lit(True)))
    used = sessions.where(F.to_date("ts").between(F.lit(start), F.lit(end)))
    one = lambda rows, listed: rows.where("teacher_id is not null").select("school_code", "teacher_id", F.lit(listed).alias("listed"), F.lit(1 - listed).alias("uses"))
    teachers = one(posted, 1).unionByName(one(used, 0)).groupBy("school_code", "teacher_id").agg(F.max("listed").alias("listed"), F.max("uses").alias("uses"))
    totals = teachers.groupBy("school_code").agg(
        F.sum("listed").alias("teachers"),
        F.sum(F.col("listed") * F.col("uses")).alias("active_teachers"),
        F.sum((1 - F.col("listed")) * F.col("uses")).alias("unlisted_users"),
    )
    out = schools.select("school_code", "school_name", "zone_code").join(totals, "school_code", "left").fillna(0, totals.columns[1:])
    return out.withColumn("adoption_rate", F.when(F.col("teachers") > 0, F.col("active_teachers") / F.col("teachers")))


def onboarding_curve(sessions: DataFrame, postings: DataFrame, schools: DataFrame, launch: datetime.date, end: datetime.date) -> DataFrame:
    """Share of each zone's staff who have started using the product, by weeks since they could.

    Staff join a zone on their first posted day there from ``launch`` on, and
    leave on their last up to ``end``. They start on the first day on which
    they use the product anywhere; whoever did so before joining is left out.
    The share is a Kaplan-Meier estimate: those who leave without a start, or
    have none by ``end``, count as long as they were there. ``at_risk`` staff
    could still start in a week, ``started`` did.
    """
    first, last = F.lit(launch), F.lit(end)
    posted = postings.where("teacher_id is not null").select(
        "school_code",
        "teacher_id",
        F.greatest("start_date", first).alias("joined"),
        F.least("end_date", last).alias("left"),
        F.coalesce(F.col("start_date") <= F.col("end_date"), F.lit(True)).alias("sound"),
    )
    posted = posted.where("sound and joined <= left").join(schools.select("school_code", "zone_code"), "school_code")
    members = posted.groupBy("teacher_id", "zone_code").agg(F.min("joined").alias("joined"), F.max("left").alias("left"))
    day = F.to_date("ts")
    used = sessions.where(F.col("teacher_id").isNotNull() & day.between(first, last)).groupBy("teacher_id").agg(F.min(day).alias("first_use"))
    counted = members.join(used, "teacher_id", "left").where("first_use is null or first_use >= joined")
    starts = F.coalesce(F.col("first_use") <= F.col("left"), F.lit(False))
    week = F.floor(F.datediff(F.when(starts, F.col("first_use")).otherwise(F.col("left")), "joined") / 7).cast("int")
    weeks = counted.groupBy("zone_code", week.alias("week")).agg(F.count("*").alias("ended"), F.count_if(starts).alias("started"))

    # Weeks in which nobody starts or leaves have rows too.
    every = weeks.groupBy("zone_code").agg(F.max("week").alias("last")).select("zone_code", F.explode(F.sequence(F.lit(0), "last")).alias("week"))
    weeks = weeks.unionByName(every.withColumns({"ended": F.lit(0), "started": F.lit(0)}))
    weeks = weeks.groupBy("zone_code", "week").agg(F.sum("ended").alias("ended"), F.sum("started").alias("started"))
    by_week = Window.partitionBy("zone_code").orderBy("week")
    weeks = weeks.withColumn("at_risk", F.sum("ended").over(by_week.rowsBetween(0, Window.unboundedFollowing)))
    waiting = F.product(1 - F.col("started") / F.col("at_risk")).over(by_week.rowsBetween(Window.unboundedPreceding, 0))
    return weeks.select("zone_code", "week", "at_risk", "started", (1 - waiting).alias("share_started"))


def teacher_usage_spells(sessions: DataFrame) -> DataFrame:
    """Each teacher's unbroken runs of weeks with the product, and how many weeks without it follow.

    A week runs from Monday to Sunday. Rows are first counted per teacher and
    week, so only weeks are put in order, however many sessions a teacher has.
    ``weeks_until_next`` is null for a teacher's last run.
    """
    used = sessions.where(F.col("teacher_id").isNotNull() & F.col("ts").isNotNull())
    weeks = used.groupBy("teacher_id", F.to_date(F.date_trunc("week", "ts")).alias("week")).agg(F.count("session_id").alias("sessions"))
    by_week = Window.partitionBy("teacher_id").orderBy("week")
    # Consecutive weeks stay equally far from their place in the order.
    run = F.date_sub("week", (7 * F.row_number().over(by_week)).cast("int"))
    spells = weeks.withColumn("run", run).groupBy("teacher_id", "run").agg(
        F.min("week").alias("first_week"), F.max("week").alias("last_week"), F.count(F.lit(1)).cast("int").alias("weeks"), F.sum("sessions").alias("sessions")
    )
    following = F.lead("first_week").over(Window.partitionBy("teacher_id").orderBy("first_week"))
    gap = (F.datediff(following, "last_week") / 7 - 1).cast("int")
    return spells.select("teacher_id", "first_week", "last_week", "weeks", "sessions", gap.alias("weeks_until_next"))
