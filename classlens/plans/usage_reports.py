"""Usage pages: school search, rankings, map, headline figures and trends.

Each job takes a SparkSession and the folder holding the input tables, plus
the report's parameters (defaults in ``classlens.plans.inputs``), and returns
a lazy DataFrame.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classlens.functions.dates import DateLike
from classlens.functions.lookups import ZONES
from classlens.operators import filters, geo, outcomes, quality, ranking, usage
from classlens.plans import inputs
from classlens.plans.inputs import LAST_DAY, LAUNCH_DAY, REPORT_CLUSTER, REPORT_SCHOOL_TYPE, REPORT_ZONE, USAGE_END, USAGE_START


def session_preview(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first n session rows by delivery time, all columns."""
    return usage.session_preview(inputs.sessions(spark, tables_dir), n)


def filter_session_dates(
    spark: SparkSession,
    tables_dir: str,
    start: DateLike | None = USAGE_START,
    end: DateLike | None = USAGE_END,
) -> DataFrame:
    """Sessions whose calendar day lies in [start, end]."""
    return filters.filter_session_dates(inputs.sessions(spark, tables_dir), start, end)


def filter_session_scope(
    spark: SparkSession,
    tables_dir: str,
    zone: str = REPORT_ZONE,
    cluster: str | None = REPORT_CLUSTER,
    school_type: str | None = REPORT_SCHOOL_TYPE,
) -> DataFrame:
    """Sessions of one zone, cluster and school type."""
    return filters.filter_session_scope(inputs.sessions(spark, tables_dir), zone, cluster, school_type)


def school_usage_search(
    spark: SparkSession,
    tables_dir: str,
    zone: str = REPORT_ZONE,
    start: DateLike | None = USAGE_START,
    end: DateLike | None = USAGE_END,
    cluster: str | None = None,
    school_type: str | None = None,
) -> DataFrame:
    """Usage and adoption per school for one zone, day range and optional cluster and type."""
    return usage.school_usage(inputs.sessions(spark, tables_dir), start, end, zone, cluster, school_type)


def school_usage_by_postal(
    spark: SparkSession,
    tables_dir: str,
    zone: str = REPORT_ZONE,
    start: DateLike | None = USAGE_START,
    end: DateLike | None = USAGE_END,
) -> DataFrame:
    """Usage and adoption per school and postal code for one zone and day range."""
    return usage.school_usage_by_postal(inputs.sessions(spark, tables_dir), start, end, zone)


def school_usage_all_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage and adoption per school over the whole log."""
    return usage.school_usage_all_time(inputs.sessions(spark, tables_dir))


def approx_school_adoption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time usage and a sketch-based distinct-teacher count per school."""
    return usage.approx_school_adoption(inputs.sessions(spark, tables_dir))


def filter_choices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct school names, types, zones and clusters seen on sessions."""
    return usage.filter_options(inputs.sessions(spark, tables_dir))


def session_date_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last calendar day with a session."""
    return usage.session_date_bounds(inputs.sessions(spark, tables_dir))


def usage_summary(
    spark: SparkSession,
    tables_dir: str,
    zone: str = REPORT_ZONE,
    start: DateLike | None = USAGE_START,
    end: DateLike | None = USAGE_END,
) -> DataFrame:
    """Headline figures of a school search."""
    return usage.usage_summary(school_usage_search(spark, tables_dir, zone, start, end))


def zone_usage_summary(
    spark: SparkSession,
    tables_dir: str,
    start: DateLike | None = USAGE_START,
    end: DateLike | None = USAGE_END,
) -> DataFrame:
    """Headline figures for every zone."""
    return usage.zone_usage_summary(inputs.sessions(spark, tables_dir), start, end)


def monthly_zone_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions and active teachers per zone and month."""
    return usage.monthly_zone_usage(inputs.sessions(spark, tables_dir))


def new_teachers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Teachers by month of first session."""
    return usage.new_teachers_by_month(inputs.sessions(spark, tables_dir))


def multi_school_teachers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Teachers with sessions at two or more schools."""
    return usage.multi_school_teachers(inputs.sessions(spark, tables_dir))


def usage_ranking(
    spark: SparkSession,
    tables_dir: str,
    zone: str = REPORT_ZONE,
    start: DateLike | None = USAGE_START,
    end: DateLike | None = USAGE_END,
    cluster: str | None = None,
    school_type: str | None = None,
) -> DataFrame:
    """Schools of a school search ranked by usage."""
    return ranking.usage_ranking(school_usage_search(spark, tables_dir, zone, start, end, cluster, school_type))


def top_usage(
    spark: SparkSession,
    tables_dir: str,
    k: int = 3,
    zone: str = REPORT_ZONE,
    start: DateLike | None = USAGE_START,
    end: DateLike | None = USAGE_END,
    cluster: str | None = None,
    school_type: str | None = None,
) -> DataFrame:
    """The k busiest schools of a school search."""
    return ranking.top_usage(school_usage_search(spark, tables_dir, zone, start, end, cluster, school_type), k)


def bottom_usage(
    spark: SparkSession,
    tables_dir: str,
    k: int = 3,
    zone: str = REPORT_ZONE,
    start: DateLike | None = USAGE_START,
    end: DateLike | None = USAGE_END,
    cluster: str | None = None,
    school_type: str | None = None,
) -> DataFrame:
    """The k least busy schools of a school search."""
    return ranking.bottom_usage(school_usage_search(spark, tables_dir, zone, start, end, cluster, school_type), k)


def adoption_ranking(
    spark: SparkSession,
    tables_dir: str,
    zone: str = REPORT_ZONE,
    start: DateLike | None = USAGE_START,
    end: DateLike | None = USAGE_END,
    cluster: str | None = None,
    school_type: str | None = None,
) -> DataFrame:
    """Schools of a school search ranked by distinct teachers."""
    return ranking.adoption_ranking(school_usage_search(spark, tables_dir, zone, start, end, cluster, school_type))


def top_adoption(
    spark: SparkSession,
    tables_dir: str,
    k: int = 3,
    zone: str = REPORT_ZONE,
    start: DateLike | None = USAGE_START,
    end: DateLike | None = USAGE_END,
    cluster: str | None = None,
    school_type: str | None = None,
) -> DataFrame:
    """The k schools with the most teachers."""
    return ranking.top_adoption(school_usage_search(spark, tables_dir, zone, start, end, cluster, school_type), k)


def bottom_adoption(
    spark: SparkSession,
    tables_dir: str,
    k: int = 3,
    zone: str = REPORT_ZONE,
    start: DateLike | None = USAGE_START,
    end: DateLike | None = USAGE_END,
    cluster: str | None = None,
    school_type: str | None = None,
) -> DataFrame:
    """The k schools with the fewest teachers."""
    return ranking.bottom_adoption(school_usage_search(spark, tables_dir, zone, start, end, cluster, school_type), k)


def school_leaderboard(
    spark: SparkSession,
    tables_dir: str,
    k: int = 3,
    zone: str = REPORT_ZONE,
    start: DateLike | None = USAGE_START,
    end: DateLike | None = USAGE_END,
    cluster: str | None = None,
    school_type: str | None = None,
) -> DataFrame:
    """Usage and adoption ranks and top/bottom bands of every school in a school search."""
    return ranking.leaderboard(school_usage_search(spark, tables_dir, zone, start, end, cluster, school_type), k)


def usage_tiers(
    spark: SparkSession,
    tables_dir: str,
    zone: str = REPORT_ZONE,
    start: DateLike | None = USAGE_START,
    end: DateLike | None = USAGE_END,
) -> DataFrame:
    """The map query's rows with their usage tier."""
    return geo.usage_tiers(school_usage_by_postal(spark, tables_dir, zone, start, end))


def locate_schools(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time usage rows with coordinates; schools without a usable location drop."""
    return geo.locate_schools(school_usage_all_time(spark, tables_dir), inputs.locations(spark, tables_dir)).select(
        "school_name", "school_code", "total_usage", "unique_users", "latitude", "longitude"
    )


def school_usage_map(
    spark: SparkSession,
    tables_dir: str,
    zone: str = REPORT_ZONE,
    start: DateLike | None = USAGE_START,
    end: DateLike | None = USAGE_END,
) -> DataFrame:
    """The map page: usage, tier, coordinates, colour and radius per school."""
    rows = school_usage_by_postal(spark, tables_dir, zone, start, end)
    return geo.usage_map_points(rows, inputs.locations(spark, tables_dir))


def all_zone_usage_tiers(
    spark: SparkSession,
    tables_dir: str,
    start: DateLike | None = USAGE_START,
    end: DateLike | None = USAGE_END,
) -> DataFrame:
    """Usage tiers for all four zones, each against its own mean, in one pass."""
    sessions = inputs.sessions(spark, tables_dir)
    dated = filters.filter_session_dates(sessions, start, end).where(F.col("zone_code").isin(list(ZONES)))
    per_school = usage.usage_by(dated, ["zone_code", "school_name", "school_code", "postal_code"])
    return geo.zone_tiers(per_school).select(
        "zone_code", "school_name", "school_code", "postal_code", "total_usage", "unique_users", "mean_usage", "tier"
    ).orderBy(
        "zone_code",
        F.col("total_usage").desc(),
        *[F.col(c).asc_nulls_last() for c in ("school_name", "school_code", "postal_code")],
    )


def label_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every school with the name of its zone."""
    schools = inputs.schools(spark, tables_dir).select("school_code", "school_name", "zone_code")
    return geo.label_zones(schools)


def school_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes whose sessions carry several names, one row per name."""
    return quality.school_name_variants(inputs.sessions(spark, tables_dir), inputs.schools(spark, tables_dir))


def unlocated_schools(spark: SparkSession, tables_dir: str) -> DataFrame:
    """School names on sessions that the map cannot place."""
    return quality.unlocated_schools(inputs.sessions(spark, tables_dir), inputs.locations(spark, tables_dir))


def redelivered_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session ids delivered in more than one row."""
    return quality.redelivered_sessions(inputs.sessions(spark, tables_dir))


def teacher_activity_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Teachers and sessions per zone and band of sessions per teacher."""
    return usage.teacher_activity_bands(inputs.sessions(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late session rows reach the log, per month of arrival."""
    return quality.late_arrivals(inputs.sessions(spark, tables_dir))


def school_attribute_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """School codes whose session rows carry other zone, cluster or type values than the dimension."""
    return quality.school_attribute_drift(inputs.sessions(spark, tables_dir), inputs.schools(spark, tables_dir))


def teacher_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Teachers active in each month after their first, per first-session month."""
    return usage.teacher_cohort_retention(inputs.sessions(spark, tables_dir))


def school_usage_change(spark: SparkSession, tables_dir: str, start: str = USAGE_START, end: str = USAGE_END) -> DataFrame:
    """How each school's usage moved against the equally long period before."""
    days = datetime.date.fromisoformat(start), datetime.date.fromisoformat(end)
    return usage.school_usage_change(inputs.sessions(spark, tables_dir), inputs.schools(spark, tables_dir), *days)


def school_adoption_rate(spark: SparkSession, tables_dir: str, start: str = USAGE_START, end: str = USAGE_END) -> DataFrame:
    """Share of each school's teachers who used the product in the period."""
    days = datetime.date.fromisoformat(start), datetime.date.fromisoformat(end)
    return usage.school_adoption_rate(inputs.sessions(spark, tables_dir), inputs.postings(spark, tables_dir), inputs.schools(spark, tables_dir), *days)


def onboarding_curve(spark: SparkSession, tables_dir: str, launch: str = LAUNCH_DAY, end: str = LAST_DAY) -> DataFrame:
    """How soon each zone's staff start using the product after its launch, or after joining later."""
    days = datetime.date.fromisoformat(launch), datetime.date.fromisoformat(end)
    return usage.onboarding_curve(inputs.sessions(spark, tables_dir), inputs.postings(spark, tables_dir), inputs.schools(spark, tables_dir), *days)


def school_usage_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each school's product usage beside its survey results, over all time."""
    return outcomes.school_usage_outcomes(inputs.sessions(spark, tables_dir), inputs.answers(spark, tables_dir), inputs.schools(spark, tables_dir))


def teacher_usage_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each teacher's unbroken runs of weeks with the product, and the breaks between them."""
    return usage.teacher_usage_spells(inputs.sessions(spark, tables_dir))


def low_usage_areas(spark: SparkSession, tables_dir: str, radius_km: float = 2.0) -> DataFrame:
    """Every placed school with the mean usage of the schools around it, to find whole neighbourhoods of low usage."""
    used = inputs.sessions(spark, tables_dir).groupBy("school_code").agg(F.count("session_id").alias("total_usage"))
    places = geo.school_reference(inputs.schools(spark, tables_dir), inputs.locations(spark, tables_dir))
    return geo.low_usage_areas(used, places, radius_km)
