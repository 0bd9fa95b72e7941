"""Data-quality reports on the session log: the rows other reports split, drop or count twice.

Usage is grouped by exact school name and code, so a code whose sessions carry
several spellings of its name shows up as several schools; the map finds
coordinates by exact name, so drifted names vanish from it; re-delivered
session rows count again in usage; late rows change past days; and forms
submitted twice weigh twice in survey means. These reports make each visible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from classlens.operators.geo import usable_locations


def school_name_variants(sessions: DataFrame, schools: DataFrame) -> DataFrame:
    """Codes whose sessions carry two or more distinct non-null names: one row per (code, name).

    sessions counts the name's rows with a session id; is_current tells whether
    the name equals the school dimension's name for the code (null when the
    code is not in the dimension).
    """
    per_name = (
        sessions.where(F.col("school_name").isNotNull())
        .groupBy("school_code", "school_name")
        .agg(F.count("session_id").alias("sessions"))
    )
    names = F.count(F.lit(1)).over(Window.partitionBy("school_code"))
    several = per_name.withColumn("_names", names).where(F.col("_names") >= 2).drop("_names")
    current = schools.select("school_code", F.col("school_name").alias("_current"))
    return (
        several.join(current, "school_code", "left")
        .select(
            "school_code",
            "school_name",
            "sessions",
            F.when(F.col("_current").isNotNull(), F.col("school_name") == F.col("_current")).alias("is_current"),
        )
        .orderBy("school_code", F.col("sessions").desc(), "school_name")
    )


def unlocated_schools(sessions: DataFrame, locations: DataFrame) -> DataFrame:
    """School names on sessions that the map cannot place, with why.

    One row per exact school name (null included) without a usable location:
    reason is 'no name', 'no location' (no row for the name), or 'unusable
    coordinates' (a null or zero latitude or longitude). school_codes counts
    the distinct codes carrying the name and sessions its rows with a session id.
    """
    per_name = sessions.groupBy("school_name").agg(
        F.count_distinct("school_code").alias("school_codes"), F.count("session_id").alias("sessions")
    )
    known = locations.select("school_name", F.lit(True).alias("_listed"))
    usable = usable_locations(locations).select("school_name", F.lit(True).alias("_usable"))
    reason = (
        F.when(F.col("school_name").isNull(), "no name")
        .when(F.col("_listed").isNull(), "no location")
        .when(F.col("_usable").isNull(), "unusable coordinates")
    )
    return (
        per_name.join(known, "school_name", "left")
        .join(usable, "school_name", "left")
        .select("school_name", "school_codes", "sessions", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .orderBy(F.col("sessions").desc(), F.col("school_name").asc_nulls_first())
    )


def redelivered_sessions(sessions: DataFrame) -> DataFrame:
    """Session ids delivered in more than one row, with how many rows and load times.

    Exact copies share a load time; re-deliveries repeat a row with a later one.
    The result grows with the log, so it is left unsorted.
    """
    return (
        sessions.where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_distinct("loaded_at").alias("load_times"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .where(F.col("deliveries") > 1)
    )


def late_arrivals(sessions: DataFrame) -> DataFrame:
    """How late session rows reach the log, per calendar month of loaded_at.

    The delay of a row is the number of calendar days from its ts to its
    loaded_at: on_time within one day, late two to thirty days, very_late
    beyond that (which includes reset clocks), no_ts when ts is null.
    """
    delay = F.datediff(F.to_date("loaded_at"), F.to_date("ts"))
    month = F.trunc(F.to_date("loaded_at"), "month")

    def rows_where(cond, name):
        return F.count(F.when(cond, F.lit(1))).alias(name)

    return (
        sessions.where(F.col("loaded_at").isNotNull())
        .groupBy(month.alias("month"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            rows_where(delay <= 1, "on_time"),
            rows_where((delay > 1) & (delay <= 30), "late"),
            rows_where(delay > 30, "very_late"),
            rows_where(F.col("ts").isNull(), "no_ts"),
        )
        .orderBy("month")
    )


def duplicate_survey_forms(answers: DataFrame) -> DataFrame:
    """Forms submitted more than once: same school, time and answers under different form ids.

    Each form (response_id) is reduced to a signature, the sorted list of its
    question ids and answer digests; forms are duplicates when school code,
    submission time and signature are equal. One row per group of two or more
    forms with their count and smallest and largest form id. A form's list is
    bounded by its number of questions, so no group of rows is ever collected
    beyond one form.
    """
    forms = answers.groupBy("response_id").agg(
        F.max("school_code").alias("school_code"),
        F.max("survey_ts").alias("survey_ts"),
        F.sort_array(F.collect_list(F.struct("question_id", F.sha2("answer", 256).alias("answer")))).alias("_signature"),
    )
    return (
        forms.groupBy("school_code", "survey_ts", "_signature")
        .agg(
            F.count(F.lit(1)).alias("forms"),
            F.min("response_id").alias("first_response_id"),
            F.max("response_id").alias("last_response_id"),
        )
        .where(F.col("forms") > 1)
        .drop("_signature")
    )


def school_attribute_drift(sessions: DataFrame, schools: DataFrame) -> DataFrame:
    """School codes whose session rows carry a zone, cluster or type other than the dimension's.

    Session rows copy the school's attributes in, and the usage searches filter
    on those copies, so a drifted copy moves usage between searches. Rows are
    first counted per distinct (code, zone, cluster, type), then compared with
    the dimension null-safely and exactly (a title-case type differs). One row
    per code known to the dimension with at least one differing row.
    """
    attrs = ["zone_code", "cluster_code", "school_type"]
    variants = sessions.groupBy("school_code", *attrs).agg(F.count(F.lit(1)).alias("_rows"))
    dim = schools.select("school_code", *[F.col(a).alias(f"_dim_{a}") for a in attrs])
    compared = variants.join(dim, "school_code", "inner")

    def differing(a):
        return F.sum(F.when(~F.col(a).eqNullSafe(F.col(f"_dim_{a}")), F.col("_rows")).otherwise(0))

    out = compared.groupBy("school_code").agg(
        F.sum("_rows").alias("rows"),
        differing("zone_code").alias("zone_mismatches"),
        differing("cluster_code").alias("cluster_mismatches"),
        differing("school_type").alias("type_mismatches"),
    )
    any_drift = (F.col("zone_mismatches") + F.col("cluster_mismatches") + F.col("type_mismatches")) > 0
    return out.where(any_drift).orderBy("school_code")
