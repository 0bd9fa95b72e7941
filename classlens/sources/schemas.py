"""Fixed schemas of the four input tables and the columns each load requires."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

S, TS = StringType(), TimestampNTZType()

# One row per product session as delivered by the usage log.
SESSIONS = StructType(
    [
        StructField("session_id", S),
        StructField("teacher_id", S),
        StructField("ts", TS),
        StructField("school_code", S),
        StructField("school_name", S),
        StructField("postal_code", S),
        StructField("zone_code", S),
        StructField("cluster_code", S),
        StructField("school_type", S),
        StructField("loaded_at", TS),
    ]
)
SESSIONS_REQUIRED = ("session_id", "teacher_id", "ts", "school_code", "school_name", "zone_code")

# One row per answer to one question of a teacher survey form (long format).
ANSWERS = StructType(
    [
        StructField("answer_id", LongType()),
        StructField("response_id", LongType()),
        StructField("school_code", S),
        StructField("survey_ts", TS),
        StructField("question_id", S),
        StructField("question_text", S),
        StructField("answer", S),
    ]
)
ANSWERS_REQUIRED = ("school_code", "survey_ts", "question_id", "answer")

# The school dimension.
SCHOOLS = StructType(
    [
        StructField("school_code", S),
        StructField("school_name", S),
        StructField("zone_code", S),
        StructField("cluster_code", S),
        StructField("school_type", S),
        StructField("postal_code", S),
    ]
)
SCHOOLS_REQUIRED = ("school_code", "school_name", "zone_code")

# Coordinates looked up by school name.
LOCATIONS = StructType(
    [
        StructField("school_name", S),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
    ]
)
LOCATIONS_REQUIRED = ("school_name", "latitude", "longitude")

# The staff list: which teacher is posted to which school, and when.
POSTINGS = StructType(
    [
        StructField("posting_id", LongType()),
        StructField("teacher_id", S),
        StructField("school_code", S),
        StructField("start_date", DateType()),
        StructField("end_date", DateType()),
    ]
)
