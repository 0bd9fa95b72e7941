"""Edge cases of the answer readers and text expressions, on small hand-built rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from classlens.functions.lookups import STOP_WORDS
from classlens.functions.numbers import minutes_any, minutes_stated, rating_value
from classlens.functions.text import clean_feedback, feedback_words, whole_word_pattern

MINUTES = [
    # answer, lenient minutes, strict minutes (None = dropped)
    ("15 min", 15.0, 15),
    (" 30 Mins ", 30.0, 30),
    ("20min", 20.0, None),
    ("10-20 min", 10.0, None),
    ("1.5 hours", 1.0, None),
    ("1.5 min", 1.0, None),
    ("1 hour 30 min", 1.0, 1),
    ("about 10 min", 10.0, None),
    ("-5 min", 5.0, -5),
    ("+5 min", 5.0, 5),
    ("2 hrs", 2.0, None),
    ("15 min", 15.0, 15),
    ("\t15\nmin", 15.0, 15),
    ("２０ min", 20.0, 20),
    ("Depends", 0.0, None),
    ("unknown", 0.0, None),
    ("None", 0.0, None),
    ("", 0.0, None),
    (None, 0.0, None),
    ("0 min", 0.0, 0),
    ("MIN 5", 5.0, None),
]


def _one_column(spark, values, ddl="s string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_minutes_readers(spark):
    df = _one_column(spark, [m[0] for m in MINUTES])
    rows = df.select("s", minutes_any(F.col("s")).alias("lenient"), minutes_stated(F.col("s")).alias("strict")).collect()
    got = {r["s"]: (r["lenient"], r["strict"]) for r in rows}
    for answer, lenient, strict in MINUTES:
        assert got[answer] == (lenient, strict), answer


RATINGS = [
    ("4", 4.0),
    (" 4 ", 4.0),
    ("4.5", 4.5),
    ("-1", -1.0),
    ("1e0", 1.0),
    (".5", 0.5),
    ("0", 0.0),
    ("6", 6.0),
    ("NaN", None),
    ("Infinity", None),
    ("inf", None),
    ("1e999", None),
    ("n/a", None),
    ("NA", None),
    ("4d", None),
    ("3/5", None),
    ("five", None),
    ("４", None),
    ("", None),
    (None, None),
]


def test_rating_value(spark):
    df = _one_column(spark, [r[0] for r in RATINGS])
    got = {r["s"]: r["v"] for r in df.select("s", rating_value(F.col("s")).alias("v")).collect()}
    for text, value in RATINGS:
        assert got[text] == value, text


def test_feedback_cleaning_deletes_rather_than_splits(spark):
    df = _one_column(spark, ["The tech-enabled café, don't!", "a b\tc\nd", "  ", "über 5-min x2"])
    rows = df.select(clean_feedback(F.col("s")).alias("c"), feedback_words(F.col("s")).alias("w")).collect()
    assert rows[0]["w"] == ["the", "techenabled", "caf", "dont"]
    assert rows[1]["w"] == ["a", "b", "c", "d"]
    assert rows[2]["w"] == []
    assert rows[3]["w"] == ["ber", "5min", "x2"]


def test_feedback_words_match_python_rule(spark):
    # Made-up feedback text mixing scripts, punctuation and Unicode spaces.
    texts = [
        "Time, time sometimes　TIME-saving  ok",
        "x\x1cy\x1dz    end.",
        "١٢ digits and cafés",
    ]
    import re

    def python_rule(t):
        return re.sub(r"[^a-zA-Z0-9\s]", "", t).lower().split()

    rows = _one_column(spark, texts).select(feedback_words(F.col("s")).alias("w")).collect()
    assert [r["w"] for r in rows] == [python_rule(t) for t in texts]


def test_stop_words_frozen_list():
    assert len(STOP_WORDS) == 153
    assert len(set(STOP_WORDS)) == 153
    assert "dont" not in STOP_WORDS and "don" in STOP_WORDS
    assert all(w.isascii() and w.isalpha() for w in STOP_WORDS)


@pytest.mark.parametrize(
    "word,text,expected",
    [
        ("time", "Time, time, sometimes", "**Time**, **time**, sometimes"),
        ("time", "time_slot time", "time_slot **time**"),
        ("caf", "café", None),
        ("techenabled", "tech-enabled", None),
        ("en", "en-route, éen en1 EN", "**en**-route, éen en1 **EN**"),
        ("a.b", "a.b axb", "**a.b** axb"),
        ("x\\Ey", "x\\Ey x-Ey", "**x\\Ey** x-Ey"),
    ],
)
def test_whole_word_pattern(spark, word, text, expected):
    df = spark.createDataFrame([(word, text)], "w string, t string").withColumn("p", whole_word_pattern(F.col("w")))
    row = df.select(
        F.expr("regexp_like(t, p)").alias("hit"), F.regexp_replace("t", F.col("p"), F.lit("**$1**")).alias("x")
    ).first()
    assert row["hit"] == (expected is not None)
    if expected is not None:
        assert row["x"] == expected
