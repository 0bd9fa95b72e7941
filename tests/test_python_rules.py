"""Text and number expressions agree with the plain-Python rules they implement.

Random strings (made up for the test) mix ASCII, punctuation, every Python
whitespace character, digits of other scripts, accented and non-Latin
letters, emoji and characters with unusual case mappings. Each expression is
evaluated by Spark in one job and compared with Python's ``re``, ``str.split``
and ``int`` on the same strings.
"""

from __future__ import annotations

import random
import re
import sys

import pytest
from pyspark.sql import functions as F

from classlens.functions.numbers import minutes_any, minutes_stated
from classlens.functions.text import feedback_words, whole_word_pattern

SPACES = [chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace()]
PIECES = (
    list("abcxyzTIMEtime019_-'.,;:!?()/\\*$^[]{}|+")
    + SPACES
    + list("éüçßøÅİıſKΩж中文ע٣४２０")
    + ["🙂", "é", "min", "Min", "MIN", " min", "time", "Time", "TIME", "15", "-5", "+7", "1_000", "1.5"]
)


def random_texts(seed: int, n: int = 400) -> list[str]:
    rng = random.Random(seed)
    texts = ["", " ", "time", "Time-time_time", " 15 min", "٣ min", "x\x1cmin"]
    for _ in range(n):
        texts.append("".join(rng.choice(PIECES) for _ in range(rng.randint(1, 25))))
    return texts


def python_words(text: str) -> list[str]:
    return re.sub(r"[^a-zA-Z0-9\s]", "", text).lower().split()


def python_lenient(text: str | None) -> float:
    found = re.search(r"\d+", text or "")
    return float(found.group(0)) if found else 0.0


def _frame(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")


def test_feedback_words_follow_python_split(spark):
    texts = random_texts(1)
    rows = _frame(spark, texts).select("i", feedback_words(F.col("t")).alias("w")).collect()
    for r in rows:
        assert r["w"] == python_words(texts[r["i"]]), repr(texts[r["i"]])


def test_any_minutes_follow_python(spark):
    texts = random_texts(2) + [None]
    for r in _frame(spark, texts).select("i", minutes_any(F.col("t")).alias("a")).collect():
        assert r["a"] == python_lenient(texts[r["i"]]), repr(texts[r["i"]])


STATED = {
    "15 min": 15, "  20 MINUTES saved": 20, "-5 min": -5, "+7 min": 7, "0 min": 0,
    "20min": None, "1.5 min": None, "about 10 min": None, "15": None, "1 hour": None, "min": None, "": None,
}


def test_stated_minutes(spark):
    texts = [*STATED, None]
    for r in _frame(spark, texts).select("i", minutes_stated(F.col("t")).alias("s")).collect():
        assert r["s"] == STATED.get(texts[r["i"]]), repr(texts[r["i"]])


@pytest.mark.parametrize("word", ["time", "min", "x", "15"])
def test_whole_word_match_and_highlight_follow_python(spark, word):
    texts = random_texts(3)
    pattern = re.compile(rf"\b{re.escape(word)}\b", re.IGNORECASE)
    df = _frame(spark, texts).withColumn("p", whole_word_pattern(F.lit(word)))
    rows = df.select(
        "i", F.expr("regexp_like(t, p)").alias("hit"), F.regexp_replace("t", F.col("p"), F.lit("**$1**")).alias("x")
    ).collect()
    for r in rows:
        text = texts[r["i"]]
        assert r["hit"] == bool(pattern.search(text)), repr(text)
        if r["hit"]:
            assert r["x"] == pattern.sub(lambda m: f"**{m.group(0)}**", text), repr(text)


def python_rating(text: str | None):
    if text is None:
        return None
    found = re.fullmatch(r"[ \t\n\r\x0b\x0c]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t\n\r\x0b\x0c]*", text)
    if not found:
        return None
    value = float(found.group(1))
    return value if value not in (float("inf"), float("-inf")) else None


def test_rating_reader_follows_python(spark):
    from classlens.functions.numbers import rating_value

    rng = random.Random(5)
    pieces = list("0123456789") + ["+", "-", ".", "e", "E", " ", "\t", "\n", "\xa0", "x", "NaN", "inf", "９", "1e999", "/"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 7))) for _ in range(600)] + [None]
    rows = _frame(spark, texts).select("i", rating_value(F.col("t")).alias("v")).collect()
    for r in rows:
        assert r["v"] == python_rating(texts[r["i"]]), repr(texts[r["i"]])
