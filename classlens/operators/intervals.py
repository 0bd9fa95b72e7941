"""How far a school's survey means can be trusted: 95% ranges by drawing its forms again."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classlens.functions.lookups import CONFIDENCE_QUESTION, TIME_SAVED_QUESTION
from classlens.functions.numbers import minutes_any, rating_value

DRAWS = 10_000
#: Numbers that one step of the drawing holds in memory.
STEP_CELLS = 1 << 22


def drawn_range(sums: np.ndarray, values: np.ndarray, forms: np.ndarray, seed: int, draws: int = DRAWS) -> tuple[float, float]:
    """The middle 95% of the means of as many forms as there are, drawn with replacement.

    Forms alike come as one entry: the sum and number of a form's values, and how many such forms there are.
    """
    rng, n, means = np.random.default_rng(seed), int(forms.sum()), []
    step = max(1, STEP_CELLS // len(forms))
    for start in range(0, draws, step):
        drawn = rng.multinomial(n, forms / n, min(step, draws - start))
        means.append(drawn @ sums / (drawn @ values))
    low, high = np.quantile(np.concatenate(means), [0.025, 0.975], method="inverted_cdf")
    return float(low), float(high)


def survey_mean_intervals(answers: DataFrame, schools: DataFrame) -> DataFrame:
    """Per school and measure (confidence, minutes_saved): forms, mean, and the range that drawing the forms again gives.

    Forms whose values are alike are counted before a school's rows meet, so a
    school with very many forms is no more work than one with few. The draws
    depend on the school and its values only, so reruns agree.
    """
    confidence, saved = F.col("question_id") == CONFIDENCE_QUESTION, F.col("question_id") == TIME_SAVED_QUESTION
    measured = answers.select(
        "school_code",
        "response_id",
        F.when(confidence, "confidence").when(saved, "minutes_saved").alias("measure"),
        F.when(confidence, rating_value(F.col("answer"))).when(saved, minutes_any(F.col("answer"))).alias("value"),
    )
    known = measured.where(F.col("value").isNotNull()).join(schools.select("school_code"), "school_code")
    by_form = known.groupBy("school_code", "measure", "response_id").agg(F.sum("value").alias("total"), F.count(F.lit(1)).alias("n"))
    alike = by_form.groupBy("school_code", "measure", "total", "n").agg(F.count(F.lit(1)).alias("forms"))

    def ranged(key: tuple[str, str], rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["total", "n"])
        total, n, forms = (rows[c].to_numpy() for c in ("total", "n", "forms"))
        mean = float(total @ forms / (n @ forms))
        low, high = drawn_range(total, n, forms, zlib.crc32("\t".join(key).encode())) if forms.sum() > 1 else (mean, mean)
        return pd.DataFrame({"school_code": [key[0]], "measure": [key[1]], "forms": [forms.sum()], "mean": [mean], "low": [low], "high": [high]})

    schema = "school_code string, measure string, forms bigint, mean double, low double, high double"
    return alike.groupBy("school_code", "measure").applyInPandas(ranged, schema)
