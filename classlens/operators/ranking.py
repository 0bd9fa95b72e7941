"""Rankings of per-school usage rows: leaders, laggards and the analysis leaderboard.

All functions take per-school aggregates (one row per school name and code),
whose size is bounded by the school dimension and does not grow with the
session log. Full rankings and bottom-k lists use one unpartitioned window
over those rows, which also yields the row count, so the log behind them is
aggregated once. Top-k lists plan as a distributed top-k
(``TakeOrderedAndProject``). Never pass raw sessions here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _school_ties() -> list[Column]:
    return [F.col("school_name").asc_nulls_last(), F.col("school_code").asc_nulls_last()]


def _order(measure: str) -> list[Column]:
    return [F.col(measure).desc(), *_school_ties()]


def rank_by(usage: DataFrame, measure: str, name: str = "rank") -> DataFrame:
    """Adds the 1-based position by ``measure`` descending; ties by name then code, nulls last.

    Positions run 1 to N without gaps or repeats.
    """
    window = Window.orderBy(*_order(measure))
    return usage.withColumn(name, F.row_number().over(window).cast("bigint")).orderBy(name)


def top_by(usage: DataFrame, measure: str, k: int = 3) -> DataFrame:
    """The first k rows of ``rank_by(usage, measure)``, in rank order."""
    top = usage.orderBy(*_order(measure)).limit(k)
    return rank_by(top, measure)


def bottom_by(usage: DataFrame, measure: str, k: int = 3) -> DataFrame:
    """The last k rows of ``rank_by(usage, measure)`` with their overall ranks, in rank order."""
    ranked = usage.select(
        "*",
        F.row_number().over(Window.orderBy(*_order(measure))).cast("bigint").alias("rank"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("_n"),
    )
    return ranked.where(F.col("rank") > F.col("_n") - k).drop("_n").orderBy("rank")


def usage_ranking(usage: DataFrame) -> DataFrame:
    """Every school ranked by total_usage."""
    return rank_by(usage, "total_usage")


def top_usage(usage: DataFrame, k: int = 3) -> DataFrame:
    """The k schools with the highest usage."""
    return top_by(usage, "total_usage", k)


def bottom_usage(usage: DataFrame, k: int = 3) -> DataFrame:
    """The k schools with the lowest usage, still in descending usage and with overall ranks."""
    return bottom_by(usage, "total_usage", k)


def adoption_ranking(usage: DataFrame) -> DataFrame:
    """Every school ranked by unique_users."""
    return rank_by(usage, "unique_users")


def top_adoption(usage: DataFrame, k: int = 3) -> DataFrame:
    """The k schools with the most distinct teachers."""
    return top_by(usage, "unique_users", k)


def bottom_adoption(usage: DataFrame, k: int = 3) -> DataFrame:
    """The k schools with the fewest distinct teachers, with overall ranks."""
    return bottom_by(usage, "unique_users", k)


def _band(rank: Column, n: Column, k: int) -> Column:
    top, bottom = rank <= k, rank > n - k
    return F.when(top & bottom, "both").when(top, "top").when(bottom, "bottom")


def leaderboard(usage: DataFrame, k: int = 3) -> DataFrame:
    """Usage and adoption ranks of every school, with its top/bottom-k band for each.

    A band is 'top' within the first k, 'bottom' within the last k, 'both' when
    both hold (fewer than 2k schools) and null otherwise.
    """
    n = F.count(F.lit(1)).over(Window.partitionBy())
    ranked = (
        usage.withColumn("usage_rank", F.row_number().over(Window.orderBy(*_order("total_usage"))).cast("bigint"))
        .withColumn("adoption_rank", F.row_number().over(Window.orderBy(*_order("unique_users"))).cast("bigint"))
        .withColumn("_n", n)
    )
    return ranked.select(
        "school_name",
        "school_code",
        "total_usage",
        "unique_users",
        "usage_rank",
        "adoption_rank",
        _band(F.col("usage_rank"), F.col("_n"), k).alias("usage_band"),
        _band(F.col("adoption_rank"), F.col("_n"), k).alias("adoption_band"),
    ).orderBy("usage_rank")
