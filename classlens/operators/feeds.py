"""JSON exports of per-school usage, the data feed of the chat assistant."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from classlens.operators.usage import usage_order

FEED_FIELDS = ["school_name", "school_code", "total_usage", "unique_users"]


def usage_json_records(usage: DataFrame, as_array: bool = False) -> DataFrame:
    """Per-school usage rows as JSON, busiest first; nulls appear as JSON null.

    By default one (rank, record) row per school. With ``as_array`` a single
    row holds one JSON array of all records in rank order; that value grows
    with the number of schools, so use it only on per-school aggregates.
    """
    rank = F.row_number().over(Window.orderBy(*usage_order())).cast("bigint")
    ranked = usage.select(rank.alias("rank"), F.struct(*FEED_FIELDS).alias("_row"))
    options = {"ignoreNullFields": "false"}
    if not as_array:
        return ranked.select("rank", F.to_json("_row", options).alias("record")).orderBy("rank")
    ordered = F.array_sort(F.collect_list(F.struct("rank", "_row")))
    return ranked.agg(F.to_json(F.transform(ordered, lambda r: r["_row"]), options).alias("records"))
