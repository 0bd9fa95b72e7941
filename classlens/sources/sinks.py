"""Output writers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from classlens.sources import table_store


def write_json_lines(records: DataFrame, path: str, order_by: str = "rank", column: str = "record") -> str:
    """Write one JSON document per line, in ``order_by`` order, as a new committed version.

    ``records`` holds one JSON string per row in ``column``. The sort is a
    range-partitioned global sort, so part files follow one another in order.
    """
    ordered = records.orderBy(order_by).select(column)
    return table_store.write_table(ordered, path, fmt="text")
