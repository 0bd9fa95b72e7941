"""Literal lookup maps as Spark expressions."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F


def lookup(key: Column, mapping: dict[str, str]) -> Column:
    """Value of ``key`` in ``mapping`` by exact match; null for a null or unknown key."""
    table = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in mapping.items()))
    return F.when(key.isNotNull(), F.try_element_at(table, key))
