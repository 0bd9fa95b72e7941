"""Connected groups of linked items, rows grouped by key within a task, and models fitted in one."""

from __future__ import annotations

import ctypes
import pickle
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classlens.session import work_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back: its lineage ends there and its size is known."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def connected_groups(links: DataFrame) -> DataFrame:
    """``item`` and ``group``, the smallest item that it is linked with directly or through others.

    ``links`` has the columns a and b. In turn, every item passes the smallest
    neighbour on to its larger neighbours, then to itself and its smaller
    ones; links thereby turn into stars. Each turn at least halves long
    chains, and no item ever gathers its neighbours in memory.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = stored(edges, "links")
    known = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        edges = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        edges = edges.join(least, "a")
        edges = edges.select("a", F.col("least").alias("b")).unionByName(edges.select(F.col("b").alias("a"), F.col("least").alias("b")))
        edges = stored(edges.where("a <> b").distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if state == known:
            return edges.select(F.col("a").alias("item"), F.col("b").alias("group"))
        known = state


def key_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each key, from batches that are sorted by ``keys``; only one key's rows are held over from batch to batch."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        cuts = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], 0)) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            key = tuple(c[start] for c in columns)
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = key
    if held:
        yield pa.Table.from_batches(held)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The same rows in larger or smaller pieces, such that the rows of each key lie in one; batches are sorted by ``keys``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        if held and any(held[-1].column(k)[-1] != batch.column(k)[0] for k in keys):
            yield pa.Table.from_batches(held)
            held = []
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        cuts = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], 0))
        if len(cuts):
            yield pa.Table.from_batches([*held, batch.slice(0, cuts[-1] + 1)])
            held, batch = [], batch.slice(cuts[-1] + 1)
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def joined_evenly(rows: DataFrame, labels: DataFrame, key: str) -> DataFrame:
    """``rows`` with the columns that ``labels`` has for their ``key``, also if many rows share one.

    ``labels`` has one row for each key, and in ``copies`` the number of rows
    with it. Keys with more than a thousandth of all rows, which are fewer than
    a thousand, are broadcast; their rows are then dealt evenly in the shuffle
    for the others.
    """
    total = labels.agg(F.sum("copies")).first()[0] or 0
    often, values = F.col("copies") * 1000 > total, F.struct(*[c for c in labels.columns if c not in (key, "copies")])
    few = labels.where(often).select(key, values.alias("__few"))
    rest = labels.where(~often).select(F.col(key).alias("__key"), values.alias("__rest"))
    anywhere = F.xxhash64(*rows.columns).cast(rows.schema[key].dataType)
    dealt = rows.join(F.broadcast(few), key, "left").withColumn("__key", F.when(F.col("__few").isNull(), F.col(key)).otherwise(anywhere))
    found = dealt.join(rest, "__key", "left").withColumn("__found", F.coalesce("__few", "__rest"))
    return found.select(*rows.columns, "__found.*")


def tidy(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``run``, which maps a task's batches, giving the memory that it has freed back to the system at its end.

    Python workers live on between tasks, and would keep the most that any task took.
    """

    def tidied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        pa.default_memory_pool().release_unused()
        # Only the GNU C library has to be told.
        if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
            trim(0)

    return tidied


def fitted_in_task(examples: DataFrame, fit: Callable[[pa.Table], Any]) -> Any:
    """What ``fit`` makes of all rows of ``examples``, worked out in one task; only the result comes to the driver.

    The caller bounds the number of examples.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if rows := [b for b in batches if b.num_rows]:
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(fit(pa.Table.from_batches(rows)))], pa.binary())], names=["model"])

    found = examples.repartition(1).mapInArrow(tidy(run), "model binary").collect()
    return pickle.loads(found[0]["model"]) if found else None
