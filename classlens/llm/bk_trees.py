"""Near-duplicate texts by their fingerprints, searched in BK-trees.

A fingerprint has 64 bits, each decided by a majority of the hashes of the
text's shingles. Fingerprints that differ in few bits are linked. They are
dealt to shards so that two within the radius share at least one shard. Each
shard becomes a BK-tree: the children of a node are keyed by their distance to
it, and a search follows only the edges whose distance lies within the radius
of the searched one's.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from classlens.llm.groups import connected_groups, joined_evenly, stored, tidy, whole_groups

SHINGLE_WORDS = 4
HASH_SEED = 42
RADIUS = 4
#: Fingerprints of one tree. Larger shards become several trees, and each of them is sent to the tasks of the others.
TREE_NODES = 8192
#: Pairs of a searched fingerprint and a node that are looked at in one go.
STEP_PAIRS = 1 << 22
#: Distances of 64-bit numbers: 0 to 64.
_DISTANCES = 65


def fingerprint(text: bytes) -> int:
    """The fingerprint of a text in UTF-8: each bit that is set in over half of its shingles' hashes.

    Words are what ASCII white space separates; A-Z count as a-z. A text of
    fewer words than a shingle is one shingle, one without words has no bits.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[min(SHINGLE_WORDS, len(words)) - 1 :].tolist()
    votes = np.zeros(64, np.int64)
    for i in range(0, len(ends), 1 << 16):
        hashes = [xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(starts[i : i + (1 << 16)], ends[i : i + (1 << 16)])]
        votes += np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(ends), bitorder="little").view("<u8")[0])


class Forest:
    """A BK-tree for each group of distinct values, all grown at once, one level after another."""

    def __init__(self, values: np.ndarray, roots: np.ndarray):
        """``roots`` gives for each value the index of its group's first value, which becomes the root."""
        self.values = values
        left = np.flatnonzero(roots != np.arange(len(values)))
        above, keys, children = roots[left], [], []
        while len(left):
            places = above * _DISTANCES + np.bitwise_count(values[left] ^ values[above])
            key, first, place = np.unique(places, return_index=True, return_inverse=True)
            keys.append(key)
            children.append(left[first])
            above = left[first][place]
            below = above != left
            left, above = left[below], above[below]
        keys, children = np.concatenate([[], *keys]).astype(np.int64), np.concatenate([[], *children]).astype(np.int64)
        order = np.argsort(keys)
        self.keys, self.children = keys[order], children[order]

    def within(self, wanted: np.ndarray, roots: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Indexes into ``wanted`` and into the values, for each pair within ``radius``; ``roots`` names the tree to search for each."""
        asking, nodes, found = np.arange(len(wanted)), roots, []
        while len(asking):
            apart = np.bitwise_count(wanted[asking] ^ self.values[nodes]).astype(np.int64)
            near = apart <= radius
            found.append((asking[near], nodes[near]))
            edge = nodes * _DISTANCES
            first = np.searchsorted(self.keys, edge + np.maximum(apart - radius, 0))
            counts = np.searchsorted(self.keys, edge + np.minimum(apart + radius, _DISTANCES - 1), "right") - first
            at = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            asking, nodes = np.repeat(asking, counts), self.children[at]
        return tuple(np.concatenate(side) for side in zip(*found)) if found else (np.empty(0, np.int64),) * 2


def smallest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` items the smallest one it is connected with by the links between ``a`` and ``b``."""
    labels = np.arange(n)
    while True:
        lower = labels.copy()
        np.minimum.at(lower, a, labels[b])
        np.minimum.at(lower, b, labels[a])
        lower = lower[lower]
        if (lower == labels).all():
            return labels
        labels = lower


def shard_links(shards: pa.Table, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints within ``radius`` of each other in whole shards, at most one for each row.

    The rows of a shard, given by its key columns, follow on each other. Those
    of the part ``low`` form the tree; those of the part ``high`` are searched in it.
    """
    keys = [shards[c].to_numpy() for c in ("table", "key", "low", "high")]
    values, part = shards["fingerprint"].to_numpy().view(np.uint64), shards["part"].to_numpy()
    new = np.append(True, np.any([k[1:] != k[:-1] for k in keys], 0))
    shard = np.cumsum(new) - 1
    many = np.bincount(shard)[shard] > 1
    values, part, shard, low, high = values[many], part[many], shard[many], keys[2][many], keys[3][many]

    nodes, asking = np.flatnonzero(part == low), np.flatnonzero(part == high)
    if not len(nodes):
        return values[:0], values[:0]
    trees, roots, sizes = np.unique(shard[nodes], return_index=True, return_counts=True)
    forest = Forest(values[nodes], np.repeat(roots, sizes))
    asking = asking[np.isin(shard[asking], trees)]
    tree = np.searchsorted(trees, shard[asking])
    labels = np.arange(len(values))
    steps = np.cumsum(sizes[tree]) // STEP_PAIRS
    for step in range(int(steps[-1]) + 1 if len(steps) else 0):
        here = slice(*np.searchsorted(steps, [step, step + 1]))
        a, b = forest.within(values[asking[here]], roots[tree[here]], radius)
        a, b = np.append(asking[here][a], np.arange(len(values))), np.append(nodes[b], labels)
        labels = smallest_linked(len(values), a, b)
    linked = labels != np.arange(len(values))
    return values[linked], values[labels[linked]]


def shard_keys(radius: int) -> list[int]:
    """Bit masks, one for each way to choose two of ``radius + 2`` blocks of bits.

    Two numbers that differ in ``radius`` bits or fewer differ in at most as
    many blocks, so they are equal under at least one of the masks.
    """
    cuts = [round(i * 64 / (radius + 2)) for i in range(radius + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [(a | b) - (1 << 64 if (a | b) >> 63 else 0) for a, b in combinations(blocks, 2)]


def linked_fingerprints(distinct: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``item`` and ``group`` for each distinct ``fingerprint`` (a long) that has another within ``radius`` bits.

    A shard holds a few fingerprints of those at random and many where texts
    are much alike. Crowded ones are cut into parts, and each pair of parts is
    a task's work of its own, so a shard of any size spreads over many tasks.
    """
    masks = F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in shard_keys(radius)])
    dealt = distinct.select("fingerprint", F.posexplode(masks).alias("table", "key"))
    crowded = dealt.groupBy("table", "key").agg(F.ceil(F.count("*") / TREE_NODES).cast("int").alias("parts")).where("parts > 1")
    parts = dealt.join(stored(crowded, "crowded-shards"), ["table", "key"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    pairs = (
        parts.withColumn("part", F.pmod(F.xxhash64("fingerprint"), "parts").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("table", "key", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "fingerprint")
    )
    keys = ["table", "key", "low", "high"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shards in whole_groups(batches, keys):
            a, b = shard_links(shards, radius)
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    found = pairs.repartition(*keys).sortWithinPartitions(*keys, "fingerprint").mapInArrow(tidy(search), "a bigint, b bigint")
    return connected_groups(found)


def near_duplicate_components(docs: DataFrame, id_column: str = "doc_id", text: str = "text", radius: int = RADIUS) -> DataFrame:
    """One row for each row of ``docs``: its id, ``fingerprint`` (16 hexadecimal digits) and ``component_id``.

    Texts are linked if their fingerprints differ in at most ``radius`` bits.
    ``component_id`` is the smallest id that a text is connected with through
    links, its own included. Null and empty texts, and those of white space
    only, have the fingerprint zero and are linked like any other. Repeated
    rows and ids stay; a component of null ids only has a null id.

    Equal fingerprints are searched for once, whatever their number.
    """

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.array([fingerprint(t.as_py() or b"") for t in batch.column(1).cast(pa.large_binary())], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks.view(np.int64))], names=["id", "fingerprint"])

    kind = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    signed = stored(texts.mapInArrow(tidy(described), f"id {kind}, fingerprint bigint"), "fingerprints")
    distinct = stored(signed.groupBy("fingerprint").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "distinct-fingerprints")
    groups = linked_fingerprints(distinct, radius).withColumnRenamed("item", "fingerprint")
    grouped = distinct.join(groups, "fingerprint", "left").withColumn("group", F.coalesce("group", "fingerprint"))
    smallest = grouped.groupBy("group").agg(F.min("id").alias("component_id"))
    labels = stored(grouped.join(smallest, "group").select("fingerprint", "copies", "component_id"), "components")
    return joined_evenly(signed, labels, "fingerprint").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
