"""Near-duplicate texts: a Jaccard join of word shingles through a forest of MinHash tries.

Each text's signature is cut into the labels of several tries. Two texts meet
where their labels begin alike; the length of the beginning that must match is
shortened from the full label until texts at the threshold meet in some trie
with the wanted probability. Texts that meet are then compared exactly, each
pair in the first trie where it does.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classlens.llm.groups import connected_groups, key_groups, stored, tidy
from classlens.llm.text_arrays import mixed, text_slices, words_of

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TRIES = 40
LABEL_HASHES = 8
TARGET_RECALL = 0.9999
#: Texts that one task compares with as many others at a time.
BLOCK = 1024


def prefix_length(threshold: float, tries: int = TRIES, longest: int = LABEL_HASHES, recall: float = TARGET_RECALL) -> int:
    """Hashes of a label that must match, shortened until texts of similarity ``threshold`` meet with probability ``recall``."""
    length = longest
    while length > 1 and 1 - (1 - threshold**length) ** tries < recall:
        length -= 1
    return length


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Distinct 32-bit shingle hashes of each text, sorted; a text of fewer words is one shingle, a text without words has none."""
    words = words_of(data, offsets)
    first, hashes = words.shingles(SHINGLE_WORDS)
    texts, n = words.text[first], len(offsets) - 1
    counts = np.bincount(words.text, minlength=n)
    for size in range(1, SHINGLE_WORDS):
        if (counts == size).any():
            first, whole = words.shingles(size)
            short = counts[words.text[first]] == size
            texts, hashes = np.append(texts, words.text[first[short]]), np.append(hashes, whole[short])
    pairs = np.sort(texts.astype(np.uint64) << np.uint64(32) | hashes >> np.uint64(32))
    pairs = pairs[np.concatenate([[True], pairs[1:] != pairs[:-1]])] if len(pairs) else pairs
    return np.split((pairs & np.uint64(0xFFFFFFFF)).astype(np.uint32), np.searchsorted(pairs >> np.uint64(32), np.arange(1, n)))


def trie_keys(sets: list[np.ndarray], length: int) -> np.ndarray:
    """For each shingle set, the hash of the first ``length`` minima of every trie's label."""
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    shingles = np.concatenate(sets)
    factors = np.random.default_rng(11).integers(0, 2**32, (TRIES, LABEL_HASHES, 2), dtype=np.uint32) | np.uint32(1)
    keys = np.empty((len(sets), TRIES), np.uint64)
    for trie in range(TRIES):
        total = np.full(len(sets), trie, np.uint64)
        for factor, shift in factors[trie, :length]:
            lowest = np.minimum.reduceat((shingles ^ shift) * factor, starts)
            total = mixed(total * np.uint64(0x9E3779B97F4A7C15) + lowest)
        keys[:, trie] = total
    return keys.view(np.int64)


def similar(a: list[np.ndarray], b: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which sets of ``a`` and ``b`` have a Jaccard similarity of ``threshold`` or more, as a matrix."""
    sizes_a, sizes_b = np.array([len(s) for s in a]), np.array([len(s) for s in b])
    rows = np.concatenate([np.repeat(np.arange(len(a)), sizes_a), np.repeat(np.arange(len(a), len(a) + len(b)), sizes_b)])
    shingles, columns = np.unique(np.concatenate([*a, *b]), return_inverse=True)
    shared = (np.bincount(columns[rows < len(a)], minlength=len(shingles)) > 0) & (np.bincount(columns[rows >= len(a)], minlength=len(shingles)) > 0)
    order = np.flatnonzero(shared[columns])
    order = order[np.argsort(columns[order], kind="stable")]
    rows, columns = rows[order], (np.cumsum(shared) - 1)[columns[order]]
    common = np.zeros((len(a), len(b)), np.float32)
    for start in range(0, int(shared.sum()), 2048):
        here = slice(*np.searchsorted(columns, [start, start + 2048]))
        table = np.zeros((len(a) + len(b), 2048), np.float32)
        table[rows[here], columns[here] - start] = 1
        common += table[: len(a)] @ table[len(a) :].T
    return common >= threshold * (sizes_a[:, None] + sizes_b[None] - common) - 1e-6


def joined_labels(alike: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and column of ``alike``, the smallest item it is connected with; items without a link keep their own."""
    rows, columns, far = rows.copy(), columns.copy(), np.iinfo(np.int64).max
    while True:
        low = np.minimum(rows, np.where(alike, columns[None], far).min(1))
        right = np.minimum(columns, np.where(alike, low[:, None], far).min(0))
        if (low == rows).all() and (right == columns).all():
            return rows, columns
        rows, columns = low, right


def compared(rows: pa.Table, threshold: float) -> Iterator[pd.DataFrame]:
    """Links between the texts of two blocks of a bucket, or within one: a number for each text, and an item that it belongs with.

    Texts that have met in the bucket of an earlier trie were compared there.
    """
    items, copies, blocks = (rows[c].to_numpy() for c in ("item", "copies", "block"))
    trie = rows["trie"][0].as_py()
    keys = np.array(rows["keys"].to_pylist(), np.int64)[:, :trie]
    sets = [np.frombuffer(s, np.uint32) for s in rows["shingles"].to_pylist()]
    sides = [np.flatnonzero(blocks == b) for b in (blocks.min(), blocks.max())]
    step = 512
    for i in range(0, len(sides[0]), step):
        for j in range(i if blocks.min() == blocks.max() else 0, len(sides[1]), step):
            a, b = sides[0][i : i + step], sides[1][j : j + step]
            same = a[0] == b[0]
            new = items[a][:, None] != items[b][None]
            for k in range(trie):
                new &= keys[a, k][:, None] != keys[b, k][None]
            left, right = new.any(1), new.any(0)
            if not left.any():
                continue
            a, b, new = a[left], b[right], new[left][:, right]
            alike = similar([sets[x] for x in a], [sets[x] for x in b], threshold) & new
            if not alike.any():
                continue
            left, right = joined_labels(alike, items[a], items[b])
            yield pd.DataFrame({"item": items[a], "partner": left, "links": alike @ copies[b]})
            if not same:
                yield pd.DataFrame({"item": items[b], "partner": right, "links": copies[a] @ alike})


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """One row for each row of ``docs``: its id, ``class_id`` and ``links``.

    Two texts are linked if the Jaccard similarity of their five-word shingles
    is ``threshold`` or more; case and punctuation don't count. ``links`` is
    the number of other rows that a row is linked with; ``class_id`` is the
    smallest id that it is connected with through links, its own if it has
    none. Texts without words, null and empty ones among them, are linked if
    they are equal. Null ids are allowed; a class of null ids only has a null id.

    Equal shingle sets are compared once, whatever their number. Texts are
    compared in blocks within each bucket of texts that meet in a trie, so that
    a bucket of any size spreads over many tasks, and the links themselves
    never become rows.
    """
    length = prefix_length(threshold)

    def described(with_sets: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part, data, offsets in text_slices(batch, "text"):
                    sets = shingle_sets(data, offsets)
                    contents = [s.tobytes() or b"text" + data[offsets[i] : offsets[i + 1]].tobytes() for i, s in enumerate(sets)]
                    items = np.array([int.from_bytes(hashlib.blake2b(c, digest_size=8).digest(), "little", signed=True) for c in contents])
                    if with_sets:
                        rest = pa.array([s.tobytes() for s in sets], pa.binary())
                    else:
                        full = [i for i, s in enumerate(sets) if len(s)]
                        keys = [None] * len(sets)
                        for i, row in zip(full, trie_keys([sets[i] for i in full], length) if full else []):
                            keys[i] = row
                        rest = pa.array(keys, pa.list_(pa.int64()))
                    yield pa.RecordBatch.from_arrays([part.column(0), pa.array(items, pa.int64()), rest], names=["id", "item", "rest"])

        return run

    kind = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    signed = stored(texts.mapInArrow(tidy(described(False)), f"id {kind}, item bigint, rest array<bigint>"), "signatures")
    numbers = signed.groupBy("item").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("rest").alias("keys"))
    items = stored(numbers, "texts")

    # Buckets with the same texts are one, that of the first trie.
    keys = items.select("item", "id", F.posexplode("keys").alias("trie", "key"))
    buckets = keys.groupBy("key").agg(
        F.min("trie").alias("trie"), F.count("*").alias("size"), F.min("item").alias("least"), F.bit_xor(F.xxhash64("item")).alias("texts")
    )
    buckets = buckets.where("size > 1").groupBy("size", "least", "texts").agg(F.min(F.struct("trie", "key")).alias("first"))
    buckets = stored(buckets.select("first.key", F.ceil(F.col("size") / BLOCK).cast("int").alias("parts")), "buckets")
    members = stored(keys.join(buckets, "key"), "candidates")

    # These ids grow with the corpus, so the join must not depend on their being few.
    chosen = texts.join(members.select("id").distinct().hint("merge"), "id").mapInArrow(tidy(described(True)), f"id {kind}, item bigint, rest binary")
    chosen = chosen.select("item", F.col("rest").alias("shingles")).dropDuplicates(["item"]).join(items.select("item", "copies", "keys"), "item")
    blocks = (
        members.select("key", "trie", "parts", "item")
        .join(chosen, "item")
        .withColumn("block", F.pmod(F.xxhash64("item"), "parts").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "trie", "item", "copies", "keys", "shingles")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in key_groups(batches, ["key", "low", "high"]):
            if rows.num_rows > 1 and (rows["low"][0] == rows["high"][0] or len(rows["block"].unique()) > 1):
                for found in compared(rows, threshold):
                    yield pa.RecordBatch.from_pandas(found.astype("int64"), preserve_index=False)

    dealt = blocks.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high", "item")
    links = stored(dealt.mapInArrow(tidy(compare), "item bigint, partner bigint, links bigint"), "similar-texts")

    classes = connected_groups(links.select(F.col("item").alias("a"), F.col("partner").alias("b")))
    counts = links.groupBy("item").agg(F.sum("links").alias("links"))
    described_items = items.join(classes, "item", "left").join(counts, "item", "left").withColumn("group", F.coalesce("group", "item"))
    smallest = described_items.groupBy("group").agg(F.min("id").alias("class_id"))
    described_items = described_items.join(smallest, "group").select("item", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    return signed.select(F.col("id").alias(id_column), "item").join(described_items, "item").drop("item")
