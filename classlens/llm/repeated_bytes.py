"""Long byte strings that occur more than once in a corpus, found with Burrows-Wheeler transforms.

Every string of the wanted length belongs to the window hash that is smallest
in it. Strings that start next to each other mostly share that place, so a
text falls into segments of strings with one key, and equal strings always
have equal keys. Only keys with differing segments need their bytes compared:
each shard of strings gets its Burrows-Wheeler transform, and the transforms
are merged by refining how they interleave, which also tells which strings
have a common prefix as long as themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classlens.llm.groups import key_groups, stored, tidy
from classlens.llm.text_arrays import byte_hash, text_slices

LENGTH = 400
#: Bytes of the windows whose hashes place the segments.
GRAM = 32
#: A string is compared as this many symbols of equal length.
SYMBOLS = 2
#: Strings whose transforms are merged at a time, and shards among them.
STRINGS, SHARDS = 400_000, 4


def sliding_least(values: np.ndarray, window: int) -> np.ndarray:
    """The least of every ``window`` neighbours, from running minima to both ends of fixed blocks."""
    n = len(values) - window + 1
    blocks = np.full(-(-len(values) // window) * window, np.iinfo(values.dtype).max, values.dtype)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, window)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[window - 1 : window - 1 + n])


def segments(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Runs of string starts with one key: text number, first start in the text, number of starts, key, hash of the run's bytes."""
    if len(data) < length:
        return tuple(np.empty(0, kind) for kind in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    spans = byte_hash(data)
    at = np.arange(len(data) - GRAM + 1)
    grams = spans.of(at, at + GRAM)
    least = sliding_least((grams & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64), length - GRAM + 1) & np.uint64(0xFFFFFFFF)
    room = np.maximum(np.diff(offsets) - length + 1, 0)
    texts = np.repeat(np.arange(len(room)), room)
    starts = np.arange(room.sum()) - np.repeat(np.cumsum(room) - room, room) + offsets[texts]
    place = least[starts].astype(np.int64)
    first = np.flatnonzero((np.diff(place, prepend=-1) != 0) | (np.diff(texts, prepend=-1) != 0))
    counts = np.diff(np.append(first, len(starts)))
    begin = starts[first]
    whole = spans.of(begin, begin + counts + length - 1)
    return texts[first], begin - offsets[texts[first]], counts, grams[place[first]], whole


def stable_order(symbols: np.ndarray) -> np.ndarray:
    """Stable ascending order of 32-bit symbols, by halves."""
    order = np.argsort((symbols & 0xFFFF).astype(np.uint16), kind="stable")
    return order[np.argsort((symbols >> 16).astype(np.uint16)[order], kind="stable")]


def transform(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix order and Burrows-Wheeler transform of strings of equal length, one a row; 0 ends each string."""
    n, size = strings.shape
    symbols = np.concatenate([strings, np.zeros((n, 1), np.uint32)], 1).ravel()
    before = np.arange(len(symbols)) - 1
    before[:: size + 1] += size + 1
    order = np.arange(len(symbols))
    for _ in range(size + 1):
        moved = before[order]
        order = moved[stable_order(symbols[moved])]
    return order, symbols[before[order]]


def common_prefixes(transforms: list[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """How the suffixes of several transforms interleave, and numbers that are equal for suffixes with the same first ``depth`` symbols.

    The interleave starts shard after shard. Reading the transforms in its
    order and dealing the symbols out stably gives the interleave for prefixes
    longer by one symbol; the suffixes are not sorted again.
    """
    shards = np.repeat(np.arange(len(transforms), dtype=np.uint16), [len(t) for t in transforms])
    symbols, block = np.concatenate(transforms), np.zeros(len(shards), np.int64)
    for _ in range(depth):
        read = np.empty(len(shards), np.uint32)
        read[np.argsort(shards, kind="stable")] = symbols
        order = stable_order(read)
        read, block, shards = read[order], block[order], shards[order]
        block = np.cumsum((np.diff(read, prepend=read[:1]) != 0) | (np.diff(block, prepend=block[:1]) != 0))
    return shards, block


def repeated(strings: np.ndarray) -> np.ndarray:
    """Which rows of ``strings`` occur more than once."""
    n, size = strings.shape
    parts = np.array_split(np.arange(n), min(SHARDS, max(n, 1)))
    shards = [transform(strings[p]) for p in parts]
    interleave, block = common_prefixes([t for _, t in shards], size)
    suffixes = np.empty(len(interleave), np.int64)
    suffixes[np.argsort(interleave, kind="stable")] = np.concatenate([order + p[0] * (size + 1) if len(p) else order for (order, _), p in zip(shards, parts)])
    whole = suffixes % (size + 1) == 0
    many = np.bincount(block)[block] > 1
    out = np.zeros(n, bool)
    out[suffixes[whole & many] // (size + 1)] = True
    return out


def anchor_places(contents: list[bytes], starts: np.ndarray, length: int) -> np.ndarray:
    """Where each segment has the window that gave its key: the least hash among the windows that all its strings hold."""
    out = []
    for content, n in zip(contents, starts):
        spans = byte_hash(np.frombuffer(content, np.uint8))
        at = np.arange(n - 1, length - GRAM + 1)
        out.append(n - 1 + int(np.argmin(spans.of(at, at + GRAM) >> np.uint64(32))))
    return np.array(out)


def runs(flags: np.ndarray) -> np.ndarray:
    """First and last place of each run of true flags, one run a row."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return edges.reshape(-1, 2) - [0, 1]


def repeated_starts(contents: list[bytes], counts: np.ndarray, anchors: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """For segments of one key or several: the runs of starts whose string another segment has too.

    Equal strings lie equally far from their key's place, so the starts are
    taken up distance by distance, as many at a time as memory allows.
    """
    sizes = np.array([len(c) for c in contents])
    base = np.cumsum(sizes) - sizes
    spans = byte_hash(np.frombuffer(b"".join(contents), np.uint8))
    cut = np.linspace(0, length, SYMBOLS + 1).astype(np.int64)
    flags = [np.zeros(c, bool) for c in counts]
    step = max(1, STRINGS // len(contents))
    for distance in range(0, length, step):
        low, high = np.maximum(anchors - distance - step + 1, 0), np.minimum(anchors - distance + 1, counts)
        room = np.maximum(high - low, 0)
        if not room.any():
            continue
        owner = np.repeat(np.arange(len(contents)), room)
        start = np.arange(room.sum()) - np.repeat(np.cumsum(room) - room, room) + low[owner]
        at = base[owner] + start
        strings = np.stack([(spans.of(at + a, at + b) >> np.uint64(32)).astype(np.uint32) | np.uint32(1) for a, b in zip(cut, cut[1:])], 1)
        found = repeated(strings)
        for o, s in zip(owner[found], start[found]):
            flags[o][s] = True
    for i, f in enumerate(flags):
        if f.any():
            yield i, runs(f)


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """The ids of ``docs`` with what remains of each text, taken as UTF-8, once repeated bytes are removed.

    A byte goes if a string of ``length`` bytes that covers it also starts
    anywhere else, in the same text or another. ``kept`` holds the remaining
    bytes, ``n_bytes`` the text's length and ``removed`` the removed runs
    (start and end, exclusive). Null and empty texts have no bytes. Each row
    gives one row, and repeated rows count as copies of each other.

    Texts that occur again whole are settled by their hashes; only segments
    that differ though they have the same key are compared.
    """
    texts = docs.select(F.xxhash64(id_column, text).alias("row"), F.col(id_column).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_slices(batch, "text"):
                numbers, first, counts, keys, whole = segments(data, offsets, length)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(numbers)), pa.array(first), pa.array(counts), pa.array(keys.view(np.int64)), pa.array(whole.view(np.int64))],
                    names=["row", "first", "starts", "key", "whole"],
                )

    found = texts.where(F.octet_length("text") >= length).select("row", "text").mapInArrow(tidy(cut), "row bigint, first bigint, starts bigint, key bigint, whole bigint")
    found = stored(found, "segments")
    distinct = found.groupBy("key", "whole").agg(F.count("*").alias("copies"), F.min(F.struct("row", "first", "starts")).alias("at"))
    distinct = stored(distinct, "distinct-segments")
    mixed_keys = distinct.groupBy("key").agg(F.min("whole").alias("a"), F.max("whole").alias("b")).where("a < b").select("key")
    unsure = distinct.join(mixed_keys, "key").select("at.row", F.struct("key", "whole", "at.first", "at.starts").alias("segment"))
    wanted = unsure.groupBy("row").agg(F.collect_list("segment").alias("segments"))

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                data, rows = batch.column(0)[i].as_py().encode(), batch.column(1)[i].as_py()
                pieces = [data[s["first"] : s["first"] + s["starts"] + length - 1] for s in rows]
                columns = [pa.array([s[c] for s in rows], pa.int64()) for c in ("key", "whole", "starts")]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(pieces, pa.binary())], names=["key", "whole", "starts", "bytes"])

    pieces = texts.join(wanted, "row").select("text", "segments").mapInArrow(tidy(contents), "key bigint, whole bigint, starts bigint, bytes binary")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []

        def compared() -> pa.RecordBatch:
            rows = pa.concat_tables(held)
            contents, keys = rows["bytes"].to_pylist(), rows["key"].to_numpy()
            out = [(keys[i], rows["whole"][i].as_py(), r.tolist()) for i, r in repeated_starts(contents, rows["starts"].to_numpy(), anchor_places(contents, rows["starts"].to_numpy(), length), length)]
            columns = list(zip(*out)) or [[], [], []]
            return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.list_(pa.list_(pa.int64())))], names=["key", "whole", "runs"])

        for group in key_groups(batches, ["key"]):
            held.append(group)
            if sum(g.num_rows for g in held) >= 2000:
                yield compared()
                held = []
        if held:
            yield compared()

    dealt = pieces.repartition("key").sortWithinPartitions("key", "whole")
    partly = dealt.mapInArrow(tidy(compare), "key bigint, whole bigint, runs array<array<bigint>>")
    fully = distinct.where("copies > 1").select("key", "whole", F.array(F.array(F.lit(0).cast("long"), F.col("at.starts") - 1)).alias("runs"))
    hits = stored(partly.join(fully, ["key", "whole"], "left_anti").unionByName(fully), "repeated-segments")

    spans = found.join(hits, ["key", "whole"]).select("row", F.explode("runs").alias("run"), "first")
    spans = spans.select("row", F.struct((F.col("first") + F.col("run")[0]).alias("start"), (F.col("first") + F.col("run")[1] + length).alias("end")).alias("span"))
    covered = spans.groupBy("row").agg(F.sort_array(F.collect_set("span")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                kept, sizes, removed = [], [], []
                for value, spans in zip(part.column(1), part.column(2).to_pylist()):
                    data, pieces, gone, end = value.as_py().encode(), [], [], 0
                    for span in spans or []:
                        if gone and span["start"] <= gone[-1]["end"]:
                            gone[-1]["end"] = max(gone[-1]["end"], span["end"])
                        else:
                            gone.append(dict(span))
                    for span in gone:
                        pieces.append(data[end : span["start"]])
                        end = span["end"]
                    kept.append(b"".join([*pieces, data[end:]]))
                    sizes.append(len(data))
                    removed.append(gone)
                kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(kept, pa.binary()), pa.array(sizes, pa.int64()), pa.array(removed, kind)], names=[id_column, "kept", "n_bytes", "removed"])

    schema = f"`{id_column}` {docs.schema[id_column].dataType.simpleString()}, kept binary, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>"
    return texts.join(covered, "row", "left").select("id", "text", "spans").mapInArrow(tidy(remove), schema)
