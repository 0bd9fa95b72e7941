"""Pack tokenized documents into training sequences by the binary digits of their lengths.

A document of n tokens is cut into pieces whose lengths are powers of two:
full sequences first, then one piece for each set bit of the rest. Every piece
is a sequence of its own, so no sequence crosses documents and none is padded;
training takes its batches from one bucket of equal lengths at a time.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classlens.llm.groups import tidy

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Letters, digits and spaces up to here are classed alike by every Unicode version.
PLAIN = re.compile(r"[^\x00-ɏ‐-‧]")


@lru_cache(2)
def _encoder(tokenizer: str, ranks: str | None):
    """A function from text to token ids as an array of 32-bit integers.

    The tokenizer file defines the ids. A rank file of the same vocabulary, if
    given, serves plain texts about four times faster; texts with special
    tokens or with rarer scripts always take the tokenizer file.
    """
    from tokenizers import Tokenizer

    slow = Tokenizer.from_file(tokenizer)
    special = [t.content for t in slow.get_added_tokens_decoder().values()]

    def exact(text: str) -> np.ndarray:
        return np.array(slow.encode(text, add_special_tokens=False).ids, dtype="<u4")

    if not ranks or not os.path.exists(ranks):
        return exact
    import tiktoken

    with open(ranks, "rb") as lines:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})._core_bpe

    def encode(text: str) -> np.ndarray:
        if PLAIN.search(text) or any(token in text for token in special):
            return exact(text)
        return np.array(fast.encode_ordinary(text), dtype="<u4")

    return encode


def piece_lengths(n: int, longest: int) -> list[int]:
    """Lengths of the pieces of ``n`` tokens: full sequences, then the binary digits of the rest, largest first."""
    full, rest = divmod(n, longest)
    return [longest] * full + [1 << i for i in reversed(range(rest.bit_length())) if rest >> i & 1]


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    ranks: str | None = None,
    max_tokens: int = 2048,
    end_id: int = 1,
    keep: tuple[str, ...] = ("doc_id",),
    text: str = "text",
) -> DataFrame:
    """One row for each piece: the ``keep`` columns of its document and the piece.

    ``max_tokens`` is a power of two. ``start`` is the number of the document's
    tokens before the piece, ``ids`` holds the piece's ``length`` token ids as
    little-endian unsigned 32-bit integers, ``doc_tokens`` counts the document's tokens with the closing ``end_id``,
    ``sequence_id`` numbers the sequences (any order, with gaps) and
    ``offset`` is the place in the sequence, always 0. Null and empty texts
    give one piece with ``end_id`` alone. Repeated rows are packed each.

    There is no shuffle: every row is cut where it is read.
    """
    if max_tokens < 1 or max_tokens & (max_tokens - 1):
        raise ValueError("max_tokens must be a power of two")
    if not docs.columns:
        raise ValueError("docs has no columns")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(tokenizer, ranks)
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            rows, starts, lengths, totals, pieces, size = [], [], [], [], [], 0

            def made() -> pa.RecordBatch:
                kept = [batch.column(i).take(pa.array(rows, pa.int64())) for i in range(len(keep))]
                columns = [pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(totals, pa.int64()), pa.array(pieces, pa.binary())]
                return pa.RecordBatch.from_arrays(kept + columns, names=[*keep, "start", "length", "doc_tokens", "ids"])

            for row in range(batch.num_rows):
                ids = np.append(encode(texts[row].as_py() or ""), np.array([end_id], "<u4")).tobytes()
                total, at = len(ids) // 4, 0
                for n in piece_lengths(total, max_tokens):
                    rows.append(row)
                    starts.append(at)
                    lengths.append(n)
                    totals.append(total)
                    pieces.append(ids[4 * at : 4 * (at + n)])
                    at += n
                size += len(ids)
                if size > 1 << 24:
                    yield made()
                    rows, starts, lengths, totals, pieces, size = [], [], [], [], [], 0
            if rows:
                yield made()

    chosen = docs.select(*keep, F.col(text).alias("__text"))
    fields = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    packed = chosen.mapInArrow(tidy(cut), f"{fields}, start bigint, length bigint, doc_tokens bigint, ids binary")
    return packed.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("bigint")})
