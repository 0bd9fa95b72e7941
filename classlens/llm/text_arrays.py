"""Vectorised reading of Arrow text columns: row slices of bounded size, word boundaries, word hashes.

A word is a run of ASCII letters and digits and of bytes above 127, so every
language written with spaces is split without decoding the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_IS_WORD = np.zeros(256, dtype=bool)
_IS_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_KIND = np.full(256, 2, dtype=np.uint8)
_KIND[_IS_WORD] = 1
_KIND[[*range(0, 33), 127]] = 0
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64, kept between calls."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if n <= 4 * SLICE_BYTES:
            _powers[base] = have
    return have[:n]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


class RunningHash:
    """Hashes of any span of one byte (or symbol) sequence, each in constant time."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * powers(_BASE, len(values)), out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        inverse = powers(_BASE_INVERSE, len(self.sums))
        return mixed((self.sums[ends] - self.sums[starts]) * inverse[starts])


def byte_hash(data: np.ndarray) -> RunningHash:
    return RunningHash(_BYTE_VALUES[data])


def text_slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Consecutive rows of ``batch`` with about ``max_bytes`` of text each, at least one row.

    Yields the rows, the bytes of their texts one after another, and the
    offset of each text in them (one more than there are rows). Null texts
    count as empty.
    """
    index = batch.schema.get_field_index(column)
    texts = batch.column(index).cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        end = min(end, len(texts))
        yield batch.slice(row, end - row), data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


@dataclass
class Words:
    """The words of several texts: text number, first byte, byte after the last, hash; and hashes of any other span."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    spans: RunningHash

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First-word positions and hashes of all runs of ``size`` words within one text."""
        n = len(self.hash) - size + 1
        if n <= 0:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        total = np.zeros(n, np.uint64)
        for i in range(size):
            total = total * np.uint64(_BASE) + self.hash[i : i + n]
        first = np.flatnonzero(self.text[:n] == self.text[size - 1 :])
        return first, mixed(total[first])


def words_of(data: np.ndarray, offsets: np.ndarray, lower: bool = True, marks: bool = False) -> Words:
    """Words of the texts that lie in ``data`` at ``offsets``.

    ASCII case is ignored if ``lower``. With ``marks``, runs of other
    characters than white space count as words too.
    """
    kind = (_KIND if marks else _IS_WORD)[data]
    changes = np.ones(len(data) + 1, dtype=bool)
    changes[1:-1] = kind[1:] != kind[:-1]
    changes[offsets] = True
    edges = np.flatnonzero(changes)
    inside = kind[edges[:-1]] > 0
    starts, ends = edges[:-1][inside], edges[1:][inside]
    spans = byte_hash(_LOWER[data] if lower else data)
    return Words(np.searchsorted(offsets, starts, "right") - 1, starts, ends, spans.of(starts, ends), spans)
