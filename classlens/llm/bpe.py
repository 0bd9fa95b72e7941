"""Byte-pair encoding and decoding as a stream with bounded memory.

The merges of a text's beginning can still change while more text arrives, but
only near the end: a difference on the right moves left through a chain of
merges of rising rank, each joining on to the one before. The longest such
chain bounds the lookahead. The encoder therefore holds a window, merges it,
emits the tokens that end before the lookahead, and goes on from the last
token boundary, so that even a word of many megabytes needs little memory.
"""

from __future__ import annotations

import codecs
import json
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classlens.llm.groups import tidy

#: White space as Unicode defines it, for a character class; the control characters 28 to 31 are not in it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Distinct words that a task remembers with their tokens, and the longest of them in bytes.
KNOWN_WORDS = 400_000
LONGEST_KNOWN = 64
NO_MERGE = 1 << 30


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves, the others for the characters from 256 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(b if b in printable else next(rest)) for b in range(256)]


def sufficient_lookahead(merges: Iterable[tuple[str, str]]) -> int:
    """Symbols that must follow a token before it can no longer change.

    ``merges`` are in order of rank. A merge moves a difference left by the
    length of its left part; the next merge of the chain must end in a token
    that begins with that left part. The result is the longest sum of left
    parts over all chains, an upper bound of what is needed.
    """
    reach: dict[str, int] = {}
    longest = 0
    for left, right in merges:
        before = max((reach.get(right[:n], 0) for n in range(1, len(right) + 1)), default=0)
        total = before + len(left)
        reach[left] = max(reach.get(left, 0), total)
        longest = max(longest, total)
    return longest + 1


class MergeTable:
    """Ranks of pairs of ids, looked up for whole arrays: an open-addressed hash table."""

    def __init__(self, pairs: np.ndarray):
        self.bits = max(4, int(len(pairs) * 8).bit_length())
        self.pairs = np.full(1 << self.bits, 2**64 - 1, np.uint64)
        self.ranks = np.full(1 << self.bits, NO_MERGE, np.int64)
        for rank, (pair, slot) in enumerate(zip(pairs, self.slots(pairs))):
            while self.ranks[slot] < NO_MERGE:
                slot = (slot + 1) % len(self.ranks)
            self.pairs[slot], self.ranks[slot] = pair, rank

    def slots(self, pairs: np.ndarray) -> np.ndarray:
        return ((pairs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def __getitem__(self, pairs: np.ndarray) -> np.ndarray:
        slots = self.slots(pairs)
        there = self.pairs[slots]
        ranks = np.where(there == pairs, self.ranks[slots], NO_MERGE)
        open_ = np.flatnonzero((there != pairs) & (there != np.uint64(2**64 - 1)))
        while len(open_):
            slots[open_] = (slots[open_] + 1) % len(self.ranks)
            there = self.pairs[slots[open_]]
            hit = there == pairs[open_]
            ranks[open_[hit]] = self.ranks[slots[open_[hit]]]
            open_ = open_[~hit & (there != np.uint64(2**64 - 1))]
        return ranks


class BytePairCoder:
    """Encoder and decoder for a tokenizer file with byte-level pieces and a mark at word ends."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.end = model.get("end_of_word_suffix") or ""
        ids = model["vocab"]
        self.ranks = {ids[a] << 32 | ids[b]: rank for rank, (a, b) in enumerate(pairs)}
        self.made = [ids[a + b] for a, b in pairs]
        self.sizes = {i: len(token.removesuffix(self.end)) for token, i in ids.items()}
        self.lookahead = sufficient_lookahead((a, b.removesuffix(self.end)) for a, b in pairs)
        self.letters = byte_letters()
        self.inner = [ids[letter] for letter in self.letters]
        self.last = [ids[letter + self.end] for letter in self.letters]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {**{i: t for t, i in ids.items()}, **{i: t for t, i in self.special.items()}}
        self.words = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{SPACE}\p{{L}}\p{{N}}]+")
        self.by_bytes = (spec.get("decoder") or {}).get("type") == "ByteLevel"
        self.table = MergeTable(np.array(list(self.ranks), np.uint64))
        self.arrays = [np.array(a, np.uint64) for a in (self.inner, self.last, self.made)]
        self.known: dict[str, bytes] = {}

    def merged(self, ids: list[int]) -> list[int]:
        """``ids`` after all merges, each time the leftmost of the lowest rank."""
        rank, made = self.ranks.get, self.made
        ranks = [rank(a << 32 | b, NO_MERGE) for a, b in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) < NO_MERGE:
            i = ranks.index(best)
            ids[i] = new = made[best]
            del ids[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank(ids[i - 1] << 32 | new, NO_MERGE)
            if i < len(ranks):
                ranks[i] = rank(new << 32 | ids[i + 1], NO_MERGE)
        return ids

    def word_ids(self, word: bytes) -> Iterator[int]:
        """Token ids of one word, each emitted once it is stable."""
        at, room, window = 0, 3 * self.lookahead, []
        while len(word) - at > (more := room - len(window)):
            window += [self.inner[b] for b in word[at : at + more]]
            at += more
            tokens, done = self.merged(list(window)), 0
            for token in tokens:
                if done + self.sizes[token] > room - self.lookahead:
                    break
                yield token
                done += self.sizes[token]
            window = window[done:]
        window += [self.inner[b] for b in word[at:-1]]
        yield from self.merged([*window, self.last[word[-1]]])

    def short_words(self, words: list[bytes]) -> list[bytes]:
        """Ids of many short words at once: in each turn every word makes its next merge."""
        inner, last, made = self.arrays
        sizes = np.array([len(w) for w in words])
        data = np.frombuffer(b"".join(words), np.uint8)
        ids, word, ends = inner[data], np.repeat(np.arange(len(words)), sizes), np.cumsum(sizes) - 1
        ids[ends] = last[data[ends]]
        done_ids, done_words = [], []
        while len(ids):
            ranks = np.full(len(ids), NO_MERGE, np.int64)
            ranks[:-1] = np.where(word[1:] == word[:-1], self.table[ids[:-1] << np.uint64(32) | ids[1:]], NO_MERGE)
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.minimum.reduceat(ranks << 32 | np.arange(len(ids)), starts)
            merges = best >> 32 < NO_MERGE
            active = np.repeat(merges, np.diff(np.append(starts, len(ids))))
            done_ids.append(ids[~active])
            done_words.append(word[~active])
            place = best[merges] & 0xFFFFFFFF
            ids[place] = made[best[merges] >> 32]
            active[place + 1] = False
            ids, word = ids[active], word[active]
        word = np.concatenate(done_words)
        order = np.argsort(word, kind="stable")
        packed = np.concatenate(done_ids)[order].astype("<u4").tobytes()
        cuts = np.concatenate([[0], np.cumsum(np.bincount(word, minlength=len(words)))]) * 4
        return [packed[i:j] for i, j in zip(cuts.tolist(), cuts[1:].tolist())]

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers.

        Words are looked up among those already met; new ones are merged
        together, and those too long to remember as a stream.
        """
        if self.special and any(mark in text for mark in self.special for text in texts):
            marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
            parts = [marks.split(text) for text in texts]
            ids = iter(self.encode_all([p for split in parts for p in split[::2]]))
            return [b"".join(self.special[p].to_bytes(4, "little") if i % 2 else next(ids) for i, p in enumerate(split)) for split in parts]
        # Lower case is taken letter by letter, so a closing sigma stays a common one.
        split = [self.words.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()) for text in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        new = [(w, w.encode()) for w in set().union(*split).difference(self.known)]
        short = [(w, b) for w, b in new if len(b) <= LONGEST_KNOWN]
        if short:
            self.known.update(zip([w for w, _ in short], self.short_words([b for _, b in short])))
        long = {w: array("I", self.word_ids(b)).tobytes() for w, b in new if len(b) > LONGEST_KNOWN}
        find = (lambda w: self.known.get(w) or long[w]) if long else self.known.__getitem__
        return [b"".join(map(find, words)) for words in split]

    def decode(self, ids: bytes) -> str:
        """Text of ``ids``: bytes read as UTF-8 piece by piece, or the tokens with spaces between if the file names no decoder."""
        pieces = map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist())
        if not self.by_bytes:
            return " ".join(pieces)
        values = {letter: b for b, letter in enumerate(self.letters)}
        read = codecs.getincrementaldecoder("utf-8")("replace")
        return "".join(read.decode(bytes(values[c] for c in piece)) for piece in pieces) + read.decode(b"", True)


@lru_cache(2)
def coder(path: str) -> BytePairCoder:
    return BytePairCoder(path)


def encode_and_decode(docs: DataFrame, tokenizer: str, keep: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """The ``keep`` columns, the token ids of every whole text, and the text that they decode to.

    ``ids`` holds little-endian unsigned 32-bit integers, ``decoded`` the text.
    Texts of special tokens stand for those tokens. Null and empty texts have
    no ids and decode to an empty text; repeated rows are encoded each. Each
    row is handled where it is read, without a shuffle.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = coder(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = code.encode_all([t or "" for t in part.column(len(keep)).to_pylist()])
                texts = [code.decode(i) for i in ids]
                yield pa.RecordBatch.from_arrays([*part.columns[: len(keep)], pa.array(ids, pa.binary()), pa.array(texts, pa.string())], names=[*keep, "ids", "decoded"])

    fields = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in keep)
    return docs.select(*keep, F.col(text).alias("__text")).mapInArrow(tidy(run), f"{fields}ids binary, decoded string")
