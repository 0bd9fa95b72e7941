"""Which tokens of two tokenizers stand for the same bytes of a text, and how usual each pairing is.

The tokens of both tokenizers cover the same bytes, cut at different places.
Tokens that overlap, directly or through others, form a group. Every token
points to its farthest-right overlapping token of the other tokenizer; doubling
these steps leads all tokens of a group to its last one at the same time.
"""

from __future__ import annotations

import hashlib
from base64 import b64decode
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classlens.llm.groups import stored, tidy
from classlens.llm.packing import PLAIN, SPLIT
from classlens.llm.text_arrays import text_slices

#: Text of one block. The tokens of a block share one list of pairings.
BLOCK_BYTES = 1 << 22
_PIECE_SPACE = "▁"


@dataclass
class Vocabulary:
    """A tokenizer: a function from text to token ids, and the bytes of each id."""

    encode: Callable[[str], list[int]]
    tokens: list[bytes]

    def __post_init__(self):
        self.lengths = np.array([len(t) for t in self.tokens], np.int64)

    def text(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(2)
def byte_level(path: str, ranks: str | None = None) -> Vocabulary:
    """A byte-level tokenizer file. It writes printable bytes as themselves and numbers the others from 256 on.

    A rank file of the same vocabulary, if given, serves texts without rarer scripts in less than half the time.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    names = {i: name for name, i in tokenizer.get_vocab(with_added_tokens=True).items()}
    tokens = [bytes(byte_of.get(c, 63) for c in names.get(i, "")) for i in range(max(names) + 1)]

    def exact(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    if not ranks:
        return Vocabulary(exact, tokens)
    from tiktoken import Encoding

    with open(ranks, "rb") as lines:
        table = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    fast = Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})
    return Vocabulary(lambda text: exact(text) if PLAIN.search(text) else fast.encode_ordinary(text), tokens)


@lru_cache(2)
def pieces(path: str) -> Vocabulary:
    """A sentence-piece model; it puts a space before every text."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    tokens = [bytes([int(n[3:-1], 16)]) if model.is_byte(i) else n.replace(_PIECE_SPACE, " ").encode() for i, n in enumerate(names)]
    return Vocabulary(lambda text: model.encode(text, num_threads=1), tokens)


def group_ends(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token of either side the number, from 0, of its group of overlapping tokens.

    Both sides cover the same bytes without gaps and are given by where their tokens end.
    """
    n = len(ends_a)
    right_of_a, right_of_b = np.searchsorted(ends_b, ends_a), np.searchsorted(ends_a, ends_b)
    last = ends_a[right_of_b] == ends_b
    target = np.append(right_of_a + n, np.where(last, np.arange(len(ends_b)) + n, right_of_b))
    while True:
        further = target[target]
        if (further == target).all():
            break
        target = further
    number = np.cumsum(last) - 1
    return number[target[:n] - n], number[target[n:] - n]


def overlaps(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of all pairs of tokens of the two sides whose bytes overlap."""
    first = np.searchsorted(ends_b, np.append(0, ends_a[:-1]), "right")
    counts = np.searchsorted(ends_b, ends_a) - first + 1
    at = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    return np.repeat(np.arange(len(ends_a)), counts), at


def _numbers(n: int, mark: str) -> np.ndarray:
    return np.char.add(np.arange(n).astype(f"S{len(str(n))}"), mark.encode())


@lru_cache(2)
def _written(n: int) -> np.ndarray:
    """The decimal numbers below ``n``, each followed by the sign that comes after a token, its side or its group."""
    return np.stack([_numbers(n, mark) for mark in ",|;"])


def written_groups(ids_a: np.ndarray, ids_b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The groups as text, ``a1,a2|b1;a3|b2,b3;``, and where each group ends in it."""
    n = int(group_b[-1]) + 1
    in_a, in_b = np.bincount(group_a, minlength=n), np.bincount(group_b, minlength=n)
    ids, marks = np.empty(len(ids_a) + len(ids_b), np.int64), np.zeros(len(ids_a) + len(ids_b), np.int64)
    place_a = np.arange(len(ids_a)) + (np.cumsum(in_b) - in_b)[group_a]
    place_b = np.arange(len(ids_b)) + np.cumsum(in_a)[group_b]
    ids[place_a], ids[place_b] = ids_a, ids_b
    marks[place_a[np.cumsum(in_a) - 1]] = 1
    marks[place_b[np.cumsum(in_b) - 1]] = 2
    table = _written(1 << int(ids.max()).bit_length())
    signs = table[marks, ids]
    ends = np.cumsum(np.char.str_len(signs))[np.cumsum(in_a + in_b) - 1]
    data = signs.view(np.uint8)
    return data[data != 0], ends


@dataclass
class AlignedTexts:
    """How the tokens of some texts align: counts and a digest for each text; the pairs of ids linked, how many texts hold each, and the pair of each link."""

    tokens: np.ndarray
    groups: np.ndarray
    links: np.ndarray
    digests: list[str]
    pairs: np.ndarray
    holders: np.ndarray
    codes: np.ndarray


def aligned_texts(a: Vocabulary, b: Vocabulary, data: np.ndarray, offsets: np.ndarray) -> AlignedTexts:
    """The texts that lie in ``data`` at ``offsets``, aligned all at once."""
    n = len(offsets) - 1
    ids_a, ids_b, tokens = [], [], np.zeros((2, n), np.int64)
    for i in range(n):
        whole = data[offsets[i] : offsets[i + 1]].tobytes()
        if not whole:
            continue
        found_a, found_b = a.encode(" " + whole.decode()), b.encode(whole.decode())
        if a.text(found_a) == b.text(found_b) == b" " + whole:
            ids_a.append(np.array(found_a, np.int64))
            ids_b.append(np.array(found_b, np.int64))
            tokens[:, i] = len(found_a), len(found_b)
    digests, none = [""] * n, np.zeros(n, np.int64)
    if not ids_a:
        return AlignedTexts(tokens, none, none, digests, none[:0], none[:0], none[:0])
    all_a, all_b = np.concatenate(ids_a), np.concatenate(ids_b)
    ends_a, ends_b = np.cumsum(a.lengths[all_a]), np.cumsum(b.lengths[all_b])
    group_a, group_b = group_ends(ends_a, ends_b)
    row_a = np.repeat(np.arange(n), tokens[0])
    row_of_group = np.zeros(group_b[-1] + 1, np.int64)
    row_of_group[group_a] = row_a
    groups = np.bincount(row_of_group, minlength=n)
    left, right = overlaps(ends_a, ends_b)
    links = np.bincount(row_a[left], minlength=n)
    pairs, codes = np.unique(all_a[left] * len(b.tokens) + all_b[right], return_inverse=True)
    holders = np.bincount(np.unique(row_a[left] * len(pairs) + codes) % len(pairs), minlength=len(pairs))
    signs, ends = written_groups(all_a, all_b, group_a, group_b)
    start = 0
    for i, end in zip(np.flatnonzero(groups), ends[np.cumsum(groups[groups > 0]) - 1]):
        digests[i] = hashlib.sha256(signs[start : end - 1]).hexdigest()
        start = end
    return AlignedTexts(tokens, groups, links, digests, pairs, holders, codes.astype("<i4"))


def align_tokens(
    docs: DataFrame, byte_tokenizer: str, piece_model: str, ranks: str | None = None, keep: tuple[str, ...] = ("doc_id",), text: str = "text"
) -> DataFrame:
    """One row for each row of ``docs``: the ``keep`` columns and how its tokens align.

    ``byte_tokenizer`` (A) reads a space and the text, ``piece_model`` (B) the
    text, before which it puts a space itself; ``ranks`` can name a rank file
    of A's vocabulary, which is faster. ``n_a`` and ``n_b`` count the
    tokens, ``n_groups`` the groups of overlapping tokens and ``n_links`` the
    overlapping pairs. How usual a pair of ids is, is the number of rows of
    ``docs`` in which it is linked: ``count_sum`` adds this up over the links,
    and ``n_best`` counts the links of which no other pair with the same A id
    is more usual. ``groups_sha256`` is the digest of the groups written as
    ids, ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and those that one of the tokenizers does not give
    back byte for byte, have no tokens: zeros and an empty digest.

    Pairs are counted once for each block of documents, so what is shuffled for
    the counts grows with the blocks' vocabulary and not with their links.
    """
    fields = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    counts = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint"

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = byte_level(byte_tokenizer, ranks), pieces(piece_model)
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part, _, _ in text_slices(batch, "__text", BLOCK_BYTES):
                n = part.num_rows
                found = [aligned_texts(a, b, data, offsets) for _, data, offsets in text_slices(part, "__text")]
                tokens, groups, links = (np.concatenate([getattr(f, c) for f in found], -1) for c in ("tokens", "groups", "links"))
                digests = [digest for f in found for digest in f.digests]
                pairs, places = np.unique(np.concatenate([f.pairs for f in found]), return_inverse=True)
                holders = np.bincount(places, np.concatenate([f.holders for f in found]), len(pairs)).astype(np.int64)
                held = []
                for f, place in zip(found, np.split(places.astype("<i4"), np.cumsum([len(f.pairs) for f in found])[:-1])):
                    codes = place[f.codes]
                    held += [codes[end - size : end].tobytes() for end, size in zip(np.cumsum(f.links), f.links)]
                # The block's own row, with its pairs, comes after the rows of its documents.
                rows = [part.column(i).take(pa.array([*range(n), None], pa.int64())) for i in range(len(keep))]
                rows += [pa.array([*x, None], pa.int64()) for x in (tokens[0].tolist(), tokens[1].tolist(), groups.tolist(), links.tolist())]
                rows += [pa.array([*digests, None], pa.string()), pa.array([*held, None], pa.binary()), pa.array([block] * (n + 1), pa.int64())]
                rows += [pa.array([None] * n + [x], pa.list_(pa.int64())) for x in (pairs, holders)]
                yield pa.RecordBatch.from_arrays(rows, names=names)
                block += 1

    names = [*keep, "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "codes", "block", "pairs", "holders"]
    texts = docs.select(*keep, F.col(text).alias("__text"))
    schema = f"{fields}, {counts}, groups_sha256 string, codes binary, block bigint, pairs array<bigint>, holders array<bigint>"
    aligned = stored(texts.mapInArrow(tidy(align), schema), "aligned-tokens")

    held = aligned.where("pairs is not null").select("block", F.explode(F.arrays_zip("pairs", "holders")).alias("held")).select("block", "held.*")
    usual = stored(held.groupBy(F.col("pairs").alias("pair")).agg(F.sum("holders").alias("count")), "token-pairs")
    ids_b = len(pieces(piece_model).tokens)
    of_a = F.floor(F.col("pair") / ids_b)
    # One row for each id of a tokenizer.
    most = F.broadcast(usual.groupBy(of_a.alias("id_a")).agg(F.max("count").alias("most")))
    usual = usual.join(most, of_a == F.col("id_a")).select("pair", "count", (F.col("count") == F.col("most")).alias("best"))
    answers = held.join(usual, F.col("pairs") == F.col("pair")).select(F.col("block").alias("of_block"), "pair", "count", "best")

    def summed(rows: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("pair")
        count, best = answers["count"].to_numpy(), answers["best"].to_numpy()
        codes = [np.frombuffer(c, "<i4") for c in rows["codes"].to_pylist()]
        sums = [pa.array([int(of[c].sum()) for c in codes], pa.int64()) for of in (best, count)]
        return pa.table([*[rows[c] for c in results[:-2]], *sums], names=results)

    results = [*keep, "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum"]
    documents = aligned.where("pairs is null").select(*results[:-2], "codes", "block")
    both = documents.groupBy("block").cogroup(answers.groupBy("of_block"))
    return both.applyInArrow(summed, f"{fields}, {counts}, groups_sha256 string, n_best bigint, count_sum bigint")
