"""Similarity-preserving fingerprints of texts (SimHash), and the search for close ones.

Each word votes with its hash on every bit of the fingerprint: for the bit if
it is set, against it if not. Longer words tell more and weigh more. Texts
that share most of their words get fingerprints that differ in few bits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of a fingerprint: two 64-bit word hashes.
BITS = 128
WORD_BREAK = "[ \t\n\r]+"
#: Weight of the longest words; short words weigh 1.
MAX_WEIGHT = 120
#: The lowest bit of either half of a 64-bit number.
_HALVES = 0x0000000100000001


def _bits(sums: list[Column], total: Column) -> Column:
    """A 64-bit number with each bit set that got more than half of ``total``; every sum holds the counts of two bits."""
    low = [F.shiftleft((2 * s.bitwiseAND(F.lit(0xFFFFFFFF)) > total).cast("long"), i) for i, s in enumerate(sums)]
    high = [F.shiftleft((2 * F.shiftrightunsigned(s, 32) > total).cast("long"), i + 32) for i, s in enumerate(sums)]
    return reduce(Column.bitwiseOR, low + high)


def fingerprints(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``fingerprint``, 32 hexadecimal digits, in place of the text column.

    Equal texts have equal fingerprints; null counts as empty. Every row gives
    one row, repeated rows too. The other columns must be ones that can be
    grouped by. The votes are added up where the texts are read, so that only
    one row of sums for each text is shuffled, however long the text.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in (text, "fingerprint")]
    word = F.explode(F.split(F.coalesce(F.col(text), F.lit("")), WORD_BREAK)).alias("__word")
    weight = F.least(F.greatest(10 * (F.length("__word") - 2), F.lit(1)), F.lit(MAX_WEIGHT)).cast("long")
    votes = (
        docs.select(*kept, F.monotonically_increasing_id().alias("__row"), F.col(text))
        .select(*kept, "__row", word)
        .select(*kept, "__row", weight.alias("__weight"), F.xxhash64("__word").alias("__a"), F.xxhash64("__word", F.lit(1)).alias("__b"))
    )
    sums = [
        F.sum(F.shiftrightunsigned(f"__{half}", i).bitwiseAND(F.lit(_HALVES)) * F.col("__weight")).alias(f"__{half}{i}")
        for half in "ab"
        for i in range(32)
    ]
    added = votes.groupBy(*kept, "__row").agg(F.sum("__weight").alias("__total"), *sums)
    digits = [F.lpad(F.hex(_bits([F.col(f"__{half}{i}") for i in range(32)], F.col("__total"))), 16, "0") for half in "ab"]
    return added.select(*kept, F.lower(F.concat(*digits)).alias("fingerprint"))


def _halves(fingerprint: Column) -> list[Column]:
    return [F.conv(F.substring(fingerprint, start, 16), 16, -10).cast("long") for start in (1, 17)]


def differing_bits(a: Column, b: Column) -> Column:
    """Number of bits in which two fingerprints differ."""
    return reduce(Column.__add__, [F.bit_count(x.bitwiseXOR(y)) for x, y in zip(_halves(a), _halves(b))])


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits of two fingerprints: 1 for equal texts, about 0.5 for unrelated ones."""
    return 1 - differing_bits(a, b) / F.lit(float(BITS))


def close_pairs(docs: DataFrame, radius: int = 3) -> DataFrame:
    """All pairs of distinct fingerprints in ``docs`` that differ in at most ``radius`` bits, each once.

    The digits are cut into more blocks than ``radius``; two fingerprints
    within it agree in at least one block. Each block in turn is the key of a
    table, and a pair counts only in the table of its first equal block. Equal
    fingerprints are searched for once, so copies make no pairs.
    """
    blocks = radius + 1
    cuts = [round(i * 32 / blocks) for i in range(blocks + 1)]
    if blocks > 32:
        raise ValueError("radius must be below 32")
    block = lambda name, i: F.substring(name, cuts[i] + 1, cuts[i + 1] - cuts[i])
    one = docs.select("fingerprint").where("fingerprint is not null").distinct()
    keyed = one.select("fingerprint", F.posexplode(F.array(*[block("fingerprint", i) for i in range(blocks)])).alias("table", "key"))
    pairs = keyed.withColumnRenamed("fingerprint", "a").join(keyed.withColumnRenamed("fingerprint", "b"), ["table", "key"])
    first = F.coalesce(*[F.when(block("a", i) == block("b", i), i) for i in range(blocks)])
    pairs = pairs.where("a < b").where(first == F.col("table"))
    return pairs.select("a", "b", differing_bits(F.col("a"), F.col("b")).alias("bits")).where(F.col("bits") <= radius)
