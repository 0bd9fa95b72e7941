"""Column expressions for free-text answers.

Everything here builds Spark SQL expressions (regular expressions run in the
JVM inside whole-stage code generation), never Python UDFs.

Whitespace follows Python's ``str.isspace`` so that free text splits the way
people expect from ``str.split()``: tabs, newlines, the no-break space and the
other Unicode spaces all separate words. Java's plain ``\\s`` misses most of
them, so the class is spelled out, derived from that rule.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _char_ranges(predicate) -> list[tuple[int, int]]:
    ranges: list[tuple[int, int]] = []
    for code in (c for c in range(sys.maxunicode + 1) if predicate(chr(c))):
        if ranges and ranges[-1][1] == code - 1:
            ranges[-1] = (ranges[-1][0], code)
        else:
            ranges.append((code, code))
    return ranges


def _class_body(ranges: list[tuple[int, int]]) -> str:
    parts = []
    for lo, hi in ranges:
        part = "\\x{%X}" % lo
        if hi > lo:
            part += "-\\x{%X}" % hi
        parts.append(part)
    return "".join(parts)


# Body of a regex character class holding every character Python treats as
# whitespace; valid in Java regex and in RE2 (DuckDB).
WHITESPACE_CLASS: str = _class_body(_char_ranges(str.isspace))

# Runs of the characters that survive feedback cleaning: ASCII letters, ASCII digits and whitespace.
_KEPT_RUN = "[a-zA-Z0-9" + WHITESPACE_CLASS + "]+"
_WHITESPACE_RUN = "[" + WHITESPACE_CLASS + "]+"

# Unicode decimal digits (category Nd, which is what str.isdecimal tests) and the ASCII digit each stands for.
DECIMAL_DIGITS: str = "".join(ch for ch in map(chr, range(sys.maxunicode + 1)) if ch.isdecimal())
ASCII_EQUIVALENTS: str = "".join(str(unicodedata.decimal(ch)) for ch in DECIMAL_DIGITS)


def ascii_digits(text: Column) -> Column:
    """Rewrite every Unicode decimal digit (full-width, Arabic-Indic, ...) as its ASCII digit."""
    return F.translate(text, DECIMAL_DIGITS, ASCII_EQUIVALENTS)


def clean_feedback(text: Column) -> Column:
    """Delete every character except ASCII letters, ASCII digits and whitespace, then lower-case.

    Characters are deleted, not replaced: ``tech-enabled`` becomes ``techenabled``
    and ``don't`` becomes ``dont``. The kept runs are extracted and joined,
    which does the same as replacing the other characters with nothing but
    runs more than twice as fast in Spark.
    """
    return F.lower(F.array_join(F.regexp_extract_all(text, F.lit(_KEPT_RUN), 0), ""))


def feedback_words(text: Column) -> Column:
    """Array of the words of ``clean_feedback(text)``: its runs of non-whitespace, in order.

    Cleaning leaves only ASCII letters, digits and whitespace, so the words are
    exactly the runs of ASCII letters and digits.
    """
    return F.regexp_extract_all(clean_feedback(text), F.lit("[a-z0-9]+"), 0)


# A whole-word occurrence: not preceded or followed by a Unicode letter, digit or underscore.
_WORD_CHAR = "[\\p{L}\\p{N}_]"


def whole_word_pattern(word: Column) -> Column:
    """Case-insensitive Java regex matching ``word`` as a whole word, captured as group 1.

    The word is quoted, so any text is matched literally.
    """
    quoted = F.replace(word, F.lit("\\E"), F.lit("\\E\\\\E\\Q"))
    return F.concat(
        F.lit("(?iu)(?<!" + _WORD_CHAR + ")(\\Q"),
        quoted,
        F.lit("\\E)(?!" + _WORD_CHAR + ")"),
    )
