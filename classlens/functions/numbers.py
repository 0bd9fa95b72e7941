"""Column expressions that read numbers out of typed-in survey answers.

Three readers with deliberately different rules:

* ``rating_value``   - a rating such as ``4`` or ``4.5``; anything else is null.
* ``minutes_any``    - the first run of digits anywhere, else 0 (lenient).
* ``minutes_stated`` - the leading integer of an answer that mentions minutes (strict).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from classlens.functions.text import WHITESPACE_CLASS, ascii_digits

_ASCII_SPACE = "[ \\t\\n\\x0B\\f\\r]*"
_DECIMAL = "([+-]?(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"
_RATING = "^" + _ASCII_SPACE + _DECIMAL + _ASCII_SPACE + "$"


def rating_value(text: Column) -> Column:
    """A finite decimal number written in ASCII digits, else null.

    Leading and trailing ASCII whitespace is ignored. ``NaN``, ``Infinity``,
    ``n/a``, ``4d``, ``3/5`` and full-width digits give null. There is no range
    check, so ``0`` and ``6`` are kept.
    """
    literal = F.regexp_extract(text, _RATING, 1)
    value = F.when(literal != F.lit(""), literal.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def minutes_any(text: Column) -> Column:
    """The first run of decimal digits (any script) read as a whole number; 0 when there is none.

    Sign, decimal point and unit are ignored: ``1.5 hours`` gives 1, ``-5 min`` gives 5.
    """
    digits = F.regexp_substr(text, F.lit("\\p{Nd}+"))
    return F.coalesce(ascii_digits(digits).try_cast("double"), F.lit(0.0))


_LEADING_INTEGER = (
    "^[" + WHITESPACE_CLASS + "]*([+-]?\\p{Nd}+(?:_\\p{Nd}+)*)(?:[" + WHITESPACE_CLASS + "]|\\z)"
)


def minutes_stated(text: Column) -> Column:
    """Minutes from an answer that mentions ``min`` and starts with a whole integer, else null.

    The answer is trimmed and lower-cased; its first whitespace-separated word
    must be an integer with an optional sign, which becomes the value:
    ``15 min`` gives 15, ``-5 min`` -5, ``1 hour 30 min`` 1, while ``20min``,
    ``10-20 min``, ``1.5 min`` and ``about 10 min`` give null.
    """
    token = F.regexp_extract(text, _LEADING_INTEGER, 1)
    value = ascii_digits(F.replace(token, F.lit("_"), F.lit(""))).try_cast("bigint")
    return F.when(F.lower(text).contains("min") & (token != F.lit("")), value)
