"""Number texts as the exchange sends them, read with Java's double grammar.

A text is a valid number when, after stripping leading and trailing characters
up to U+0020, it is an optional sign followed by NaN, Infinity, a decimal with
optional exponent, or a hex float with a binary exponent, optionally followed
by one of the type suffixes d, D, f, F. Spark's cast accepts a superset (it
also reads ``inf`` and ``nan``), so validity is checked by pattern and the
value comes from the cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java floating-point literal grammar, ASCII digits only.
DOUBLE_PATTERN = (
    r"^[\x00-\x20]*[+-]?(NaN|Infinity|"
    r"(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    r"|0[xX]([0-9a-fA-F]+\.?[0-9a-fA-F]*|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)[fFdD]?)"
    r"[\x00-\x20]*\z"  # the very end: $ also matches before a last line break
)

# Integer text of the history files: optional minus and decimal digits.
LONG_PATTERN = r"^-?[0-9]+\z"

# Decimal text of the history files: optional sign, decimal with optional
# exponent, NaN or Infinity.
HISTORY_DOUBLE_PATTERN = r"^[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\z"

# The only quantity text that deletes a level.
DELETE_QUANTITY = "0.00000000"


# The form nearly every exchange text takes; checked first because it is cheap.
PLAIN_DECIMAL_PATTERN = r"^[0-9]+\.[0-9]+\z"


def is_number(text: Column) -> Column:
    """True when ``text`` is a valid number text; false for null."""
    return F.coalesce(text.rlike(PLAIN_DECIMAL_PATTERN) | text.rlike(DOUBLE_PATTERN), F.lit(False))


def to_double(text: Column) -> Column:
    """The nearest double of a valid number text, else null."""
    return F.when(is_number(text), text.try_cast("double"))


def history_long(text: Column) -> Column:
    """Integer piece of a history line; null unless it is an optional minus and digits."""
    return F.when(text.rlike(LONG_PATTERN), text.try_cast("long"))


def history_double(text: Column) -> Column:
    """Decimal piece of a history line; null unless it follows the history grammar."""
    return F.when(text.rlike(HISTORY_DOUBLE_PATTERN), text.try_cast("double"))


_DOUBLE_RE = None
_OUTER = "".join(chr(c) for c in range(0x21))


def parse_number_text(text: str | None) -> tuple[bool, float]:
    """Python reading of the same grammar, for per-key state kept in Python: (valid, value)."""
    global _DOUBLE_RE
    if _DOUBLE_RE is None:
        import re
        _DOUBLE_RE = re.compile(DOUBLE_PATTERN.replace(r"\z", r"\Z"))
    if text is None or not _DOUBLE_RE.match(text):
        return False, 0.0
    body = text.strip(_OUTER).rstrip("dDfF")
    if "x" in body or "X" in body:
        try:
            return True, float.fromhex(body)
        except OverflowError:  # beyond the largest double
            return True, float("-inf" if body.startswith("-") else "inf")
    return True, float(body)
