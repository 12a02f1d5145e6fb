"""Message payloads: decoding bytes to text and number strings to scores.

Bad payloads never stop a job.  Each function returns the decoded value
together with a ``reason`` column that is null for good rows and names the
problem otherwise, so callers can split a topic into accepted rows and a
quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain or exponent decimal: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent.  Nothing else.
NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Not-a-number and infinity, spelled out, any case, optional sign.
NON_FINITE = r"^[+-]?(nan|infinity)\z"
OUTER_SPACE = r"^\s+|\s+$"

MISSING = "missing"
NOT_UTF8 = "not_utf8"
NOT_A_NUMBER = "not_a_number"
OUT_OF_RANGE = "out_of_range"


def decode_utf8(value: Column) -> Column:
    """UTF-8 text of a binary value; null when null or not well-formed UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


def decode_reason(value: Column, charset: str = "UTF-8") -> Column:
    """Why ``value`` has no text in ``charset``; null when it has one."""
    return F.when(value.isNull(), F.lit(MISSING)).when(decode_text(value, charset).isNull(), F.lit(NOT_UTF8))


def decode_text(value: Column, charset: str = "UTF-8") -> Column:
    """Text of a binary value; null when null or not well-formed UTF-8.

    Other charsets are left to Spark's ``decode``, which fails on bytes that the
    charset doesn't have.
    """
    if charset.replace("-", "").upper() == "UTF8":
        return decode_utf8(value)
    return F.decode(value, charset)


def score_columns(value: Column) -> tuple[Column, Column]:
    """``(score, reason)`` of a number-string payload.

    The payload is decoded as UTF-8 and trimmed of outer white space.  It is
    a score when it is a plain or exponent decimal, finite and in [0, 1].
    """
    text = decode_utf8(value)
    trimmed = F.regexp_replace(text, OUTER_SPACE, "")
    is_number = trimmed.rlike(NUMBER)
    non_finite = F.lower(trimmed).rlike(NON_FINITE)
    number = trimmed.try_cast("double")
    reason = (
        F.when(value.isNull(), F.lit(MISSING))
        .when(text.isNull(), F.lit(NOT_UTF8))
        .when(~(is_number | non_finite), F.lit(NOT_A_NUMBER))
        .when(non_finite | number.isNull() | ~number.between(0.0, 1.0), F.lit(OUT_OF_RANGE))
    )
    score = F.when(reason.isNull(), number)
    return score, reason


def plain_decimal(x: Column, scale: int) -> Column:
    """A number as plain decimal text with at most ``scale`` decimals and no
    trailing zeros: ``0.5``, ``0.72945``, ``1``."""
    fixed = F.round(x, scale).cast(f"decimal({scale + 20},{scale})").cast("string")
    return F.regexp_replace(F.regexp_replace(fixed, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
