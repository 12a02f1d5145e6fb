"""A bit map of hashed words: which words can't be in a set, however large it is.

The map has a fixed size.  Words of the set always pass; of the others a share
passes that grows with the set.  Testing words before a join keeps those that
have no partner out of the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A power of two: 128 KiB in the query plan.
BITS = 1 << 20


def _place(word: Column, bits: int) -> Column:
    return F.xxhash64(word).bitwiseAND(bits - 1)


def _bit(place: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(63).cast("int"))


def word_filter(words: DataFrame, column: str, bits: int = BITS) -> Callable[[Column], Column]:
    """A test that is true for every word in ``column``, and false for most others."""
    place = _place(F.col(column), bits)
    rows = words.where(F.col(column).isNotNull()).groupBy(F.shiftright(place, 6).alias("slot")).agg(F.bit_or(_bit(place)).alias("set"))
    slots = [0] * (bits // 64)
    for r in rows.collect():  # one row for 64 bits of the map at most
        slots[r["slot"]] = r["set"]
    # Spark turns the constant text into an array once, when it plans the query.
    held = F.from_json(F.lit(str(slots)), "array<bigint>")

    def may_hold(word: Column) -> Column:
        place = _place(word, bits)
        return F.get(held, F.shiftright(place, 6).cast("int")).bitwiseAND(_bit(place)) != 0

    return may_hold
