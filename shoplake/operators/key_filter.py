"""A filter of bounded size that tells which rows can have one of many keys.

Joining a large table with a list of keys shuffles every row of the table, unless the
list is small enough to broadcast.  This filter always is: each key sets one of a fixed
number of bits.  A row whose bit is not set has none of the keys for certain and needs no
shuffle; the others, the rows looked for and a few more, still have to be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2^26 bits, in at most 2^20 rows of 64.
FILTER_BITS = 1 << 26


def _bit(columns: list[str]) -> tuple[Column, Column]:
    """The number of a key's 64-bit word and the key's place in it."""
    bit = F.pmod(F.xxhash64(*columns), F.lit(FILTER_BITS))
    return F.shiftright(bit, 6).cast("int"), bit.bitwiseAND(F.lit(63)).cast("int")


def key_filter(keys: DataFrame, columns: list[str]) -> DataFrame:
    """The filter for the keys in ``columns``: one row per word that has a bit set."""
    word, place = _bit(columns)
    bits = keys.select(word.alias("_word"), place.alias("_place"))
    return bits.groupBy("_word").agg(F.expr("bit_or(shiftleft(1L, _place))").alias("_bits"))


def may_contain(rows: DataFrame, keys: DataFrame, columns: list[str], name: str) -> DataFrame:
    """``rows`` plus the boolean ``name``: false where the key in ``columns`` is surely not among the filter's ``keys``.

    The columns need the types that they had in ``key_filter``.
    """
    word, place = _bit(columns)
    found = rows.join(F.broadcast(keys), word == F.col("_word"), "left")
    hit = F.coalesce(F.getbit("_bits", place) == 1, F.lit(False))
    return found.select(*rows.columns, hit.alias(name))
