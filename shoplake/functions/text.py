"""Text functions: location keys and parts, and the strict parsers of seed files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def location_key(location: Column | str) -> Column:
    """Unsigned CRC-32 of the text's UTF-8 bytes, in decimal; NULL stays NULL.

    No trimming, case folding or Unicode normalization: composed and decomposed
    spellings of a place get different keys.
    """
    c = _col(location)
    return F.crc32(c.cast("binary")).cast("string")


def split_location(location: Column | str) -> list[Column]:
    """country, city and district: the first three ``_``-separated parts.

    A missing part is NULL and parts after the third are ignored; parts are not trimmed.
    """
    parts = F.split(_col(location), "_")
    return [F.get(parts, 0), F.get(parts, 1), F.get(parts, 2)]


def normalized_label(c: Column | str) -> Column:
    """Text trimmed of surrounding blanks and lower-cased, for grouping labels typed by hand."""
    return F.lower(F.trim(_col(c)))


_INT_LITERAL = r"^[+-]?[0-9]+$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def strict_int(text: Column | str) -> Column:
    """The int an integer literal spells, blanks around it allowed; NULL for anything else."""
    t = F.trim(_col(text))
    return F.when(t.rlike(_INT_LITERAL), t.try_cast("int"))


def strict_date(text: Column | str) -> Column:
    """The date a ``yyyy-MM-dd`` text spells; NULL for anything else."""
    t = _col(text)
    return F.when(t.rlike(_ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))


def parse_int(text: Column | str) -> Column:
    """Integer of a text field; fails the query on text that is not an integer."""
    return _col(text).cast("int")


def blank_to_null(text: Column | str) -> Column:
    """NULL for blank text, else the integer it spells."""
    c = _col(text)
    return F.when(c.rlike(r"\S"), F.trim(c).cast("long"))


def parse_true(text: Column | str) -> Column:
    """True only for ``true`` in any letter case; ``1``, ``t``, padded and empty text are false."""
    return F.lower(_col(text)).eqNullSafe(F.lit("true"))
