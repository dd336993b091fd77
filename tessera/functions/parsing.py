"""Native column expressions that parse the raw text fields of the inputs.

Every parser returns NULL for text it cannot read instead of raising, so one bad
record never fails a job over billions of rows; callers route NULLs to quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _only(t: Column, chars: str) -> Column:
    """True when ``t`` is non-empty and made only of ``chars`` (a cheap character test, no regex)."""
    return (F.length(t) > 0) & (F.length(F.translate(t, chars, "")) == 0)


def parse_long(text: Column | str) -> Column:
    """Text holding a base-10 integer (spaces around it allowed) as BIGINT, else NULL.

    Digits with an optional leading sign; the cast rejects misplaced signs and overflow.
    """
    t = F.trim(_col(text))
    return F.when(_only(t, "0123456789+-"), t.try_cast("bigint"))


def parse_decimal(text: Column | str) -> Column:
    """Text holding a decimal number (spaces around it allowed) as DOUBLE, else NULL.

    Only digits, sign, point and exponent characters may appear, so special spellings
    (``NaN``, ``Infinity``) and type suffixes (``1.5d``) are not numbers; the cast
    rejects malformed arrangements such as ``1..2``.
    """
    t = F.trim(_col(text))
    return F.when(_only(t, "0123456789+-.eE"), t.try_cast("double"))


def parse_point(text: Column | str) -> Column:
    """``(lon,lat)`` text as ``struct<lon double, lat double>``.

    Every parenthesis is removed, the rest must split at commas into exactly two
    numbers; otherwise the struct is NULL. Swapped or zero points parse as written.
    """
    parts = F.split(F.translate(_col(text), "()", ""), ",", -1)
    lon = parse_decimal(F.get(parts, 0))
    lat = parse_decimal(F.get(parts, 1))
    ok = (F.size(parts) == 2) & lon.isNotNull() & lat.isNotNull()
    return F.when(ok, F.struct(lon.alias("lon"), lat.alias("lat")))


def parse_rectangle(text: Column | str) -> Column:
    """``xmin,ymin,xmax,ymax`` text as a struct of four doubles, else NULL.

    Corners are never swapped; use :func:`rectangle_is_valid` to test orientation.
    """
    parts = F.split(_col(text), ",", -1)
    names = ["xmin", "ymin", "xmax", "ymax"]
    values = [parse_decimal(F.get(parts, i)) for i in range(4)]
    ok = F.size(parts) == 4
    for v in values:
        ok = ok & v.isNotNull()
    return F.when(ok, F.struct(*[v.alias(n) for v, n in zip(values, names)]))


def rectangle_is_valid(bounds: Column | str) -> Column:
    """True when parsed bounds exist and are not inverted; never NULL."""
    b = _col(bounds)
    return F.coalesce(b.isNotNull() & (b["xmin"] <= b["xmax"]) & (b["ymin"] <= b["ymax"]), F.lit(False))


def parse_pickup_time(text: Column | str) -> Column:
    """The first 19 characters of a time text as TIMESTAMP_NTZ.

    They must read ``yyyy-MM-dd HH:mm:ss`` zero-padded and name a real calendar
    time; anything else (a ``T`` separator, unpadded fields, February 30) is NULL.
    Built from the numeric fields, so the result never depends on a time zone.
    """
    s = F.substring(_col(text), 1, 19)

    def field(pos: int, length: int) -> Column:
        return F.substring(s, pos, length).try_cast("int")

    # Digits everywhere except the fixed separators: removing digits leaves exactly "-- ::".
    shape = (F.length(s) == 19) & (F.translate(s, "0123456789", "") == F.lit("-- ::")) \
        & (F.substring(s, 5, 1) == "-") & (F.substring(s, 8, 1) == "-") & (F.substring(s, 11, 1) == " ") \
        & (F.substring(s, 14, 1) == ":") & (F.substring(s, 17, 1) == ":")
    ts = F.try_make_timestamp_ntz(field(1, 4), field(6, 2), field(9, 2), field(12, 2), field(15, 2),
                                  field(18, 2))
    return F.when(shape, ts)


def strip_line(text: Column | str) -> Column:
    """Remove leading and trailing spaces, tabs, carriage returns and line feeds."""
    return F.btrim(_col(text), F.lit(" \t\r\n"))


def to_text(c: Column | str) -> Column:
    """A value as export text: its string form, or ``None`` when NULL."""
    return F.coalesce(_col(c).cast("string"), F.lit("None"))
