"""Temporal rendering for change images.

Source connectors deliver DATETIME and TIMESTAMP columns as epoch numbers.
These functions render them as ISO-8601 text without depending on the
session time zone: the epoch value is read as a UTC wall clock and an
offset label is attached without shifting the time (so 1700000000000 ms
with label +08:00 gives 2023-11-14T22:13:20+08:00).  Values before 1970
use floor division, so -1 µs gives 1969-12-31T23:59:59.999999.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Units per second and fraction digits for each epoch unit.
UNITS = {"ms": (1000, 3), "us": (1_000_000, 6), "ns": (1_000_000_000, 9)}



def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_div(n: Column, d: int) -> Column:
    return F.floor(n.cast("decimal(38,0)") / F.lit(d)).cast("long")


def _wall_clock_text(secs: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` for whole epoch seconds, zone-independent."""
    days = _floor_div(secs, 86400)
    sod = secs - days * 86400
    hh = F.lpad((sod / 3600).cast("int").cast("string"), 2, "0")
    mm = F.lpad(((sod % 3600) / 60).cast("int").cast("string"), 2, "0")
    ss = F.lpad((sod % 60).cast("string"), 2, "0")
    date = F.date_from_unix_date(days.cast("int")).cast("string")
    return F.concat(date, F.lit("T"), hh, F.lit(":"), mm, F.lit(":"), ss)


def epoch_to_iso(value: Column | str, unit: str, offset_label: str = "+08:00") -> Column:
    """Render an epoch count in ``unit`` (ms, us or ns) as labelled ISO text.

    Seconds are always shown; the fraction keeps its significant digits,
    trailing zeros trimmed, and is left out when zero.  A label of
    ``+00:00`` prints as ``Z``.
    """
    per_sec, digits = UNITS[unit]
    n = _col(value)
    frac = F.pmod(n, F.lit(per_sec))
    secs = _floor_div(n - frac, per_sec)
    frac_txt = F.regexp_replace(F.lpad(frac.cast("string"), digits, "0"), "0+$", "")
    label = "Z" if offset_label in ("+00:00", "-00:00", "Z") else offset_label
    text = F.concat(
        _wall_clock_text(secs),
        F.when(frac_txt == "", F.lit("")).otherwise(F.concat(F.lit("."), frac_txt)),
        F.lit(label),
    )
    return F.when(n.isNotNull(), text)


def offset_label(hours: int) -> str:
    """Fixed-offset label for a whole number of hours, e.g. 8 -> ``+08:00``."""
    if hours == 0:
        return "Z"
    sign = "+" if hours > 0 else "-"
    return f"{sign}{abs(hours):02d}:00"


def millis_to_iso(value: Column | str, label: str = "+08:00") -> Column:
    return epoch_to_iso(value, "ms", label)


def micros_to_iso(value: Column | str, label: str = "+08:00") -> Column:
    return epoch_to_iso(value, "us", label)


def nanos_to_iso(value: Column | str, label: str = "+08:00") -> Column:
    return epoch_to_iso(value, "ns", label)


def days_to_iso(value: Column | str) -> Column:
    """Epoch days to ``yyyy-MM-dd`` (proleptic Gregorian)."""
    return F.date_from_unix_date(_col(value).cast("int")).cast("string")


def millis_wall_clock(value: Column | str) -> Column:
    """Epoch milliseconds of a server-local wall clock as ``timestamp_ntz``."""
    return F.timestamp_add("MILLISECOND", _col(value).cast("long"), _epoch_ntz())


def wall_clock_in_zone(wall: Column | str, zone: str) -> Column:
    """Read a ``timestamp_ntz`` wall clock in ``zone`` and return the instant."""
    w = _col(wall)
    frac = (F.date_format(w, "SSSSSS").cast("int") / F.lit(1_000_000)).cast("decimal(9,6)")
    secs = F.second(w).cast("decimal(9,6)") + frac
    return F.make_timestamp(F.year(w), F.month(w), F.dayofmonth(w), F.hour(w), F.minute(w), secs, F.lit(zone))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(_floor_div(F.unix_micros(_col(ts)), 86_400_000_000).cast("int"))


def truncate_utc(ts: Column | str, seconds: int) -> Column:
    """Start of the ``seconds``-long UTC-aligned window holding ``ts``."""
    micros = F.unix_micros(_col(ts))
    width = seconds * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))
