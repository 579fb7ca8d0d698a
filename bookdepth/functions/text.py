"""Text rendering and symbol matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fixed(value: Column, places: int) -> Column:
    """Java ``%.Nf``: half-up rounding of the shortest decimal text of the double.

    ``format_string`` runs Java's formatter, so NaN prints as ``NaN``,
    infinities as ``Infinity`` / ``-Infinity`` and a small negative keeps its
    sign (``-0.000000``).
    """
    return F.format_string(f"%.{places}f", value)


def symbol_key(text: Column) -> Column:
    """A typed symbol as the store keys it: full Unicode upper case, untrimmed.

    Java's upper-casing maps ``ß`` to ``SS`` and dotless ``ı`` to ``I`` and
    keeps full-width letters full-width.
    """
    return F.upper(text)


def _two(n: Column) -> Column:
    return F.lpad(n.cast("string"), 2, "0")


def utc_hour(epoch_ms: Column) -> Column:
    """``yyyy-MM-dd--HH`` label of the UTC hour of an epoch-millisecond time.

    Built from epoch arithmetic (a date from the day number, the hour from the
    remainder), so it does not depend on the session time zone. Times outside
    the years 1 to 9999 have no label.
    """
    number = F.floor(epoch_ms / 86_400_000)
    day = F.date_from_unix_date(F.when(number.between(-719_162, 2_932_896), number).cast("int"))
    hour = F.pmod(F.floor(epoch_ms / 3_600_000), F.lit(24))
    return F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit("--"), _two(hour))


def utc_hour_of_ts(ts: Column) -> Column:
    return utc_hour(F.floor(F.unix_micros(ts) / 1000))


def utc_time_of_day(epoch_ms: Column) -> Column:
    """``HH:mm:ss`` of an epoch-millisecond time in UTC, independent of the session time zone."""
    seconds = F.floor(epoch_ms / 1000)
    return F.concat_ws(":", _two(F.pmod(F.floor(seconds / 3600), F.lit(24))),
                       _two(F.pmod(F.floor(seconds / 60), F.lit(60))), _two(F.pmod(seconds, F.lit(60))))


def hour_label_epoch_hours(label: Column) -> Column:
    """Whole hours since the epoch of a ``yyyy-MM-dd--HH`` label; null when it is not one."""
    shaped = label.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}--[0-9]{2}$")
    day = F.try_to_date(F.substring(label, 1, 10), "yyyy-MM-dd")
    hour = F.substring(label, 13, 2).try_cast("int")
    ok = shaped & day.isNotNull() & (F.date_format(day, "yyyy-MM-dd") == F.substring(label, 1, 10)) & (hour < 24)
    return F.when(ok, F.unix_date(day).cast("long") * 24 + hour)


def utc_instant(epoch_ms: int) -> Column:
    """A timestamp literal for an epoch-millisecond instant."""
    return F.timestamp_micros(F.lit(epoch_ms * 1000))
