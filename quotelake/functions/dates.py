"""Trading dates from vendor timestamp text, and the text forms used by older lake readers.

The vendor writes a bar's time as exchange-local text such as ``2024-01-02 00:00:00+05:30``.
The trading date is the written calendar date.  Converting the instant to UTC would move an
exchange-local midnight east of Greenwich onto the previous day, so the date part of the text
is parsed instead, which is also independent of the session time zone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO date, optionally followed by a time (minutes, seconds, fraction) and a UTC offset.
READABLE_DATE_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}"
    r"([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?\s?(Z|[+-]\d{2}(:?\d{2})?)?)?$"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trading_date(text: Column | str) -> Column:
    """The calendar date written in ``text``, or NULL when the text is not a real ISO date.

    Empty text, ``N/A``, ``31/12/2025``, ``2025-02-30`` and month 13 all give NULL.
    """
    text = _col(text)
    return F.when(
        text.rlike(READABLE_DATE_PATTERN),
        F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"),
    )


def is_readable_date(text: Column | str) -> Column:
    """True when ``text`` names a real calendar day; false (never NULL) otherwise."""
    return trading_date(text).isNotNull()


def date_text(d: Column | str) -> Column:
    """``YYYY-MM-DD`` text of a date."""
    return F.date_format(_col(d), "yyyy-MM-dd")


def timestamp_text(ts: Column | str) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` text of a timestamp, whole seconds."""
    return F.date_format(_col(ts), "yyyy-MM-dd HH:mm:ss")


def wall_clock(ts: datetime) -> Column:
    """A ``TIMESTAMP_NTZ`` literal of the wall-clock time ``ts`` (whole seconds).

    Built from text, so neither the Python process's zone nor the session time zone can
    shift it, as they would for a literal made from a ``datetime`` and then cast.
    """
    return F.lit(ts.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
