"""Strict ISO-8601 parsing and calendar-month helpers.

Spark's own string casts are lenient (``2026`` or ``2026-01-03 junk`` cast to a
date), so every parser here checks the text's shape first and only then casts a
canonical form.  Text without a zone is read as UTC whatever the session zone.
All calendar helpers assume the session time zone is UTC, which
:func:`careledger.session.configure` sets.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 shapes accepted for dates: extended (2026-01-05) or basic (20260105).
_DATE = r"(?:\d{4}-\d{2}-\d{2}|\d{8})"
# Times: HH, HH:MM, HH:MM:SS with an optional fraction, or the basic HHMM[SS].
_TIME = r"(?:\d{2}(?::\d{2}(?::\d{2}(?:[.,]\d{1,9})?)?)?|\d{4}(?:\d{2}(?:[.,]\d{1,9})?)?)"
# Zones: Z, +HH, +HH:MM or +HHMM.
_ZONE = r"(?:Z|[+-]\d{2}(?::?\d{2})?)"
_TIMESTAMP_SHAPE = rf"^{_DATE}(?:[T ]{_TIME}{_ZONE}?)?\z"
# The usual form, which casts as it is.
USUAL_TIMESTAMP = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?(?:Z|[+-]\d{2}:\d{2})"


def parse_iso_timestamp(s: Column) -> Column:
    """ISO-8601 text to a UTC timestamp; NULL when the text is not ISO-8601.

    Accepts a date alone, a date and time separated by ``T`` or a space, an
    optional fraction (``.`` or ``,``) and an optional zone (``Z``, ``+05``,
    ``+05:00``, ``-0500``); basic forms (``20260105T101530Z``) too.  A
    zone-less value is read in the session zone, which the warehouse sets to
    UTC.  Impossible calendar values give NULL.

    The shape is checked first; text in another than the usual form is then
    rewritten to the extended one by a chain of replacements, each applied
    once, and all is cast natively.
    """
    x = F.regexp_replace(s, r"^(\d{4})(\d{2})(\d{2})", "$1-$2-$3")
    x = F.regexp_replace(x, r"^(.{10}[T ])(\d{2})(\d{2})(\d{2})", "$1$2:$3:$4")
    x = F.regexp_replace(x, r"^(.{10}[T ])(\d{2})(\d{2})(?![\d:])", "$1$2:$3")
    x = F.regexp_replace(x, r",(\d)", ".$1")
    return F.when(s.rlike(rf"^{USUAL_TIMESTAMP}\z"), s).when(s.rlike(_TIMESTAMP_SHAPE), x).try_cast("timestamp")


def parse_iso_date(s: Column) -> Column:
    """``YYYY-MM-DD`` or ``YYYYMMDD`` text to a date; NULL for any other text or an impossible day."""
    extended = F.regexp_replace(s, r"^(\d{4})(\d{2})(\d{2})$", "$1-$2-$3")
    return F.when(s.rlike(r"^\d{4}-\d{2}-\d{2}\z"), s).when(s.rlike(r"^\d{8}\z"), extended).try_cast("date")


def month_start(c: Column) -> Column:
    """First day of the UTC calendar month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(c), "month")


def cutoff_for(month: Column) -> Column:
    """Exclusive end of a patient month: its start plus one calendar month."""
    return F.add_months(month, 1)
