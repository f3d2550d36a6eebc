"""Text cleaning used by the staging layer."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_text(c: Column) -> Column:
    """Trim U+0020 spaces at both ends; an empty result becomes NULL.

    Tabs, non-breaking spaces and other white space are kept on purpose: the
    warehouse only forgives padding with plain spaces.
    """
    return F.nullif(F.trim(c), F.lit(""))


def clean_code(c: Column) -> Column:
    """:func:`clean_text`, then upper case (statuses, methods, states)."""
    return F.upper(clean_text(c))


def rstrip_spaces(c: Column) -> Column:
    """Drop trailing U+0020 spaces, as a fixed-width character column stores text."""
    return F.rtrim(c)
