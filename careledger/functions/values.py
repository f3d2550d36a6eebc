"""Typed-value rules for feeds, surrogate keys and exact ratios."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal text: optional sign, digits with an optional fraction, optional exponent.
_DECIMAL_SHAPE = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def strict_boolean(c: Column) -> Column:
    """``true`` or ``false`` in any case, ignoring surrounding white space; otherwise NULL."""
    word = F.lower(c)
    norm = F.lower(F.regexp_replace(c, r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z", ""))
    # Words without white space around them, the usual case, are told apart before any replacement.
    return F.when(word.isin("true", "false"), word == "true").when(norm == "true", F.lit(True)).when(norm == "false", F.lit(False))


def typed_decimal(c: Column, precision: int = 12, scale: int = 2) -> Column:
    """Decimal text to ``decimal(precision, scale)``; NULL when malformed or too large."""
    return F.when(c.rlike(_DECIMAL_SHAPE), F.trim(c).try_cast(f"decimal({precision},{scale})"))


def surrogate_key(*parts: Column, null_token: str | None = None) -> Column:
    """Lower-case hex MD5 of the parts joined by ``|``.

    Dates must already be ``yyyy-MM-dd`` text.  Without ``null_token`` a NULL
    part is skipped (so keys can collide); with it, NULL parts become the token.
    """
    if null_token is not None:
        parts = tuple(F.coalesce(p.cast("string"), F.lit(null_token)) for p in parts)
    return F.md5(F.concat_ws("|", *[p.cast("string") for p in parts]))


def ratio(numerator: Column, denominator: Column, scale: int, factor: int = 1) -> Column:
    """Exact ``factor * numerator / denominator`` rounded half away from zero.

    Integers are widened to decimals before dividing, so no binary floating
    point is involved.  A zero or NULL denominator gives NULL.  The result is
    ``decimal(24, scale)``.
    """
    num = numerator.cast("decimal(20,0)") * F.lit(factor).cast("decimal(5,0)")
    quotient = F.try_divide(num, denominator.cast("decimal(20,0)"))
    return F.round(quotient, scale).cast(f"decimal(24,{scale})")


def distinct_numbers(number: str, counts: Column) -> Column:
    """How many different values a column of one bitmap bucket has in rows where ``counts`` holds.

    Bitmaps are merged before the shuffle, so no row travels by itself.
    """
    return F.bitmap_count(F.bitmap_construct_agg(F.when(counts, F.bitmap_bit_position(number))))
