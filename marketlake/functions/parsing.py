"""Strict text-to-type parsing that never throws.

A delivered file or a loosely typed column holds text.  A value is accepted
only when its whole text has the expected shape; anything else becomes NULL
so that the row can be kept, dropped or quarantined by the caller.  The shape
check is a regular expression and the conversion is ``try_cast``, so the
result is the same with ANSI mode on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text shapes; \z, unlike $, does not match before a final line break.
INT_PATTERN = r"^-?[0-9]+\z"
SIGNED_INT_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]{0,2})?\z"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DATE_OR_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_int(c) -> Column:
    """Optional minus and ASCII digits within int range, else NULL."""
    c = _col(c)
    return F.when(c.rlike(INT_PATTERN), c.try_cast("int"))


def strict_decimal(c, precision: int = 10, scale: int = 2) -> Column:
    """Digits with an optional dot and up to two decimals, else NULL."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast(f"decimal({precision},{scale})"))


def strict_timestamp(c, allow_date: bool = False) -> Column:
    """'YYYY-MM-DD HH:MM:SS' (or also 'YYYY-MM-DD') on a real calendar day, else NULL."""
    c = _col(c)
    pattern = DATE_OR_TIMESTAMP_PATTERN if allow_date else TIMESTAMP_PATTERN
    return F.when(c.rlike(pattern), c.try_cast("timestamp_ntz"))


def trimmed_int(c) -> Column:
    """Text with surrounding white space removed, as int when it is a signed
    run of ASCII digits within int range ('4.0', 'n/a' and full-width digits
    give NULL)."""
    t = F.regexp_replace(_col(c), r"^\s+|\s+$", "")
    return F.when(t.rlike(SIGNED_INT_PATTERN), t.try_cast("int"))
