"""The two price rules of the search, which disagree on purpose.

``display_price`` is the number shown on cards and averaged: strip any Unicode
white space at both ends, take the first token, read ',' as '.', and take the
longest leading ``digits[.digits]`` match; anything else is 0.

``comparable_price`` is the number the price filter compares: only for text
whose first character is a digit, take everything before the first ordinary
space, keep only digits and points, and read it when it has at most one point;
otherwise NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware white space (covers tab and no-break space); Java's plain \s does not.
_WS = r"(?U)\s"


def strip_unicode(c: Column) -> Column:
    return F.regexp_replace(c, rf"^{_WS}+|{_WS}+$", "")


def leading_number_text(c: Column) -> Column:
    """Leading ``digits[.digits]`` of the first token (',' read as '.'), '' when none."""
    first = F.regexp_extract(strip_unicode(c), r"(?U)^\S*", 0)
    return F.regexp_extract(F.translate(first, ",", "."), r"^([0-9]+\.?[0-9]*)", 1)


def display_price(c: Column) -> Column:
    """Shown price as DOUBLE; 0 for NULL, blank or unparseable text."""
    num = leading_number_text(c)
    return F.coalesce(F.when(num != "", num.try_cast("double")), F.lit(0.0))


def has_display_price(c: Column) -> Column:
    """True when the text has a leading number in its first token."""
    return F.coalesce(leading_number_text(c) != "", F.lit(False))


def comparable_price(c: Column) -> Column:
    """Filter price as DOUBLE, NULL unless the text starts with a digit and cleans to a number."""
    token = F.substring_index(c, " ", 1)
    cleaned = F.regexp_replace(token, r"[^0-9.]", "")
    ok = c.rlike(r"^[0-9]") & cleaned.rlike(r"^[0-9]*\.?[0-9]*$") & cleaned.rlike(r"[0-9]")
    return F.when(ok, cleaned.try_cast("double"))
