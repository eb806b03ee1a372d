"""Column expressions that read numbers written as text.

Only plain and exponent numbers are read, so ``NaN``, ``Infinity`` and Java's ``1d``
suffixes are unreadable.  Values that are rounded go through ``DECIMAL``, so that this
is done half-up on the exact decimal value; others are read as doubles of any size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from issuer_registry.functions.text import _c, strip_ws
from issuer_registry.rules import UNIT_MULTIPLIERS

_DECIMAL = "decimal(38,12)"
_PLAIN_NUMBER = r"\A[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def read_decimal(col: Column | str) -> Column:
    """Text as an exact decimal; null when it is not a plain or exponent number."""
    return strip_ws(col).try_cast(_DECIMAL)


def read_double(col: Column | str) -> Column:
    """Text as a double; null when it is not a plain or exponent number."""
    text = strip_ws(col)
    return F.when(text.rlike(_PLAIN_NUMBER), text.try_cast("double"))


def parse_share_amount(col: Column | str) -> Column:
    """Holder share count: commas removed, read as a number, null when unreadable."""
    return read_double(F.regexp_replace(_c(col), ",", ""))


def parse_stake(col: Column | str, places: int = 8, as_fraction: bool = True) -> Column:
    """Holder stake from percent text: ``%`` removed, divided by 100 and rounded half-up.

    With ``as_fraction=False`` the percent itself is returned, unrounded.
    """
    text = F.regexp_replace(_c(col), "%", "")
    if not as_fraction:
        return read_double(text)
    return F.round(read_decimal(text) / F.lit(100), places).cast("double")


def percent_to_fraction(col: Column | str, places: int = 5) -> Column:
    """A percent (a double) as a fraction rounded half-up on its decimal value."""
    value = _c(col).cast(_DECIMAL)
    return F.round(value / F.lit(100), places).cast("double")


def parse_locale_number(col: Column | str) -> Column:
    """Number whose thousands and decimal marks may be ``.`` or ``,``; null when unreadable.

    The first rule that applies: with both marks the dots group thousands and
    the comma is the decimal mark; with only dots and exactly three characters
    after the last dot, the dots group thousands; with only commas, commas are
    the decimal mark; otherwise the text is read as it is.
    """
    t = strip_ws(col)
    has_dot = F.instr(t, ".") > 0
    has_comma = F.instr(t, ",") > 0
    after_last_dot = F.length(F.substring_index(t, ".", -1))
    normalised = (
        F.when(has_dot & has_comma, F.translate(F.regexp_replace(t, r"\.", ""), ",", "."))
        .when(has_dot & (after_last_dot == 3), F.regexp_replace(t, r"\.", ""))
        .when(has_comma & ~has_dot, F.translate(t, ",", "."))
        .otherwise(t)
    )
    return read_double(normalised)


def unit_multiplier(col: Column | str) -> Column:
    """Multiplier of a subsidiary asset value from its unit word; 1 for any other word."""
    mapping = F.create_map(*[x for k, v in UNIT_MULTIPLIERS.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(mapping, F.lower(strip_ws(col))), F.lit(1.0))


def plain_decimal(col: Column | str, places: int = 8) -> Column:
    """A double as text with ``places`` decimals (half-even) and no trailing zeros or exponent."""
    text = F.bround(_c(col).cast("decimal(38,18)"), places).cast(f"decimal(38,{places})").cast("string")
    return F.regexp_replace(F.regexp_replace(text, r"0+$", ""), r"\.$", "")
