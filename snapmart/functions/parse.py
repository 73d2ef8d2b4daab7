"""Parsers from scraped text to typed values.

Each parser gives NULL for input it cannot read instead of failing the job, so one
odd cell never stops a run over billions of rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapmart.config import (
    CM_PER_FOOT, CM_PER_INCH, KG_PER_POUND, MILLION, MONTH_ABBREVIATIONS, THOUSAND,
)
from snapmart.functions.text import _col, null_if_token, piece, unicode_trim

_DECIMAL = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def parse_integer(c, type_name: str = "int") -> Column:
    """Whole-number text (optional sign, surrounding spaces) as an integer, else NULL."""
    return _col(c).try_cast(type_name)


def parse_decimal(c) -> Column:
    """Decimal text (optionally with an exponent) as a double, else NULL."""
    c = _col(c)
    return F.when(c.rlike(_DECIMAL), c.try_cast("double"))


def parse_money(c) -> Column:
    """Euro amounts such as ``'€1.5M'``, ``'€575K'`` or ``'€500'`` as doubles.

    Every ``€``, ``M`` and ``K`` is removed and the rest read as a number, then scaled
    by a million if the text held ``M``, else by a thousand if it held ``K``. Suffixes
    are case-sensitive. The product is the plain double product, so ``'€4.1M'`` is
    4099999.9999999995.
    """
    c = _col(c)
    amount = parse_decimal(F.translate(c, "€MK", ""))
    scale = (F.when(c.contains("M"), F.lit(MILLION))
             .when(c.contains("K"), F.lit(THOUSAND))
             .otherwise(F.lit(1.0)))
    return amount * scale


def split_work_rate(c) -> tuple[Column, Column]:
    """Attack and defence parts of ``'High/ Low'``: pieces 0 and 1 split at ``'/ '``.

    Each piece is trimmed and is NULL when empty or a missing-value token.
    """
    parts = [null_if_token(unicode_trim(piece(c, "/ ", i))) for i in (0, 1)]
    return parts[0], parts[1]


def body_label(c) -> Column:
    """Body-type label before the first ``'('``, keeping the space before it.

    ``'Normal (170-185)'`` gives ``'Normal '``; this raw label is what rare-label
    counting uses.
    """
    return F.substring_index(_col(c), "(", 1)


def body_type_label(c) -> Column:
    """Body-type label with trailing whitespace removed: ``'Normal (170-185)'`` -> ``'Normal'``."""
    return unicode_trim(body_label(c))


def height_range(c) -> Column:
    """Text after the first ``'('`` up to a second one, trailing ``')'`` removed; NULL without ``'('``."""
    c = _col(c)
    inner = piece(c, r"\(", 1)
    return F.when(c.contains("("), F.rtrim(inner, F.lit(")")))


def range_bounds(c) -> tuple[Column, Column]:
    """Lower and upper bounds of ``'170-185'``, ``'185+'`` (no upper) or ``'170-'`` (no lower)."""
    c = _col(c)
    first = parse_integer(piece(c, "[+-]", 0))
    second = parse_integer(piece(c, "[+-]", 1))
    upper_only = c.endswith("-")
    lower = F.when(~upper_only, first)
    upper = F.when(upper_only, first).otherwise(second)
    return lower, upper


def parse_joined_date(c) -> Column:
    """``'Jul 1, 2004'`` or ``'2004-07-01'`` as a date; any other text or an impossible date is NULL."""
    c = _col(c)
    months = "|".join(MONTH_ABBREVIATIONS)
    written = c.rlike(f"^({months}) [0-9]{{1,2}}, [0-9]{{4}}$")
    iso = c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    return (F.when(written, F.try_to_date(c, "MMM d, yyyy"))
            .when(iso, F.try_to_date(c, "yyyy-MM-dd")))


def contract_year(c) -> Column:
    """The first run of four decimal digits as an int: ``'Jun 30, 2022'`` -> 2022."""
    c = _col(c)
    return F.regexp_extract(c, "([0-9]{4})", 1).try_cast("int")


def height_to_cm(c) -> Column:
    """Whole centimetres from ``'180cm'`` or feet and inches such as ``"6'2"``.

    Feet and inches convert as ``feet * 30.48 + inches * 2.54`` in double and are
    truncated; missing inches count 0 and a trailing ``'"'`` is ignored. Other units
    give NULL.
    """
    c = _col(c)
    cm = parse_integer(F.replace(c, F.lit("cm"), F.lit("")))
    feet = parse_integer(piece(c, "'", 0, 2))
    inch_text = F.regexp_replace(piece(c, "'", 1, 2), '"$', "")
    inches = F.when(inch_text == "", F.lit(0)).otherwise(parse_integer(inch_text))
    imperial = (feet * F.lit(CM_PER_FOOT) + inches * F.lit(CM_PER_INCH)).try_cast("int")
    return F.when(c.contains("cm"), cm).when(c.contains("'"), imperial)


def weight_to_kg(c) -> Column:
    """Whole kilograms from ``'70kg'`` or pounds such as ``'154lbs'`` (times 0.453, truncated)."""
    c = _col(c)
    kg = parse_integer(F.replace(c, F.lit("kg"), F.lit("")))
    pounds = parse_integer(F.replace(c, F.lit("lbs"), F.lit("")))
    return (F.when(c.contains("kg"), kg)
            .when(c.contains("lbs"), (pounds * F.lit(KG_PER_POUND)).try_cast("int")))


def yes_no_to_bool(c, strict: bool = False) -> Column:
    """False for exactly ``'No'`` or ``''``; true for anything else, NULL included.

    With ``strict`` only ``'Yes'`` and ``'No'`` are read, and anything else is NULL.
    """
    c = _col(c)
    if strict:
        return F.when(c == "Yes", F.lit(True)).when(c == "No", F.lit(False))
    return F.coalesce(~c.isin("No", ""), F.lit(True))


def jersey_to_int(c) -> Column:
    """A whole decimal number as an int (``'7.0'`` -> 7); fractions and junk give NULL."""
    x = parse_decimal(c)
    whole = (x % 1 == 0) & (F.abs(x) <= F.lit(2147483647.0))
    return F.when(whole, x.cast("int"))
