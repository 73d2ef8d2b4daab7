"""Text cleaning expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapmart.config import LOGO_URL_PREFIX, NA_TOKENS, UNICODE_WHITESPACE


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unicode_trim(c) -> Column:
    """Strip leading and trailing Unicode whitespace, no-break space included.

    Spark's ``trim`` only removes U+0020, so this trims the whole whitespace set.
    NULL stays NULL; a value of only whitespace becomes ``''``.

    Searching the whole set is slow, so a column given by name is passed on as it is
    where it begins and ends with visible ASCII characters, as nearly all values do.
    """
    trimmed = F.btrim(_col(c), F.lit(UNICODE_WHITESPACE))
    if not isinstance(c, str):
        return trimmed
    text = F.col(c)
    last = F.right(text, F.lit(1))
    visible = (text >= "!") & (text < "\x7f") & (last >= "!") & (last < "\x7f")
    return F.when(visible, text).otherwise(trimmed)


_LITERALS: dict = {}


def literals(values) -> list[Column]:
    """Literal columns for ``values``, built once per Spark context and reused.

    Wide cleaning passes test every column against the same tokens; reusing the
    literal expressions keeps plan construction cheap.
    """
    from pyspark import SparkContext
    key = (id(SparkContext._active_spark_context), tuple(values))
    if key not in _LITERALS:
        _LITERALS[key] = [F.lit(v) for v in values]
    return _LITERALS[key]


def _token_array(values) -> Column:
    from pyspark import SparkContext
    key = ("array", id(SparkContext._active_spark_context), tuple(values))
    if key not in _LITERALS:
        _LITERALS[key] = F.array(*literals(values))
    return _LITERALS[key]


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def null_if_token(c, tokens=NA_TOKENS) -> Column:
    """NULL where the value is ``''`` or exactly one of the missing-value tokens.

    For a column given by name the test is sent as one SQL expression, which keeps
    plan construction of wide tables cheap; Spark plans it as a hash-set lookup.
    """
    if isinstance(c, str):
        name = "`" + c.replace("`", "``") + "`"
        listed = ", ".join(_sql_string(t) for t in ("", *tokens))
        return F.expr(f"CASE WHEN {name} IN ({listed}) THEN NULL ELSE {name} END")
    listed = _token_array(("", *tokens))
    return F.when(~F.array_contains(listed, c), c)


def null_if_blank(c) -> Column:
    """NULL where the value is ``''``."""
    c = _col(c)
    return F.when(c != "", c)


def first_match(c, pattern: str, group: int = 1) -> Column:
    """The given group of the first match of ``pattern``, or NULL when nothing matches.

    ``regexp_extract`` alone returns ``''`` on no match, which would hide the
    difference between "no match" and "matched an empty group".
    """
    c = _col(c)
    found = F.regexp_extract(c, pattern, group)
    return F.when(found != "", found).when(c.rlike(pattern), F.lit(""))


def piece(c, separator_pattern: str, index: int, limit: int = -1) -> Column:
    """Piece ``index`` (from 0) of ``c`` split on a regex; NULL when there is no such piece."""
    return F.get(F.split(_col(c), separator_pattern, limit), index)


def clean_name(c) -> Column:
    """The first maximal run of non-digit characters, trimmed.

    A digit is any Unicode decimal digit. ``'10 A. Novak'`` gives ``'A. Novak'``,
    ``'Ann 2 Lee'`` gives ``'Ann'`` and ``'123'`` gives NULL.
    """
    return null_if_blank(unicode_trim(F.regexp_extract(_col(c), r"(\P{Nd}+)", 1)))


def repair_logo_url(c, prefix: str = LOGO_URL_PREFIX) -> Column:
    """Remove a non-digit prefix in front of the image number of a logo URL.

    ``<prefix>5/light_30.png`` becomes ``<prefix>5/30.png``; other values are unchanged.
    """
    pattern = "(" + re.escape(prefix) + r"\d+/)\D+(\d+\.png)"
    return F.regexp_replace(_col(c), pattern, "$1$2")


def text_after_tag(c) -> Column:
    """Word characters right after the last ``>`` that follows the first ``<``.

    ``'<span class="pos">ST'`` gives ``'ST'``, ``'<b>ST</b>'`` gives ``''`` and
    text with no tag gives NULL.
    """
    return first_match(c, r"(?s)<.*>([\p{L}\p{Nd}_]*)")


def text_between_tags(c) -> Column:
    """Text between the first two adjacent tags, untrimmed; NULL when there are none.

    ``'<a href="/t/1">South FC</a>'`` gives ``'South FC'``.
    """
    return first_match(c, r"<[^<]*>([^<]*)<[^<]*>")
