"""Column expressions: every function takes and returns a ``pyspark.sql.Column``.

All of them are built-in Spark expressions, so they run inside whole-stage code
generation with no Python in the data path.
"""

from snapmart.functions.text import (
    clean_name, first_match, null_if_blank, null_if_token, piece, repair_logo_url,
    text_after_tag, text_between_tags, unicode_trim,
)
from snapmart.functions.parse import (
    body_label, body_type_label, contract_year, height_range, height_to_cm,
    jersey_to_int, parse_decimal, parse_integer, parse_joined_date, parse_money,
    range_bounds, split_work_rate, weight_to_kg, yes_no_to_bool,
)

__all__ = [
    "body_label", "body_type_label", "clean_name", "contract_year", "first_match",
    "height_range", "height_to_cm", "jersey_to_int", "null_if_blank",
    "null_if_token", "parse_decimal", "parse_integer", "parse_joined_date",
    "parse_money", "piece", "range_bounds", "repair_logo_url", "split_work_rate",
    "text_after_tag", "text_between_tags", "unicode_trim", "weight_to_kg",
    "yes_no_to_bool",
]
