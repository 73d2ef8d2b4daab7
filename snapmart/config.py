"""Constants shared by the cleaning job and the warehouse."""

# Text values that the rating files use for "missing". A stored value equal to one of
# these (or the empty string) is read as NULL. Matching is exact and case-sensitive.
NA_TOKENS = ("N/A", "n/a", "NA", "<NA>", "#N/A", "NULL", "null", "NaN", "nan", "None")

# Characters removed by the Unicode trim: every character for which Python's
# str.isspace() is true (Unicode White_Space plus the ASCII information separators).
UNICODE_WHITESPACE = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())

# Prefix of club logo URLs in the rating files; the logo repair only touches URLs
# under it.
LOGO_URL_PREFIX = "https://media.fieldstat.test/teams/"

# English month abbreviations accepted in join dates such as "Jul 1, 2004".
MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

# Unit conversion factors used by the height and weight parsers.
CM_PER_FOOT = 30.48
CM_PER_INCH = 2.54
KG_PER_POUND = 0.453

# Money suffix multipliers.
MILLION = 1_000_000.0
THOUSAND = 1_000.0

# Row-count ceiling under which a lookup side may be broadcast. Above it, joins
# fall back to a shuffle join (with adaptive skew handling).
BROADCAST_MAX_ROWS = 2_000_000
