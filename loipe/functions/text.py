"""Parse and format numbers, flags and missing values in string columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loipe.codes import NULL_TOKENS
from loipe.functions import ColumnOrName, as_column


def whole(pattern: str) -> str:
    """Anchor a regex to match the entire string; `$` would allow a trailing newline."""
    return rf"^(?:{pattern})\z"


def is_present(text: ColumnOrName) -> Column:
    """Return false for missing-value tokens, null for null input, and true otherwise."""
    return ~as_column(text).isin(*NULL_TOKENS)


def null_if_missing(text: ColumnOrName) -> Column:
    """Replace missing-value tokens with null."""
    text = as_column(text)
    return F.when(is_present(text), text)


def null_if_token(text: ColumnOrName, token: str) -> Column:
    """Replace values equal to `token` with null."""
    return F.nullif(as_column(text), F.lit(token))


def parse_int(text: ColumnOrName, data_type: str = "int") -> Column:
    """Parse an optionally signed integer; null if out of range or malformed ('3.0', ' 3', '=5')."""
    text = as_column(text)
    return F.when(text.rlike(whole("[+-]?[0-9]+")), text.try_cast(data_type))


def parse_unsigned_int(text: ColumnOrName) -> Column:
    """Parse an unsigned integer; null if malformed or out of range."""
    text = as_column(text)
    return F.when(text.rlike(whole("[0-9]+")), text.try_cast("int"))


def place(text: ColumnOrName) -> Column:
    """Parse a finishing place as an unsigned integer of at least 1; null if invalid."""
    text = as_column(text)
    return F.when(text.rlike(whole("0*[1-9][0-9]*")), text.try_cast("int"))


def parse_feed_flag(text: ColumnOrName) -> Column:
    """Parse a feed flag: false for exactly 'False', true for any other string, including 'None'."""
    return as_column(text) != "False"


def parse_boolean(text: ColumnOrName) -> Column:
    """Parse 'true' or 'false' case-insensitively; null for other values."""
    lowercased = F.lower(text)
    return F.when(lowercased == "true", True).when(lowercased == "false", False)


def parse_digit_flag(text: ColumnOrName) -> Column:
    """Parse '1' as true and '0' as false; null for other values."""
    text = as_column(text)
    return F.when(text == "1", True).when(text == "0", False)


def capitalise_flag(text: ColumnOrName) -> Column:
    """Convert boolean strings to the stored 'True'/'False' casing; leave other values unchanged."""
    return F.when(F.lower(text).isin("true", "false"), F.initcap(text)).otherwise(
        as_column(text)
    )


def contains_ignore_case(text: ColumnOrName, substring: str) -> Column:
    """Return whether the text contains `substring`, ignoring case."""
    return F.lower(text).contains(substring.lower())
