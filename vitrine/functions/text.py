"""Text rules: missing values and one-way pseudonyms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marker that replaces a missing personal value.
MISSING_MARKER = "nao_informado"

# Text that the shop's exports use for a missing value, compared exactly.
MISSING_TOKENS = (
    "nan", "NaN", "-nan", "-NaN", "NA", "N/A", "n/a", "#N/A", "#N/A N/A", "#NA",
    "<NA>", "NULL", "null", "None", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Every Unicode white-space character (tab, line breaks, no-break space and
# the wide spaces), written as one character class that both Java and RE2 read.
WHITESPACE_CLASS = (
    r"[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
BLANK_PATTERN = "^" + WHITESPACE_CLASS + "*$"

PSEUDONYM_LENGTH = 12


def is_missing_token(col: Column) -> Column:
    """True when the text is exactly one of the missing-value tokens."""
    return col.isin(*MISSING_TOKENS)


def is_blank(col: Column) -> Column:
    """True for NULL, empty or white-space-only text."""
    return col.isNull() | col.rlike(BLANK_PATTERN)


def is_missing(col: Column) -> Column:
    """NULL, blank or a missing-value token."""
    return is_blank(col) | is_missing_token(col)


def pseudonym(col: Column, length: int = PSEUDONYM_LENGTH, salt: str = "") -> Column:
    """First `length` hex digits of SHA-256 over the UTF-8 text, or the marker.

    The value is hashed exactly as given: no trimming, case folding or Unicode
    normalization. A salt, when given, is prepended before hashing.
    """
    text = F.concat(F.lit(salt), col) if salt else col
    hashed = F.substring(F.sha2(text, 256), 1, length)
    return F.when(is_missing(col), F.lit(MISSING_MARKER)).otherwise(hashed)


def is_known_customer(col: Column) -> Column:
    """A customer id that is neither NULL nor the missing marker."""
    return col.isNotNull() & (col != F.lit(MISSING_MARKER))
