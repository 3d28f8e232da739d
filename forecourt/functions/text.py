"""SQL string expressions with consistent handling of Unicode whitespace."""

from collections.abc import Iterable

from forecourt.functions.sql import literal

UNKNOWN = "unknown"
VIN_LENGTH = 17

# The code points that have the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: str) -> str:
    """Strip leading and trailing whitespace; Spark's ``trim`` removes only U+0020."""
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def normalise(text: str) -> str:
    """Strip and lowercase text so that category values can be compared."""
    return f"lower({strip(text)})"


def is_blank(text: str) -> str:
    """Check whether the text is empty or contains only whitespace."""
    return f"({strip(text)} = '')"


def null_to_unknown(text: str) -> str:
    """Replace null with 'unknown'."""
    return f"coalesce({text}, {literal(UNKNOWN)})"


def empty_to_unknown(text: str) -> str:
    """Replace null or an empty string with 'unknown'."""
    return f"if({text} != '', {text}, {literal(UNKNOWN)})"


def keep_alphanumeric(text: str) -> str:
    """Remove all characters except Unicode letters and decimal digits."""
    return rf"regexp_replace({text}, r'[^\p{{L}}\p{{Nd}}]+', '')"


def canonical_vin(vin: str) -> str:
    """Strip and uppercase a VIN to remove data entry differences in padding and case."""
    return f"upper({strip(vin)})"


def is_valid_vin(vin: str) -> str:
    """Check that a canonical VIN has the expected length and is not one repeated character."""
    placeholder = f"repeat(left({vin}, 1), {VIN_LENGTH})"
    return f"(length({vin}) = {VIN_LENGTH} AND {vin} != {placeholder})"


def contains_any_phrase(text: str, phrases: Iterable[str]) -> str:
    """Check for any of the phrases, ignoring case and allowing any whitespace between words.

    Phrases must consist of plain words, as they are not regex-escaped.
    """
    pattern = "|".join(r"\p{IsWhite_Space}+".join(phrase.split()) for phrase in phrases)
    return f"({text} RLIKE {literal('(?i)' + pattern)})"


def extract_dollar_amounts(text: str) -> str:
    """Extract the digits and commas directly after each '$' into an array of strings."""
    return rf"regexp_extract_all({text}, r'\$([0-9][0-9,]*)', 1)"
