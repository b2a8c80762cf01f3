"""Normalization and tokenization for matching names and other text."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    btrim,
    coalesce,
    concat,
    length,
    lit,
    lower,
    ltrim,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    translate,
    trim,
    unhex,
    when,
)

# Every character with the Unicode property White_Space.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Words that describe a business's legal form rather than its identity.
TRUSTEE_PREFIX = "the trustee for"
LEGAL_FORM_WORDS = ("pty", "proprietary", "ltd", "limited", "inc", "incorporated", "co")


def normalized(text: Column | str) -> Column:
    """Trim spaces and lowercase the text. All keys are compared in this form."""
    return lower(trim(text))


def stripped(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; null becomes an empty string."""
    return coalesce(btrim(text, lit(WHITESPACE)), lit(""))


def has_text(text: Column | str) -> Column:
    """Check whether the text contains a non-space character; false for null."""
    return coalesce(trim(text) != "", lit(False))


def words(text: Column | str) -> Column:
    """Extract lowercase alphanumeric tokens, in order."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{Nd}]+"), 0)


def extract_alpha_tokens(text: Column | str) -> Column:
    """Extract lowercase tokens of two or more letters, excluding digits."""
    return regexp_extract_all(lower(text), lit(r"\p{L}{2,}"), 0)


def unaccented(text: Column) -> Column:
    """Replace each accented Latin letter with its base letter."""
    accent_map = {
        letter: unicodedata.normalize("NFD", letter)[0]
        for letter in map(chr, range(0xC0, 0x180))
    }
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, text).otherwise(
        translate(text, "".join(accent_map), "".join(accent_map.values()))
    )


def core_name(name: Column | str) -> Column:
    """Normalize a business name and strip its trustee prefix and legal-form suffixes."""
    prefix_pattern = f"^ {TRUSTEE_PREFIX}(?= |$)"
    suffix_pattern = f"(?: (?:{'|'.join(LEGAL_FORM_WORDS)})(?= |$))++$"
    padded_name = concat(lit(" "), array_join(words(name), " "))
    return ltrim(regexp_replace(padded_name, f"{prefix_pattern}|{suffix_pattern}", ""))


def compact_name(name: Column | str) -> Column:
    """Return the core name without spaces, as it would appear in a hostname."""
    return replace(core_name(name), lit(" "))


def trigrams(text: Column | str) -> Column:
    """Return the distinct character trigrams; empty for text shorter than three code points."""
    return array_distinct(regexp_extract_all(text, lit("(?s)(?=(...))."), 1))


def digest(text: Column | str) -> Column:
    """Return the SHA-256 digest, a fixed-size key that avoids copying the text into every derived row."""
    return unhex(sha2(text, 256))
