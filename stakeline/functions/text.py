"""Column expressions for normalizing and matching headers, names and free text."""

import re
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    upper,
)

# All characters with the Unicode White_Space property. Spark's default trim only removes spaces.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Legal entity suffixes that companies include inconsistently across filings.
LEGAL_FORMS = ("llc", "inc", "lp", "ltd", "corp")


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace, including tabs and non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def first_word(text: Column | str) -> Column:
    """Return the first whitespace-delimited word, or null if there is none."""
    return regexp_substr(text, lit(f"[^{WHITE_SPACE}]+"))


def category_label(text: Column | str) -> Column:
    """Return a trimmed, uppercase grouping label, or ``UNKNOWN`` for null or blank text."""
    return coalesce(nullif(upper(strip(text)), lit("")), lit("UNKNOWN"))


def snake_case(header: Column | str) -> Column:
    """The column name for a raw header: ``Percent Ownership (%)`` gives ``percent_ownership``."""
    words = regexp_extract_all(header, lit(r"[\p{L}\p{N}_]+"), 0)
    return lower(regexp_replace(array_join(words, "_"), "_{2,}", "_"))


def snake_case_name(header: str) -> str:
    """Convert a schema field name to snake case, as :func:`snake_case` does for column values."""
    return re.sub("_{2,}", "_", "_".join(re.findall(r"\w+", header))).lower()


def tokenize_words(text: Column | str) -> Column:
    """Split text into lowercase tokens of Unicode letters and numbers."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)


def name_key(name: Column | str) -> Column:
    """Lowercase an owner name and remove punctuation and its legal suffix; null if empty."""
    suffix_pattern = rf"(?:\A| )(?:{'|'.join(LEGAL_FORMS)})\z"
    return nullif(
        regexp_replace(array_join(tokenize_words(name), " "), suffix_pattern, ""),
        lit(""),
    )


def flag_keywords(text: Column | str, phrases: Iterable[str]) -> Column:
    """Check whether any phrase is a case-insensitive substring of the text. False for null text."""
    lower_text = lower(text)
    has_match = reduce(
        or_, (lower_text.contains(phrase.lower()) for phrase in phrases), lit(False)
    )
    return coalesce(has_match, lit(False))
