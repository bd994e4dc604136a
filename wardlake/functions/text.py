"""Text standardization. Trimming removes leading and trailing spaces but preserves tabs and non-breaking spaces."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    isnotnull,
    lower,
    regexp_replace,
    translate,
    trim,
    upper,
)

# Maps accented lowercase Latin, Greek and Cyrillic letters to their base letters.
_UNACCENTED_LETTERS = {
    letter: parts[0]
    for letter in map(chr, [*range(0x00C0, 0x0500), *range(0x1E00, 0x1F00)])
    if letter.islower() and len(parts := unicodedata.normalize("NFD", letter)) > 1
}


def is_not_blank(text: Column | str) -> Column:
    """Return a condition that is false for null, empty and space-only strings."""
    return isnotnull(text) & (trim(text) != "")


def upper_trimmed(text: Column | str) -> Column:
    return upper(trim(text))


def lower_trimmed(text: Column | str) -> Column:
    return lower(trim(text))


def normalize_for_matching(text: Column | str) -> Column:
    """Lowercase the text, strip accents and keep only letters and digits. Intended for matching, not storage."""
    unaccented = translate(
        lower(text), "".join(_UNACCENTED_LETTERS), "".join(_UNACCENTED_LETTERS.values())
    )
    return regexp_replace(
        unaccented, r"[^\p{L}\p{M}\p{N}]|\p{InCombiningDiacriticalMarks}", ""
    )
