"""Text clean-up as column expressions.

Message producers in this domain are JVM programs, so lines follow Java's
``String.trim`` (drop every character at or below U+0020 at both ends) and
``String.split`` (trailing empty fields vanish).  Spark's own ``trim`` strips
only spaces and its ``split`` keeps trailing empties, so both are spelled out
here with built-in string functions that stay inside whole-stage code
generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Java's String.trim removes: U+0000 through U+0020.
_LOW = r"\x00-\x20"
_LOW_CHARS = "".join(chr(i) for i in range(0x21))
# The six whitespace characters of Java's regex class \s.
WHITESPACE_RUN = r"[ \t\n\x0B\f\r]+"


def java_trim(c: Column) -> Column:
    """Strip characters at or below U+0020 from both ends."""
    return F.btrim(c, F.lit(_LOW_CHARS))


def is_blank(c: Column) -> Column:
    """True for null text or text made only of characters at or below U+0020."""
    return c.isNull() | ~c.rlike(rf"[^{_LOW}]")


def split_fields(c: Column, sep: str = ",") -> Column:
    """Trim, then split on ``sep`` dropping trailing empty fields (Java semantics)."""
    trimmed = java_trim(c)
    q = "\\" + sep if sep in r".^$|?*+()[]{}\\" else sep
    return F.split(F.regexp_replace(trimmed, f"(?:{q})+$", ""), q, -1)


def whitespace_tokens(c: Column) -> Column:
    """Tokens of a line: trim, then split on runs of Java whitespace."""
    return F.split(java_trim(c), WHITESPACE_RUN, -1)


def word_char_tokens(c: Column) -> Column:
    """Maximal runs of ASCII letters, digits and underscore, in order.

    Accented, CJK and full-width letters separate tokens, as in a Java ``\\W+``
    split; empty tokens never appear.
    """
    return F.regexp_extract_all(c, F.lit(r"[A-Za-z0-9_]+"), 0)


def replace_all(c: Column, pattern: str, replacement: str) -> Column:
    """Replace every match of a Java regular expression."""
    return F.regexp_replace(c, pattern, replacement)


def find_all(c: Column, pattern: str, group: int = 0) -> Column:
    """Every non-overlapping match (or capture ``group``) left to right; [] when none."""
    return F.regexp_extract_all(c, F.lit(pattern), group)


def normalize_newlines(c: Column) -> Column:
    """CRLF to LF, then each remaining lone CR to LF."""
    return F.regexp_replace(c, "\r\n?", "\n")
