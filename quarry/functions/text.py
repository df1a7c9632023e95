"""Column expressions for text: stripping, word counts, tokens, normalisation.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.isspace() understands it: the ASCII
# controls 9-13 and 28-31, the blank, NEL and every separator (category Z).
WS_CLASS = r"[\x09-\x0D\x1C-\x20\x85\p{Z}]"
NON_WS_RUN = r"[^\x09-\x0D\x1C-\x20\x85\p{Z}]+"
WS_CHARS = "".join(map(chr, [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                             0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
WS_RUN = WS_CLASS + "+"

# A token is a maximal run of ASCII letters, digits and non-ASCII characters.
# The pattern is applied after ASCII letters are lower-cased.
TOKEN_PATTERN = r"[a-z0-9\x{80}-\x{10FFFF}]+"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (tabs and newlines too)."""
    return F.btrim(col_(c), F.lit(WS_CHARS))


def word_count(c: Column | str) -> Column:
    """Number of maximal runs of non-white-space characters."""
    return F.regexp_count(col_(c), F.lit(NON_WS_RUN)).cast("int")


def ascii_lower(c: Column | str) -> Column:
    """Lower-case ASCII letters only; other characters keep their case.

    A text of ASCII characters alone takes the much faster ``lower``.
    """
    c = col_(c)
    return F.when(F.octet_length(c) == F.length(c), F.lower(c)).otherwise(F.translate(c, _UPPER, _LOWER))


def tokens(c: Column | str) -> Column:
    """Array of tokens of a text, ASCII letters lower-cased, in order."""
    return F.regexp_extract_all(ascii_lower(col_(c)), F.lit(TOKEN_PATTERN), 0)


def is_ascii_digits(c: Column | str) -> Column:
    """True when the text is non-empty and made of ASCII digits only."""
    return col_(c).rlike(r"\A[0-9]+\z")


def exceeds_int32(digits: Column) -> Column:
    """For an all-digit text, whether its value is above 2147483647."""
    trimmed = F.regexp_replace(digits, r"^0+", "")
    return (F.length(trimmed) > 10) | ((F.length(trimmed) == 10) & (trimmed > F.lit("2147483647")))


def empty_to_null(c: Column | str) -> Column:
    c = col_(c)
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def normalise_search_type(c: Column | str) -> Column:
    """'Semantic' -> 'semantic', 'full_text' -> 'fulltext', 'HYBRID' -> 'hybrid'."""
    return F.regexp_replace(F.lower(col_(c)), "_", "")


def normalise_query_text(c: Column | str) -> Column:
    """Unicode lower-case, strip, and collapse each white-space run to one blank."""
    return F.regexp_replace(strip(F.lower(col_(c))), WS_RUN, " ")


def cut_with_ellipsis(c: Column | str, max_len: int, keep: int) -> Column:
    """A text longer than ``max_len`` code points becomes its first ``keep`` plus '...'."""
    c = col_(c)
    return F.when(F.length(c) > max_len, F.concat(F.substring(c, 1, keep), F.lit("..."))).otherwise(c)
