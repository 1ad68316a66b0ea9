"""Column expressions that cleanse one text value.

Each function takes a string :class:`~pyspark.sql.Column` and returns the
cleansed Column. They are plain built-in expressions, so they stay inside
whole-stage code generation when applied to ordinary columns, and inside one
``transform_values`` when applied to an ``attrs`` map.

The order used by :func:`sanitize_value` matters: control characters go
first (so a vertical tab is deleted, not turned into a space), mis-decoding is
repaired before white space is collapsed (so a misread no-break space becomes
a space), and null-like text is recognised last (so a padded ``N/A`` is caught
after trimming).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# C0 controls except tab, line feed and carriage return, plus DEL.
CONTROL_CHARS = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x7F]"

# White space as JavaScript's \s defines it: tab, LF, VT, FF, CR, space,
# no-break space, ogham space, U+2000-U+200A, line and paragraph separators,
# narrow no-break space, medium mathematical space, ideographic space, BOM.
# Java tests a character against each part of a class in turn. The range before
# && spares those below U+1680, which is nearly all text, all parts but the first.
WHITESPACE_RUN = (
    r"[\t\n\x0B\f\r \xA0[\x{1680}-\x{FEFF}&&[\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
    r"\x{202F}\x{205F}\x{3000}\x{FEFF}]]]+"
)

# Text that stands for a missing value, compared case-insensitively.
NULL_TOKENS = ("", "null", "n/a", "-")

# A lead byte of a two-byte UTF-8 sequence (C2 or C3) read as Latin-1 and
# followed by a continuation byte: the sign of UTF-8 misread as Latin-1.
MOJIBAKE_HINT = r"[\xC2\xC3][\x80-\xBF]"
BEYOND_LATIN1 = r"[^\x00-\xFF]"
REPLACEMENT_CHAR = "\ufffd"


def strip_control_chars(v: Column) -> Column:
    """Delete C0 control characters other than tab, LF and CR, and DEL."""
    return F.regexp_replace(v, CONTROL_CHARS, "")


def repair_mojibake(v: Column) -> Column:
    """Undo one layer of UTF-8 text that was decoded as Latin-1.

    The whole value is re-read as UTF-8 only when it shows the hint, holds no
    character above U+00FF, and its Latin-1 bytes are valid UTF-8 that does not
    decode to U+FFFD. Anything else is returned unchanged.
    """
    # Characters above U+00FF would make the Latin-1 encoder throw; they are
    # masked inside the encode argument so evaluation order cannot matter.
    latin1 = F.encode(F.regexp_replace(v, BEYOND_LATIN1, "?"), "ISO-8859-1")
    decoded = F.try_validate_utf8(latin1.cast("string"))
    eligible = v.rlike(MOJIBAKE_HINT) & ~v.rlike(BEYOND_LATIN1)
    safe = decoded.isNotNull() & (F.instr(decoded, REPLACEMENT_CHAR) == 0)
    return F.when(eligible & safe, decoded).otherwise(v)


def collapse_whitespace(v: Column) -> Column:
    """Turn every run of Unicode white space into one space and trim."""
    return F.trim(F.regexp_replace(v, WHITESPACE_RUN, " "))


def normalize_nulls(v: Column, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """Null out whole values that are null-like text, in any letter case."""
    return F.when(~F.lower(v).isin(*tokens), v)


def sanitize_value(v: Column) -> Column:
    """All four steps in their fixed order."""
    return normalize_nulls(collapse_whitespace(repair_mojibake(strip_control_chars(v))))


def over_map(attrs: Column, fn) -> Column:
    """Apply a value cleanser to every value of a ``map<string,string>``.

    Keys are kept, including those whose value is or becomes null.
    """
    return F.transform_values(attrs, lambda _k, v: fn(v))


def sanitize_map(attrs: Column) -> Column:
    """All four steps over every value of a map, one ``transform_values`` per step.

    Lambda bodies are evaluated without common-subexpression elimination, so
    composing the steps inside one lambda would recompute each inner step
    for every place the outer one reads its input. One pass per step
    materialises each intermediate value once.
    """
    for step in (strip_control_chars, repair_mojibake, collapse_whitespace, normalize_nulls):
        attrs = over_map(attrs, step)
    return attrs
