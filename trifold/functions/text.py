"""Generic text column expressions built on Spark built-ins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Java's String.trim removes: every code point up to U+0020.
_CONTROL_AND_SPACE = "[\\x{0}-\\x{20}]"

# White space as Unicode (and Python's str.split) define it: ASCII tab, line
# and form feeds, the information separators U+001C..U+001F, NEL, no-break
# space, Ogham space, the U+2000..U+200A spaces, line and paragraph
# separators, narrow no-break space, medium mathematical space and the
# ideographic space. The class reads the same in Java and RE2 regexes.
WHITE_SPACE = (
    r"[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)


def strip_whitespace(col: Column) -> Column:
    """Remove leading and trailing white space (space, tab, newlines, ...)."""
    return F.regexp_replace(col, f"^{WHITE_SPACE}+|{WHITE_SPACE}+\\z", "")


def trim_control(col: Column) -> Column:
    """Remove leading and trailing characters up to U+0020."""
    return F.regexp_replace(col, f"^{_CONTROL_AND_SPACE}+|{_CONTROL_AND_SPACE}+\\z", "")


def split_keep_interior(col: Column, delimiter: str) -> Column:
    """Split on a literal one-character delimiter, dropping trailing empty pieces.

    Interior empty pieces stay (``'A;;B'`` gives ``A, '', B``); pieces that
    are empty at the end are dropped (``'A;'`` gives one piece, ``';'`` and
    ``''`` give none).
    """
    escaped = "\\" + delimiter if delimiter in r".[]{}()\*+?^$|" else delimiter
    stripped = F.regexp_replace(col, f"{escaped}+\\z", "")
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(
        F.split(stripped, escaped)
    )


def non_empty_tokens(col: Column) -> Column:
    """Split on runs of white space and drop empty tokens.

    ``array_remove`` is compiled with the rest of the stage, unlike a
    lambda ``filter``.
    """
    return F.array_remove(F.split(col, f"{WHITE_SPACE}+"), "")
