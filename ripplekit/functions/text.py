"""String helpers: delimited fields, tokens and URL parts.

Delimiters are literal text, never regular expressions, so a separator such
as ``|`` or the four characters ``\\001`` is matched as written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _literal_pattern(sep: str) -> str:
    # Java regex quoting: everything between \Q and \E is literal.
    return "\\Q" + sep.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def fields(col: Column | str, sep: str, drop_trailing_empty: bool = False) -> Column:
    """Split ``col`` on the literal ``sep`` into an array of fields.

    Inner empty fields are kept. With ``drop_trailing_empty`` the empty fields
    at the end are removed first, as a JVM ``String.split`` does, so a line with
    trailing separators or trailing blanks does not gain fields.
    """
    c = F.col(col) if isinstance(col, str) else col
    pat = _literal_pattern(sep)
    if drop_trailing_empty:
        c = F.regexp_replace(c, "(" + pat + ")+$", "")
    return F.split(c, pat, -1)


def first_token(col: Column | str, sep: str = " ") -> Column:
    """Text before the first ``sep``; the whole text when there is none."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring_index(c, sep, 1)


def tokens(col: Column | str, lower: bool = False) -> Column:
    """Words of a line: split on single spaces, empty tokens dropped.

    Tabs and punctuation are not separators. With ``lower`` the line is
    lower-cased (full Unicode) before splitting.
    """
    c = F.col(col) if isinstance(col, str) else col
    if lower:
        c = F.lower(c)
    return F.filter(F.split(c, " ", -1), lambda t: t != F.lit(""))


def url_tail(col: Column | str) -> Column:
    """Everything after the last ``/``; empty after a trailing slash."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring_index(c, "/", -1)


def url_subject(col: Column | str) -> Column:
    """First host label: the third ``/`` piece up to its first ``.``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring_index(F.split_part(c, F.lit("/"), F.lit(3)), ".", 1)


def url_teacher(col: Column | str) -> Column:
    """First path segment: the fourth ``/`` piece, query string included."""
    c = F.col(col) if isinstance(col, str) else col
    return F.split_part(c, F.lit("/"), F.lit(4))


def at(arr: Column | str, i: int) -> Column:
    """Element ``i`` (0-based) of an array, null when out of range."""
    a = F.col(arr) if isinstance(arr, str) else arr
    return F.get(a, F.lit(i))
