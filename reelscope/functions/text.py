"""Text column expressions: white space, case, display shortening, list splitting and
the two substring tests the app uses (literal ``contains`` and SQL ``LIKE``).

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation with no Python in the data path.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space, as Python's str.isspace() defines it: ASCII tab to carriage
# return, the four information separators, space, NEL, no-break space, Ogham space,
# the general-punctuation spaces, line and paragraph separators, narrow no-break,
# medium mathematical and ideographic space. Written as a regex class that both
# Java's regex engine and RE2 accept.
WS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

PLACEHOLDERS = ("", "Unknown")


def as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Remove Unicode white space from both ends."""
    return F.regexp_replace(as_col(c), f"^{WS}+|{WS}+$", "")


def rtrim_ws(c: Column | str) -> Column:
    return F.regexp_replace(as_col(c), f"{WS}+$", "")


def collapse_ws(c: Column | str) -> Column:
    """Turn every run of white space into one space."""
    return F.regexp_replace(as_col(c), f"{WS}+", " ")


def normalize_text(c: Column | str, collapse: bool = False) -> Column:
    """Lower-case and trim; with ``collapse`` also squeeze white space and drop '?'."""
    q = trim_ws(F.lower(as_col(c)))
    if collapse:
        q = trim_ws(collapse_ws(F.replace(q, F.lit("?"), F.lit(""))))
    return q


def truncate_text(c: Column | str, limit: int = 140) -> Column:
    """Display form of a long text: 'N/A' for null, '' or 'Unknown'; otherwise the
    trimmed text, cut to ``limit - 3`` characters plus '...' when it is longer."""
    raw = as_col(c)
    t = trim_ws(raw)
    cut = F.concat(rtrim_ws(F.substring(t, 1, max(limit - 3, 0))), F.lit("..."))
    return (
        F.when(raw.isNull() | raw.isin(*PLACEHOLDERS), F.lit("N/A"))
        .when(F.length(t) <= limit, t)
        .otherwise(cut)
    )


def short_label(c: Column | str, n: int = 18) -> Column:
    """First ``n`` characters, plus a single ellipsis character when longer."""
    c = as_col(c)
    return F.when(F.length(c) > n, F.concat(F.substring(c, 1, n), F.lit("…"))).otherwise(c)


def heading_case(c: Column | str) -> Column:
    """Upper-case each letter that starts the text or follows a non-letter and
    lower-case every other letter ("kids' tv 3d" -> "Kids' Tv 3D")."""
    pieces = F.regexp_extract_all(as_col(c), F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    cased = F.transform(
        pieces,
        lambda p: F.when(
            p.rlike(r"^\p{L}"), F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30)))
        ).otherwise(p),
    )
    return F.when(as_col(c).isNull(), F.lit(None)).otherwise(F.array_join(cased, ""))


def split_list(
    c: Column | str,
    sep: str = ",",
    trim: bool = True,
    drop_empty: bool = True,
    exclude: Iterable[str] = (),
) -> Column:
    """Split a comma list into an array.

    ``sep`` is matched literally. ``trim`` removes spaces around each piece,
    ``drop_empty`` removes empty pieces and ``exclude`` removes exact values.
    """
    arr = F.split(as_col(c), re.escape(sep))
    if trim:
        arr = F.transform(arr, lambda x: F.trim(x))
    exclude = list(exclude)
    if drop_empty or exclude:
        def keep(x):
            cond = F.lit(True)
            if drop_empty:
                cond = cond & (x != "")
            if exclude:
                cond = cond & ~x.isin(*exclude)
            return cond
        arr = F.filter(arr, keep)
    return arr


def distinct_parts(c: Column | str, exclude: Iterable[str] = ("",)) -> Column:
    """The distinct parts of a comma list without white space around them, those in
    ``exclude`` left out; an empty array for null."""
    exclude = list(exclude)
    parts = F.filter(F.transform(F.split(as_col(c), ","), trim_ws), lambda part: ~part.isin(*exclude))
    return F.coalesce(F.array_distinct(parts), F.array().cast("array<string>"))


def contains_ci(c: Column | str, text: Column | str) -> Column:
    """Literal substring test ignoring case; null never matches."""
    needle = F.lower(F.lit(text)) if isinstance(text, str) else F.lower(text)
    return F.coalesce(F.lower(as_col(c)).contains(needle), F.lit(False))


def regex_ci(c: Column | str, pattern: str) -> Column:
    """Case-insensitive Unicode regex search anywhere in the value; null never matches."""
    return F.coalesce(as_col(c).rlike("(?iu)" + pattern), F.lit(False))


def like_contains(c: Column | str, term: Column | str, case_sensitive: bool = False) -> Column:
    """``c LIKE '%term%'`` where % and _ inside ``term`` stay wildcards and nothing
    is an escape character. Null never matches."""
    text = as_col(c)
    if isinstance(term, str):
        if "%" not in term and "_" not in term:
            plain = text.contains(term) if case_sensitive else F.lower(text).contains(F.lower(F.lit(term)))
            return F.coalesce(plain, F.lit(False))
        pattern = F.lit("%" + term.replace("\\", "\\\\") + "%")
        like = F.like(text, pattern) if case_sensitive else F.ilike(text, pattern)
        return F.coalesce(like, F.lit(False))
    escaped = F.regexp_replace(term, r"\\", r"\\\\")
    wild = term.contains("%") | term.contains("_")
    pattern = F.concat(F.lit("%"), escaped, F.lit("%"))
    like = F.like(text, pattern) if case_sensitive else F.ilike(text, pattern)
    # Without wildcards the pattern is a plain substring: test it without building
    # a regular expression per row.
    plain = text.contains(term) if case_sensitive else F.lower(text).contains(F.lower(term))
    return F.coalesce(F.when(wild, like).otherwise(plain), F.lit(False))
