"""Date, number, time-label and search-parameter expressions."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import WS, as_col, trim_ws

# Formats tried in order for the catalog's text date_added.
DATE_FORMATS = ("MMMM d, yyyy", "yyyy-MM-dd")


def parse_date(c: Column | str, formats=DATE_FORMATS) -> Column:
    """Date from text: trimmed, then each format in turn; unreadable text gives null."""
    t = trim_ws(c)
    return F.coalesce(*[F.try_to_date(t, f) for f in formats])


def date_parts(d: Column | str) -> list[Column]:
    d = as_col(d)
    return [F.dayofmonth(d).alias("day"), F.month(d).alias("month"), F.year(d).alias("year")]


def decimal_text_to_int(c: Column | str) -> Column:
    """Integer part of a decimal number written as text ('2019', '2019.0', ' 2019');
    empty or unreadable text gives null."""
    return trim_ws(c).try_cast("decimal(38,18)").try_cast("int")


def _scaled_share(part: Column, whole: Column, scale: int) -> Column:
    """part * scale / whole from whole numbers, so that halves and integers come out exact."""
    return F.try_divide(part.cast("double") * scale, whole.cast("double"))


def pct_truncated(part: Column, whole: Column) -> Column:
    """part / whole * 100, cut toward zero; null when whole is 0."""
    return _scaled_share(part, whole, 100).cast("int")


def pct_half_even(part: Column, whole: Column) -> Column:
    """part / whole * 100 rounded to an integer, exact halves to even."""
    return F.bround(_scaled_share(part, whole, 100), 0).cast("int")


def pct_one_decimal(part: Column, whole: Column) -> Column:
    """part / whole * 100 rounded to one decimal, halves away from zero."""
    return F.round(_scaled_share(part, whole, 1000), 0) / 10


MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(as_col(ts)) / MICROS_PER_DAY).cast("int"))


def utc_wall_clock(ts: Column | str, session_time_zone: str) -> Column:
    """A timestamp shifted so that rendering it in ``session_time_zone`` shows its UTC
    wall-clock time."""
    if session_time_zone in ("UTC", "Etc/UTC", "GMT", "Z", "+00:00"):
        return as_col(ts)
    return F.to_utc_timestamp(as_col(ts), session_time_zone)


def time_label(ts: Column | str, session_time_zone: str = "UTC") -> Column:
    """'09:05 PM' style 12-hour UTC clock time."""
    return F.date_format(utc_wall_clock(ts, session_time_zone), "hh:mm a")


def thousands(n: Column | str) -> Column:
    """Integer with ',' between groups of three digits."""
    return F.format_number(as_col(n).cast("long"), 0)


def _decimal_digit_map() -> tuple[str, str]:
    """Every Unicode decimal digit and the ASCII digit of the same value, derived
    from the Unicode database, for use with ``translate``."""
    src, dst = [], []
    for cp in range(0x110000):
        ch = chr(cp)
        value = unicodedata.decimal(ch, None)
        if value is not None and not ("0" <= ch <= "9"):
            src.append(ch)
            dst.append(str(value))
    return "".join(src), "".join(dst)


_DIGITS_FROM, _DIGITS_TO = _decimal_digit_map()


def first_top_number(q: Column | str, cap: int = 10) -> Column:
    """The number after the first 'top' followed by white space and decimal digits,
    capped at ``cap``; null when there is none."""
    digits = F.regexp_extract(as_col(q), f"top{WS}+(\\p{{Nd}}+)", 1)
    ascii_digits = F.translate(digits, _DIGITS_FROM, _DIGITS_TO)
    significant = F.regexp_replace(ascii_digits, "^0+", "")
    value = F.when(F.length(significant) > len(str(cap)), F.lit(cap)).otherwise(
        F.least(F.coalesce(significant.try_cast("int"), F.lit(0)), F.lit(cap))
    )
    return F.when(as_col(q).isNull() | (digits == ""), F.lit(None).cast("int")).otherwise(value)


# A printed key-value map: {'key': 'value', ...} with single-quoted strings, or
# double-quoted ones when the text holds a single quote. Escaped backslashes and quotes
# inside are stood in for by control characters before the text is matched.
_STAND_INS = (("\\\\", "\u0000", "\\"), ("\\'", "\u0001", "'"), ('\\"', "\u0002", '"'))
_QUOTED = r"""(?:'[^']*+'|"[^"]*+")"""
_PAIR = rf"\s*{_QUOTED}\s*:\s*{_QUOTED}\s*"
_MAP_TEXT = rf"^\s*\{{(?:{_PAIR}(?:,{_PAIR})*)?\}}\s*$"


def _unquote(tok: Column) -> Column:
    inner = F.substring(tok, F.lit(2), F.length(tok) - 2)
    for escape, ch in (("\\n", "\n"), ("\\t", "\t"), ("\\r", "\r"), *((mark, ch) for _, mark, ch in _STAND_INS)):
        inner = F.replace(inner, F.lit(escape), F.lit(ch))
    return inner


def parse_params(c: Column | str) -> Column:
    """map<string,string> from a printed parameter map; null when the text is null
    or not such a map. Keys keep their order."""
    c = as_col(c)
    for escape, mark, _ in _STAND_INS:
        c = F.replace(c, F.lit(escape), F.lit(mark))
    tokens = F.regexp_extract_all(c, F.lit(f"({_QUOTED})"), 1)
    keys = F.transform(F.filter(tokens, lambda _, i: i % 2 == 0), _unquote)
    vals = F.transform(F.filter(tokens, lambda _, i: i % 2 == 1), _unquote)
    unique_keys = F.size(F.array_distinct(keys)) == F.size(keys)
    return F.when(c.rlike(_MAP_TEXT) & unique_keys, F.map_from_arrays(keys, vals))


def params_readable(c: Column | str) -> Column:
    return parse_params(c).isNotNull()


def params_to_json(c: Column | str) -> Column:
    """Compact JSON object text of a printed parameter map (null stays null)."""
    return F.to_json(parse_params(c))
