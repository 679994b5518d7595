"""String helpers for log lines, keys and template sources."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed around template lines: ASCII space, tab, line feed,
# vertical tab, form feed, carriage return, the Unicode space separators
# (no-break spaces included), line and paragraph separators, and the byte
# order mark.
_EDGE_SPACE = r"[\s\p{Z}\x{FEFF}]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def drop_trailing_cr(line: Column | str) -> Column:
    """Remove one carriage return at the end of a line (CRLF files)."""
    c = _col(line)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def trim_space(text: Column | str) -> Column:
    """Trim leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(_col(text), rf"^{_EDGE_SPACE}+|{_EDGE_SPACE}+$", "")


def escape_html(text: Column | str) -> Column:
    """Escape the five HTML-special characters; the ampersand goes first."""
    c = _col(text)
    c = F.replace(c, F.lit("&"), F.lit("&amp;"))
    c = F.replace(c, F.lit("<"), F.lit("&lt;"))
    c = F.replace(c, F.lit(">"), F.lit("&gt;"))
    c = F.replace(c, F.lit('"'), F.lit("&quot;"))
    return F.replace(c, F.lit("'"), F.lit("&#039;"))


def last_segment(key: Column | str) -> Column:
    """Text after the last '/' of a key (the whole key when it has none)."""
    return F.substring_index(_col(key), "/", -1)


def file_type(key: Column | str) -> Column:
    """Lower-cased text after the last '.' of the last segment, or ''."""
    seg = last_segment(key)
    return F.when(F.instr(seg, ".") > 0, F.lower(F.substring_index(seg, ".", -1))).otherwise(F.lit(""))


def _occurrences(text: Column, part: str) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(part), F.lit("")))) / len(part)


def percent_decoded(path: Column | str) -> Column:
    """The path percent-decoded once as UTF-8, '+' kept; null if that isn't possible."""
    c = _col(path)
    decoded = F.try_url_decode(F.replace(c, F.lit("+"), F.lit("%2B")))
    # Bytes that are no UTF-8 decode to U+FFFD, which a path may also spell out.
    spelled = _occurrences(c, "\ufffd") + _occurrences(F.upper(c), "%EF%BF%BD")
    return F.when(_occurrences(decoded, "\ufffd") <= spelled, decoded)


def strip_prefix_once(path: Column | str, prefix: str) -> Column:
    """Remove ``prefix`` once when the path starts with it; '' removes nothing."""
    c = _col(path)
    if not prefix:
        return c
    return F.when(c.startswith(prefix), c.substr(F.lit(len(prefix) + 1), F.length(c))).otherwise(c)
