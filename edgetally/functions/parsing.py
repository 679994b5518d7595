"""Parse storage access-log lines into requests, or name why a line is rejected.

Fields are found by markers, never by position, because the client address
is missing from some lines and trailing fields vary. A line becomes a request
only if it passes every check below, in this order; the first failing check
names the reject reason.

1. ``not_get_object``: the line contains `` REST.GET.OBJECT `` (case-sensitive).
2. ``no_request``: the line has a double quote.
3. ``bad_request``: the text between the first and second quote (or line end),
   trailing spaces dropped, splits on single spaces into exactly three tokens
   and the second one is not empty.
4. ``no_ts_open``: there is a ``[`` before the first quote.
5. ``no_ts_close``: there is a ``]`` before the first quote.
6. ``ts_reversed``: the first ``]`` follows the first ``[``.
7. ``bad_timestamp``: the bracketed text is a valid ``d/MMM/yyyy:HH:mm:ss Z``
   time (English month in any case; impossible dates fail).
8. ``out_of_scope``: the requested path contains the log scope.
9. ``bad_status``: the first ``HTTP/1.1"`` is followed by one character and
   then three digits.

A kept line gives ``request_type`` (the first token), ``asset`` (the second
token without its first character: query strings kept, nothing decoded),
``ts`` (the UTC instant) and ``status_code``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reject reasons, in the order the checks run.
REJECT_REASONS = (
    "not_get_object",
    "no_request",
    "bad_request",
    "no_ts_open",
    "no_ts_close",
    "ts_reversed",
    "bad_timestamp",
    "out_of_scope",
    "bad_status",
)

# Marker of an object download in the operation field.
GET_OBJECT_MARKER = " REST.GET.OBJECT "

# Time format inside the brackets, e.g. 05/Mar/2024:10:15:00 +0000.
LOG_TIME_FORMAT = "d/MMM/yyyy:HH:mm:ss Z"

# The status code follows this text after one more character.
STATUS_MARKER = 'HTTP/1.1"'


def _c(name: str) -> Column:
    return F.col(name)


def logged_time(line: Column) -> Column:
    """The time that any log line records, whatever it is about; null without a valid one.

    These are the checks on the quote and the time alone.
    """
    head = F.substring_index(line, '"', 1)
    open_at, close_at = F.instr(head, "["), F.instr(head, "]")
    ts = F.try_to_timestamp(head.substr(open_at + 1, close_at - open_at - 1), F.lit(LOG_TIME_FORMAT))
    return F.when((F.instr(line, '"') > 0) & (open_at > 0) & (close_at > open_at), ts)


def parse_stages(line: Column, log_scope: str) -> list[dict[str, Column]]:
    """The parse as successive projections, each naming values used later.

    Every expensive value (the request tokens, the bracket positions, the
    parsed time, the status text) is computed once and referenced by name,
    so no expression is evaluated twice per line. The last stage holds the
    parsed fields and ``reason``, which is null exactly when the line gives
    a request; the other fields only mean something on such lines.
    """
    first = {
        "_is_get": F.instr(line, GET_OBJECT_MARKER) > 0,
        "_has_quote": F.instr(line, '"') > 0,
        "_tokens": F.split(F.rtrim(F.substring_index(F.substring_index(line, '"', 2), '"', -1)), " "),
        "_head": F.substring_index(line, '"', 1),
        "_status_at": F.instr(line, STATUS_MARKER),
        "_line": line,
    }
    second = {
        "_uri": F.get(_c("_tokens"), 1),
        "_method": F.get(_c("_tokens"), 0),
        "_n_tokens": F.size(_c("_tokens")),
        "_open_at": F.instr(_c("_head"), "["),
        "_close_at": F.instr(_c("_head"), "]"),
        "_status_text": _c("_line").substr(_c("_status_at") + len(STATUS_MARKER) + 1, F.lit(3)),
    }
    ts_text = _c("_head").substr(_c("_open_at") + 1, _c("_close_at") - _c("_open_at") - 1)
    third = {
        "_ts": F.try_to_timestamp(ts_text, F.lit(LOG_TIME_FORMAT)),
        "_asset": _c("_uri").substr(F.lit(2), F.length(_c("_uri"))),
        "_request_ok": (_c("_n_tokens") == 3) & (F.length(_c("_uri")) > 0),
        "_status_ok": (_c("_status_at") > 0) & _c("_status_text").rlike("^[0-9]{3}$"),
    }
    in_scope = F.instr(_c("_asset"), log_scope) > 0 if log_scope else F.lit(True)
    reason = (
        F.when(~_c("_is_get"), F.lit(REJECT_REASONS[0]))
        .when(~_c("_has_quote"), F.lit(REJECT_REASONS[1]))
        .when(~_c("_request_ok"), F.lit(REJECT_REASONS[2]))
        .when(_c("_open_at") == 0, F.lit(REJECT_REASONS[3]))
        .when(_c("_close_at") == 0, F.lit(REJECT_REASONS[4]))
        .when(_c("_close_at") < _c("_open_at"), F.lit(REJECT_REASONS[5]))
        .when(_c("_ts").isNull(), F.lit(REJECT_REASONS[6]))
        .when(~in_scope, F.lit(REJECT_REASONS[7]))
        .when(~_c("_status_ok"), F.lit(REJECT_REASONS[8]))
    )
    last = {
        "request_type": _c("_method"),
        "asset": _c("_asset"),
        "ts": _c("_ts"),
        "status_code": F.when(_c("_status_ok"), _c("_status_text").try_cast("int")),
        "reason": reason,
    }
    return [first, second, third, last]
