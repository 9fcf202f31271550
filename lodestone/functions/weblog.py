"""Column expressions for Common and Combined Log Format lines.

A line parses when, from its first character, it matches ``LOG_PATTERN``:
three non-space tokens, a bracketed time of word characters, ``:`` and ``/``
followed by one white-space character and a signed four-digit offset, a quoted
request of exactly three tokens, a three-digit status and a size of digits.
Text after the size is ignored, so Combined lines parse too. A size of ``-``
does not match, and a size beyond the signed 64-bit range counts as unparsed.

Parsing matches the pattern once per line: ``regexp_replace`` rewrites a
matching line into its nine groups joined by ``FIELD_SEPARATOR`` and a split
cuts them apart. The single-field helpers below are for filters and queries
that need one field only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex: \S, \s, \w and \d are ASCII classes (\s = space, tab, LF, VT, FF, CR).
LOG_PATTERN = r'^(\S+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "(\S+) (\S+) (\S+)" (\d{3}) (\d+)'

# The same grammar matched once over the whole line (the tail consumed), so one
# regexp_replace can rewrite a parsed line into its nine fields.
LOG_LINE_PATTERN = "(?s)" + LOG_PATTERN + ".*"
# Joins the nine fields in the rewritten line; a field that itself holds it is
# recovered group by group instead.
FIELD_SEPARATOR = "\u0000"

# Output names of the nine groups, in group order.
LOG_FIELDS = ("ip_address", "client_identd", "user_id", "date_time", "method",
              "endpoint", "protocol", "response_code", "content_size")


def log_group(line: Column | str, index: int) -> Column:
    """Group ``index`` (1-based) of the log pattern, ``''`` when the line does not match."""
    return F.regexp_extract(F.col(line) if isinstance(line, str) else line, LOG_PATTERN, index)


def content_size(line: Column | str) -> Column:
    """The size as bigint; null when the line is unparsed or the size overflows 64 bits."""
    return log_group(line, 9).try_cast("bigint")


def is_parsed(line: Column | str) -> Column:
    """True for lines that parse; the size check also covers the pattern match."""
    return content_size(line).isNotNull()


def rewrite_fields(line: Column | str) -> Column:
    """The line rewritten as its nine groups joined by ``FIELD_SEPARATOR``; an
    unparsed line comes back unchanged."""
    template = FIELD_SEPARATOR.join(f"${i}" for i in range(1, 10))
    return F.regexp_replace(F.col(line) if isinstance(line, str) else line, LOG_LINE_PATTERN, template)


def log_columns(line: Column | str) -> list[Column]:
    """The nine typed fields of a parsed line, named as in ``LOG_FIELDS``."""
    cols = [log_group(line, i + 1).alias(name) for i, name in enumerate(LOG_FIELDS[:7])]
    cols.append(log_group(line, 8).try_cast("int").alias("response_code"))
    cols.append(content_size(line).alias("content_size"))
    return cols


def format_log_line(ip: Column, identd: Column, user: Column, time: Column, method: Column,
                    endpoint: Column, protocol: Column, code: Column, size: Column) -> Column:
    """Render fields back to a Common Log Format line."""
    return F.format_string('%s %s %s [%s] "%s %s %s" %d %d',
                           ip, identd, user, time, method, endpoint, protocol, code, size)


_MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")
_MOMENT_PATTERN = (r"\A(\d{2})/(" + "|".join(_MONTHS) + r")/(\d{4}):([01]?\d|2[0-3]):([0-5]\d):([0-5]\d)\s([+\-])(\d{2})([0-5]\d)\z")
_MAX_OFFSET_MINUTES = 18 * 60


def moment_parts(date_time: Column) -> Column:
    """The nine parts of a request time such as ``01/Mar/2026:0:10:00 +0100``."""
    return F.split(F.regexp_replace(date_time, _MOMENT_PATTERN, "$1 $2 $3 $4 $5 $6 $7 $8 $9"), " ")


def moment_seconds(parts: Column) -> Column:
    """Epoch seconds of ``moment_parts``; null unless they are a real moment.

    No such date, time of day or offset (18 hours at most) is not real. The session's time zone plays no part.
    """
    part = lambda i: F.get(parts, F.lit(i))
    number = lambda i: part(i).try_cast("bigint")
    month = F.lpad((F.floor(F.position(part(1), F.lit("".join(_MONTHS))) / 3) + 1).cast("string"), 2, "0")
    day = F.concat_ws("-", part(2), month, part(0)).try_cast("date")
    offset = number(7) * 60 + number(8)
    sign = F.when(part(6) == "-", 1).otherwise(-1)
    seconds = F.unix_date(day).cast("bigint") * 86400 + number(3) * 3600 + number(4) * 60 + number(5) + sign * offset * 60
    return F.when((F.size(parts) == 9) & (offset <= _MAX_OFFSET_MINUTES), seconds)


def referer(line: Column) -> Column:
    """The quoted text after the size of a Combined line as written; null if it is missing, empty or ``-``."""
    quoted = F.regexp_extract(line, LOG_PATTERN + ' "([^"]*)"', 10)
    return F.when(~quoted.isin("", "-"), quoted)
