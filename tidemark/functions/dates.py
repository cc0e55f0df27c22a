"""Timestamp parsing rules of the staging loads, as regex + ``try_make_timestamp_ntz``.

All results are wall-clock ``timestamp_ntz`` values: no time zone is applied,
so times inside a daylight-saving gap stay as written.  Matching is done on the
whole text with explicit patterns, which keeps the rules exact (four-digit
years, one- or two-digit fields, real calendar dates) and independent of the
session's date-time parser settings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The lenient rule tries three layouts in turn:
#   year-month-day hour:minute:second, month/day/year hour:minute, month/day/year.
# One or more spaces separate date and time; years have four digits.
LENIENT_YMD_HMS = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) +([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"
LENIENT_MDY_HM = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) +([0-9]{1,2}):([0-9]{1,2})\z"
LENIENT_MDY = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"

# The strict rule accepts only month/day/year hour:minute.
STRICT_MDY_HM = LENIENT_MDY_HM

# The database-cast rule: ISO date, optionally with a time after 'T' or spaces,
# optional seconds and fraction, and an ignored trailing UTC offset; or
# month/day/year with an optional hour:minute[:second].  Minutes and seconds have two digits.
DB_ISO = (r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})"
          r"(?:(?:T| +)([0-9]{1,2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]+))?)?"
          r"(?: *(?:Z|[+-][0-9]{1,2}(?::?[0-9]{2}){0,2}))?)?\z")
DB_MDY = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})(?: +([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?)?\z"


def _from_parts(canonical: Column) -> Column:
    """Build a wall-clock time from ``"year,month,day,hour,minute,second"`` text.

    Seconds of 60 would roll into the next minute; they are invalid here, as
    are impossible dates and times (``try_make_timestamp_ntz`` gives NULL).  A
    fraction is rounded to microseconds and may carry into the next second.
    Every reference to ``canonical`` is unconditional, so Spark evaluates it
    once per row.
    """
    parts = F.split(canonical, ",")
    second = parts.getItem(5).cast("decimal(38,18)")
    whole = F.floor(second)
    fraction = F.round(second - whole, 6).cast("decimal(18,6)")
    return F.try_make_timestamp_ntz(
        parts.getItem(0).cast("int"), parts.getItem(1).cast("int"),
        parts.getItem(2).cast("int"), parts.getItem(3).cast("int"),
        parts.getItem(4).cast("int"), F.when(whole < 60, whole.cast("decimal(16,6)"))
    ) + F.make_dt_interval(secs=fraction)


def _rewrite(text: Column, pattern: str, template: str) -> Column:
    """``template`` filled from ``pattern``'s groups; NULL when ``text`` does not match.

    Every template holds commas and no pattern matches a comma, so a rewrite
    that changed nothing means no match.
    """
    out = F.regexp_replace(text, pattern, template)
    return F.when(out != text, out)


def parse_lenient(text: Column) -> Column:
    """Three-layout rule; NULL for empty, unmatched or impossible dates."""
    slash_hm = _rewrite(text, LENIENT_MDY_HM, "$3,$1,$2,$4,$5,0")
    canonical = (F.when(text.contains("-"),
                        _rewrite(text, LENIENT_YMD_HMS, "$1,$2,$3,$4,$5,$6"))
                 .when(text.contains("/"),
                       F.coalesce(slash_hm, _rewrite(text, LENIENT_MDY, "$3,$1,$2,0,0,0"))))
    return _from_parts(canonical)


def parse_strict(text: Column) -> Column:
    """Month/day/year hour:minute only; NULL for anything else."""
    canonical = F.when(text.contains("/"), _rewrite(text, STRICT_MDY_HM, "$3,$1,$2,$4,$5,0"))
    return _from_parts(canonical)


def strict_ok(text: Column) -> Column:
    """True when a strict date text would not fail a load: NULL, empty or parsed."""
    return text.isNull() | (text == "") | parse_strict(text).isNotNull()


def parse_db_timestamp(text: Column) -> Column:
    """The database's text-to-timestamp cast for ISO and month-first forms."""
    canonical = (F.when(text.contains("-"), _rewrite(text, DB_ISO, "$1,$2,$3,0$4,0$5,0$6.$70"))
                 .when(text.contains("/"), _rewrite(text, DB_MDY, "$3,$1,$2,0$4,0$5,0$6")))
    return _from_parts(canonical)


def hash_time_text(ts: Column) -> Column:
    """A parsed time as ``yyyy-MM-dd HH:mm:ss``, the text the hashes use."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")


def utc_wall_clock(ts: Column) -> Column:
    """A UTC instant as its UTC wall-clock ``timestamp_ntz``, whatever the session zone."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))
