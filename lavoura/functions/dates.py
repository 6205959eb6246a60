"""Date parsing as native column expressions (no time zone involved)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lavoura.functions.text import trim_unicode

_D = "([0-9]{1,2})"
_Y = "([0-9]{4})"
_T = f"{_D}:{_D}:{_D}"

# Day-first layouts rewritten into the ISO order (year-month-day) before one cast:
# d/M/yyyy, d-M-yyyy and d/M/yyyy H:m:s. The ISO layouts yyyy-M-d and yyyy-M-d H:m:s
# are already in that order. The layouts are mutually exclusive, so rewriting them one
# after another is the same as taking the first that matches.
_DAY_FIRST = (
    (f"^{_D}/{_D}/{_Y}$", "$3-$2-$1"),
    (f"^{_D}-{_D}-{_Y}$", "$3-$2-$1"),
    (f"^{_D}/{_D}/{_Y} {_T}$", "$3-$2-$1 $4:$5:$6"),
)
_ISO = f"^{_Y}-{_D}-{_D}( {_T})?$"

# Range of representable nanosecond timestamps; dates outside it are treated as invalid.
EARLIEST_DATE = "1677-09-22"
LATEST_DATE = "2262-04-11"


def date_text(c: Column) -> Column:
    """First step of rule D: trim and rewrite the day-first layouts into ISO order."""
    t = trim_unicode(c)
    for pattern, replacement in _DAY_FIRST:
        t = F.regexp_replace(t, pattern, replacement)
    return t


def date_from_text(t: Column) -> Column:
    """Second step of rule D on the output of date_text: validate, cast and range-check."""
    ts = F.when(t.rlike(_ISO), t.try_cast("timestamp_ntz"))
    in_range = F.to_date(ts).between(F.lit(EARLIEST_DATE).cast("date"), F.lit(LATEST_DATE).cast("date"))
    return F.when(in_range, ts)


def parse_date(c: Column) -> Column:
    """Rule D: the layout that matches the whole trimmed text, as a real calendar date.

    Layouts: d/M/yyyy, yyyy-M-d, d-M-yyyy, d/M/yyyy H:m:s, yyyy-M-d H:m:s (one or two
    digits for day, month and time fields, exactly four for the year). Impossible dates
    (31/02/2020) and other text give null, as do dates outside 1677-09-22 .. 2262-04-11.
    The result is a timestamp without time zone.
    """
    return date_from_text(date_text(c))
