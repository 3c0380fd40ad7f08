"""Parsing of the raw export's text times.

Two forms are accepted:

* ``YYYY Mon DD hh:mm:ss AM|PM`` with an English three-letter month in any
  case and a 12-hour clock (hours 01-12; 12 AM is midnight, 12 PM is noon);
* ISO ``YYYY-MM-DDTHH:MM:SS``.

Anything else, including calendar-impossible dates, parses to null.  The
parts are matched with regular expressions and assembled with
``try_make_timestamp_ntz``, so the result is a wall-clock time that does
not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: English month abbreviations, January to December.
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

TWELVE_HOUR = r"^\d{4} [A-Za-z]{3} \d{2} \d{2}:\d{2}:\d{2} [AaPp][Mm]$"
ISO = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$"


def _int(text: Column, pos: int, length: int) -> Column:
    return F.substring(text, pos, length).cast("int")


def parse_observation_time(text: Column) -> Column:
    """The wall-clock time in ``text``, or null when it is null or not a valid time.

    Both forms are fixed-width, so after one pattern check per form the parts
    are plain substrings.
    """
    month_of = F.create_map(*[x for i, m in enumerate(MONTHS) for x in (F.lit(m), F.lit(i + 1))])
    # 'YYYY Mon DD hh:mm:ss AM': year 1-4, month 6-8, day 10-11, hour 13-14, minute 16-17, second 19-20, AM/PM 22-23.
    hour12 = _int(text, 13, 2)
    pm = F.upper(F.substring(text, 22, 2)) == F.lit("PM")
    hour24 = (
        F.when((hour12 < 1) | (hour12 > 12), F.lit(None).cast("int"))
        .when(hour12 == 12, F.when(pm, F.lit(12)).otherwise(F.lit(0)))
        .when(pm, hour12 + 12)
        .otherwise(hour12)
    )
    from_12h = F.try_make_timestamp_ntz(
        _int(text, 1, 4),
        F.try_element_at(month_of, F.lower(F.substring(text, 6, 3))),
        _int(text, 10, 2),
        hour24,
        _int(text, 16, 2),
        _int(text, 19, 2),
    )
    # 'YYYY-MM-DDTHH:MM:SS': year 1-4, month 6-7, day 9-10, hour 12-13, minute 15-16, second 18-19.
    from_iso = F.try_make_timestamp_ntz(
        _int(text, 1, 4), _int(text, 6, 2), _int(text, 9, 2), _int(text, 12, 2), _int(text, 15, 2), _int(text, 18, 2)
    )
    return F.when(text.rlike(TWELVE_HOUR), from_12h).when(text.rlike(ISO), from_iso)
