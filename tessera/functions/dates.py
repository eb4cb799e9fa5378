"""Invoice date parsing and calendar parts.

Invoice times are wall-clock local times with no zone. They are parsed straight
into ``TIMESTAMP_NTZ`` so neither the session time zone nor a daylight-saving
gap can shift them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month first, no padding needed, four-digit year, 24-hour clock: M/d/yyyy H:mm.
INVOICE_DATE_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}\z"


def parse_invoice_date(text: Column | str) -> Column:
    """Parse ``M/d/yyyy H:mm`` text strictly; anything else (or NULL) gives NULL.

    Two-digit years, ISO forms, junk and impossible values such as month 13 or
    hour 25 all give NULL rather than an error. One regular-expression test
    checks the form; the parts are then cut out with plain string splits,
    which costs far less per row than extracting each part by pattern.
    """
    c = F.col(text) if isinstance(text, str) else text
    day_part, clock = F.substring_index(c, " ", 1), F.substring_index(c, " ", -1)
    month = F.substring_index(day_part, "/", 1)
    day = F.substring_index(F.substring_index(day_part, "/", 2), "/", -1)
    year = F.substring_index(day_part, "/", -1)
    hour = F.substring_index(clock, ":", 1)
    minute = F.substring_index(clock, ":", -1)
    parts = [p.cast("int") for p in (year, month, day, hour, minute)]
    return F.when(c.rlike(INVOICE_DATE_PATTERN), F.try_make_timestamp_ntz(*parts, F.lit(0)))


def calendar_parts(ts: Column | str) -> dict[str, Column]:
    """Year, Month (1-12), DayOfWeek (1 = Sunday) and Hour (0-23) of a wall-clock time."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return {
        "Year": F.year(c),
        "Month": F.month(c),
        "DayOfWeek": F.dayofweek(c),
        "Hour": F.hour(c),
    }
