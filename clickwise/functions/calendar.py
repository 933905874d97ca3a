"""Calendar features of document publication times.

Publication times arrive as text, ``yyyy-MM-dd HH:mm:ss`` or a bare
``yyyy-MM-dd``, and sometimes empty or impossible (``0000-00-00``).  Both
features are computed per row from the text itself, without any time-zone
conversion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hour ranges of the time-of-day buckets (inclusive bounds, 24-hour clock).
MORNING_HOURS = (7, 12)
AFTERNOON_HOURS = (13, 17)
EVENING_HOURS = (18, 22)
# Every other hour, 23 and 0-6, is 'Night'.


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weekday_name(publish_time) -> Column:
    """Full English weekday name of the calendar date, or null if no valid date.

    The date is the text before the first space; it must be written
    ``yyyy-MM-dd`` and be a real calendar date.
    """
    text = _col(publish_time)
    date_part = F.substring_index(text, " ", 1)
    valid_shape = date_part.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    day = F.when(valid_shape, F.try_to_date(date_part, "yyyy-MM-dd"))
    return F.date_format(day, "EEEE")


def publish_hour(publish_time) -> Column:
    """Hour read from the text after the first space up to the next ':'.

    Null without a space, or when that text is not an integer in 0-23.
    """
    text = _col(publish_time)
    space = F.instr(text, " ")
    after_space = F.substring(text, space + 1, F.length(text))
    hour_text = F.substring_index(after_space, ":", 1)
    hour = F.when(
        (space > 0) & hour_text.rlike(r"^[0-9]{1,9}$"), hour_text.cast("int")
    )
    return F.when((hour >= 0) & (hour <= 23), hour)


def time_of_day(publish_time) -> Column:
    """'Morning', 'Afternoon', 'Evening' or 'Night' from the publication hour."""
    hour = publish_hour(publish_time)
    return (
        F.when(hour.isNull(), F.lit(None).cast("string"))
        .when(hour.between(*MORNING_HOURS), "Morning")
        .when(hour.between(*AFTERNOON_HOURS), "Afternoon")
        .when(hour.between(*EVENING_HOURS), "Evening")
        .otherwise("Night")
    )
