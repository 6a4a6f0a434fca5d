"""Which businesses are open at a given time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.parsing import opening_hours

# Opening and closing time, one or two digits each for hour and minute.
HOURS_PATTERN = r"^([0-9]|[01][0-9]|2[0-3]):([0-9]|[0-5][0-9])-([0-9]|[01][0-9]|2[0-3]):([0-9]|[0-5][0-9])\z"
WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def business_hours_open_at(business: DataFrame, weekday: str = "Friday", time: str = "18:00") -> DataFrame:
    """``business_id, name`` of the businesses open on ``weekday`` at ``time``.

    A closing time that isn't after the opening time falls on the next day, so
    equal times mean 24 hours.  The opening minute counts, the closing one
    doesn't.  Missing days and other texts count as closed.
    """
    hour, minute = map(int, time.split(":"))
    now, day = 60 * hour + minute, WEEKDAYS.index(weekday)

    def open_span(name: str, passed: int):
        """Whether the hours that begin on day ``name`` cover the time, ``passed`` minutes after that day began."""
        text = F.element_at(opening_hours("hours"), F.lit(name))
        part = [F.regexp_extract(text, HOURS_PATTERN, i).try_cast("int") for i in range(1, 5)]
        begin, end = 60 * part[0] + part[1], 60 * part[2] + part[3]
        end = F.when(end <= begin, end + 1440).otherwise(end)
        return F.coalesce((begin <= passed) & (end > passed), F.lit(False))

    return business.filter(open_span(weekday, now) | open_span(WEEKDAYS[day - 1], now + 1440)).select("business_id", "name")
