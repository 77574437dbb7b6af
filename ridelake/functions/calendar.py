"""Calendar features read from a naive pickup time.

Two weekday numberings are in use: the tip model counts Sunday as 0
(``day_of_week``), the fare model counts Monday as 0 (``pickup_dayofweek``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Days 5 and 6 in the Sunday-0 numbering, that is Friday and Saturday, are the
# tip model's "weekend".  (0, 6) would be the calendar weekend.
WEEKEND_DAYS = (5, 6)
# Hours 0 to 5 inclusive count as night.
NIGHT_HOURS = (0, 5)


def pickup_hour(ts: Column) -> Column:
    return F.hour(ts)


def day_of_week_from_sunday(ts: Column) -> Column:
    """Sunday 0, Monday 1, ..., Saturday 6."""
    return F.dayofweek(ts) - 1


def day_of_week_from_monday(ts: Column) -> Column:
    """Monday 0, ..., Sunday 6."""
    return F.weekday(ts)


def pickup_month(ts: Column) -> Column:
    return F.month(ts)


def is_weekend(day_of_week: Column, weekend_days=WEEKEND_DAYS) -> Column:
    """1 when the Sunday-0 weekday is one of ``weekend_days``, else 0."""
    return F.when(day_of_week.isin(*weekend_days), 1).otherwise(0)


def is_night(hour: Column, hours=NIGHT_HOURS) -> Column:
    """1 when the hour lies in ``hours`` (inclusive), else 0."""
    return F.when(hour.between(*hours), 1).otherwise(0)
