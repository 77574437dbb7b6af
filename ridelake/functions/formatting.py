"""Display texts for the dashboard tiles and map markers.

``format_number`` rounds the exact binary double half to even, so 2.675
shows as 2.67 and 0.125 as 0.12.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_text(n: Column) -> Column:
    """An integer with a comma every three digits ('12,345')."""
    return F.format_number(n, 0)


def two_decimals(x: Column) -> Column:
    """A number with two decimals and no thousands separators ('1234.50')."""
    return F.regexp_replace(F.format_number(x, 2), ",", "")


def miles_text(x: Column) -> Column:
    return F.concat(two_decimals(x), F.lit(" mi"))


def dollars_text(x: Column) -> Column:
    return F.concat(F.lit("$"), two_decimals(x))


def percent_text(x: Column) -> Column:
    return F.concat(two_decimals(x), F.lit("%"))


def marker_label(prefix: str, zone: Column) -> Column:
    """'<prefix><zone>', a missing zone name written 'None'."""
    return F.concat(F.lit(prefix), F.coalesce(zone, F.lit("None")))
