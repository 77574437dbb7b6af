"""The seven data-quality rules of the trip ingest.

Each rule is a boolean column over typed trips.  Comparisons with a NULL
measure are NULL; the presence checks are never NULL.  A trip's verdict is the
three-valued AND of all rules: false if any rule fails, else NULL if any is
unknown, else true.  Spark orders NaN above every number, so a NaN fare
passes ``fare > 0`` and a NaN distance fails ``distance < 100``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

VALID = "valid"


def validity_rules() -> list[tuple[str, Column]]:
    """(name, predicate) for every rule, in the order they are reported."""
    return [
        ("distance_positive", F.col("trip_distance") > 0),
        ("distance_below_100", F.col("trip_distance") < 100),
        ("fare_positive", F.col("fare_amount") > 0),
        ("tip_not_negative", F.col("tip_amount") >= 0),
        ("pickup_parsed", F.col("pickup_time").isNotNull()),
        ("dropoff_parsed", F.col("dropoff_time").isNotNull()),
        ("passenger_present", F.col("passenger_count").isNotNull()),
    ]


def validity_verdict() -> Column:
    """The three-valued AND of all rules."""
    return reduce(lambda a, b: a & b, [rule for _, rule in validity_rules()])


def verdict_label(valid: Column) -> Column:
    """'valid', 'invalid' or 'undecided' for a true, false or NULL verdict."""
    return F.when(valid, "valid").when(~valid, "invalid").otherwise("undecided")
