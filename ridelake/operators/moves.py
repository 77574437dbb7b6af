"""Which spare taxis to send next door, so that most of an hour's shortage is met.

Every hour is a flow problem of its own between zones with taxis to spare and
bordering zones that lack some.  Spark forms the hours; the rows of one hour are at most
the pairs of neighbouring zones, however many trips there are.
"""

from __future__ import annotations

from collections import defaultdict, deque

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.operators.joins import bounded_broadcast

MOVES_SCHEMA = "hour_start timestamp_ntz, from_location_id int, to_location_id int, taxis long"


def most_moves(spare: dict[int, int], lacking: dict[int, int], borders: list[tuple[int, int]]) -> dict[tuple[int, int], int]:
    """Taxis to move over each ``(from, to)`` border, as many in all as possible.

    Borders are used one by one first.  Then, while a giver with taxis left reaches an
    unserved zone by taking over other givers' deliveries, the shortest such chain is used.
    """
    spare, lacking, moved = dict(spare), dict(lacking), defaultdict(int)
    receivers, givers = defaultdict(list), defaultdict(list)
    for giver, receiver in sorted(borders):
        receivers[giver].append(receiver)
        givers[receiver].append(giver)
        taxis = min(spare[giver], lacking[receiver])
        moved[giver, receiver] += taxis
        spare[giver] -= taxis
        lacking[receiver] -= taxis
    while chain := _chain(spare, lacking, moved, receivers, givers):
        # The chain alternates: giver, receiver, the giver it drops, that giver's new receiver, and so on.
        gained = list(zip(chain[::2], chain[1::2], strict=True))
        dropped = list(zip(chain[2::2], chain[1:-1:2], strict=True))
        taxis = min(spare[chain[0]], lacking[chain[-1]], *[moved[border] for border in dropped])
        for border in gained:
            moved[border] += taxis
        for border in dropped:
            moved[border] -= taxis
        spare[chain[0]] -= taxis
        lacking[chain[-1]] -= taxis
    return {border: taxis for border, taxis in moved.items() if taxis}


def _chain(spare, lacking, moved, receivers, givers) -> list[int]:
    """The shortest chain from a giver with taxis left to a zone that still lacks some, or nothing."""
    # No zone both gives and receives in one hour, so one table can hold both kinds.
    reached = {giver: None for giver in receivers if spare[giver]}
    waiting = deque(reached)
    while waiting:
        giver = waiting.popleft()
        for receiver in receivers[giver]:
            if receiver in reached:
                continue
            reached[receiver] = giver
            if lacking[receiver]:
                chain = [receiver]
                while reached[chain[-1]] is not None:
                    chain.append(reached[chain[-1]])
                return chain[::-1]
            for other in givers[receiver]:
                if other not in reached and moved[other, receiver]:
                    reached[other] = receiver
                    waiting.append(other)
    return []


def _hour_moves(hour: pd.DataFrame) -> pd.DataFrame:
    spare = dict(zip(hour["giver"].tolist(), hour["spare"].tolist(), strict=True))
    lacking = dict(zip(hour["receiver"].tolist(), hour["lacking"].tolist(), strict=True))
    moves = most_moves(spare, lacking, list(zip(hour["giver"].tolist(), hour["receiver"].tolist(), strict=True)))
    rows = [(hour["hour_start"].iloc[0], *border, taxis) for border, taxis in sorted(moves.items())]
    return pd.DataFrame(rows, columns=["hour_start", "from_location_id", "to_location_id", "taxis"])


def plan_moves(balance: DataFrame, neighbours: DataFrame) -> DataFrame:
    """The moves of every hour, given each zone's arrivals and departures and which zones border each other.

    ``balance`` has one row per ``location_id`` and ``hour_start``; ``neighbours``
    lists each border in both directions.  Hours without a possible move don't appear.
    """
    over = F.col("arrivals") - F.col("departures")
    spare = balance.where(over > 0).select("hour_start", F.col("location_id").alias("giver"), over.alias("spare"))
    lacking = balance.where(over < 0).select("hour_start", F.col("location_id").alias("receiver"), (-over).alias("lacking"))
    borders = bounded_broadcast(neighbours.select(F.col("location_id").alias("giver"), F.col("neighbour_id").alias("receiver")))
    possible = spare.join(borders, "giver").join(lacking, ["hour_start", "receiver"])
    return possible.groupBy("hour_start").applyInPandas(_hour_moves, MOVES_SCHEMA)
