"""Schools whose week looks alike, as peers to compare a school with."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from schoolpulse.functions.dates import real_date
from schoolpulse.operators.ordering import with_position

WEEKDAYS = 7
#: Schools compared with each other at a time, and the views in which they are lined up.
TOGETHER, VIEWS = 2_000, 4
#: Steps of each axis of a view, as a power of two, and standard deviations that they span.
_BITS, _SPAN = 9, 8.0


def school_weeks(usage: DataFrame) -> DataFrame:
    """(center_id, week): the share of each school's time that falls on each weekday, Monday first.

    Only rows with a school, a real date and more than 0 seconds count.
    """
    day = F.weekday(real_date())
    known = usage.where("center_id is not null and actual_seconds > 0").withColumn("weekday", day).where("weekday is not null")
    sums = known.groupBy("center_id").agg(*[F.sum(F.when(F.col("weekday") == d, F.col("actual_seconds")).otherwise(0)).alias(f"d{d}") for d in range(WEEKDAYS)])
    total = sum(F.col(f"d{d}") for d in range(WEEKDAYS))
    return sums.select("center_id", F.array(*[F.col(f"d{d}") / total for d in range(WEEKDAYS)]).alias("week"))


def _codes(weeks: np.ndarray, turn: np.ndarray) -> np.ndarray:
    """One number for each week in which the leading bits of all axes come first.

    Weeks that lie close together mostly get close numbers, whatever the number of axes.
    """
    steps = np.clip((weeks @ turn / _SPAN + 0.5) * (1 << _BITS), 0, (1 << _BITS) - 1).astype(np.int64)
    codes = np.zeros(len(weeks), np.int64)
    for bit in reversed(range(_BITS)):
        for axis in range(WEEKDAYS):
            codes = codes << 1 | (steps[:, axis] >> bit & 1)
    return codes


def similar_schools(weeks: DataFrame, peers: int = 5, together: int = TOGETHER, views: int = VIEWS) -> DataFrame:
    """(center_id, peer_id, peer_rank, distance): the schools nearest to each one, nearest first.

    ``weeks`` is the table of :func:`school_weeks`; distance is that of the two weeks as points.
    The points are turned at random, lined up so that neighbours mostly stay together, and
    cut into groups of ``together`` schools, within which all are compared. Several views and
    cuts at other places find the neighbours that one cut would part. Up to ``together`` schools
    the result is exact; beyond, work grows with the number of schools, not its square.
    """
    scale = weeks.agg(*[f(F.col("week")[d]).alias(f"{f.__name__}{d}") for f in (F.avg, F.stddev_pop) for d in range(WEEKDAYS)]).first()
    middle, spread = np.array(scale, float).reshape(2, WEEKDAYS) if scale[0] is not None else np.ones((2, WEEKDAYS))
    pick = np.random.default_rng(11)
    turns = [np.linalg.qr(pick.normal(size=(WEEKDAYS, WEEKDAYS)))[0] for _ in range(views)]

    def line_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                points = (np.stack(batch["week"]) - middle) / np.where(spread > 0, spread, 1)
                yield pd.concat([batch.assign(view=view, code=_codes(points, turn)) for view, turn in enumerate(turns)])

    lined = with_position(weeks.mapInPandas(line_up, "center_id long, week array<double>, view int, code long"), ["view", "code", "center_id"], "place")
    first = F.min("place").alias("first")
    place = F.col("place") - F.col("first")
    cuts = F.array(*[F.floor((place + shift) / together) for shift in (0, together // 2)])
    groups = lined.join(F.broadcast(lined.groupBy("view").agg(first)), "view").select("center_id", "week", "view", F.posexplode(cuts).alias("cut", "part"))

    def nearest(group: pd.DataFrame) -> pd.DataFrame:
        ids, points = group["center_id"].to_numpy(), np.stack(group["week"])
        apart = np.sqrt(sum((axis[:, None] - axis) ** 2 for axis in points.T))
        np.fill_diagonal(apart, np.inf)
        count = min(peers, len(ids) - 1)
        near = np.argsort(apart, axis=1, kind="stable")[:, :count]
        own = np.repeat(np.arange(len(ids)), count)
        return pd.DataFrame({"center_id": ids[own], "peer_id": ids[near.ravel()], "distance": apart[own, near.ravel()]})

    found = groups.groupBy("view", "cut", "part").applyInPandas(nearest, "center_id long, peer_id long, distance double")
    best_first = Window.partitionBy("center_id").orderBy("distance", "peer_id")
    ranked = found.groupBy("center_id", "peer_id").agg(F.min("distance").alias("distance")).withColumn("peer_rank", F.row_number().over(best_first))
    return ranked.where(F.col("peer_rank") <= peers).select("center_id", "peer_id", "peer_rank", "distance")
