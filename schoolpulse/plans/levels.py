"""Lasting shifts in how much a school uses the product."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Two ways to cut months cost the same if they differ by less than this share of an uncut series' cost.
TIE = 1e-9


def best_cuts(series: np.ndarray, shortest: int, cut_cost: float) -> list[list[int]]:
    """Where each row of ``series`` changes its level, as indices of the first value of each later level.

    A level is at least ``shortest`` values long. A value costs its squared distance from its
    level's mean, and a cut costs ``cut_cost`` of what the row costs uncut; the cheapest cuts are
    taken, of equally cheap ones the fewest and then the earliest.

    Costs of a stretch follow from running sums. ``rest[k][s]`` is the least cost of the values from
    ``s`` on in ``k`` levels, for all rows at once.
    """
    rows, n = series.shape
    centred = series - series.mean(axis=1, keepdims=True)
    zero = np.zeros((rows, 1))
    sums, squares = (np.hstack([zero, np.cumsum(v, axis=1)]) for v in (centred, centred**2))

    def cost(start: int, end: int, row: int | slice = slice(None)) -> np.ndarray:
        return np.maximum(squares[row, end] - squares[row, start] - (sums[row, end] - sums[row, start]) ** 2 / (end - start), 0)

    uncut = cost(0, n)
    rest = [{}, {s: cost(s, n) for s in range(n - shortest + 1)}]
    for k in range(2, n // shortest + 1):
        last = rest[-1]
        rest.append({s: np.min([cost(s, t) + last[t] for t in range(s + shortest, n - (k - 1) * shortest + 1)], axis=0) for s in range(n - k * shortest + 1)})
    totals = np.array([own[0] + cut_cost * uncut * k for k, own in enumerate(rest[1:])])
    enough = totals.min(axis=0) + TIE * uncut
    levels = np.argmax(totals <= enough, axis=0) + 1
    found = []
    for row in range(rows):
        cuts, spent, start = [], cut_cost * uncut[row] * (levels[row] - 1), 0
        if np.ptp(series[row]) == 0:  # a level throughout, apart from rounding
            levels[row] = 1
        for left in range(levels[row] - 1, 0, -1):
            for end in range(start + shortest, n - left * shortest + 1):
                own = cost(start, end, row)
                if spent + own + rest[left][end][row] <= enough[row]:
                    break
            cuts.append(end)
            spent, start = spent + own, end
        found.append(cuts)
    return found


def usage_shifts(usage: DataFrame, start: date, end: date, shortest: int = 6, cut_cost: float = 0.1) -> DataFrame:
    """Months in which a school's usage moved to a lastingly higher or lower level.

    Looks at each school's hours in the months from ``start``'s to ``end``'s; months without
    usage count as 0. Returns (center_id, shift_month, hours_before, hours_after), with the mean
    monthly hours of the levels on either side; schools without a shift have no row. See
    :func:`best_cuts` for what makes a level.

    Usage is summed by school and month first, so that each school reaches Python as one row
    of as many numbers as there are months.
    """
    first, months = start.year * 12 + start.month - 1, (end.year - start.year) * 12 + end.month - start.month + 1
    month = F.col("year") * 12 + F.col("month") - 1 - first
    sums = (
        usage.where(F.col("center_id").isNotNull() & F.col("month").between(1, 12) & F.col("year").between(start.year, end.year))
        .withColumn("at", month)
        .where(F.col("at").between(0, months - 1))
        .groupBy("center_id", "at")
        .agg(F.coalesce(F.sum("actual_seconds"), F.lit(0)).alias("seconds"))
    )
    filled = F.map_from_entries(F.collect_list(F.struct("at", "seconds")))
    schools = sums.groupBy("center_id").agg(filled.alias("known"))
    series = schools.select("center_id", F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda m: F.coalesce(F.col("known")[m], F.lit(0))).alias("seconds"))

    def shifts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            if len(batch) and months >= 2 * shortest:
                seconds = np.stack(batch["seconds"]).astype(float)
                for center, own, cuts in zip(batch["center_id"], seconds / 3600, best_cuts(seconds, shortest, cut_cost)):
                    edges = [0, *cuts, months]
                    means = [own[a:b].mean() for a, b in zip(edges, edges[1:])]
                    for cut, before, after in zip(cuts, means, means[1:]):
                        at = first + cut
                        rows.append((center, date(at // 12, at % 12 + 1, 1), before, after))
            yield pd.DataFrame(rows, columns=["center_id", "shift_month", "hours_before", "hours_after"])

    return series.mapInPandas(shifts, "center_id long, shift_month date, hours_before double, hours_after double")
