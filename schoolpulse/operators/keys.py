"""Joins and picks by key where null is a key value like any other."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolpulse.functions.predicates import all_of


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with null matching null; the result keeps the left key columns.

    Null-safe equality still plans as an equi-join (sort-merge or broadcast hash), with
    the null flag as an extra key, so no pair-wise comparison is made.
    """
    r = right.select([F.col(c).alias(f"__k_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = all_of(left[c].eqNullSafe(r[f"__k_{c}"]) for c in keys)
    joined = left.join(r, cond, how)
    return joined.drop(*[f"__k_{c}" for c in keys])


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """One row per key: the row with the greatest ``order`` value, a null value ranking lowest.

    Among rows that tie on ``order`` the smallest whole row is kept, so the pick does not
    depend on partitioning. Runs as one aggregation, partial on the map side, with no
    sort of whole groups.
    """
    values = [c for c in df.columns if c not in keys]
    ranked = F.struct(
        F.col(order).isNotNull().alias("__has_order"),
        F.col(order).alias("__order"),
        F.struct(*[F.col(c) for c in values]).alias("__row"),
    )
    best = df.groupBy(*keys).agg(F.max(ranked).alias("__best"))
    return best.select(*keys, *[F.col(f"__best.__row.{c}").alias(c) for c in values]).select(df.columns)


def in_resellers(df: DataFrame, options: DataFrame, column: str = "region_name") -> DataFrame:
    """Rows whose reseller is in an option list (a one-column DataFrame of names).

    A left semi-join: each row is kept once however often its name appears in the list,
    and the list never travels through the driver.
    """
    names = options.select(F.col(options.columns[0]).alias(column))
    return df.join(names, column, "left_semi")
