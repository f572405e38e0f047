"""The bundle of reporting tables, read with declared types.

Tables are stored one per Parquet file or folder, named after the table. Reading goes
through :func:`typed`, so a wrong guess about a source type is fixed in one place, and
the casts are no-ops that Catalyst removes when the file already has the declared type.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from schoolpulse.sources.schemas import SCHEMAS


def typed(df: DataFrame, schema: T.StructType, collation: str | None = None) -> DataFrame:
    """Select the schema's columns from ``df``, cast to the declared types, in order.

    With ``collation`` (a Spark collation name such as ``UTF8_LCASE``, which ignores
    case, or ``UNICODE_CI_AI``, which ignores case and accents) every text column
    compares, groups and joins under that collation instead of exact byte equality.
    """
    cols = []
    for f in schema.fields:
        c = F.col(f.name).cast(f.dataType)
        if collation and isinstance(f.dataType, T.StringType):
            c = F.collate(c, collation)
        cols.append(c.alias(f.name))
    return df.select(cols)


def table_location(path: str, name: str) -> str:
    """Where table ``name`` lives under ``path``: ``<path>/<name>.parquet``."""
    return f"{path.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, name: str, collation: str | None = None) -> DataFrame:
    """Read one reporting table from Parquet under ``path`` with its declared types."""
    return typed(spark.read.parquet(table_location(path, name)), SCHEMAS[name], collation)


class Tables:
    """The reporting tables, each read on first use.

    Build it from a folder with :func:`load_tables`, or from DataFrames directly
    (``Tables(users=df, ...)``), which is how tests pass small hand-made tables.
    ``collation`` applies to the frames given directly, as in :func:`typed`.
    """

    def __init__(
        self,
        reader: Callable[[str], DataFrame] | None = None,
        collation: str | None = None,
        **frames: DataFrame,
    ):
        unknown = set(frames) - set(SCHEMAS)
        if unknown:
            raise ValueError(f"unknown tables: {sorted(unknown)}")
        self._reader = reader
        self._frames: dict[str, DataFrame] = {
            name: typed(df, SCHEMAS[name], collation) for name, df in frames.items()
        }

    def table(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise KeyError(name)
        if name not in self._frames:
            if self._reader is None:
                raise KeyError(f"table {name} was not given")
            self._frames[name] = self._reader(name)
        return self._frames[name]

    @property
    def users(self) -> DataFrame:
        return self.table("users")

    @property
    def usage_events(self) -> DataFrame:
        return self.table("usage_events")

    @property
    def login_events(self) -> DataFrame:
        return self.table("login_events")

    @property
    def daily_usage(self) -> DataFrame:
        return self.table("daily_usage")

    @property
    def daily_logins(self) -> DataFrame:
        return self.table("daily_logins")

    @property
    def roster_changes(self) -> DataFrame:
        return self.table("roster_changes")

    @property
    def seat_limits(self) -> DataFrame:
        return self.table("seat_limits")


def load_tables(spark: SparkSession, path: str, collation: str | None = None) -> Tables:
    """The reporting tables stored as Parquet under ``path``.

    Names and roles match exactly by default; pass ``collation`` to match them the way a
    case- or accent-insensitive source database would (see :func:`typed`).
    """
    return Tables(reader=lambda name: read_table(spark, path, name, collation))
