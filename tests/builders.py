"""Small hand-made reporting tables for unit tests.

Every name, id and date here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from schoolpulse.sources.schemas import SCHEMAS
from schoolpulse.sources.tables import Tables

USER_DEFAULTS = {
    "region_id": 1,
    "region_name": "North Resellers",
    "center_id": 10,
    "center_name": "Alpha School",
    "user_id": 100,
    "user_role": "LEARNER",
    "status": 1,
    "user_created_on": dt.datetime(2020, 1, 1, 9, 0),
    "center_created_on": dt.datetime(2019, 5, 1, 8, 0),
    "session_start_date": dt.date(2024, 1, 1),
    "session_end_date": dt.date(2024, 12, 31),
    "trainer_limit": 5,
    "student_limit": 100,
    "product": "Starter",
    "license_key": "LK-0001",
    "timestamp": dt.datetime(2024, 3, 1, 2, 0),
}


def rows_df(spark: SparkSession, name: str, rows: list[dict], defaults: dict | None = None) -> DataFrame:
    schema = SCHEMAS[name]
    base = defaults or {}
    data = [tuple({**base, **r}.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def users(spark: SparkSession, *rows: dict) -> DataFrame:
    return rows_df(spark, "users", list(rows), USER_DEFAULTS)


def usage(spark: SparkSession, *rows: dict) -> DataFrame:
    return rows_df(spark, "usage_events", list(rows), {"center_id": 10, "user_role": "LEARNER", "year": 2024, "month": 1, "day": 5, "actual_seconds": 60})


def logins(spark: SparkSession, *rows: dict) -> DataFrame:
    return rows_df(spark, "login_events", list(rows), {"center_id": 10, "user_role": "LEARNER", "year": 2024, "month": 1, "day": 5})


def daily_usage(spark: SparkSession, *rows: dict) -> DataFrame:
    defaults = {"region_name": "North Resellers", "center_name": "Alpha School", "batch_name": "B1", "year": 2024, "month": 2, "day": 1}
    return rows_df(spark, "daily_usage", list(rows), defaults)


def daily_logins(spark: SparkSession, *rows: dict) -> DataFrame:
    defaults = {"region_name": "North Resellers", "center_name": "Alpha School", "batch_name": "B1", "year": 2024, "month": 2, "day": 1}
    return rows_df(spark, "daily_logins", list(rows), defaults)


def tables(spark: SparkSession, users_rows=(), usage_rows=(), login_rows=(), daily_usage_rows=(), daily_login_rows=()) -> Tables:
    return Tables(
        users=users(spark, *users_rows),
        usage_events=usage(spark, *usage_rows),
        login_events=logins(spark, *login_rows),
        daily_usage=daily_usage(spark, *daily_usage_rows),
        daily_logins=daily_logins(spark, *daily_login_rows),
    )
