"""Declared column types of the reporting tables.

The source system enforces no type, key or constraint, so every column is nullable and
every table is cast to these types once, when it is read.
"""

from __future__ import annotations

from pyspark.sql import types as T

USERS = T.StructType(
    [
        T.StructField("region_id", T.LongType()),
        T.StructField("region_name", T.StringType()),
        T.StructField("center_id", T.LongType()),
        T.StructField("center_name", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("user_role", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("user_created_on", T.TimestampNTZType()),
        T.StructField("center_created_on", T.TimestampNTZType()),
        T.StructField("session_start_date", T.DateType()),
        T.StructField("session_end_date", T.DateType()),
        T.StructField("trainer_limit", T.IntegerType()),
        T.StructField("student_limit", T.IntegerType()),
        T.StructField("product", T.StringType()),
        T.StructField("license_key", T.StringType()),
        T.StructField("timestamp", T.TimestampNTZType()),
    ]
)

_DAY_PARTS = [
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
]

USAGE_EVENTS = T.StructType(
    [T.StructField("center_id", T.LongType()), T.StructField("user_role", T.StringType())]
    + _DAY_PARTS
    + [T.StructField("actual_seconds", T.LongType())]
)

LOGIN_EVENTS = T.StructType(
    [T.StructField("center_id", T.LongType()), T.StructField("user_role", T.StringType())]
    + _DAY_PARTS
)

_BATCH_NAMES = [
    T.StructField("region_name", T.StringType()),
    T.StructField("center_name", T.StringType()),
    T.StructField("batch_name", T.StringType()),
]

DAILY_USAGE = T.StructType(
    _BATCH_NAMES + _DAY_PARTS + [T.StructField("usage_hours", T.DecimalType(18, 4))]
)

DAILY_LOGINS = T.StructType(
    _BATCH_NAMES + _DAY_PARTS + [T.StructField("login_count", T.LongType())]
)

ROSTER_CHANGES = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("center_id", T.LongType()),
        T.StructField("user_role", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("changed_on", T.TimestampNTZType()),
    ]
)

SEAT_LIMITS = T.StructType(
    [
        T.StructField("center_id", T.LongType()),
        T.StructField("valid_from", T.DateType()),
        T.StructField("trainer_limit", T.IntegerType()),
        T.StructField("student_limit", T.IntegerType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "users": USERS,
    "usage_events": USAGE_EVENTS,
    "login_events": LOGIN_EVENTS,
    "daily_usage": DAILY_USAGE,
    "daily_logins": DAILY_LOGINS,
    "roster_changes": ROSTER_CHANGES,
    "seat_limits": SEAT_LIMITS,
}

# The tables every report set needs; snapshots copy these.
TABLE_NAMES: tuple[str, ...] = ("users", "usage_events", "login_events", "daily_usage", "daily_logins")

# Tables with split calendar-day columns; snapshots partition them by year and month.
DATED_TABLES: tuple[str, ...] = ("usage_events", "login_events", "daily_usage", "daily_logins")
