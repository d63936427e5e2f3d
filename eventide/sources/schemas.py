"""Declared schemas of the raw tables, the state tables and the job outputs.

Raw tables are always read with these schemas, so a file with an unexpected layout fails
loudly instead of changing a job's types. Unsigned 32-bit columns are ``LongType`` (range
checked by ``operators.conform``); unsigned 64-bit ids are ``DecimalType(20,0)``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BinaryType, BooleanType, DateType, DecimalType, DoubleType, FloatType,
    IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType,
    TimestampType,
)


def as_nullable(dtype):
    """The same type with every field and element nullable (as Parquet files store it)."""
    if isinstance(dtype, StructType):
        return StructType([StructField(f.name, as_nullable(f.dataType), True) for f in dtype.fields])
    if isinstance(dtype, ArrayType):
        return ArrayType(as_nullable(dtype.elementType), True)
    return dtype


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


UINT64 = DecimalType(20, 0)

POINT_EVENTS = _struct(
    ("user_id", LongType()), ("event_type", StringType()), ("points_spent", LongType()),
    ("event_time", TimestampType()), ("ingest_time", TimestampType()),
)

AD_EVENTS = _struct(
    ("event_time", TimestampType()), ("user_id", LongType()), ("ad_id", LongType()),
    ("platform", StringType()), ("price", FloatType()),
)

WEB_SESSIONS = _struct(
    ("session_id", StringType()), ("user_id", UINT64), ("start_time", TimestampType()),
    ("duration_sec", LongType()), ("pages", ArrayType(StringType())),
)

ORDER_VERSIONS = _struct(
    ("order_id", StringType()), ("user_id", UINT64), ("order_date", TimestampType()),
    ("amount", DecimalType(10, 2)), ("status", StringType()),
)

GOODS_CATEGORIES = _struct(
    ("category_id", LongType()), ("category_name", StringType()), ("parent_id", LongType()),
)

RATING = _struct(("sommelier", DoubleType()), ("users", ArrayType(LongType())))

# Superset of every product kind's fields; a field a document lacks is null.
CATALOGUE_FIELDS = _struct(
    ("name", StringType()), ("type", StringType()), ("price", DoubleType()),
    ("country", StringType()), ("available", BooleanType()), ("vintage", LongType()),
    ("region", StringType()), ("grape", ArrayType(StringType())), ("rating", RATING),
    ("volume", DoubleType()), ("abv", DoubleType()), ("tags", ArrayType(StringType())),
    ("age", LongType()), ("category_id", LongType()),
)

PRODUCTS = StructType([StructField("product_id", StringType(), True), *CATALOGUE_FIELDS.fields])

PRODUCT_FEED = _struct(("line_id", LongType()), ("feed_file", StringType()), ("doc", StringType()))

USER_INFO = _struct(("email", StringType()), ("registration_date", TimestampNTZType()))

PROFILE_EVENTS = _struct(
    ("user_id", LongType()), ("event_type", StringType()), ("event_time", TimestampNTZType()),
    ("user_info", USER_INFO),
)

ARCHIVED_USERS = _struct(("user_id", LongType()), ("archived_on", DateType()))

ACCOUNT = _struct(
    ("id", LongType()), ("name", StringType()), ("email", StringType()), ("role", StringType()),
    ("updated_at", TimestampNTZType()),
)

USER_ACCOUNTS = ACCOUNT

USER_UPDATES = _struct(
    ("change_id", LongType()), ("committed_at", TimestampNTZType()), ("changed_by", StringType()),
    ("before_image", ACCOUNT), ("after_image", ACCOUNT),
)

RAW_TABLES: dict[str, StructType] = {
    "point_events": POINT_EVENTS,
    "ad_events": AD_EVENTS,
    "web_sessions": WEB_SESSIONS,
    "order_versions": ORDER_VERSIONS,
    "goods_categories": GOODS_CATEGORIES,
    "products": PRODUCTS,
    "product_feed": PRODUCT_FEED,
    "profile_events": PROFILE_EVENTS,
    "archived_users": ARCHIVED_USERS,
    "user_accounts": USER_ACCOUNTS,
    "user_updates": USER_UPDATES,
}

# Typed tables the jobs maintain.
DAILY_EVENT_STATES = _struct(
    ("event_date", DateType()), ("event_type", StringType()), ("unique_users", BinaryType()),
    ("total_spent", LongType()), ("total_actions", LongType()),
)

AD_DAILY_STATES = _struct(
    ("event_day", DateType()), ("ad_id", LongType()), ("clicks", LongType()),
    ("unique_users", BinaryType()),
)

# One row per version of an account; ``change_id`` is that of the change that started it.
ACCOUNT_HISTORY = _struct(
    ("account_id", LongType()), ("version", LongType()), ("id", LongType()), ("name", StringType()), ("email", StringType()),
    ("role", StringType()), ("valid_from", TimestampNTZType()), ("valid_to", TimestampNTZType()), ("changed_by", StringType()),
    ("change_id", LongType()),
)

# The newest row seen of each account, and the change that brought it (null for a starting row).
LAST_ACCOUNT_ROWS = _struct(
    ("id", LongType()), ("change_id", LongType()), ("name", StringType()), ("email", StringType()), ("role", StringType()),
)

SESSION_STATES = _struct(
    ("user_id", UINT64),
    ("avg_duration", _struct(("sum", LongType()), ("count", LongType()))),
    ("max_duration", LongType()),
)

USERS_AUDIT = _struct(
    ("id", LongType()), ("user_id", LongType()), ("changed_at", TimestampNTZType()),
    ("changed_by", StringType()), ("field_changed", StringType()), ("old_value", StringType()),
    ("new_value", StringType()), ("change_id", LongType()),
)

ARCHIVE_REPORT = _struct(
    ("date", StringType()), ("archived_users_count", LongType()),
    ("archived_user_ids", ArrayType(LongType())),
)

POINT_EVENTS_MONTHLY = StructType([*POINT_EVENTS.fields, StructField("event_month", IntegerType(), True)])
AD_EVENTS_MONTHLY = StructType([*AD_EVENTS.fields, StructField("event_month", IntegerType(), True)])

DECLARED_TABLES: dict[str, StructType] = {
    "point_events": POINT_EVENTS_MONTHLY,
    "daily_event_states": DAILY_EVENT_STATES,
    "ad_events": AD_EVENTS_MONTHLY,
    "ad_daily_states": AD_DAILY_STATES,
    "goods_categories": GOODS_CATEGORIES,
    "order_versions": ORDER_VERSIONS,
    "web_sessions": WEB_SESSIONS,
    "session_states": SESSION_STATES,
    "user_accounts": USER_ACCOUNTS,
    "users_audit": USERS_AUDIT,
    "archived_users": ARCHIVED_USERS,
    "products": PRODUCTS,
}

# Partition columns of the declared tables that are laid out by month.
DECLARED_PARTITIONS: dict[str, list[str]] = {
    "point_events": ["event_month"],
    "ad_events": ["event_month"],
}
