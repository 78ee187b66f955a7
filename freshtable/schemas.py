"""Declared schemas of the tables the jobs read and write.

Schemas are fixed in code and never inferred, so a changed upstream layout
fails at analysis time instead of producing wrong rows.
"""

from pyspark.sql.types import (DecimalType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

# One delivered topic record, as landed from the change topics.
CHANGE_MESSAGE = StructType([
    StructField("topic", StringType()),
    StructField("kpartition", IntegerType()),
    StructField("koffset", LongType()),
    StructField("msg_key", StringType()),
    StructField("value", StringType()),
    StructField("created_ts", TimestampType()),
    StructField("arrival_ts", TimestampType()),
])

# Source user table (current state).
SOURCE_USER = StructType([
    StructField("id", LongType()),
    StructField("name", StringType()),
    StructField("phone", StringType()),
    StructField("address", StringType()),
    StructField("updated_at", TimestampType()),
])

# Source order table (current state).
SOURCE_ORDER = StructType([
    StructField("id", LongType()),
    StructField("user_id", LongType()),
    StructField("amount", DecimalType(14, 2)),
    StructField("status", StringType()),
    StructField("created_at", TimestampType()),
    StructField("updated_at", TimestampType()),
])

# Application user table kept fresh by the sync, unique on (name, phone).
TARGET_USER = StructType([
    StructField("name", StringType()),
    StructField("phone", StringType()),
    StructField("address", StringType()),
])

# Consumer group offset commit log.
OFFSET_COMMIT = StructType([
    StructField("group_id", StringType()),
    StructField("topic", StringType()),
    StructField("kpartition", IntegerType()),
    StructField("committed_offset", LongType()),
    StructField("committed_at", TimestampType()),
    StructField("meta", StringType()),
])

TABLE_SCHEMAS = {
    "change_messages": CHANGE_MESSAGE,
    "ods_user": SOURCE_USER,
    "ods_order": SOURCE_ORDER,
    "ads_user_income": TARGET_USER,
    "offset_commits": OFFSET_COMMIT,
}
