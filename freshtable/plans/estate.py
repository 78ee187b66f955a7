"""Settings of the customer-database estate the shipped jobs run against.

The change topics are ``ods.v1.prod.crm.<table>``; the refresh jobs handle
``t_user`` (user_income) and ``t_order`` (order_mirror).  Topics of other
environments (``ods.v1.staging.crm.*``) share the landing area and are never
read by these jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freshtable.operators.records import change_records
from freshtable.sources.tables import read_table

PREFIX = "ods.v1.prod.crm"
USER_TABLE = "t_user"
ORDER_TABLE = "t_order"
TAG_TABLE = "t_user_tag"
HANDLED = (USER_TABLE, ORDER_TABLE)
HANDLER_OF = {USER_TABLE: "user_income", ORDER_TABLE: "order_mirror"}
USER_GROUP = "user_handle.v1"


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "change_messages")


def handled_records(spark: SparkSession, tables_dir: str,
                    tables=HANDLED, **fields) -> DataFrame:
    """Parsed change records of the handled tables' topics (corrupt included)."""
    return change_records(messages(spark, tables_dir), PREFIX, tables, **fields)
