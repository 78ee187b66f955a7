"""Topic naming: ``<prefix>.<table>``, one topic per source table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def topic_name(prefix: str, table: str) -> str:
    """The topic that carries changes of ``table``."""
    return f"{prefix}.{table}"


def topics_for(prefix: str, tables: Iterable[str]) -> list[str]:
    """Topics of the given tables, in table order."""
    return [topic_name(prefix, t) for t in tables]


def under_prefix(topic: Column, prefix: str) -> Column:
    """True for topics named ``<prefix>.<anything>``; pushed down as a
    string-prefix filter to Parquet scans."""
    return topic.startswith(prefix + ".")


def table_of(topic: Column, prefix: str) -> Column:
    """The table part of a topic under ``prefix``: the rest after the dot,
    case kept."""
    return F.substring(topic, len(prefix) + 2, 1 << 30)
