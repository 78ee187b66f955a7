"""Change records: from raw topic messages to typed (table, key) records.

The stages mirror how a refresh job consumes its topics:

1. select the topics of the handled tables (a filter pushed to the scan),
2. tag each message with its table, taken from the topic name,
3. parse the JSON value and take the key out (``extract_keys``),
4. drop messages without a record (corrupt ones) while keeping NULL keys,
5. union the per-table record streams by column name.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshtable.functions.json_keys import (corrupt_reason, exact_number, is_object,
                                            parse_message, variant_long,
                                            variant_text)
from freshtable.functions.topics import table_of, topics_for, under_prefix

# Columns that identify one delivered topic record and its position.
POSITION = ["kpartition", "koffset"]
ORDER = ["arrival_ts", "kpartition", "koffset"]


def select_tables(messages: DataFrame, prefix: str,
                  tables: Iterable[str] | None = None) -> DataFrame:
    """Messages of ``<prefix>.<table>`` topics, tagged with ``table_name``.

    With ``tables`` only those exact topics are kept (an ``IN`` filter on the
    scan); without, every topic under the prefix is kept.  Topics of other
    prefixes (other environments) give nothing.  The table is taken from the
    topic, never from the payload.
    """
    topic = F.col("topic")
    if tables is not None:
        cond = topic.isin(topics_for(prefix, list(tables)))
    else:
        cond = under_prefix(topic, prefix)
    return messages.where(cond).withColumn("table_name", table_of(topic, prefix))


def extract_keys(messages: DataFrame, value_col: str = "value",
                 key_field: str = "id",
                 extra_long_fields: Sequence[str] = (),
                 extra_text_fields: Sequence[str] = ()) -> DataFrame:
    """Add ``id``, ``corrupt`` and ``reason`` (plus optional extra fields).

    ``corrupt`` is true when the value is NULL or empty, is not a readable
    JSON object, or has an unreadable key; ``reason`` says which (``empty`` /
    ``not_object`` / ``bad_id``) and is NULL for readable messages.  Extra
    long fields follow the key rule but an unreadable one only gives NULL;
    extra text fields give the field's text when it is a JSON string.
    """
    fields = [key_field, *extra_long_fields, *extra_text_fields]
    parsed = parse_message(F.col(value_col), fields)
    out = messages.withColumn("_msg", parsed)
    out = out.withColumn("_key", variant_long(
        F.col("_msg")[key_field], exact_number(F.col(value_col), key_field)))
    ok = is_object(F.col("_msg")) & F.col("_key.ok")
    out = out.withColumn("_reason", corrupt_reason(F.col(value_col), F.col("_msg"),
                                                   F.col("_key.ok")))
    cols = [F.when(ok, F.col("_key.value")).alias("id")]
    for name in extra_long_fields:
        number = variant_long(F.col("_msg")[name], exact_number(F.col(value_col), name))
        cols.append(F.when(ok, number["value"]).alias(name))
    for name in extra_text_fields:
        cols.append(F.when(ok, variant_text(F.col("_msg")[name])).alias(name))
    cols += [F.col("_reason").isNotNull().alias("corrupt"), F.col("_reason").alias("reason")]
    keep = [c for c in messages.columns if c not in {"id", "corrupt", "reason", *fields}]
    # The parsed columns come out of a one-row generator.  A filter on them
    # (corrupt, id) cannot be pushed below a generator, so the JSON is parsed
    # once per message; a filter pushed into the projection would instead
    # repeat from_json for every reference in its condition.
    return out.select(*keep, F.inline(F.array(F.struct(*cols))))


def change_records(messages: DataFrame, prefix: str,
                   tables: Iterable[str] | None = None,
                   extra_long_fields: Sequence[str] = (),
                   extra_text_fields: Sequence[str] = ()) -> DataFrame:
    """Tagged and parsed change messages of the chosen topics, corrupt ones
    included (``corrupt`` flags them)."""
    return extract_keys(select_tables(messages, prefix, tables),
                        extra_long_fields=extra_long_fields,
                        extra_text_fields=extra_text_fields)


def drop_null_records(records: DataFrame) -> DataFrame:
    """Keep the messages whose mapping produced a record.

    A corrupt message maps to no record and is dropped; a readable message
    with a NULL key is a record and is kept.
    """
    return records.where(~F.col("corrupt"))


FieldMapping = Callable[[str, Column], Column]


def apply_field_mapping(messages: DataFrame, table: str,
                        mapping: FieldMapping) -> DataFrame:
    """Apply a user mapping ``(table, value) -> struct or NULL`` to messages.

    The mapping returns a Column: a struct with the record's fields, or NULL
    to discard the message.  Records are expanded into columns next to the
    message position; discarded messages are dropped.
    """
    mapped = messages.withColumn("_record", mapping(table, F.col("value")))
    # a generator drops discarded messages, so the mapping runs once per message
    # (a filter on it would be pushed down and run the mapping again)
    kept = mapped.select(*POSITION, F.explode(
        F.when(F.col("_record").isNotNull(), F.array(F.col("_record")))).alias("_record"))
    return kept.select(F.lit(table).alias("table_name"), *POSITION, "_record.*")


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL of record frames whose columns differ; missing columns are NULL."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def dedupe_redelivered(messages: DataFrame,
                       identity: Sequence[str] = ("topic", "kpartition", "koffset")) -> DataFrame:
    """Keep one row per topic record.

    Redelivered copies are equal in every column, so any copy may stay.  The
    aggregation combines copies map-side before the shuffle, so a record that
    was redelivered many times costs one row per task on the wire.
    """
    return messages.dropDuplicates(list(identity))
