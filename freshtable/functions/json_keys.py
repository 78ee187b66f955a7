"""Column expressions that read keys out of JSON change messages.

A change message is a JSON object whose top-level ``id`` names the changed
row.  Producers are sloppy, so the reader accepts single-quoted strings and
unquoted field names and takes the key from several spellings:

* a JSON number (``12``, ``12.0``, ``-3.9``, ``1.5e3``) gives its value with
  the fraction cut toward zero;
* a string of digits with optional sign, commas and fraction (``"12"``,
  ``"1,000"``, ``"-3.9"``) gives the same;
* a missing field, JSON ``null``, ``""`` or ``"null"`` gives NULL and is not an
  error;
* anything else (other text, booleans, objects, arrays, more text after the object, values outside the
  signed 64-bit range) makes the message corrupt.

Fields are parsed into ``VARIANT`` values by ``from_json``.  A variant keeps
the JSON token type and the exact decimal digits (a plain string field would
pass float tokens through a double and lose digits of 19-digit keys), and the
whole parse stays a JVM expression inside the scan's stage.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

CORRUPT_FIELD = "_corrupt_record"

# Reader options for change messages: lenient quoting, malformed text kept in
# the corrupt-record field instead of failing the task.
JSON_OPTIONS = {
    "allowUnquotedFieldNames": "true",
    "allowSingleQuotes": "true",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_FIELD,
}

# Text forms accepted as a key: optional sign, digits and commas, optional
# fraction; at least one digit.  ``\z`` is the very end, where ``$`` would also
# match before a line break.
_DIGITS_FORM = r"^[+-]?[0-9,]*(\.[0-9]*)?\z"
_END_MARK = "end of message"
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _stands_alone(value: Column) -> Column:
    """Whether nothing but white space follows the first JSON value of a text.

    Spark's parser stops after one value and ignores the rest.  A text whose
    first closing brace is also its last character has no rest.  Any other is
    read once more as the first element of a list, before an end mark.
    """
    text = F.btrim(value, F.lit(" \t\r\n"))
    listed = F.from_json(F.concat(F.lit("["), value, F.lit(f',"{_END_MARK}"]')), "array<string>", JSON_OPTIONS)
    return (F.when(F.instr(text, "}") == F.length(text), F.lit(True))
            .otherwise((F.size(listed) == 2) & (F.get(listed, F.lit(1)) == _END_MARK)))


def parse_message(value: Column, fields: Iterable[str] = ("id",)) -> Column:
    """Parse a message into a struct of VARIANT ``fields`` plus the corrupt marker.

    The struct is NULL for a NULL or blank value and where more text follows the object; ``_corrupt_record`` is set
    when the text is not a readable JSON object (arrays, ``null``, truncated
    text).  Field names match exactly, case included.
    """
    ddl = ", ".join(f"`{name}` VARIANT" for name in fields)
    return F.when(_stands_alone(value), F.from_json(value, f"{ddl}, {CORRUPT_FIELD} STRING", JSON_OPTIONS))


def is_object(parsed: Column) -> Column:
    """True when the parsed message is a readable JSON object."""
    return parsed.isNotNull() & parsed[CORRUPT_FIELD].isNull()


def _truncate_text(text: Column) -> Column:
    """Integer part of a digits-form text as BIGINT; NULL when out of range."""
    plain = F.regexp_replace(text, ",", "")
    sign = F.regexp_extract(plain, r"^([+-]?)", 1)
    digits = F.regexp_extract(plain, r"^[+-]?([0-9]*)", 1)
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    return F.concat(sign, digits).try_cast("bigint")


def exact_number(value: Column, name: str) -> Column:
    """The field ``name`` of a message as a decimal, from the digits in its text."""
    parsed = F.from_json(value, f"`{name}` DECIMAL(38,18)", JSON_OPTIONS)
    return parsed[name]


def variant_long(field: Column, exact: Column) -> Column:
    """Read one VARIANT field as a key.

    A number with an exponent or a long fraction reaches the variant as a
    double, which keeps about 16 digits; its key comes from ``exact``, which
    only such fields evaluate.

    Returns ``struct(value BIGINT, ok BOOLEAN)``: ``ok`` is false when the
    field is present but cannot be read as a key.
    """
    kind = F.schema_of_variant(field)
    text = F.variant_get(field, "$", "string")
    null_like = (field.isNull() | (kind == "VOID")
                 | ((kind == "STRING") & text.isin("", "null")))
    digits_form = text.rlike(_DIGITS_FORM) & text.rlike("[0-9]")
    value = (
        F.when(null_like, F.lit(None).cast("bigint"))
        .when(kind.isin(*_INTEGER_TYPES), F.variant_get(field, "$", "bigint"))
        .when((kind == "STRING") & digits_form, _truncate_text(text))
        .when(kind.startswith("DECIMAL") & digits_form, _truncate_text(text))
        .when(kind.startswith("DECIMAL") | (kind == "DOUBLE"),
              _truncate_text(exact.cast("string")))
        .otherwise(F.lit(None).cast("bigint"))
    )
    return F.struct(value.alias("value"), (null_like | value.isNotNull()).alias("ok"))


def field_types(value: Column) -> Column:
    """Every top-level field of a message with its JSON type, as an array of structs.

    Types are ``string``, ``number``, ``boolean``, ``null``, ``object`` and
    ``array``.  Of a repeated field name the first value counts.  NULL when the
    text is not a readable JSON object.
    """
    fields = F.map_entries(F.when(_stands_alone(value), F.from_json(value, "MAP<STRING, VARIANT>", JSON_OPTIONS)))
    first = F.filter(fields, lambda one, at: F.array_position(
        F.transform(fields, lambda other: other["key"]), one["key"]) == at + 1)

    def typed(one: Column) -> Column:
        kind = F.schema_of_variant(one["value"])
        name = (F.when(one["value"].isNull() | (kind == "VOID"), "null")
                .when(kind.isin("STRING", "BOOLEAN"), F.lower(kind))
                .when(kind.startswith("OBJECT"), "object")
                .when(kind.startswith("ARRAY"), "array").otherwise("number"))
        return F.struct(one["key"].alias("field"), name.alias("type"))

    return F.transform(first, typed)


def variant_text(field: Column) -> Column:
    """The text of a VARIANT field when it is a JSON string, else NULL."""
    return F.when(F.schema_of_variant(field) == "STRING",
                  F.variant_get(field, "$", "string"))


def corrupt_reason(value: Column, parsed: Column, key_ok: Column) -> Column:
    """Why a message is unreadable, or NULL when it is readable.

    ``empty`` for a NULL or empty value (a tombstone), ``not_object`` when the
    text is not a readable JSON object, ``bad_id`` when the key is unreadable.
    """
    return (F.when(value.isNull() | (value == ""), F.lit("empty"))
            .when(~is_object(parsed), F.lit("not_object"))
            .when(~key_ok, F.lit("bad_id")))
