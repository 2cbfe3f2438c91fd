"""JSON encoding and decoding of events, for both batch and streaming DataFrames."""

from __future__ import annotations

import re
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from ledgerlake import schemas
from ledgerlake.functions import money

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_FIELD = "_seal"
# Matches how ``from_json`` formats very large or very small floating-point numbers in a string field.
_REFORMATTED_NUMBER_PATTERN = r'^(-?[0-9]\.[0-9]+E-?[0-9]+|"-?Infinity")$'


def with_event(
    messages_df: DataFrame, schema: StructType = schemas.TRANSACTION
) -> DataFrame:
    """Add an ``event`` struct parsed from ``payload``; it is null unless the payload is exactly one JSON object.

    A missing or mistyped field becomes null without affecting the others, and unknown fields are ignored.
    Non-string values in string fields are serialized as compact JSON.
    """
    # ``from_json`` stops after the first value and ignores trailing content. Wrapping the payload in an array,
    # followed by a sentinel element, rejects anything after the object. The sentinel contains the payload's
    # hash, so a payload cannot forge it and close the array early.
    payload_hash = F.xxhash64("payload")
    text = F.col("payload").cast("string")
    wrapped = F.concat(
        F.lit("["),
        text,
        F.lit(f',{{"{_SENTINEL_FIELD}":'),
        payload_hash.cast("string"),
        F.lit("}]"),
    )
    wrapped_schema = ArrayType(
        StructType([*schema.fields, StructField(_SENTINEL_FIELD, LongType())])
    )
    parsed_df = messages_df.withColumn(
        "event", F.from_json(wrapped, wrapped_schema, _STRICT_JSON)
    )
    event = F.get("event", 0).dropFields(_SENTINEL_FIELD)
    # ``from_json`` parses a malformed string as null, so only events with null fields need a second syntax check.
    has_all_fields = reduce(and_, [event[name].isNotNull() for name in schema.names])
    has_valid_sentinel = (F.size("event") == 2) & (
        F.get("event", 1)[_SENTINEL_FIELD] == payload_hash
    )
    is_well_formed = (
        has_valid_sentinel
        & event.isNotNull()
        & (has_all_fields | (F.json_array_length(wrapped) == 2))
    )
    fields = F.struct(
        *[
            _restore_number_format(field, event[field.name], text).alias(field.name)
            for field in schema
        ]
    )
    # The generator blocks predicate pushdown, so downstream filters do not repeat the parsing.
    return parsed_df.withColumn(
        "event", F.explode_outer(F.when(is_well_formed, F.array(fields)))
    )


def _restore_number_format(
    field: StructField, value: Column, payload: Column
) -> Column:
    """Restore the payload's formatting of a number in a string field, e.g. 12345678.5 instead of 1.23456785E7."""
    if field.dataType != StringType():
        return value
    raw_number = F.regexp_extract(
        payload, rf'"{re.escape(field.name)}"\s*:\s*(-?[0-9][-+.0-9eE]*)', 1
    )
    is_same_number = raw_number.try_cast("double") == F.btrim(
        value, F.lit('"')
    ).try_cast("double")
    return F.when(
        value.rlike(_REFORMATTED_NUMBER_PATTERN) & is_same_number, raw_number
    ).otherwise(value)


def decode_events(
    messages_df: DataFrame, schema: StructType = schemas.TRANSACTION
) -> DataFrame:
    """Decode each message into a row of event fields. Malformed messages produce all-null rows."""
    return with_event(messages_df, schema).select("event.*")


def encode_events(events_df: DataFrame) -> DataFrame:
    """Encode each row as a UTF-8 JSON ``payload``. Null fields are included; NaN and infinity become null."""

    def to_json_value(field: StructField) -> Column:
        column = F.col(field.name)
        return (
            F.when(money.is_finite(column), column)
            if field.dataType == DoubleType()
            else column
        )

    fields = F.struct(
        *[to_json_value(field).alias(field.name) for field in events_df.schema]
    )
    return events_df.select(
        F.to_json(fields, {"ignoreNullFields": "false"}).cast("binary").alias("payload")
    )
