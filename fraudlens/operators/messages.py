"""Serialise and parse the stream scorer's JSON messages, on both batch and streaming DataFrames."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    current_timestamp,
    explode,
    floor,
    percentile_approx,
    regexp_replace,
    struct,
    to_json,
    unix_micros,
    unix_seconds,
    when,
)
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from fraudlens.functions.json_objects import is_quoted, parse_object
from fraudlens.functions.numeric import any_of
from fraudlens.functions.timestamps import epoch_micros, from_epoch_micros
from fraudlens.operators.profiling import QUANTILE_ACCURACY
from fraudlens.schemas import WIRE_TRANSACTION

# Schemas of the scorer's input and output messages. Event timestamps are send times in epoch seconds.
TRANSACTION_MESSAGE = StructType(
    [*WIRE_TRANSACTION, StructField("_event_ts", DoubleType())]
)
PREDICTION_MESSAGE = StructType(
    [
        StructField("message_id", LongType()),
        StructField("step", IntegerType()),
        StructField("type", StringType()),
        StructField("amount", DoubleType()),
        StructField("isFraud", IntegerType()),
        StructField("predicted_fraud", DoubleType()),
        StructField("event_ts", DoubleType()),
        StructField("processed_ts_ms", LongType()),
        StructField("probability", DoubleType()),
        StructField("model_version", IntegerType()),
    ]
)
# Start of the year 2100. Later event timestamps are assumed to be in the wrong unit.
LATEST_EVENT_TS = 4_102_444_800


def encode_transactions(
    transactions: DataFrame, now: Column | None = None
) -> DataFrame:
    """Serialise each transaction to a JSON ``value`` that includes the send time. Null fields are omitted."""
    event_ts = unix_micros(current_timestamp() if now is None else now) / 1e6
    return _encode(transactions.withColumn("event_ts", event_ts), TRANSACTION_MESSAGE)


def parse_transactions(messages: DataFrame, kept: Sequence[str] = ()) -> DataFrame:
    """Parse each ``value`` into the transaction columns and ``event_ts``, preceded by the ``kept`` columns.

    A field with the wrong type becomes null without affecting the rest of the message. No cleaning is applied.
    """
    return _decode(messages, TRANSACTION_MESSAGE, kept)


def decode_transactions(
    messages: DataFrame, kept: Sequence[str] = ("message_id",)
) -> DataFrame:
    """Apply ``parse_transactions`` and drop messages without a numeric amount, including all malformed ones."""
    return parse_transactions(messages, kept).filter(col("amount").isNotNull())


def encode_predictions(scored_df: DataFrame, now: Column | None = None) -> DataFrame:
    """Serialise each prediction to a JSON ``value`` with the processing time in epoch ms, truncated to seconds."""
    processed_ts_ms = unix_seconds(current_timestamp() if now is None else now) * 1000
    output_df = scored_df.withColumns(
        {"predicted_fraud": col("prediction"), "processed_ts_ms": processed_ts_ms}
    )
    return _encode(output_df, PREDICTION_MESSAGE)


def decode_predictions(messages: DataFrame) -> DataFrame:
    """Parse the scorer's output messages."""
    return _decode(messages, PREDICTION_MESSAGE, ())


def has_valid_event_ts() -> Column:
    """Check that ``event_ts`` is a plausible timestamp in epoch seconds."""
    return (col("event_ts") >= 0) & (col("event_ts") < LATEST_EVENT_TS)


def event_second() -> Column:
    """Return a decoded message's event time truncated to seconds, or ``arrived_at`` if it is missing or invalid."""
    event_time = from_epoch_micros(floor("event_ts") * 1_000_000)
    return when(has_valid_event_ts(), event_time).otherwise(col("arrived_at"))


def lag_quantiles(messages: DataFrame) -> DataFrame:
    """Compute approximate quantiles and the exact maximum of send-to-arrival lag per topic partition and day."""
    valid_df = decode_transactions(messages, ["topic_partition", "arrived_at"]).filter(
        has_valid_event_ts()
    )
    lag_micros = epoch_micros("arrived_at") - col("event_ts") * 1e6
    lag_df = valid_df.withColumn("lag", F.round(lag_micros / 1000).cast("bigint"))
    levels = {"p50_lag_ms": 0.5, "p95_lag_ms": 0.95, "p99_lag_ms": 0.99}
    quantiles = percentile_approx("lag", list(levels.values()), QUANTILE_ACCURACY)
    return lag_df.groupBy(
        "topic_partition", col("arrived_at").cast("date").alias("arrival_date")
    ).agg(
        count("*").alias("message_count"),
        *(quantiles[i].alias(name) for i, name in enumerate(levels)),
        F.max("lag").alias("max_lag_ms"),
    )


def _column_name(field: StructField) -> str:
    return field.name.lower().lstrip("_")


def _encode(df: DataFrame, schema: StructType) -> DataFrame:
    columns = (
        col(_column_name(field)).cast(field.dataType).alias(field.name)
        for field in schema
    )
    json_value = to_json(struct(*columns), {"ignoreNullFields": "true"})
    # Spark writes infinity as a string, which consumers won't read as a number. Use a literal that overflows a double.
    double_fields = [
        field for field in schema if isinstance(field.dataType, DoubleType)
    ]
    name_pattern = "|".join(field.name for field in double_fields)
    has_infinity = any_of(
        F.abs(col(_column_name(field)).cast("double")) == math.inf
        for field in double_fields
    )
    patched_json = regexp_replace(
        json_value, f'"({name_pattern})":"(-?)Infinity"', r'"$1":$2\1e999'
    )
    return df.select(
        when(has_infinity, patched_json).otherwise(json_value).alias("value")
    )


def _decode(messages: DataFrame, schema: StructType, kept: Sequence[str]) -> DataFrame:
    def extract_field(field: StructField) -> Column:
        value = col("_members")[field.name]
        if isinstance(field.dataType, DoubleType):
            # Spark also parses the strings "Infinity" and "+INF" as numbers, so set quoted infinities to null.
            value = when(
                when(F.abs(value) == math.inf, is_quoted("value", field.name)), None
            ).otherwise(value)
        return value.alias(_column_name(field))

    # The generator blocks predicate pushdown. With a plain projection, each filter would re-parse the JSON.
    parsed_df = messages.withColumn(
        "_members", explode(array(parse_object("value", schema)))
    )
    return parsed_df.select(*kept, *map(extract_field, schema))
