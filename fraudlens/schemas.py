"""Schemas for the platform's tables and messages."""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

# Transaction fields as named in CSV headers and JSON messages, in file order. Tables use lowercase names.
WIRE_TRANSACTION = StructType(
    [
        StructField("step", IntegerType()),
        StructField("type", StringType()),
        StructField("amount", DoubleType()),
        StructField("nameOrig", StringType()),
        StructField("oldbalanceOrg", DoubleType()),
        StructField("newbalanceOrig", DoubleType()),
        StructField("nameDest", StringType()),
        StructField("oldbalanceDest", DoubleType()),
        StructField("newbalanceDest", DoubleType()),
        StructField("isFraud", IntegerType()),
        StructField("isFlaggedFraud", IntegerType()),
    ]
)
TRANSACTION = StructType(
    [StructField(field.name.lower(), field.dataType) for field in WIRE_TRANSACTION]
)
LANDED_TRANSACTION = StructType(
    [
        StructField("path", StringType()),
        StructField("file_date", DateType()),
        *TRANSACTION,
    ]
)

TRANSACTION_COLUMNS = tuple(TRANSACTION.fieldNames())
TEXT_COLUMNS = ("type", "nameorig", "namedest")
MONEY_COLUMNS = (
    "amount",
    "oldbalanceorg",
    "newbalanceorig",
    "oldbalancedest",
    "newbalancedest",
)
PAYMENT_FEATURES = ("amount", "hour", "country_risk")

FILE_ARCHIVE = "path string, modified_at timestamp_ntz, content string"
MESSAGE_LOG = (
    "message_id bigint, topic_partition int, arrived_at timestamp_ntz, value string"
)
LABELLED_PAYMENT = "transaction_id bigint, amount double, hour bigint, country_risk double, is_fraud bigint"
MODEL_VERSION = (
    "run_id bigint, model_name string, version bigint, stage string, created_at timestamp_ntz, "
    "params array<struct<name string, value string>>, metrics array<struct<name string, value double>>"
)

TABLES: dict[str, StructType | str] = {
    "transactions": TRANSACTION,
    "raw_files": FILE_ARCHIVE,
    "txn_messages": MESSAGE_LOG,
    "scoring_requests": (
        "request_id bigint, session_id bigint, sent_at timestamp_ntz, route string, body string, outcome string"
    ),
    "labelled_payments": LABELLED_PAYMENT,
    "driver_hourly_stats": (
        "driver_id bigint, event_timestamp timestamp_ntz, created timestamp_ntz, "
        "conv_rate float, acc_rate float, avg_daily_trips bigint"
    ),
    "driver_trip_stats": (
        "driver_id bigint, event_timestamp timestamp_ntz, created timestamp_ntz, "
        "total_trips bigint, total_distance_km double, total_revenue double, avg_rating float"
    ),
    "driver_lookups": "driver_id bigint, event_timestamp timestamp_ntz",
    "model_versions": MODEL_VERSION,
    "model_predictions": "example_id bigint, run_id bigint, scored_at timestamp_ntz, is_fraud int, probability double",
    "stream_progress": (
        "stream_id bigint, offered_rps int, polled_at timestamp_ntz, batch_id bigint, "
        "input_rps double, processed_rps double, batch_duration_ms double, num_input bigint"
    ),
    "metric_samples": (
        "metric string, cluster_name string, namespace string, deployment string, pod string, "
        "container string, resource string, ts timestamp_ntz, value double"
    ),
}
