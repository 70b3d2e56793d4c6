"""Parse and validate the JSON bodies of scoring requests in batch.

Each body is parsed once in the JVM, and its fields are read as strings, since ``7`` and ``"7"`` are both accepted
as numbers. A string field is reparsed only if its value looks like another JSON type, to determine its actual type.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    exists,
    get,
    is_variant_null,
    lit,
    rint,
    size,
    transform,
    try_variant_get,
    when,
)
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from fraudlens.functions.json_objects import is_quoted, parse_object
from fraudlens.functions.numeric import DECIMAL_NUMBER, is_finite
from fraudlens.schemas import WIRE_TRANSACTION

TRANSACTION_ROUTE = "transaction"
FEATURES_ROUTE = "features"
MALFORMED = "body:malformed"

# A transaction request contains every transaction field except the two labels.
REQUEST_FIELDS = tuple(
    field
    for field in WIRE_TRANSACTION
    if field.name not in ("isFraud", "isFlaggedFraud")
)

_NON_STRING_JSON_PATTERN = r"^(?:[-+\d\[{]|(?:true|false|NaN|Infinity)\z)"


def get_route_requests(request_log: DataFrame, route: str) -> DataFrame:
    """Return the deduplicated ``request_id`` and ``body`` of a route's requests. Rows sharing an ID are duplicates."""
    return (
        request_log.filter(col("route") == route)
        .select("request_id", "body")
        .distinct()
    )


def parse_transaction_requests(
    requests: DataFrame, fields: Sequence[StructField] = REQUEST_FIELDS
) -> DataFrame:
    """Replace ``body`` with one lower-case column per field (numbers as doubles) and ``errors``.

    ``errors`` is a comma-separated list of ``field:error`` pairs, and is empty for a valid request. The
    error codes are ``missing``, ``wrong_type`` and ``negative``. Numbers may be sent as strings.
    """
    parsed = _with_parsed_body(requests, {field.name: "string" for field in fields})
    values = {field.name.lower(): _field_value(field) for field in fields}
    field_errors = [
        concat(lit(f"{field.name}:"), _validation_error(field)) for field in fields
    ]
    errors = when(_is_malformed(), MALFORMED).otherwise(concat_ws(",", *field_errors))
    return (
        parsed.withColumns(values).withColumn("errors", errors).drop("body", "_members")
    )


def parse_feature_lists(requests: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace a ``body`` like ``{"features": [1.5, 2]}`` with one double column per feature and ``errors``."""
    items = try_variant_get(_body_field("features"), "$", "array<string>")
    parsed = _with_parsed_body(requests, {"features": "variant"}).withColumn(
        "_numbers", transform(items, _parse_number)
    )
    errors = (
        when(_is_malformed(), MALFORMED)
        .when(_is_missing(_body_field("features")), "features:missing")
        .when(
            col("_numbers").isNull()
            | exists("_numbers", lambda item: ~is_finite(item)),
            "features:wrong_type",
        )
        .when(size("_numbers") != len(features), "features:wrong_length")
        .otherwise("")
    )
    values = {name: get("_numbers", index) for index, name in enumerate(features)}
    return parsed.withColumns({**values, "errors": errors}).drop(
        "body", "_members", "_numbers"
    )


def _with_parsed_body(requests: DataFrame, field_types: Mapping[str, str]) -> DataFrame:
    schema = StructType.fromDDL(
        ", ".join(f"`{name}` {data_type}" for name, data_type in field_types.items())
    )
    return requests.withColumn("_members", parse_object("body", schema, strict=True))


def _body_field(name: str) -> Column:
    return col("_members")[name]


def _is_text(field: StructField) -> bool:
    return isinstance(field.dataType, StringType)


def _is_malformed() -> Column:
    return col("_members").isNull()


def _is_missing(variant: Column) -> Column:
    return variant.isNull() | is_variant_null(variant)


def _field_value(field: StructField) -> Column:
    """Return a numeric field as a double and a string field as a string, or null if the value has the wrong type."""
    text = _body_field(field.name)
    if not _is_text(field):
        return _parse_number(text)
    return when(~text.rlike(_NON_STRING_JSON_PATTERN), text).when(
        is_quoted("body", field.name), text
    )


def _parse_number(text: Column) -> Column:
    """Cast ``text`` to a double if the whole string is a decimal number; otherwise return null."""
    return when(text.rlike(rf"^{DECIMAL_NUMBER}\z"), text.try_cast("double"))


def _validation_error(field: StructField) -> Column:
    raw_value = _body_field(field.name)
    value = col(field.name.lower())
    if _is_text(field):
        return when(raw_value.isNull(), "missing").when(value.isNull(), "wrong_type")
    is_valid_type = is_finite(value)
    if isinstance(field.dataType, IntegralType):
        is_valid_type &= value == rint(value)
    return (
        when(raw_value.isNull(), "missing")
        .when(~is_valid_type, "wrong_type")
        .when(value < 0, "negative")
    )
