"""JVM-side parsing of strings that must contain exactly one JSON object."""

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    size,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    StringType,
    StructField,
    StructType,
)

from fraudlens.functions.numeric import as_column, holds

_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "unparsed"}
# Randomise the internal field names so that a payload cannot collide with or spoof them.
_ITEMS, _END = (f"{name}_{uuid.uuid4().hex}" for name in ("items", "end"))


def parse_object(
    text: Column | str, schema: StructType, strict: bool = False
) -> Column:
    """Parse a string containing exactly one JSON object into a struct. Return null for any other input.

    A field with the wrong type becomes null; with ``strict``, the whole result does. Spark's parser stops after
    the first value and ignores trailing content. To detect it, the input is wrapped in an array with a sentinel
    appended, which must then parse as the second and last element.
    """
    element_schema = StructType([*schema, StructField(_END, BooleanType())])
    wrapper_schema = StructType(
        [
            StructField(_ITEMS, ArrayType(element_schema)),
            StructField("unparsed", StringType()),
        ]
    )
    wrapped_json = concat(
        lit(f'{{"{_ITEMS}":['), as_column(text), lit(f',{{"{_END}":true}}]}}')
    )

    def extract_object(parsed: Column) -> Column:
        is_single_object = (size(parsed[_ITEMS]) == 2) & get(parsed[_ITEMS], 1)[_END]
        is_valid = (
            is_single_object & parsed["unparsed"].isNull()
            if strict
            else is_single_object
        )
        return when(is_valid, parsed[_ITEMS][0].dropFields(_END))

    # The single-element array makes Spark parse once, rather than for each reference to the result.
    return transform(
        array(from_json(wrapped_json, wrapper_schema, _OPTIONS)), extract_object
    )[0]


def is_quoted(text: Column | str, field_name: str) -> Column:
    """Check whether a field is a JSON string. Re-parses the input, so use only when the parsed value is ambiguous."""
    value = from_json(text, f"`{field_name}` variant", _OPTIONS)[field_name]
    return holds(schema_of_variant(value) == "STRING")
