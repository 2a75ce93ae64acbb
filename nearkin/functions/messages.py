"""Strict parsing of JSON message payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    forall,
    from_json,
    get,
    lit,
    schema_of_variant,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructField, StructType, VariantType


def parse_message(payload: Column | str, schema: StructType) -> Column:
    """Parse a JSON payload into a struct matching ``schema``, or return null if it is malformed.

    A valid payload is exactly one JSON object in which every schema field is present, non-null and
    of the declared JSON type. ``from_json`` alone is too lenient: it coerces numbers to strings and
    ignores trailing content after the first value. Extra fields only need to be valid JSON.
    """
    # Wrap the payload as the first element of a two-element array, so trailing content fails validation.
    # The second element holds the payload's checksum, so a payload that closes the array early is rejected.
    checksum = xxhash64(payload)
    checksum_field = schema.names[0]
    wrapped = concat(
        lit("["),
        payload,
        lit(f',{{"{checksum_field}":'),
        checksum.cast("string"),
        lit("}]"),
    )
    variant_schema = ArrayType(
        StructType([StructField(name, VariantType()) for name in schema.names])
    )
    parsed = from_json(
        wrapped,
        variant_schema,
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )

    def extract_fields(elements: Column) -> Column:
        is_valid = get(elements, 1)[checksum_field].try_cast("bigint") == checksum
        fields = []
        for field in schema:
            variant = get(elements, 0)[field.name]
            value = variant.try_cast(field.dataType)
            is_valid = is_valid & _has_type(variant, value, field)
            fields.append(value.alias(field.name))
        return when(is_valid, struct(*fields))

    # Bind the parsed JSON to a lambda argument so it is parsed once rather than once per field.
    return transform(array(parsed), extract_fields)[0]


def _has_type(variant: Column, value: Column, field: StructField) -> Column:
    actual_type = schema_of_variant(variant)
    expected_type = field.dataType.simpleString().upper()
    if isinstance(field.dataType, ArrayType):
        return actual_type.isin(expected_type, "ARRAY<VOID>") & forall(
            value, lambda element: element.isNotNull()
        )
    return actual_type == expected_type
