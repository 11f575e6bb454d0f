"""Report the path and type of each schema violation in a JSON response body."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    flatten,
    format_string,
    is_variant_null,
    lit,
    schema_of_variant,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, BooleanType, DataType, StructType, VariantType

from rollcall.functions.bodies import NOT_JSON, RESPONSE_BODY_SCHEMA

MISSING = "missing"
WRONG_TYPE = "wrong_type"
OUT_OF_RANGE = "out_of_range"

# Path suffixes of fields that may be missing or null. All other fields are required.
_OPTIONAL_PATHS = tuple(
    f".{path}"
    for path in """city city.id country country.id title first_name last_name last_seen platform
    can_access_closed is_closed users.photos deactivated""".split()
)
_VALIDATION_ERRORS_TYPE = "array<struct<path: string, fault: string>>"


def _validate_value(value: Column, actual_type: Column, schema: DataType) -> Column:
    """Return the error for a non-null value, or null if valid. Nested values are not checked."""
    if isinstance(schema, StructType | ArrayType | BooleanType | VariantType):
        type_names = {StructType: "OBJECT", ArrayType: "ARRAY", BooleanType: "BOOLEAN"}
        return when(
            ~actual_type.startswith(type_names.get(type(schema), "STRING")), WRONG_TYPE
        )
    # An integer of up to 38 digits is parsed as a decimal, and a longer one as a double.
    overflows_decimal = (actual_type == "DOUBLE") & (
        F.abs(value.try_cast("double")) >= 1e38
    )
    is_integer = actual_type.rlike(r"^(BIGINT|DECIMAL\(\d+,0\))$") | overflows_decimal
    is_out_of_range = is_integer & value.try_cast(schema).isNull()
    return when(is_out_of_range, OUT_OF_RANGE).when(actual_type != "BIGINT", WRONG_TYPE)


def _collect_validation_errors(
    value: Column, path: Column, schema: DataType, schema_path: str
) -> Column:
    """Recursively collect a variant's errors. ``schema_path`` is its path without array indices."""
    no_errors = array().cast(_VALIDATION_ERRORS_TYPE)

    def validate_field(name: str) -> Column:
        child = try_variant_get(value, f"$.{name}", "variant")
        suffix = lit(f".{name}")
        return _collect_validation_errors(
            child, concat(path, suffix), schema[name].dataType, f"{schema_path}.{name}"
        )

    def validate_element(element: Column, index: Column) -> Column:
        element_path = format_string("%s[%d]", path, index)
        element_schema_path = (
            schema_path if isinstance(schema.elementType, StructType) else ""
        )
        return _collect_validation_errors(
            element, element_path, schema.elementType, element_schema_path
        )

    def to_error_array(error: Column) -> Column:
        return array(struct(path.alias("path"), error.alias("fault")))

    nested_errors = no_errors
    if isinstance(schema, StructType):
        nested_errors = concat(*map(validate_field, schema.names))
    elif isinstance(schema, ArrayType):
        nested_errors = flatten(
            transform(value.try_cast("array<variant>"), validate_element)
        )
    error = _validate_value(value, schema_of_variant(value), schema)
    errors_if_missing = (
        no_errors
        if schema_path.endswith(_OPTIONAL_PATHS)
        else to_error_array(lit(MISSING))
    )
    is_missing = value.isNull() | is_variant_null(value)
    return (
        when(is_missing, errors_if_missing)
        .when(error.isNotNull(), to_error_array(error))
        .otherwise(nested_errors)
    )


@cache
def body_faults() -> Column:
    """Return the ``path`` and ``fault`` of every validation error in a rejected body.

    Reads the ``body`` and ``verdict`` columns. Paths have the form
    ``$.response.users[3].last_seen.time``. Errors nested within invalid values or unknown fields
    are not reported. The expression is large, so it is built once and cached.
    """

    def build_root_error(error: str) -> Column:
        return array(struct(lit("$").alias("path"), lit(error).alias("fault")))

    def validate_document(document: Column) -> Column:
        errors = _collect_validation_errors(
            document, lit("$"), RESPONSE_BODY_SCHEMA, ""
        )
        return when(is_variant_null(document), build_root_error(WRONG_TYPE)).otherwise(
            errors
        )

    schema_errors = transform(array(try_parse_json("body")), validate_document)[0]
    return when(col("verdict") == NOT_JSON, build_root_error(NOT_JSON)).otherwise(
        schema_errors
    )
