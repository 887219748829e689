"""Strict parsing of JSON documents of any size.

``from_json`` coerces numbers in string fields to strings, and reports a type mismatch the same way
as a truncated document. Crawled data needs both distinctions: a document is valid or malformed as
a whole, and a type mismatch in a valid document nulls only that field. Syntax is therefore
validated first, and individual values are then parsed as VARIANTs, which retain their type. Whole
documents are never parsed as a VARIANT because of its 128 MiB size limit.
"""

import json

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)

STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}
_OPTIONS_SQL = f"map({', '.join(f'{name!r}, {value!r}' for name, value in STRICT_OPTIONS.items())})"
_VARIANT_TYPE = {StringType(): "STRING", IntegerType(): "BIGINT", LongType(): "BIGINT"}


def is_json_object(body: str) -> Column:
    """Check whether a string is exactly one valid JSON object.

    Spark's parser stops after the first value, so the body is wrapped in an outer object to make
    trailing content a parse error. The wrapper ends with the body's own hash so the body can't spoof it.
    """
    wrapped_sql = f"""concat('{{"body":', {body}, ',"hash":', xxhash64({body}), '}}')"""
    return F.expr(rf"""nvl({body} RLIKE r'\A\s*\{{'
                 AND from_json({wrapped_sql}, 'hash bigint', {_OPTIONS_SQL}).hash = xxhash64({body})
                 AND json_array_length(concat('[', {body}, ']')) = 1, false)""")


def parse_variant_struct(body: str, schema: StructType) -> Column:
    """Parse the declared fields of a valid JSON object as VARIANTs, leaving array elements as strings."""
    # Prefix a space to string elements that look like JSON objects so they aren't parsed as objects.
    padded_sql = rf"""regexp_replace({body}, r'([\[,]\s*")(\{{|\\u007[bB])', '$1 $2')"""
    sanitized_sql = rf"""if(contains({body}, '"{{') OR contains({body}, '"\\' || 'u007'), {padded_sql}, {body})"""
    return F.expr(_from_json_sql(sanitized_sql, schema))


def conform_to_schema(variant_struct: str, schema: StructType) -> Column:
    """Cast a ``parse_variant_struct`` result to ``schema``, nulling missing, mistyped and oversized fields."""
    return F.expr(_strict_cast_sql(variant_struct, schema))


def extract_variant_string(variant: str) -> Column:
    """Return a VARIANT's string value, or null if it holds another type."""
    return F.expr(_strict_cast_sql(variant, StringType()))


def _from_json_sql(text: str, schema: StructType) -> str:
    return f"from_json({text}, '{_variant_schema_ddl(schema)}', {_OPTIONS_SQL})"


def _variant_schema_ddl(data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        return f"struct<{', '.join(f'`{field.name}`: {_variant_schema_ddl(field.dataType)}' for field in data_type)}>"
    return "array<string>" if isinstance(data_type, ArrayType) else "variant"


def _strict_cast_sql(value: str, data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        fields = (
            f"'{f.name}', {_strict_cast_sql(f'{value}.`{f.name}`', f.dataType)}"
            for f in data_type
        )
        return f"named_struct({', '.join(fields)})"
    if isinstance(data_type, ArrayType):
        elements_sql = f"transform({value}, _text -> if(_text LIKE '{{%', {_from_json_sql('_text', data_type.elementType)}, NULL))"
        return f"transform({elements_sql}, _element -> {_strict_cast_sql('_element', data_type.elementType)})"
    cast_sql = f"try_variant_get({value}, '$', '{data_type.simpleString()}')"
    return f"if(schema_of_variant({value}) = '{_VARIANT_TYPE[data_type]}', {cast_sql}, NULL)"


def set_json_fields(body: Column, *columns: str) -> Column:
    """Set the named columns as fields of a valid JSON object, preserving field order. A null body stays null."""

    @F.arrow_udf("string")
    def merge_fields(bodies: pa.Array, fields: pa.Array) -> pa.Array:
        pairs = zip(bodies.to_pylist(), fields.to_pylist())
        return pa.array(
            [
                text and json.dumps(json.loads(text) | updates)
                for text, updates in pairs
            ],
            pa.string(),
        )

    return merge_fields(body, F.struct(*columns))
