"""Strict JSON parsing and typed access to the parsed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    greatest,
    lit,
    map_entries,
    overlay,
    regexp_replace,
    repeat,
    size,
    split,
    struct,
    to_json,
    transform,
    transform_values,
    translate,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from jobledger.functions.columns import built_once, to_column, let

_UNLIMITED = str(2**31 - 1)
STRICT_UNLIMITED_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": _UNLIMITED,
    "maxNumLen": _UNLIMITED,
    "maxNestingDepth": _UNLIMITED,
}


@built_once
def parse_document(text: Column | str, schema: str) -> Column:
    """Parse text with a struct, array or map `schema`; null unless it is exactly one valid JSON value.

    A field with the wrong JSON type becomes null without affecting its siblings. Spark's parsers ignore
    trailing content after the first value, so the text is wrapped in an array with a sentinel that
    must be the second and last element.

    The variant parser reads a document in one pass, but rejects very large documents and duplicate keys.
    These fall back to recursive parsing with no size limit, where structs keep the last duplicate key.
    """
    text = to_column(text)
    wrapped = concat(lit("["), text, lit(',"end"]'))

    def from_string_array(wrapper: Column) -> Column:
        is_single_document = (
            (size(wrapper) == 2)
            & (get(wrapper, 1) == "end")
            & text.rlike(r"\A\s*[\[{]")
        )
        return when(
            is_single_document,
            parse_nested_json(get(wrapper, 0), DataType.fromDDL(schema)),
        )

    def from_variant(wrapper: Column) -> Column:
        has_sentinel = try_variant_get(wrapper, "$[1]", "string") == "end"
        no_extras = try_variant_get(wrapper, "$[2]", "variant").isNull()
        fallback = let(
            from_json(wrapped, "array<string>", STRICT_UNLIMITED_JSON_OPTIONS),
            from_string_array,
        )
        return when(wrapper.isNull(), fallback).when(
            has_sentinel & no_extras, try_variant_get(wrapper, "$[0]", schema)
        )

    return let(try_parse_json(wrapped), from_variant)


def parse_nested_json(value: Column, data_type: DataType) -> Column:
    """Parse valid JSON as `data_type` one level at a time, so a type mismatch does not affect sibling fields."""

    def get_raw_type(field_type: DataType) -> DataType:
        return field_type if isinstance(field_type, VariantType) else StringType()

    def parse_level(opening_bracket: str, schema: DataType) -> Column:
        return when(
            value.startswith(opening_bracket),
            from_json(value, schema, STRICT_UNLIMITED_JSON_OPTIONS),
        )

    def parse_fields(raw_struct: Column) -> Column:
        fields = (
            parse_nested_json(raw_struct[field.name], field.dataType).alias(field.name)
            for field in data_type
        )
        return when(raw_struct.isNotNull(), struct(*fields))

    if isinstance(data_type, StructType):
        schema = StructType(
            [
                StructField(field.name, get_raw_type(field.dataType))
                for field in data_type
            ]
        )
        return let(parse_level("{", schema), parse_fields)
    if isinstance(data_type, ArrayType):
        elements = parse_level("[", ArrayType(get_raw_type(data_type.elementType)))
        return transform(
            elements, lambda element: parse_nested_json(element, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        entries = parse_level(
            "{", MapType(StringType(), get_raw_type(data_type.valueType))
        )
        return transform_values(
            entries, lambda _, entry: parse_nested_json(entry, data_type.valueType)
        )
    return value if data_type == get_raw_type(data_type) else value.try_cast(data_type)


def json_number(value: Column) -> Column:
    """Convert a numeric variant to a double; null for all other JSON types, including numeric strings."""
    return to_json(value).try_cast("double")


def json_text(value: Column) -> Column:
    """Convert a variant to a string, leaving strings unchanged and formatting numbers without scientific notation."""
    text = try_variant_get(value, "$", "string")
    has_exponent = text.contains("E") & json_number(value).isNotNull()
    return when(
        has_exponent, let(split(text, "E"), _expand_scientific_notation)
    ).otherwise(text)


def _expand_scientific_notation(parts: Column) -> Column:
    """Convert [mantissa, exponent] to a plain decimal string. The mantissa must have one integer digit."""
    exponent = parts[1].cast("int")
    zeros = repeat(lit("0"), F.abs(exponent))
    digits = concat(
        when(exponent < 0, zeros).otherwise(""), translate(parts[0], "-.", ""), zeros
    )
    decimal_str = overlay(digits, lit("."), greatest(exponent, lit(0)) + 2, 0)
    return concat(
        when(parts[0].startswith("-"), "-").otherwise(""),
        regexp_replace(decimal_str, r"\.?0*$", ""),
    )


def find_entry_by_prefix(entries: Column | str, prefix: str) -> Column:
    """Return the first map entry whose key starts with `prefix` as `struct(key, value)`; null if none matches."""
    return get(
        F.filter(map_entries(entries), lambda entry: entry["key"].startswith(prefix)), 0
    )


def resolve_ref(entities: Column, ref: Column) -> Column:
    """Look up the entity for a `{"__ref": key}` reference; null if the key is missing or not found."""
    return try_element_at(entities, ref["__ref"])
