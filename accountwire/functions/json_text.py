"""Serialise JSON in the feed's format, and parse JSON objects from possibly malformed text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from accountwire.functions.times import UTC
from accountwire.session import ALLOW_DUPLICATE_KEYS_CONF, require_setting

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}


def to_json_text(value: Column | str, time_zone: str = UTC) -> Column:
    """Serialise to compact JSON without null fields, with millisecond times in ``time_zone``."""
    return F.to_json(value, {"timeZone": time_zone, "ignoreNullFields": "true"})


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Make variant parsing keep the last value of a duplicate key, as ``from_json`` does.

    By default the whole document is rejected. Spark exposes this only as a session setting that is
    read at execution time, so it is left enabled.
    """
    require_setting(spark, ALLOW_DUPLICATE_KEYS_CONF)


def _with_variant_leaves(data_type: DataType) -> DataType:
    """Replace string leaf types with variants.

    An object or array read as a string would be returned as its JSON text.
    """
    if isinstance(data_type, StructType):
        fields = (
            StructField(f.name, _with_variant_leaves(f.dataType)) for f in data_type
        )
        return StructType(list(fields))
    if isinstance(data_type, ArrayType):
        return ArrayType(_with_variant_leaves(data_type.elementType))
    return VariantType() if data_type == StringType() else data_type


def _transform_with_sql(items: Column, sql: str) -> Column:
    """Apply ``transform`` with SQL over ``item``, which is faster to build than nested Columns."""
    return F.call_function("transform", items, F.expr(f"item -> {sql}"))


def _cast_variant_leaves_sql(value: str, data_type: DataType) -> str:
    """Build SQL that casts variant leaves to strings, or to null if they are objects or arrays."""
    if data_type == _with_variant_leaves(data_type):
        return value
    if isinstance(data_type, StructType):
        fields = (
            f"'{f.name}', {_cast_variant_leaves_sql(f'{value}.`{f.name}`', f.dataType)}"
            for f in data_type
        )
        return f"if({value} IS NULL, NULL, named_struct({', '.join(fields)}))"
    if isinstance(data_type, ArrayType):
        return f"transform({value}, item -> {_cast_variant_leaves_sql('item', data_type.elementType)})"
    text = f"CAST({value} AS string)"
    is_scalar = (
        f"left({text}, 1) NOT IN ('{{', '[') OR schema_of_variant({value}) = 'STRING'"
    )
    return f"if({is_scalar}, {text}, NULL)"


def _may_hold_container_sql(value: str, data_type: DataType) -> str:
    """Build SQL that checks whether any string leaf of ``value`` starts with ``{`` or ``[``."""
    if data_type == _with_variant_leaves(data_type):
        return "false"
    if isinstance(data_type, StructType):
        return " OR ".join(
            _may_hold_container_sql(f"{value}.`{f.name}`", f.dataType)
            for f in data_type
        )
    if isinstance(data_type, ArrayType):
        return f"exists({value}, item -> {_may_hold_container_sql('item', data_type.elementType)})"
    return f"startswith({value}, '{{') OR startswith({value}, '[')"


def parse_json_object(text: Column, schema: StructType) -> Column:
    """Parse ``text`` into a struct, or return null unless it is exactly one complete JSON object.

    The struct has the fields of ``schema`` and an unused ``_seal``. A type mismatch nulls only the
    affected field; string fields also accept numbers and booleans. Duplicate keys take the last
    value, provided :func:`allow_duplicate_json_keys` has been called.

    Spark's parsers ignore trailing content after the first value. The text is therefore parsed as
    an array element between two sentinels holding its hash, which must both keep their positions.
    ``from_json`` is fast but cannot distinguish a type mismatch from a syntax error, or an object
    or array from a string containing one, so the few ambiguous inputs are reparsed as variants.
    """
    sentinel = F.xxhash64(text)
    sentinel_json = F.concat(F.lit('{"_seal":'), sentinel.cast("string"), F.lit("}"))
    wrapped_json = F.concat(
        F.lit('{"items":['),
        sentinel_json,
        F.lit(","),
        text,
        F.lit(","),
        sentinel_json,
        F.lit("]}"),
    )
    items_type = ArrayType(StructType([*schema]).add("_seal", LongType()))
    wrapper_schema = StructType().add("items", items_type).add("misfit", StringType())
    fast_parse = F.from_json(wrapped_json, wrapper_schema, _STRICT_JSON_OPTIONS)
    variant_type = _with_variant_leaves(items_type).simpleString()
    fallback_items = _transform_with_sql(
        F.try_variant_get(F.try_parse_json(wrapped_json), "$.items", variant_type),
        _cast_variant_leaves_sql("item", items_type.elementType),
    )
    is_ambiguous_sql = f"item.misfit IS NOT NULL OR {_may_hold_container_sql('get(item.items, 1)', schema)}"
    flagged_parse = _transform_with_sql(
        F.array(fast_parse),
        f"struct(({is_ambiguous_sql}) AS is_doubtful, item.items AS items)",
    )

    def select_items(parsed: Column) -> Column:
        return F.when(parsed["is_doubtful"], fallback_items).otherwise(parsed["items"])

    def unwrap(items: Column) -> Column:
        sentinels_match = (F.get(items, 0)["_seal"] == sentinel) & (
            F.get(items, 2)["_seal"] == sentinel
        )
        return F.when(sentinels_match, items[1])

    # Bind each result to a lambda variable via a single-element array, so it is evaluated once.
    return F.transform(F.transform(flagged_parse, select_items), unwrap)[0]


def cast_variants_to_schema(
    column: str, stored_schema: StructType, target_schema: StructType
) -> Column:
    """Cast a struct of variants to ``target_schema``, matching :func:`parse_json_object`'s values.

    Each scalar and array is extracted by its own path, so Spark can read it from the typed columns
    of a shredded file, or prune it if unused. The structs enclosing them are never null.
    """

    def build_struct_sql(
        struct_type: StructType, build_field_sql: Callable[[str, DataType], str]
    ) -> str:
        fields = (
            f"'{field.name}', {build_field_sql(field.name, field.dataType)}"
            for field in struct_type
        )
        return f"named_struct({', '.join(fields)})"

    def build_extract_sql(variant: str, target_type: DataType, path: str) -> str:
        if isinstance(target_type, StructType):
            return build_struct_sql(
                target_type,
                lambda name, field_type: build_extract_sql(
                    variant, field_type, f"{path}.{name}"
                ),
            )
        read_type = _with_variant_leaves(target_type).simpleString()
        return _cast_variant_leaves_sql(
            f"try_variant_get({variant}, '{path}', '{read_type}')", target_type
        )

    def build_cast_sql(value: str, stored_type: DataType, target_type: DataType) -> str:
        if isinstance(stored_type, VariantType):
            return build_extract_sql(value, target_type, "$")
        return build_struct_sql(
            target_type,
            lambda name, field_type: build_cast_sql(
                f"{value}.{name}", stored_type[name].dataType, field_type
            ),
        )

    return F.expr(build_cast_sql(column, stored_schema, target_schema))


def variant_to_int(value: Column) -> Column:
    """Cast an integer variant to int. Numeric strings and fractional values become null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("int"))
