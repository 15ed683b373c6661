"""CSV dialect, parsing and record validation for the feeds.

Fields are mapped by position, empty fields are null and whitespace is preserved. Inside double
quotes, a backslash escapes a quote or a backslash. Spark splits each record into string fields;
types are applied here because Spark's own conversions accept more formats than the feeds allow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, DataType, StructType

from accountwire.functions.columns import (
    with_pushdown_barrier,
    alias_columns,
    build_struct,
)
from accountwire.functions.times import (
    MILLIS_TIMESTAMP_PATTERN,
    DateTimePatterns,
    parse_date,
    parse_timestamp,
)
from accountwire.schemas import DATE, TIMESTAMP, STRING

CSV_DIALECT = {
    "sep": ",",
    "quote": '"',
    "escape": "\\",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# For multiline records. An explicit lineSep stops Spark from detecting and normalizing line endings.
MULTI_LINE_OPTIONS = {"multiLine": "true", "lineSep": "\n", "quoteAll": "true"}
CORRUPT_RECORD_COLUMN = "_unsplit"
SPLIT_OPTIONS = {
    **CSV_DIALECT,
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}

FIELD_COUNT = "field_count"
BAD_VALUE = "bad_value"
STRICT_TIME_FORMATS = DateTimePatterns()


def build_string_schema_ddl(schema: StructType) -> str:
    """Build a DDL schema with every field as a string, plus the corrupt record column."""
    return ", ".join(
        f"`{name}` string" for name in [*schema.names, CORRUPT_RECORD_COLUMN]
    )


def header_line(schema: StructType) -> str:
    """Return the CSV header line for ``schema``."""
    return ",".join(schema.names)


def _parse_field(raw_value: Column, data_type: DataType) -> Column:
    if data_type == DATE:
        return parse_date(raw_value)
    if data_type == TIMESTAMP:
        return parse_timestamp(raw_value, MILLIS_TIMESTAMP_PATTERN)
    if data_type == ByteType():
        return F.when(raw_value.rlike(r"\A[+-]?\d+\z"), raw_value.try_cast(data_type))
    return raw_value.try_cast(data_type)


def _parse_alternate_formats(
    raw_value: Column, data_type: DataType, formats: DateTimePatterns
) -> list[Column]:
    if data_type == DATE:
        return formats.date(raw_value)
    return formats.instant(raw_value) if data_type == TIMESTAMP else []


def apply_types(
    split_df: DataFrame,
    schema: StructType,
    formats: DateTimePatterns = STRICT_TIME_FORMATS,
) -> DataFrame:
    """Cast string fields to ``schema``, adding ``problem``, ``bad_column`` and ``other_form``.

    ``problem`` is null for a well-formed record, otherwise ``field_count`` or ``bad_value``.
    ``bad_column`` names the first invalid column of a ``bad_value`` record. ``other_form`` is true
    if a date or timestamp could only be parsed with one of the alternate ``formats``.
    """
    typed_columns, used_fallback = {}, F.lit(False)
    for field in (field for field in schema if field.dataType != STRING):
        raw_value = F.col(field.name)
        typed_columns[field.name] = strict_value = _parse_field(
            raw_value, field.dataType
        )
        if fallback_values := _parse_alternate_formats(
            raw_value, field.dataType, formats
        ):
            typed_columns[field.name] = F.coalesce(strict_value, *fallback_values)
            used_fallback |= (
                strict_value.isNull() & F.coalesce(*fallback_values).isNotNull()
            )
    typed_struct = build_struct({**typed_columns, "other_form": used_fallback})
    typed_df = split_df.select("*", with_pushdown_barrier(typed_struct).alias("_typed"))
    invalid_columns = [
        F.when(F.isnotnull(name) & F.isnull(f"_typed.{name}"), name)
        for name in typed_columns
    ]
    has_valid_field_count = F.isnull(CORRUPT_RECORD_COLUMN)
    bad_column = F.when(
        has_valid_field_count, F.coalesce(*invalid_columns, F.lit(None).cast(STRING))
    )
    problem = F.when(~has_valid_field_count, FIELD_COUNT).when(
        bad_column.isNotNull(), BAD_VALUE
    )
    flattened_columns = {
        name: F.col(f"_typed.{name}") for name in [*typed_columns, "other_form"]
    }
    validated_df = typed_df.withColumns(
        {**flattened_columns, "problem": problem, "bad_column": bad_column}
    )
    return validated_df.drop(CORRUPT_RECORD_COLUMN, "_typed")


def parse_lines(
    lines: DataFrame,
    text_column: str,
    schema: StructType,
    formats: DateTimePatterns = STRICT_TIME_FORMATS,
) -> DataFrame:
    """Parse the CSV record in ``text_column`` and add its fields, typed by :func:`apply_types`."""
    # from_csv ends a record at U+FFFF, not at LF. Lines never contain LF, so it is a safe placeholder.
    terminator = F.lit("\uffff")
    placeholder = F.lit("\n")
    fields = F.from_csv(
        F.replace(text_column, terminator, placeholder),
        build_string_schema_ddl(schema),
        SPLIT_OPTIONS,
    )
    split_df = lines.select("*", with_pushdown_barrier(fields).alias("_split"))
    restored_columns = {
        name: F.replace(f"_split.{name}", placeholder, terminator)
        for name in schema.names
    }
    split_df = split_df.select(
        *lines.columns,
        *alias_columns(restored_columns),
        f"_split.{CORRUPT_RECORD_COLUMN}",
    )
    return apply_types(split_df, schema, formats)
