"""Change cells, the ``{operation, newValue, oldValue}`` wrapper around every published value."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from accountwire.functions.columns import as_column, build_struct

INSERT = "INSERT"
UPDATE = "UPDATE"
DELETE = "DELETE"


def insert_cell(value: Column | str) -> Column:
    """Wrap a value of any type in an INSERT cell. The old value is a null of the same type."""
    return build_struct(
        {
            "operation": F.lit(INSERT),
            "newValue": value,
            "oldValue": F.when(F.lit(False), as_column(value)),
        }
    )


def insert_cells(values: Mapping[str, Column | str]) -> dict[str, Column]:
    """Wrap each value of a mapping in an INSERT cell."""
    return {name: insert_cell(value) for name, value in values.items()}


def change_operation(old: Column, new: Column) -> Column:
    """Return INSERT, UPDATE or DELETE, treating null as absent, or null if the values are equal."""
    operation = (
        F.when(old.isNull(), INSERT).when(new.isNull(), DELETE).otherwise(UPDATE)
    )
    return F.when(~old.eqNullSafe(new), operation)


def delta_cell(old: Column, new: Column) -> Column:
    """Return a change cell with the old and new values, or null if they are equal."""
    cell = build_struct(
        {"operation": change_operation(old, new), "newValue": new, "oldValue": old}
    )
    return F.when(~old.eqNullSafe(new), cell)


def tagged_lines(
    lines: Mapping[str, Column | str], tag_field: str, text_field: str
) -> Column:
    """Build an array of ``{tag, text}`` structs from the non-null values of a mapping."""
    structs = [
        build_struct({tag_field: F.lit(tag), text_field: text})
        for tag, text in lines.items()
    ]
    return F.filter(F.array(*structs), lambda line: line[text_field].isNotNull())
