"""Small helpers for building lists of columns and structs."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def alias_columns(fields: Mapping[str, Column | str]) -> list[Column]:
    """Alias each column of a mapping to its key."""
    return [as_column(value).alias(name) for name, value in fields.items()]


def build_struct(fields: Mapping[str, Column | str]) -> Column:
    """Build a struct with the given field names, in order."""
    return F.struct(*alias_columns(fields))


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive expression in a single-row generator to block predicate pushdown.

    Otherwise the optimiser pushes later filters below the ``select`` and recomputes it in each.
    """
    return F.explode(F.array(expr))


def constants(numbers: Sequence[int]) -> Column:
    """Build a constant array of longs from one JSON literal, parsed once, whatever its length."""
    return F.from_json(F.lit(json.dumps(list(numbers))), "array<long>")


def bucket_index(value: Column, lower_bounds: Sequence[int]) -> Column:
    """Binary search ascending ``lower_bounds`` for the index of the last bound <= ``value``."""
    strides = [1 << bit for bit in reversed(range(len(lower_bounds).bit_length()))]

    def advance(index: Column, stride: Column) -> Column:
        next_index = index + stride
        return F.when(
            F.get(constants(lower_bounds), next_index) <= value, next_index
        ).otherwise(index)

    return F.aggregate(F.lit(strides), F.lit(0), advance)


def redacted_literal(spark: SparkSession, text: str) -> Column:
    """Return a constant as a scalar subquery, keeping it out of query plans and event logs."""
    return spark.createDataFrame(pa.table({"hidden": [text]})).scalar()
