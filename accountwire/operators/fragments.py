"""Serialize JSON documents containing arbitrarily large arrays as ordered text fragments.

The array is never built in memory. Elements are sorted across partitions and serialized
individually, and prefix sums of their sizes give their byte offsets. Elements that start in the
same fixed-size byte range form a fragment, which bounds how much of a document a task holds. A
document whose array fits in one range becomes a single fragment containing its full text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountwire.functions.json_text import to_json_text
from accountwire.functions.times import UTC
from accountwire.operators.joins import left_join_many
from accountwire.operators.latest import drop_null_keys
from accountwire.operators.nesting import NestingSpec
from accountwire.operators.numbering import add_prefix_sums

FRAGMENT_BYTES = 16 << 20


def _byte_length(text: Column) -> Column:
    return F.octet_length(text).cast("long")


def _concat_by_offset(offset_col: str, text: Column) -> Column:
    sorted_parts = F.sort_array(
        F.collect_list(F.struct(offset_col, text.alias("text")))
    )
    return F.array_join(sorted_parts["text"], "")


def _build_list_fragments(
    nesting: NestingSpec, children: DataFrame, fragment_bytes: int, zone: str
) -> DataFrame:
    """Serialize each key's children as JSON array fragments, omitting the closing bracket."""
    children = drop_null_keys(children, [nesting.on])
    items = children.select(nesting.on, nesting.element.alias("item"))
    items = items.distinct() if nesting.distinct else items
    item_json = to_json_text("item", zone)
    with_offsets = add_prefix_sums(
        items, [nesting.on], ["item"], _byte_length(item_json) + 1
    )
    delimited_json = F.concat(
        F.when(F.col("start") == 0, "[").otherwise(","), item_json
    )
    fragment_keys = [nesting.on, "total", "stretch"]
    with_offsets = with_offsets.withColumn(
        "stretch", F.expr(f"start div {fragment_bytes}")
    ).repartition(*fragment_keys)
    fragment = F.struct(
        F.min("start").alias("start"),
        "total",
        _concat_by_offset("start", delimited_json).alias("text"),
    )
    return (
        with_offsets.groupBy(fragment_keys)
        .agg(fragment.alias("_list"))
        .select(nesting.on, "_list")
    )


def build_document_fragments(
    parents: DataFrame,
    children: DataFrame,
    nesting: NestingSpec,
    depth: int = 1,
    fragment_bytes: int = FRAGMENT_BYTES,
    zone: str = UTC,
) -> DataFrame:
    """Return one row per parent and fragment, with ``value``, ``byte_offset`` and ``total_bytes``.

    A parent's ``value`` is its JSON text without the child array, which is inserted as a field
    just before the last ``depth`` closing braces. Concatenating the fragments in offset order gives
    exactly the JSON the parent would have with the array from :meth:`NestingSpec.attach`.
    """
    if fragment_bytes < 1:
        raise ValueError(f"The fragment size must be positive, not {fragment_bytes}.")
    list_fragments = _build_list_fragments(nesting, children, fragment_bytes, zone)
    start, total, text = (F.col(f"_list.{name}") for name in ("start", "total", "text"))
    prefix = F.concat(
        F.left("value", F.length("value") - depth), F.lit(f',"{nesting.name}":')
    )
    suffix = "]" + "}" * depth
    fragment = F.concat_ws(
        "",
        F.when(start == 0, prefix),
        text,
        F.when(start + _byte_length(text) == total, suffix),
    )
    columns = {
        "value": F.when(start.isNull(), F.col("value")).otherwise(fragment),
        "byte_offset": F.when(start > 0, _byte_length(prefix) + start).otherwise(0),
        "total_bytes": F.coalesce(
            _byte_length(prefix) + total + len(suffix), _byte_length(F.col("value"))
        ),
    }
    return (
        left_join_many(parents, list_fragments, [nesting.on])
        .withColumns(columns)
        .drop("_list")
    )


def reassemble_fragments(
    fragments: DataFrame, document_keys: Sequence[str]
) -> DataFrame:
    """Return each document's full ``value``, or null if a fragment is missing.

    Only use this for documents that fit in one string. Read larger ones in offset order instead.
    """
    text = _concat_by_offset("byte_offset", F.col("value"))
    is_complete = F.sum(_byte_length(F.col("value"))) == F.max("total_bytes")
    deduplicated = fragments.dropDuplicates([*document_keys, "byte_offset"])
    return deduplicated.groupBy(*document_keys).agg(
        F.when(is_complete, text).alias("value")
    )
