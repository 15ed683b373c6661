"""Mix sources to target weights, fitting each budget with an exact subset-sum search.

A source's target is met by full passes over it plus one partial pass. For the partial pass, its
documents are counted by exact length, and a bounded knapsack over this histogram finds the closest
achievable total. A seeded hash then selects the documents of each length, so results are
reproducible regardless of partitioning.

Planning shuffles only ids and sizes. Each task receives a source's length histogram rather than its
documents, and no task holds all sources, so this scales to as many sources as there are web hosts.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountwire.llm.knapsack import fit_budget
from accountwire.llm.tables import stored
from accountwire.llm.texts import word_count
from accountwire.operators.numbering import number_rows

_QUOTA_SCHEMA = (
    "key string, size long, source_size long, target double, passes long, quota long"
)


def _allocate_budget(
    sources: DataFrame, budget_share: float, max_passes: float
) -> Column:
    """Allocate the budget by weight, redistributing the excess of capped sources (water-filling).

    Each iteration aggregates the materialized ``sources`` and raises the allocation per unit of
    weight, until no more sources reach their cap.
    """
    weight = F.col("weight")
    size = F.col("source_size")
    cap = size * float(max_passes)
    budget = budget_share * (sources.agg(F.sum(size)).first()[0] or 0)
    scale, prev_num_capped = 0.0, None
    while True:
        is_capped = cap <= weight * scale
        # Decimal sums are order-independent, so the scale does not depend on partitioning.
        uncapped_weight = F.when(~is_capped, weight).cast("decimal(28, 12)")
        aggregates = (
            F.count_if(is_capped),
            F.sum(F.when(is_capped, size)),
            F.sum(uncapped_weight),
        )
        num_capped, capped_size, remaining_weight = (
            sources.filter(weight > 0).agg(*aggregates).first()
        )
        if num_capped == prev_num_capped or not remaining_weight:
            return F.least(cap, weight * scale)
        scale = max(
            scale, (budget - max_passes * (capped_size or 0)) / float(remaining_weight)
        )
        prev_num_capped = num_capped


def cyclic_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to sources sorted by name, with the null source last."""
    return F.array(*map(F.lit, weights))[F.col("position") % len(weights)]


def named_weights(weights: dict[str | None, float]) -> Column:
    """Assign weights by source name, with ``None`` for the null source. Unlisted sources get 0."""
    cases = (
        F.when(F.col("source").eqNullSafe(name), weight)
        for name, weight in weights.items()
    )
    return F.coalesce(*cases, F.lit(0.0))


def plan_mix(
    docs: DataFrame,
    weight: Column,
    budget_share: float = 1.0,
    max_passes: float = 1.0,
    seed: int = 0,
    size: Column | None = None,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Compute how many copies of each row to include in the mix.

    The output columns are ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies``
    and ``taken``, which is ``copies`` times ``size``.

    The budget is ``budget_share`` times the total size and is allocated to sources by ``weight``.
    This is an expression over a table with one row per ``source``, its ``source_size`` and its
    zero-based ``position`` in name order. Each source is capped at ``max_passes`` times its size.
    ``size`` defaults to the word count of ``text``.

    Null is treated as a regular source. A null or negative size counts as 0, and rows of size 0 are
    never selected. Duplicate rows are separate documents, and ties between equal sizes are broken
    by a seeded hash of the id. Other columns are ignored, and empty input gives an empty plan.
    """
    size = word_count("text") if size is None else size
    sizes = stored(
        docs.select(
            F.col(id_column).alias("doc_id"),
            F.col(source_column).cast("string").alias("source"),
            F.greatest(size.cast("long"), F.lit(0)).alias("size"),
        )
    )
    # Joins and row numbering need a non-null key. This one also sorts the null source last.
    source_key = F.concat_ws(":", F.isnull("source").cast("string"), "source").alias(
        "key"
    )
    histogram = stored(sizes.groupBy("source", "size").count())
    sources = histogram.groupBy("source").agg(
        F.sum(F.col("size") * F.col("count")).alias("source_size")
    )
    sources = number_rows(sources.select("*", source_key), [], ["key"])
    sources = stored(
        sources.withColumn("weight", F.greatest(weight.cast("double"), F.lit(0.0)))
    )
    target = _allocate_budget(sources, budget_share, max_passes)
    targets = sources.select("key", "source_size", target.alias("target"))

    def compute_source_quotas(group: pa.Table) -> pa.Table:
        group = group.sort_by("size")
        lengths = group["size"].to_numpy()
        counts = group["count"].to_numpy()
        source_size = group["source_size"][0].as_py()
        target = group["target"][0].as_py()
        passes, budget = divmod(round(target), source_size) if source_size else (0, 0)
        quota = np.zeros_like(counts)
        is_nonempty = lengths > 0
        if budget:
            quota[is_nonempty] = fit_budget(
                lengths[is_nonempty], counts[is_nonempty], budget, seed
            )
        group = group.select(["key", "size", "source_size", "target"])
        return group.append_column("passes", [passes * is_nonempty]).append_column(
            "quota", [quota]
        )

    quotas = (
        histogram.select(source_key, "size", "count")
        .join(targets, "key")
        .groupBy("key")
    )
    quotas = quotas.applyInArrow(compute_source_quotas, _QUOTA_SCHEMA)
    hashed = sizes.select(
        "*", source_key, F.xxhash64("doc_id", F.lit(seed)).alias("draw")
    )
    ranked = number_rows(hashed, ["key", "size"], ["draw", "doc_id"]).join(
        quotas, ["key", "size"]
    )
    copies = F.col("passes") + (F.col("position") < F.col("quota")).cast("long")
    return ranked.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
    )


def apply_mix(docs: DataFrame, plan: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Replicate each row of ``docs``, unchanged, as many times as the plan specifies.

    If several rows share an id, including a null id, its copies are split evenly among them.
    """
    copies = F.col("copies")
    rows_per_id = F.col("holders")
    copy_counts = plan.groupBy(F.struct("doc_id").alias("key")).agg(
        F.sum("copies").alias("copies"), F.count("*").alias("holders")
    )
    copy_counts = stored(copy_counts.filter(copies > 0)).hint("shuffle_hash")
    join_key = F.struct(F.col(id_column).alias("doc_id")).alias("key")
    keyed_docs = docs.select(join_key, F.struct("*").alias("row"))
    selected = keyed_docs.join(copy_counts.filter(rows_per_id == 1), "key").select(
        "row", copies
    )
    if not (duplicate_ids := copy_counts.filter(rows_per_id > 1)).isEmpty():
        numbered = number_rows(keyed_docs.join(duplicate_ids, "key"), ["key"], [])
        copies_per_row = F.floor(
            (copies + rows_per_id - 1 - F.col("position")) / rows_per_id
        )
        selected = selected.union(numbered.select("row", copies_per_row))
    repeats = F.explode(F.array_repeat(F.lit(0), copies.cast("int")))
    return selected.select("row", repeats).select("row.*")
