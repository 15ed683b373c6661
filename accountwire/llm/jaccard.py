"""Exact Jaccard similarity self-join of documents over their word shingles.

Exact duplicates (documents with equal shingle sets) are collapsed into one representative.
Representatives with enough shared shingles are indexed by token-combination prefixes, and candidate
pairs are verified on their shared shingles. Nothing is capped or sampled; the only approximation is
that shingles are 64-bit hashes and duplicates are identified by a 128-bit digest of those hashes.

Connected components do not need every edge. Each signature bucket first pairs its documents with
one leader, which connects a cluster of near-duplicates in a linear number of comparisons.
Additional leaders cover the other clusters in a large bucket. The remaining candidates are verified
only if they would merge two components and cannot be pruned against a whole cluster at once.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountwire.llm.arrays import (
    find_sorted,
    flatten_lists,
    lengths_to_offsets,
    run_start_mask,
    to_struct_array,
    to_list_array,
)
from accountwire.llm.families import (
    find_cross_component_candidates,
    assign_cluster_groups,
    leader_aggregate,
    pair_with_new_leaders,
)
from accountwire.llm.prefixes import (
    CLASS_LIMITS,
    OrderedSets,
    min_overlap,
    prefix_signatures,
)
from accountwire.llm.shingles import (
    HOT_SHINGLE_DOC_THRESHOLD,
    SHARD_SHINGLES,
    count_shingles,
    unpack,
)
from accountwire.llm.tables import stored
from accountwire.llm.texts import text_or_empty
from accountwire.operators.components import EDGES_PER_TASK, connected_components
from accountwire.operators.joins import skew_join

_SIGNATURE_SCHEMA = (
    "doc_id long, size long, shared array<long>, "
    "prefix array<struct<signature: long, reach: long>>"
)


@dataclass(frozen=True)
class JaccardTuning:
    """Performance settings that do not affect the result."""

    shard_shingles: int = SHARD_SHINGLES
    hot_documents: int = HOT_SHINGLE_DOC_THRESHOLD
    class_limits: tuple[int, ...] = CLASS_LIMITS
    family_size: int = 16


def _sign(
    documents: pa.Table,
    shingles: pa.Table,
    threshold: Fraction,
    class_limits: tuple[int, ...],
):
    """Return shared shingles and prefix signatures for a partition's documents that could match."""
    documents = documents.sort_by("doc_id")
    ids = documents["doc_id"].to_numpy()
    sizes = documents["size"].to_numpy()
    token_doc_ids, tokens = unpack(shingles)
    doc_idx = find_sorted(ids, token_doc_ids)
    shared_counts = np.bincount(doc_idx[doc_idx >= 0], minlength=len(ids))
    can_match = shared_counts >= min_overlap(sizes, threshold)
    entries = np.flatnonzero(np.append(can_match, False)[doc_idx])
    doc_idx = doc_idx[entries]
    tokens = tokens[entries]
    levels = flatten_lists(shingles["levels"])[entries]
    order = np.argsort(tokens)
    order = order[np.argsort(doc_idx[order] * 128 + levels[order], kind="stable")]
    order = order[run_start_mask(doc_idx[order], tokens[order])]
    shared_counts = np.bincount(doc_idx[order], minlength=len(ids))
    sets = OrderedSets(
        sizes[can_match], shared_counts[can_match], tokens[order], levels[order]
    )
    set_idx, signatures, max_match_sizes = prefix_signatures(
        sets, threshold, class_limits
    )
    prefix = to_struct_array(signature=signatures.view(np.int64), reach=max_match_sizes)
    return pa.table(
        {
            "doc_id": ids[can_match],
            "size": sets.size,
            "shared": to_list_array(lengths_to_offsets(sets.shared), sets.token),
            "prefix": to_list_array(
                np.searchsorted(set_idx, np.arange(len(sets.size) + 1)), prefix
            ),
        }
    )


def _can_pair(left_column: str, right_column: str) -> Column:
    """Check that two entries have different ids and each ``size`` is within the other's ``reach``."""
    a, b = F.col(left_column), F.col(right_column)
    return (
        (a["doc_id"] != b["doc_id"])
        & (a["reach"] >= b["size"])
        & (b["reach"] >= a["size"])
    )


def _candidate_pairs(
    entries: DataFrame, left_column: str, right_column: str
) -> DataFrame:
    """Return distinct candidate pairs, materialized so Spark can size the join to their sets."""
    ids = (F.col(left_column)["doc_id"], F.col(right_column)["doc_id"])
    pairs = entries.filter(_can_pair(left_column, right_column)).select(
        F.least(*ids), F.greatest(*ids)
    )
    return stored(pairs.toDF("left_id", "right_id").distinct())


def _connected_components(links: DataFrame) -> DataFrame:
    """Label each ``doc_id`` in materialized ``links`` with its component's minimum id and size."""
    num_partitions = max(math.ceil(links.count() / EDGES_PER_TASK), 1)
    edges = links.selectExpr(
        "CAST(left_id AS string) src", "CAST(right_id AS string) dst"
    )
    nodes = connected_components(edges.coalesce(num_partitions))
    nodes = nodes.select(F.col("node").cast("long").alias("doc_id"), "component")
    component_stats = nodes.groupBy("component").agg(
        F.min("doc_id").alias("component_id"), F.count("*").alias("members")
    )
    return stored(skew_join(nodes, component_stats, ["component"]).drop("component"))


def _with_component(df: DataFrame, components: DataFrame, id_column: str) -> DataFrame:
    """Add ``component_id``, defaulting to the row's own id if it has no links."""
    lookup = components.withColumnRenamed("doc_id", id_column)
    joined = skew_join(df, lookup, [id_column], "left")
    return joined.withColumn("component_id", F.coalesce("component_id", id_column))


class JaccardJoin:
    """An index for finding pairs (links) in ``docs`` with similarity of at least ``threshold``.

    Building the index runs Spark jobs.

    Text is split on ASCII whitespace and A to Z are lowercased. A document's set holds its distinct
    shingles of ``width`` words, or its whole word sequence if it is shorter. A text that is null or
    has no words has an empty set and matches nothing. The threshold is inclusive. Rows with a null
    id are excluded. Ids must be unique, except for fully duplicated rows. Other columns are
    ignored, and empty input gives empty results.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        id_column: str = "doc_id",
        text_column: str = "text",
        tuning: JaccardTuning = JaccardTuning(),
    ) -> None:
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1."
            )
        self._family_size = max(tuning.family_size, 2)
        self.threshold = exact_threshold = Fraction(threshold).limit_denominator(
            1_000_000
        )
        texts = docs.select(
            F.col(id_column).cast("long").alias("doc_id"),
            text_or_empty(text_column).alias("text"),
        )
        shingle_counts = count_shingles(
            texts.filter("doc_id IS NOT NULL"),
            width,
            tuning.shard_shingles,
            tuning.hot_documents,
        )
        duplicate_groups = shingle_counts.documents.filter("size > 0").groupBy(
            "digest", "size"
        )
        min_ids = duplicate_groups.agg(F.min("doc_id").alias("representative_id"))
        members = skew_join(
            shingle_counts.documents.distinct(), min_ids, ["digest", "size"], "left"
        )
        self._members = stored(
            members.select(
                "doc_id",
                "size",
                "part",
                F.coalesce("representative_id", "doc_id").alias("representative_id"),
            )
        )

        def compute_partition_signatures(
            documents: pa.Table, shingles: pa.Table
        ) -> pa.Table:
            return _sign(documents, shingles, exact_threshold, tuning.class_limits)

        def group_by_partition(df: DataFrame):
            return df.repartition(shingle_counts.parts, "part").groupBy("part")

        representatives = self._members.filter(
            "doc_id = representative_id AND size > 0"
        )
        cogrouped = group_by_partition(representatives).cogroup(
            group_by_partition(shingle_counts.shared)
        )
        self._signed = stored(
            cogrouped.applyInArrow(compute_partition_signatures, _SIGNATURE_SCHEMA)
        )
        self._entries = stored(self._contested_entries())

    def _contested_entries(self) -> DataFrame:
        """Prune index entries that cannot form a pair and add each bucket's ``leader``."""
        entries = self._signed.select("doc_id", "size", F.inline("prefix"))
        size = F.col("size")
        max_match_size = F.col("reach")
        entries = entries.select(
            "*", F.struct("doc_id", "size", "reach").alias("entry")
        )
        can_lead = max_match_size >= size
        buckets = entries.groupBy("signature").agg(
            F.count("*").alias("entries"),
            F.min(F.when(can_lead, size)).alias("least_size"),
            F.max(F.when(can_lead, max_match_size)).alias("most_reach"),
            leader_aggregate(),
        )
        candidate_buckets = buckets.filter("entries > 1 AND leader IS NOT NULL")
        entries = skew_join(entries, candidate_buckets, ["signature"])
        in_range = (max_match_size >= F.col("least_size")) & (
            size <= F.col("most_reach")
        )
        return entries.filter(in_range).select("signature", "doc_id", "entry", "leader")

    def _verified(self, pairs: DataFrame) -> DataFrame:
        for side in ("left", "right"):
            sets = self._signed.select("doc_id", F.struct("size", "shared"))
            pairs = skew_join(pairs, sets.toDF(f"{side}_id", side), [f"{side}_id"])
        overlap = F.size(F.array_intersect("left.shared", "right.shared")).cast("long")
        total_size = F.col("left.size") + F.col("right.size")
        numerator = self.threshold.numerator
        denominator = self.threshold.denominator
        matches = pairs.filter(
            overlap * (numerator + denominator) >= total_size * numerator
        )
        return matches.select(
            "left_id",
            "right_id",
            (overlap / (total_size - overlap)).alias("similarity"),
        )

    def membership(self) -> DataFrame:
        """Return each document's ``n_shingles`` and ``representative_id``.

        The representative is the smallest id with the same shingle set.
        """
        return self._members.selectExpr(
            "doc_id", "size AS n_shingles", "representative_id"
        )

    def links(self) -> DataFrame:
        """Return all links between representatives as ``left_id``, ``right_id``, ``similarity``.

        ``left_id`` is the smaller id. The number of links in a near-duplicate cluster is quadratic
        in its size; ``components`` avoids enumerating them.
        """
        entries = self._entries.select("signature", "entry")
        smaller = entries.filter("entry.reach >= entry.size").toDF("signature", "other")
        return self._verified(
            _candidate_pairs(
                skew_join(entries, smaller, ["signature"]), "entry", "other"
            )
        )

    def link_counts(self) -> DataFrame:
        """Count each document's matches as ``n_links``, including its exact duplicates."""
        members = self.membership()
        group_sizes = members.groupBy("representative_id").agg(
            F.count("*").alias("copies")
        )
        symmetric_expr = (
            "stack(2, left_id, right_id, right_id, left_id) AS (id, representative_id)"
        )
        neighbors = skew_join(
            self.links().selectExpr(symmetric_expr), group_sizes, ["representative_id"]
        )
        duplicate_counts = group_sizes.select("representative_id", F.col("copies") - 1)
        totals = (
            duplicate_counts.toDF("id", "copies")
            .union(neighbors.select("id", "copies"))
            .groupBy("id")
        )
        totals = totals.sum("copies").toDF("representative_id", "n_links")
        return skew_join(members, totals, ["representative_id"]).select(
            "doc_id", "n_links"
        )

    def _gather_families(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the links to leaders, their components, and the entries still unresolved.

        Each iteration uses four times as many leaders, until one finds too few links for a cluster.
        """
        links = stored(
            self._verified(_candidate_pairs(self._entries, "entry", "leader"))
        )
        entries = self._entries.filter("doc_id != leader.doc_id")
        num_leaders = 2
        while True:
            components = _connected_components(links)
            entries = entries.select("signature", "doc_id", "entry")
            entries = assign_cluster_groups(
                _with_component(entries, components, "doc_id"), self._family_size
            )
            with_leaders = pair_with_new_leaders(
                entries, num_leaders, self._family_size
            )
            if (
                pairs := _candidate_pairs(with_leaders, "entry", "leader")
            ).count() < self._family_size:
                break
            if (new_links := stored(self._verified(pairs))).count() < self._family_size:
                break
            links = links.union(new_links)
            num_leaders = 4 * num_leaders
        return links, components, entries

    def components(self) -> DataFrame:
        """Return ``membership`` with ``component_id``, the smallest id in the connected component."""
        links, components, unresolved = self._gather_families()
        candidates = find_cross_component_candidates(
            unresolved, self._signed.select("doc_id", "shared"), self.threshold
        )
        new_links = stored(
            self._verified(_candidate_pairs(candidates, "entry", "other"))
        )
        if not new_links.isEmpty():
            components = _connected_components(links.union(new_links))
        assignments = _with_component(
            self.membership(), components, "representative_id"
        )
        return assignments.select(
            "doc_id", "n_shingles", "component_id", "representative_id"
        )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the rows with the smallest id in each component, unchanged; see ``JaccardJoin``.

    An id with several different shingle sets would connect unrelated documents, so it raises a
    ``ValueError`` that reports the id.
    """
    join = JaccardJoin(docs, width, threshold, id_column, text_column)
    if (
        conflict := join.membership()
        .groupBy("doc_id")
        .count()
        .filter("count > 1")
        .first()
    ):
        raise ValueError(
            f"The id {conflict.doc_id} has {conflict['count']} different texts."
        )
    components = join.components()
    duplicate_ids = (
        components.filter("doc_id != component_id")
        .select("doc_id")
        .hint("shuffle_hash")
    )
    return docs.join(duplicate_ids, docs[id_column] == duplicate_ids["doc_id"], "anti")
