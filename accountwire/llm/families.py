"""Generate candidate pairs across the components of a similarity join, without pairing all members.

A large component is a *cluster*. Within a signature, each cluster forms its own group (the ``camp``
column), and all other entries form one unclustered group. A document's shingle overlap with any
cluster member is at most its overlap with the union of all members, so one comparison with the
union can prune the whole cluster. Edits unique to one member do not loosen this bound, as they
would a radius around a cluster centre.

An ``entry`` is a struct of ``doc_id``, ``size`` and ``reach``, the maximum size of a matching set.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountwire.llm.tables import stored
from accountwire.operators.joins import skew_join

# A cluster with this sentinel id is treated as unclustered: extra comparisons, but no lost matches.
_UNCLUSTERED = -(1 << 63)


def leader_aggregate() -> Column:
    """Return an aggregate that selects the entry with the fewest unshared shingles as leader.

    The smaller set of a pair has ``reach >= size``, so only those entries are eligible.
    """
    size = F.col("entry.size")
    max_match_size = F.col("entry.reach")
    return F.min(
        F.when(max_match_size >= size, F.struct(size / max_match_size, "entry"))
    )["entry"].alias("leader")


def assign_cluster_groups(entries: DataFrame, min_cluster_size: int) -> DataFrame:
    """Keep entries of multi-component signatures; add group ``camp`` and unclustered count ``loose``.

    ``entries`` must have ``component_id`` and the component size ``members``, null for singletons.
    """
    group_id = F.when(
        F.col("members") >= min_cluster_size, F.col("component_id")
    ).otherwise(_UNCLUSTERED)
    entries = entries.select(
        "signature", "doc_id", "entry", "component_id", group_id.alias("camp")
    )
    buckets = entries.groupBy("signature").agg(
        (F.min("component_id") < F.max("component_id")).alias("divided"),
        F.count_if(F.col("camp") == _UNCLUSTERED).alias("loose"),
    )
    return stored(
        skew_join(entries, buckets.filter("divided").drop("divided"), ["signature"])
    )


def pair_with_new_leaders(
    entries: DataFrame, max_leaders: int, min_cluster_size: int
) -> DataFrame:
    """Pair each unclustered ``entry`` with up to ``max_leaders`` leaders from its signature.

    Each ``leader`` is unclustered too. Only signatures with enough unclustered entries to contain
    that many clusters are included.
    """
    unclustered = entries.filter(
        (F.col("camp") == _UNCLUSTERED)
        & (F.col("loose") > max_leaders * min_cluster_size)
    )
    hash_bucket = F.pmod(F.xxhash64("doc_id"), max_leaders)
    leaders = unclustered.groupBy("signature", hash_bucket).agg(leader_aggregate())
    return skew_join(unclustered, leaders.select("signature", "leader"), ["signature"])


def _cluster_union_overlaps(probes: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """Count each document's ``overlap`` with the union of each ``target`` cluster's shingles."""
    roles = probes.selectExpr(
        "doc_id", "stack(2, camp, true, target, false) AS (target, is_member)"
    )
    roles = stored(roles.filter(F.col("target") != _UNCLUSTERED).distinct())
    shingles = skew_join(roles, shingle_sets, ["doc_id"])
    shingles = shingles.select(*roles.columns, F.explode("shared").alias("shingle"))
    cluster_shingles = stored(
        shingles.filter("is_member").select("target", "shingle").distinct()
    )
    matches = skew_join(
        shingles.filter("NOT is_member"), cluster_shingles, ["target", "shingle"]
    )
    return stored(
        matches.groupBy("doc_id", "target").agg(F.count("*").alias("overlap"))
    )


def find_cross_component_candidates(
    entries: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return ``entry`` and ``other`` pairs that share a signature and could link two components.

    Each entry probes the other groups of its signature, and a pair is kept only if neither side's
    probe is pruned. ``shingle_sets`` has each ``doc_id`` with its ``shared`` shingles.
    """
    size = F.col("entry.size")
    max_match_size = F.col("entry.reach")
    targets = entries.groupBy("signature", F.col("camp").alias("target")).agg(
        F.min(size).alias("least_size"), F.max(max_match_size).alias("most_reach")
    )
    is_eligible = (F.col("camp") != F.col("target")) | (F.col("camp") == _UNCLUSTERED)
    in_range = (max_match_size >= F.col("least_size")) & (size <= F.col("most_reach"))
    probes = stored(
        skew_join(entries, targets, ["signature"]).filter(is_eligible & in_range)
    )

    numerator = threshold.numerator
    denominator = threshold.denominator
    # The unclustered group has no shingle union, so its overlap is null, which `least` ignores.
    size_bound = F.least(
        max_match_size,
        F.expr(f"overlap * {numerator + denominator} div {numerator}") - size,
    )
    probes = skew_join(
        probes,
        _cluster_union_overlaps(probes, shingle_sets),
        ["doc_id", "target"],
        "left",
    )
    probes = probes.withColumn(
        "entry", F.col("entry").withField("reach", size_bound)
    ).filter(in_range)
    probes = stored(
        probes.select("signature", "camp", "target", "entry", "component_id")
    )
    smaller_entries = probes.filter(max_match_size >= size).toDF(
        "signature", "target", "camp", "other", "other_id"
    )
    candidates = skew_join(probes, smaller_entries, ["signature", "camp", "target"])
    return candidates.filter("component_id != other_id")
