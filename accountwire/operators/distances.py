"""Multi-source shortest paths: the hop count from each node to its nearest source.

Nodes are one hop apart if they share a link. Nodes and links form a bipartite graph, which avoids
generating all pairs of a link's members. A breadth-first search resolves the well-connected
regions, keeping only the memberships of unvisited nodes after each iteration.

Once the frontier becomes small, the remaining graph is contracted. In each iteration, vertices
whose distance just improved propagate it to their neighbours, and about a third of the vertices of
degree two or less are removed and replaced by shortcut edges, which shrinks chains and trees by a
constant factor. When the distances converge, the removed vertices are restored in reverse order
and derive their distances from their neighbours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountwire.operators.joins import skew_join, union_all
from accountwire.storage import materialize, create_rolling_materializer, scratch_scope

_BIDIRECTIONAL_EDGES_SQL = "inline(array(struct({0} AS here, {1} AS there), struct({1} AS here, {0} AS there)))"


def _propagate_label(label: str, length: str) -> Column:
    """Add an edge's length to a label, a struct of a distance and the smallest source at it."""
    return F.col(label).withField(
        "distance", F.col(f"{label}.distance") + F.col(length)
    )


def _vertices(edges: DataFrame, labels: DataFrame, number: int) -> DataFrame:
    """Return each vertex's ``label`` and whether it improved (``fresh``) or is removed (``out``).

    A vertex is removed only if its hash priority for iteration ``number`` is lower than all of its
    neighbours', so adjacent vertices are never removed together.
    """

    def hash_priority(vertex: str) -> Column:
        return F.struct(
            F.xxhash64(vertex, F.lit(number)).alias("lot"), F.col(vertex).alias("name")
        )

    is_edge = F.isnotnull("there")
    edge = F.when(is_edge, F.struct("there", "length"))
    best = F.min(F.when(~is_edge, F.struct("label", "fresh")))
    is_local_min = (
        F.count_if(is_edge & (hash_priority("there") < hash_priority("here"))) == 0
    )
    return (
        union_all([edges, labels])
        .groupBy("here")
        .agg(
            best["label"].alias("label"),
            F.coalesce(best["fresh"], F.lit(False)).alias("fresh"),
            ((F.count("there") <= 2) & is_local_min).alias("out"),
            F.array_compact(F.array(F.min(edge), F.max(edge))).alias("exits"),
        )
    )


def _explode_exit_edges(vertices: DataFrame) -> DataFrame:
    return vertices.filter("out").select("here", "label", F.inline("exits"))


def _contract_vertices(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Replace removed vertices with shortcut edges, keeping the shortest of any parallel edges."""
    tombstones = _explode_exit_edges(vertices).selectExpr(
        _BIDIRECTIONAL_EDGES_SQL.format("here", "there"), "-1L AS length"
    )
    shortcuts = vertices.filter("out AND get(exits, 0) != get(exits, 1)").selectExpr(
        _BIDIRECTIONAL_EDGES_SQL.format("exits[0].there", "exits[1].there"),
        "exits[0].length + exits[1].length AS length",
    )
    grouped_edges = union_all([edges, tombstones, shortcuts]).groupBy("here", "there")
    return grouped_edges.agg(F.min("length").alias("length")).filter("length > 0")


def _next_labels(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return retained labels plus candidates propagated from frontier and removed vertices."""
    labelled = vertices.filter("label IS NOT NULL")
    frontier = labelled.filter("fresh AND NOT out").select("here", "label")
    candidates = union_all(
        [skew_join(edges, frontier, ["here"]), _explode_exit_edges(labelled)]
    )
    return union_all(
        [
            labelled.filter("NOT out").select(
                "here", "label", F.lit(False).alias("fresh")
            ),
            candidates.select(
                "there", _propagate_label("label", "length"), F.lit(True)
            ).toDF("here", "label", "fresh"),
        ]
    )


def _restore_contracted_vertices(vertices: DataFrame, settled: DataFrame) -> DataFrame:
    """Extend the ``settled`` labels to the vertices removed in one iteration."""
    exit_edges = _explode_exit_edges(vertices).drop("label")
    neighbour_labels = skew_join(exit_edges, settled.toDF("there", "label"), ["there"])
    own_labels = vertices.filter("out AND label IS NOT NULL").select("here", "label")
    candidates = settled.union(own_labels).union(
        neighbour_labels.select("here", _propagate_label("label", "length"))
    )
    return candidates.groupBy("here").agg(F.min("label").alias("label"))


def _breadth_first_search(
    memberships: DataFrame, sources: DataFrame
) -> tuple[list[DataFrame], DataFrame, DataFrame]:
    """Run BFS while the frontier doubles or covers at least 10% of the remaining memberships.

    Return the nodes at each level, the unvisited memberships, and each ``link`` of the last
    frontier with its smallest ``source``. Either condition can hold only for a logarithmic number
    of consecutive iterations.
    """
    levels = [sources.select("node", F.col("node").alias("source")).distinct()]
    materialize_step = create_rolling_materializer()
    unvisited = memberships.select("node", "link")
    frontier_size = 0
    while True:
        marked = materialize_step(skew_join(unvisited, levels[-1], ["node"], "left"))
        unvisited = marked.filter("source IS NULL").drop("source")
        frontier = marked.filter("source IS NOT NULL").groupBy("link")
        frontier = frontier.agg(F.min("source").alias("source"))
        previous_size, (frontier_size, total) = (
            frontier_size,
            marked.agg(F.count("source"), F.count("*")).first(),
        )
        if frontier_size in (0, total) or (
            frontier_size < 2 * previous_size and 10 * frontier_size < total
        ):
            return levels, unvisited, frontier
        candidates = skew_join(unvisited, frontier, ["link"])
        levels.append(
            materialize(candidates.groupBy("node").agg(F.min("source").alias("source")))
        )


def _contract(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the final ``label`` of each vertex (``here``) reachable from the fresh ``labels``.

    Completed iterations retain only the vertices they removed, so each vertex is stored once.
    """
    materialize_edges = create_rolling_materializer()
    materialize_vertices = create_rolling_materializer()
    materialize_settled = create_rolling_materializer()
    edges = materialize_edges(edges)
    vertices = materialize_vertices(_vertices(edges, labels, 0))
    removed = []
    while not vertices.filter("fresh").isEmpty():
        removed.append(materialize(vertices.filter("out")))
        edges = materialize_edges(_contract_vertices(edges, vertices))
        vertices = materialize_vertices(
            _vertices(edges, _next_labels(edges, vertices), len(removed))
        )

    settled = vertices.filter("label IS NOT NULL").select("here", "label")
    for vertices in reversed(removed):
        settled = materialize_settled(_restore_contracted_vertices(vertices, settled))
    return settled


def find_nearest_sources(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its nearest ``source`` and the distance in ``hops``.

    Ties go to the smallest source. ``memberships`` has non-null string columns ``node`` and
    ``link``; ``sources`` has a ``node`` column. Duplicate rows are allowed. A chain of length n
    takes O(log n) iterations.
    """
    with scratch_scope(memberships.sparkSession) as materialize_result:
        levels, unvisited, frontier = _breadth_first_search(memberships, sources)
        bfs_distances = [
            level.withColumn("hops", F.lit(hops)) for hops, level in enumerate(levels)
        ]

        # One hop spans two edges: node to link, then link to the next node.
        edges_sql = _BIDIRECTIONAL_EDGES_SQL.format("'n' || node", "'l' || link")
        seed_links = skew_join(
            frontier, unvisited.select("link").distinct(), ["link"], "semi"
        )
        labels = seed_links.selectExpr(
            "'l' || link AS here",
            f"struct({2 * len(levels) - 1}L AS distance, source) AS label",
            "true AS fresh",
        )
        settled = _contract(
            unvisited.distinct().selectExpr(edges_sql, "1L AS length"), labels
        )
        contraction_distances = settled.filter("here LIKE 'n%'").selectExpr(
            "substr(here, 2) AS node",
            "int(label.distance div 2) AS hops",
            "label.source",
        )
        return materialize_result(union_all([contraction_distances, *bfs_distances]))
