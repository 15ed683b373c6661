"""Nest child rows under their parents as sorted arrays.

By default each array holds all of a parent's children, and nesting is one lazy plan that reads each
input once. Arrays can optionally be paginated to bound the row size. Most keys are then sorted and
paginated in the task that aggregates them. Only hot keys, those with more than ``task_limit``
children, are sorted across tasks and aggregated page by page.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountwire.functions.columns import build_struct
from accountwire.operators.buckets import BucketSpec
from accountwire.operators.joins import left_join_many, skew_join, union_all
from accountwire.operators.latest import drop_null_keys
from accountwire.operators.numbering import number_rows
from accountwire.storage import materialize

TASK_ROW_LIMIT = 100_000


@dataclass(frozen=True)
class Lookup:
    """A lookup table that is left-joined to the children before they are aggregated.

    Set ``buckets`` when both tables are bucketed by the join key ``on``.
    """

    rows: DataFrame
    on: str
    buckets: BucketSpec | None = None

    def enrich(self, children: DataFrame, has_hot_key: bool = False) -> DataFrame:
        """Return one row per child and lookup match, with nulls for unmatched children.

        Skew in the children is always handled. ``has_hot_key`` also handles skew in the lookup
        table, at the cost of reading both sides twice.
        """
        lookup_df = drop_null_keys(self.rows, [self.on])
        if has_hot_key:
            return left_join_many(children, lookup_df, [self.on])
        if self.buckets is not None:
            return self.buckets.left_join(children, lookup_df, self.on)
        return skew_join(children, lookup_df, [self.on], "left")


@dataclass(frozen=True)
class NestingSpec:
    """Settings for nesting child rows in the parent's array column ``name``, joined by ``on``.

    ``element`` builds an array element from a child's columns. Arrays are sorted ascending, nulls
    first. Duplicates are kept unless ``distinct`` is set, and null keys never match. If ``buckets``
    gives the parents' bucketing, the children are co-partitioned with them for aggregation.
    """

    on: str
    name: str
    element: Column
    distinct: bool = False
    buckets: BucketSpec | None = None

    def collect(self, children: DataFrame) -> DataFrame:
        """Aggregate the children into one sorted array per key."""
        return _collect_child_lists(
            self, drop_null_keys(children, [self.on]), [self.on]
        )

    def attach(
        self, parents: DataFrame, children: DataFrame, lookup: Lookup | None = None
    ) -> DataFrame:
        """Add the full child array to each parent row, or null if it has no children.

        Children without a parent are dropped. Children are aggregated before the join, so parent
        columns are not duplicated per child and the join reuses the aggregation's shuffle.
        """

        def salt_null_keys(df: DataFrame, salt: Column) -> DataFrame:
            """Salt null keys to avoid skew. They never match, so they need not be co-located."""
            return df.withColumn(
                "_spread", F.when(F.isnull(self.on), salt).otherwise(0)
            )

        children = drop_null_keys(children, [self.on])
        children = children if lookup is None else lookup.enrich(children)
        if self.buckets is not None:
            return self.buckets.left_join(
                parents, _collect_child_lists(self, children, [self.on]), self.on
            )
        join_keys = [self.on, "_spread"]
        child_lists = _collect_child_lists(
            self, salt_null_keys(children, F.lit(1).cast("long")), join_keys
        )
        return (
            salt_null_keys(parents, F.xxhash64(*parents.columns))
            .join(child_lists, join_keys, "left")
            .drop(join_keys[1])
        )


@dataclass(frozen=True)
class PagingSpec:
    """Settings for paginating nested arrays into rows with ``page_no`` and ``page_count``.

    ``collect`` and ``attach`` eagerly run one job over the key column to find the hot keys.
    """

    nesting: NestingSpec
    page_size: int
    task_limit: int = TASK_ROW_LIMIT

    def __post_init__(self) -> None:
        if self.page_size < 1:
            raise ValueError(f"The page size must be positive, not {self.page_size}.")

    def crowded_keys(self, children: DataFrame) -> DataFrame:
        """Find and materialize the hot keys, which have more than ``task_limit`` children."""
        counts = children.groupBy(self.nesting.on).count()
        return materialize(
            counts.filter(F.col("count") > self.task_limit).drop("count")
        )

    def collect(self, children: DataFrame) -> DataFrame:
        """Aggregate the children into one row per key and page."""
        on = [self.nesting.on]
        children = drop_null_keys(children, on)
        hot_keys = self.crowded_keys(children)
        if hot_keys.isEmpty():
            return self._in_one_task(children)
        unskewed_pages = self._in_one_task(skew_join(children, hot_keys, on, "anti"))
        return unskewed_pages.unionByName(
            self._across_tasks(skew_join(children, hot_keys, on, "semi"))
        )

    def attach(
        self, parents: DataFrame, children: DataFrame, lookup: Lookup | None = None
    ) -> DataFrame:
        """Return one row per parent row and page. Childless parents get one with a null array."""
        on = [self.nesting.on]
        childless = skew_join(parents, children.select(on).distinct(), on, "anti")
        children = (
            children if lookup is None else lookup.enrich(children, has_hot_key=True)
        )
        # Unlike a left join, an inner join can split the pages of one key over several tasks.
        nested = union_all([skew_join(parents, self.collect(children), on), childless])
        return nested.fillna(1, ["page_no", "page_count"])

    def attach_uncrowded(self, parents: DataFrame, children: DataFrame) -> DataFrame:
        """Attach pages as in :meth:`attach`, assuming unique parent keys and no hot keys.

        The join reuses the aggregation's partitioning, and children already partitioned by the key
        are not shuffled again.
        """
        nested = parents.join(self._in_one_task(children), self.nesting.on, "left")
        return nested.fillna(1, ["page_no", "page_count"])

    def _page_count(self, length: Column) -> Column:
        return F.ceil(length / self.page_size).cast("int")

    def _in_one_task(self, children: DataFrame) -> DataFrame:
        name = self.nesting.name
        elements, length = F.col(name), F.size(name)
        page_count = self._page_count(length)

        def build_page(page_no: Column) -> Column:
            # Spark's slice scans the whole array for every page, so access elements by index.
            start = (page_no - 1) * self.page_size
            positions = F.sequence(start, F.least(start + self.page_size, length) - 1)
            page_elements = F.transform(positions, lambda position: elements[position])
            return build_struct(
                {name: page_elements, "page_no": page_no, "page_count": page_count}
            )

        pages = F.inline(F.transform(F.sequence(F.lit(1), page_count), build_page))
        return self.nesting.collect(children).select(self.nesting.on, pages)

    def _across_tasks(self, children: DataFrame) -> DataFrame:
        on = self.nesting.on
        elements = children.select(on, self.nesting.element.alias("_element"))
        elements = elements.distinct() if self.nesting.distinct else elements
        page_no = (F.floor(F.col("position") / self.page_size) + 1).cast("int")
        page_count = self._page_count(F.col("group_size"))
        return (
            number_rows(elements, [on], ["_element"])
            .groupBy(on, page_no.alias("page_no"), page_count.alias("page_count"))
            .agg(F.sort_array(F.collect_list("_element")).alias(self.nesting.name))
        )


def _collect_child_lists(
    nesting: NestingSpec, children: DataFrame, keys: list[str]
) -> DataFrame:
    # Partial aggregation would not shrink the data, so shuffle flat rows and then build elements.
    collect_fn = F.collect_set if nesting.distinct else F.collect_list
    sorted_elements = F.sort_array(collect_fn(nesting.element)).alias(nesting.name)
    partition_args = [] if nesting.buckets is None else [nesting.buckets.count]
    return (
        children.repartition(*partition_args, *keys).groupBy(*keys).agg(sorted_elements)
    )
