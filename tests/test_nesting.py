"""Nesting and row numbering, on both the default and the hot-key code paths."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from accountwire.operators.nesting import Lookup, NestingSpec, PagingSpec
from accountwire.operators.numbering import number_rows
from tests.support import bag, get_final_plan, create_df, records, session_settings

MANY_TASKS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

_rng = random.Random(1)
PARENTS = [
    ("hot", 1),
    ("hot", 2),
    ("copies", 0),
    ("few", 0),
    ("none", 0),
    *[(None, n) for n in range(30)],
]
CHILDREN = [
    *[("hot", _rng.choice([None, *range(40)])) for _ in range(300)],
    *[("copies", 5)] * 120,
    *[("few", n) for n in (3, None, 1, 1, 2, 9, 8, 7)],
    *[("orphan", n) for n in range(50)],
    *[(None, 1)] * 50,
]
DETAILS = [*[(1, f"d{n:02}") for n in range(25)], (2, "x"), (2, "x"), (None, "never")]


def nulls_first(element):
    return [(value is not None, value) for value in element]


def reference_pages(elements, page_size):
    ordered = sorted(elements, key=nulls_first)
    pages = [
        tuple(ordered[start : start + page_size])
        for start in range(0, len(ordered), page_size)
    ]
    return [(page, page_no, len(pages)) for page_no, page in enumerate(pages, 1)]


def as_tuples(rows, *columns):
    def get_page_items(row):
        return row["items"] and tuple(tuple(item.values()) for item in row["items"])

    return Counter(
        (
            *(row[name] for name in columns),
            get_page_items(row),
            row["page_no"],
            row["page_count"],
        )
        for row in rows
    )


@pytest.mark.parametrize(
    "page_size, task_limit", [(7, 10), (7, 10_000), (1, 1), (10_000, 10), (120, 1)]
)
def test_attach_matches_brute_force(spark, page_size, task_limit):
    spec = PagingSpec(
        NestingSpec("key", "items", F.struct("value", "detail")), page_size, task_limit
    )
    with session_settings(spark, MANY_TASKS):
        nested = spec.attach(
            create_df(spark, PARENTS, "key string, own int"),
            create_df(spark, CHILDREN, "key string, value int"),
            Lookup(create_df(spark, DETAILS, "value int, detail string"), "value"),
        )
        actual = as_tuples(records(nested), "key", "own")

    def lookup_details(value):
        return [
            text
            for join_key, text in DETAILS
            if value is not None and join_key == value
        ]

    def get_elements(key):
        return [
            (value, detail)
            for child_key, value in CHILDREN
            if key is not None and child_key == key
            for detail in lookup_details(value) or [None]
        ]

    assert actual == Counter(
        (key, parent_value, *page)
        for key, parent_value in PARENTS
        for page in reference_pages(get_elements(key), page_size) or [(None, 1, 1)]
    )


@pytest.mark.parametrize("task_limit", [10, 10_000])
def test_collect_matches_brute_force(spark, task_limit):
    spec = PagingSpec(NestingSpec("key", "items", F.struct("value")), 9, task_limit)
    with session_settings(spark, MANY_TASKS):
        actual = as_tuples(
            records(spec.collect(create_df(spark, CHILDREN, "key string, value int"))),
            "key",
        )
    assert actual == Counter(
        (key, *page)
        for key in ("hot", "copies", "few", "orphan")
        for page in reference_pages(
            [(value,) for child_key, value in CHILDREN if child_key == key], 9
        )
    )


@pytest.mark.parametrize("value", ["id", "0"], ids=["different rows", "copies"])
def test_collect_distributes_hot_key_across_tasks(spark, value):
    children = spark.range(0, 8000, numPartitions=16).selectExpr(
        "'hot' AS key", f"{value} AS value"
    )
    with session_settings(
        spark, {**MANY_TASKS, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        spec = PagingSpec(
            NestingSpec("key", "items", F.col("value")), page_size=10, task_limit=100
        )
        pages = spec.collect(children)
        partition_counts = records(
            pages.groupBy(F.spark_partition_id()).agg(F.sum(F.size("items")).alias("n"))
        )
    assert sum(row["n"] for row in partition_counts) == 8000
    assert max(row["n"] for row in partition_counts) < 2000


@pytest.mark.parametrize("distinct", [False, True])
def test_attach_without_paging_adds_full_array_to_each_parent(spark, distinct):
    nested = NestingSpec("key", "items", F.struct("value"), distinct).attach(
        create_df(spark, PARENTS, "key string, own int"),
        create_df(spark, CHILDREN, "key string, value int"),
    )
    assert nested.columns == ["key", "own", "items"]

    def get_expected_items(key):
        elements = [
            (value,)
            for child_key, value in CHILDREN
            if key is not None and child_key == key
        ]
        return tuple(sorted(set(elements) if distinct else elements, key=nulls_first))

    actual = Counter(
        (row.key, row.own, tuple(row["items"] or ())) for row in nested.collect()
    )
    assert actual == Counter(
        (key, value, get_expected_items(key)) for key, value in PARENTS
    )


def test_parents_with_null_keys_are_distributed_across_tasks(spark):
    parents = spark.range(8000).selectExpr("string(NULL) AS missing", "id AS own")
    parents = parents.selectExpr("if(own = 0, 'few', missing) AS key", "own")
    with session_settings(
        spark, {**MANY_TASKS, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        nested = NestingSpec("key", "items", F.col("value")).attach(
            parents, create_df(spark, CHILDREN, "key string, value int")
        )
        partition_counts = records(
            nested.groupBy(F.spark_partition_id()).agg(F.count("own"), F.max("items"))
        )
    assert max(row["count(own)"] for row in partition_counts) < 2000


def test_paging_prunes_full_array_from_generator_output(spark):
    children = spark.range(50).selectExpr("'long' AS key", "id AS value")
    pages = PagingSpec(
        NestingSpec("key", "items", F.col("value")), page_size=10
    ).collect(children)
    [generate_node] = [
        line for line in get_final_plan(pages).splitlines() if "Generate" in line
    ]
    assert re.search(r", \[key#\d+\], false, ", generate_node)


def test_number_rows_assigns_sequential_positions_per_key(spark):
    df = spark.range(0, 900, numPartitions=5).selectExpr(
        "id % 3 = 0 AS key", "id div 7 AS value"
    )
    with session_settings(spark, MANY_TASKS):
        actual = bag(number_rows(df, ["key"], ["value"]))
    expected = Counter()
    for key in (True, False):
        values = sorted(n // 7 for n in range(900) if (n % 3 == 0) == key)
        expected.update(
            (key, value, position, len(values)) for position, value in enumerate(values)
        )
    assert actual == expected


def test_rejects_zero_page_size():
    with pytest.raises(ValueError, match="page size"):
        PagingSpec(NestingSpec("key", "items", None), page_size=0)
