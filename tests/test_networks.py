"""Test connected components, graph distances and their queries against brute-force references."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from accountwire.operators import distances
from accountwire.operators.components import connected_components, local_components
from accountwire.operators.distances import find_nearest_sources
from accountwire.queries import customers, portfolio
from tests.support import bag, create_df, session_settings, read_table_rows


def groups_of(nodes, edges):
    """Return the connected components as sets of nodes."""
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    components = []
    unvisited = set(nodes) | set(neighbours)
    while unvisited:
        component, queue = set(), [unvisited.pop()]
        for node in queue:
            component.add(node)
            queue.extend(neighbours[node] & unvisited)
            unvisited -= neighbours[node]
        components.append(frozenset(component))
    return components


def compute_nearest_sources(memberships, sources):
    """Return each reachable node's distance and nearest source, using iterative relaxation.

    Ties are broken by the smallest source ID.
    """
    nearest = {source: (0, source) for source in sources}
    while True:
        nearest_by_link = {}
        for node, link in memberships:
            if node in nearest:
                nearest_by_link[link] = min(
                    nearest_by_link.get(link, nearest[node]), nearest[node]
                )
        previous = dict(nearest)
        for node, link in memberships:
            if link in nearest_by_link:
                candidate = (nearest_by_link[link][0] + 1, nearest_by_link[link][1])
                nearest[node] = min(nearest.get(node, candidate), candidate)
        if nearest == previous:
            return nearest


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("task_edges", [150, 100_000])
def test_connected_components_with_chain_hub_and_random_edges(spark, task_edges):
    rng = random.Random(2)
    edges = [(f"chain{n:04}", f"chain{n + 1:04}") for n in range(600)]
    edges += [("hub", f"spoke{n}") for n in range(400)] + [
        ("", "𠮷"),
        ("loop", "loop"),
    ] * 30
    edges += [(f"n{rng.randrange(500)}", f"n{rng.randrange(500)}") for _ in range(260)]
    labels_df = connected_components(
        create_df(spark, edges, "src string, dst string").repartition(6), task_edges
    )
    members = defaultdict(list)
    for (node, component), count in bag(labels_df).items():
        members[component] += [node] * count
    assert sorted(map(sorted, members.values())) == sorted(
        map(sorted, groups_of([], edges))
    )
    assert all(component in nodes for component, nodes in members.items())


def test_local_components_are_independent_of_edge_order(spark):
    """A task retried after executor loss may receive its rows in a different order."""
    edges = [(f"n{n}", f"n{n + 1}") for n in range(200)]

    def compute_components(seed):
        shuffled = random.Random(seed).sample(edges, len(edges))
        return bag(
            local_components(
                create_df(spark, shuffled, "src string, dst string").coalesce(1), 20
            )
        )

    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}
    ):
        assert compute_components(1) == compute_components(2)


def test_nearest_sources_with_hubs_chains_and_ties(spark):
    rng = random.Random(3)
    memberships = [
        (f"n{rng.randrange(60)}", f"l{rng.randrange(50)}") for _ in range(90)
    ]
    for chain, length in enumerate([30, 25, 20, 38, 12]):
        memberships += [
            (f"c{chain}-{n + end:02}", f"c{chain}-{n}")
            for n in range(length)
            for end in (0, 1)
        ]
    memberships += [(f"spoke{n}", "hub") for n in range(40)] + [
        ("n1", "hub"),
        ("n1", "hub"),
    ]
    sources = ["n1", "n2", "alone", "c0-00", "c0-30", "c1-00", "c2-20", "c3-00"]
    actual_df = find_nearest_sources(
        create_df(spark, memberships, "node string, link string"),
        create_df(spark, [(source,) for source in sources], "node string"),
    )
    expected = compute_nearest_sources(memberships, sources)
    assert bag(actual_df, "node", "hops", "source") == Counter(
        (node, *nearest) for node, nearest in expected.items()
    )
    assert expected["c0-15"] == (15, "c0-00") and "c4-00" not in expected


def test_long_branched_chain_attached_to_hub_converges_in_few_passes(
    spark, monkeypatch
):
    length = 2000
    passes = []
    original_vertices = distances._vertices
    monkeypatch.setattr(
        distances,
        "_vertices",
        lambda *args: passes.append(1) or original_vertices(*args),
    )
    memberships = [(f"c{n + end}", f"l{n}") for n in range(length) for end in (0, 1)]
    memberships += [(f"twig{n}", f"l{n}") for n in range(0, length, 7)]
    memberships += [
        (node, "hub") for node in ("c0", *(f"spoke{n}" for n in range(3000)))
    ]
    actual_df = find_nearest_sources(
        create_df(spark, memberships, "node string, link string"),
        create_df(spark, [("spoke7",), ("spoke9",)], "node string"),
    )
    expected = {f"spoke{n}": (1, "spoke7") for n in range(3000)}
    expected |= {f"c{n}": (n + 1, "spoke7") for n in range(length + 1)}
    expected |= {f"twig{n}": (n + 2, "spoke7") for n in range(0, length, 7)}
    expected |= {source: (0, source) for source in ("spoke7", "spoke9")}
    assert bag(actual_df) == Counter(
        (node, *nearest) for node, nearest in expected.items()
    )
    assert len(passes) < 30


def test_contracts_only_edges_unresolved_by_breadth_first_search(spark, monkeypatch):
    edge_counts = []
    original_contract = distances._contract

    def spy_contract(edges, labels):
        edge_counts.append(edges.count())
        return original_contract(edges, labels)

    monkeypatch.setattr(distances, "_contract", spy_contract)
    memberships = [
        (f"spoke{n}", link) for n in range(2000) for link in ("hub", f"pair{n // 2}")
    ]
    chain = [(f"c{n + end}", f"l{n}") for n in range(16) for end in (0, 1)] + [
        ("c0", "hub")
    ]
    actual_df = find_nearest_sources(
        create_df(spark, memberships + chain, "node string, link string"),
        create_df(spark, [("spoke5",)] * 2, "node string"),
    )
    expected = compute_nearest_sources(memberships + chain, ["spoke5"])
    assert bag(actual_df) == Counter(
        (node, *nearest) for node, nearest in expected.items()
    )
    assert 0 < edge_counts[0] < 2 * len(chain)


def load_valid_relations(data_dir):
    account_ids = {
        row["account_id"] for row in read_table_rows(data_dir, "accounts")
    } - {None}
    relations = read_table_rows(data_dir, "parties")
    return account_ids, [
        row
        for row in relations
        if row["account_id"] in account_ids and row["party_id"] is not None
    ]


def test_linked_account_groups(spark, data_dir):
    account_ids, relations = load_valid_relations(data_dir)
    expected = Counter()
    for component in groups_of(
        account_ids,
        [(row["account_id"], ("party", row["party_id"])) for row in relations],
    ):
        accounts = component & account_ids
        expected.update(
            (account_id, min(accounts), len(accounts), len(component - account_ids))
            for account_id in accounts
        )
    assert bag(portfolio.linked_account_groups(spark, data_dir)) == expected


def test_exposure_distance(spark, data_dir):
    account_ids, relations = load_valid_relations(data_dir)
    flagged_ids = account_ids - {
        row["account_id"]
        for row in read_table_rows(data_dir, "accounts")
        if row["tax_id"]
    }
    nearest = compute_nearest_sources(
        [(row["account_id"], row["party_id"]) for row in relations], flagged_ids
    )
    expected = Counter(
        (account_id, *nearest.get(account_id, (None, None)))
        for account_id in account_ids
    )
    assert bag(portfolio.exposure_distance(spark, data_dir)) == expected


def test_customer_identity_clusters(spark, data_dir):
    def normalize(text):
        return re.sub(
            "[a-z]", lambda match: match[0].upper(), re.sub("[ -]", "", text or "")
        )

    accounts = defaultdict(list)
    postal_codes = defaultdict(set)
    for row in read_table_rows(data_dir, "accounts"):
        accounts[row["account_id"]].append(row)
    for row in read_table_rows(data_dir, "party_address"):
        postal_codes[row["party_id"]].add(normalize(row["postal_code"]))
    holdings = [
        row
        for row in load_valid_relations(data_dir)[1]
        if row["relation_type"] == "F-N"
    ]
    holders, edges = {row["party_id"] for row in holdings}, []
    for holding in holdings:
        party_id = holding["party_id"]
        for account in accounts[holding["account_id"]]:
            tax_id, title = normalize(account["tax_id"]), normalize(
                account["legal_title_1"]
            )
            if re.fullmatch("[A-Z]{4}[0-9]{14}", tax_id):
                edges.append((party_id, (tax_id,)))
            edges += [
                (party_id, (title, code))
                for code in postal_codes[party_id]
                if title and code
            ]
    clusters = [component & holders for component in groups_of(holders, edges)]
    expected = Counter(
        (party_id, min(cluster), len(cluster))
        for cluster in clusters
        for party_id in cluster
    )
    assert bag(customers.customer_identity_clusters(spark, data_dir)) == expected
