"""Text cleaning and customer entity resolution. All people, tax ids and addresses are fictitious."""

from __future__ import annotations

import itertools
import random
import string
import unicodedata
from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from accountwire.functions.text import (
    mask_all_but_last,
    normalize_text,
    typo_blocking_keys,
    typo_keys,
)
from accountwire.plans.customers import clean_tax_id, resolve_customers
from accountwire.queries import customers
from accountwire.sources.tables import read_extract, read_history
from tests.support import (
    bag,
    extract,
    create_df,
    records,
    shuffles_of_writes,
    read_table_rows,
)


def test_normalize_text_follows_unicode_rules(spark):
    texts = ["ﬁne ŉ ǰ ß", "ı i İ", "é Å ở", "한", "𐐨", "a b"]
    df = create_df(
        spark,
        [(f" \t{text} \r\n",) for text in texts] + [("  ",), (None,)],
        "text string",
    )
    assert [row[0] for row in df.select(normalize_text("text")).collect()] == [
        *(unicodedata.normalize("NFC", text).upper() for text in texts),
        None,
        None,
    ]


def test_masking_counts_code_points(spark):
    df = create_df(spark, [("𠮷𠮷345",), ("1234",), ("",), (None,)], "text string")
    assert [row[0] for row in df.select(mask_all_but_last("text", 4)).collect()] == [
        "*𠮷345",
        "****",
        "",
        None,
    ]


class PartyDataset:
    """Test data builder for parties that each hold one account and have at most one address."""

    def __init__(self):
        self.accounts = []
        self.relations = []
        self.addresses = []

    def add(
        self, party_id, name, tax_id=None, street=None, code=None, rows=1, since=None
    ):
        account_id = f"account {len(self.relations)}"
        self.accounts += [
            {"account_id": account_id, "legal_title_1": name, "tax_id": tax_id}
        ] * rows
        self.relations.append(
            {"account_id": account_id, "party_id": party_id, "relation_type": "F-N"}
        )
        address = {
            "address_line_1": street,
            "postal_code": code,
            "address_start_date": since,
        }
        self.addresses.append({"party_id": party_id, **address})

    def resolve(self, spark, past_addresses=()):
        history = extract(spark, addresses=past_addresses)
        current = extract(spark, self.accounts, self.relations, self.addresses)
        return resolve_customers(current, history.accounts, history.addresses)


def collect_clusters(crosswalk):
    members = defaultdict(set)
    for party_id, customer_id in bag(crosswalk, "party_id", "customer_id").elements():
        members[customer_id].add(party_id)
    return sorted(map(sorted, members.values()))


def test_party_matching_and_survivorship_rules(spark):
    dataset = PartyDataset()
    dataset.add(
        "a1",
        "Renée Example",
        "TEST00000000000001",
        "1 Sample Way",
        "00501",
        rows=3,
        since=date(2001, 1, 1),
    )
    dataset.add(
        "a2",
        "R. Example",
        "test-00000000000001",
        "9 New Road",
        "99999",
        since=date(2024, 1, 1),
    )
    dataset.add("a3", "RENEE EXAMPEL", "PENDING", None, "00501", since=date(2025, 1, 1))
    dataset.add("a4", "Renée Example", None, "1 Smaple Way", None)
    dataset.add("a5", "Renée Example")
    dataset.add("household", "Bo Example", "PENDING", "1 Sample Way", "00501")
    dataset.add("namesake", "Renée Example", None, "77 Far Lane", "12345")
    dataset.add("stray", "Cy Other", "TEST00000000000002", rows=2)
    dataset.add("stray", "Cy Other", "TEST00000000000001")
    dataset.add("unnamed 1", "NULL", None, "5 Blank Street", "55555")
    dataset.add("unnamed 2", "NULL", None, "5 Blank Street", "55555")
    resolved = dataset.resolve(
        spark, past_addresses=[{"party_id": "a5", "postal_code": "00501"}]
    )

    assert collect_clusters(resolved.crosswalk) == [
        ["a1", "a2", "a3", "a4", "a5"],
        ["household"],
        ["namesake"],
        ["stray"],
        ["unnamed 1"],
        ["unnamed 2"],
    ]
    master_record = bag(
        resolved.records.filter("customer_id = 'a1'"),
        "party_count",
        "name",
        "tax_id",
        "address_line_1",
    )
    assert master_record == {
        (5, "Renée Example", "TEST00000000000001", "9 New Road"): 1
    }


def is_one_typo_apart(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) < len(b):
        return any(a == b[:n] + b[n + 1 :] for n in range(len(b)))
    transpositions = (a[:n] + a[n + 1] + a[n] + a[n + 2 :] for n in range(len(a) - 1))
    return sum(x != y for x, y in zip(a, b)) <= 1 or b in transpositions


@pytest.mark.parametrize("padding", [0, 30, 3997])
def test_typo_keys_match_exactly_the_pairs_within_one_edit(spark, padding):
    suffixes = [
        "".join(text) for n in range(1, 5) for text in itertools.product("ab", repeat=n)
    ]
    texts = [
        "".join(random.Random(0).choices("cdefgh", k=padding)) + suffix
        for suffix in suffixes
    ]
    keys = create_df(spark, enumerate(texts), "n int, text string")
    keys = keys.select("n", F.inline(typo_keys(F.col("text"))))
    anchors = keys.filter("is_anchor").selectExpr("n AS other", "key")
    matched = {
        frozenset(pair)
        for pair in bag(keys.join(anchors, "key").select("n", "other").distinct())
    }
    pairs = itertools.combinations_with_replacement(enumerate(suffixes), 2)
    assert matched == {
        frozenset((i, j)) for (i, a), (j, b) in pairs if is_one_typo_apart(a, b)
    }


def test_distinct_customers_with_similar_names_and_same_postal_code_are_not_merged(
    spark,
):
    rng = random.Random(7)
    dataset = PartyDataset()
    duplicate_pairs = set()

    def add_party(party_id, name, tax_number=None, street=None):
        tax_id = None if tax_number is None else f"TEST{tax_number:014}"
        dataset.add(
            party_id,
            name,
            tax_id,
            street or f"{rng.randrange(10**9)} {party_id} road",
            "00501",
        )

    for n in range(100):
        surname = "".join(rng.choices(string.ascii_lowercase, k=8))
        add_party(f"{n} dan", f"Dan {surname}", 10 * n, f"{n} Sample Way")
        add_party(f"{n} ann", f"Ann {surname}", 10 * n + 1 if n % 2 else None)
        add_party(f"{n} roberta", f"Roberta {surname}", 10 * n + 2)
        add_party(f"{n} roberto", f"Roberto {surname}", 10 * n + 3)
        add_party(f"{n} robert", f"Robert {surname}")
        add_party(f"{n} eve", f"Evelyn {surname}", 10 * n + 4)
        add_party(f"{n} eve twin", f"Evleyn {surname}")
        add_party(f"{n} dan twin", f"DAN {surname}", 10 * n + 5, f"{n} Smaple Way")
        duplicate_pairs |= {
            (f"{n} {name}", f"{n} {name} twin") for name in ("dan", "eve")
        }
    clusters = collect_clusters(dataset.resolve(spark).crosswalk)
    merged_pairs = {
        pair for cluster in clusters for pair in itertools.combinations(cluster, 2)
    }
    assert merged_pairs == duplicate_pairs


def test_finds_injected_duplicates_without_false_positives(spark):
    rng = random.Random(6)
    dataset = PartyDataset()
    expected = []

    def random_word():
        return "".join(rng.choices(string.ascii_lowercase, k=7))

    def add_typo(text):
        pos = rng.randrange(len(text) - 1)
        edits = ["", "q" + text[pos], "q"]
        transposed = text[:pos] + text[pos + 1] + text[pos] + text[pos + 2 :]
        return rng.choice(
            [transposed, *(text[:pos] + edit + text[pos + 1 :] for edit in edits)]
        )

    for n in range(300):
        name = f"{random_word()} {random_word()}"
        street = f"{n} {random_word()} road"
        code = f"{10000 + n % 7}"
        dataset.add(f"{n}", name, None, street, code)
        if n % 3 == 0:
            dataset.add(
                f"{n} twin", add_typo(name).upper(), None, f"{random_word()} lane", code
            )
        elif n % 3 == 1:
            dataset.add(f"{n} twin", name, None, add_typo(street), None)
        expected.append([f"{n}", f"{n} twin"] if n % 3 < 2 else [f"{n}"])
    assert collect_clusters(dataset.resolve(spark).crosswalk) == sorted(expected)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_every_party_maps_to_exactly_one_master_record(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    clusters = collect_clusters(customers.party_customer_crosswalk(spark, data_dir))
    party_ids = {row["party_id"] for row in read_table_rows(data_dir, "parties")} - {
        None
    }
    assert sorted(party_id for cluster in clusters for party_id in cluster) == sorted(
        party_ids
    )
    master_records = records(customers.party_master_records(spark, data_dir))
    assert sorted(
        (row["customer_id"], row["party_count"]) for row in master_records
    ) == [(cluster[0], len(cluster)) for cluster in clusters]


def test_held_out_tax_ids_confirm_most_matches(spark, large_dir):
    """One customer can be registered under two tax ids, so not every match can be confirmed."""

    def nullify_tax_ids(accounts):
        return accounts.withColumn("tax_id", F.lit(None).cast("string"))

    current = read_extract(spark, large_dir)
    history = read_history(spark, large_dir)
    redacted = current._replace(accounts=nullify_tax_ids(current.accounts))
    crosswalk = resolve_customers(
        redacted, nullify_tax_ids(history.accounts), history.addresses
    ).crosswalk
    holders = current.relations.filter("relation_type = 'F-N'").join(
        current.accounts, "account_id"
    )
    tax_ids = defaultdict(set)
    for party_id, tax_id in bag(
        holders.select("party_id", clean_tax_id().alias("tax_id")).dropna()
    ):
        tax_ids[party_id].add(tax_id)

    matches = bag(crosswalk.filter("party_id != customer_id"))
    confirmed = [
        bool(tax_ids[a] & tax_ids[b]) for a, b in matches if tax_ids[a] and tax_ids[b]
    ]
    assert len(confirmed) > 200
    assert sum(confirmed) / len(confirmed) > 0.5


def test_typo_keys_are_generated_and_shuffled_once_per_distinct_text(spark):
    dataset = PartyDataset()
    for n in range(200):
        dataset.add(f"{n}", "Renee Example" if n % 2 else "Renee Exampel", code="00501")
    with shuffles_of_writes() as shuffles:
        crosswalk = dataset.resolve(spark).crosswalk
    [key_count] = [row_count for columns, row_count in shuffles if "key" in columns]
    assert key_count == 2 * (3 * len("ReneeExample") + 1)
    assert bag(crosswalk, "customer_id") == {("0",): 200}


def test_texts_within_one_edit_share_a_blocking_key(spark):
    texts = [string.ascii_lowercase[:length] for length in range(1, 20)]
    pairs = []
    for text in texts:
        for n in range(len(text) + 1):
            edits = ["", "?", "?" + text[n : n + 1]]
            pairs += [(text, text[:n] + edit + text[n + 1 :]) for edit in edits]
            pairs.append((text, text[:n] + text[n : n + 2][::-1] + text[n + 2 :]))
    overlap = F.arrays_overlap(
        typo_blocking_keys(F.col("a")), typo_blocking_keys(F.col("b"))
    )
    assert bag(create_df(spark, pairs, "a string, b string").select(overlap)) == {
        (True,): len(pairs)
    }


def test_skips_typo_keys_for_texts_without_match_candidates(spark):
    rng, dataset = random.Random(8), PartyDataset()
    for n in range(300):
        name, street = (
            "".join(rng.choices(string.ascii_lowercase, k=20)) for _ in range(2)
        )
        dataset.add(f"{n}", name, None, street, "00501")
    dataset.add("twin", name[1:], None, None, "00501")
    with shuffles_of_writes() as shuffles:
        crosswalk = dataset.resolve(spark).crosswalk
    assert sum(row_count for columns, row_count in shuffles if "key" in columns) < 600
    assert max(row_count for _, row_count in shuffles) < 5000
    assert bag(crosswalk.filter("party_id != customer_id")) == {("twin", "299"): 1}
