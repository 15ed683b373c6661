"""Synthetic load test data of any size that reproduces the skew of a real extract.

Only the extract's shape is used: histograms of parties per account, and of accounts and addresses
per party. Links follow these histograms by exact quotas, since the few largest lists dominate a
load test and random sampling would often miss them. Each party's address count is sampled with the
alias method from real parties with a similar number of links.

Each account has one slot per link, and layer n holds the nth slot of every account that has one.
Slots are numbered layer by layer and assigned to parties in consecutive ranges, highest degree
first. An account appears once per layer, so even a party linked to most accounts gets no duplicate
within a layer. A link's account and party are both derived from its slot number alone, so links
need no shuffle and the output does not depend on partitioning.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from decimal import Decimal
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountwire.functions.columns import constants, bucket_index
from accountwire.functions.draws import RowSampler
from accountwire.operators.joins import skew_join, union_all
from accountwire.operators.latest import drop_null_keys
from accountwire.plans.contracts import RELATION_KEY
from accountwire.plans.synthetic import FeedGenerator
from accountwire.schemas import FIRST_NAMED, SECONDARY, Extract
from accountwire.storage import materialize, scratch_scope

# Counts are rounded to this many significant bits, which bounds histogram size with under 1% error.
_COUNT_BITS = 7
# A party with at least this many links and this share of all links is a hub. Scaling increases a
# hub's link count instead of replicating the party.
_HUB_LINKS, _HUB_SHARE = 16, 0.005
_PRIME = 1_000_003
_ADDRESSES_AT_ONCE = 100_000


def _round_count(count: str) -> Column:
    dropped_bits = f"greatest(length(bin({count})) - {_COUNT_BITS}, 0)"
    midpoint = f"shiftleft(shiftright({count}, {dropped_bits}), {dropped_bits}) + shiftleft(1L, {dropped_bits}) div 2"
    return F.expr(f"coalesce({midpoint}, 0)")


def _histogram(rows: DataFrame, *counts: str) -> list[tuple]:
    return sorted(rows.groupBy(*map(_round_count, counts)).count().collect())


@dataclass(frozen=True)
class DatasetShape:
    """Histograms of ``accounts`` by link count, and linked ``parties`` by link and address count.

    A link is a distinct (account, party) pair. No numeric id exceeds ``highest_id``.
    """

    accounts: Mapping[int, int]
    parties: Mapping[tuple[int, int], int]
    highest_id: int

    @classmethod
    def of(cls, extract: Extract) -> DatasetShape:
        """Profile a full extract, excluding null ids and relations without a matching account."""

        def count_by_key(rows: DataFrame, key: str, alias: str) -> DataFrame:
            return (
                drop_null_keys(rows, [key]).groupBy(key).agg(F.count("*").alias(alias))
            )

        account_ids = count_by_key(extract.accounts, "account_id", "rows")
        pairs = (
            drop_null_keys(extract.relations, RELATION_KEY)
            .select(RELATION_KEY)
            .distinct()
        )
        with scratch_scope(account_ids.sparkSession):
            links = materialize(skew_join(pairs, account_ids, ["account_id"], "semi"))
            accounts = account_ids.join(
                count_by_key(links, "account_id", "links"), "account_id", "left"
            )
            address_counts = count_by_key(extract.addresses, "party_id", "addresses")
            parties = count_by_key(links, "party_id", "links").join(
                address_counts, "party_id", "left"
            )
            account_histogram = dict(_histogram(accounts, "links"))
            party_histogram = {
                row[:2]: row[2] for row in _histogram(parties, "links", "addresses")
            }
        numeric_ids = union_all(
            rows.select(F.col(key).try_cast("decimal(36, 0)").alias("number"))
            for rows in extract
            for key in RELATION_KEY
            if key in rows.columns
        )
        return cls(
            account_histogram,
            party_histogram,
            max(int(numeric_ids.agg(F.max("number")).first()[0] or 0), 0),
        )


def _scale_histogram(counts: Mapping[int, int], factor: float) -> Counter[int]:
    """Scale a histogram's frequencies by ``factor``.

    Rounding cumulative totals in descending order keeps the total exact and the largest value.
    """
    values = sorted(counts, reverse=True)
    totals = accumulate(map(counts.get, values), initial=0)
    totals = [math.ceil(round(factor * total, 6)) for total in totals]
    return +Counter(
        {value: end - start for value, (start, end) in zip(values, pairwise(totals))}
    )


def _permute_position(position: Column, size: Column, offset: Column) -> Column:
    """Apply an affine permutation to a position in ``[0, size)``."""
    return F.pmod(
        position * F.when(size % _PRIME == 0, 1).otherwise(_PRIME) + offset, size
    )


class LookalikeGenerator:
    """Generates the three feeds with ``factor`` times a shape's accounts, reusing no source ids.

    ``generator`` supplies the load date, the seed and all synthetic values; its size is ignored.
    """

    def __init__(
        self, shape: DatasetShape, factor: float, generator: FeedGenerator
    ) -> None:
        if factor < 0:
            raise ValueError(f"The factor must not be negative, as {factor} is.")
        self.shape, self.generator = shape, generator
        self._accounts = _scale_histogram(shape.accounts, factor)
        self._links = sum(links * count for links, count in self._accounts.items())

        total_source_links = sum(
            links * count for links, count in shape.accounts.items()
        )
        hubs, non_hubs = Counter(), Counter()
        for (links, _), count in shape.parties.items():
            if links >= max(_HUB_LINKS, _HUB_SHARE * total_source_links):
                hubs[math.ceil(factor * links), links] += count
            else:
                non_hubs[links] += count
        runs = hubs + Counter(
            {(n, n): count for n, count in _scale_histogram(non_hubs, factor).items()}
        )
        # Assign slots left over from rounding to single-link parties.
        runs[1, 1] += max(
            self._links - sum(links * n for (links, _), n in runs.items()), 0
        )
        # Each run of parties is (links per party, links per source party, party count).
        self._runs = sorted(
            ((*links, count) for links, count in runs.items()), reverse=True
        )

    def extract(self) -> Extract:
        """Generate all three feeds."""
        return Extract(self.accounts(), self.relations(), self.addresses())

    def accounts(self) -> DataFrame:
        """Generate one row per account."""
        values = self.generator.account_values() | {"account_id": self._id(F.col("id"))}
        return self.generator.rows(
            self.generator.numbers(self._accounts.total()), **values
        )

    def relations(self) -> DataFrame:
        """Generate one row per link, with each account's last slot as its primary holder.

        Duplicate pairs can occur, as in real extracts, but only where the layer size decreases.
        """
        slot = F.col("id") - 1
        degrees = sorted({0, *self._accounts})
        layer_sizes = [
            sum(n for links, n in self._accounts.items() if links > low)
            for low in degrees
        ]
        band_sizes = (
            layer_size * (high - low)
            for (low, high), layer_size in zip(pairwise(degrees), layer_sizes)
        )
        band_starts = list(accumulate(band_sizes, initial=0))
        run_starts = list(
            accumulate((links * count for links, _, count in self._runs), initial=0)
        )
        slots = self.generator.numbers(self._links)
        slots = slots.withColumns(
            {
                "band": bucket_index(slot, band_starts),
                "run": bucket_index(slot, run_starts),
            }
        )

        band, run = F.col("band"), F.col("run")
        layer_size = constants(layer_sizes)[band]
        sampler = RowSampler(band, f"{self.generator.seed}/band")
        rank = _permute_position(
            F.pmod(slot, layer_size), layer_size, sampler.below("shift", 1 << 40)
        )
        is_last_layer = slot + layer_size >= constants(band_starts)[band + 1]
        is_primary = is_last_layer & (rank >= constants(layer_sizes)[band + 1])
        links = constants([links for links, _, _ in self._runs])[run]
        party_offset = F.call_function("div", slot - constants(run_starts)[run], links)
        return self.generator.rows(
            slots,
            account_id=self._id(
                _permute_position(rank, F.lit(self._accounts.total()), F.lit(0)) + 1
            ),
            party_id=self._party_id(
                constants(self._first_parties())[run] + party_offset
            ),
            relation_type=F.when(is_primary, FIRST_NAMED).otherwise(SECONDARY),
            relation_start_date=self.generator.start_time(
                self.generator.draws("relation")
            ),
        )

    def addresses(self) -> DataFrame:
        """Generate zero or more address rows per party."""
        degree_buckets = sorted(
            {source_links.bit_length() for _, source_links, _ in self._runs}
        )
        weights = [Counter() for _ in degree_buckets]
        for (links, addresses), count in self.shape.parties.items():
            if links.bit_length() in degree_buckets:
                weights[degree_buckets.index(links.bit_length())][addresses] += count
        party = F.col("id") - 1
        run_starts = self._first_parties()
        bucket_by_run = constants(
            [
                degree_buckets.index(source_links.bit_length())
                for _, source_links, _ in self._runs
            ]
        )
        parties = self.generator.numbers(run_starts[-1])
        parties = parties.withColumn(
            "class", bucket_by_run[bucket_index(party, run_starts)]
        )
        count = self.generator.draws("party").weighted(
            "addresses", weights, F.col("class")
        )
        address_df = parties.select(party.alias("party"), count.alias("count")).filter(
            "count > 0"
        )

        chunk_size = _ADDRESSES_AT_ONCE
        address_df = address_df.withColumn(
            "first", F.explode(F.expr(f"sequence(1, count, {chunk_size})"))
        )
        if (
            max_addresses := max((n for _, n in self.shape.parties), default=0)
        ) > chunk_size:
            address_df = address_df.repartition(
                (max_addresses + run_starts[-1]) // chunk_size, "party", "first"
            )
        address_df = address_df.selectExpr(
            "*", f"explode(sequence(first, least(first + {chunk_size - 1}, count)))"
        )
        values = self.generator.address_values() | {
            "party_id": self._party_id(F.col("party"))
        }
        return self.generator.rows(
            address_df.withColumn("id", F.xxhash64("party", "col")), **values
        )

    def _first_parties(self) -> list[int]:
        return list(accumulate((count for _, _, count in self._runs), initial=0))

    def _id(self, offset: Column) -> Column:
        return (F.lit(Decimal(self.shape.highest_id)) + offset).cast("string")

    def _party_id(self, party: Column) -> Column:
        return self._id(party + self._accounts.total() + 1)
