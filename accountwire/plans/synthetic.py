"""Synthetic relational test data of any size, generated on the executors.

Account ``ACCOUNT_ID_BASE + i`` has the first-named holder ``PARTY_ID_BASE + i``, who has one
address. About a third as many secondary parties, without addresses, are assigned to random
accounts. Their account id range extends one past the last account, so the data may contain a few
orphaned relations, as real extracts do.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accountwire import schemas
from accountwire.functions.columns import alias_columns
from accountwire.functions.draws import RowSampler
from accountwire.schemas import Extract

# Synthetic account and party ids start at these values plus one.
ACCOUNT_ID_BASE = 6982391059
PARTY_ID_BASE = 9823462809

NUM_BRANCHES = 19
INACTIVE_ODDS = 9

_ROWS_PER_TASK = 1_000_000
_SECONDS_PER_DAY = 86_400

# Syllables and words for synthetic names; none is meant to name a real person, company or place.
_FIRST_SYLLABLES = "Al Bram Cor Dun El Far Gil Har Is Jol Kes Lin Mar Nor Os Pen Ros Sel Tam Wen".split()
_MIDDLE_SYLLABLES = "a be da e fi ga i ko le ma ni o pa ri sa te u vi wa ze".split()
_LAST_SYLLABLES = (
    "bry den dor ick lan ley mont na ra ric sen son ton vane wick win".split()
)
_INDUSTRIES = (
    "Foods Freight Holdings Joinery Media Mills Motors Optics Partners Textiles".split()
)
_LEGAL_FORMS = "Co-op Group Inc LLC Ltd".split()
_STREET_SUFFIXES = "Avenue Close Court Drive Lane Road Street Way".split()
_PLACE_SUFFIXES = "Bay Bridge Falls Harbor Heights Springs".split()


def _random_word(sampler: RowSampler, name: str) -> Column:
    syllables = enumerate([_FIRST_SYLLABLES, _MIDDLE_SYLLABLES, _LAST_SYLLABLES])
    return F.concat(
        *(
            sampler.choice(f"{name} {position}", options)
            for position, options in syllables
        )
    )


def _random_person_name(sampler: RowSampler, name: str) -> Column:
    return F.concat_ws(
        " ",
        _random_word(sampler, f"{name} given"),
        _random_word(sampler, f"{name} family"),
    )


def _random_company_name(sampler: RowSampler) -> Column:
    industry = sampler.choice("trade", _INDUSTRIES)
    legal_form = sampler.choice("legal form", _LEGAL_FORMS)
    return F.concat_ws(" ", _random_word(sampler, "company"), industry, legal_form)


def _random_street_address(sampler: RowSampler, name: str) -> Column:
    house_number = (sampler.below(f"{name} number", 9999) + 1).cast("string")
    return F.concat_ws(
        " ",
        house_number,
        _random_word(sampler, name),
        sampler.choice(f"{name} kind", _STREET_SUFFIXES),
    )


def _subtract_years(day: date, years: int) -> date:
    return day.replace(year=day.year - years, day=1) + timedelta(days=day.day - 1)


@dataclass(frozen=True)
class FeedGenerator:
    """Generates the three feeds for ``size`` accounts. Output is deterministic for a given seed."""

    spark: SparkSession
    size: int
    load_date: date
    seed: int = 0

    def __post_init__(self) -> None:
        if self.size < 0:
            raise ValueError(f"Cannot generate {self.size} accounts.")

    def extract(self) -> Extract:
        """Generate an extract with all three feeds."""
        return Extract(self.accounts(), self.relations(), self.addresses())

    def accounts(self) -> DataFrame:
        """Generate accounts, each assigned to one of a few branches that determines its country."""
        return self.rows(self.numbers(self.size), **self.account_values())

    def account_values(self) -> dict[str, Column]:
        """Return the account column expressions, derived from each row's ``id``."""
        sampler = self.draws("account")
        branch_no = sampler.below("branch", NUM_BRANCHES)
        branch_sampler = RowSampler(branch_no, f"{self.seed}/branch")
        branch_suffix = F.lpad(branch_no.cast("string"), 2, "0")
        is_company = sampler.one_in("is company", 2)
        return dict(
            active_ind=(~sampler.one_in("inactive", INACTIVE_ODDS)).cast("tinyint"),
            account_id=self._id(ACCOUNT_ID_BASE),
            source_sys=sampler.choice("source", schemas.SOURCE_SYSTEMS),
            account_start_date=self.start_time(sampler),
            legal_title_1=F.when(is_company, _random_company_name(sampler)).otherwise(
                _random_person_name(sampler, "holder")
            ),
            legal_title_2=F.when(
                sampler.one_in("is joint", 2), _random_person_name(sampler, "second")
            ),
            tax_id_type=sampler.choice("tax id type", schemas.TAX_ID_TYPES),
            tax_id=F.concat(
                sampler.capitals("tax letters", 4), sampler.digits("tax digits", 14)
            ),
            branch_code=F.concat(branch_sampler.capitals("code", 6), branch_suffix),
            country=branch_sampler.choice("country", schemas.COUNTRIES),
        )

    def relations(self) -> DataFrame:
        """Generate one first-named holder per account, followed by the secondary parties."""
        id_range_size = self.size + 1
        holders = self.rows(
            self.numbers(self.size),
            account_id=self._id(ACCOUNT_ID_BASE),
            party_id=self._id(PARTY_ID_BASE),
            relation_type=F.lit(schemas.FIRST_NAMED),
            relation_start_date=self.start_time(self.draws("holder")),
        )
        sampler = self.draws("secondary")
        secondary_parties = self.rows(
            self.numbers(max(id_range_size // 3 - 1, 0)),
            account_id=(
                sampler.below("account", id_range_size) + ACCOUNT_ID_BASE + 1
            ).cast("string"),
            party_id=self._id(PARTY_ID_BASE + id_range_size),
            relation_type=F.lit(schemas.SECONDARY),
            relation_start_date=self.start_time(sampler),
        )
        return holders.unionByName(secondary_parties)

    def addresses(self) -> DataFrame:
        """Generate one address per first-named holder."""
        return self.rows(self.numbers(self.size), **self.address_values())

    def address_values(self) -> dict[str, Column]:
        """Return the address column expressions, derived from each row's ``id``."""
        sampler = self.draws("address")
        first_epoch_day, num_days = self._start_range()
        return dict(
            party_id=self._id(PARTY_ID_BASE),
            address_line_1=_random_street_address(sampler, "line 1"),
            address_line_2=_random_street_address(sampler, "line 2"),
            city=F.concat_ws(
                " ",
                _random_word(sampler, "city"),
                sampler.choice("city kind", _PLACE_SUFFIXES),
            ),
            postal_code=sampler.digits("postal code", 5),
            country_of_address=sampler.choice("country", schemas.COUNTRIES),
            address_start_date=F.date_from_unix_date(
                (sampler.below("start", num_days + 1) + first_epoch_day).cast("int")
            ),
        )

    def numbers(self, count: int) -> DataFrame:
        """Return rows with ``id`` from 1 to ``count``, scaling partitions with the row count."""
        num_partitions = max(
            self.spark.sparkContext.defaultParallelism, count // _ROWS_PER_TASK
        )
        return self.spark.range(1, count + 1, numPartitions=num_partitions)

    def rows(self, ids: DataFrame, **columns: Column) -> DataFrame:
        """Select the load date and the given columns for each row of ``ids``."""
        return ids.select(
            F.lit(self.load_date).alias("load_date"), *alias_columns(columns)
        )

    def draws(self, namespace: str) -> RowSampler:
        """Return a sampler keyed on each row's ``id``, independent of other namespaces."""
        return RowSampler(F.col("id"), f"{self.seed}/{namespace}")

    @staticmethod
    def _id(base: int) -> Column:
        return (F.col("id") + base).cast("string")

    def _start_range(self) -> tuple[int, int]:
        """Return the range five to three years before the load date as (first epoch day, days)."""
        start_date = _subtract_years(self.load_date, 5)
        end_date = _subtract_years(self.load_date, 3)
        return (start_date - date(1970, 1, 1)).days, (end_date - start_date).days

    def start_time(self, sampler: RowSampler) -> Column:
        """Sample a whole-second timestamp between five and three years before the load date."""
        first_epoch_day, num_days = self._start_range()
        offset_seconds = sampler.below("start", num_days * _SECONDS_PER_DAY)
        return F.timestamp_seconds(offset_seconds + first_epoch_day * _SECONDS_PER_DAY)
