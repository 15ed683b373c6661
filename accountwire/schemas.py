"""Schemas and reference codes for the flat input feeds."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()
INT = IntegerType()
LONG = LongType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


ACCOUNTS_SCHEMA = build_schema(
    load_date=DATE,
    active_ind=ByteType(),
    account_id=STRING,
    source_sys=STRING,
    account_start_date=TIMESTAMP,
    legal_title_1=STRING,
    legal_title_2=STRING,
    tax_id_type=STRING,
    tax_id=STRING,
    branch_code=STRING,
    country=STRING,
)
RELATIONS_SCHEMA = build_schema(
    load_date=DATE,
    account_id=STRING,
    party_id=STRING,
    relation_type=STRING,
    relation_start_date=TIMESTAMP,
)
ADDRESSES_SCHEMA = build_schema(
    load_date=DATE,
    party_id=STRING,
    address_line_1=STRING,
    address_line_2=STRING,
    city=STRING,
    postal_code=STRING,
    country_of_address=STRING,
    address_start_date=DATE,
)
LANDING_LINES_SCHEMA = build_schema(
    delivery_date=DATE, feed=STRING, file_name=STRING, line_no=LONG, line_text=STRING
)
TOPIC_MESSAGES_SCHEMA = build_schema(
    msg_offset=LONG,
    msg_partition=INT,
    msg_time=TIMESTAMP,
    msg_key=STRING,
    msg_value=STRING,
)

# The three feeds of an extract. A feed's name is also its table name and its CSV folder name.
FEED_SCHEMAS = {
    "accounts": ACCOUNTS_SCHEMA,
    "parties": RELATIONS_SCHEMA,
    "party_address": ADDRESSES_SCHEMA,
}
FEED_ID_COLUMNS = {
    "accounts": "account_id",
    "parties": "party_id",
    "party_address": "party_id",
}

ACCOUNT_ATTRIBUTES = [
    name for name in ACCOUNTS_SCHEMA.names if name not in ("load_date", "account_id")
]
ADDRESS_ATTRIBUTES = [
    name for name in ADDRESSES_SCHEMA.names if name not in ("load_date", "party_id")
]

# Reference codes used by the source systems.
SOURCE_SYSTEMS = ["COR", "COH", "BDL", "ADS", "CML"]
TAX_ID_TYPES = ["EIN", "SSP", "CPR"]
COUNTRIES = ["United States", "Canada", "Mexico"]
FIRST_NAMED = "F-N"
SECONDARY = "F-S"

ACCOUNT_ID_PATTERN = r"\A[0-9]{10}\z"
TAX_ID_PATTERN = r"\A[A-Z]{4}[0-9]{14}\z"


class Extract(NamedTuple):
    """The three input tables for one run. None of them enforces key uniqueness."""

    accounts: DataFrame
    relations: DataFrame
    addresses: DataFrame

    def feeds(self) -> Iterator[tuple[str, DataFrame]]:
        """Iterate over (feed name, DataFrame) pairs."""
        return zip(FEED_SCHEMAS, self)

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> Extract:
        """Apply one transformation to all three tables."""
        return Extract(*map(transform, self))

    def on_date(self, load_date: date | None) -> Extract:
        """Filter all tables to one load date. No rows match if the date is None."""
        return self.map(lambda df: df.filter(F.col("load_date") == F.lit(load_date)))

    def active_only(self) -> Extract:
        """Filter accounts to ``active_ind = 1``; null and unknown flags count as inactive."""
        return self._replace(accounts=self.accounts.filter(F.col("active_ind") == 1))
