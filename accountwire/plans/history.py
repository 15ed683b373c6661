"""Account and address history derived from a series of full extracts.

Windows here run over one account's extracts or over the extract dates themselves, always after
deduplication, so window partition size is bounded by the number of calendar days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from accountwire.functions.cells import INSERT, UPDATE
from accountwire.functions.times import utc_date
from accountwire.operators.joins import as_of_join, union_all
from accountwire.operators.latest import latest_per_key, drop_null_keys
from accountwire.schemas import ACCOUNT_ATTRIBUTES, ADDRESS_ATTRIBUTES

SNAPSHOT_KEY = ["account_id", "load_date"]


def _account_window() -> WindowSpec:
    return Window.partitionBy("account_id").orderBy("load_date")


def _load_date_window() -> WindowSpec:
    return Window.orderBy("load_date")


def account_snapshots(history: DataFrame) -> DataFrame:
    """Deduplicate to one row per account and extract, keeping the last in column sort order."""
    return latest_per_key(drop_null_keys(history, SNAPSHOT_KEY), SNAPSHOT_KEY)


def account_versions(history: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions of each account.

    A version is a maximal run of consecutive extracts in which the account is present and
    unchanged. ``valid_to`` is the date of the first extract after that run, or null if current.
    """
    extracts = drop_null_keys(history, ["load_date"]).select("load_date").distinct()
    extracts = extracts.withColumn(
        "next_extract", F.lead("load_date").over(_load_date_window())
    )
    snapshots = account_snapshots(history).join(F.broadcast(extracts), "load_date")

    attributes = F.struct(*ACCOUNT_ATTRIBUTES)
    is_same_version = (
        F.lag("next_extract").over(_account_window()) == F.col("load_date")
    ) & (F.lag(attributes).over(_account_window()) == attributes)
    flagged = snapshots.withColumn(
        "_starts", ~F.coalesce(is_same_version, F.lit(False))
    )
    version_no = F.count_if("_starts").over(_account_window())
    numbered = flagged.withColumn("version_no", version_no.cast("int"))
    version_window = (
        Window.partitionBy("account_id").orderBy("version_no").rangeBetween(0, 0)
    )
    last_snapshot = F.max(F.struct("load_date", "next_extract")).over(version_window)
    return (
        numbered.withColumn("valid_to", last_snapshot["next_extract"])
        .filter("_starts")
        .selectExpr(
            "account_id",
            "version_no",
            "load_date AS valid_from",
            "valid_to",
            *ACCOUNT_ATTRIBUTES,
        )
    )


def account_change_log(snapshots: DataFrame) -> DataFrame:
    """Annotate :func:`account_snapshots` with the changes since each account's previous snapshot.

    ``operation`` is ``INSERT`` for the first snapshot, ``UPDATE`` with ``changed_fields`` if any
    value differs, and null otherwise.
    """
    previous = F.lag(F.struct("load_date", *ACCOUNT_ATTRIBUTES)).over(_account_window())
    changed_names = [
        F.when(~F.col(name).eqNullSafe(F.col(f"_previous.{name}")), name)
        for name in ACCOUNT_ATTRIBUTES
    ]
    is_first = F.isnull("_previous")
    changed_fields = F.when(
        ~is_first, F.nullif(F.concat_ws(",", *changed_names), F.lit(""))
    )
    compared = snapshots.withColumn("_previous", previous).withColumn(
        "changed_fields", changed_fields
    )
    return compared.select(
        *snapshots.columns,
        F.when(is_first, INSERT)
        .when(F.isnotnull("changed_fields"), UPDATE)
        .alias("operation"),
        F.col("_previous.load_date").alias("previous_load_date"),
        "changed_fields",
    )


def extract_churn(history: DataFrame) -> DataFrame:
    """Count the accounts present, added, removed, activated and deactivated in each extract."""
    presence = (
        drop_null_keys(history, ["load_date"])
        .groupBy(SNAPSHOT_KEY)
        .agg(F.expr("bool_or(active_ind <=> 1) AS is_active"))
    )
    transitions = presence.withColumns(
        {
            "last_seen": F.lag("load_date").over(_account_window()),
            "was_active": F.lag("is_active").over(_account_window()),
        }
    )
    # Rows with a null id are not counted, but are retained so that their extract date appears.
    counts = transitions.groupBy(
        "load_date", "last_seen", "is_active", "was_active"
    ).agg(F.count("account_id").alias("accounts"))
    previous_extract = F.max("load_date").over(
        Window.orderBy(F.unix_date("load_date")).rangeBetween(
            Window.unboundedPreceding, -1
        )
    )
    counts = counts.withColumn("stayed", F.col("last_seen") == previous_extract)
    metric_conditions = {
        "present": "true",
        "active": "is_active",
        "first_seen": "last_seen IS NULL",
        "returned": "NOT stayed",
        "kept": "stayed",
        "activated": "stayed AND is_active AND NOT was_active",
        "deactivated": "stayed AND was_active AND NOT is_active",
    }
    totals = counts.groupBy("load_date").agg(
        *(
            F.expr(f"sum(if({condition}, accounts, 0)) AS {name}")
            for name, condition in metric_conditions.items()
        )
    )
    removed_count = F.lag("present", 1, 0).over(_load_date_window()) - F.col("kept")
    output_cols = [
        "present",
        "active",
        "first_seen",
        "returned",
        "vanished",
        "activated",
        "deactivated",
    ]
    return totals.withColumn("vanished", removed_count).select(
        "load_date", *output_cols
    )


def address_at_relation_start(
    relations: DataFrame, *address_tables: DataFrame
) -> DataFrame:
    """Join each relation to its party's address as of the relation's UTC start date."""
    sort_cols = ["load_date", *ADDRESS_ATTRIBUTES]
    versions = union_all(address_tables).select(
        "party_id", "address_start_date", F.struct(*sort_cols).alias("address")
    )
    relation_starts = relations.select(
        "account_id",
        "party_id",
        "relation_start_date",
        utc_date("relation_start_date").alias("day"),
    )
    matched = as_of_join(
        relation_starts, versions, ["party_id"], "day", "address_start_date", "address"
    )
    return matched.select(
        "account_id",
        "party_id",
        "relation_start_date",
        *(f"address.{name}" for name in ADDRESS_ATTRIBUTES),
    )
