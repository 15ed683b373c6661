"""Pre-run data quality checks on an extract, and control totals for reconciling the output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from accountwire import layout, schemas
from accountwire.functions.columns import with_pushdown_barrier
from accountwire.functions.times import utc_date
from accountwire.operators.envelope import decode_messages
from accountwire.operators.joins import skew_join, union_all
from accountwire.operators.latest import most_frequent, drop_null_keys
from accountwire.plans.contracts import RELATION_KEY
from accountwire.schemas import FIRST_NAMED, TIMESTAMP, STRING, Extract
from accountwire.sources.events import new_value, prune_payload_schema, relation_list
from accountwire.storage import materialize

INTENDED_KEYS = {
    "accounts": ["account_id"],
    "parties": RELATION_KEY,
    "party_address": ["party_id"],
}

# A frequent-items sketch of this size has a count error below 0.03% of the total row count.
_TRACKED_ITEMS = 10_000
_SKETCH_MERGE_GROUPS = 256


def active_count(accounts: DataFrame) -> DataFrame:
    """Return a single row with the active and total account row counts."""
    return accounts.selectExpr(
        "count_if(active_ind = 1) AS active_rows", "count(*) AS all_rows"
    )


def profile_columns(extract: Extract) -> DataFrame:
    """Profile each table's columns: row, null, exact distinct and blank counts, and max length."""

    def unpivot_table(feed: str, table: DataFrame) -> DataFrame:
        def cast_to_string(field: StructField) -> Column:
            value = (
                F.unix_micros(field.name)
                if field.dataType == TIMESTAMP
                else F.col(field.name)
            )
            return value.cast(STRING).alias(field.name)

        string_values = table.select(*map(cast_to_string, table.schema))
        return string_values.unpivot(
            [], table.columns, "column_name", "value"
        ).withColumn("table_name", F.lit(feed))

    key_cols = ["table_name", "column_name"]
    value_counts = (
        union_all(unpivot_table(*feed) for feed in extract.feeds())
        .groupBy(*key_cols, "value")
        .count()
    )
    stats = value_counts.groupBy(key_cols).agg(
        F.expr("sum(count) AS row_count"),
        F.expr("sum(if(value IS NULL, count, 0)) AS null_count"),
        F.expr("count(value) AS distinct_count"),
        F.expr("sum(if(trim(value) = '', count, 0)) AS blank_count"),
        F.expr("max(length(value)) AS max_length"),
    )
    column_metadata = [
        F.struct(F.lit(feed), F.lit(field.name), F.lit(field.dataType == STRING))
        for feed, table in extract.feeds()
        for field in table.schema
    ]
    all_columns = extract.accounts.sparkSession.range(1).select(
        F.inline(F.array(*column_metadata))
    )
    profile = all_columns.toDF(*key_cols, "is_text").join(
        F.broadcast(stats), key_cols, "left"
    )
    count_cols = ["row_count", "null_count", "distinct_count", "blank_count"]
    return profile.fillna(0, count_cols).selectExpr(
        *key_cols,
        "row_count",
        "null_count",
        "distinct_count",
        "if(is_text, blank_count, NULL) AS blank_count",
        "if(is_text, max_length, NULL) AS max_length",
    )


def find_duplicate_keys(extract: Extract) -> DataFrame:
    """Return keys with multiple rows. One variant means identical values; more mean a conflict."""

    def summarize_duplicates(feed: str, table: DataFrame) -> DataFrame:
        key_cols = INTENDED_KEYS[feed]
        value_cols = [
            name for name in table.columns if name not in (*key_cols, "load_date")
        ]
        # Duplicate keys are rare, so find them first and compare only their rows.
        duplicate_keys = (
            drop_null_keys(table, key_cols)
            .groupBy(key_cols)
            .count()
            .filter("count > 1")
        )
        counts = (
            skew_join(table, duplicate_keys, key_cols, "semi")
            .groupBy(key_cols)
            .agg(
                F.count("*").alias("row_count"),
                F.count_distinct(F.struct(*value_cols)).alias("variants"),
                F.count_distinct("load_date").alias("load_dates"),
            )
        )
        return counts.withColumn("table_name", F.lit(feed))

    return union_all(summarize_duplicates(*feed) for feed in extract.feeds()).select(
        "table_name", *RELATION_KEY, "row_count", "variants", "load_dates"
    )


def find_unmatched_rows(extract: Extract) -> DataFrame:
    """Return ids that have no match in the related table, with the number of rows affected."""

    def find_unmatched_ids(join_key: str, tables: dict[str, DataFrame]) -> DataFrame:
        ids = union_all(
            table.select(
                F.col(join_key).alias("unmatched_id"), F.lit(kind).alias("kind")
            )
            for kind, table in tables.items()
        )
        null_key_side = F.when(F.isnull("unmatched_id"), F.col("kind"))
        counts = ids.groupBy("unmatched_id", null_key_side).agg(
            *(F.count_if(F.col("kind") == kind).alias(kind) for kind in tables)
        )
        left_count, right_count = map(F.col, tables)
        left_kind, right_kind = tables
        return counts.filter((left_count == 0) | (right_count == 0)).select(
            F.when(left_count > 0, left_kind).otherwise(right_kind).alias("kind"),
            "unmatched_id",
            (left_count + right_count).alias("row_count"),
        )

    accounts, relations, addresses = extract
    by_account = {
        "account_without_relation": accounts,
        "relation_without_account": relations,
    }
    by_party = {
        "relation_without_address": relations,
        "address_without_relation": addresses,
    }
    return find_unmatched_ids("account_id", by_account).unionByName(
        find_unmatched_ids("party_id", by_party)
    )


def element_counts(extract: Extract) -> DataFrame:
    """Compute the relation list size per account id with relations, without building the list."""
    address_counts = (
        drop_null_keys(extract.addresses, ["party_id"]).groupBy("party_id").count()
    )
    relations = drop_null_keys(extract.relations, ["account_id"]).select(RELATION_KEY)
    joined = skew_join(relations, address_counts, ["party_id"], "left")
    return joined.groupBy("account_id").agg(
        F.expr("count(*) AS relation_rows"),
        F.expr("sum(coalesce(count, 1)) AS element_count"),
        F.expr("count_if(count IS NULL) AS without_address"),
    )


def control_totals(extract: Extract) -> DataFrame:
    """Compute a full run's expected event, element and title line counts per source system."""
    title_count_expr = (
        "int(legal_title_1 IS NOT NULL) + int(legal_title_2 IS NOT NULL) AS titles"
    )
    accounts = extract.accounts.selectExpr("account_id", "source_sys", title_count_expr)
    events = skew_join(accounts, element_counts(extract), ["account_id"], "left")
    return events.groupBy("source_sys").agg(
        F.expr("count(*) AS event_count"),
        F.expr("count_if(account_id IS NULL) AS null_keys"),
        F.expr("count_if(element_count IS NULL) AS without_relations"),
        F.expr("coalesce(sum(element_count), 0) AS element_count"),
        F.expr("coalesce(sum(without_address), 0) AS without_address"),
        F.expr("sum(titles) AS title_lines"),
    )


def published_totals(messages: DataFrame) -> DataFrame:
    """Compute the :func:`control_totals` metrics from a run's ``key``/``value`` messages.

    A multi-page event is counted once, and its elements are summed across all pages.
    """
    schema = prune_payload_schema(
        "sourceSystemIdentifier", "contractTitle", layout.RELATION_LIST
    )
    pages = decode_messages(messages.filter(F.isnotnull("value"))).select(
        "key",
        "page_no",
        with_pushdown_barrier(F.from_json("payload", schema)).alias("payload"),
    )
    is_first_page = F.col("page_no") == 1
    without_address = F.filter(
        relation_list(), lambda element: element[layout.ADDRESS_CELL].isNull()
    )

    def sum_array_sizes(array_col: Column) -> Column:
        return F.coalesce(F.sum(F.array_size(array_col)), F.lit(0))

    return pages.groupBy(new_value("sourceSystemIdentifier").alias("source_sys")).agg(
        F.count_if(is_first_page).alias("event_count"),
        F.count_if(F.isnull("key")).alias("null_keys"),
        F.count_if(relation_list().isNull()).alias("without_relations"),
        sum_array_sizes(relation_list()).alias("element_count"),
        sum_array_sizes(without_address).alias("without_address"),
        sum_array_sizes(F.when(is_first_page, new_value("contractTitle"))).alias(
            "title_lines"
        ),
    )


def reconcile_totals(extract: Extract, messages: DataFrame) -> DataFrame:
    """Compare the ``expected`` and ``published`` value of each control total per source system."""
    sides = {
        "expected": control_totals(extract),
        "published": published_totals(messages),
    }
    metrics = union_all(
        totals.unpivot("source_sys", None, "total_name", side)
        for side, totals in sides.items()
    )
    comparison = metrics.groupBy("source_sys", "total_name").agg(
        *(F.coalesce(F.sum(side), F.lit(0)).alias(side) for side in sides)
    )
    return comparison.withColumn("matches", F.col("expected") == F.col("published"))


def largest_contracts(extract: Extract, top_n: int = 100) -> DataFrame:
    """Return the ``top_n`` accounts ranked by the number of elements in their events."""
    event_counts = extract.accounts.groupBy("account_id").agg(
        F.count("*").alias("event_count")
    )
    sort_order = [F.desc("element_count"), F.asc("account_id")]
    largest = (
        element_counts(extract)
        .join(event_counts, "account_id")
        .orderBy(sort_order)
        .limit(top_n)
    )
    rank = F.row_number().over(Window.orderBy(sort_order)).alias("size_rank")
    return largest.select(
        "account_id", rank, "element_count", "relation_rows", "event_count"
    )


def account_rule_violations(accounts: DataFrame) -> DataFrame:
    """Return one row per account row and failed validation rule."""
    start_date = utc_date("account_start_date")
    rules: dict[str, Column] = {
        "account_id": F.col("account_id").rlike(schemas.ACCOUNT_ID_PATTERN),
        "active_ind": F.col("active_ind").isin(0, 1),
        "source_sys": F.col("source_sys").isin(schemas.SOURCE_SYSTEMS),
        "tax_id_type": F.col("tax_id_type").isin(schemas.TAX_ID_TYPES),
        "tax_id": F.col("tax_id").rlike(schemas.TAX_ID_PATTERN),
        "country": F.col("country").isin(schemas.COUNTRIES),
        "start_date": start_date <= F.coalesce("load_date", start_date),
        "no_title": F.coalesce("legal_title_1", "legal_title_2").isNotNull(),
    }
    violations = [
        F.when(~condition.eqNullSafe(True), rule) for rule, condition in rules.items()
    ]
    checked = accounts.select(
        "load_date",
        "account_id",
        "branch_code",
        "country",
        F.array(*violations).alias("broken"),
    )
    # Materialize the branch lookup so Spark knows it is small and avoids shuffling accounts.
    branch_countries = materialize(most_frequent(accounts, ["branch_code"], "country"))
    branch_countries = branch_countries.toDF("branch_code", "usual_country")
    country_violation = F.when(
        F.col("country") != F.col("usual_country"), "branch_country"
    )
    rule_name = F.explode(
        F.array_compact(F.array_append("broken", country_violation))
    ).alias("rule_name")
    joined = skew_join(checked, branch_countries, ["branch_code"], "left")
    return joined.select("load_date", "account_id", rule_name)


def find_holder_violations(accounts: DataFrame, relations: DataFrame) -> DataFrame:
    """Return active accounts that do not have exactly one first-named holder."""
    parties = drop_null_keys(relations, RELATION_KEY).groupBy(RELATION_KEY)
    parties = parties.agg(
        F.bool_or(F.col("relation_type") == FIRST_NAMED).alias("is_holder")
    )
    active_accounts = accounts.filter(
        "active_ind = 1 AND account_id IS NOT NULL"
    ).select("account_id")
    counts = (
        union_all([parties, active_accounts])
        .groupBy("account_id")
        .agg(
            F.expr("bool_or(party_id IS NULL) AS is_active"),
            F.expr("count_if(is_holder) AS holder_count"),
            F.expr("count(party_id) AS party_count"),
        )
    )
    violation_type = (
        F.when(F.col("party_count") == 0, "no_party")
        .when(F.col("holder_count") == 0, "no_holder")
        .otherwise("several_holders")
    )
    return counts.filter("is_active AND holder_count != 1").select(
        "account_id", violation_type.alias("problem"), "holder_count", "party_count"
    )


def find_hot_keys(relations: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return account and party ids estimated to appear in at least ``min_share`` of the rows.

    Runs in a single pass and shuffles only fixed-size sketches. They are merged in two stages so
    that no single task receives every partial sketch.
    """
    if min_share < 10 / _TRACKED_ITEMS:
        raise ValueError(
            f"A share of {min_share} is too small to tell from the sketch's error."
        )
    ids = relations.unpivot([], RELATION_KEY, "key_column", "id")
    partial_sketches = ids.groupBy(
        "key_column", F.spark_partition_id() % _SKETCH_MERGE_GROUPS
    ).agg(
        F.expr("count(*) AS rows"),
        F.expr(f"approx_top_k_accumulate(id, {_TRACKED_ITEMS}) AS sketch"),
    )
    merged_sketches = partial_sketches.groupBy("key_column").agg(
        F.expr("sum(rows) AS rows"),
        F.expr(f"approx_top_k_combine(sketch, {_TRACKED_ITEMS}) AS sketch"),
    )
    top_k_expr = f"inline(approx_top_k_estimate(sketch, {int(1 / min_share) + 2}))"
    return (
        merged_sketches.selectExpr("key_column", "rows", top_k_expr)
        .filter(F.isnotnull("item") & (F.col("count") >= min_share * F.col("rows")))
        .selectExpr("key_column", "item AS key_value", "count AS row_estimate")
    )
