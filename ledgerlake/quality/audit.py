"""Audit and quarantine the rows removed during cleaning."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake import scratch
from ledgerlake.operators import profiling
from ledgerlake.operators.cleaning import CleaningRules
from ledgerlake.operators.frames import union_with_label
from ledgerlake.operators.ranking import flag_first, ascending_nulls_last
from ledgerlake.operators.skew import HotKeys, salted_join
from ledgerlake.rules import RULES_BY_TABLE
from ledgerlake.session import run_concurrently
from ledgerlake.sources.versioned import VersionedTable

_FOREIGN_KEYS = {"accounts": "client_id", "transactions": "account_id"}


def audit_cleaning(
    bronze_df: DataFrame, rules: CleaningRules, foreign_key: str | None = None
) -> DataFrame:
    """Return one row of counts by cleaning outcome, assigning each bronze row to the first matching category."""
    has_id = F.isnotnull(rules.key)
    has_foreign_key = F.isnotnull(foreign_key) if foreign_key else F.lit(True)
    silver_count = F.count_distinct(F.when(rules.is_valid, F.col(rules.key)))
    return bronze_df.agg(
        F.count("*").alias("bronze_rows"),
        F.count_if(~has_id).alias("null_id_rows"),
        F.count_if(has_id & ~has_foreign_key).alias("null_parent_rows"),
        F.count_if(has_id & has_foreign_key & ~rules.is_valid).alias("bad_value_rows"),
        (F.count_if(rules.is_valid) - silver_count).alias("duplicate_rows"),
        silver_count.alias("silver_rows"),
    )


def conflicts(bronze_df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Find ids with conflicting valid rows and list the columns that differ.

    Duplicate ids are rare, so they are found first from the id column alone and only their rows are compared.
    """

    def has_conflict(name: str) -> Column:
        is_partly_null = F.count(name).between(1, F.count("*") - 1)
        return is_partly_null | (F.min(name) != F.max(name))

    value_columns = [name for name in bronze_df.columns if name != rules.key]
    valid_df = rules.validate(bronze_df)
    duplicate_keys_df = scratch.materialize(
        valid_df.groupBy(rules.key).count().filter("count > 1").drop("count")
    )
    # Exact duplicates match on every column, so salt on a generated row id.
    indexed_df = valid_df.withColumn("_place", F.monotonically_increasing_id())
    duplicates_df = salted_join(
        indexed_df,
        duplicate_keys_df,
        HotKeys.find(valid_df, rules.key),
        "_place",
        "left_semi",
    )
    variants_df = (
        rules.convert(duplicates_df).groupBy(rules.key, *value_columns).count()
    )
    key_stats_df = variants_df.groupBy(F.col(rules.key).alias("key_id")).agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("variant_count"),
        F.concat_ws(
            ",", *[F.when(has_conflict(name), name) for name in value_columns]
        ).alias("differing_columns"),
    )
    return key_stats_df.filter(F.col("variant_count") > 1)


def profile_layer(bronze_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile every column of the bronze tables."""
    return union_with_label(
        {table: profiling.profile(df) for table, df in bronze_tables.items()},
        "table_name",
    )


def audit_layer(bronze_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run ``audit_cleaning`` on each bronze table."""
    audits = {
        table: audit_cleaning(df, RULES_BY_TABLE[table], _FOREIGN_KEYS.get(table))
        for table, df in bronze_tables.items()
    }
    return union_with_label(audits, "table_name")


def find_layer_conflicts(bronze_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find conflicting duplicates in all bronze tables."""
    jobs = {
        table: partial(conflicts, df, RULES_BY_TABLE[table])
        for table, df in bronze_tables.items()
    }
    return union_with_label(
        run_concurrently(bronze_tables["transactions"].sparkSession, jobs), "table_name"
    )


def load_with_quarantine(
    bronze_df: DataFrame,
    rules: CleaningRules,
    silver: VersionedTable,
    quarantine: VersionedTable,
) -> None:
    """Write clean rows to ``silver`` and rejected rows, with their raw values and a ``reason``, to ``quarantine``."""
    raw_columns = {f"_raw_{name}": name for name in rules.conversions}
    valid_df = rules.validate(bronze_df)
    converted_df = rules.convert(
        valid_df.withColumns(
            {raw_name: F.col(name) for raw_name, name in raw_columns.items()}
        )
    )
    order_by = [*rules.preference(bronze_df), *ascending_nulls_last(raw_columns)]
    flagged_df = flag_first(
        converted_df, HotKeys.find(valid_df, rules.key), order_by, "_kept"
    )

    duplicates_df = (
        flagged_df.filter(~F.col("_kept"))
        .drop(*raw_columns.values())
        .withColumnsRenamed(raw_columns)
    )
    invalid_df = bronze_df.filter(~rules.is_valid).withColumn("reason", rules.rejection)
    rejected_df = invalid_df.unionByName(
        duplicates_df.select(*bronze_df.columns, F.lit("duplicate").alias("reason"))
    )
    clean_df = flagged_df.filter("_kept").select(*bronze_df.columns)
    writes = {
        "silver": partial(silver.overwrite, clean_df),
        "quarantine": partial(quarantine.overwrite, rejected_df),
    }
    run_concurrently(bronze_df.sparkSession, writes)
