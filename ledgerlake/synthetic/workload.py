"""Generate a complete set of dirty source data as input for the pipeline."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime, time
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import rules
from ledgerlake.functions.parsing import parse_date
from ledgerlake.operators.frames import union_with_label
from ledgerlake.session import run_concurrently
from ledgerlake.sources import events, extracts
from ledgerlake.sources.topics import Topic
from ledgerlake.synthetic import defects, generators


def deliver(
    spark: SparkSession,
    landing_dir: str,
    topic: Topic,
    client_count: int,
    event_count: int,
    seed: int,
    as_of: date,
    defect_rate: float = defects.DEFECT_RATE,
    duplicate_rate: float = defects.DUPLICATE_RATE,
) -> dict[str, DataFrame]:
    """Overwrite the extracts in ``landing_dir`` and publish events for the day before ``as_of`` to ``topic``.

    Returns the three generated tables after defect injection but before duplicate injection.
    """
    clients_df = generators.clients(spark, client_count, seed, as_of)
    accounts_df = generators.accounts(clients_df, seed, as_of)
    transactions_df = generators.transactions(
        accounts_df, event_count, seed, datetime.combine(as_of, time.min)
    )
    clean_tables = {
        "clients": clients_df,
        "accounts": accounts_df,
        "transactions": transactions_df,
    }
    keys = {table: rules.RULES_BY_TABLE[table].key for table in clean_tables}
    dirty_tables = {
        table: defects.inject_defects(
            df, keys[table], defects.DEFECTS[table], seed, defect_rate
        )
        for table, df in clean_tables.items()
    }

    def write_table(table: str) -> None:
        key = keys[table]
        is_extract = table != "transactions"
        # Producers resend events by id, so an event with a null id is never duplicated.
        condition = None if is_extract else F.isnotnull(key)
        duplicated_df = defects.inject_duplicates(
            dirty_tables[table],
            f"source_{key}",
            seed,
            duplicate_rate,
            is_extract,
            condition,
        )
        output_df = duplicated_df.select(*clean_tables[table].columns)
        if is_extract:
            extracts.write_extract(output_df, f"{landing_dir}/{table}")
        else:
            topic.publish(events.encode_events(output_df))

    run_concurrently(
        spark, {table: partial(write_table, table) for table in dirty_tables}
    )
    return dirty_tables


def _defect_conditions(table: str) -> dict[str, Column]:
    """Return the predicate that detects each defect type in ``table``."""
    if table == "clients":
        table_conditions = {
            "blank_city": F.trim("city") == "",
            "bad_date": F.isnull(parse_date(F.col("reg_date"))),
        }
    elif table == "accounts":
        table_conditions = {
            "null_parent": F.isnull("client_id"),
            "bad_value": F.col("balance") < 0,
        }
    else:
        table_conditions = {
            "null_parent": F.isnull("account_id"),
            "bad_value": F.col("amount") <= 0,
        }
    return {"null_id": F.isnull(rules.RULES_BY_TABLE[table].key), **table_conditions}


def defect_report(
    generated_tables: Mapping[str, DataFrame], bronze_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the generated and bronze row counts per table and defect type, including ``none``."""

    def build_table_report(table: str) -> DataFrame:
        conditions = _defect_conditions(table)
        defect = F.coalesce(
            *[F.when(condition, name) for name, condition in conditions.items()],
            F.lit("none"),
        ).alias("defect")
        dfs_by_label = {
            "made_rows": generated_tables[table].select(defect),
            "bronze_rows": bronze_tables[table].select(defect),
        }

        def count_defect(name: str) -> Column:
            count_cols = [
                F.count_if((F.col("defect") == name) & (F.col("side") == label)).alias(
                    label
                )
                for label in dfs_by_label
            ]
            return F.struct(F.lit(name).alias("defect"), *count_cols)

        defect_counts = F.array(*map(count_defect, ["none", *conditions])).alias(
            "listed"
        )
        return (
            union_with_label(dfs_by_label, "side")
            .agg(defect_counts)
            .select(F.inline("listed"))
        )

    return union_with_label(
        {table: build_table_report(table) for table in generated_tables}, "table_name"
    )
