"""Event-time monitors over a stream of decoded transaction events.

Only valid events with a parseable timestamp are counted, deduplicated on all fields. There is no watermark and
no operator state. Seen events and results are stored in tables partitioned by day, and each batch reads only
the partitions it affects. As a result, late events are always counted and duplicates are always detected, no
matter how long after the original they arrive.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlake import rules, scratch
from ledgerlake.functions import money, utc
from ledgerlake.operators import merge
from ledgerlake.operators.skew import HotKeys, salted_join, many_to_many_join
from ledgerlake.sources import layouts
from ledgerlake.sources.versioned import Progress, VersionedTable
from ledgerlake.streaming import runner

_DAY = timedelta(days=1)
_WINDOW_SCHEMA = (
    "window_start timestamp, merchant string, event_count long, failed_count long"
)
_SESSION_SCHEMA = f"account_id long, session_start timestamp, session_end timestamp, event_count long, amount {money.EXACT_TYPE}"
_PAYMENT_KEY = ("account_id", "merchant", "amount")
_RETRY_PAIR_SCHEMA = (
    "failed_tx_id long, failed_ts timestamp, retry_tx_id long, retry_ts timestamp, "
    "account_id long, merchant string, amount double"
)

# Sessions are partitioned by start day. The few that last longer than a day share one partition instead,
# so the sessions overlapping any instant are in that partition or in those of the last two days.
_SESSION_LAYOUT = layouts.PartitionLayout(
    f"CASE WHEN unix_micros(session_end) - unix_micros(session_start) > {utc.to_micros(_DAY)} THEN {layouts.NULL_PARTITION} "
    f"ELSE {layouts.by_utc_day('session_start').part} END"
)


def _valid_timestamped_events(events_df: DataFrame) -> DataFrame:
    return rules.TRANSACTIONS.valid_rows(events_df).filter(F.isnotnull("ts"))


def _table(
    df: DataFrame,
    path: str,
    schema: StructType | str,
    layout: layouts.PartitionLayout | None,
) -> VersionedTable:
    table = VersionedTable(df.sparkSession, path)
    table.create_if_missing(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema, layout=layout
    )
    return table


def _days_around(
    df: DataFrame, ts_col: str, before: timedelta, after: timedelta
) -> set[int]:
    """Return the indexes of the days that overlap ``[ts - before, ts + after]`` for any row's timestamp."""

    def day_index(offset: timedelta) -> Column:
        return utc.period_index(
            F.timestamp_micros(F.unix_micros(ts_col) + utc.to_micros(offset)), _DAY
        )

    return {
        row[0]
        for row in df.select(
            F.explode(F.sequence(day_index(-before), day_index(after)))
        )
        .distinct()
        .collect()
    }


def _process_new_events(
    events_df: DataFrame,
    columns: Sequence[str],
    path: str,
    results_table: VersionedTable,
    update_results: Callable[
        [DataFrame, Callable[[set[int]], DataFrame], Progress], object
    ],
) -> None:
    """Deduplicate ``events_df`` and call ``update_results(new_df, read_previous, progress)`` once per batch.

    The callback must write ``results_table``. ``new_df`` holds the ``columns`` of the batch's unseen events, and
    ``read_previous(days)`` returns those of earlier batches. Duplicates are collapsed before any shuffle. Events
    are recorded first, so a batch replayed after a restart gets the same set of new events.
    """
    fields = F.struct(*events_df.drop("ts").columns, F.unix_micros("ts"))
    hashed_df = events_df.select(
        F.unhex(F.md5(F.to_json(fields))).alias("digest"), *columns
    )
    seen_table = _table(
        events_df, f"{path}/seen", hashed_df.schema, layouts.by_utc_day("ts")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        progress = {runner.BATCH_PROGRESS_KEY: batch_id}
        if not runner.is_batch_applied(seen_table, batch_id):
            distinct_df = scratch.materialize(batch_df.distinct())
            duplicates_df = seen_table.read(
                parts=seen_table.parts_of(distinct_df)
            ).join(distinct_df, "digest", "left_semi")
            seen_table.append(
                distinct_df.join(duplicates_df, "digest", "left_anti"), progress
            )
        if not runner.is_batch_applied(results_table, batch_id):
            prev_version = seen_table.version().number - 1
            update_results(
                seen_table.read(without=prev_version),
                lambda days: seen_table.read(prev_version, days),
                progress,
            )

    runner.run_foreach_batch(hashed_df, process_batch, f"{path}/checkpoint")


def track_failure_rates(
    events_df: DataFrame,
    path: str,
    length: timedelta = timedelta(hours=1),
    slide: timedelta = timedelta(minutes=15),
) -> DataFrame:
    """Maintain each merchant's failure rate per sliding window under ``path``, and return the stored windows."""
    table = _table(
        events_df, f"{path}/windows", _WINDOW_SCHEMA, layouts.by_utc_day("window_start")
    )

    def update_windows(new_df: DataFrame, _: object, progress: Progress) -> None:
        window = F.window(
            "ts",
            *(
                f"{utc.to_micros(duration)} microseconds"
                for duration in (length, slide)
            ),
        )
        delta_df = scratch.materialize(
            new_df.groupBy(window["start"].alias("window_start"), "merchant").agg(
                F.count("*").alias("event_count"),
                F.count_if(F.col("status") == "failed").alias("failed_count"),
            )
        )
        days = table.parts_of(delta_df)
        sums = [F.sum(name).alias(name) for name in ("event_count", "failed_count")]
        windows_df = (
            table.read(parts=days)
            .unionByName(delta_df)
            .groupBy("window_start", "merchant")
            .agg(*sums)
        )
        table.replace_parts(days, windows_df, progress)

    _process_new_events(
        _valid_timestamped_events(events_df),
        ["ts", "merchant", "status"],
        path,
        table,
        update_windows,
    )
    return table.read().withColumn(
        "failure_rate", F.col("failed_count") / F.col("event_count")
    )


def track_sessions(
    events_df: DataFrame, path: str, gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Maintain each account's activity sessions under ``path``, and return them, including open sessions.

    Events in the same time bucket of length ``gap`` always share a session, so each batch is pre-aggregated by
    bucket. That leaves even the busiest account a few dozen rows a day to merge with its stored sessions.
    """
    table = _table(events_df, f"{path}/sessions", _SESSION_SCHEMA, _SESSION_LAYOUT)

    def update_sessions(new_df: DataFrame, _: object, progress: Progress) -> None:
        buckets_df = new_df.groupBy(
            "account_id", utc.period_index("ts", gap).alias("period")
        ).agg(
            F.min("ts").alias("session_start"),
            F.max("ts").alias("session_end"),
            F.count("*").alias("event_count"),
            money.add(money.to_exact("amount")).alias("amount"),
        )
        stored_df = table.read(
            parts={layouts.NULL_PARTITION, *_days_around(new_df, "ts", _DAY + gap, gap)}
        )
        changes_df = _session_changes(
            stored_df.join(buckets_df, "account_id", "left_semi"),
            buckets_df.drop("period"),
            gap,
        )
        merge.apply_changes(
            table, changes_df, ["account_id", "session_start"], progress
        )

    _process_new_events(
        _valid_timestamped_events(events_df),
        ["ts", "account_id", "amount"],
        path,
        table,
        update_sessions,
    )
    return (
        table.read()
        .withColumn("total_amount", money.round_to_cents("amount"))
        .drop("amount")
    )


def _session_changes(
    stored_df: DataFrame, partial_sessions_df: DataFrame, gap: timedelta
) -> DataFrame:
    """Return the change set that merges new partial sessions with stored ones within ``gap``, omitting the rest."""
    account_window = Window.partitionBy("account_id").orderBy("session_start")
    max_prev_end = F.max("session_end").over(
        account_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    exceeds_gap = F.unix_micros("session_start") - F.unix_micros(
        max_prev_end
    ) > utc.to_micros(gap)
    affected_df = (
        merge.as_deletes(stored_df)
        .unionByName(merge.as_inserts(partial_sessions_df))
        .withColumn("after_pause", exceeds_gap)
        .withColumn("session_no", F.count_if("after_pause").over(account_window))
        .withColumn(
            "untouched",
            F.bool_and(merge.RETIRED).over(
                Window.partitionBy("account_id", "session_no")
            ),
        )
        .filter(~F.col("untouched"))
    )
    merged_df = affected_df.groupBy("account_id", "session_no").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("event_count").alias("event_count"),
        money.add("amount").alias("amount"),
    )
    deletes_df = affected_df.filter(merge.RETIRED).select(
        *stored_df.columns, merge.RETIRED
    )
    return deletes_df.unionByName(merge.as_inserts(merged_df.drop("session_no")))


def track_retries(
    events_df: DataFrame, path: str, max_delay: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Maintain pairs of failed payments and their successful retries under ``path``, and return them.

    A retry is another transaction with the same account, merchant and amount that completes at most ``max_delay``
    after the failure. Either may arrive first; the pair is appended by the batch that contains the second.
    """
    table = _table(events_df, f"{path}/pairs", _RETRY_PAIR_SCHEMA, None)

    def append_pairs(
        new_df: DataFrame,
        read_previous: Callable[[set[int]], DataFrame],
        progress: Progress,
    ) -> None:
        payment_keys_df = new_df.select(*_PAYMENT_KEY).distinct()
        prev_df = read_previous(_days_around(new_df, "ts", max_delay, max_delay))
        prev_df = salted_join(
            prev_df,
            payment_keys_df,
            HotKeys.find(prev_df, *_PAYMENT_KEY),
            spread_by="digest",
            how="left_semi",
        )
        attempts_df = prev_df.withColumn("is_new", F.lit(False)).unionByName(
            new_df.withColumn("is_new", F.lit(True))
        )
        table.append(
            find_retry_pairs(scratch.materialize(attempts_df), max_delay), progress
        )

    payments_df = _valid_timestamped_events(events_df).filter(
        F.isnotnull("merchant") & F.col("status").isin("failed", "completed")
    )
    _process_new_events(
        payments_df.drop("tx_type"),
        ["tx_id", "ts", "status", *_PAYMENT_KEY],
        path,
        table,
        append_pairs,
    )
    return table.read()


def find_retry_pairs(attempts_df: DataFrame, max_delay: timedelta) -> DataFrame:
    """Return the retry pairs with at least one ``is_new`` side. ``attempts_df`` must be materialized and distinct.

    The join key includes a time bucket, so a frequently recurring payment is compared only with attempts close
    in time, and a burst within one bucket is split into blocks to limit skew.
    """

    def select_attempts(status: str, prefix: str) -> DataFrame:
        prefixed_cols = [
            F.col(name).alias(f"{prefix}_{name}") for name in ("tx_id", "ts", "is_new")
        ]
        return attempts_df.filter(F.col("status") == status).select(
            *prefixed_cols, *_PAYMENT_KEY
        )

    failed_bucket = utc.period_index("failed_ts", max_delay)
    failures_df = select_attempts("failed", "failed").withColumn(
        "period", F.explode(F.array(failed_bucket, failed_bucket + 1))
    )
    retries_df = select_attempts("completed", "retry").withColumn(
        "period", utc.period_index("retry_ts", max_delay)
    )
    delay = F.unix_micros("retry_ts") - F.unix_micros("failed_ts")
    return (
        many_to_many_join(failures_df, retries_df, [*_PAYMENT_KEY, "period"])
        .filter(
            delay.between(1, utc.to_micros(max_delay))
            & (F.col("failed_tx_id") != F.col("retry_tx_id"))
        )
        .filter(F.col("failed_is_new") | F.col("retry_is_new"))
        .select("failed_tx_id", "failed_ts", "retry_tx_id", "retry_ts", *_PAYMENT_KEY)
    )
