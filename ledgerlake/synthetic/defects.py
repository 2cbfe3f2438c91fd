"""Inject realistic defects and duplicates into clean rows to test the data quality rules at scale."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.draws import DeterministicRandom
from ledgerlake.operators.frames import override_where
from ledgerlake.operators.ranking import number_rows

DEFECT_RATE = 0.05
DUPLICATE_RATE = 0.03


@dataclass(frozen=True)
class Defect:
    """Overwrites ``column`` with the result of ``value`` (null by default), which is given the random generator."""

    name: str
    column: str
    value: Callable[[DeterministicRandom], object] = lambda _: None


def _zero_or_negative(draw: DeterministicRandom) -> Column:
    return F.when(draw.chance("zero amount", 0.5), 0.0).otherwise(
        draw.amount("negative amount", -5_000, -1)
    )


# Known defects of each source table.
DEFECTS = {
    "clients": (
        Defect("no_client_id", "client_id"),
        Defect("blank_city", "city", lambda _: "  "),
        Defect("bad_date", "reg_date", lambda _: "2023-02-30"),
    ),
    "accounts": (
        Defect("no_account_id", "account_id"),
        Defect("no_client_id", "client_id"),
        Defect(
            "bad_balance",
            "balance",
            lambda draw: draw.amount("negative balance", -10_000, -1),
        ),
    ),
    "transactions": (
        Defect("no_tx_id", "tx_id"),
        Defect("no_account_id", "account_id"),
        Defect("bad_amount", "amount", _zero_or_negative),
    ),
}


def inject_defects(
    df: DataFrame,
    key: str,
    defects: Sequence[Defect],
    seed: int,
    rate: float = DEFECT_RATE,
) -> DataFrame:
    """Inject one of ``defects``, chosen uniformly, into each row with probability ``rate``.

    Two audit columns are prepended: ``source_<key>``, which holds the original key, and ``defect``.
    """
    draw = DeterministicRandom(seed, f"source_{key}")
    defect_name = F.when(
        draw.chance(f"spoil {key}", rate),
        draw.choice(f"defect {key}", [d.name for d in defects]),
    )
    dirty_df = df.withColumn(draw.key, F.col(key)).select(
        draw.key, defect_name.alias("defect"), *df.columns
    )
    for defect in defects:
        value = defect.value(draw)
        if isinstance(value, str):
            # Only a string column can hold an invalid date.
            dirty_df = dirty_df.withColumn(
                defect.column, F.col(defect.column).cast("string")
            )
        dirty_df = override_where(
            dirty_df, F.col("defect") == defect.name, {defect.column: value}
        )
    return dirty_df


def inject_duplicates(
    df: DataFrame,
    key: str,
    seed: int,
    rate: float = DUPLICATE_RATE,
    exact: bool = False,
    condition: Column | None = None,
) -> DataFrame:
    """Duplicate sampled rows once: each with probability ``rate`` or, if ``exact``, that fraction rounded down.

    Sampled rows that do not satisfy ``condition`` are not duplicated.
    """
    draw = DeterministicRandom(seed, key)
    salt = f"copy {key}"
    candidates_df = df
    is_sampled = draw.chance(salt, rate)
    if exact:
        candidates_df, row_count = number_rows(df, [draw.bits(salt), key], "_lot")
        is_sampled = F.col("_lot") <= int(Fraction(str(rate)) * row_count)
    copy_indexes = F.sequence(
        F.lit(0),
        (is_sampled if condition is None else is_sampled & condition).cast("int"),
    )
    return candidates_df.withColumn("_copy", F.explode(copy_indexes)).select(
        *df.columns
    )
