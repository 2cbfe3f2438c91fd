"""Seeded random values that are deterministic across partitioning and task retries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class DeterministicRandom:
    """Generate per-row random values by hashing the seed, a salt and the row's ``key`` column.

    Different salts produce independent values; reusing a salt reproduces the same value.
    """

    seed: int
    key: str

    def bits(self, salt: str) -> Column:
        """Return 64 random bits."""
        return F.xxhash64(F.lit(f"{self.seed}/{salt}"), F.col(self.key))

    def chance(self, salt: str, probability: float) -> Column:
        """Return true with the given probability."""
        return F.shiftrightunsigned(self.bits(salt), 11) < int(probability * 2**53)

    def integer(self, salt: str, low: int, high: int) -> Column:
        """Return a random integer between ``low`` and ``high``, inclusive."""
        return F.pmod(self.bits(salt), F.lit(high - low + 1)) + low

    def amount(self, salt: str, low: int, high: int) -> Column:
        """Return a random amount with cent precision between ``low`` and ``high``, inclusive."""
        return self.integer(salt, low * 100, high * 100) / 100

    def day_before(
        self, salt: str, reference_date: date, min_days: int, max_days: int
    ) -> Column:
        """Return a random date between ``min_days`` and ``max_days`` days before ``reference_date``."""
        return F.date_sub(
            F.lit(reference_date), self.integer(salt, min_days, max_days).cast("int")
        )

    def choice(self, salt: str, options: Sequence[str] | Mapping[str, int]) -> Column:
        """Sample one of ``options``, uniformly from a sequence or by weight from a mapping."""
        if isinstance(options, Mapping):
            options = [
                option for option, weight in options.items() for _ in range(weight)
            ]
        return F.get(
            F.lit(list(options)), self.integer(salt, 0, len(options) - 1).cast("int")
        )
