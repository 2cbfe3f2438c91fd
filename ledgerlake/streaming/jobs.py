"""Registry of a lake's streaming jobs, keyed by name. Each job returns the table it maintains."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from ledgerlake.bank import BankTables
from ledgerlake.plans import gold, silver
from ledgerlake.plans.pipeline import Pipeline
from ledgerlake.sources import events
from ledgerlake.streaming import layers, monitors
from ledgerlake.streaming.ingest import MessageRouter


def _events(lake: Pipeline) -> DataFrame:
    return events.decode_events(lake.topic.stream(lake.spark))


def _dead_letters(lake: Pipeline, job_dir: str) -> DataFrame:
    router = MessageRouter(lake.spark, job_dir)
    router.run(lake.topic.stream(lake.spark))
    return router.dead_letters.read()


def _silver(lake: Pipeline, job_dir: str) -> DataFrame:
    table = silver.table(lake.spark, lake.layer("silver"), "transactions")
    layers.maintain_transactions(_events(lake), table, f"{job_dir}/checkpoint")
    return table.read()


def _marts(lake: Pipeline, job_dir: str) -> DataFrame:
    layers.maintain_marts(
        _events(lake),
        BankTables.from_silver(lake.spark, lake.layer("silver")),
        job_dir,
        lake.layer("gold"),
    )
    return gold.union_marts(gold.read_layer(lake.spark, lake.layer("gold")))


JOBS: dict[str, Callable[[Pipeline, str], DataFrame]] = {
    "dead-letters": _dead_letters,
    "silver": _silver,
    "marts": _marts,
    "failure-rates": lambda lake, job_dir: monitors.track_failure_rates(
        _events(lake), job_dir
    ),
    "sessions": lambda lake, job_dir: monitors.track_sessions(_events(lake), job_dir),
    "retries": lambda lake, job_dir: monitors.track_retries(_events(lake), job_dir),
}


def run(lake: Pipeline, name: str) -> DataFrame:
    """Run the named job on the lake's topic. Its checkpoint and job-specific tables are stored in ``streams/NAME``."""
    return JOBS[name](lake, f"{lake.layer('streams')}/{name}")
