"""End-to-end pipeline from the landing files and topic to the serving tables."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.bank import BankTables
from ledgerlake.functions import utc
from ledgerlake.operators import profiling
from ledgerlake.operators.frames import create_report_frame
from ledgerlake.plans import bronze, gold, serving, silver
from ledgerlake.plans.history import ClientHistory
from ledgerlake.plans.orphans import OrphanTransactionTable
from ledgerlake.rules import RULES_BY_TABLE
from ledgerlake.session import run_concurrently
from ledgerlake.sources.catalog import Namespace
from ledgerlake.sources.topics import Topic

STAGES = ("bronze", "silver", "history", "gold", "serving")
TABLES = (
    *[f"{layer}.{table}" for layer in ("bronze", "silver") for table in RULES_BY_TABLE],
    "silver.client_history",
    *[f"gold.{mart}" for mart in gold.MARTS],
)

# The marts do not read the client history, so the history and gold stages run concurrently.
_STAGE_GROUPS = (("bronze",), ("silver",), ("history", "gold"), ("serving",))

Counts = dict[str, int]

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Pipeline:
    """Builds the data lake layers under ``root``. Only the bronze stage requires ``landing`` and ``topic``.

    Stages exchange data only through storage, and each is idempotent. To recover from a failure, rerun the pipeline.
    """

    spark: SparkSession
    root: str
    landing: str | None = None
    topic: Topic | None = None
    database: str = "gold"

    def layer(self, name: str) -> str:
        """Return the path of the given layer."""
        return f"{self.root}/{name}"

    @property
    def namespace(self) -> Namespace:
        return Namespace(self.spark, self.database, self.layer("serving"))

    @property
    def history(self) -> ClientHistory:
        return ClientHistory.in_layer(self.spark, self.layer("silver"))

    @property
    def parked(self) -> OrphanTransactionTable:
        return OrphanTransactionTable(
            silver.table(self.spark, self.layer("silver"), "parked_transactions")
        )

    def table(self, name: str) -> DataFrame:
        """A stored table by a name such as ``bronze.clients``, ``silver.client_history`` or ``gold.top_clients``."""
        if name not in TABLES:
            raise ValueError(f"Unknown table {name!r}; choose from {TABLES}")
        layer, table = name.split(".")
        if layer == "silver":
            return silver.table(self.spark, self.layer(layer), table).read()
        return (bronze.read_table if layer == "bronze" else gold.read_mart)(
            self.spark, self.layer(layer), table
        )

    def preview(self, name: str, num_rows: int = 20) -> DataFrame:
        """Return a table's size and its first ``num_rows`` rows. Marts are sorted in display order."""
        return profiling.preview(
            self.table(name),
            num_rows,
            gold.display_sort_order(name.removeprefix("gold.")),
        )

    def run(self, stage: str | None = None, load_date: date | None = None) -> DataFrame:
        """Run one stage, or all stages in order. A full run skips bronze if no sources are configured.

        Handles both initial and subsequent loads. Extracts are loaded as of ``load_date`` (default: today). Returns
        the row count of every table written, and the number of client versions closed and inserted.
        """
        if stage not in (None, *STAGES):
            raise ValueError(f"Unknown stage {stage!r}; choose from {STAGES}")
        effective_date = load_date or utc.today()
        jobs = (
            self._bronze,
            partial(self._silver, effective_date),
            partial(self._history, effective_date),
            self._gold,
            self._serving,
        )
        selected_stages = (
            [stage] if stage else STAGES if self.landing or self.topic else STAGES[1:]
        )
        report = []
        for stage_group in _STAGE_GROUPS:
            if group_jobs := {
                name: job
                for name, job in zip(STAGES, jobs)
                if name in stage_group and name in selected_stages
            }:
                for name, counts in run_concurrently(self.spark, group_jobs).items():
                    log.info("Stage %s stored %s", name, counts)
                    report += [(name, *table_count) for table_count in counts.items()]
        return create_report_frame(
            self.spark, report, "stage string, table_name string, row_count long"
        )

    def _bronze(self) -> Counts:
        if self.landing is None or self.topic is None:
            raise ValueError("The bronze stage needs a landing folder and a topic")
        report = bronze.load_layer(
            self.spark, self.landing, self.topic, self.layer("bronze")
        )
        return dict(report.select("table_name", "row_count").collect())

    def _silver(self, load_date: date) -> Counts:
        silver_dir = self.layer("silver")
        silver.load_layer(
            self.spark, self.layer("bronze"), silver_dir, extract_date=load_date
        )
        return {
            name: silver.table(self.spark, silver_dir, name).version().table_rows
            for name in RULES_BY_TABLE
        }

    def _history(self, load_date: date) -> Counts:
        report = self.history.load_clients(self.table("silver.clients"), load_date)
        return {
            "client_history": self.history.table.version(report.version_no).table_rows,
            "closed_versions": report.closed_versions,
            "inserted_versions": report.inserted_versions,
        }

    def _gold(self) -> Counts:
        marts = gold.build_marts(
            BankTables.from_silver(self.spark, self.layer("silver")), self.layer("gold")
        )
        return dict(profiling.count_rows(marts).collect())

    def _serving(self) -> Counts:
        serving.publish_layer(self.layer("gold"), self.namespace)
        return {
            mart: self.namespace.stored(mart).version().table_rows
            for mart in gold.MARTS
        }
