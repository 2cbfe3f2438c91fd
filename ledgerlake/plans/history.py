"""Slowly changing dimension (SCD) Type 2 history for clients and accounts."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerlake import scratch
from ledgerlake.bank import BankTables
from ledgerlake.functions import utc
from ledgerlake.operators.frames import checksum, override_where, union_with_label
from ledgerlake.operators.ranking import keep_first, ascending_nulls_last
from ledgerlake.operators.skew import Transform
from ledgerlake.rules import ACCOUNT_HISTORY, ACCOUNTS, CLIENT_HISTORY, CLIENTS
from ledgerlake.sources import files, layouts
from ledgerlake.sources.parquet import read_delivered
from ledgerlake.sources.versioned import Progress, Version, VersionedTable

# Progress metadata keys: the initial table version, the applied log version and the last full extract's checksum.
_START = "start"
_LOG = "log"
_FULL_EXTRACT = "full_extract"
# Sequence number that orders a client's rows within a day: initial version, dated extracts, then batches in load order.
_TURN, _OPENING, _DATED = "turn", -1, 0
# Progress metadata key for a copied history's sequence offset: how many sequence numbers its source had used.
_PRIOR_CHANGES = "earlier_turns"


def build_initial_versions(clients: DataFrame) -> DataFrame:
    """Build one open version per validated client, valid from its registration date."""
    return CLIENT_HISTORY.open_versions(clients, F.col("reg_date"))


def dated_observations(extracts: DataFrame) -> DataFrame:
    """Convert the valid rows of raw extracts to observations, each effective on its ``extract_date``."""
    return CLIENT_HISTORY.observations(
        CLIENTS.valid_rows(extracts), F.col("extract_date")
    )


def latest_observations(
    extracts: DataFrame, load_date: date | None = None
) -> DataFrame:
    """Return each client's latest valid row as an observation effective on ``load_date`` (default: today in UTC)."""
    recency_order = (
        [F.desc("extract_date")] if "extract_date" in extracts.columns else []
    )
    latest = keep_first(
        CLIENTS.valid_rows(extracts),
        ["client_id"],
        [*recency_order, *ascending_nulls_last(CLIENT_HISTORY.attributes)],
    )
    return CLIENT_HISTORY.open_versions(latest, F.lit(load_date or utc.today()))


def replay_delivered_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the client history from the delivered extracts without persisting it."""
    initial_versions = build_initial_versions(
        BankTables.from_landed(spark, data_dir).clients
    )
    return CLIENT_HISTORY.apply(
        initial_versions,
        dated_observations(read_delivered(spark, data_dir, "client_updates")),
    )


def account_history(full_extract: DataFrame, dated_extracts: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each account's holder and status from raw extracts.

    Rows only need both ids, since an invalid balance does not affect holder or status. Conflicting rows within an
    extract are deduplicated with the same precedence as silver. Versions from the full extract have no start date.
    """
    rows = ACCOUNTS.convert(
        dated_extracts.unionByName(full_extract, allowMissingColumns=True)
    )
    order = [ACCOUNTS.is_valid.desc(), *ACCOUNTS.preference(full_extract)]
    deduplicated = keep_first(
        rows.dropna(subset=["account_id", "client_id"]),
        ["account_id", "extract_date"],
        order,
    )
    observations = ACCOUNT_HISTORY.open_versions(deduplicated, F.col("extract_date"))
    return ACCOUNT_HISTORY.apply(observations.limit(0), observations, insert_new=True)


def _is_not_before(start_column: str) -> Column:
    return F.isnull(start_column) | (F.col(start_column) <= F.col("valid_from"))


@dataclass(frozen=True)
class StagedLoad:
    """Observations written to the log but not yet applied to version ``based_on`` of the history table."""

    observations: DataFrame
    parts: set[int]
    log_version: int
    based_on: int

    def touched(self, table: VersionedTable, version_number: int) -> DataFrame:
        """Read the rows for this load's clients from the given version of the history table or its log."""
        return table.read(version_number, self.parts).join(
            self.observations, "client_id", "left_semi"
        )


@dataclass(frozen=True)
class LoadReport:
    """Change counts for one history load. A version is removed only when a late-arriving extract row supersedes it."""

    version_no: int
    closed_versions: int
    inserted_versions: int
    removed_versions: int = 0


@dataclass(frozen=True)
class ClientHistory:
    """The client history table, partitioned by client id range, and the ``log`` of observations since initialisation.

    The log also retains no-op observations, because a late-arriving row can turn a later no-op into a change.
    A load appends to the log first, then writes the history along with the log version it reflects. Its changes
    become visible atomically, and a load that fails between the two writes is discarded.
    """

    table: VersionedTable
    log: VersionedTable

    @classmethod
    def in_layer(cls, spark: SparkSession, silver_dir: str) -> ClientHistory:
        """Return the client history stored in the silver layer."""
        return cls(
            *(
                VersionedTable(spark, f"{silver_dir}/{name}")
                for name in ("client_history", "client_observations")
            )
        )

    def initialise(self, clients: DataFrame) -> Version:
        """Initialise the history from validated clients, overwriting any existing rows."""
        return self._start(build_initial_versions(clients))

    def carry_over(
        self, source: ClientHistory, clients: DataFrame, filter_clients: Transform
    ) -> Version:
        """Reinitialise as a copy of ``source`` filtered by ``filter_clients``; later loads behave as on ``source``.

        ``clients`` is the latest full extract. If ``source`` has loaded it, its filtered subset is marked as loaded.
        """
        source_version = source.table.version()
        start_version = self._start(
            filter_clients(source.table.read(source_version.progress[_START]))
        )
        if _LOG not in source_version.progress:
            return start_version
        log_version = self.log.overwrite(
            filter_clients(source.log.read(source_version.progress[_LOG])),
            layout=start_version.layout,
        )
        progress = {
            **source_version.progress,
            _START: start_version.number,
            _LOG: log_version.number,
            _PRIOR_CHANGES: source._next_turn(),
        }
        if progress.get(_FULL_EXTRACT) == checksum(build_initial_versions(clients)):
            progress[_FULL_EXTRACT] = checksum(
                build_initial_versions(filter_clients(clients))
            )
        return self.table.overwrite(
            filter_clients(source.read()),
            layout=start_version.layout,
            progress=progress,
        )

    def read(self) -> DataFrame:
        """Read all versions of all clients."""
        return self.table.read()

    def stage(self, batch: DataFrame, insert_new: bool = False) -> StagedLoad:
        """Log one observation per client, skipping those dated before the client's open version."""
        joined = self._with_open_version(batch, "left" if insert_new else "inner")
        return self._log(
            self._in_turn(joined.filter(_is_not_before("open.valid_from")).drop("open"))
        )

    def commit(
        self, staged: StagedLoad, progress: Progress | None = None
    ) -> LoadReport:
        """Apply a staged batch, closing and inserting versions in one pass over the affected partitions."""
        existing = self.table.read(staged.based_on, staged.parts)
        metrics = Observation()
        marked = CLIENT_HISTORY.apply_marked(
            existing, staged.observations, insert_new=True, then_by=[_TURN]
        )
        closed_count = F.count_if(F.isnotnull("is_new") & ~F.col("is_current")).alias(
            "closed"
        )
        with_metrics = marked.observe(
            metrics, closed_count, F.count_if("is_new").alias("inserted")
        )
        version = self._rewrite(staged, with_metrics.drop("is_new"), progress)
        closed_and_inserted = metrics.get.values() if version.rows_written else (0, 0)
        return LoadReport(version.number, *closed_and_inserted)

    def load_batch(
        self, rows: DataFrame, load_date: date | None = None, insert_new: bool = False
    ) -> LoadReport:
        """Apply each client's latest row, effective on ``load_date`` (default: today). Idempotent.

        Rows without an ``extract_date``, such as those from ``stage_override``, are loaded as is.
        """
        return self.commit(self.stage(latest_observations(rows, load_date), insert_new))

    def load_clients(
        self, clients: DataFrame, load_date: date | None = None
    ) -> LoadReport:
        """Load a full extract of validated clients as of ``load_date``; the first extract initialises the history.

        A new client's initial version is valid from its registration date, and clients missing from the extract stay
        open. Reloading the last full extract is a no-op, even if other loads ran in between.
        """
        if not self.table.exists():
            version = self.initialise(clients)
            return LoadReport(version.number, 0, version.rows_written)
        latest_version = self.table.version()
        initial_versions = build_initial_versions(clients)
        extract_checksum = checksum(initial_versions)
        if extract_checksum == (
            latest_version.progress.get(_FULL_EXTRACT)
            or checksum(self.table.read(latest_version.progress[_START]))
        ):
            return LoadReport(latest_version.number, 0, 0)
        joined = self._with_open_version(initial_versions, "left")
        new_clients = (
            joined.filter(F.isnull("open"))
            .drop("open")
            .withColumn(_TURN, F.lit(_OPENING).cast("long"))
        )
        open_valid_from = F.when(F.isnull("open"), F.col("valid_from")).otherwise(
            F.col("open.valid_from")
        )
        dated = joined.withColumns(
            {"since": open_valid_from, "valid_from": F.lit(load_date or utc.today())}
        )
        observations = self._in_turn(
            dated.filter(_is_not_before("since")).drop("open", "since")
        )
        return self.commit(
            self._log(new_clients.unionByName(observations)),
            {_FULL_EXTRACT: extract_checksum},
        )

    def load_extracts(
        self, extracts: DataFrame, insert_new: bool = False
    ) -> LoadReport:
        """Apply each row as of its extract date, including late-arriving rows. Idempotent and order-independent.

        Affected clients are rebuilt from their initial versions and the log; only their partitions are read.
        """
        observations = scratch.materialize(
            dated_observations(extracts).withColumn(_TURN, F.lit(_DATED).cast("long"))
        )
        if not insert_new:
            observations = observations.join(
                self.table.read(parts=self.table.parts_of(observations)),
                "client_id",
                "left_semi",
            )
        staged = self._log(observations)
        log_rows = staged.touched(self.log, staged.log_version)
        is_initial = F.col(_TURN) == _OPENING
        initial_versions = staged.touched(
            self.table, self.table.progress(_START)
        ).unionByName(log_rows.filter(is_initial).drop(_TURN))
        dedup_keys = ["client_id", "valid_from", _TURN]
        updates = keep_first(
            log_rows.filter(~is_initial),
            dedup_keys,
            ascending_nulls_last(CLIENT_HISTORY.attributes),
        )
        replayed = CLIENT_HISTORY.apply_marked(
            initial_versions, updates, insert_new=True, then_by=[_TURN]
        ).drop("is_new")
        unaffected = self.table.read(staged.based_on, staged.parts).join(
            staged.observations, "client_id", "left_anti"
        )
        return self._compare(
            staged, self._rewrite(staged, unaffected.unionByName(replayed))
        )

    def _start(self, initial_versions: DataFrame) -> Version:
        progress = {
            _START: self.table.version().number + 1 if self.table.exists() else 0
        }
        layout = layouts.by_id_range(self.table.spark, "client_id")
        return self.table.overwrite(
            initial_versions, replace_schema=True, layout=layout, progress=progress
        )

    def _with_open_version(self, rows: DataFrame, how: str) -> DataFrame:
        open_versions = (
            self.read()
            .filter("is_current")
            .select("client_id", F.struct("valid_from").alias("open"))
        )
        return rows.join(open_versions, "client_id", how)

    def _next_turn(self) -> int:
        latest_version = self.table.version()
        return (
            latest_version.progress.get(_PRIOR_CHANGES, 0) + latest_version.number + 1
        )

    def _in_turn(self, observations: DataFrame) -> DataFrame:
        return observations.withColumn(_TURN, F.lit(self._next_turn()).cast("long"))

    def _log(self, observations: DataFrame) -> StagedLoad:
        latest_version = self.table.version()
        if (applied_log_version := latest_version.progress.get(_LOG)) is None:
            log_version = self.log.overwrite(observations, layout=latest_version.layout)
            partitions = log_version.parts_unlike(replace(log_version, folders=()))
        else:
            log_version = self.log.append(observations, onto=applied_log_version)
            partitions = log_version.parts_unlike(self.log.version(applied_log_version))
        return StagedLoad(
            self.log.read(log_version.number, without=applied_log_version),
            partitions,
            log_version.number,
            latest_version.number,
        )

    def _rewrite(
        self, staged: StagedLoad, versions: DataFrame, progress: Progress | None = None
    ) -> Version:
        if self.table.version().number != staged.based_on:
            raise RuntimeError(
                f"{self.table.path} was written after this load was staged; stage it again"
            )
        return self.table.replace_parts(
            staged.parts, versions, {_LOG: staged.log_version, **(progress or {})}
        )

    def _compare(self, staged: StagedLoad, version: Version) -> LoadReport:
        versions_by_sign = {-1: staged.based_on, 1: version.number}
        signed_rows = union_with_label(
            {
                sign: staged.touched(self.table, number)
                for sign, number in versions_by_sign.items()
            },
            "sign",
        )
        deltas = signed_rows.groupBy("client_id", "valid_from", "hash_diff").agg(
            F.sum(F.when(~F.col("is_current"), F.col("sign"))).alias("closed"),
            F.sum("sign").alias("all"),
        )
        counts = deltas.agg(
            *[
                F.sum(F.greatest(delta, F.lit(0)))
                for delta in ("closed", "all", -F.col("all"))
            ]
        ).first()
        return LoadReport(version.number, *[count or 0 for count in counts])

    def stage_override(
        self,
        condition: Column | str,
        values: dict[str, object],
        view_name: str,
        context: DataFrame | None = None,
    ) -> DataFrame:
        """Materialize all current clients as a temp view, with ``values`` applied to rows matching ``condition``.

        The condition may also reference columns of ``context``, which must have at most one row per client.
        """
        current = self.read().filter("is_current")
        if context is not None:
            current = current.join(context, "client_id", "left")
        batch = override_where(current, condition, values).select(
            "client_id",
            *CLIENT_HISTORY.attributes,
            CLIENT_HISTORY.fingerprint.alias("hash_diff"),
            (CLIENT_HISTORY.fingerprint != F.col("hash_diff")).alias("changed"),
        )
        scratch.materialize(batch).createOrReplaceTempView(view_name)
        return self.table.spark.table(view_name)

    def load_override(
        self,
        condition: Column | str,
        values: dict[str, object],
        load_date: date | None = None,
        context: DataFrame | None = None,
    ) -> LoadReport:
        """Stage an override and load the changed rows, effective on ``load_date`` (default: today). Idempotent."""
        view_name = files.unique_name("client_batch")
        try:
            return self.load_batch(
                self.stage_override(condition, values, view_name, context).filter(
                    "changed"
                ),
                load_date,
            )
        finally:
            self.table.spark.catalog.dropTempView(view_name)

    def of_client(self, client_id: int) -> DataFrame:
        """Return one client's versions in chronological order."""
        return CLIENT_HISTORY.timeline(
            self.read().filter(F.col("client_id") == client_id)
        ).orderBy("version_no")
