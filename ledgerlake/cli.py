"""Command line: generate source data, run the pipeline or a stream, load later extracts and look at the results."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ledgerlake import schemas
from ledgerlake.bank import BankTables
from ledgerlake.functions import utc
from ledgerlake.plans import bronze, erasure, gold, serving, silver
from ledgerlake.plans.pipeline import STAGES, TABLES, Pipeline
from ledgerlake.quality import reconciliation
from ledgerlake.reports import REPORTS, ReportContext
from ledgerlake.session import build_session
from ledgerlake.sources import parquet
from ledgerlake.sources.topics import FolderTopic, KafkaTopic, Topic
from ledgerlake.sources.versioned import VersionNotFoundError, VersionedTable
from ledgerlake.streaming import jobs
from ledgerlake.synthetic import workload

_KAFKA_SCHEME = "kafka://"
_TOPIC_HELP = f"a folder of messages, or {_KAFKA_SCHEME}SERVERS/TOPIC"


def parse_topic(address: str) -> Topic:
    """Parse ``kafka://servers/name`` as a Kafka topic and any other address as a folder path."""
    if not address.startswith(_KAFKA_SCHEME):
        return FolderTopic(address)
    servers, _, name = address.removeprefix(_KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise argparse.ArgumentTypeError(f"expected {_TOPIC_HELP}")
    return KafkaTopic(servers, name)


def _generate(spark: SparkSession, args: argparse.Namespace) -> None:
    workload.deliver(
        spark,
        args.landing,
        args.topic,
        args.clients,
        args.events,
        args.seed,
        args.as_of,
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return Pipeline(spark, args.lake, args.landing, args.topic, args.database).run(
        args.stage, args.load_date
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return jobs.run(Pipeline(spark, args.lake, topic=args.topic), args.name)


def _load_accounts(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    table = silver.table(spark, Pipeline(spark, args.lake).layer("silver"), "accounts")
    silver.upsert_accounts(
        table, parquet.read_table(spark, args.extracts, schemas.ACCOUNT_UPDATE)
    )
    return table.history()


def _compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    bronze_path = Pipeline(spark, args.lake).layer("bronze")
    target = VersionedTable(spark, f"{bronze_path}/transactions_by_day")
    bronze.compact_by_day(
        bronze.transactions_table(spark, bronze_path).read(with_metadata=True), target
    )
    return bronze.compute_partition_stats(target.read()).orderBy("dt")


def _load_history(spark: SparkSession, args: argparse.Namespace) -> None:
    extracts_df = parquet.read_table(spark, args.extracts, schemas.CLIENT_UPDATE)
    print(
        Pipeline(spark, args.lake).history.load_extracts(extracts_df, args.insert_new)
    )


def _override(spark: SparkSession, args: argparse.Namespace) -> None:
    overrides = {
        name: getattr(args, name)
        for name in ("city", "segment")
        if getattr(args, name) is not None
    }
    print(
        Pipeline(spark, args.lake).history.load_override(
            args.where, overrides, args.load_date
        )
    )


def _recover(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    pipeline = Pipeline(spark, args.lake)
    bank = BankTables.from_silver(spark, pipeline.layer("silver"))
    quarantine = pipeline.parked
    quarantine.park(reconciliation.find_orphan_transactions(bank))
    accounts_df = parquet.read_table(
        spark, args.account_extracts, schemas.ACCOUNT_UPDATE
    )
    quarantine.release(
        bank,
        accounts_df,
        parquet.read_table(spark, args.client_extracts, schemas.CLIENT_UPDATE),
    )
    return quarantine.read().groupBy("released_on").count().orderBy("released_on")


def _erase(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    pipeline = Pipeline(spark, args.lake, database=args.database)
    report_df = erasure.erase(
        pipeline, parquet.read_table(spark, args.clients), args.new_lake
    )
    print(
        f"Use {args.new_lake} from now on. The erasure is complete once you have removed {args.lake}."
    )
    return report_df


def _preview(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return Pipeline(spark, args.lake).preview(args.table, args.show)


def _revenue(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    namespace = Pipeline(spark, args.lake, database=args.database).namespace
    serving.attach_layer(namespace)
    return serving.revenue_report(namespace)


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    report_df = REPORTS[args.name](
        ReportContext(Pipeline(spark, args.lake), args.as_of)
    )
    if args.output is None:
        return report_df
    report_df.write.parquet(args.output)
    return parquet.read_table(spark, args.output, report_df.schema)


def _show_versions(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    table = silver.table(spark, Pipeline(spark, args.lake).layer("silver"), args.table)
    return table.history() if args.read is None else table.read(args.read)


def _show_client_history(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return Pipeline(spark, args.lake).history.of_client(args.client_id)


def _show_leaderboard(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return gold.city_leaderboard(
        spark, Pipeline(spark, args.lake).layer("gold"), args.city
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgerlake", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the one that spark-submit was given"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to print",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    date_kwargs = {
        "type": date.fromisoformat,
        "default": utc.today(),
        "metavar": "YYYY-MM-DD",
    }

    def add_command(
        name: str, action: Callable, help_text: str, requires_lake: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(action=action)
        if requires_lake:
            subparser.add_argument(
                "--lake", required=True, help="root folder of the layers"
            )
        return subparser

    generate = add_command(
        "generate", _generate, "write seeded, dirty source data", requires_lake=False
    )
    generate.add_argument(
        "--landing", required=True, help="folder for the CSV extracts"
    )
    generate.add_argument("--topic", required=True, type=parse_topic, help=_TOPIC_HELP)
    generate.add_argument("--clients", type=int, default=10_000)
    generate.add_argument("--events", type=int, default=200_000)
    generate.add_argument("--seed", type=int, default=42)
    generate.add_argument("--as-of", **date_kwargs)

    run = add_command("run", _run, "run the pipeline, or one stage of it")
    run.add_argument("--landing", help="folder that holds clients/ and accounts/")
    run.add_argument("--topic", type=parse_topic, help=_TOPIC_HELP)
    run.add_argument("--stage", choices=STAGES)
    run.add_argument(
        "--load-date", **date_kwargs, help="the day of the extracts; today by default"
    )
    revenue = add_command(
        "revenue",
        _revenue,
        "read the served segment mart by its name, highest revenue first",
    )
    erase = add_command(
        "erase",
        _erase,
        "build the lake anew without some clients, their accounts and transactions",
    )
    erase.add_argument(
        "clients", help="Parquet table with the client_id of each client to erase"
    )
    erase.add_argument(
        "--new-lake",
        required=True,
        help="empty folder for the lake that takes the old one's place",
    )
    for serving_command in (run, revenue, erase):
        serving_command.add_argument(
            "--database", default="gold", help="catalog database of the serving tables"
        )

    add_command(
        "preview", _preview, "show a stored table's size and first rows"
    ).add_argument("table", choices=TABLES)

    stream = add_command(
        "stream", _stream, "keep a table current from the topic's new messages"
    )
    stream.add_argument("name", choices=jobs.JOBS)
    stream.add_argument("--topic", required=True, type=parse_topic, help=_TOPIC_HELP)

    add_command(
        "compact",
        _compact,
        "rewrite the bronze transactions as large files by event day",
    )

    load_accounts = add_command(
        "load-accounts",
        _load_accounts,
        "merge dated account extracts into the silver accounts",
    )
    load_accounts.add_argument("extracts", help="Parquet table of extract rows")

    load_history = add_command(
        "load-history",
        _load_history,
        "apply dated client extracts to the client history",
    )
    load_history.add_argument("extracts", help="Parquet table of extract rows")
    load_history.add_argument(
        "--insert-new",
        action="store_true",
        help="also open versions for unknown clients",
    )

    override = add_command(
        "override",
        _override,
        "give current clients another city or segment in the history",
    )
    override.add_argument(
        "--where", required=True, help="SQL condition on the clients' open versions"
    )
    override.add_argument("--city")
    override.add_argument("--segment")
    override.add_argument("--load-date", **date_kwargs)

    recover = add_command(
        "recover",
        _recover,
        "park orphaned transactions and release those that extracts explain",
    )
    recover.add_argument("account_extracts", help="Parquet table of dated account rows")
    recover.add_argument("client_extracts", help="Parquet table of dated client rows")

    report = add_command(
        "report", _report, "compute a report or a model from the silver layer"
    )
    report.add_argument(
        "name", choices=REPORTS, metavar="NAME", help=", ".join(REPORTS)
    )
    report.add_argument("--as-of", **date_kwargs)
    report.add_argument("--output", help="new Parquet folder for the whole result")

    versions = add_command(
        "versions", _show_versions, "list the versions of a silver table, or read one"
    )
    versions.add_argument(
        "table", help="clients, accounts, transactions or client_history"
    )
    versions.add_argument("--read", type=int, metavar="VERSION")

    add_command(
        "client", _show_client_history, "list one client's versions"
    ).add_argument("client_id", type=int)
    add_command(
        "leaderboard", _show_leaderboard, "list one city's best clients"
    ).add_argument("city")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if (
        args.action is _run
        and args.stage in (None, "bronze")
        and not (args.landing and args.topic)
    ):
        parser.error("the bronze stage needs --landing and --topic")
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("ledgerlake").setLevel(logging.INFO)
    try:
        result_df = args.action(
            SparkSession.getActiveSession() or build_session(args.master), args
        )
    except (VersionNotFoundError, AnalysisException) as exc:
        parser.exit(1, f"{exc}\n")
    if result_df is not None:
        result_df.show(args.show, truncate=60)
