"""Generators for clean extracts and events. Output is deterministic for a given seed, regardless of partitioning."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.draws import DeterministicRandom
from ledgerlake.operators.ranking import number_rows

# Fictional person, city and merchant names.
FIRST_NAMES = (
    "Авдий",
    "Брина",
    "Велимар",
    "Гелия",
    "Дарен",
    "Ельна",
    "Жарко",
    "Зорина",
    "Ильмар",
    "Калея",
    "Лютен",
    "Мирана",
)
SURNAMES = (
    "Астрич",
    "Бельних",
    "Ветрук",
    "Гранич",
    "Дольних",
    "Ершук",
    "Жнивич",
    "Зыбких",
    "Ивлюк",
    "Кремнич",
    "Лунних",
    "Мшанюк",
)
CITIES = (
    "Белолуцк",
    "Верхнеяр",
    "Глинодар",
    "Дубравск",
    "Ельмень",
    "Заозерин",
    "Каменолог",
    "Лиственск",
)
MERCHANTS = (
    "Аптека Ромашник",
    "Булкин двор",
    "Ветроход",
    "Гайка и болт",
    "Дом зонтов",
    "Зерномолка",
    "Книгочей-плюс",
    "Лампадром",
    "Морковный рынок",
    "Носкоград",
)

# Categorical values and their sampling weights.
SEGMENTS = {"mass": 3, "affluent": 1, "private": 1}
ACCOUNT_TYPES = {"debit": 2, "credit": 1, "savings": 1}
ACCOUNT_STATUSES = {"active": 3, "blocked": 1}
TRANSACTION_TYPES = {"purchase": 3, "withdrawal": 1, "transfer": 1, "refund": 1}
TRANSACTION_STATUSES = {"completed": 3, "pending": 1, "failed": 1}

_ROWS_PER_TASK = 5_000_000


def _ids(spark: SparkSession, count: int, id_col: str) -> DataFrame:
    num_partitions = max(spark.sparkContext.defaultParallelism, count // _ROWS_PER_TASK)
    return spark.range(1, count + 1, numPartitions=num_partitions).toDF(id_col)


def clients(spark: SparkSession, count: int, seed: int, as_of: date) -> DataFrame:
    """Generate a client extract with ids 1 to ``count``."""
    draw = DeterministicRandom(seed, "client_id")
    full_name = F.concat_ws(
        " ", draw.choice("first name", FIRST_NAMES), draw.choice("surname", SURNAMES)
    )
    return _ids(spark, count, "client_id").withColumns(
        {
            "full_name": full_name,
            "city": draw.choice("city", CITIES),
            "segment": draw.choice("segment", SEGMENTS),
            "reg_date": draw.day_before("registration", as_of, 30, 2_000).cast(
                "string"
            ),
        }
    )


def accounts(
    clients_df: DataFrame, seed: int, as_of: date, max_per_client: int = 2
) -> DataFrame:
    """Generate an account extract with one to ``max_per_client`` accounts for each client in ``clients_df``."""
    # Derive account ids from the client's rank, since the client id may be negative or overflow when multiplied.
    ranked_df = number_rows(
        clients_df.select("client_id").dropna().distinct(), ["client_id"], "rank"
    ).rows
    slots = F.sequence(
        F.lit(1),
        DeterministicRandom(seed, "client_id").integer("accounts", 1, max_per_client),
    )
    account_id = (F.col("rank") - 1) * max_per_client + F.col("slot")
    accounts_df = ranked_df.withColumn("slot", F.explode(slots)).select(
        account_id.alias("account_id"), "client_id"
    )
    draw = DeterministicRandom(seed, "account_id")
    return accounts_df.withColumns(
        {
            "acc_type": draw.choice("account type", ACCOUNT_TYPES),
            "balance": draw.amount("balance", 0, 500_000),
            "open_date": draw.day_before("opening", as_of, 1, 1_500).cast("string"),
            "status": draw.choice("account status", ACCOUNT_STATUSES),
        }
    )


def transactions(
    accounts_df: DataFrame, count: int, seed: int, as_of: datetime
) -> DataFrame:
    """Generate ``count`` events in the 24 hours up to ``as_of``, sampling accounts uniformly from ``accounts_df``.

    A naive ``as_of`` is treated as UTC. The result is empty if there are no accounts.
    """
    ranked_df, account_count = number_rows(
        accounts_df.select("account_id").dropna().distinct(), ["account_id"], "rank"
    )
    draw = DeterministicRandom(seed, "tx_id")
    as_of_utc = as_of.astimezone(timezone.utc) if as_of.tzinfo else as_of
    age = F.make_dt_interval(secs=draw.integer("age", 0, 86_400))
    ts = F.lit(f"{as_of_utc:%Y-%m-%d %H:%M:%S}").cast("timestamp_ntz") - age
    return (
        _ids(accounts_df.sparkSession, count if account_count else 0, "tx_id")
        .withColumn("rank", draw.integer("account", 1, max(account_count, 1)))
        .join(ranked_df, "rank")
        .select("tx_id", "account_id")
        .withColumns(
            {
                "amount": draw.amount("amount", 10, 50_000),
                "tx_type": draw.choice("transaction type", TRANSACTION_TYPES),
                "merchant": draw.choice("merchant", MERCHANTS),
                "status": draw.choice("transaction status", TRANSACTION_STATUSES),
                "ts": F.translate(ts.cast("string"), " ", "T"),
            }
        )
    )
