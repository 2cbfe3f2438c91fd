"""Central definitions of the bank's data quality rules and SCD2 dimensions."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlake.functions.parsing import parse_date, parse_timestamp
from ledgerlake.operators.cleaning import CleaningRules
from ledgerlake.operators.scd2 import Scd2Dimension

# Unparseable dates and timestamps become null and blank cities become empty strings; neither rejects the row.
# Spark sorts NaN above infinity, so the upper bounds on balance and amount reject both.
CLIENTS = CleaningRules(
    key="client_id",
    checks={"no_client_id": "client_id IS NOT NULL"},
    conversions={"city": F.trim, "reg_date": parse_date},
)
ACCOUNTS = CleaningRules(
    key="account_id",
    checks={
        "no_account_id": "account_id IS NOT NULL",
        "no_client_id": "client_id IS NOT NULL",
        "bad_balance": "balance >= 0 AND balance < double('infinity')",
    },
    conversions={"open_date": parse_date},
)
TRANSACTIONS = CleaningRules(
    key="tx_id",
    checks={
        "no_tx_id": "tx_id IS NOT NULL",
        "no_account_id": "account_id IS NOT NULL",
        "bad_amount": "amount > 0 AND amount < double('infinity')",
    },
    conversions={"ts": parse_timestamp},
)
RULES_BY_TABLE = {
    "clients": CLIENTS,
    "accounts": ACCOUNTS,
    "transactions": TRANSACTIONS,
}

# A change to full_name alone does not create a new version.
CLIENT_HISTORY = Scd2Dimension(
    "client_id",
    attributes=("full_name", "city", "segment"),
    tracked=("city", "segment"),
)
# Balance is excluded because it changes too frequently.
ACCOUNT_HISTORY = Scd2Dimension(
    "account_id", attributes=("client_id", "status"), tracked=("client_id", "status")
)
