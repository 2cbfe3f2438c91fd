"""Registry of the reports and models that can be run on a lake, keyed by name."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from ledgerlake.analytics import accounts, clients, payments, revenue, segments
from ledgerlake.bank import BankTables
from ledgerlake.models import anomalies, failures, volume
from ledgerlake.models import clients as client_models
from ledgerlake.plans import bronze, gold, silver
from ledgerlake.plans.pipeline import Pipeline
from ledgerlake.quality import audit, reconciliation


@dataclass(frozen=True)
class ReportContext:
    """Inputs available to a report. Models train on data before ``as_of`` and predict from that date onward."""

    lake: Pipeline
    as_of: date

    @property
    def landed(self) -> dict[str, DataFrame]:
        return bronze.read_layer(self.lake.spark, self.lake.layer("bronze"))

    @property
    def bank(self) -> BankTables:
        return BankTables.from_silver(self.lake.spark, self.lake.layer("silver"))

    @property
    def history(self) -> DataFrame:
        return self.lake.history.read()

    @property
    def daily_mart(self) -> DataFrame:
        return gold.read_mart(
            self.lake.spark, self.lake.layer("gold"), "daily_transactions"
        )


REPORTS: dict[str, Callable[[ReportContext], DataFrame]] = {
    "bronze-profile": lambda ctx: audit.profile_layer(ctx.landed),
    "cleaning-audit": lambda ctx: audit.audit_layer(ctx.landed),
    "conflicts": lambda ctx: audit.find_layer_conflicts(ctx.landed),
    "heavy-accounts": lambda ctx: accounts.find_heavy_hitter_accounts(
        ctx.landed["transactions"]
    ),
    "linked-clients": lambda ctx: clients.find_linked_client_groups(
        ctx.landed["accounts"]
    ),
    "silver-columns": lambda ctx: silver.describe_layer(
        ctx.lake.spark, ctx.lake.layer("silver")
    ),
    "reconciliation": lambda ctx: reconciliation.reconcile(ctx.bank, ctx.daily_mart),
    "orphans": lambda ctx: reconciliation.find_orphan_transactions(ctx.bank),
    "client-revenue": lambda ctx: gold.client_revenue(ctx.bank.client_totals()),
    "statements": lambda ctx: accounts.compute_running_turnover(ctx.bank),
    "velocity": lambda ctx: accounts.compute_transaction_velocity(ctx.bank),
    "dormant-accounts": lambda ctx: accounts.find_dormant_accounts(ctx.bank, ctx.as_of),
    "blocked-exposure": lambda ctx: accounts.score_blocked_exposure(ctx.bank),
    "double-charges": lambda ctx: payments.double_charges(ctx.bank),
    "refunds": lambda ctx: payments.match_refunds(ctx.bank),
    "largest-transactions": lambda ctx: payments.get_largest_transactions(ctx.bank),
    "amount-quantiles": lambda ctx: payments.estimate_amount_quantiles(ctx.bank),
    "merchant-statuses": lambda ctx: payments.merchant_status_rates(ctx.bank),
    "top-merchants": lambda ctx: payments.top_merchants_by_city(ctx.bank),
    "client-profiles": lambda ctx: clients.build_client_profiles(ctx.bank),
    "cohorts": lambda ctx: clients.cohort_activity(ctx.bank),
    "active-clients": lambda ctx: clients.estimate_active_clients(ctx.bank),
    "revenue-deciles": lambda ctx: revenue.compute_deciles(ctx.bank),
    "revenue-cube": lambda ctx: revenue.build_cube(ctx.bank),
    "revenue-trend": lambda ctx: revenue.compute_daily_trend(ctx.bank),
    "revenue-by-past-segment": lambda ctx: segments.compute_point_in_time_revenue(
        ctx.bank, ctx.history
    ),
    "revenue-by-version": lambda ctx: segments.revenue_by_version(
        ctx.bank, ctx.history
    ),
    "month-end-clients": lambda ctx: segments.count_month_end_clients(
        ctx.history, ctx.history.select("valid_from")
    ),
    "segment-migration": lambda ctx: segments.count_segment_transitions(ctx.history),
    "restatement": lambda ctx: segments.get_facts_for_changed_clients(
        ctx.bank, ctx.history
    ),
    "spend-clusters": lambda ctx: client_models.cluster_by_spending(ctx.bank),
    "segment-suggestions": lambda ctx: client_models.predict_segments(
        ctx.bank, ctx.as_of
    ),
    "inactivity-risk": lambda ctx: client_models.predict_inactivity(
        ctx.bank, ctx.as_of
    ),
    "failure-risk": lambda ctx: failures.predict_failures(ctx.bank, ctx.as_of),
    "volume-forecast": lambda ctx: volume.forecast_volume(ctx.bank, ctx.as_of),
    "anomalies": lambda ctx: anomalies.score_anomalies(ctx.bank),
}
