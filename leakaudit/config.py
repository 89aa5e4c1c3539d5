"""Audit parameters and the fixed leak catalog."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, timedelta
from decimal import Decimal


@dataclass(frozen=True)
class AuditConfig:
    """Parameters of one audit run.

    Every run is a full recompute at a single audit date. Dates and amounts are
    applied as literals, so Catalyst folds them into the scan filters.
    """

    as_of: date = date(2026, 5, 31)
    stall_days: int = 100
    churn_days: int = 90
    tolerance: Decimal = Decimal("1.00")
    cohort_maturity_months: int = 12
    nrr_threshold: Decimal = Decimal("0.95")
    include_never_billed: bool = False
    # First month of recorded activity; monthly reports start here.
    history_start: date = date(2024, 5, 1)

    @property
    def churn_cutoff(self) -> date:
        """Billing must have reached this month start or later to count as live."""
        return self.as_of - timedelta(days=self.churn_days)

    @property
    def mature_cohort_month(self) -> str:
        """Latest start month (YYYY-MM) of a cohort old enough to be scored."""
        year, month = self.as_of.year, self.as_of.month - self.cohort_maturity_months
        while month <= 0:
            month += 12
            year -= 1
        return f"{year:04d}-{month:02d}"

    def at(self, as_of: date) -> "AuditConfig":
        return replace(self, as_of=as_of)


DEFAULT_CONFIG = AuditConfig()

# The six entity-level leak types: (leak_type, impact_class, entity_type, reason codes).
POTENTIALLY_RECOVERABLE_CASH = "potentially_recoverable_cash"
OVERSTATED_REVENUE = "overstated_revenue"
REVENUE_AT_RISK = "revenue_at_risk"
IMPACT_CLASSES = (POTENTIALLY_RECOVERABLE_CASH, OVERSTATED_REVENUE, REVENUE_AT_RISK)

COMMISSION_OVERPAYMENT = "commission_overpayment"
UNDER_BILLING = "under_billing"
SILENT_CHURN = "silent_churn"
DUPLICATE_REVENUE = "duplicate_revenue"
ATTRIBUTION_GAP = "attribution_gap"
STALLED_DEAL = "stalled_deal"
NRR_DECAY = "nrr_decay"

LEAK_CATALOG = (
    (COMMISSION_OVERPAYMENT, POTENTIALLY_RECOVERABLE_CASH, "commission"),
    (UNDER_BILLING, POTENTIALLY_RECOVERABLE_CASH, "contract"),
    (SILENT_CHURN, OVERSTATED_REVENUE, "contract"),
    (DUPLICATE_REVENUE, OVERSTATED_REVENUE, "invoice"),
    (ATTRIBUTION_GAP, REVENUE_AT_RISK, "opportunity"),
    (STALLED_DEAL, REVENUE_AT_RISK, "opportunity"),
)
ENTITY_LEAK_TYPES = tuple(row[0] for row in LEAK_CATALOG)

# Reason codes attached to each finding.
REASON_OVERPAID = "paid_above_plan_rate_unapproved"
REASON_UNDERBILLED = "contract_invoice_amount_mismatch"
REASON_SILENT_CHURN = "active_contract_no_invoice_90d"
REASON_DUPLICATE = "duplicate_invoice_same_period_amount"
REASON_MISSING_LEAD = "closed_won_missing_lead_source"
REASON_DANGLING_LEAD = "closed_won_dangling_lead_reference"
REASON_STALLED = "stage_age_above_threshold"

# Closing stages; a current history row in one of these is not an open stage.
CLOSED_STAGES = ("Closed Won", "Closed Lost")
