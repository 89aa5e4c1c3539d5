"""Jobs: each takes a SparkSession and a folder of source tables and returns a DataFrame.

These are the entry points a scheduler calls. They read the declared source
tables, build the audit plan lazily and return the requested relation; the
caller decides when to act on it. ``cfg`` sets the audit date and the
thresholds, ``fmt`` whether the folder holds Parquet or CSV tables.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from leakaudit.config import DEFAULT_CONFIG, AuditConfig
from leakaudit.operators import chains, followup, inject, insights, quality, schedules
from leakaudit.operators import reports as P
from leakaudit.operators.staging import StagedTables
from leakaudit.plans import history
from leakaudit.plans.audit import Audit
from leakaudit.sources import exports
from leakaudit.sources.tables import SourceTables


def _audit(spark: SparkSession, source_dir: str, cfg: AuditConfig, fmt: str) -> Audit:
    return Audit.from_dir(spark, source_dir, cfg, fmt)


def _raw(spark: SparkSession, source_dir: str, fmt: str) -> SourceTables:
    return SourceTables(spark, source_dir, fmt)


# Staging.

def stage_opportunities(spark: SparkSession, source_dir: str, cfg: AuditConfig = DEFAULT_CONFIG, fmt: str = "parquet") -> DataFrame:
    return _audit(spark, source_dir, cfg, fmt).t("opportunities")


def stage_contracts(spark: SparkSession, source_dir: str, cfg: AuditConfig = DEFAULT_CONFIG, fmt: str = "parquet") -> DataFrame:
    return _audit(spark, source_dir, cfg, fmt).t("contracts")


def stage_commissions(spark: SparkSession, source_dir: str, cfg: AuditConfig = DEFAULT_CONFIG, fmt: str = "parquet") -> DataFrame:
    return _audit(spark, source_dir, cfg, fmt).t("commissions")


# Reconciliations.

def invoices_ranked(spark: SparkSession, source_dir: str, cfg: AuditConfig = DEFAULT_CONFIG, fmt: str = "parquet") -> DataFrame:
    return _audit(spark, source_dir, cfg, fmt).invoices_ranked


def invoices_dedup(spark: SparkSession, source_dir: str, cfg: AuditConfig = DEFAULT_CONFIG, fmt: str = "parquet") -> DataFrame:
    return _audit(spark, source_dir, cfg, fmt).invoices_dedup


def commission_expected(spark: SparkSession, source_dir: str, cfg: AuditConfig = DEFAULT_CONFIG, fmt: str = "parquet") -> DataFrame:
    return _audit(spark, source_dir, cfg, fmt).commission_expected


def contract_billing_expected(spark: SparkSession, source_dir: str, cfg: AuditConfig = DEFAULT_CONFIG, fmt: str = "parquet") -> DataFrame:
    return _audit(spark, source_dir, cfg, fmt).contract_billing_expected


def opportunity_current_stage(spark: SparkSession, source_dir: str, cfg: AuditConfig = DEFAULT_CONFIG, fmt: str = "parquet") -> DataFrame:
    return _audit(spark, source_dir, cfg, fmt).opportunity_current_stage


def cohort_retention(spark: SparkSession, source_dir: str, cfg: AuditConfig = DEFAULT_CONFIG, fmt: str = "parquet") -> DataFrame:
    return _audit(spark, source_dir, cfg, fmt).cohort_retention


# Detectors.

def commission_overpayments(spark: SparkSession, source_dir: str, cfg: AuditConfig = DEFAULT_CONFIG, fmt: str = "parquet") -> DataFrame:
    return _audit(spark, source_dir, cfg, fmt).commission_overpayments


def underbilled_contracts(spark: SparkSession, source_dir: str, cfg: AuditConfig = DEFAULT_CONFIG, fmt: str = "parquet") -> DataFrame:
    return _audit(spark, source_dir, cfg, fmt).underbilled_contracts


def silent_churn(spark: SparkSession, source_dir: str, cfg: AuditConfig = DEFAULT_CONFIG, fmt: str = "parquet") -> DataFrame:
    return _audit(spark, source_dir, cfg, fmt).silent_churn


def duplicate_invoices(spark: SparkSession, source_dir: str, cfg: AuditConfig = DEFAULT_CONFIG, fmt: str = "parquet") -> DataFrame:
    return _audit(spark, source_dir, cfg, fmt).duplicate_invoices


def attribution_gaps(spark: SparkSession, source_dir: str, cfg: AuditConfig = DEFAULT_CONFIG, fmt: str = "parquet") -> DataFrame:
    return _audit(spark, source_dir, cfg, fmt).attribution_gaps


def stalled_deals(spark: SparkSession, source_dir: str, cfg: AuditConfig = DEFAULT_CONFIG, fmt: str = "parquet") -> DataFrame:
    return _audit(spark, source_dir, cfg, fmt).stalled_deals


def nrr_decay(spark: SparkSession, source_dir: str, cfg: AuditConfig = DEFAULT_CONFIG, fmt: str = "parquet") -> DataFrame:
    return _audit(spark, source_dir, cfg, fmt).nrr_decay


# Scorecards.

def findings(spark: SparkSession, source_dir: str, cfg: AuditConfig = DEFAULT_CONFIG, fmt: str = "parquet") -> DataFrame:
    return _audit(spark, source_dir, cfg, fmt).findings


def distinct_findings(spark: SparkSession, source_dir: str, cfg: AuditConfig = DEFAULT_CONFIG, fmt: str = "parquet") -> DataFrame:
    """The findings with an entity once for each leak type, also if two of its records show the leak."""
    return _audit(spark, source_dir, cfg, fmt).findings.distinct()


def leak_summary(spark: SparkSession, source_dir: str, cfg: AuditConfig = DEFAULT_CONFIG, fmt: str = "parquet") -> DataFrame:
    return _audit(spark, source_dir, cfg, fmt).leak_summary


def impact_class_totals(spark: SparkSession, source_dir: str, cfg: AuditConfig = DEFAULT_CONFIG, fmt: str = "parquet") -> DataFrame:
    return _audit(spark, source_dir, cfg, fmt).impact_class_totals


def approved_exception_totals(spark: SparkSession, source_dir: str, cfg: AuditConfig = DEFAULT_CONFIG, fmt: str = "parquet") -> DataFrame:
    a = _audit(spark, source_dir, cfg, fmt)
    return P.approved_exception_totals(a.t("commission_adjustments"), a.t("billing_adjustments"))


# Data quality.

def key_uniqueness_violations(spark: SparkSession, source_dir: str, cfg: AuditConfig = DEFAULT_CONFIG, fmt: str = "parquet") -> DataFrame:
    return quality.key_uniqueness_violations(StagedTables(_raw(spark, source_dir, fmt)))


def required_value_nulls(spark: SparkSession, source_dir: str, cfg: AuditConfig = DEFAULT_CONFIG, fmt: str = "parquet") -> DataFrame:
    return quality.required_value_nulls(StagedTables(_raw(spark, source_dir, fmt)))


def accepted_value_violations(spark: SparkSession, source_dir: str, cfg: AuditConfig = DEFAULT_CONFIG, fmt: str = "parquet") -> DataFrame:
    return quality.accepted_value_violations(StagedTables(_raw(spark, source_dir, fmt)))


def orphan_references(spark: SparkSession, source_dir: str, cfg: AuditConfig = DEFAULT_CONFIG, fmt: str = "parquet") -> DataFrame:
    return quality.orphan_references(StagedTables(_raw(spark, source_dir, fmt)))


# Schedules and sampling.

def invoice_schedule(spark: SparkSession, source_dir: str, cfg: AuditConfig = DEFAULT_CONFIG, fmt: str = "parquet") -> DataFrame:
    return schedules.invoice_schedule(_audit(spark, source_dir, cfg, fmt).t("contracts"), cfg)


def commission_accrual(spark: SparkSession, source_dir: str, cfg: AuditConfig = DEFAULT_CONFIG, fmt: str = "parquet") -> DataFrame:
    a = _audit(spark, source_dir, cfg, fmt)
    return schedules.commission_accrual(a.t("opportunities"), a.t("reps"), a.t("commission_plans"), a.t("contracts"))


def sample_entities(spark: SparkSession, source_dir: str, cfg: AuditConfig = DEFAULT_CONFIG, fmt: str = "parquet") -> DataFrame:
    return inject.sample_entities(_raw(spark, source_dir, fmt)["opportunities"], "opportunity_id", 0.05, "sample")


# Renewal chains.

def renewal_chain_roots(spark: SparkSession, source_dir: str, cfg: AuditConfig = DEFAULT_CONFIG, fmt: str = "parquet") -> DataFrame:
    return chains.renewal_chain_roots(_audit(spark, source_dir, cfg, fmt).t("contracts"))


def chain_lifetime_value(spark: SparkSession, source_dir: str, cfg: AuditConfig = DEFAULT_CONFIG, fmt: str = "parquet") -> DataFrame:
    return chains.chain_lifetime_value(_audit(spark, source_dir, cfg, fmt).t("contracts"))


# Insight reports.

def account_leak_exposure(spark: SparkSession, source_dir: str, cfg: AuditConfig = DEFAULT_CONFIG, fmt: str = "parquet") -> DataFrame:
    a = _audit(spark, source_dir, cfg, fmt)
    return insights.account_leak_exposure(a.detector_outputs(), a.t("opportunities"))


def rep_commission_statement(spark: SparkSession, source_dir: str, cfg: AuditConfig = DEFAULT_CONFIG, fmt: str = "parquet") -> DataFrame:
    return insights.rep_commission_statement(_audit(spark, source_dir, cfg, fmt).commission_expected)


def rep_leak_exposure(spark: SparkSession, source_dir: str, cfg: AuditConfig = DEFAULT_CONFIG, fmt: str = "parquet") -> DataFrame:
    a = _audit(spark, source_dir, cfg, fmt)
    return insights.rep_leak_exposure(a.commission_overpayments, a.attribution_gaps, a.stalled_deals)


def open_stage_aging(spark: SparkSession, source_dir: str, cfg: AuditConfig = DEFAULT_CONFIG, fmt: str = "parquet") -> DataFrame:
    a = _audit(spark, source_dir, cfg, fmt)
    return insights.open_stage_aging(a.opportunity_current_stage, a.t("opportunities"))


def stall_threshold_sweep(spark: SparkSession, source_dir: str, cfg: AuditConfig = DEFAULT_CONFIG, fmt: str = "parquet") -> DataFrame:
    a = _audit(spark, source_dir, cfg, fmt)
    return insights.stall_threshold_sweep(a.opportunity_current_stage, a.t("opportunities"))


def stage_funnel(spark: SparkSession, source_dir: str, cfg: AuditConfig = DEFAULT_CONFIG, fmt: str = "parquet") -> DataFrame:
    a = _audit(spark, source_dir, cfg, fmt)
    return insights.stage_funnel(a.t("opportunity_stage_history"), a.t("opportunities"))


def won_revenue_by_lead_source(spark: SparkSession, source_dir: str, cfg: AuditConfig = DEFAULT_CONFIG, fmt: str = "parquet") -> DataFrame:
    a = _audit(spark, source_dir, cfg, fmt)
    return insights.won_revenue_by_lead_source(a.t("opportunities"), a.t("leads"))


def monthly_billed_revenue(spark: SparkSession, source_dir: str, cfg: AuditConfig = DEFAULT_CONFIG, fmt: str = "parquet") -> DataFrame:
    return insights.monthly_billed_revenue(_audit(spark, source_dir, cfg, fmt).invoices_ranked)


def active_acv_by_month(spark: SparkSession, source_dir: str, cfg: AuditConfig = DEFAULT_CONFIG, fmt: str = "parquet") -> DataFrame:
    a = _audit(spark, source_dir, cfg, fmt)
    return insights.active_acv_by_month(a.t("contracts"), a.t("invoices"), a.cfg)


def cohort_retention_by_segment(spark: SparkSession, source_dir: str, cfg: AuditConfig = DEFAULT_CONFIG, fmt: str = "parquet") -> DataFrame:
    a = _audit(spark, source_dir, cfg, fmt)
    return insights.cohort_retention_by_segment(a.t("contracts"), a.t("accounts"), a.cfg)


def missing_invoice_periods(spark: SparkSession, source_dir: str, cfg: AuditConfig = DEFAULT_CONFIG, fmt: str = "parquet") -> DataFrame:
    a = _audit(spark, source_dir, cfg, fmt)
    return insights.missing_invoice_periods(schedules.expected_months(a.t("contracts"), a.cfg), a.invoices_dedup)


def top_billed_accounts(spark: SparkSession, source_dir: str, cfg: AuditConfig = DEFAULT_CONFIG, fmt: str = "parquet") -> DataFrame:
    return insights.top_billed_accounts(_audit(spark, source_dir, cfg, fmt).invoices_dedup)


def billed_accounts_per_month_approx(spark: SparkSession, source_dir: str, cfg: AuditConfig = DEFAULT_CONFIG, fmt: str = "parquet") -> DataFrame:
    return insights.billed_accounts_per_month_approx(_audit(spark, source_dir, cfg, fmt).t("invoices"))


def invoice_amount_quantiles(spark: SparkSession, source_dir: str, cfg: AuditConfig = DEFAULT_CONFIG, fmt: str = "parquet") -> DataFrame:
    return insights.invoice_amount_quantiles(_audit(spark, source_dir, cfg, fmt).invoices_dedup)


def leak_summary_by_as_of(spark: SparkSession, source_dir: str, cfg: AuditConfig = DEFAULT_CONFIG, fmt: str = "parquet") -> DataFrame:
    return history.leak_summary_over_time(_raw(spark, source_dir, fmt), cfg)


def audit_changes(spark: SparkSession, source_dir: str, cfg: AuditConfig = DEFAULT_CONFIG, fmt: str = "parquet") -> DataFrame:
    """What changed since the audit at the end of the month before."""
    last_month = cfg.as_of.replace(day=1) - timedelta(days=1)
    return history.audit_changes(_raw(spark, source_dir, fmt), last_month, cfg.as_of, cfg)


def excess_approvals(spark: SparkSession, source_dir: str, cfg: AuditConfig = DEFAULT_CONFIG, fmt: str = "parquet") -> DataFrame:
    a = _audit(spark, source_dir, cfg, fmt)
    return insights.excess_approvals(
        a.commission_expected, a.contract_billing_expected, a.t("commission_adjustments"), a.t("billing_adjustments"), a.cfg
    )


def segment_leak_exposure(spark: SparkSession, source_dir: str, cfg: AuditConfig = DEFAULT_CONFIG, fmt: str = "parquet") -> DataFrame:
    a = _audit(spark, source_dir, cfg, fmt)
    return insights.segment_leak_exposure(account_leak_exposure(spark, source_dir, cfg, fmt), a.t("accounts"))


def deal_to_cash(spark: SparkSession, source_dir: str, cfg: AuditConfig = DEFAULT_CONFIG, fmt: str = "parquet") -> DataFrame:
    a = _audit(spark, source_dir, cfg, fmt)
    return insights.deal_to_cash(a.t("opportunities"), a.t("contracts"), a.invoices_dedup, a.t("commissions"))


def acv_bridge_by_month(spark: SparkSession, source_dir: str, cfg: AuditConfig = DEFAULT_CONFIG, fmt: str = "parquet") -> DataFrame:
    contracts = _audit(spark, source_dir, cfg, fmt).t("contracts")
    return insights.acv_bridge_by_month(contracts, chains.renewal_chain_roots(contracts))


# Following up on findings.

def early_warnings(spark: SparkSession, source_dir: str, cfg: AuditConfig = DEFAULT_CONFIG, fmt: str = "parquet") -> DataFrame:
    a = _audit(spark, source_dir, cfg, fmt)
    return followup.early_warnings(a.opportunity_current_stage, a.t("opportunities"), a.contract_billing_expected, a.cfg)


def finding_evidence(spark: SparkSession, source_dir: str, cfg: AuditConfig = DEFAULT_CONFIG, fmt: str = "parquet") -> DataFrame:
    return followup.finding_evidence(_audit(spark, source_dir, cfg, fmt).store_shared())


def revenue_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    return exports.revenue_restatements(spark.read.parquet(f"{source_dir.rstrip('/')}/billing_export.parquet"))
