"""The leak detectors.

A leak is unexplained variance only: approvals and credits are netted out
before anything is flagged. Every finding carries its entity, evidence
columns, a euro amount and a reason code. All comparisons are strict.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leakaudit import config as C
from leakaudit.config import DEFAULT_CONFIG, AuditConfig
from leakaudit.functions import lit_date, money_lit, to_money


def commission_overpayments(expected: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Commissions paid above plan by more than the tolerance after approvals.

    Underpayment is never flagged.
    """
    return expected.where(F.col("unexplained_variance") > money_lit(cfg.tolerance)).select(
        "commission_id",
        "opportunity_id",
        "rep_id",
        "commission_paid",
        "commission_expected",
        "approved_adjustment",
        F.col("unexplained_variance").alias("euro_impact"),
        F.lit(C.REASON_OVERPAID).alias("reason_code"),
    )


def billing_gap() -> Column:
    """Expected billing not covered by bills or approved credits."""
    return F.col("amount_expected") - F.col("amount_billed") - F.col("approved_reduction")


def churn_condition(cfg: AuditConfig = DEFAULT_CONFIG) -> Column:
    """Active, in term, and billing stopped before the cutoff.

    It is NULL, not false, for an Active in-term contract that was never
    invoiced; both under-billing and silent churn keep that three-valued result.
    """
    return (
        (F.col("status") == F.lit("Active"))
        & (F.col("end_date") > lit_date(cfg.as_of))
        & (F.col("last_invoice_month") < lit_date(cfg.churn_cutoff))
    )


def underbilled_contracts(billing: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Contracts billed more than the tolerance below expectation, unless silently churned.

    A contract whose churn test is unknown (Active, in term, never invoiced)
    is not flagged unless ``include_never_billed`` is set.
    """
    churned = churn_condition(cfg)
    if cfg.include_never_billed:
        churned = F.coalesce(churned, F.lit(False))
    gap = billing_gap()
    return billing.where((gap > money_lit(cfg.tolerance)) & ~churned).select(
        "contract_id",
        "account_id",
        "amount_expected",
        "amount_billed",
        "approved_reduction",
        to_money(gap).alias("euro_impact"),
        "last_invoice_month",
        F.lit(C.REASON_UNDERBILLED).alias("reason_code"),
    )


def silent_churn(billing: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Active, in-term contracts whose billing stopped before the cutoff, priced at full ACV."""
    return billing.where(churn_condition(cfg)).select(
        "contract_id",
        "account_id",
        "status",
        F.col("acv").alias("euro_impact"),
        "last_invoice_month",
        F.lit(C.REASON_SILENT_CHURN).alias("reason_code"),
    )


def duplicate_invoices(ranked: DataFrame) -> DataFrame:
    """Bills repeating a lower-id bill of the same contract, month and amount."""
    return ranked.where(F.col("rn") > 1).select(
        "invoice_id",
        "contract_id",
        "account_id",
        "period_month",
        F.col("amount").alias("euro_impact"),
        F.lit(C.REASON_DUPLICATE).alias("reason_code"),
    )


def attribution_gaps(opportunities: DataFrame, leads: DataFrame) -> DataFrame:
    """Won deals whose lead is missing or names no lead.

    Missing links are selected by a filter and never enter the join, so the
    NULL keys cannot pile up in one shuffle partition.
    """
    won = opportunities.where(F.col("is_won")).select(
        "opportunity_id", "account_id", "rep_id", "lead_id", F.col("amount").alias("euro_impact")
    )
    missing = won.where(F.col("lead_id").isNull()).withColumn("reason_code", F.lit(C.REASON_MISSING_LEAD))
    dangling = (
        won.where(F.col("lead_id").isNotNull())
        .join(leads.select("lead_id"), "lead_id", "left_anti")
        .withColumn("reason_code", F.lit(C.REASON_DANGLING_LEAD))
    )
    cols = ["opportunity_id", "account_id", "rep_id", "lead_id", "euro_impact", "reason_code"]
    return missing.select(*cols).unionByName(dangling.select(*cols))


def open_current_stages(current: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Current stage rows of open deals (not closed, stage not a closing stage)."""
    deals = opportunities.where(F.col("is_closed") == F.lit(False)).select(
        "opportunity_id", "account_id", "rep_id", "amount"
    )
    return current.where(~F.col("stage").isin(*C.CLOSED_STAGES)).join(deals, "opportunity_id")


def stalled_deals(current: DataFrame, opportunities: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Open deals sitting in their current stage for more than ``stall_days``."""
    return (
        open_current_stages(current, opportunities)
        .where(F.col("days_in_stage") > cfg.stall_days)
        .select(
            "opportunity_id",
            "account_id",
            "rep_id",
            "stage",
            "days_in_stage",
            F.col("amount").alias("euro_impact"),
            F.lit(C.REASON_STALLED).alias("reason_code"),
        )
    )


def nrr_decay(retention: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Mature cohorts retaining less than ``nrr_threshold`` of their ACV; reported, never scored.

    The threshold test uses the unrounded ratio, written as a product so it
    stays exact on decimals.
    """
    threshold = F.lit(cfg.nrr_threshold).cast("decimal(9,4)")
    return retention.where(
        (F.col("original_acv") > 0) & (F.col("retained_acv") < F.col("original_acv") * threshold)
    ).select(
        "cohort_month",
        "original_acv",
        "retained_acv",
        "nrr",
        to_money(F.col("original_acv") - F.col("retained_acv")).alias("euro_impact"),
    )
