"""What to do about findings: warn before they arise, prove them record by record, and repair lost lead links."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leakaudit import config as C
from leakaudit.config import DEFAULT_CONFIG, AuditConfig
from leakaudit.functions import lit_date, to_money
from leakaudit.operators.detectors import open_current_stages

HORIZON_DAYS = 60
#: Status of a lead that became a deal.
CONVERTED = "Converted"


def early_warnings(
    current: DataFrame, opportunities: DataFrame, billing: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Deals and contracts that will turn into findings within ``horizon`` days if nothing happens, with the day.

    ``current`` holds the current stages, ``billing`` the billing of each contract. What is a finding already is left out.
    """
    deals = open_current_stages(current, opportunities).groupBy("opportunity_id").agg(
        F.first("account_id").alias("account_id"), F.first("amount").alias("amount"), F.min("entered_at").alias("entered_at")
    )
    stalling = deals.select(
        F.lit(C.STALLED_DEAL).alias("leak_type"), F.col("opportunity_id").alias("entity_id"), "account_id",
        F.date_add("entered_at", cfg.stall_days + 1).alias("due_date"), F.col("amount").alias("euro_impact"),
    )
    due = F.date_add("last_invoice_month", cfg.churn_days + 1)
    churning = billing.where((F.col("status") == "Active") & (F.col("end_date") > due)).select(
        F.lit(C.SILENT_CHURN).alias("leak_type"), F.col("contract_id").alias("entity_id"), "account_id", due.alias("due_date"), F.col("acv").alias("euro_impact")
    )
    today = lit_date(cfg.as_of)
    return stalling.unionByName(churning).where((F.col("due_date") > today) & (F.col("due_date") <= F.date_add(today, horizon)))


def attribution_repair(gaps: DataFrame, opportunities: DataFrame, leads: DataFrame) -> DataFrame:
    """For each won deal without a lead how many leads fit, and the lead if it is the only one and fits no other deal alone.

    A lead fits if it belongs to the deal's account, was converted, is no younger than the deal and isn't named by any deal.
    """
    free = leads.where(F.col("status") == CONVERTED).join(opportunities.select("lead_id"), "lead_id", "left_anti")
    # Leads are counted by account and day, so that an account with very many deals and leads needs no pairs of them.
    by_day = free.groupBy("account_id", "created_date").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("lead_id", "source")).alias("lead"))
    deals = gaps.select("opportunity_id", "euro_impact").join(opportunities.select("opportunity_id", "account_id", "created_date"), "opportunity_id")
    days = deals.select("account_id", "created_date").distinct().join(by_day, ["account_id", "created_date"], "full_outer")
    until = Window.partitionBy("account_id").orderBy("created_date").rowsBetween(Window.unboundedPreceding, 0)
    fitting = days.select("account_id", "created_date", F.coalesce(F.sum("n").over(until), F.lit(0)).alias("candidate_count"), F.min("lead").over(until).alias("lead"))
    found = deals.join(fitting, ["account_id", "created_date"]).withColumn("lead", F.when(F.col("candidate_count") == 1, F.col("lead")))
    alone = found.where(F.col("lead").isNotNull()).groupBy(F.col("lead.lead_id").alias("restored_lead_id")).agg(
        F.count(F.lit(1)).alias("deals"), F.first("opportunity_id").alias("opportunity_id"), F.first("lead.source").alias("source")
    ).where("deals = 1").drop("deals")
    return found.join(alone, "opportunity_id", "left").select(
        "opportunity_id", "restored_lead_id", "source", F.col("candidate_count").cast("bigint").alias("candidate_count"), "euro_impact"
    )


def with_restored_leads(opportunities: DataFrame, repaired: DataFrame) -> DataFrame:
    """The deals, with restored leads in place of the lost ones."""
    restored = repaired.where(F.col("restored_lead_id").isNotNull()).select("opportunity_id", "restored_lead_id")
    lead = F.coalesce("restored_lead_id", "lead_id").alias("lead_id")
    return opportunities.join(restored, "opportunity_id", "left").select(*[lead if c == "lead_id" else F.col(c) for c in opportunities.columns])


def finding_evidence(audit) -> DataFrame:
    """The source records behind every finding of an audit, each with its share of the amount.

    The shares of a finding add up to its amount; records that only show the fault have a share of 0.
    """

    def evidence(rows: DataFrame, leak_type: str, entity: str, table: str, record: str, share) -> DataFrame:
        return rows.select(
            F.lit(leak_type).alias("leak_type"), F.col(entity).alias("entity_id"), F.lit(table).alias("source_table"), F.col(record).alias("source_id"), to_money(share).alias("contribution")
        )

    bills, nothing = audit.invoices_dedup, F.lit(0)
    paid = audit.commission_expected.join(audit.commission_overpayments.select("commission_id"), "commission_id", "left_semi")
    under = audit.contract_billing_expected.join(audit.underbilled_contracts.select("contract_id"), "contract_id", "left_semi")
    silent = audit.silent_churn.select("contract_id", "last_invoice_month", "euro_impact")
    repeated = audit.invoices_ranked.where("rn > 1")
    first = audit.invoices_ranked.where("rn = 1").select("contract_id", "period_month", "amount", F.col("invoice_id").alias("first_id"))
    stalled = audit.stalled_deals.select("opportunity_id", "euro_impact").distinct()
    stages = audit.t("opportunity_stage_history").where(F.col("exited_at").isNull() & ~F.col("stage").isin(*C.CLOSED_STAGES)).where(
        F.datediff(lit_date(audit.cfg.as_of), "entered_at") > audit.cfg.stall_days
    )
    approvals = audit.t("commission_adjustments").join(paid.select("commission_id"), "commission_id", "left_semi")
    credits = audit.t("billing_adjustments").join(under.select("contract_id"), "contract_id", "left_semi")
    parts = [
        evidence(paid, C.COMMISSION_OVERPAYMENT, "commission_id", "commissions", "commission_id", F.col("commission_paid")),
        evidence(paid, C.COMMISSION_OVERPAYMENT, "commission_id", "opportunities", "opportunity_id", -F.col("commission_expected")),
        evidence(approvals, C.COMMISSION_OVERPAYMENT, "commission_id", "commission_adjustments", "adjustment_id", -F.col("adjustment_amount")),
        evidence(under, C.UNDER_BILLING, "contract_id", "contracts", "contract_id", F.col("amount_expected")),
        evidence(bills.join(under.select("contract_id"), "contract_id", "left_semi"), C.UNDER_BILLING, "contract_id", "invoices", "invoice_id", -F.col("amount")),
        evidence(credits, C.UNDER_BILLING, "contract_id", "billing_adjustments", "adjustment_id", -F.col("adjustment_amount")),
        evidence(silent, C.SILENT_CHURN, "contract_id", "contracts", "contract_id", F.col("euro_impact")),
        evidence(bills.join(silent, (bills["contract_id"] == silent["contract_id"]) & (bills["period_month"] == silent["last_invoice_month"]), "left_semi"),
                 C.SILENT_CHURN, "contract_id", "invoices", "invoice_id", nothing),
        evidence(repeated, C.DUPLICATE_REVENUE, "invoice_id", "invoices", "invoice_id", F.col("amount")),
        evidence(repeated.join(first, ["contract_id", "period_month", "amount"]), C.DUPLICATE_REVENUE, "invoice_id", "invoices", "first_id", nothing),
        evidence(audit.attribution_gaps, C.ATTRIBUTION_GAP, "opportunity_id", "opportunities", "opportunity_id", F.col("euro_impact")),
        evidence(stalled, C.STALLED_DEAL, "opportunity_id", "opportunities", "opportunity_id", F.col("euro_impact")),
        evidence(stages.join(stalled, "opportunity_id", "left_semi"), C.STALLED_DEAL, "opportunity_id", "opportunity_stage_history", "history_id", nothing),
    ]
    return reduce(DataFrame.unionByName, parts).distinct()


VOID, CATCH_UP, RECOVER = "void_invoice", "catch_up_invoice", "recover_commission"


def correction_entries(audit) -> DataFrame:
    """The entries that put right what an audit found in bills and payouts, one for each finding.

    A repeated bill is voided, a contract billed too little gets one more invoice for the month after its last
    one (or its first month), and a payout falls by what was paid too much.
    """
    contracts = audit.contract_billing_expected.select("contract_id", F.coalesce(F.add_months("last_invoice_month", 1), F.col("start_date")).alias("next"))
    missing = audit.underbilled_contracts.select("contract_id", "account_id", "euro_impact").join(contracts, "contract_id")
    entry = lambda rows, kind, entity, party, month: rows.select(
        F.lit(kind).alias("entry_type"), F.col(entity).alias("entity_id"), F.col(party).alias("party_id"), month.cast("date").alias("period_month"), to_money("euro_impact").alias("amount")
    )
    return (
        entry(audit.duplicate_invoices.distinct(), VOID, "invoice_id", "account_id", F.col("period_month"))
        .unionByName(entry(missing, CATCH_UP, "contract_id", "account_id", F.trunc("next", "month")))
        .unionByName(entry(audit.commission_overpayments, RECOVER, "commission_id", "rep_id", F.lit(None)))
    )


def corrected_tables(invoices: DataFrame, commissions: DataFrame, entries: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> dict[str, DataFrame]:
    """Invoices and commissions with the entries applied; new invoices are dated at the audit date."""
    of_kind = lambda kind: entries.where(F.col("entry_type") == kind)
    added = of_kind(CATCH_UP).select(
        F.concat(F.lit("CATCH-UP-"), F.col("entity_id")).alias("invoice_id"), F.col("entity_id").alias("contract_id"), F.col("party_id").alias("account_id"),
        lit_date(cfg.as_of).alias("invoice_date"), "period_month", "amount",
    )
    kept = invoices.join(of_kind(VOID).select(F.col("entity_id").alias("invoice_id")), "invoice_id", "left_anti").select(*added.columns)
    less = of_kind(RECOVER).select(F.col("entity_id").alias("commission_id"), F.col("amount").alias("_less"))
    paid = to_money(F.col("commission_amount") - F.coalesce(F.col("_less"), F.lit(0))).alias("commission_amount")
    recovered = commissions.join(less, "commission_id", "left").select(*[paid if c == "commission_amount" else F.col(c) for c in commissions.columns])
    return {"invoices": kept.unionByName(added), "commissions": recovered}
