"""Fault injection: plant labelled leaks and approved look-alikes into clean tables.

Targets are chosen by a salted hash bucket of the entity id (``unit_bucket``),
so the same tables give the same targets on every run, partitioning and
engine. Sizes (multipliers, days, invoice counts) come from a second bucket
salted ``<salt>_size``. Each planting returns the changed table and the rows
it records: ledger rows for leaks, approval rows for look-alikes.

All operators take and return tables in the raw layout (0/1 flags, '' kept),
so planted tables can be written and audited like any delivered export.
"""

from __future__ import annotations

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leakaudit import config as C
from leakaudit.config import DEFAULT_CONFIG, AuditConfig
from leakaudit.functions import lit_date, rate_threshold, sampled, to_money, unit_bucket
from leakaudit.operators.reconcile import BILL_GROUP, BILL_ORDER, INVOICE_COLUMNS, gathered
from leakaudit.schemas import columns

LEDGER_ROW_COLUMNS = ["leak_type", "impact_class", "entity_type", "entity_id", "euro_impact"]

# Default planting rates.
OVERPAY_RATE = 0.03
UPLIFT_RATE = 0.025
ATTRIBUTION_RATE = 0.08
STALL_RATE = 0.06
SILENT_RATE = 0.05
UNDERBILL_RATE = 0.04
CREDIT_RATE = 0.03
DUPLICATE_RATE = 0.02

COMMISSION_ADJUSTMENT_TYPES = ("accelerator", "spiff", "manager_override")
BILLING_ADJUSTMENT_TYPES = ("credit_note", "approved_discount")
APPROVER = "Planted Approval (Finance)"


class Planted(NamedTuple):
    table: DataFrame
    rows: DataFrame


def _ledger_rows(df: DataFrame, leak_type: str, impact_class: str, entity_type: str, entity: Column, impact: Column) -> DataFrame:
    return df.select(
        F.lit(leak_type).alias("leak_type"),
        F.lit(impact_class).alias("impact_class"),
        F.lit(entity_type).alias("entity_type"),
        entity.cast("string").alias("entity_id"),
        to_money(impact).alias("euro_impact"),
    )


def _pick(bucket: Column, values: tuple[str, ...]) -> Column:
    out = F.lit(values[-1])
    for i in range(len(values) - 2, -1, -1):
        out = F.when(bucket % len(values) == i, F.lit(values[i])).otherwise(out)
    return out


def sample_entities(df: DataFrame, key: str, rate: float, salt: str) -> DataFrame:
    """Every row whose bucket u(salt, key) is below rate x 10000, all columns unchanged."""
    return df.where(sampled(salt, key, rate))


# Commissions.

def overpay_targets(rate: float = OVERPAY_RATE) -> Column:
    return sampled("overpay", "opportunity_id", rate)


def _paid_at_least(least: Decimal | None) -> Column:
    return F.lit(True) if least is None else F.coalesce(F.col("commission_amount") >= F.lit(least), F.lit(False))


def plant_commission_overpayments(commissions: DataFrame, rate: float = OVERPAY_RATE, least: Decimal | None = None) -> Planted:
    """Raise about 3% of payouts, of those of ``least`` or more if given, by 30 to 80 percent with no approval."""
    target = overpay_targets(rate) & _paid_at_least(least)
    multiplied = F.col("commission_amount") * (130 + unit_bucket("overpay_size", "opportunity_id") % 51) / 100
    new_amount = to_money(multiplied)
    changed = commissions.withColumn(
        "commission_amount", F.when(target, new_amount).otherwise(F.col("commission_amount"))
    ).select(*columns("commissions"))
    rows = _ledger_rows(
        commissions.where(target), C.COMMISSION_OVERPAYMENT, C.POTENTIALLY_RECOVERABLE_CASH, "commission",
        F.col("commission_id"), new_amount - F.col("commission_amount"),
    )
    return Planted(changed, rows)


def plant_approved_uplifts(
    commissions: DataFrame, rate: float = UPLIFT_RATE, overpay_rate: float = OVERPAY_RATE, least: Decimal | None = None
) -> Planted:
    """Look-alike: raise about 2.5% of payouts by 20 to 60 percent and record a matching approval.

    Skips the targets of ``plant_commission_overpayments`` and payouts below ``least``.
    """
    target = sampled("uplift", "opportunity_id", rate) & ~overpay_targets(overpay_rate) & _paid_at_least(least)
    size = unit_bucket("uplift_size", "opportunity_id")
    new_amount = to_money(F.col("commission_amount") * (120 + size % 41) / 100)
    changed = commissions.withColumn(
        "commission_amount", F.when(target, new_amount).otherwise(F.col("commission_amount"))
    ).select(*columns("commissions"))
    approvals = commissions.where(target).select(
        F.concat(F.lit("CA-"), F.col("commission_id")).alias("adjustment_id"),
        "commission_id",
        _pick(size, COMMISSION_ADJUSTMENT_TYPES).alias("adjustment_type"),
        to_money(new_amount - F.col("commission_amount")).alias("adjustment_amount"),
        F.lit(APPROVER).alias("approved_by"),
        F.col("paid_date").alias("approved_date"),
    )
    return Planted(changed, approvals)


# Deals.

def plant_attribution_gaps(opportunities: DataFrame, rate: float = ATTRIBUTION_RATE) -> Planted:
    """Break the lead link of about 8% of won deals: 70% blanked, 30% dangling."""
    target = (F.col("is_won") == 1) & sampled("attribution", "opportunity_id", rate)
    broken = F.when(
        unit_bucket("attribution_size", "opportunity_id") < 7000, F.lit("")
    ).otherwise(F.concat(F.lit("L-MISSING-"), F.col("opportunity_id")))
    changed = opportunities.withColumn("lead_id", F.when(target, broken).otherwise(F.col("lead_id"))).select(
        *columns("opportunities")
    )
    rows = _ledger_rows(
        opportunities.where(target), C.ATTRIBUTION_GAP, C.REVENUE_AT_RISK, "opportunity",
        F.col("opportunity_id"), F.col("amount"),
    )
    return Planted(changed, rows)


def plant_stalled_deals(
    history: DataFrame, opportunities: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG, rate: float = STALL_RATE, gather: bool = True
) -> Planted:
    """Backdate the current stage of about 6% of open deals to 150 to 300 days before the audit date.

    The exit of the stage that ended latest before it moves to the same date,
    so the history stays continuous. Exact repeated history rows count once.
    ``gather=False`` saves a shuffle if each deal's rows are in one partition already.
    """
    hist = history.select(*columns("opportunity_stage_history"))
    if gather:
        hist = gathered(hist, "opportunity_id")
    open_deals = opportunities.where((F.col("is_closed") == 0) & sampled("stall", "opportunity_id", rate)).select(
        "opportunity_id", "amount"
    )
    current = F.col("exited_at").isNull()
    new_entry = F.date_sub(lit_date(cfg.as_of), (150 + unit_bucket("stall_size", "opportunity_id") % 151).cast("int"))
    latest_exit = Window.partitionBy("opportunity_id").orderBy(
        F.col("exited_at").desc_nulls_last(), F.col("history_id").desc(), "stage", "entered_at"
    )
    marked = (
        hist.withColumn("_place", F.row_number().over(latest_exit))
        .withColumn("_repeats", F.col("_place") - F.rank().over(latest_exit))
        .withColumn("_has_current", F.max(current).over(latest_exit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
        .where(F.col("_repeats") == 0)
        .join(open_deals.select("opportunity_id", F.lit(True).alias("_chosen")), "opportunity_id", "left")
    )
    is_target = F.col("_chosen").eqNullSafe(True) & F.col("_has_current")
    changed = marked.select(
        "history_id",
        "opportunity_id",
        "stage",
        F.when(is_target & current, new_entry).otherwise(F.col("entered_at")).alias("entered_at"),
        F.when(is_target & ~current & (F.col("_place") == 1), new_entry).otherwise(F.col("exited_at")).alias("exited_at"),
    )
    targets = open_deals.join(history.where(current).select("opportunity_id"), "opportunity_id", "left_semi")
    rows = _ledger_rows(
        targets, C.STALLED_DEAL, C.REVENUE_AT_RISK, "opportunity", F.col("opportunity_id"), F.col("amount")
    )
    return Planted(changed, rows)


# Invoices.
#
# Who is chosen and what changes depends on a contract's bills alone. ``invoice_positions`` therefore marks every
# stored row once, in one shuffle by contract, and each planting is a filter and a projection over these rows.
# The hashes that choose contracts are computed there too, and only for the latest bills, as no fault goes further back.

SILENT, UNDERBILLED, CREDITED = "silent", "underbilled", "credited"
LATEST_BILLS = 5


def contract_fault() -> Column:
    """The one fault or look-alike that a contract with enough bills is chosen for, or NULL."""
    return (
        F.when((F.col("status") == "Active") & (F.col("n_invoices") >= 6) & sampled("silent", "contract_id", SILENT_RATE), SILENT)
        .when((F.col("n_invoices") >= 4) & sampled("underbill", "contract_id", UNDERBILL_RATE), UNDERBILLED)
        .when((F.col("n_invoices") >= 5) & sampled("credit", "contract_id", CREDIT_RATE), CREDITED)
    )


def invoice_positions(contracts: DataFrame, invoices: DataFrame, gather: bool = True) -> DataFrame:
    """All stored invoice rows with their place among their contract's bills, counted from the latest.

    Rows of the same contract, month and amount are one bill (``from_end``); ``is_bill`` marks the lowest id among
    them, ``copy`` numbers rows that repeat each other in every column. ``fault`` is what the contract is chosen for,
    on the rows of its latest bills. ``gather=False`` saves a shuffle if each contract's rows are in one partition already.
    """
    rows = invoices.select(*INVOICE_COLUMNS)
    bill = Window.partitionBy(*BILL_GROUP).orderBy(*BILL_ORDER)
    lowest = F.min("invoice_id").over(bill.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    contract = Window.partitionBy("contract_id")
    from_end = F.dense_rank().over(contract.orderBy(F.col("period_month").desc(), F.col("_lowest").desc(), "amount"))
    return (
        (gathered(rows, "contract_id") if gather else rows)
        .withColumn("_lowest", lowest)
        .withColumn("copy", F.row_number().over(bill) - F.rank().over(bill) + 1)
        .withColumn("from_end", from_end)
        .withColumn("n_invoices", F.max("from_end").over(contract))
        .withColumn("is_bill", F.col("invoice_id") == F.col("_lowest"))
        .join(contracts.select("contract_id", "status", "end_date", "acv"), "contract_id", "left")
        .withColumn("fault", F.when(F.col("from_end") <= LATEST_BILLS, contract_fault()))
        .drop("_lowest", "n_invoices")
    )


def _one_row_each(positions: DataFrame) -> DataFrame:
    return positions.where(F.col("is_bill") & (F.col("copy") == 1))


def _chosen_for(fault: str) -> Column:
    return F.col("fault").eqNullSafe(fault)


def _silent_months() -> Column:
    """Rows of the bills that a silent churn lacks, with all their repeats, so that none takes a bill's place."""
    return _chosen_for(SILENT) & (F.col("from_end") <= 3 + unit_bucket("silent_size", "contract_id") % 3)


def _unbilled_month() -> Column:
    return _chosen_for(UNDERBILLED) & (F.col("from_end") == 1) & F.col("is_bill")


def _credited_cut() -> Column:
    """What an approved credit takes off a bill, or NULL."""
    size = unit_bucket("credit_size", "contract_id")
    percent = 10 + (F.floor(size / 3).cast("bigint") % 16)
    cut = _chosen_for(CREDITED) & F.col("is_bill") & (F.col("from_end") <= 2 + size % 3)
    return F.when(cut, to_money(F.col("amount") * percent / 100))


def plant_silent_churn(positions: DataFrame) -> Planted:
    """Remove the last 3 to 5 bills of about 5% of Active contracts with at least 6."""
    rows = _ledger_rows(
        _one_row_each(positions).where((F.col("from_end") == 1) & _chosen_for(SILENT)), C.SILENT_CHURN, C.OVERSTATED_REVENUE, "contract",
        F.col("contract_id"), F.col("acv"),
    )
    return Planted(positions.where(~_silent_months()).select(*INVOICE_COLUMNS), rows)


def plant_under_billing(positions: DataFrame) -> Planted:
    """Remove the last invoice of about 4% of contracts with at least 4, never a silent-churn target."""
    rows = _ledger_rows(
        _one_row_each(positions).where(_unbilled_month()), C.UNDER_BILLING, C.POTENTIALLY_RECOVERABLE_CASH, "contract",
        F.col("contract_id"), F.col("amount"),
    )
    return Planted(positions.where(~_unbilled_month()).select(*INVOICE_COLUMNS), rows)


def _less_cuts(positions: DataFrame) -> DataFrame:
    return positions.withColumn("amount", F.coalesce(to_money(F.col("amount") - _credited_cut()), F.col("amount")))


def plant_approved_credits(positions: DataFrame) -> Planted:
    """Look-alike: cut the last 2 to 4 invoices of about 3% of contracts by 10 to 25 percent.

    The summed cut is recorded as one approved credit per contract, dated at
    the last cut invoice's billing month. Needs 5 invoices; skips silent-churn
    and under-billing targets.
    """
    credits = _one_row_each(positions).withColumn("_cut", _credited_cut()).where(F.col("_cut").isNotNull()).groupBy("contract_id").agg(
        F.sum("_cut").alias("adjustment_amount"), F.max("period_month").alias("approved_date"),
    ).select(
        F.concat(F.lit("BA-"), F.col("contract_id")).alias("adjustment_id"),
        "contract_id",
        _pick(unit_bucket("credit_size", "contract_id"), BILLING_ADJUSTMENT_TYPES).alias("adjustment_type"),
        to_money("adjustment_amount").alias("adjustment_amount"),
        F.lit(APPROVER).alias("approved_by"),
        "approved_date",
    )
    return Planted(_less_cuts(positions).select(*INVOICE_COLUMNS), credits)


def plant_duplicate_invoices(positions: DataFrame, rate: float = DUPLICATE_RATE) -> Planted:
    """Clone about 2% of invoices under the original id + '-D', which sorts later.

    Comes after all other invoice changes: the table lacks the bills of silent churn and under-billing, and credits
    are taken off. Exact repeated rows count once.
    """
    changed = _less_cuts(positions.where(~_silent_months() & ~_unbilled_month() & (F.col("copy") == 1)))
    clone_id = F.concat(F.col("invoice_id"), F.lit("-D"))
    chosen = sampled("duplicate", "invoice_id", rate)
    original, clone = F.lit(False), F.lit(True)
    copies = changed.withColumn("_clone", F.explode(F.when(chosen, F.array(original, clone)).otherwise(F.array(original))))
    table = copies.withColumn("invoice_id", F.when(F.col("_clone"), clone_id).otherwise(F.col("invoice_id"))).select(*INVOICE_COLUMNS)
    rows = _ledger_rows(changed.where(chosen), C.DUPLICATE_REVENUE, C.OVERSTATED_REVENUE, "invoice", clone_id, F.col("amount"))
    return Planted(table, rows)


# Ledger.

def ledger_from_rows(rows: DataFrame, description: Column | None = None) -> DataFrame:
    """Ledger layout: leak_id = leak_type:entity_id, plus a free-text description."""
    text = description if description is not None else F.concat(
        F.lit("planted "), F.col("leak_type"), F.lit(" on "), F.col("entity_type"), F.lit(" "), F.col("entity_id")
    )
    return rows.select(
        F.concat(F.col("leak_type"), F.lit(":"), F.col("entity_id")).alias("leak_id"),
        "leak_type", "impact_class", "entity_type", "entity_id", "euro_impact", text.alias("description"),
    )


def cohort_ledger_rows(decay: DataFrame) -> DataFrame:
    """Ledger rows of decayed retention cohorts (cohort-level, never scored)."""
    return _ledger_rows(
        decay, C.NRR_DECAY, C.REVENUE_AT_RISK, "cohort", F.col("cohort_month"), F.col("euro_impact")
    )


def ground_truth_ledger(parts: list[DataFrame]) -> DataFrame:
    out = parts[0].select(*LEDGER_ROW_COLUMNS)
    for part in parts[1:]:
        out = out.unionByName(part.select(*LEDGER_ROW_COLUMNS))
    return ledger_from_rows(out)


__all__ = [
    "Planted", "sample_entities", "plant_commission_overpayments", "plant_approved_uplifts",
    "plant_attribution_gaps", "plant_stalled_deals", "plant_silent_churn", "plant_under_billing",
    "plant_approved_credits", "plant_duplicate_invoices", "ground_truth_ledger", "ledger_from_rows",
    "cohort_ledger_rows", "rate_threshold",
]
