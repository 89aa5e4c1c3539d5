"""Reports built on the reconciliations and findings: who, where and when money leaks.

Every report aggregates with map-side partial aggregation, so the hot account
(a tenth of all rows) is combined within each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakaudit import config as C
from leakaudit.config import DEFAULT_CONFIG, AuditConfig
from leakaudit.functions import lit_date, month_start, to_money
from leakaudit.operators.detectors import open_current_stages
from leakaudit.operators.reconcile import gathered, nrr_ratio, retained_rows
from leakaudit.schemas import MONEY

STALL_THRESHOLDS = (30, 60, 90, 100, 120, 150, 180, 240)


def _zero() -> F.Column:
    return F.lit(0).cast(MONEY)


def _sum_money(c) -> F.Column:
    return to_money(F.sum(c))


def account_leak_exposure(detected: dict[str, DataFrame], opportunities: DataFrame) -> DataFrame:
    """Per account: number of findings and euro totals per impact class (0 when none).

    A commission is assigned to its deal's account; every other finding
    carries its account already.
    """
    deal_account = opportunities.select("opportunity_id", "account_id")
    parts = [
        detected["commission_overpayments"].join(deal_account, "opportunity_id").select(
            "account_id", F.lit(C.POTENTIALLY_RECOVERABLE_CASH).alias("impact_class"), "euro_impact"
        ),
        detected["underbilled_contracts"].select("account_id", F.lit(C.POTENTIALLY_RECOVERABLE_CASH).alias("impact_class"), "euro_impact"),
        detected["silent_churn"].select("account_id", F.lit(C.OVERSTATED_REVENUE).alias("impact_class"), "euro_impact"),
        detected["duplicate_invoices"].select("account_id", F.lit(C.OVERSTATED_REVENUE).alias("impact_class"), "euro_impact"),
        detected["attribution_gaps"].select("account_id", F.lit(C.REVENUE_AT_RISK).alias("impact_class"), "euro_impact"),
        detected["stalled_deals"].select("account_id", F.lit(C.REVENUE_AT_RISK).alias("impact_class"), "euro_impact"),
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)

    def class_total(impact_class: str) -> F.Column:
        total = F.sum(F.when(F.col("impact_class") == impact_class, F.col("euro_impact")))
        return to_money(F.coalesce(total, _zero()))

    return rows.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("leak_count"),
        class_total(C.POTENTIALLY_RECOVERABLE_CASH).alias("recoverable_cash"),
        class_total(C.OVERSTATED_REVENUE).alias("overstated_revenue"),
        class_total(C.REVENUE_AT_RISK).alias("revenue_at_risk"),
    )


def rep_commission_statement(expected: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per rep: commissions paid against plan expectation, approvals and the unexplained rest."""
    return expected.groupBy("rep_id").agg(
        F.count(F.lit(1)).alias("commission_count"),
        _sum_money("commission_paid").alias("paid_total"),
        _sum_money("commission_expected").alias("expected_total"),
        _sum_money("approved_adjustment").alias("approved_total"),
        _sum_money("unexplained_variance").alias("unexplained_total"),
        F.count(F.when(F.col("unexplained_variance") > F.lit(cfg.tolerance).cast(MONEY), 1)).alias("overpaid_count"),
    )


def rep_leak_exposure(overpayments: DataFrame, gaps: DataFrame, stalled: DataFrame) -> DataFrame:
    """Per rep: overpaid commissions, unattributed won deals and stalled deals, counted and priced."""
    rows = (
        overpayments.select("rep_id", F.lit("overpaid").alias("kind"), "euro_impact")
        .unionByName(gaps.select("rep_id", F.lit("gap").alias("kind"), "euro_impact"))
        .unionByName(stalled.select("rep_id", F.lit("stalled").alias("kind"), "euro_impact"))
    )

    def of(kind: str):
        count = F.count(F.when(F.col("kind") == kind, 1))
        amount = to_money(F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("euro_impact"))), _zero()))
        return count.alias(f"{kind}_count"), amount.alias(f"{kind}_amount")

    return rows.groupBy("rep_id").agg(*of("overpaid"), *of("gap"), *of("stalled"))


def open_stage_aging(current: DataFrame, opportunities: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Open deals by current stage: rows, money, longest wait and how many are stalled."""
    return open_current_stages(current, opportunities).groupBy("stage").agg(
        F.count(F.lit(1)).alias("open_rows"),
        _sum_money("amount").alias("open_amount"),
        F.max("days_in_stage").cast("bigint").alias("max_days_in_stage"),
        F.count(F.when(F.col("days_in_stage") > cfg.stall_days, 1)).alias("stalled_rows"),
    )


def stall_threshold_sweep(
    current: DataFrame, opportunities: DataFrame, thresholds: Sequence[int] = STALL_THRESHOLDS
) -> DataFrame:
    """Stalled rows and money at each stage-age threshold, in one pass.

    Each open row expands to the thresholds it exceeds (at most one per
    threshold), so no row is paired with anything but the fixed threshold list.
    """
    spark = current.sparkSession
    rows = open_current_stages(current, opportunities).select(
        F.explode(F.filter(F.array(*[F.lit(t) for t in thresholds]), lambda t: t < F.col("days_in_stage"))).alias(
            "stall_days"
        ),
        "amount",
    )
    totals = rows.groupBy("stall_days").agg(F.count(F.lit(1)).alias("stalled_rows"), F.sum("amount").alias("stalled_amount"))
    grid = spark.createDataFrame([(int(t),) for t in thresholds], "stall_days int")
    return (
        F.broadcast(grid)
        .join(totals, "stall_days", "left")
        .select(
            F.col("stall_days").cast("int"),
            F.coalesce(F.col("stalled_rows"), F.lit(0)).cast("bigint").alias("stalled_rows"),
            to_money(F.coalesce(F.col("stalled_amount"), _zero())).alias("stalled_amount"),
        )
        .orderBy("stall_days")
    )


def stage_funnel(history: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Per stage as stored: distinct deals that entered it and how many of them were won."""
    entered = history.select("opportunity_id", "stage").repartition("opportunity_id").distinct()
    won = opportunities.select("opportunity_id", "is_won")
    return entered.join(won, "opportunity_id", "left").groupBy("stage").agg(
        F.count(F.lit(1)).alias("deals_entered"),
        F.count(F.when(F.col("is_won"), 1)).alias("deals_won"),
    )


def won_revenue_by_lead_source(opportunities: DataFrame, leads: DataFrame) -> DataFrame:
    """Won deals and amount per lead source; broken or missing links go to 'unattributed'."""
    won = opportunities.where(F.col("is_won")).select("opportunity_id", "lead_id", "amount")
    linked = won.where(F.col("lead_id").isNotNull()).join(
        leads.select("lead_id", F.col("source").alias("_source"), F.lit(True).alias("_found")), "lead_id", "left"
    )
    attributed = linked.select(
        F.when(F.col("_found"), F.col("_source")).otherwise(F.lit("unattributed")).alias("source"), "amount"
    )
    missing = won.where(F.col("lead_id").isNull()).select(F.lit("unattributed").alias("source"), "amount")
    return attributed.unionByName(missing).groupBy("source").agg(
        F.count(F.lit(1)).alias("won_deals"), _sum_money("amount").alias("won_amount")
    )


def monthly_billed_revenue(ranked: DataFrame) -> DataFrame:
    """Per billing month: real bills and their amount, duplicate bills and theirs."""
    real = F.col("rn") == 1
    return ranked.groupBy("period_month").agg(
        F.count(F.when(real, 1)).alias("invoice_count"),
        to_money(F.sum(F.when(real, F.col("amount")))).alias("billed_amount"),
        F.count(F.when(~real, 1)).alias("duplicate_count"),
        to_money(F.sum(F.when(~real, F.col("amount")))).alias("duplicate_amount"),
    )


def _report_months(spark, cfg: AuditConfig) -> DataFrame:
    """The month calendar of the reporting window: one row per month, from config only."""
    return spark.range(1).select(
        F.explode(
            F.sequence(lit_date(cfg.history_start), month_start(lit_date(cfg.as_of)), F.expr("INTERVAL 1 MONTH"))
        ).alias("month")
    )


def active_acv_by_month(contracts: DataFrame, invoices: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """ACV in force at each month end against the part whose contract was billed for that month.

    A contract is in force at month end e when start_date <= e < end_date,
    i.e. for months from its start month to the month before its end month.
    Each contract expands to those months only, clipped to the report window.
    """
    spark = contracts.sparkSession
    window_first, window_last = lit_date(cfg.history_start), month_start(lit_date(cfg.as_of))
    first = F.greatest(month_start("start_date"), window_first)
    last = F.least(F.add_months(month_start("end_date"), -1), window_last)
    in_force = contracts.where(first <= last).select(
        "contract_id", "acv", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    billed_months = invoices.select("contract_id", F.col("period_month").alias("month")).distinct().withColumn(
        "_billed", F.lit(True)
    )
    totals = (
        in_force.join(billed_months, ["contract_id", "month"], "left")
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("contracts_in_force"),
            F.sum("acv").alias("acv_in_force"),
            F.sum(F.when(F.col("_billed"), F.col("acv"))).alias("billed_acv"),
        )
    )
    return (
        F.broadcast(_report_months(spark, cfg))
        .join(totals, "month", "left")
        .select(
            "month",
            F.coalesce(F.col("contracts_in_force"), F.lit(0)).cast("bigint").alias("contracts_in_force"),
            to_money(F.coalesce(F.col("acv_in_force"), _zero())).alias("acv_in_force"),
            to_money(F.coalesce(F.col("billed_acv"), _zero())).alias("billed_acv"),
        )
        .orderBy("month")
    )


def cohort_retention_by_segment(contracts: DataFrame, accounts: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Net revenue retention of mature cohorts split by the account's segment.

    Rows are pre-aggregated per (account, cohort) before the join with
    accounts, so the hot account enters the join as a handful of rows.
    """
    per_account = retained_rows(contracts, cfg).groupBy("account_id", "cohort_month").agg(
        F.count(F.lit(1)).alias("n"), F.sum("acv").alias("o"), F.sum("retained_acv").alias("r")
    )
    segments = accounts.select("account_id", "segment")
    return (
        per_account.join(segments, "account_id", "left")
        .groupBy("cohort_month", "segment")
        .agg(
            F.sum("n").cast("bigint").alias("cohort_n"),
            _sum_money("o").alias("original_acv"),
            _sum_money("r").alias("retained_acv"),
        )
        .withColumn("nrr", nrr_ratio(F.col("retained_acv"), F.col("original_acv")))
    )


def missing_invoice_periods(expected: DataFrame, invoices: DataFrame) -> DataFrame:
    """Expected billing months with no invoice of that contract and month, whatever its amount."""
    billed = invoices.select("contract_id", "period_month").distinct()
    return gathered(expected, "contract_id", "period_month").join(billed, ["contract_id", "period_month"], "left_anti").select(
        "contract_id", "account_id", "status", "period_month", "expected_amount"
    )


def top_billed_accounts(dedup: DataFrame, n: int = 20) -> DataFrame:
    """The n accounts with the most billed revenue (exact sums; top-n without a global sort)."""
    return (
        dedup.groupBy("account_id")
        .agg(to_money(F.sum("amount")).alias("billed_amount"))
        .orderBy(F.col("billed_amount").desc(), F.col("account_id"))
        .limit(n)
    )


def billed_accounts_per_month_approx(invoices: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct accounts billed per month from mergeable HLL sketches.

    With 2^14 buckets the standard error is under 1%; below about a thousand
    accounts the sketch keeps exact coupons, so small months are exact.
    """
    return invoices.groupBy("period_month").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("account_id", lg_config_k)).cast("bigint").alias("approx_accounts")
    )


def invoice_amount_quantiles(dedup: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of bill amounts per month (rank error 1/accuracy)."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return dedup.groupBy("period_month").agg(q.alias("_q")).select(
        "period_month",
        F.col("_q")[0].cast(MONEY).alias("p50"),
        F.col("_q")[1].cast(MONEY).alias("p90"),
        F.col("_q")[2].cast(MONEY).alias("p99"),
    )


def excess_approvals(commission_expected: DataFrame, billing: DataFrame, commission_adjustments: DataFrame,
                     billing_adjustments: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Approvals larger than the variance they explain, by more than the tolerance.

    A commission approval explains the payout's excess over plan (never less
    than 0); a billing credit explains the contract's shortfall before credits.
    Approvals naming an entity the audit cannot price (unknown commission or
    contract) explain nothing. Such approvals are not leaks today, but they can
    hide one later, or record a credit that was never applied to a bill.
    """
    tolerance = F.lit(cfg.tolerance).cast(MONEY)

    def register(approvals: DataFrame, key: str, priced: DataFrame, explained: F.Column, name: str) -> DataFrame:
        totals = approvals.groupBy(key).agg(F.sum("adjustment_amount").alias("approved_amount"))
        joined = totals.join(priced.select(key, explained.alias("_explained")), key, "left")
        explained_amount = F.greatest(F.coalesce(F.col("_explained"), _zero()), _zero())
        return joined.select(
            F.lit(name).alias("register"),
            F.col(key).alias("entity_id"),
            to_money("approved_amount").alias("approved_amount"),
            to_money(explained_amount).alias("explained_amount"),
            to_money(F.col("approved_amount") - explained_amount).alias("excess_amount"),
        ).where(F.col("excess_amount") > tolerance)

    commissions = register(commission_adjustments, "commission_id", commission_expected, F.col("raw_variance"),
                           "commission_adjustments")
    credits = register(billing_adjustments, "contract_id", billing,
                       F.col("amount_expected") - F.col("amount_billed"), "billing_adjustments")
    return commissions.unionByName(credits)


def segment_leak_exposure(by_account: DataFrame, accounts: DataFrame) -> DataFrame:
    """Findings per customer segment (as stored; NULL for unknown accounts) and impact class.

    Built on the per-account exposure, so each account, the hot one included,
    enters the join with accounts as a single row.
    """
    return (
        by_account.join(accounts.select("account_id", "segment"), "account_id", "left")
        .groupBy("segment")
        .agg(
            F.count(F.lit(1)).alias("accounts_with_findings"),
            F.sum("leak_count").cast("bigint").alias("leak_count"),
            _sum_money("recoverable_cash").alias("recoverable_cash"),
            _sum_money("overstated_revenue").alias("overstated_revenue"),
            _sum_money("revenue_at_risk").alias("revenue_at_risk"),
        )
    )


def deal_to_cash(opportunities: DataFrame, contracts: DataFrame, invoices: DataFrame, commissions: DataFrame) -> DataFrame:
    """Per deal what was sold, contracted, billed and paid as commission; ``invoices`` are without duplicate bills.

    A deal appears if it is won or any contract or commission names it, known or not. Each
    source is summed on its own before the sums meet, so none multiplies another's rows.
    """
    original = F.col("renewal_of").isNull()
    sold = opportunities.where("is_won").select("opportunity_id", "is_won", F.col("amount").alias("sold_amount"))
    contracted = contracts.groupBy("opportunity_id").agg(
        F.count(F.when(original, 1)).alias("contract_count"), F.sum(F.when(original, F.col("acv"))).alias("contracted_acv")
    )
    bills = invoices.groupBy("contract_id").agg(F.count(F.lit(1)).alias("invoice_count"), F.sum("amount").alias("billed_amount"))
    billed = contracts.select("contract_id", "opportunity_id").join(bills, "contract_id").drop("contract_id")
    paid = commissions.groupBy("opportunity_id").agg(
        F.count(F.lit(1)).alias("commission_count"), F.sum("commission_amount").alias("commission_paid")
    )
    parts = sold
    for part in (contracted, billed, paid):
        parts = parts.unionByName(part, allowMissingColumns=True)
    count = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name)
    money = lambda name: F.sum(name).cast(MONEY).alias(name)
    return parts.groupBy("opportunity_id").agg(
        F.coalesce(F.max("is_won"), F.lit(False)).alias("is_won"), money("sold_amount"),
        count("contract_count"), money("contracted_acv"), count("invoice_count"), money("billed_amount"),
        count("commission_count"), money("commission_paid"),
    )


def acv_bridge_by_month(contracts: DataFrame, roots: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Started, expanded, contracted and ended value between each month's opening and closing ACV.

    Contracts of one renewal chain are one customer relation. A contract's value at a month end
    is that month's closing and the next one's opening, so one aggregate compares both days.
    """
    window_first, window_last = month_start(lit_date(cfg.history_start)), month_start(lit_date(cfg.as_of))
    first = F.greatest(month_start("start_date"), F.add_months(window_first, -1))
    last = F.least(F.add_months(month_start("end_date"), -1), window_last)
    in_force = contracts.where(first <= last).join(roots.select("contract_id", "root_contract_id"), "contract_id", "left").select(
        F.coalesce("root_contract_id", "contract_id").alias("relation"), "acv",
        F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("day"),
    )
    both_days = F.array(
        F.struct(F.col("day").alias("month"), F.lit(None).cast(MONEY).alias("opening"), F.col("acv").alias("closing")),
        F.struct(F.add_months("day", 1).alias("month"), F.col("acv").alias("opening"), F.lit(None).cast(MONEY).alias("closing")),
    )
    relations = in_force.select("relation", F.inline(both_days)).groupBy("relation", "month").agg(
        F.sum("opening").alias("opening"), F.sum("closing").alias("closing")
    )
    change = F.col("closing") - F.col("opening")
    moves = {
        "opening_acv": F.col("opening"),
        "started_acv": F.when(F.col("opening").isNull(), F.col("closing")),
        "expansion_acv": F.when(change > 0, change),
        "contraction_acv": F.when(change < 0, -change),
        "ended_acv": F.when(F.col("closing").isNull(), F.col("opening")),
        "closing_acv": F.col("closing"),
    }
    totals = relations.groupBy("month").agg(*[F.sum(value).alias(name) for name, value in moves.items()])
    return F.broadcast(_report_months(contracts.sparkSession, cfg)).join(totals, "month", "left").select(
        "month", *[F.coalesce(F.col(name), F.lit(0)).cast(MONEY).alias(name) for name in moves]
    )
