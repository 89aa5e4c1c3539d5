"""Reconciliations: what each commission, contract and deal should look like.

These are the intermediate relations the leak detectors filter. Each takes
staged DataFrames and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leakaudit.config import DEFAULT_CONFIG, AuditConfig
from leakaudit.functions import day_diff, lit_date, months_inclusive, to_money, year_month
from leakaudit.schemas import MONEY

INVOICE_COLUMNS = ["invoice_id", "contract_id", "account_id", "invoice_date", "period_month", "amount"]
BILL_GROUP = ["contract_id", "period_month", "amount"]
BILL_ORDER = ["invoice_id", "invoice_date", "account_id"]
#: Rows that one task holds while it compares them; this takes about 250 MB.
ROWS_PER_TASK = 500_000


def gathered(df: DataFrame, *keys: str, counted: DataFrame | None = None) -> DataFrame:
    """The rows with equal keys in one partition, in so many partitions that a task's memory doesn't grow with the table.

    ``counted`` may name a table of about as many rows that is cheaper to count.
    """
    tasks = -(-(df if counted is None else counted).count() // ROWS_PER_TASK)
    enough = tasks <= df.sparkSession.sparkContext.defaultParallelism  # Spark leaves a partition for each core
    return df.repartition(*keys) if enough else df.repartition(tasks, *keys)


def distinct_invoices(invoices: DataFrame) -> DataFrame:
    """Invoices with exact repeated rows counted once.

    The rows are first hash-partitioned by contract_id. Every later step on
    invoices (the repeat removal, the duplicate ranking, the per-contract
    billing totals) groups by a superset of contract_id, so the whole chain
    runs on this one shuffle. Invoices that name no contract stay in.
    Repeats are found in the order in which the ranking needs the rows anyway.
    """
    w = Window.partitionBy(*BILL_GROUP).orderBy(*BILL_ORDER)
    repeats_before = F.row_number().over(w) - F.rank().over(w)
    rows = gathered(invoices.select(*INVOICE_COLUMNS), "contract_id").withColumn("_repeats", repeats_before)
    return rows.where(F.col("_repeats") == 0).drop("_repeats")


def invoices_ranked(invoices: DataFrame) -> DataFrame:
    """Number the bills sharing contract, billing month and exact amount.

    ``rn = 1`` is the real bill: the lowest invoice_id in string order.
    invoice_date plays no part.
    """
    w = Window.partitionBy(*BILL_GROUP).orderBy(*BILL_ORDER)
    return distinct_invoices(invoices).withColumn("rn", F.row_number().over(w).cast("bigint"))


def first_bills(ranked: DataFrame) -> DataFrame:
    """The real bills among numbered ones."""
    return ranked.where(F.col("rn") == 1).drop("rn")


def invoices_dedup(invoices: DataFrame) -> DataFrame:
    """Invoices without duplicate bills: per contract, month and amount only the lowest id."""
    return first_bills(invoices_ranked(invoices))


def commission_expected(
    commissions: DataFrame,
    opportunities: DataFrame,
    reps: DataFrame,
    commission_plans: DataFrame,
    commission_adjustments: DataFrame,
) -> DataFrame:
    """Each commission against deal amount x the paying rep's plan rate.

    Approvals are summed per commission before the join, so several approvals
    never fan a commission out. Commissions of an unknown deal, rep or plan
    drop out. The variances use the unrounded product and round once.
    """
    approved = commission_adjustments.groupBy("commission_id").agg(
        F.sum("adjustment_amount").alias("approved_adjustment")
    )
    plans = commission_plans.select("commission_plan_id", "commission_rate")
    product = F.col("opportunity_amount") * F.col("commission_rate")
    approved_or_zero = F.coalesce(F.col("approved_adjustment"), F.lit(0).cast(MONEY))
    return (
        commissions.select("commission_id", "opportunity_id", "rep_id", F.col("commission_amount").alias("commission_paid"))
        .join(opportunities.select("opportunity_id", F.col("amount").alias("opportunity_amount")), "opportunity_id")
        .join(reps.select("rep_id", "commission_plan_id"), "rep_id")
        .join(plans, "commission_plan_id")
        .join(approved, "commission_id", "left")
        .select(
            "commission_id",
            "opportunity_id",
            "rep_id",
            "commission_paid",
            "opportunity_amount",
            "commission_rate",
            to_money(product).alias("commission_expected"),
            to_money(approved_or_zero).alias("approved_adjustment"),
            to_money(F.col("commission_paid") - product).alias("raw_variance"),
            to_money(F.col("commission_paid") - product - approved_or_zero).alias("unexplained_variance"),
        )
    )


def contract_billing_expected(
    contracts: DataFrame,
    invoices: DataFrame,
    billing_adjustments: DataFrame,
    cfg: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Per contract: prorated expectation to the audit date against deduplicated billing."""
    return billing_against_expected(contracts, invoices_dedup(invoices), billing_adjustments, cfg)


def billing_against_expected(
    contracts: DataFrame, bills: DataFrame, billing_adjustments: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """``contract_billing_expected`` of invoices that have no duplicates any more.

    Both end months count, so a completed 12-month contract expects 13 bills;
    the count may be zero or negative for contracts starting later. Billed sum
    and last billed month come from one aggregate over the deduplicated bills.
    """
    billed = bills.groupBy("contract_id").agg(
        F.sum("amount").alias("amount_billed"), F.max("period_month").alias("last_invoice_month")
    )
    approved = billing_adjustments.groupBy("contract_id").agg(F.sum("adjustment_amount").alias("approved_reduction"))
    cap = F.least(F.col("end_date"), lit_date(cfg.as_of))
    months = months_inclusive("start_date", cap).cast("int")
    zero = F.lit(0).cast(MONEY)
    return (
        contracts.select("contract_id", "account_id", "status", "start_date", "end_date", "acv")
        .withColumn("months_expected", months)
        .join(billed, "contract_id", "left")
        .join(approved, "contract_id", "left")
        .select(
            "contract_id",
            "account_id",
            "status",
            "start_date",
            "end_date",
            "acv",
            to_money(F.col("acv") / 12).alias("monthly_amount"),
            F.col("months_expected").cast("bigint").alias("months_expected"),
            to_money(F.col("acv") * F.col("months_expected") / 12).alias("amount_expected"),
            to_money(F.coalesce(F.col("amount_billed"), zero)).alias("amount_billed"),
            to_money(F.coalesce(F.col("approved_reduction"), zero)).alias("approved_reduction"),
            "last_invoice_month",
        )
    )


def opportunity_current_stage(history: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """History rows with no exit, and their age in days at the audit date.

    The closing row of a closed deal is current too. The latest entered_at is
    deliberately not the criterion: a current row may be older than the deal's
    exited rows. Rows are partitioned by deal before the repeat removal, so the
    join with the deals that follows needs no second shuffle.
    """
    return (
        history.where(F.col("exited_at").isNull())
        .repartition("opportunity_id")
        .distinct()
        .select(
            "opportunity_id",
            "stage",
            "entered_at",
            day_diff("entered_at", lit_date(cfg.as_of)).cast("bigint").alias("days_in_stage"),
        )
    )


def retained_rows(contracts: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Original contracts of mature cohorts with the ACV each retains.

    Churned retains nothing; Renewed retains each direct successor's ACV (two
    successors give two rows) or nothing; any other status retains its own ACV.
    """
    originals = (
        contracts.where(F.col("renewal_of").isNull())
        .select("contract_id", "account_id", "acv", "status", year_month("start_date").alias("cohort_month"))
        .where(F.col("cohort_month") <= F.lit(cfg.mature_cohort_month))
    )
    successors = contracts.where(F.col("renewal_of").isNotNull()).select(
        F.col("renewal_of").alias("predecessor_id"), F.col("acv").alias("successor_acv")
    )
    joined = originals.join(
        successors,
        (originals.contract_id == successors.predecessor_id) & (originals.status == F.lit("Renewed")),
        "left",
    )
    zero = F.lit(0).cast(MONEY)
    retained = (
        F.when(F.col("status") == "Churned", zero)
        .when(F.col("status") == "Renewed", F.coalesce(F.col("successor_acv"), zero))
        .otherwise(F.col("acv"))
    )
    return joined.select("cohort_month", "contract_id", "account_id", "acv", retained.alias("retained_acv"))


def nrr_ratio(retained: F.Column, original: F.Column) -> F.Column:
    """round(retained / original, 4) as a double, NULL when original is 0."""
    ratio = F.try_divide(retained.cast("decimal(20,2)"), original.cast("decimal(20,2)"))
    return F.when(original != 0, F.round(ratio, 4)).cast("double")


def cohort_retention(contracts: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Net revenue retention by start-month cohort, for cohorts old enough to renew."""
    return (
        retained_rows(contracts, cfg)
        .groupBy("cohort_month")
        .agg(
            F.count(F.lit(1)).alias("cohort_n"),
            to_money(F.sum("acv")).alias("original_acv"),
            to_money(F.sum("retained_acv")).alias("retained_acv"),
        )
        .withColumn("nrr", nrr_ratio(F.col("retained_acv"), F.col("original_acv")))
    )
