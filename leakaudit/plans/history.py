"""The scorecard recomputed at past month ends, on the records that existed then.

For a past audit date t every table is cut back to what had been recorded by
t: invoices issued, payouts paid and approvals given by t, deals created by t
(still open if they closed later), stage rows entered by t (still current if
they were exited later), and contracts started by t, which count as Active
while in term. The audit then runs as of t.
"""

from __future__ import annotations

import calendar
from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leakaudit import config as C
from leakaudit.config import DEFAULT_CONFIG, AuditConfig
from leakaudit.functions import lit_date, month_diff, to_money
from leakaudit.operators import reconcile as R
from leakaudit.operators.staging import StagedTables
from leakaudit.plans.audit import Audit
from leakaudit.schemas import MONEY, columns
from leakaudit.session import fresh_dir
from leakaudit.sources.tables import empty_like


def month_ends(first: date, last: date) -> list[date]:
    """Month ends from the month of first through the month of last."""
    out, year, month = [], first.year, first.month
    while (year, month) <= (last.year, last.month):
        out.append(date(year, month, calendar.monthrange(year, month)[1]))
        year, month = (year + 1, 1) if month == 12 else (year, month + 1)
    return out


def snapshot_at(raw: Mapping[str, DataFrame], t: date) -> dict[str, DataFrame]:
    """The raw tables as they stood at the end of day t."""
    at = lit_date(t)
    opps = raw["opportunities"].where(F.col("created_date") <= at)
    closed_later = F.col("close_date").isNull() | (F.col("close_date") > at)
    opps = opps.select(
        *[
            F.when(closed_later, F.lit(None).cast("date")).otherwise(F.col(c)).alias(c) if c == "close_date"
            else F.when(closed_later, F.lit(0)).otherwise(F.col(c)).alias(c) if c in ("is_closed", "is_won")
            else F.col(c)
            for c in columns("opportunities")
        ]
    )
    history = raw["opportunity_stage_history"].where(F.col("entered_at") <= at).withColumn(
        "exited_at", F.when(F.col("exited_at") <= at, F.col("exited_at"))
    )
    in_term = F.col("end_date") > at
    contracts = raw["contracts"].where(F.col("start_date") <= at).withColumn(
        "status",
        F.when(in_term & F.col("status").isin("Renewed", "Churned"), F.lit("Active")).otherwise(F.col("status")),
    )
    return {
        "commission_plans": raw["commission_plans"],
        "reps": raw["reps"],
        "accounts": raw["accounts"],
        "leads": raw["leads"].where(F.col("created_date") <= at),
        "opportunities": opps,
        "opportunity_stage_history": history,
        "contracts": contracts,
        "invoices": raw["invoices"].where(F.col("invoice_date") <= at),
        "commissions": raw["commissions"].where(F.col("paid_date") <= at),
        "commission_adjustments": raw["commission_adjustments"].where(F.col("approved_date") <= at),
        "billing_adjustments": raw["billing_adjustments"].where(F.col("approved_date") <= at),
    }


def leak_summary_by_as_of(
    raw: Mapping[str, DataFrame], cfg: AuditConfig = DEFAULT_CONFIG, out_dir: str | None = None
) -> DataFrame:
    """One scorecard per month end, running the full audit on each month's snapshot.

    This is the literal definition; ``leak_summary_over_time`` computes the same
    rows in one pass and is what the job runs. Each month end is its own audit job; its six rows land in their own
    ``as_of`` partition of ``out_dir``, replacing that partition on a rerun, so
    a stopped run resumes without doubled rows and the plans stay small.
    """
    spark = next(iter(raw.values())).sparkSession
    out_dir = out_dir or fresh_dir(spark, "leak-summary-by-as-of")
    for t in month_ends(cfg.history_start, cfg.as_of):
        summary = Audit(snapshot_at(raw, t), cfg.at(t)).leak_summary
        (
            summary.select(lit_date(t).alias("as_of"), "*")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("as_of")
            .parquet(out_dir)
        )
    return (
        spark.read.parquet(out_dir)
        .select(F.col("as_of").cast("date"), "leak_type", "impact_class", "leak_count", "euro_impact")
        .orderBy("as_of", "impact_class", "leak_type")
    )


# Single pass over all report dates.
#
# Every table is read once. Facts that only ever become true (a bill repeating a
# lower id) hold from a date on. Facts that depend on the report date (billing
# totals, approval totals, stage ages, lead existence) expand each candidate
# entity into the report dates, at most one row per date, and carry running
# totals with a window per entity. Report dates are in ascending order.


def _at_each(df: DataFrame, dates: list[date]) -> DataFrame:
    """Each row once per report date, with the date as column ``t``."""
    return df.withColumn("t", F.explode(F.array(*[lit_date(t) for t in dates])))


def _first_seen(recorded, dates: list[date]) -> F.Column:
    """The first report date that sees what was recorded on a day; NULL if none does."""
    recorded = F.col(recorded) if isinstance(recorded, str) else recorded
    out = F.lit(None).cast("date")
    for t in reversed(dates):
        out = F.when(recorded <= lit_date(t), lit_date(t)).otherwise(out)
    return out


def _found(leak_type: str, entity: str, impact) -> list:
    return ["t", F.lit(leak_type).alias("leak_type"), F.col(entity).alias("entity_id"), impact.alias("euro_impact")]


def _duplicate_bills(raw: Mapping[str, DataFrame]) -> DataFrame:
    """(invoice_id, amount, flag_date) of bills repeating a lower id, with the day each is first known to.

    That is the later of its own date and the earliest date among the lower ids of its group.
    """
    lower = Window.partitionBy(*R.BILL_GROUP).orderBy("invoice_id", "invoice_date", "account_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    lower_first = F.min("invoice_date").over(lower)
    return R.distinct_invoices(raw["invoices"]).select(
        "invoice_id", "amount", F.when(lower_first.isNotNull(), F.greatest(F.col("invoice_date"), lower_first)).alias("flag_date")
    ).where(F.col("flag_date").isNotNull())


def _duplicate_totals(raw: Mapping[str, DataFrame], dates: list[date]) -> DataFrame:
    """(t, leak_type, leak_count, euro_impact) of repeated bills, counted once and cumulated over the report dates."""
    firsts = _duplicate_bills(raw).groupBy(_first_seen("flag_date", dates).alias("t")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s")
    )
    running = Window.partitionBy("leak_type").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    return (
        F.broadcast(_at_each(raw["invoices"].sparkSession.range(1), dates).select("t")).join(firsts, "t", "left")
        .withColumn("leak_type", F.lit(C.DUPLICATE_REVENUE))
        .select("t", "leak_type", F.sum(F.coalesce("n", F.lit(0))).over(running).alias("leak_count"),
                F.sum("s").over(running).alias("euro_impact"))
    )


def _commission_rows(staged: Mapping[str, DataFrame], cfg: AuditConfig, dates: list[date]) -> DataFrame:
    """Findings (t, leak_type, entity_id, euro_impact) per commission overpaid at t; approvals count from their date."""
    expected = R.commission_expected(
        staged["commissions"], staged["opportunities"], staged["reps"], staged["commission_plans"],
        empty_like(staged["commission_adjustments"]),
    )
    recorded = staged["commissions"].select("commission_id", "opportunity_id", "paid_date").join(
        staged["opportunities"].select("opportunity_id", "created_date"), "opportunity_id"
    ).select("commission_id", F.greatest("paid_date", "created_date").alias("seen"))
    approvals = staged["commission_adjustments"]
    negative = approvals.where(F.col("adjustment_amount") < 0).select("commission_id").distinct()
    tolerance = F.lit(cfg.tolerance).cast(MONEY)
    candidates = expected.where(F.col("raw_variance") > tolerance).select("commission_id").unionByName(negative).distinct()
    per_month = approvals.select(
        "commission_id", _first_seen("approved_date", dates).alias("t"), "adjustment_amount"
    ).groupBy("commission_id", "t").agg(F.sum("adjustment_amount").alias("approved"))
    grid = _at_each(
        expected.join(candidates, "commission_id", "left_semi").join(recorded, "commission_id"), dates
    ).join(per_month, ["commission_id", "t"], "left")
    running = Window.partitionBy("commission_id").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    product = F.col("opportunity_amount") * F.col("commission_rate")
    approved_t = F.coalesce(F.sum("approved").over(running), F.lit(0).cast(MONEY))
    unexplained = to_money(F.col("commission_paid") - product - approved_t)
    return (
        grid.select("t", "commission_id", "seen", unexplained.alias("unexplained"))
        .where((F.col("seen") <= F.col("t")) & (F.col("unexplained") > tolerance))
        .select(*_found(C.COMMISSION_OVERPAYMENT, "commission_id", F.col("unexplained")))
    )


def _attribution_rows(staged: Mapping[str, DataFrame], cfg: AuditConfig, dates: list[date]) -> DataFrame:
    """Findings per won deal whose lead is missing, or not yet created, at t."""
    leads = staged["leads"].groupBy("lead_id").agg(F.min("created_date").alias("lead_created"))
    won = staged["opportunities"].where(F.col("is_won") & F.col("close_date").isNotNull()).select(
        "opportunity_id", "lead_id", "amount", F.greatest("close_date", "created_date").alias("won_on")
    )
    # Deals without a lead can be any part of the table; they need no join.
    named = won.where(F.col("lead_id").isNotNull()).join(leads, "lead_id", "left").where(
        F.col("lead_created").isNull() | (F.col("lead_created") > F.col("won_on"))
    )
    unnamed = won.where(F.col("lead_id").isNull()).withColumn("lead_created", F.lit(None).cast("date"))
    return (
        _at_each(named.unionByName(unnamed), dates)
        .where((F.col("won_on") <= F.col("t")) & (F.col("lead_created").isNull() | (F.col("lead_created") > F.col("t"))))
        .select(*_found(C.ATTRIBUTION_GAP, "opportunity_id", F.col("amount")))
    )


def _stalled_rows(staged: Mapping[str, DataFrame], cfg: AuditConfig, dates: list[date]) -> DataFrame:
    """Findings per current stage row of an open deal older than ``stall_days`` at t."""
    history = staged["opportunity_stage_history"].repartition("opportunity_id").distinct().where(~F.col("stage").isin(*C.CLOSED_STAGES))
    deals = staged["opportunities"].select("opportunity_id", "created_date", "close_date", "is_closed", "amount")
    rows = history.join(deals, "opportunity_id").where(
        F.col("exited_at").isNull() | (F.datediff("exited_at", "entered_at") > cfg.stall_days)
    )
    open_at_t = F.col("close_date").isNull() | (F.col("close_date") > F.col("t")) | (F.col("is_closed") == F.lit(False))
    current_at_t = (F.col("entered_at") <= F.col("t")) & (F.col("exited_at").isNull() | (F.col("exited_at") > F.col("t")))
    return (
        _at_each(rows, dates)
        .where(
            (F.col("created_date") <= F.col("t")) & open_at_t & current_at_t
            & (F.datediff("t", "entered_at") > cfg.stall_days)
        )
        .select(*_found(C.STALLED_DEAL, "opportunity_id", F.col("amount")))
    )


def _contract_rows(staged: Mapping[str, DataFrame], cfg: AuditConfig, dates: list[date]) -> DataFrame:
    """Findings for under-billing and silent churn of each contract at t.

    Per contract and month: the latest billed month of the bills issued so far,
    the bills counted once per (month, amount) from the first issue of each,
    and the credits approved so far, all as running totals over the months.
    """
    bills = R.distinct_invoices(staged["invoices"])
    groups = bills.groupBy(*R.BILL_GROUP).agg(F.min("invoice_date").alias("first_issued"))
    issued = bills.select("contract_id", _first_seen("invoice_date", dates).alias("t"), "period_month").groupBy(
        "contract_id", "t"
    ).agg(F.max("period_month").alias("last_billed"))
    billed = groups.select("contract_id", _first_seen("first_issued", dates).alias("t"), "amount").groupBy(
        "contract_id", "t"
    ).agg(F.sum("amount").alias("billed"))
    credits = staged["billing_adjustments"].select(
        "contract_id", _first_seen("approved_date", dates).alias("t"), "adjustment_amount"
    ).groupBy("contract_id", "t").agg(F.sum("adjustment_amount").alias("credited"))
    contracts = staged["contracts"].select("contract_id", "start_date", "end_date", "acv", "status")
    # A contract's totals meet it as lists of at most one entry for each date; only then is it repeated for the dates.
    for events, value in ((issued, "last_billed"), (billed, "billed"), (credits, "credited")):
        dated = events.where(F.col("t").isNotNull()).groupBy("contract_id").agg(F.collect_list(F.struct("t", value)).alias(value))
        contracts = contracts.join(dated, "contract_id", "left")
    zero = F.lit(0).cast("decimal(38,2)")
    so_far = lambda value: F.transform(F.filter(value, lambda e: e["t"] <= F.col("t")), lambda e: e[value])
    total = lambda value: F.coalesce(
        F.aggregate(so_far(value), zero, lambda sum_, e: (sum_ + F.coalesce(e, zero)).cast("decimal(38,2)")), zero
    )
    grid = _at_each(contracts, dates).where(F.col("start_date") <= F.col("t")).select(
        "contract_id", "t", "start_date", "end_date", "acv", "status",
        F.array_max(so_far("last_billed")).alias("last_invoice_month"),
        total("billed").alias("amount_billed"),
        total("credited").alias("approved_reduction"),
    )
    in_term = F.col("end_date") > F.col("t")
    status_t = F.when(in_term & F.col("status").isin("Renewed", "Churned"), F.lit("Active")).otherwise(F.col("status"))
    months = month_diff("start_date", F.least("end_date", "t")) + 1
    expected = to_money(F.col("acv") * months.cast("int") / 12)
    churn = (status_t == "Active") & in_term & (F.col("last_invoice_month") < F.date_sub("t", cfg.churn_days))
    gap = expected - F.col("amount_billed") - F.col("approved_reduction")
    tolerance = F.lit(cfg.tolerance).cast(MONEY)
    silent = grid.where(churn).select(*_found(C.SILENT_CHURN, "contract_id", F.col("acv")))
    under_churn = F.coalesce(churn, F.lit(False)) if cfg.include_never_billed else churn
    under = grid.where((gap > tolerance) & ~under_churn).select(
        *_found(C.UNDER_BILLING, "contract_id", to_money(gap))
    )
    return silent.unionByName(under)


def _dated_findings(raw: Mapping[str, DataFrame], cfg: AuditConfig, dates: list[date]) -> DataFrame:
    """All findings but repeated bills at every report date."""
    staged = StagedTables(raw)
    parts = [rows(staged, cfg, dates) for rows in (_commission_rows, _attribution_rows, _stalled_rows, _contract_rows)]
    return reduce(DataFrame.unionByName, parts)


def leak_summary_over_time(raw: Mapping[str, DataFrame], cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """The scorecard at every month end, in one plan that reads each table once.

    Same rows as ``leak_summary_by_as_of`` (one audit per month end), without
    repeating the audit per month.
    """
    dates = month_ends(cfg.history_start, cfg.as_of)
    totals = _dated_findings(raw, cfg, dates).groupBy("t", "leak_type").agg(
        F.count(F.lit(1)).alias("leak_count"), F.sum("euro_impact").alias("euro_impact")
    ).unionByName(_duplicate_totals(raw, dates))
    types = F.array(*[F.struct(F.lit(t).alias("leak_type"), F.lit(c).alias("impact_class")) for t, c, _ in C.LEAK_CATALOG])
    calendar_days = _at_each(raw["invoices"].sparkSession.range(1), dates)
    grid = F.broadcast(calendar_days.select("t", F.explode(types).alias("k")).select("t", "k.leak_type", "k.impact_class"))
    return (
        grid.join(totals, ["t", "leak_type"], "left")
        .select(
            F.col("t").alias("as_of"), "leak_type", "impact_class",
            F.coalesce(F.col("leak_count"), F.lit(0)).cast("bigint").alias("leak_count"),
            to_money("euro_impact").alias("euro_impact"),
        )
        .orderBy("as_of", "impact_class", "leak_type")
    )


def audit_changes(raw: Mapping[str, DataFrame], previous: date, current: date, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Findings that are new, resolved or still open between two audits, each on the records of its day.

    Both audits come from one pass over the tables. An entity counts once for each leak type. Exchanging the two
    dates exchanges new with resolved, and the two amounts.
    """
    dates = sorted({previous, current})
    repeated = _at_each(_duplicate_bills(raw), dates).where(F.col("flag_date") <= F.col("t")).select(*_found(C.DUPLICATE_REVENUE, "invoice_id", F.col("amount")))
    found = _dated_findings(raw, cfg, dates).unionByName(repeated)
    at = lambda t: F.col("t") == lit_date(t)
    entities = found.groupBy("leak_type", "entity_id").agg(
        F.max(at(previous)).alias("before"), F.max(at(current)).alias("now"),
        to_money(F.max(F.when(at(previous), F.col("euro_impact")))).alias("previous_impact"),
        to_money(F.max(F.when(at(current), F.col("euro_impact")))).alias("current_impact"),
    )
    change = F.when(F.col("before") & F.col("now"), "open").when(F.col("now"), "new").otherwise("resolved")
    of_type = lambda i: reduce(lambda out, row: F.when(F.col("leak_type") == row[0], row[i]).otherwise(out), C.LEAK_CATALOG, F.lit(None))
    return entities.select(
        "leak_type", of_type(1).alias("impact_class"), of_type(2).alias("entity_type"), "entity_id", change.alias("change"),
        "previous_impact", "current_impact",
    )
