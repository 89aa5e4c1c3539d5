"""Scored audits: plant labelled leaks into a clean base and measure the detectors.

1. ``clean_base`` derives, from any canonical tables, a base on which no
   detector fires: deals with a known rep, plan and lead and no stalled
   current stage, invoices from the contracts' own schedule, commissions from
   the plan rate, and empty approval registers.
2. ``plant_all`` plants the six leak types and the two approved look-alikes
   with disjoint targets, and collects the ledger of what was planted. Payouts
   and contracts on which a fault could not show stay unchanged and are listed.
3. The planted tables and the ledger are written once to the shared
   checkpoint folder and read back, so every scoring query reuses them
   instead of repeating the whole injection lineage.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leakaudit import config as C
from leakaudit.config import DEFAULT_CONFIG, AuditConfig
from leakaudit.functions import day_diff, lit_date, money_lit, sampled, to_money
from leakaudit.operators import inject, reconcile, reports, schedules
from leakaudit.operators.detectors import nrr_decay
from leakaudit.operators.staging import StagedTables
from leakaudit.plans.audit import Audit
from leakaudit.schemas import LEDGER_TABLE, SOURCE_TABLES, columns
from leakaudit.session import fresh_dir
from leakaudit.sources import files
from leakaudit.sources.tables import PathTables, SourceTables, empty_like, table_path


class CalibrationError(AssertionError):
    """A scored audit found a false positive or negative it must not have."""


def priced_floor(cfg: AuditConfig) -> Decimal:
    """Smallest commission or monthly bill that gets a fault.

    Ten times the tolerance: the smallest planted change (a 10% cut of two
    bills, a 20% uplift, a 30% overpayment) then stays above the tolerance
    even after the rounding drift of prorated billing.
    """
    return cfg.tolerance * 10


def _as_is(df: DataFrame, name: str) -> DataFrame:
    return df


def clean_base(
    raw: Mapping[str, DataFrame], cfg: AuditConfig = DEFAULT_CONFIG, materialize: Callable = _as_is
) -> dict[str, DataFrame]:
    """A fault-free base in the raw layout derived from the given tables.

    The bills of a contract are in one partition, and so is the history of a deal.

    ``materialize(df, name)`` may store what is read more than once (the kept
    deals and most base tables) and return it read back.
    """
    staged = StagedTables(raw)
    plans = raw["commission_plans"]
    reps = raw["reps"].join(plans.select("commission_plan_id"), "commission_plan_id", "left_semi")
    rates = reps.select("rep_id", "commission_plan_id").join(
        F.broadcast(plans.select("commission_plan_id", "commission_rate")), "commission_plan_id"
    )
    history = raw["opportunity_stage_history"].select(*columns("opportunity_stage_history"))
    stage_known = F.col("stage").isNotNull() & ~F.col("stage").isin(*C.CLOSED_STAGES)
    current = (
        reconcile.gathered(history.where(F.col("exited_at").isNull()), "opportunity_id")
        .distinct()
        .groupBy("opportunity_id")
        .agg(F.count(F.lit(1)).alias("_n_current"), F.max(stage_known).alias("_open_stage"), F.max("entered_at").alias("_entered"))
    )
    known_leads = raw["leads"].select("lead_id").distinct().withColumn("_lead_ok", F.lit(True))
    deals = (
        staged["opportunities"]
        .where(F.col("amount").isNotNull() & F.col("is_closed").isNotNull() & F.col("is_won").isNotNull())
        .join(rates, "rep_id")
        .join(known_leads, "lead_id", "left")
        .join(current, "opportunity_id", "left")
    )
    lead_ok = F.coalesce(F.col("_lead_ok"), F.lit(False))
    open_ok = (
        (F.col("_n_current") == 1)
        & F.col("_open_stage")
        & (day_diff("_entered", lit_date(cfg.as_of)) <= cfg.stall_days)
    )
    keep = (
        (~F.col("is_won") | (lead_ok & F.col("commission_rate").isNotNull()))
        & (F.col("is_closed") | F.coalesce(open_ok, F.lit(False)))
    )
    kept_ids = materialize(deals.where(keep).select("opportunity_id").distinct(), "kept_deals")
    opportunities = materialize(
        raw["opportunities"].join(kept_ids, "opportunity_id", "left_semi").select(*columns("opportunities")), "opportunities"
    )
    contracts = materialize(
        raw["contracts"]
        .join(kept_ids, "opportunity_id", "left_semi")
        .where(F.col("acv").isNotNull())
        .select(*columns("contracts")),
        "contracts",
    )
    reps = materialize(reps.select(*columns("reps")), "reps")
    clean = StagedTables({"opportunities": opportunities, "contracts": contracts, "reps": reps, "commission_plans": plans})
    bills = schedules.invoice_schedule(clean["contracts"], cfg)
    by_contract = reconcile.gathered(clean["contracts"], "contract_id", counted=bills)  # cheaper to move than their bills
    accrued = schedules.commission_accrual(clean["opportunities"], clean["reps"], clean["commission_plans"], clean["contracts"])
    return {
        "commission_plans": plans,
        "reps": reps,
        "accounts": raw["accounts"],
        "leads": raw["leads"],
        "opportunities": opportunities,
        # An inner join, as Spark would move a semi join before the shuffle and need a second one for it.
        "opportunity_stage_history": reconcile.gathered(history, "opportunity_id")
        .join(kept_ids, "opportunity_id")
        .select(*columns("opportunity_stage_history")),
        "contracts": contracts,
        "invoices": schedules.invoice_schedule(by_contract, cfg),
        "commissions": materialize(accrued.select(*columns("commissions")), "commissions"),
        "commission_adjustments": empty_like(raw["commission_adjustments"]),
        "billing_adjustments": empty_like(raw["billing_adjustments"]),
    }


def shows_billing_faults(cfg: AuditConfig = DEFAULT_CONFIG) -> Column:
    """Contracts with monthly bills above the floor that an audit still expects to be billed if they are Active."""
    ended = (F.col("status") == "Active") & (F.col("end_date") <= lit_date(cfg.as_of))
    return F.coalesce(to_money(F.col("acv") / 12) >= money_lit(priced_floor(cfg)), F.lit(False)) & ~F.coalesce(ended, F.lit(False))


def skipped_targets(commissions: DataFrame, positions: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Payouts and contracts that were sampled for a fault or look-alike which no audit could see."""
    sampled_payouts = inject.overpay_targets() | sampled("uplift", "opportunity_id", inject.UPLIFT_RATE)
    big = F.coalesce(F.col("commission_amount") >= money_lit(priced_floor(cfg)), F.lit(False))
    payouts = commissions.where(sampled_payouts & ~big).select(
        F.lit("commission").alias("entity_type"), F.col("commission_id").alias("entity_id"), F.col("commission_amount").alias("amount")
    )
    chosen = F.col("fault").isNotNull()
    latest = F.col("from_end") == 1  # every contract with bills has such a row
    contracts = positions.where(latest & chosen & ~shows_billing_faults(cfg)).select(F.lit("contract"), "contract_id", "acv").distinct()
    return payouts.unionAll(contracts)


def plant_all(
    base: Mapping[str, DataFrame], cfg: AuditConfig = DEFAULT_CONFIG, materialize: Callable = _as_is
) -> tuple[dict[str, DataFrame], DataFrame, DataFrame]:
    """Plant every leak type and look-alike; returns the planted tables, the ledger and the targets left out.

    The base must be partitioned as ``clean_base`` returns it, or planting shuffles it again.
    The invoice plantings are projections of one table of invoice positions
    over the clean base, which ``materialize`` may store once.
    """
    marked = materialize(inject.invoice_positions(base["contracts"], base["invoices"], gather=False), "invoice_positions")
    skipped = skipped_targets(base["commissions"], marked, cfg)
    positions = marked.withColumn("fault", F.when(F.col("fault").isNotNull() & shows_billing_faults(cfg), F.col("fault")))
    least = priced_floor(cfg)
    overpaid = inject.plant_commission_overpayments(base["commissions"], least=least)
    uplifted = inject.plant_approved_uplifts(overpaid.table, least=least)
    gaps = inject.plant_attribution_gaps(base["opportunities"])
    stalls = inject.plant_stalled_deals(base["opportunity_stage_history"], gaps.table, cfg, gather=False)
    silent, underbilled = inject.plant_silent_churn(positions), inject.plant_under_billing(positions)
    credited, duplicated = inject.plant_approved_credits(positions), inject.plant_duplicate_invoices(positions)
    decay = nrr_decay(reconcile.cohort_retention(StagedTables(base)["contracts"], cfg), cfg)
    ledger = inject.ground_truth_ledger(
        [overpaid.rows, gaps.rows, stalls.rows, silent.rows, underbilled.rows, duplicated.rows,
         inject.cohort_ledger_rows(decay)]
    )
    tables = dict(base)
    tables.update(
        commissions=uplifted.table,
        commission_adjustments=uplifted.rows.select(*columns("commission_adjustments")),
        opportunities=gaps.table,
        opportunity_stage_history=stalls.table,
        invoices=duplicated.table,
        billing_adjustments=credited.rows.select(*columns("billing_adjustments")),
    )
    return tables, ledger, skipped


BASE_DERIVED = ("reps", "contracts")
PLANTED = ("commissions", "commission_adjustments", "opportunities", "opportunity_stage_history", "invoices",
           "billing_adjustments")


@dataclass
class LabelledDataset:
    """Planted tables and their ledger; unchanged tables are read where they already are."""

    spark: SparkSession
    paths: dict[str, str]
    cfg: AuditConfig = DEFAULT_CONFIG

    @property
    def tables(self) -> PathTables:
        return PathTables(self.spark, {n: self.paths[n] for n in SOURCE_TABLES})

    @property
    def ledger(self) -> DataFrame:
        return PathTables(self.spark, self.paths)[LEDGER_TABLE]

    @property
    def skipped(self) -> DataFrame:
        return self.spark.read.parquet(self.paths["skipped_targets"])

    def audit(self, empty_registers: bool = False) -> Audit:
        tables: dict[str, DataFrame] = dict(self.tables.items())
        if empty_registers:
            for name in ("commission_adjustments", "billing_adjustments"):
                tables[name] = empty_like(tables[name])
        return Audit(tables, self.cfg, ledger=self.ledger)


_DATASETS: dict[tuple, LabelledDataset] = {}


def build_labelled_dataset(spark: SparkSession, source_dir: str, cfg: AuditConfig = DEFAULT_CONFIG,
                           folder: str | None = None) -> LabelledDataset:
    """Derive a clean base, plant it, and write what changed: base tables, planted tables, ledger.

    The base's bills and stage history are read once, by their planting, and therefore not written before it.

    Tables that a step leaves as they are (plans, accounts, leads, and after
    planting reps and contracts) are not copied; the dataset reads them from
    where they already are.
    """
    folder = folder or fresh_dir(spark, "planted")
    raw = SourceTables(spark, source_dir)
    paths = {name: table_path(source_dir, name) for name in SOURCE_TABLES}

    def materialize(df: DataFrame, name: str) -> DataFrame:
        path = f"{folder}/_base/{name}.parquet"
        df.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    base = clean_base(raw, cfg, materialize)
    for name in BASE_DERIVED:
        paths[name] = f"{folder}/_base/{name}.parquet"
    tables, ledger, skipped = plant_all(base, cfg, materialize)
    for name in PLANTED:
        paths[name] = f"{folder}/{name}.parquet"
        tables[name].select(*columns(name)).write.mode("overwrite").parquet(paths[name])
    paths[LEDGER_TABLE] = f"{folder}/{LEDGER_TABLE}.parquet"
    ledger.write.mode("overwrite").parquet(paths[LEDGER_TABLE])
    paths["skipped_targets"] = f"{folder}/skipped_targets.parquet"
    skipped.write.mode("overwrite").parquet(paths["skipped_targets"])
    return LabelledDataset(spark, paths, cfg)


def labelled_dataset(spark: SparkSession, source_dir: str, cfg: AuditConfig = DEFAULT_CONFIG) -> LabelledDataset:
    """The planted dataset of a source folder, built once per application and state of the files."""
    state = tuple(files.modified(spark, table_path(source_dir, name)) for name in SOURCE_TABLES)
    key = (spark.sparkContext.applicationId, source_dir, cfg, state)
    if key not in _DATASETS:
        _DATASETS[key] = build_labelled_dataset(spark, source_dir, cfg)
    return _DATASETS[key]


def _rows(df: DataFrame) -> dict[str, dict]:
    return {r["leak_type"]: r.asDict() for r in df.collect()}


def require_perfect(calibration: DataFrame) -> None:
    """Raise unless every leak type has no false positive and no false negative."""
    failing = _rows(reports.calibration_failures(calibration))
    if failing:
        raise CalibrationError(f"detectors disagree with the ledger: {failing}")


def require_negative_control(calibration: DataFrame, lookalikes: Mapping[str, int]) -> None:
    """Raise unless the emptied registers turn exactly the look-alikes into false positives."""
    rows = _rows(calibration)
    for leak_type in C.ENTITY_LEAK_TYPES:
        row = rows.get(leak_type, {"false_positives": 0, "false_negatives": 0})
        expected_fp = lookalikes.get(leak_type, 0)
        if row["false_negatives"] != 0 or row["false_positives"] != expected_fp:
            raise CalibrationError(
                f"{leak_type}: expected {expected_fp} false positives and none missed, got {row}"
            )


def lookalike_counts(dataset: LabelledDataset) -> dict[str, int]:
    tables = dataset.tables
    return {
        C.COMMISSION_OVERPAYMENT: tables["commission_adjustments"].select("commission_id").distinct().count(),
        C.UNDER_BILLING: tables["billing_adjustments"].select("contract_id").distinct().count(),
    }
