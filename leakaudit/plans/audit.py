"""The audit as one lazy plan: stage, reconcile, detect and score.

``Audit`` exposes every intermediate and result relation as a DataFrame. They
are built on first use and share their inputs, so one Spark action per output
is all that runs.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from leakaudit.config import DEFAULT_CONFIG, AuditConfig
from leakaudit.operators import detectors as D
from leakaudit.operators import reconcile as R
from leakaudit.operators import reports as P
from leakaudit.operators.staging import StagedTables
from leakaudit.session import fresh_dir
from leakaudit.sources.tables import SourceTables


class Audit:
    """Audit of one set of raw tables at one audit date."""

    def __init__(self, raw: Mapping[str, DataFrame], cfg: AuditConfig = DEFAULT_CONFIG, ledger: DataFrame | None = None):
        self.raw = raw
        self.cfg = cfg
        self.ledger = ledger
        self.staged = StagedTables(raw)

    @classmethod
    def from_dir(cls, spark: SparkSession, source_dir: str, cfg: AuditConfig = DEFAULT_CONFIG, fmt: str = "parquet") -> "Audit":
        tables = SourceTables(spark, source_dir, fmt)
        return cls(tables, cfg, ledger=tables.ledger)

    def t(self, name: str) -> DataFrame:
        return self.staged[name]

    def store_shared(self) -> "Audit":
        """Write the relations that several results read, so that each is computed once and survives a lost executor."""
        spark = self.t("invoices").sparkSession
        for name in ("invoices_ranked", "contract_billing_expected", "opportunity_current_stage"):
            path = fresh_dir(spark, name)
            getattr(self, name).write.parquet(path)
            setattr(self, name, spark.read.parquet(path))
        return self

    # Reconciliations.
    @cached_property
    def invoices_ranked(self) -> DataFrame:
        return R.invoices_ranked(self.t("invoices"))

    @cached_property
    def invoices_dedup(self) -> DataFrame:
        return R.first_bills(self.invoices_ranked)

    @cached_property
    def commission_expected(self) -> DataFrame:
        return R.commission_expected(
            self.t("commissions"), self.t("opportunities"), self.t("reps"), self.t("commission_plans"),
            self.t("commission_adjustments"),
        )

    @cached_property
    def contract_billing_expected(self) -> DataFrame:
        return R.billing_against_expected(self.t("contracts"), self.invoices_dedup, self.t("billing_adjustments"), self.cfg)

    @cached_property
    def opportunity_current_stage(self) -> DataFrame:
        return R.opportunity_current_stage(self.t("opportunity_stage_history"), self.cfg)

    @cached_property
    def cohort_retention(self) -> DataFrame:
        return R.cohort_retention(self.t("contracts"), self.cfg)

    # Detectors.
    @cached_property
    def commission_overpayments(self) -> DataFrame:
        return D.commission_overpayments(self.commission_expected, self.cfg)

    @cached_property
    def underbilled_contracts(self) -> DataFrame:
        return D.underbilled_contracts(self.contract_billing_expected, self.cfg)

    @cached_property
    def silent_churn(self) -> DataFrame:
        return D.silent_churn(self.contract_billing_expected, self.cfg)

    @cached_property
    def duplicate_invoices(self) -> DataFrame:
        return D.duplicate_invoices(self.invoices_ranked)

    @cached_property
    def attribution_gaps(self) -> DataFrame:
        return D.attribution_gaps(self.t("opportunities"), self.t("leads"))

    @cached_property
    def stalled_deals(self) -> DataFrame:
        return D.stalled_deals(self.opportunity_current_stage, self.t("opportunities"), self.cfg)

    @cached_property
    def nrr_decay(self) -> DataFrame:
        return D.nrr_decay(self.cohort_retention, self.cfg)

    def detector_outputs(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in P.DETECTORS}

    # Scorecards.
    @cached_property
    def findings(self) -> DataFrame:
        return P.findings(self.detector_outputs())

    @cached_property
    def leak_summary(self) -> DataFrame:
        return P.leak_summary(self.findings)

    @cached_property
    def impact_class_totals(self) -> DataFrame:
        return P.impact_class_totals(self.findings)

    def calibration(self, ledger: DataFrame | None = None) -> DataFrame:
        ledger = ledger if ledger is not None else self.ledger
        if ledger is None:
            raise ValueError("calibration needs a ground-truth ledger")
        return P.audit_calibration(self.findings, ledger)
