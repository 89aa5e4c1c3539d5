"""Scored audits: planted leaks are all found, look-alikes never, and only approvals clear them."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from leakaudit import config as C
from leakaudit.config import AuditConfig
from leakaudit.operators import inject, reports
from leakaudit.plans import labelled as L
from leakaudit.plans.audit import Audit
from leakaudit.sources.tables import SourceTables


@pytest.fixture(scope="module")
def dataset(spark, tiny_dir):
    return L.labelled_dataset(spark, tiny_dir)


def test_clean_base_has_no_findings(spark, tiny_dir):
    base = L.clean_base(SourceTables(spark, tiny_dir))
    assert Audit(base).findings.count() == 0


def test_every_planted_leak_found_and_nothing_else(dataset):
    calibration = dataset.audit().calibration()
    rows = {r["leak_type"]: r for r in calibration.collect()}
    assert set(rows) == set(C.ENTITY_LEAK_TYPES)
    for row in rows.values():
        assert row["planted"] == row["detected"] == row["true_positives"] > 0
        assert row["false_positives"] == row["false_negatives"] == 0
        assert row["precision_rate"] == row["recall_rate"] == 1.0
    L.require_perfect(calibration)


def test_amounts_match_the_ledger(dataset):
    amounts = reports.calibration_amounts(dataset.audit().findings, dataset.ledger)
    off = amounts.where(
        (F.col("leak_type") != C.UNDER_BILLING) & (F.col("difference") != 0)
        | (F.col("leak_type") == C.UNDER_BILLING) & (F.abs("difference") > Decimal("0.19"))
    )
    assert off.count() == 0
    assert amounts.count() == dataset.ledger.where(F.col("leak_type") != C.NRR_DECAY).count()


def test_counts_reconcile(dataset):
    counts = reports.count_reconciliation(dataset.audit().findings, dataset.ledger).collect()
    assert len(counts) == 6 and all(r["counts_match"] for r in counts)


def test_negative_control_turns_lookalikes_into_false_positives(dataset):
    calibration = dataset.audit(empty_registers=True).calibration()
    lookalikes = L.lookalike_counts(dataset)
    assert lookalikes[C.COMMISSION_OVERPAYMENT] > 0 and lookalikes[C.UNDER_BILLING] > 0
    L.require_negative_control(calibration, lookalikes)
    failing = {r["leak_type"] for r in reports.calibration_failures(calibration).collect()}
    assert failing == {C.COMMISSION_OVERPAYMENT, C.UNDER_BILLING}


def test_negative_control_check_rejects_a_wrong_count(dataset):
    calibration = dataset.audit(empty_registers=True).calibration()
    with pytest.raises(L.CalibrationError):
        L.require_negative_control(calibration, {C.COMMISSION_OVERPAYMENT: 0})
    with pytest.raises(L.CalibrationError):
        L.require_perfect(calibration)


def test_small_deals_stay_in_the_base_without_faults(spark, tiny_dir):
    cfg = AuditConfig(tolerance=Decimal("100.00"))  # so that many payouts and bills are too small to show a fault
    small = L.build_labelled_dataset(spark, tiny_dir, cfg)
    L.require_perfect(small.audit().calibration())
    L.require_negative_control(small.audit(empty_registers=True).calibration(), L.lookalike_counts(small))
    skipped = {r["entity_type"]: r["n"] for r in small.skipped.groupBy("entity_type").agg(F.count("*").alias("n")).collect()}
    assert skipped["commission"] > 0 and skipped["contract"] > 0
    assert small.tables["commissions"].where(F.col("commission_amount") < 1000).count() > skipped["commission"]
    ledger = small.ledger.where(F.col("leak_type").isin(C.COMMISSION_OVERPAYMENT, C.UNDER_BILLING, C.SILENT_CHURN))
    assert ledger.join(small.skipped, "entity_id", "left_semi").count() == 0


def test_ledger_ids_are_unique(dataset):
    ledger = dataset.ledger
    assert ledger.count() == ledger.select("leak_id").distinct().count()


def test_what_planting_reads_once_is_not_written_before(spark, tiny_dir, tmp_path):
    L.build_labelled_dataset(spark, tiny_dir, folder=str(tmp_path))
    assert (tmp_path / "_base" / "contracts.parquet").exists()
    assert not {"invoices.parquet", "opportunity_stage_history.parquet"} & {p.name for p in (tmp_path / "_base").iterdir()}


def test_contracts_are_chosen_once_for_all_plantings(spark, tiny_dir, tmp_path, capsys):
    raw = SourceTables(spark, tiny_dir)
    inject.invoice_positions(raw["contracts"], raw["invoices"]).write.parquet(str(tmp_path / "positions"))
    positions = spark.read.parquet(str(tmp_path / "positions"))
    for plant in (inject.plant_silent_churn, inject.plant_under_billing, inject.plant_approved_credits, inject.plant_duplicate_invoices):
        for part in plant(positions):
            part.explain()
    plans = capsys.readouterr().out
    assert "md5" in plans
    assert not any(f"({salt}:" in plans or f"({salt}, :" in plans for salt in ("silent", "underbill", "credit"))
