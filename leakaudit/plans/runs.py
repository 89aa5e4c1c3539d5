"""Jobs that write: plantings, scored audits, the full audit build, publishing and exports.

Output folders live under the session's shared checkpoint folder. Those of
published results (marts, exports, staged sources) are derived from the source
folder, so a rerun adds a new version beside the earlier ones and makes it the
current one.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakaudit import config as C
from leakaudit.config import DEFAULT_CONFIG, AuditConfig
from leakaudit.operators import followup, inject, quality, reports
from leakaudit.operators.detectors import nrr_decay
from leakaudit.operators.reconcile import cohort_retention
from leakaudit.operators.staging import StagedTables
from leakaudit.plans import labelled as L
from leakaudit.plans.audit import Audit
from leakaudit.schemas import SOURCE_SCHEMAS, SOURCE_TABLES, columns
from leakaudit.session import checkpoint_root, fresh_dir
from leakaudit.sources import publish as pub
from leakaudit.sources.exports import map_company
from leakaudit.sources.keyed_table import KeyedTable
from leakaudit.sources.load import load_sources
from leakaudit.sources.tables import SourceTables

MARTS = reports.DETECTORS + ("leak_summary",)
DETECTOR_KEYS = {name: entity for name, (_, entity) in reports.DETECTOR_ENTITIES.items()}


def run_dir(spark: SparkSession, label: str, source_dir: str) -> str:
    """The stable output folder of a job over one source folder."""
    digest = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/leakaudit/{label}/{digest}"


def _counts(spark: SparkSession, rows: list[tuple[str, int]], name_col: str, count_col: str) -> DataFrame:
    return spark.createDataFrame(rows, f"{name_col} string, {count_col} bigint")


def _write_changed(df: DataFrame, label: str) -> str:
    path = fresh_dir(df.sparkSession, label)
    df.write.mode("overwrite").parquet(path)
    return path


# Plantings on the given tables. Each writes its changed table and returns the recorded rows.

def plant_commission_overpayments(spark: SparkSession, source_dir: str) -> DataFrame:
    planted = inject.plant_commission_overpayments(SourceTables(spark, source_dir)["commissions"])
    _write_changed(planted.table, "planted-commissions")
    return planted.rows


def plant_approved_uplifts(spark: SparkSession, source_dir: str) -> DataFrame:
    planted = inject.plant_approved_uplifts(SourceTables(spark, source_dir)["commissions"])
    _write_changed(planted.table, "uplifted-commissions")
    return planted.rows


def plant_attribution_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    planted = inject.plant_attribution_gaps(SourceTables(spark, source_dir)["opportunities"])
    _write_changed(planted.table, "planted-opportunities")
    return planted.rows


def plant_stalled_deals(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = SourceTables(spark, source_dir)
    planted = inject.plant_stalled_deals(raw["opportunity_stage_history"], raw["opportunities"])
    _write_changed(planted.table, "planted-stage-history")
    return planted.rows


def _invoice_positions(raw) -> DataFrame:
    """All invoices with their positions, written once: what follows is a projection of these rows."""
    marked = inject.invoice_positions(raw["contracts"], raw["invoices"])
    return marked.sparkSession.read.parquet(_write_changed(marked, "invoice-positions"))


def plant_silent_churn(spark: SparkSession, source_dir: str) -> DataFrame:
    planted = inject.plant_silent_churn(_invoice_positions(SourceTables(spark, source_dir)))
    _write_changed(planted.table, "planted-invoices")
    return planted.rows


def plant_under_billing(spark: SparkSession, source_dir: str) -> DataFrame:
    planted = inject.plant_under_billing(_invoice_positions(SourceTables(spark, source_dir)))
    _write_changed(planted.table, "planted-invoices")
    return planted.rows


def plant_approved_credits(spark: SparkSession, source_dir: str) -> DataFrame:
    planted = inject.plant_approved_credits(_invoice_positions(SourceTables(spark, source_dir)))
    _write_changed(planted.table, "credited-invoices")
    return planted.rows


def plant_duplicate_invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    planted = inject.plant_duplicate_invoices(_invoice_positions(SourceTables(spark, source_dir)))
    _write_changed(planted.table, "duplicated-invoices")
    return planted.rows


def build_ground_truth_ledger(raw, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every planting's ledger rows, run in order on the given tables, plus the decayed cohorts."""
    overpaid = inject.plant_commission_overpayments(raw["commissions"])
    gaps = inject.plant_attribution_gaps(raw["opportunities"])
    stalls = inject.plant_stalled_deals(raw["opportunity_stage_history"], gaps.table, cfg)
    positions = _invoice_positions(raw)
    plant_invoices = (inject.plant_silent_churn, inject.plant_under_billing, inject.plant_duplicate_invoices)
    decay = nrr_decay(cohort_retention(StagedTables(raw)["contracts"], cfg), cfg)
    return inject.ground_truth_ledger(
        [overpaid.rows, gaps.rows, stalls.rows, *(plant(positions).rows for plant in plant_invoices), inject.cohort_ledger_rows(decay)]
    )


def ground_truth_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    path, _ = pub.publish_table(build_ground_truth_ledger(SourceTables(spark, source_dir)),
                                run_dir(spark, "ledger", source_dir), "ground_truth_leaks")
    return spark.read.parquet(path)


def ledger_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.ledger_totals(ground_truth_ledger(spark, source_dir))


# Scored audits on a planted copy of the given tables.

def _scored(dataset: L.LabelledDataset, empty_registers: bool = False) -> DataFrame:
    """The calibration of an audit, stored so that checking and returning it takes one audit."""
    calibration = dataset.audit(empty_registers).store_shared().calibration()
    return dataset.spark.read.parquet(_write_changed(calibration, "calibration")).orderBy("leak_type")


def labelled_audit_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plant, detect and score; fails when any false positive or negative remains."""
    calibration = _scored(L.labelled_dataset(spark, source_dir))
    L.require_perfect(calibration)
    return calibration


def audit_calibration(spark: SparkSession, source_dir: str) -> DataFrame:
    return _scored(L.labelled_dataset(spark, source_dir))


def skipped_targets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payouts and contracts of the scored audits that got no fault because it could not show."""
    return L.labelled_dataset(spark, source_dir).skipped


def validate_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    ds = L.labelled_dataset(spark, source_dir)
    return reports.count_reconciliation(ds.audit().store_shared().findings, ds.ledger)


def calibration_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    ds = L.labelled_dataset(spark, source_dir)
    return reports.calibration_amounts(ds.audit().store_shared().findings, ds.ledger)


def negative_control_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score with both approval registers emptied; fails unless every look-alike becomes a false positive."""
    ds = L.labelled_dataset(spark, source_dir)
    calibration = _scored(ds, empty_registers=True)
    L.require_negative_control(calibration, L.lookalike_counts(ds))
    return calibration


def calibration_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failing leak types of the negative control, where the look-alikes must fail."""
    ds = L.labelled_dataset(spark, source_dir)
    return reports.calibration_failures(_scored(ds, empty_registers=True))


# The audit build and its publishing steps.

def publish_marts(audit: Audit, root: str) -> list[tuple[str, int]]:
    """Publish the six detector tables and the leak summary (and calibration with a ledger)."""
    marts = {name: getattr(audit, name) for name in MARTS}
    if audit.ledger is not None:
        marts["audit_calibration"] = audit.calibration()
    return [(name, pub.publish_table(df, root, name)[1]) for name, df in marts.items()]


def marts_publish(spark: SparkSession, source_dir: str, views: str | None = None) -> DataFrame:
    """Publish all result tables; with ``views``, catalog views with this prefix then show the new versions."""
    root = run_dir(spark, "marts", source_dir)
    counts = publish_marts(Audit.from_dir(spark, source_dir).store_shared(), root)
    for name, _ in counts if views else []:
        pub.point_view(spark, root, name, f"{views}{name}")
    return _counts(spark, counts, "mart_name", "row_count")


def audit_build(spark: SparkSession, source_dir: str, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Load, stage, reconcile, detect, publish, check and (with a ledger) score.

    Returns the findings read back from the published detector tables. A
    failing quality rule is published, not raised; a calibration failure is
    raised, and only when a ledger is present.
    """
    sources = load_sources(spark, source_dir)
    audit = Audit({t.name: t.loaded for t in sources}, cfg, ledger=SourceTables(spark, source_dir).ledger)
    root = run_dir(spark, "audit", source_dir)
    # What could not be read as declared is not audited, so it is published to be counted and mended.
    for table in sources:
        pub.publish_table(table.quarantined, f"{root}/_quarantine", table.name)
    publish_marts(audit.store_shared(), root)
    pub.publish_table(audit.cohort_retention, root, "cohort_retention")
    published = {name: pub.read_published(spark, root, name) for name in MARTS}
    report = quality.quality_report(
        audit.staged, {n: published[n] for n in reports.DETECTORS}, DETECTOR_KEYS, published["leak_summary"]
    )
    pub.publish_table(report, root, "quality_report")
    if audit.ledger is not None:
        L.require_perfect(pub.read_published(spark, root, "audit_calibration"))
    return reports.findings({n: published[n] for n in reports.DETECTORS})


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check every declared rule, publish the report as a table and return it as published.

    The detectors run once: their results are written, then checked and summed up from there.
    """
    audit = Audit.from_dir(spark, source_dir)
    root = run_dir(spark, "quality", source_dir)
    for name, df in audit.detector_outputs().items():
        pub.publish_table(df, root, name)
    detected = {name: pub.read_published(spark, root, name) for name in reports.DETECTORS}
    report = quality.quality_report(audit.staged, detected, DETECTOR_KEYS, reports.leak_summary(reports.findings(detected)))
    pub.publish_table(report, root, "quality_report")
    return pub.read_published(spark, root, "quality_report")


def report_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Leak summary, cohort retention and (with a ledger) calibration as CSV folders with a header.

    Each report has one folder, which a rerun replaces.
    """
    audit = Audit.from_dir(spark, source_dir)
    root = run_dir(spark, "exports", source_dir)
    report_frames = {"leak_summary": audit.leak_summary, "cohort_retention": audit.cohort_retention}
    if audit.ledger is not None:
        report_frames["audit_calibration"] = audit.calibration()
    counts = [(name, pub.export_csv(df, root, name, single_file=True)[1]) for name, df in report_frames.items()]
    return _counts(spark, counts, "report_name", "row_count")


def sources_csv_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """The canonical tables as CSV with a header in declared column order."""
    raw = SourceTables(spark, source_dir)
    root = run_dir(spark, "csv", source_dir)
    counts = [(name, pub.export_csv(raw[name].select(*columns(name)), root, name)[1]) for name in SOURCE_TABLES]
    return _counts(spark, counts, "table_name", "rows_written")


def staged_sources_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    staged = StagedTables(SourceTables(spark, source_dir))
    root = run_dir(spark, "staged", source_dir)
    counts = [(name, pub.publish_table(staged[name], root, name)[1]) for name in SOURCE_TABLES]
    return _counts(spark, counts, "table_name", "row_count")


def source_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type every table, publish loaded rows and the quarantine, and report the counts."""
    root = run_dir(spark, "loaded", source_dir)
    rows = []
    for table in load_sources(spark, source_dir):
        _, n_loaded = pub.publish_table(table.loaded, root, table.name)
        _, n_bad = pub.publish_table(table.quarantined, f"{root}/_quarantine", table.name)
        rows.append((table.name, n_loaded + n_bad, n_loaded, n_bad))
    return spark.createDataFrame(
        rows, "table_name string, rows_read bigint, rows_loaded bigint, rows_quarantined bigint"
    )


def invoice_batch_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the delivered invoices into an empty target twice; the second merge finds nothing to rewrite."""
    batch = SourceTables(spark, source_dir)["invoices"]
    target = KeyedTable(spark, fresh_dir(spark, "invoice-merge"), SOURCE_SCHEMAS["invoices"], "invoice_id")
    target.merge(batch)
    target.merge(batch)
    return target.read()


# A company's own exports.

def read_exports(spark: SparkSession, source_dir: str) -> list[DataFrame]:
    return [spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet") for name in ("deal_export", "contract_export", "billing_export", "payout_export")]


def export_audit(spark: SparkSession, source_dir: str, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Map the exports of a company to the canonical tables, publish these and the quarantine, and audit them.

    Leads, reps and commission plans are shared with the tables in the same folder.
    """
    tables, quarantined = map_company(*read_exports(spark, source_dir))
    root = run_dir(spark, "mapped-exports", source_dir)
    pub.publish_table(quarantined, root, "_quarantine")
    stored = {name: spark.read.parquet(pub.publish_table(df, root, name)[0]) for name, df in tables.items()}
    shared = SourceTables(spark, source_dir)
    audit = Audit(stored | {name: shared[name] for name in ("leads", "reps", "commission_plans")}, cfg)
    return audit.findings.distinct()



def attribution_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Restore lost lead links where one lead fits, and publish the deals with them."""
    audit, root = Audit.from_dir(spark, source_dir), run_dir(spark, "repaired", source_dir)
    repaired = followup.attribution_repair(audit.attribution_gaps, audit.raw["opportunities"], audit.raw["leads"])
    stored = spark.read.parquet(pub.publish_table(repaired, root, "attribution_repair")[0])
    pub.publish_table(followup.with_restored_leads(audit.raw["opportunities"], stored), root, "opportunities")
    return stored


def correction_run(spark: SparkSession, source_dir: str, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Draft correcting entries, apply them, audit the corrected tables and publish what remains.

    Fails if a repeated bill, an under-billed contract or an overpaid commission remains.
    """
    audit, root = Audit.from_dir(spark, source_dir, cfg), run_dir(spark, "corrected", source_dir)
    entries = spark.read.parquet(pub.publish_table(followup.correction_entries(audit), root, "correction_entries")[0])
    corrected = followup.corrected_tables(audit.raw["invoices"], audit.raw["commissions"], entries, cfg)
    stored = {name: spark.read.parquet(pub.publish_table(df, root, name)[0]) for name, df in corrected.items()}
    pub.publish_table(Audit({**audit.raw, **stored}, cfg).findings, root, "remaining_findings")
    wrong = pub.read_published(spark, root, "remaining_findings").where(F.col("leak_type").isin(C.DUPLICATE_REVENUE, C.UNDER_BILLING, C.COMMISSION_OVERPAYMENT))
    if remaining := wrong.limit(5).collect():
        raise L.CalibrationError(f"the corrections leave findings: {remaining}")
    return entries
