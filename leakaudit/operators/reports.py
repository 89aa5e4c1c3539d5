"""Scorecards and calibration over the detector outputs and the planted-leak ledger."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakaudit import config as C
from leakaudit.functions import to_money

FINDING_COLUMNS = ["leak_type", "impact_class", "entity_type", "entity_id", "euro_impact", "reason_code"]
CALIBRATION_COLUMNS = [
    "leak_type", "planted", "detected", "true_positives", "false_positives", "false_negatives",
    "precision_rate", "recall_rate",
]

# Detector output name -> (leak_type, entity id column).
DETECTOR_ENTITIES = {
    "commission_overpayments": (C.COMMISSION_OVERPAYMENT, "commission_id"),
    "underbilled_contracts": (C.UNDER_BILLING, "contract_id"),
    "silent_churn": (C.SILENT_CHURN, "contract_id"),
    "duplicate_invoices": (C.DUPLICATE_REVENUE, "invoice_id"),
    "attribution_gaps": (C.ATTRIBUTION_GAP, "opportunity_id"),
    "stalled_deals": (C.STALLED_DEAL, "opportunity_id"),
}
DETECTORS = tuple(DETECTOR_ENTITIES)


def leak_catalog(spark: SparkSession) -> DataFrame:
    """The six entity-level leak types with impact class and entity type (fixed, six rows)."""
    return spark.createDataFrame(
        list(C.LEAK_CATALOG), "leak_type string, impact_class string, entity_type string"
    )


def impact_catalog(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(c,) for c in C.IMPACT_CLASSES], "impact_class string")


def findings(detected: Mapping[str, DataFrame]) -> DataFrame:
    """The six detectors stacked as (type, class, entity type, entity id, amount, reason)."""
    catalog = {row[0]: row for row in C.LEAK_CATALOG}
    parts = []
    for name in DETECTORS:
        leak_type, entity_col = DETECTOR_ENTITIES[name]
        _, impact_class, entity_type = catalog[leak_type]
        parts.append(
            detected[name].select(
                F.lit(leak_type).alias("leak_type"),
                F.lit(impact_class).alias("impact_class"),
                F.lit(entity_type).alias("entity_type"),
                F.col(entity_col).cast("string").alias("entity_id"),
                to_money("euro_impact").alias("euro_impact"),
                F.col("reason_code").cast("string").alias("reason_code"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def leak_summary(all_findings: DataFrame) -> DataFrame:
    """Count and euro total per leak type; always six rows, NULL total when none."""
    spark = all_findings.sparkSession
    totals = all_findings.groupBy("leak_type").agg(
        F.count(F.lit(1)).alias("leak_count"), F.sum("euro_impact").alias("euro_impact")
    )
    return (
        F.broadcast(leak_catalog(spark))
        .join(totals, "leak_type", "left")
        .select(
            "leak_type",
            "impact_class",
            F.coalesce(F.col("leak_count"), F.lit(0)).cast("bigint").alias("leak_count"),
            to_money("euro_impact").alias("euro_impact"),
        )
        .orderBy("impact_class", "leak_type")
    )


def impact_class_totals(all_findings: DataFrame) -> DataFrame:
    """Detected money per impact class, always three rows, never added together."""
    spark = all_findings.sparkSession
    totals = all_findings.groupBy("impact_class").agg(
        F.count(F.lit(1)).alias("leak_count"), F.sum("euro_impact").alias("euro_impact")
    )
    return (
        F.broadcast(impact_catalog(spark))
        .join(totals, "impact_class", "left")
        .select(
            "impact_class",
            F.coalesce(F.col("leak_count"), F.lit(0)).cast("bigint").alias("leak_count"),
            to_money("euro_impact").alias("euro_impact"),
        )
        .orderBy("impact_class")
    )


def planted_entities(ledger: DataFrame) -> DataFrame:
    return ledger.where(F.col("leak_type").isin(*C.ENTITY_LEAK_TYPES)).select(
        "leak_type", F.col("entity_id").cast("string").alias("entity_id")
    )


def _rate(numerator, denominator):
    return F.when(denominator > 0, F.round(numerator / denominator, 4)).cast("double")


def audit_calibration(all_findings: DataFrame, ledger: DataFrame) -> DataFrame:
    """Precision and recall per leak type, matching planted and detected entities one by one.

    Only the six entity-level types of the ledger take part; amounts are not
    compared. A type with neither planted nor detected entities has no row.
    """
    planted = planted_entities(ledger).withColumn("_p", F.lit(1))
    detected = all_findings.select("leak_type", "entity_id").withColumn("_d", F.lit(1))
    matched = planted.join(detected, ["leak_type", "entity_id"], "full_outer")
    tp = F.count(F.when(F.col("_p").isNotNull() & F.col("_d").isNotNull(), 1))
    out = matched.groupBy("leak_type").agg(
        F.count("_p").alias("planted"),
        F.count("_d").alias("detected"),
        tp.alias("true_positives"),
        F.count(F.when(F.col("_p").isNull(), 1)).alias("false_positives"),
        F.count(F.when(F.col("_d").isNull(), 1)).alias("false_negatives"),
    )
    return out.select(
        "leak_type",
        "planted",
        "detected",
        "true_positives",
        "false_positives",
        "false_negatives",
        _rate(F.col("true_positives"), F.col("detected")).alias("precision_rate"),
        _rate(F.col("true_positives"), F.col("planted")).alias("recall_rate"),
    ).orderBy("leak_type")


def calibration_failures(calibration: DataFrame) -> DataFrame:
    """Leak types with any false positive or negative; empty means the audit passes."""
    return calibration.where((F.col("false_positives") > 0) | (F.col("false_negatives") > 0))


def calibration_amounts(all_findings: DataFrame, ledger: DataFrame) -> DataFrame:
    """Planted against detected euro impact for every entity both planted and detected."""
    planted = ledger.where(F.col("leak_type").isin(*C.ENTITY_LEAK_TYPES)).select(
        "leak_type", F.col("entity_id").cast("string").alias("entity_id"),
        F.col("euro_impact").alias("planted_impact"),
    )
    detected = all_findings.select("leak_type", "entity_id", F.col("euro_impact").alias("detected_impact"))
    return planted.join(detected, ["leak_type", "entity_id"]).select(
        "leak_type",
        "entity_id",
        to_money("planted_impact").alias("planted_impact"),
        to_money("detected_impact").alias("detected_impact"),
        to_money(F.col("detected_impact") - F.col("planted_impact")).alias("difference"),
    )


def count_reconciliation(all_findings: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per leak type: planted count against detected count and amount; always six rows."""
    spark = all_findings.sparkSession
    planted = planted_entities(ledger).groupBy("leak_type").agg(F.count(F.lit(1)).alias("planted"))
    detected = all_findings.groupBy("leak_type").agg(
        F.count(F.lit(1)).alias("detected"), F.sum("euro_impact").alias("euro_impact")
    )
    out = (
        F.broadcast(leak_catalog(spark).select("leak_type"))
        .join(planted, "leak_type", "left")
        .join(detected, "leak_type", "left")
        .select(
            "leak_type",
            F.coalesce(F.col("planted"), F.lit(0)).cast("bigint").alias("planted"),
            F.coalesce(F.col("detected"), F.lit(0)).cast("bigint").alias("detected"),
            to_money("euro_impact").alias("euro_impact"),
        )
    )
    return out.select(
        "leak_type", "planted", "detected", (F.col("planted") == F.col("detected")).alias("counts_match"),
        "euro_impact",
    ).orderBy("leak_type")


def ledger_totals(ledger: DataFrame) -> DataFrame:
    """Ledger count and amount by leak type, by impact class and overall, in one pass."""
    grouped = ledger.groupingSets([["leak_type"], ["impact_class"], []], "leak_type", "impact_class").agg(
        F.count(F.lit(1)).alias("leak_count"),
        F.sum("euro_impact").alias("euro_impact"),
        F.grouping_id().alias("_gid"),
    )
    # grouping_id bits: leak_type is the high bit, impact_class the low bit.
    grain = F.when(F.col("_gid") == 1, "type").when(F.col("_gid") == 2, "class").otherwise("total")
    label = (
        F.when(F.col("_gid") == 1, F.col("leak_type"))
        .when(F.col("_gid") == 2, F.col("impact_class"))
        .otherwise(F.lit("all"))
    )
    return grouped.select(
        grain.alias("grain"),
        label.alias("label"),
        F.col("leak_count").cast("bigint").alias("leak_count"),
        to_money("euro_impact").alias("euro_impact"),
    )


def approved_exception_totals(commission_adjustments: DataFrame, billing_adjustments: DataFrame) -> DataFrame:
    """Count and amount of finance approvals per register and combined (three rows).

    Every approval counts, whatever its date, type or target.
    """
    def register(df: DataFrame, name: str) -> DataFrame:
        return df.agg(
            F.count(F.lit(1)).alias("exception_count"), F.sum("adjustment_amount").alias("adjustment_amount")
        ).select(F.lit(name).alias("register"), "exception_count", "adjustment_amount")

    per_register = register(commission_adjustments, "commission_adjustments").unionByName(
        register(billing_adjustments, "billing_adjustments")
    )
    total = per_register.agg(
        F.sum("exception_count").alias("exception_count"), F.sum("adjustment_amount").alias("adjustment_amount")
    ).select(F.lit("total").alias("register"), "exception_count", "adjustment_amount")
    return per_register.unionByName(total).select(
        "register",
        F.col("exception_count").cast("bigint").alias("exception_count"),
        to_money("adjustment_amount").alias("adjustment_amount"),
    )
