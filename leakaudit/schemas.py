"""Declared schemas of the eleven source tables and of the ground-truth ledger.

Types are always declared, never inferred: money is decimal(18,2), rates
decimal(9,4), dates are dates and the 0/1 flags are integers until staging.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(9, 4)
S, D, I = T.StringType(), T.DateType(), T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "commission_plans": _schema(
        ("commission_plan_id", S), ("plan_name", S), ("commission_rate", RATE), ("floor_price", MONEY)
    ),
    "reps": _schema(("rep_id", S), ("rep_name", S), ("region", S), ("commission_plan_id", S), ("hire_date", D)),
    "accounts": _schema(
        ("account_id", S), ("account_name", S), ("industry", S), ("segment", S), ("country", S), ("created_date", D)
    ),
    "leads": _schema(("lead_id", S), ("account_id", S), ("source", S), ("created_date", D), ("status", S)),
    "opportunities": _schema(
        ("opportunity_id", S), ("account_id", S), ("lead_id", S), ("rep_id", S), ("created_date", D),
        ("close_date", D), ("stage", S), ("amount", MONEY), ("is_closed", I), ("is_won", I),
    ),
    "opportunity_stage_history": _schema(
        ("history_id", S), ("opportunity_id", S), ("stage", S), ("entered_at", D), ("exited_at", D)
    ),
    "contracts": _schema(
        ("contract_id", S), ("opportunity_id", S), ("account_id", S), ("renewal_of", S), ("start_date", D),
        ("end_date", D), ("term_months", I), ("acv", MONEY), ("status", S),
    ),
    "invoices": _schema(
        ("invoice_id", S), ("contract_id", S), ("account_id", S), ("invoice_date", D), ("period_month", D),
        ("amount", MONEY),
    ),
    "commissions": _schema(
        ("commission_id", S), ("opportunity_id", S), ("rep_id", S), ("contract_id", S),
        ("commission_amount", MONEY), ("paid_date", D),
    ),
    "commission_adjustments": _schema(
        ("adjustment_id", S), ("commission_id", S), ("adjustment_type", S), ("adjustment_amount", MONEY),
        ("approved_by", S), ("approved_date", D),
    ),
    "billing_adjustments": _schema(
        ("adjustment_id", S), ("contract_id", S), ("adjustment_type", S), ("adjustment_amount", MONEY),
        ("approved_by", S), ("approved_date", D),
    ),
}

SOURCE_TABLES = tuple(SOURCE_SCHEMAS)

# Key column of each source table (its first column).
TABLE_KEYS = {name: schema.fields[0].name for name, schema in SOURCE_SCHEMAS.items()}

LEDGER_TABLE = "ground_truth_leaks"
LEDGER_SCHEMA = _schema(
    ("leak_id", S), ("leak_type", S), ("impact_class", S), ("entity_type", S), ("entity_id", S),
    ("euro_impact", MONEY), ("description", S),
)

# Staged layout: flags become booleans, everything else keeps its raw type.
STAGED_SCHEMAS = dict(SOURCE_SCHEMAS)
STAGED_SCHEMAS["opportunities"] = T.StructType(
    [
        T.StructField(f.name, T.BooleanType() if f.name in ("is_closed", "is_won") else f.dataType, True)
        for f in SOURCE_SCHEMAS["opportunities"].fields
    ]
)


def columns(table: str) -> list[str]:
    return [f.name for f in SOURCE_SCHEMAS[table].fields]
