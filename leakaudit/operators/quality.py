"""Declared data-quality rules: uniqueness, required values, vocabularies, references.

Each check returns the offending values. Values compare exactly, so case and
blanks matter. NULLs are ignored by the uniqueness, vocabulary and reference
checks and are exactly what the required-value check reports.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakaudit.schemas import TABLE_KEYS

# Declared vocabularies: (table, column, accepted values).
ACCEPTED_VALUES = (
    ("accounts", "segment", ("SMB", "Mid-Market", "Enterprise")),
    ("leads", "status", ("Converted", "Open", "Disqualified")),
    ("opportunities", "stage", ("Prospecting", "Qualification", "Proposal", "Negotiation", "Closed Won", "Closed Lost")),
    ("contracts", "status", ("Active", "Churned", "Renewed")),
)

# Declared references: (child table, column, parent table); the parent column has the same name.
# lead_id is deliberately not checked: a broken lead link is an attribution gap, a finding.
RELATIONSHIPS = (
    ("reps", "commission_plan_id", "commission_plans"),
    ("opportunities", "account_id", "accounts"),
    ("opportunities", "rep_id", "reps"),
    ("opportunity_stage_history", "opportunity_id", "opportunities"),
    ("contracts", "opportunity_id", "opportunities"),
    ("invoices", "contract_id", "contracts"),
    ("commissions", "opportunity_id", "opportunities"),
    ("commission_adjustments", "commission_id", "commissions"),
    ("billing_adjustments", "contract_id", "contracts"),
)


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Values occurring in more than one row (exact repeats included), with their count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose value is NULL ('' is a value)."""
    return df.where(F.col(column).isNull())


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Distinct values outside the vocabulary, with the number of rows holding each."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def check_relationships(child: DataFrame, column: str, parent: DataFrame, key: str | None = None) -> DataFrame:
    """Distinct child values naming no parent row, with the number of child rows holding each.

    Child values are aggregated before the anti-join, so a hot key crosses the
    shuffle once per partition instead of once per row.
    """
    key = key or column
    values = (
        child.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("row_count"))
    )
    return values.join(parent.select(F.col(key).alias(column)), column, "left_anti")


def _all_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every non-NULL key value of every table, tagged with its table and column."""
    frames = [
        tables[table].select(
            F.lit(table).alias("table_name"), F.lit(key).alias("column_name"), F.col(key).cast("string").alias("key_value")
        )
        for table, key in TABLE_KEYS.items()
    ]
    return _union(frames).where(F.col("key_value").isNotNull())


def key_uniqueness_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Key values occurring more than once, for all eleven tables in one aggregate."""
    return (
        _all_keys(tables)
        .groupBy("table_name", "column_name", "key_value")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def required_value_nulls(tables: Mapping[str, DataFrame]) -> DataFrame:
    frames = [
        tables[table]
        .agg(F.count(F.when(F.col(key).isNull(), 1)).alias("null_rows"))
        .select(F.lit(table).alias("table_name"), F.lit(key).alias("column_name"), F.col("null_rows").cast("bigint"))
        for table, key in TABLE_KEYS.items()
    ]
    return _union(frames).where(F.col("null_rows") > 0)


def accepted_value_violations(tables: Mapping[str, DataFrame], rules=ACCEPTED_VALUES) -> DataFrame:
    frames = [
        check_accepted_values(tables[table], column, values).select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col(column).cast("string").alias("bad_value"),
            F.col("row_count").cast("bigint").alias("row_count"),
        )
        for table, column, values in rules
    ]
    return _union(frames)


def _orphans(tables: Mapping[str, DataFrame], rules=RELATIONSHIPS) -> DataFrame:
    """Distinct orphan values of all relationships with one aggregate and one anti-join.

    Child values are counted per (relationship, value) first, so a hot value
    crosses the shuffle as partial counts; each parent table's keys enter once.
    """
    children = _union(
        [
            tables[child].where(F.col(column).isNotNull()).select(
                F.lit(child).alias("child_table"), F.lit(column).alias("child_column"),
                F.lit(parent).alias("parent_table"), F.col(column).cast("string").alias("value"),
            )
            for child, column, parent in rules
        ]
    ).groupBy("child_table", "child_column", "parent_table", "value").agg(F.count(F.lit(1)).alias("row_count"))
    parents = _union(
        [
            tables[parent].select(F.lit(parent).alias("parent_table"), F.col(column).cast("string").alias("value"))
            for parent, column in sorted({(p, c) for _, c, p in rules})
        ]
    )
    return children.join(parents, ["parent_table", "value"], "left_anti")


def orphan_references(tables: Mapping[str, DataFrame], rules=RELATIONSHIPS) -> DataFrame:
    return _orphans(tables, rules).select(
        "child_table", "child_column", F.col("value").alias("orphan_value"), F.col("row_count").cast("bigint")
    )


def _key_rules(keys: DataFrame, catalog: DataFrame) -> DataFrame:
    """unique and not_null counts per (table, column), from one pass over all key values.

    Keys are counted per value first, then per column: unique counts non-NULL
    values seen more than once, not_null the rows whose value is NULL. Columns
    of the catalog with no rows at all get 0.
    """
    per_value = keys.groupBy("table_name", "column_name", "key_value").agg(F.count(F.lit(1)).alias("n"))
    per_column = per_value.groupBy("table_name", "column_name").agg(
        F.count(F.when(F.col("key_value").isNotNull() & (F.col("n") > 1), 1)).alias("unique"),
        F.coalesce(F.sum(F.when(F.col("key_value").isNull(), F.col("n"))), F.lit(0)).alias("not_null"),
    )
    joined = F.broadcast(catalog).join(per_column, ["table_name", "column_name"], "left")
    checks = F.array(
        F.struct(F.lit("unique").alias("check_name"), F.coalesce(F.col("unique"), F.lit(0)).cast("bigint").alias("failures")),
        F.struct(F.lit("not_null").alias("check_name"), F.coalesce(F.col("not_null"), F.lit(0)).cast("bigint").alias("failures")),
    )
    return joined.select("table_name", "column_name", F.explode(checks).alias("r")).select(
        "table_name", "column_name", "r.check_name", "r.failures"
    )


def _vocabulary_rules(tables: Mapping[str, DataFrame], rules=ACCEPTED_VALUES) -> DataFrame:
    frames = [
        tables[table].agg(
            F.count(F.when(F.col(column).isNotNull() & ~F.col(column).isin(*values), 1)).alias("failures")
        ).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                 F.lit("accepted_values").alias("check_name"), F.col("failures").cast("bigint"))
        for table, column, values in rules
    ]
    return _union(frames)


def quality_report(
    tables: Mapping[str, DataFrame],
    detector_outputs: Mapping[str, DataFrame] | None = None,
    detector_keys: Mapping[str, str] | None = None,
    leak_summary: DataFrame | None = None,
) -> DataFrame:
    """One row per declared rule with its failure count; a passing rule has 0.

    unique counts distinct non-NULL values occurring more than once; not_null
    counts NULL rows; vocabulary and reference rules count violating rows.
    Every key column (of the source tables and of the detector outputs) enters
    the plan once, in a single aggregate that yields both its unique and
    not_null counts; all reference rules share one anti-join.
    """
    spark = next(iter(tables.values())).sparkSession
    outputs = dict(detector_outputs or {})
    keys = dict(detector_keys or {})
    if leak_summary is not None:
        outputs["leak_summary"] = leak_summary
        keys["leak_summary"] = "leak_type"
    columns = list(TABLE_KEYS.items()) + [(name, keys[name]) for name in outputs]
    sources = {**{t: tables[t] for t in TABLE_KEYS}, **outputs}
    all_keys = _union(
        [
            sources[table].select(
                F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                F.col(column).cast("string").alias("key_value"),
            )
            for table, column in columns
        ]
    )
    catalog = spark.createDataFrame(columns, "table_name string, column_name string")
    orphan_rows = _orphans(tables).groupBy("child_table", "child_column").agg(F.sum("row_count").alias("failures"))
    relationships = spark.createDataFrame([(c, col) for c, col, _ in RELATIONSHIPS], "child_table string, child_column string")
    references = F.broadcast(relationships).join(orphan_rows, ["child_table", "child_column"], "left").select(
        F.col("child_table").alias("table_name"), F.col("child_column").alias("column_name"),
        F.lit("relationships").alias("check_name"), F.coalesce(F.col("failures"), F.lit(0)).cast("bigint").alias("failures"),
    )
    return _union([_key_rules(all_keys, catalog), _vocabulary_rules(tables), references])
