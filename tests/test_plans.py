"""Plan shape: no Python UDF or cartesian product on the batch path; results ignore partitioning."""

from __future__ import annotations

import pytest

from compare import normalized
from leakaudit.operators import reconcile
from leakaudit.plans import jobs, runs
from leakaudit.plans.audit import Audit
from leakaudit.sources.tables import SourceTables

BATCH_QUERIES = ["findings", "account_leak_exposure", "active_acv_by_month", "stall_threshold_sweep",
                 "cohort_retention_by_segment", "missing_invoice_periods", "monthly_billed_revenue"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_python_udf_and_no_cartesian(spark, tiny_dir, name):
    plan = _plan(getattr(jobs, name)(spark, tiny_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans {bad}"


def test_invoice_chain_shares_one_shuffle(spark, tiny_dir):
    billed = Audit.from_dir(spark, tiny_dir).contract_billing_expected
    plan = billed._jdf.queryExecution().sparkPlan().toString()
    invoice_side = [line for line in plan.splitlines() if "Exchange" in line]
    # One repartition of invoices feeds dedup, ranking and totals; the others are the small sides.
    assert sum("REPARTITION_BY_COL" in line for line in invoice_side) == 1


def test_results_ignore_partitioning(spark, tiny_dir):
    raw = SourceTables(spark, tiny_dir)
    scattered = {name: raw[name].repartition(7) for name in raw}
    one = {name: raw[name].coalesce(1) for name in raw}
    left = normalized(Audit(scattered).findings.collect())
    right = normalized(Audit(one).findings.collect())
    assert left == right


@pytest.mark.parametrize("name,shuffles", [("contract_billing_expected", 3), ("stalled_deals", 2), ("duplicate_invoices", 1)])
def test_sort_merge_plans_shuffle_each_input_once(spark, tiny_dir, name, shuffles):
    """With broadcasts off, as for large tables, each input crosses the network once."""
    saved = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(getattr(jobs, name)(spark, tiny_dir))
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert sum("Exchange hashpartitioning" in line for line in plan.splitlines()) == shuffles


def test_shared_relations_rank_the_bills_once(spark, tiny_dir, monkeypatch):
    ranked = []
    monkeypatch.setattr(reconcile, "distinct_invoices", lambda bills, rank=reconcile.distinct_invoices: ranked.append(1) or rank(bills))
    Audit.from_dir(spark, tiny_dir).store_shared()
    assert len(ranked) == 1


def test_evidence_reads_bills_that_were_ranked_before(spark, tiny_dir, capsys):
    jobs.finding_evidence(spark, tiny_dir).explain()
    assert "row_number" not in capsys.readouterr().out


def test_scored_audit_is_returned_as_it_was_checked(spark, tiny_dir, capsys):
    runs.labelled_audit_run(spark, tiny_dir).explain()
    assert "Join" not in capsys.readouterr().out
