"""The scorecard at past month ends sees only what had been recorded by then (made-up rows)."""

from __future__ import annotations

import re
from datetime import date

from factory import d, m, tables
from leakaudit.config import DEFAULT_CONFIG
from leakaudit.plans import history
from leakaudit.plans.audit import Audit


def test_month_ends():
    ends = history.month_ends(date(2024, 5, 1), date(2026, 5, 31))
    assert len(ends) == 25 and ends[0] == date(2024, 5, 31) and ends[9] == date(2025, 2, 28)


def test_snapshot_reopens_later_closes_and_hides_later_rows(spark):
    raw = tables(
        spark,
        opportunities=[{"opportunity_id": "O1", "account_id": "A1", "lead_id": None, "rep_id": "R1",
                        "created_date": d("2025-01-01"), "close_date": d("2025-09-01"), "stage": "Closed Won",
                        "amount": m("100.00"), "is_closed": 1, "is_won": 1}],
        opportunity_stage_history=[
            {"history_id": "H1", "opportunity_id": "O1", "stage": "Proposal", "entered_at": d("2025-01-01"),
             "exited_at": d("2025-09-01")},
            {"history_id": "H2", "opportunity_id": "O1", "stage": "Closed Won", "entered_at": d("2025-09-01")},
        ],
        contracts=[{"contract_id": "C1", "opportunity_id": "O1", "account_id": "A1", "renewal_of": None,
                    "start_date": d("2024-06-01"), "end_date": d("2025-06-01"), "term_months": 12,
                    "acv": m("1200.00"), "status": "Churned"}],
        invoices=[{"invoice_id": f"I{i}", "contract_id": "C1", "account_id": "A1", "invoice_date": d(f"2024-{i:02d}-02"),
                   "period_month": d(f"2024-{i:02d}-01"), "amount": m("100.00")} for i in range(6, 13)],
    )
    snap = history.snapshot_at(raw, date(2025, 6, 30))
    audit = Audit(snap, DEFAULT_CONFIG.at(date(2025, 6, 30)))
    deal = audit.t("opportunities").first()
    assert deal["is_closed"] is False and deal["is_won"] is False and deal["close_date"] is None
    stalled = audit.stalled_deals.collect()
    assert [r["opportunity_id"] for r in stalled] == ["O1"] and stalled[0]["days_in_stage"] == 180
    assert audit.attribution_gaps.count() == 0
    # Before its end the churned contract was still in term, so it counted as Active then.
    early = Audit(history.snapshot_at(raw, date(2025, 3, 31)), DEFAULT_CONFIG.at(date(2025, 3, 31)))
    assert [r["contract_id"] for r in early.silent_churn.collect()] == ["C1"]
    late = Audit(history.snapshot_at(raw, date(2025, 9, 30)), DEFAULT_CONFIG.at(date(2025, 9, 30)))
    assert [r["opportunity_id"] for r in late.attribution_gaps.collect()] == ["O1"]


def test_one_scorecard_per_month_end(spark, tiny_dir):
    from leakaudit.plans import jobs

    rows = jobs.leak_summary_by_as_of(spark, tiny_dir).collect()
    assert len(rows) == 25 * 6
    last = [r for r in rows if r["as_of"] == date(2026, 5, 31)]
    assert {r["leak_type"] for r in last} == {
        "commission_overpayment", "under_billing", "silent_churn", "duplicate_revenue", "attribution_gap", "stalled_deal"
    }


def test_single_pass_equals_one_audit_per_month(spark, tiny_dir, odd_dir):
    from compare import normalized
    from leakaudit.sources.tables import SourceTables

    for folder in (tiny_dir, odd_dir):
        raw = SourceTables(spark, folder)
        fast = history.leak_summary_over_time(raw).collect()
        slow = history.leak_summary_by_as_of(raw).collect()
        assert normalized(fast) == normalized(slow)


def test_changes_between_two_audits(spark, odd_dir):
    from leakaudit.sources.tables import SourceTables

    raw, before, now = SourceTables(spark, odd_dir), date(2026, 4, 30), date(2026, 5, 31)
    found: dict[tuple, dict] = {}
    for t in (before, now):
        for r in Audit(history.snapshot_at(raw, t), DEFAULT_CONFIG.at(t)).findings.collect():
            found.setdefault((r.leak_type, r.impact_class, r.entity_type, r.entity_id), {})[t] = r.euro_impact

    def expected(first: date, second: date) -> set[tuple]:
        change = lambda at: "open" if len(at) == 2 else "new" if second in at else "resolved"
        return {(*entity, change(at), at.get(first), at.get(second)) for entity, at in found.items()}

    for first, second in ((before, now), (now, before)):
        got = [tuple(r) for r in history.audit_changes(raw, first, second).collect()]
        assert len(got) == len(found) and set(got) == expected(first, second)


def test_contracts_are_moved_once_not_for_each_month(spark, capsys):
    history.leak_summary_over_time(tables(spark)).explain()
    plan = capsys.readouterr().out
    assert re.search(r"Join \[contract_id#\d+\]", plan)
    assert not re.search(r"Join \[contract_id#\d+, t#\d+\]", plan)
