"""Jobs over bills use more tasks for more rows, so that none of them needs more memory (made-up rows)."""

from __future__ import annotations

import pytest
from factory import d, m, table, tables
from leakaudit.operators import  reconcile
from leakaudit.plans import runs
from leakaudit.sources import exports


def test_more_exported_bills_have_more_tasks(spark, tiny_dir, monkeypatch, capsys):
    monkeypatch.setattr(reconcile, "ROWS_PER_TASK", 1)
    mapped, _ = exports.map_company(*runs.read_exports(spark, tiny_dir))
    mapped["invoices"].explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out


def test_ranking_bills_finds_repeats_in_one_sort(spark, capsys):
    bill = {"invoice_id": "I1", "contract_id": "C1", "account_id": "A1", "invoice_date": d("2026-01-05"),
            "period_month": d("2026-01-01"), "amount": m("100.00")}
    nameless = {**bill, "contract_id": None}
    ranked = reconcile.invoices_ranked(table(spark, "invoices", [bill, bill, {**bill, "invoice_id": "I2"}, nameless, nameless]))
    capsys.readouterr()
    ranked.explain()
    plan = capsys.readouterr().out
    assert plan.count("Sort [") == 1 and "HashAggregate" not in plan
    assert sorted((r["contract_id"] or "", r["invoice_id"], r["rn"]) for r in ranked.collect()) == [("", "I1", 1), ("C1", "I1", 1), ("C1", "I2", 2)]
