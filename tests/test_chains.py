"""Renewal chains over hand-built links, including a broken link and a loop (made-up rows)."""

from __future__ import annotations

from factory import d, m, tables
from leakaudit.operators import chains
from leakaudit.operators.staging import StagedTables


def _c(cid, renewal_of, status="Renewed", acv="100.00", end="2025-01-01"):
    return {"contract_id": cid, "opportunity_id": "O1", "account_id": "A1", "renewal_of": renewal_of,
            "start_date": d("2024-01-01"), "end_date": d(end), "term_months": 12, "acv": m(acv), "status": status}


def _contracts(spark):
    rows = [
        _c("A", None), _c("B", "A"), _c("C", "B", status="Active", end="2027-01-01"), _c("C2", "B"),
        _c("D", ""), _c("X", "GONE"), _c("Y", "X"),
        _c("L1", "L2"), _c("L2", "L1"), _c("L3", "L1"),
    ]
    return StagedTables(tables(spark, contracts=rows))["contracts"]


def test_roots_depths_and_breaks(spark):
    roots = {r["contract_id"]: (r["root_contract_id"], r["depth"], r["broken"])
             for r in chains.renewal_chain_roots(_contracts(spark)).collect()}
    assert roots["A"] == ("A", 0, False)
    assert roots["B"] == ("A", 1, False)
    assert roots["C"] == ("A", 2, False) and roots["C2"] == ("A", 2, False)
    assert roots["D"] == ("D", 0, False)
    assert roots["X"] == ("X", 0, True) and roots["Y"] == ("X", 1, True)
    for loop in ("L1", "L2", "L3"):
        assert roots[loop] == (None, None, True)


def test_chain_lifetime_value(spark):
    contracts = _contracts(spark)
    value = {r["contract_id"]: r.asDict() for r in chains.chain_lifetime_value(contracts).collect()}
    assert set(value) == {"A", "D"}
    assert value["A"]["contracts_in_chain"] == 4 and value["A"]["chain_acv"] == m("400.00")
    assert value["A"]["any_active"] is True and value["A"]["last_end_date"] == d("2027-01-01")
    assert value["D"]["contracts_in_chain"] == 1 and value["D"]["any_active"] is False
