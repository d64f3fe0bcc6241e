"""The facts are the same whether their location lookups are broadcast or shuffled."""

from __future__ import annotations

from patrolstar.plans.warehouse import open_warehouse
from tests.compare import diff


def test_facts_without_broadcast(spark, data_root, monkeypatch):
    # Force the shuffle path with hot-key splitting.
    from patrolstar.plans import star
    wh = open_warehouse(spark, f"{data_root}/sf0.001")
    monkeypatch.setattr("patrolstar.operators.joins.BROADCAST_MAX_ROWS", 0)
    monkeypatch.setattr("patrolstar.operators.joins.HOT_KEY_ROWS", 5)
    fact = star.fact_stop_search(wh.current_stops, wh.stop_areas, wh.tables)
    assert not diff(fact.collect(), wh["fact_stop_search"].collect())
    fact = star.fact_crime_incident(wh.latest_crimes, wh.tables)
    assert not diff(fact.collect(), wh["fact_crime_incident"].select(*fact.columns).collect())
