"""Gold refreshed load by load, and rows set aside, on small made-up tables."""

from __future__ import annotations

import datetime as dt

from strata.plans.graph import Edge
from strata.plans.quarantine import ACCEPTED, REASONS, SET_ASIDE, split_tables
from strata.plans.refresh import entered_rows, load_times, refresh, refreshed
from strata.sources.warehouse import Warehouse

GRAPH = (Edge("plan", None, None, "org", 0), Edge("goal", "plan", "id", "plan_id", 1), Edge("step", "goal", "goal_id", "goal_id", 2))


def day(n):
    return dt.datetime(2024, 1, n, tzinfo=dt.timezone.utc)


def made_up(spark):
    plan = [("1", "a", day(1)), ("2", "b", day(1)), ("3", "a", day(3)), ("3", "a", day(3)), (None, "a", day(2))]
    goal = [("g1", "10", "01", day(1)), ("g2", "20", "3", day(1)), ("g2", "20", "3", day(1)), ("g3", "30", "2", day(2)), ("g4", "40", None, day(2)), ("g5", "50", "x", day(3))]
    step = [("s1", "20", day(2)), ("s2", "10", day(2)), ("s3", "20", day(3)), ("s4", "99", day(3))]
    return {
        "plan": spark.createDataFrame(plan, "id string, org string, data_atualizacao timestamp"),
        "goal": spark.createDataFrame(goal, "name string, goal_id string, plan_id string, data_atualizacao timestamp"),
        "step": spark.createDataFrame(step, "name string, goal_id string, data_atualizacao timestamp"),
    }


def report(spark, tables, folder, loads):
    rows = entered_rows(spark, tables, folder, loads).collect()
    return {(r.table_name, loads.index(int(r.data_atualizacao.timestamp() * 1_000_000)) + 1): (r.new_rows, r.late_rows, r.rows) for r in rows}


def test_one_refresh_a_load_equals_one_for_all(spark, scratch):
    tables = made_up(spark)
    loads = load_times(tables)
    want = {
        ("plan", 1): (1, 0, 1), ("plan", 2): (1, 0, 2), ("plan", 3): (2, 0, 4),
        ("goal", 1): (1, 0, 1), ("goal", 2): (0, 0, 1), ("goal", 3): (0, 2, 3),
        ("step", 1): (0, 0, 0), ("step", 2): (1, 0, 1), ("step", 3): (1, 1, 3),
    }
    refresh(spark, tables, f"{scratch}/once", loads[-1], ["a"], GRAPH)
    assert report(spark, tables, f"{scratch}/once", loads) == want
    for load in [*loads, loads[-1], loads[0]]:
        refresh(spark, tables, f"{scratch}/steps", load, ["a"], GRAPH)
    assert report(spark, tables, f"{scratch}/steps", loads) == want
    assert refreshed(spark, f"{scratch}/steps", "step", tables["step"]).columns[:-1] == tables["step"].columns


def test_every_row_is_accepted_or_set_aside_with_all_reasons(spark, scratch):
    tables = made_up(spark)
    warehouse = Warehouse(spark, scratch)
    split_tables(spark, tables, warehouse, [("goal", "plan_id", "plan", "id"), ("step", "goal_id", "goal", "goal_id")], {"goal": {"name": "bigint"}, "plan": {"org": "date"}})
    aside = {r.goal_id: sorted((x.column_name, x.value, x.reason) for x in r[REASONS]) for r in warehouse.read(SET_ASIDE, "goal").collect()}
    assert aside["10"] == [("name", "g1", "unreadable")]
    assert aside["40"] == [("name", "g4", "unreadable"), ("plan_id", None, "null_key")]
    assert aside["50"] == [("name", "g5", "unreadable"), ("plan_id", "x", "orphan")]
    assert [r.name for r in warehouse.read(SET_ASIDE, "step").collect()] == ["s4"]
    for name, df in tables.items():
        good, bad = warehouse.read(ACCEPTED, name), warehouse.read(SET_ASIDE, name).drop(REASONS)
        assert good.columns == bad.columns == df.columns
        assert good.unionAll(bad).exceptAll(df).isEmpty() and df.exceptAll(good.unionAll(bad)).isEmpty()
