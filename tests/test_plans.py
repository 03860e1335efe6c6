"""Physical-plan properties: pushdown, semi joins, no per-row Python."""

from __future__ import annotations

import contextlib
import io

from datatables import table_dir

from strata.plans import analytics, gold, quality

SMALL = table_dir("sf0.001")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_root_filter_reaches_the_scan(spark):
    plan = plan_of(gold.distinct_keys(spark, SMALL))
    assert "In(cnpj_ente_recebedor_plano_acao, [02799687000101,07437177000108,07708706000152,87349260000156])" in plan
    assert "ReadSchema: struct<id_plano_acao:string,cnpj_ente_recebedor_plano_acao:string>" in plan


def test_semi_joins_add_no_parent_columns(spark):
    plan = plan_of(gold.cascade_subset(spark, SMALL))
    # The parent's keys, themselves a semi join, are computed and counted first.
    assert plan.count("Join type: LeftSemi") == 1
    assert "Join type: Inner" not in plan


def test_latest_status_is_a_partial_aggregate(spark):
    plan = plan_of(analytics.historico_latest_status(spark, SMALL))
    assert "Window" not in plan
    assert "partial_max" in plan or "partial_" in plan
