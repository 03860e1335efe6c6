"""Tables that fail or disappear show in the reports and leave nothing stale."""

from __future__ import annotations

from pagefixtures import PAGE_SCHEMA, Pages

from strata.plans.gold import gold_meta_acao, publish, publish_typed
from strata.plans.medallion import listed_tables, run_layers
from strata.plans.silver import refine_all
from strata.sources.warehouse import Warehouse

PLAN = "id_plano_acao string, cnpj_ente_recebedor_plano_acao string"
GOAL = "id_plano_acao string, id_meta_plano_acao string"
CNPJ = "07708706000152"


def _status(results):
    return {r[0]: (r[3], r[4]) for r in results}


def test_a_table_that_cannot_be_typed_is_reported_in_both_layers(spark, scratch):
    tables = {
        "plano_acao": spark.createDataFrame([("1", CNPJ)], PLAN),
        # Made-up clash: both names become id_x.
        "relatorio_gestao": spark.createDataFrame([("1", "2")], "`id x` string, `id-x` string"),
    }
    wh = Warehouse(spark, scratch)
    report, typed = refine_all(spark, tables, wh)
    clash = [tuple(r) for r in report.where("table_name = 'relatorio_gestao'").orderBy("position").collect()]
    assert [r[2:5] for r in clash] == [("id x", "id_x", None), ("id-x", "id_x", None)]
    got = _status(publish_typed(spark, typed, wh))
    assert got["plano_acao"] == ("written", 1)
    assert got["relatorio_gestao"] == got["relatorio_gestao_analise"] == ("failed_input", None)
    assert got["plano_acao_meta"] == ("missing_input", None)


def test_a_table_whose_input_is_gone_is_emptied(spark, scratch):
    tables = {
        "plano_acao": spark.createDataFrame([("1", CNPJ), ("2", "x")], PLAN),
        "plano_acao_meta": spark.createDataFrame([("1", "10"), ("2", "20")], GOAL),
    }
    wh = Warehouse(spark, scratch)
    assert _status(publish(spark, tables, wh))["plano_acao_meta"] == ("written", 1)
    del tables["plano_acao_meta"]
    assert _status(publish(spark, tables, wh))["plano_acao_meta"] == ("missing_input", None)
    left = wh.read("gold", "plano_acao_meta")
    assert left.count() == 0 and left.columns == ["id_plano_acao", "id_meta_plano_acao"]


def test_an_emptied_table_empties_gold(spark, scratch):
    tables = {"plano_acao": spark.createDataFrame([("1", CNPJ)], PLAN), "plano_acao_meta": spark.createDataFrame([("1", "10")], GOAL)}
    wh = Warehouse(spark, scratch)
    for rows in (1, 0):
        landed = tables | {"plano_acao_meta": tables["plano_acao_meta"].limit(rows)}
        _, typed = refine_all(spark, landed, wh)
        assert _status(publish_typed(spark, typed, wh, landed=landed))["plano_acao_meta"] == ("written", rows)
        assert wh.read("gold", "plano_acao_meta").count() == rows


def test_no_keys_come_before_a_missing_target(spark, scratch):
    spark.createDataFrame([("1", CNPJ)], PLAN).write.parquet(f"{scratch}/plano_acao.parquet")
    spark.createDataFrame([("2", "10")], GOAL).write.parquet(f"{scratch}/plano_acao_meta.parquet")
    assert [tuple(r) for r in gold_meta_acao(spark, scratch).collect()] == [("plano_acao_meta_acao", "no_keys", None)]


def test_the_catalog_lists_the_tables_of_the_latest_run(spark, scratch):
    # Made-up pages; the goals' only load fails once it is asked for again.
    p = Pages()
    p.add(1, "plano_acao", 0, f'[{{"id_plano_acao": 1, "cnpj_ente_recebedor_plano_acao": "{CNPJ}", "Id Plano": 2}}]').add(1, "plano_acao", 2, "[]")
    p.add(1, "plano_acao_meta", 0, '[{"id_plano_acao": 1, "id_meta_plano_acao": 3}]').add(1, "plano_acao_meta", 2, "[]")
    wh = Warehouse(spark, scratch, database="strata_layers")
    both = {(layer, t): (c, 1) for layer in ("bronze", "silver", "gold") for t, c in (("plano_acao", 4), ("plano_acao_meta", 3))}
    for _ in range(2):
        run_layers(spark, spark.createDataFrame(p.rows, PAGE_SCHEMA), wh)
        assert {(r.layer, r.table_name): (r["columns"], r.rows) for r in listed_tables(spark, wh).collect()} == both
    p.add(1, "plano_acao_meta", 0, None, status=500, attempt=2)
    run_layers(spark, spark.createDataFrame(p.rows, PAGE_SCHEMA), wh)
    assert {tuple(r)[:2] for r in listed_tables(spark, wh).collect()} == {x for x in both if x[1] == "plano_acao"}
    assert spark.table("strata_layers_gold.plano_acao").first().id_plano == 2
