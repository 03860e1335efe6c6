"""The Gold reports over a small folder of made-up tables."""

from __future__ import annotations

import tempfile

import pytest

from strata.plans import gold

KEPT, OTHER = "07708706000152", "11111111111111"
TABLES = {
    "plano_acao": ("id_plano_acao string, cnpj_ente_recebedor_plano_acao string", [("1", KEPT), ("2", OTHER), ("1", KEPT), (None, KEPT)]),
    "plano_acao_analise": ("id_analise_plano_acao string, id_plano_acao string", [("7", "01"), ("8", "2"), ("9", None)]),
    "plano_acao_analise_responsavel": ("plano_acao_analise_fk string, nome string", [("7", "a"), ("7", "b"), ("8", "c"), (None, "d")]),
    "relatorio_gestao": ("id_relatorio_gestao string, id_plano_acao string", [("3", "1"), ("4", "2")]),
    "relatorio_gestao_acoes": ("acao string", [("x",)]),
    "relatorio_gestao_analise": ("id_relatorio_gestao_analise string, id_relatorio_gestao string", [("5", "3"), ("5", "3"), ("6", "4")]),
    "programa_beneficiario": ("id_programa string, cnpj_beneficiario_programa string", [("20", KEPT), ("21", OTHER)]),
    "programa": ("id_programa string, nome string", [("20", "kept"), ("21", "dropped")]),
}


@pytest.fixture(scope="module")
def folder(spark):
    root = tempfile.mkdtemp(prefix="strata-gold-")
    for name, (schema, rows) in TABLES.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_children_follow_their_parents(spark, folder):
    assert rows(gold.gold_programa_children(spark, folder)) == [("programa", "written", 1), ("programa_gestao_agil", "missing_input", None)]
    assert rows(gold.gold_relatorio_gestao_children(spark, folder)) == [("relatorio_gestao_acoes", "no_key", None), ("relatorio_gestao_analise", "written", 2)]
    assert rows(gold.gold_analise_responsavel(spark, folder)) == [("plano_acao_analise_responsavel", "written", 2)]


def test_tables_and_keys_are_checked(spark, folder):
    found = {r.table_name: (r.exists, r.has_key, r.status, r.rows) for r in gold.contract_check(spark, folder).collect()}
    assert len(found) == 16
    for table, (_, own) in TABLES.items():
        has_key = table != "relatorio_gestao_acoes"
        assert found[table] == (True, has_key, "ok" if has_key else "no_key", len(own))
    assert {found[t] for t in found.keys() - TABLES.keys()} == {(False, False, "missing", None)}


def test_publishing_again_gives_the_same_tables(spark, folder):
    once = sorted(rows(gold.gold_publish(spark, folder)), key=repr)
    assert sorted(rows(gold.gold_rerun(spark, folder)), key=repr) == once
    kept = {r[0]: r[4] for r in once if r[3] == "written"}
    assert kept == {"plano_acao": 3, "plano_acao_analise": 1, "plano_acao_analise_responsavel": 2, "relatorio_gestao": 1, "relatorio_gestao_analise": 2, "programa_beneficiario": 1, "programa": 1}
    emptied = {r[0]: r[4] for r in rows(gold.gold_empty_allowlist(spark, folder)) if r[3] == "written"}
    assert emptied == dict.fromkeys(kept, 0)
