"""Allow-list filters and semi joins on made-up keys, including the odd ones."""

from __future__ import annotations

from strata.operators.subset import allowlist_filter, key_set, restrict, restrict_by
from strata.plans.gold import Warehouse, publish
from strata.plans.graph import Edge


def test_semi_join_edge_cases(spark):
    parent = spark.createDataFrame([("1",), ("1",), (None,), ("0007",)], "k string")
    child = spark.createDataFrame(
        [("1", "a"), ("1", "b"), (None, "c"), ("2", "d"), (" 7", "e"), ("x", "f")], "fk string, v string"
    )
    got = sorted(r.v for r in restrict_by(child, "fk", parent, "k").collect())
    assert got == ["a", "b", "e"]
    assert restrict_by(child, "fk", parent, "k").columns == ["fk", "v"]


def test_semi_join_matches_across_types(spark):
    parent = spark.createDataFrame([(1,), (7,)], "k bigint")
    child = spark.createDataFrame([("001", "a"), ("7", "b"), ("8", "c")], "fk string, v string")
    assert sorted(r.v for r in restrict_by(child, "fk", parent, "k").collect()) == ["a", "b"]


def test_semi_join_without_broadcast(spark):
    keys = key_set(spark.createDataFrame([(str(i),) for i in range(50)], "k string"), "k")
    child = spark.createDataFrame([(str(i % 100), i) for i in range(1000)], "fk string, n int")
    small = restrict(child, "fk", keys, limit=0).count()
    assert small == restrict(child, "fk", keys).count() == 500


def test_allowlist_exact_text(spark):
    df = spark.createDataFrame(
        [("00000000000191",), ("191",), (" 00000000000191",), ("00.000.000/0001-91",), (None,)], "cnpj string"
    )
    assert [r.cnpj for r in allowlist_filter(df, "cnpj", ["00000000000191"]).collect()] == ["00000000000191"]


def test_publish_cascade_and_empty_allowlist(spark, scratch):
    graph = (
        Edge("root", None, None, "org", 0),
        Edge("kid", "root", "id", "root_id", 1),
        Edge("grandkid", "kid", "kid_id", "kid_fk", 2),
        Edge("absent_kid", "root", "id", "root_id", 1),
    )
    tables = {
        "root": spark.createDataFrame([("1", "A"), ("1", "A"), ("2", "B")], "id string, org string"),
        "kid": spark.createDataFrame(
            [("10", "1"), ("11", "1"), ("12", "2"), ("13", None), ("14", "9")], "kid_id string, root_id string"
        ),
        "grandkid": spark.createDataFrame([("10",), ("10",), ("12",), (None,)], "kid_fk string"),
    }
    wh = Warehouse(spark, scratch)
    got = {t: (st, rows) for t, _, _, st, rows in publish(spark, tables, wh, ["A"], graph)}
    assert got == {
        "root": ("written", 2),
        "kid": ("written", 2),
        "grandkid": ("written", 2),
        "absent_kid": ("missing_input", None),
    }
    assert sorted(r.kid_fk for r in wh.read("gold", "grandkid").collect()) == ["10", "10"]
    again = {t: (st, rows) for t, _, _, st, rows in publish(spark, tables, wh, ["NOBODY"], graph)}
    assert again["grandkid"] == ("written", 0) and wh.read("gold", "grandkid").count() == 0
    assert wh.read("gold", "grandkid").columns == ["kid_fk"]


def test_publish_skip_on_empty_parent(spark, scratch):
    graph = (Edge("root", None, None, "org", 0), Edge("kid", "root", "id", "root_id", 1))
    tables = {
        "root": spark.createDataFrame([("1", "A")], "id string, org string"),
        "kid": spark.createDataFrame([("10", "1")], "kid_id string, root_id string"),
    }
    wh = Warehouse(spark, scratch)
    publish(spark, tables, wh, ["A"], graph)
    got = {t: st for t, _, _, st, _ in publish(spark, tables, wh, ["NOBODY"], graph, on_empty="skip")}
    assert got == {"root": "written", "kid": "skipped_empty_parent"}
    assert wh.read("gold", "kid").count() == 1


def test_integrity_finds_orphans(spark, scratch):
    from strata.plans.gold import integrity

    graph = (Edge("root", None, None, "org", 0), Edge("kid", "root", "id", "root_id", 1))
    wh = Warehouse(spark, scratch)
    wh.overwrite(spark.createDataFrame([("1", "A")], "id string, org string"), "gold", "root")
    # A made-up broken Gold child: one row points at a parent that is not in Gold.
    wh.overwrite(spark.createDataFrame([("10", "1"), ("11", "2"), ("12", None)], "kid_id string, root_id string"), "gold", "kid")
    got = [tuple(r) for r in integrity(spark, wh, graph).collect()]
    assert got == [("kid", "root", 3, 2)]


def test_fixpoint_keeps_what_publish_keeps(spark):
    from datatables import table_dir

    from strata.plans import gold

    folder = table_dir("sf0.001")
    fix = {r.table_name: r.rows for r in gold.edge_list_cascade_fixpoint(spark, folder).collect()}
    pub = {r.table_name: r.rows for r in gold.gold_publish(spark, folder).collect() if r.status == "written"}
    assert fix == pub
    integrity = gold.gold_integrity_check(spark, folder).collect()
    assert integrity and all(r.orphan_rows == 0 for r in integrity)


def _write_tables(spark, folder, tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


PLAN_SCHEMA = "id_plano_acao string, cnpj_ente_recebedor_plano_acao string, data_atualizacao timestamp"
META_SCHEMA = "id_meta_plano_acao string, id_plano_acao string, data_atualizacao timestamp"


def test_children_reports_follow_key_rules(spark, scratch):
    from strata.plans import gold

    # Made-up landed tables: one allow-listed plan, two goals (one orphan), no goal actions.
    _write_tables(
        spark,
        scratch,
        {
            "plano_acao": ([("0001", "07708706000152", None), ("2", "99999999999999", None)], PLAN_SCHEMA),
            "plano_acao_meta": ([("10", "1", None), ("11", "2", None), ("12", None, None)], META_SCHEMA),
        },
    )
    children = {r.table_name: (r.status, r.rows) for r in gold.gold_plano_acao_children(spark, scratch).collect()}
    assert children["plano_acao_meta"] == ("written", 1)
    assert children["termo_adesao"] == ("missing_input", None)
    meta = {r.table_name: (r.status, r.rows) for r in gold.gold_meta_acao(spark, scratch).collect()}
    assert meta == {"plano_acao_meta_acao": ("missing_input", None)}


def test_children_report_no_keys(spark, scratch):
    from strata.plans import gold

    # Made-up: the allow-listed plan has no usable id, so its children have no keys.
    _write_tables(
        spark,
        scratch,
        {
            "plano_acao": ([("x1", "07708706000152", None)], PLAN_SCHEMA),
            "plano_acao_meta": ([("10", "1", None)], META_SCHEMA),
        },
    )
    children = {r.table_name: (r.status, r.rows) for r in gold.gold_plano_acao_children(spark, scratch).collect()}
    assert set(children.values()) == {("no_keys", None)}


def test_quality_reports_on_a_folder_without_landed_tables(spark, scratch):
    from strata.plans import quality

    for fn, first in [
        (quality.row_counts, "table_name"),
        (quality.column_profile, "table_name"),
        (quality.approx_distinct_per_column, "table_name"),
        (quality.landed_exact_duplicates, "table_name"),
        (quality.load_change_summary, "table_name"),
        (quality.orphan_report, "child_table"),
        (quality.cnpj_format_check, "table_name"),
    ]:
        df = fn(spark, scratch)
        assert df.count() == 0 and df.columns[0] == first
