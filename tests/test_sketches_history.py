"""Frequent items, amounts, status spells and late rows against brute force."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from strata.operators.history import late_rows, latest_status, status_spells
from strata.operators.profile import approx_distinct
from strata.plans.analytics import approx_top_recipients, approx_value_quantiles, plan_value_by_state


def test_top_recipients_are_those_above_one_percent(spark, scratch):
    rng = random.Random(7)
    # Made-up skewed keys: one key holds a third of the rows.
    values = ["hot"] * 3000 + [f"k{rng.randrange(500)}" for _ in range(5500)] + [f"w{i % 7}" for i in range(1500)] + [None] * 300
    spark.createDataFrame([(v,) for v in values], "cnpj_ente_recebedor_plano_acao string").write.parquet(f"{scratch}/plano_acao.parquet")
    exact = Counter(v for v in values if v is not None)
    got = {r.cnpj: r.approx_rows for r in approx_top_recipients(spark, scratch).collect()}
    assert got == {v: c for v, c in exact.items() if c > 0.01 * len(values)}


def test_value_reports_keep_every_digit(spark, scratch):
    # Amounts too long for a double, and a mean that ends just below half a cent.
    long = "1234567890123456789.07"
    rows = [("1", "AA", long), ("2", "BB", "0.01"), ("3", "BB", "0.00"), ("4", "BB", "0.00"), ("5", "CC", "-0.03"), ("6", "CC", "0")]
    df = spark.createDataFrame(rows, "id_plano_acao string, uf_ente_recebedor_plano_acao string, valor_total_plano_acao string")
    df.withColumn("data_atualizacao", F.lit(dt.datetime(2025, 1, 1))).write.parquet(f"{scratch}/plano_acao.parquet")
    assert {r.uf: str(r.p50) for r in approx_value_quantiles(spark, scratch).collect()}["AA"] == long
    means = {r.uf: str(r["mean"]) for r in plan_value_by_state(spark, scratch).collect()}
    assert means == {"AA": long, "BB": "0.00", "CC": "-0.02"}


def test_approx_distinct_small_columns_are_exact(spark):
    df = spark.createDataFrame([(str(i % 37), str(i)) for i in range(20000)], "a string, b string")
    got = {r.column_name: r.approx_distinct for r in approx_distinct(df, "t").collect()}
    assert got["a"] == 37
    assert abs(got["b"] - 20000) <= 0.05 * 20000


def _hist(rows):
    return [
        (str(i), ts, str(plan), sit, load)
        for i, (plan, ts, sit, load) in enumerate(rows)
    ]


HIST_SCHEMA = (
    "id_historico_plano_acao string, data_hora_historico string, id_plano_acao string, "
    "situacao_historico string, data_atualizacao timestamp"
)


def test_spells_cross_bucket_boundaries(spark):
    l1, l2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    # Made-up history: events in different hours and days, a tie in time, a NULL situation.
    rows = [
        (1, "2024-01-01T10:59:59.5Z", "A", l1),
        (1, "2024-01-01T11:00:00.25Z", "B", l1),
        (1, "2024-01-01T11:00:00.25Z", None, l1),
        (1, "2024-01-03T00:00:00Z", "A", l2),
        (1, "2024-01-03T00:00:00Z", "A", l2),
        (2, "2024-01-01T10:00:00-03:00", "X", l1),
        (2, "bad", "Y", l1),
        ("z", "2024-01-01T10:00:00Z", "Y", l1),
    ]
    df = spark.createDataFrame(_hist(rows), HIST_SCHEMA).repartition(4)
    got = {(r.id_plano_acao, r.situacao): (r.spells, r.seconds) for r in status_spells(df).collect()}
    # plan 1 events in order: 10:59:59.5 A, 11:00:00.25 NULL, 11:00:00.25 B, day 3 A
    assert got == {(1, "A"): (1, 0), (1, None): (1, 0), (1, "B"): (1, 133199)}
    latest = {r.id_plano_acao: (r.situacao, r.events) for r in latest_status(df).collect()}
    assert latest == {1: ("A", 5), 2: ("X", 1)}


def test_late_rows(spark):
    l1, l2, l3 = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1), dt.datetime(2025, 3, 1)
    rows = [
        (1, "2024-05-01T00:00:00Z", "A", l1),
        (1, "2024-04-01T00:00:00Z", "A", l2),
        (1, "2024-04-01T00:00:00Z", "A", l2),
        (1, "2024-06-01T00:00:00Z", "A", l2),
        (1, "2024-05-15T00:00:00Z", "A", l3),
        (2, "2024-01-01T00:00:00Z", "A", l2),
    ]
    df = spark.createDataFrame(_hist(rows), HIST_SCHEMA)
    got = {(r.data_atualizacao, r.id_plano_acao): (r.late_rows, r.earliest) for r in late_rows(df).collect()}
    assert got == {
        (l2, 1): (2, dt.datetime(2024, 4, 1)),
        (l3, 1): (1, dt.datetime(2024, 5, 15)),
    }


def test_approx_distinct_per_column_bounds_on_landed_tables(spark):
    from datatables import table_dir

    from strata.plans.quality import approx_distinct_per_column, column_profile

    folder = table_dir("sf0.01")
    est = {(r.table_name, r.column_name): (r.rows, r.approx_distinct) for r in approx_distinct_per_column(spark, folder).collect()}
    exact = {(r.table_name, r.column_name): (r.rows, r.distinct_values) for r in column_profile(spark, folder).collect()}
    assert est.keys() == exact.keys()
    for k, (rows, e) in est.items():
        true_rows, d = exact[k]
        assert rows == true_rows
        if d < 100:
            assert e == d, k
        else:
            assert abs(e - d) <= 0.05 * d, k


def test_top_recipients_bounds_on_landed_plans(spark):
    from datatables import duck_views, table_dir

    from strata.plans.analytics import approx_top_recipients

    for name in ("sf0.01", "odd"):
        folder = table_dir(name)
        con = duck_views(folder)
        n = con.sql("SELECT count(*) FROM plano_acao").fetchall()[0][0]
        exact = dict(
            con.sql(
                "SELECT cnpj_ente_recebedor_plano_acao, count(*) FROM plano_acao "
                "WHERE cnpj_ente_recebedor_plano_acao IS NOT NULL GROUP BY 1"
            ).fetchall()
        )
        got = {r.cnpj: r.approx_rows for r in approx_top_recipients(spark, folder).collect()}
        for v, c in exact.items():
            if c > 0.01 * n:
                assert v in got
        for v, c in got.items():
            assert exact[v] > 0.005 * n
            assert exact[v] - 0.001 * n <= c <= exact[v]
