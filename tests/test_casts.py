"""Text-to-type casts and inference rules, on small made-up values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from strata.functions import casts as C
from strata.functions.names import name_collisions, normalize_name
from strata.operators.typing import column_facts, typed_select


def _one(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r.v for r in df.select(fn(F.col("s")).alias("v")).collect()]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_bigint(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        got = _one(spark, ["1", "00123", None, " 42 ", "+5", "-7", "1.5", "99999999999999999999", "1_000", ""], C.to_bigint)
        assert got == [1, 123, None, 42, 5, -7, None, None, None, None]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_money(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        got = _one(spark, ["10", "1,5", "1.005", "1234", "1.234,56", "-3.5", "1e5", "abc", None], C.to_money)
        assert got == [
            Decimal("10.00"),
            Decimal("1.50"),
            Decimal("1.01"),
            Decimal("1234.00"),
            None,
            Decimal("-3.50"),
            None,
            None,
            None,
        ]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def test_money_overflow(spark):
    assert _one(spark, ["1" * 29, "1" * 28], C.to_money) == [None, Decimal("1" * 28 + ".00")]


def test_date(spark):
    got = _one(spark, ["2024-02-29", "2024-02-30", "2023-13-01", "0000-00-00", "31/12/2023", "", " 2024-01-01"], C.to_date)
    assert got == [dt.date(2024, 2, 29), None, None, None, None, None, None]


def test_local_timestamp_keeps_fraction_and_reads_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = spark.createDataFrame(
            [("2024-01-02 03:04:05.678",), ("2024-01-02 03:04:05",), ("2024-01-02 25:04:05",), ("2024-01-02T03:04:05",)],
            "s string",
        )
        got = [r.v for r in df.select(F.unix_micros(C.to_local_timestamp("s")).alias("v")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    base = int(dt.datetime(2024, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert got == [base + 678_000, base, None, None]


def test_iso_instant(spark):
    df = spark.createDataFrame(
        [("2024-01-02T03:04:05.5-03:00",), ("2024-01-02T03:04:05Z",), ("2024-01-02T03:04:05",), ("2024-01-02 03:04:05",), ("x",)],
        "s string",
    )
    got = [r.v for r in df.select(F.unix_micros(C.to_iso_instant("s")).alias("v")).collect()]
    base = int(dt.datetime(2024, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert got == [base + 3 * 3600 * 1_000_000 + 500_000, base, base, None, None]


def test_names():
    assert normalize_name("Valor Total") == "valor_total"
    assert normalize_name("A-B/C:D.E") == "a_b_c_d_e"
    assert normalize_name(" Id ") == "_id_"
    assert normalize_name("Ação") == "ação"
    assert name_collisions(["a.b", "a-b", "c"]) == {"a_b": 2}


def test_inference_rules(spark):
    rows = [
        ("1", "10", "2024-02-29", "2024-01-02 03:04:05.678", "2024-01-02T03:04:05.5-03:00", "1", None, "x", "123"),
        ("00123", "1,5", "2024-02-30", "2024-01-02 03:04:05", "2024-01-02T03:04:05.5+01:00", "-7", None, "y", "00123"),
        (None, "1.005", None, None, None, None, None, None, None),
    ]
    schema = "a string, b string, c string, d string, e string, f string, g string, h string, cnpj_x string"
    df = spark.createDataFrame(rows, schema)
    facts = {f.source_name: f for f in column_facts(df, "t")}
    assert [facts[c].rule for c in "abcdefgh"] == [1, 2, 3, 4, 5, 6, 6, 6]
    assert facts["a"].data_type == "bigint"
    assert facts["b"].data_type == "decimal(30,2)"
    assert facts["c"].nonnull == 2 and facts["c"].nonnull_after == 1
    assert facts["cnpj_x"].rule == 1 and facts["cnpj_x"].data_type == "string"
    typed = typed_select(df, list(facts.values())).collect()
    assert typed[1]["a"] == 123 and typed[2]["b"] == Decimal("1.01") and typed[1]["cnpj_x"] == "00123"


def test_typed_select_rejects_collisions(spark):
    df = spark.createDataFrame([("1", "2")], "`a.b` string, `a-b` string")
    with pytest.raises(ValueError):
        typed_select(df, column_facts(df, "t"))


def test_named_types_win_over_values(spark):
    df = spark.createDataFrame([("007", "1"), ("12", "x`y")], "`co``de` string, n string")
    facts = column_facts(df, "t", types={"co`de": "string"})
    assert [f.data_type for f in facts] == ["string", "string"]
    assert column_facts(df, "t")[0].data_type == "bigint"
    assert typed_select(df, facts).collect()[0][0] == "007"


def test_signed_option(spark):
    df = spark.createDataFrame([("1",), ("-7",)], "a string")
    assert column_facts(df, "t")[0].data_type == "string"
    assert column_facts(df, "t", signed=True)[0].data_type == "bigint"
    assert column_facts(df, "t", money_type="decimal(20,4)")[0].data_type == "string"


def test_utc_hour_and_date_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = spark.createDataFrame([("2024-01-02T01:30:00Z",)], "s string").select(C.to_iso_instant("s").alias("t"))
        row = df.select(F.unix_micros(C.utc_hour("t")).alias("h"), C.utc_date("t").alias("d")).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.h == int(dt.datetime(2024, 1, 2, 1, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert row.d == dt.date(2024, 1, 2)


def test_type_drift_between_loads(spark):
    from strata.plans.quality import type_drift

    l1, l2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    df = spark.createDataFrame(
        [("1", "2024-01-01", l1), ("2", "2024-01-02", l1), ("3", "31/01/2024", l2), (None, None, l2)],
        "a string, d string, data_atualizacao timestamp",
    )
    got = {(c, load): rule for _, c, load, rule in type_drift(df, "t")}
    assert got == {("a", l1): 1, ("d", l1): 3, ("a", l2): 1, ("d", l2): 6}
