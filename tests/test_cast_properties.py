"""Casts against Python's own rules on many generated texts (one Spark job each)."""

from __future__ import annotations

import datetime as dt
import decimal
import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from strata.functions import casts as C
from strata.functions.names import normalize_name

INT_RE = re.compile(r"\s*[+-]?[0-9]+\s*")
DEC_RE = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)")


def _texts(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    alphabet = "0123456789.,+- eE:T/"
    out = []
    for _ in range(n):
        kind = rng.random()
        if kind < 0.3:
            out.append(str(rng.randint(-(10**20), 10**20)))
        elif kind < 0.6:
            out.append(f"{rng.randint(-10**6, 10**6)}{rng.choice(['.', ','])}{rng.randint(0, 10**4):0{rng.randint(1, 5)}d}")
        elif kind < 0.8:
            out.append(f"{rng.randint(0, 2100):04d}-{rng.randint(0, 13):02d}-{rng.randint(0, 32):02d}")
        else:
            out.append("".join(rng.choice(alphabet) for _ in range(rng.randint(0, 8))))
    return out


def _python_int(s: str):
    if not INT_RE.fullmatch(s):
        return None
    v = int(s.strip())
    return v if -(2**63) <= v < 2**63 else None


def _python_money(s: str):
    t = s.replace(",", ".")
    if not DEC_RE.fullmatch(t):
        return None
    v = decimal.Decimal(t).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
    return v if abs(v) < decimal.Decimal(10) ** 28 else None


def _python_date(s: str):
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
        return None
    try:
        return dt.date(int(s[:4]), int(s[5:7]), int(s[8:]))
    except ValueError:
        return None


def test_casts_match_python_rules(spark):
    texts = _texts(seed=5, n=5000)
    df = spark.createDataFrame([(t,) for t in texts], "s string").repartition(4)
    rows = df.select("s", C.to_bigint("s").alias("i"), C.to_money("s").alias("m"), C.to_date("s").alias("d")).collect()
    for r in rows:
        assert r.i == _python_int(r.s), r
        assert r.m == _python_money(r.s), r
        assert r.d == _python_date(r.s), r


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=12))
def test_normalized_names_have_no_separators(name):
    out = normalize_name(name)
    assert not any(sep in out for sep in (" ", "-", "/", ":", "."))
    assert out == out.strip()
    assert normalize_name(out) == out


def test_typed_columns_keep_rows(spark):
    df = spark.createDataFrame([(t,) for t in _texts(seed=9, n=500)], "s string")
    from strata.operators.typing import column_facts, typed_select

    facts = column_facts(df, "t")
    assert typed_select(df, facts).count() == df.count()
