"""Streams fed in shuffled pieces, across a restart, end equal to batch."""

from __future__ import annotations

import os
import random
import shutil

from compare import diff, rows_of_spark
from datatables import table_dir

from strata.operators.history import latest_status
from strata.plans.analytics import merge_loads
from strata.streaming import jobs
from strata.streaming.sinks import run_to_end, table_stream

SMALL = table_dir("sf0.001")


def _split(spark, src: str, name: str, pieces: int, dest: str, seed: int) -> list[str]:
    """Write table ``name`` as ``pieces`` files in a random row order."""
    df = spark.read.parquet(f"{src}/{name}.parquet")
    tmp = f"{dest}/_parts"
    df.orderBy((df.columns[0])).repartition(pieces).write.parquet(tmp)
    files = sorted(f for f in os.listdir(tmp) if f.endswith(".parquet"))
    random.Random(seed).shuffle(files)
    return [os.path.join(tmp, f) for f in files]


def _deliver(files, inbox):
    os.makedirs(inbox, exist_ok=True)
    for i, f in enumerate(files):
        shutil.copy(f, os.path.join(inbox, f"piece-{i:03d}-" + os.path.basename(f)))


def _run_in_two_halves(spark, scratch, name, start):
    files = _split(spark, SMALL, name, 6, scratch, seed=3)
    inbox_base = f"{scratch}/inbox"
    inbox = f"{inbox_base}/{name}.parquet"
    _deliver(files[:3], inbox)
    query, table = start(spark, table_stream(spark, inbox_base, name, 1), f"{scratch}/job")
    run_to_end(query)
    _deliver(files[3:], inbox)
    query, table = start(spark, table_stream(spark, inbox_base, name, 1), f"{scratch}/job")
    run_to_end(query)
    return table.read()


def test_latest_status_stream_equals_batch(spark, scratch):
    got = _run_in_two_halves(spark, scratch, "plano_acao_historico", jobs.start_latest_status)
    want = latest_status(spark.read.parquet(f"{SMALL}/plano_acao_historico.parquet"))
    assert diff(rows_of_spark(got), rows_of_spark(want.select(*got.columns))) is None


def test_current_plans_stream_equals_batch(spark, scratch):
    got = _run_in_two_halves(spark, scratch, "plano_acao", jobs.start_current_plans)
    want = merge_loads(spark.read.parquet(f"{SMALL}/plano_acao.parquet"))
    assert diff(rows_of_spark(got), rows_of_spark(want.select(*got.columns))) is None


def test_page_counts_stream_equals_batch(spark, scratch):
    got = _run_in_two_halves(spark, scratch, "api_pages", jobs.start_page_counts)
    pages = spark.read.parquet(f"{SMALL}/api_pages.parquet")
    want = jobs.page_counts(pages)
    assert diff(rows_of_spark(got), rows_of_spark(want.select(*got.columns))) is None
