"""The folders of test tables, and DuckDB views over them.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import glob
import os

import duckdb

DATA_DIR = os.environ["TEST_DATA_DIR"]


def table_dir(name: str) -> str:
    return os.path.join(DATA_DIR, name)


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(f)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{f}'")
    return con
