"""Reading named tables from a folder, and checking that they exist.

A *table folder* holds one Parquet dataset per table, ``<folder>/<name>.parquet``.
Existence is checked through the Hadoop file system of the path, so the same
code works on a local disk, HDFS or an object store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.session import table_path

# The landed tables of the transfers feed that carry Gold keys, in load order.
LANDED_TABLES = (
    "plano_acao",
    "plano_acao_meta",
    "plano_acao_historico",
    "relatorio_gestao",
    "relatorio_gestao_analise",
    "relatorio_gestao_analise_responsavel",
    "programa",
    "programa_beneficiario",
)

PAGES_TABLE = "api_pages"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when the path exists on its file system."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def delete_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made in this run."""
    fs, hpath = _fs_path(spark, path)
    fs.delete(hpath, True)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below a folder (empty when absent)."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath)]


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame | None:
    """The table ``name`` of a table folder, or None when it is absent."""
    path = table_path(base_dir, name)
    if not path_exists(spark, path):
        return None
    return spark.read.parquet(path)


def need_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a table folder; an error when it is absent."""
    df = read_table(spark, base_dir, name)
    if df is None:
        raise FileNotFoundError(f"{name} is not among the tables of {base_dir}")
    return df


def read_tables(
    spark: SparkSession, base_dir: str, names: tuple[str, ...] | list[str] = LANDED_TABLES
) -> dict[str, DataFrame]:
    """The present tables among ``names``, keyed by name, in the given order."""
    out: dict[str, DataFrame] = {}
    for name in names:
        df = read_table(spark, base_dir, name)
        if df is not None:
            out[name] = df
    return out


def read_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The page-request table: one row per HTTP request for one page."""
    df = read_table(spark, base_dir, PAGES_TABLE)
    if df is None:
        raise FileNotFoundError(table_path(base_dir, PAGES_TABLE))
    return df
