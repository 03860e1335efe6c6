"""Gold: publish the allow-listed organisations' rows and everything that
hangs off them along the declared foreign-key graph.

Tables are published parents first.  Each written Gold table is read back
from storage before its children use it, so every child is computed from
its parent's rows of this run (and the lineage of a deep cascade stays one
hop long).  Each table is written with its own columns only, replacing the
old table; a child of an empty parent is written empty, so nothing stale
survives.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType

from strata.functions.names import normalize_name
from strata.operators.joins import sized
from strata.operators.subset import (
    DEFAULT_ALLOW_LIST,
    KEY,
    allowlist_filter,
    key_of,
    key_set,
    restrict,
    restrict_by,
)
from strata.plans.graph import GOLD_GRAPH, Edge, edges_by_table, in_publish_order
from strata.plans.silver import refine_all
from strata.session import fresh_location, shared_checkpoint_dir
from strata.sources.tables import read_table, read_tables
from strata.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STATUS_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("parent", StringType()),
        StructField("hop", IntegerType()),
        StructField("status", StringType()),
        StructField("rows", LongType()),
    ]
)

WRITTEN = "written"
MISSING = "missing_input"
FAILED_INPUT = "failed_input"
NO_KEY = "no_key"
NO_KEYS = "no_keys"
SKIPPED_EMPTY = "skipped_empty_parent"


def graph_tables(spark: SparkSession, base_dir: str, graph: tuple[Edge, ...] = GOLD_GRAPH) -> dict[str, DataFrame]:
    """The tables of ``graph`` that ``base_dir`` holds."""
    return read_tables(spark, base_dir, [e.table for e in graph])


def publish(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    warehouse: Warehouse,
    allow_list: Iterable[str] = DEFAULT_ALLOW_LIST,
    graph: tuple[Edge, ...] = GOLD_GRAPH,
    layer: str = "gold",
    only: Iterable[str] | None = None,
    parallelism: int = 8,
    on_empty: str = "write",
    failed: Iterable[str] = (),
) -> list[tuple[str, str | None, int, str, int | None]]:
    """Publish the Gold tables of ``graph`` from ``tables``.

    Tables are written hop by hop; the tables of one hop depend only on
    written parents, so they are written by concurrent Spark jobs.  ``only``
    limits publishing to those tables and their ancestors.  Returns one
    ``(table_name, parent, hop, status, rows)`` per published table:
    ``written``; ``missing_input`` when the table or an ancestor is absent
    (or an ancestor could not be published); ``no_key`` when the table lacks
    the column it is filtered by; ``failed: ...`` on an error, which does not
    stop the other tables.  ``failed`` names tables that exist but could not
    be typed: they are ``failed_input``, and so are their descendants.  What an
    earlier run wrote for a table that can't be published now is replaced by
    an empty table, so no row stays without its parent.  A child of a parent that kept no row is written
    empty; with ``on_empty="skip"`` it is left as it was and reported as
    ``skipped_empty_parent``."""
    allow_list = list(allow_list)
    by = edges_by_table(graph)
    failed = set(failed)
    wanted = None
    if only is not None:
        wanted = set()
        for t in only:
            cur: str | None = t
            while cur is not None:
                wanted.add(cur)
                cur = by[cur].parent
    status: dict[str, str] = {}
    written_rows: dict[str, int] = {}
    results: dict[str, tuple] = {}

    def one(e: Edge):
        rows = None
        try:
            if e.parent is not None and status.get(e.parent) == SKIPPED_EMPTY:
                return SKIPPED_EMPTY, None
            if e.table in failed or e.parent is not None and status[e.parent].startswith("failed"):
                return FAILED_INPUT, None
            if e.parent is not None and status[e.parent] != WRITTEN:
                return MISSING, None
            if on_empty == "skip" and e.parent is not None and written_rows.get(e.parent) == 0:
                return SKIPPED_EMPTY, None
            if e.table not in tables:
                return MISSING, None
            src = tables[e.table]
            if e.key not in src.columns:
                return NO_KEY, None
            if e.parent is None:
                gold = allowlist_filter(src, e.key, allow_list)
            else:
                parent_rows = warehouse.read(layer, e.parent)
                if e.parent_key not in parent_rows.columns:
                    return MISSING, None
                gold = restrict_by(src, e.key, parent_rows, e.parent_key, parent_rows=written_rows.get(e.parent))
            rows = warehouse.overwrite(gold, layer, e.table)
            return WRITTEN, rows
        except Exception as exc:  # one table's failure must not stop the others
            log.warning("%s was not published: %s", e.table, exc)
            return f"failed: {type(exc).__name__}", None

    def outcome(e: Edge):
        st, rows = one(e)
        if st not in (WRITTEN, SKIPPED_EMPTY) and warehouse.has(layer, e.table):
            columns = warehouse.read(layer, e.table).schema
            warehouse.overwrite(spark.createDataFrame([], columns), layer, e.table)
        return st, rows

    edges = [e for e in in_publish_order(graph) if wanted is None or e.table in wanted]
    for hop in sorted({e.hop for e in edges}):
        level = [e for e in edges if e.hop == hop]
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            outcomes = list(pool.map(outcome, level))
        for e, (st, rows) in zip(level, outcomes):
            status[e.table] = st
            if st == WRITTEN:
                written_rows[e.table] = rows
            results[e.table] = (e.table, e.parent, e.hop, st, rows)
    return [results[e.table] for e in edges]


def _status_frame(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, STATUS_SCHEMA)


def publish_from_landed(
    spark: SparkSession, base_dir: str, allow_list: Iterable[str] = DEFAULT_ALLOW_LIST
) -> tuple[DataFrame, Warehouse]:
    """Type the landed tables into Silver, then publish Gold from Silver."""
    wh = Warehouse(spark, fresh_location(spark, "warehouse"))
    landed = graph_tables(spark, base_dir)
    _, typed = refine_all(spark, landed, wh)
    return _status_frame(spark, publish_typed(spark, typed, wh, allow_list, landed)), wh


def publish_typed(
    spark: SparkSession,
    typed: DataFrame,
    warehouse: Warehouse,
    allow_list: Iterable[str] = DEFAULT_ALLOW_LIST,
    landed: dict[str, DataFrame] | None = None,
) -> list[tuple]:
    """Publish Gold from the Silver tables that a run wrote, given its table
    status.  Silver skips ``landed`` tables without rows; Gold has them empty,
    whatever an earlier run left in Silver."""
    status = {r.table_name: r.status for r in typed.collect()}
    silver = {t: warehouse.read("silver", t) for t, st in status.items() if st == "written"}
    for t, st in status.items():
        if st == "skipped_empty" and t in (landed or {}):
            silver[t] = landed[t].toDF(*map(normalize_name, landed[t].columns)).limit(0)
    return publish(spark, silver, warehouse, allow_list, failed=[t for t, st in status.items() if st not in ("written", "skipped_empty")])


def gold_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    """The full Gold layer from the landed tables of ``base_dir``: one status
    row per Gold table of the graph."""
    return publish_from_landed(spark, base_dir)[0]


def gold_empty_allowlist(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish Gold twice into the same warehouse, first with the real
    allow-list, then with one that matches nothing: every present table is
    replaced by an empty one with the same columns."""
    status, wh = publish_from_landed(spark, base_dir)
    silver = {t: wh.read("silver", t) for t in wh.tables("silver")}
    return _status_frame(spark, publish(spark, silver, wh, ["00000000000000"]))


def gold_rerun(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish Gold after a run that stopped part way (only the first tables
    written), then again over unchanged inputs; tables are overwritten, never
    appended, so the final layer equals one clean publish."""
    wh = Warehouse(spark, fresh_location(spark, "warehouse"))
    refine_all(spark, graph_tables(spark, base_dir), wh)
    silver = {t: wh.read("silver", t) for t in wh.tables("silver")}
    publish(spark, silver, wh, only=["plano_acao_meta", "programa_beneficiario"])
    return _status_frame(spark, publish(spark, silver, wh))


# Sub-trees of the graph, from the landed tables ------------------------------


def _landed_publish(spark: SparkSession, base_dir: str, only: list[str]):
    wh = Warehouse(spark, fresh_location(spark, "gold"))
    tables = graph_tables(spark, base_dir)
    return publish(spark, tables, wh, only=only), wh, tables


def _children_report(
    spark: SparkSession,
    base_dir: str,
    targets: list[str],
    empty_keys: str | None = None,
) -> DataFrame:
    """Publish ``targets`` (and their ancestors) and report the targets.

    With ``empty_keys`` set, a target whose parent kept no key gets that
    status, whether or not the target exists."""
    results, wh, tables = _landed_publish(spark, base_dir, targets)
    by = edges_by_table()
    found = {r[0]: r for r in results}
    out = []
    for t in targets:
        _, _, _, st, rows = found[t]
        parent = by[t].parent
        if empty_keys and found[parent][3] == WRITTEN:
            keys = key_set(wh.read("gold", parent), by[t].parent_key)
            if keys.isEmpty():
                st, rows = empty_keys, None
        if st != WRITTEN:
            rows = None
        out.append((t, st, rows))
    return spark.createDataFrame(out, "table_name string, status string, rows bigint")


PLAN_CHILDREN = [
    "plano_acao_analise",
    "plano_acao_dado_bancario",
    "plano_acao_destinacao_recursos",
    "plano_acao_historico",
    "plano_acao_meta",
    "relatorio_gestao",
    "termo_adesao",
]


def gold_plano_acao_children(spark: SparkSession, base_dir: str) -> DataFrame:
    """Carry the Gold plans' keys to the seven tables that refer to a plan.
    When the Gold plans hold no key, every target reports ``no_keys``."""
    results, wh, tables = _landed_publish(spark, base_dir, PLAN_CHILDREN)
    found = {r[0]: r for r in results}
    no_keys = found["plano_acao"][3] == WRITTEN and key_set(
        wh.read("gold", "plano_acao"), "id_plano_acao"
    ).isEmpty()
    out = []
    for t in PLAN_CHILDREN:
        st, rows = found[t][3], found[t][4]
        if no_keys:
            st, rows = NO_KEYS, None
        out.append((t, st, rows if st == WRITTEN else None))
    return spark.createDataFrame(out, "table_name string, status string, rows bigint")


def gold_programa_children(spark: SparkSession, base_dir: str) -> DataFrame:
    """Programmes and agile-management records of the Gold beneficiaries."""
    return _children_report(spark, base_dir, ["programa", "programa_gestao_agil"])


def gold_relatorio_gestao_children(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actions and reviews of the Gold management reports."""
    return _children_report(spark, base_dir, ["relatorio_gestao_acoes", "relatorio_gestao_analise"])


def gold_meta_acao(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actions of the Gold plans' goals; ``no_keys`` when the Gold goals hold
    no key."""
    return _children_report(spark, base_dir, ["plano_acao_meta_acao"], empty_keys=NO_KEYS)


def gold_analise_responsavel(spark: SparkSession, base_dir: str) -> DataFrame:
    """People in charge of the Gold plans' analyses (analysis key renamed to
    the responsible table's foreign key)."""
    return _children_report(spark, base_dir, ["plano_acao_analise_responsavel"])


def _published_rows(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    results, wh, _ = _landed_publish(spark, base_dir, [table])
    st = {r[0]: r[3] for r in results}[table]
    if st != WRITTEN:
        raise RuntimeError(f"{table} was not published: {st}")
    return wh.read("gold", table)


def gold_root_plano_acao(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write and return the Gold action plans: rows of allow-listed recipients."""
    return _published_rows(spark, base_dir, "plano_acao")


def gold_root_programa_beneficiario(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write and return the Gold programme beneficiaries."""
    return _published_rows(spark, base_dir, "programa_beneficiario")


def gold_relatorio_gestao_responsavel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write and return the people in charge of reviews of Gold reports, three
    hops below the allow-listed plans."""
    return _published_rows(spark, base_dir, "relatorio_gestao_analise_responsavel")


# Single operators ---------------------------------------------------------


def _need(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    df = read_table(spark, base_dir, name)
    if df is None:
        raise FileNotFoundError(f"{name} is not among the tables of {base_dir}")
    return df


def gold_plans(spark: SparkSession, base_dir: str, allow_list: Iterable[str] = DEFAULT_ALLOW_LIST) -> DataFrame:
    """Landed action plans of allow-listed recipients (not written)."""
    return allowlist_filter(_need(spark, base_dir, "plano_acao"), "cnpj_ente_recebedor_plano_acao", allow_list)


def distinct_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct integer plan keys of the Gold plans."""
    return key_set(gold_plans(spark, base_dir), "id_plano_acao").select(F.col(KEY).alias("id_plano_acao"))


def semi_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status-history rows of the Gold plans, history columns only."""
    keys = key_set(gold_plans(spark, base_dir), "id_plano_acao")
    return restrict(_need(spark, base_dir, "plano_acao_historico"), "id_plano_acao", keys)


def semi_join_renamed(spark: SparkSession, base_dir: str) -> DataFrame:
    """People in charge of reviews that exist: review id matched to the
    responsible table's differently named foreign key."""
    return restrict_by(
        _need(spark, base_dir, "relatorio_gestao_analise_responsavel"),
        "relatorio_gestao_analise_fk",
        _need(spark, base_dir, "relatorio_gestao_analise"),
        "id_relatorio_gestao_analise",
    )


def parent_subset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Programmes that at least one Gold beneficiary refers to."""
    children = allowlist_filter(
        _need(spark, base_dir, "programa_beneficiario"), "cnpj_beneficiario_programa", DEFAULT_ALLOW_LIST
    )
    return restrict_by(_need(spark, base_dir, "programa"), "id_programa", children, "id_programa")


def cascade_subset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews two hops below the Gold plans: plan to report to review."""
    reports = restrict_by(
        _need(spark, base_dir, "relatorio_gestao"), "id_plano_acao", gold_plans(spark, base_dir), "id_plano_acao"
    )
    return restrict_by(
        _need(spark, base_dir, "relatorio_gestao_analise"), "id_relatorio_gestao", reports, "id_relatorio_gestao"
    )


def contract_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each Gold table: does it exist, does it carry its key column, and
    how many rows does it have."""
    tables = graph_tables(spark, base_dir)
    counts = {}
    if tables:
        union = None
        for name, df in tables.items():
            part = df.select(F.lit(name).alias("table_name"))
            union = part if union is None else union.unionByName(part)
        counts = {r.table_name: r["count"] for r in union.groupBy("table_name").count().collect()}
    rows = []
    for e in GOLD_GRAPH:
        exists = e.table in tables
        has_key = exists and e.key in tables[e.table].columns
        status = "missing" if not exists else ("no_key" if not has_key else "ok")
        rows.append((e.table, e.key, exists, has_key, status, counts.get(e.table, 0) if exists else None))
    schema = StructType(
        [
            StructField("table_name", StringType()),
            StructField("key_column", StringType()),
            StructField("exists", BooleanType()),
            StructField("has_key", BooleanType()),
            StructField("status", StringType()),
            StructField("rows", LongType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def cascade_fixpoint(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    allow_list: Iterable[str] = DEFAULT_ALLOW_LIST,
    graph: tuple[Edge, ...] = GOLD_GRAPH,
    parallelism: int = 8,
) -> list[tuple[str, int, int]]:
    """Restrict every table of ``graph`` at once, round after round, until
    no table changes.

    Roots start as their allow-listed rows, other tables as all their rows.
    In each round every child keeps the rows whose key matches its parent's
    rows of the previous round.  Each round's keys are checkpointed to the
    shared folder, which cuts the lineage that would otherwise grow with the
    number of rounds.  Returns ``(table, rows, rounds_changed)`` per present
    table, where ``rounds_changed`` counts the rounds that changed anything."""
    # Edges are limited to present tables: a table whose parent is absent
    # has no edge and keeps all its rows.
    present = [e for e in graph if e.table in tables]
    restricted = {e.table: e for e in present if e.parent is not None and e.parent in tables}
    cur: dict[str, DataFrame] = {}
    counts: dict[str, int] = {}
    for e in present:
        df = tables[e.table]
        if e.parent is None and e.key in df.columns:
            df = allowlist_filter(df, e.key, allow_list)
        keys = {e.key, *(c.parent_key for c in restricted.values() if c.parent == e.table)}
        cur[e.table] = df.select(*(c for c in df.columns if c in keys)).checkpoint(eager=True)
        counts[e.table] = cur[e.table].count()
    rounds = 0
    while True:

        def step(e: Edge) -> tuple[str, DataFrame, int]:
            kept = restrict_by(
                cur[e.table], e.key, cur[e.parent], e.parent_key, parent_rows=counts[e.parent]
            ).checkpoint(eager=True)
            return e.table, kept, kept.count()

        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            done = list(pool.map(step, restricted.values()))
        nxt = dict(cur)
        new_counts = dict(counts)
        for table, kept, n in done:
            nxt[table], new_counts[table] = kept, n
        if new_counts == counts:
            break
        rounds += 1
        cur, counts = nxt, new_counts
    return [(e.table, counts[e.table], rounds) for e in present]


def edge_list_cascade_fixpoint(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows kept per table by the round-based cascade over the whole graph,
    and the number of rounds that changed anything."""
    shared_checkpoint_dir(spark)
    rows = cascade_fixpoint(spark, graph_tables(spark, base_dir))
    return spark.createDataFrame(rows, "table_name string, rows bigint, rounds int")


def integrity(
    spark: SparkSession, warehouse: Warehouse, graph: tuple[Edge, ...] = GOLD_GRAPH, layer: str = "gold"
) -> DataFrame:
    """Per written Gold child: its rows, and the rows whose key matches no row
    of its parent's Gold table (NULL keys included).  Zero orphans everywhere
    means the published subset is referentially consistent.  One union of
    per-edge aggregates, so the whole check is a single Spark job."""
    parts = []
    for e in graph:
        if e.parent is None or not (warehouse.has(layer, e.table) and warehouse.has(layer, e.parent)):
            continue
        child = warehouse.read(layer, e.table)
        keys = sized(key_set(warehouse.read(layer, e.parent), e.parent_key).withColumn("__found", F.lit(True)))
        flagged = child.select(key_of(child, e.key).alias("__k")).join(keys, F.col("__k") == keys[KEY], "left")
        parts.append(
            flagged.agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(F.col("__found").isNull()).alias("orphan_rows"),
            ).select(
                F.lit(e.table).alias("table_name"),
                F.lit(e.parent).alias("parent"),
                F.col("rows").cast("bigint"),
                F.col("orphan_rows").cast("bigint"),
            )
        )
    if not parts:
        return spark.createDataFrame([], "table_name string, parent string, rows bigint, orphan_rows bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def gold_integrity_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish Gold from the landed tables of ``base_dir`` (through Silver),
    then check every written child against its parent's Gold rows."""
    _, wh = publish_from_landed(spark, base_dir)
    return integrity(spark, wh)


# Expected-result SQL (DuckDB, tables registered as views under their names) ------


def int_key_sql(c: str) -> str:
    """SQL for the integer a key text denotes (NULL when it denotes none)."""
    return rf"(CASE WHEN regexp_full_match({c}, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim({c}) AS BIGINT) END)"


ALLOW_LIST_SQL = ", ".join(f"'{v}'" for v in DEFAULT_ALLOW_LIST)

GOLD_ROOT_PLANO_ACAO_SQL = f"""
SELECT * FROM plano_acao WHERE cnpj_ente_recebedor_plano_acao IN ({ALLOW_LIST_SQL})
"""

GOLD_ROOT_PROGRAMA_BENEFICIARIO_SQL = f"""
SELECT * FROM programa_beneficiario WHERE cnpj_beneficiario_programa IN ({ALLOW_LIST_SQL})
"""

_GOLD_PLAN_KEYS_SQL = f"""
SELECT DISTINCT {int_key_sql('id_plano_acao')} AS k FROM plano_acao
WHERE cnpj_ente_recebedor_plano_acao IN ({ALLOW_LIST_SQL})
"""

DISTINCT_KEYS_SQL = f"""
SELECT k AS id_plano_acao FROM ({_GOLD_PLAN_KEYS_SQL}) WHERE k IS NOT NULL
"""

SEMI_JOIN_SQL = f"""
SELECT h.* FROM plano_acao_historico h
WHERE {int_key_sql('h.id_plano_acao')} IN (SELECT k FROM ({_GOLD_PLAN_KEYS_SQL}) WHERE k IS NOT NULL)
"""

SEMI_JOIN_RENAMED_SQL = f"""
SELECT r.* FROM relatorio_gestao_analise_responsavel r
WHERE {int_key_sql('r.relatorio_gestao_analise_fk')} IN (
  SELECT {int_key_sql('id_relatorio_gestao_analise')} FROM relatorio_gestao_analise
  WHERE {int_key_sql('id_relatorio_gestao_analise')} IS NOT NULL)
"""

PARENT_SUBSET_SQL = f"""
SELECT p.* FROM programa p
WHERE {int_key_sql('p.id_programa')} IN (
  SELECT {int_key_sql('id_programa')} FROM programa_beneficiario
  WHERE cnpj_beneficiario_programa IN ({ALLOW_LIST_SQL}) AND {int_key_sql('id_programa')} IS NOT NULL)
"""

_GOLD_REPORT_KEYS_SQL = f"""
SELECT DISTINCT {int_key_sql('id_relatorio_gestao')} AS k FROM relatorio_gestao
WHERE {int_key_sql('id_plano_acao')} IN (SELECT k FROM ({_GOLD_PLAN_KEYS_SQL}) WHERE k IS NOT NULL)
"""

CASCADE_SUBSET_SQL = f"""
SELECT a.* FROM relatorio_gestao_analise a
WHERE {int_key_sql('a.id_relatorio_gestao')} IN (SELECT k FROM ({_GOLD_REPORT_KEYS_SQL}) WHERE k IS NOT NULL)
"""

GOLD_RELATORIO_GESTAO_RESPONSAVEL_SQL = f"""
SELECT r.* FROM relatorio_gestao_analise_responsavel r
WHERE {int_key_sql('r.relatorio_gestao_analise_fk')} IN (
  SELECT {int_key_sql('id_relatorio_gestao_analise')} FROM relatorio_gestao_analise
  WHERE {int_key_sql('id_relatorio_gestao')} IN (SELECT k FROM ({_GOLD_REPORT_KEYS_SQL}) WHERE k IS NOT NULL)
    AND {int_key_sql('id_relatorio_gestao_analise')} IS NOT NULL)
"""
