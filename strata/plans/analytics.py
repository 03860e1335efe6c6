"""Reports over the landed and Gold data: current state, history, values.

Each function takes ``(spark, base_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.casts import to_bigint, to_money
from strata.operators import history as H
from strata.operators.joins import sized
from strata.operators.subset import DEFAULT_ALLOW_LIST, allowlist_filter
from strata.plans.gold import ALLOW_LIST_SQL, int_key_sql
from strata.plans.silver import ISO_INSTANT_SQL
from strata.session import fresh_location
from strata.sources.tables import read_table
from strata.sources.warehouse import write_counted


def _need(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    df = read_table(spark, base_dir, name)
    if df is None:
        raise FileNotFoundError(f"{name} is not among the tables of {base_dir}")
    return df


# Current state --------------------------------------------------------------


def merge_loads(plans: DataFrame) -> DataFrame:
    """The current action-plan table: each plan as of its latest load."""
    return H.current_rows(plans, "id_plano_acao")


def landed_upsert_by_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the merged current action-plan table and return it.  Merging the
    same loads into it again would give the same table."""
    out = fresh_location(spark, "current-plans")
    write_counted(merge_loads(_need(spark, base_dir, "plano_acao")), out)
    return spark.read.parquet(out)


def plan_value_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current planned value per state: plans, valued plans, total and mean."""
    cur = merge_loads(_need(spark, base_dir, "plano_acao"))
    v = to_money("valor_total_plano_acao")
    agg = cur.groupBy(F.col("uf_ente_recebedor_plano_acao").alias("uf")).agg(
        F.count("*").alias("plans"),
        F.count(v).alias("valued"),
        F.sum(v.cast("decimal(38,2)")).alias("total"),
    )
    # Half up to cents in whole numbers: (2 * cents + valued) div (2 * valued).
    # Without its remainder the numerator divides exactly.
    over = (F.abs("total") * 200).cast("decimal(38,0)") + F.col("valued")
    under = (F.col("valued") * 2).cast("decimal(20,0)")
    cents = ((over - over % under) / under).cast("decimal(32,0)")
    mean = F.when(F.col("valued") > 0, (F.when(F.col("total") < 0, -cents).otherwise(cents) / 100).cast("decimal(30,2)"))
    return agg.select(
        "uf",
        F.col("plans").cast("bigint"),
        F.col("valued").cast("bigint"),
        F.col("total").cast("decimal(38,2)"),
        mean.alias("mean"),
    )


def approx_value_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of planned value per state.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so a
    state holding most plans is summarised in pieces; with ``accuracy`` 10000
    the rank error is at most n/10000, far inside 1% of n, and groups of up
    to a few thousand values are answered exactly.  The summary holds doubles,
    so each answer is mapped back to the smallest value that gives it."""
    plans = _need(spark, base_dir, "plano_acao")
    v = to_money("valor_total_plano_acao")
    vals = plans.select(F.col("uf_ente_recebedor_plano_acao").alias("uf"), v.alias("v")).where(F.col("v").isNotNull())
    near = F.col("v").cast("double")
    ranks = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    found = sized(vals.groupBy("uf").agg(F.percentile_approx(near, list(ranks.values()), accuracy).alias("q")))
    return (
        vals.join(found.withColumnRenamed("uf", "state"), F.col("uf").eqNullSafe(F.col("state")))
        .groupBy("uf")
        .agg(F.count("*").alias("n"), *[F.min(F.when(near == F.col("q")[i], F.col("v"))).alias(p) for i, p in enumerate(ranks)])
    )


def approx_top_recipients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Organisations holding more than 1% of the action plans, with their
    counts.  Rows are counted before they are shuffled, so exact counts cost
    one row per organisation and task."""
    plans = _need(spark, base_dir, "plano_acao")
    counts = plans.groupBy(F.col("cnpj_ente_recebedor_plano_acao").alias("cnpj")).agg(F.count("*").alias("approx_rows"))
    return counts.where(F.col("cnpj").isNotNull() & (F.col("approx_rows") > 0.01 * plans.count()))


def programme_beneficiary_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Beneficiary rows and distinct organisations per programme id, and
    whether the programme table knows the id."""
    ben = _need(spark, base_dir, "programa_beneficiario")
    prog = _need(spark, base_dir, "programa")
    known = prog.select(to_bigint("id_programa").alias("id_programa")).where(F.col("id_programa").isNotNull()).distinct()
    counts = (
        ben.select(to_bigint("id_programa").alias("id_programa"), "cnpj_beneficiario_programa")
        .where(F.col("id_programa").isNotNull())
        .groupBy("id_programa")
        .agg(F.count("*").alias("rows"), F.count_distinct("cnpj_beneficiario_programa").alias("beneficiaries"))
    )
    k = sized(known.withColumn("known", F.lit(True)))
    return counts.join(k, "id_programa", "left").select(
        "id_programa",
        F.col("rows").cast("bigint"),
        F.col("beneficiaries").cast("bigint"),
        F.coalesce("known", F.lit(False)).alias("known"),
    )


# History --------------------------------------------------------------------


def historico_latest_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each plan's current situation from its status history."""
    return H.latest_status(_need(spark, base_dir, "plano_acao_historico"))


def plan_status_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Time each plan spent in each situation."""
    return H.status_spells(_need(spark, base_dir, "plano_acao_historico"))


def late_history_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """History rows that arrived after a later moment was already loaded."""
    return H.late_rows(_need(spark, base_dir, "plano_acao_historico"))


# Gold dashboards ----------------------------------------------------------------


def _recipient_plans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct ``(cnpj, plan)`` of allow-listed recipients."""
    plans = allowlist_filter(_need(spark, base_dir, "plano_acao"), "cnpj_ente_recebedor_plano_acao", DEFAULT_ALLOW_LIST)
    return plans.select(
        F.col("cnpj_ente_recebedor_plano_acao").alias("cnpj"), to_bigint("id_plano_acao").alias("plan")
    ).distinct()


def _recipient_reports(spark: SparkSession, base_dir: str, plans: DataFrame) -> DataFrame:
    rep = _need(spark, base_dir, "relatorio_gestao").select(
        to_bigint("id_plano_acao").alias("plan"), to_bigint("id_relatorio_gestao").alias("report")
    )
    return rep.join(sized(plans.where(F.col("plan").isNotNull())), "plan").select("cnpj", "report")


def recipient_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per allow-listed organisation: plans, goals, status changes, reports
    and reviews held in Gold."""
    plans = _recipient_plans(spark, base_dir)
    keyed_plans = sized(plans.where(F.col("plan").isNotNull()))

    def per_cnpj(table: str, id_col: str, name: str) -> DataFrame:
        t = _need(spark, base_dir, table).select(to_bigint("id_plano_acao").alias("plan"), to_bigint(id_col).alias("x"))
        return t.join(keyed_plans, "plan").groupBy("cnpj").agg(F.count_distinct("x").alias(name))

    goals = per_cnpj("plano_acao_meta", "id_meta_plano_acao", "goals")
    history = per_cnpj("plano_acao_historico", "id_historico_plano_acao", "history")
    reports_rows = _recipient_reports(spark, base_dir, plans)
    reports = reports_rows.groupBy("cnpj").agg(F.count_distinct("report").alias("reports"))
    rev = _need(spark, base_dir, "relatorio_gestao_analise").select(
        to_bigint("id_relatorio_gestao").alias("report"), to_bigint("id_relatorio_gestao_analise").alias("review")
    )
    reviews = (
        rev.join(sized(reports_rows.where(F.col("report").isNotNull()).distinct()), "report")
        .groupBy("cnpj")
        .agg(F.count_distinct("review").alias("reviews"))
    )
    base = plans.groupBy("cnpj").agg(F.count_distinct("plan").alias("plans"))
    out = base
    for part in (goals, history, reports, reviews):
        out = out.join(part, "cnpj", "left")
    return out.select(
        "cnpj",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
            for c in ("plans", "goals", "history", "reports", "reviews")
        ],
    )


def review_outcomes_by_recipient(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review outcomes of each allow-listed organisation's reports: each
    review counts once, with the outcome of its latest load (then the
    greatest text)."""
    plans = _recipient_plans(spark, base_dir)
    reports = _recipient_reports(spark, base_dir, plans).where(F.col("report").isNotNull()).distinct()
    rev = _need(spark, base_dir, "relatorio_gestao_analise").select(
        to_bigint("id_relatorio_gestao").alias("report"),
        to_bigint("id_relatorio_gestao_analise").alias("review"),
        "data_atualizacao",
        "resultado_analise",
    )
    matched = rev.join(sized(reports), "report").where(F.col("review").isNotNull())
    per_review = matched.groupBy("cnpj", "review").agg(
        F.max(F.struct("data_atualizacao", "resultado_analise")).alias("o")
    )
    return per_review.groupBy("cnpj", F.col("o.resultado_analise").alias("resultado")).agg(
        F.count("*").cast("bigint").alias("reviews")
    )


# Expected-result SQL (DuckDB, tables registered as views under their names) ------

_MONEY_SQL = r"""(CASE WHEN regexp_full_match(replace({c}, ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
       THEN TRY_CAST(replace({c}, ',', '.') AS DECIMAL(30,2)) END)"""

LANDED_UPSERT_BY_ID_SQL = """
SELECT DISTINCT p.* FROM plano_acao p
JOIN (SELECT id_plano_acao, max(data_atualizacao) AS m FROM plano_acao GROUP BY id_plano_acao) l
  ON p.id_plano_acao IS NOT DISTINCT FROM l.id_plano_acao AND p.data_atualizacao = l.m
"""

PLAN_VALUE_BY_STATE_SQL = f"""
WITH cur AS ({LANDED_UPSERT_BY_ID_SQL}),
v AS (SELECT uf_ente_recebedor_plano_acao AS uf, {_MONEY_SQL.format(c='valor_total_plano_acao')} AS v FROM cur),
g AS (SELECT uf, count(*) AS plans, count(v) AS valued, sum(v)::DECIMAL(38,2) AS total FROM v GROUP BY uf)
SELECT uf, plans, valued, total,
  CASE WHEN valued > 0 THEN
    (sign(total) * ((abs(total) * 100)::HUGEINT * 2 + valued) // (2 * valued))::DECIMAL(38,0) / 100 END::DECIMAL(30,2) AS mean
FROM g
"""

APPROX_VALUE_QUANTILES_SQL = f"""
WITH v AS (
  SELECT uf_ente_recebedor_plano_acao AS uf, {_MONEY_SQL.format(c='valor_total_plano_acao')} AS v FROM plano_acao
), g AS (
  SELECT uf, count(v) AS n, list_sort(list(v) FILTER (WHERE v IS NOT NULL)) AS s FROM v GROUP BY uf HAVING count(v) > 0
)
SELECT uf, n, s[ceil(0.5 * n)::BIGINT] AS p50, s[ceil(0.9 * n)::BIGINT] AS p90, s[ceil(0.99 * n)::BIGINT] AS p99 FROM g
"""

PROGRAMME_BENEFICIARY_COUNTS_SQL = f"""
SELECT {int_key_sql('b.id_programa')} AS id_programa, count(*) AS rows,
  count(DISTINCT b.cnpj_beneficiario_programa) AS beneficiaries,
  {int_key_sql('b.id_programa')} IN (
    SELECT {int_key_sql('id_programa')} FROM programa WHERE {int_key_sql('id_programa')} IS NOT NULL) AS known
FROM programa_beneficiario b
WHERE {int_key_sql('b.id_programa')} IS NOT NULL
GROUP BY 1
"""

_EVENTS_SQL = f"""
SELECT {int_key_sql('id_plano_acao')} AS plan, {ISO_INSTANT_SQL.format(c='data_hora_historico')} AS ts,
       data_atualizacao AS load, {int_key_sql('id_historico_plano_acao')} AS hid, situacao_historico AS situacao
FROM plano_acao_historico
"""

HISTORICO_LATEST_STATUS_SQL = f"""
WITH e AS (SELECT * FROM ({_EVENTS_SQL}) WHERE plan IS NOT NULL AND ts IS NOT NULL)
SELECT plan AS id_plano_acao,
  max({{'t': ts, 'l': load, 'hn': hid IS NOT NULL, 'h': coalesce(hid, 0),
       'sn': situacao IS NOT NULL, 's': coalesce(situacao, ''), 'v': situacao}}).v AS situacao,
  max(ts) AS changed_at, count(*) AS events
FROM e GROUP BY plan
"""

PLAN_STATUS_DURATIONS_SQL = f"""
WITH e AS (SELECT DISTINCT plan, ts, situacao FROM ({_EVENTS_SQL}) WHERE plan IS NOT NULL AND ts IS NOT NULL),
n AS (SELECT *, lead(ts) OVER (PARTITION BY plan ORDER BY ts, situacao NULLS FIRST) AS nxt FROM e)
SELECT plan AS id_plano_acao, situacao, count(*) AS spells,
       (sum(epoch_us(nxt) - epoch_us(ts)) // 1000000)::BIGINT AS seconds
FROM n WHERE nxt IS NOT NULL GROUP BY plan, situacao
"""

LATE_HISTORY_ROWS_SQL = f"""
WITH e AS (SELECT * FROM ({_EVENTS_SQL}) WHERE plan IS NOT NULL AND ts IS NOT NULL)
SELECT a.load AS data_atualizacao, a.plan AS id_plano_acao, count(*) AS late_rows, min(a.ts) AS earliest
FROM e a
WHERE EXISTS (SELECT 1 FROM e b WHERE b.plan = a.plan AND b.load < a.load AND b.ts > a.ts)
GROUP BY a.load, a.plan
"""

_RECIPIENT_PLANS_SQL = f"""
SELECT DISTINCT cnpj_ente_recebedor_plano_acao AS cnpj, {int_key_sql('id_plano_acao')} AS plan
FROM plano_acao WHERE cnpj_ente_recebedor_plano_acao IN ({ALLOW_LIST_SQL})
"""

RECIPIENT_SUMMARY_SQL = f"""
WITH p AS ({_RECIPIENT_PLANS_SQL}),
r AS (
  SELECT DISTINCT p.cnpj, {int_key_sql('g.id_relatorio_gestao')} AS report
  FROM relatorio_gestao g JOIN p ON {int_key_sql('g.id_plano_acao')} = p.plan
)
SELECT c.cnpj,
  (SELECT count(DISTINCT plan) FROM p WHERE p.cnpj = c.cnpj) AS plans,
  (SELECT count(DISTINCT {int_key_sql('m.id_meta_plano_acao')}) FROM plano_acao_meta m JOIN p
     ON {int_key_sql('m.id_plano_acao')} = p.plan WHERE p.cnpj = c.cnpj) AS goals,
  (SELECT count(DISTINCT {int_key_sql('h.id_historico_plano_acao')}) FROM plano_acao_historico h JOIN p
     ON {int_key_sql('h.id_plano_acao')} = p.plan WHERE p.cnpj = c.cnpj) AS history,
  (SELECT count(DISTINCT report) FROM r WHERE r.cnpj = c.cnpj) AS reports,
  (SELECT count(DISTINCT {int_key_sql('a.id_relatorio_gestao_analise')}) FROM relatorio_gestao_analise a JOIN r
     ON {int_key_sql('a.id_relatorio_gestao')} = r.report WHERE r.cnpj = c.cnpj) AS reviews
FROM (SELECT DISTINCT cnpj FROM p) c
"""

REVIEW_OUTCOMES_BY_RECIPIENT_SQL = f"""
WITH p AS ({_RECIPIENT_PLANS_SQL}),
r AS (
  SELECT DISTINCT p.cnpj, {int_key_sql('g.id_relatorio_gestao')} AS report
  FROM relatorio_gestao g JOIN p ON {int_key_sql('g.id_plano_acao')} = p.plan
),
a AS (
  SELECT r.cnpj, {int_key_sql('a.id_relatorio_gestao_analise')} AS review, a.data_atualizacao, a.resultado_analise
  FROM relatorio_gestao_analise a JOIN r ON {int_key_sql('a.id_relatorio_gestao')} = r.report
),
one AS (
  SELECT cnpj, review,
    max({{'l': data_atualizacao, 'n': resultado_analise IS NOT NULL, 's': coalesce(resultado_analise, ''),
          'v': resultado_analise}}).v AS resultado
  FROM a WHERE review IS NOT NULL GROUP BY cnpj, review
)
SELECT cnpj, resultado, count(*) AS reviews FROM one GROUP BY cnpj, resultado
"""
