"""Tables for dashboards: plans over time, their money, and organisations.

Each function takes ``(spark, base_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.casts import to_bigint, to_money, utc_date
from strata.operators import history as H
from strata.plans.analytics import LANDED_UPSERT_BY_ID_SQL, merge_loads
from strata.plans.gold import int_key_sql
from strata.plans.silver import ISO_INSTANT_SQL
from strata.session import fresh_location
from strata.sources.tables import need_table
from strata.sources.warehouse import write_counted

LOAD_TIME = H.LOAD_TIME
TOTAL = "decimal(38,2)"


def _written(df: DataFrame, purpose: str) -> DataFrame:
    out = fresh_location(df.sparkSession, purpose)
    write_counted(df, out)
    return df.sparkSession.read.parquet(out)


# Versions of a plan -----------------------------------------------------------


def version_history(landed: DataFrame, key: str) -> DataFrame:
    """Every state that the rows of a key had, with the time it was valid.

    A state is the set of a key's distinct rows in one load.  It is compared
    with the state before by two order-free 64-bit digests and its size, so only one slim row for
    each key and load is put in order, however many rows a key has."""
    columns = [c for c in landed.columns if c != LOAD_TIME]
    rows = landed.distinct()
    # Hashes leave NULLs out, so each value is hashed with whether it is there.
    parts = [part for c in columns for part in (F.col(c), F.col(c).isNull())]
    states = rows.groupBy(key, LOAD_TIME).agg(
        F.struct(F.count("*").alias("n"), F.bit_xor(F.xxhash64(*parts)).alias("a"), F.bit_xor(F.xxhash64(F.lit(1), *parts)).alias("b")).alias("state")
    )
    order = Window.partitionBy(key).orderBy(LOAD_TIME)
    starts = states.withColumn("before", F.lag("state").over(order)).where(~F.col("state").eqNullSafe(F.col("before")))
    versions = starts.select(
        key, LOAD_TIME, F.row_number().over(order).alias("version"), F.lead(LOAD_TIME).over(order).alias("valid_to")
    )
    found = rows.join(versions, [key, LOAD_TIME])
    return found.select(*columns, "version", F.col(LOAD_TIME).alias("valid_from"), "valid_to")


def plan_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write and return every version of each action plan.  Applying the same
    loads again gives the same table."""
    return _written(version_history(need_table(spark, base_dir, "plano_acao"), "id_plano_acao"), "plan-versions")


# Planned and spent ------------------------------------------------------------


def _unread(text: Column) -> Column:
    return text.isNotNull() & to_money(text).isNull()


def _sums(table: DataFrame, key: str, amount: str, count: str, total: str) -> DataFrame:
    """Rows and amounts of each plan's current rows in a child table."""
    plan, text = to_bigint("id_plano_acao"), F.col(amount)
    return (
        H.current_rows(table, key)
        .where(plan.isNotNull())
        .groupBy(plan.alias("plan"))
        .agg(F.count("*").alias(count), F.sum(to_money(text).cast(TOTAL)).cast(TOTAL).alias(total), F.count_if(_unread(text)).alias(f"{count}_unread"))
    )


def plan_budget_execution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each current plan's planned value, the value of its goals, and what its
    reports say was spent.  Goals and reports are summed on their own before
    they meet the plan, so neither multiplies the other."""
    goals = _sums(need_table(spark, base_dir, "plano_acao_meta"), "id_meta_plano_acao", "valor_meta", "goals", "goals_value")
    reports = _sums(need_table(spark, base_dir, "relatorio_gestao"), "id_relatorio_gestao", "valor_executado_relatorio", "reports", "executed")
    planned, zero = to_money("valor_total_plano_acao"), F.lit(0).cast("bigint")
    plans = merge_loads(need_table(spark, base_dir, "plano_acao")).select(
        "id_plano_acao",
        F.col("cnpj_ente_recebedor_plano_acao").alias("cnpj"),
        planned.alias("planned"),
        _unread(F.col("valor_total_plano_acao")).cast("bigint").alias("own_unread"),
        to_bigint("id_plano_acao").alias("plan"),
    )
    return plans.join(goals, "plan", "left").join(reports, "plan", "left").select(
        "id_plano_acao",
        "cnpj",
        "planned",
        F.coalesce("goals", zero).alias("goals"),
        "goals_value",
        F.coalesce("reports", zero).alias("reports"),
        "executed",
        (F.col("planned").cast(TOTAL) - F.coalesce("executed", F.lit(0).cast(TOTAL))).cast(TOTAL).alias("balance"),
        (F.col("own_unread") + F.coalesce("goals_unread", zero) + F.coalesce("reports_unread", zero)).alias("unread"),
    )


# Organisations ------------------------------------------------------------------


def organisation_id(text: Column | str) -> Column:
    """The 14 digits of an organisation id, however it is punctuated; NULL if
    it has more or fewer."""
    digits = F.regexp_replace(text, "[^0-9]", "")
    return F.when(F.length(digits) == 14, digits)


def programme_uptake(spark: SparkSession, base_dir: str) -> DataFrame:
    """Organisations entitled to a programme, with plans under it, or both."""

    def by_organisation(df: DataFrame, cnpj: str) -> DataFrame:
        known = df.withColumn("cnpj", organisation_id(cnpj)).withColumn("id_programa", to_bigint("id_programa"))
        return known.where("cnpj IS NOT NULL AND id_programa IS NOT NULL")

    entitled = by_organisation(need_table(spark, base_dir, "programa_beneficiario"), "cnpj_beneficiario_programa")
    plans = by_organisation(merge_loads(need_table(spark, base_dir, "plano_acao")), "cnpj_ente_recebedor_plano_acao")
    plans = plans.groupBy("id_programa", "cnpj").agg(F.count_distinct("id_plano_acao").alias("plans"))
    both = entitled.select("id_programa", "cnpj").distinct().withColumn("entitled", F.lit(True)).join(plans, ["id_programa", "cnpj"], "full")
    return both.select("id_programa", "cnpj", F.coalesce("entitled", F.lit(False)).alias("entitled"), F.coalesce("plans", F.lit(0).cast("bigint")).alias("plans"))


def organisation_master(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write and return one record for each organisation: its latest and most
    usual name and state, its roles, and how many ways it is written."""

    def rows(table: str, cnpj: str, name: str, state: str, recipient: bool) -> DataFrame:
        return need_table(spark, base_dir, table).select(
            organisation_id(cnpj).alias("cnpj"), F.col(cnpj).alias("spelling"), F.col(name).alias("name"), F.col(state).alias("state"), LOAD_TIME, F.lit(recipient).alias("recipient")
        )

    found = rows("plano_acao", "cnpj_ente_recebedor_plano_acao", "nome_ente_recebedor_plano_acao", "uf_ente_recebedor_plano_acao", True)
    found = found.union(rows("programa_beneficiario", "cnpj_beneficiario_programa", "nome_beneficiario", "uf_beneficiario", False)).where("cnpj IS NOT NULL")
    # Equal rows are counted first, so an organisation with very many is small.
    found = found.groupBy(*found.columns).agg(F.count("*").alias("n"))

    def usual(column: str) -> DataFrame:
        counts = found.where(F.col(column).isNotNull()).groupBy("cnpj", column, LOAD_TIME).agg(F.sum("n").alias("n"))
        best = F.min(F.struct((-F.unix_micros(LOAD_TIME)).alias("age"), (-F.col("n")).alias("uses"), column))
        return counts.groupBy("cnpj").agg(best.alias("best")).select("cnpj", f"best.{column}")

    roles = found.groupBy("cnpj").agg(
        F.bool_or("recipient").alias("recipient"),
        F.bool_or(~F.col("recipient")).alias("entitled"),
        F.count_distinct("spelling").alias("spellings"),
        F.count_distinct("name").alias("names"),
    )
    master = roles.join(usual("name"), "cnpj", "left").join(usual("state"), "cnpj", "left")
    return _written(master.select("cnpj", "name", "state", "recipient", "entitled", "spellings", "names"), "organisations")


# Situations over time -------------------------------------------------------------


def situation_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many plans stand in each situation at the end of every month.

    Only each plan's last change in a month matters.  It adds the plan to a
    situation, and the plan's next such change takes it out again; running
    sums of these changes give the totals, without a row for each plan and
    month."""
    events = H.status_events(need_table(spark, base_dir, "plano_acao_historico"))
    events = events.withColumn("month", F.trunc(utc_date("at"), "month"))
    last = events.groupBy("plan", "month").agg(F.max(F.struct("at", "load", "hid", "situacao"))["situacao"].alias("situacao"))
    until = F.lead("month").over(Window.partitionBy("plan").orderBy("month"))
    spells = last.withColumn("until", until)
    changes = spells.select("situacao", F.explode(F.array(F.struct("month", F.lit(1).alias("change")), F.struct(F.col("until").alias("month"), F.lit(-1).alias("change")))).alias("c"))
    changes = changes.select("situacao", "c.*").where("month IS NOT NULL").groupBy("situacao", "month").agg(F.sum("change").alias("change"))
    # From here on there is one row for each situation and month.
    order = Window.partitionBy("situacao").orderBy("month")
    end = events.agg(F.max("month")).first()[0]
    totals = changes.select("month", "situacao", F.sum("change").over(order).alias("plans"), F.coalesce(F.add_months(F.lead("month").over(order), -1), F.lit(end)).alias("to"))
    return totals.where("plans > 0").select(F.explode(F.expr("sequence(month, to, interval 1 month)")).alias("month"), "situacao", "plans")


# Expected-result SQL (DuckDB, tables registered as views under their names) ------

PLAN_VERSION_HISTORY_SQL = """
WITH rows AS (SELECT DISTINCT * FROM plano_acao),
states AS (
  SELECT id_plano_acao, data_atualizacao, list_sort(list(row(*COLUMNS(* EXCLUDE (data_atualizacao))))) AS state
  FROM rows GROUP BY id_plano_acao, data_atualizacao
), starts AS (
  SELECT * FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id_plano_acao ORDER BY data_atualizacao)
), versions AS (
  SELECT id_plano_acao, data_atualizacao, row_number() OVER w AS version, lead(data_atualizacao) OVER w AS valid_to
  FROM starts WINDOW w AS (PARTITION BY id_plano_acao ORDER BY data_atualizacao)
)
SELECT r.* EXCLUDE (data_atualizacao), version::INTEGER AS version, r.data_atualizacao AS valid_from, valid_to
FROM rows r JOIN versions v ON v.id_plano_acao = r.id_plano_acao AND v.data_atualizacao = r.data_atualizacao
"""


def _money_sql(c: str) -> str:
    dotted = f"replace({c}, ',', '.')"
    return f"CASE WHEN regexp_full_match({dotted}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN TRY_CAST({dotted} AS DECIMAL(30,2)) END"


def _current_sql(table: str, key: str) -> str:
    return f"SELECT DISTINCT * FROM {table} QUALIFY data_atualizacao = max(data_atualizacao) OVER (PARTITION BY {key})"


PLAN_BUDGET_EXECUTION_SQL = f"""
WITH plans AS (SELECT *, {int_key_sql('id_plano_acao')} AS plan, {_money_sql('valor_total_plano_acao')} AS planned FROM ({_current_sql('plano_acao', 'id_plano_acao')})),
goals AS (SELECT {int_key_sql('id_plano_acao')} AS plan, valor_meta AS t, {_money_sql('valor_meta')} AS v FROM ({_current_sql('plano_acao_meta', 'id_meta_plano_acao')})),
reports AS (SELECT {int_key_sql('id_plano_acao')} AS plan, valor_executado_relatorio AS t, {_money_sql('valor_executado_relatorio')} AS v
            FROM ({_current_sql('relatorio_gestao', 'id_relatorio_gestao')})),
g AS (SELECT plan, count(*) AS n, sum(v) AS v, count(*) FILTER (WHERE t IS NOT NULL AND v IS NULL) AS bad FROM goals GROUP BY plan),
r AS (SELECT plan, count(*) AS n, sum(v) AS v, count(*) FILTER (WHERE t IS NOT NULL AND v IS NULL) AS bad FROM reports GROUP BY plan)
SELECT id_plano_acao, cnpj_ente_recebedor_plano_acao AS cnpj, planned, coalesce(g.n, 0) AS goals, g.v AS goals_value,
       coalesce(r.n, 0) AS reports, r.v AS executed, planned - coalesce(r.v, 0) AS balance,
       (valor_total_plano_acao IS NOT NULL AND planned IS NULL)::BIGINT + coalesce(g.bad, 0) + coalesce(r.bad, 0) AS unread
FROM plans LEFT JOIN g ON g.plan = plans.plan LEFT JOIN r ON r.plan = plans.plan
"""

PROGRAMME_UPTAKE_SQL = f"""
WITH e AS (
  SELECT DISTINCT {int_key_sql('id_programa')} AS id_programa, regexp_replace(cnpj_beneficiario_programa, '[^0-9]', '', 'g') AS cnpj FROM programa_beneficiario
), p AS (
  SELECT {int_key_sql('id_programa')} AS id_programa, regexp_replace(cnpj_ente_recebedor_plano_acao, '[^0-9]', '', 'g') AS cnpj, count(DISTINCT id_plano_acao) AS plans
  FROM ({LANDED_UPSERT_BY_ID_SQL}) GROUP BY ALL
)
SELECT coalesce(e.id_programa, p.id_programa) AS id_programa, coalesce(e.cnpj, p.cnpj) AS cnpj, e.cnpj IS NOT NULL AS entitled, coalesce(plans, 0) AS plans
FROM (FROM e WHERE id_programa IS NOT NULL AND length(cnpj) = 14) e
FULL JOIN (FROM p WHERE id_programa IS NOT NULL AND length(cnpj) = 14) p ON e.id_programa = p.id_programa AND e.cnpj = p.cnpj
"""

ORGANISATION_MASTER_SQL = """
WITH all_rows AS (
  SELECT cnpj_ente_recebedor_plano_acao AS spelling, nome_ente_recebedor_plano_acao AS name, uf_ente_recebedor_plano_acao AS state, data_atualizacao, true AS recipient FROM plano_acao
  UNION ALL SELECT cnpj_beneficiario_programa, nome_beneficiario, uf_beneficiario, data_atualizacao, false FROM programa_beneficiario
), o AS (SELECT *, regexp_replace(spelling, '[^0-9]', '', 'g') AS cnpj FROM all_rows WHERE length(regexp_replace(spelling, '[^0-9]', '', 'g')) = 14),
n AS (SELECT cnpj, name, data_atualizacao, count(*) AS n FROM o WHERE name IS NOT NULL GROUP BY cnpj, name, data_atualizacao
      QUALIFY row_number() OVER (PARTITION BY cnpj ORDER BY data_atualizacao DESC, n DESC, name) = 1),
s AS (SELECT cnpj, state, data_atualizacao, count(*) AS n FROM o WHERE state IS NOT NULL GROUP BY cnpj, state, data_atualizacao
      QUALIFY row_number() OVER (PARTITION BY cnpj ORDER BY data_atualizacao DESC, n DESC, state) = 1)
SELECT o.cnpj, any_value(n.name) AS name, any_value(s.state) AS state, bool_or(recipient) AS recipient, bool_or(NOT recipient) AS entitled,
       count(DISTINCT spelling) AS spellings, count(DISTINCT o.name) AS names
FROM o LEFT JOIN n ON n.cnpj = o.cnpj LEFT JOIN s ON s.cnpj = o.cnpj GROUP BY o.cnpj
"""

SITUATION_BY_MONTH_SQL = f"""
WITH ev AS (
  SELECT {int_key_sql('id_plano_acao')} AS plan, ({ISO_INSTANT_SQL.format(c='data_hora_historico')}) AT TIME ZONE 'UTC' AS at_utc,
         data_atualizacao, {int_key_sql('id_historico_plano_acao')} AS hid, situacao_historico AS situacao
  FROM plano_acao_historico
), known AS (FROM ev WHERE plan IS NOT NULL AND at_utc IS NOT NULL),
months AS (
  SELECT unnest(generate_series(date_trunc('month', min(at_utc)), date_trunc('month', max(at_utc)), INTERVAL 1 MONTH))::DATE AS month FROM known
), standing AS (
  SELECT month, plan, situacao FROM months JOIN known ON at_utc < month + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY month, plan ORDER BY at_utc DESC, data_atualizacao DESC, hid DESC NULLS LAST, situacao DESC NULLS LAST) = 1
)
SELECT month, situacao, count(*) AS plans FROM standing GROUP BY month, situacao
"""
