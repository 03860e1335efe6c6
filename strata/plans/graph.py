"""The declared foreign-key graph of the Gold layer.

Two trees: action plans (rooted at ``plano_acao``) and programmes (rooted at
``programa_beneficiario``).  Each table is restricted by the Gold rows of its
parent; roots are restricted by the CNPJ allow-list.  Adding a table means
adding an edge here, not writing a new job.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Edge:
    table: str
    parent: str | None  # None for a root
    parent_key: str | None  # column of the parent's Gold rows
    key: str  # column of this table: CNPJ for roots, foreign key otherwise
    hop: int


# The 16 Gold tables: (table, parent, parent key, own key, hops from a root).
GOLD_GRAPH: tuple[Edge, ...] = (
    Edge("plano_acao", None, None, "cnpj_ente_recebedor_plano_acao", 0),
    Edge("plano_acao_analise", "plano_acao", "id_plano_acao", "id_plano_acao", 1),
    Edge("plano_acao_dado_bancario", "plano_acao", "id_plano_acao", "id_plano_acao", 1),
    Edge("plano_acao_destinacao_recursos", "plano_acao", "id_plano_acao", "id_plano_acao", 1),
    Edge("plano_acao_historico", "plano_acao", "id_plano_acao", "id_plano_acao", 1),
    Edge("plano_acao_meta", "plano_acao", "id_plano_acao", "id_plano_acao", 1),
    Edge("relatorio_gestao", "plano_acao", "id_plano_acao", "id_plano_acao", 1),
    Edge("termo_adesao", "plano_acao", "id_plano_acao", "id_plano_acao", 1),
    Edge(
        "plano_acao_analise_responsavel",
        "plano_acao_analise",
        "id_analise_plano_acao",
        "plano_acao_analise_fk",
        2,
    ),
    Edge("plano_acao_meta_acao", "plano_acao_meta", "id_meta_plano_acao", "id_meta_plano_acao", 2),
    Edge("relatorio_gestao_acoes", "relatorio_gestao", "id_relatorio_gestao", "id_relatorio_gestao", 2),
    Edge("relatorio_gestao_analise", "relatorio_gestao", "id_relatorio_gestao", "id_relatorio_gestao", 2),
    Edge(
        "relatorio_gestao_analise_responsavel",
        "relatorio_gestao_analise",
        "id_relatorio_gestao_analise",
        "relatorio_gestao_analise_fk",
        3,
    ),
    Edge("programa_beneficiario", None, None, "cnpj_beneficiario_programa", 0),
    Edge("programa", "programa_beneficiario", "id_programa", "id_programa", 1),
    Edge("programa_gestao_agil", "programa_beneficiario", "id_programa", "id_programa", 1),
)

# Foreign keys checked for referential integrity among the landed tables:
# (child table, child column, parent table, parent column).
LANDED_FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("plano_acao_meta", "id_plano_acao", "plano_acao", "id_plano_acao"),
    ("plano_acao_historico", "id_plano_acao", "plano_acao", "id_plano_acao"),
    ("relatorio_gestao", "id_plano_acao", "plano_acao", "id_plano_acao"),
    ("relatorio_gestao_analise", "id_relatorio_gestao", "relatorio_gestao", "id_relatorio_gestao"),
    (
        "relatorio_gestao_analise_responsavel",
        "relatorio_gestao_analise_fk",
        "relatorio_gestao_analise",
        "id_relatorio_gestao_analise",
    ),
    ("plano_acao", "id_programa", "programa", "id_programa"),
    ("programa_beneficiario", "id_programa", "programa", "id_programa"),
)


def edges_by_table(graph: tuple[Edge, ...] = GOLD_GRAPH) -> dict[str, Edge]:
    return {e.table: e for e in graph}


def in_publish_order(graph: tuple[Edge, ...] = GOLD_GRAPH) -> list[Edge]:
    """Parents before children: by hop, then declaration order."""
    return sorted(graph, key=lambda e: e.hop)


def ancestors(table: str, graph: tuple[Edge, ...] = GOLD_GRAPH) -> list[str]:
    by = edges_by_table(graph)
    out = []
    cur = by[table].parent
    while cur is not None:
        out.append(cur)
        cur = by[cur].parent
    return out
