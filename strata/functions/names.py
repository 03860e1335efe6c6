"""Column-name normalisation.

Names are metadata, so the mapping runs on the driver over a schema; it never
touches rows.
"""

from __future__ import annotations

from collections import Counter

# Characters that become an underscore in a normalised column name.
NAME_SEPARATORS = (" ", "-", "/", ":", ".")


def normalize_name(name: str) -> str:
    """Lower-case (Unicode aware, accents kept), turn each separator into
    ``_``, then strip surrounding white space.  ``'Valor Total'`` gives
    ``'valor_total'`` and ``' Id '`` gives ``'_id_'``: edge spaces become
    underscores before the strip, so they survive."""
    out = name.lower()
    for sep in NAME_SEPARATORS:
        out = out.replace(sep, "_")
    return out.strip()


def name_collisions(names: list[str]) -> dict[str, int]:
    """Normalised names shared by two or more source names, with their count."""
    counts = Counter(normalize_name(n) for n in names)
    return {n: k for n, k in counts.items() if k > 1}


def quote(name: str) -> str:
    """Back-quote a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"
