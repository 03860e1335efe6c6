"""URL filtering by rules and by an exact set test without joins.

A set of listed domains becomes a cascade of Bloom filters.  The first level
holds the listed keys, the second the unlisted keys of the corpus that pass
the first by mistake, the third the listed keys that pass the second, and so
on until no key of the corpus is judged wrongly.  The filters are constants
in the query plan, so testing a URL moves no data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.common import work_table

BITS_PER_KEY = 12
HASHES = 4


@dataclass(frozen=True)
class Rule:
    """A verdict for a host, its subdomains, and paths that start alike."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class Level:
    """One Bloom filter: its words of 64 bits, as text."""

    words: str
    bits: int
    seed: int

    def holds(self, key: Column) -> Column:
        words = F.split(F.lit(self.words), ",").cast("array<bigint>")
        return F.forall(
            F.array(*positions(key, self.seed, self.bits)),
            lambda at: F.bit_get(F.get(words, F.floor(at / 64).cast("int")), (at % 64).cast("int")) == 1,
        )


def positions(key: Column, seed: int, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(seed), F.lit(i)), F.lit(bits)) for i in range(HASHES)]


def bloom_level(keys: DataFrame, seed: int) -> Level | None:
    """The filter of a table of distinct ``key``; None if it has no row."""
    n = keys.count()
    if not n:
        return None
    bits = 64 * (1 + n * BITS_PER_KEY // 64)
    at = keys.select(F.explode(F.array(*positions(F.col("key"), seed, bits))).alias("at"))
    words = at.groupBy(F.floor(F.col("at") / 64).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, int(at % 64))")).alias("bits"))
    found = {r.word: r.bits for r in words.collect()}
    return Level(",".join(str(found.get(i, 0)) for i in range(bits // 64)), bits, seed)


def bloom_cascade(universe: DataFrame) -> list[Level]:
    """Levels that judge every ``key`` of ``universe`` as its ``listed`` says.

    The driver holds the filters, about two bytes of text for a listed key
    and level; the keys stay distributed.  Null keys are left out.
    """
    rest = work_table(universe.where("key IS NOT NULL").groupBy("key").agg(F.bool_or("listed").alias("listed")), "url-keys")
    levels: list[Level] = []
    while level := bloom_level(rest.where(F.col("listed") == (len(levels) % 2 == 0)), len(levels)):
        levels.append(level)
        # Keys of the kind that this level holds are right until the next
        # level holds them by mistake; of the other kind, only those that pass.
        rest = rest.where((F.col("listed") == (len(levels) % 2 == 1)) | level.holds(F.col("key")))
    return levels


def is_listed(key: Column, levels: Sequence[Level]) -> Column:
    verdict = F.lit(len(levels) % 2 == 1)
    for i in reversed(range(len(levels))):
        verdict = F.when(levels[i].holds(key), verdict).otherwise(F.lit(i % 2 == 1))
    return verdict


def ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def with_host_and_path(pages: DataFrame, url_col: str = "url") -> DataFrame:
    """Add ``host`` and ``path``; both are empty without ``://``."""
    url = F.coalesce(F.col(f"`{url_col}`"), F.lit(""))
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return pages.withColumns({"host": ascii_lower(F.regexp_extract(url, pattern, 1)), "path": F.regexp_extract(url, pattern, 2)})


def domains(host: Column) -> Column:
    """The host and each domain above it, as an array."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def filter_urls(pages: DataFrame, rules: Sequence[Rule], listed: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Judge every URL: the longest fitting rule decides, else whether the
    host or a domain above it is in ``listed`` (column ``domain``).

    Returns ``page_id, host, path, rule, verdict``, one row per input row.
    A null or malformed URL has no host, fits no rule and is allowed.
    """
    urls = with_host_and_path(pages.select(F.col(f"`{id_col}`").alias("page_id"), F.col(f"`{url_col}`").alias("url")))
    seen = urls.select("host").distinct().select(F.explode(domains(F.col("host"))).alias("key"), F.lit(False).alias("listed"))
    levels = bloom_cascade(seen.union(listed.select(ascii_lower(F.col("domain")), F.lit(True))))
    rule, verdict = F.lit(None).cast("string"), F.when(F.exists(domains(F.col("host")), lambda d: is_listed(d, levels)), "block").otherwise("allow")
    for r in sorted(rules, key=lambda r: len(r.text)):
        fits = ((F.col("host") == r.host) | F.endswith("host", F.lit("." + r.host))) & F.startswith("path", F.lit(r.path))
        rule, verdict = F.when(fits, r.text).otherwise(rule), F.when(fits, r.verdict).otherwise(verdict)
    return urls.select("page_id", "host", "path", rule.alias("rule"), verdict.alias("verdict"))
