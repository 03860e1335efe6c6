"""Phrases of two or three words that occur together more than by chance.

Phrases are counted by length.  One of three words can only be frequent if
its first two words are, so the frequent pairs go to all tasks as a
double-array trie: numpy follows it from every place of a block of text at
once, and only where it accepts is a longer phrase counted.  Counts of each
task are summed over the tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.common import blocks, utf8, work_table
from strata.llm.hashing import RunHashes, byte_codes, mixed
from strata.llm.phrase_trie import PairTrie

ENDS_PIECE = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
BETWEEN = ENDS_PIECE | np.isin(np.arange(256), list(b" \t"))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Phrases a task counts before it hands the counts on.
AT_ONCE = 4_000_000
#: Pairs in one trie, which bounds what is sent to the tasks (about 50 bytes
#: a pair).  More pairs are followed in several passes over the texts.
PAIRS = 8_000_000
#: Parts of a language that are ranked on their own before all of it is.
PARTS = 64
LAST = (1 << 32) - 1


class Words:
    """The words of a block of texts, in order."""

    def __init__(self, block: pa.RecordBatch):
        self.body, starts = utf8(block.column("text"))
        self.body = LOWER[self.body]
        word, edge = ~BETWEEN[self.body], np.zeros(len(self.body) + 1, bool)
        edge[starts] = True
        self.begin = np.flatnonzero(word & (edge[:-1] | np.r_[True, ~word[:-1]]))
        self.end = np.flatnonzero(word & (edge[1:] | np.r_[~word[1:], True])) + 1
        self.doc = np.searchsorted(starts, self.begin, "right") - 1
        self.langs = block.column("lang").to_pylist()
        salts = {x: int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest()) for x in set(self.langs)}
        salt = np.array([salts[x] for x in self.langs], np.uint64)
        #: A number for each word of each language.
        self.terms = mixed(RunHashes(byte_codes(9)[self.body]).of(self.begin, self.end) ^ salt[self.doc]).view(np.int64)
        # Whether the next word belongs to the same piece.
        ends = np.r_[0, np.cumsum(ENDS_PIECE[self.body])]
        self.goes_on = (self.doc[1:] == self.doc[:-1]) & (ends[self.begin[1:]] == ends[self.end[:-1]])

    def texts(self, places: np.ndarray) -> pa.Array:
        """The words at these places."""
        sizes = self.end[places] - self.begin[places]
        cuts = np.r_[0, np.cumsum(sizes)]
        data = self.body[np.arange(cuts[-1]) + np.repeat(self.begin[places] - cuts[:-1], sizes)]
        return pa.StringArray.from_buffers(len(places), pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(data))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        words = Words(block)
        terms, places, n = np.unique(words.terms, return_index=True, return_counts=True)
        langs = pa.array(words.langs, pa.string()).take(pa.array(words.doc[places]))
        yield pa.RecordBatch.from_arrays([pa.array(terms), langs, words.texts(places), pa.array(n)], ["term", "lang", "word", "n"])


def _summed(keys: Iterator[np.ndarray], columns: Callable[[np.ndarray], list[np.ndarray]], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Count equal keys of many blocks together."""

    def counted() -> pa.RecordBatch:
        found, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (*columns(found), n)], [*names, "n"])

    held, size = [], 0
    for some in keys:
        held.append(some)
        size += len(some)
        if size >= AT_ONCE:
            yield counted()
            held, size = [], 0
    if held:
        yield counted()


def numbers(terms: np.ndarray, known: np.ndarray) -> np.ndarray:
    """The place of each term among the sorted known ones, or -1."""
    at = np.minimum(np.searchsorted(known, terms), len(known) - 1)
    return np.where(known[at] == terms, at, -1)


def phrase_counts(docs: DataFrame, min_count: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """How often words, pairs and triples occur in each language.

    Words have ``no, lang, word, n`` and the count of all words ``total``;
    ``no`` is null for rare words.  Pairs have a key made of the numbers of
    both words, triples the key of their first pair and the ``last`` word's
    number.  Rare pairs and triples are left out.
    """
    spark = docs.sparkSession
    counted = docs.mapInArrow(_word_counts, "term long, lang string, word string, n long")
    words = work_table(counted.groupBy("term", "lang", "word").agg(F.sum("n").alias("n")), "word-counts")
    frequent = words.where(F.col("n") >= min_count)
    # Eight bytes for each frequent word.
    terms = np.sort(np.asarray(frequent.select("term").toArrow().column(0).to_numpy(), np.int64))
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    numbered = spark.createDataFrame(pa.table({"no": np.arange(len(terms)), "term": terms})) if len(terms) else spark.createDataFrame([], "no long, term long")
    known = work_table(frequent.join(numbered, "term").join(totals, "lang").drop("term"), "frequent-words")
    shared_terms = spark.sparkContext.broadcast(terms)

    def pairs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def keys() -> Iterator[np.ndarray]:
            for block in blocks(batches):
                words = Words(block)
                no = numbers(words.terms, shared_terms.value)
                at = np.flatnonzero(words.goes_on & (no[:-1] >= 0) & (no[1:] >= 0))
                yield no[at] << 32 | no[at + 1]

        yield from _summed(keys(), lambda found: [found], ["pair"])

    if not len(terms):
        return known, spark.createDataFrame([], "pair long, n long"), spark.createDataFrame([], "pair long, last long, n long")
    pairs = docs.mapInArrow(pairs_of, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    pairs = work_table(pairs, "pair-counts")

    def triples_of(shared_trie, from_pair: int, to_pair: int) -> DataFrame:
        def triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            trie = shared_trie.value

            def keys() -> Iterator[np.ndarray]:
                for block in blocks(batches):
                    words = Words(block)
                    no = numbers(words.terms, shared_terms.value)
                    accepted = trie.find(np.where(words.goes_on, no[:-1], -1), no[1:])
                    next_pair = no[1:-1] << 32 | no[2:]
                    # The trie can refuse the second pair only where it would hold it.
                    possible = (accepted[1:] >= 0) | (next_pair < from_pair) | (next_pair >= to_pair)
                    at = np.flatnonzero((accepted[:-1] >= 0) & words.goes_on[1:] & (no[2:] >= 0) & possible)
                    yield accepted[at] << 32 | no[at + 2]

            yield from _summed(keys(), lambda found: [trie.keys[found >> 32], found & LAST], ["pair", "last"])

        return docs.mapInArrow(triples, "pair long, last long, n long")

    # The pairs of one pass are sorted by key; a pass takes a range of first words.
    size = pairs.count()
    passes = max(1, -(-size // PAIRS))
    edges = [0, *(pairs.stat.approxQuantile("pair", [i / passes for i in range(1, passes)], 0.0001) if passes > 1 else []), float(1 << 62)]
    found = spark.createDataFrame([], "pair long, last long, n long")
    for low, high in zip(map(int, edges[:-1]), map(int, edges[1:]), strict=True):
        own = pairs.where((F.col("pair") >= low) & (F.col("pair") < high)).select("pair").toArrow().column(0).to_numpy()
        if len(own):
            trie = spark.sparkContext.broadcast(PairTrie(np.sort(own), len(terms)))
            some = triples_of(trie, low, high).groupBy("pair", "last").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
            found = found.union(work_table(some, "triple-counts"))
    return known, pairs, found


def score(a: Column, left: Column, right: Column) -> Column:
    """One million times a * a / (left * right), rounded down, in exact arithmetic."""
    whole = F.struct(*(c.cast("decimal(38,0)").alias(n) for c, n in ((a, "a"), (left, "l"), (right, "r"))))
    return F.get(F.transform(F.array(whole), lambda x: F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * x["a"] * x["a"], x["l"] * x["r"])), F.lit(0))


def collocations(docs: DataFrame, min_count: int = 10, covered_percent: int = 50, most: int = 2000, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``most`` best phrases of two or three words in each language.

    Texts are lower-cased (A to Z), cut into pieces at line ends and the signs
    ``.,;:!?``, and the pieces into words at spaces and tabs.  A phrase counts
    from ``min_count`` occurrences ``a``.  Cut in two, its parts have ``l`` and
    ``r`` occurrences; the cut with the lowest score (see :func:`score`)
    counts, of equal ones the first.  Phrases inside a longer one that has
    ``covered_percent`` of their occurrences are left out.  Returns ``lang,
    rank, phrase, a, l, r, n`` (all words of the language) and ``score``; equal
    scores are ordered by ``a`` and then by phrase.

    Null texts are empty, a null language is ``und``.  Repeated rows count each
    time.  Words and pairs that are frequent are held in every task.
    """
    source = docs.select(F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"), F.coalesce(F.col(f"`{lang_col}`"), F.lit("und")).alias("lang"))
    words, pairs, triples = phrase_counts(source, min_count)
    first = words.select(F.col("no").alias("first"), "lang", "total", F.col("word").alias("phrase"), F.col("n").alias("l"))
    last = words.select(F.col("no").alias("last"), F.col("word").alias("last_word"), F.col("n").alias("r"))
    two = pairs.select("pair", F.shiftright("pair", 32).alias("first"), F.col("pair").bitwiseAND(LAST).alias("last"), F.col("n").alias("a"))
    two = two.join(first, "first").join(last, "last").withColumn("phrase", F.concat_ws(" ", "phrase", "last_word"))
    two = work_table(two.select("pair", "lang", "total", "phrase", "a", "l", "r"), "phrases-of-two")

    three = triples.select("pair", "last", F.shiftleft(F.col("pair").bitwiseAND(LAST), 32).bitwiseOR(F.col("last")).alias("next_pair"), F.col("n").alias("a"))
    longer = three.select(F.explode(F.array("pair", "next_pair")).alias("pair"), "a").groupBy("pair").agg(F.max("a").alias("longer"))
    three = three.join(two.select("pair", "lang", "total", "phrase", F.col("l").alias("n_first"), F.col("a").alias("n_two")), "pair")
    three = three.join(last.withColumnRenamed("r", "n_last"), "last").join(pairs.select(F.col("pair").alias("next_pair"), F.col("n").alias("n_next")), "next_pair")
    cuts = F.array(*(F.struct(score(F.col("a"), F.col(x), F.col(y)).alias("score"), F.lit(k).alias("k"), F.col(x).alias("l"), F.col(y).alias("r")) for k, x, y in ((1, "n_first", "n_next"), (2, "n_two", "n_last"))))
    three = three.select("lang", "total", F.concat_ws(" ", "phrase", "last_word").alias("phrase"), "a", F.array_min(cuts).alias("cut")).select("lang", "total", "phrase", "a", "cut.l", "cut.r", "cut.score")

    own = two.join(longer, "pair", "left").where(F.coalesce(100 * F.col("longer") < covered_percent * F.col("a"), F.lit(True)))
    found = own.select("lang", "total", "phrase", "a", "l", "r", score(F.col("a"), F.col("l"), F.col("r")).alias("score")).union(three)
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    for part in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(PARTS))], ["lang"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*part).orderBy(*order)).cast("long")).where(F.col("rank") <= most)
    return found.select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
