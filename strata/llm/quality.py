"""Document quality from random-indexing word vectors and a small network.

Words, in lower case, are dealt to a fixed number of entries by their hash.
Each entry has a sparse random index vector; its word vector is the sum of the
index vectors of its neighbours in the whole corpus.  The shapes of words,
such as ``Aa,`` or ``a$``, have entries and vectors of their own, which tell
tables and stray symbols from prose.  A document is the mean of its words' and
of its shapes' vectors, and a network of two layers, fitted on labelled
documents, turns it into a probability.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import blocks, texts, utf8, work_table
from strata.llm.hashing import RunHashes, byte_codes
from strata.llm.words import word_hashes

#: Entries of shapes, and after them those of words.
SHAPES = 2048
WORDS = 1 << 16
ENTRIES = SHAPES + WORDS
SIZE = 48
COLUMNS = [f"sum_{i}" for i in range(SIZE)]
#: At most so many labelled documents are fitted, chosen by a hash of their id.
MOST_LABELLED = 20_000
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def shape_codes() -> np.ndarray:
    kinds = np.arange(256)
    kinds[np.r_[97:123, 128:256]], kinds[65:91], kinds[48:58] = 97, 65, 48
    return byte_codes(5)[kinds]


def word_entries(body: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the shape of every word of a block its entry and its document's number.  Runs
    of one kind of character count as one; a line end counts as a word, and
    a word that repeats the one before it has entry 0."""
    codes = shape_codes()[body]
    first = np.zeros(len(body), bool)
    first[starts[:-1][starts[:-1] < len(body)]] = True
    text = ~SPACES[body]
    kept = np.ones(len(body), bool)
    kept[1:] = (codes[1:] != codes[:-1]) | first[1:]
    edge = text & (first | np.r_[True, ~text[:-1]])
    lines = body == 10
    kept &= text | lines
    at = np.flatnonzero(edge | lines)
    place = np.r_[0, np.cumsum(kept | edge | lines)]
    hashes = RunHashes(codes[kept | edge | lines])
    bounds = np.r_[place[at], place[-1]]
    entries = (hashes.of(bounds[:-1], bounds[1:]) % np.uint64(SHAPES - 1)).astype(np.int64) + 1
    doc = np.searchsorted(starts, at, "right") - 1
    exact = RunHashes(byte_codes(6)[body]).of(at, np.r_[at[1:], len(body)]) if len(at) else entries
    entries[1:][(exact[1:] == exact[:-1]) & (doc[1:] == doc[:-1])] = 0
    return entries, doc


def entries_of(body: np.ndarray, starts: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Entries and documents' numbers of the shapes, and of the words."""
    hashes, _, _, bounds = word_hashes(body, starts, lower=True)
    words = SHAPES + (hashes % np.uint64(WORDS)).astype(np.int64)
    return [word_entries(body, starts), (words, np.repeat(np.arange(len(starts) - 1), np.diff(bounds)))]


def index_vectors() -> np.ndarray:
    """Sparse vectors of -1, 0 and 1, the same in every task."""
    random = np.random.default_rng(11)
    return random.choice(np.array([-1, 0, 1], np.float32), (ENTRIES, SIZE), p=[0.1, 0.8, 0.1])


def _neighbour_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums, index = np.zeros((SIZE, ENTRIES)), np.ascontiguousarray(index_vectors().T)
    for block in blocks(batches):
        for entries, doc in entries_of(*utf8(block.column("text"))):
            pairs, n = np.unique((entries[:-1] * ENTRIES + entries[1:])[doc[1:] == doc[:-1]], return_counts=True)
            left, right = pairs // ENTRIES, pairs % ENTRIES
            here, there, times = np.r_[left, right], np.r_[right, left], np.r_[n, n]
            for total, values in zip(sums, index, strict=True):
                total += np.bincount(here, values[there] * times, ENTRIES)
    used = np.flatnonzero(np.abs(sums).sum(0))
    yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(total[used].astype(np.int64)) for total in sums)], ["entry", *COLUMNS])


def unit(x: np.ndarray) -> np.ndarray:
    return (x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def word_vectors(source: DataFrame) -> np.ndarray:
    """One vector of length 1 per entry: the direction of its neighbours' index
    vectors in all documents.  Tasks send their sums, at most ENTRIES rows
    each, to be added up."""
    sums = source.select("text").mapInArrow(_neighbour_sums, ", ".join(f"{c} long" for c in ("entry", *COLUMNS)))
    added = sums.groupBy("entry").agg(*(F.sum(c).cast("double").alias(c) for c in COLUMNS))
    # Small numbers leave the executors: each vector already has length 1.
    length = F.greatest(F.sqrt(sum(F.col(c) * F.col(c) for c in COLUMNS)), F.lit(1e-9))
    added = added.select("entry", *((F.col(c) / length).cast("float").alias(c) for c in COLUMNS)).toArrow()
    out, entries = np.zeros((ENTRIES, SIZE), np.float32), added.column("entry").to_numpy()
    for i, c in enumerate(COLUMNS):
        out[entries, i] = added.column(c).to_numpy()
    return out


def pooling(vectors: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Features of a document: the means of its shapes' and of its words'
    vectors, each with the entries' own index vectors, and the share of
    different shapes and the length."""

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.hstack([vectors, unit(index_vectors())])
        width = both.shape[1]
        for block in blocks(batches):
            means = np.zeros((block.num_rows, 2 * width + 2), np.float32)
            for k, (entries, doc) in enumerate(entries_of(*utf8(block.column("text")))):
                bounds = np.searchsorted(doc, np.arange(block.num_rows + 1))
                for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                    if b > a:
                        used, n = np.unique(entries[a:b], return_counts=True)
                        means[i, k * width : (k + 1) * width] = n.astype(np.float32) @ both[used] / (b - a)
                        if k == 0:
                            means[i, -2:] = len(used) / (b - a), np.log(b - a) / 10
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), block.column("row_key"), pa.array(list(means), pa.list_(pa.float32()))], ["doc_id", "row_key", "features"])

    return pool


@dataclass
class Network:
    """Two layers and a temperature; ``score`` gives the chance of label 1."""

    mean: np.ndarray
    spread: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.weights
        return np.tanh((x - self.mean) / self.spread @ a + b) @ c + d

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def fitted(x: np.ndarray, y: np.ndarray, hidden: int = 32, rounds: int = 60) -> Network:
    """Fit on four fifths of the rows; the rest sets the temperature."""
    random = np.random.default_rng(3)
    net = Network(x.mean(0, dtype=float), x.std(0, dtype=float) + 1e-3, [random.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden), np.zeros(hidden), np.zeros(1)])
    order = random.permutation(len(x))
    held, used = order[: len(x) // 5], order[len(x) // 5 :]
    m, v, step = [0 * w for w in net.weights], [0 * w for w in net.weights], 0
    for _ in range(rounds):
        for part in np.array_split(random.permutation(used), max(1, len(used) // 128)):
            z = (x[part] - net.mean) / net.spread
            h = np.tanh(z @ net.weights[0] + net.weights[1])
            error = (1 / (1 + np.exp(-np.clip(h @ net.weights[2] + net.weights[3], -30, 30))) - y[part]) / len(part)
            back = error[:, None] * net.weights[2] * (1 - h * h)
            step += 1
            for i, g in enumerate((z.T @ back, back.sum(0), h.T @ error, error.sum(keepdims=True))):
                g = g + 1e-4 * net.weights[i]
                m[i], v[i] = 0.9 * m[i] + 0.1 * g, 0.999 * v[i] + 0.001 * g * g
                net.weights[i] = net.weights[i] - 0.003 * (m[i] / (1 - 0.9**step)) / (np.sqrt(v[i] / (1 - 0.999**step)) + 1e-8)
    if len(held):
        z, sign = net.logits(x[held]), 2 * y[held] - 1
        net.temperature = float(min(np.geomspace(0.25, 8, 60), key=lambda t: np.logaddexp(0, -sign * z / t).mean()))
    return net


def quality_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", most_labelled: int = MOST_LABELLED) -> DataFrame:
    """The chance that each document has label 1, learned from ``labels``
    (``doc_id`` and the label) of documents not held out.

    One row per input row: ``doc_id, row_key, held_out, score``.  Documents
    whose id's CRC-32, as text, leaves 1 when divided by 3 are held out, so
    are null ids.  Null and empty texts are scored as having no words.  A
    repeated row is learned from once.  With no labels to learn from, every
    score is 0.5.
    """
    source = texts(docs, id_col, text_col)
    vectors = word_vectors(source)
    kind = source.schema["doc_id"].dataType.simpleString()
    features = work_table(source.mapInArrow(pooling(vectors), f"doc_id {kind}, row_key binary, features array<float>"), "document-vectors")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(True))
    known = labels.where(F.col(label_col).isNotNull()).select("doc_id", F.col(label_col).cast("double").alias("label")).where(~held_out)
    known = known.groupBy("doc_id").agg((F.avg("label") >= 0.5).cast("double").alias("label"))
    # Documents are chosen by slim rows; only the chosen ones' features leave the executors.
    chosen = features.join(known, "doc_id").select("row_key", "label", F.xxhash64("doc_id").alias("turn")).distinct()
    chosen = work_table(chosen.orderBy("turn", "row_key").limit(most_labelled), "learned-documents")
    learned = features.select("row_key", "features").join(chosen, "row_key").dropDuplicates(["row_key"]).toArrow().combine_chunks()
    if not len(learned):
        return features.select("doc_id", "row_key", held_out.alias("held_out"), F.lit(0.5).alias("score"))
    x = np.concatenate([c.flatten().to_numpy() for c in learned.column("features").chunks]).reshape(len(learned), -1)
    order = np.lexsort((np.array(learned.column("row_key").to_pylist()), learned.column("turn").to_numpy()))
    net = fitted(x[order], learned.column("label").to_numpy()[order])
    del learned, x

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("features").flatten().to_numpy().reshape(batch.num_rows, -1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("row_key"), pa.array(net.score(x))], ["doc_id", "row_key", "score"])

    scores = features.mapInArrow(scored, f"doc_id {kind}, row_key binary, score double")
    return scores.select("doc_id", "row_key", held_out.alias("held_out"), "score")
