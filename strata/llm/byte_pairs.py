"""Byte-level byte-pair encoding and decoding with a given rank file.

Every task runs recursive SQL in an in-process DuckDB.  Encoding unnests each
word's tokens to one row per place, joins neighbours with the merges of the
vocabulary and contracts the leftmost pair of least rank, until no pair of any
word can be merged.  Each word is encoded once per task and then looked up.
Decoding joins places with the vocabulary and puts the bytes in order.

Ids are packed as little-endian unsigned 32-bit integers, four bytes each.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from strata.llm.common import blocks, texts

#: Words: contractions, letters, digits, other signs, and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longer words are cut where no token reaches across and merged by places.
SHORT = 64
#: Words encoded by one statement, and words a task remembers.
AT_ONCE, KNOWN = 100_000, 500_000
#: Rounds of one recursion over long words, which bounds the rows it keeps.
ROUNDS = 16

ENCODE_SHORT = """
WITH RECURSIVE parts(word, ids) AS (
  SELECT word, ids FROM start
  UNION ALL
  SELECT word, ids[:spot - 1] || [merged] || ids[spot + 2:]
  FROM (
    SELECT word, any_value(ids) AS ids, min(merges.merged::BIGINT << 32 | spot) AS least,
           (least & 4294967295)::INTEGER AS spot, (least >> 32)::INTEGER AS merged
    FROM (SELECT word, ids, unnest(range(1, len(ids))) AS spot, unnest(ids[:-2]) AS a, unnest(ids[2:]) AS b FROM parts) places
    JOIN merges ON merges.a = places.a AND merges.b = places.b
    GROUP BY word
  )
)
SELECT word, arg_min(ids, len(ids)) AS ids FROM parts GROUP BY word ORDER BY word
"""

# All places of a word's least pair are contracted in one round, every other one where they overlap.
# A merge that may make a pair of lower rank with its neighbours is the last of its round.
ENCODE_LONG = """
WITH RECURSIVE parts(round, word, spot, id) AS (
  SELECT 0, word, spot, id FROM start
  UNION ALL
  SELECT round + 1, word, spot - before, CASE WHEN merges_here THEN least ELSE id END
  FROM (
    SELECT *, coalesce(lag(merges_here) OVER places, false) AS gone,
           coalesce(sum(merges_here::INTEGER) OVER earlier, 0)::INTEGER AS before
    FROM (
      SELECT *, chosen AND coalesce(sum((chosen AND risky)::INTEGER) OVER earlier, 0) = 0 AS merges_here
      FROM (
        SELECT *, hit AND row_number() OVER (PARTITION BY word, hit, spot - nth ORDER BY spot) % 2 = 1 AS chosen,
               hit AND ((id_before, least) IN (FROM sooner) OR (least, id_after) IN (FROM sooner) OR (least, least) IN (FROM sooner)) AS risky
        FROM (
          SELECT *, row_number() OVER (PARTITION BY word, hit ORDER BY spot) AS nth
          FROM (
            SELECT *, min(merged) OVER (PARTITION BY word) AS least, coalesce(merged = least, false) AS hit
            FROM (
              SELECT *, lead(id) OVER places AS next_id, lead(id, 2) OVER places AS id_after, lag(id) OVER places AS id_before
              FROM parts WHERE round < $rounds WINDOW places AS (PARTITION BY word ORDER BY spot)
            ) pairs
            LEFT JOIN merges ON merges.a = pairs.id AND merges.b = pairs.next_id
          )
          WHERE least IS NOT NULL
        )
      )
      WINDOW earlier AS (PARTITION BY word ORDER BY spot ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    )
    WINDOW places AS (PARTITION BY word ORDER BY spot), earlier AS (PARTITION BY word ORDER BY spot ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
  )
  WHERE NOT gone
)
SELECT word, spot, id, round FROM parts QUALIFY round = max(round) OVER (PARTITION BY word) ORDER BY word, spot
"""

DECODE = """
SELECT text_no, array_to_string(list(piece ORDER BY spot), '') AS joined
FROM places JOIN vocabulary USING (id) GROUP BY text_no
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file of base64 tokens and numbers."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _database() -> duckdb.DuckDBPyConnection:
    return duckdb.connect(config={"threads": 1, "temp_directory": ""})


class Encoder:
    """Encodes words with one vocabulary inside a task."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.known: dict[str, bytes] = {}
        self.words = regex.compile(PATTERN)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.bonds = np.zeros((256, 256), bool)
        merges = []
        for token, rank in ranks.items():
            body = np.frombuffer(token, np.uint8)
            self.bonds[body[:-1], body[1:]] = True
            pairs = ((ranks.get(token[:i]), ranks.get(token[i:])) for i in range(1, len(token)))
            merges += [(a, b, rank) for a, b in pairs if a is not None and b is not None]
        self.db = _database()
        # Pairs that come before one of their own parts.
        sooner = [(a, b, rank) for a, b, rank in merges if rank < max(a, b)]
        for name, rows in {"merges": merges, "sooner": sooner}.items():
            a, b, merged = np.array(rows, np.int32).reshape(-1, 3).T.copy()
            self.db.register("given", pa.table({"a": a, "b": b, "merged": merged}))
            self.db.execute(f"CREATE TABLE {name} AS SELECT {'*' if rows is merges else 'a, b'} FROM given")

    def _short(self, words: list[bytes]) -> list[bytes]:
        out = []
        for first in range(0, len(words), AT_ONCE):
            some = words[first : first + AT_ONCE]
            ends = np.cumsum([0] + [len(w) for w in some]).astype(np.int32)
            ids = pa.ListArray.from_arrays(ends, self.byte_ids[np.frombuffer(b"".join(some), np.uint8)])
            self.db.register("start", pa.table({"word": np.arange(len(some), dtype=np.int32), "ids": ids}))
            found = self.db.sql(ENCODE_SHORT).to_arrow_table().column("ids").combine_chunks()
            packed, cuts = found.flatten().to_numpy().astype("<u4").tobytes(), np.cumsum([0, *found.value_lengths().to_pylist()]) * 4
            out += [packed[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        return out

    def _long(self, word: bytes) -> bytes:
        body = np.frombuffer(word, np.uint8)
        piece = np.r_[0, np.cumsum(~self.bonds[body[:-1], body[1:]])].astype(np.int32)
        first = np.r_[0, np.flatnonzero(np.diff(piece)) + 1]
        word_no, spot, ids = piece, (np.arange(len(body)) - first[piece]).astype(np.int32), self.byte_ids[body]
        done = []
        while len(ids):
            self.db.register("start", pa.table({"word": word_no, "spot": spot, "id": ids}))
            found = self.db.execute(ENCODE_LONG, {"rounds": ROUNDS}).fetchnumpy()
            word_no, spot, ids = (np.asarray(found[k]).astype(np.int32) for k in ("word", "spot", "id"))
            going = np.asarray(found["round"]) == ROUNDS
            done.append((word_no[~going], ids[~going]))
            word_no, spot, ids = word_no[going], spot[going], ids[going]
        order = np.argsort(np.concatenate([w for w, _ in done]), kind="stable")
        return np.concatenate([i for _, i in done])[order].astype("<u4").tobytes()

    def encode(self, many: list[str]) -> list[bytes]:
        """The packed ids of each text."""
        split = [self.words.findall(text) for text in many]
        new = set().union(*split)
        if len(self.known) + len(new) > KNOWN:
            self.known = {w: self.known[w] for w in new if w in self.known}
        short = {}
        for word in new - self.known.keys():
            own = word.encode("utf-8", "surrogateescape")
            if own in self.ranks:
                self.known[word] = self.ranks[own].to_bytes(4, "little")
            elif len(own) <= SHORT:
                short[word] = own
            else:
                self.known[word] = self._long(own)
        self.known.update(zip(short, self._short(list(short.values())), strict=True))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


class Decoder:
    """Turns packed ids back into bytes inside a task."""

    def __init__(self, ranks: dict[bytes, int]):
        self.db = _database()
        # One character for each byte, as DuckDB joins texts.
        self.db.register("given", pa.table({"id": pa.array(ranks.values(), pa.uint32()), "piece": [token.decode("latin-1") for token in ranks]}))
        self.db.execute("CREATE TABLE vocabulary AS SELECT * FROM given")

    def decode(self, many: list[bytes]) -> list[bytes]:
        ids = np.frombuffer(b"".join(many), "<u4")
        text_no = np.repeat(np.arange(len(many)), [len(x) // 4 for x in many])
        self.db.register("places", pa.table({"text_no": text_no, "spot": np.arange(len(ids)), "id": ids}))
        found = dict(self.db.execute(DECODE).fetchall())
        return [found.get(i, "").encode("latin-1") for i in range(len(many))]


def encoded(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The token ids of every whole text: ``doc_id, row_key, ids``.

    One row per input row, repeated rows and null ids included.  A null or
    empty text has no tokens.  Names of special tokens are ordinary text.
    Bytes that are no UTF-8 are kept and count as other signs.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks)
        for block in blocks(batches):
            many = [x.decode("utf-8", "surrogateescape") for x in block.column("text").cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), block.column("row_key"), pa.array(encoder.encode(many), pa.binary())], ["doc_id", "row_key", "ids"])

    source = texts(docs, id_col, text_col)
    return source.mapInArrow(encode, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, row_key binary, ids binary")


def decoded(tokens: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """The rows of :func:`encoded` with ``text``, the bytes their ids stand for."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(ranks)
        for block in blocks(batches, "ids"):
            yield block.append_column("text", pa.array(decoder.decode(block.column("ids").to_pylist()), pa.binary()))

    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in tokens.schema)
    return tokens.mapInArrow(decode, f"{columns}, text binary")
