"""Token ids against another encoder, and the way back to the same bytes."""

import hashlib
import os

import numpy as np
import tiktoken

from datatables import table_dir
from strata.llm import queries
from strata.llm.byte_pairs import PATTERN, decoded, encoded, read_ranks

RANKS = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], queries.RANKS))
OTHER = tiktoken.Encoding("other", pat_str=PATTERN, mergeable_ranks=RANKS, special_tokens={})

# Made-up texts: long words, overlapping pairs, many scripts and odd signs.
HARD = ["a" * 30000, "ab" * 4000 + "x", " " * 3000 + "end  \n", "=-" * 500, "漢字かな交じり文" * 60, "don't I'll 4५६ <|endoftext|>\x1c\x85", "".join("q" + chr(c) for c in range(32, 2000)), "Zwölf" * 40, "é" * 700]


def test_ids_and_round_trip(spark, corpus):
    rows = [*corpus, *enumerate(HARD, 1000)]
    made = decoded(encoded(spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, ids int"), RANKS), RANKS).collect()
    assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in made} == {i: OTHER.encode_ordinary(t or "") for i, t in rows}
    assert {r.doc_id: r.text for r in made} == {i: (t or "").encode() for i, t in rows}


def test_bytes_that_are_no_text_come_back(spark):
    broken = spark.sql("SELECT 1L AS doc_id, CAST(X'61FF20C3' AS STRING) AS text")
    assert decoded(encoded(broken, RANKS), RANKS).first().text == b"a\xff \xc3"


def test_odd_and_no_rows(odd_docs, no_docs):
    assert sorted((r.doc_id or 0, len(r.ids) > 0) for r in encoded(odd_docs, RANKS).collect()) == [(0, False), (0, True), (3, True), (3, True), (3, True)]
    assert decoded(encoded(no_docs, RANKS), RANKS).count() == 0


def test_digests_of_a_folder(spark):
    folder = table_dir("sf0.001")
    want = {}
    for r in queries.table(spark, folder, "documents").collect():
        ids = OTHER.encode_ordinary(r.text or "")
        want[r.doc_id] = (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256((r.text or "").encode()).hexdigest())
    assert {r.doc_id: tuple(r)[1:] for r in queries.token_ids(spark, folder).collect()} == want
