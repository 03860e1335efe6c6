"""Small made-up corpora: copies, near copies, odd rows and clashing names."""

import random

import pytest
from pyspark.sql import types as T

WORDS = ["alpha", "beta", "gamma", "delta", "Eps", "zeta", "eta", "théta", "iota", "kappa", "mu", "nu", "xi", "pi"]
SCHEMA = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("n", T.StringType()), T.StructField("line_no", T.LongType())])


def made_up_texts(seed=7, n=60):
    """Texts invented for the tests, with shared passages and edits."""
    rnd = random.Random(seed)

    def line(k):
        return " ".join(rnd.choice(WORDS) + str(rnd.randrange(30)) for _ in range(k))

    shared = [line(40), line(25), line(9)]
    out = [None, "", " ", "one", "one", "\n\n", "a a a a a a a a a a a a a a a a", shared[0], "x" * 700, "y" + "x" * 650]
    while len(out) < n:
        parts = [line(rnd.randrange(1, 40)) for _ in range(rnd.randrange(1, 6))]
        if rnd.random() < 0.5:
            parts.insert(rnd.randrange(len(parts) + 1), rnd.choice(shared))
        if rnd.random() < 0.4 and len(out) > 12:
            words = rnd.choice(out[10:]).split(" ")
            words[rnd.randrange(len(words))] = "edited"
            parts = [" ".join(words)]
        out.append("\n".join(parts) if rnd.random() > 0.1 else rnd.choice(out))
    return out


@pytest.fixture(scope="session")
def corpus():
    """(doc_id, text) in the order of ids."""
    return list(enumerate(made_up_texts()))


@pytest.fixture(scope="session")
def docs(spark, corpus):
    return spark.createDataFrame([(i, t, "extra", 1) for i, t in corpus], SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null ids, and ids and rows that repeat."""
    text = " ".join(f"w{i}" for i in range(60))
    return spark.createDataFrame([(None, text, None, None), (None, None, None, None), (3, text, None, None), (3, text, None, None), (3, "other words here", None, None)], SCHEMA)
