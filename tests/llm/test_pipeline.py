"""The pipeline from documents to a mix, the mix itself and quality scores."""

import os
import random

import pytest

import corpus_pipeline
from strata.llm.mixing import mixed
from strata.llm.quality import quality_scores


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_stages(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    names = docs.columns
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).cache()
        assert set(names) <= set(docs.columns) and (name == "mix" or len(docs.columns) == len(names))
        assert 0.5 * before < docs.count() <= before
        before = docs.count()


def test_stages_without_rows(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0


def test_mix_meets_its_targets(spark):
    rows = [(i, "some words here " * (1 + i % 5), ["a", "b", None][i % 7 % 3], "en" if i % 4 else "de", 0.0) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, rate double")
    found = mixed(docs, {"source": 0.0, "lang": 0.0, "topic": 1.0}).toPandas()
    tokens = found.text.str.split().str.len()
    assert len(found) == len(rows) and abs((tokens * found.rate).sum() / tokens.sum() - 1) < 0.01
    for group, n in (("source", 3), ("lang", 2)):
        shares = (tokens * found.copies).groupby(found[group].fillna("")).sum() / (tokens * found.copies).sum()
        assert abs(shares - 1 / n).max() < 0.03


def test_quality_of_held_out_documents(spark, folder):
    folder = folder.replace("sf0.001", "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    found = quality_scores(docs, labels).where("held_out").join(labels, "doc_id").toPandas()
    assert ((found.score >= 0.5) == found.quality).mean() > 0.93
    assert found.score.between(0, 1).all()


def test_quality_without_labels_and_of_odd_rows(spark, folder, odd_docs, no_docs):
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    assert {r.score for r in quality_scores(odd_docs, labels.where("false")).collect()} == {0.5}
    assert quality_scores(odd_docs, labels).count() == 5 and quality_scores(no_docs, labels).count() == 0


def test_quality_tells_plain_words_apart(spark):
    """Made-up texts of one form, good or bad by their words alone."""
    rnd = random.Random(5)
    words = ["river letter winter morning stone carried house green".split(), "casino pills offered winner bonus cheap clicks bets".split()]
    rows = [(i, " ".join(f"The {' '.join(rnd.choices(words[i % 2], k=4))}." for _ in range(12)), 1 - i % 2) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    found = quality_scores(docs.drop("quality"), docs.drop("text")).where("held_out").join(docs, "doc_id").toPandas()
    assert ((found.score >= 0.5) == found.quality).mean() > 0.95
