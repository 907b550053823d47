"""The stages of the corpus pipeline on small rows with null, repeated and missing values."""

import random

import pytest

import corpus_pipeline

WORDS = "river stone market garden window letter summer engine bridge winter paper silver forest candle".split()
SCHEMA = "doc_id long, text string, lang string, source string, _row string"
STAGES = dict(corpus_pipeline.STAGES)


def sentence(seed, n=60):
    """Words made up for these tests."""
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(1000)) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, sentence(i), "en", "web", None) for i in range(8)]
    rows += [(20, sentence(0).upper(), "en", "web", None), (21, None, "en", None, None), (22, "", None, "web", "x"),
             (23, "12 34 !", "en", "web", None), (None, sentence(30), None, None, None),
             (None, sentence(31), "en", "web", None), (None, sentence(31), "en", "web", None),
             (5, sentence(32), "en", "web", None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int, quality int").write.parquet(f"{path}/labels.parquet")
    return path


def texts_of(df):
    return sorted((r.text or "") for r in df.collect())


def test_stages_drop_only_what_they_reject(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    known = STAGES["language ID"](spark, docs, folder)
    assert texts_of(known) == sorted(r.text for r in docs.collect() if r.text and r.text != "12 34 !")
    assert known.columns == docs.columns
    assert STAGES["quality classifier"](spark, docs, folder).count() == docs.count()  # nothing is rated
    once = STAGES["exact dedup"](spark, docs, folder)
    assert len({t.lower() for t in texts_of(docs)}) == once.count()
    assert once.columns == docs.columns


def test_near_copies_with_null_and_repeated_keys_are_judged_one_by_one(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("length(text) > 20")
    near = docs.limit(1).selectExpr("doc_id", "concat(text, ' end') text", "lang", "source", "_row")
    kept = STAGES["SimHash near-dedup"](spark, docs.unionByName(near), folder)
    assert kept.columns == docs.columns
    assert {t.lower().removesuffix(" end") for t in texts_of(kept)} == {t.lower() for t in texts_of(docs)}
    assert sum(r.doc_id is None for r in kept.collect()) == 2


def test_whole_pipeline_and_empty_tables(spark, folder, tmp_path):
    packed = corpus_pipeline.run(spark, folder)
    assert packed.where("piece = 0").count() == 11
    for name, stage in STAGES.items():
        assert stage(spark, spark.createDataFrame([], SCHEMA), folder).count() == 0, name
