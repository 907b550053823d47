"""From raw documents to packed training sequences, in five stages.

Every stage takes (spark, docs, folder) and returns a DataFrame; ``run``
writes each result to the cluster's shared folder and reads it back, so a lost
executor never costs more than one stage.  All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from provender.llm import exact_dedup, jobs, language, packing, quality, simhash
from provender.llm.shared import table, written


def records(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Whole rows as ``doc``, so that no column of theirs clashes with an operator's."""
    return docs.select(F.struct("*").alias("doc"), *columns)


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a language: null texts and those without a letter."""
    rows = records(docs)
    found = language.identify_language(rows, rows, text="doc.text", lang="doc.lang")
    return found.where(F.col("lang_pred") != language.UNKNOWN).select("doc.*")


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are toxic or of low quality."""
    graded = quality.grade_texts(records(docs, "doc_id"), jobs.ratings(spark, folder), text="doc.text")
    return graded.where("selected").select("doc.*")


def one_of_each_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    found = exact_dedup.find_copies(records(docs), key="doc.doc_id", text="doc.text")
    return found.where("kept").select("doc.*")


def one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near copies.

    Rows are told apart by a number of their own, so those with a null or
    repeated ``doc_id`` are judged one by one.
    """
    rows = written(records(docs, F.monotonically_increasing_id().alias("row")), "numbered")
    groups = written(simhash.near_copies(rows, words=4, radius=4, key="row", text="doc.text"), "near-copies")
    first = groups.where("row = component_id").select("row")
    return rows.join(first, "row", "left_semi").select("doc.*")


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return packing.pack_documents(docs, jobs.vocabulary_path(), jobs.SEQUENCE_TOKENS, jobs.END_OF_DOCUMENT)


STAGES = [
    ("language ID", known_language),
    ("quality classifier", good_quality),
    ("exact dedup", one_of_each_text),
    ("SimHash near-dedup", one_of_similar),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; returns the packed pieces."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
