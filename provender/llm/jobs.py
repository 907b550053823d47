"""The corpus operators applied to whole tables of a folder.

Each function takes a session and the folder that holds ``<table>.parquet``.
Vocabulary files come from the folder named by the environment variable
TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from provender.llm import (
    bpe, embedding_dedup, exact_dedup, fill_middle, language, licenses, line_dedup, packing, quality, sharding, simhash,
    spelling,
)
from provender.llm.shared import table
from provender.llm.url_filter import ALLOW, BLOCK, UrlRule, judge_urls
from provender.session import new_run_folder

URL_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)
SHARD_BYTES = 32 << 20
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
#: Notices that name a license by a phrase of their own, word for word.
PLAIN_NOTICES = ("mit", "apache-2", "cc-by-nc")


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed, and by which rule."""
    pages = table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents written to shards of bounded size; returns where each one lies."""
    path = new_run_folder(spark, "shards")
    docs = table(spark, folder, "documents")
    sharding.write_shards(docs, path, SHARD_BYTES)
    stored = spark.read.schema(docs.drop("shard").schema.add("shard", IntegerType())).parquet(path)
    return stored.select("doc_id", "shard", F.coalesce(F.octet_length("text"), F.lit(0)).alias("n_bytes"))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of embeddings with a cosine of 0.95 or more."""
    return embedding_dedup.near_vectors(table(spark, folder, "embeddings"), 0.95)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For each document the one that stands for all with its text."""
    found = exact_dedup.find_copies(table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Documents as tokens, packed into sequences of SEQUENCE_TOKENS."""
    return packing.pack_documents(table(spark, folder, "documents"), vocabulary_path(),
                                  SEQUENCE_TOKENS, END_OF_DOCUMENT)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprints of documents, and groups within 4 bits."""
    return simhash.near_copies(table(spark, folder, "documents"), words=4, radius=4)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses each document names: word-for-word places, and labels of misspelt ones too."""
    found = licenses.scan_licenses(table(spark, folder, "documents").select("doc_id", "text"))
    plain = F.filter("places", lambda p: (p["edits"] == 0) & p["label"].isin(*PLAIN_NOTICES))
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(
        F.transform(places, lambda p: p["label"]))), ",")
    starts = F.transform("plain", lambda p: p["first_word"])
    closeness = F.transform("places", lambda p: 1 - p["edits"] / F.length(p["phrase"]))
    return found.withColumn("plain", plain).select(
        "doc_id", "n_words", F.size("plain").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(F.col("plain")).alias("base_labels"), labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(closeness), F.lit(0.0)).alias("score"), "places")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learnt from those that aren't held out."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    rows = docs.select("doc_id", "text", language.held_out(F.col("doc_id")).alias("held_out"))
    found = language.identify_language(rows, docs.where(~language.held_out(F.col("doc_id"))))
    return found.select("doc_id", "held_out", "lang_pred", "score")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of each document's ids and of the text they decode to."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return bpe.digest_tokens(docs, vocabulary_path())


def ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Grades of labelled documents: 0 toxic, 1 of low quality, 2 good."""
    labels = table(spark, folder, "labels")
    return labels.select("doc_id", F.when(F.col("toxic") == 1, 0).otherwise(1 + F.col("quality")).alias("grade"))


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of each document and whether it is selected for training."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = quality.grade_texts(docs, ratings(spark, folder))
    return found.select("doc_id", "expected_grade", "best_grade_chance", "selected")


def middle_filling_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the documents as fill-in-the-middle texts, and of the texts restored from those."""
    found = fill_middle.fill_in_middle(table(spark, folder, "documents").select("doc_id", "text"))
    restored = fill_middle.restore_text(F.col("arranged"), F.col("form"))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                        F.sha2("arranged", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Words of the documents, some with a letter left out, and the forms they are variants of."""
    return spelling.group_variants(table(spark, folder, "documents"), read=spelling.with_slips)


def texts_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses to earlier ones, and a digest of what it keeps."""
    found = line_dedup.drop_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
