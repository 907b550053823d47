"""Drop lines that other documents already hold, such as menus, footers and notices.

Most lines of a corpus occur once.  Two Bloom filters, of lines seen once and
of lines seen again, tell them apart from the few that may repeat, and only
those are shuffled to be confirmed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from provender.llm.shared import written

BLANKS = b" \t\n\v\f\r"
BLOCK_BITS = 1 << 16
BITS_PER_LINE = 6
MAX_FILTER_BYTES = 256 << 20
HELD_LINES = 1_000_000
COMMON_LINES = 10_000


def line_keys(text: str | None, min_chars: int) -> set[bytes]:
    """The different lines of a text as compared: stripped, A-Z in lower case, no short ones."""
    keys = {line.strip(BLANKS).lower() for line in (text or "").encode().split(b"\n")}
    return {k for k in keys if len(k) >= 4 * min_chars or len(k.decode()) >= min_chars}


def places(hashes: np.ndarray, blocks: int) -> np.ndarray:
    """Two bits for each hash, both in one block of the filter: an array of shape (2, n)."""
    first = (hashes >> np.uint64(32)) % np.uint64(blocks) * np.uint64(BLOCK_BITS)
    return np.stack([first + (hashes & np.uint64(0xFFFF)), first + (hashes >> np.uint64(16) & np.uint64(0xFFFF))])


def hashes_of(keys) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, keys), dtype="uint64")


def seen_again(texts: DataFrame, blocks: int, min_chars: int) -> np.ndarray:
    """The filter of lines seen in more than one row of ``texts``: one row of bytes for each block.

    A task sends, for each block, the bits its lines set and those of lines it
    met in two rows, at two bytes a bit.  Where the parts of a block meet, a bit
    that two of them set counts as seen again.  So no repeated line is missed;
    a few others pass as well.
    """
    def parts(bits_once: np.ndarray, bits_again: np.ndarray) -> pd.DataFrame:
        found = {}
        for name, bits in (("once", bits_once), ("again", bits_again)):
            bits = np.unique(bits)
            block, start = np.unique(bits >> np.uint64(16), return_index=True)
            inside = np.split((bits & np.uint64(0xFFFF)).astype("<u2"), start[1:]) if len(block) else []
            found[name] = pd.Series([b.tobytes() for b in inside], index=block.astype("int64"), dtype=object)
        table = pd.DataFrame(found).rename_axis("block").reset_index()
        return table.astype(object).where(table.notna(), None)

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, count = [], 0
        for batch in batches:
            for text in batch["text"]:
                held.append(hashes_of(line_keys(text, min_chars)))
                count += len(held[-1])
                if count >= HELD_LINES:
                    once, times = np.unique(np.concatenate(held), return_counts=True)
                    yield parts(places(once, blocks), places(once[times > 1], blocks))
                    held, count = [], 0
        if count:
            once, times = np.unique(np.concatenate(held), return_counts=True)
            yield parts(places(once, blocks), places(once[times > 1], blocks))

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, once, again = None, None, None
        for batch in batches:
            rows = []
            for block, set_once, set_again in batch.itertuples(index=False):
                if block != current:
                    if current is not None:
                        rows.append((current, np.packbits(again).tobytes()))
                    current, once, again = block, np.zeros(BLOCK_BITS, "bool"), np.zeros(BLOCK_BITS, "bool")
                bits = np.frombuffer(set_once, "<u2")
                again[bits[once[bits]]] = True
                once[bits] = True
                again[np.frombuffer(set_again or b"", "<u2")] = True
            yield pd.DataFrame(rows, columns=["block", "bits"])
        if current is not None:
            yield pd.DataFrame([(current, np.packbits(again).tobytes())], columns=["block", "bits"])

    merged = (texts.mapInPandas(build, "block long, once binary, again binary")
              .repartition("block").sortWithinPartitions("block")
              .mapInPandas(merge, "block long, bits binary"))
    whole = np.zeros((blocks, BLOCK_BITS // 8), dtype="uint8")
    for row in merged.toLocalIterator():
        whole[row["block"]] = np.frombuffer(row["bits"], dtype="uint8")
    return whole


def repeated_lines(rows: DataFrame, min_chars: int) -> DataFrame:
    """Lines to drop from the texts of ``rows`` (id, text): id and digests of the lines.

    Only lines that pass the filter travel, as SHA-256 digests, to be counted
    exactly.  The first document with a line keeps it.
    """
    spark = rows.sparkSession
    text = F.coalesce("text", F.lit(""))
    lines = rows.agg(F.sum(F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"), F.lit(""))) + 1)).first()[0]
    size = min((lines or 0) * BITS_PER_LINE, 8 * MAX_FILTER_BYTES)
    blocks = max(1, -(-size // BLOCK_BITS))
    again = spark.sparkContext.broadcast(seen_again(rows.select("text"), blocks, min_chars))

    def suspects(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits = again.value.reshape(-1)
        for batch in batches:
            ids, digests = [], []
            for key, value in zip(batch["id"], batch["text"]):
                keys = list(line_keys(value, min_chars))
                at = places(hashes_of(keys), blocks)
                hit = (bits[at >> np.uint64(3)] >> (7 - (at & np.uint64(7))).astype("uint8") & 1).all(axis=0)
                found = [hashlib.sha256(keys[i]).digest() for i in hit.nonzero()[0]]
                ids += [key] * len(found)
                digests += found
            yield pd.DataFrame({"id": ids, "line": digests}, dtype=object)

    # Keys travel as text, since pandas turns whole numbers with nulls into doubles.
    found = written(rows.select(F.col("id").cast("string"), "text")
                    .mapInPandas(suspects, "id string, line binary")
                    .withColumn("id", F.col("id").cast(rows.schema["id"].dataType)), "repeated-lines")
    counted = written(found.groupBy("line").agg(F.min("id").alias("first"), F.max("id").alias("last"),
                                                F.count(F.lit(1)).alias("copies"),
                                                F.count_if(F.col("id").isNull()).alias("without_id"))
                      .where("first <> last OR (first IS NOT NULL AND without_id > 0)")
                      .select("line", "first", "copies"), "confirmed-lines")
    # At most COMMON_LINES lines can hold more than that share of all rows, so they may be broadcast.
    common = F.col("copies") > F.lit(found.count() / COMMON_LINES)
    dropped = (found.join(F.broadcast(counted.where(common)), "line")
               .unionByName(found.join(F.broadcast(counted.where(common).select("line")), "line", "left_anti")
                            .join(counted.where(~common), "line")))
    return (dropped.where(~F.col("id").eqNullSafe(F.col("first")))
            .groupBy("id").agg(F.collect_set("line").alias("lines")))


@F.pandas_udf(StructType().add("text", StringType()).add("n_dropped", LongType()))
def without_lines(texts: pd.Series, dropped: pd.Series) -> pd.DataFrame:
    rows = []
    for text, digests in zip(texts, dropped):
        if text is None:
            rows.append((None, 0))
            continue
        digests = set(digests)
        lines = text.encode().split(b"\n")
        kept = [line for line in lines if hashlib.sha256(line.strip(BLANKS).lower()).digest() not in digests]
        rows.append((b"\n".join(kept).decode(), len(lines) - len(kept)))
    return pd.DataFrame(rows, columns=["text", "n_dropped"])


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_chars: int = 10) -> DataFrame:
    """``docs`` with n_lines, n_dropped and kept_text for every row.

    Lines are compared without white space at their ends and with A-Z in lower
    case.  One of at least ``min_chars`` code points that stands in several
    documents stays only in the one with the smallest key; there, and in any
    document that has it alone, all its copies stay.

    Rows with the same key count as one document, so do those without a key,
    which come last.  A null or empty text is one empty line.  Columns of
    ``docs`` with these names are replaced.  The filters take ``BITS_PER_LINE``
    bits a line, up to ``MAX_FILTER_BYTES``; a fuller filter lets more lines
    through to be confirmed but changes no result.
    """
    new = ("n_lines", "n_dropped", "kept_text", "_key", "_text", "_cut", "_id", "_lines")
    old = [F.col(f"`{c}`") for c in docs.columns if c not in new]
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    drops = repeated_lines(rows, min_chars).toDF("_id", "_lines")
    joined = docs.select(*old, F.col(key).alias("_key"), F.coalesce(F.col(text), F.lit("")).alias("_text")) \
        .join(drops, F.col("_key").eqNullSafe(F.col("_id")), "left")
    # Documents that lose nothing aren't sent to Python.
    cut = without_lines(F.when(F.col("_lines").isNotNull(), F.col("_text")), "_lines")
    return (joined.withColumn("_cut", cut)
            .select(*old, (F.length("_text") - F.length(F.replace("_text", F.lit("\n"), F.lit(""))) + 1)
                    .cast("long").alias("n_lines"),
                    F.col("_cut.n_dropped").alias("n_dropped"),
                    F.coalesce("_cut.text", "_text").alias("kept_text")))
