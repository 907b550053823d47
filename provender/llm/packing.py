"""Pack tokenised documents into sequences of fixed length, as few as possible."""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from provender.llm.bpe import WORD, read_vocabulary, tokenizer
from provender.llm.shared import written

BLOCK_PIECES = 4096
#: The compiled encoder runs out of stack on white space much longer than this.
LONG_SPACE = regex.compile(r"\s{100000}")


class Placement(NamedTuple):
    """Where the pieces ``first`` to ``first + count - 1`` of one length go.

    ``each`` of them stand in a row in every sequence from ``sequence`` on,
    starting at ``offset``.
    """

    length: int
    first: int
    count: int
    each: int
    sequence: int
    offset: int


def plan_packing(counts: dict[int, int], capacity: int) -> list[Placement]:
    """Place ``counts[length]`` pieces of each length in sequences of ``capacity``.

    Pieces of over a third of the capacity go at most two to a sequence: each,
    from the longest down, takes the longest partner that still fits.  Shorter
    ones then fill the gaps, longest first, each in the smallest that holds it.
    Equal sequences are handled together, so the work follows the number of
    different lengths, not of pieces.
    """
    placed: list[Placement] = []
    used = {length: 0 for length in counts}
    gaps: dict[int, list[tuple[int, int]]] = {}  # by gap: first sequence and how many
    sizes: list[int] = []  # of gaps, ascending
    sequences = 0

    def put(length: int, count: int, each: int, sequence: int, offset: int) -> None:
        placed.append(Placement(length, used[length], count, each, sequence, offset))
        used[length] += count

    def leave(gap: int, sequence: int, count: int) -> None:
        if gap and count:
            if gap not in gaps:
                bisect.insort(sizes, gap)
                gaps[gap] = []
            gaps[gap].append((sequence, count))

    left = {n: c for n, c in counts.items() if c}
    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        length = large[-1]
        at = bisect.bisect_right(large, capacity - length) - 1
        if at < 0:
            count, partner = left[length], 0
            put(length, count, 1, sequences, 0)
        elif (partner := large[at]) == length:
            count = left[length] // 2
            put(length, 2 * count, 2, sequences, 0)
            if left[length] == 2 * count + 1:
                leave(capacity - 2 * length, sequences, count)
                sequences += count
                left[length], count = 1, 0
                at = at - 1
                partner = large[at] if at >= 0 else 0
                put(length, 1, 1, sequences, 0)
                if partner:
                    put(partner, 1, 1, sequences, length)
                    left[partner] -= 1
                leave(capacity - length - partner, sequences, 1)
                sequences += 1
            left[length] = 0
            if count:
                leave(capacity - 2 * length, sequences, count)
                sequences += count
            large = [n for n in large if left[n]]
            continue
        else:
            count = min(left[length], left[partner])
            put(length, count, 1, sequences, 0)
            put(partner, count, 1, sequences, length)
            left[partner] -= count
        left[length] -= count
        leave(capacity - length - partner, sequences, count)
        sequences += count
        large = [n for n in large if left[n]]
    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        count = left[length]
        while count:
            at = bisect.bisect_left(sizes, length)
            if at == len(sizes):
                each = capacity // length
                opened = -(-count // each)
                leave(capacity, sequences, opened)
                sequences += opened
                continue
            gap = sizes[at]
            sequence, free = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap], sizes[at]
            each = gap // length
            full = min(free, count // each)
            if full:
                put(length, full * each, each, sequence, capacity - gap)
                leave(gap - each * length, sequence, full)
                count -= full * each
            if full < free:
                if 0 < count < each:
                    put(length, count, count, sequence + full, capacity - gap)
                    leave(gap - count * length, sequence + full, 1)
                    full, count = full + 1, 0
                leave(gap, sequence + full, free - full)
    return placed


@lru_cache(maxsize=2)
def compiled_encoder(definition: str) -> tiktoken.Encoding:
    """The vocabulary in a compiled encoder, built once in a worker process.

    Its ids must rise in the order of the merges, as in all byte-level files of this kind.
    """
    own = tokenizer(definition)
    special = {word: int(np.frombuffer(i, dtype="<u4")[0]) for word, i in own.special.items()}
    if (np.diff(own.merged) <= 0).any():
        raise ValueError("the ids of this vocabulary don't follow its merges")
    words = {word: i for i, word in own.bytes_of.items() if i not in special.values()}
    return tiktoken.Encoding("documents", pat_str=WORD.pattern, mergeable_ranks=words, special_tokens=special)


def encode_document(text: str | None, definition: str) -> np.ndarray:
    """Ids of a whole text, with special tokens recognised; null counts as empty."""
    text = text or ""
    if len(text) >= 100_000 and LONG_SPACE.search(text):
        return np.frombuffer(tokenizer(definition).encode([text])[0], dtype="<u4")
    return compiled_encoder(definition).encode_to_numpy(text, allowed_special="all")


def cut_pieces(docs: DataFrame, vocabulary: str, capacity: int, end_id: int | None) -> DataFrame:
    """One row per piece of the texts of ``docs`` (id, text): id, piece, start, length, ids_crc32.

    ``end_id`` follows each document.  A document over ``capacity`` is cut from
    its end into pieces of that length, so only its first may be shorter.
    """
    tail = [] if end_id is None else [end_id]
    definition = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for row, text in enumerate(batch["text"]):
                ids = np.append(encode_document(text, definition.value), tail).astype("<u4")
                start, piece = 0, 0
                while start < len(ids):
                    stop = start + ((len(ids) - start) % capacity or capacity)
                    rows.append((row, piece, start, stop - start, zlib.crc32(ids[start:stop].tobytes())))
                    start, piece = stop, piece + 1
            pieces = pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids_crc32"])
            yield pieces.assign(id=batch["id"].to_numpy()[pieces["id"].to_numpy(dtype="int64")])

    # Keys travel as text, since pandas turns whole numbers with nulls into doubles.
    return (docs.select(F.col("id").cast("string"), "text")
            .mapInPandas(cut, "id string, piece int, start long, length long, ids_crc32 long")
            .withColumn("id", F.col("id").cast(docs.schema["id"].dataType)))


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 1024, end_id: int | None = 2,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece of every document, with its sequence and its offset there.

    Columns: the key, piece (from 0), start (ids of the document before it),
    length, ids_crc32, sequence_id and offset.  No sequence holds more than
    ``capacity`` ids, and its pieces follow each other without gaps.  A null
    text counts as empty.  Pieces are numbered within their length, in blocks,
    and the plan says where each number goes; only the count of each length
    reaches the driver, at most ``capacity`` rows.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    pieces = written(cut_pieces(texts, vocabulary, capacity, end_id)
                     .withColumn("row", F.monotonically_increasing_id()), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = sorted(plan_packing(counts, capacity))

    # Number within each length: rows before the block, then rows before it in the block.
    blocks = max(1, -(-sum(counts.values()) // BLOCK_PIECES))
    dealt = pieces.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks)))
    sizes = dealt.groupBy("length", "block").agg(F.count(F.lit(1)).alias("n"))
    before = sizes.select("length", "block", (F.sum("n").over(
        Window.partitionBy("length").orderBy("block")) - F.col("n")).alias("before"))
    inside = F.row_number().over(Window.partitionBy("length", "block").orderBy("row")) - 1
    numbered = (dealt.withColumn("inside", inside).join(before, ["length", "block"])
                .withColumn("number", F.col("before") + F.col("inside")))

    table = spark.sparkContext.broadcast(np.array(plan, dtype="int64").reshape(-1, len(Placement._fields)))

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        length, first, _, each, sequence, offset = table.value.T
        span = np.int64(1) << 40
        at = np.searchsorted(length * span + first, lengths.to_numpy() * span + numbers.to_numpy(), side="right") - 1
        turn = numbers.to_numpy() - first[at]
        return pd.DataFrame({"sequence_id": sequence[at] + turn // each[at],
                             "offset": offset[at] + turn % each[at] * length[at]})

    return (numbered.withColumn("place", place("length", "number"))
            .select(F.col("id").alias(key), "piece", "start", "length", "ids_crc32",
                    "place.sequence_id", "place.offset"))
