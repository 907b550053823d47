"""Near-duplicate texts by SimHash fingerprints and exact bit distance."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import log2

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provender.llm.shared import components, in_block_pairs, whole_groups, written

BITS = 64
SEED = 42
TILE = 256
BLOCK_ROWS = 1000
SLICE = 1 << 16  # shingles whose bits are counted at once


def fingerprint(text: str | None, words: int) -> int:
    """Majority bits over the hashes of all shingles of ``words`` words.

    A-Z count as lower case and words end at ASCII white space.  A shorter text
    is one shingle; a text without words has fingerprint zero.
    """
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), dtype="int64", count=len(parts)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(parts) - words + 1)
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[:n].tolist(), ends[min(words, len(parts)) - 1:].tolist())
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), dtype="uint64", count=n)
    votes = np.zeros(BITS, dtype="int64")
    for at in range(0, n, SLICE):
        some = hashes[at:at + SLICE].astype(">u8").view("uint8").reshape(-1, 8)
        votes += np.unpackbits(some, axis=1).sum(axis=0, dtype="int64")
    return int.from_bytes(np.packbits(2 * votes > n).tobytes(), "big")


def with_fingerprint(docs: DataFrame, words: int, text: str = "text") -> DataFrame:
    """``docs`` with ``fingerprint``, the 64 bits as a signed long."""

    @F.pandas_udf("long")
    def bits(texts: pd.Series) -> pd.Series:
        found = np.fromiter((fingerprint(t, words) for t in texts), dtype="uint64", count=len(texts))
        return pd.Series(found.view("int64"))

    return docs.withColumn("fingerprint", bits(text))


def close_in_tiles(prints: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint, the position of the lowest one linked to it, directly or not.

    Compares all pairs in tiles sorted by their number of set bits; two tiles
    whose numbers lie further apart than ``radius`` can hold no close pair.
    """
    ones = np.bitwise_count(prints).astype("int64")
    order = np.argsort(ones, kind="stable")
    prints, ones = prints[order], ones[order]
    root = np.arange(len(prints))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for a in range(0, len(prints), TILE):
        top = ones[min(a + TILE, len(prints)) - 1]
        for b in range(a, len(prints), TILE):
            if ones[b] - top > radius:
                break
            near = np.bitwise_count(prints[a:a + TILE, None] ^ prints[None, b:b + TILE]) <= radius
            hit = near.any(axis=1).nonzero()[0]
            for i in hit.tolist():
                # One link to each group is enough: the rest of the row repeats it.
                linked = np.unique(root[b + near[i].nonzero()[0]])
                for j in linked.tolist():
                    x, y = find(a + i), find(j)
                    root[max(x, y)] = min(x, y)
    for i in range(len(root)):
        root[i] = find(i)
    lowest = np.full(len(root), len(root))
    np.minimum.at(lowest, root, order)
    out = np.empty_like(root)
    out[order] = lowest[root]
    return out


def agreeing_bits(radius: int, rows: int, block_rows: int) -> list[int]:
    """Bit masks, of which two fingerprints at most ``radius`` bits apart agree on at least one.

    The 64 bits are cut into pieces.  ``radius`` bits spoil at most as many pieces,
    so a close pair shares all the others whole, and every choice of that many
    pieces is a mask.  More pieces make longer masks: there are as many as it takes
    for no more than about ``block_rows`` of ``rows`` fingerprints to agree by chance.
    """
    pieces = radius + 1
    while pieces < BITS and BITS * (pieces - radius) // pieces < log2(max(rows, 1) / block_rows):
        pieces += 1
    bounds = [BITS * i // pieces for i in range(pieces + 1)]
    parts = [(1 << hi) - (1 << lo) for lo, hi in zip(bounds, bounds[1:])]
    return [sum(chosen) for chosen in combinations(parts, pieces - radius)]


def near_copies(docs: DataFrame, words: int = 4, radius: int = 4, key: str = "doc_id",
                text: str = "text") -> DataFrame:
    """One row per document: the key, ``fingerprint`` (hex) and ``component_id``.

    Fingerprints link when at most ``radius`` bits differ; ``component_id`` is
    the smallest key reachable by links.  Every link counts: a close pair agrees
    on one of the masks of ``agreeing_bits``, and fingerprints that do are compared
    in tiles.  Each different fingerprint is compared once for each mask, however
    many documents have it.
    """
    prints = written(with_fingerprint(docs.select(F.col(key).alias("id"), F.col(text).alias("text")),
                                      words).select("id", "fingerprint"), "fingerprints")
    groups = prints.groupBy("fingerprint").agg(F.min("id").alias("first"))
    masks = np.array(agreeing_bits(radius, prints.count(), BLOCK_ROWS), dtype="uint64").view("int64").tolist()
    bands = F.array(*[F.struct(F.lit(i).alias("band"), F.col("fingerprint").bitwiseAND(F.lit(mask).cast("long")).alias("value"))
                      for i, mask in enumerate(masks)])
    keys = ["band", "value"]
    cells = in_block_pairs(groups.select("fingerprint", F.explode(bands).alias("_band"))
                           .select("fingerprint", "_band.*"), keys, "fingerprint", BLOCK_ROWS)

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in whole_groups(batches, [*keys, "block_a", "block_b"]):
            prints = group["fingerprint"].to_numpy().astype("int64")
            low = close_in_tiles(prints.view("uint64"), radius)
            far = low != np.arange(len(low))
            if far.any():
                yield pd.DataFrame({"a": prints[far], "b": prints[low[far]]})

    linked = components(cells.mapInPandas(links, "a long, b long"))
    # Components of fingerprints, then the smallest document of each.
    member = groups.join(linked.withColumnRenamed("id", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    lowest = member.groupBy("component").agg(F.min("first").alias("component_id"))
    named = member.join(lowest, "component").select("fingerprint", "component_id")
    return (prints.join(named, "fingerprint")
            .select(F.col("id").alias(key), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                    "component_id"))
