"""Near-duplicate embeddings by spherical-cap filters."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from provender.llm.shared import components, in_block_pairs, whole_groups, written

PARTS = 4
CODES = 5
FILTERS_PER_CODE = 16
SPARE_FILTERS = 256  # filters for each vector, so that unrelated ones seldom share one
BLOCK_ROWS = 400


class CapCode(NamedTuple):
    """A random product code: every choice of one direction per part is a filter.

    ``rotation`` mixes the dimensions; ``directions`` (PARTS, size, width) are
    unit vectors.
    """

    rotation: np.ndarray
    directions: np.ndarray


@lru_cache(maxsize=4)
def make_codes(dims: int, vectors: int, seed: int = 7) -> list[CapCode]:
    """Codes for ``vectors`` vectors of ``dims`` dimensions, the same in every task.

    The number of filters follows the number of vectors, so the unrelated
    vectors that share a filter stay as few at any size.
    """
    rng = np.random.default_rng([seed, dims])
    width = -(-dims // PARTS)
    size = max(16, int(np.ceil((SPARE_FILTERS * max(vectors, 1)) ** (1 / PARTS))))
    codes = []
    for _ in range(CODES):
        turn = np.linalg.qr(rng.standard_normal((PARTS * width, PARTS * width)))[0][:dims]
        directions = rng.standard_normal((PARTS, size, width))
        codes.append(CapCode(turn, directions / np.linalg.norm(directions, axis=2, keepdims=True)))
    return codes


def exceeding_filters(code: CapCode, vectors: np.ndarray) -> np.ndarray:
    """For each vector the numbers of the filters whose directions it exceeds.

    A vector's threshold is its FILTERS_PER_CODE-th largest product with any
    filter, as a fixed one would leave some vectors in none.  The best sums over
    several parts are made of the best products of each, so the lists are joined
    part by part and the filters themselves are never enumerated.
    """
    turned = (vectors @ code.rotation).reshape(len(vectors), PARTS, -1)
    products = np.einsum("npw,psw->pns", turned, code.directions)
    size, take = products.shape[2], FILTERS_PER_CODE

    def best(values: np.ndarray) -> np.ndarray:
        return np.argpartition(values, -take, axis=1)[:, -take:]

    sums, filters = np.zeros((len(vectors), 1)), np.zeros((len(vectors), 1), dtype="int64")
    for part in products:
        at = best(part)
        joined = (sums[:, :, None] + np.take_along_axis(part, at, axis=1)[:, None]).reshape(len(vectors), -1)
        numbers = (filters[:, :, None] * size + at[:, None]).reshape(len(vectors), -1)
        top = best(joined)
        sums, filters = np.take_along_axis(joined, top, axis=1), np.take_along_axis(numbers, top, axis=1)
    return filters


def unit_rows(embeddings: pd.Series) -> np.ndarray:
    """The vectors in double precision, scaled to length 1."""
    rows = np.array(embeddings.tolist(), dtype="float64")
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def is_comparable(embedding: Column) -> Column:
    """Whether a vector has a direction: finite components, not all of them zero."""
    fine = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(fine & F.exists(embedding, lambda x: x != 0), F.lit(False))


def lowest_linked(near: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the lowest row reachable."""
    label = np.arange(len(near))
    while True:
        new = np.minimum(label, np.where(near, label, len(near)).min(axis=1))
        new = new[new]
        if (new == label).all():
            return label
        label = new


def near_vectors(vectors: DataFrame, threshold: float = 0.95, key: str = "vec_id",
                 embedding: str = "embedding") -> DataFrame:
    """One row per vector: the key, n_links, component_id and kept.

    Vectors link at a cosine of ``threshold`` or more; each gets the number of
    others it links to and the smallest key reachable, and is kept if that is
    its own.  A vector that is null, empty or zero, or holds a null or
    non-finite component, links with nothing, and so do vectors of different
    lengths.  Equal vectors are compared once.  Filters find the links that
    join components; then the vectors of each component are compared in
    blocks, which counts every link once and adds those the filters missed.
    """
    rows = vectors.select(F.col(key).alias("id"), F.col(embedding).alias("vector"))
    rows = rows.withColumn("vector", F.when(is_comparable(F.col("vector")), F.col("vector")))
    groups = written(
        rows.where("vector is not null").groupBy("vector")
        .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
        .select(F.monotonically_increasing_id().alias("node"), F.size("vector").alias("dims"), "*"),
        "vectors")
    total = groups.count()

    def filters(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dims, part in batch.groupby("dims"):
                units = unit_rows(part["vector"])
                for n, code in enumerate(make_codes(int(dims), total)):
                    found = exceeding_filters(code, units)
                    yield pd.DataFrame({"node": np.repeat(part["node"].to_numpy(), FILTERS_PER_CODE),
                                        "dims": dims, "code": n, "filter": found.ravel()})

    keys = ["dims", "code", "filter"]
    entries = written(groups.select("node", "dims", "vector")
                      .mapInPandas(filters, "node long, dims int, code int, filter long"), "cap-filters")
    shared = entries.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    meeting = entries.join(shared, keys).join(groups.select("node", "vector"), "node")

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in whole_groups(batches, [*keys, "block_a", "block_b"]):
            units = unit_rows(group["vector"])
            near = units @ units.T >= threshold
            low = lowest_linked(near | near.T)
            far = low != np.arange(len(low))
            if far.any():
                nodes = group["node"].to_numpy()
                yield pd.DataFrame({"a": nodes[far], "b": nodes[low[far]]})

    linked = components(in_block_pairs(meeting, keys, "node", BLOCK_ROWS).mapInPandas(links, "a long, b long"))
    linked = linked.withColumnRenamed("id", "node")
    members = linked.unionByName(linked.select(F.col("component").alias("node"), "component").distinct())
    members = written(members.join(groups, "node"), "linked-vectors")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in whole_groups(batches, ["component", "block_a", "block_b"]):
            in_a = (group["block"] == group["block_a"]).to_numpy()
            in_b = (group["block"] == group["block_b"]).to_numpy()
            units, nodes = unit_rows(group["vector"]), group["node"].to_numpy()
            copies = group["copies"].to_numpy().astype("int64")
            near = (units[in_a] @ units[in_b].T >= threshold) & (nodes[in_a][:, None] != nodes[in_b])
            yield pd.DataFrame({"node": nodes[in_a], "links": near @ copies[in_b]})
            if group["block_a"].iloc[0] != group["block_b"].iloc[0]:
                yield pd.DataFrame({"node": nodes[in_b], "links": near.T @ copies[in_a]})

    counts = (in_block_pairs(members, ["component"], "node", BLOCK_ROWS)
              .mapInPandas(count, "node long, links long").groupBy("node").agg(F.sum("links").alias("links")))
    lowest = members.groupBy("component").agg(F.min("first").alias("component_id"))
    found = (groups.join(members.select("node", "component").join(lowest, "component"), "node", "left")
             .join(counts, "node", "left")
             .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component_id", "first").alias("component_id")))
    return (rows.join(found, "vector", "left")
            .select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(key) == F.col("component_id")))
