"""Group spelling variants: words one edit apart, each led to a much more frequent form."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provender.llm.shared import written

LETTERS = "a-zÀ-ÿ"
RUN = re.compile(f"[{LETTERS}]+")
OTHER = re.compile(f"[^{LETTERS}]")
END = "$"  # marks the end of a word; no letter
WHOLE, CUT, AGAIN = range(3)  # how a rotation is read, see rotations()
SLICE_CHARS = 1_000_000
HELD_WORDS = 200_000
PLAIN_KEY = 64
PRIME, BASE = (1 << 127) - 1, 0x9E3779B97F4A7C15F39CC0605CEDC835


def with_slips(word: str, doc: str, one_in: int = 97) -> str:
    """``word`` with one letter left out, in one of ``one_in`` cases that key and word decide.

    The slips give every corpus, also a clean one, variants to be found.
    """
    drawn = zlib.crc32(f"{doc}:{word}".encode())
    if drawn % one_in:
        return word
    at = drawn % len(word)
    return word[:at] + word[at + 1:]


def count_words(docs: DataFrame, key: str, text: str, read: Callable[[str, str], str]) -> DataFrame:
    """How often each word occurs (word, n), with A-Z in lower case and as ``read`` (word, key) gives it."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: Counter[str] = Counter()
        for batch in batches:
            for doc, value in zip(batch["id"], batch["text"]):
                value = (value or "").encode().lower().decode()  # bytes change A-Z alone
                runs: Counter[str] = Counter()
                start = 0
                while start < len(value):
                    gap = OTHER.search(value, start + SLICE_CHARS)
                    stop = gap.end() if gap else len(value)
                    runs.update(RUN.findall(value, start, stop))
                    start = stop
                for run, n in runs.items():
                    total[read(run, doc)] += n
                if len(total) > HELD_WORDS:
                    yield pd.DataFrame(total.items(), columns=["word", "n"])
                    total.clear()
        yield pd.DataFrame(total.items(), columns=["word", "n"])

    rows = docs.select(F.coalesce(F.col(key).cast("string"), F.lit("")).alias("id"), F.col(text).alias("text"))
    return rows.mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def rotations(word: str) -> Iterator[tuple[str, int]]:
    """Keys under which ``word`` meets its neighbours, and the kind of each.

    The word is marked at its end and turned round to every start.  A rotation
    in whole (WHOLE) meets the words that have one letter more; one without its
    last letter (CUT) skips that letter, so words with another one there, or
    none, have the same key.  Of equal letters in a row only the first is CUT,
    the others are AGAIN: leaving out any of them gives the same word.

    A key over ``PLAIN_KEY`` letters is written as its length and a 127-bit
    fingerprint, which is built up from those of its two parts, so a word's
    keys take room in proportion to its length.
    """
    size = len(word)
    kinds = [AGAIN if at and word[at] == word[at - 1] else CUT for at in range(size)]
    if size <= PLAIN_KEY:
        for at, kind in enumerate(kinds):
            yield word[at + 1:] + END + word[:at], kind
    if size < PLAIN_KEY:
        for at in range(size + 1):
            yield word[at:] + END + word[:at], WHOLE
        return
    heads, powers = [0], [1]
    for letter in word:
        heads.append((heads[-1] * BASE + ord(letter)) % PRIME)
        powers.append(powers[-1] * BASE % PRIME)

    def key(head: int, tail: int) -> str:
        """Fingerprint of the letters from ``tail`` on, the mark, and the first ``head`` letters."""
        end = (heads[size] - heads[tail] * powers[size - tail]) % PRIME
        return f"{head + size - tail + 1}:{((end * BASE + ord(END)) * powers[head] + heads[head]) % PRIME:x}"

    if size > PLAIN_KEY:
        for at, kind in enumerate(kinds):
            yield key(at, at + 1), kind
    for at in range(size + 1):
        yield key(at, at), WHOLE


def best_of_groups(rows: pd.DataFrame, bounds: np.ndarray) -> pd.DataFrame:
    """How many neighbours each of ``rows`` has in its group, and the first other row there.

    Group i runs from ``bounds[i]`` to ``bounds[i + 1]``, the most frequent word first.
    """
    starts, sizes = bounds[:-1], np.diff(bounds)
    kind, ids, n = (rows[c].to_numpy() for c in ("kind", "id", "n"))
    each = lambda mask: np.repeat(np.add.reduceat(mask.astype("int64"), starts), sizes) if len(starts) else sizes
    shorter, longer = each(kind == WHOLE), each(kind == CUT)
    near = np.where(kind == WHOLE, longer, np.repeat(sizes, sizes) - shorter - 1 + np.where(kind == CUT, shorter, 0))
    first = np.repeat(starts, sizes)
    best = np.where(np.arange(len(rows)) == first, first + 1, first)
    some = np.repeat(sizes, sizes) > 1
    return pd.DataFrame({"id": ids[some], "near": near[some], "near_n": n[best[some]], "near_id": ids[best[some]]})


def neighbours(words: DataFrame) -> DataFrame:
    """For each of ``words`` (id, word, n) with a word one edit away: id, n_near, near_n, near_id.

    ``near`` is the most frequent of them, of equals the one with the smallest
    id.  Sorted by key, neighbours lie side by side in groups of at most one
    word for each letter there is and one more.  A scan gives each word its
    count and its best neighbour in the group; no pairs are written.
    """
    def turn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows: list[tuple[str, int, int, int]] = []
            for number, word, n in batch.itertuples(index=False):
                for key, kind in rotations(word):
                    rows.append((key, kind, number, n))
                    if len(rows) == HELD_WORDS:
                        yield pd.DataFrame(rows, columns=["key", "kind", "id", "n"])
                        rows = []
            yield pd.DataFrame(rows, columns=["key", "kind", "id", "n"])

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None  # the last group of a batch may go on in the next one
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            keys = rows["key"].to_numpy()
            starts = np.append(0, np.flatnonzero(keys[1:] != keys[:-1]) + 1)
            held = rows.iloc[starts[-1]:]
            yield best_of_groups(rows.iloc[:starts[-1]], starts)
        if held is not None:
            yield best_of_groups(held, np.array([0, len(held)]))

    turned = words.select("id", "word", "n").mapInPandas(turn, "key string, kind int, id long, n long")
    scanned = (turned.repartition("key").sortWithinPartitions("key", F.desc("n"), "id")
               .mapInPandas(scan, "id long, near long, near_n long, near_id long"))
    return (scanned.groupBy("id").agg(F.sum("near").alias("n_near"),
                                      F.min(F.struct((-F.col("near_n")).alias("n"), "near_id")).alias("best"))
            .select("id", "n_near", (-F.col("best.n")).alias("near_n"), "best.near_id"))


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``forms`` (id, form) to the last one: id, root.

    Every round doubles the steps taken.  A form is at least twice as frequent
    as what it replaces, so even the longest chain ends after a few rounds.
    """
    roots = written(forms.select("id", F.col("form").alias("root")), "word-roots")
    while True:
        after = roots.select(F.col("id").alias("root"), F.col("root").alias("next"))
        moved = written(roots.join(after, "root", "left")
                        .select("id", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
                        "word-roots")
        roots = moved.select("id", "root")
        if moved.where("moved").isEmpty():
            return roots


def group_variants(docs: DataFrame, key: str = "doc_id", text: str = "text", min_chars: int = 5, min_count: int = 3,
                   times: int = 2, read: Callable[[str, str], str] = lambda word, doc: word) -> DataFrame:
    """Words of the texts with the form each one is a variant of.

    Columns: word, form, root, n, n_near and form_n.  Words are runs of Latin
    letters, with A-Z in lower case, of at least ``min_chars`` letters and
    ``min_count`` occurrences ``n``.  ``n_near`` counts the words one inserted,
    deleted or replaced letter away.  The most frequent of them (of equals the
    first in code-point order) is the ``form`` if it occurs ``times`` as often
    or more, else the form is null.  ``root`` is the last of the forms that
    follow from a word, or the word itself.

    Null and empty texts have no words, repeated rows count each time, and
    other columns of ``docs`` play no part.  ``read`` may change a word by the
    key of its document (an empty text for a null key) before it is counted.
    """
    if times < 2:
        raise ValueError("a form must be at least twice as frequent, or forms could go round in circles")
    counts = written(count_words(docs, key, text, read)
                     .where((F.length("word") >= min_chars) & (F.col("n") >= min_count)), "word-counts")
    # Ids rise in the order of the words: partitions are ranges, sorted within.
    words = written(counts.repartitionByRange("word").sortWithinPartitions("word")
                    .withColumn("id", F.monotonically_increasing_id()), "words")
    near = written(neighbours(words), "near-words")
    forms = words.join(near, "id").where(F.col("near_n") >= times * F.col("n")).select("id", F.col("near_id").alias("form"))
    roots = last_forms(forms)
    text_of = lambda name: words.select(F.col("id").alias(f"{name}_id"), F.col("word").alias(name))
    return (words.join(near.select("id", "n_near", "near_n", "near_id"), "id", "left")
            .withColumn("form_id", F.when(F.col("near_n") >= times * F.col("n"), F.col("near_id")))
            .join(roots.withColumnRenamed("root", "root_id"), "id", "left")
            .join(text_of("form"), "form_id", "left").join(text_of("root"), "root_id", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                    F.when(F.col("form_id").isNotNull(), F.col("near_n")).alias("form_n")))
