"""Text quality by ordinal regression on graded ratings."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provender.llm.licenses import WORD_BYTES

SLOTS = 1 << 18
SAMPLE_TEXTS = 12_000
CACHED_WORDS = 300_000
LETTERS = bytes([*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])
SPACE, UPPER, DIGITS = b" \t\n\r\v\f", bytes(range(0x41, 0x5B)), b"0123456789"


class _Slots(dict):
    """Slot of a word; emptied when full."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = slot = zlib.crc32(word) % SLOTS
        return slot


_slots = _Slots()


def features(text: str | None) -> np.ndarray:
    """Slots of the different words of a whole text, and of its shares of signs,
    capitals, digits and repeated words: one for each twentieth reached."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.translate(WORD_BYTES).split()
    kinds = set(words)
    size = max(1, len(raw.translate(None, SPACE)))
    signs = len(raw.translate(None, SPACE + LETTERS + DIGITS)) / size
    capitals = (len(raw) - len(raw.translate(None, UPPER))) / size
    digits = (len(raw) - len(raw.translate(None, DIGITS))) / size
    repeated = 1 - len(kinds) / max(1, len(words))
    shape = [f" {name}{step}".encode() for name, share in
             (("signs", signs), ("capitals", capitals), ("digits", digits), ("repeated", repeated))
             for step in range(int(20 * share) + 1)]
    return np.unique(np.fromiter(map(_slots.__getitem__, [*kinds, *shape]), dtype="int32"))


class OrdinalModel:
    """Grades 0 to K from one weighted sum and K ordered thresholds.

    P(grade > k) = sigmoid(sum - threshold[k]).
    """

    def __init__(self, grades: int):
        self.weights = np.zeros(SLOTS)
        self.thresholds = np.linspace(-1.0, 1.0, grades - 1)

    def sums(self, slots: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return np.add.reduceat(self.weights[slots], starts)

    def tails(self, sums: np.ndarray) -> np.ndarray:
        """P(grade > k) for each text and k."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - sums[:, None], -50, 50)))

    def train(self, texts: list[np.ndarray], grades: np.ndarray, steps: int = 150, rate: float = 0.3,
              penalty: float = 5e-4) -> OrdinalModel:
        """Adaptive gradient steps; the penalty keeps weights of chance words at zero."""
        sizes = np.array([len(t) for t in texts])
        slots, starts = np.concatenate(texts), np.concatenate(([0], np.cumsum(sizes)[:-1]))
        past, past_thresholds = np.full(SLOTS, 1e-8), np.full(len(self.thresholds), 1e-8)
        weight, kinds = 1 / len(grades), len(self.thresholds) + 1
        for _ in range(steps):
            above = np.concatenate([np.ones((len(grades), 1)), self.tails(self.sums(slots, starts)),
                                    np.zeros((len(grades), 1))], axis=1)
            rows = np.arange(len(grades))
            low, high = above[rows, grades], above[rows, grades + 1]
            chance = np.maximum(low - high, 1e-9)
            slope_low, slope_high = low * (1 - low) / chance * weight, high * (1 - high) / chance * weight
            gradient = np.bincount(slots, np.repeat(slope_high - slope_low, sizes), SLOTS)
            past += gradient ** 2
            step = rate / np.sqrt(past)
            moved = self.weights - step * gradient
            self.weights = np.sign(moved) * np.maximum(np.abs(moved) - step * penalty, 0)
            bounds = (np.bincount(grades, slope_low, kinds)[1:] - np.bincount(grades, slope_high, kinds)[:-1])
            past_thresholds += bounds ** 2
            self.thresholds = np.maximum.accumulate(self.thresholds - rate * bounds / np.sqrt(past_thresholds))
        return self

    def judge(self, texts: Iterator[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Expected grade, and the chance of the best grade, of whole texts."""
        found = [features(t) for t in texts]
        if not found:
            return np.zeros(0), np.zeros(0)
        starts = np.concatenate(([0], np.cumsum([len(t) for t in found])[:-1]))
        tails = self.tails(self.sums(np.concatenate(found), starts))
        return tails.sum(axis=1), tails[:, -1]


def train_model(docs: DataFrame, ratings: DataFrame, key: str = "doc_id", text: str = "text",
                grade: str = "grade") -> OrdinalModel | None:
    """A model fitted to about SAMPLE_TEXTS rated documents, or all if there are fewer.

    ``ratings`` holds whole grades from 0 up by ``key``; null ones don't count.
    The sample is drawn by hash; only the slots of its texts reach the driver.
    None without a rated text.
    """
    rated = ratings.where(F.col(grade).isNotNull() & F.col(key).isNotNull())
    total = rated.count()
    share = SAMPLE_TEXTS / max(total, 1)
    chosen = rated.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < share * (1 << 30)).select(
        F.col(key).alias("id"), F.col(grade).cast("int").alias("grade")).limit(2 * SAMPLE_TEXTS)

    @F.pandas_udf("binary")
    def slots(texts: pd.Series) -> pd.Series:
        return pd.Series([features(t).tobytes() for t in texts], dtype="object")

    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    rows = sorted(tuple(r) for r in texts.join(F.broadcast(chosen), "id").select(
        "id", "grade", slots("text")).limit(2 * SAMPLE_TEXTS).collect())
    if not rows:
        return None
    grades = np.array([r[1] for r in rows])
    return OrdinalModel(max(2, grades.max() + 1)).train([np.frombuffer(r[2], dtype="int32") for r in rows], grades)


def grade_texts(docs: DataFrame, ratings: DataFrame, key: str = "doc_id", text: str = "text",
                grade: str = "grade", least: float = 0.5) -> DataFrame:
    """``docs`` with expected_grade, best_grade_chance and selected, judged by the whole text.

    A document is selected if it has the best grade with a chance of ``least``
    or more.  A null text counts as empty.  If nothing is rated, grade and
    chance are null and every document is selected.  Columns of ``docs`` with
    these names are replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(train_model(docs, ratings, key, text, grade))

    @F.pandas_udf("expected_grade double, best_grade_chance double")
    def judge(texts: pd.Series) -> pd.DataFrame:
        none = np.full(len(texts), np.nan)
        expected, best = model.value.judge(texts) if model.value else (none, none)
        return pd.DataFrame({"expected_grade": expected, "best_grade_chance": best})

    new = ("expected_grade", "best_grade_chance", "selected")
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in new]
    return (docs.select(*kept, judge(text).alias("_found"))
            .select(*kept, F.nanvl("_found.expected_grade", F.lit(None)).alias("expected_grade"),
                    F.nanvl("_found.best_grade_chance", F.lit(None)).alias("best_grade_chance"))
            .withColumn("selected", F.coalesce(F.col("best_grade_chance") >= least, F.lit(True))))
