"""Language identification by a convolutional network over bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WINDOW = 256
WIDTHS = (3, 5)
FILTERS = 12
EMBEDDING = 6
LANGUAGE_WINDOWS = 1500
LARGEST = (1 << 63) - 1
BATCH_WINDOWS = 512
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")


def windows_of(text: str) -> np.ndarray:
    """The bytes of a text in rows of WINDOW, the last filled up with spaces."""
    raw = text.encode("utf-8", "replace")
    raw += b" " * (-len(raw) % WINDOW)
    return np.frombuffer(raw, dtype="uint8").reshape(-1, WINDOW)


class ByteNetwork:
    """Byte embedding, filters of several widths, the maximum of each, softmax."""

    def __init__(self, labels: list[str], seed: int = 5):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype("float32")
        self.labels = labels
        self.weights = {"embedding": draw(256, EMBEDDING) * 16, "out": draw(len(WIDTHS) * FILTERS, len(labels)),
                        "bias": np.zeros(len(labels), "float32")}
        self.weights |= {f"filter{w}": draw(w * EMBEDDING, FILTERS) for w in WIDTHS}

    def forward(self, windows: np.ndarray) -> tuple[np.ndarray, list]:
        """Log-probabilities of each window, and what the gradient needs."""
        seen, pooled = self.weights["embedding"][windows], []
        flat, steps = seen.reshape(len(windows), -1), []
        for w in WIDTHS:
            views = np.lib.stride_tricks.sliding_window_view(flat, w * EMBEDDING, axis=1)[:, ::EMBEDDING]
            values = views.reshape(-1, w * EMBEDDING) @ self.weights[f"filter{w}"]
            values = values.reshape(len(windows), -1, FILTERS)
            pooled.append(values.max(axis=1))
            steps.append((views, values))
        hidden = np.tanh(np.concatenate(pooled, axis=1))
        scores = hidden @ self.weights["out"] + self.weights["bias"]
        scores -= scores.max(axis=1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True)), [hidden, steps]

    def gradients(self, windows: np.ndarray, targets: np.ndarray) -> dict[str, np.ndarray]:
        logs, (hidden, steps) = self.forward(windows)
        rows = np.arange(len(windows))
        error = np.exp(logs)
        error[rows, targets] -= 1
        error /= len(windows)
        out = {"out": hidden.T @ error, "bias": error.sum(axis=0)}
        back = error @ self.weights["out"].T * (1 - hidden ** 2)
        spread = np.zeros((256, EMBEDDING), "float32")
        for n, (w, (views, values)) in enumerate(zip(WIDTHS, steps)):
            part, best = back[:, n * FILTERS:(n + 1) * FILTERS], values.argmax(axis=1)
            chosen = views[rows[:, None], best]  # windows, filters, width * EMBEDDING
            out[f"filter{w}"] = np.einsum("nf,nfk->kf", part, chosen)
            to_bytes = (part[:, :, None] * self.weights[f"filter{w}"].T).reshape(-1, w, EMBEDDING)
            places = windows[rows[:, None, None], best[:, :, None] + np.arange(w)].reshape(-1, w)
            np.add.at(spread, places, to_bytes)
        return out | {"embedding": spread}

    def train(self, windows: np.ndarray, targets: np.ndarray, epochs: int = 6, batch: int = 64,
              rate: float = 0.01) -> ByteNetwork:
        """Adam over shuffled batches."""
        rng = np.random.default_rng(1)
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(windows))
            for at in range(0, len(order), batch):
                step += 1
                some = order[at:at + batch]
                for k, g in self.gradients(windows[some], targets[some]).items():
                    first[k] += 0.1 * (g - first[k])
                    second[k] += 0.001 * (g * g - second[k])
                    self.weights[k] -= (rate * (first[k] / (1 - 0.9 ** step))
                                        / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)).astype("float32")
        return self

    def predict(self, texts: list[str | None]) -> Iterator[tuple[str, float]]:
        """Label and probability of whole texts: the mean over all their windows."""
        held: list[np.ndarray] = []
        owners: list[int] = []
        known = [t is not None and LETTER.search(t) is not None for t in texts]
        sums = np.zeros((len(texts), len(self.labels)))
        count = np.ones(len(texts))

        def flush() -> None:
            if held:
                rows = np.concatenate(held)
                for at in range(0, len(rows), BATCH_WINDOWS):
                    logs = self.forward(rows[at:at + BATCH_WINDOWS])[0]
                    np.add.at(sums, np.array(owners[at:at + BATCH_WINDOWS]), logs)
                held.clear()
                owners.clear()

        for n, text in enumerate(texts):
            if known[n]:
                rows = windows_of(text)
                count[n] = len(rows)
                held.append(rows)
                owners += [n] * len(rows)
                if len(owners) >= 8 * BATCH_WINDOWS:
                    flush()
        flush()
        means = np.exp(sums / count[:, None])
        means /= means.sum(axis=1, keepdims=True)
        for row, is_known in zip(means, known):
            yield (self.labels[row.argmax()], float(row.max())) if is_known else (UNKNOWN, 0.0)


def train_network(docs: DataFrame, text: str = "text", lang: str = "lang", seed: int = 3) -> ByteNetwork | None:
    """A network fitted to at most LANGUAGE_WINDOWS windows of each language in labelled ``docs``.

    Of each language the different texts with the lowest hashes are taken, once
    each, so neither a rare language nor a text with many copies changes what
    the others are learnt from.  A text gives one window from a place chosen by
    its hash, so long texts are seen at any depth.  None without a labelled text.
    """
    labelled = docs.where(F.col(lang).isNotNull() & (F.length(text) > 0)).select(
        F.col(text).alias("text"), F.col(lang).alias("lang"),
        F.shiftrightunsigned(F.xxhash64(F.col(text), F.lit(seed)), 1).alias("pick"))
    sizes = labelled.groupBy("lang").agg(F.approx_count_distinct("pick")).collect()
    # Twice the share needed, as the counts are estimates.
    bounds = docs.sparkSession.createDataFrame(
        [(name, min(LARGEST, LARGEST * 2 * LANGUAGE_WINDOWS // max(n, 1))) for name, n in sizes],
        "lang string, bound long")
    start = 1 + F.col("pick") % (F.greatest(F.length("text") - WINDOW, F.lit(0)) + 1)
    place = F.row_number().over(Window.partitionBy("lang").orderBy("pick"))
    rows = (labelled.join(F.broadcast(bounds), "lang").where("pick <= bound")
            .select("lang", "pick", F.substring("text", start.cast("int"), F.lit(WINDOW)).alias("text"))
            .groupBy("lang", "pick").agg(F.min("text").alias("text"))
            .withColumn("place", place).where(F.col("place") <= LANGUAGE_WINDOWS)
            .select("text", "lang").collect())
    if not rows:
        return None
    rows.sort()
    labels = sorted({r["lang"] for r in rows})
    windows = np.concatenate([windows_of(r["text"] or " ")[:1] for r in rows])
    targets = np.array([labels.index(r["lang"]) for r in rows])
    return ByteNetwork(labels).train(windows, targets, epochs=max(6, min(60, 12_000 // len(rows))))


def identify_language(docs: DataFrame, training: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, judged by the whole text alone.

    ``training`` holds the labelled rows to learn from.  A text that is null or
    has no letter is ``und`` with score 0, as is every text if nothing is
    labelled.  Columns of ``docs`` with these names are replaced.
    """
    network = train_network(training, text, lang)
    model = docs.sparkSession.sparkContext.broadcast(network)

    @F.pandas_udf("lang_pred string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        found = model.value.predict(list(texts)) if model.value else [(UNKNOWN, 0.0)] * len(texts)
        return pd.DataFrame(list(found), columns=["lang_pred", "score"])

    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.select(*kept, identify(text).alias("_found")).select(*kept, "_found.lang_pred", "_found.score")


def held_out(key: Column) -> Column:
    """A quarter of all keys, never used for training."""
    return F.coalesce(F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))
