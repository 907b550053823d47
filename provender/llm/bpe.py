"""Byte-pair encoding and decoding of whole tables with a public vocabulary."""

from __future__ import annotations

import hashlib
import heapq
import itertools
import json
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: White space after a space, or at the end: only there can a word cross a space.
LOOSE_SPACE = regex.compile(r" \s| \Z")
SHORT_WORD = 64
CACHED_WORDS = 200_000
GROUP_CHARS = 2_000_000
NEVER = 1 << 40  # the rank of a pair that doesn't merge


def byte_letters() -> dict[str, int]:
    """The printable character by which the vocabulary file writes each byte.

    Bytes that print stand for themselves; the others take the characters from
    U+0100 on, in order.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class Tokenizer:
    """A byte-level BPE vocabulary (``tokenizer.json`` text) with a cache of words.

    ``encode`` gives ids as little-endian unsigned 32-bit numbers in one bytes
    object for each text; ``decode`` takes them back to text.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        letters = byte_letters()
        vocabulary = spec["model"]["vocab"]
        self.bytes_of = {i: bytes(letters[c] for c in word) for word, i in vocabulary.items()}
        self.byte_ids = np.array([vocabulary[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])])
        pairs = [p if isinstance(p, list) else p.split(" ") for p in spec["model"]["merges"]]
        keys = np.array([vocabulary[a] << 20 | vocabulary[b] for a, b in pairs], dtype="int64")
        self.pair_rank = np.argsort(keys)
        self.pair_keys = keys[self.pair_rank]
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], dtype="int64")
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of |= {i: word.encode() for word, i in special.items()}
        self.special = {word: np.array([i], dtype="<u4").tobytes() for word, i in special.items()}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.words: dict[str, bytes] = {}
        self.chunks: dict[str, bytes] = {}

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank at which each two neighbouring parts merge, or NEVER."""
        pairs = left << 20 | right
        at = np.minimum(np.searchsorted(self.pair_keys, pairs), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == pairs, self.pair_rank[at], NEVER)

    def merge_short(self, words: list[bytes]) -> list[bytes]:
        """Ids of words of one length: the adjacent pair of lowest rank merges until none can.

        Each row holds one word's parts and, side by side, the ranks of its
        adjacent pairs.  A step scans the ranks for the minimum, deletes the
        boundary there and looks up the ranks of the new part's neighbours.
        """
        size = len(words[0])
        parts = self.byte_ids[np.frombuffer(b"".join(words), dtype="uint8").reshape(-1, size)]
        ranks = np.full((len(words), size), NEVER)
        ranks[:, :-1] = self.ranks(parts[:, :-1], parts[:, 1:])
        left, place = np.full(len(words), size), np.arange(size)
        rows = np.arange(len(words))
        final = np.zeros_like(parts)
        while True:
            at = ranks.argmin(axis=1)
            low = ranks[np.arange(len(at)), at]
            ended = low == NEVER
            if ended.any():
                final[rows[ended]] = parts[ended]
                parts, ranks, rows, at, low = (x[~ended] for x in (parts, ranks, rows, at, low))
                if not len(rows):
                    break
            here = np.arange(len(rows))
            shift = np.minimum(place + (place > at[:, None]), size - 1)
            parts = np.take_along_axis(parts, shift, axis=1)
            ranks = np.take_along_axis(ranks, np.minimum(place + (place >= at[:, None]), size - 1), axis=1)
            parts[here, at] = self.merged[low]
            left[rows] -= 1
            last = at == left[rows] - 1
            after = self.ranks(parts[here, at], parts[here, np.minimum(at + 1, size - 1)])
            ranks[here, at] = np.where(last, NEVER, after)
            inner = at > 0
            ranks[here[inner], at[inner] - 1] = self.ranks(parts[here[inner], at[inner] - 1],
                                                           parts[here[inner], at[inner]])
        ids = final.astype("<u4")
        return [row[:4 * n] for row, n in zip(map(bytes, ids), left.tolist())]

    def merge_long(self, word: bytes) -> bytes:
        """As ``merge_short``, for a word of any length: all pairs of the lowest rank at once.

        A merge makes only pairs of higher rank, except among equal ones, which
        are taken from left to right.  A pass looks at the whole word, so once
        one merges little, ``merge_rest`` takes over.
        """
        parts = self.byte_ids[np.frombuffer(word, dtype="uint8")]
        while len(parts) > 1:
            ranks = self.ranks(parts[:-1], parts[1:])
            low = ranks.min()
            if low == NEVER:
                break
            hits = np.nonzero(ranks == low)[0]
            if len(hits) * 50 < len(parts):
                return self.merge_rest(parts)
            # In a run of overlapping hits every other one merges.
            start = np.concatenate(([True], np.diff(hits) > 1))
            first = np.maximum.accumulate(np.where(start, np.arange(len(hits)), 0))
            hits = hits[(np.arange(len(hits)) - first) % 2 == 0]
            parts[hits] = self.merged[low]
            parts = np.delete(parts, hits + 1)
        return parts.astype("<u4").tobytes()

    def merge_rest(self, parts: np.ndarray) -> bytes:
        """Merge pair after pair from a heap of ranks; each looks only at its two neighbours."""
        ranks = self.ranks(parts[:-1], parts[1:]).tolist() + [NEVER]
        heap = [(rank, at) for at, rank in enumerate(ranks) if rank != NEVER]
        heapq.heapify(heap)
        parts = parts.tolist()
        before, after = list(range(-1, len(parts) - 1)), list(range(1, len(parts) + 1))
        while heap:
            rank, at = heapq.heappop(heap)
            if ranks[at] != rank:
                continue  # one of the two parts has merged since
            gone = after[at]
            parts[at], parts[gone], ranks[gone] = int(self.merged[rank]), None, NEVER
            after[at] = after[gone]
            if after[at] < len(parts):
                before[after[at]] = at
            for left in (before[at], at):
                right = after[left] if left >= 0 else len(parts)
                if left >= 0:
                    ranks[left] = (self.rank_of.get(parts[left] << 20 | parts[right], NEVER)
                                   if right < len(parts) else NEVER)
                    if ranks[left] != NEVER:
                        heapq.heappush(heap, (ranks[left], left))
        return np.array([p for p in parts if p is not None], dtype="<u4").tobytes()

    @cached_property
    def rank_of(self) -> dict[int, int]:
        return dict(zip(self.pair_keys.tolist(), self.pair_rank.tolist()))

    def learn_words(self, words: set[str]) -> None:
        by_size: dict[int, list[tuple[str, bytes]]] = {}
        for word in itertools.filterfalse(self.words.__contains__, words):
            raw = word.encode("utf-8", "replace")
            if len(raw) > SHORT_WORD:
                self.words[word] = self.merge_long(raw)
            else:
                by_size.setdefault(len(raw), []).append((word, raw))
        for same in by_size.values():
            for at in range(0, len(same), 4096):
                some = same[at:at + 4096]
                self.words.update(zip((w for w, _ in some), self.merge_short([raw for _, raw in some])))

    def learn_chunks(self, chunks: set[str]) -> None:
        """Cache the ids of `` chunk`` for chunks without white space at their start.

        All are split in one pass; only the first word of each starts with a space.
        """
        new = list(itertools.filterfalse(self.chunks.__contains__, chunks))
        if not new:
            return
        words = WORD.findall(" " + " ".join(new))
        self.learn_words(set(words))
        ids = list(map(self.words.__getitem__, words))
        heads = [i for i, word in enumerate(words) if word[0] == " "]
        for chunk, a, b in zip(new, heads, [*heads[1:], len(words)]):
            self.chunks[chunk] = ids[a] if b == a + 1 else b"".join(ids[a:b])

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of whole texts; null counts as empty, special tokens are recognised.

        A space before a letter or sign starts a word, so texts are cut at
        spaces and the pieces looked up; a text with other runs of white space
        is split word by word.
        """
        plans: list[list[tuple[dict[str, bytes], list[str]]]] = []
        words: set[str] = set()
        chunks: set[str] = set()
        for text in texts:
            plan = []
            for piece in self.split_special.split(text or "") if self.split_special else [text or ""]:
                if piece in self.special:
                    plan.append((self.special, [piece]))
                elif LOOSE_SPACE.search(piece):
                    plan.append((self.words, WORD.findall(piece)))
                    words.update(plan[-1][1])
                elif piece:
                    first, *rest = piece.split(" ")
                    plan += [(self.words, WORD.findall(first)), (self.chunks, rest)]
                    words.update(plan[-2][1])
                    chunks.update(rest)
            plans.append(plan)
        self.learn_words(words)
        self.learn_chunks(chunks)
        out = [b"".join([b"".join(map(known.__getitem__, keys)) for known, keys in plan]) for plan in plans]
        for known in (self.words, self.chunks):
            if len(known) > CACHED_WORDS:
                known.clear()
        return out

    def encode_batch(self, texts: list[str | None]) -> Iterator[bytes]:
        """``encode`` in groups of about GROUP_CHARS characters, so that memory stays bounded."""
        group: list[str | None] = []
        held = 0
        for text in texts:
            group.append(text)
            held += len(text or "")
            if held >= GROUP_CHARS:
                yield from self.encode(group)
                group, held = [], 0
        yield from self.encode(group)

    def decode(self, ids: bytes) -> str:
        """The text of ids, special tokens included; broken characters become U+FFFD."""
        words = map(self.bytes_of.__getitem__, np.frombuffer(ids, dtype="<u4").tolist())
        return b"".join(words).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def tokenizer(definition: str) -> Tokenizer:
    """The tokenizer of a worker process, built once."""
    return Tokenizer(definition)


def read_vocabulary(path: str) -> str:
    """Text of a ``tokenizer.json`` file, read where the job is started."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids``: the ids of each text as packed 32-bit numbers.

    A null or empty text has none.  A column of that name is replaced.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    @F.pandas_udf("binary")
    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = tokenizer(definition.value)
        for batch in texts:
            yield pd.Series(list(bpe.encode_batch(batch)), dtype="object")

    return docs.withColumn("token_ids", encode(text))


def decode_tokens(docs: DataFrame, vocabulary: str, token_ids: str = "token_ids") -> DataFrame:
    """``docs`` with ``decoded``: the text of packed ids; null gives an empty text."""
    definition = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    @F.pandas_udf("string")
    def decode(ids: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = tokenizer(definition.value)
        for batch in ids:
            yield pd.Series([bpe.decode(i or b"") for i in batch], dtype="object")

    return docs.withColumn("decoded", decode(token_ids))


def ids_digest(ids: bytes) -> str:
    """SHA-256 of the decimal ids joined by commas."""
    return hashlib.sha256(",".join(map(str, np.frombuffer(ids, dtype="<u4").tolist())).encode()).hexdigest()


def digest_tokens(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """``docs`` with n_tokens, ids_sha256 and decoded_sha256, to compare or verify an encoding.

    Each text is encoded, and its ids decoded, in one Python pass, so ids never
    leave the task.  ``decoded_sha256`` covers the decoded text in UTF-8.  A
    null text counts as empty.  Columns with these names are replaced.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe = tokenizer(definition.value)
        for batch in texts:
            rows = [(len(ids) // 4, ids_digest(ids), hashlib.sha256(bpe.decode(ids).encode()).hexdigest())
                    for ids in bpe.encode_batch(batch)]
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    new = ("n_tokens", "ids_sha256", "decoded_sha256")
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in new]
    return docs.select(*kept, digest(text).alias("_digest")).select(*kept, *[f"_digest.{c}" for c in new])
