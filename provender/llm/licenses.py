"""Find short license notices in texts, misspelt ones included."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: ASCII letters in lower case, digits and all bytes of other characters; the rest parts words.
WORD_BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b > 0x7F
                   else 0x20 for b in range(256))


class Notice(NamedTuple):
    """A phrase in normal form and how many edits it bears.

    ``exact`` words must be right, as one letter there names another license.
    """

    label: str
    phrase: str
    edits: int = 0
    exact: tuple[str, ...] = ()


NOTICES = (
    Notice("mit", "under the mit license", 2, ("mit",)),
    Notice("apache-2", "apache license version 2", 2, ("2",)),
    Notice("cc-by-nc", "cc by nc"),
    Notice("gpl", "gnu general public license", 2, ("gnu",)),
    Notice("gpl-2", "gnu general public license version 2", 2, ("gnu", "2")),
    Notice("gpl-3", "gnu general public license version 3", 2, ("gnu", "3")),
    Notice("lgpl", "gnu lesser general public license", 2, ("gnu",)),
    Notice("agpl", "gnu affero general public license", 2, ("gnu",)),
    Notice("mpl", "mozilla public license", 2),
    Notice("epl", "eclipse public license", 2),
    Notice("boost", "boost software license", 2),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose", 4),
    Notice("unlicense", "this is free and unencumbered software released into the public domain", 4),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
)


class Place(NamedTuple):
    """A notice found: words ``first_word`` to ``last_word`` of the text, and what stands there."""

    label: str
    phrase: str
    first_word: int
    last_word: int
    edits: int
    found: str


class Matcher:
    """Exact seeds and a bounded-error pattern for one notice.

    The phrase is cut into one part more than it bears edits, so a match has at
    least one part unchanged.
    """

    def __init__(self, notice: Notice):
        self.notice, raw = notice, notice.phrase.encode()
        self.whole = b" " + raw + b" "
        parts = notice.edits + 1
        bounds = [len(raw) * i // parts for i in range(parts + 1)]
        self.seeds = [(raw[a:b], a) for a, b in zip(bounds, bounds[1:])] if notice.edits else []
        self.near = regex.compile(rf"(?b)(?<= )(?:{regex.escape(notice.phrase, literal_spaces=True)})"
                                  rf"{{e<={notice.edits}}}(?= )")

    def places(self, words: bytes) -> Iterator[Place]:
        """Matches in words joined, led and followed by single spaces."""
        notice, size = self.notice, self.notice.phrase.count(" ")
        seen, number, at = 0, -1, words.find(self.whole)
        while at >= 0:
            number, seen = number + words.count(b" ", seen, at + 1), at + 1
            yield Place(notice.label, notice.phrase, number, number + size, 0, notice.phrase)
            at = words.find(self.whole, at + 1)
        spans = set()
        margin = 2 * notice.edits + 1
        for seed, offset in self.seeds:
            at = words.find(seed)
            while at >= 0:
                low = max(0, at - offset - margin)
                window = words[low:at - offset + len(self.whole) + margin]
                at = words.find(seed, at + 1)
                if self.whole in window:
                    continue
                match = self.near.search(window.decode("utf-8", "ignore"))
                if match and set(notice.exact) <= set(match[0].split()):
                    start = words.find(b" " + match[0].encode() + b" ", low)
                    if start >= 0 and start not in spans:
                        spans.add(start)
                        # Count only from the last place, which may lie just behind this one.
                        number += words.count(b" ", seen, start + 1) - words.count(b" ", start + 1, seen)
                        seen = start + 1
                        yield Place(notice.label, notice.phrase, number, number + match[0].count(" "),
                                    sum(match.fuzzy_counts), match[0])


def scan_licenses(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES, text: str = "text") -> DataFrame:
    """``docs`` with ``n_words`` and ``places``, every notice found in the whole text.

    Words are runs of letters and digits, A-Z as lower case.  A null text has no
    words and no places.  Overlapping matches all count.  Columns of ``docs``
    with these names are replaced.
    """
    matchers = [Matcher(n) for n in notices]

    @F.pandas_udf("n_words long, places array<struct<label:string, phrase:string, first_word:long, "
                  "last_word:long, edits:int, found:string>>")
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()
            joined = b" " + b" ".join(words) + b" "
            rows.append((len(words), [p._asdict() for m in matchers for p in m.places(joined)]))
        return pd.DataFrame(rows, columns=["n_words", "places"])

    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("n_words", "places")]
    return docs.select(*kept, scan(text).alias("_scan")).select(*kept, "_scan.n_words", "_scan.places")
