"""Fill-in-the-middle, spelling variants and line dedup against plain versions of the same rules."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from provender.llm import bpe, jobs, line_dedup, packing
from provender.llm.fill_middle import fill_in_middle, restore_text
from provender.llm.line_dedup import drop_repeated_lines
from provender.llm.spelling import PLAIN_KEY, group_variants, with_slips

SCHEMA = "doc_id long, text string, n int, form string, id int, word string, n_lines string, kept_text int"


def frame(spark, rows):
    """Rows (doc_id, text) with more columns, whose names operators use as well."""
    return spark.createDataFrame([(k, t, 1, "f", 2, "w", "l", 3) for k, t in rows], SCHEMA)


# -- fill in the middle ------------------------------------------------------------

ODD_TEXTS = [None, "", "a", "\n", "\r\n \n", "𝄞é" * 700, "é $1 \\2 <P", "<P> given", "a<M>b", "<<S", "x" * 300_000]


def expected_middle(key, text):
    """The rules in plain Python: n, form, prefix_chars, middle_chars, arranged."""
    text, digest = text or "", hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[8 * i:8 * i + 8], 16) for i in range(4))
    a, b = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return len(text), "plain", None, None, text
    head, middle, tail = text[:a], text[a:b], text[b:]
    if h4 % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{tail}<P>{head}<M>{middle}"
    return len(text), "psm", a, b - a, f"<P>{head}<S>{tail}<M>{middle}"


def test_fill_in_middle(spark):
    rows = [(i, t) for i, t in enumerate(ODD_TEXTS * 12)] + [(None, "no key"), (3, "again"), (3, "again")]
    found = fill_in_middle(frame(spark, rows)).withColumn("back", restore_text(F.col("arranged"), F.col("form")))
    got = Counter((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.arranged, r.back) for r in found.collect())
    assert got == Counter((k, *expected_middle(k, t), t or "") for k, t in rows)
    assert {r[2] for r in got} == {"plain", "psm", "spm"}
    assert fill_in_middle(frame(spark, rows).limit(0)).count() == 0
    assert "word" in found.columns


# -- spelling variants ---------------------------------------------------------------

def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected_variants(counts):
    """All pairs of words compared."""
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if one_edit_apart(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= 2 * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word
    return {w: (form.get(w), root(w), n, len(near[w]), counts[form[w]] if w in form else None)
            for w, n in counts.items()}


def test_spelling_variants(spark):
    rng = random.Random(4)
    words = {"".join(rng.choice("aabé") for _ in range(rng.randint(4, 7))) for _ in range(150)}
    for size in range(PLAIN_KEY - 2, PLAIN_KEY + 4):  # around the length where keys become fingerprints
        words |= {"a" * size, "a" * (size // 2) + "b" + "a" * (size - size // 2 - 1), "ab" * (size // 2) + "ba"}
    words |= {"chain", "chains", "chainst", "chaînst", "z" * 30_000, "z" * 30_001}
    counts = {w: rng.choice([1, 2, 3, 4, 6, 8, 12, 30]) for w in sorted(words)}
    counts |= {"chain": 80, "chains": 40, "chainst": 20, "chaînst": 10}
    all_words = [w for w, n in counts.items() for _ in range(n)]
    rng.shuffle(all_words)
    rows = [(i, rng.choice([" ", "\n", "1", "_"]).join(all_words[i::40])) for i in range(40)]
    rows += [(None, None), (40, ""), (41, "Ünder ünder UNDER under UndeR"), (42, "Ünder " * 3)]
    counts |= Counter(["Ünder"] * 4 + ["ünder"] + ["under"] * 3)
    found = group_variants(frame(spark, rows).repartition(5))
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found.collect()}
    assert got == expected_variants(counts)
    assert got["chaînst"][1] == "chain"
    assert group_variants(frame(spark, rows).limit(0)).count() == 0


def test_slips_leave_out_one_letter():
    words = ["letter", "ab", "x"] * 200
    slipped = [(w, with_slips(w, str(i))) for i, w in enumerate(words)]
    assert all(a == b or len(b) == len(a) - 1 and (one_edit_apart(a, b) or not b) for a, b in slipped)
    assert 0 < sum(a != b for a, b in slipped) < 30


# -- repeated lines ------------------------------------------------------------------------

def line_key(line):
    return line.strip(" \t\n\v\f\r").translate({c: c + 32 for c in range(65, 91)})


def expected_lines(rows, min_chars=10):
    """Every line looked up in a table of all lines."""
    last = 1 << 62
    holders = defaultdict(set)
    for key, text in rows:
        for line in (text or "").split("\n"):
            holders[line_key(line)].add(last if key is None else key)
    out = Counter()
    for key, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(line_key(line)) < min_chars
                or min(holders[line_key(line)]) == (last if key is None else key)]
        out[key, len(lines), len(lines) - len(kept), "\n".join(kept)] += 1
    return out


@pytest.fixture(scope="module")
def lined():
    """Texts made up for these tests, with a footer that most documents share."""
    rng = random.Random(7)
    pool = [f"line number {i} of many" for i in range(60)] + ["short", "", "ééééééééé", "éééééééééé", "  Footer of ALL pages\t"]
    rows = [(i, "\n".join(rng.choice(pool) for _ in range(rng.randint(1, 12))) + "\nfooter of all pages\r") for i in range(80)]
    return rows + [(None, None), (None, "footer of all pages\nonly without a key\nonly without a key"), (90, ""), (91, "\n\n"),
                   (5, "footer of all pages\nline number 1 of many"), rows[7], (92, "alone alone alone\nAlone alone alone"),
                   (93, "y" * 200_000 + "\nend"), (94, "y" * 200_000), (95, "É is not é, here\né is not é, here")]


def test_repeated_lines(spark, lined):
    found = drop_repeated_lines(frame(spark, lined).repartition(6))
    assert Counter((r.doc_id, r.n_lines, r.n_dropped, r.kept_text) for r in found.collect()) == expected_lines(lined)
    assert drop_repeated_lines(frame(spark, lined).limit(0)).count() == 0
    assert {"word", "text"} <= set(found.columns)


def test_a_full_filter_changes_no_result(spark, lined, monkeypatch):
    monkeypatch.setattr(line_dedup, "MAX_FILTER_BYTES", 1)
    monkeypatch.setattr(line_dedup, "BLOCK_BITS", 8)
    monkeypatch.setattr(line_dedup, "places", lambda hashes, blocks: np.zeros((2, len(hashes)), "uint64"))
    monkeypatch.setattr(line_dedup, "HELD_LINES", 20)
    found = drop_repeated_lines(frame(spark, lined))
    assert Counter((r.doc_id, r.n_lines, r.n_dropped, r.kept_text) for r in found.collect()) == expected_lines(lined)


# -- very long words and white space -----------------------------------------------------------

@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_packing_takes_long_white_space(spark, vocabulary):
    docs = spark.createDataFrame([(1, " " * 2_000_000), (2, "a" + "\n" * 2_000_000 + "b"), (3, "plain")], "doc_id long, text string")
    rows = packing.pack_documents(docs, vocabulary).groupBy("doc_id").agg(F.sum("length").alias("n")).collect()
    own = bpe.tokenizer(bpe.read_vocabulary(vocabulary))
    assert {r.doc_id: r.n for r in rows} == {r.doc_id: len(own.encode([r.text])[0]) // 4 + 1 for r in docs.collect()}


def test_long_words_merge_as_the_tokenizers_library_does(vocabulary):
    own, known, rng = bpe.Tokenizer(bpe.read_vocabulary(vocabulary)), Tokenizer.from_file(vocabulary), random.Random(3)
    for letters in ("abcdefghijklmnopqrstuvwxyz", "ab", "éèçab", " ", "\n"):
        for size in (65, 700, 20_000):
            text = "".join(rng.choice(letters) for _ in range(size))
            assert np.frombuffer(own.encode([text])[0], "<u4").tolist() == known.encode(text, add_special_tokens=False).ids


# -- whole tables --------------------------------------------------------------------------------

def test_jobs_return_a_row_for_each_document(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    middle = jobs.middle_filling_texts(spark, folder).collect()
    assert {r.doc_id: r.restored_sha256 for r in middle} == {k: digest(t) for k, t in docs.items()}
    lines = jobs.texts_without_repeated_lines(spark, folder).collect()
    assert {(r.doc_id, r.n_lines, r.n_dropped, r.kept_sha256) for r in lines} == {
        (k, n, d, digest(t)) for k, n, d, t in expected_lines(docs.items())}
    words = jobs.spelling_variants(spark, folder).collect()
    assert words and all(r.root == r.word for r in words if r.form is None)
