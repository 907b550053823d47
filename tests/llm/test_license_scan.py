"""License notices against a plain search of all word runs.  All texts are made up."""

import random
import time

import pytest
from pyspark.sql import functions as F

from provender.llm import jobs, licenses


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def labels_by_trying_all(text):
    words, found = text.split(), set()
    for notice in licenses.NOTICES:
        size = len(notice.phrase.split())
        for start in range(len(words)):
            for end in range(start + max(1, size - 2), start + size + 3):
                run = words[start:end]
                if set(notice.exact) <= set(run) and distance(" ".join(run), notice.phrase) <= notice.edits:
                    found.add(notice.label)
    return found


def misspelt(phrase, edits, rng):
    letters = list(phrase)
    for _ in range(edits):
        at = rng.randrange(len(letters))
        letters[at] = rng.choice(["", "x", letters[at] + "y"])
    return "".join(letters)


def test_labels_equal_a_search_of_all_word_runs():
    rng = random.Random(5)
    matchers = [licenses.Matcher(n) for n in licenses.NOTICES]
    for _ in range(60):
        notice = rng.choice(licenses.NOTICES)
        filler = lambda: " ".join(rng.choices(["the", "license", "public", "gnu", "free", "cc", "by"], k=4))
        text = f"{filler()} {misspelt(notice.phrase, rng.randrange(5), rng)} {filler()}"
        text = " ".join(text.split())
        found = {p.label for m in matchers for p in m.places(f" {text} ".encode())}
        assert found == labels_by_trying_all(text), text


def test_time_grows_with_the_number_of_misspelt_notices():
    matcher = licenses.Matcher(licenses.NOTICES[0])
    spent = []
    for copies in (5_000, 40_000):
        text = b" " + b"under the mit licence so " * copies
        start = time.process_time()
        places = list(matcher.places(text))
        spent.append(time.process_time() - start)
        assert sorted(p.first_word for p in places) == list(range(0, 5 * copies, 5))
    assert spent[1] < 20 * spent[0]


@pytest.fixture
def folder(spark, tmp_path):
    def write(rows):
        spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
        return str(tmp_path)
    return write


def test_columns_of_the_job(spark, folder):
    rows = [(1, "So: under the MIT license, cc-by-nc. Under the mit license"), (2, "under the mit licence"), (3, None), (4, "É")]
    found = jobs.license_notices(spark, folder(rows)).drop("places").orderBy("doc_id").withColumn("score", F.round("score", 3))
    assert [tuple(r) for r in found.select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score").collect()] == [
        (1, 12, 3, 1, 8, "cc-by-nc,mit", "cc-by-nc,mit", 1.0), (2, 4, 0, None, None, "", "mit", 0.952),
        (3, 0, 0, None, None, "", "", 0.0), (4, 1, 0, None, None, "", "", 0.0)]


def test_an_empty_table_gives_no_rows(spark, folder):
    assert jobs.license_notices(spark, folder([])).count() == 0
