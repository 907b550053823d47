"""Fill-in-the-middle training texts: documents cut in three and put in another order.

A model that reads ``<P>prefix<S>suffix<M>middle`` learns to write a passage
between two given ones.  The cuts and the order depend on the document's key
alone, so a rerun, or a run after losing an executor, makes the same text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
UNIT = "."  # one code point, line ends included, under the flag (?s)
BLOCK = 100

ARRANGED = {  # groups 1 to 3 of a cut text: prefix, middle, suffix
    PREFIX_FIRST: f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2",
    SUFFIX_FIRST: f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2",
}
RESTORED = {  # how an arranged text reads, and the order of its groups in the document
    PREFIX_FIRST: (rf"(?s)\A{PREFIX}(.*?){SUFFIX}(.*?){MIDDLE}(.*+)\z", "$1$3$2"),
    SUFFIX_FIRST: (rf"(?s)\A{SUFFIX}(.*?){PREFIX}(.*?){MIDDLE}(.*+)\z", "$2$3$1"),
}


def count_units(text: Column) -> Column:
    """How many units a text has.  Whole blocks are counted first: a match costs an object of its own."""
    rest = F.regexp_extract(text, rf"(?s)\A(?:{UNIT}{{{BLOCK}}}+)*+(.*+)\z", 1)
    return (F.regexp_count(text, F.lit(f"(?s){UNIT}{{{BLOCK}}}+")).cast("long") * BLOCK
            + F.regexp_count(rest, F.lit(f"(?s){UNIT}")))


def draws(key: Column, seed: int) -> list[Column]:
    """Four numbers below 2 ** 32 from the seed and a document's key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def restore_text(arranged: Column, form: Column) -> Column:
    """The document's text again, from the arranged one and its form."""
    text = arranged
    for name, (pattern, order) in RESTORED.items():
        text = F.when(form == name, F.regexp_replace(arranged, F.lit(pattern), F.lit(order))).otherwise(text)
    return text


def fill_in_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 1,
                   arranged_percent: int = 90, suffix_first_percent: int = 20) -> DataFrame:
    """``docs`` with n, form, prefix_chars, middle_chars and arranged for every row.

    ``n`` counts the text's code points.  One match of a pattern with the row's
    own counts takes prefix, middle and suffix, and writes them in the order of
    ``form``.  ``arranged_percent`` of the documents are arranged, of which
    ``suffix_first_percent`` start with the suffix; the others stay ``plain``,
    as do empty texts and those that contain a marker.  Plain rows have no
    prefix_chars and middle_chars.

    A null text counts as empty, a null key as an empty one.  Repeated rows give
    equal results.  Columns of ``docs`` with these names are replaced.
    """
    new = ("n", "form", "prefix_chars", "middle_chars", "arranged", "_text", "_draws")
    old = [F.col(f"`{c}`") for c in docs.columns if c not in new]
    rows = docs.select(*old, F.coalesce(F.col(text), F.lit("")).alias("_text"),
                       F.array(*draws(F.col(key), seed)).alias("_draws"))
    marked = F.lit(False)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.contains("_text", F.lit(marker))
    stays = (F.col("_text") == "") | marked | (F.col("_draws")[2] % 100 >= arranged_percent)
    form = (F.when(stays, PLAIN).when(F.col("_draws")[3] % 100 < suffix_first_percent, SUFFIX_FIRST)
            .otherwise(PREFIX_FIRST))
    rows = rows.select("*", count_units(F.col("_text")).alias("n"), form.alias("form"))
    cuts = [F.col("_draws")[i] % (F.col("n") + 1) for i in (0, 1)]
    first, middle = F.least(*cuts), F.greatest(*cuts) - F.least(*cuts)
    pattern = F.concat(F.lit(rf"(?s)\A({UNIT}{{"), first.cast("string"), F.lit(rf"}}+)({UNIT}{{"),
                       middle.cast("string"), F.lit(r"}+)(.*+)\z"))
    order = F.when(F.col("form") == PREFIX_FIRST, ARRANGED[PREFIX_FIRST]).otherwise(ARRANGED[SUFFIX_FIRST])
    is_cut = F.col("form") != PLAIN
    return rows.select(
        *old, "n", "form", F.when(is_cut, first).alias("prefix_chars"), F.when(is_cut, middle).alias("middle_chars"),
        F.when(is_cut, F.regexp_replace("_text", pattern, order)).otherwise(F.col("_text")).alias("arranged"))
