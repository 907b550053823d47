"""Corpus operators against plain versions of the same rules, on small rows with odd ones among them."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from provender.llm import bpe, embedding_dedup, exact_dedup, language, licenses, packing, quality, sharding, simhash
from provender.llm.shared import components, in_block_pairs
from provender.llm.url_filter import ALLOW, BLOCK, UrlRule, judge_urls

WORDS = "the quick brown fox jumps over a lazy dog while seven wizards brew potent liquor near old mills".split()


def made_up_texts(n=60, seed=1):
    """Texts made up for these tests: some equal but for case, some near copies, some odd."""
    rng = random.Random(seed)
    texts = [" ".join(rng.choice(WORDS) for _ in range(rng.randint(1, 80))) for _ in range(n)]
    texts += [texts[0].upper(), texts[0], texts[1] + " end", None, "", "  \n ", "É é", "é É", "x" * 70_000,
              "one two", "one\ttwo ", "<|endoftext|> it's  here\n\n now", None]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{i % 3}") for i, t in enumerate(made_up_texts())]
    rows += [rows[5], (None, rows[5][1], None), (None, "only without a key", "s")]
    # ``kept``, ``label`` and ``shard`` clash with names that operators use.
    return spark.createDataFrame([(*r, 1, "l", 7) for r in rows],
                                 "doc_id long, text string, source string, kept int, label string, shard int")


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def groups_of(n, linked):
    """Smallest member of each component, by repeated scans."""
    low = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            m = min(low[a], low[b])
            if low[a] != m or low[b] != m:
                low[a] = low[b] = m
                changed = True
    return low


def test_url_rules(spark):
    rules = [UrlRule(ALLOW, "com"), UrlRule(BLOCK, "example.com", "/en/"), UrlRule(ALLOW, "www.example.com", "/en/"),
             UrlRule(BLOCK, "net", "/es"), UrlRule(BLOCK, "net", "/es/ok/a")]
    urls = ["http://A.Example.com/en/1?q=/x", "https://www.example.com/en/", "https://example.com/en", "x.com/en/",
            "ftp://b.net/especially/1", "ftp://b.net/es/ok/ab#/", "ftp://b.net/e", "http://com", "http://netcom/", None,
            "http://com/a://b/", ""]

    def expected(url):
        if url is None or "://" not in url:
            return "", "", None
        host, path = re.match(r"(?s)([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
        host = host.lower()
        fits = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
        best = max(fits, key=lambda r: (len(r.host), len(r.path)), default=None)
        return host, path, best and best.host + best.path

    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "id int, url string, rule string")
    found = judge_urls(pages, rules).orderBy("id").collect()
    assert [(r.host, r.path, r.rule) for r in found] == [expected(u) for u in urls]
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_shards_hold_all_rows_within_the_limit(spark, docs, tmp_path):
    many = docs.unionByName(docs.where("doc_id = 5").withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(300)))).drop("n"))
    sharding.write_shards(many, str(tmp_path / "s"), 4000)
    stored = spark.read.parquet(str(tmp_path / "s"))
    assert stored.select(*[c for c in docs.columns if c != "shard"]).exceptAll(many.drop("shard")).isEmpty()
    assert stored.count() == many.count()
    sizes = stored.groupBy("shard").agg(F.sum(F.length(F.coalesce("text", F.lit("")))).alias("b"), F.count("*").alias("n"))
    assert all(r.b <= 4000 or r.n == 1 for r in sizes.collect())
    sharding.write_shards(docs.limit(0), str(tmp_path / "none"), 4000)


def test_similar_embeddings(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((150, 24))
    near = np.repeat(base[:20], 6, axis=0) + 0.17 * rng.standard_normal((120, 24))
    vectors = [v.astype("float32").tolist() for v in np.concatenate([base, near, near[:3], 2 * near[:2]])]
    odd = [None, [], [0.0] * 24, [float("nan")] + [1.0] * 23, [None] + [1.0] * 23, [float("inf")] * 24, [1.0, 2.0]]
    df = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<float>")
    unit = np.array(vectors, dtype="float32").astype("float64")
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = np.argwhere(unit @ unit.T >= 0.95)
    links = [(a, b) for a, b in links.tolist() if a != b]
    low, n = groups_of(len(unit), links), Counter(a for a, _ in links)
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_dedup.near_vectors(df).collect()}
    assert found == ({i: (n[i], low[i], low[i] == i) for i in range(len(unit))}
                     | {len(unit) + i: (0, len(unit) + i, True) for i in range(len(odd))})
    assert embedding_dedup.near_vectors(df.limit(0)).count() == 0


@pytest.mark.parametrize("vectors", [50_000, 1_000_000_000])
def test_cap_filters_find_pairs_at_the_threshold(vectors):
    rng = np.random.default_rng(4)
    x, z = rng.standard_normal((2, 500, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    z -= (z * x).sum(axis=1, keepdims=True) * x
    y = 0.95 * x + np.sqrt(1 - 0.95 ** 2) * z / np.linalg.norm(z, axis=1, keepdims=True)
    met = np.zeros(500, bool)
    for code in embedding_dedup.make_codes(64, vectors):
        a, b = (embedding_dedup.exceeding_filters(code, v) for v in (x, y))
        met |= [bool(np.intersect1d(p, q).size) for p, q in zip(a, b)]
    assert met.mean() >= 0.995


@pytest.mark.parametrize("hashing", [F.xxhash64, lambda c: F.length(c).cast("long") % 3])
def test_exact_copies(docs, hashing):
    rows = docs.collect()
    texts = [re.sub("[A-Z]+", lambda m: m[0].lower(), r.text or "") for r in rows]
    groups = defaultdict(list)
    for r, t in zip(rows, texts):
        groups[t].append(r.doc_id)
    found = exact_dedup.find_copies(docs, hash_text=hashing).collect()
    assert len(found) == len(rows)
    expected = Counter((r.doc_id, max((i for i in groups[t] if i is not None), default=None), len(groups[t]),
                        hashlib.sha256(t.encode()).hexdigest()) for r, t in zip(rows, texts))
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == expected
    kept = [r for r in found if r.kept]
    assert len(kept) == len(groups) and all(r.doc_id == r.keep_id for r in kept)
    assert exact_dedup.find_copies(docs.limit(0)).count() == 0


@pytest.mark.parametrize("common", [1, 1000])
def test_rows_are_dealt_to_buckets_before_copies_match(docs, monkeypatch, common):
    build, given = exact_dedup.build_directory, []

    def directory(keys, hashed, size, limit, depth):
        given.append(set(keys.columns))
        return build(keys, hashed, size, 5, depth)
    monkeypatch.setattr(exact_dedup, "build_directory", directory)
    monkeypatch.setattr(exact_dedup, "COMMON_COPIES", common, raising=False)
    found = exact_dedup.find_copies(docs).collect()
    assert not given[0] & {"text_sha256", "keep_id", "group_size"}
    texts = Counter(re.sub("[A-Z]+", lambda m: m[0].lower(), r.text or "") for r in docs.collect())
    assert Counter(r.text_sha256 for r in found if r.kept) == Counter(
        hashlib.sha256(t.encode()).hexdigest() for t in texts)
    assert sorted(r.group_size for r in found if r.kept) == sorted(texts.values())


def slow_fingerprint(text, words=4):
    parts = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(parts[i:i + words]) for i in range(max(1, len(parts) - words + 1))] if parts else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(spark):
    rng = random.Random(8)
    texts = made_up_texts(40)
    for i in range(60):
        words = texts[i % 5].split() * 8
        words[rng.randrange(len(words))] = rng.choice(WORDS)
        texts.append(" ".join(words))
    prints = [slow_fingerprint(t) for t in texts]
    links = [(a, b) for a in range(len(texts)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 4]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_copies(df).collect()}
    assert found == {i: (f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, groups_of(len(texts), links)))}
    assert simhash.near_copies(df.limit(0)).count() == 0


def test_tiles_find_every_close_pair():
    rng = np.random.default_rng(3)
    prints = rng.integers(0, 1 << 63, 900, dtype="uint64")
    prints[450:] = prints[:450] ^ (np.uint64(1) << rng.integers(0, 63, 450, dtype="uint64"))
    links = np.argwhere(np.bitwise_count(prints[:, None] ^ prints) <= 4).tolist()
    assert simhash.close_in_tiles(prints, 4).tolist() == groups_of(900, links)


@pytest.mark.parametrize("rows,masks", [(10 ** 6, 5), (10 ** 9, 15), (10 ** 11, 35)])
def test_close_fingerprints_agree_on_a_mask(rows, masks):
    found = simhash.agreeing_bits(4, rows, 1000)
    assert len(found) == masks
    assert min(m.bit_count() for m in found) >= np.log2(rows / 1000) - 1
    rng = random.Random(3)
    for _ in range(3000):
        apart = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(apart & m == 0 for m in found)


def test_longer_masks_find_the_same_groups(spark, monkeypatch):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(rng.choices(words, k=400)) for _ in range(60)]
    texts += [t.replace("w7 ", "w8 ", 1) for t in texts]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    prints = [simhash.fingerprint(t, 4) for t in texts]
    links = [(i, j) for i, a in enumerate(prints) for j, b in enumerate(prints) if (a ^ b).bit_count() <= 4]
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 2 ** -15)
    assert len(simhash.agreeing_bits(4, len(texts), simhash.BLOCK_ROWS)) > 5
    monkeypatch.setattr(simhash, "in_block_pairs", lambda rows, keys, by, size: in_block_pairs(rows, keys, by, 10))
    found = {r.doc_id: r.component_id for r in simhash.near_copies(df).collect()}
    assert [found[i] for i in range(len(texts))] == groups_of(len(texts), links)


def test_license_notices(spark):
    texts = ["Released UNDER the MIT-License, under the mit license.", "under the mlt license", "undr the mit licence ok",
             "Apache License, Version 2", "apache licence version 2 now", "apache license version 3", "CC BY-NC", "cc by nd",
             None, "", "thunder the mit license", "é cc by nc é " * 500]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    found = [{(p.label, p.edits > 0, p.first_word) for p in r.places}
             for r in licenses.scan_licenses(rows).orderBy("id").collect()]
    assert found[0] == {("mit", False, 1), ("mit", False, 5)}
    assert found[2] == {("mit", True, 0)} and found[4] == {("apache-2", True, 0)}
    assert found[3] == {("apache-2", False, 0)} and found[6] == {("cc-by-nc", False, 0)}
    assert found[1] == found[5] == found[7] == found[8] == found[9] == set()
    assert ("mit", False, 0) not in found[10] and len(found[11]) == 500


def test_language_of_held_out_texts(spark):
    kinds = {"en": "the and ing of to that with", "de": "der und ung nicht eine sch zu", "fr": "le les que une éau pour oi"}
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choice(kinds[k].split()) for _ in range(rng.randint(5, 300))), k)
            for i, k in enumerate(rng.choices(list(kinds), k=400))]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    odd = spark.createDataFrame([(900, None, "en"), (901, "12 !", "en"), (902, "", None)], df.schema)
    test = language.held_out(F.col("doc_id"))
    found = language.identify_language(df.where(test).unionByName(odd), df.where(~test)).collect()
    known = [r for r in found if r.doc_id < 900]
    assert np.mean([r.lang_pred == r.lang for r in known]) > 0.97 and all(0 <= r.score <= 1 for r in found)
    assert {r.lang_pred for r in found if r.doc_id >= 900} == {"und"}
    assert {r.lang_pred for r in language.identify_language(df, df.limit(0)).collect()} == {"und"}


def test_language_sample_has_rare_languages_and_each_text_once(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(language.ByteNetwork, "train", lambda self, windows, *_, **__: seen.append(windows) or self)
    # Made-up texts: every third English one is the same, and five languages have one text each.
    rare = F.when(F.col("id") < 5, F.concat(F.lit("l"), "id")).otherwise("en")
    text = F.when((F.col("id") > 5) & (F.col("id") % 3 == 0), "shared").otherwise(F.concat(F.lit("text "), "id"))
    network = language.train_network(spark.range(60_000).select(text.alias("text"), rare.alias("lang")))
    assert network.labels == ["en", "l0", "l1", "l2", "l3", "l4"]
    assert len(seen[0]) == len(np.unique(seen[0], axis=0)) == language.LANGUAGE_WINDOWS + 5


def test_language_gradients():
    rng = np.random.default_rng(0)
    net = language.ByteNetwork(["a", "b"])
    windows, targets = rng.integers(97, 122, (8, 40)).astype("uint8"), rng.integers(0, 2, 8)
    net.weights = {k: v.astype("float64") for k, v in net.weights.items()}
    loss = lambda: -net.forward(windows)[0][np.arange(8), targets].mean()
    for name, gradient in net.gradients(windows, targets).items():
        place = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        net.weights[name][place] += 1e-5
        above = loss()
        net.weights[name][place] -= 2e-5
        assert (above - loss()) / 2e-5 == pytest.approx(gradient[place], rel=1e-2)
        net.weights[name][place] += 1e-5


def test_bpe_equals_the_tokenizers_library(docs, vocabulary):
    known = Tokenizer.from_file(vocabulary)
    rng = random.Random(3)
    signs = " \n\t  ab'sé1½., \x1c日!"
    texts = [t or "" for t in made_up_texts(10)] + ["".join(rng.choice(signs) for _ in range(30)) for _ in range(400)]
    own = bpe.tokenizer(bpe.read_vocabulary(vocabulary))
    for text, ids in zip(texts, own.encode(texts)):
        expected = known.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, dtype="<u4").tolist() == expected
        assert own.decode(ids) == known.decode(expected, skip_special_tokens=False)
    rows = bpe.decode_tokens(bpe.encode_texts(docs, vocabulary), vocabulary).collect()
    assert all(r.decoded == (r.text or "") for r in rows) and len(rows) == docs.count()
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for r in bpe.digest_tokens(docs, vocabulary).collect():
        ids = known.encode(r.text or "", add_special_tokens=False).ids
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (
            len(ids), sha(",".join(map(str, ids))), sha(r.text or ""))


def test_grades_of_held_out_texts(spark):
    # Ratings and the words that decide them are made up for this test.
    rng = random.Random(6)
    rows = []
    for i in range(900):
        grade = rng.choice([0, 1, 2, 2, 2])
        words = rng.choices(WORDS, k=rng.randint(20, 200))
        if grade == 0:
            words[rng.randrange(len(words))] = rng.choice(["grumble", "snarl"])
        rows.append((i, " ".join(w + "#!" * (grade == 1) for w in words), grade))
    df = spark.createDataFrame(rows, "doc_id long, text string, true_grade int")
    ratings = df.where("doc_id < 600").select("doc_id", F.col("true_grade").alias("grade"))
    found = quality.grade_texts(df, ratings).where("doc_id >= 600").collect()
    assert np.mean([r.selected == (r.true_grade == 2) for r in found]) > 0.97
    odd = spark.createDataFrame([(1, None), (None, "")], "doc_id long, text string")
    assert quality.grade_texts(odd, ratings.limit(0)).where("selected").count() == 2


def test_packing(docs, vocabulary):
    known, ids = Tokenizer.from_file(vocabulary), {}
    for r in docs.where("doc_id is not null").collect():
        ids[r.doc_id] = known.encode(r.text or "", add_special_tokens=False).ids + [2]
    rows = packing.pack_documents(docs.where("doc_id is not null"), vocabulary, capacity=64).collect()
    places, pieces = defaultdict(list), defaultdict(set)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].add((r.piece, r.start, r.length, r.ids_crc32))
    for group in places.values():
        ends = [a + n for a, n in sorted(group)]
        assert [a for a, _ in sorted(group)] == [0, *ends[:-1]] and ends[-1] <= 64
    import zlib
    for key, all_ids in ids.items():
        first = len(all_ids) % 64 or 64
        starts = [0, *range(first, len(all_ids), 64)]
        assert pieces[key] == {(i, a, b - a, zlib.crc32(np.array(all_ids[a:b], "<u4").tobytes()))
                               for i, (a, b) in enumerate(zip(starts, [*starts[1:], len(all_ids)]))}
    assert len(places) <= 1.03 * sum(r.length for r in rows) / 64 + 2
    assert packing.pack_documents(docs.limit(0), vocabulary).count() == 0
    large = docs.withColumn("doc_id", F.col("doc_id") + (1 << 60)).where("text IS NULL OR doc_id IS NULL")
    found = packing.pack_documents(large, vocabulary, capacity=64).select("doc_id").distinct().collect()
    assert set(found) == set(large.select("doc_id").distinct().collect())


def test_packing_plan_places_every_piece():
    rng = random.Random(1)
    for _ in range(300):
        capacity = rng.choice([10, 30, 100])
        counts = {rng.randint(1, capacity): rng.randint(1, 9) for _ in range(rng.randint(0, 30))}
        numbers, filled = defaultdict(list), defaultdict(list)
        for p in packing.plan_packing(counts, capacity):
            for k in range(p.count):
                numbers[p.length].append(p.first + k)
                filled[p.sequence + k // p.each].append((p.offset + k % p.each * p.length, p.length))
        assert {n: list(range(c)) for n, c in counts.items()} == {n: sorted(v) for n, v in numbers.items()}
        for group in filled.values():
            ends = [a + n for a, n in sorted(group)]
            assert [a for a, _ in sorted(group)] == [0, *ends[:-1]] and ends[-1] <= capacity


def test_components_and_blocks(spark):
    rng = random.Random(2)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(150)] + [(i, i + 1) for i in range(300, 380)]
    low = groups_of(381, links)
    edges = spark.createDataFrame(links, "a long, b long")
    expected = {i: g for i, g in enumerate(low) if g != i}
    assert {r.id: r.component for r in components(edges).collect()} == expected
    rows = spark.createDataFrame([(1, i) for i in range(50)] + [(2, 1), (3, 1), (3, 2)], "g int, id long")
    cells = defaultdict(set)
    for r in in_block_pairs(rows, ["g"], "id", 8).collect():
        cells[r.g, r.block_a, r.block_b].add(r.id)
    assert all(any({a, b} <= v for k, v in cells.items() if k[0] == 1) for a in range(50) for b in range(a))
    assert {k[0] for k in cells} == {1, 3}
