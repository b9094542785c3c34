"""The corpus operators against brute force on small rows built here (all texts are made up)."""

import base64
import os
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from actlens.llm import (arrays, bpe, components, jaccard, jobs, language, lines, packing, quality, simhash, topk,
                         toxicity, urls, warc)

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), jobs.VOCABULARY)
ODD = [None, "", " ", "\n\n", "one", "two words", "it's  we'll 're \t x\n", "<|endoftext|> a<|endoftext|>", "é ñ 漢字 １２ 🙂🙂",
       "same line that repeats\nown line of the first", "Same line that REPEATS \nanother line", "word " * 3000]
SCHEMA = "doc_id long, text string, lang string, score string"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en" if i % 2 else None, "x") for i, t in enumerate(texts)], SCHEMA)


def words(text):
    return [w for w in "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in text or "").split(" ") if w]


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


@pytest.fixture(scope="module")
def vocab():
    with open(VOCABULARY, encoding="utf-8") as f:
        return bpe.parse_vocabulary(f.read())


@pytest.fixture(scope="module")
def mixed():
    rng = random.Random(7)
    base = [" ".join(rng.choice("abcdefgh") * rng.randint(1, 4) for _ in range(rng.randint(3, 90))) for _ in range(12)]
    out = list(ODD)
    for text in base:
        for _ in range(6):
            copy = text.split(" ")
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(["new", "Other", "x"])
            out.append(" ".join(copy))
    return out


def test_near_duplicates_match_brute_force(spark, mixed):
    sets = []
    for text in mixed:
        w = words(lower(text or ""))
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set())
    group = list(range(len(sets)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                    group[i] = group[j] = min(group[i], group[j])
                    changed = True
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in
             jaccard.near_duplicates(documents(spark, mixed)).collect()}
    assert found == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    found = {r["node"]: r["component"] for r in components.connected_components(links).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {101: 100}


def test_repeated_lines_stay_in_the_first_document(spark, mixed):
    rows = lines.drop_repeated_lines(documents(spark, mixed)).collect()
    key = lambda line: lower(line.strip(" \t\n\x0b\x0c\r"))
    holders = {}
    for i, text in enumerate(mixed):
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    assert len(rows) == len(mixed)
    for r in rows:
        before = (mixed[r["doc_id"]] or "").split("\n")
        kept = [x for x in before if len(key(x)) < 10 or min(holders[key(x)]) == r["doc_id"]]
        assert (r["text"], r["n_lines"], r["n_dropped"]) == ("\n".join(kept), len(before), len(before) - len(kept))


def test_quality_measures_match_plain_counts(spark, mixed):
    for r in quality.measure(documents(spark, mixed)).collect():
        w = words(r["text"])
        windows = Counter(tuple(w[i:i + 3]) for i in range(len(w) - 2))
        covered = {i + k for i in range(len(w) - 2) if windows[tuple(w[i:i + 3])] > 1 for k in range(3)}
        full = [x for x in (r["text"] or "").split("\n") if words(x)]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"], r["n_dup_lines"]) == (
            len(w), sum(map(len, w)), len(covered), len(full) - len(set(full)))


def test_cutoffs_keep_their_risk():
    share = np.arange(0, 1000, 10)
    good = np.where(share == 0, 5000, 0)
    good[50], bad = 20, np.where(share >= 300, 10, 0)
    cutoff = quality.certified_cutoff(share, good, bad, 0.01, 0.001)
    assert good[share > cutoff].sum() <= 20 and bad[share > cutoff].sum() > 0
    assert quality.certified_cutoff(share, good // 1000, bad, 0.01, 0.001) is None
    assert quality.binomial_tail(1, 3, 0.5) == pytest.approx(0.5)


def test_token_ids_equal_the_tokenizer_library(spark, mixed, vocab):
    rng = random.Random(3)
    parts = list("ab stre'ldm \n\t1２é!. 🙂<|>") + ["<|endoftext|>", "'s", "'ll", "aaaa"]
    texts = mixed + ["".join(rng.choice(parts) for _ in range(rng.randrange(60))) for _ in range(2000)]
    library = Tokenizer.from_file(VOCABULARY)
    rows = bpe.decode(bpe.encode(documents(spark, texts), vocab), vocab).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert np.frombuffer(r["ids"], np.uint32).tolist() == library.encode(r["text"] or "", add_special_tokens=False).ids
        assert r["decoded"] == (r["text"] or "")


def test_packing_fills_sequences_without_gaps(spark, mixed, vocab):
    rows = packing.pack_documents(documents(spark, mixed).coalesce(1), vocab, capacity=64).collect()
    total = sum(r["length"] for r in rows)
    used = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == used.get(r["sequence_id"], 0) and len(r["ids"]) == 4 * r["length"]
        used[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(used.values()) <= 64 and len(used) <= 1.05 * total / 64 + 1  # short pieces run out at the end
    assert {r["doc_id"] for r in rows} == set(range(len(mixed)))


def test_packing_combines_pieces_of_different_partitions(spark, vocab):
    texts = ["a" + " a" * (n - 2) for n in [40] * 30 + [24] * 30]  # with the end id, n tokens
    docs = documents(spark, texts).repartitionByRange(2, "doc_id")
    rows = packing.pack_documents(docs, vocab, capacity=64).collect()
    assert sorted(r["length"] for r in rows) == [24] * 30 + [40] * 30
    assert len({(r["sequence_id"], r["offset"]) for r in rows}) == 60 and len({r["sequence_id"] for r in rows}) == 30


def test_vector_search_is_exact(spark):
    rng = np.random.default_rng(2)
    vectors = [v.tolist() for v in rng.normal(0, 0.3, (400, 9))] + [[0.5] * 9] * 30
    vectors += [None, [], [1.0, None], [float("nan")] * 9, [100.0] * 9, [-3.0] * 4]
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    full = {i: np.floor(256 * np.pad(np.array(v, float), (0, 9 - len(v)))).astype(int) for i, v in enumerate(vectors)
            if v is not None and None not in v and np.isfinite(v).all()}
    found = topk.top_inner_products(df, df.filter("vec_id % 10 = 0")).collect()
    expected = set()
    for q in full:
        if q % 10 == 0:
            best = sorted((-int(full[q] @ v), i) for i, v in full.items() if i != q)[:5]
            expected |= {(q, k, i, -s) for k, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in found} == expected


def test_vector_index_leaves_few_rows_to_score(monkeypatch):
    scored, score = [], topk.inner_products
    monkeypatch.setattr(topk, "inner_products", lambda a, b: scored.append(len(a)) or score(a, b))
    values = np.floor(np.random.default_rng(6).normal(0, 32, (4000, 64)))
    topk.search_block(topk.BlockIndex(values), np.arange(4000), values, np.arange(50), values[:50], 5)
    assert sum(scored) < 0.25 * 4000 * 50


@pytest.mark.parametrize("scale, offset", [(1, 0), (40, 0), (40, 900), (1e5, -1e6), (2e9, 0)])
def test_vector_index_finds_the_best_rows_of_any_size(scale, offset):
    rng = np.random.default_rng(7)
    values = np.floor(rng.normal(offset, scale, (300, 12)))
    values[200:210] = values[0]
    values[250, :3] *= 50
    ids = np.append(np.arange(280), np.arange(20))  # some ids come twice
    queries = np.append(values[:20], -values[20:30], axis=0)
    found = list(zip(*topk.search_block(topk.BlockIndex(values), ids, values, np.arange(30), queries, 5)))
    for q in range(30):
        sums = [sum(int(x) * int(y) for x, y in zip(v, queries[q])) for v in values]
        best = sorted((-min(max(s, -1 << 63), (1 << 63) - 1), i) for s, i in zip(sums, ids) if i != q)[:5]
        assert [(-s, i) for s, i in best] == [(int(s), i) for query, i, s in found if query == q]


@pytest.mark.parametrize("component", [pa.float32(), pa.float64(), pa.int64()])
def test_vectors_are_read_from_columns(component):
    rows = [[9, 9, 9, 9], [1, 2], None, [], [None, 1], [3, -4, 5]]
    values, whole = topk.quantised(pa.array(rows, pa.list_(component)).slice(1))
    assert values.tolist() == [[256, 512, 0], [0] * 3, [0] * 3, [0] * 3, [768, -1024, 1280]]
    assert whole.tolist() == [True, False, True, False, True]
    assert topk.quantised(pa.array([None], pa.list_(component)))[1].tolist() == [False]


def test_languages_are_learned_from_text(spark):
    rng = random.Random(5)
    alike = {"aa": "the of and in to is that", "bb": "der die und nicht ein ist zu"}
    texts = [(lang, " ".join(rng.choice(vocabulary.split()) for _ in range(40))) for lang, vocabulary in alike.items()
             for _ in range(60)]
    net = language.train([t for _, t in texts], [lang for lang, _ in texts], steps=200)
    rows = language.identify(documents(spark, [t for _, t in texts] + [None, "", "12 !"]), net).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in rows] == [lang for lang, _ in texts] + ["und"] * 3


def test_documents_in_no_known_language_are_dropped(spark, scratch):
    rng = random.Random(8)
    alike = {"aa": "the of and in to is that", "bb": "der die und nicht ein ist zu"}
    rows = [(i, " ".join(rng.choice(alike[lang].split()) for _ in range(60)), lang if i % 5 else None, "x", 0)
            for i, lang in enumerate(["aa", "bb"] * 100)]
    # made-up gibberish, encoded data and a language that no document is labelled with
    odd = [" ".join("".join(rng.choice("bcdfgjkqvwxz") for _ in range(6)) for _ in range(40)),
           base64.b64encode(rng.randbytes(300)).decode(), "все люди рождаются свободными и равными " * 6, "12 !"]
    docs = spark.createDataFrame(rows + [(1000 + i, t, None, "x", 0) for i, t in enumerate(odd)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(r[0], 1) for r in rows], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    found = {r["doc_id"]: r["lang"] for r in corpus_pipeline.language_id(spark, docs, scratch).collect()}
    assert found == {i: ["aa", "bb"][i % 2] for i in range(200)}


def test_all_clean_documents_set_the_cutoff(spark, monkeypatch, scratch):
    docs = spark.range(24_000).selectExpr("id AS doc_id", "concat('text ', id) AS text", "'aa' AS lang", "'made up' AS source",
                                          "10L AS n_chars")
    docs.selectExpr("doc_id", "1 AS quality", "0 AS toxic").write.parquet(f"{scratch}/labels.parquet")
    seen = []
    monkeypatch.setattr(language, "fit", lambda *_, **__: None)
    monkeypatch.setattr(language, "stranger_cutoff", lambda clean, net: seen.append(clean.count()) or 1.0)
    corpus_pipeline.language_id(spark, docs, scratch)
    assert seen == [docs.filter(jobs.in_fold(4, 2)).count()] and seen[0] > 5_500


def test_toxic_sentences_are_found_from_document_labels(spark):
    rng = random.Random(6)
    plain = [" ".join(rng.choice("sun tree river stone cloud".split()) for _ in range(6)) for _ in range(400)]
    texts = [". ".join(rng.sample(plain, 5)) for _ in range(200)]
    toxic = np.array([i % 4 == 0 for i in range(200)], int)
    texts = [t + ". you vile fool" if y else t for t, y in zip(texts, toxic)]  # made-up insult
    model = toxicity.train(texts, toxic, 0.25)
    rows = toxicity.score(documents(spark, texts + [None, ""]), model).orderBy("doc_id").collect()
    assert [r["score"] >= 0.7 for r in rows] == [*map(bool, toxic), False, False]
    assert all(r["text"].encode()[r["worst_start"]:].startswith(b"you vile") for r, y in zip(rows, toxic) if y)


def test_toxic_phrases_are_found_in_text_without_spaces():
    rng = random.Random(9)
    run = lambda n: "".join(rng.choice("山川日月木石花鳥風雲雨雪") for _ in range(n))
    toxic = np.array([i % 4 == 0 for i in range(1100)], int)
    # made-up insult inside a run of characters
    texts = [run(20) + "。" + run(rng.randint(5, 15)) + ("悪馬鹿" if y else "") + run(9) + "！" + run(20) for y in toxic]
    model = toxicity.train(texts[:1000], toxic[:1000], 0.25)
    chunk, = arrays.chunks(pa.array(texts[1000:]))
    found = toxicity.sentences(chunk)
    assert np.diff(found.bounds).tolist() == [3] * 100
    scores = toxicity.sentence_scores(model, found)
    assert (toxicity.noisy_or(scores, found.bounds) >= 0.7).tolist() == toxic[1000:].astype(bool).tolist()
    assert (scores.reshape(-1, 3).argmax(axis=1)[toxic[1000:] == 1] == 1).all()


def test_few_labels_suffice_for_toxic_words():
    rng = random.Random(12)
    syllables = [a + b for a in "bdfgklmnprst" for b in "aeiou"]
    word = lambda: "".join(rng.choice(syllables) for _ in range(3))
    toxic = np.array([i % 12 == 0 for i in range(1200)], int)
    # made-up insults, each in most of the toxic texts, among words that hardly repeat
    texts = [" ".join([word() for _ in range(60)] + [f"{x}." for x in ("zwurx", "quexo", "jyvva") if y and rng.random() < 0.6])
             for y in toxic]
    model = toxicity.train(texts[:600], toxic[:600], toxic.mean())
    chunk, = arrays.chunks(pa.array(texts[600:]))
    found = toxicity.sentences(chunk)
    flagged = toxicity.noisy_or(toxicity.sentence_scores(model, found), found.bounds) >= 0.7
    insulting = np.array([any(x in t for x in ("zwurx", "quexo", "jyvva")) for t in texts[600:]])
    assert flagged.tolist() == insulting.tolist()


def test_curated_url_rules(spark):
    rows = [(1, "http://A.Example.org/es/1?x"), (2, "https://example.org/en/12#top"), (3, "http://x.org/"), (4, "ftp:none"),
            (5, None), (6, "http://shop.com/de/"), (7, "http://notexample.org/es/")]
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in
             urls.judge(spark.createDataFrame(rows, "page_id long, url string"), jobs.URL_RULES).collect()}
    assert found[1] == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert found[2][2:] == ("example.org/en/1", "block") and found[3][2:] == ("org/", "allow")
    assert found[4] == found[5] == ("", "", None, "allow")
    assert found[6][2:] == ("com/de/", "block") and found[7][2:] == ("org/", "allow")


def test_rules_are_mined_from_all_parts_of_a_url(spark):
    rng = random.Random(4)
    pick = lambda *x: rng.choice(x)
    # made-up rule: offers inside a shop, and any page with a tracking key
    urls_ = [f"http://{pick('a', 'b')}.net/{pick('shop', 'blog')}/{pick('offer', 'item', 'news')}/{rng.randint(1, 99)}"
             f"{pick('', '?page=2', '?id=4&track=9#x')}" for _ in range(900)]
    bad = ["/shop/offer/" in u or "track=" in u for u in urls_]
    rows = spark.createDataFrame(list(zip(urls_, ["block" if b else "allow" for b in bad])), "url string, verdict string")
    mined = urls.mine_rules(rows.select(urls.tokens(F.col("url")).alias("tokens"), "verdict"))
    combinations = [set(r["combination"]) for r in mined.collect()]
    assert {"path=offer", "path=shop"} in combinations and {"query=id"} in combinations  # id and track go together

    asked = rows.select("url", urls.tokens(F.col("url")).alias("tokens"))
    found = {r["url"] for r in urls.matches(asked, mined, ["url"]).collect()}
    assert found == {r["url"] for r in asked.collect() if any(c <= set(r["tokens"]) for c in combinations)}
    assert found == {u for u, b in zip(urls_, bad) if b}


def test_archives_are_cut_by_bytes_and_take_any_page_id(spark, scratch, monkeypatch):
    monkeypatch.setattr(warc, "FILE_BYTES", 200_000)
    rows = [(10**12 * i - 5, "http://a.net/", chr(97 + i % 26) * (10 if i % 3 else 70_000 + i), 4) for i in range(40)]
    pages = spark.createDataFrame(rows, "page_id long, url string, payload string, captured long").coalesce(1)
    warc.write_archives(pages, f"{scratch}/cut")
    files = [os.path.getsize(os.path.join(d, f)) for d, _, names in os.walk(f"{scratch}/cut") for f in names if f.startswith("part-")]
    assert len(files) > 10 and max(files) < 200_000
    assert [r["page_id"] for r in warc.read_captures(spark, f"{scratch}/cut").collect()] == [r[0] for r in rows]


def test_archives_of_an_empty_table(spark, scratch):
    pages = spark.createDataFrame([], "page_id long, url string, payload string, captured long")
    warc.write_archives(pages, f"{scratch}/none")
    assert warc.read_captures(spark, f"{scratch}/none").collect() == []


def test_archives_round_trip_in_order(spark, scratch):
    rows = [(i, f"http://h{i % 3}.net/{i % 5}", t, 1000 - i) for i, t in
            enumerate(["a", "b\r\n\r\nWARC/1.1\r\n", "a", None, "", "é" * 5000] * 5)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, payload string, captured long"), f"{scratch}/w")
    found = warc.read_captures(spark, f"{scratch}/w").collect()
    assert [r["page_id"] for r in found] == [r[0] for r in sorted(rows, key=lambda r: (warc.url_key(r[1]), r[3], r[0]))]
    last = {t or "": i for i, _, t, _ in rows}
    for r in found:
        payload = rows[r["page_id"]][2] or ""
        assert r["payload_bytes"] == len(payload.encode()) and r["payload_digest"] == warc.digest(payload.encode())
        assert r["refers_to"] == (None if last[payload] == r["page_id"] else last[payload])


def test_operators_accept_empty_tables(spark, vocab):
    empty = spark.createDataFrame([], SCHEMA)
    assert jaccard.near_duplicates(empty).count() == 0
    assert lines.drop_repeated_lines(empty).count() == 0
    assert quality.measure(empty).count() == 0
    assert language.fit(empty) is None and language.identify(empty, None).count() == 0
    assert packing.pack_documents(empty, vocab).count() == 0 and bpe.encode(empty, vocab).count() == 0
    assert toxicity.score(empty, None).count() == 0
    assert topk.top_inner_products(*[spark.createDataFrame([], "vec_id long, embedding array<double>")] * 2).count() == 0
    assert urls.judge(spark.createDataFrame([], "page_id long, url string"), jobs.URL_RULES).count() == 0


def test_fold_uses_the_checksum_of_the_id(spark):
    rows = spark.range(50).withColumnRenamed("id", "doc_id").select("doc_id", jobs.in_fold(3, 1).alias("out")).collect()
    assert all(r["out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1) for r in rows)


def test_long_text_is_one_chunk():
    found = list(arrays.chunks(pa.array(["a" * 10, None, "b" * 50, ""]), limit=20))
    assert [(c.first, c.last, len(c.data)) for c in found] == [(0, 2, 10), (2, 3, 50), (3, 4, 0)]


def test_measuring_texts_needs_little_memory():
    batch = pa.record_batch({"text": pa.array(["some words in a line\n" * 100] * 2000)})
    arrays._powers.cache_clear()
    tracemalloc.start()
    found = [b.num_rows for b in quality._measure(iter([batch]))]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == [2000]
    assert peak < 32 << 20


def test_bitmaps_never_overstate_a_difference():
    rng = np.random.default_rng(5)
    base = np.unique(rng.integers(0, 1 << 63, 300).astype(np.uint64))
    sets = [np.unique(np.append(base[rng.random(len(base)) < keep], rng.integers(0, 1 << 63, 9).astype(np.uint64)))
            for keep in (1, 0.95, 0.7, 0.1)] + [np.zeros(0, np.uint64)]
    marks = jaccard.bitmaps(sets).view(np.uint64)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            flipped = sum(int(x).bit_count() for x in marks[i] ^ marks[j])
            assert flipped <= len(np.setxor1d(a, b))


def test_close_fingerprints_match_brute_force(spark, mixed):
    texts = mixed + [None, "W" * 100 + " " + "v" * 33 + " t u", "A b", "a  B"]
    prints = []
    for text in texts:
        w = words(lower(text or ""))
        shingles = [" ".join(w[i:i + 3]) for i in range(len(w) - 2)] if len(w) >= 3 else [" ".join(w)] if w else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints[:i]):
                if (a ^ b).bit_count() <= 2:
                    group[i] = group[j] = min(group[i], group[j])
    found = {r["doc_id"]: (r["fingerprint"] % 2**64, r["component_id"]) for r in
             simhash.near_duplicates(documents(spark, texts)).collect()}
    assert found == {i: (p, group[i]) for i, p in enumerate(prints)}


def test_fingerprints_meet_within_the_distance(spark):
    prints = [0, 1, 0b11, 0b111, 0b11111, 1 << 40, 0b11 << 50, 0b1111 << 50, 0b1111111 << 50, -1, (1 << 63) - 1]
    rows = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    linked = components.connected_components(simhash.close_pairs(rows))
    found = {r["node"]: r["component"] for r in linked.collect()}
    assert found == {p: 0 for p in prints[1:8]} | {(1 << 63) - 1: -1}


def test_fingerprints_of_an_empty_table(spark):
    assert simhash.near_duplicates(documents(spark, []).limit(0)).collect() == []
