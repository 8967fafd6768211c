"""Operators on small made-up texts, against brute force, round trips or held-out accuracy."""

import itertools
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kestrel.llm import (
    bpe, decontaminate, html_extract, key_filter, license_scan, lm_score, merkle, quality, simhash, suffix_dedup, token_shards,
)

SCHEMA = "doc_id long, text string, score string, n_tokens int"


def prose(seed, n_words):
    """Invented words, so that no text resembles another by chance."""
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefghijklmnop") for _ in range(r.randint(2, 9))) for _ in range(n_words))


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, blank, tiny, long, repeated and accented texts, with columns that operators also add."""
    texts = [None, "", " \n ", "a", "Élan ÉLAN — 日本", prose(1, 400), prose(1, 400), prose(1, 399) + " end", prose(2, 20000), "x" * 700]
    rows = [(i, t, "own", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5], (None, "no id", None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_bpe_equals_the_tokenizers_library(odd, empty):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoder = bpe.WordPairEncoder(library.to_str())
    r = random.Random(5)
    parts = ["a", "th", "ing", "aaa", "'s", "'", " ", "\n", "\x1c", "é", "é", "İ", "Σ", "日本", "😀", "12", "<|endoftext|>", "!", "\x00"]
    for _ in range(3000):
        text = "".join(r.choice(parts) for _ in range(r.randint(0, 12)))
        wanted = library.encode(text, add_special_tokens=False).ids
        ids = encoder.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == wanted
        assert encoder.decode(ids) == library.decode(wanted, skip_special_tokens=False)
    found = bpe.encode_documents(odd)
    assert found.columns == ["doc_id", "score", "n_tokens", "ids", "decoded"]
    texts = Counter((r["doc_id"], r["text"] or "") for r in odd.collect())
    ids = Counter((r["doc_id"], bytes(r["ids"])) for r in found.collect())
    assert ids == Counter({(d, np.array(library.encode(t, add_special_tokens=False).ids, "<u4").tobytes()): n
                           for (d, t), n in texts.items()})
    assert bpe.encode_documents(empty).count() == 0


def test_tables_are_encoded_without_remembering_words():
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoder = bpe.WordPairEncoder(library.to_str())
    r = random.Random(6)
    # Made-up pieces that cut words, quotes and letters in odd places.
    parts = ["a", "Th", "ing", "'s", "'", "'re", "'LL", " ", "\n", "\x1c", "\xa0", "é", "e\u0301", "H\u0331", "İ", "Σ", "日本", "7", "!", "y" * 40]
    texts = [None, "", *("".join(r.choice(parts) for _ in range(r.randint(0, 12))) for _ in range(3000))]
    for some in (texts, [*texts, "a<|endoftext|>b <|endoftext|>"], ["<|endoftext|>"], [None], ["'"], ["é"]):
        ids, offsets = encoder.encode_texts(pa.array(some, pa.string()))
        wanted = [library.encode(text or "", add_special_tokens=False).ids for text in some]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == wanted
    assert not any([encoder.words, encoder.words.older, encoder.chunks, encoder.chunks.older])


def test_simhash_groups_equal_brute_force(spark, odd, empty):
    r = np.random.default_rng(3)
    base = r.integers(0, 1 << 63, 300, np.uint64)
    values = np.unique(np.concatenate([base, base[:80] ^ np.uint64(7), base[0] ^ r.integers(0, 1 << 9, 200).astype(np.uint64)]))
    close = np.bitwise_count(values[:, None] ^ values) <= 4
    rows, bits = simhash.near(values, values, 4)
    found = np.zeros_like(close)
    found[rows] = bits
    assert (found == close).all()
    root = np.arange(len(values))
    for _ in range(len(values)):
        root = np.array([root[row].min() for row in close])
    table = spark.createDataFrame([(i, int(v)) for i, v in enumerate(values.view(np.int64))], "doc_id long, fingerprint long")
    from kestrel.llm.components import connected
    got = {r["id"]: r["root"] for r in connected(simhash.fingerprint_links(table)).collect()}
    assert [got.get(i, i) for i in range(len(values))] == root.tolist()
    groups = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(odd).collect()}
    assert groups[0] == groups[1] == groups[2] == 0 and groups[5] == groups[6] == groups[7] == 5 and groups[8] == 8
    kept = [-1 if r["doc_id"] is None else r["doc_id"] for r in simhash.drop_near_duplicates(odd).collect()]
    assert sorted(kept) == [-1, 0, 3, 4, 5, 8, 9]
    assert simhash.near_duplicates(empty).count() == 0


def test_different_texts_under_one_id_all_stay(spark):
    texts = [prose(i, 60) for i in range(4)]
    rows = [(1, texts[0]), (1, texts[1]), (1, texts[1]), (None, texts[2]), (None, texts[3]), (2, texts[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted((r["text"], r["doc_id"]) for r in simhash.drop_near_duplicates(docs).collect())
    assert kept == sorted([(texts[0], 1), (texts[1], 1), (texts[2], None), (texts[3], 2)], key=lambda r: r[0])


def test_licences_are_not_pieced_together_from_rows_without_an_id(spark):
    notice = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
              "the following conditions are met")
    half = len(notice) // 2
    docs = spark.createDataFrame([(None, notice[:half]), (None, notice[half:])], "doc_id long, text string")
    templates = license_scan.license_templates(spark)
    assert license_scan.find_licenses(docs, templates).count() == 0
    whole = spark.createDataFrame([(None, notice), (None, notice), (7, notice + " so")], "doc_id long, text string")
    assert sorted(str(r["doc_id"]) for r in license_scan.find_licenses(whole, templates).collect()) == ["7", "None"]


def test_names_of_layouts_and_headings_do_not_hide_an_article(spark):
    words = "<p>The river rose for three days and the town moved its market to the hill.</p>" * 3
    page = (f'<body><div class="page no-sidebar"><article><h2 id="related-work">Related work</h2>{words}'
            f'<h3 id="comments-on-method">On method</h3>{words}</article></div></body>')
    text = html_extract.extract_pages(spark.createDataFrame([(1, "u", page)], "page_id long, url string, html string")).first()["text"]
    assert text.startswith("Related work The river") and "On method" in text


def test_the_encoder_remembers_no_long_chunks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = bpe.WordPairEncoder(file.read())
    encoder.encode("日本語" * 500 + " word")
    assert max(map(len, [*encoder.chunks, *encoder.words])) <= bpe.REMEMBERED_LENGTH


def test_a_full_memory_keeps_what_was_used_last():
    asked = []
    memory = bpe.Remembered(lambda word: asked.append(word) or word.encode(), 4)
    assert [memory[w] for w in "abacadaeaf"] == [w.encode() for w in "abacadaeaf"]
    assert asked == list("abcdef") and len(memory) + len(memory.older) <= 4


def cut_by_brute_force(texts, length):
    strings = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    for text in texts:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if strings[text[i:i + length]] > 1:
                gone[i:i + length] = True
        yield bytes(np.frombuffer(text, np.uint8)[~gone])


@pytest.mark.parametrize("crowded", [4096, 5])
def test_repeats_are_cut_as_by_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(suffix_dedup.repeated_spans, "__defaults__", (suffix_dedup.LENGTH, crowded))
    shared = prose(9, 60)
    texts = [prose(i, 15) + shared[i % 20:i % 20 + 170 + i] + prose(-i, 15) for i in range(60)]
    texts += [None, "", "x" * 650, "é" * 300, texts[0], texts[1]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: bytes(r["kept"]) for r in suffix_dedup.remove_repeats(docs).collect()}
    wanted = cut_by_brute_force([(t or "").encode() for t in texts], suffix_dedup.LENGTH)
    assert found == dict(enumerate(wanted))


def test_suffixes_are_sorted_in_two_stages():
    r = np.random.default_rng(0)
    for _ in range(100):
        data = r.integers(97, 97 + r.integers(1, 4), r.integers(1, 300)).astype(np.uint8)
        depth = int(r.integers(1, 12))
        wanted = np.flatnonzero(r.random(len(data)) < 0.5)
        text = data.tobytes().ljust(len(data) + depth, b"\0")
        keys = [text[i:i + depth] for i in suffix_dedup.suffix_order(data, wanted, depth)]
        assert keys == sorted(text[i:i + depth] for i in wanted)


def test_repeats_keep_columns_and_odd_rows(odd, empty):
    left = suffix_dedup.drop_repeats(odd)
    assert left.columns == odd.columns and left.count() == odd.count()
    assert suffix_dedup.drop_repeats(empty).count() == 0


def test_benchmark_passages_are_found_with_words_replaced(spark, odd, empty):
    items = spark.createDataFrame([(i, prose(100 + i, 30)) for i in range(20)] + [(90, None), (91, "two words")], "item_id long, text string")
    r = random.Random(1)
    rows = []
    for i in range(20):
        words = prose(100 + i, 30).split()
        for at in r.sample(range(30), 3):
            words[at] = "other"
        rows.append((i, prose(i, 50) + "\n" + " ".join(words).upper() + ". " + prose(-i, 50)))
    rows += [(100 + i, prose(500 + i, 100)) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in decontaminate.contaminated(docs, items).collect()} == {(i, i) for i in range(20)}
    assert decontaminate.drop_contaminated(docs, items).count() == 20
    assert decontaminate.drop_contaminated(odd, items).count() == odd.count()
    assert decontaminate.contaminated(empty, items).count() == decontaminate.contaminated(docs, items.limit(0)).count() == 0


def test_benchmark_passages_are_found_with_a_fifth_of_their_words_replaced(spark):
    r = random.Random(4)
    items, rows = [], []
    for i in range(220):
        n = 15 + i % 11
        words = prose(1000 + i, n).split()
        items.append((i, " ".join(words)))
        # Every fifth word, so that whole items agree in 80% but few of their parts do.
        for at in range(r.choice([2, 3, 4]) if n % 5 == 0 else 4, n, 5):
            words[at] = "other"
        rows.append((i, prose(i, 50) + " " + " ".join(words) + " " + prose(-i, 50)))
    found = decontaminate.contaminated(spark.createDataFrame(rows, "doc_id long, text string"),
                                       spark.createDataFrame(items, "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(i, i) for i in range(220)}


def test_benchmark_passages_are_dropped_from_rows_without_an_id(spark):
    items = spark.createDataFrame([(1, prose(70, 30))], "item_id long, text string")
    docs = spark.createDataFrame([(None, prose(1, 40) + " " + prose(70, 30)), (None, prose(2, 40)), (None, None), (5, prose(3, 40))],
                                 "doc_id long, text string")
    left = decontaminate.drop_contaminated(docs, items).collect()
    assert sorted(r["text"] or "" for r in left) == sorted(["", prose(2, 40), prose(3, 40)])


def test_quality_on_held_out_texts(spark, odd, empty):
    good = [(i, prose(i, 60), 1) for i in range(300)]
    bad = [(1000 + i, prose(i, 60).upper().replace(" ", "!! "), 0) for i in range(100)]
    rows = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    model = quality.fit_quality(rows.select("doc_id", "text"), rows.select("doc_id", "quality"))
    scored = quality.score_quality(rows, model).where(quality.held_out()).collect()
    assert len(scored) > 40 and all((r["score"] >= quality.THRESHOLD) == (r["quality"] == 1) for r in scored)
    assert quality.score_quality(odd, model).where("score between 0 and 1").count() == odd.count()
    nothing = quality.fit_quality(odd, rows.select("doc_id", "quality").limit(0))
    assert {r["score"] for r in quality.score_quality(odd, nothing).collect()} == {0.5}
    assert quality.keep_good(odd, rows.select("doc_id", "quality")).columns == odd.columns
    assert quality.score_quality(empty, model).count() == 0


def test_fingerprints_tell_equal_texts_and_places(spark, odd):
    text = "\n".join(prose(i, 12) for i in range(9))
    other = text.replace(prose(4, 12), prose(44, 12))
    row = spark.createDataFrame([(text, other, text)], "a string, b string, c string").select(
        *(merkle.fingerprint(F.col(c)).alias(c) for c in "abc")).select(
        "a", "c", merkle.likeness(F.col("a"), F.col("b")).alias("near"), merkle.likeness(F.col("a"), F.col("c")).alias("same"),
        merkle.changed_paragraphs(F.col("a"), F.col("b")).alias("changed")).first()
    assert row["a"] == row["c"] and row["same"] == 1 and 0.7 < row["near"] < 1 and row["changed"] == [4]
    prints = {r["doc_id"]: r["f"] for r in odd.select("doc_id", merkle.fingerprint(F.col("text")).alias("f")).collect()}
    assert prints[0] == prints[1] and prints[5] == prints[6] != prints[7]


def test_licence_notices(spark, odd, empty):
    templates = license_scan.license_templates(spark)
    texts = [prose(1, 80) + "\nReleased under the MIT License.\n" + prose(2, 9), "This work is licensed under the GNU General Public License, version 3.",
             prose(3, 7) + " LICENSED under the Apache License, version 2.0", prose(4, 300), "the MIT License"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r["doc_id"], r["license"]) for r in license_scan.find_licenses(docs, templates).collect()}
    assert found == {(0, "MIT"), (1, "GPL-3.0"), (2, "Apache-2.0")}
    assert license_scan.find_licenses(odd, templates).count() == license_scan.find_licenses(empty, templates).count() == 0


def test_gnu_notices_are_told_apart_wherever_they_stand(spark):
    notice = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License "
              "as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
    kinds = {"GPL-2.0": ("", "2"), "GPL-3.0": ("", "3"), "LGPL-2.0": ("Library ", "2"), "LGPL-2.1": ("Lesser ", "2.1"),
             "LGPL-3.0": ("Lesser ", "3"), "AGPL-3.0": ("Affero ", "3")}
    cases = [(name, before) for name in kinds for before in range(60)]
    docs = spark.createDataFrame([(i, prose(i, before) + " " + notice.format(*kinds[name]) + " " + prose(-i, 40))
                                  for i, (name, before) in enumerate(cases)], "doc_id long, text string")
    found = license_scan.find_licenses(docs, license_scan.license_templates(spark)).collect()
    assert sorted((r["doc_id"], r["license"]) for r in found) == [(i, name) for i, (name, _) in enumerate(cases)]


def test_target_texts_score_higher(spark, odd, empty):
    r = random.Random(2)
    say = lambda words: " ".join(r.choice(words) for _ in range(80))
    a, b = "red green blue grey".split(), "one two three red".split()
    docs = spark.createDataFrame([(i, say(a if i % 2 else b)) for i in range(200)], "doc_id long, text string")
    model = lm_score.fit_difference(docs, docs.where("doc_id % 2 = 1 and doc_id < 100"))
    new = docs.where("doc_id >= 100")
    assert all((r["score"] > 0) == (r["doc_id"] % 2 == 1) for r in lm_score.score_documents(new, model).collect())
    assert lm_score.score_documents(odd, model).count() == odd.count()
    assert lm_score.score_documents(odd, lm_score.fit_difference(empty, empty)).count() == odd.count()


def test_model_losses_follow_every_count(spark):
    r = random.Random(6)
    vocabulary = prose(8, 3000).split()
    texts = [" ".join(r.choice(vocabulary[:r.choice([5, 100, 3000])]) for _ in range(r.randint(0, 300))) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in lm_score.score_documents(docs, lm_score.fit_difference(docs, docs.where("doc_id < 40"))).collect()}
    size = len({w for t in texts for w in t.split()}) + 1
    for column, seen in (("target_loss", texts[:40]), ("background_loss", texts)):
        single = Counter(w for t in seen for w in t.split())
        context = single + Counter({"": sum(bool(t) for t in seen)})
        double = Counter(p for t in seen for p in zip(["", *t.split()], t.split()))
        for i, text in enumerate(texts):
            losses = [-np.log(0.7 * double[a, b] / max(context[a], 1) + 0.3 * (single[b] + 0.5) / (single.total() + 0.5 * size))
                      for a, b in zip(["", *text.split()], text.split())]
            assert found[i]["n_tokens"] == len(losses)
            assert found[i][column] == pytest.approx(np.mean(losses) if losses else 0)


def test_a_corpus_is_scored_like_new_documents_but_names_its_keys_once(spark, odd, empty, monkeypatch):
    columns = ["target_loss", "background_loss", "score"]
    rows = lambda table: sorted((str(r["doc_id"]), r["n_tokens"], *(round(r[c], 9) for c in columns)) for r in table.collect())
    target = key_filter.matching(odd, odd.where("doc_id in (5, 8)").select("doc_id"), "doc_id")
    assert sorted(r["doc_id"] for r in target.collect()) == [5, 5, 8]
    wanted = rows(lm_score.score_documents(odd, lm_score.fit_difference(odd, target)))
    monkeypatch.setattr(lm_score, "_answer", None)  # keys that are dealt again would need it
    assert rows(lm_score.score_corpus(odd, target)) == wanted
    assert lm_score.score_corpus(empty, empty).count() == 0


def test_training_order_round_trip(odd, empty, tmp_path):
    for n in (1, 2, 7, 1000):
        assert sorted(token_shards.training_slots(np.arange(n), n, 3).tolist()) == list(range(n))
    encoded = bpe.encode_documents(odd, decode=False)
    index = token_shards.write_training_order(encoded, str(tmp_path / "a"), length=64, per_shard=50)
    n = index.count()
    data = token_shards.read_sequences(str(tmp_path / "a"), 0, n + 9, 64, 50)
    assert len(data) == n and (token_shards.read_sequences(str(tmp_path / "a"), 60, 70, 64, 50) == data[60:130]).all()
    ids = data[token_shards.training_slots(np.arange(n), n, 1)].ravel()
    ids = ids[ids != token_shards.PADDING]
    found = np.split(ids, np.flatnonzero(ids == token_shards.END_OF_TEXT) + 1)
    assert sorted(d[:-1].tolist() for d in found[:-1]) == sorted(np.frombuffer(r["ids"], "<u4").tolist() for r in encoded.collect())
    assert token_shards.write_training_order(bpe.encode_documents(empty), str(tmp_path / "b")).count() == 0


def test_minimum_cut_equals_brute_force():
    r = random.Random(1)
    for _ in range(100):
        n = r.randint(1, 7)
        votes = [r.choice([-3, -1, -.5, .5, 1, 2]) for _ in range(n)]
        edges = [(a, b, r.choice([.5, 1, 2])) for a, b in itertools.combinations(range(n), 2) if r.random() < .4]
        cost = lambda s: sum(abs(v) for v, k in zip(votes, s) if (v > 0) != k) + sum(w for a, b, w in edges if s[a] != s[b])
        assert cost(html_extract.minimum_cut(votes, edges)) == min(map(cost, itertools.product([False, True], repeat=n)))


def test_main_text_leaves_boilerplate(spark):
    page = ("<head><title>T</title><script>var a='</p>'</script></head><body><header>Site</header><div class='cookie-notice'>We use cookies.</div>"
            "<article><h1>Title</h1><p>One <b>t</b>wo &amp;\n three.<div class=ad>Buy now, a long advert with many words.</div><p>Four.</article>"
            "<section id=comments><article><p>Great post!</article></section><footer>&copy;</footer>")
    pages = spark.createDataFrame([(1, page, "x"), (2, None, "x"), (3, "", "x"), (4, "<nav>menu", "x")], "page_id int, html string, text string")
    found = {r["page_id"]: (r["text"], r["n_chars"]) for r in html_extract.extract_pages(pages).collect()}
    assert found == {1: ("Title One two & three. Four.", 28), 2: ("", 0), 3: ("", 0), 4: ("", 0)}


def test_pipeline_on_a_small_folder(spark, tmp_path):
    import corpus_pipeline
    rows = [(i, prose(i, 80), "en", "s", 0) for i in range(60)] + [(100, prose(3, 80), "en", "s", 0)]
    rows += [(200 + i, prose(i, 80).upper().replace(" ", "!! "), "en", "s", 0) for i in range(30)]
    rows += [(300, prose(7000, 40) + " " + prose(900, 30), "en", "s", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    docs.select("doc_id", F.when(F.col("doc_id").between(200, 299), 0).otherwise(1).alias("quality"), F.lit(0).alias("toxic")).write.parquet(
        str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, prose(900, 30))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    left = {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert left == set(range(60))
