"""Corpus operators against brute force on small made-up texts with nulls, repeats and empty tables."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fraudscope.llm import html_text, leaks, licenses, near_copies, packing, quality, sharding, token_counts, toxicity, warc

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string"


def made_up_texts() -> list[str | None]:
    rng = random.Random(5)
    words = [a + b for a in "ka lo mi su te".split() for b in "ran vel dos pim tur".split()]
    base = [" ".join(rng.choices(words, k=rng.randint(60, 140))) for _ in range(12)]
    edited = [t.replace(t.split()[9], "changed", 1) for t in base[:5]]
    return [*base, *edited, base[0], base[0], None, "", " \n\t", "one", "é<|endoftext|>É &% 12  x\n\nx\nx"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 3 else None, "s", 0, "clash") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame([*rows, rows[0]], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def texts(docs) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in docs.collect()}


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_equal_the_tokenizer(docs, empty):
    path = tokenizer_file(token_counts.TOKENIZER_FILE)
    whole = Tokenizer.from_file(path)
    given = texts(docs)
    rows = token_counts.count_tokens(docs, path).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert r.n_tokens == len(whole.encode(given[r.doc_id], add_special_tokens=False).ids)
        assert r.n_bytes == len(given[r.doc_id].encode())
    assert token_counts.count_tokens(empty, path).count() == 0


def test_packed_pieces_rebuild_every_document(docs, empty):
    path = tokenizer_file(packing.TOKENIZER_FILE)
    whole = Tokenizer.from_file(path)
    once = docs.dropDuplicates(["doc_id"])
    for pool in (300, 10**6):
        rows = packing.pack_documents(once, path, pool_tokens=pool).collect()
        for doc_id, text in texts(once).items():
            pieces = sorted((r.start, bytes(r.ids)) for r in rows if r.doc_id == doc_id)
            ids = np.frombuffer(b"".join(p for _, p in pieces), "<u4").tolist()
            assert ids == [*whole.encode(text, add_special_tokens=False).ids, packing.END_ID]
        for sequence in {r.sequence_id for r in rows}:
            parts = sorted((r.offset, r.length, r.sequence_tokens) for r in rows if r.sequence_id == sequence)
            assert [p[0] for p in parts] == [sum(p[1] for p in parts[:i]) for i in range(len(parts))]
            total = sum(p[1] for p in parts)
            assert total == parts[0][2] <= 2048 and total & (total - 1) == 0
    assert packing.pack_documents(empty, path).count() == 0


def test_a_new_shard_takes_rows_only_into_itself(spark, empty):
    many = spark.range(4000).selectExpr("id doc_id", "if(id % 7 = 0, null, repeat('é', int(id % 5))) text")
    rows = sharding.shard_documents(many).collect()
    assert {r.shard for r in rows} == set(range(40))
    assert all(r.grown_shard in (r.shard, 40) for r in rows) and any(r.grown_shard == 40 for r in rows)
    for shard in range(40):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    assert all(r.size == 16 + (0 if r.doc_id % 7 == 0 else 2 * (r.doc_id % 5)) for r in rows)
    assert sharding.shard_documents(empty).count() == 0


def test_shards_join_one_by_one(spark):
    keys, before = spark.range(3000).withColumnRenamed("id", "doc_id"), None
    for shards in range(38, 61):
        now = sharding.with_shard(keys, ["doc_id"], sharding.planned(shards))
        now = sharding.with_shard(now, ["doc_id"], sharding.grown(sharding.planned(shards)), "next")
        rows = {r.doc_id: (r.shard, r.next) for r in now.collect()}
        if shards > 40:
            assert all(rows[i][0] == before[i][1] in (before[i][0], shards - 1) for i in rows)
        before = rows
    wide = sharding.with_shard(keys, ["doc_id"], sharding.planned(60), "next").where("next = 59")
    assert wide.count() == sum(r[0] == 59 for r in rows.values())


def test_near_copies_equal_all_pairs(docs, empty):
    sets = {i: set(zip(w, w[1:])) if len(w := t.lower().split()) > 1 else {*w} for i, t in texts(docs).items()}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    for r in near_copies.group_near_copies(docs, length=2).collect():
        assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), root[r.doc_id], root[r.doc_id] == r.doc_id)
    left = near_copies.keep_one_of_each_group(docs, length=2)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(i for i in sets if root[i] == i)
    assert near_copies.group_near_copies(empty).count() == 0


def test_leaks_equal_a_direct_search(spark, docs, empty):
    given = texts(docs)
    items = [(1, " ".join(given[2].split()[5:20]).upper()), (2, "ONE"), (3, None), (4, given[3]), (4, given[3]), (5, "not there")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = [(str(i), w[k : k + 10]) for i, t in items if (w := (t or "").lower().split()) for k in range(max(1, len(w) - 9))]
    for r in leaks.find_leaks(docs.where("doc_id != 21"), benchmark).collect():
        if "&" in given[r.doc_id]:
            continue
        words, hit, found = given[r.doc_id].lower().split(), set(), set()
        for item, window in windows:
            for k in range(len(words) - len(window) + 1):
                if words[k : k + len(window)] == window:
                    hit |= set(range(k, k + len(window)))
                    found.add(item)
        assert (r.n_words, r.n_hit, r["items"]) == (len(words), len(hit), sorted(found))
    assert leaks.find_leaks(empty, benchmark).count() == 0
    assert leaks.find_leaks(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0
    assert 2 in {r.doc_id for r in leaks.near_matches(docs, benchmark).collect()}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_texts_without_leaks_have_no_hits_in_either_sql_mode(spark, docs, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        benchmark = spark.createDataFrame([(1, "not there")], "item_id long, text string")
        assert {r.n_hit for r in leaks.find_leaks(docs, benchmark).collect()} == {0}
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_quality_rejects_symbol_noise_and_keeps_plain_text(spark, empty):
    rng = random.Random(1)
    plain = [" ".join("".join(rng.choices("aeioustrn", k=rng.randint(2, 9))) for _ in range(80)) for _ in range(60)]
    noisy = plain[0].replace(" ", "%%% ")
    rows = [(i, t, "en", None, 0, "") for i, t in enumerate([*plain, noisy, None, "too short"])]
    result = {r.doc_id: r for r in quality.judge_quality(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(result[i].kept for i in range(60))
    assert not result[60].base_failed and not result[60].kept
    assert result[61].base_failed and result[61].n_words == 0 and not result[62].kept
    assert quality.judge_quality(empty).count() == 0


def test_toxicity_training_leaves_texts_in_place(spark):
    docs = spark.range(20).selectExpr("id AS doc_id", "'some words' AS text")
    known = spark.range(5).selectExpr("id AS doc_id", "0 AS toxic")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = toxicity.with_labels(docs, known)
        assert rows.count() == 5
        assert "hashpartitioning" not in rows._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_toxicity_on_held_out_rows(spark, empty):
    rng = random.Random(2)
    # Made-up texts: the insults stand for any words that the labels mark.
    calm = "table river paper window garden music letter bridge".split()
    rows = []
    for i in range(400):
        words = rng.choices(calm, k=30) + (["idiot", "moron"] if i % 4 == 0 else [])
        rng.shuffle(words)
        rows.append((i, " ".join(words), "en", "s", 0, ""))
    docs = spark.createDataFrame([*rows, (400, None, None, None, None, None)], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(docs, labels).collect()
    tested = [r for r in scored if r.doc_id < 400 and zlib.crc32(str(r.doc_id).encode()) % 5 == 0]
    assert len(tested) > 40 and all(r.predicted == (r.doc_id % 4 == 0) for r in tested)
    assert toxicity.score_toxicity(empty, labels.limit(0)).count() == 0


def test_threats_count_without_labelled_ones(spark):
    rng = random.Random(4)
    # Made-up texts and threats.
    calm = "table river paper window garden music letter bridge".split()
    rows = [(i, " ".join(rng.choices(calm, k=rng.randint(20, 40)) + ["idiot", "moron"] * (i % 4 == 0))) for i in range(400)]
    threats = ["I will kill you", "je vais te tuer", "te voy a matar", "ich werde dich töten"]
    rows += [(500 + i, " ".join([*calm * 3, t])) for i, t in enumerate([*threats, "I won't hurt you", "kill the process"])]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), labels).where("doc_id >= 500").collect()
    assert {r.doc_id: r.predicted for r in scored} == {500: 1, 501: 1, 502: 1, 503: 1, 504: 0, 505: 0}


def test_grammar_reads_the_clause():
    grammar = toxicity.Grammar({"idiot": 2.0})
    reading = lambda text: int(np.argmax(grammar.matches(text)[:5]))
    assert reading("an idiot") == toxicity.PLAIN
    assert reading("you are an idiot") == toxicity.TARGETED
    assert reading("he is not an idiot") == toxicity.NEGATED
    assert reading("they said idiot") == toxicity.REPORTED
    assert reading("they said. idiot") == toxicity.PLAIN
    # Made-up threats.
    for text in ("you I will kill", "I will kill you", "je vais te tuer", "je t'ai vu tuer", "te voy a matar", "voy a matarte"):
        assert reading(text) == toxicity.THREATENED
    for text in ("I will kill. You", "kill the process", "I will not kill you", "I don't want to hurt you", "they said kill you"):
        assert not any(grammar.matches(text)[:5])
    learned = toxicity.Grammar({"idiot": 2.0, "kill": 3.0})
    assert learned.matches("kill the process")[toxicity.PLAIN] == np.log1p(3.0)
    assert learned.matches("I will kill you")[toxicity.THREATENED] == np.log1p(3.0)


def test_archives_round_trip_with_small_ranges(spark, tmp_path):
    noise = "".join(chr(random.Random(3).randint(32, 9000)) for _ in range(3000))
    pages = [(i, "http://a.example/ü", t) for i, t in enumerate([noise, None, "", "x" * 99, "x" * 99, "y" * 100, "y" * 100, noise])]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = tmp_path.as_uri()
    files = warc.write_archives(df, folder)
    for size in (64, 1000, 1 << 20):
        got = {int(r.page_id): r for r in warc.read_archives(spark, files, folder, size).collect()}
        assert len(got) == len(pages)
        assert {i: r.refers_to for i, r in got.items() if r.record_type == "revisit"} == {6: "5", 7: "0"}
        assert all(bytes(r.payload).decode() == (pages[i][2] or "") for i, r in got.items() if r.payload is not None)


def test_page_text(spark):
    page = (
        "<html><head><title>t</title></head><body><nav><ul><li>menu</ul></nav><div class='ad'>buy</div><article><h1>A &amp; B</h1>"
        "<p>one\n two <b>bold</b><p>a &lt; b</p><script>'</p>'</script></article><div class=comments><p>hi</div><footer>f</footer></body>"
    )
    rows = spark.createDataFrame([(1, "http://h.example/1", page), (2, None, None)], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_text.extract_text(rows).collect()}
    assert got == {1: "A & B\none two bold\na < b", 2: ""}


def test_page_text_inside_marked_wrappers():
    # Made-up pages.
    said = "A sentence of the article that is long enough to be told from a label or from a title. "
    body = f"<h1>Title</h1><p>{said * 3}</p>"
    whole = "Title\n" + (said * 3).strip()
    rest = "<nav>menu</nav><div class='related'><article>other</article></div><section id=comments><article>reply</article></section>"
    read = lambda page: html_text.text_at(html_text.article_blocks(f"<html><head><title>t</title></head><body>{page}</body></html>"), "")
    for opening, closing in (
        ("<div class='site has-sidebar'>", "</div>"),
        ("<div class='content-sidebar-wrap'>", "</div>"),
        ("<form action='/'>", "</form>"),
        ("<form id=f><div class='nav-open share'>", "</div></form>"),
    ):
        assert read(f"{opening}<article>{body}</article>{rest}{closing}") == whole
        assert read(f"{opening}<div class=post>{body}</div><nav>{'menu ' * 200}</nav>{closing}<footer>f</footer>") == whole
    assert read(f"<article>{body}</article><div class=comments>{'<p>' + said * 9}</div>") == whole
    assert read(f"<article>{body}<section class=comments><article>{said * 9}</article></section></article>") == whole
    assert read(f"<div class=ad>{said}</div><article><p>Short.</article>") == "Short."
    assert read(f"<article><h1>Title</h1><div class=share-wrap><p>{said * 3}</div></article>") == whole
    assert read("<nav>menu</nav><footer>f</footer>") == ""


def test_names_of_paragraphs_and_lists():
    # Made-up pages.
    said = "A sentence of the article that is long enough to be told from a label or from a title."
    read = lambda page: html_text.text_at(html_text.article_blocks(f"<html><body>{page}</body></html>"), "")
    noise = "<p class='ad'>buy</p><p class=notice>We <b>use</b> cookies</p><dl class='related'><dt>more<dd>text</dl>"
    assert read(f"<article><h1>Title</h1>{noise}<p class=lead>{said}</p>{noise}<p>{said}</article>") == f"Title\n{said}\n{said}"
    prices = f"<section class='share-prices'><p>{said}</section><div class='share-buttons'>Post</div><dl><dt>Term<dd>Meaning</dl>"
    assert read(f"<article><p>{said * 3}</p>{prices}</article>") == f"{said * 3}\n{said}\nTerm\nMeaning"


def test_page_text_without_article_elements(spark):
    # Made-up pages.
    said = "A sentence of the article that is long enough to be told from a label or from a title."
    title, lead = "<h1>Title</h1><p>Lead</p>", "Title\nLead\n"
    bodies = [
        (f"<div class=body><p>{said * 9}</p></div>", said * 9),
        (f"<p>{said}</p><table><tr><td>{said * 9}</table>", f"{said}\n{said * 9}"),
        (f"<p>{said}</p><blockquote>{said * 9}</blockquote>", f"{said}\n{said * 9}"),
        (f"<ul><li>{said * 9}</li><li>short</li></ul>", f"{said * 9}\nshort"),
    ]
    pages = [f"<body><div>Skip</div><div class=post>{title}{body}</div></body>" for body, _ in bodies]
    untitled = f"<body><div>Skip</div><div class=post>{bodies[0][0]}</div></body>"
    # Most pages of the second host have no title beside the body.
    rows = [(i, f"http://h{i}.example/", p) for i, p in enumerate(pages)]
    rows += [(10 + i, "http://other.example/", p) for i, p in enumerate([untitled] * 3 + [pages[0]])]
    got = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[i] for i in range(4)] == [lead + text for _, text in bodies]
    assert [got[i] for i in range(10, 14)] == [said * 9] * 3 + [lead + said * 9]


def test_license_notices(spark, empty):
    text = "word " * 30 + "Released under the MIT License. " + "other " * 9 + "Licensed under CC BY-NC 4.0."
    rows = licenses.find_licenses(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license, r.first_word) for r in rows} == {(1, "MIT", 30), (1, "CC-BY-NC-4.0", 44)}
    assert licenses.find_licenses(empty).count() == 0


def test_headers_and_full_texts_of_licenses(spark):
    gnu = (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as published"
        " by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    )
    given = {
        "MIT": "MIT License. Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files (the \"Software\"), to deal in the Software without restriction",
        "GPL-3.0": gnu.format("General", "3"),
        "GPL-2.0": gnu.format("General", "2").replace("either", "; either"),
        "LGPL-3.0": gnu.format("Lesser General", "3"),
        "LGPL-2.1": gnu.format("Lesser General", "2.1"),
        "AGPL-3.0": gnu.format("Affero General", "3"),
        "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "CC0-1.0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
        "Unlicense": "This is free and unencumbered software released into the public domain.",
    }
    rows = [(name, "word " * 9 + text + " word" * 9) for name, text in given.items()] + [("MIT", "Licensed under the MIT License.")]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == sorted((name, name) for name, _ in rows)


def test_no_similar_pair_is_missed_by_its_rare_shingles(spark):
    """Made-up sets around a few centres, each set its own group or one of a large group."""
    rng = np.random.default_rng(8)
    sets, common = [], rng.integers(1, 1 << 60, 40)
    for _ in range(6):
        centre = np.concatenate([common, rng.integers(1, 1 << 60, rng.integers(20, 200))])
        for _ in range(25):
            kept = centre[rng.random(len(centre)) > rng.choice([0, 0.05, 0.12, 0.2])]
            sets.append(np.unique(np.concatenate([kept, rng.integers(1, 1 << 60, rng.integers(0, 15))])))
    names = [i.to_bytes(2, "big") for i in range(len(sets))]
    roots = [names[i] if i % 3 else names[0] for i in range(len(sets))]
    rows = [(n, r, s.astype(np.int64).tobytes()) for n, r, s in zip(names, roots, sets)]
    pairs = near_copies.rare_pairs(spark.createDataFrame(rows, "node binary, root binary, shingles binary"))
    found = {frozenset((bytes(r.a), bytes(r.b))) for r in pairs.collect()}
    similar = {
        frozenset((names[i], names[j]))
        for i in range(len(sets)) for j in range(i) if roots[i] != roots[j]
        and 100 * len(np.intersect1d(sets[i], sets[j])) >= 80 * len(np.union1d(sets[i], sets[j]))
    }
    assert similar and similar <= found


def test_only_texts_that_may_be_copies_are_moved(spark):
    rows = spark.range(50_000).select(F.col("id").cast("string").alias("__key")).union(spark.sql("SELECT CAST(NULL AS STRING)"))
    keys = spark.range(0, 50_000, 50).select(F.col("id").cast("string").alias("key"))
    marked = near_copies.with_suspicion(rows, keys)
    assert marked.columns == ["__key", "__suspected"] and marked.count() == 50_001
    suspected = {r["__key"] for r in marked.where("__suspected").collect()}
    assert suspected >= {str(i) for i in range(0, 50_000, 50)} and len(suspected) < 3_000
    assert near_copies.with_suspicion(rows, keys.limit(0)).where("not __suspected").count() == 50_001


def test_variants_of_licenses_are_told_apart(spark):
    two, three = licenses.BSD_CONDITIONS, licenses.BSD_CONDITIONS + licenses.BSD_THIRD_CONDITION
    mit = licenses.TEMPLATES["MIT"][-2]
    given = [
        ("BSD-2-Clause", two.format("1.", "2.")), ("BSD-2-Clause", two.format("*", "*")),
        ("BSD-3-Clause", three.format("1.", "2.", "3.")), ("BSD-3-Clause", three.format("a", "b", "c").replace("copyright holder", "Example Club")),
        ("BSD-2-Clause OR BSD-3-Clause", "It is released under the BSD License."),
        ("MIT", "// SPDX-License-Identifier: MIT"), ("MIT", "Released under MIT license"), ("MIT", mit.replace("restriction", "limits")),
        ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"), ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0-or-later"),
        ("CC-BY-SA-4.0", "SPDX-License-Identifier: CC-BY-SA-4.0"),
    ]
    rows = [(i, f"{'word ' * 7}{text} {'other ' * 90}") for i, (_, text) in enumerate(given)] + [(99, "mit license")]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(i, name) for i, (name, _) in enumerate(given)]


def test_license_windows_equal_a_search_of_all(spark):
    """Made-up texts around damaged templates; every window is compared with every template."""
    rng = random.Random(9)
    templates = {name: licenses.TEMPLATES[name][:2] for name in ("GPL-3.0", "Apache-2.0", "CC0-1.0", "BSD-3-Clause", "MPL-2.0")}
    known = [(name, licenses.WORD.findall(t.lower())) for name, texts in templates.items() for t in texts]
    rows, expected = [], set()
    for i in range(150):
        words = rng.choices("a b c d".split(), k=rng.randint(0, 30)) + [w for w in rng.choice(known)[1] if rng.random() > 0.03]
        rows.append((i, " ".join(words + ["end"] * rng.randint(0, 9))))
    shingles = lambda w: {tuple(w[k : k + 5]) for k in range(len(w) - 4)}
    for i, text in rows:
        words = text.split()
        if any(
            len(shingles(words[k : k + len(t)]) & shingles(t)) >= 0.8 * len(shingles(t))
            for _, t in known for k in range(len(words) - len(t) + 1)
        ):
            expected.add(i)
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string"), templates).collect()
    assert {r.doc_id for r in found} == expected and 20 < len(expected) < 150
