"""The corpus operators over small made-up rows: results worked out plainly, and odd input."""

import base64
import hashlib
import random
import re
import textwrap

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from starforge.llm import html_text, language, licenses, packing, pieces, quality, simhash, sketches, vectors, warc
from starforge.llm.byte_bpe import ByteBpe, tokenizer_file

# Made-up texts: odd white space, no words, characters of several bytes, repeats, a NULL.
ODD_TEXTS = [None, "", " ", "One", "a  b   c \n d", "été 漢字 🙂 ß", "x" * 3000, "same text here " * 400, "<|endoftext|> it's", "1 2\t\n 3", "同じ"]


def sentences(seed: int, count: int, length: int = 60) -> list[str]:
    """Made-up texts of random words."""
    rand = random.Random(seed)
    words = ["".join(rand.choices("abcdefgh", k=rand.randint(2, 7))) for _ in range(400)]
    return [" ".join(rand.choices(words, k=length)) for _ in range(count)]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Odd texts with repeated rows and columns named like those that operators add."""
    rows = [(i, text, "clash", 0.5) for i, text in enumerate(ODD_TEXTS)] + [(3, "One", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, score double")


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string")


def plain_simhash(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_comparing_all_pairs(spark, odd_docs):
    texts = sentences(1, 20, 200)
    rows = [(100 + 10 * i + j, text + " tail" * (j % 3)) for i, text in enumerate(texts) for j in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").unionByName(odd_docs.select("doc_id", "text"))
    prints = {row.doc_id: plain_simhash(row.text) for row in docs.collect()}
    group = {doc: doc for doc in prints}
    for _ in prints:
        group = {a: min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2) for a in prints}
    got = simhash.simhash_components(docs).collect()
    assert len(got) == docs.count()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {d: (f"{prints[d]:016x}", group[d]) for d in prints}


def test_trie_join_finds_exactly_the_close_pairs():
    rand = np.random.default_rng(3)
    centres = rand.integers(0, 1 << 63, 12, dtype=np.uint64)
    flips = [np.uint64(0), *(np.uint64(1) << rand.integers(0, 64, 30).astype(np.uint64))]
    values = np.unique([c ^ a ^ b for c in centres for a, b in zip(flips, flips[::-1])])
    for distance in (0, 1, 2, 3):
        a, b = simhash.trie_pairs(values, np.array([0]), distance)
        near = {(i, j) for i in range(len(values)) for j in range(i + 1, len(values)) if (int(values[i]) ^ int(values[j])).bit_count() <= distance}
        assert {tuple(sorted(p)) for p in zip(a.tolist(), b.tolist())} == near and len(a) == len(near)
        masks = simhash.block_masks(distance)
        assert all(any((int(values[i]) ^ int(values[j])) & m == 0 for m in masks) for i, j in near)


def test_empty_tables_give_empty_results(spark, no_docs):
    assert simhash.simhash_components(no_docs).collect() == []
    assert packing.pack_documents(no_docs, tokenizer_file("byte_bpe_50k.json")).collect() == []
    assert language.identify_languages(no_docs, language.learn_languages(no_docs)).collect() == []
    assert sketches.compare_neighbours(no_docs).collect() == []
    assert licenses.scan_licenses(no_docs).collect() == []
    assert vectors.vector_components(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).collect() == []
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert html_text.extract_pages(pages).collect() == []


def test_ids_match_the_tokenizers_library():
    from tokenizers import Tokenizer

    path = tokenizer_file("byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    with open(path, "rb") as file:
        mine = ByteBpe(file.read())
    for text in [t or "" for t in ODD_TEXTS] + ["a \n b", "\n a", " a", "we'll  go ", "x\t \t y", "a <|endoftext|>", "<|endoftext|><|endoftext|> b  c<|endoftext|"]:
        assert np.frombuffer(mine.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, text


def test_packed_pieces_fill_sequences_without_gaps(spark, odd_docs):
    got = packing.pack_documents(odd_docs, tokenizer_file("byte_bpe_50k.json"), capacity=64, with_ids=True).collect()
    sequences, documents = {}, {}
    for r in got:
        assert len(r.ids) == r.length <= 64
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        documents.setdefault(r.doc_id, []).append((r.piece, r.start, r.length, r.ids))
    for parts in sequences.values():
        ends = [0]
        for offset, length in sorted(parts):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 64
    assert len(sequences) <= -(-sum(r.length for r in got) // 64) + 1
    assert set(documents) == set(range(len(ODD_TEXTS)))
    long = sorted(documents[7])
    assert [p[2] for p in long[1:]] == [64] * (len(long) - 1) and long[-1][3][-1] == packing.END


def test_packing_stays_near_the_fewest_sequences():
    lengths = sorted(np.random.default_rng(5).integers(1, 2049, 3000).tolist(), reverse=True)
    bins, offsets = packing.pack(lengths)
    assert max(o + n for o, n in zip(offsets, lengths)) <= 2048
    assert len(set(bins)) <= 1.02 * sum(lengths) / 2048 + 1


def test_pieces_match_the_sentencepiece_library(spark, odd_docs):
    import sentencepiece

    path = tokenizer_file("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    vocabulary = pieces.read_vocabulary(path)
    got = pieces.encode_documents(odd_docs, vocabulary).collect()
    for row in got:
        assert row.ids == model.encode(ODD_TEXTS[row.doc_id] or "") and row.restored
    best = pieces.Encoder(pieces.Vocabulary((("a", -2.0, 1), ("b", -2.0, 2), ("ab", -5.0, 3), ("ba", -1.0, 4)), (), 0, False))
    assert np.frombuffer(best.encode_unit("aba"), np.int32).tolist() == [1, 4]
    assert np.frombuffer(best.encode_unit("a?ba"), np.int32).tolist() == [1, 0, 4]


def test_vector_groups_match_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vectors, "CELL", 32)
    monkeypatch.setattr(vectors, "LARGEST", 60)
    rand = np.random.default_rng(2)
    centres = rand.standard_normal((30, 16))
    rows = [(i, (centres[i % 30] + rand.normal(0, 0.12, 16)).tolist(), i % 30 % 2) for i in range(300)]
    rows += [(300 + i, centres[0].tolist(), 0) for i in range(80)]  # a crowd of copies
    odd = [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, rows[0][1], None), (904, [], 0), (905, [None] * 16, 0), (906, [1.0], 0)]
    got = {r.vec_id: r for r in vectors.vector_components(spark.createDataFrame(rows + odd + rows[:5], "vec_id long, embedding array<double>, label int")).collect()}
    units = np.array([r[1] for r in rows]) / np.linalg.norm([r[1] for r in rows], axis=1)[:, None]
    labels = np.array([r[2] for r in rows])
    near = (units @ units.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    assert near.sum() > 6000
    assert [got[r[0]].n_links for r in rows] == near.sum(axis=1).tolist()
    group = np.arange(len(rows))
    for _ in rows:
        group = np.minimum(group, np.where(near, group, len(rows)).min(axis=1))
    assert [got[r[0]].component_id for r in rows] == [rows[g][0] for g in group]
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(900, 907))


def test_equal_vectors_are_compared_once(spark):
    rand = np.random.default_rng(4)
    near = (np.ones(8) + rand.normal(0, 0.01, 8)).tolist()
    # A crowd of copies under a label in text, one vector near them, and the same vector under another label.
    crowd = spark.range(100_000).select(F.col("id").alias("vec_id"), F.array_repeat(F.lit(1.0), 8).alias("embedding"), F.lit("a").alias("label"))
    few = spark.createDataFrame([(100_000, near, "a"), (100_001, near, "b"), (100_002, near, None)], "vec_id long, embedding array<double>, label string")
    rows = crowd.unionByName(few).withColumns({"alike": F.lit("clash"), "copies": F.lit(7), "links": F.lit(None).cast("int")})
    got = vectors.vector_components(rows).groupBy("n_links", "component_id").agg(F.count("vec_id"), F.count_if("kept")).collect()
    assert sorted(tuple(r) for r in got) == [(0, 100_001, 1, 1), (0, 100_002, 1, 1), (100_000, 0, 100_001, 1)]


def test_archives_give_back_every_page(spark, tmp_path):
    html = ["<p>one</p>", "", None, "<p>one</p>", "<p>été</p>" * 5000, "<p>one</p>"]
    pages = spark.createDataFrame([(i, f"http://a.example/{i}\r\nx" if i else None, h) for i, h in enumerate(html)], "page_id long, url string, html string")
    archives = warc.archive_pages(pages, str(tmp_path / "warc"))
    got = {r.page_id: r for r in warc.read_archives(archives, with_html=True).collect()}
    assert {i: r.refers_to for i, r in got.items()} == {0: 5, 1: 2, 2: None, 3: 5, 4: None, 5: None}
    for i, r in got.items():
        payload = (html[i] or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert r.html == (payload.decode() if r.record_type == "response" else None)
    apart = warc.read_archives(warc.archive_pages(pages, str(tmp_path / "apart"), least_bytes=10)).collect()
    assert {r.page_id for r in apart if r.record_type == "revisit"} == {0, 3}


def test_main_text_leaves_page_furniture_out(spark):
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body>
    <nav><ul><li><a href="/a">Home</a></li></ul></nav><div class="ad">Buy this thing today, it is good.</div>
    <article><h1>Fish &amp; chips</h1><p>Some <b>bold   text
    <a href="x>y">here</a>.<br><p>Short.</p><section class="comments"><p>What a good read, thank you for it all.</p></section></article>
    <form><p>Your mail address</p></form><footer>&copy; someone</footer>"""  # made up for this test
    rows = [(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "no tags at all"), (5, "u", "<article><p>cut &am"), (5, "u", "<article><p>cut &am")]
    got = html_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    texts = {r.page_id: r.text for r in got}
    assert len(got) == 6 and all(r.n_chars == len(r.text) for r in got)
    assert texts[1] == "Fish & chips\n\nSome bold text here.\n\nShort."
    assert texts[2] == texts[3] == "" and texts[5] == "cut &am"


def test_names_of_the_layout_leave_the_article_in():
    tree = html_text.grow(*html_text.labelled_blocks())
    story = "The boats came in early that day, and the whole town went down to the harbour to see what they had caught. " * 3
    article, text = f"<h1>Fresh fish</h1><p>{story}</p><p>{story}</p>", "\n\n".join(["Fresh fish", story.strip(), story.strip()])
    for start in ('<div class="content has-sidebar">', '<div class="no-sidebar"><div id="content">', '<div class="content sidebar-right">', "<div class='sidebar-wrap'><article>",
                  "<div class=search-page><main>", '<main><div class="widget-wrap"><article class="post tag-social">', '<form id="form1"><main>'):
        assert html_text.main_text(f"<body>{start}{article}", tree) == text, start
    assert html_text.main_text(f'<article><div class="entry-header"><h1>Fresh fish</h1></div><p>{story}</p><p>{story}</p></article>', tree) == text
    for after in ('<div class="comments"><article class="comment-body"><p>{}</p></article></div>', '<div class="sidebar"><article><p>{}</p></article></div>',
                  '<div class="site-footer"><p>{}</p></div>', '<aside><article><p>{}</p></article></aside>'):
        assert html_text.main_text(f"<main><article>{article}</article></main>{after.format(story)}", tree) == text, after


def test_names_are_a_hint_and_no_verdict():
    tree = html_text.grow(*html_text.labelled_blocks())
    story = "The boats came in early that day, and the whole town went down to the harbour to see what they had caught. " * 3
    article, text = f"<h1>Fresh fish</h1><p>{story}</p><p>{story}</p>", "\n\n".join(["Fresh fish", story.strip(), story.strip()])
    for name in ("share-price", "social-history", "notice-text", "promo", "search"):
        assert html_text.main_text(f'<ul><li><a href="/">Home</a></ul><div class="{name}">{article}</div>', tree) == text, name
    # Furniture of made-up pages: unnamed cookie notices, reader comments under several names, footers.
    for rest in ("<div><p>We use cookies to give you the best experience. By going on you accept this.</p></div>", f'<div class="reader-responses"><p>{story}</p></div>',
                 f'<div id="comment-list"><div class="comment-body"><p>{story}</p></div></div>', f"<div class=related-posts><p>{story}</p></div>", '<div class="share-buttons">Share it</div>'):
        assert html_text.main_text(f"<body><article>{article}</article>{rest}", tree) == text, rest
        assert html_text.main_text(f"<body><div class=content>{article}</div>{rest}", tree) == text, rest
    assert html_text.main_text("<nav><a href=/>Home</a></nav><div class=ad>Buy this thing today, it is good.</div><footer>Someone</footer>", tree) == ""
    assert html_text.main_text("<article><p>Bake the cookies until golden; most people agree that they taste best warm.</p></article>", tree).startswith("Bake")


def test_hidden_elements_end_where_they_should():
    tree = html_text.grow(*html_text.labelled_blocks())
    for hidden in ('<svg class="icon" />', "<math/>", "<button>Menu", "<select><option>One<option>Two", "<video src=a>", "<svg><path d='M0'/>", "<svg><title/><style/></svg>",
                   "<svg><svg></svg>inner</svg>", "<button>Menu</button>", "<script>'<p>'</script >", "<noscript><p>Turn it on</p></noscript>"):
        page = f"<article><p>Before it.</p>{hidden}<p>After <button>Go</button>it.</p><svg></svg></article>"
        assert html_text.main_text(page, tree) == "Before it.\n\nAfter it.", hidden
    assert html_text.main_text("<article><p>Before it.<script>var a = '<p>never closed</p>'", tree) == "Before it."


def test_fingerprints_tell_how_much_is_shared(spark, odd_docs):
    texts = sentences(4, 6, 900)
    rows = [(10 * i, text) for i, text in enumerate([*texts, texts[0], None, "two words"])]
    got = {r.doc_id: r for r in sketches.compare_neighbours(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for (key, text), (_, after) in zip(rows, rows[1:] + rows[:1]):
        text, after = text or "", after or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert (got[key].n_chars, got[key].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
    assert got[0].fingerprint == got[60].fingerprint
    assert all(0.3 < got[10 * i].near_edited < 0.7 and got[10 * i].near_next < 0.1 for i in range(5))
    assert sketches.compare_neighbours(odd_docs).count() == odd_docs.count()
    a, b = (sketches.sketch(text) for text in texts[:2])
    both = sketches.merge(a, b)
    assert sketches.contained(a, both) == 1 and set(both) == set(a) | set(b)


def test_short_texts_are_found_inside_long_ones():
    long = sentences(6, 1, 3000)[0]
    words, whole = long.split(), sketches.sketch(long)
    for length in (2, 3, 5, 8, 12, 40):
        for at in range(0, 2900, 97):
            assert sketches.contained(sketches.sketch(" ".join(words[at : at + length])), whole) == 1
    for text in sentences(7, 50, 20):
        edited = " ".join([*text.split()[:10], *words[:10]])
        assert 0.4 < sketches.contained(sketches.sketch(text), sketches.sketch(edited)) < 0.6


def test_texts_without_spaces_are_compared_by_character():
    rand = random.Random(8)
    first, second = ("".join(chr(rand.randint(0x4E00, 0x9000)) for _ in range(400)) for _ in range(2))
    assert 0.45 < sketches.contained(sketches.sketch(first), sketches.sketch(first[:200] + second[:200])) < 0.55


def test_licenses_are_found_however_lines_are_wrapped():
    text = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
            'files (the "Software"), to deal in the Software without restriction, including the rights to use it.')
    rest = ("The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
            'The software is provided "as is", without warranty of any kind, express or implied.')
    for width in (8, 12, 20, 60, 500):
        wrapped = "\n\n".join("\n".join(textwrap.wrap(part, width, break_long_words=False)) for part in (text, *rest))
        assert [one.license for one in licenses.find_licenses(wrapped)] == ["MIT"], width


def test_licenses_are_found_where_they_stand(spark):
    grant = ("Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation "
             "files (the \"Software\"), to deal\nin the Software without restriction, including the rights to use it.\n\n"
             "The above copyright notice and this permission notice shall be included in all\ncopies or substantial portions of the Software.\n\n"
             "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR\nIMPLIED.")
    rows = [(1, "Some text\nLicensed under the Apache License, Version 2.0.\nMore."), (2, grant), (3, None), (4, "A licence to print money."),
            (5, "This work is licensed under CC BY-NC 4.0. All rights reserved.")]
    got = [(r.doc_id, r.license, r.start, r.end) for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert [g[:2] for g in got] == [(1, "Apache-2.0"), (2, "MIT"), (5, "CC-BY-NC-4.0"), (5, "proprietary")]
    assert rows[0][1][got[0][2] : got[0][3]] == "Licensed under the Apache License, Version 2.0."


def test_every_known_sentence_is_found_in_each_wording():
    single = {rule[0]: name for name, rule in reversed(licenses.RULES) if len(rule) == 1}
    for sentence, name in ((text, name) for name in single for text in licenses.SENTENCES[name]):
        wordings = [sentence]
        if sentence.startswith("licensed under "):
            verbs = ("released", "distributed", "made available", "provided", "published", "licensed", "licensed to you")
            wordings = [f"{who}{verb} under {sentence[15:]}" for who in ("", "This software is ", "The data files are ") for verb in verbs]
        for wording in wordings:
            for text in (wording, "\n".join(wording.rsplit(" ", 1))):
                assert [one.license for one in licenses.find_licenses(f"Some text.\n{text}.\n\nMore.")] == [single[name]], text


def test_everyday_notices_are_recognised():
    for text, name in (
        ("This project is licensed under the MIT License - see the LICENSE file for details.", "MIT"),
        ("This project is licensed under the\nMIT License - see the LICENSE\nfile for details.", "MIT"),
        ("Licensed under GPLv3.", "GPL-3.0"), ("Our code is released under the GPL v2+", "GPL-2.0-or-later"),
        ("licensed under the Apache License 2.0", "Apache-2.0"), ("Licensed under the Apache Licence, v2.0 (see below)", "Apache-2.0"),
        ("SPDX-License-Identifier: GPL-2.0-or-later", "GPL-2.0-or-later"), ("// SPDX-License-Identifier: MIT", "MIT"),
        ("CC BY-SA 3.0", "CC-BY-SA-3.0"), ("Except where noted, content on this site is licensed under a Creative Commons Attribution-ShareAlike 2.5 Generic License.", "CC-BY-SA-2.5"),
        ("The source code is available under the terms of the GNU Lesser General Public License, version 3 or any later version.", "LGPL-3.0-or-later"),
        ("License: BSD 3-Clause", "BSD-3-Clause"), ("MIT License", "MIT"), ("MIT licensed", "MIT"), ("This work is published under the Mozilla Public License 1.1.", "MPL-1.1"),
    ):
        for around in ("{}", "Some words before it.\n\n{}\n\nMore text follows here.", "Read me first. {}"):
            assert [one.license for one in licenses.find_licenses(around.format(text))] == [name], around.format(text)
    for text in ("Many projects are licensed under the GPL.", "The MIT License was written in the 1980s.", "If your code is licensed under the GPL, you must share it.",
                 "Wir fahren mit dem Rad.", "Linux was released under the GNU GPL in 1992.", "She got her licence to drive.", "MIT", "We compared the Apache License 2.0 with others."):
        assert licenses.find_licenses(text) == [], text


def test_sentences_far_apart_make_no_rule():
    first, second = ("This program is free software;", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
                     "the Free Software Foundation; either version 2 of the License, or (at your option) any later version.")
    assert [one.license for one in licenses.find_licenses(f"{first} {second}")] == ["GPL-2.0-or-later"]
    assert licenses.find_licenses(f"{first} {'Other words. ' * 3000}{second}") == []


def test_gnu_file_headers_name_their_licence():
    for what, kind, mark, version, name in (
        ("program", "", ";", "2", "GPL-2.0-or-later"), ("program", "", ":", "3", "GPL-3.0-or-later"), ("library", "Lesser ", ";", "2.1", "LGPL-2.1-or-later"),
        ("program", "Lesser ", ":", "3", "LGPL-3.0-or-later"), ("program", "Affero ", ":", "3", "AGPL-3.0-or-later"),
    ):
        header = (f" * This {what} is free software{mark} you can redistribute it and/or\n * modify it under the terms of the GNU {kind}General Public\n"
                  f" * License as published by the Free Software Foundation{mark.replace(':', ',')} either\n * version {version} of the License, or (at your option) any later version.\n *\n")
        assert [one.license for one in licenses.find_licenses(f"/*\n{header} * It comes without warranty.\n */")] == [name]
    assert [one.license for one in licenses.find_licenses("Released under the GNU Lesser General Public License, version 2.1.")] == ["LGPL-2.1"]


def test_held_out_documents_get_the_right_labels(spark, sf01):
    docs, labels = spark.read.parquet(f"{sf01}/documents.parquet"), spark.read.parquet(f"{sf01}/labels.parquet")
    scored = quality.run_score_quality(spark, sf01).join(labels, "doc_id")
    assert scored.where("held_out AND predicted = quality").count() >= 0.95 * scored.where("held_out").count()
    named = language.run_identify_languages(spark, sf01).join(docs.select("doc_id", "lang"), "doc_id")
    assert named.where("held_out AND lang = lang_pred").count() >= 0.95 * named.where("held_out").count()


def test_odd_texts_get_defined_scores_and_languages(spark, odd_docs):
    dictionaries = {"aa": " ".join(sentences(1, 9)).encode(), "bb": " ".join(sentences(2, 9)).encode()}
    got = {r.doc_id: r for r in language.identify_languages(odd_docs, dictionaries).collect()}
    assert {i for i, r in got.items() if r.lang_pred == language.UNKNOWN} == {0, 1, 2, 9}
    assert not any(got[i].accepted for i in (0, 1, 2, 9))
    # Made-up texts of each length: one of a known language is accepted, one that fits both as well or as badly isn't.
    known, other = sentences(1, 9)[3], "zzyx wvut 9876 zzyx"
    texts = odd_docs.sparkSession.createDataFrame([(1, known[:60]), (2, known * 9), (3, other), (4, "9 é " * 300)], "doc_id long, text string")
    assert {r.doc_id: r.accepted for r in language.identify_languages(texts, dictionaries).collect()} == {1: True, 2: True, 3: False, 4: False}
    model = quality.train(["good words", "bad bad"], [1, 0])
    scores = [r[0] for r in odd_docs.select(quality.quality_of(odd_docs.text, model)).collect()]
    assert len(scores) == odd_docs.count() and all(0 <= s <= 1 for s in scores)
