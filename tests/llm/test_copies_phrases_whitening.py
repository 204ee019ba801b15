"""Exact copies, frequent phrases and whitening over small made-up rows, against plain versions."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from starforge.llm import copies, phrases, whitening

# Made-up texts: odd white space and marks, characters of several bytes, copies that differ in case or only at their end.
LONG = "Lorem, ipsum dolor. " * 4000
TEXTS = [None, "", " ", "Same", "same", "SAME", "sAme ", "É", "é", "漢字 🙂", LONG, LONG.upper(), LONG + "x", "a\tb  c;d\x0bé", "x" * 64, "X" * 64, "x" * 65, "﻿a"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Odd texts with repeated rows, a missing id and columns named like those that operators add."""
    rows = [(i, text, ["en", None, "und"][i % 3], i, "clash", None) for i, text in enumerate(TEXTS)]
    rows += [(3, "Same", "en", None, None, None), (None, "same", "en", None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n long, block string, chunk string")


def plain_copies(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    return sorted((
        (doc_id, max((i for i in ids if i is not None), default=None), len(ids), hashlib.sha256(text).hexdigest())
        for text, ids in groups.items() for doc_id in ids
    ), key=repr)


@pytest.mark.parametrize("first", [1, 64])
def test_exact_copies_are_those_with_equal_bytes(spark, odd_docs, first):
    got = copies.exact_copies(odd_docs, first).collect()
    rows = [(r.doc_id, r.text) for r in odd_docs.collect()]
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got), key=repr) == plain_copies(rows)
    assert all(r.kept == (r.doc_id == r.keep_id) for r in got)


def test_groups_joined_by_shuffle_are_found_too(odd_docs, monkeypatch):
    expected = sorted(map(repr, copies.exact_copies(odd_docs).collect()))
    monkeypatch.setattr(copies, "FREQUENT", 1)
    assert sorted(map(repr, copies.exact_copies(odd_docs).collect())) == expected


def plain_collocations(rows, longest, least, top):
    words, found, out = Counter(), defaultdict(Counter), []
    for lang, text in rows:
        lang, text = "und" if lang is None else lang, (text or "").translate({c: c + 32 for c in range(65, 91)})
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            run = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(run)
            found[lang].update(tuple(run[i : i + k]) for k in range(1, longest + 1) for i in range(len(run) - k + 1))
    for lang, counts in found.items():
        candidates = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and a >= counts[p[i:j]]}
        scored = []
        for p, a in candidates.items():
            if p not in inside:
                score, _, left, right = min((1000 * a * words[lang] // (counts[p[:k]] * counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i, p.decode(), -a, left, right, words[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def test_collocations_match_counting_every_phrase(spark, odd_docs, monkeypatch):
    rand = random.Random(5)
    vocabulary = ["of", "the", "Of", "new", "york", "city", "é", "漢", "a", "a"]
    rows = [(rand.choice(["en", "de", None]), "".join(rand.choice(vocabulary) + rand.choice([" ", " ", "\t ", " ", ", ", ".\n"]) for _ in range(80))) for _ in range(60)]
    docs = spark.createDataFrame(rows, "lang string, text string").unionByName(odd_docs.select("lang", "text"))
    monkeypatch.setattr(phrases, "CHUNK", 1000)
    for longest, least, top in [(5, 3, 40), (2, 10, 2000), (3, 10**6, 5)]:
        got = phrases.collocations(docs, longest, least, top).collect()
        assert sorted(map(tuple, got)) == plain_collocations([(r.lang, r.text) for r in docs.collect()], longest, least, top)
    assert phrases.collocations(odd_docs, least=2).count() > 0


def test_phrases_of_a_chunk_are_counted_in_small_parts():
    words = [f"w{i}" for i in range(6400)]
    rows = phrases.chunk_of(0, "en", [" ".join(words).encode()], 64)
    lists = rows["word"].to_pylist()
    assert sorted(word for part in lists for word in part) == sorted(words) and max(map(len, lists)) < 200
    # Every word is frequent, with its place in the chunk as its id, so each two neighbours are joined.
    found = pa.table({"code": [list(range(6400))], "id": [list(range(1, 6401))]})
    pairs = phrases.join_next(rows.slice(0, 1), found, 64)
    sizes = [len(part) for part in pairs["second"].to_pylist()]
    assert sum(sizes) == 6399 and max(sizes) < 200


@pytest.mark.parametrize("codes", [[], [-1], [0, -1, 255, 65534, 65535, 2**31 - 2]])
def test_packed_codes_come_back(codes):
    assert phrases.unpack(phrases.pack(np.array(codes, dtype=np.int32))).tolist() == codes


def test_scores_are_exact_past_64_bits(spark):
    n, a = 10**13, 10**12 + 7
    row = spark.createDataFrame([(a, n, [a + 1], [a + 2])], "a long, n long, heads array<long>, tails array<long>")
    assert row.selectExpr(phrases._CUTS).first()[0][0].score == 1000 * a * n // ((a + 1) * (a + 2))


def test_rank_one_changes_keep_the_decomposition():
    rand = np.random.default_rng(2)
    values, vectors, matrix = np.zeros(6), np.eye(6), np.zeros((6, 6))
    for step in range(50):
        change = np.eye(6)[step % 6] if step % 4 == 0 else rand.standard_normal(6) * (rand.random(6) < 0.7)
        values, vectors = whitening.rank_one_change(values, vectors, change, step / 9)
        matrix += step / 9 * np.outer(change, change)
    assert np.allclose(vectors * values @ vectors.T, matrix, atol=1e-5 * values[-1])
    assert np.allclose(vectors.T @ vectors, np.eye(6), atol=1e-12)


def test_whitened_vectors_match_a_plain_decomposition(spark):
    rand = np.random.default_rng(4)
    sound = (rand.standard_normal((300, 8)) @ rand.standard_normal((8, 8)) * 3 + 5).tolist()
    sound += sound[:5]
    # Made-up rows that don't count: missing, empty, incomplete, not finite and too short vectors.
    odd = [None, [], [None] * 8, [float("nan")] * 8, [float("inf")] * 8, [1.0] * 7]
    rows = [(i % 290, vector, 1, "clash") for i, vector in enumerate(sound + odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, n int, component string").repartition(7)
    got = whitening.whiten(table, 3).toPandas()
    x = np.floor(64 * np.array(sound)).astype(int)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    white = (x - x.mean(0)) @ vectors[:, :-4:-1] / np.sqrt(values[:-4:-1])
    assert len(got) == 3 * len(sound) and set(got.n) == {len(sound)} and got.identity_error.max() < 1e-10
    for component in (1, 2, 3):
        part = got[got.component == component]
        assert np.allclose(np.sort(np.abs(part.whitened)), np.sort(np.abs(white[:, component - 1])), atol=1e-8)
        assert np.allclose(part.explained, values[-component] / values.sum())
        assert sorted(part.deviation) == sorted(((len(x) * x - x.sum(0)) ** 2).sum(1))


def test_flat_directions_have_no_component(spark):
    table = spark.createDataFrame([(i, [float(i), 2.0 * i, 7.0]) for i in range(20)], "vec_id long, embedding array<double>")
    assert {r.component for r in whitening.whiten(table).collect()} == {1}
    assert whitening.whiten(table.where("vec_id = 3")).collect() == []


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert copies.exact_copies(docs).collect() == [] and phrases.collocations(docs).collect() == []
    assert whitening.whiten(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []
