"""License findings, periodic runs and spelling variants against brute force on small rows."""

import random
import re

import pytest
from pyspark.sql import functions as F

from starforge.llm import license_scan, periodic_runs, spelling_variants


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null, empty, blank, repeated and very long texts, with extra columns of clashing names."""
    rnd = random.Random(4)
    long = " ".join(rnd.choice("alpha beta gamma delta epsilon".split()) for _ in range(40_000))
    rows = [(1, None, "x", 1), (2, "", None, None), (3, " \n\t ", "x", 2), (4, long, "x", 3), (5, "one two", "x", 4),
            (5, "one two", "x", 4), (6, "é ß 😀 " * 30, "x", 5)]
    return spark.createDataFrame(rows, "doc_id long, text string, word string, n int").select(
        "*", F.lit("x").alias("runs"), F.lit("x").alias("licenses"), F.lit("x").alias("collapsed"), F.lit("x").alias("key"))


def labels(text):
    return [f["label"] for f in license_scan.license_findings(text.lower())[1] if not f["family"]]


def test_licenses_by_name_sentence_and_declaration():
    assert labels("SPDX-License-Identifier: GPL-3.0-or-later") == ["gpl-3.0"]
    assert labels("Licensed under the\n * Apache License, Version 2.0") == ["apache-2.0"]
    assert labels("CC BY-NC-SA 4.0, also Creative Commons Attribution 3.0") == ["cc-by-nc-sa-4.0", "cc-by-3.0"]
    assert labels("Permission is hereby granted, free of charge, to any person obtaining a copy") == ["mit"]
    assert labels("apache helicopters, a license to drive, examples") == []


def test_licenses_keep_outermost_findings():
    found = [(0, 9, "a", 0.6), (2, 5, "b", 0.6), (2, 5, "c", 0.9), (4, 12, "d", 0.6), (4, 12, "e", 0.6)]
    assert license_scan.outermost(found) == [(0, 9, "a", 0.6), (2, 5, "c", 0.9), (4, 12, "d", 0.6)]
    rnd = random.Random(1)
    for _ in range(200):
        found = [(s := rnd.randint(0, 20), s + rnd.randint(1, 9), rnd.choice("ab"), rnd.choice([0.5, 0.9])) for _ in range(12)]
        inside = lambda f, g: g[0] <= f[0] and f[1] <= g[1] and g[3] >= f[3] and (
            (g[0], g[1]) != (f[0], f[1]) or (-g[3], g[2]) < (-f[3], f[2]))
        assert license_scan.outermost(found) == sorted(
            {f for f in found if not any(inside(f, g) for g in found)}, key=lambda f: (f[0], -f[1], -f[3], f[2]))


def test_license_families_against_word_search(spark, odd_docs):
    rnd = random.Random(2)
    parts = "GNU General Public License. Apache licensed CC BY-NC by MIT ß mit. cc,by".split(" ")
    rows = [(i, " ".join(rnd.choice(parts) for _ in range(60))) for i in range(60)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    for r in license_scan.find_licenses(df).collect():
        words = re.findall(r"[^\x00-/:-`{-\x7f]+", rows[r.doc_id][1].lower())
        expected = sorted(
            (i, label) for phrase, label in license_scan.FAMILIES.items() for i in range(len(words))
            if words[i:i + len(phrase.split())] == phrase.split()
        )
        assert r.n_words == len(words)
        assert sorted((x.start, x.label) for x in r.licenses if x.family) == expected
    odd = license_scan.find_licenses(odd_docs)
    assert odd.columns == ["doc_id", "n_words", "licenses"] and odd.count() == 7
    assert odd.where(F.size("licenses") > 0).isEmpty() and license_scan.find_licenses(odd_docs.limit(0)).isEmpty()


def every_run(words, least):
    """All runs, by trying every stretch."""
    n, out = len(words), set()
    for s in range(n):
        for e in range(s + least, n + 1):
            x = words[s:e]
            q = next((q for q in range(1, len(x) // 2 + 1) if x[q:] == x[:-q]), None)
            if q and (s == 0 or words[s - 1] != words[s - 1 + q]) and (e == n or words[e] != words[e - q]):
                out.add((s, e - s, q))
    return sorted(out)


def test_runs_against_every_stretch():
    rnd = random.Random(5)
    for _ in range(600):
        words = [rnd.choice("abc"[:rnd.randint(1, 3)]) for _ in range(rnd.randint(0, 30))]
        if words and rnd.random() < 0.5:
            start, period = rnd.randrange(len(words)), rnd.randint(1, 6)
            words = [w if i < start + period else words[start + (i - start) % period] for i, w in enumerate(words)]
        for least in (2, 3, 5, 12):
            runs = periodic_runs.periodic_runs(words, least)
            assert runs == every_run(words, least)
            repeated = {i for s, length, q in runs for i in range(s + q, s + length)}
            assert periodic_runs.collapse(words, runs) == [w for i, w in enumerate(words) if i not in repeated]


def test_runs_of_texts(spark, odd_docs):
    text = "start " + "one two\tthree\n" * 5 + "one end"
    got = periodic_runs.find_runs(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [tuple(r) for r in got.runs] == [(1, 16, 3)] and got.collapsed == "start one two three end"
    odd = periodic_runs.find_runs(odd_docs)
    assert odd.columns == ["doc_id", "runs", "collapsed"] and odd.count() == 7
    rows = {r.doc_id: r for r in odd.where("doc_id != 4").collect()}
    assert rows[1].collapsed == rows[3].collapsed == "" and rows[6].collapsed == "é ß 😀"
    assert periodic_runs.find_runs(odd_docs.limit(0)).isEmpty()


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_variants_against_all_pairs(spark):
    rnd = random.Random(6)
    counts = {"".join(rnd.choice("aabé") for _ in range(rnd.randint(3, 6))): rnd.choice([3, 4, 7, 9, 20, 50]) for _ in range(250)}
    form, expected = {}, {}
    for w, n in counts.items():
        near = [v for v in counts if one_apart(v, w)]
        best = min(near, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * n else None
        expected[w] = [n, len(near), counts[form[w]] if form[w] else None]
    got = spelling_variants.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert len(got) == len(counts)
    for r in got:
        root = r.word
        while form[root]:
            root = form[root]
        assert [r.form, r.root, r.n, r.n_near, r.form_n] == [form[r.word], root, *expected[r.word]]


def test_words_are_counted_over_all_texts(spark, odd_docs):
    texts = [("Colour ÉTAPE don't",), ("colour, étape colour2Colours",), ("colours COLOUR colours",), (None,)]
    got = spelling_variants.count_words(spark.createDataFrame(texts, "text string"), min_count=2)
    assert {tuple(r) for r in got.collect()} == {("colour", 4), ("colours", 3)}  # É stays upper case, so étape is rare
    counted = spelling_variants.count_words(odd_docs)
    assert {r.word for r in counted.collect()} == {"alpha", "gamma", "delta", "epsilon"}
    assert spelling_variants.spelling_variants(counted.limit(0)).isEmpty()
