"""Corpus operators against brute force on small rows, odd ones included.

All texts, credentials, addresses and numbers here are made up for the tests.
"""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starforge.llm import (
    mixing, near_copies, packing, page_text, personal_data, quality_model, quality_rules, secret_scan, token_counts,
    vectors,
)
from starforge.llm.spans import cut_spans, find_spans, running, spans_text
from starforge.llm.tokens import Encoder, default_tokenizer
from starforge.operators import components

DOC = "doc_id long, text string, source string, known string, secrets string, n int"


def words(rnd, n):
    return " ".join(rnd.choice("ab cd ef gh ij kl mn op qr st uv wx yz".split()) + str(rnd.randint(0, 40)) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null, empty, blank, repeated and very long texts, with extra columns of clashing names."""
    rnd = random.Random(3)
    long = words(rnd, 30_000)
    rows = [
        (1, None, "b", "x", "y", 1), (2, "", "a", None, None, None), (3, " \n\t ", "a", "x", "y", 2), (4, long, None, "x", "y", 3),
        (5, "one two", "a", "x", "y", 4), (5, "one two", "a", "x", "y", 4), (6, words(rnd, 80), "b", "x", "y", 5),
        (7, "é ß 😀 " * 30, "c", "x", "y", 6),
    ]
    return spark.createDataFrame(rows, DOC)


@pytest.fixture(scope="module")
def encoder():
    return Encoder(open(default_tokenizer(), encoding="utf-8").read())


def test_spans_and_running(spark):
    text = "é 12 x 345 " * 400 + "6"
    row = spark.createDataFrame([(text,)], "t string").select(
        find_spans(F.col("t"), "[0-9]+").alias("s"),
        running(F.sequence(F.lit(1).cast("long"), F.lit(1000).cast("long"))).alias("r"),
    ).withColumn("cut", cut_spans(F.lit(text), F.col("s"), "#")).first()
    assert [(s.start, s.end, s.match) for s in row.s] == [(m.start(), m.end(), m[0]) for m in re.finditer("[0-9]+", text)]
    assert row.r == [i * (i + 1) // 2 for i in range(1, 1001)]
    assert row.cut == re.sub("[0-9]+", "#", text)


def test_secrets_link_weak_parts(spark, odd_docs):
    key_id, value = "ASIA" + "Q7" * 8, "aB3" * 14
    texts = [
        (1, f"id {key_id} and {value} at https://store.example.com/x"), (2, f"only {value}"), (3, f"only {key_id}"),
        (4, f"{key_id} {'far ' * 400}{value}"), (5, 'password = "hunter22" token: abc ' + "0f" * 14),
    ]
    got = {r.doc_id: r.s for r in secret_scan.find_secrets(spark.createDataFrame(texts, "doc_id long, text string")).select(
        "doc_id", spans_text(F.col("secrets")).alias("s")).collect()}
    assert [s.split(":")[0] for s in got[1].split(",")] == ["key_id", "key_secret", "endpoint"]
    assert got[2] == got[3] == got[4] == ""
    assert [s.split(":")[0] for s in got[5].split(",")] == ["assign", "hex"]
    shifted = [(lead * 1000 + gap, "x " * (lead // 2) + key_id + " " * gap + value) for lead in range(0, 900, 90) for gap in (1, 400, 401)]
    for r in secret_scan.find_secrets(spark.createDataFrame(shifted, "doc_id long, text string")).collect():
        assert len(r.secrets) == (0 if r.doc_id % 1000 == 401 else 2)  # wherever in the text the two parts stand
    assert secret_scan.find_secrets(odd_docs).where(F.size("secrets") > 0).count() == 0
    clean = secret_scan.redact_secrets(odd_docs)
    assert clean.columns == odd_docs.columns and clean.exceptAll(odd_docs).isEmpty()
    assert secret_scan.find_secrets(odd_docs.limit(0)).count() == 0


def test_personal_data_formats_and_contexts(spark, odd_docs):
    rows = [(i, f"please call me on +1 (555) 010-{1000 + i} today") for i in range(8)]
    rows += [(20, "please call me on 555 018 7733 today"), (21, "mail a.b@mail.example.com or 10.0.0.255, not 10.0.0.256"),
             (22, "card 4111 1111 1111 1111 or 4111 1111 1111 1112"), (23, "batch 77 889 900 12 of parts")]
    got = {r.doc_id: r for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [k.kind for k in got[0].known] == ["phone"]
    assert [(f.start, f.end) for f in got[20].found] == [(18, 30)]
    assert [k.kind for k in got[21].known] == ["email", "ip"] and [k.kind for k in got[22].known] == ["card"]
    assert not got[23].known and not got[23].found
    assert personal_data.find_personal_data(odd_docs).count() == 8
    long = spark.createDataFrame([(1, "x@" + "a." * 100_000 + "example")], "doc_id long, text string")  # a made-up domain
    assert [(k.kind, k.start, k.end) for k in personal_data.find_personal_data(long).first().known] == [("email", 0, 200_009)]
    assert personal_data.find_personal_data(odd_docs.limit(0)).count() == 0


def test_formats_against_regular_expressions(spark):
    """Made-up texts full of near misses; the plain patterns leave out what a failed match covers."""
    rnd = random.Random(9)
    luhn = lambda d: sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    digits = lambda m: re.sub("[^0-9]", "", m)
    plain = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    pieces = ["a", "b.c", "@", "@", ".", "-", " ", " ", "+", "(", "1", "25", "255", "256", "4111 1111 1111 1111", "10.0.0.1", "x@y.z", "+1 555 0100 22"]
    texts = {i: "".join(rnd.choice(pieces) for _ in range(rnd.randint(5, 60))) for i in range(1500)}
    for r in personal_data.find_personal_data(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect():
        expected = sorted((m.start(), k, m.end()) for k, (p, ok) in plain.items() for m in re.finditer(p, texts[r.doc_id]) if ok(m[0]))
        assert sorted((x.start, x.kind, x.end) for x in r.known) == expected, texts[r.doc_id]


def test_quality_rules(spark, odd_docs):
    rnd = random.Random(5)
    rows = [(i, ". ".join(words(rnd, 12) for _ in range(8)) + ".") for i in range(40)]
    rows += [(100 + i, " ".join(f"w{j}$$$" for j in range(90))) for i in range(5)] + [(200, "buy now!!! " * 60)]
    got = {r.doc_id: r for r in quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(got[i].good for i in range(40)) and not got[200].good
    text = "a b c a b c\nx\n\nx\ny a b c"
    one = quality_rules.measure(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (one.n_words, one.n_dup_lines, one.n_repeat_words) == (12, 1, 9)
    assert quality_rules.judge_quality(odd_docs).count() == 8
    assert quality_rules.judge_quality(odd_docs.limit(0)).count() == 0


def test_quality_rules_unlearn_a_rule_that_is_often_wrong(spark):
    rnd = random.Random(6)
    prose = lambda lead: ". ".join(" ".join(lead + w for w in words(rnd, 12).split()) + " end" for _ in range(10)) + "."
    plain = lambda text: re.sub("[0-9]+", "", text)
    rows = [(i, plain(prose("$" if i % 2 else ""))) for i in range(200)]  # dollar signs are common in this corpus
    rows += [(300 + i, "buy%%% now*** " * 30 + "!!! " * 40) for i in range(20)]
    judged = quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {r.doc_id: r for r in judged.collect()}
    assert got[1].votes.symbols == -1 and all(got[i].good for i in range(200))
    assert not any(got[300 + i].good for i in range(20))
    counts = Counter(r.votes for r in got.values())
    _, approval = quality_rules.learn_approval([(v.asDict(), n) for v, n in counts.items()], list(got[1].votes.asDict()))
    assert approval["symbols"][0] < 0.7 < 0.9 < approval["plain_words"][0]


def test_quality_model_on_held_out_rows(spark, odd_docs):
    rnd = random.Random(7)
    rows = [(i, words(rnd, 60) if i % 2 else " ".join(w + "***" for w in words(rnd, 60).split()), i % 2) for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    weights = quality_model.train_quality(df.drop("quality"), df.select("doc_id", "quality"))
    scored = quality_model.score_quality(df, weights).where(F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    assert scored.where((F.col("score") >= 0.5).cast("int") != F.col("quality")).isEmpty()
    odd = quality_model.score_quality(odd_docs.withColumn("score", F.lit("old")), weights)
    assert odd.where(F.col("score").between(0, 1)).count() == 8
    clashing = df.select("doc_id", "text", *(F.lit("x").alias(c) for c in ("_id", "_label", "_text", "_doc")))
    assert (quality_model.train_quality(clashing, df.select("doc_id", "quality")) == weights).all()
    assert not quality_model.train_quality(df.limit(0), df.limit(0)).any()


def test_page_text_drops_what_the_site_repeats(spark):
    def page(i):
        return (i, f"https://site.example.com/{i}", f"""<html><head><title>t</title><script>var a="</p>";</script></head><body>
          <nav><a href=x>menu {i}</a></nav><div>We repeat this on all pages</div><div class="ad big">buy {i}</div>
          <article><h1>Head &amp; {i}</h1><p>First <b>bold<br>line</b> {i}<p>More <i>{i} words</i><p>The same notice everywhere</article>
          <section id=comments><p>nice {i}</p></section><footer>end {i}</footer>""")

    def bare(i):
        return (100 + i, f"https://bare.example.com/{i}", f"<div>Shared notice</div><div>Story {i}</div>")

    pages = spark.createDataFrame([*map(page, range(6)), *map(bare, range(6)), (50, None, None), (51, "x", "")],
                                  "page_id long, url string, html string")
    got = {r.page_id: r.text for r in page_text.extract_main_text(pages).collect()}
    assert got[3] == "Head & 3\n\nFirst bold line 3\n\nMore 3 words"
    assert got[103] == "Story 3" and got[50] == got[51] == ""
    assert page_text.extract_main_text(pages.limit(0)).count() == 0


def test_page_text_drops_what_recurs_inside_articles(spark):
    def page(i, story):
        return (i, f"https://site.example.com/{i}", f"""<main><div><article><div><p>Read our other offers</p></div>
          <div><p>Story {story}</p></div></article></div></main>""")

    pages = spark.createDataFrame([page(i, min(i, 6)) for i in range(14)], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in page_text.extract_main_text(pages).collect()}
    assert got == {i: f"Story {min(i, 6)}" for i in range(14)}  # a story on many pages is no template


def test_page_text_of_odd_pages(spark):
    story = "A story of many words, told in one form"
    pages = [
        (1, "https://a.example.com/1", f"<body><form id=main-form><div><p>{story}</p></div><input></form><p>End"),
        (2, "https://a.example.com/2", "<div>" * 20_000 + story), (3, "https://a.example.com/3", f"<p>{story}</p>" * 20_000),
        (4, "https://a.example.com/4", "<p>Twice"), (4, "https://a.example.com/4", "<p>Twice"),
    ]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    df = df.select("*", *(F.lit("x").alias(c) for c in ("text", "host", "parts", "blocks", "_row")))
    got = page_text.extract_main_text(df)
    assert got.columns == ["page_id", "url", "text"]
    rows = sorted((r.page_id, r.text) for r in got.collect())
    assert rows == [(1, f"{story}\n\nEnd"), (2, story), (3, "\n\n".join([story] * 20_000)), (4, "Twice"), (4, "Twice")]


def test_page_text_keeps_articles_whose_class_names_a_purpose():
    def text(html):
        return page_text.parse_page(html)[0]

    assert text('<div>Top</div><article class="post category-social"><p>Story</p></article>') == ["Story"]
    assert text('<body class="right-sidebar"><p>Story</p><div class="sidebar">Links</div>') == ["Story"]
    assert text('<div class="page has-sidebar"><p>A story of many words</p></div><p>End</p>') == ["A story of many words", "End"]
    assert text("<head><title>t</title><body><p>Story</p>") == text("<head><title>t</title><p>Story</p>") == ["Story"]


def test_encoder_equals_the_tokenizer(encoder):
    rnd = random.Random(1)
    texts = ["", " ", "It's  they'RE\n\n9 lives, 'll'd", "İstanbul ß Straße ΑΣ σ 😀 é <|endoftext|>x", "tab\tand\x0bmore wide"]
    texts += ["".join(rnd.choice("aAbé ß'1-,\n$ü") for _ in range(60)) for _ in range(300)]
    for t in texts:
        assert np.frombuffer(encoder.encode(t), "<u4").tolist() == encoder._whole.encode(t, add_special_tokens=False).ids


def test_edited_counts_equal_a_fresh_count(spark, encoder):
    rnd = random.Random(2)
    for _ in range(150):
        text = words(rnd, rnd.choice([0, 1, 5, 300]))
        tree = token_counts.CountTree(text, encoder)
        for _ in range(6):
            at, gone = rnd.randint(0, len(text) + 3), rnd.choice([0, 1, 5, 600])
            new = rnd.choice(["", " ", "x", "in two", " new words " * 40])
            tree.edit(at, gone, new)
            text = text[:at] + new + text[at + gone:]
            assert tree.text == text and tree.n_tokens == encoder.count(text)
    rows = spark.createDataFrame([(1, None, None), (2, "a b", [(1, 0, "x")])], f"doc_id long, text string, edits {token_counts.EDITS}")
    assert {r.doc_id: r.n_tokens for r in token_counts.count_edited(rows, default_tokenizer()).collect()} == {
        1: 0, 2: encoder.count("ax b")}


def test_packing_is_gapless_and_best_fit(spark, odd_docs, encoder):
    rnd = random.Random(4)
    counts = Counter(rnd.choice([rnd.randint(1, 64), 40, 7]) for _ in range(700))
    room, runs = [], packing.plan_windows(counts, 64)
    for length in sorted(counts.elements(), reverse=True):  # one piece at a time
        fits = [i for i, r in enumerate(room) if r >= length]
        at = min(fits, key=lambda i: room[i]) if fits else len(room)
        room[at:at + 1] = [(room[at] if fits else 64) - length]
    used = Counter()
    for length, _, n, first, per, _ in runs:
        for i in range(n):
            used[first + i // per] += length
    assert sorted(64 - u for u in used.values()) == sorted(room)

    rows = packing.place_pieces(packing.cut_documents(odd_docs, default_tokenizer(), 512), 512).collect()
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 512
    whole = b"".join(r.ids for r in sorted(rows, key=lambda r: r.start) if r.doc_id == 4)
    assert whole == encoder.encode(odd_docs.where("doc_id = 4").first().text) + b"\1\0\0\0"
    assert packing.place_pieces(packing.cut_documents(odd_docs.limit(0), default_tokenizer())).count() == 0


def test_mixing_meets_targets(spark, odd_docs):
    assert mixing.source_targets({"a": 10, "b": 100, None: 100}) == {"a": 30, "b": 180 * 2 / 5, None: 180 * 3 / 5}
    rnd = random.Random(6)
    rows = [(i, words(rnd, rnd.randint(1, 60)), rnd.choice(["a", "b", "b", "b", None])) for i in range(900)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mixing.mix_sources(df, chunk_rows=50)
    again = mixing.mix_sources(df.repartition(7), chunk_rows=50)
    assert mix.exceptAll(again).isEmpty()
    for r in mix.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.max("target").alias("target"),
                                       F.max("copies").alias("most")).collect():
        assert abs(r.taken - r.target) <= 60 and r.most <= 3
    clashing = df.select("*", *(F.lit("x").alias(c) for c in ("id", "_id", "doc", "copies", "col")))
    mixed = mixing.repeat_documents(clashing, mix)
    assert mixed.columns == clashing.columns and mixed.count() == mix.agg(F.sum("copies")).first()[0]
    assert mixing.mix_sources(odd_docs).count() == 7  # the repeated row counts as one document
    assert mixing.mix_sources(odd_docs.limit(0)).count() == 0


def test_components(spark):
    chain = [(i, i + 1) for i in range(1, 40)] + [(100, 101), (101, 100), (7, 7)]
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, 100: 100, 101: 100}


def test_signatures_estimate_weighted_similarity():
    rnd = np.random.default_rng(8)
    runs = np.unique(rnd.integers(1, 2**63, 300).astype(np.uint64))
    a, b = rnd.integers(1, 9, len(runs)), rnd.integers(0, 9, len(runs))
    want = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    got = np.mean(near_copies.signature(runs, a, 4000) == near_copies.signature(runs[b > 0], b[b > 0], 4000))
    assert abs(got - want) < 0.04


def test_near_copies_against_all_pairs(spark, odd_docs):
    rnd = random.Random(9)
    texts = []
    for _ in range(12):
        base = words(rnd, 120).split()
        for _ in range(6):
            texts.append(list(base))
            base[rnd.randrange(len(base))] = "changed"
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)] + [(1000, " ".join(texts[0])), (1001, None), (1002, ""), (1003, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    hashes = quality_model.Hashes()
    sets = [(i, near_copies.word_runs(t, hashes)) for i, t in rows]
    links = [(a, b) for k, (a, x) in enumerate(sets) for b, y in sets[:k] if near_copies.similarity(x, y) >= 0.8]
    want = {i: i for i, _ in rows}
    for _ in range(10):
        for a, b in links:
            want[a] = want[b] = min(want[a], want[b])
    classes = near_copies.find_near_copies(df)
    assert {r.doc_id: r.class_id for r in classes.collect()} == want
    assert near_copies.keep_one_copy(df, classes).count() == len(set(want.values()))
    assert near_copies.find_near_copies(odd_docs).count() == 8
    assert near_copies.find_near_copies(odd_docs.limit(0)).count() == 0


def test_near_copies_that_share_a_passage_with_a_third_text(spark):
    rnd = random.Random(12)
    rows, want = [], {}
    for i in range(0, 80, 10):
        passage = words(rnd, 100)
        whole = f"{passage} {words(rnd, 40)}"
        rows += [(i, passage), (i + 1, whole), (i + 2, whole + " more")]  # the first resembles neither enough
        want |= {i: i, i + 1: i + 1, i + 2: i + 1}
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_copies.find_near_copies(df, bands=1, rows_per_band=1)
    assert {r.doc_id: r.class_id for r in got.collect()} == want


def test_all_members_of_a_bucket_are_compared(spark):
    rnd = random.Random(13)
    shared, texts = words(rnd, 60), []
    for _ in range(15):
        text = f"{shared} {words(rnd, 60)}".split()
        for _ in range(4):
            texts.append(" ".join(text))
            text[rnd.randrange(len(text))] = "changed"
            text[rnd.randrange(len(text))] = "changed"
    sets = [near_copies.word_runs(t, quality_model.Hashes()) for t in texts]
    pairs = [(a, b) for b in range(60) for a in range(b) if near_copies.similarity(sets[a], sets[b]) >= 0.8]
    df = spark.createDataFrame(list(enumerate(texts)), "node long, text string")
    members = df.select(F.lit(7).cast("long").alias("key"), "node", F.col("node").alias("class"))
    want = {tuple(r) for r in components.connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    for together in (500, 16):
        links = near_copies.links_between_classes(members, df, 0.8, together)
        assert {tuple(r) for r in components.connected_components(links).collect()} == want


@pytest.mark.parametrize("offset", [0, 5000])
def test_vector_search_against_brute_force(spark, offset):
    rnd = np.random.default_rng(10)
    data = rnd.normal(size=(3000, 16)).round(3) + offset
    data[500:1500] = data[500]  # one vector a thousand times
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [None] + [1.0] * 15), (9004, [float("nan")] * 16), (9005, [1.0, 2.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    index = vectors.build_index(df, shard_rows=800).checkpoint()
    got = {}
    for r in vectors.search_index(index, df.where("vec_id % 100 = 0 OR vec_id > 9000")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
    hits = 0
    for q in range(0, 3000, 100):
        d = np.sqrt(((data - data[q]) ** 2).sum(1))
        want = [(d[i], i) for i in np.lexsort((np.arange(3000), d)) if i != q][:10]
        assert got[q] == sorted(got[q]) and len(got[q]) == 10
        hits += len(set(i for _, i in want) & set(i for _, i in got[q]))
    assert hits >= 0.95 * 300 and set(got) == set(range(0, 3000, 100))
    assert vectors.search_index(vectors.build_index(df.limit(0)).checkpoint(), df).count() == 0


def test_pipeline_stages(spark):
    import corpus_pipeline

    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder).checkpoint()
        assert out.columns == docs.columns and 0 < out.count() <= 3 * docs.count()
        docs = out
    assert corpus_pipeline.STAGES[-1][1](spark, docs, folder).select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
