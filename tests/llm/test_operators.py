"""The other operators against brute force, exact round trips and held-out labels."""

import hashlib
import random
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wastetrail.llm import html_text, mixing, packing, quality, toxicity, url_filter, vector_search, warc

DOCS = "doc_id long, text string, source string, copies string, target string"


def documents(spark, n=300):
    rng = random.Random(1)
    word = lambda: rng.choice(["The", "little", "house", "don't", "x1,000", "Größe", "naïve.", "!!", "Īstanbul", "ſ"])
    rows = [(i, " ".join(word() for _ in range(int(rng.lognormvariate(4, 1.5)))), rng.choice(["a", "b", "Z", None]),
             "x", None) for i in range(n)]
    rows += [(n, None, "a", None, None), (n + 1, "", "b", None, None), (n + 2, "long " * 30_000, "a", None, None),
             rows[0]]
    return rows, spark.createDataFrame(rows, DOCS)


def test_packing_round_trip(spark):
    rows, df = documents(spark)
    tokenizer = Tokenizer.from_str(packing.tokenizer_file())
    ids = {r[0]: [*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 2] for r in rows}
    pieces = packing.pack(df, packing.tokenizer_file()).collect()
    covered, sequences = {}, {}
    for p in pieces:
        part = np.array(ids[p.doc_id][p.start:p.start + p.length], "<u4")
        assert len(part) == p.length and zlib.crc32(part.tobytes()) == p.ids_crc32
        assert p.doc_tokens == len(ids[p.doc_id])
        covered[p.doc_id] = covered.get(p.doc_id, 0) + p.length
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert covered == {i: len(x) * (2 if i == 0 else 1) for i, x in ids.items()}
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 4096
    assert len(sequences) <= 1.05 * sum(covered.values()) / 4096 + 1


def test_words_get_the_ids_of_the_tokenizer():
    rng = random.Random(5)
    letters = "abcdefghijklmnopqrstuvwxyzETAOIN''0123.,-!?éèüößÄÑ×÷ÿÀ&#<>/İσΣ中\u0301\x01"  # made up for this test
    words = ["".join(rng.choices(letters, k=rng.randint(1, 12))) for _ in range(5000)]
    words += ["<|ENDoftext|>", "</w>", "they're", "x" * 5000, "'s", "''s", "é" * 300]
    encoder, tokenizer = packing.WordIds(packing.tokenizer_file()), Tokenizer.from_str(packing.tokenizer_file())
    for text in [*words, " ".join(words), "One<|endoftext|>two <|startoftext|>", "<|endoftext|>"]:
        assert np.frombuffer(encoder.encode(text.encode()), "<u4").tolist() == tokenizer.encode(
            text, add_special_tokens=False).ids


def test_first_fit_decreasing_matches_plain_search():
    rng = np.random.default_rng(2)
    sizes = rng.integers(0, 100, 200)
    bins, _ = packing.first_fit_decreasing(sizes, 100)
    room, expected = [], {}
    for i in np.argsort(-sizes, kind="stable"):
        at = next((b for b, r in enumerate(room) if r >= sizes[i]), len(room))
        if at == len(room):
            room.append(100)
        room[at] -= sizes[i]
        expected[i] = at
    assert bins.tolist() == [expected[i] for i in range(200)]


def test_mix_meets_its_targets(spark):
    rows, df = documents(spark)
    rows = [r for r in rows if len(r[1] or "") < 100_000]  # no choice makes up for a text longer than all others
    df = spark.createDataFrame(rows, DOCS)
    got = mixing.mix(df).collect()
    assert len(got) == len(rows)
    sizes = {s: sum(len((r[1] or "").split()) for r in rows if r[2] == s) for s in ("Z", "a", "b", None)}
    targets = mixing.source_targets(sizes, (5, 2, 1), 1.5, 2)
    for source in sizes:
        own = [r for r in got if r.source == source]
        assert {(r.source_size, r.target) for r in own} == {(sizes[source], targets[source])}
        assert abs(sum(r.copies * r.size for r in own) - targets[source]) <= max(20, 0.01 * targets[source])
    assert max(r.copies for r in got) <= 2
    assert sorted(map(tuple, mixing.mix(df).select("doc_id", "copies").collect())) == sorted(
        (r.doc_id, r.copies) for r in got)


def test_excess_over_a_cap_goes_to_the_other_sources():
    got = mixing.source_targets({"a": 10, "b": 100, "c": 100, None: 90}, (5, 2, 1), 1.0, 2)
    assert got["a"] == 20 and sum(got.values()) == pytest.approx(300)
    assert got["c"] * 2 == pytest.approx(min(got["b"], 200))


def test_flight_keeps_both_totals():
    rng = np.random.default_rng(4)
    sizes, chances = rng.integers(1, 1000, 500), rng.random(500)
    after = mixing.flight(sizes, chances, rng, 12)
    assert ((after > 0) & (after < 1)).sum() <= 12
    assert after.sum() == pytest.approx(chances.sum()) and after @ sizes == pytest.approx(chances @ sizes)


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(6)
    vectors = rng.integers(-256, 257, (400, 40))
    vectors[100:160] = vectors[0]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, []), (902, [1, 2])]
    got = vector_search.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<long>"),
                                F.col("vec_id") % 50 == 0).collect()
    scores = vectors @ vectors.T
    expected = {(q, n + 1, i, int(scores[q, i])) for q in range(0, 400, 50)
                for n, i in enumerate(sorted((i for i in range(400) if i != q), key=lambda i: (-scores[q, i], i))[:5])}
    assert {tuple(r) for r in got} == expected


def test_archives_round_trip(spark, scratch):
    page = "<p>é</p>" * 500
    rows = [(1, "http://a/ü b", page), (2, None, page), (9, "http://c", page), (3, "x", ""), (4, "x\r\ny", "short"),
            (5, "x", "short"), (6, "x", "0123456789" * 70_000)]
    records = spark.createDataFrame([(i, u, bytearray(p.encode())) for i, u, p in rows],
                                    "record_id long, url string, payload binary")
    folder = f"file://{scratch}/warc"
    chunks = warc.read_archives(warc.write_archives(records, folder), folder).collect()
    payloads = {}
    for c in sorted(chunks, key=lambda c: (c.record_id, c.chunk_no)):
        payloads[c.record_id] = payloads.get(c.record_id, b"") + bytes(c.chunk or b"")
        if c.record_type == "response":
            assert c.payload_digest == hashlib.sha1(payloads[c.record_id]).hexdigest()
    last = {c.record_id: c for c in chunks if c.is_last}
    for i, _, p in rows:
        assert last[i].payload_bytes == len(p.encode())
        assert last[i].payload_digest == hashlib.sha1(p.encode()).hexdigest()
        assert payloads[i] == (b"" if i in (1, 2) else p.encode())
    assert {i: c.refers_to for i, c in last.items() if c.record_type == "revisit"} == {1: 9, 2: 9}
    assert sum(c.record_id == 6 for c in chunks) == 3


def test_records_that_share_an_id_keep_their_payloads(spark, scratch):
    rows = [(1, "x", b"a" * 2000), (1, "y", b"b" * 2000), (1, "z", b"c" * 3000), (9, "x", b"a" * 2000)]
    records = spark.createDataFrame([(i, u, bytearray(p)) for i, u, p in rows],
                                    "record_id long, url string, payload binary")
    folder = f"file://{scratch}/warc"
    got = warc.read_archives(warc.write_archives(records, folder), folder).collect()
    assert sorted((r.record_id, bytes(r.chunk or b""), r.refers_to) for r in got) == [
        (1, b"", 9), (1, b"b" * 2000, None), (1, b"c" * 3000, None), (9, b"a" * 2000, None)]


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("only words", "only words"),
    ("<nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>one <b>tw</b>o<p>three<br>four</article>"
     "<aside>more</aside><footer>&copy;</footer>", "A & B one two three four"),
    ("<div class='cookie-notice'>We use cookies</div><main><div><p>long enough text</p><p>and more of it</p></div>"
     "<div id=comments><p>a reader's comment, longer than the article's own text is</p></div></main>",
     "long enough text and more of it"),
    ("<body><script>var a = '<p>no</p>';</script><!-- <p>no</p> --><p>a\n\t b</p></p></div><p>c", "a b c"),
])
def test_main_text(page, text):
    assert html_text.main_text(page) == text


@pytest.mark.parametrize("start, end", [
    ("<article>", "</article>"), ("<main><div>", "</div></main>"), ("<div id='main-content'>", "</div>"),
    ("<main><article>", "</article><p>beside</p></main>")])
def test_all_sections_of_an_article_count(start, end):
    long, short = ["<p>" + c * 400 for c in "abcde"], ["<p>" + c * 250 for c in "fghi"]
    page = (f"<nav><a href=/>Home</a></nav><div><a href=/>More</a></div>{start}<h1>Title</h1><section>{''.join(long)}"
            f"</section><section><h2>Part</h2>{''.join(short)}</section>{end}<p>below</p>")
    assert html_text.main_text(page).split() == ["Title", *(p[3:] for p in long), "Part", *(p[3:] for p in short)]


def test_ids_made_from_headings_keep_their_text():
    text = lambda word: f"<p>{word * 300}</p>"
    page = (f"<article><h1 id=share>Title</h1>{text('a')}<h2 id='social-policy'>Policy</h2>{text('b')}"
            f"<section id='discussion'><h2>Discussion</h2>{text('c')}<section id=related><a href=/>Other page</a>"
            f"</section></section><div class='section' id='menu'>{text('d')}</div>"
            f"<section id='comments' class='comments'>{text('e')}</section></article>"
            f"<section id='comments'>{text('f')}</section>")
    assert html_text.main_text(page).split() == [
        "Title", "a" * 300, "Policy", "b" * 300, "Discussion", "c" * 300, "d" * 300]
    assert html_text.main_text(f"<article><section id=alert>{text('a')}</section></article>") == "a" * 300


def test_url_rules_and_odd_urls(spark):
    urls = ["http://www.EXAMPLE.org/es/1?x#y", "https://example.org/en/12", "https://example.org/en/2", None, "no url",
            "http://a.com/fr/", "http://b.com/de/x", "http://c.net", "x://com/fr/a://b", "http://notorg/", "http://org"]
    got = {r.page_id: r for r in url_filter.judge_urls(spark.createDataFrame(
        list(enumerate(urls)), "page_id long, url string")).collect()}
    assert [got[i].rule for i in range(len(urls))] == [
        "example.org/es/", "example.org/en/1", "org/", None, None, "com/fr/", "com/de/", None, "com/fr/", None, None]
    assert (got[0].host, got[0].path) == ("www.example.org", "/es/1") and (got[3].host, got[3].path) == ("", "")
    assert {r.verdict for r in got.values()} == {"allow", "block"}


def test_url_models_tell_kinds_apart(spark):
    rng = random.Random(8)
    make = lambda words: "/".join(rng.choice(words) for _ in range(4))
    good, bad = ["news", "science", "garden", "history"], ["casino", "win-cash", "bets", "free-spin"]
    rows = [(make(words), kind) for words, kind in ((good, "allow"), (bad, "block")) for _ in range(200)]
    new = [[make(words) for _ in range(100)] for words in (good, bad)]
    rows += [(text, None) for texts in new for text in texts]
    margin = dict(url_filter.text_margins(spark.createDataFrame(rows, "text string, ruled string")).collect())
    assert sum(margin[text] >= 0 for text in new[0]) > 95
    assert sum(margin[text] < 0 for text in new[1]) > 95


def test_odds_of_characters_match_plain_counting(spark):
    order = url_filter.ORDER
    texts = {"allow": ["a/news/0", "a/news/00", "é\U0001f600/x", ""], "block": ["b/bets", "a/bets/0", "b/\n"]}

    def log_chance(text, known):
        frame = lambda t: "\x02" * order + t + "\x03"
        places = [(t, i) for t in map(frame, known) for i in range(order, len(t))]
        total = 0.0
        for i in range(order, len(frame(text))):
            chance = 1 / 65536
            for n in range(order + 1):
                context = frame(text)[i - n:i]
                after = [t[j] for t, j in places if t[j - n:j] == context]
                if after:
                    chance = (after.count(frame(text)[i]) + len(set(after)) * chance) / (len(after) + len(set(after)))
            total += np.log(chance)
        return total

    runs = url_filter.character_runs(spark.createDataFrame(
        [(t, int(k == "allow"), int(k == "block")) for k in texts for t in texts[k]] + [("c/news/bets", 0, 0)],
        "text string, allow int, block int"))
    odds = dict(url_filter.run_odds(runs).select("run", "odds").collect())
    found = {}
    for r in runs.collect():
        found[r.text] = found.get(r.text, 0) + odds[r.run] / url_filter.PARTS
    assert found == pytest.approx({t: log_chance(t, texts["allow"]) - log_chance(t, texts["block"]) for t in found})


def test_every_ruled_address_teaches_the_url_models(spark):
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=8))
    known = [(word(), word()) for _ in range(50)]  # each is in three of some 20,000 addresses
    urls = [f"http://{site}/{word()}" for site in ("a.org", "b.com/de") for _ in range(20_000)]
    urls += [f"http://{site}/{w}/{i}{word()}" for pair in known for site, w in zip(("a.org", "b.com/de"), pair)
             for i in range(3)]
    urls += [f"http://c.net/{w}" for pair in known for w in pair]
    margins = lambda urls: {(r.host + r.path): r.margin for r in url_filter.judge_urls(spark.createDataFrame(
        list(enumerate(urls)), "page_id long, url string")).where("rule is null").collect()}
    got = margins(urls)
    assert sum(got[f"c.net/{good}"] > got[f"c.net/{bad}"] for good, bad in known) > 45
    assert margins(urls + [f"{urls[0]}?{i}" for i in range(9000)]) == got  # one address, however many pages have it


def labelled(spark, data_dir, label):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    return docs.join(spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet"), "doc_id").select("doc_id", "text", label)


def test_toxicity_on_held_out_labels(spark, data_dir):
    rows = labelled(spark, data_dir, "toxic").collect()
    held = [r for r in rows if zlib.crc32(str(r.doc_id).encode()) % 4 == 2]
    seen = [r for r in rows if zlib.crc32(str(r.doc_id).encode()) % 4 != 2]
    model = toxicity.fit([r.text for r in seen], [r.toxic for r in seen])
    found = [(r.toxic, model.score(r.text) >= 0.3) for r in held]
    assert sum(f for t, f in found if t) >= 0.8 * sum(t for t, _ in found)
    assert sum(f for t, f in found if not t) <= 0.02 * len(found)
    assert 0 <= model.score(None) == model.score("") <= 1


def test_quality_on_labels_it_never_saw(spark, data_dir):
    docs = labelled(spark, data_dir, "quality")
    odd = spark.createDataFrame([(-1, None, 0), (-2, "", 0), (-3, "&&& " * 9, 0)], docs.schema)
    docs = docs.unionByName(odd)
    found = docs.withColumn("kept", quality.score_quality(docs) >= 0.5).groupBy("quality", "kept").count().collect()
    n = {(r.quality, r.kept): r["count"] for r in found}
    assert n[1, True] >= 0.99 * (n[1, True] + n.get((1, False), 0))
    assert n[0, False] >= 0.9 * (n[0, False] + n.get((0, True), 0))


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DOCS)
    assert packing.pack(empty, packing.tokenizer_file()).count() == 0
    assert mixing.mix_documents(empty).count() == 0
    assert quality.keep_good(empty).count() == 0
    assert vector_search.nearest(spark.createDataFrame([], "vec_id long, embedding array<long>"),
                                 F.lit(True)).count() == 0
    assert url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0


def test_comments_and_adverts_within_an_article_are_left_out():
    # Made-up page: a comment marked up as an article, and adverts and buttons within lines of text.
    long = "word " * 60
    page = (f"<body><article><h1>Title</h1><p>{long}one<span class=advert>Buy <span>now</span> here</span>two</p>"
            f"<p>{long}<a class='share-button' href=x>Share</a><a href=y>kept</a></p><p>{long}"
            f"<a class=ad><div>Block advert</div></a>end<span class=ad>open</p><p>last</p>"
            f"<article class=comment><p>{long}comment</p></article></article></body>")
    left = html_text.main_text(page).split()
    assert [w for w in left if w != "word"] == ["Title", "onetwo", "kept", "end", "last"]


def test_deep_nesting_takes_linear_time():
    page = "<div>" * 30_000 + "text" + "</b></section>" * 30_000
    start = time.perf_counter()
    assert html_text.parse(page).chars == 0
    assert time.perf_counter() - start < 5


def test_vectors_meet_those_of_their_own_length(spark):
    rows = [(1, [1, 2]), (2, [3, 4]), (3, [1, 1, 1]), (4, [2, 0, 5]), (5, [7]), (6, []), (7, None), (8, [0, 1])]
    found = vector_search.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<long>"), F.lit(True))
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in found.collect()}
    assert got == {(1, 1): (2, 11), (1, 2): (8, 2), (2, 1): (1, 11), (2, 2): (8, 4), (8, 1): (2, 4), (8, 2): (1, 2),
                   (3, 1): (4, 7), (4, 1): (3, 7)}
