"""Exact and near duplicates against brute force, on small made-up documents."""

import random
import re

import xxhash
from pyspark.sql import functions as F

from wastetrail.llm import exact_dedup, simhash

SCHEMA = "doc_id long, text string, lang string, keep_id string, component_id string"


def documents(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    texts = [" ".join(word() for _ in range(n)) for n in (1, 2, 3, 40, 400, 400, 30_000)]
    near = texts[5].split()
    texts += [" ".join([*near[:i], "changed", *near[i + 1:]]) for i in (5, 80, 300)]
    texts += [None, "", " \t\n", texts[3], texts[3].replace(" ", " \n "), texts[4].upper(), "é ñ ß", "é\u00a0ñ ß"]
    rows = [(i * 7 % 23, t, None, "x", None) for i, t in enumerate(texts)]
    return rows, spark.createDataFrame([*rows, rows[0], (None, "no id", None, None, None)], SCHEMA)


def test_exact_copies_match_brute_force(spark):
    rows, df = documents(spark)
    rows = [*rows, rows[0], (None, "no id", None, None, None)]
    same = {}
    for r in rows:
        same.setdefault(re.sub("[\x20\x09-\x0d]+", " ", r[1] or ""), []).append(r[0])
    expected = sorted((min(ids, key=lambda i: (i is None, i)), len(ids)) for ids in same.values() for _ in ids
                      if ids != [None])
    got = exact_dedup.mark_copies(df).collect()
    assert sorted((r.keep_id, r.group_size) for r in got if r.keep_id is not None) == expected
    assert len(got) == len(rows)
    assert all(r.kept == (r.doc_id == r.keep_id) for r in got)


def test_drop_copies_keeps_columns_and_one_row_of_each_text(spark):
    _, df = documents(spark)
    left = exact_dedup.drop_copies(df)
    assert left.columns == df.columns
    texts = [r.text for r in left.select(exact_dedup.normalised(F.col("text")).alias("text")).collect()]
    assert len(texts) == len(set(texts)) == df.select(exact_dedup.normalised(F.col("text"))).distinct().count()


def plain_fingerprint(text, size=3):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_brute_force(spark):
    rows, df = documents(spark)
    df = df.where("doc_id is not null")
    prints = {r[0]: plain_fingerprint(r[1]) for r in rows}
    component = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    component[a] = component[b] = min(component[a], component[b])
    got = simhash.near_duplicates(df).collect()
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in got} == prints
    assert {r.doc_id: r.component_id for r in got} == component


def test_texts_that_share_an_id_are_dropped_apart(spark):
    rows = [(1, "one two three four"), (5, "One two three  four"), (5, "quite another text than that"), (7, "a b c d e")]
    left = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, left)) == [rows[0], rows[2], rows[3]]


def test_links_within_the_radius_are_all_found(spark):
    rng = random.Random(5)
    values = {rng.getrandbits(64) for _ in range(60)}
    for v in list(values)[:40]:  # chains and dense groups
        for _ in range(6):
            v ^= 1 << rng.randrange(64)
            values.add(v)
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    root = {v: v for v in signed}
    changed = True
    while changed:
        changed = False
        for a in signed:
            for b in signed:
                if ((a ^ b) % (1 << 64)).bit_count() <= 2 and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    links = simhash.near_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), 2)
    got = {r.node: r.root for r in simhash.connected_components(links).collect()}
    assert {v: got.get(v, v) for v in signed} == root


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.drop_copies(empty).count() == 0
    assert simhash.drop_near_duplicates(empty).count() == 0
