"""Dropping shared lines against brute force, on small made-up documents."""

import random

from wastetrail.llm import line_dedup

BLANKS = " \t\n\v\f\r"


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANKS))


def test_shared_lines_match_brute_force(spark):
    rng = random.Random(2)
    common = ["All rights reserved by the people named", " all RIGHTS reserved by the people named\r", "short line",
              "ÉTÉ: tous droits réservés à leurs auteurs", "été: tous droits réservés à leurs auteurs", ""]
    docs = [(i * 7 % 31, "\n".join(rng.choice([*common, f"a line that only document {i} has, and no other"])
                                   for _ in range(rng.randrange(1, 9)))) for i in range(31)]
    docs += [(40, None), (41, ""), (42, "\n\n"), (43, "x" * 100_000 + "\n" + common[0])]
    holders = {}
    for doc, text in docs:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 30:
                holders.setdefault(key(line), set()).add(doc)
    lost = {k: max(ids) for k, ids in holders.items() if len(ids) >= 5}
    assert len(lost) >= 2
    df = spark.createDataFrame([(d, t, "a", 1) for d, t in docs], "doc_id long, text string, hash string, place int")
    got = {r.doc_id: r for r in line_dedup.drop_shared_lines(df, min_chars=30).collect()}
    assert len(got) == len(docs)
    for doc, text in docs:
        lines = (text or "").split("\n")
        stay = [x for x in lines if lost.get(key(x), doc) == doc]
        assert (got[doc].text, got[doc].n_lines, got[doc].n_dropped) == ("\n".join(stay), len(lines), len(lines) - len(stay))


def test_rows_that_share_or_lack_an_id(spark):
    line = "one long line that every document of this test holds"
    rows = [(i, f"{line}\n{i}") for i in range(5)] + [(4, f"{line}\nagain"), (None, line), (2, f"{line}\n2")]
    got = line_dedup.drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.text for r in got) == sorted(["0", "1", "2", "2", "3", f"{line}\n4", f"{line}\nagain", ""])
    assert line_dedup.drop_shared_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
