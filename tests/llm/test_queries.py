"""The jobs on stored tables, and the chain from documents to sequences, on rows made up for the tests."""

import hashlib
import random

import corpus_pipeline
from wastetrail.llm import exact_dedup, mixing, simhash, toxicity, vector_search


def stored_documents(spark, folder):
    """Made-up documents with copies, near copies, odd texts and columns that are named like working columns."""
    rng = random.Random(3)
    words = "the river bank was quiet when we came home and nobody knew where she had gone that evening".split()
    texts = [". ".join(" ".join(rng.choices(words, k=12)).capitalize() for _ in range(8)) + "." for _ in range(60)]
    texts += texts[:5] + [texts[6].replace(" ", "\n", 1), None, "", "!!!! $$$ 0101 " * 40]
    rows = [(i, t, "en", "ab"[i % 2], i, str(i), i) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, _copy int, _digest string, "
                                "_fingerprint int").write.parquet(f"{folder}/documents.parquet")
    return texts


def test_pipeline_stages(spark, scratch):
    texts = stored_documents(spark, scratch)
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, scratch).collect(), docs.schema)
        rows = docs.collect()
        assert docs.columns == columns and all(r.text == texts[r.doc_id] for r in rows)
        assert all((r._copy, r._digest, r._fingerprint) == (r.doc_id, str(r.doc_id), r.doc_id) for r in rows)
        kept[name] = [r.doc_id for r in rows]
    good = kept["quality classifier"]
    assert len(good) >= 60
    same = {i: " ".join((texts[i] or "").split()) for i in good}
    assert sorted(kept["exact dedup"]) == sorted(i for i in good if i == min(j for j in good if same[j] == same[i]))
    assert set(kept["source mix"]) <= set(kept["near dedup"]) <= set(kept["exact dedup"])
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, scratch).collect()
    assert {p.doc_id for p in pieces} == set(kept["source mix"])


def test_jobs_on_documents(spark, scratch):
    texts = stored_documents(spark, scratch)
    normal = [" ".join((t or "").split()) if (t or "").strip() == (t or "") else (t or "") for t in texts]
    copies = {r.doc_id: r for r in exact_dedup.exact_copies(spark, scratch).collect()}
    for i, t in enumerate(normal):
        alike = [j for j, other in enumerate(normal) if other == t]
        assert (copies[i].keep_id, copies[i].group_size, copies[i].kept) == (alike[0], len(alike), i == alike[0])
        assert copies[i].text_sha256 == hashlib.sha256(t.encode()).hexdigest()
    near = {r.doc_id: r for r in simhash.near_duplicate_documents(spark, scratch).collect()}
    assert near[66].fingerprint == near[67].fingerprint == "0" * 16 and near[67].component_id == 66
    assert near[60].component_id == near[0].component_id and len(near) == len(texts)
    mixed = mixing.mixed_sources(spark, scratch).collect()
    assert len(mixed) == len(texts) and all(r.taken <= 2 * r.size for r in mixed)
    for source in (0, 1):
        taken = [r for r in mixed if r.doc_id % 2 == source]
        assert abs(sum(r.taken for r in taken) - taken[0].target) < 0.05 * taken[0].target


def test_vectors_are_compared_in_whole_steps(spark, scratch):
    rows = [(0, [0.5, 0.0]), (1, [0.0039, 1.0]), (2, [1.0, -0.001]), (3, [float("nan"), 1.0]), (4, [None, 9.0]),
            (5, None), (6, [float("inf"), 1.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    got = vector_search.nearest_embeddings(spark, scratch).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 2, 128 * 256), (0, 2, 1, 0)]


def test_toxicity_marks_held_out_documents(spark, data_dir):
    rows = toxicity.toxicity_scores(spark, f"{data_dir}/sf0.001").collect()
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3) for r in rows)
    assert {r.held_out for r in rows} == {True, False}
