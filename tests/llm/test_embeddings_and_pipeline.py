"""Vector groups against brute force, and the corpus pipeline on made-up documents."""

import numpy as np

import corpus_pipeline
from loam.llm import embedding_dedup
from loam.llm.components import connected_components

SIZE = 16


def test_links_and_groups_of_vectors(spark):
    rng = np.random.default_rng(1)
    centers = rng.standard_normal((30, SIZE))
    vectors = [*rng.standard_normal((300, SIZE)), *(c + 0.06 * rng.standard_normal(SIZE) for c in centers for _ in range(8))]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    rows += [(1000, vectors[0].tolist(), 2), (1001, (3 * vectors[0]).tolist(), 2)]
    alone = [(2000, None, 0), (2001, [], 0), (2002, [0.0] * SIZE, 0), (2003, [float("nan")] * SIZE, 0), (2004, [None] * SIZE, 0),
             (2005, [float("inf")] * SIZE, 0), (2006, [1.0, 2.0], 0)]
    table = spark.createDataFrame([*rows, *alone, (None, vectors[0].tolist(), 1)], "vec_id long, embedding array<double>, n_links int")
    found = {r.vec_id: r for r in embedding_dedup.near_duplicates(table).collect()}
    assert len(found) == len(rows) + len(alone) + 1
    matrix = np.array([r[1] for r in rows])
    matrix /= np.linalg.norm(matrix, axis=1)[:, None]
    near, ids = matrix @ matrix.T >= 0.95, [r[0] for r in rows]
    group = dict(zip(ids, ids, strict=True))
    for _ in range(10):
        for a, b in np.argwhere(near):
            group[ids[a]] = group[ids[b]] = min(group[ids[a]], group[ids[b]])
    for i, n in zip(ids, near.sum(axis=1) - 1, strict=True):
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (n, group[i], group[i] == i)
    assert all((found[i].n_links, found[i].component_id) == (0, i) for i, _, _ in alone)
    assert found[None].component_id is None
    assert embedding_dedup.near_duplicates(table.limit(0)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(500, i) for i in range(501, 700)] + [(7, 7), (None, 3), (900, 901), (901, 900)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(61)} | {i: 500 for i in range(500, 700)} | {900: 900, 901: 900}


def test_stages_keep_clean_documents_and_columns(spark, sf_mid):
    # made up for this test: a text without letters and a copy
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    first = docs.orderBy("doc_id").first()
    docs = docs.union(spark.createDataFrame([(10**9, "1234 ...", None, None, 8), (10**9 + 1, first.text, None, None, None)], docs.schema))
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, sf_mid), name)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        assert 0.8 * before < docs.count() <= before
    kept = {r.doc_id for r in docs.select("doc_id").collect()}
    assert first.doc_id in kept and not {10**9, 10**9 + 1} & kept
    pieces = corpus_pipeline.packed(spark, docs, sf_mid)
    assert pieces.select("doc_id").distinct().count() == len(kept)


def test_texts_stay_when_no_language_is_named(spark):
    rows = [(1, "some words", None), (2, "漢字", None), (3, "12 + 3", None), (4, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()} == {1, 2}


def test_one_row_of_each_group_stays(spark):
    first, second, third = (" ".join(f"{c}{i}" for i in range(40)) for c in "abc")
    rows = [(1, first), (1, first), (2, first), (None, first), (None, second), (None, second), (3, third)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.distinct_documents(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, second), (1, first), (3, third)]
