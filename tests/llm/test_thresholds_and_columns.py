"""Source-specific verdicts, distinct training texts, and stages on tables with unlucky column names."""

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from loam.llm import embedding_dedup, quality, toxicity


def test_the_same_text_is_judged_by_its_source(spark):
    rng = np.random.default_rng(3)
    words = [f"word{i}" for i in range(500)]
    rows = [(i, " ".join(["#" * int(rng.integers(0, 4 if i % 2 else 60)), *rng.choice(words, 60)]), "en", "prose" if i % 2 else "code") for i in range(1000)]
    same = " ".join(["#" * 40, *words[:60]])
    rows += [(2000, same, "en", "prose"), (2001, same, "en", "code"), (2002, None, "en", "code"), (2003, same, None, None)]
    found = {r.doc_id: r for r in quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert (found[2000].kept, found[2001].kept, found[2002].kept, found[2003].kept) == (False, True, False, True)
    assert not found[2000].base_failed and sum(found[i].kept for i in range(1000)) >= 990


def test_only_close_copies_share_a_sketch():
    rng = np.random.default_rng(4)
    words = [f"w{'abcdefghij'[i // 100]}{'abcdefghij'[i // 10 % 10]}{'abcdefghij'[i % 10]}" for i in range(1000)]
    texts, half = [], 0
    for _ in range(300):
        text = rng.choice(words, 200).tolist()
        texts += [" ".join(text), " ".join(text).upper(), " ".join(text[:100] + rng.choice(words, 100).tolist())]
    sketches = toxicity._sketch(pa.array(texts)).to_pylist()
    for i in range(0, 900, 3):
        assert sketches[i] == sketches[i + 1]
        half += sketches[i] == sketches[i + 2]
    assert half < 15


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stages_with_clashing_columns_and_empty_tables(spark, stage, tmp_path):
    names = ["n_lines", "n_dropped", "drop", "kept", "key", "_key", "row", "carried", "none", "h1", "owner", "a.b"]
    texts = ["some words that are long enough\nand a second line", "some words that are long enough\nother text here", None, ""]
    rows = [(i, t, "en", *(f"{n}{i}" for n in names)) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, " + ", ".join(f"`{n}` string" for n in names)
    docs = spark.createDataFrame(rows, schema)
    spark.createDataFrame([(0, 0)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = stage(spark, docs, str(tmp_path)).collect()
    assert {0, 1} <= {r.doc_id for r in found}
    assert all(r[i + 3] == f"{n}{r.doc_id}" for r in found for i, n in enumerate(names))
    nothing = stage(spark, docs.limit(0), str(tmp_path))
    assert nothing.columns == docs.columns and nothing.count() == 0


def test_close_vectors_of_a_large_table_are_found(spark):
    rng = np.random.default_rng(5)
    near = rng.standard_normal((300, 32))
    vectors = np.concatenate([rng.standard_normal((5400, 32)), near, near + 0.05 * rng.standard_normal(near.shape)])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r.component_id for r in embedding_dedup.near_duplicates(table).collect()}
    assert np.mean([found[5700 + i] == 5400 + i for i in range(300)]) > 0.99
