"""Parallel-text operators: tokenizers, vocabularies, encoding, batches and WER."""

from pyspark.sql import functions as F

from loam.functions import text as tx
from loam.plans import translation as tr


def one(spark, expr, value, schema="t string"):
    return spark.createDataFrame([(value,)], schema).select(expr).first()[0]


def test_tokenize_han_examples(spark):
    assert one(spark, tx.tokenize_han("t"), "我 a b 你") == ["我", " a b ", "你"]
    assert one(spark, tx.tokenize_han("t"), "好！」") == ["好", "！」"]
    assert one(spark, tx.tokenize_han("t"), "") == []
    # an ideograph above U+FFFF groups with its non-class neighbours; U+3000 alone is blank
    assert one(spark, tx.tokenize_han("t"), "好\U00020000x　。") == ["好", "\U00020000x　", "。"]
    assert one(spark, tx.tokenize_han("t"), "好　。") == ["好", "。"]


def test_tokenize_keep_delimiters_example_and_round_trip(spark):
    assert one(spark, tx.tokenize_keep_delimiters("t"), "a--b c-d.") == ["a", "--", "b", " ", "c", "-", "d."]
    assert one(spark, tx.tokenize_keep_delimiters("t"), "") == []
    s = "  Ab--c \t-x　y- "
    assert "".join(one(spark, tx.tokenize_keep_delimiters("t"), s)) == s


def test_batches_example(spark):
    enc = spark.createDataFrame([("1", [1, 2], [1, 4, 3, 2]), ("2", [1, 2], [1, 2])],
                                "id string, src_ids array<int>, tgt_ids array<int>")
    split = spark.createDataFrame([("1", 1, "train", 0), ("2", 2, "train", 0)],
                                  "id string, position long, split string, _valid_rows long")
    got = {r.id: r for r in tr.batches(enc, split).collect()}
    assert got["1"].tgt_input == [1, 4, 3] and got["1"].tgt_label == [4, 3, 2]
    assert got["2"].tgt_input == [1, 2, 0] and got["2"].tgt_label == [2, 0, 0]


def test_holdout_example(spark):
    ids = spark.createDataFrame([(str(i),) for i in range(1, 26)], "id string")
    got = {r.id: r.split for r in tr.holdout_split(ids).collect()}
    assert sorted(k for k, v in got.items() if v == "valid") == ["1", "2"]


def test_trim_at_end(spark):
    df = spark.createDataFrame([([5, 0, 1, 2, 7],), ([3] * 60,), ([2],)], "g array<int>")
    got = [r[0] for r in df.select(tr.trim_at_end(F.col("g"))).collect()]
    assert got == [[5, 0, 1], [3] * 50, []]


def test_wer_example(spark):
    df = spark.createDataFrame([("c", "a b c d", "a x c d"), ("c", "e", "f g"), ("c", " ", "z")],
                               "checkpoint string, r string, h string")
    scored = df.select("checkpoint", tx.words("r").alias("ref_words"), tx.words("h").alias("hyp_words"))
    r = tr.wer_by_checkpoint(scored).first()
    assert r.mean_sentence_wer == 1.125 and r.empty_refs == 1 and r.sentences == 3
    assert r.edits == 4 and r.ref_words == 5


def test_word_edits_many_distinct_words(spark):
    ref = " ".join(f"w{i}" for i in range(1500))
    hyp = " ".join(f"w{i}" if i % 3 else f"v{i}" for i in range(1500))
    df = spark.createDataFrame([(ref, hyp)], "r string, h string")
    assert df.select(tx.word_edits(tx.words("r"), tx.words("h"))).first()[0] == 500
