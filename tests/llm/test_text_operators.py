"""Text operators against brute force, on small tables with odd rows."""

import hashlib
import os
import time
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loam.llm import byte_bpe, language_id, license_scan, line_dedup, lm_scoring, packing, quality, simhash, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_lines int, score string"
LONG = "one two three four five six seven " * 4000
TEXTS = [
    "The quick brown fox, jumps over\nthe lazy dog again\n\nA line that is shared  ",
    "  a LINE that is shared\nthe lazy dog again\nshort\nown words of this text",
    "own words of this text\r\nshort\nA line that is shared\nA line that is shared",
    None, "", " \n\t\n", "ñandú über Straße 漢字漢字漢字漢字漢字 🙂", LONG, LONG, "one two three", "one two three",
    "Licensed under CC BY-NC 4.0. Released under the MIT license", "### $$$ &&& words with symbols",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", None if i % 2 else "a", 7, "x") for i, t in enumerate(TEXTS)]
    rows += [(1, TEXTS[1], None, "a", None, None), (None, TEXTS[0], None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return (text or "").encode().lower().split()


def by_id(frame):
    return {r.doc_id: r for r in frame.filter("doc_id is not null").collect()}


def test_shared_lines_stay_in_the_first_document(docs):
    def key(line):
        return line.encode().lower().strip(b" \t\n\r\x0b\x0c").decode()
    owner = {}
    for i, text in enumerate(TEXTS):
        for line in (text or "").split("\n"):
            owner.setdefault(key(line), i)
    found = line_dedup.dedup_lines(docs, carry=("score",))
    assert found.count() == docs.count()
    for i, row in by_id(found).items():
        lines = (TEXTS[i] or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or owner[key(x)] == i]
        assert (row.text, row.n_lines, row.n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert found.filter("doc_id is null").first().n_dropped == 0


def test_fingerprints_and_their_groups(docs):
    def fingerprint(text):
        w = words(text)
        shingles = [b" ".join(w[i:i + 4]) for i in range(max(len(w) - 3, 1))] if w else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    expected = {i: fingerprint(t) for i, t in enumerate(TEXTS)}
    found = by_id(simhash.near_duplicates(docs))
    for i, row in found.items():
        assert row.fingerprint % 2**64 == expected[i]
        assert row.component_id == min(j for j in expected if (expected[j] ^ expected[i]).bit_count() <= 4)


@pytest.mark.parametrize("large", [500_000, 50])
def test_hamming_links_join_what_brute_force_joins(spark, large):
    rng = np.random.default_rng(3)
    centers = rng.integers(0, 2**63, 40, dtype="u8")
    keys = np.unique(np.concatenate([rng.integers(0, 2**63, 500, dtype="u8"), *(
        centers ^ (np.uint64(1) << rng.integers(0, 64, 40, dtype="u8")) ^ (np.uint64(1) << rng.integers(0, 64, 40, dtype="u8")) for _ in range(12))]))
    group = list(range(len(keys)))
    near = np.argwhere(np.bitwise_count(keys[:, None] ^ keys) <= 4)
    for _ in range(20):
        for a, b in near:
            group[a] = group[b] = min(group[a], group[b])
    prints = spark.createDataFrame([(int(k), i) for i, k in enumerate(keys.view("i8"))], "key long, node long")
    from loam.llm.components import connected_components
    found = {r.node: r.component for r in connected_components(simhash.hamming_links(prints, 4, large)).collect()}
    assert [found.get(i, i) for i in range(len(keys))] == group


def test_byte_bpe_gives_the_ids_of_tiktoken(docs):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        content = file.read()
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.parse_ranks(content), special_tokens={})
    coded = docs.withColumn("ids", byte_bpe.encode_column(F.col("text"), content))
    for i, row in by_id(coded.withColumn("back", byte_bpe.decode_column(F.col("ids"), content))).items():
        assert row.ids == known.encode_ordinary(TEXTS[i] or "")
        assert bytes(row.back) == (TEXTS[i] or "").encode()


def test_packing_loses_no_token_and_leaves_no_gap(docs):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    tokenizer = Tokenizer.from_str(definition)
    rows = packing.pack_documents(docs, definition, size=64).collect()
    texts, bins = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id or 0, r.piece)):
        assert r.start == 64 * r.piece and r.length == len(r.tokens) // 4 <= 64
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
        if r.doc_id not in (None, 1):
            texts[r.doc_id] = texts.get(r.doc_id, b"") + bytes(r.tokens)
    for i, ids in texts.items():
        assert np.frombuffer(ids, "<u4").tolist() == [*tokenizer.encode(TEXTS[i] or "", add_special_tokens=False).ids, 0]
    for parts in bins.values():
        ends = [0, *(offset + length for offset, length in sorted(parts))]
        assert [offset for offset, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 64


def test_the_tightest_open_sequence_takes_a_piece():
    bins = packing.OpenSequences(size=10, max_open=2, first_id=0)
    assert [bins.place(n) for n in (6, 7, 3, 4, 9, 8, 1)] == [(0, 0), (1, 0), (1, 7), (0, 6), (2, 0), (3, 0), (2, 9)]


def test_word_scores_match_their_definition_and_contexts_sum_to_one(docs):
    learned = docs.withColumn("learn", F.col("doc_id") % 3 != 0)
    counts = Counter(w for r in learned.filter("learn").collect() for w in [*words(r.text), b"\n"])
    n, v = sum(counts.values()), len(counts)
    for i, row in by_id(lm_scoring.score_texts(learned)).items():
        tokens = [*words(TEXTS[i]), b"\n"]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(t in counts for t in tokens), n)
        assert row.base_score == pytest.approx(sum(np.log10((counts[t] + 1) / (n + v + 1)) for t in tokens))
        assert row.score < 0
    # three words: a is followed by b 6 times and by c 4 times, b by a 5 times
    model = lm_scoring.Automaton(lm_scoring.Counts(30, 3, 0, 0, np.array([10, 20, 30]), [np.array([1, 2, 3]), np.array([3, 7])],
                                                   [np.array([10, 12, 8]), np.array([6, 4, 5]), np.array([3, 2])]))
    alone = np.log10(model.word_probability(np.array([10, 12, 8, 0])))
    known = alone[:3].tolist()
    for context in ([], [0], [1], [0, 1], [1, 0]):
        before = model.score(context, [known[w] for w in context])
        after = [model.score([*context, w], [*(known[c] for c in context), alone[w]]) - before for w in (0, 1, 2, -1)]
        # unknown words share what is left in four equal parts
        assert sum(10 ** np.array([*after[:3], after[3], after[3], after[3], after[3]])) == pytest.approx(1)


def backoff_score(tokens, grams, discount):
    """The log-probability of a text by the definition, from the counts of all n-grams of one to three words."""
    total, vocabulary = sum(grams[0].values()), len(grams[0])

    def probability(context, word):
        if not context:
            n = grams[0][word,]
            return (n - discount) / total if n else discount * vocabulary / total / (vocabulary + 1)
        if (n := grams[len(context)][*context, word]) >= 3:
            return (n - 0.75) / grams[len(context) - 1][context]
        if grams[len(context) - 1][context] < 3:
            return probability(context[1:], word)
        after = [g[-1] for g, n in grams[len(context)].items() if g[:-1] == context and n >= 3]
        left, covered = (1 - sum(probability(c, w) for w in after) for c in (context, context[1:]))
        return left / covered * probability(context[1:], word)
    return sum(np.log10(probability(tuple(tokens[max(i - 2, 0):i]), t)) for i, t in enumerate(tokens))


def test_rare_ngrams_count_in_a_large_corpus(spark):
    rng = np.random.default_rng(5)
    texts = [" ".join(rng.choice(["red", "green", "blue", "grey", "pink", f"w{i % 7}", f"v{i}"], 12)) for i in range(60)]
    texts += ["alpha beta gamma"] * 3 + ["one two three four five " * 100_000]
    rows = [(i, t, i % 5 != 1) for i, t in enumerate(texts)] + [(100, "alpha beta gamma red green", False), (101, "beta gamma", None)]
    grams = [Counter(), Counter(), Counter()]
    for _, text, learn in rows:
        tokens = [*words(text), b"\n"]
        for n in range(3 if learn else 0):
            grams[n].update(zip(*(tokens[k:] for k in range(n + 1)), strict=False))
    once, twice = (sum(n == k for n in grams[0].values()) for k in (1, 2))
    frame = spark.createDataFrame(rows, "doc_id long, text string, learn boolean").repartition(3)
    found = by_id(lm_scoring.score_texts(frame, chunk_bytes=400))
    assert len(found) == len(rows)
    for i, text, _ in rows:
        if len(text) < 1000:
            assert found[i].score == pytest.approx(backoff_score([*words(text), b"\n"], grams, once / (once + 2 * twice)))


def test_scoring_moves_no_texts_and_leaves_no_shuffled_texts(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def large_shuffles():
        files = disk.getAllFiles().mkString("\n").split("\n")
        return {f for f in files if os.path.basename(f).startswith("shuffle_") and os.path.exists(f) and os.path.getsize(f) > 20_000}
    threshold, there = spark.conf.get("spark.sql.autoBroadcastJoinThreshold"), large_shuffles()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        # made-up words, too many to compress well
        texts = spark.range(3000).selectExpr("id doc_id", "sha2(string(id), 512) text", "true learn").repartition(3)
        scores = lm_scoring.score_texts(texts)
        assert "Exchange" not in scores._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    for _ in range(100):  # Spark removes them in the background
        if not large_shuffles() - there:
            break
        time.sleep(0.1)
    assert not large_shuffles() - there


def test_languages_by_profile(spark, docs, sf_mid):
    table = spark.read.parquet(f"{sf_mid}/documents.parquet")
    profiles = language_id.fit_profiles(table.filter("doc_id % 2 = 0"))
    held_out = table.filter("doc_id % 2 = 1").select("lang", language_id.predict_language(F.col("text"), profiles).alias("p"))
    assert held_out.filter("lang = p.lang").count() >= 0.98 * held_out.count()
    found = by_id(docs.select("doc_id", language_id.predict_language(F.col("text"), profiles).alias("p")))
    assert {i for i, r in found.items() if r.p.lang == "und"} == {3, 4, 5}
    assert all(0 <= r.p.score <= 1 for r in found.values())


def test_toxicity_on_held_out_labels(spark, docs, sf_mid):
    table, labels = (spark.read.parquet(f"{os.path.dirname(sf_mid)}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    model = toxicity.fit_toxicity(table.filter("doc_id % 2 = 0"), labels)
    scored = table.filter("doc_id % 2 = 1").join(labels, "doc_id").select("toxic", toxicity.toxicity_score(F.col("text"), model).alias("s"))
    right = {r.toxic: r.share for r in scored.groupBy("toxic").agg(F.avg(F.expr("int((s >= 0.7) = (toxic = 1))")).alias("share")).collect()}
    assert right[1] > 0.85 and right[0] > 0.98
    assert all(r.s < 0.5 for r in docs.filter("doc_id in (3, 4, 5)").select(toxicity.toxicity_score(F.col("text"), model).alias("s")).collect())


def test_maximal_segments_have_the_highest_sums():
    rng = np.random.default_rng(5)
    for _ in range(200):
        scores = rng.integers(-5, 6, 30).astype(float)
        found = toxicity.maximal_segments(list(enumerate(scores)))
        best = max((scores[a:b].sum() for a in range(30) for b in range(a + 1, 31)), default=0)
        assert max((s for _, _, s in found), default=0) == max(best, 0)
        assert all(scores[a:b + 1].sum() == s for a, b, s in found)
        assert all(one[1] < two[0] for one, two in zip(found, found[1:], strict=False))


def test_licences_in_odd_texts(spark, docs):
    found = by_id(license_scan.scan_licenses(docs))
    assert (found[11].base_labels, found[11].labels, found[11].n_base, found[11].first_word, found[11].last_word) == ("cc-by-nc,mit", "cc-by-nc,mit", 2, 2, 8)
    assert {r.labels for i, r in found.items() if i != 11} == {""} and found[3].n_words == 0
    text = "x Licensed under the GNU General Public License, Version 3 y; apache license version 3; cc by, nc! CC/BY/NC"
    row = license_scan.scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.labels, row.base_labels, row.n_base, row.score) == ("cc-by-nc,gpl-3", "cc-by-nc", 2, 1.0)


def test_quality_measures_and_verdict(docs):
    found = by_id(quality.judge_quality(docs))
    for i, row in found.items():
        own = (TEXTS[i] or "").encode().split()
        windows = Counter(tuple(own[j:j + 5]) for j in range(len(own) - 4))
        repeated = {j + k for j in range(len(own) - 4) if windows[tuple(own[j:j + 5])] > 1 for k in range(5)}
        lines = [x for x in (TEXTS[i] or "").split("\n") if x.encode().split()]
        assert (row.n_words, row.n_repeat_words, row.n_dup_lines) == (len(own), len(repeated), len(lines) - len(set(lines)))
        assert row.word_chars == sum(len(w.decode()) for w in own)
        assert row.n_symbols == sum(w.count(c) for w in own for c in b"#*$%&|<>")
        assert row.base_failed == (len(own) < 10 or 100 * len(repeated) > 20 * len(own)) and not (row.kept and row.base_failed)


def test_small_sources_are_judged_by_their_own_norm(spark):
    prose, code = (" ".join(f"{c}{i}" for i in range(20)) for c in ("word", "$$"))
    rows = [(i, prose, "en", "books") for i in range(1000)] + [(1000 + i, code, "en", "code") for i in range(199)]
    found = quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert found.filter("kept").count() == len(rows)


def test_empty_tables(empty):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    assert line_dedup.dedup_lines(empty).count() == 0
    assert simhash.near_duplicates(empty).count() == 0
    assert packing.pack_documents(empty, definition).count() == 0
    assert lm_scoring.score_texts(empty.withColumn("learn", F.lit(True))).count() == 0
    assert license_scan.scan_licenses(empty).count() == 0
    assert quality.judge_quality(empty).count() == 0
    assert language_id.fit_profiles(empty) == {}
    model = toxicity.fit_toxicity(empty, empty.selectExpr("doc_id", "1 toxic"))
    assert empty.select(toxicity.toxicity_score(F.col("text"), model)).count() == 0


def test_queries_return_digests_of_whole_texts(spark, sf_small):
    from loam.llm import queries
    texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    for row in queries.byte_bpe_tokens(spark, sf_small).collect():
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id]).hexdigest()
    held_out = {r.doc_id for r in queries.language_predictions(spark, sf_small).collect() if r.held_out}
    assert held_out == {i for i in texts if zlib.crc32(str(i).encode()) % 3 == 1}


def test_long_texts_are_read_in_stretches():
    rng = np.random.default_rng(8)
    words = rng.choice(4, size=3000, p=[0.6, 0.2, 0.1, 0.1])
    numbers = np.where(words == 3, -1, words)  # the last word is in no n-gram
    pairs, pair_counts = np.unique(words[:-1][(words[:-1] < 3) & (words[1:] < 3)] * 3 + words[1:][(words[:-1] < 3) & (words[1:] < 3)], return_counts=True)
    triples = Counter((int(np.searchsorted(pairs, a * 3 + b)), int(c)) for a, b, c in zip(words, words[1:], words[2:], strict=False) if max(a, b, c) < 3)
    often = sorted(t for t, n in triples.items() if n > 20)
    counts = lm_scoring.Counts(3000, 4, 0, 0, np.arange(3), [pairs, np.array([p * 3 + c for p, c in often])],
                               [np.bincount(words)[:3], pair_counts, np.array([triples[t] for t in often])])
    model = lm_scoring.Automaton(counts)
    alone, starts = np.log10(np.full(3000, 0.25)), np.array([0, 5, 1200])
    whole = model.follow(numbers, alone, starts, stretch=5000)
    for stretch in (1, 2, 7, 512):
        assert np.allclose(model.follow(numbers, alone, starts, stretch=stretch), whole)
