"""Token counts against the tokenizer library."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loam.llm import token_counts

PARTS = ["'", "'s", "'re", "'ll", " ", "  ", "\n", "\t", "a", "the", "S", "é", "漢字", "🙂", "1", "23", "!", "...", "<|endoftext|>",
         "<|endof", "\x85", "\xa0", "\0", "re", "x" * 30, "----", "٠", "́", "aaaa", "՘", "\U000e0041", "\U00100000"]


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


@pytest.fixture(scope="module")
def transducer(definition):
    return token_counts.TokenTransducer(definition, token_counts.character_kinds(definition))


@pytest.fixture(scope="module")
def library(definition):
    tokenizer = Tokenizer.from_str(definition)
    return lambda texts: [len(e.ids) for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.sampled_from(PARTS) | st.text(max_size=5)).map("".join), min_size=1, max_size=30))
def test_counts_of_any_texts(transducer, library, texts):
    assert transducer.count([t.encode() for t in texts]).tolist() == library(texts)


def test_pieces_longer_than_chunks_and_forgotten_states(definition, library):
    rng = np.random.default_rng(3)
    texts = ["a" * 9000, "".join(map(chr, rng.integers(97, 100, 5000))) + " " * 3000 + "b", "漢" * 3000, "= " * 2000, ""]
    small = token_counts.TokenTransducer(definition, token_counts.character_kinds(definition), max_states=50)
    content = b"\0".join(t.encode() for t in texts) + b"\0"
    data = np.frombuffer(content, "u1")
    breaks = np.cumsum([len(t.encode()) + 1 for t in texts]) - 1
    starts = token_counts.piece_starts(content, breaks, np.frombuffer(token_counts.character_kinds(definition), "u1"))
    for width, chunks in ((7, 3), (64, 16), (1024, 2048)):
        emitted = small.emissions(data, starts, width=width, chunks=chunks)
        assert (np.add.reduceat(emitted, np.r_[0, breaks[:-1] + 1], dtype="i8") - 1).tolist() == library(texts)


def test_counts_of_a_table(spark, definition, library):
    texts = ["some words", None, "", "some words", "x <|endoftext|> y", "long text " * 50_000]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int").repartition(2)
    for batch in (10, 1 << 20):
        found = docs.select("doc_id", token_counts.token_count(docs.text, definition, batch_bytes=batch).alias("n")).collect()
        assert [r.n for r in sorted(found)] == library([t or "" for t in texts])
    assert docs.limit(0).select(token_counts.token_count(docs.text, definition)).count() == 0


def test_other_tokenizers_are_refused():
    with pytest.raises(ValueError, match="plain byte-level BPE"):
        token_counts.TokenTransducer('{"model": {"type": "Unigram"}, "pre_tokenizer": null, "normalizer": null, "added_tokens": []}', b"")
